"""Test the spelling model's per-word cost in bits against a pure-Python Witten-Bell smoothing reference."""

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from solvara.llm.spelling import train_spelling_model
from solvara.sources.tables import create_small_dataframe
from tests.llm import made_up


def extract_char_contexts(word):
    padded = b"  " + word.encode() + b" "
    return [
        ([padded[end - length : end] for length in range(3)], padded[end])
        for end in range(2, len(padded))
    ]


def test_bits_per_word_match_reference(spark):
    word_counts = Counter(
        made_up.split_words(made_up.generate_prose(random.Random(0), 300, "de"))
    )
    next_byte_counts = defaultdict(Counter)
    for contexts, byte in (
        pair for word in word_counts.elements() for pair in extract_char_contexts(word)
    ):
        for context in contexts:
            next_byte_counts[context][byte] += 1

    def smoothed_probability(contexts, byte):
        probability = 1 / 256
        for counts in filter(None, map(next_byte_counts.get, contexts)):
            probability = (counts[byte] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        return probability

    words = [
        *word_counts,
        *(
            word
            for text in made_up.EDGE_CASE_TEXTS
            for word in made_up.split_words(text)
        ),
    ]
    expected = [
        -sum(
            math.log2(smoothed_probability(*pair))
            for pair in extract_char_contexts(word)
        )
        for word in words
    ]
    model = train_spelling_model(
        create_small_dataframe(spark, word_counts.items(), "word STRING, count BIGINT")
    )
    assert model.bits(pa.array(words)).tolist() == pytest.approx(expected)
