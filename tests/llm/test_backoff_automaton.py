"""Test the backoff automaton's scores against a pure-Python implementation of the smoothing formula."""

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from solvara.llm import queries
from solvara.llm.backoff_automaton import score_documents
from tests.comparing import assert_same_rows
from tests.llm import made_up


def reference_scores(texts, is_held_out, order=3, prior=1000.0):
    doc_tokens = {
        doc_id: ("", *made_up.split_words(made_up.ascii_lower(text)), "")
        for doc_id, text in texts.items()
    }
    doc_ngrams = {
        doc_id: [tokens[max(0, end - order) : end] for end in range(2, len(tokens) + 1)]
        for doc_id, tokens in doc_tokens.items()
    }
    train_ngrams = [
        ngram[i:]
        for doc_id in texts
        if not is_held_out(doc_id)
        for ngram in doc_ngrams[doc_id]
        for i in range(len(ngram))
    ]
    counts = Counter(train_ngrams)
    context_counts = Counter(ngram[:-1] for ngram in train_ngrams)
    vocabulary_size = sum(len(ngram) == 1 for ngram in counts)

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 0.1) / (
                context_counts[()] + 0.1 * (vocabulary_size + 1)
            )
        return (counts[ngram] + prior * probability(ngram[1:])) / (
            context_counts[ngram[:-1]] + prior
        )

    return [
        (
            *(
                doc_id,
                is_held_out(doc_id),
                len(ngrams),
                sum(ngram[-1:] in counts for ngram in ngrams),
                context_counts[()],
            ),
            sum(math.log10(probability(ngram[-1:])) for ngram in ngrams),
            sum(math.log10(probability(ngram)) for ngram in ngrams),
        )
        for doc_id, ngrams in doc_ngrams.items()
    ]


def test_scores_match_reference(spark, corpus_dir):
    texts = {
        doc_id: row["text"]
        for doc_id, row in made_up.read_rows(corpus_dir, "documents").items()
    }
    expected = reference_scores(
        texts, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 10 == 0
    )
    assert_same_rows(queries.lm_scoring(spark, corpus_dir).collect(), expected)


@pytest.mark.parametrize("order", [1, 2, 5])
def test_scores_match_reference_with_small_blocks_across_ngram_orders(spark, order):
    rows = [
        row for row in made_up.make_edge_case_rows() if len(row["text"] or "") < 5000
    ]
    actual = score_documents(
        made_up.documents(spark, rows),
        F.col("doc_id") % 4 == 0,
        order,
        2.0,
        block_bytes=9000,
    )
    expected = reference_scores(
        {row["doc_id"]: row["text"] for row in rows},
        lambda doc_id: doc_id % 4 == 0,
        order,
        2.0,
    )
    assert_same_rows(actual.collect(), expected)


def test_context_improves_held_out_scores(spark, sample_dir):
    held_out = queries.lm_scoring(spark, sample_dir).filter("held_out")
    ngram_score, unigram_score = held_out.agg(
        F.sum("score"), F.sum("base_score")
    ).first()
    assert ngram_score > 0.9 * unigram_score


def test_all_tokens_are_unknown_without_training_data(spark):
    actual = score_documents(
        made_up.documents(spark, ["a b a", None]), held_out=F.lit(True)
    ).collect()
    assert sorted(actual) == [
        (0, True, 4, 0, 0, 0.0, 0.0),
        (1, True, 1, 0, 0, 0.0, 0.0),
    ]
