"""Test the quality classifier: perplexities against a Kneser-Ney reference, predictions against held-out labels."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from solvara.llm.corpus import read_documents, read_labels
from solvara.llm.kneser_ney import (
    Vocabulary,
    classify_quality,
    compute_language_quantiles,
    compute_perplexities,
    train_model,
)
from solvara.sources.tables import create_small_dataframe
from tests.llm import made_up


def extract_ngrams(vocabulary, text, order):
    tokens = (0, *vocabulary.tokenize(pa.array([text or ""]))[0].tolist(), 0)
    return [tokens[max(0, end - order) : end] for end in range(2, len(tokens) + 1)]


def fit_reference_model(ngrams, order, vocabulary_size):
    counts = Counter(ngrams)
    for length in range(order, 1, -1):
        counts.update([ngram[1:] for ngram in counts if len(ngram) == length])
    discounts = {}
    counts_by_context = defaultdict(list)
    for length in range(1, order + 1):
        n = Counter(count for ngram, count in counts.items() if len(ngram) == length)
        estimable = all(n[k] for k in (1, 2, 3, 4))
        estimates = (
            [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if estimable
            else [0]
        )
        discounts[length] = [0, *(estimates if min(estimates) > 0 else (0.5, 1, 1.5))]
    for ngram, count in counts.items():
        counts_by_context[ngram[:-1]].append(count)

    def probability(ngram):
        if not ngram:
            return 1 / vocabulary_size
        successor_counts = counts_by_context.get(ngram[:-1])
        discount = discounts[len(ngram)]
        if not successor_counts:
            return probability(ngram[1:])
        backoff_mass = sum(discount[min(count, 3)] for count in successor_counts)
        return (
            counts[ngram]
            - discount[min(counts[ngram], 3)]
            + backoff_mass * probability(ngram[1:])
        ) / sum(successor_counts)

    return probability


@pytest.mark.parametrize("order", [2, 4])
def test_perplexities_match_reference(spark, order):
    rng = random.Random(0)
    trusted = [
        made_up.generate_prose(rng, rng.randrange(1, 150)) for _ in range(40)
    ] + [""]
    texts = [
        *trusted[:5],
        *(made_up.generate_prose(rng, 60, lang) for lang in made_up.SYLLABLES),
        *made_up.EDGE_CASE_TEXTS,
    ]
    model = train_model(made_up.documents(spark, trusted), order, vocabulary_size=80)
    vocabulary = model.vocabulary
    train_ngrams = [
        ngram for text in trusted for ngram in extract_ngrams(vocabulary, text, order)
    ]
    probability = fit_reference_model(train_ngrams, order, len(vocabulary))
    assert sum(
        probability((*train_ngrams[5][:-1], token)) for token in range(len(vocabulary))
    ) == pytest.approx(1)

    actual = sorted(
        compute_perplexities(
            made_up.documents(spark, texts), model, block_bytes=1000
        ).collect()
    )
    for text, row in zip(texts, actual, strict=True):
        neg_log_probs = [
            -math.log(probability(ngram))
            for ngram in extract_ngrams(vocabulary, text, order)
        ]
        assert row.n_tokens == len(made_up.split_words(text)) + 1
        assert row.perplexity == (
            pytest.approx(math.exp(np.mean(neg_log_probs)))
            if row.n_tokens > 1
            else None
        )
        oov_words = pa.array(
            [
                word
                for word in made_up.split_words(text)
                if word not in vocabulary.words
            ],
            pa.string(),
        )
        bits = sum(neg_log_probs) / math.log(2) + model.spelling.bits(oov_words).sum()
        assert row.spelled_bits == (
            pytest.approx(bits / row.n_tokens) if row.n_tokens > 1 else None
        )


def test_oov_words_are_tokenized_by_word_shape_only():
    texts = pa.array(["known rare odd odd Odd ODD odd$$ odd. rare", "rare"])
    tokens, text_indices, _ = Vocabulary(("known",)).tokenize(texts)
    assert text_indices.tolist() == [0] * 9 + [1]
    assert tokens[1] == tokens[2] == tokens[8] == tokens[9] and len(set(tokens)) == 7


def test_known_word_becomes_oov_after_too_many_consecutive_repeats():
    tokens, _, _ = Vocabulary(("the",)).tokenize(
        pa.array(["the " * 6, "the " * 4, "odd odd"])
    )
    assert tokens.tolist() == [
        *[tokens[0]] * 4,
        *[tokens[-1]] * 2,
        *[tokens[0]] * 4,
        *tokens[-2:],
    ]


def test_quantiles_are_computed_per_language_and_overall(spark):
    rng = np.random.default_rng(0)
    values = {
        "a": rng.lognormal(4, 1, 500),
        "tied": np.full(30, 7.0),
        None: rng.lognormal(6, 1, 50),
    }
    rows = [(lang, value) for lang in values for value in [*values[lang], None]]
    actual = compute_language_quantiles(
        create_small_dataframe(spark, rows, "lang STRING, perplexity DOUBLE"), 0.9
    ).collect()
    groups = {(False, lang): samples for lang, samples in values.items()} | {
        (True, None): np.concatenate([*values.values()])
    }
    assert {row[:2]: row[2:] for row in actual} == {
        key: pytest.approx(
            (len(samples), np.quantile(samples, 0.9, method="inverted_cdf")), rel=1e-3
        )
        for key, samples in groups.items()
    }


def test_rejects_low_quality_and_keeps_high_quality_held_out_documents(
    spark, sample_dir
):
    trusted = read_labels(spark, sample_dir).filter("quality = 1 AND doc_id % 3 > 0")
    is_kept = dict(
        classify_quality(read_documents(spark, sample_dir), trusted)
        .select("doc_id", "kept")
        .collect()
    )
    labels = made_up.read_rows(sample_dir, "labels")
    assert (
        np.mean(
            [
                is_kept[doc_id]
                for doc_id, row in labels.items()
                if row["quality"] == 1 and doc_id % 3 == 0
            ]
        )
        > 0.97
    )
    assert (
        np.mean(
            [is_kept[doc_id] for doc_id, row in labels.items() if row["quality"] == 0]
        )
        < 0.05
    )


def test_rejects_gibberish_with_same_word_shapes_as_rare_words(spark):
    rng = random.Random(0)
    good_texts = [made_up.generate_prose(rng, 200) for _ in range(220)]
    # Synthetic low-quality texts: random keystrokes, a different script and spam.
    junk_texts = [
        " ".join("".join(rng.choices(letters, k=6)) for _ in range(200))
        for letters in ("asdfghjkl", "αβγδεζ")
    ]
    junk_texts.append("buy cheap pills now " * 50)
    docs = made_up.documents(spark, good_texts + junk_texts)
    actual = sorted(classify_quality(docs, docs.filter("doc_id < 200")).collect())
    assert [row.kept for row in actual[200:]] == [True] * 20 + [False] * 3
    assert all(row.perplexity <= row.threshold for row in actual[220:])


def test_rejects_only_blank_texts_without_trusted_documents(spark):
    docs = made_up.documents(spark, ["any$$ text", " ", None])
    assert [
        row.kept for row in sorted(classify_quality(docs, docs.limit(0)).collect())
    ] == [True, False, False]


def test_model_trains_on_two_thirds_of_trusted_documents_regardless_of_count(spark):
    # Each synthetic word occurs in three documents and enters the vocabulary only if all three are used for training.
    docs = spark.range(24_000).selectExpr(
        "id AS doc_id", "concat('w', id DIV 3) AS text", "'en' AS lang"
    )
    actual = classify_quality(docs, docs, vocabulary_size=8_000)
    n_in_vocabulary = actual.filter(
        "abs(spelled_bits - log2(perplexity)) < 1e-9"
    ).count()
    assert n_in_vocabulary == pytest.approx(24_000 * (2 / 3) ** 3, rel=0.1)
