"""Softmax classifier that predicts per-domain probabilities for a text, trained on a table of domain labels."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solvara.functions.arrays import to_list_array
from solvara.llm.batches import rebatch_by_bytes, split_words
from solvara.llm.corpus import sample_ids, select_texts
from solvara.operators.layout import get_top_n_per_group
from solvara.sources.scratch import store

_PENALTY = 0.3
_ITERATIONS = 150
_TEXT_BYTES_PER_BLOCK = 2**20


@dataclass(frozen=True)
class DomainClassifier:
    """Trained classifier. ``weights`` has one row per entry in ``words``, then rows for text length and intercept."""

    domains: tuple[str, ...]
    words: tuple[str, ...]
    weights: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct of ``n_tokens`` (the word count) and ``posteriors`` (in the order of ``domains``)."""

        def predict_block(block: pa.Array) -> pa.Array:
            presence, n_words = _compute_word_presence(block, self.words)
            posteriors = _softmax(
                (_build_features(presence, n_words) @ self.weights).astype(np.float64)
            )
            return pa.StructArray.from_arrays(
                [n_words, to_list_array(posteriors)], ["n_tokens", "posteriors"]
            )

        return _apply_block_udf(
            predict_block, "STRUCT<n_tokens BIGINT, posteriors ARRAY<DOUBLE>>", text
        )


def train_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000, max_words: int = 768
) -> DomainClassifier:
    """Train a classifier on at most ``max_examples`` documents that have a ``domain`` in ``labels``.

    The features are text length and presence flags for the ``max_words`` most discriminative words.
    Null domains are ignored, and a document with several domains uses the one that sorts first. If there
    are no examples, the classifier has the single domain ``unknown``.
    """
    labels = labels.select("doc_id", F.col("domain").cast("string")).dropna()
    sampled_labels = labels.join(
        F.broadcast(sample_ids(labels, max_examples, "domain")), "doc_id"
    )
    sampled_labels = sampled_labels.groupBy("doc_id").agg(
        F.min("domain").alias("domain")
    )
    examples = store(select_texts(docs).join(F.broadcast(sampled_labels), "doc_id"))
    domain_sizes = store(examples.groupBy("domain").agg(F.count("*").alias("size")))
    size_by_domain = dict(domain_sizes.orderBy("domain").collect())
    if not size_by_domain:
        return DomainClassifier(("unknown",), (), np.zeros((2, 1)))
    words = _select_discriminative_words(
        examples,
        domain_sizes,
        sum(size_by_domain.values()),
        max_words // len(size_by_domain),
    )

    def encode_block(block: pa.Array) -> pa.Array:
        presence, n_words = _compute_word_presence(block, words)
        bits = pa.array(
            [row.tobytes() for row in np.packbits(presence, axis=1)], pa.binary()
        )
        return pa.StructArray.from_arrays([n_words, bits], ["n_words", "bits"])

    encoded = examples.withColumn(
        "found",
        _apply_block_udf(encode_block, "STRUCT<n_words BIGINT, bits BINARY>", "text"),
    )
    deduplicated = encoded.groupBy("doc_id", "domain").agg(
        F.max("found").alias("found")
    )
    table = (
        deduplicated.select("doc_id", "domain", "found.*").toArrow().sort_by("doc_id")
    )
    bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint8).reshape(
        table.num_rows, -1
    )
    features = _build_features(
        np.unpackbits(bits, axis=1, count=len(words)), table["n_words"].to_numpy()
    )
    one_hot_labels = table["domain"].to_numpy()[:, None] == np.array(
        list(size_by_domain), object
    )
    return DomainClassifier(
        tuple(size_by_domain), words, _fit_softmax(features, one_hot_labels)
    )


def _select_discriminative_words(
    examples: DataFrame, domain_sizes: DataFrame, n_examples: int, words_per_domain: int
) -> tuple[str, ...]:
    """Select words with a high document frequency in one domain and a low one in the others."""
    words = examples.select(
        "domain", F.explode(F.array_distinct(F.split("text", r"\s+"))).alias("word")
    )
    counts = (
        words.filter("word != ''").groupBy("word", "domain").count().filter("count > 1")
    )
    overall_frequency = F.sum("count").over(Window.partitionBy("word")) / n_examples
    gain = F.col("count") * F.log(F.col("count") / F.col("size") / overall_frequency)
    scored = counts.join(F.broadcast(domain_sizes), "domain").withColumn("gain", gain)
    top_words = get_top_n_per_group(
        scored, ["domain"], [F.desc("gain"), "word"], words_per_domain
    )
    return tuple(sorted({row.word for row in top_words.collect()}))


def _fit_softmax(features: np.ndarray, one_hot_labels: np.ndarray) -> np.ndarray:
    """Fit weights by accelerated descent with a fixed Hessian bound (Böhning, 1992), which needs no step size."""
    preconditioner = np.linalg.inv(
        (features.T @ features) / 2 + _PENALTY * np.eye(features.shape[1])
    )
    weights = lookahead = np.zeros((features.shape[1], one_hot_labels.shape[1]))
    for iteration in range(_ITERATIONS):
        errors = _softmax(features @ lookahead.astype(np.float32)) - one_hot_labels
        prev_weights = weights
        weights = lookahead - preconditioner @ (
            features.T @ errors + _PENALTY * lookahead
        )
        lookahead = weights + iteration / (iteration + 3) * (weights - prev_weights)
    return weights


def _apply_block_udf(
    block_fn: Callable[[pa.Array], pa.Array], result_type: str, text: Column | str
) -> Column:
    def process_batch(batch: pa.Array) -> pa.Array:
        blocks = rebatch_by_bytes(
            [pa.record_batch({"text": batch})], _TEXT_BYTES_PER_BLOCK
        )
        return pa.concat_arrays([block_fn(block["text"]) for block in blocks])

    return F.arrow_udf(process_batch, result_type)(text)


def _compute_word_presence(
    batch: pa.Array, vocabulary: tuple[str, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text-by-vocabulary presence matrix and the total word count of each text."""
    words, text_indices = split_words(batch)
    presence = np.zeros((len(batch), len(vocabulary) + 1), bool)
    presence[
        text_indices,
        pc.index_in(words, pa.array(vocabulary, words.type))
        .fill_null(len(vocabulary))
        .to_numpy(),
    ] = True
    return presence[:, :-1], np.bincount(text_indices, minlength=len(batch))


def _build_features(presence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return np.hstack(
        [presence, np.log1p(n_words)[:, None], np.ones((len(n_words), 1))],
        dtype=np.float32,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
