"""Word probabilities from a byte-level trigram model with Witten-Bell smoothing (Witten and Bell, 1991).

Model size is bounded regardless of corpus size: it stores at most one count per three-byte sequence.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvara.llm.batches import to_utf8_buffers

_ORDER = 3
# Words never contain spaces, so a space is safe to use as the start and end marker.
_WORD_BOUNDARY = b" "


@dataclass(frozen=True)
class SpellingModel:
    """A trained byte trigram model. ``keys`` holds the trigrams, each encoded as a base-256 integer."""

    keys: np.ndarray
    counts: np.ndarray

    def bits(self, words: pa.Array) -> np.ndarray:
        """Return the negative log2 probability of each word, including its end-of-word marker."""
        keys, word_indices = _extract_trigrams(words)
        query_keys, query_inverse = np.unique(keys, return_inverse=True)
        probability = np.full(len(query_keys), 1 / 256)
        for size in 256 ** np.arange(1, _ORDER + 1):
            seen, seen_inverse = np.unique(self.keys % size, return_inverse=True)
            counts, ngrams = np.bincount(seen_inverse, self.counts), query_keys % size
            ngram_counts = np.append(counts, 0)[
                pc.index_in(ngrams, pa.array(seen)).fill_null(-1).to_numpy()
            ]
            total, n_types = (
                np.bincount(seen >> 8, weights, size >> 8)[ngrams >> 8]
                for weights in (counts, None)
            )
            np.divide(
                ngram_counts + n_types * probability,
                total + n_types,
                out=probability,
                where=n_types > 0,
            )
        return np.bincount(
            word_indices, -np.log2(probability)[query_inverse], len(words)
        )


def train_spelling_model(word_counts: DataFrame) -> SpellingModel:
    """Train a spelling model on the ``word`` column, weighted by ``count``."""

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, word_indices = _extract_trigrams(batch["word"])
            yield pa.record_batch(
                {"key": keys, "count": batch["count"].take(word_indices)}
            )

    totals = (
        word_counts.mapInArrow(count_trigrams, "key BIGINT, count BIGINT")
        .groupBy("key")
        .agg(F.sum("count"))
    )
    return SpellingModel(*(column.to_numpy() for column in totals.toArrow().columns))


def _extract_trigrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the key and word index of the trigram ending at each byte and each end-of-word marker."""
    start, end, separator = (
        pa.scalar(_WORD_BOUNDARY * width, pa.large_binary())
        for width in (_ORDER - 1, 1, 0)
    )
    data, offsets = to_utf8_buffers(
        pc.binary_join_element_wise(
            start, words.cast(pa.large_binary()), end, separator
        )
    )
    word_indices = np.repeat(np.arange(len(words)), np.diff(offsets) - (_ORDER - 1))
    trigram_ends = np.arange(len(word_indices)) + (_ORDER - 1) * (word_indices + 1)
    return (
        sum(
            data[trigram_ends - lag].astype(np.int64) << 8 * lag
            for lag in range(_ORDER)
        ),
        word_indices,
    )
