"""Quality classifier that compares perplexity under a model of trusted text with per-language thresholds.

The model is an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998). Its counts stay in a
distributed table and are never collected; document blocks look them up through a sharded count join.

An out-of-vocabulary (OOV) word maps to a token for its *shape*, such as "capitalised", "has symbols" or
"repeats the previous word". Rare names and terms then add little perplexity, while markup, all-caps text and
repeated words, which are rare in trusted text, add a lot. Shapes alone cannot distinguish gibberish from rare words,
so each text gets a second score that includes the spelling cost of these words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solvara.functions import draws
from solvara.llm.batches import BLOCK_BYTES, split_words
from solvara.llm.corpus import select_texts
from solvara.llm.count_join import MAX_FAN_OUT, MESSAGES_SCHEMA, CountJoin
from solvara.llm.spelling import SpellingModel, train_spelling_model
from solvara.llm.token_blocks import (
    TokenBlock,
    NGrams,
    read_blocks,
    materialize_blocks,
    score_blocks,
)
from solvara.operators.skew import salted_join
from solvara.sources.scratch import store

ORDER = 3
VOCABULARY_SIZE = 2000
_WORD_SHAPE_PATTERNS = (
    r"^\p{Lu}",
    r"\p{Lu}\p{Lu}",
    r"[.!?]$",
    r"[,;:]$",
    r"\p{N}",
    r"""[^\p{L}\p{M}\p{N}.,;:!?'’"()-]|[!?][!?]""",
)
_REPEAT_BIT = len(_WORD_SHAPE_PATTERNS)
# Beyond this many consecutive repeats, even an in-vocabulary word maps to its shape token.
_NATURAL_REPEATS = 3
_FIRST_WORD_ID = 1 + 2 ** (_REPEAT_BIT + 1)
# An n-gram's adjusted count, then its stats as a context: its continuations' total and how many have count 1, 2 or 3+.
_NGRAM_STATS = ("count", "total", "n_once", "n_twice", "n_more")
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_TRAIN_FRACTION = 2 / 3
# Above this many ids, join them to the texts with a shuffle instead of a broadcast.
_MAX_BROADCAST_IDS = 4_000_000
_MIN_CALIBRATION_DOCUMENTS = 50
_OUTLIER_WORD_BITS = 20
_MODEL_ROWS_PER_SENDER = 500_000
_BUCKETS_PER_BIT = 1000
_SCORES_SCHEMA = "doc_id BIGINT, lang STRING, n_tokens BIGINT, perplexity DOUBLE, spelled_bits DOUBLE"


@dataclass(frozen=True)
class Vocabulary:
    """Words with their own token ids, which come after those of the end token and the shape tokens."""

    words: tuple[str, ...]

    def __len__(self) -> int:
        return _FIRST_WORD_ID + len(self.words)

    @property
    def base(self) -> int:
        """The radix for encoding an n-gram's tokens as a key. It is a large prime so that keys shard evenly."""
        candidates = count(max(len(self), MAX_FAN_OUT) + 1)
        return next(
            n
            for n in candidates
            if all(n % divisor for divisor in range(2, math.isqrt(n) + 1))
        )

    def keys(self, ngrams: NGrams) -> np.ndarray:
        base = self.base
        return ngrams.keys(
            lambda prefixes, tokens: prefixes * base + tokens.astype(np.uint64) + 1
        )

    def tokenize(self, batch: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        words, text_indices = split_words(batch)
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary
        word_indices = encoded.indices.to_numpy()
        vocab_indices = (
            pc.index_in(distinct_words, pa.array(self.words, distinct_words.type))
            .fill_null(-1)
            .to_numpy()[word_indices]
        )
        shape_matches = (
            pc.match_substring_regex(distinct_words, pattern)
            .cast(pa.int32())
            .to_numpy()
            for pattern in _WORD_SHAPE_PATTERNS
        )
        shapes = sum(matches << bit for bit, matches in enumerate(shape_matches))[
            word_indices
        ]
        repeats = 1 + np.flatnonzero(
            (word_indices[1:] == word_indices[:-1])
            & (text_indices[1:] == text_indices[:-1])
        )
        shapes[repeats] += 1 << _REPEAT_BIT
        later_repeats = repeats[_NATURAL_REPEATS:]
        vocab_indices[
            later_repeats[
                later_repeats - repeats[:-_NATURAL_REPEATS] == _NATURAL_REPEATS
            ]
        ] = -1
        return (
            np.where(vocab_indices >= 0, _FIRST_WORD_ID + vocab_indices, 1 + shapes),
            text_indices,
            [],
        )


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model. ``discounts[length - 1][min(count, 3)]`` is subtracted from an n-gram's count."""

    vocabulary: Vocabulary
    discounts: np.ndarray
    ngrams: DataFrame
    spelling: SpellingModel


def classify_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    quantile: float = 0.99,
    tolerance: float = 1.5,
    order: int = ORDER,
    vocabulary_size: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Return each row's ``compute_perplexities`` columns plus ``threshold``, ``max_spelled_bits`` and ``kept``.

    All documents in ``trusted_ids`` are used, with no cap. The model is trained on two thirds of them. Training
    perplexity is optimistically biased, so the rest are held out for calibration: a language's threshold is
    the ``quantile`` of its held-out perplexities times ``tolerance``. The rejection rate therefore depends on
    corpus quality and is not a fixed fraction. Each text also gets an allowance for one outlier word,
    which raises the threshold noticeably only for very short texts. All languages share one vocabulary of
    ``vocabulary_size`` words, so increase it for a corpus with many languages.

    ``max_spelled_bits`` is the equivalent threshold for ``spelled_bits``, in bits. A text is kept if it is
    within both thresholds. The outlier allowance covers a word's token, but not its spelling.

    A null language, or one with fewer than 50 held-out documents, falls back to the overall threshold. With no
    held-out documents the threshold is infinite. A text without words has null perplexity and is rejected.
    Thresholds are inclusive. Duplicate input rows produce duplicate output rows.
    """
    texts = select_texts(docs, "lang")
    trusted_ids = trusted_ids.select("doc_id")
    in_train_split = draws.uniform("calibration", "doc_id") < _TRAIN_FRACTION
    training_ids = store(trusted_ids.filter(in_train_split).distinct())
    if training_ids.count() <= _MAX_BROADCAST_IDS:
        training_ids = F.broadcast(training_ids)
    model = train_model(
        texts.filter(in_train_split).join(training_ids, "doc_id", "left_semi"),
        order,
        vocabulary_size,
    )
    scored = store(compute_perplexities(texts, model))
    held_out = scored.filter(~in_train_split).join(trusted_ids, "doc_id", "left_semi")
    with_quantiles = _with_language_quantile(
        scored, compute_language_quantiles(held_out, quantile), "usual"
    )
    with_quantiles = _with_language_quantile(
        store(with_quantiles),
        _compute_bit_quantiles(held_out, F.col("spelled_bits"), quantile),
        "usual_bits",
    )
    allowance = _OUTLIER_WORD_BITS / F.col("n_tokens")
    threshold = tolerance * F.col("usual") * F.pow(2.0, allowance)
    max_bits = F.log2(F.lit(tolerance)) + F.col("usual_bits") + allowance
    within_thresholds = (F.col("perplexity") <= threshold) & (
        F.col("spelled_bits") <= max_bits
    )
    return with_quantiles.select(
        *scored.columns,
        threshold.alias("threshold"),
        max_bits.alias("max_spelled_bits"),
        F.coalesce(within_thresholds, F.lit(False)).alias("kept"),
    )


def _with_language_quantile(
    scored: DataFrame, quantiles: DataFrame, output_col: str
) -> DataFrame:
    """Add each row's language quantile as ``output_col``, using the overall one if the language has too few texts."""
    quantiles = store(quantiles)
    overall = quantiles.filter("is_overall").first()
    reliable_quantiles = quantiles.filter(
        ~F.col("is_overall") & (F.col("n_documents") >= _MIN_CALIBRATION_DOCUMENTS)
    )
    effective_quantile = F.coalesce(
        "quantile", F.lit(overall["quantile"] if overall else math.inf)
    )
    joined = salted_join(
        scored,
        reliable_quantiles.select("lang", "quantile"),
        "lang",
        spread_by="doc_id",
    )
    return joined.select(*scored.columns, effective_quantile.alias(output_col))


def train_model(
    trusted_docs: DataFrame, order: int = ORDER, vocabulary_size: int = VOCABULARY_SIZE
) -> KneserNeyModel:
    """Train a model on all given texts. The vocabulary is the top words by document frequency (minimum 3).

    The spelling model is trained on the remaining words, each weighted by its document frequency.
    """
    trusted_docs = store(select_texts(trusted_docs))
    words = trusted_docs.select(
        F.explode(F.array_distinct(F.split("text", r"\s+"))).alias("word")
    ).filter("word != ''")
    doc_frequencies = store(words.groupBy("word").count())
    top_words = (
        doc_frequencies.filter("count >= 3")
        .orderBy(F.desc("count"), "word")
        .limit(vocabulary_size)
    )
    vocabulary = Vocabulary(tuple(row.word for row in top_words.collect()))
    base = vocabulary.base
    if base**order >= 2**63:
        raise ValueError(
            f"N-grams of {order} out of {len(vocabulary)} tokens do not fit a 64-bit key"
        )

    def count_longest_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches):
            ngrams = NGrams(block.tokens, order)
            counts = np.bincount(ngrams.longest)
            observed = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "key": vocabulary.keys(ngrams)[observed].view(np.int64),
                    "count": counts[observed],
                }
            )

    blocks = materialize_blocks(trusted_docs, vocabulary.tokenize, BLOCK_BYTES)
    partial_counts = blocks.mapInArrow(count_longest_ngrams, "key BIGINT, count BIGINT")
    raw_counts = store(partial_counts.groupBy("key").agg(F.sum("count").alias("count")))
    # Only highest-order n-grams and those at the start of a document keep their raw counts. The rest use
    # continuation counts: the number of distinct preceding tokens.
    levels = []
    for length in range(order, 0, -1):
        level = raw_counts.filter(
            F.col("key").between(base ** (length - 1), base**length - 1)
        )
        if levels:
            level = level.union(
                levels[-1].groupBy((F.col("key") % base**length).alias("key")).count()
            )
        levels.append(level.withColumn("length", F.lit(length)))
    adjusted_counts = store(reduce(DataFrame.union, levels))

    def count_ngrams_with_counts(*counts: int) -> list:
        return [F.count_if(F.col("count") == value) for value in counts]

    counts_of_counts = {
        row[0]: row[1:]
        for row in adjusted_counts.groupBy("length")
        .agg(*count_ngrams_with_counts(1, 2, 3, 4))
        .collect()
    }
    discounts = np.array(
        [
            [0.0, *_estimate_discounts(counts_of_counts.get(length, ()))]
            for length in range(1, order + 1)
        ]
    )
    context_aggs = (
        F.sum("count"),
        *count_ngrams_with_counts(1, 2),
        F.count_if(F.col("count") > 2),
    )
    context_stats = (
        adjusted_counts.groupBy(F.expr(f"key DIV {base}"))
        .agg(*context_aggs)
        .toDF("key", *_NGRAM_STATS[1:])
    )
    ngram_stats = (
        adjusted_counts.drop("length")
        .unionByName(context_stats, allowMissingColumns=True)
        .fillna(0)
    )
    return KneserNeyModel(
        vocabulary,
        discounts,
        store(ngram_stats),
        train_spelling_model(doc_frequencies.join(top_words, "word", "left_anti")),
    )


def _estimate_discounts(counts_of_counts: tuple[int, ...]) -> tuple[float, ...]:
    """Estimate the discounts for counts 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    if not counts_of_counts or not all(counts_of_counts):
        return _FALLBACK_DISCOUNTS
    scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    estimates = tuple(
        k - (k + 1) * scale * counts_of_counts[k] / counts_of_counts[k - 1]
        for k in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


def compute_perplexities(
    docs: DataFrame, model: KneserNeyModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_tokens`` (words plus end token), per-token ``perplexity`` and ``spelled_bits``.

    ``spelled_bits`` is the log2 perplexity including the spelling cost of every word mapped to a shape token. It stays
    in bits because one long word could overflow the perplexity itself. Both scores are null for a text without words.
    """
    vocabulary = model.vocabulary
    discounts = model.discounts
    spelling_model = model.spelling

    def compute_spelling_bits(batch: pa.Array, tokens: np.ndarray) -> np.ndarray:
        (words, text_indices), is_shape = split_words(batch), tokens < _FIRST_WORD_ID
        encoded = words.filter(is_shape).dictionary_encode()
        bits = spelling_model.bits(encoded.dictionary)[encoded.indices.to_numpy()]
        return np.bincount(text_indices[is_shape], bits, len(batch))

    blocks = materialize_blocks(
        select_texts(docs, "lang"),
        vocabulary.tokenize,
        block_bytes,
        spelling=compute_spelling_bits,
    )
    count_join = CountJoin(
        blocks.count() + math.ceil(model.ngrams.count() / _MODEL_ROWS_PER_SENDER),
        len(_NGRAM_STATS),
    )

    def emit_lookup_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches):
            yield count_join.messages(
                block.number,
                vocabulary.keys(NGrams(block.tokens, len(discounts))),
                None,
            )

    def emit_model_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _coalesce_batches(batches):
            keys = chunk["key"].to_numpy()
            stats = np.stack([chunk[name] for name in _NGRAM_STATS])
            yield count_join.messages(keys[0], keys.view(np.uint64), stats, asks=False)

    def score_block(block: TokenBlock, responses: pa.Table) -> dict:
        ngrams = NGrams(block.tokens, len(discounts))
        stats, _ = count_join.totals(vocabulary.keys(ngrams), responses)
        neg_log_probs = -np.log(_interpolate(ngrams, stats, discounts, len(vocabulary)))
        lengths = block.lengths
        perplexity = np.exp(
            block.sum_by_document(neg_log_probs[ngrams.longest]) / lengths
        )
        spelled_bits = (
            np.log2(perplexity) + block.documents["spelling"].to_numpy() / lengths
        )
        return {
            "doc_id": block.documents["doc_id"],
            "lang": block.documents["lang"],
            "n_tokens": lengths,
            "perplexity": pa.array(perplexity, mask=lengths == 1),
            "spelled_bits": pa.array(spelled_bits, mask=lengths == 1),
        }

    responses = count_join.answers(
        blocks.mapInArrow(emit_lookup_requests, MESSAGES_SCHEMA).union(
            model.ngrams.mapInArrow(emit_model_stats, MESSAGES_SCHEMA)
        )
    )
    return score_blocks(blocks, responses, score_block, _SCORES_SCHEMA)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _MODEL_ROWS_PER_SENDER:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _interpolate(
    ngrams: NGrams, stats: np.ndarray, discounts: np.ndarray, n_tokens: int
) -> np.ndarray:
    """Return P(last token | context) for each n-gram, interpolating lower orders down to a uniform distribution."""
    probs = np.full(len(ngrams), 1 / n_tokens)
    for level, discount in zip(ngrams.levels, discounts, strict=True):
        counts = stats[0, level]
        contexts = ngrams.prefix[level]
        lower_order_probs = probs[ngrams.suffix[level]]
        backoff_mass = sum(
            amount * n[: level.start]
            for amount, n in zip(discount[1:], stats[2:], strict=True)
        )[contexts]
        context_totals = stats[1, contexts]
        mass = (
            counts - discount[np.minimum(counts, 3)] + backoff_mass * lower_order_probs
        )
        probs[level] = np.divide(
            mass, context_totals, out=lower_order_probs, where=context_totals > 0
        )
    return probs


def compute_language_quantiles(scored: DataFrame, quantile: float) -> DataFrame:
    """Return ``n_documents`` and the perplexity ``quantile`` for each ``lang`` and overall (``is_overall``).

    Perplexities are rounded up to a thousandth of a bit, so each task tracks at most a few thousand distinct values
    per language regardless of its document count. No rows are sampled out, and the result is deterministic.
    """
    return _compute_bit_quantiles(scored, F.log2("perplexity"), quantile).withColumn(
        "quantile", F.pow(2.0, "quantile")
    )


def _compute_bit_quantiles(
    scored: DataFrame, bits: Column, quantile: float
) -> DataFrame:
    bucketed = scored.filter(bits.isNotNull()).withColumn(
        "step", F.ceil(bits * _BUCKETS_PER_BIT)
    )
    quantile_bucket = F.expr(
        f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY step)"
    )
    stats = bucketed.rollup("lang").agg(
        (F.grouping("lang") == 1).alias("is_overall"),
        F.count("*").alias("n_documents"),
        (quantile_bucket / _BUCKETS_PER_BIT).alias("quantile"),
    )
    return stats.select("is_overall", "lang", "n_documents", "quantile")
