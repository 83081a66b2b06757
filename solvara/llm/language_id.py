"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams of one to three characters, most frequent first. A document is
assigned the language whose profile is nearest to its own by *out-of-place distance*: the sum of rank
differences over its n-grams, with the profile size as the penalty for any missing from the language's profile.

Texts are lower-cased, and each run of characters other than letters and combining marks becomes one space.
Each n-gram is encoded losslessly by packing its code points into one integer, which also breaks frequency ties.
"""

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvara.llm.batches import rebatch_by_bytes, concat_ranges
from solvara.llm.corpus import select_texts
from solvara.operators.layout import get_top_n_per_group

UNDETERMINED = "und"
PROFILE_SIZE = 500
# Exceeds the number of real languages. Caps the size of the profiles, which every task holds in memory.
MAX_LANGUAGES = 10_000
_CODE_POINT_BITS = 21
_CHARACTERS_AT_ONCE = 2**20

_NGramCounts = tuple[np.ndarray, np.ndarray]


def build_language_profiles(
    docs: DataFrame, profile_size: int = PROFILE_SIZE
) -> DataFrame:
    """Return ``lang``, ``gram`` and 1-based ``rank``, using the full text of every row with a non-null ``lang``."""
    letter_bitmap = _build_letter_bitmap()

    def count_ngrams_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        letter_mask = np.unpackbits(letter_bitmap).view(bool)
        for block in rebatch_by_bytes(batches):
            counts_by_language = defaultdict(list)
            for text, lang in zip(
                block["text"].to_pylist(), block["lang"].to_pylist(), strict=True
            ):
                counts_by_language[lang].append(_count_ngrams(text, letter_mask))
            for lang, parts in counts_by_language.items():
                ngrams, counts = _merge(parts)
                yield pa.record_batch(
                    {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "n": counts}
                )

    partial_counts = (
        select_texts(docs, "lang")
        .dropna()
        .mapInArrow(count_ngrams_by_language, "lang STRING, gram BIGINT, n BIGINT")
    )
    total_counts = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    return get_top_n_per_group(
        total_counts, ["lang"], [F.desc("n"), "gram"], profile_size
    ).drop("n")


def identify_languages(
    docs: DataFrame, profiles: DataFrame, profile_size: int = PROFILE_SIZE
) -> DataFrame:
    """Predict each row's language from its text alone, returning ``doc_id``, ``lang_pred`` and ``score``.

    The score is 1 - distance / maximum possible distance. Ties go to the language that sorts first.
    If a text has no letters or there are no profiles, the result is ``und`` with a score of 0.
    Duplicate input rows produce duplicate output rows. Documents are not shuffled.
    """
    max_entries = MAX_LANGUAGES * profile_size
    entries = (
        profiles.filter(F.col("rank") <= profile_size)
        .limit(max_entries + 1)
        .toArrow()
        .sort_by("gram")
    )
    if entries.num_rows > max_entries:
        raise ValueError(
            f"The profiles name over {MAX_LANGUAGES} languages; is lang really a language?"
        )
    languages = sorted(entries["lang"].unique().to_pylist())
    entry_language = pc.index_in(
        entries["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    entry_ngram = entries["gram"].to_numpy()
    entry_rank = entries["rank"].to_numpy()
    letter_bitmap = _build_letter_bitmap()

    def predict_language(text: str, letter_mask: np.ndarray) -> dict[str, str | float]:
        if not languages or not any(map(str.isalpha, text)):
            return {"lang_pred": UNDETERMINED, "score": 0.0}
        ngrams, counts = _count_ngrams(text, letter_mask)
        profile = ngrams[np.argsort(-counts, kind="stable")[:profile_size]]
        starts = entry_ngram.searchsorted(profile)
        n_entries = entry_ngram.searchsorted(profile, "right") - starts
        match_indices = concat_ranges(starts, n_entries)
        rank_diffs = np.abs(
            entry_rank[match_indices]
            - np.repeat(np.arange(1, len(profile) + 1), n_entries)
        )
        similarity = np.bincount(
            entry_language[match_indices], profile_size - rank_diffs, len(languages)
        )
        return {
            "lang_pred": languages[similarity.argmax()],
            "score": similarity.max() / (len(profile) * profile_size),
        }

    def predict_batch(batch: pa.Array) -> pa.Array:
        letter_mask = np.unpackbits(letter_bitmap).view(bool)
        return pa.array([predict_language(text.as_py(), letter_mask) for text in batch])

    prediction = F.arrow_udf(predict_batch, "STRUCT<lang_pred STRING, score DOUBLE>")(
        "text"
    )
    return (
        select_texts(docs)
        .select("doc_id", prediction.alias("prediction"))
        .select("doc_id", "prediction.*")
    )


@cache
def _build_letter_bitmap() -> np.ndarray:
    """Build a bitmap with one bit per code point, set for letters and combining marks."""
    return np.packbits(
        [
            unicodedata.category(chr(code_point))[0] in "LM"
            for code_point in range(sys.maxunicode + 1)
        ]
    )


def _count_ngrams(text: str, letter_mask: np.ndarray) -> _NGramCounts:
    """Return a text's distinct n-grams in ascending order, along with their counts."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_letter = letter_mask[code_points]
    keep_mask = np.concatenate([[True], is_letter[1:] | is_letter[:-1]])
    code_points = np.where(is_letter, code_points, ord(" "))[keep_mask]
    parts = []
    for start in range(0, len(code_points), _CHARACTERS_AT_ONCE):
        unigrams = code_points[start : start + _CHARACTERS_AT_ONCE + 2].astype(np.int64)
        bigrams = unigrams[:-1] << _CODE_POINT_BITS | unigrams[1:]
        trigrams = bigrams[:-1] << _CODE_POINT_BITS | unigrams[2:]
        ngrams = np.concatenate(
            [unigrams[:_CHARACTERS_AT_ONCE], bigrams[:_CHARACTERS_AT_ONCE], trigrams]
        )
        parts.append(np.unique(ngrams, return_counts=True))
    return _merge(parts)


def _merge(parts: list[_NGramCounts]) -> _NGramCounts:
    if len(parts) == 1:
        return parts[0]
    ngrams, counts = map(np.concatenate, zip(*parts, strict=True))
    distinct_ngrams, inverse_indices = np.unique(ngrams, return_inverse=True)
    return distinct_ngrams, np.bincount(inverse_indices, counts).astype(np.int64)
