"""License scanning using winnowed fingerprints to find candidates and banded alignment to score them.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum hash in each window of a template's
three-word shingles, and these fingerprints form an inverted index. Any six consecutive words shared by a
document and a template guarantee a hit. Each hit implies a start offset for the template in the document.
Hits with similar offsets form a candidate, and a local alignment restricted to a band around those offsets
(Chao, Pearson and Miller, 1992) finds the matching words despite insertions, deletions and substitutions.

Case, punctuation and line breaks are ignored. The index depends only on the templates, not on the
corpus, and is serialised with the task closure; documents are not shuffled.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from solvara.llm.batches import (
    rebatch_by_bytes,
    splitmix64,
    split_words,
    from_utf8_buffers,
    to_utf8_buffers,
)
from solvara.llm.corpus import select_texts
from solvara.llm.license_templates import COMMON_TEMPLATES, LicenseTemplate

SHINGLE_WORDS = 3
WINNOW_WINDOW_SIZE = 4
MATCH, MISMATCH, GAP = 2, -1, -1
_MIN_HIT_FRACTION = 0.1
_UNKNOWN = -1
_SPACE = ord(" ")
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()
# Maps the UTF-8 lead byte of Latin-1 symbols and typographic punctuation to the character's byte length.
_UTF8_PUNCTUATION_LENGTHS = {0xC2: 2, 0xE2: 3}
_MATCHES_SCHEMA = (
    "doc_id BIGINT, license STRING, template STRING, coverage DOUBLE, matched_words BIGINT, "
    "span_start BIGINT, span_end BIGINT, matched_text STRING"
)


class Alignment(NamedTuple):
    """An alignment score and the positions of the matched words in the template and the text."""

    score: int
    in_template: list[int]
    in_text: list[int]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_TEMPLATES,
    min_coverage: float = 0.75,
    band: int = 24,
) -> DataFrame:
    """Return ``doc_id``, ``license``, ``template``, ``coverage``, ``matched_words`` and the span of each notice.

    ``coverage`` is the fraction of template words matched. ``span_start`` (inclusive) and ``span_end``
    (exclusive) are the zero-based character offsets of ``matched_text``. An alignment may drift by up to
    ``band`` words or half the template length, whichever is smaller. Overlapping notices are resolved by
    highest alignment score, then highest coverage, then template order.

    Documents with no notice, including empty ones, produce no rows. Duplicate rows produce duplicate results.
    """
    index = TemplateIndex(templates, min_coverage, band)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            rows = [
                {"doc_id": batch["doc_id"][i].as_py(), **notice}
                for i, notice in index.scan(batch["text"])
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    return select_texts(docs).mapInArrow(scan_partition, _MATCHES_SCHEMA)


class TemplateIndex:
    """Templates encoded as word ids, with an inverted index from fingerprint to (template, position) pairs."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float, band: int
    ) -> None:
        self.templates = list(templates)
        self.min_coverage = min_coverage
        self.band = band
        self.words = []
        self.required = []
        self.n_fingerprints = []
        self.postings = defaultdict(list)
        word_to_id = {}
        for template_idx, template in enumerate(templates):
            words, part_indices = split_words(
                _normalise_texts(pa.array(re.split(r"\{\{|\}\}", template.text)))
            )
            if len(words) < SHINGLE_WORDS:
                raise ValueError(
                    f"A template needs at least {SHINGLE_WORDS} words: {template.text!r}"
                )
            self.words.append(
                np.array(
                    [
                        word_to_id.setdefault(word, len(word_to_id))
                        for word in words.to_pylist()
                    ]
                )
            )
            self.required.append(set(np.flatnonzero(part_indices % 2).tolist()))
            hashes = _hash_shingles(
                self.words[-1], np.arange(len(words) - SHINGLE_WORDS + 1)
            )
            fingerprint_positions = winnow(hashes)
            self.n_fingerprints.append(len(fingerprint_positions))
            for position in fingerprint_positions:
                self.postings[int(hashes[position])].append((template_idx, position))
        self.vocabulary = pa.array(list(word_to_id), pa.large_string())

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, dict]]:
        """Yield the text index and match details for each license notice in a batch of texts."""
        normalised = _normalise_texts(texts)
        words, text_indices = split_words(normalised)
        word_ids = pc.index_in(words, self.vocabulary).fill_null(_UNKNOWN).to_numpy()
        known_positions = np.flatnonzero(word_ids != _UNKNOWN)
        starts = known_positions[: 1 - SHINGLE_WORDS]
        ends = known_positions[SHINGLE_WORDS - 1 :]
        starts = starts[
            (ends - starts == SHINGLE_WORDS - 1)
            & (text_indices[starts] == text_indices[ends])
        ]
        text_offsets = text_indices.searchsorted(np.arange(len(texts) + 1)).tolist()
        hits = defaultdict(lambda: defaultdict(list))
        shingles = zip(
            starts.tolist(),
            text_indices[starts].tolist(),
            _hash_shingles(word_ids, starts).tolist(),
            strict=True,
        )
        for start, text_idx, shingle_hash in shingles:
            for template_idx, position in self.postings.get(shingle_hash, ()):
                hits[text_idx][template_idx].append(
                    start - text_offsets[text_idx] - position
                )
        for text_idx, hits_by_template in hits.items():
            text_word_ids = word_ids[
                text_offsets[text_idx] : text_offsets[text_idx + 1]
            ]
            if notices := self._best_notices(text_word_ids, hits_by_template):
                records = self._describe(
                    notices, texts[text_idx].as_py(), normalised[text_idx].as_py()
                )
                yield from ((text_idx, record) for record in records)

    def _candidates(self, template_idx: int, starts: list[int]) -> Iterator[range]:
        """Cluster the start offsets and return an alignment band for each cluster with enough hits."""
        length = len(self.words[template_idx])
        drift = min(self.band, length // 2)
        clusters = []
        for start in sorted(starts):
            if (
                not clusters
                or start - clusters[-1][-1] > drift
                or start - clusters[-1][0] > length
            ):
                clusters.append([])
            clusters[-1].append(start)
        min_hits = _MIN_HIT_FRACTION * self.n_fingerprints[template_idx]
        return (
            range(cluster[0] - drift, cluster[-1] + drift + 1)
            for cluster in clusters
            if len(cluster) >= min_hits
        )

    def _best_notices(
        self, word_ids: np.ndarray, hits: dict[int, list[int]]
    ) -> list[tuple[int, Alignment]]:
        present_ids = set(word_ids[word_ids != _UNKNOWN].tolist())
        candidates = []
        for template_idx, starts in hits.items():
            template, required = self.words[template_idx], self.required[template_idx]
            if not present_ids.issuperset(template[position] for position in required):
                continue
            for band in self._candidates(template_idx, starts):
                alignment = align(template, word_ids, band)
                coverage = len(alignment.in_template) / len(template)
                if coverage >= self.min_coverage and required.issubset(
                    alignment.in_template
                ):
                    candidates.append(
                        (-alignment.score, -coverage, template_idx, alignment)
                    )
        is_covered = np.zeros(len(word_ids), bool)
        notices = []
        for *_, template_idx, alignment in sorted(candidates):
            span = slice(alignment.in_text[0], alignment.in_text[-1] + 1)
            if not is_covered[span].any():
                is_covered[span] = True
                notices.append((template_idx, alignment))
        return notices

    def _describe(
        self, notices: list[tuple[int, Alignment]], text: str, normalised: str
    ) -> Iterator[dict]:
        in_word = np.frombuffer(f" {normalised} ".encode(), np.uint8) != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        continuation_bytes = np.flatnonzero(
            np.frombuffer(text.encode(), np.uint8) >> 6 == 0b10
        )
        spans = (boundaries - continuation_bytes.searchsorted(boundaries)).reshape(
            -1, 2
        )
        for template_idx, alignment in notices:
            start = int(spans[alignment.in_text[0], 0])
            end = int(spans[alignment.in_text[-1], 1])
            yield {
                "license": self.templates[template_idx].license,
                "template": self.templates[template_idx].name,
                "coverage": len(alignment.in_text) / len(self.words[template_idx]),
                "matched_words": len(alignment.in_text),
                "span_start": start,
                "span_end": end,
                "matched_text": text[start:end],
            }


def winnow(hashes: np.ndarray) -> list[int]:
    """Return the distinct positions of the minimum hash in each sliding window, taking the rightmost on ties."""
    width = min(WINNOW_WINDOW_SIZE, len(hashes))
    offsets_from_end = sliding_window_view(hashes, width)[:, ::-1].argmin(axis=1)
    return sorted(
        {
            start + width - 1 - offset
            for start, offset in enumerate(offsets_from_end.tolist())
        }
    )


def align(template: np.ndarray, text: np.ndarray, band: range) -> Alignment:
    """Return the best local alignment, pairing template word ``i`` only with text words ``i + d``, ``d`` in ``band``."""
    positions = np.arange(len(template))[:, None] + np.array(band)
    is_match = (
        (positions >= 0)
        & (positions < len(text))
        & (text.take(positions, mode="clip") == template[:, None])
    )
    match_scores = np.where(is_match, MATCH, MISMATCH)
    gap_penalties = GAP * np.arange(len(band))
    scores = np.zeros((len(template) + 1, len(band) + 1), np.int64)
    for row, (prev_row, row_match_scores) in enumerate(
        zip(scores, match_scores, strict=False), start=1
    ):
        candidate_scores = np.maximum(
            np.maximum(prev_row[:-1] + row_match_scores, prev_row[1:] + GAP), 0
        )
        scores[row, :-1] = (
            np.maximum.accumulate(candidate_scores - gap_penalties) + gap_penalties
        )

    row, column = divmod(int(scores.argmax()), len(band) + 1)
    pairs = []
    while scores[row, column] > 0:
        if (
            scores[row, column]
            == scores[row - 1, column] + match_scores[row - 1, column]
        ):
            row -= 1
            if is_match[row, column]:
                pairs.append((row, row + band[column]))
        elif scores[row, column] == scores[row - 1, column + 1] + GAP:
            row, column = row - 1, column + 1
        else:
            column -= 1
    pairs.reverse()
    return Alignment(
        int(scores.max()), [pair[0] for pair in pairs], [pair[1] for pair in pairs]
    )


def _normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase A-Z and replace each punctuation byte with a space, preserving byte offsets."""
    data, offsets = to_utf8_buffers(texts)
    normalised = np.frombuffer(
        bytearray(data).translate(_NORMALISATION_TABLE), np.uint8
    )
    for lead_byte, length in _UTF8_PUNCTUATION_LENGTHS.items():
        normalised[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
            _SPACE
        )
    return from_utf8_buffers(normalised, offsets)


def _hash_shingles(word_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    hashes = np.ones(len(starts), np.uint64)
    for shift in range(SHINGLE_WORDS):
        hashes = splitmix64(hashes + word_ids[starts + shift].astype(np.uint64))
    return hashes
