"""Test license scanning on synthetic documents, and alignment and winnowing against their definitions."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from solvara.llm import queries
from solvara.llm.license_templates import COMMON_TEMPLATES, LicenseTemplate
from solvara.llm.licenses import (
    GAP,
    MATCH,
    MISMATCH,
    WINNOW_WINDOW_SIZE,
    align,
    scan_licenses,
    winnow,
)
from tests.llm import made_up

SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=14)


def get_license_text(license_id, template_name):
    template = next(
        candidate
        for candidate in COMMON_TEMPLATES
        if candidate[:2] == (license_id, template_name)
    )
    return template.text.replace("{{", "").replace("}}", "")


@settings(deadline=None, max_examples=300)
@given(SEQUENCES, SEQUENCES, st.integers(-15, 5), st.integers(1, 30))
def test_banded_alignment_matches_reference(template, text, band_start, band_width):
    band = range(band_start, band_start + band_width)
    scores = {}
    for i, j in (
        (i, j) for i in range(len(template)) for j in range(len(text)) if j - i in band
    ):
        diagonal = scores.get((i - 1, j - 1), 0) + (
            MATCH if template[i] == text[j] else MISMATCH
        )
        scores[i, j] = max(
            0,
            diagonal,
            scores.get((i - 1, j), 0) + GAP,
            scores.get((i, j - 1), 0) + GAP,
        )
    alignment = align(np.array(template), np.array(text), band)
    assert alignment.score == max(scores.values(), default=0)
    assert [template[i] for i in alignment.in_template] == [
        text[j] for j in alignment.in_text
    ]
    assert (
        alignment.in_text == sorted(set(alignment.in_text))
        and MATCH * len(alignment.in_text) >= alignment.score
    )


@settings(deadline=None)
@given(SEQUENCES)
def test_winnow_selects_minimum_hash_per_window(hashes):
    selected = winnow(np.array(hashes))
    for start in range(max(len(hashes) - WINNOW_WINDOW_SIZE + 1, 1)):
        window_hashes = [
            hashes[position]
            for position in selected
            if start <= position < start + WINNOW_WINDOW_SIZE
        ]
        assert min(window_hashes) == min(hashes[start : start + WINNOW_WINDOW_SIZE])


def test_detects_every_template_with_full_coverage(spark):
    rng = random.Random(0)
    notices = [
        template.text.replace("{{", "").replace("}}", "")
        for template in COMMON_TEMPLATES
    ]
    texts = [
        f"😀 {made_up.generate_prose(rng, 40, 'ru')}\n{notice}\n{made_up.generate_prose(rng, 9)}"
        for notice in notices
    ]
    matches = sorted(scan_licenses(made_up.documents(spark, texts)).collect())
    assert [row[1:4] for row in matches] == [
        (*template[:2], 1.0) for template in COMMON_TEMPLATES
    ]
    for row, text, notice in zip(matches, texts, notices, strict=True):
        assert (
            text[row.span_start : row.span_end]
            == row.matched_text
            == notice.rstrip(".")
        )


def test_partially_matches_edited_notices_without_false_positives(spark):
    mit_text = get_license_text("MIT", "text")
    edited = mit_text.replace(
        "THE AUTHORS OR", "EXAMPLE WIDGETS LIMITED AND ALL ITS"
    ).replace("merge, publish, ", "")
    texts = [
        "\n * ".join(edited.replace('"AS IS"', "“as is”").split(", ")),
        mit_text[: len(mit_text) // 3],
        "Released under the Example License. Licensed under the Apache License, Version 1.1. MIT is a school.",
        "All rights reserved. ALL RIGHTS RESERVED! "
        + "word " * 100_000
        + "Licensed under CC BY-NC-SA 4.0",
        "All rights",
        "reserved",
        *made_up.EDGE_CASE_TEXTS,
    ]
    matches = sorted(
        scan_licenses(
            made_up.documents(spark, texts).orderBy("doc_id").coalesce(1)
        ).collect()
    )
    reserved_match = (3, "LicenseRef-All-Rights-Reserved")
    assert [row[:2] for row in matches] == [
        (0, "MIT"),
        (3, "CC-BY-NC-SA-4.0"),
        reserved_match,
        reserved_match,
    ]
    assert matches[0].coverage == matches[0].matched_words / (
        matches[0].matched_words + 5
    )


def test_detects_exactly_the_expected_licenses_in_sample(spark, sample_dir):
    phrases = {
        "MIT": "MIT License",
        "Apache-2.0": "Apache License",
        "GPL-3.0": "GNU General",
        "CC-BY-NC-4.0": "BY-NC",
    }
    phrases["LicenseRef-All-Rights-Reserved"] = "All rights reserved"
    expected = [
        (doc_id, license_id)
        for doc_id, row in made_up.read_rows(sample_dir, "documents").items()
        for license_id, phrase in phrases.items()
        for _ in range(row["text"].count(phrase))
    ]
    assert sorted(
        row[:2] for row in queries.license_scan(spark, sample_dir).collect()
    ) == sorted(expected)


def test_rejects_template_too_short_to_fingerprint(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(
            made_up.documents(spark, []),
            [LicenseTemplate("MIT", "name", "MIT License")],
        )
