"""Test the corpus pipeline end to end, and each operator on edge-case inputs."""

import random

import pytest

import corpus_pipeline
from solvara.llm import stages
from solvara.llm.backoff_automaton import score_documents
from solvara.llm.corpus import DOCUMENT_COLUMNS
from solvara.llm.language_id import identify_languages, build_language_profiles
from solvara.llm.licenses import scan_licenses
from solvara.llm.line_templates import drop_recurring_lines
from solvara.llm.quality_rules import clean_lines
from solvara.llm.simhash import near_duplicates
from solvara.sources.scratch import store
from tests.llm import made_up

PER_DOCUMENT_STEPS = {
    "line_dedup": drop_recurring_lines,
    "language_id": lambda df: identify_languages(df, build_language_profiles(df)),
    "quality_rules": clean_lines,
    "lm_scoring": lambda df: score_documents(df, held_out=df["n_chars"] > 0),
    "license_scan": scan_licenses,
    "simhash_dedup": near_duplicates,
    "mixing": lambda df: stages.mix_languages(
        df, df.selectExpr("doc_id", "1 AS quality", "0 AS toxic")
    ),
}


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    rows = made_up.make_edge_case_rows()
    valid_rows = rows[:90]
    longest_doc = max(rows, key=lambda row: len(row["text"] or ""))
    # Synthetic garbled text that the filtering stage should drop.
    garbled_doc = {
        "doc_id": 5000,
        "text": made_up.generate_prose(rng, 90).replace(" ", "$$$ "),
        "lang": "en",
    }
    near_duplicate = longest_doc | {
        "doc_id": 5001,
        "text": longest_doc["text"] + " An end.",
    }
    labels = [
        {"doc_id": row["doc_id"], "quality": 1, "toxic": 0} for row in valid_rows[:70]
    ]
    data_dir = made_up.write_corpus(tmp_path, [], labels)
    df = made_up.documents(
        spark,
        [
            *rows,
            *valid_rows[:5],
            garbled_doc,
            near_duplicate,
            valid_rows[7] | {"doc_id": None},
        ],
    )
    original = {tuple(row) for row in df.select(*DOCUMENT_COLUMNS).collect()}
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        df = store(stage(spark, df, data_dir))
        stage_outputs.append(df.collect())
    filtered, exact_deduped, near_deduped, mixed, packed = stage_outputs

    assert (
        original > set(filtered) > set(exact_deduped) > set(near_deduped) > set(mixed)
    )
    assert {row["doc_id"] for row in valid_rows} <= {row.doc_id for row in filtered} - {
        garbled_doc["doc_id"]
    }
    assert garbled_doc["doc_id"] not in {row.doc_id for row in filtered}
    assert sorted(row.text for row in exact_deduped) == sorted(
        {row.text for row in filtered}
    )
    assert sum(row.text.startswith(longest_doc["text"]) for row in near_deduped) == 1
    assert sorted(row.doc_id for row in packed if row.piece == 0) == sorted(
        row.doc_id for row in mixed
    )


def test_empty_corpus_returns_no_rows_with_expected_columns(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, made_up.write_corpus(tmp_path, [], []))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert packed_df.collect() == []


@pytest.mark.parametrize("name", list(PER_DOCUMENT_STEPS)[:5])
def test_empty_input_returns_no_rows(spark, name):
    assert PER_DOCUMENT_STEPS[name](made_up.documents(spark, [])).collect() == []


@pytest.mark.parametrize("name", PER_DOCUMENT_STEPS)
def test_preserves_duplicate_rows_and_drops_null_ids(spark, name):
    rows = [
        {"doc_id": doc_id, "text": "All rights reserved.", "lang": "en"}
        for doc_id in (7, 7, 7, None)
    ]
    first, *rest = PER_DOCUMENT_STEPS[name](made_up.documents(spark, rows)).collect()
    assert first.doc_id == 7 and rest == [first, first]
