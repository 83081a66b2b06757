"""Streaming jobs match batch results regardless of arrival order and across crash recovery."""

import re
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from solvara.functions.metrics import confusion_counts, rates
from solvara.jobs.scoring import fit_and_save_linear_model
from solvara.operators.filings import deduplicate_filings, get_latest_filings
from solvara.operators.moments import compute_moments
from solvara.operators.score_log import filter_labelled_scores
from solvara.operators.statements import get_labelled_statements
from solvara.schema import RATIOS
from solvara.sources import batches
from solvara.sources.batches import BatchedTables
from solvara.sources.tables import read_table
from solvara.streaming import extracts, filings, scores
from solvara.streaming.runner import RunOptions, deduplicate_stream, read_file_stream
from tests import made_up, plain
from tests.comparing import assert_same_rows, get_physical_plan


def remove_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash just after the last batch was written."""
    commits_dir = output_dir / "progress" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def replay(spark, awkward_dir, tmp_path):
    """Run a job on the edge-case tables in two deliveries with a crash in between, and return its output path."""

    def run(start_job, tables, *job_args):
        output_dir = tmp_path / "output"
        for delivery in range(2):
            for name in tables:
                (tmp_path / name).mkdir(exist_ok=True)
                arrow_table = made_up.make_arrow_table(
                    name, plain.read_rows(awkward_dir, name)[delivery::2]
                )
                pq.write_table(arrow_table, tmp_path / name / f"{delivery}.parquet")
            streams = [
                read_file_stream(spark, str(tmp_path / name), name) for name in tables
            ]
            start_job(
                *streams, *job_args, str(output_dir), RunOptions(state_partitions=2)
            ).awaitTermination()
            remove_last_commit(output_dir)
        return str(output_dir)

    return run


def test_each_filing_is_cleaned_exactly_once(spark, awkward_dir, replay):
    rows = sorted(
        filings.read_cleaned(
            spark, replay(filings.start_cleaning, ["filings"])
        ).collect()
    )
    for row, raw in zip(rows, plain.filings(awkward_dir).rows, strict=True):
        assert row.filing_id == raw["filing_id"] and row.ratios == [
            plain.parse_ratio(raw[name]) for name in RATIOS
        ]
        assert row.late == (
            raw["filed_at"]
            and raw["received_at"] - raw["filed_at"] > timedelta(hours=24)
        )


def test_deduplication_filters_duplicate_ids_before_shuffle(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "if(id % 1000 = 0, id, -1) AS filing_id", "'cells' AS content"
    )
    deduplicated_df = deduplicate_stream(skewed_df, "filing_id")
    operators = re.findall(
        r"^\(\d+\) (\w+)", get_physical_plan(deduplicated_df), re.MULTILINE
    )
    assert (
        operators.index("ArrowEvalPython")
        < operators.index("Filter")
        < operators.index("Exchange")
    )
    assert sorted(row.filing_id for row in deduplicated_df.collect()) == [
        -1,
        *range(0, 30_000, 1000),
    ]


def test_upsert_keeps_latest_filing_per_statement(spark, awkward_dir, replay):
    upserted_df = filings.read_upserted(
        spark, replay(filings.start_upserting, ["filings"])
    )
    batch_df = get_latest_filings(
        deduplicate_filings(read_table(spark, awkward_dir, "filings")),
        F.expr("count(*) n_filings"),
    )
    assert_same_rows(
        upserted_df.collect(), batch_df.select(*upserted_df.columns).collect()
    )


def test_monitor_compares_monthly_means_with_baseline(spark, awkward_dir, replay):
    baseline = compute_moments(
        get_labelled_statements(read_table(spark, awkward_dir, "yearly_ratios"))
    )
    rows = filings.read_monitor(
        spark, replay(filings.start_monitoring, ["filings"], baseline)
    ).collect()
    reference_filings = plain.filings(awkward_dir)
    baseline_ratios = plain.statements(awkward_dir).ratios
    months = np.array(
        [
            filed_at and filed_at.date().replace(day=1)
            for filed_at in reference_filings["filed_at"]
        ]
    )
    assert len(rows) == 2 * len(RATIOS)
    for row in rows:
        idx = RATIOS.index(row.attr)
        values = reference_filings.ratios[months == row.month, idx]
        assert row[2:5] == pytest.approx(
            (len(values), np.isnan(values).sum(), np.nanmean(values))
        )
        if row.attr == "attr5":
            assert row.shift is None
        else:
            assert row.mean == pytest.approx(
                np.nanmean(baseline_ratios[:, idx])
                + row.shift * baseline.deviations[idx]
            )


def test_filings_are_scored_with_saved_model(spark, awkward_dir, replay, tmp_path):
    assert fit_and_save_linear_model(
        read_table(spark, awkward_dir, "yearly_ratios"), f"{tmp_path}/model"
    )
    rows = sorted(
        filings.read_scores(
            spark, replay(filings.start_scoring, ["filings"], f"{tmp_path}/model")
        ).collect()
    )
    history = plain.statements(awkward_dir)
    intercept, *weights = plain.fit_logistic(
        plain.scaled(history.ratios), history["class"]
    )
    log_odds = (
        intercept
        + plain.scaled(plain.filings(awkward_dir).ratios, history.ratios) @ weights
    )
    assert [row.probability for row in rows] == pytest.approx(
        1 / (1 + np.exp(-log_odds)), abs=1e-6
    )


def test_filings_join_outcomes_regardless_of_arrival_order(spark, awkward_dir, replay):
    output_dir = replay(filings.start_matching, ["filings", "outcomes"])
    stored_count = (
        BatchedTables(spark, f"{output_dir}/table")
        .read("arrivals")
        .agg(F.count("filing_id"))
        .first()[0]
    )
    assert stored_count == len(plain.filings(awkward_dir).rows)
    actual = filings.read_matches(spark, output_dir).collect()
    expected = {
        (
            filing["filing_id"],
            outcome["outcome_id"],
            filing["year_no"],
            filing["id"],
            outcome["class"],
        )
        for filing in plain.filings(awkward_dir).rows
        for outcome in plain.read_rows(awkward_dir, "outcomes")
        if (filing["year_no"], filing["id"]) == (outcome["year_no"], outcome["id"])
        and outcome["class"] in (0, 1)
        and abs(outcome["reported_at"] - filing["received_at"]) <= timedelta(days=180)
    }
    assert sorted(actual) == sorted(expected)


def test_late_scores_are_counted_by_event_date(spark, awkward_dir, replay):
    actual_df = scores.read_daily_confusion(
        spark, replay(scores.start_daily_confusion, ["score_log"])
    )
    scores_df = filter_labelled_scores(
        read_table(spark, awkward_dir, "score_log")
    ).filter("scored_at IS NOT NULL")
    batch_df = scores_df.groupBy(F.to_date("scored_at"), "model_name").agg(
        *confusion_counts()
    )
    assert_same_rows(
        actual_df.collect(),
        batch_df.select("*", *rates("precision", "recall")).collect(),
    )


def test_running_auc_approximates_exact_auc(spark, awkward_dir, replay):
    actual = scores.read_running_auc(
        spark, replay(scores.start_running_auc, ["score_log"])
    ).collect()
    assert {row[0]: row[1:] for row in actual} == {
        name: pytest.approx(
            (labels.sum(), len(labels) - labels.sum(), plain.auc(values, labels)),
            abs=0.005,
        )
        for name, (values, labels) in plain.read_scores_by_model(awkward_dir).items()
    }


def test_redelivered_file_is_loaded_exactly_once(spark, tmp_path):
    # The rows with an invalid id or class are synthetic.
    files = {
        "a-1year.csv": "id,attr1,class\n1,2.5,1\n2,?,0\nx,1,0\n",
        "b.csv": "class,id\n7,1\n",
        "c.csv": "id\n",
    }
    for delivery, names in enumerate([["a-1year.csv"], list(files)]):
        landing_dir = tmp_path / "landing" / str(delivery)
        landing_dir.mkdir(parents=True)
        for name in names:
            (landing_dir / name).write_text(files[name])
        extracts.start_loading(
            spark, str(landing_dir.parent), f"{tmp_path}/output"
        ).awaitTermination()
        remove_last_commit(tmp_path / "output")
    ledger, statements, quarantine = (
        sorted(extracts.read_loaded(spark, f"{tmp_path}/output", table).collect())
        for table in ("ledger", "statements", "quarantine")
    )
    assert ledger == [
        ("a-1year.csv", 2, 1, 1, 127),
        ("b.csv", 0, 1, 0, 0),
        ("c.csv", 0, 0, 0, 0),
    ]
    assert [row[1:4] for row in statements] == [(1, 1, 1), (1, 2, 0)]
    assert [row[:3] for row in quarantine] == [
        ("a-1year.csv", 4, "id"),
        ("b.csv", 2, "class"),
    ]


def test_part_files_discovered_across_batches_load_as_one_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "GATHER_EVERY", 2)
    parts_dir = tmp_path / "landing" / "file_name=big [1]+%41-2year.csv"
    parts_dir.mkdir(parents=True)
    # The row with an invalid id is synthetic.
    for name, text in {
        "part-8": "id,class\n1,0\n",
        "part-9": "2,1\n",
        "part-10": "3,0\nx,0\n",
    }.items():
        (parts_dir / name).write_text(text)
    for name in ("a.csv", "b.csv"):
        (parts_dir.parent / name).write_text("id,class\n1,1\n")
    extracts.start_loading(
        spark, str(parts_dir.parent), f"{tmp_path}/output", files_per_batch=1
    ).awaitTermination()
    ledger, quarantine = (
        extracts.read_loaded(spark, f"{tmp_path}/output", name)
        for name in ("ledger", "quarantine")
    )
    name = parts_dir.name.removeprefix("file_name=")
    assert sorted(row[:4] for row in ledger.collect()) == [
        ("a.csv", 1, 0, 1),
        ("b.csv", 1, 0, 1),
        (name, 3, 1, 1),
    ]
    assert quarantine.collect() == [(name, 5, "id", "x,0")]
    assert len({path.rpartition("/")[0] for path in ledger.inputFiles()}) == 2


def test_starting_job_preserves_session_config(spark, tmp_path):
    keys = [
        "spark.sql.shuffle.partitions",
        "spark.sql.streaming.stateStore.providerClass",
    ]
    original_values = list(map(spark.conf.get, keys))
    (tmp_path / "feed").mkdir()
    stream_df = read_file_stream(spark, f"{tmp_path}/feed", "filings")
    filings.start_cleaning(
        stream_df, f"{tmp_path}/output", RunOptions(state_partitions=1)
    ).awaitTermination()
    assert list(map(spark.conf.get, keys)) == original_values


def test_job_with_trigger_interval_processes_new_files(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    stream_df = read_file_stream(spark, f"{tmp_path}/feed", "score_log")
    output_dir = f"{tmp_path}/output"
    query = scores.start_running_auc(
        stream_df, output_dir, RunOptions("100 milliseconds", state_partitions=1)
    )
    try:
        for label, expected in [(0, ("m", 0, 1, None)), (1, ("m", 1, 1, 1.0))]:
            row = {
                "score_id": label,
                "model_name": "m",
                "score": float(label),
                "label": label,
            }
            pq.write_table(
                made_up.make_arrow_table("score_log", [row]), tmp_path / "arriving"
            )
            (tmp_path / "arriving").rename(tmp_path / "feed" / f"{label}.parquet")
            # The first call may return based on a directory listing that started before the file arrived.
            for _ in range(2):
                query.processAllAvailable()
            assert scores.read_running_auc(spark, output_dir).collect() == [expected]
    finally:
        query.stop()
