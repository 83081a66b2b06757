"""Tests for storage failure recovery, idempotent reruns and file round trips."""

import gzip

import pytest
from pyspark.sql import functions as F

from solvara.jobs.loading import load_folder, load_lines
from solvara.jobs.merging import merge_into_history, read_merged
from solvara.jobs.screening import screen
from solvara.plans import ingest_sql
from solvara.schema import EXTRACT_COLUMNS
from solvara.sources import upserts
from solvara.sources.files import list_names
from solvara.sources.scratch import materialize, new_run_dir, get_scratch_dir
from solvara.sources.tables import read_table, create_small_dataframe
from solvara.sources.text_lines import read_lines
from solvara.sources.upserts import UpsertTable
from solvara.sources.versions import publish, read_published
from tests.comparing import SPARK_EXCEPTIONS, assert_matches_sql, assert_same_rows

HEADER = ",".join(name.capitalize() for name in EXTRACT_COLUMNS)


def make_csv_line(row_id):
    return ",".join([str(row_id), *["0.5"] * 64, "1"])


def test_run_dirs_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or ""
    )
    assert checkpoint_dir in new_run_dir(spark, "test") != new_run_dir(spark, "test")


def test_materialize_writes_files_without_caching(spark):
    def get_cached_rdd_ids():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    scratch_dir = get_scratch_dir(spark)
    cached_before = get_cached_rdd_ids()
    names_before = set(list_names(spark, scratch_dir))
    df = materialize(spark.range(50))
    assert df.count() == 50
    assert (
        get_cached_rdd_ids() <= cached_before
        and set(list_names(spark, scratch_dir)) - names_before
    )


def test_failed_write_preserves_previous_version(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        read_published(spark, path)
    publish(spark.range(3), path)
    with pytest.raises(SPARK_EXCEPTIONS):
        publish(
            spark.range(100).selectExpr("if(id = 99, raise_error('stop'), id) AS id"),
            path,
        )
    assert read_published(spark, path).count() == 3
    assert (
        publish(spark.range(0), path).collect()
        == read_published(spark, path).collect()
        == []
    )


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_upserts_ignore_replays_and_survive_compaction(
    spark, tmp_path, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(upserts, "BROADCAST_KEYS", broadcast_keys)

    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    table = UpsertTable(spark, str(tmp_path), ["key"], sum_by_key, compact_after=2)
    table.create(create_small_dataframe(spark, [(0, 10), (9, 10)], "key INT, n BIGINT"))
    for batch_id in (0, 0, 1, 0, 2, 2):
        table.upsert(
            create_small_dataframe(spark, [(0, 1), (batch_id, 1)], "key INT, n BIGINT"),
            batch_id,
        )
    assert dict(table.read().collect()) == {0: 14, 1: 1, 2: 1, 9: 10}


def test_filing_merge_is_independent_of_batching_and_recovers_from_failure(
    spark, awkward_dir, tmp_path
):
    extracts_df, filings_df = (
        read_table(spark, awkward_dir, name) for name in ("yearly_ratios", "filings")
    )
    rows_before_failure = merge_into_history(
        extracts_df, filings_df.filter("filing_id >= 40"), str(tmp_path)
    ).collect()
    failing_df = filings_df.withColumn(
        "id", F.expr("if(filing_id = 3, raise_error('stop'), id)")
    )
    with pytest.raises(SPARK_EXCEPTIONS):
        merge_into_history(extracts_df, failing_df, str(tmp_path))
    assert_same_rows(read_merged(spark, str(tmp_path)).collect(), rows_before_failure)
    merged_df = merge_into_history(
        extracts_df, filings_df.filter("filing_id < 50"), str(tmp_path)
    )
    assert_matches_sql(merged_df, ingest_sql.MERGED_STATEMENTS, awkward_dir)


def test_reload_overwrites_table_and_quarantine(spark, awkward_dir, tmp_path):
    for _ in range(2):
        load_lines(read_table(spark, awkward_dir, "extract_lines"), str(tmp_path))
    assert_matches_sql(
        read_published(spark, f"{tmp_path}/statements"),
        ingest_sql.LOADED_ROWS,
        awkward_dir,
    )
    assert_matches_sql(
        read_published(spark, f"{tmp_path}/quarantine"),
        ingest_sql.QUARANTINED_LINES,
        awkward_dir,
    )
    assert list(tmp_path.glob("statements/*/year_no=1"))


def test_load_folder_uses_per_file_headers(spark, tmp_path):
    (tmp_path / "in").mkdir()
    # The line with class 3 is synthetic test data.
    (tmp_path / "in/a b+%20-2year.csv").write_text(
        "class,Attr2,ID\r\n1,2.5,7\r\n\r\n3,1,8\r\n"
    )
    (tmp_path / "in/other.csv").write_text(f"{HEADER}\n{make_csv_line(1)}")
    rows = sorted(load_folder(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect())
    assert rows == [
        ("a b+%20-2year.csv", 2, 7, 1, [None, 2.5, *[None] * 62]),
        ("other.csv", None, 1, 1, [0.5] * 64),
    ]
    assert read_published(spark, f"{tmp_path}/out/quarantine").collect() == [
        ("a b+%20-2year.csv", 4, "class", "3,1,8")
    ]


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    (tmp_path / "long.txt").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 3001))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    rows = read_lines(session, str(tmp_path)).collect()
    assert sorted(row[1:] for row in rows) == [
        (line_no, str(line_no)) for line_no in range(1, 3001)
    ]


def test_screening_publishes_only_selected_ratios(spark, awkward_dir, tmp_path):
    extracts_df = read_table(spark, awkward_dir, "yearly_ratios")
    selected_ratios = [
        row.attr
        for row in screen(extracts_df, str(tmp_path)).collect()
        if row.verdict == "keep"
    ]
    screened_df = read_published(spark, f"{tmp_path}/screened")
    assert (
        screened_df.columns == ["year_no", "id", *selected_ratios, "class"]
        and "attr5" not in selected_ratios
    )
    assert screened_df.count() == extracts_df.count()
