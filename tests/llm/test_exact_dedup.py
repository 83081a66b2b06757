"""Test exact deduplication against a GROUP BY on the full text."""

import pytest
from pyspark.sql import functions as F

from solvara.llm import exact_dedup, queries, queries_sql
from solvara.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    fold_case_and_space,
)
from tests.comparing import get_physical_plan
from tests.llm import made_up


def test_duplicate_groups_match_sql(spark, corpus_dir):
    actual = sorted(queries.exact_dedup(spark, corpus_dir).collect())
    assert actual == made_up.fetch_sorted_rows(
        queries_sql.IDENTICAL_TEXT_GROUPS, corpus_dir
    )


@pytest.mark.parametrize("n_ranges", [1, 20])
def test_keeps_one_row_with_smallest_id_per_normalised_text(spark, n_ranges):
    texts = {5: "A  b", 2: " a B\n", 3: "a c", 4: None, 9: " "}
    rows = [{"doc_id": doc_id, "text": texts[doc_id]} for doc_id in (5, 2, 2, 3, 4, 9)]
    actual = find_exact_duplicates(
        made_up.documents(spark, rows), fold_case_and_space, n_ranges=n_ranges
    ).collect()
    assert sorted(row[:4] for row in actual) == [
        *[(2, 2, 3, False), (2, 2, 3, True), (3, 3, 1, True)],
        *[(4, 4, 2, True), (5, 2, 3, False), (9, 4, 2, False)],
    ]


def test_distinguishes_texts_with_same_prefix_and_hash_collision(spark, monkeypatch):
    real_hash = F.xxhash64
    monkeypatch.setattr(
        F,
        "xxhash64",
        lambda *cols: F.lit(0) if str(cols[0]) == "content" else real_hash(*cols),
    )
    docs = made_up.documents(
        spark, [f"{'the same opening ' * 5}{i % 3}" for i in range(90)]
    )
    assert {row[1:3] for row in find_exact_duplicates(docs).collect()} == {
        (0, 30),
        (1, 30),
        (2, 30),
    }


def test_skewed_duplicates_are_spread_across_partitions_in_one_shuffle(
    spark, monkeypatch
):
    stored_dfs = []
    monkeypatch.setattr(exact_dedup, "store", lambda df: stored_dfs.append(df) or df)
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", "repeat('header ', 9) || if(id % 3 > 0, -1, id) AS text"
    )
    assert find_exact_duplicates(docs, n_ranges=8).filter(
        "kept AND group_size > 1"
    ).first()[:3] == (1, 1, 4000)
    (sorted_runs,) = stored_dfs
    assert sorted_runs.groupBy("range_no").count().agg(F.max("count")).first()[0] < 1500
    plan = get_physical_plan(sorted_runs)
    assert plan.count(") Exchange") == 1 and "Python" not in plan


@pytest.mark.parametrize(
    ("normalise", "keep"), [(None, "largest"), (fold_case_and_space, "smallest")]
)
def test_drop_duplicates_leaves_retained_rows_unchanged(spark, normalise, keep):
    rows = made_up.make_edge_case_rows()
    docs = made_up.documents(spark, [*rows, *rows[:9], {"text": "no id"}]).withColumn(
        "map", F.expr("map(1, lang)")
    )
    retained_ids = {
        row.doc_id
        for row in find_exact_duplicates(docs, normalise, keep).filter("kept").collect()
    }
    expected = {row.doc_id: row for row in docs.collect() if row.doc_id in retained_ids}
    deduped = drop_exact_duplicates(docs, normalise, keep, n_ranges=20)
    assert deduped.dtypes == docs.dtypes
    assert sorted(deduped.collect(), key=lambda row: row.doc_id) == [
        expected[doc_id] for doc_id in sorted(retained_ids)
    ]


def test_drop_duplicates_preserves_null_text_and_breaks_ties_deterministically(spark):
    rows = [{"doc_id": 1, "source": source} for source in "abcd"] + [
        {"doc_id": 2, "text": ""}
    ]
    first, second = (
        drop_exact_duplicates(made_up.documents(spark, data)).collect()
        for data in (rows, rows[::-1])
    )
    assert first == second and [row[:2] for row in first] == [(1, None)]
    assert drop_exact_duplicates(made_up.documents(spark, [])).collect() == []


def test_drop_duplicates_shuffles_texts_once(spark):
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", "string(if(id % 3 > 0, -1, id)) AS text", "id % 7 AS source"
    )
    deduped = drop_exact_duplicates(docs, keep="largest", n_ranges=8)
    assert sorted(row.doc_id for row in deduped.collect()) == [*range(0, 6000, 3), 5999]
    plan = get_physical_plan(deduped)
    assert "ReusedExchange" in plan and "Join" not in plan and "Python" not in plan
