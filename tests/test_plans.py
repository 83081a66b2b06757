"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest

from solvara.models.history import read_history
from solvara.operators import statements
from solvara.plans import evaluation, features, ingest, profiling
from solvara.sources.tables import read_table
from tests.comparing import get_physical_plan


@pytest.fixture(autouse=True)
def many_splits(monkeypatch):
    """Plan queries as if the table already had enough input splits to use every core."""
    monkeypatch.setattr(statements, "use_all_cores", lambda scan, keys: scan)


def get_scanned_columns(plan):
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("analysis", "columns"),
    [
        (profiling.class_balance, {"class"}),
        (features.fold_assignment, {"year_no", "id", "class"}),
        (evaluation.roc_auc, {"model_name", "score", "label"}),
    ],
)
def test_unused_columns_are_pruned(spark, tiny_dir, analysis, columns):
    assert get_scanned_columns(get_physical_plan(analysis(spark, tiny_dir))) == columns


@pytest.mark.parametrize(
    ("analysis", "count"),
    [
        (ingest.clean_ratios, 0),
        (ingest.clean_ratios_literal, 0),
        (profiling.ratio_summary_by_class, 1),
        (features.assemble_complete_vectors, 1),
        (evaluation.classification_metrics, 1),
        (ingest.attach_outcomes, 2),
    ],
)
def test_no_extra_shuffles_or_python_udfs(spark, tiny_dir, analysis, count):
    plan = get_physical_plan(analysis(spark, tiny_dir))
    assert count_shuffles(plan) == count and "Python" not in plan


def test_deduplicates_before_shuffle_and_parses_values_once(spark, tiny_dir):
    plan = get_physical_plan(
        statements.get_labelled_statements(
            read_table(spark, tiny_dir, "yearly_ratios"), ["attr2"]
        )
    )
    assert "partial_first" in plan and "In(class, [0,1])" in plan
    assert plan.count("RLIKE") == 1
    assert get_scanned_columns(plan) == {"year_no", "id", "sector_id", "class", "attr2"}


def test_minority_class_scan_uses_predicate_pushdown_and_column_pruning(
    spark, tiny_dir
):
    plan = get_physical_plan(read_history(spark, tiny_dir).scaled().filter("label = 1"))
    assert "EqualTo(label,1)" in plan and get_scanned_columns(plan) == {
        "year_no",
        "id",
        "label",
        "ratios",
    }


def test_roc_curve_windows_are_partitioned_by_score_range(spark, tiny_dir):
    windows = re.findall(
        r"windowspecdefinition\((.*?)score#\d+ ASC",
        get_physical_plan(evaluation.roc_curve(spark, tiny_dir)),
    )
    assert windows and all("range_no" in partition_spec for partition_spec in windows)


def test_watchlist_applies_window_group_limit_before_shuffle(spark, tiny_dir):
    assert "row_number(), 20, Partial" in get_physical_plan(
        evaluation.sector_watchlist(spark, tiny_dir)
    )
