"""Test that packed binary columns exactly match array columns at every preprocessing step."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from solvara.functions import cells
from solvara.functions.arrays import is_packed, pack, to_matrix, to_packed, unpack
from solvara.models.history import read_history
from solvara.operators.filings import (
    extracts_to_versions,
    filings_to_versions,
    merge_versions,
)
from solvara.operators.oversampling import balance_classes
from solvara.operators.statements import get_distinct_statements, get_packed_statements
from solvara.plans import explanation
from solvara.sources.tables import read_table, create_small_dataframe

# Synthetic inputs: all short strings over a set of numeric-literal characters, plus parsing edge cases.
NUMERIC_STRING_CASES = [
    *(
        "".join(chars)
        for length in range(5)
        for chars in itertools.product("01.e+- ", repeat=length)
    ),
    *(
        None,
        "?",
        "NaN",
        "inf",
        "1f",
        "0x1p3",
        "1,5",
        "١",
        "1\x00",
        "\x1f1",
        "1\xa0",
        "\t\x0b\x0c1E2\r\n",
    ),
    *(
        "1e999",
        "-1e999",
        "1e-999",
        "4.9e-324",
        "1e39",
        "1e-46",
        "1e-45",
        "1e99999999999999999999",
        "0e99999999999",
    ),
    *(
        "9007199254740993",
        "1.00000005960464477539062500001",
        "0." + "123456789" * 50,
        "1.7976931348623158e308",
    ),
]


@pytest.fixture(scope="module")
def texts(spark):
    return create_small_dataframe(
        spark, [(NUMERIC_STRING_CASES,)], "cells ARRAY<STRING>"
    )


def test_arrow_ratio_parsing_matches_spark(texts):
    expected = np.array(
        texts.select(cells.parse_ratios(F.col("cells"))).first()[0], float
    )
    np.testing.assert_array_equal(
        cells.read_ratios(pa.array(NUMERIC_STRING_CASES)), expected
    )


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()], ids=str)
def test_to_matrix_handles_sliced_packed_column(kind):
    matrix = np.arange(15.0).reshape(5, 3)
    assert to_matrix(to_packed(matrix).cast(kind)[1:4]).tolist() == matrix[1:4].tolist()


def test_packed_statements_match_distinct_statements(spark, awkward_dir):
    extracts_df = read_table(spark, awkward_dir, "yearly_ratios")
    expected_df = get_distinct_statements(extracts_df).select(
        "year_no", "id", "label", pack("ratios")
    )
    assert sorted(get_packed_statements(extracts_df).collect()) == sorted(
        expected_df.collect()
    )


def test_scaling_and_balancing_match_for_packed_and_array_columns(spark, awkward_dir):
    history = read_history(spark, awkward_dir)
    packed_df = history.statements.withColumn(
        "features", pack("ratios", history.scaling.scale_matrix)
    )
    balanced_dfs = [
        balance_classes(df, history.class_sizes) for df in (packed_df, history.scaled())
    ]
    assert [is_packed(df, "features") for df in balanced_dfs] == [True, False]
    sort_keys = [(name, "ascending") for name in ("year_no", "id", "copy_no")]
    actual, expected = (df.toArrow().sort_by(sort_keys) for df in balanced_dfs)
    assert actual.drop("features").to_pylist() == expected.drop("features").to_pylist()
    assert (
        to_matrix(actual["features"]).tolist()
        == to_matrix(expected["features"]).tolist()
    )


def test_tree_rules_use_packed_columns_and_match_array_results(
    spark, awkward_dir, monkeypatch
):
    tree_rules = explanation.tree_rules
    monkeypatch.setattr(explanation, "tree_rules", lambda history: history)
    packed_history = explanation.decision_tree_rules(spark, awkward_dir)
    assert is_packed(packed_history.statements, "ratios")
    assert (
        tree_rules(packed_history).collect()
        == tree_rules(read_history(spark, awkward_dir)).collect()
    )


def test_merge_versions_matches_for_packed_and_array_columns(spark, awkward_dir):
    extracts_df, filings_df = (
        read_table(spark, awkward_dir, name) for name in ("yearly_ratios", "filings")
    )
    expected_df = merge_versions(
        extracts_to_versions(extracts_df).union(filings_to_versions(filings_df))
    )
    packed_df = merge_versions(
        extracts_to_versions(extracts_df, packed=True).union(
            filings_to_versions(filings_df, packed=True)
        )
    )
    assert is_packed(packed_df, "ratios")
    actual_df = packed_df.withColumn("ratios", unpack("ratios"))
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())
