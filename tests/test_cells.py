"""Test parsing ratios from strings. The malformed values are synthetic test data."""

import itertools

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from solvara.functions.cells import parse_ratios, parse_ratios_literally
from solvara.sources.tables import create_small_dataframe
from tests import made_up, plain


def parse(spark, values, parser=parse_ratios):
    return (
        create_small_dataframe(spark, [(values,)], "cells ARRAY<STRING>")
        .select(parser(F.col("cells")))
        .first()[0]
    )


def test_parses_edge_case_numbers_and_returns_null_for_missing_or_malformed(spark):
    assert parse(spark, made_up.EDGE_CASE_NUMBERS) == [
        float(value) for value in made_up.EDGE_CASE_NUMBERS
    ]
    assert set(
        parse(spark, made_up.MISSING_VALUE_TEXTS + made_up.MALFORMED_NUMBERS)
    ) == {None}


def test_all_short_strings_match_reference_parser(spark):
    values = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product("01.e+- \nf\0", repeat=length)
    ]
    assert parse(spark, values) == [plain.parse_ratio(value) for value in values]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.floats().map(repr) | st.text("0123456789.eE+-xpdf \t", max_size=12),
        min_size=50,
        max_size=50,
    )
)
def test_random_strings_match_reference_parser(spark, values):
    assert parse(spark, values) == [plain.parse_ratio(value) for value in values]


def test_literal_parser_preserves_non_sentinel_zeros(spark):
    values = ["0", "?", "0.0", " 0", "1e39", "1e-50", "0.5", "NaN"]
    assert parse(spark, values, parse_ratios_literally) == [
        None,
        None,
        0.0,
        0.0,
        None,
        0.0,
        0.5,
        None,
    ]
