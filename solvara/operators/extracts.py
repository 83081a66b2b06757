"""Validation and parsing of incoming CSV files, given as ``(file_name, line_no, line_text)`` rows.

A file's lowest-numbered line is its header. Fields are split on every comma (quoting is not supported)
and trimmed; column names are matched ignoring ASCII case. Each file is parsed using its own header. Its
lines stay distributed across tasks: only a single row of header metadata is joined to them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solvara.functions.arrays import literal_array
from solvara.functions.cells import (
    ascii_lower,
    count_missing,
    parse_decimal,
    is_blank,
    is_finite,
    parse_ratios,
    trim_whitespace,
)
from solvara.operators.layout import LookupTable, use_all_cores
from solvara.schema import EXTRACT_COLUMNS, N_RATIOS
from solvara.sources.scratch import materialize

_ID_PATTERN = r"\A[0-9]{1,18}\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_FILE_YEAR_PATTERN = r"[0-9](?=year\.csv\z)"


def _split_fields(line_col: str = "line_text") -> Column:
    return F.split(line_col, ",")


def _expected_names() -> Column:
    return literal_array(EXTRACT_COLUMNS, "string")


def parse_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with its ``header_line_no``, column ``names`` and ``n_columns``.

    ``places`` holds the first 1-based position of each of the 66 expected columns, or 0 if it is missing.
    """
    # Aggregating a string per group forces a sort, so first reduce the input with a pushed-down filter.
    first_lines = lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    header_candidates = lines.filter(
        F.col("line_no") <= first_lines.agg(F.max("line_no")).first()[0]
    )
    headers = header_candidates.groupBy("file_name").agg(
        F.min("line_no").alias("header_line_no"),
        F.min_by("line_text", "line_no").alias("header"),
    )
    names = F.transform(
        _split_fields("header"), lambda name: ascii_lower(trim_whitespace(name))
    )
    positions = F.transform(
        _expected_names(), lambda name: F.array_position("names", name).cast("int")
    )
    return (
        headers.withColumn(
            "names", F.when(is_blank(F.col("header")), F.array()).otherwise(names)
        )
        .withColumns({"n_columns": F.size("names"), "places": positions})
        .drop("header")
    )


def _with_header(lines: DataFrame, extra_col: str) -> DataFrame:
    """Join ``header_line_no``, ``n_columns`` and ``extra_col`` from each file's parsed header to its lines."""
    headers = LookupTable(
        parse_headers(lines).select(
            "file_name", "header_line_no", "n_columns", extra_col
        ),
        ["file_name"],
    )
    return headers.join(use_all_cores(lines, ["file_name", "line_no"]))


def check_headers(lines: DataFrame) -> DataFrame:
    """Compare each file's header to the expected schema and count lines that don't match the header's field count."""
    n_commas = F.expr("octet_length(line_text) - octet_length(replace(line_text, ','))")
    n_fields = F.when(~is_blank(F.col("line_text")), n_commas + 1)
    line_counts = lines.groupBy("file_name", n_fields.alias("width")).agg(
        F.count(n_fields).alias("n")
    )
    misplaced = F.filter(
        "places", lambda position, index: (position > 0) & (position != index + 1)
    )
    header_checks = parse_headers(lines).select(
        "file_name",
        "n_columns",
        F.size(F.filter("places", lambda position: position == 0)).alias("n_absent"),
        F.size(
            F.filter("names", lambda name: ~F.array_contains(_expected_names(), name))
        ).alias("n_unknown"),
        F.size(misplaced).alias("n_misplaced"),
        (F.col("names") == _expected_names()).alias("stackable"),
    )
    n_header_lines = (F.col("n_columns") > 0).cast("int")
    return (
        header_checks.join(line_counts, "file_name")
        .groupBy(*header_checks.columns)
        .agg(
            (F.sum("n") - n_header_lines).alias("n_lines"),
            F.sum(
                F.when(F.col("width") != F.col("n_columns"), F.col("n")).otherwise(0)
            ).alias("n_ragged"),
        )
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type (``integer``, ``double`` or ``string``) for each column of each file.

    Uses all lines whose field count matches the header. ``conflict`` flags column names with inconsistent types.
    """
    well_formed = (
        _with_header(lines, "names")
        .withColumn("fields", _split_fields())
        .filter("size(fields) = n_columns")
    )
    # Keep the header line with null values so columns without data are still listed.
    text = F.when(
        F.col("line_no") > F.col("header_line_no"),
        F.nullif(trim_whitespace(F.col("field")), F.lit("")),
    )
    cells = well_formed.select(
        "*", F.posexplode_outer("fields").alias("index", "field")
    ).select(
        "file_name",
        (F.col("index") + 1).alias("position"),
        F.get("names", "index").alias("column_name"),
        text.alias("text"),
    )
    n_values = F.count("text")
    inferred_type = (
        F.when(n_values == 0, "string")
        .when(F.count_if(F.col("text").rlike(_INTEGER_PATTERN)) == n_values, "integer")
        .when(F.count_if(is_finite(parse_decimal(F.col("text")))) == n_values, "double")
        .otherwise("string")
    )
    column_types = materialize(
        cells.groupBy("file_name", "position", "column_name").agg(
            n_values.alias("n_values"), inferred_type.alias("inferred_type")
        )
    )
    conflicts = column_types.groupBy("column_name").agg(
        (F.count_distinct("inferred_type") > 1).alias("conflict")
    )
    return (
        LookupTable(conflicts, ["column_name"])
        .join(column_types)
        .select(*column_types.columns, "conflict")
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse every non-blank data line and set a rejection ``reason`` on those that cannot be loaded.

    The reasons, in order of precedence: ``header`` (no id or class column), ``field_count``, ``id`` and
    ``class``. An invalid ratio becomes a missing value and does not reject the line.
    """

    def get_field(position: Column) -> Column:
        return F.get("fields", position - 1)

    id_position = F.element_at("places", 1)
    class_position = F.element_at("places", -1)
    id_text = trim_whitespace(get_field(id_position))
    class_text = trim_whitespace(get_field(class_position))
    reason = (
        F.when((id_position == 0) | (class_position == 0), "header")
        .when(F.size("fields") != F.col("n_columns"), "field_count")
        .when(~id_text.rlike(_ID_PATTERN), "id")
        .when(~class_text.isin("0", "1"), "class")
    )
    return (
        _with_header(lines, "places")
        .filter(
            (F.col("line_no") > F.col("header_line_no")) & ~is_blank(F.col("line_text"))
        )
        # Use explode instead of a projection so filters on the reason don't re-evaluate the split.
        .withColumn("fields", F.explode(F.array(_split_fields())))
        .select(
            "file_name",
            "line_no",
            "line_text",
            reason.alias("reason"),
            F.regexp_substr("file_name", F.lit(_FILE_YEAR_PATTERN))
            .cast("int")
            .alias("year_no"),
            id_text.try_cast("bigint").alias("id"),
            class_text.try_cast("int").alias("label"),
            parse_ratios(F.transform(F.slice("places", 2, N_RATIOS), get_field)).alias(
                "ratios"
            ),
        )
    )


def get_accepted_rows(validated: DataFrame) -> DataFrame:
    """Return typed rows for the lines that passed validation."""
    return validated.filter(F.col("reason").isNull()).select(
        "file_name", "year_no", "id", "label", "ratios"
    )


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with their file name, line number and reason."""
    return validated.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", "line_text"
    )


def build_file_ledger(
    lines: DataFrame, accepted: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Count loaded, rejected and bankrupt rows, and missing values in loaded rows, for each file in ``lines``."""
    entries = (
        accepted.select("file_name", "label", count_missing("ratios").alias("gaps"))
        .unionByName(rejected.select("file_name", "reason"), allowMissingColumns=True)
        .unionByName(lines.select("file_name"), allowMissingColumns=True)
    )
    return entries.groupBy("file_name").agg(
        F.count("label").alias("n_loaded"),
        F.count("reason").alias("n_rejected"),
        F.count_if(F.col("label") == 1).alias("n_bankrupt"),
        F.coalesce(F.sum("gaps"), F.lit(0)).alias("n_missing_cells"),
    )
