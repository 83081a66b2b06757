"""Exploratory analysis of yearly extracts: missing values, class balance and ratio distributions of bankrupt firms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvara.functions.cells import ratio_name
from solvara.operators.classes import compute_class_distribution
from solvara.operators.density import estimate_density_curves
from solvara.operators.histograms import compute_adaptive_histograms
from solvara.operators.moments import (
    Moments,
    fill_missing,
    compute_moments_by_group,
    merge_moments,
)
from solvara.operators.statements import (
    clean_extracts,
    name_ratios,
    explode_non_null_ratios,
    ratio_columns,
    materialize_sorted_by_label,
)
from solvara.schema import EXTRACT_COLUMNS, NAMED_RATIOS, RATIOS
from solvara.sources.scratch import materialize
from solvara.sources.tables import create_small_dataframe
from solvara.sources.versions import publish_all
from solvara.sources.yearly_csv import read_yearly_csv

# This ratio is missing so often that mean imputation would dominate its values.
SPARSE_RATIO = "attr37"


def explore(
    spark: SparkSession, input_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Profile a directory of yearly CSV extracts, publish four tables to ``output_dir`` and return them.

    * ``report``: long-format missing counts per column (section ``missing``), row counts per
      class (``class``) and density curves of the named ratios for bankrupt firms (``density``)
    * ``filled``: the mean-imputed rows, without ``id`` and the sparse ratio
    * ``class_shares``: the count and percentage of each class
    * ``histograms``: the density histograms corresponding to the curves
    """
    statements = materialize_sorted_by_label(
        clean_extracts(read_yearly_csv(spark, input_dir))
    )
    moments, missing_counts = _profile_missing_values(statements)
    imputed = statements.withColumn(
        "ratios", fill_missing("ratios", moments.known_means)
    )
    bankrupt = imputed.filter(F.col("label") == 1).select(
        F.array(*ratio_columns(NAMED_RATIOS)).alias("ratios")
    )
    ratio_values = materialize(explode_non_null_ratios(bankrupt))
    class_distribution = materialize(compute_class_distribution(statements))
    selected_ratios = [name for name in RATIOS if name != SPARSE_RATIO]
    tables = {
        "report": _build_report(
            missing_counts,
            class_distribution,
            estimate_density_curves(ratio_values, ["position"]),
        ),
        "filled": imputed.select(
            "year_no", *ratio_columns(selected_ratios), F.col("label").alias("class")
        ),
        "class_shares": class_distribution,
        "histograms": name_ratios(
            compute_adaptive_histograms(ratio_values), NAMED_RATIOS
        ),
    }
    return publish_all(spark, tables, output_dir)


def _profile_missing_values(statements: DataFrame) -> tuple[Moments, DataFrame]:
    """Compute the ratio moments and per-column missing counts in a single pass."""
    flagged = statements.selectExpr(
        "id IS NULL AS no_id", "label IS NULL AS no_class", "ratios"
    )
    groups = compute_moments_by_group(flagged, ["no_id", "no_class"])
    n_null_ids, n_null_labels = (
        sum(group.n_rows for flags, group in groups.items() if flags[i])
        for i in range(2)
    )
    moments = merge_moments(groups.values())
    counts = zip(EXTRACT_COLUMNS, [n_null_ids, *moments.n_missing, n_null_labels])
    return moments, create_small_dataframe(
        statements.sparkSession, counts, "name STRING, n_rows BIGINT"
    )


def _build_report(
    missing_counts: DataFrame, class_counts: DataFrame, curves: DataFrame
) -> DataFrame:
    def to_section(section: str, df: DataFrame, name_col: str) -> DataFrame:
        return df.select(
            F.lit(section).alias("section"),
            F.col(name_col).cast("string").alias("name"),
            F.lit(0).alias("point"),
            F.lit(None).cast("double").alias("x"),
            F.col("n_rows").cast("double").alias("value"),
        )

    densities = curves.select(
        F.lit("density"), ratio_name("position", NAMED_RATIOS), "point", "x", "density"
    )
    return (
        to_section("missing", missing_counts, "name")
        .union(to_section("class", class_counts, "label"))
        .union(densities)
    )
