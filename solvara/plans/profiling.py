"""Profiling of the yearly extracts: missing values, class balance and distributions. Duplicate rows are counted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvara.jobs.screening import screen
from solvara.operators.classes import (
    compute_bankruptcy_rates,
    compute_class_distribution,
    with_sector_name,
)
from solvara.operators.density import estimate_density_curves
from solvara.operators.histograms import (
    compute_adaptive_histograms,
    approximate_quantiles,
    compute_histograms_by_class,
    compute_population_stability,
)
from solvara.operators.missing import count_missing_by_cause, count_missing_by_group
from solvara.operators.moments import fill_missing, compute_moments, summarise_ratios
from solvara.operators.statements import (
    clean_extracts,
    has_outcome,
    get_labelled_keys,
    name_ratios,
    explode_non_null_ratios,
    explode_ratios,
)
from solvara.schema import NAMED_RATIOS
from solvara.sources.scratch import materialize, new_run_dir
from solvara.sources.tables import read_table

# Upper limit of the density axis in the charts of the named ratios.
DISPLAY_CAPS = {"attr1": 0.2, "attr3": 0.25, "attr10": 0.15}


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ratio's missing values by cause: unknown, unparseable, or a zero treated as missing."""
    return count_missing_by_cause(read_table(spark, data_dir, "yearly_ratios"))


def missing_by_year_and_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ratio's missing values by year and class to show patterns that mean imputation would hide."""
    return count_missing_by_group(
        _read_labelled_rows(spark, data_dir), "year_no", "label"
    )


def screen_columns(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find the ratios that are empty, constant or too sparse, and write the table without them."""
    return screen(
        read_table(spark, data_dir, "yearly_ratios"),
        work_dir or new_run_dir(spark, "screening"),
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, percentage and rank of each class, including invalid class codes."""
    return compute_class_distribution(
        read_table(spark, data_dir, "yearly_ratios").select(
            F.col("class").alias("label")
        )
    )


def class_balance_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sector's yearly bankruptcy rate with that year's overall rate, over distinct statements."""
    statements = get_labelled_keys(
        read_table(spark, data_dir, "yearly_ratios"), "sector_id"
    )
    return with_sector_name(
        compute_bankruptcy_rates(statements), read_table(spark, data_dir, "sectors")
    )


def ratio_summary_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and range of each ratio's non-null values by class."""
    return name_ratios(
        summarise_ratios(_read_labelled_rows(spark, data_dir), ["label"])
    ).drop("n_rows")


def ratio_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each ratio's median, quartiles and tail quantiles by class, since outliers dominate its mean."""
    return name_ratios(
        approximate_quantiles(
            explode_non_null_ratios(_read_labelled_rows(spark, data_dir), "label")
        )
    )


def yearly_ratio_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each ratio's population stability per year against all years combined, including missing values."""
    ratios_df = materialize(
        clean_extracts(read_table(spark, data_dir, "yearly_ratios")).select(
            "year_no", "ratios"
        )
    )
    return name_ratios(
        compute_population_stability(explode_ratios(ratios_df, "year_no"), "year_no")
    )


def bankrupt_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density histograms of the four named, mean-imputed ratios for bankrupt firms."""
    bankrupt_values = _read_imputed_named_values(spark, data_dir).filter(
        F.col("label") == 1
    )
    return name_ratios(compute_adaptive_histograms(bankrupt_values), NAMED_RATIOS)


def class_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ratio's per-class histograms on shared bins to compare bankrupt and non-bankrupt firms."""
    return name_ratios(
        compute_histograms_by_class(_read_labelled_values(spark, data_dir))
    )


def class_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact density curves of the named, mean-imputed ratios by class, plus values capped for display."""
    labelled_values = _read_imputed_named_values(spark, data_dir).filter(has_outcome())
    curves = name_ratios(
        estimate_density_curves(labelled_values, ["position", "label"]), NAMED_RATIOS
    ).drop("n_values")
    cap = F.coalesce(
        *(
            F.when(F.col("attr") == name, max_density)
            for name, max_density in DISPLAY_CAPS.items()
        )
    )
    return curves.withColumn("shown", F.least("density", cap))


def all_density_curves_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the density curves of all ratios by class, to within 1% of each curve's peak."""
    return name_ratios(
        estimate_density_curves(
            _read_labelled_values(spark, data_dir), ["position", "label"], binned=True
        )
    )


def _read_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_extracts(
        read_table(spark, data_dir, "yearly_ratios").filter(has_outcome("class"))
    )


def _read_labelled_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_non_null_ratios(
        materialize(_read_labelled_rows(spark, data_dir).select("label", "ratios")),
        "label",
    )


def _read_imputed_named_values(spark: SparkSession, data_dir: str) -> DataFrame:
    ratios_df = materialize(
        clean_extracts(
            read_table(spark, data_dir, "yearly_ratios"), NAMED_RATIOS
        ).select("label", "ratios")
    )
    means = compute_moments(ratios_df, len(NAMED_RATIOS)).known_means
    return explode_non_null_ratios(
        ratios_df.withColumn("ratios", fill_missing("ratios", means)), "label"
    )
