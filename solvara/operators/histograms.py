"""Density histograms and quantiles of ratios in long format (``position``, ``value``).

The histogram functions read their input at least twice, so it should come from a materialized DataFrame.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solvara.functions.arrays import literal_array
from solvara.operators.layout import LookupTable, with_sketch_salt
from solvara.operators.ordered import compute_exact_quantiles
from solvara.sources.scratch import materialize

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# A KLL sketch is exact up to this many values. Beyond that, the rank error is below 0.0002 with 99% confidence.
SKETCH_SIZE = 16_384

_MISSING_BIN = -1


def _sturges_bins() -> Column:
    """Compute ``ceil(log2(n)) + 1`` for n >= 2, using bit length to avoid floating-point rounding errors."""
    return F.length(F.bin(F.col("n_values") - 1)) + 1


def _bin_index() -> Column:
    scaled = (F.col("value") - F.col("lowest")) / F.col("span") * F.col("n_bins")
    return F.least(F.floor(scaled), F.col("n_bins") - 1).alias("bin")


def _histogram_columns(total: Column) -> list[Column]:
    width = F.col("span") / F.col("n_bins")
    return [
        (F.col("lowest") + F.col("bin") * width).alias("left_edge"),
        width.alias("width"),
        F.col("n_values"),
        F.try_divide("n_values", total * width).alias("density"),
    ]


def compute_adaptive_histograms(df: DataFrame) -> DataFrame:
    """Compute one histogram per ratio, normalized to unit area, and return its non-empty bins.

    The bin count is the larger of those from Sturges' rule and the Freedman-Diaconis rule on exact quartiles.
    Extreme outliers can make it very large, so empty bins are omitted.
    """
    stats = compute_exact_quantiles(
        df, ["position"], {"lowest": 0.0, "q1": 0.25, "q3": 0.75, "highest": 1.0}
    )
    span = F.col("highest") - F.col("lowest")
    freedman_diaconis_bins = F.try_divide(
        span * F.pow("n_values", 1 / 3), 2 * (F.col("q3") - F.col("q1"))
    )
    bins = stats.filter(span > 0).select(
        "position",
        "lowest",
        span.alias("span"),
        F.greatest(_sturges_bins(), F.ceil(freedman_diaconis_bins)).alias("n_bins"),
        F.col("n_values").alias("total"),
    )
    return (
        LookupTable(bins, ["position"])
        .join(df)
        .groupBy(*bins.columns, _bin_index())
        .agg(F.count("*").alias("n_values"))
        .select("position", "bin", "n_bins", *_histogram_columns(F.col("total")))
    )


def compute_histograms_by_class(df: DataFrame) -> DataFrame:
    """Compute histograms for ``label`` 0 and 1 per ratio, using shared bin edges and including empty bins."""
    stats = df.groupBy("position").agg(
        F.count("*").alias("n_values"),
        F.min("value").alias("lowest"),
        (F.max("value") - F.min("value")).alias("span"),
    )
    bins = LookupTable(
        stats.filter("span > 0").withColumn("n_bins", _sturges_bins()).drop("n_values"),
        ["position"],
    )
    counts = bins.join(df).groupBy("position", "label", _bin_index()).count()
    all_bins = (
        bins.table.withColumn("label", F.explode(literal_array((0, 1), "int")))
        .withColumn("bin", F.explode(F.sequence(F.lit(0), F.col("n_bins") - 1)))
        .join(counts, ["position", "label", "bin"], "left")
        .withColumn("n_values", F.coalesce("count", F.lit(0)))
    )
    class_total = F.sum("n_values").over(Window.partitionBy("position", "label"))
    return all_bins.select("position", "label", "bin", *_histogram_columns(class_total))


def approximate_quantiles(
    df: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles per ratio and ``label`` (0 or 1) with KLL sketches. Each result is an observed value."""
    # Sketch both classes under one key: at 128 or more keys per task, Spark falls back to sort-based aggregation.
    sketches = [
        F.kll_sketch_agg_double(
            F.expr(f"if(label = {label}, value, NULL)"), SKETCH_SIZE
        )
        for label in (0, 1)
    ]
    merged = (
        with_sketch_salt(df)
        .groupBy("position", "share")
        .agg(F.array(*sketches).alias("sketches"))
        .select("position", F.posexplode("sketches").alias("label", "sketch"))
        .groupBy("label", "position")
        .agg(F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
        .withColumn("n_values", F.kll_sketch_get_n_double("sketch"))
    )
    quantiles = F.kll_sketch_get_quantile_double(
        "sketch", literal_array(percentile / 100 for percentile in percentiles)
    )
    pairs = F.when(
        F.col("n_values") > 0,
        F.arrays_zip(literal_array(percentiles, "int"), quantiles),
    )
    exploded = merged.select("*", F.inline(pairs).alias("percent", "value"))
    return exploded.select("label", "position", "percent", "n_values", "value")


def compute_population_stability(df: DataFrame, group_col: str) -> DataFrame:
    """Compute ``n_values`` and the population stability index ``psi`` for each ratio and group.

    PSI compares the group with the overall distribution, binned by the ratio's exact overall deciles with an
    eleventh bin for missing values. A bin that is empty for a group gets a pseudocount of 0.5 to keep the
    index finite.
    """
    probabilities = {f"decile{i}": i / 10 for i in range(1, 10)}
    non_null = df.filter(F.col("value").isNotNull())
    deciles = LookupTable(
        compute_exact_quantiles(non_null, ["position"], probabilities).drop("n_values"),
        ["position"],
    )
    decile = F.expr(" + ".join(f"int(value > {name})" for name in probabilities)).alias(
        "bin"
    )
    missing = df.filter(F.col("value").isNull()).select(
        "position", group_col, F.lit(_MISSING_BIN)
    )
    counts = materialize(
        deciles.join(non_null)
        .select("position", group_col, decile)
        .union(missing)
        .groupBy("position", group_col, "bin")
        .count()
    )
    group_sizes = counts.groupBy("position", group_col).agg(
        F.expr("sum(count) AS n_cells"),
        F.expr(f"sum(if(bin = {_MISSING_BIN}, 0, count)) AS n_values"),
    )
    overall_fraction = F.expr(
        "sum(count) / sum(sum(count)) OVER (PARTITION BY position)"
    )
    baseline = counts.groupBy("position", "bin").agg(overall_fraction.alias("usual"))
    # Sum the few terms in sorted order so results are bit-identical across runs.
    terms = "sort_array(collect_list((share - usual) * ln(share / usual)))"
    return (
        group_sizes.join(baseline, "position")
        .join(counts, ["position", group_col, "bin"], "left")
        .withColumn("share", F.expr("coalesce(count, 0.5D) / n_cells"))
        .groupBy(group_col, "position", "n_values")
        .agg(F.expr(f"aggregate({terms}, 0D, (total, term) -> total + term) AS psi"))
    )
