"""Gaussian kernel density estimation (KDE)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvara.operators.layout import LookupTable
from solvara.operators.moments import summary_aggregates

N_POINTS = 200
MARGIN = 3

# Kernel cutoffs, in bandwidths. Beyond the exact radius the kernel underflows to 0 in double precision. Beyond
# the binned radius it is below 1e-19 of the outermost value's contribution at the end of the curve.
_EXACT_KERNEL_RADIUS = 39
_BINNED_KERNEL_RADIUS = 10
_BINS_PER_BANDWIDTH = 40


def estimate_density_curves(
    df: DataFrame, group_cols: Sequence[str], binned: bool = False
) -> DataFrame:
    """Estimate the density of the non-null column ``value`` per group at ``N_POINTS`` evenly spaced points.

    The bandwidth follows Scott's rule, and each curve extends ``MARGIN`` bandwidths beyond the data range.
    Groups with fewer than two distinct values are omitted. Each value contributes only to grid points within
    the kernel radius, and the sums are partially aggregated before the shuffle.

    With ``binned``, values are first grouped into bins much narrower than the bandwidth. The kernel is then
    evaluated once per bin mean instead of once per value, with an error within 1% of the curve's peak. ``df``
    is read twice.
    """
    grids = LookupTable(_build_grids(df, group_cols), group_cols)
    if binned:
        sums = _compute_kernel_sums(
            grids.join(_bin_values(grids.join(df), group_cols)),
            group_cols,
            _BINNED_KERNEL_RADIUS,
        )
    else:
        sums = _compute_kernel_sums(
            grids.join(df.withColumn("weight", F.lit(1))),
            group_cols,
            _EXACT_KERNEL_RADIUS,
        )
    points = grids.table.selectExpr(
        "*", f"explode(sequence(0, {N_POINTS - 1})) AS point"
    )
    return points.join(sums, [*group_cols, "point"], "left").selectExpr(
        *group_cols,
        "point",
        "n_values",
        "bandwidth",
        "start + point * step AS x",
        "coalesce(kernel_sum, 0) / (n_values * bandwidth * sqrt(2 * pi())) AS density",
    )


def _build_grids(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return ``n_values``, ``bandwidth`` and the grid's ``start`` and ``step`` per group with non-zero variance."""
    summaries = (
        df.groupBy(*group_cols).agg(*summary_aggregates()).filter("deviation > 0")
    )
    return summaries.selectExpr(
        *group_cols,
        "n_values",
        "deviation * pow(n_values, -0.2) AS bandwidth",
        f"lowest - {MARGIN} * bandwidth AS start",
        f"(highest + {MARGIN} * bandwidth - start) / {N_POINTS - 1} AS step",
    )


def _bin_values(values_with_grid: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    fine_bin = F.expr(
        f"floor((value - start) / bandwidth * {_BINS_PER_BANDWIDTH}) AS fine_bin"
    )
    return values_with_grid.groupBy(*group_cols, fine_bin).agg(
        F.avg("value").alias("value"), F.count("*").alias("weight")
    )


def _compute_kernel_sums(
    values_with_grid: DataFrame, group_cols: Sequence[str], radius: int
) -> DataFrame:
    first_point = f"greatest(floor((value - start - {radius} * bandwidth) / step), 0)"
    last_point = (
        f"least(ceil((value - start + {radius} * bandwidth) / step), {N_POINTS - 1})"
    )
    return (
        values_with_grid.withColumn(
            "point", F.expr(f"explode(sequence(int({first_point}), int({last_point})))")
        )
        .withColumn("distance", F.expr("(start + point * step - value) / bandwidth"))
        .groupBy(*group_cols, "point")
        .agg(F.expr("sum(weight * exp(-0.5 * distance * distance)) AS kernel_sum"))
    )
