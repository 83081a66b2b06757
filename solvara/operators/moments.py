"""Single-pass counts, means and standard deviations per ratio, and the imputation and scaling based on them."""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solvara.functions.arrays import literal_array, to_matrix
from solvara.operators.statements import explode_ratios
from solvara.operators.sums import (
    DIGIT_BITS,
    EXACT_ROWS,
    propagate_carries,
    from_digits,
    to_digits,
)
from solvara.schema import N_RATIOS

_MANTISSA_BITS = 3 * DIGIT_BITS
_LOWEST_EXPONENT = -1073
# Every double is an integer multiple of 1 / _FIXED_POINT_SCALE.
_FIXED_POINT_SCALE = 2 ** (_MANTISSA_BITS - _LOWEST_EXPONENT)
_SUM_DIGITS = [f"sum{place}" for place in range(5)]
_SQUARE_DIGITS = [f"square{place}" for place in range(7)]
_ADDITIVE_COLUMNS = ["n_rows", "n_values", *_SUM_DIGITS, *_SQUARE_DIGITS]

_CACHE_BLOCK_SIZE = 2**14
_OVERFLOW_THRESHOLD = 1e140
_DOWNSCALE_FACTOR = 2.0**-600


def aggregate_without_overflow(agg_name: str) -> Column:
    """Apply ``avg`` or ``stddev_samp`` to ``value``, downscaling huge values by a power of two to avoid overflow."""
    rescaled = (
        F.call_function(agg_name, F.col("value") * _DOWNSCALE_FACTOR)
        / _DOWNSCALE_FACTOR
    )
    return F.when(F.max(F.abs("value")) > _OVERFLOW_THRESHOLD, rescaled).otherwise(
        F.call_function(agg_name, "value")
    )


def summary_aggregates() -> list[Column]:
    """Build the ``n_values``, ``mean``, ``deviation``, ``lowest`` and ``highest`` aggregates of ``value``.

    If all values are equal, the mean is exactly that value and the sample standard deviation is exactly 0,
    so rounding error is never mistaken for variance and amplified by scaling.
    """
    n_values = F.count("value")
    min_value = F.min("value")
    max_value = F.max("value")
    return [
        n_values.alias("n_values"),
        F.when(min_value < max_value, aggregate_without_overflow("avg"))
        .otherwise(min_value)
        .alias("mean"),
        F.when(min_value < max_value, aggregate_without_overflow("stddev_samp"))
        .when(n_values > 1, 0.0)
        .alias("deviation"),
        min_value.alias("lowest"),
        max_value.alias("highest"),
    ]


def summarise_ratios(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows`` and the ``summary_aggregates`` of non-null values per group and ratio ``position``."""
    return (
        explode_ratios(df, *group_cols)
        .groupBy(*group_cols, "position")
        .agg(F.count("*").alias("n_rows"), *summary_aggregates())
    )


@dataclass(frozen=True)
class ScalingParams:
    """Per-ratio imputation values and standard deviations. A standard deviation of 0 marks an unusable ratio."""

    means: np.ndarray
    deviations: np.ndarray

    @property
    def factors(self) -> np.ndarray:
        """Scale factor for each imputed ratio: the inverse standard deviation, or 0 if the ratio is constant."""
        return np.divide(
            1.0,
            self.deviations,
            out=np.zeros_like(self.deviations),
            where=self.deviations > 0,
        )

    @property
    def scaled_means(self) -> np.ndarray:
        """The means after scaling, which are the features of a statement with all ratios missing."""
        return self.means * self.factors

    def filled(self, ratios_col: str = "ratios") -> Column:
        """Impute each missing ratio with its mean."""
        return fill_missing(ratios_col, self.means)

    def scaled(self, ratios_col: str = "ratios") -> Column:
        """Impute and divide by the standard deviation, without centring. Constant or empty ratios become 0."""
        means = literal_array(self.means)
        stddevs = literal_array(self.deviations)

        def scale(value: Column, position: Column) -> Column:
            stddev = stddevs[position]
            return F.when(
                stddev > 0, F.coalesce(value, means[position]) / stddev
            ).otherwise(0.0)

        return F.transform(ratios_col, scale)

    def fill_matrix(self, ratios: np.ndarray) -> np.ndarray:
        """Apply the NumPy equivalent of ``filled``, for use inside a task."""
        return np.where(np.isnan(ratios), self.means, ratios)

    def scale_matrix(self, ratios: np.ndarray) -> np.ndarray:
        """Apply the NumPy equivalent of ``scaled``, for use inside a task."""
        scaled = self.fill_matrix(ratios)
        has_variance = self.deviations > 0
        with np.errstate(over="ignore"):
            scaled /= np.where(has_variance, self.deviations, 1.0)
        scaled[:, ~has_variance] = 0.0
        return scaled


def fill_missing(ratios_col: str, fill_values: np.ndarray) -> Column:
    """Replace each null ratio with the fill value at its position, unless the fill value is NaN."""
    return F.zip_with(
        ratios_col,
        literal_array(fill_values),
        lambda value, fill: F.coalesce(value, F.nanvl(fill, F.lit(None))),
    )


@dataclass(frozen=True)
class Moments:
    """Mergeable summary statistics for the non-null values of each ratio over ``n_rows`` rows.

    ``sums`` and ``squares`` hold the exact sums and sums of squares as fixed-point Python integers. This
    avoids overflow and catastrophic cancellation, and makes derived statistics independent of row order.
    """

    n_rows: int
    n_values: np.ndarray
    sums: np.ndarray
    squares: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    @property
    def n_missing(self) -> np.ndarray:
        """The number of missing values in each ratio."""
        return self.n_rows - self.n_values

    @cached_property
    def means(self) -> np.ndarray:
        """The means, with 0 for a ratio that has no values."""
        return (
            self.sums
            / (np.maximum(self.n_values, 1).astype(object) * _FIXED_POINT_SCALE)
        ).astype(float)

    @property
    def known_means(self) -> np.ndarray:
        """The means, with NaN for a ratio that has no values."""
        return np.where(self.n_values > 0, self.means, np.nan)

    @cached_property
    def deviations(self) -> np.ndarray:
        """The sample standard deviations of the non-null values, or 0 with fewer than two distinct values."""
        n = self.n_values.astype(object)
        variances = (n * self.squares - self.sums**2) // np.maximum(n * (n - 1), 1)
        return np.array(
            [math.isqrt(variance) / _FIXED_POINT_SCALE for variance in variances]
        )

    def filled(self, fill_values: np.ndarray) -> "Moments":
        """Return the moments after imputing missing values with ``fill_values``."""
        fixed_point = np.array(
            [int(Fraction(value) * _FIXED_POINT_SCALE) for value in fill_values], object
        )
        fill_sums = fixed_point * self.n_missing.astype(object)
        fill_bounds = np.where(self.n_missing > 0, fill_values, np.nan)
        return merge_moments(
            [
                self,
                Moments(
                    0,
                    self.n_missing,
                    fill_sums,
                    fill_sums * fixed_point,
                    fill_bounds,
                    fill_bounds,
                ),
            ]
        )

    def scaling(self, fill_values: np.ndarray | None = None) -> ScalingParams:
        """Return parameters that impute with ``fill_values`` (default: the means) and scale to unit sample variance."""
        fill_values = self.means if fill_values is None else fill_values
        return ScalingParams(fill_values, self.filled(fill_values).deviations)


def merge_moments(partials: Iterable[Moments], width: int = N_RATIOS) -> Moments:
    """Merge the moments of disjoint sets of rows. Empty input gives zero-row moments for ``width`` ratios."""
    partials = list(partials)
    width = len(partials[0].sums) if partials else width
    return Moments(
        n_rows=sum(partial.n_rows for partial in partials),
        n_values=sum(
            (partial.n_values for partial in partials), np.zeros(width, np.int64)
        ),
        sums=sum((partial.sums for partial in partials), np.zeros(width, object)),
        squares=sum((partial.squares for partial in partials), np.zeros(width, object)),
        lowest=np.fmin.reduce(
            [np.full(width, np.inf), *(partial.lowest for partial in partials)]
        ),
        highest=np.fmax.reduce(
            [np.full(width, -np.inf), *(partial.highest for partial in partials)]
        ),
    )


def compute_moments_by_group(
    df: DataFrame, group_cols: Sequence[str]
) -> dict[tuple, Moments]:
    """Compute the moments of ``ratios`` grouped by low-cardinality columns, such as fold and label.

    Values with the same binary exponent are summed as integers, so only a few dozen rows per ratio are
    collected to the driver.
    """
    group_cols = list(group_cols)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, group in _split_by_group(pa.table(batch), group_cols):
                for start in range(0, group.num_rows, EXACT_ROWS):
                    aggregates = _aggregate_by_exponent(
                        to_matrix(group["ratios"][start : start + EXACT_ROWS])
                    )
                    key = {
                        name: pa.repeat(group[name][0], len(aggregates["position"]))
                        for name in group_cols
                    }
                    yield pa.record_batch(key | aggregates)

    df = df.select(*group_cols, "ratios")
    schema_fields = [
        *map(" ".join, df.dtypes[:-1]),
        *(f"{name} BIGINT" for name in ["position", "exponent", *_ADDITIVE_COLUMNS]),
    ]
    totals = (
        df.mapInArrow(
            aggregate_batches,
            ", ".join([*schema_fields, "lowest DOUBLE", "highest DOUBLE"]),
        )
        .groupBy(*group_cols, "position", "exponent")
        .agg(
            *(F.sum(name) for name in _ADDITIVE_COLUMNS),
            F.min("lowest"),
            F.max("highest"),
        )
        .toDF(
            *group_cols, "position", "exponent", *_ADDITIVE_COLUMNS, "lowest", "highest"
        )
    )
    return {
        key: _combine_exponents(group)
        for key, group in _split_by_group(totals.toArrow(), group_cols)
    }


def _split_by_group(
    table: pa.Table, group_cols: list[str]
) -> Iterator[tuple[tuple, pa.Table]]:
    if not group_cols:
        yield from [((), table)] if table.num_rows else []
        return
    indexed = table.select(group_cols).append_column("row", [np.arange(table.num_rows)])
    groups = indexed.group_by(group_cols, use_threads=False).aggregate(
        [("row", "list")]
    )
    for key, row_indices in zip(
        groups.select(group_cols).to_pylist(), groups["row_list"]
    ):
        yield tuple(key.values()), table.take(row_indices.values)


def _aggregate_by_exponent(values: np.ndarray) -> dict[str, np.ndarray]:
    width = values.shape[1]
    is_present = ~np.isnan(values)
    mantissas, exponents = np.frexp(np.where(is_present, values, 0.0))
    min_exponent = exponents.min()
    bin_ids = ((exponents - min_exponent) * width + np.arange(width)).ravel()
    n_rows = np.bincount(bin_ids)
    used_bins = np.flatnonzero(n_rows)
    sums = np.zeros((9, len(n_rows)))
    for start in range(0, len(bin_ids), _CACHE_BLOCK_SIZE):
        block = slice(start, start + _CACHE_BLOCK_SIZE)
        low, middle, high = to_digits(mantissas.ravel()[block] * 2.0**_MANTISSA_BITS, 3)
        squares = (
            low * low,
            2 * low * middle,
            2 * low * high + middle * middle,
            2 * middle * high,
            high * high,
        )
        for total, term in zip(
            sums, (is_present.ravel()[block].astype(float), low, middle, high, *squares)
        ):
            np.add.at(total, bin_ids[block], term)
    totals = [
        n_rows[used_bins],
        sums[0, used_bins],
        *propagate_carries(sums[1:4, used_bins]),
        *propagate_carries(sums[4:, used_bins]),
    ]
    return {
        "position": used_bins % width,
        "exponent": used_bins // width + min_exponent,
        **{
            name: total.astype(np.int64)
            for name, total in zip(_ADDITIVE_COLUMNS, totals, strict=True)
        },
        "lowest": np.fmin.reduce(values, initial=np.inf)[used_bins % width],
        "highest": np.fmax.reduce(values, initial=-np.inf)[used_bins % width],
    }


def _combine_exponents(totals: pa.Table) -> Moments:
    totals = totals.sort_by("position")
    columns = {name: totals[name].to_numpy() for name in totals.column_names}
    starts = np.flatnonzero(np.diff(columns["position"], prepend=-1))
    shifts = (columns["exponent"] - _LOWEST_EXPONENT).astype(object)
    return Moments(
        n_rows=int(np.add.reduceat(columns["n_rows"], starts)[0]),
        n_values=np.add.reduceat(columns["n_values"], starts),
        sums=np.add.reduceat(
            from_digits([columns[name] for name in _SUM_DIGITS]) << shifts, starts
        ),
        squares=np.add.reduceat(
            from_digits([columns[name] for name in _SQUARE_DIGITS]) << 2 * shifts,
            starts,
        ),
        lowest=np.minimum.reduceat(columns["lowest"], starts),
        highest=np.maximum.reduceat(columns["highest"], starts),
    )


def compute_moments(df: DataFrame, width: int = N_RATIOS) -> Moments:
    """Compute the moments of ``ratios``, an array of ``width`` elements, over all rows."""
    return merge_moments(compute_moments_by_group(df, []).values(), width)
