"""Distributed sums of fixed-size arrays, such as Gram matrices and gradients.

Floating-point sums depend on the order of their terms, and therefore on how Spark partitions the rows. Where
that matters, values are first split into small integer *digits*. These can be added and multiplied as doubles
without rounding, which makes the sum exact and reproducible across runs and clusters.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIGIT_BITS = 18
# Number of pairwise digit products that can be summed without rounding error.
EXACT_ROWS = 2**15


def sum_over_batches(
    df: DataFrame,
    shape: tuple[int, ...],
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Sum all record batches into an array of the given shape, updated in place by ``accumulate(total, batch)``.

    Each task keeps one partial sum. Spark adds these element-wise, so the driver collects a single
    array regardless of the number of tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            accumulate(total, batch)
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"element": nonzero_indices, "amount": total.ravel()[nonzero_indices]}
        )

    partial_sums = df.mapInArrow(sum_partition, "element BIGINT, amount DOUBLE")
    summed = (
        partial_sums.groupBy("element").agg(F.sum("amount").alias("amount")).toArrow()
    )
    result = np.zeros(shape)
    result.flat[summed["element"].to_numpy()] = summed["amount"].to_numpy()
    return result


def to_digits(values: np.ndarray, n_digits: int) -> list[np.ndarray]:
    """Split integer-valued doubles into signed digits of ``DIGIT_BITS`` bits, least significant first."""
    digits = []
    for _ in range(n_digits - 1):
        quotient = np.rint(values * 2.0**-DIGIT_BITS)
        digits.append(values - quotient * 2.0**DIGIT_BITS)
        values = quotient
    return [*digits, values]


def propagate_carries(digit_sums: Sequence[np.ndarray]) -> np.ndarray:
    """Reduce the magnitude of each digit sum by carrying its overflow into the next two positions."""
    digits = np.zeros((len(digit_sums) + 2, *digit_sums[0].shape))
    for position, values in enumerate(digit_sums):
        digits[position : position + 3] += to_digits(values, 3)
    return digits


def from_digits(digits: Sequence[np.ndarray]) -> np.ndarray:
    """Reconstruct Python integers from digits or digit sums."""
    return sum(
        digit.astype(np.int64).astype(object) << DIGIT_BITS * position
        for position, digit in enumerate(digits)
    )
