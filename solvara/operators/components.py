"""Covariance and principal components of an array column ``features``."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from solvara.functions.arrays import map_matrix, to_matrix
from solvara.operators.sums import (
    EXACT_ROWS,
    propagate_carries,
    from_digits,
    sum_over_batches,
    to_digits,
)

N_COMPONENTS = 10
EPSILON = 1e-9
_FRACTION_BITS = 52
_N_DIGITS = 4


def compute_covariance(
    df: DataFrame, centre: np.ndarray, scale: np.ndarray | float = 1.0
) -> np.ndarray:
    """Compute the sample covariance matrix of ``features`` times ``scale`` in a single pass.

    ``centre`` is any point near the mean, and ``scale`` should bring the standard deviations close to 1.
    The centred values are converted to fixed point so their products sum exactly. Returns a zero matrix
    for fewer than two rows.
    """
    size = len(centre) + 1
    n_product_digits = 2 * _N_DIGITS - 1
    upper = np.triu_indices(size)

    def accumulate_products(total: np.ndarray, batch: pa.RecordBatch) -> None:
        design = np.ones((batch.num_rows, size))
        design[:, 1:] = (to_matrix(batch["features"]) - centre) * scale
        for chunk in np.split(design, range(EXACT_ROWS, len(design), EXACT_ROWS)):
            digits = np.hstack(
                to_digits(np.rint(chunk * 2.0**_FRACTION_BITS), _N_DIGITS)
            )
            products = (digits.T @ digits).reshape(_N_DIGITS, size, _N_DIGITS, size)
            digit_sums = np.zeros((n_product_digits, total.shape[1]))
            for left, right in np.ndindex(_N_DIGITS, _N_DIGITS):
                digit_sums[left + right] += products[left, :, right][upper]
            total += propagate_carries(digit_sums)

    products = np.zeros((size, size), object)
    summed = sum_over_batches(
        df.select("features"),
        (n_product_digits + 2, len(upper[0])),
        accumulate_products,
    )
    products[upper] = products.T[upper] = from_digits(summed)
    scaled_one = 4**_FRACTION_BITS
    scaled_n = products[0, 0]
    sums = products[0, 1:]
    if scaled_n <= scaled_one:
        return np.zeros((len(centre), len(centre)))
    return (
        (scaled_n * products[1:, 1:] - np.outer(sums, sums))
        / (scaled_n * (scaled_n - scaled_one))
    ).astype(float)


@dataclass(frozen=True)
class PrincipalAxes:
    """Unit eigenvectors of a covariance matrix as the columns of ``axes``, sorted by descending ``variances``."""

    variances: np.ndarray
    axes: np.ndarray


def principal_axes(df: DataFrame, centre: np.ndarray) -> PrincipalAxes:
    """Compute all principal axes of ``features``, each signed so its largest-magnitude loading is positive."""
    variances, axes = np.linalg.eigh(compute_covariance(df, centre))
    variances, axes = variances[::-1], axes[:, ::-1]
    largest_loadings = axes[np.abs(axes).argmax(axis=0), np.arange(len(variances))]
    return PrincipalAxes(
        np.where(variances < EPSILON, 0.0, variances), axes * np.sign(largest_loadings)
    )


def project(features: Column | str, axes: np.ndarray) -> Column:
    """Return the dot product of an array column with each column of ``axes``, without centring."""
    return map_matrix(features, lambda matrix: project_numpy(matrix, axes))


def project_numpy(matrix: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Project matrix rows onto ``axes``. NumPy equivalent of ``project`` for use inside a task."""
    # A matrix product may round a row differently depending on its position in the batch. Accumulating
    # one feature at a time gives bit-identical results for identical rows.
    result = np.zeros((axes.shape[1], len(matrix)))
    for weights, values in zip(axes, np.ascontiguousarray(matrix.T)):
        result += np.outer(weights, values)
    return result.T
