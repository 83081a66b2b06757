"""Helpers for numeric arrays as Spark expressions and as NumPy matrices on executors.

Spark stores, shuffles and converts arrays element by element. To avoid that cost, wide rows that only NumPy reads
are *packed*: their doubles are serialised into a single binary value, with NaN for null.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def literal_array(values: Iterable[float | str], dtype: str = "double") -> Column:
    """Build an array literal of numbers or plain identifiers, sent losslessly to the JVM as one SQL string."""
    elements = ", ".join(f"'{value}'" for value in values)
    return F.expr(f"CAST(array({elements}) AS ARRAY<{dtype}>)")


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two arrays of doubles."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def count_at_most(sorted_array: Column, value: Column, max_length: int) -> Column:
    """Count the elements of an ascending array that are at most ``value``, using binary search."""
    strides = [2**power for power in reversed(range(max_length.bit_length()))]

    def search_step(position: Column, stride: Column) -> Column:
        return F.when(
            F.try_element_at(sorted_array, position + stride) <= value,
            position + stride,
        ).otherwise(position)

    return F.aggregate(literal_array(strides, "int"), F.lit(0), search_step)


def array_to_columns(array_col: str, prefix: str, length: int) -> list[Column]:
    """Expand an array column into columns ``prefix1``, ``prefix2`` and so on."""
    return [
        F.expr(f"{array_col}[{index}] AS {prefix}{index + 1}")
        for index in range(length)
    ]


def to_matrix(batch: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists, packed or not, to a matrix with NaN for null elements."""
    if isinstance(batch, pa.ChunkedArray):
        batch = batch.combine_chunks()
    if batch.type in (pa.binary(), pa.large_binary()):
        row_bytes = batch[0].as_buffer().size
        fixed_width = batch.cast(pa.binary(row_bytes))
        values = np.frombuffer(
            fixed_width.buffers()[1].slice(
                fixed_width.offset * row_bytes, len(fixed_width) * row_bytes
            )
        )
        return values.reshape(len(batch), -1)
    return batch.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def map_matrix(
    array_col: Column | str, func: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Apply a matrix-to-matrix NumPy function as an Arrow UDF, returning an array of doubles per row."""

    def apply(batch: pa.Array) -> pa.Array:
        return to_list_array(func(to_matrix(batch)))

    return F.arrow_udf(apply, "ARRAY<DOUBLE>")(array_col)


def to_packed(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to a packed Arrow binary column."""
    values = pa.py_buffer(np.ascontiguousarray(matrix, np.float64))
    return pa.Array.from_buffers(
        pa.binary(8 * matrix.shape[1]), len(matrix), [None, values]
    ).cast(pa.binary())


def pack(
    array_col: Column | str, func: Callable[[np.ndarray], np.ndarray] = np.asarray
) -> Column:
    """Apply ``func`` as in ``map_matrix``, but return a packed binary column."""

    def apply(batch: pa.Array) -> pa.Array:
        return to_packed(func(to_matrix(batch)))

    return F.arrow_udf(apply, "BINARY")(array_col)


def unpack(packed_col: Column | str) -> Column:
    """Decode a packed column into arrays of doubles, converting NaN to null."""

    def apply(batch: pa.Array) -> pa.Array:
        list_array = to_list_array(to_matrix(batch))
        return pa.ListArray.from_arrays(
            list_array.offsets, pa.array(list_array.values.to_numpy(), from_pandas=True)
        )

    return F.arrow_udf(apply, "ARRAY<DOUBLE>")(packed_col)


def is_packed(df: DataFrame, col_name: str) -> bool:
    """Return whether the column is packed binary rather than an array."""
    return dict(df.dtypes)[col_name] == "binary"
