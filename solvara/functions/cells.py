"""Parse numbers from exported text cells.

A *decimal number* consists of an optional sign, ASCII digits with at most one decimal point and an optional
exponent, and may be padded with ASCII whitespace. Source systems encode an unknown ratio as ``?`` or zero, so a
ratio is *missing* unless its cell is a finite, non-zero decimal number.
"""

import math
import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from solvara.functions.arrays import literal_array
from solvara.schema import RATIOS

SENTINELS = ("0", "?")

# Spark's cast also accepts "1f", "0x1p3", "NaN" and control characters as padding. A string limited to these
# characters casts only if it is a decimal number, and this check is cheaper than matching the full grammar.
_DECIMAL_CHARACTERS = r"\A[0-9.eE+\-\s]*+\z"
_DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(string.whitespace))


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or only ASCII whitespace."""
    return text.isNull() | (trim_whitespace(text) == "")


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parse_decimal(text: Column, dtype: str = "double") -> Column:
    """Parse a decimal number, returning infinity if it overflows ``dtype`` and null for invalid input."""
    return F.when(text.rlike(_DECIMAL_CHARACTERS), text.try_cast(dtype))


def is_finite(value: Column) -> Column:
    """Return whether the value is neither infinite nor NaN."""
    return F.abs(value) < math.inf


def ratio_cells(col_names: Sequence[str] = RATIOS) -> Column:
    """Combine the given string columns into one array column."""
    return F.expr(f"array({', '.join(col_names)})")


def parse_ratios(cells: Column) -> Column:
    """Parse an array of text cells as doubles, with null for each missing ratio."""
    values = F.transform(cells, lambda text: parse_decimal(text))
    return F.transform(
        values, lambda value: F.when(is_finite(value) & (value != 0), value)
    )


def parse_ratios_literally(
    cells: Column, sentinels: Sequence[str] = SENTINELS
) -> Column:
    """Parse an array of text cells as 32-bit floats, treating only exact sentinel matches as unknown.

    Other representations of zero, such as ``0.0``, stay zero. Unparseable cells still become null.
    """
    values = F.transform(
        cells, lambda text: F.when(~text.isin(*sentinels), parse_decimal(text, "float"))
    )
    return F.transform(values, lambda value: F.when(is_finite(value), value))


def read_ratios(cells: pa.Array) -> np.ndarray:
    """Apply the ``parse_ratios`` rules to an Arrow column on an executor, with NaN for null."""
    values = _parse_finite_values(cells, pa.float64())
    return np.where(values == 0, np.nan, values)


def parse_ratios_to_matrix(
    cells: pa.Array, sentinels: Sequence[str] = SENTINELS
) -> np.ndarray:
    """Apply the ``parse_ratios_literally`` rules to an Arrow column on an executor, with NaN for null."""
    is_sentinel = pc.is_in(cells, pa.array(sentinels, cells.type)).to_numpy(
        zero_copy_only=False
    )
    return np.where(is_sentinel, np.nan, _parse_finite_values(cells, pa.float32()))


def _parse_finite_values(cells: pa.Array, dtype: pa.DataType) -> np.ndarray:
    trimmed = pc.ascii_trim_whitespace(cells)
    numeric_strings = pc.if_else(
        pc.match_substring_regex(trimmed, _DECIMAL_NUMBER), trimmed, None
    )
    values = numeric_strings.cast(dtype).to_numpy(zero_copy_only=False)
    return np.where(np.isinf(values), np.nan, values)


def count_missing(ratios: Column | str) -> Column:
    """Count the null elements of a parsed array."""
    return F.size(F.filter(ratios, lambda value: value.isNull()))


def ratio_name(position: Column | str, names: Sequence[str] = RATIOS) -> Column:
    """Return the name of the ratio at a zero-based array position."""
    return F.get(literal_array(names, "string"), position)
