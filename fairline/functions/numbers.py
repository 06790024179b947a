"""Parsing and rounding of prices and probabilities."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, shiftright, signum, when

from fairline.functions.columns import ColumnOrName, as_column

# Decimal or scientific notation. Spark's cast alone would also accept "NaN", "0.5d" and "0x1p3".
NUMBER_PATTERN = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"

# Differences smaller than this are floating-point noise, not a price move.
TOLERANCE = 1e-9

HALFWAY_TOLERANCE = 1e-12


def safe_double(text: ColumnOrName) -> Column:
    """Parse a string as a finite double, ignoring surrounding spaces; null if invalid."""
    text = as_column(text)
    number = text.try_cast("double")
    return when(
        text.rlike(NUMBER_PATTERN) & (F.abs(number) <= sys.float_info.max), number
    )


def round_probability(value: ColumnOrName, places: int = 4) -> Column:
    """Round half away from zero, treating a value within 1e-12 of halfway as a tie.

    The low-order bits of a mean depend on the order in which partitions are summed. The tolerance
    keeps published values stable between runs. Negative zero is normalized to zero.
    """
    scale = 10.0**places
    shifted = F.abs(value) * scale + (0.5 + HALFWAY_TOLERANCE * scale)
    return signum(value) * (shifted - shifted % 1) / scale + 0.0


def sorted_array_median(sorted_values: ColumnOrName) -> Column:
    """Return the median of a sorted, non-empty array, averaging the middle two for even lengths."""
    size = F.size(sorted_values)
    lower, upper = (
        get(sorted_values, shiftright(index, 1)) for index in (size - 1, size)
    )
    return (lower + upper) / 2
