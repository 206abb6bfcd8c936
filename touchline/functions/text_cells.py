"""Strict casts for text cells. Spark's casts are more lenient, accepting ``nan``, ``1d`` or padded integers."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import lit, rtrim, split, translate, trim, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
)

# Numeric formats accepted in a feed.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
FLOAT_PATTERN = (
    r"\A *([+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?|NaN|-?Infinity) *\z"
)


def split_cells(line: Column) -> Column:
    """Split on every comma, with no quote handling, and drop trailing empty cells."""
    return split(rtrim(line, lit(",")), ",")


def normalise_text(column: str) -> Column:
    """Trim spaces and uppercase ASCII letters, to distinguish formatting errors from different values."""
    return translate(trim(column), ascii_lowercase, ascii_uppercase)


def cast_cell(cell: Column, data_type: DataType) -> Column:
    """Cast a cell to the given numeric or boolean type, returning null if it is invalid.

    Boolean casts never fail: only ``true`` (case-insensitive) is true. Other types are left as strings.
    """
    if isinstance(data_type, (IntegerType, LongType)):
        return when(cell.rlike(INTEGER_PATTERN), cell.try_cast(data_type))
    if isinstance(data_type, (DoubleType, FloatType)):
        return when(cell.rlike(FLOAT_PATTERN), cell.try_cast(data_type))
    if isinstance(data_type, BooleanType):
        return cell.rlike(r"(?i)\Atrue\z")
    return cell
