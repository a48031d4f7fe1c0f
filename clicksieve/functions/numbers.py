"""Numeric column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def snap_to_zero(value: Column, tolerance: float | Column) -> Column:
    """Replace floating-point noise around zero with an exact zero."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def sum_if(condition: Column, value_col: str) -> Column:
    """Sum ``value_col`` over the rows that match ``condition``, or return 0 if none match."""
    return F.sum(when(condition, col(value_col)).otherwise(0))


def to_fixed_point(name: str, scale: int) -> Column:
    """Cast a column to a decimal so it is written to text files with ``scale`` decimal places."""
    return col(name).try_cast(f"decimal(38,{scale})")
