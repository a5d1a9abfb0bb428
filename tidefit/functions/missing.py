"""Column expressions for handling missing and non-finite values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from tidefit.functions.literals import named


def is_missing(field: StructField) -> Column:
    """Return whether the value is null or, for floating-point columns, NaN.

    String columns are not checked for NaN, so neither ``""`` nor ``"NaN"`` counts as missing.
    """
    column = named(field.name)
    if isinstance(field.dataType, (FloatType, DoubleType)):
        return F.isnull(column) | F.isnan(column)
    return F.isnull(column)


def is_finite(number: Column) -> Column:
    """Return whether the value is finite, preserving nulls. NaN gives false because Spark orders it above infinity."""
    return F.abs(number.cast("double")) < math.inf


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return F.when(is_finite(number), number)
