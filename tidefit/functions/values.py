"""Row-level expressions for recoding, imputing, combining and binning values."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidefit.functions.literals import complex_literal


def recode(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace exact, case-sensitive matches in a single pass, leaving other values unchanged."""
    return F.coalesce(
        F.try_element_at(
            complex_literal(dict(replacements), "map<string,string>"), text
        ),
        text,
    )


def fill_nulls_by_group(
    number: Column, group: Column, fill_values: Mapping[str, float]
) -> Column:
    """Fill nulls with a per-group constant. NaNs are preserved, as are nulls in groups with no fill value."""
    return F.coalesce(
        number,
        F.try_element_at(
            complex_literal(dict(fill_values), "map<string,double>"), group
        ),
    )


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def all_true(conditions: Iterable[Column]) -> Column:
    """Return whether all conditions are true, treating null as false."""
    return F.coalesce(reduce(operator.and_, conditions), F.lit(False))


def row_sum(*columns: Column) -> Column:
    """Sum the columns from left to right, returning null if any is null."""
    return reduce(operator.add, columns)


def label_index(labels: Column, value: Column) -> Column:
    """Return the value's zero-based index in ``labels``, or the array length if the value is null or not found."""
    position = F.nullifzero(F.array_position(labels, value))
    return F.coalesce(position - 1, F.size(labels)).cast("int")


def bin_index(number: Column, boundaries: Sequence[float]) -> Column:
    """Return the count of boundaries at or below the value, or null for null input.

    ``boundaries`` must be a short list in ascending order.
    """

    def binary_search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        mid = (low + high) // 2
        return F.when(number < boundaries[mid], binary_search(low, mid)).otherwise(
            binary_search(mid + 1, high)
        )

    return F.when(F.isnotnull(number), binary_search(0, len(boundaries)))
