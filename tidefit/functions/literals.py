"""Helpers for building literals and column references."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def complex_literal(value: list | dict, data_type: DataType | str) -> Column:
    """Build an array, map or struct literal.

    The value is sent to the JVM as a single JSON string, which the optimizer constant-folds.
    ``F.lit`` would make one JVM call per element.
    """
    return F.from_json(F.lit(json.dumps(value)), data_type)


def named(name: str) -> Column:
    """Reference a top-level column by name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
