"""Helpers for moving small datasets between Spark and the driver. Every collect is bounded."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidefit.functions.literals import named

PREVIEW_ROWS = 20


def create_local_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small local DataFrame that can be read without running Spark tasks. Missing fields are null."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def collect_if_small(df: DataFrame, limit: int) -> list[dict[str, Any]] | None:
    """Collect all rows as dicts, or return None if there are more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    return [row.asDict(recursive=True) for row in rows] if len(rows) <= limit else None


def sample_columns(
    df: DataFrame, fraction: float, *columns: Column
) -> list[np.ndarray]:
    """Collect a random sample of the columns to the driver to guide partitioning. Keep ``fraction`` small."""
    sample_df = df.sample(min(fraction, 1.0), seed=0).select(*columns)
    return [values.to_numpy() for values in sample_df.toArrow().columns]


class Preview:
    """The first ``n`` rows of a table, collected once and available as rows, text or a pandas DataFrame.

    Sort the table first if the preview must be deterministic. Vector columns are converted to arrays.
    """

    def __init__(self, table: DataFrame, n: int = PREVIEW_ROWS) -> None:
        head_df = table.limit(n)
        for field in table.schema:
            if isinstance(field.dataType, VectorUDT):
                head_df = head_df.withColumn(
                    field.name, vector_to_array(named(field.name))
                )
        self.table = table.sparkSession.createDataFrame(
            head_df.toArrow(), head_df.schema
        )
        self._n = n

    def rows(self) -> list[Row]:
        return self.table.collect()

    def pandas(self) -> pd.DataFrame:
        return self.table.toPandas()

    def text(self) -> str:
        """Format the rows as a text table without truncating values."""
        return self.table._jdf.showString(self._n, 0, False).rstrip("\n")


def log_preview(
    logger: logging.Logger, heading: str, table: DataFrame, n: int = PREVIEW_ROWS
) -> None:
    """Log the first ``n`` rows of the table. Rows are only collected if INFO logging is enabled."""
    if logger.isEnabledFor(logging.INFO):
        logger.info("%s:\n%s", heading, Preview(table, n).text())
