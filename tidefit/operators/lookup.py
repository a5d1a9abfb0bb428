"""Lookup tables for fitted values, such as category dictionaries and group means.

A column's cardinality is not known in advance. A small table is inlined as a literal in the query
plan, so the lookup is a simple projection. A larger one is materialized to shared storage and
joined. Both implementations have the same interface.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    StructType,
)

from tidefit.functions.literals import complex_literal
from tidefit.operators.hot_keys import left_join_unique
from tidefit.sources.local import collect_if_small, create_local_df
from tidefit.sources.storage import materialized

# Spark searches map literals linearly, so a join is preferable for larger tables.
INLINE_LIMIT = 256


@dataclass
class InlineLookup:
    """A lookup table of at most a few hundred rows. List the most frequent keys first for best performance."""

    records: list[dict[str, Any]]
    schema: StructType

    def table(self, spark: SparkSession) -> DataFrame:
        return create_local_df(spark, self.records, self.schema)

    def attach(
        self,
        df: DataFrame,
        output_col: str,
        *,
        on: Column,
        key: str,
        value: str,
        default: Any,
    ) -> DataFrame:
        """Add ``output_col`` with the ``value`` of the record whose ``key`` equals ``on``, or else ``default``."""
        keyed_records = [record for record in self.records if record[key] is not None]
        keys, values = (
            complex_literal(
                [record[column] for record in keyed_records],
                ArrayType(self.schema[column].dataType),
            )
            for column in (key, value)
        )
        matched_value = F.try_element_at(F.map_from_arrays(keys, values), on)
        for record in self.records:
            if record[key] is None:
                matched_value = F.when(F.isnull(on), record[value]).otherwise(
                    matched_value
                )
        return df.withColumn(output_col, F.coalesce(matched_value, F.lit(default)))


@dataclass
class StoredLookup:
    """A lookup table of any size, materialized to shared storage."""

    rows: DataFrame

    def table(self, spark: SparkSession) -> DataFrame:
        return self.rows

    def attach(
        self,
        df: DataFrame,
        output_col: str,
        *,
        on: Column,
        key: str,
        value: str,
        default: Any,
    ) -> DataFrame:
        """Add ``output_col`` with the ``value`` of the record whose ``key`` equals ``on``, or else ``default``."""
        lookup_df = self.rows.select(
            F.col(key).alias("_lookup_key"), F.col(value).alias("_lookup_value")
        )
        keyed_df = df.withColumn("_lookup_key", on.cast(self.rows.schema[key].dataType))
        return (
            left_join_unique(keyed_df, lookup_df, "_lookup_key")
            .withColumn(output_col, F.coalesce("_lookup_value", F.lit(default)))
            .drop("_lookup_key", "_lookup_value")
        )


Lookup = InlineLookup | StoredLookup


def collect_inline_records(df: DataFrame, limit: int) -> list[dict[str, Any]] | None:
    """Collect the rows if they can be inlined as a literal, otherwise return None. A limit of 0 skips the attempt."""
    return (
        collect_if_small(df, limit) if limit and _is_json_safe_type(df.schema) else None
    )


def build_lookup(
    df: DataFrame, frequency_order: Column, inline_limit: int = INLINE_LIMIT
) -> Lookup:
    """Eagerly evaluate ``df`` and return an inline or stored lookup, depending on its size."""
    records = collect_inline_records(df.orderBy(frequency_order), inline_limit)
    return (
        StoredLookup(materialized(df))
        if records is None
        else InlineLookup(records, df.schema)
    )


def _is_json_safe_type(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_json_safe_type(field.dataType) for field in data_type)
    return isinstance(data_type, (StringType, IntegralType, DoubleType, BooleanType))
