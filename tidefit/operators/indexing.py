"""Encode categorical values as frequency-ordered indices, and decode indices back to values.

The ordering matches MLlib's ``StringIndexer``, but these dictionaries do not need to fit on a
single machine.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidefit.functions.literals import named
from tidefit.operators.lookup import (
    INLINE_LIMIT,
    InlineLookup,
    Lookup,
    StoredLookup,
    collect_inline_records,
)
from tidefit.operators.ordering import add_row_numbers
from tidefit.operators.stages import StageEstimator, Stage

UnknownPolicy = Literal["keep", "null", "error"]


@dataclass
class CategoryDictionary:
    """A column's distinct non-null values as ``(value, n, idx)`` entries, and the number of entries."""

    entries: Lookup
    size: int


def fit_dictionaries(
    df: DataFrame,
    columns: Sequence[str],
    inline_limit: int = INLINE_LIMIT,
    weight: Column | int = 1,
) -> dict[str, CategoryDictionary]:
    """Index the values of same-typed columns from 0, by descending frequency and then ascending value.

    All columns share a single scan if their combined cardinality is low. Otherwise each is sorted separately.
    ``weight`` is the frequency weight of each row.
    """
    sort_order = [F.desc("n"), F.col("value")]
    counts_df = (
        df.unpivot(
            [F.lit(weight).alias("weight")],
            [named(name) for name in columns],
            "column_name",
            "value",
        )
        .groupBy("column_name", "value")
        .agg(F.expr("sum(weight) FILTER (WHERE value IS NOT NULL) AS n"))
        .filter("n > 0")
    )
    records = collect_inline_records(counts_df.orderBy(*sort_order), inline_limit)
    if records is not None:
        schema = StructType(
            [
                counts_df.schema["value"],
                counts_df.schema["n"],
                StructField("idx", LongType()),
            ]
        )
        entries_by_column: dict[str, list] = {name: [] for name in columns}
        for record in records:
            entries = entries_by_column[record.pop("column_name")]
            entries.append({**record, "idx": len(entries)})
        return {
            name: CategoryDictionary(InlineLookup(entries, schema), len(entries))
            for name, entries in entries_by_column.items()
        }
    if len(columns) > 1:
        return {
            name: fit_dictionaries(df, [name], inline_limit, weight)[name]
            for name in columns
        }
    ranked_df, size = add_row_numbers(counts_df.drop("column_name"), sort_order, "idx")
    return {columns[0]: CategoryDictionary(StoredLookup(ranked_df), size)}


@dataclass(eq=False)
class CategoryIndex(Stage):
    """Adds ``<column>_index`` for each dictionary.

    ``unknown`` is the policy for null or unseen values: use the dictionary size (keep), return null or raise an error.
    """

    dictionaries: dict[str, CategoryDictionary]
    unknown: UnknownPolicy = "keep"

    def _transform(self, df: DataFrame) -> DataFrame:
        for column, dictionary in self.dictionaries.items():
            output_col = f"{column}_index"
            default = dictionary.size if self.unknown == "keep" else None
            df = dictionary.entries.attach(
                df,
                output_col,
                on=named(column),
                key="value",
                value="idx",
                default=default,
            )
            if self.unknown == "error":
                message = F.concat_ws(
                    ": ",
                    F.lit(f"null or unseen {column}"),
                    named(column).cast("string"),
                )
                df = df.withColumn(
                    output_col, F.coalesce(named(output_col), F.raise_error(message))
                )
        return df

    def decode(self, df: DataFrame) -> DataFrame:
        """Restore each column from its index. Out-of-range indices decode to null."""
        for column, dictionary in self.dictionaries.items():
            index_col = named(f"{column}_index").cast("bigint")
            df = dictionary.entries.attach(
                df, column, on=index_col, key="idx", value="value", default=None
            )
        return df

    def table(self, spark: SparkSession) -> DataFrame:
        """Return all dictionaries as one ``(column_name, value, idx, n)`` DataFrame."""
        dictionary_dfs = [
            dictionary.entries.table(spark).select(
                F.lit(column).alias("column_name"), "value", "idx", "n"
            )
            for column, dictionary in self.dictionaries.items()
        ]
        return reduce(DataFrame.unionByName, dictionary_dfs)


@dataclass(eq=False)
class CategoryIndexer(StageEstimator):
    """Fits a dictionary per column. Set ``inline_limit`` to 0 for columns known to have high cardinality."""

    columns: Sequence[str]
    unknown: UnknownPolicy = "keep"
    inline_limit: int = INLINE_LIMIT

    def _fit(self, df: DataFrame) -> CategoryIndex:
        return CategoryIndex(
            fit_dictionaries(df, self.columns, self.inline_limit), self.unknown
        )

    def fit_weighted(self, df: DataFrame, weight: Column) -> CategoryIndex:
        """Fit using ``weight`` as each row's frequency, for example on precomputed counts."""
        return CategoryIndex(
            fit_dictionaries(df, self.columns, self.inline_limit, weight), self.unknown
        )
