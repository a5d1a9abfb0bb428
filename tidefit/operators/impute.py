"""Stages that handle missing values by imputing them from training data or dropping sparse columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidefit.functions.literals import named
from tidefit.functions.missing import finite_or_null, is_missing
from tidefit.operators.lookup import INLINE_LIMIT, Lookup, build_lookup
from tidefit.operators.profile import group_means, count_missing
from tidefit.operators.stages import StageEstimator, Stage

MAX_MISSING_SHARE = 0.5


@dataclass(eq=False)
class NonFiniteToNull(Stage):
    """Replaces NaN and infinite values with null, so that later stages impute them as missing values."""

    columns: Sequence[str]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: finite_or_null(named(name)) for name in self.columns}
        )


@dataclass(eq=False)
class ConstantFill(Stage):
    """Replaces null and NaN with one constant per column."""

    fills: dict[str, Any]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: F.when(is_missing(df.schema[name]), fill_value).otherwise(
                    named(name)
                )
                for name, fill_value in self.fills.items()
            }
        )


@dataclass(eq=False)
class ModeImputer(StageEstimator):
    """Computes each column's most frequent non-missing value, choosing the smallest on ties.

    Spark's ``mode`` collects all distinct values in one task. This estimator instead counts them in a
    single shuffle for all columns, and each task sends only its top value to the final aggregation.
    """

    columns: Sequence[str]

    def _fit(self, df: DataFrame) -> ConstantFill:
        return self.fit_weighted(df, F.lit(1))

    def fit_weighted(self, df: DataFrame, weight: Column) -> ConstantFill:
        """Fit using ``weight`` as each row's frequency, for example on precomputed counts."""
        columns_by_alias = {f"value_{i}": name for i, name in enumerate(self.columns)}
        non_missing_cols = [
            F.when(~is_missing(df.schema[name]), named(name)).alias(alias)
            for alias, name in columns_by_alias.items()
        ]
        modes = (
            df.select(*non_missing_cols, weight.alias("weight"))
            .groupingSets([[alias] for alias in columns_by_alias], *columns_by_alias)
            .agg(F.sum("weight").alias("n"))
            .selectExpr(
                *(
                    f"min_by({alias}, struct(-n, {alias})) FILTER (WHERE {alias} IS NOT NULL)"
                    for alias in columns_by_alias
                )
            )
            .first()
        )
        return ConstantFill(dict(zip(self.columns, modes)))


@dataclass(eq=False)
class GroupMeanFill(Stage):
    """Replaces null and NaN with the group's fill value, falling back to ``overall`` if it has none."""

    column: str
    by: str
    fills: Lookup
    overall: float | None

    def _transform(self, df: DataFrame) -> DataFrame:
        imputed_col = F.when(
            is_missing(df.schema[self.column]), F.col("_fill")
        ).otherwise(named(self.column))
        return (
            self.fills.attach(
                df,
                "_fill",
                on=named(self.by),
                key="key",
                value="fill",
                default=self.overall,
            )
            .withColumn(self.column, imputed_col)
            .drop("_fill")
        )


@dataclass(eq=False)
class GroupMeanImputer(StageEstimator):
    """Computes the per-group and overall means of a column's finite values.

    Null keys form their own group. If ``decimals`` is set, means are rounded half away from zero.
    Set ``inline_limit`` to 0 for a key that is known to have high cardinality.
    """

    column: str
    by: str
    decimals: int | None = None
    inline_limit: int = INLINE_LIMIT

    def _fit(self, df: DataFrame) -> GroupMeanFill:
        return self.fit_means(
            group_means(df, [named(self.by).alias("key")], self.column)
        )

    def fit_means(self, means_df: DataFrame) -> GroupMeanFill:
        """Fit on precomputed ``group_means`` output whose grouping column is named ``key``."""
        fill_lookup = build_lookup(
            means_df.withColumn("fill", self._rounded(F.col("mean"))),
            F.desc("n"),
            self.inline_limit,
        )
        overall_mean = self._rounded(F.try_divide(F.sum("total"), F.sum("n_finite")))
        return GroupMeanFill(
            self.column,
            self.by,
            fill_lookup,
            fill_lookup.table(means_df.sparkSession).agg(overall_mean).first()[0],
        )

    def _rounded(self, mean: Column) -> Column:
        return mean if self.decimals is None else F.round(mean, self.decimals)


@dataclass(eq=False)
class DropColumns(Stage):
    """Drops the given columns, ignoring any that are not in the schema."""

    columns: Sequence[str]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.drop(*self.columns)


@dataclass(eq=False)
class SparseColumnDropper(StageEstimator):
    """Identifies the columns whose fraction of missing values exceeds ``max_missing``."""

    max_missing: float = MAX_MISSING_SHARE

    def _fit(self, df: DataFrame) -> DropColumns:
        return self.fit_profile(count_missing(df))

    def fit_profile(self, profile_df: DataFrame) -> DropColumns:
        """Fit on precomputed ``count_missing`` output."""
        sparse_columns_df = profile_df.filter(
            F.try_divide("n_missing", "n_rows") > self.max_missing
        )
        return DropColumns([row.column_name for row in sparse_columns_df.collect()])
