"""Equal-frequency binning for numeric columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidefit.functions.literals import complex_literal, named
from tidefit.functions.missing import is_finite
from tidefit.functions.values import bin_index
from tidefit.operators.ordering import assign_range_buckets, with_running_totals
from tidefit.operators.sketches import approx_quantiles
from tidefit.operators.stages import StageEstimator, Stage


def exact_quantiles(
    rows: DataFrame, columns: Sequence[str], bins: int
) -> dict[str, list[float]]:
    """Return each column's exact quantiles: the distinct values at ranks ceil(k n / bins) among its n finite values."""
    values_df = rows.unpivot(
        [],
        [named(name).cast("double").alias(name) for name in columns],
        "name",
        "value",
    )
    counts_df = (
        values_df.filter(is_finite(F.col("value")))
        .groupBy("name", "value")
        .agg(F.count("*").alias("n"))
    )
    ranked_df = with_running_totals(
        assign_range_buckets(counts_df, "value"), ["name"], "value", ["n"]
    )
    # A value is the k-th quantile if and only if first_k <= k <= last_k.
    first_k = f"(running_n - n) * {bins} div total_n + 1"
    last_k = f"least(running_n * {bins} div total_n, {bins - 1})"
    quantile_rows = (
        ranked_df.filter(f"{first_k} <= {last_k}").select("name", "value").collect()
    )
    return {
        name: sorted(row.value for row in quantile_rows if row.name == name)
        for name in columns
    }


@dataclass(eq=False)
class Bins(Stage):
    """Adds ``<column>_bin``: the number of boundaries at or below the value, or null if the value is not finite."""

    boundaries: dict[str, list[float]]

    def _transform(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {
                f"{name}_bin": F.when(
                    is_finite(named(name)), bin_index(named(name), boundaries)
                )
                for name, boundaries in self.boundaries.items()
            }
        )

    def edges(self, column: str) -> tuple[Column, Column]:
        """Return the lower and upper boundaries of a transformed row's bin, with null for an unbounded side."""
        boundaries = complex_literal(self.boundaries[column], "array<double>")
        bin_idx = named(f"{column}_bin")
        return F.get(boundaries, bin_idx - 1), F.get(boundaries, bin_idx)


@dataclass(eq=False)
class QuantileBinner(StageEstimator):
    """Fits up to ``bins`` equal-frequency bins per column. Equal values always share a bin.

    Exact boundaries need a shuffle of the distinct values; approximate ones need a single scan.
    """

    columns: Sequence[str]
    bins: int = 10
    exact: bool = True

    def _fit(self, rows: DataFrame) -> Bins:
        quantiles = (exact_quantiles if self.exact else approx_quantiles)(
            rows, self.columns, self.bins
        )
        return Bins({name: sorted(set(values)) for name, values in quantiles.items()})
