"""Preprocess passenger records into the model's ten features.

There are two pipelines. The fixed pipeline imputes age and port with constants and filters out rows
that still have missing features. The learned pipeline fits all imputation values on the training
data and preserves every row, as scoring requires.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidefit.functions.missing import is_finite
from tidefit.functions.scores import is_binary_label
from tidefit.functions.text import extract_word_before_period
from tidefit.functions.values import all_true, fill_nulls_by_group, flag, row_sum
from tidefit.operators.impute import (
    ConstantFill,
    GroupMeanImputer,
    ModeImputer,
    NonFiniteToNull,
)
from tidefit.operators.indexing import CategoryIndexer
from tidefit.operators.rows import find_invalid_rows, filter_without_pushdown
from tidefit.operators.stages import StagePipeline, Stage
from tidefit.operators.training import FitResult, publish_model
from tidefit.operators.tuning import settings_grid
from tidefit.passengers.tables import LABEL
from tidefit.session import run_concurrently
from tidefit.sources.storage import Location

NUMERIC_COLUMNS = ["pclass", "age", "sibsp", "parch", "fare"]
CATEGORICAL_COLUMNS = ["sex", "embarked", "title"]
FEATURES = [
    *NUMERIC_COLUMNS,
    "family_size",
    "alone",
    *(f"{name}_index" for name in CATEGORICAL_COLUMNS),
]

# Maps each rare title to a common title.
TITLE_RECODING = {
    "Mlle": "Miss",
    "Mme": "Miss",
    "Ms": "Miss",
    "Capt": "Mr",
    "Don": "Mr",
    "Dr": "Mr",
    "Major": "Mr",
    "Sir": "Mr",
    "Countess": "Mrs",
    "Lady": "Mrs",
    "Col": "Other",
    "Jonkheer": "Other",
    "Rev": "Other",
}
# Imputation defaults for missing ages (by title) and embarkation ports.
AGE_BY_TITLE = {"Master": 5, "Miss": 22, "Mr": 33, "Mrs": 36, "Other": 46}
DEFAULT_PORT = "S"

# Maximum size of a category dictionary stored inline in a saved model row.
MAX_LISTED_LABELS = 100_000

_CONTINUOUS_COLUMNS = ["age", "fare"]
_DISCRETE_COLUMNS = ["pclass", "sibsp", "parch"]
_COMMON_TITLES = {word: word for word in ("Mr", "Miss", "Mrs", "Master")}

# Hyperparameter grid for tuning (16 candidates).
GRID = settings_grid(
    strength=(0.01, 0.1), max_iter=(5, 10), tol=(1e-4, 1e-5), l1_share=(0.25, 0.75)
)


def raw_title() -> Column:
    """Extract the title from the name without recoding, e.g. ``Mlle`` from ``Roe, Mlle. Ada``."""
    return extract_word_before_period(F.col("name"), _COMMON_TITLES)


def title() -> Column:
    """Extract the title from the name, recoding rare titles."""
    return extract_word_before_period(F.col("name"), _COMMON_TITLES | TITLE_RECODING)


def filled_age() -> Column:
    """Return ``age`` with nulls replaced by the default for the row's ``title``."""
    return fill_nulls_by_group(F.col("age"), F.col("title"), AGE_BY_TITLE)


def filled_port() -> Column:
    return F.coalesce("embarked", F.lit(DEFAULT_PORT))


def family_size() -> Column:
    """Return the number of relatives aboard, excluding the passenger."""
    return row_sum(F.col("sibsp").cast("bigint"), F.col("parch"))


def alone(num_relatives: Column) -> Column:
    """Return 1 if the passenger has no relatives aboard, otherwise 0 (including when the count is null)."""
    return flag(num_relatives == 0)


@dataclass(eq=False)
class AddTitle(Stage):
    """Adds the ``title`` column."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("title", title())


@dataclass(eq=False)
class FixedFills(Stage):
    """Imputes null ages (by title) and null ports with fixed defaults."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({"age": filled_age(), "embarked": filled_port()})


@dataclass(eq=False)
class AddFamily(Stage):
    """Adds the ``family_size`` and ``alone`` columns."""

    def _transform(self, df: DataFrame) -> DataFrame:
        num_relatives = family_size()
        return df.withColumns(
            {"family_size": num_relatives, "alone": alone(num_relatives)}
        )


def build_fixed_cleaning_pipeline() -> StagePipeline:
    """Build the fixed preprocessing stages that need no fitting. The pipeline is idempotent."""
    return StagePipeline([AddTitle(), FixedFills(), AddFamily()])


def feature_columns() -> list[Column]:
    """Return the ten feature columns cast to double."""
    return [F.expr(f"double({name}) AS {name}") for name in FEATURES]


def validity_checks(with_label: bool = False) -> dict[str, Column]:
    """Return validity predicates for the cleaned feature inputs, and optionally the label, keyed by column."""
    checks = {name: is_finite(F.col(name)) for name in _CONTINUOUS_COLUMNS}
    checks |= {
        name: F.isnotnull(name) for name in ("pclass", "sibsp", "parch", "sex", "name")
    }
    if with_label:
        checks[LABEL] = is_binary_label(F.col(LABEL))
    return checks


def with_title_only(passengers_df: DataFrame) -> DataFrame:
    """Add ``title`` and drop the free text that preprocessing doesn't need, so rows are cheap to store.

    ``name`` is replaced with the title rather than dropped, so null checks on it still work.
    """
    return (
        AddTitle()
        .transform(passengers_df)
        .withColumn("name", F.col("title"))
        .drop("ticket", "cabin")
    )


class FixedPreprocessor:
    """Applies fixed preprocessing to a DataFrame, fitting the category dictionaries on all of its rows.

    Set ``titled`` if the input comes from ``with_title_only``.
    """

    def __init__(self, passengers_df: DataFrame, titled: bool = False) -> None:
        cleaning = build_fixed_cleaning_pipeline()
        self._cleaned = (
            StagePipeline([FixedFills(), AddFamily()]) if titled else cleaning
        ).transform(passengers_df)
        self._index = CategoryIndexer(CATEGORICAL_COLUMNS).fit(self._cleaned)
        self.encoder = StagePipeline([*cleaning.stages, self._index])

    def filling_encoder(self, means: Mapping[str, float]) -> StagePipeline:
        """Build a scoring encoder that mean-imputes remaining missing numeric values, rounding for discrete columns."""
        imputer = ConstantFill(
            {
                name: means[name] if name in _CONTINUOUS_COLUMNS else round(means[name])
                for name in NUMERIC_COLUMNS
            }
        )
        return StagePipeline(
            [
                AddTitle(),
                FixedFills(),
                NonFiniteToNull(_CONTINUOUS_COLUMNS),
                imputer,
                AddFamily(),
                self._index,
            ]
        )

    def publish(self, fit: FitResult, output: Location, **notes: Any) -> bool:
        """Publish the model with the preprocessing needed to score any passenger, if training saw both classes."""
        return publish_model(self.filling_encoder(fit.means), fit, output, **notes)

    def labels(self, category: str) -> list[str]:
        """Return a categorical column's values in index order."""
        dictionary = self._index.dictionaries[category]
        if dictionary.size > MAX_LISTED_LABELS:
            raise ValueError(
                f"{category} has {dictionary.size} values, too many to list in a saved model"
            )
        entries_df = dictionary.entries.table(self._cleaned.sparkSession).select(
            "idx", "value"
        )
        return [value for _, value in sorted(entries_df.collect())]

    def complete_rows(self) -> DataFrame:
        """Return the encoded rows that have all ten features."""
        return self._index.transform(
            filter_without_pushdown(self._cleaned, all_true(validity_checks().values()))
        )

    def incomplete_rows(self) -> DataFrame:
        """Return the cleaned rows that fail feature validation, with a ``problems`` column."""
        return find_invalid_rows(self._cleaned, validity_checks())

    def examples(self) -> DataFrame:
        """Return the complete rows that also have a label of 0 or 1."""
        return self.complete_rows().filter(is_binary_label(F.col(LABEL)))

    def non_examples(self) -> DataFrame:
        """Return the cleaned rows that fail feature or label validation, with a ``problems`` column."""
        return find_invalid_rows(self._cleaned, validity_checks(with_label=True))


def fit_preprocessing_pipeline(passengers_df: DataFrame) -> StagePipeline:
    """Fit the imputers and category indexer. The resulting pipeline encodes any row and never uses labels.

    A single scan computes fare counts, plus counts and age totals for the few combinations of the other columns.
    All three estimators are fitted on these aggregates. The port dictionary can be fitted before imputation,
    because mode imputation only increases the count of the port that already ranks first.
    """
    base_pipeline = StagePipeline([AddTitle(), NonFiniteToNull(_CONTINUOUS_COLUMNS)])
    group_cols = [*_DISCRETE_COLUMNS, *CATEGORICAL_COLUMNS]
    agg_exprs = [
        "grouping(title) = 0 AS by_title",
        "count(*) AS n",
        "count(age) AS n_finite",
        "sum(age) AS total",
    ]
    counts_df = (
        base_pipeline.transform(passengers_df)
        .groupingSets([group_cols, ["fare"]], *group_cols, "fare")
        .agg(*map(F.expr, agg_exprs))
    )
    age_stats_df = (
        counts_df.filter("by_title")
        .groupBy(F.col("title").alias("key"))
        .agg(*(F.sum(name).alias(name) for name in ("n", "n_finite", "total")))
        .withColumn("mean", F.try_divide("total", "n_finite"))
    )
    try:
        counts_df.persist().count()
        fitted_stages = run_concurrently(
            passengers_df.sparkSession,
            lambda: GroupMeanImputer("age", by="title", decimals=0).fit_means(
                age_stats_df
            ),
            lambda: ModeImputer([*_DISCRETE_COLUMNS, "fare", "embarked"]).fit_weighted(
                counts_df, F.col("n")
            ),
            lambda: CategoryIndexer(CATEGORICAL_COLUMNS).fit_weighted(
                counts_df, F.col("n")
            ),
        )
    finally:
        counts_df.unpersist()
    return StagePipeline([*base_pipeline.stages, *fitted_stages, AddFamily()])
