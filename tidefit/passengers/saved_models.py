"""Score with models from the ``saved_models`` table, each with its own imputation values and category labels.

Models are embedded in the query plan as literals, so scoring is a projection with no joins,
shuffles or Python UDFs, in both batch and streaming queries.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidefit.functions.literals import complex_literal
from tidefit.functions.missing import finite_or_null
from tidefit.functions.values import label_index
from tidefit.operators.logistic import linear_margin, with_scores
from tidefit.operators.stages import StagePipeline
from tidefit.passengers.preparation import (
    CATEGORICAL_COLUMNS,
    FEATURES,
    NUMERIC_COLUMNS,
    AddTitle,
    FixedFills,
    alone,
)
from tidefit.passengers.tables import SCHEMAS, read_table

MODELS_PER_SCAN = 64
_MODEL_TYPE = f"struct<{SCHEMAS['saved_models']}>"

SavedModel = dict[str, Any]


def get_latest_models(models_df: DataFrame, n: int) -> list[SavedModel]:
    """Return up to ``n`` models in descending ``model_id`` order."""
    return [row.asDict() for row in models_df.orderBy(F.desc("model_id")).take(n)]


def load_latest_model(spark: SparkSession, data_dir: str) -> SavedModel:
    """Load the active model, which is the one with the highest ``model_id``."""
    models = get_latest_models(read_table(spark, data_dir, "saved_models"), 1)
    if not models:
        raise LookupError(f"there is no saved model in {data_dir}")
    return models[0]


def model_literal(model: SavedModel) -> Column:
    return complex_literal(model, _MODEL_TYPE)


def prepare_for_scoring(passengers_df: DataFrame) -> DataFrame:
    """Apply the preprocessing shared by all saved models."""
    return StagePipeline([AddTitle(), FixedFills()]).transform(passengers_df)


def category_index(model: Column, category: str) -> Column:
    """Return the value's index in the model's category labels, or the label count for an unseen value."""
    return label_index(model[f"{category}_labels"], F.col(category))


def features(model: Column) -> list[Column]:
    """Build the ten features from ``prepare_for_scoring`` output, using the model's imputation values and labels."""
    numeric_cols = {
        name: F.coalesce(finite_or_null(F.col(name)), model[f"fill_{name}"])
        for name in NUMERIC_COLUMNS
    }
    num_relatives = numeric_cols["sibsp"] + numeric_cols["parch"]
    return [
        *numeric_cols.values(),
        num_relatives,
        alone(num_relatives),
        *(category_index(model, c) for c in CATEGORICAL_COLUMNS),
    ]


def encode(
    passengers_df: DataFrame, model: SavedModel, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns and the ten features encoded for the given model."""
    feature_cols = (
        column.cast("double").alias(name)
        for name, column in zip(FEATURES, features(model_literal(model)))
    )
    return prepare_for_scoring(passengers_df).select(*keep, *feature_cols)


def margin(model: Column) -> Column:
    """Return the model's log-odds for rows from ``prepare_for_scoring``."""
    weights = model["weights"]
    return linear_margin(
        model["intercept"],
        (F.get(weights, k) for k in range(len(FEATURES))),
        features(model),
    )


def score(passengers_df: DataFrame, model: SavedModel) -> DataFrame:
    """Add the model's ``margin``, ``probability`` and ``prediction`` columns. No rows are dropped."""
    return with_scores(prepare_for_scoring(passengers_df), margin(model_literal(model)))


def score_with_models(
    passengers_df: DataFrame,
    models_df: DataFrame,
    models_per_scan: int = MODELS_PER_SCAN,
) -> DataFrame:
    """Return one scored row per passenger and model, with its ``model_id``. Each page of models shares one scan."""
    prepared_df = prepare_for_scoring(passengers_df)
    exploded_dfs = [
        prepared_df.withColumn(
            "_model", F.explode(complex_literal(page, f"array<{_MODEL_TYPE}>"))
        )
        for page in _paginate_models(models_df, models_per_scan)
    ]
    scored_df = with_scores(
        reduce(DataFrame.union, exploded_dfs), margin(F.col("_model"))
    )
    return scored_df.select("*", "_model.model_id").drop("_model")


def _paginate_models(
    models_df: DataFrame, page_size: int
) -> Iterator[list[SavedModel]]:
    """Yield all models in pages of ``page_size``. The last page is partial or empty."""
    page = get_latest_models(models_df, page_size)
    yield page
    while len(page) == page_size:
        page = get_latest_models(
            models_df.filter(F.col("model_id") < page[-1]["model_id"]), page_size
        )
        yield page
