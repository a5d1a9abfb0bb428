"""Jobs that derive, index and bin passenger features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidefit.functions.text import extract_text_before
from tidefit.operators.binning import QuantileBinner
from tidefit.operators.hot_keys import with_group_sizes
from tidefit.operators.indexing import CategoryIndexer
from tidefit.operators.profile import describe_features
from tidefit.operators.splits import KeyedSplit
from tidefit.operators.stages import publish_stage, read_published_stage
from tidefit.operators.vectors import assemble_vector
from tidefit.passengers import saved_models
from tidefit.passengers.preparation import (
    CATEGORICAL_COLUMNS,
    FEATURES,
    FixedPreprocessor,
    family_size,
    feature_columns,
    fit_preprocessing_pipeline,
    build_fixed_cleaning_pipeline,
)
from tidefit.passengers.tables import KEY, LABEL, read_all_passengers, read_table
from tidefit.sources.storage import output_folder
from tidefit.sources.versions import publish

__all__ = [
    "category_dictionaries",
    "ticket_index",
    "category_decode",
    "fitted_features",
    "holdout_features",
    "feature_statistics",
    "travel_group_features",
    "fare_quantile_bins",
]


def category_dictionaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit category dictionaries for sex, port and title, assigning index 0 to the most frequent value.

    Saves the fitted indexer as the ``dictionaries`` stage.
    """
    indexer = CategoryIndexer(CATEGORICAL_COLUMNS).fit(
        build_fixed_cleaning_pipeline().transform(
            read_table(spark, data_dir, "passengers")
        )
    )
    publish_stage(indexer, output_folder(spark, output_dir) / "dictionaries")
    return indexer.table(spark).withColumn("idx", F.col("idx").cast("int"))


def ticket_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index tickets by their frequency in the labelled table, and encode every passenger's ticket.

    The dictionary has nearly as many rows as the table, so ranking and joining are distributed.
    """
    indexer = CategoryIndexer(["ticket"], inline_limit=0).fit(
        read_table(spark, data_dir, "passengers")
    )
    is_known = F.col("ticket_index") < indexer.dictionaries["ticket"].size
    return indexer.transform(read_all_passengers(spark, data_dir)).select(
        "source", KEY, "ticket_index", is_known.alias("known")
    )


def category_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and then decode each unlabelled passenger's sex, port and title using the latest model.

    Unseen categories decode to null.
    """
    model = saved_models.model_literal(saved_models.load_latest_model(spark, data_dir))
    unlabelled_df = saved_models.prepare_for_scoring(
        read_table(spark, data_dir, "new_passengers")
    )
    encoded_df = unlabelled_df.select(
        KEY,
        *(
            saved_models.category_index(model, c).alias(f"{c}_index")
            for c in CATEGORICAL_COLUMNS
        ),
    )
    return encoded_df.withColumns(
        {c: F.get(model[f"{c}_labels"], f"{c}_index") for c in CATEGORICAL_COLUMNS}
    )


def fitted_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the imputers and indexers once, then encode labelled and unlabelled passengers without dropping rows.

    Saves the pipeline as the ``encoder`` stage, and uses the reloaded copy to write ``features``.
    """
    output = output_folder(spark, output_dir)
    publish_stage(
        fit_preprocessing_pipeline(read_table(spark, data_dir, "passengers")),
        output / "encoder",
    )
    encoder = read_published_stage(output / "encoder")
    encoded_df = encoder.transform(read_all_passengers(spark, data_dir)).select(
        "source", KEY, *feature_columns()
    )
    publish(
        assemble_vector(encoded_df, FEATURES, allow_missing=True), output / "features"
    )
    return encoded_df


def holdout_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the train and test splits, fitting the encoder on the training split only to avoid data leakage."""
    passengers_df = read_table(spark, data_dir, "passengers")
    split = KeyedSplit(KEY)
    encoder = fit_preprocessing_pipeline(passengers_df.filter(split.is_train()))
    return encoder.transform(passengers_df).select(
        KEY, split.side().alias("side"), LABEL, *feature_columns()
    )


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the ten features over the training examples: range, mean, standard deviation and label correlation."""
    return describe_features(
        FixedPreprocessor(read_table(spark, data_dir, "passengers")).examples(),
        FEATURES,
        LABEL,
    )


def travel_group_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each passenger's declared family size, and group sizes by ticket and by (ticket, surname)."""
    passengers_df = read_table(spark, data_dir, "passengers").select(
        KEY,
        "ticket",
        extract_text_before(F.col("name"), ",").alias("surname"),
        family_size().alias("family_size"),
    )
    group_keys = {"n_on_ticket": ["ticket"], "n_same_surname": ["ticket", "surname"]}
    has_ticket = F.col("ticket") != ""
    return with_group_sizes(passengers_df, group_keys, unique_id=KEY).select(
        KEY,
        "surname",
        F.when(has_ticket, F.col("n_on_ticket")).alias("n_on_ticket"),
        F.when(has_ticket & F.isnotnull("surname"), F.col("n_same_surname")).alias(
            "n_same_surname"
        ),
        "family_size",
    )


def fare_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each fare to one of up to ten equal-frequency bins, using the exact deciles as bin edges."""
    passengers_df = read_table(spark, data_dir, "passengers")
    binner = QuantileBinner(["fare"], bins=10).fit(passengers_df)
    lower_edge, upper_edge = binner.edges("fare")
    return binner.transform(passengers_df).select(
        KEY,
        F.col("fare_bin").alias("bin"),
        lower_edge.alias("bin_from"),
        upper_edge.alias("bin_to"),
    )
