"""Jobs that run individual pipeline steps in isolation over a full table.

Use them to inspect a step's row-level output when debugging a feature or prediction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidefit.functions.missing import is_missing
from tidefit.functions.scores import is_binary_label
from tidefit.operators.binning import QuantileBinner
from tidefit.operators.impute import ConstantFill, DropColumns, GroupMeanImputer
from tidefit.operators.indexing import CategoryIndexer
from tidefit.operators.logistic import LogisticModel
from tidefit.operators.mllib_tuning import fit_on_fixed_split, build_mllib_tuner
from tidefit.operators.profile import group_means
from tidefit.operators.splits import KeyedSplit
from tidefit.operators.stages import StagePipeline, publish_stage
from tidefit.operators.training import LogisticEstimator
from tidefit.operators.vectors import VECTOR_COLUMN, assemble_vector, disassemble_vector
from tidefit.passengers import saved_models
from tidefit.passengers.prediction_file import publish_predictions
from tidefit.passengers.preparation import (
    CATEGORICAL_COLUMNS,
    FEATURES,
    GRID,
    NUMERIC_COLUMNS,
    DEFAULT_PORT,
    AddFamily,
    AddTitle,
    FixedPreprocessor,
    family_size,
    feature_columns,
    filled_age,
    fit_preprocessing_pipeline,
    build_fixed_cleaning_pipeline,
    raw_title,
    title,
)
from tidefit.passengers.tables import KEY, LABEL, read_table
from tidefit.plans.cleaning import port_counts
from tidefit.plans.evaluation import class_metrics
from tidefit.plans.training import (
    SETTINGS_SCHEMA,
    cross_validation_report,
    tuning_report,
)
from tidefit.sources.local import Preview, create_local_df
from tidefit.sources.storage import output_folder

__all__ = [
    "numeric_inputs",
    "without_free_text",
    "missing_flags",
    "nobody_survives",
    "raw_titles",
    "recoded_titles",
    "mean_age_by_title",
    "ages_filled_by_title",
    "ages_filled_by_class",
    "port_counts_around_fill",
    "ports_filled",
    "family_sizes",
    "alone_flags",
    "cabin_codes",
    "age_quartiles",
    "indexed_categories",
    "decoded_categories",
    "encoded_new_passengers",
    "assembled_features",
    "feature_sample",
    "first_scores",
    "grid_axis_effects",
    "cross_validation_summary",
    "mllib_tuning_report",
    "fresh_model_scores",
    "saved_model_export",
    "accuracy_by_scorer",
    "weighted_precision_by_scorer",
    "weighted_f1_by_scorer",
]


def numeric_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the label and the passthrough numeric features. No text columns are read."""
    return _read_passengers(spark, data_dir).select(
        KEY, F.col(LABEL).alias("label"), *NUMERIC_COLUMNS
    )


def without_free_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the name, ticket and cabin columns, which are identifiers rather than features."""
    return DropColumns(["name", "ticket", "cabin"]).transform(
        _read_passengers(spark, data_dir)
    )


def missing_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag, for each passenger and column, whether the value is null or NaN."""
    passengers = _read_passengers(spark, data_dir)
    flags = [
        is_missing(field).alias(f"{field.name}_missing")
        for field in passengers.schema
        if field.name != KEY
    ]
    return passengers.select(KEY, *flags)


def nobody_survives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label with a constant prediction of 0 as a trivial baseline."""
    return _read_passengers(spark, data_dir).select(
        KEY, LABEL, F.lit(0).alias("prediction")
    )


def raw_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title from each name."""
    return _read_passengers(spark, data_dir).select(
        KEY, "name", raw_title().alias("raw_title")
    )


def recoded_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's title before and after rare titles are recoded."""
    return _read_passengers(spark, data_dir).select(
        KEY, raw_title().alias("raw_title"), title().alias("title")
    )


def mean_age_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean age per title, ignoring non-finite values."""
    means = group_means(
        AddTitle().transform(_read_passengers(spark, data_dir)), ["title"], "age"
    )
    return means.selectExpr("title", "n", "mean AS mean_age")


def ages_filled_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each age before and after imputation with the per-title constant."""
    with_title = AddTitle().transform(_read_passengers(spark, data_dir))
    return with_title.select(KEY, "title", "age", filled_age().alias("filled_age"))


def ages_filled_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages with the travel class mean, as an alternative when names are unavailable."""
    passengers = _read_passengers(spark, data_dir)
    imputer = GroupMeanImputer("age", by="pclass", decimals=0).fit(passengers)
    return imputer.transform(passengers).select(KEY, "pclass", "age")


def port_counts_around_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the passengers per port before and after null ports are filled."""
    return port_counts(_read_passengers(spark, data_dir))


def ports_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null embarkation ports with the default port."""
    return (
        ConstantFill({"embarked": DEFAULT_PORT})
        .transform(_read_passengers(spark, data_dir))
        .select(KEY, "embarked")
    )


def family_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each passenger's family size as the number of relatives aboard."""
    return _read_passengers(spark, data_dir).select(
        KEY, "sibsp", "parch", family_size().alias("family_size")
    )


def alone_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the passengers who are known to travel alone."""
    return (
        AddFamily()
        .transform(_read_passengers(spark, data_dir))
        .select(KEY, "family_size", "alone")
    )


def cabin_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each passenger's cabin list into one row per code, with its zero-based position."""
    codes = F.array_remove(F.split("cabin", " "), "")
    return _read_passengers(spark, data_dir).select(
        KEY, F.posexplode(codes).alias("position", "code")
    )


def age_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin unlabelled passengers by age, using exact quartiles fitted on the labelled passengers."""
    bins = QuantileBinner(["age"], bins=4).fit(_read_passengers(spark, data_dir))
    return bins.transform(_read_new_passengers(spark, data_dir)).select(
        KEY, "age", "age_bin"
    )


def indexed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's sex, port and title with their category indexes. Nulls get a null index."""
    cleaned = (
        build_fixed_cleaning_pipeline()
        .transform(_read_passengers(spark, data_dir))
        .select(KEY, *CATEGORICAL_COLUMNS)
    )
    return (
        CategoryIndexer(CATEGORICAL_COLUMNS, unknown="null")
        .fit(cleaned)
        .transform(cleaned)
    )


def decoded_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index and then decode the sex and port of unlabelled passengers. Unseen values become null."""
    columns = ["sex", "embarked"]
    indexer = CategoryIndexer(columns).fit(_read_passengers(spark, data_dir))
    return indexer.decode(
        indexer.transform(_read_new_passengers(spark, data_dir).select(KEY, *columns))
    )


def encoded_new_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode unlabelled passengers with the fitted ``FixedPreprocessor`` stages to inspect remaining missing values."""
    encoder = FixedPreprocessor(_read_passengers(spark, data_dir)).encoder
    return encoder.transform(_read_new_passengers(spark, data_dir)).select(
        KEY, *feature_columns()
    )


def assembled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each example's MLlib feature vector and unpack its ten elements for inspection."""
    return disassemble_vector(
        _build_feature_vectors(FixedPreprocessor(_read_passengers(spark, data_dir))),
        FEATURES,
    )


def feature_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the feature vectors of the first three examples via pandas, as a notebook would."""
    sample = Preview(
        _build_feature_vectors(
            FixedPreprocessor(_read_passengers(spark, data_dir))
        ).orderBy(KEY),
        n=3,
    ).pandas()
    records = [
        {**row, **dict(zip(FEATURES, row[VECTOR_COLUMN]))}
        for row in sample.to_dict("records")
    ]
    return create_local_df(
        spark,
        records,
        f"{KEY} bigint, {LABEL} int, " + ", ".join(f"{f} double" for f in FEATURES),
    )


def first_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the first ten unlabelled passengers by id to spot-check the latest model."""
    sample = _read_new_passengers(spark, data_dir).orderBy(KEY).limit(10)
    scored = saved_models.score(sample, saved_models.load_latest_model(spark, data_dir))
    return scored.select(KEY, "probability", "prediction")


def grid_axis_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate validation F1 by hyperparameter and value to show each hyperparameter's effect."""
    param_columns = [
        F.col(name).cast("double")
        for name in ("strength", "max_iter", "tol", "l1_share")
    ]
    return (
        tuning_report(spark, data_dir, output_dir)
        .unpivot(["validation_f1", "chosen"], param_columns, "axis", "value")
        .groupBy("axis", "value")
        .agg(
            F.count("*").alias("n_candidates"),
            F.avg("validation_f1").alias("mean_f1"),
            F.max("validation_f1").alias("best_f1"),
            F.bool_or("chosen").alias("chosen"),
        )
    )


def cross_validation_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate the grid and report the mean and standard deviation of each candidate's F1 across folds."""
    return (
        cross_validation_report(spark, data_dir, output_dir)
        .groupBy(
            "candidate", "strength", "max_iter", "tol", "l1_share", "chosen", "mean_f1"
        )
        .agg(F.stddev("fold_f1").alias("f1_stddev"))
    )


def mllib_tuning_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the grid search with MLlib's solver to cross-check ``tuning_report``.

    The validation set is selected by id. The best model is refitted on all examples and saved as ``model``.
    """
    preprocessor = FixedPreprocessor(_read_passengers(spark, data_dir))
    tuned = fit_on_fixed_split(
        build_mllib_tuner(LABEL, GRID),
        _build_feature_vectors(preprocessor),
        KeyedSplit(KEY).is_fit(),
    )
    f1_scores = tuned.validationMetrics
    best_model = tuned.bestModel
    best_index = f1_scores.index(max(f1_scores))
    means = (
        preprocessor.examples()
        .agg(*(F.avg(name).alias(name) for name in [LABEL, *NUMERIC_COLUMNS]))
        .first()
        .asDict()
    )
    if 0 < means[LABEL] < 1:
        classifier = LogisticModel(
            FEATURES, best_model.intercept, best_model.coefficients.toArray().tolist()
        )
        model = StagePipeline([preprocessor.filling_encoder(means), classifier])
        publish_stage(
            model,
            output_folder(spark, output_dir) / "model",
            chosen=GRID[best_index]._asdict(),
        )
    records = [
        {
            "candidate": index,
            **params._asdict(),
            "validation_f1": f1,
            "chosen": index == best_index,
        }
        for index, (params, f1) in enumerate(zip(GRID, f1_scores))
    ]
    return create_local_df(
        spark,
        records,
        f"candidate int, {SETTINGS_SCHEMA}, validation_f1 double, chosen boolean",
    )


def fresh_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the preprocessing pipeline and an untuned model, and return class probabilities for unlabelled passengers."""
    passengers = _read_passengers(spark, data_dir)
    stages = [
        fit_preprocessing_pipeline(passengers),
        LogisticEstimator(FEATURES, LABEL),
    ]
    model = StagePipeline.fit(stages, passengers.where(is_binary_label(F.col(LABEL))))
    return model.transform(_read_new_passengers(spark, data_dir)).selectExpr(
        KEY,
        "margin",
        "1 - probability AS probability_0",
        "probability AS probability_1",
        "prediction",
    )


def saved_model_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export predictions from the latest saved model to ``predictions_csv`` without retraining."""
    new_passengers = _read_new_passengers(spark, data_dir)
    scored = saved_models.score(
        new_passengers, saved_models.load_latest_model(spark, data_dir)
    )
    output = output_folder(spark, output_dir) / "predictions_csv"
    return publish_predictions(
        scored.withColumnRenamed("prediction", LABEL), new_passengers, output
    )


def accuracy_by_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's accuracy."""
    return class_metrics(spark, data_dir).select("scorer", "n", "accuracy")


def weighted_precision_by_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's precision over both classes, weighted by support."""
    return class_metrics(spark, data_dir).select("scorer", "n", "weighted_precision")


def weighted_f1_by_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's weighted F1, the metric used for tuning."""
    return class_metrics(spark, data_dir).select("scorer", "n", "weighted_f1")


def _read_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers")


def _read_new_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "new_passengers")


def _build_feature_vectors(preprocessor: FixedPreprocessor) -> DataFrame:
    return assemble_vector(
        preprocessor.examples().select(KEY, LABEL, *feature_columns()), FEATURES
    )
