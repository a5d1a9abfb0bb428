"""Jobs that export the baseline any model should beat, and validate and grade external submissions.

Each submission is aggregated to one row per id before joining, so a heavily duplicated id
cannot skew the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidefit.functions.scores import is_binary_label
from tidefit.functions.values import flag
from tidefit.passengers.records import confirmed_outcomes
from tidefit.passengers.tables import KEY, LABEL, PREDICTION_HEADER, read_table
from tidefit.sources.csv_files import publish_csv
from tidefit.sources.storage import output_folder

__all__ = ["sex_baseline_export", "submission_validation", "submission_grading"]


def sex_baseline_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export baseline predictions, based only on sex, to ``baseline_csv``."""
    predictions = read_table(spark, data_dir, "new_passengers").select(
        KEY, _baseline_prediction().alias(LABEL)
    )
    return publish_csv(
        predictions,
        output_folder(spark, output_dir) / "baseline_csv",
        PREDICTION_HEADER,
    )


def submission_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each submission has exactly one valid prediction per unlabelled passenger and no extra rows."""
    new_passengers = read_table(spark, data_dir, "new_passengers")
    return (
        read_table(spark, data_dir, "submissions")
        .groupBy("submission", KEY)
        .agg(
            F.count("*").alias("n"),
            F.count_if(is_binary_label(F.col(LABEL))).alias("n_good_class"),
        )
        .join(new_passengers.select(KEY, F.lit(True).alias("known")), KEY, "left")
        .groupBy("submission")
        .agg(
            F.expr("sum(n) AS n_rows"),
            (new_passengers.agg(F.count("*")).scalar() - F.count("known")).alias(
                "n_missing"
            ),
            F.expr("sum(if(known, 0, n)) AS n_unknown"),
            F.expr(f"count_if(n > 1 AND {KEY} IS NOT NULL) AS n_repeated"),
            F.expr("sum(n - n_good_class) AS n_bad_class"),
        )
        .withColumn(
            "valid", F.expr("n_missing + n_unknown + n_repeated + n_bad_class = 0")
        )
    )


def submission_grading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade the submissions against the confirmed outcomes, rank them, and compare them with the baseline.

    Missing or conflicting predictions for a passenger count as incorrect.
    """
    outcomes = confirmed_outcomes(
        read_table(spark, data_dir, "outcomes")
    ).withColumnRenamed(LABEL, "outcome")
    baseline = read_table(spark, data_dir, "new_passengers").select(
        KEY, _baseline_prediction().alias("baseline")
    )
    eval_df = baseline.join(outcomes, KEY)
    totals = eval_df.selectExpr(
        "struct(count(*) AS n_graded, count_if(baseline = outcome) AS baseline_correct)"
    )

    # The unpartitioned window ranks only one row per submission, regardless of file size.
    rank = F.rank().over(Window.orderBy(F.desc("n_correct")))
    prediction = F.when(is_binary_label(F.col(LABEL)), F.col(LABEL))
    return (
        read_table(spark, data_dir, "submissions")
        .groupBy("submission", KEY)
        .agg(
            F.when(F.min(prediction) == F.max(prediction), F.max(prediction)).alias(
                "answer"
            )
        )
        .join(eval_df, KEY, "left")
        .groupBy("submission")
        .agg(
            F.expr("count(answer, outcome) AS n_answered"),
            F.expr("count_if(answer = outcome) AS n_correct"),
        )
        .withColumn("totals", totals.scalar())
        .select(
            "submission",
            "totals.n_graded",
            "n_answered",
            "n_correct",
            F.try_divide("n_correct", "totals.n_graded").alias("accuracy"),
            rank.alias("place"),
            F.expr("n_correct > totals.baseline_correct AS beats_baseline"),
        )
    )


def _baseline_prediction() -> Column:
    return flag(F.col("sex") == "female")
