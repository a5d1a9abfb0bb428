"""Data profiling reports on the raw passenger tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidefit.functions.missing import finite_or_null
from tidefit.functions.scores import is_binary_label
from tidefit.functions.values import recode
from tidefit.operators.binning import Bins
from tidefit.operators.profile import (
    unpivot_columns,
    compare_categories,
    group_means,
    count_missing,
)
from tidefit.operators.sketches import (
    approx_quantiles,
    estimate_distinct_counts,
    find_frequent_values,
)
from tidefit.passengers.preparation import (
    TITLE_RECODING,
    AddTitle,
    family_size,
    raw_title,
)
from tidefit.passengers.tables import KEY, LABEL, read_table
from tidefit.sources.local import Preview, create_local_df
from tidefit.sources.storage import output_folder
from tidefit.sources.versions import publish

__all__ = [
    "title_survival_summary",
    "passenger_preview",
    "missing_profile",
    "survival_by_category",
    "title_age_means",
    "category_shift_report",
    "approx_distinct_profile",
    "approx_frequent_tickets",
    "approx_quantile_bins",
]

log = logging.getLogger(__name__)

FREQUENT_TICKET_SHARE = 0.002


def count_missing_by_table(
    spark: SparkSession, data_dir: str, tables: Sequence[str]
) -> DataFrame:
    """Run ``count_missing`` on each table and union the results, tagged with ``table_name``."""
    profiles = [
        count_missing(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in tables
    ]
    return reduce(DataFrame.union, profiles)


def title_survival_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report passenger, imputed-age and solo-traveller counts, mean age and survival rate per title.

    Missing ages are imputed with the title's rounded mean age. The post-imputation mean is derived
    from counts and sums, so a single aggregation is enough and no join back to the rows is needed.
    """
    age = finite_or_null(F.col("age"))
    fill_value = F.round(F.try_divide("age_sum", "n_aged"))
    n_missing = F.col("n") - F.col("n_aged")
    return (
        AddTitle()
        .transform(read_table(spark, data_dir, "passengers"))
        .groupBy("title")
        .agg(
            F.count("*").alias("n"),
            F.count(age).alias("n_aged"),
            F.sum(age).alias("age_sum"),
            F.count_if(family_size() == 0).alias("n_alone"),
            _survival_rate(),
        )
        .select(
            "title",
            "n",
            F.when(F.col("n_aged") > 0, n_missing).otherwise(0).alias("n_imputed"),
            ((F.col("age_sum") + n_missing * fill_value) / F.col("n")).alias("avg_age"),
            "n_alone",
            "survival_rate",
        )
    )


def passenger_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first 20 passengers by id. Each task keeps only its local top 20."""
    passengers = read_table(spark, data_dir, "passengers")
    preview = Preview(passengers.orderBy(KEY))
    log.info("First passengers:\n%s", preview.text())
    records = [
        {"position": position, **row.asDict()}
        for position, row in enumerate(preview.rows(), 1)
    ]
    return create_local_df(spark, records, f"position int, {passengers.schema.toDDL()}")


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and NaN values in every column of the labelled, unlabelled and feed tables."""
    return count_missing_by_table(
        spark, data_dir, ["passengers", "new_passengers", "passenger_feed"]
    )


def survival_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and survival rate for each value of each categorical column, including null."""
    columns = ["pclass", "sex", "sibsp", "parch", "embarked", "ticket"]
    return (
        unpivot_columns(
            read_table(spark, data_dir, "passengers"), columns, keep=[LABEL]
        )
        .groupBy("column_name", "value")
        .agg(
            F.count("*").alias("n"),
            F.count_if(is_binary_label(F.col(LABEL))).alias("n_labelled"),
            _survival_rate(),
        )
    )


def title_age_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean age by raw and recoded title, which is the basis of the age imputation constants."""
    title_window = Window.partitionBy("title")
    return (
        group_means(
            read_table(spark, data_dir, "passengers"),
            [raw_title().alias("raw_title")],
            "age",
        )
        .withColumn("title", recode(F.col("raw_title"), TITLE_RECODING))
        .select(
            "raw_title",
            "title",
            "n",
            F.col("n_finite").alias("n_aged"),
            F.col("mean").alias("raw_mean_age"),
            F.try_divide(
                F.sum("total").over(title_window), F.sum("n_finite").over(title_window)
            ).alias("title_mean_age"),
        )
    )


def category_shift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare category distributions between labelled and unlabelled passengers, and flag unseen values."""
    train_df, new_df = (
        AddTitle().transform(read_table(spark, data_dir, name))
        for name in ("passengers", "new_passengers")
    )
    return compare_categories(train_df, new_df, ["pclass", "sex", "embarked", "title"])


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to distinguish keys and free text from categorical columns."""
    return estimate_distinct_counts(read_table(spark, data_dir, "passengers"))


def approx_frequent_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets that appear in at least 0.2% of rows, without counting every ticket."""
    return find_frequent_values(
        read_table(spark, data_dir, "passengers"), "ticket", FREQUENT_TICKET_SHARE
    )


def approx_quantile_bins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Bin ages and fares by approximate deciles, and report the exact count of values below each boundary.

    Writes each passenger's age and fare bins to ``bins``.
    """
    passengers = read_table(spark, data_dir, "passengers")
    deciles = approx_quantiles(passengers, ["age", "fare"], bins=10)
    binned = Bins(
        {name: sorted(set(values)) for name, values in deciles.items()}
    ).transform(passengers)
    publish(
        binned.select(KEY, "age_bin", "fare_bin"),
        output_folder(spark, output_dir) / "bins",
    )

    ranks = []
    for name, boundaries in deciles.items():
        value = F.col(name)
        for k, boundary in enumerate(boundaries or [F.expr("double(NULL)")] * 9, 1):
            ranks.append(
                F.struct(
                    F.lit(name),
                    F.lit(k),
                    F.count(value),
                    F.lit(boundary),
                    F.count_if(value < boundary),
                )
            )
    return (
        passengers.select(
            *(finite_or_null(F.col(name)).alias(name) for name in deciles)
        )
        .agg(F.array(*ranks).alias("ranks"))
        .select(F.inline("ranks").alias("column_name", "k", "n", "boundary", "n_below"))
    )


def _survival_rate() -> Column:
    return F.avg(F.when(is_binary_label(F.col(LABEL)), F.col(LABEL))).alias(
        "survival_rate"
    )
