"""Jobs that impute, drop or report missing data in the passenger tables.

All statistics are fitted on the labelled table only, then applied to both tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidefit.functions.missing import is_finite, is_missing
from tidefit.operators.hot_keys import left_join_unique
from tidefit.operators.impute import GroupMeanImputer, ModeImputer, SparseColumnDropper
from tidefit.operators.profile import count_values
from tidefit.operators.rows import find_invalid_rows
from tidefit.passengers.preparation import (
    AddTitle,
    filled_port,
    build_fixed_cleaning_pipeline,
    validity_checks,
)
from tidefit.passengers.tables import KEY, read_all_passengers, read_table
from tidefit.plans.profiling import count_missing_by_table
from tidefit.sources.local import create_local_df, log_preview
from tidefit.sources.storage import output_folder
from tidefit.sources.versions import publish, publish_all

__all__ = [
    "cleaned_passengers",
    "drop_sparse_columns",
    "impute_age_by_title",
    "impute_fare_by_ticket",
    "impute_mode",
    "unusable_training_rows",
]

log = logging.getLogger(__name__)


def port_counts(passengers_df: DataFrame) -> DataFrame:
    """Count rows per port ``before`` and ``after`` imputing null ports, as ``(stage, embarked, n)``."""
    ports_df = passengers_df.select(
        F.col("embarked").alias("before"), filled_port().alias("after")
    )
    return count_values(ports_df, ports_df.columns).toDF("stage", "embarked", "n")


def cleaned_passengers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the labelled table without encoding it: add title and family size, impute age and port, drop cabin.

    Writes ``cleaned`` and the ``port_counts`` report.
    """
    passengers_df = read_table(spark, data_dir, "passengers")
    published = publish_all(
        output_folder(spark, output_dir),
        cleaned=build_fixed_cleaning_pipeline().transform(passengers_df).drop("cabin"),
        port_counts=port_counts(passengers_df),
    )
    log_preview(log, "Ports before and after the fill", published["port_counts"])
    return published["cleaned"]


def drop_sparse_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop columns that are more than 50% missing in the labelled table, and report which columns are kept.

    Writes ``passengers`` and ``new_passengers`` without the dropped columns.
    """
    table_names = ["passengers", "new_passengers"]
    profile_df = count_missing_by_table(spark, data_dir, table_names)
    # Collect the profile (one row per column) once, so that fitting and reporting don't each scan the tables.
    profile_df = create_local_df(
        spark, (row.asDict() for row in profile_df.collect()), profile_df.schema
    )
    dropper = SparseColumnDropper().fit_profile(
        profile_df.filter("table_name = 'passengers'")
    )
    pruned_tables = {
        name: dropper.transform(read_table(spark, data_dir, name))
        for name in table_names
    }
    publish_all(output_folder(spark, output_dir), **pruned_tables)
    return profile_df.select(
        "table_name",
        "column_name",
        F.try_divide("n_missing", "n_rows").alias("missing_share"),
        (~F.col("column_name").isin(dropper.columns)).alias("kept"),
    )


def impute_age_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages with the rounded mean age per title, falling back to the rounded global mean."""
    add_title = AddTitle()
    imputer = GroupMeanImputer("age", by="title", decimals=0).fit(
        add_title.transform(read_table(spark, data_dir, "passengers"))
    )
    all_passengers_df = add_title.transform(read_all_passengers(spark, data_dir))
    flagged_df = all_passengers_df.withColumn(
        "imputed", is_missing(all_passengers_df.schema["age"])
    )
    return imputer.transform(flagged_df).select(
        "source", KEY, "title", "age", "imputed"
    )


def impute_fare_by_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing fares with the mean fare per ticket, falling back to the global mean.

    Ticket cardinality is close to the row count, so only rows with a missing fare are joined.
    """
    valid_fares_df = read_table(spark, data_dir, "passengers").filter(
        is_finite(F.col("fare"))
    )
    ticket_means_df = (
        valid_fares_df.filter(F.isnotnull("ticket"))
        .groupBy("ticket")
        .agg(F.avg("fare").alias("ticket_fare"))
    )
    global_mean = valid_fares_df.agg(F.avg("fare")).scalar()

    all_passengers_df = read_all_passengers(spark, data_dir)
    is_fare_missing = is_missing(all_passengers_df.schema["fare"])
    imputed_df = left_join_unique(
        all_passengers_df.filter(is_fare_missing), ticket_means_df, "ticket"
    ).select(
        "source",
        KEY,
        F.coalesce("ticket_fare", global_mean).alias("fare"),
        F.when(F.isnull("ticket_fare"), "overall")
        .otherwise("ticket")
        .alias("filled_from"),
    )
    return imputed_df.union(
        all_passengers_df.filter(~is_fare_missing).select(
            "source", KEY, "fare", F.lit("none")
        )
    )


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null port, sex and class values with the column mode, and count the imputed values per row."""
    columns = ["embarked", "sex", "pclass"]
    imputer = ModeImputer(columns).fit(read_table(spark, data_dir, "passengers"))
    null_flags = [
        F.isnull(name).cast("int")
        for name, mode in imputer.fills.items()
        if mode is not None
    ]
    with_counts_df = read_all_passengers(spark, data_dir).withColumn(
        "n_filled", sum(null_flags, F.lit(0))
    )
    return imputer.transform(with_counts_df).select("source", KEY, *columns, "n_filled")


def unusable_training_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the validation failures that exclude labelled rows from training even after fixed-value imputation.

    Writes the affected rows, after cleaning, to ``unusable_rows``, along with the ``problem_counts`` report.
    """
    output = output_folder(spark, output_dir)
    passengers_df = read_table(spark, data_dir, "passengers")
    invalid_df = find_invalid_rows(
        build_fixed_cleaning_pipeline().transform(passengers_df),
        validity_checks(with_label=True),
    )
    failures_df = publish(invalid_df, output / "unusable_rows").select(
        KEY, F.explode("problems").alias("problem")
    )
    counts_df = publish(
        failures_df.groupBy("problem").agg(F.count("*").alias("n")),
        output / "problem_counts",
    )
    log_preview(log, "Unusable values by column", counts_df)
    return failures_df
