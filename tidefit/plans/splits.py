"""Jobs that split the labelled passengers into training and test sets."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidefit.operators.splits import KeyedSplit, RandomSplit, require_each_key_once
from tidefit.passengers.tables import KEY, LABEL, read_table
from tidefit.session import run_concurrently
from tidefit.sources.storage import output_folder
from tidefit.sources.versions import new_version

__all__ = ["train_test_split", "keyed_split"]


def train_test_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create a reproducible random split of the labelled passengers, approximately 80/20.

    Writes the ``train`` and ``test`` tables as a single version of ``split``, which is published only
    after validating that every passenger appears in exactly one of them.
    """
    passengers = read_table(spark, data_dir, "passengers")
    is_train = RandomSplit([KEY]).is_train()
    with new_version(output_folder(spark, output_dir) / "split") as version:

        def write_split(split_name: str, df: DataFrame) -> DataFrame:
            path = (version.folder / split_name).path
            df.write.parquet(path)
            return (
                spark.read.schema(df.schema)
                .parquet(path)
                .select(KEY, LABEL, F.lit(split_name).alias("side"))
            )

        train_df, test_df = run_concurrently(
            spark,
            partial(write_split, "train", passengers.filter(is_train)),
            partial(write_split, "test", passengers.filter(~is_train)),
        )
        require_each_key_once(passengers, train_df.union(test_df), KEY)
    return train_df.union(test_df)


def keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each passenger a deterministic split role and fold that any system can reproduce from the id."""
    split = KeyedSplit(KEY)
    return read_table(spark, data_dir, "passengers").select(
        KEY,
        split.bucket().alias("bucket"),
        split.role().alias("role"),
        split.fold().alias("fold"),
    )
