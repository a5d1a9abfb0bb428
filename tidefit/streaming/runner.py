"""Run checkpointed streaming queries until they have processed all available data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tidefit.session import clone_session
from tidefit.sources.local import create_local_df
from tidefit.sources.storage import Location
from tidefit.sources.versions import current_version, publish

# Reads the contents of one of a job's outputs at call time.
Reader = Callable[[], DataFrame]

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoint only the keys that changed in each micro-batch.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each state store preallocates 4 MB of disk regardless of its size, and a join uses four per partition.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_SMALL_STATE_PARTITIONS = 8


class StreamJob:
    """A job's streaming queries. Each writes to an output named after it and is checkpointed under ``checkpoints``.

    Read input streams through ``spark``, the job's own session, which leaves the caller's configuration unchanged.
    Every state partition is committed in every micro-batch, so the job uses one partition per core unless the caller
    has set the number of shuffle partitions. Set ``small_state`` to use only a few when the state is just counters.
    """

    def __init__(self, output: Location, small_state: bool = False) -> None:
        self.output = output
        settings = {_PARTITIONS_SETTING: str(_SMALL_STATE_PARTITIONS)}
        if not small_state:
            default_partitions = str(
                max(
                    output.spark.sparkContext.defaultParallelism,
                    _SMALL_STATE_PARTITIONS,
                )
            )
            settings = _STATE_SETTINGS | {
                _PARTITIONS_SETTING: output.spark.conf.get(
                    _PARTITIONS_SETTING, default_partitions
                )
            }
        self.spark = clone_session(output.spark, settings)
        self._writers: dict[str, DataStreamWriter] = {}

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> Reader:
        """Append all rows to a Parquet table. Spark's file sink commits each micro-batch exactly once."""
        path = (self.output / name).path
        self._writers[name] = (
            df.writeStream.format("parquet")
            .partitionBy(*partition_by)
            .option("path", path)
        )
        return lambda: self.output.spark.read.schema(df.schema).parquet(path)

    def keep_current(self, name: str, agg_df: DataFrame) -> Reader:
        """Publish a small aggregate in full after every micro-batch (complete output mode)."""
        output = self._publish_batches(name, agg_df, "complete")

        def read_latest() -> DataFrame:
            version = current_version(output)
            return (
                version.read_table()
                if version
                else create_local_df(output.spark, [], agg_df.schema)
            )

        return read_latest

    def upsert(self, name: str, agg_df: DataFrame) -> Reader:
        """Maintain a ``max`` or ``min`` aggregate for any number of keys, publishing only each batch's updated rows.

        The full table is held in the query's state store, which the returned reader scans without a shuffle.
        """
        output = self._publish_batches(name, agg_df, "update")

        def read_state() -> DataFrame:
            if not current_version(output):
                return create_local_df(output.spark, [], agg_df.schema)
            state_df = output.spark.read.format("statestore").load(
                self._checkpoint(name)
            )
            return state_df.select("key.*", "value.*").toDF(*agg_df.columns)

        return read_state

    def for_each_batch(
        self, name: str, df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``process_batch`` with each micro-batch and its ID. The last batch may be replayed after a restart."""
        self._writers[name] = df.writeStream.foreachBatch(process_batch)

    def choose_once(self, name: str, compute_value: Callable[[], Any]) -> Any:
        """Return a value that a query's state keys depend on, computed before the first batch and checkpointed.

        The value must be JSON-serializable. Return None if the query has already started without one.
        """
        checkpoint = Location(self.output.spark, self._checkpoint(name))
        value_file = checkpoint / "choice.json"
        if not checkpoint.exists():
            value_file.write_json(compute_value())
        return value_file.read_json() if value_file.exists() else None

    def catch_up(self) -> None:
        """Run all queries concurrently until they have processed all available data."""
        queries = []
        try:
            for name, writer in self._writers.items():
                queries.append(
                    writer.trigger(availableNow=True).start(
                        checkpointLocation=self._checkpoint(name)
                    )
                )
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _publish_batches(
        self, name: str, agg_df: DataFrame, output_mode: str
    ) -> Location:
        output = self.output / name
        writer = agg_df.writeStream.outputMode(output_mode)
        self._writers[name] = writer.foreachBatch(
            lambda batch_df, _: publish(batch_df, output)
        )
        return output

    def _checkpoint(self, name: str) -> str:
        return (self.output / "checkpoints" / name).path
