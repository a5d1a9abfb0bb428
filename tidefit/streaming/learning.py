"""Online model training on a stream of labelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidefit.functions.scores import is_binary_label
from tidefit.operators.logistic import coefficient_schema
from tidefit.operators.online import OnlineLogistic
from tidefit.passengers import saved_models
from tidefit.passengers.preparation import FEATURES
from tidefit.passengers.tables import KEY, LABEL, stream_table
from tidefit.sources.local import create_local_df
from tidefit.sources.storage import output_folder
from tidefit.sources.versions import current_version, new_version
from tidefit.streaming.runner import StreamJob

__all__ = ["stream_model_updates"]

STEPS_PER_BATCH = 3
# The low-cardinality features that best separate passengers by survival probability.
STRATA = ["pclass", "alone", "sex_index"]


def train_online_model(
    job: StreamJob,
    training_df: DataFrame,
    label: str,
    start: OnlineLogistic,
    step: Column | int = 0,
) -> OnlineLogistic:
    """Train the learner stored in ``online_model`` on all available micro-batches, and return it.

    Each update is committed as a new version along with its batch ID. This makes training idempotent:
    a batch that is replayed after a restart is detected and skipped.
    """
    model_output = job.output / "online_model"

    def load_latest_state() -> tuple[int, OnlineLogistic]:
        latest = current_version(model_output)
        return (
            (latest.notes["batch"], OnlineLogistic.from_json(latest.notes["learner"]))
            if latest
            else (-1, start)
        )

    def train_on_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id, learner = load_latest_state()
        if last_batch_id > batch_id:
            raise ValueError(
                f"{model_output} is ahead of the stream's checkpoint; start over in a new output folder"
            )
        if last_batch_id < batch_id:
            with new_version(model_output) as version:
                version.notes.update(
                    batch=batch_id,
                    learner=learner.learn(batch_df, label, step).to_json(),
                )

    job.for_each_batch("online_model", training_df, train_on_batch)
    job.catch_up()
    return load_latest_state()[1]


def stream_model_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    steps: int = STEPS_PER_BATCH,
) -> DataFrame:
    """Train a model from scratch on labelled passengers arriving in any order, without storing the rows.

    Features are encoded with the latest saved model's imputation values and category labels. Each micro-batch is
    split into ``steps`` training steps by a hash of the passenger ID, then the learner is saved to ``online_model``.
    """
    job = StreamJob(output_folder(spark, output_dir))
    labelled = stream_table(job.spark, data_dir, "passengers", files_per_batch).filter(
        is_binary_label(F.col(LABEL))
    )
    training_df = saved_models.encode(
        labelled, saved_models.load_latest_model(spark, data_dir), keep=[KEY, LABEL]
    )
    step = F.pmod(F.hash(KEY), F.lit(steps))

    learner = train_online_model(
        job, training_df, LABEL, OnlineLogistic.at_zero(FEATURES, STRATA), step
    )
    stats = learner.moments
    records = (
        [{"n": stats.n, "n_survived": stats.positives, **learner.model.as_record()}]
        if stats.both_labels
        else []
    )
    return create_local_df(
        spark, records, f"n bigint, n_survived bigint, {coefficient_schema(FEATURES)}"
    )
