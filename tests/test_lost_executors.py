"""Test that job results are unchanged when executors lose their shuffle output and cached blocks mid-run."""

import threading
from contextlib import contextmanager

import pytest

from tests.support import assert_same_rows
from tidefit.plans import evaluation, features, training

# Spark aborts a stage after four failed attempts.
NUM_EXECUTOR_LOSSES = 3


@contextmanager
def losing_executor_data(spark):
    """Simulate executor loss by dropping all shuffle output and cached blocks a few times while the context is active."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_executor_data():
        for _ in range(NUM_EXECUTOR_LOSSES):
            if stop_event.wait(0.5):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(spark._jsc.getPersistentRDDs()):
                spark_env.blockManager().removeRdd(rdd_id)

    thread = threading.Thread(target=drop_executor_data)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "job",
    [
        features.ticket_index,
        evaluation.precision_recall_curve,
        training.retrain_with_outcomes,
    ],
    ids=lambda job: job.__name__,
)
def test_result_is_unchanged_after_executor_loss(spark, typical, as_if_large, job):
    expected = job(spark, typical).collect()
    with losing_executor_data(spark):
        assert_same_rows(job(spark, typical).collect(), expected)
