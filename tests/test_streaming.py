"""Streaming jobs end with the batch result, whatever the order of arrival, the batches and the restarts."""

import os
from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import SparkFiles
from pyspark.errors import AnalysisException, StreamingQueryException

from tests.brute_force import LogisticRegressionProblem, get_coefficients
from tests.job_statements import STREAMING_STATEMENTS
from tests.support import (
    read_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    query,
    inject_commit_failure,
    write_tables,
)
from tidefit.passengers import sql
from tidefit.passengers.preparation import fit_preprocessing_pipeline
from tidefit.passengers.tables import manifest_format, read_table, stream_table
from tidefit.plans import ingest_sql
from tidefit.sources.storage import Location
from tidefit.sources.versions import committed_versions, read_published
from tidefit.streaming import learning, manifests, monitoring, predictions, results_sql
from tidefit.streaming.runner import StreamJob

STREAMED_TABLES = [
    "manifest_lines",
    "passenger_feed",
    "outcomes",
    "score_log",
    "passengers",
]


class FileStreamSimulator:
    """A data folder whose streamed tables arrive in a few files, in an order unrelated to their time."""

    def __init__(self, source, folder, files=3):
        self.folder = Path(folder)
        self.folder.mkdir()
        self._waiting = [{} for _ in range(files)]
        for table in Path(source).glob("*.parquet"):
            if table.stem not in STREAMED_TABLES:
                (self.folder / table.name).symlink_to(table)
                continue
            (self.folder / table.name).mkdir()
            rows = pq.read_table(table)
            shuffled = np.random.default_rng(3).permutation(len(rows))
            for delivery, positions in zip(
                self._waiting, np.array_split(shuffled, files)
            ):
                delivery[table.name] = rows.take(positions)

    def deliver(self, files=1):
        for _ in range(files):
            for name, rows in self._waiting.pop().items():
                file = self.folder / name / f"delivery-{len(self._waiting)}.parquet"
                pq.write_table(rows, file)
                # Each delivery was made a month before the one that overtook it.
                made = datetime(2025, 1 + len(self._waiting), 1).timestamp()
                os.utime(file, (made, made))
        return str(self.folder)


def simulate_crash_before_last_commit(output):
    """Leave the checkpoints as a kill would after the last batch was written but before it was noted as done."""
    for commits in Path(output).glob("checkpoints/*/commits"):
        last = max(int(file.name) for file in commits.iterdir() if file.name.isdigit())
        (commits / str(last)).unlink()
        (commits / f".{last}.crc").unlink()


def run_with_restart(spark, job, source, tmp_path):
    deliveries = FileStreamSimulator(source, tmp_path / "in")
    output = str(tmp_path / "out")
    job(spark, deliveries.deliver(2), output, files_per_batch=1)
    simulate_crash_before_last_commit(output)
    return job(spark, deliveries.deliver(), output, files_per_batch=1)


@pytest.mark.parametrize("job", STREAMING_STATEMENTS, ids=lambda job: job.__name__)
def test_result_survives_disorder_and_a_stop(spark, awkward, tmp_path, job):
    assert_matches_sql(
        run_with_restart(spark, job, awkward, tmp_path),
        awkward,
        STREAMING_STATEMENTS[job],
    )

    def side_table(name):
        return spark.read.parquet(str(tmp_path / "out" / name))

    if job is manifests.stream_manifest_load:
        judged = side_table("manifests")
        assert_matches_sql(
            manifest_format().accepted(judged).drop("line_no"),
            awkward,
            ingest_sql.ACCEPTED_RECORDS,
        )
        assert_matches_sql(
            manifest_format().rejected(judged), awkward, ingest_sql.REJECTED_RECORDS
        )
    if job is predictions.stream_prediction_upsert:
        unplaceable = "SELECT * FROM passenger_feed WHERE passenger_id IS NULL OR recorded_at IS NULL"
        assert_matches_sql(side_table("unplaceable_records"), awkward, unplaceable)
    if job is monitoring.stream_missing_profile:
        late = f"SELECT * FROM {sql.DISTINCT_MESSAGES} WHERE (received_at <= recorded_at + INTERVAL 24 HOUR) IS NOT TRUE"
        assert_matches_sql(side_table("late_records"), awkward, late)


def test_a_run_without_new_files_changes_nothing(spark, small, tmp_path):
    for _ in range(2):
        scores = predictions.stream_scoring(spark, small, str(tmp_path))
    assert_matches_sql(scores, small, results_sql.MESSAGE_SCORES)


@pytest.mark.parametrize(
    "job", [predictions.stream_scoring, monitoring.stream_title_age_means]
)
def test_a_job_can_start_before_anything_has_arrived(spark, awkward, tmp_path, job):
    assert job(
        spark, FileStreamSimulator(awkward, tmp_path / "in").deliver(0)
    ).isEmpty()


def test_a_missing_input_table_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        monitoring.stream_title_age_means(spark, str(tmp_path))


def test_the_state_reserves_no_disk_that_it_does_not_fill(spark, small, tmp_path):
    local_folder = Path(SparkFiles.getRootDirectory()).parent
    reserved = []
    earlier = set(local_folder.glob("StateStoreId*"))

    def measure(batch, _):
        batch.count()
        stores = set(local_folder.glob("StateStoreId*")) - earlier
        files = [file.stat() for store in stores for file in store.rglob("MANIFEST-*")]
        reserved.extend(512 * file.st_blocks - file.st_size for file in files)

    job = StreamJob(Location(spark, tmp_path))
    job.for_each_batch(
        "outcomes", stream_table(job.spark, small, "outcomes").distinct(), measure
    )
    job.catch_up()
    assert max(reserved) < 2**20


def test_a_passenger_who_is_hot_on_both_sides_is_copied_a_few_times_and_meets_only_nearby_weeks(
    spark,
):
    n = 7000
    time = "TIMESTAMP_NTZ '1969-07-01' + make_interval(0, 0, 0, 0, int(id))"
    records = spark.range(n).selectExpr("id AS record_id", f"{time} AS recorded_at")
    left, right = predictions.add_join_keys(
        records, spark.range(n).selectExpr(f"{time} AS confirmed_at")
    )
    assert left.count() + right.count() <= 6 * n

    tested = left.join(right, ["week", "salt"])
    matches = tested.filter(
        "confirmed_at BETWEEN recorded_at AND recorded_at + INTERVAL 168 HOURS"
    ).count()
    assert matches == sum(min(169, n - k) for k in range(n))
    assert tested.count() < 2.1 * matches
    assert (
        max(size for *_, size in left.groupBy("week", "salt").count().collect())
        < n / 50
    )


def append_stream_rows(folder, source, file, records, outcomes):
    """Add feed records ``(record_id, passenger_id, recorded_at, received_at)`` and outcomes, made up for the test."""
    for name, rows in {"passenger_feed": records, "outcomes": outcomes}.items():
        schema = read_arrow_table(source, name).schema
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, f"{folder}/{name}.parquet/{file}.parquet")


def read_join_state(spark, output, side):
    reader = spark.read.format("statestore").option("joinSide", side)
    return reader.load(f"{output}/checkpoints/matches").select("value.*").collect()


def test_outcomes_are_copied_only_for_hot_passengers_and_open_weeks(
    spark, small, tmp_path
):
    folder = FileStreamSimulator(small, tmp_path / "in").deliver(0)
    output = str(tmp_path / "out")
    quiet = 1
    hot = 2
    past = datetime(2025, 3, 1)
    latest = datetime(2025, 4, 1)
    records = [(k, hot, past, past) for k in range(2000)]
    records += [
        (-1, quiet, past, past),
        (-2, quiet, latest, latest),
        (-3, quiet, latest, datetime(9000, 1, 1)),
    ]
    append_stream_rows(
        folder,
        small,
        "a",
        records,
        [(quiet, 1, past), (quiet, 1, latest), (hot, 1, past)],
    )

    assert_matches_sql(
        predictions.stream_outcome_match(spark, folder, output),
        folder,
        results_sql.OUTCOME_MATCHES,
    )
    copies = Counter(
        (row.passenger_id, row.confirmed_at)
        for row in read_join_state(spark, output, "right")
    )
    assert copies == {(quiet, past): 1, (quiet, latest): 4, (hot, past): 4}
    keys = Counter(
        (row.passenger_id, row.week, row.salt)
        for row in read_join_state(spark, output, "left")
    )
    assert max(keys.values()) < len(records) / 3


def test_late_rows_meet_the_backlog_after_the_feed_has_moved_on_and_their_passenger_turned_hot(
    spark, small, tmp_path
):
    folder = FileStreamSimulator(small, tmp_path / "in").deliver(0)
    output = str(tmp_path / "out")
    days = [datetime(2025, 3, 1) + timedelta(days=k) for k in range(40)]
    records = [(k, 1, days[k % 40], days[k % 40]) for k in range(2000)]
    unplaceable = [(-1, None, days[0], days[0]), (-2, 1, None, days[0])]
    outcomes = [(1, label, day) for day in days[::3] for label in (0, 1, None, 9)]
    append_stream_rows(
        folder, small, "a", records[:15] * 2 + unplaceable, outcomes[::2] * 2
    )
    predictions.stream_outcome_match(spark, folder, output)
    simulate_crash_before_last_commit(output)
    append_stream_rows(folder, small, "b", records + unplaceable, outcomes)
    assert_matches_sql(
        predictions.stream_outcome_match(spark, folder, output),
        folder,
        results_sql.OUTCOME_MATCHES,
    )


def test_matching_that_began_without_a_backlog_goes_on_with_the_same_keys(
    spark, small, tmp_path, monkeypatch
):
    deliveries = FileStreamSimulator(small, tmp_path / "in", files=2)
    output = str(tmp_path / "out")
    with monkeypatch.context() as patch:
        patch.setattr(StreamJob, "choose_once", lambda *_: None)
        predictions.stream_outcome_match(spark, deliveries.deliver(), output)
    matches = predictions.stream_outcome_match(spark, deliveries.deliver(), output)
    assert_matches_sql(matches, small, results_sql.OUTCOME_MATCHES)


def test_an_upsert_writes_only_the_passengers_of_its_batch_and_leaves_the_session_alone(
    spark, small, tmp_path
):
    deliveries = FileStreamSimulator(small, tmp_path / "in")
    output = tmp_path / "out"
    settings = spark.conf.getAll
    for _ in range(2):
        predictions.stream_prediction_upsert(spark, deliveries.deliver(), str(output))
    last = pq.read_table(
        deliveries.folder / "passenger_feed.parquet/delivery-1.parquet"
    )
    placeable = (
        last.select(["passenger_id", "recorded_at"])
        .drop_null()["passenger_id"]
        .to_pylist()
    )
    changes = read_published(Location(spark, output) / "prediction_changes")
    assert sorted(row.passenger_id for row in changes.collect()) == sorted(
        set(placeable)
    )
    assert spark.conf.getAll == settings


@pytest.mark.parametrize(
    "job", [predictions.stream_prediction_upsert, monitoring.stream_title_age_means]
)
def test_a_stop_between_the_state_and_the_table_of_one_batch_loses_nothing(
    spark, awkward, tmp_path, monkeypatch, job
):
    folder = FileStreamSimulator(awkward, tmp_path / "in").deliver(3)
    output = str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_commit_failure(patch, after=1)
        job(spark, folder, output, files_per_batch=1)
    assert_matches_sql(
        job(spark, folder, output, files_per_batch=1),
        awkward,
        STREAMING_STATEMENTS[job],
    )


def test_a_fitted_encoder_treats_a_stream_like_a_table(spark, awkward, tmp_path):
    encoder = fit_preprocessing_pipeline(read_table(spark, awkward, "passengers"))
    job = StreamJob(Location(spark, tmp_path))
    read_encoded = job.append(
        "encoded", encoder.transform(stream_table(spark, awkward, "new_passengers"))
    )
    job.catch_up()
    as_batch = encoder.transform(read_table(spark, awkward, "new_passengers"))
    assert_same_rows(read_encoded().collect(), as_batch.collect())


def build_saved_model_problem(folder):
    indexes = ", ".join(
        f"{sql.label_position(name)} AS {name}_index"
        for name in ("sex", "embarked", "title")
    )
    statement = f"""
    SELECT survived, x1 AS pclass, x2 AS age, x3 AS sibsp, x4 AS parch, x5 AS fare, x3 + x4 AS family_size,
           x3 + x4 = 0 AS alone, {indexes}
    FROM {sql.with_scores("passengers")} WHERE survived IN (0, 1)"""
    return LogisticRegressionProblem(query(folder, statement).df(), strength=0)


@pytest.mark.parametrize("tables", ["typical", "awkward"])
def test_learning_by_batches_is_nearly_as_good_as_one_fit_even_on_a_sorted_table(
    spark, request, tables, tmp_path
):
    source = request.getfixturevalue(tables)
    folder = write_tables(
        tmp_path / "in",
        source,
        passengers=read_arrow_table(source, "passengers").sort_by("survived"),
    )
    (row,) = learning.stream_model_updates(
        spark, folder, str(tmp_path / "out")
    ).collect()
    problem = build_saved_model_problem(folder)
    assert (row.n, row.n_survived) == (len(problem.y), problem.y.sum())
    assert (
        problem.log_loss(get_coefficients(row))
        < problem.log_loss(problem.minimiser()) + 1 / row.n
    )


@pytest.mark.parametrize("order", ["survived", "sex", "pclass", "fare"])
def test_sorted_deliveries_over_separate_runs_give_a_good_model_and_no_row_is_kept(
    spark, typical, tmp_path, order
):
    rows = read_arrow_table(typical, "passengers").sort_by(
        [(order, "ascending"), ("survived", "ascending")]
    )
    folder = FileStreamSimulator(typical, tmp_path / "in").deliver(0)
    output = tmp_path / "out"
    for number, (start, stop) in enumerate(
        pairwise(round(share * len(rows)) for share in (0, 0.3, 0.6, 0.7, 1))
    ):
        pq.write_table(
            rows[start:stop], f"{folder}/passengers.parquet/{number}.parquet"
        )
        models = learning.stream_model_updates(
            spark, folder, str(output), steps=1
        ).collect()
    problem = build_saved_model_problem(typical)
    assert models[0].n == len(problem.y)
    assert (
        problem.log_loss(get_coefficients(models[0]))
        < problem.log_loss(problem.minimiser()) + 0.003
    )
    assert not list(output.rglob("*.parquet"))


def test_the_model_is_saved_after_each_batch_and_learns_none_twice(
    spark, small, tmp_path
):
    deliveries = FileStreamSimulator(small, tmp_path / "in", files=2)
    output = str(tmp_path / "out")
    first = learning.stream_model_updates(
        spark, deliveries.deliver(), output, steps=2
    ).collect()
    simulate_crash_before_last_commit(output)
    assert (
        learning.stream_model_updates(
            spark, deliveries.deliver(0), output, steps=2
        ).collect()
        == first
    )

    (last,) = learning.stream_model_updates(
        spark, deliveries.deliver(), output, steps=2
    ).collect()
    saved = committed_versions(Location(spark, output) / "online_model")
    assert [version.notes["batch"] for version in saved] == [1, 0]
    assert last.n == len(build_saved_model_problem(small).y)


def test_no_model_is_learned_from_one_label(spark, small, empty, tmp_path):
    passengers = read_arrow_table(small, "passengers")
    ones = passengers.set_column(
        1, "survived", pa.repeat(pa.scalar(1, pa.int32()), len(passengers))
    )
    assert learning.stream_model_updates(
        spark, write_tables(tmp_path, small, passengers=ones)
    ).isEmpty()
    assert learning.stream_model_updates(spark, empty).isEmpty()
