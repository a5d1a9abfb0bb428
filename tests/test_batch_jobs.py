"""Tests for batch job side outputs, failure recovery, and approximate results."""

import logging
import math
import re
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pytest

from tests.brute_force import FEATURES
from tests.support import (
    read_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    get_data_dir,
    create_df,
    get_physical_plan,
    query,
    inject_commit_failure,
    write_tables,
)
from tidefit.operators.splits import RandomSplit, require_each_key_once
from tidefit.operators.stages import read_published_stage
from tidefit.operators.vectors import disassemble_vector
from tidefit.passengers.tables import read_table
from tidefit.plans import (
    cleaning,
    cleaning_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    profiling,
    scoring,
    scoring_sql,
    splits,
)
from tidefit.sources.daily_table import DailyTable
from tidefit.sources.storage import Location
from tidefit.sources.versions import read_published, require_version


@pytest.fixture(params=["sf0.1", "awkward", "empty"])
def any_size(request):
    return (
        get_data_dir(request.param)
        if request.param.startswith("sf")
        else request.getfixturevalue(request.param)
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (ingest.manifest_csv_load, ingest_sql.ACCEPTED_RECORDS),
        (ingest.passenger_csv_export, ingest_sql.EXPORTED_PASSENGERS),
    ],
    ids=["load", "export"],
)
def test_rerun_overwrites_output(spark, small, awkward, tmp_path, job, statement):
    job(spark, small, str(tmp_path))
    assert_matches_sql(job(spark, awkward, str(tmp_path)), awkward, statement)


def test_drops_sparse_columns_from_both_output_tables(spark, small, tmp_path):
    cleaning.drop_sparse_columns(spark, small, str(tmp_path))
    for name in ("passengers", "new_passengers"):
        published_df = read_published(Location(spark, tmp_path) / name)
        assert_matches_sql(published_df, small, f"SELECT * EXCLUDE (cabin) FROM {name}")


def test_unusable_rows_are_quarantined_and_counted(spark, awkward, tmp_path):
    problems_df = cleaning.unusable_training_rows(spark, awkward, str(tmp_path))
    output = Location(spark, tmp_path)
    assert (
        read_published(output / "unusable_rows").count()
        == problems_df.select("passenger_id").distinct().count()
    )
    counts_sql = f"SELECT problem, count(*) AS n FROM ({cleaning_sql.UNUSABLE_VALUES}) GROUP BY problem"
    assert_matches_sql(read_published(output / "problem_counts"), awkward, counts_sql)


def test_saved_dictionaries_and_vectors_match_query_results(spark, awkward, tmp_path):
    output = Location(spark, tmp_path)
    features.category_dictionaries(spark, awkward, output.path)
    dictionaries_df = read_published_stage(output / "dictionaries").table(spark)
    assert_same_rows(
        dictionaries_df.collect(),
        query(awkward, features_sql.CATEGORY_DICTIONARIES).fetchall(),
    )
    features.fitted_features(spark, awkward, output.path)
    vectors_df = read_published(output / "features")
    assert_matches_sql(
        disassemble_vector(vectors_df, FEATURES), awkward, features_sql.FITTED_FEATURES
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (features.fitted_features, features_sql.FITTED_FEATURES),
        (features.ticket_index, features_sql.TICKET_INDEXES),
        (cleaning.impute_age_by_title, cleaning_sql.AGES_IMPUTED_BY_TITLE),
        (cleaning.impute_fare_by_ticket, cleaning_sql.FARES_IMPUTED_BY_TICKET),
        (cleaning.impute_mode, cleaning_sql.MODES_IMPUTED),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_keeps_unlabelled_rows_when_training_set_is_empty(
    spark, awkward, empty, tmp_path, job, statement
):
    data_dir = write_tables(
        tmp_path, awkward, passengers=read_arrow_table(empty, "passengers")
    )
    assert_matches_sql(job(spark, data_dir), data_dir, statement)


def test_no_prediction_flips_with_single_model(spark, small, tmp_path):
    data_dir = write_tables(
        tmp_path,
        small,
        saved_models=read_arrow_table(small, "saved_models").slice(0, 1),
    )
    assert scoring.model_change_flips(spark, data_dir).isEmpty()


def test_preview_is_also_logged_as_a_text_table(spark, small, caplog):
    with caplog.at_level(logging.INFO, "tidefit"):
        first_row = profiling.passenger_preview(spark, small).first()
    assert f"|{first_row.passenger_id}" in caplog.text


@pytest.mark.parametrize("tables", ["typical", "awkward"])
def test_split_is_proportional_per_group_and_written_as_two_tables(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    split_pdf = (
        splits.train_test_split(spark, data_dir, str(tmp_path))
        .drop("survived")
        .toPandas()
    )
    passengers_pdf = (
        read_arrow_table(data_dir, "passengers")
        .to_pandas()
        .merge(split_pdf, how="outer", validate="1:1")
    )
    passengers_pdf["late_id"] = (
        passengers_pdf.passenger_id > passengers_pdf.passenger_id.median()
    )
    assert set(passengers_pdf.side) == {"train", "test"}
    for name in ("survived", "pclass", "sex", "ticket", "late_id"):
        for test_fraction, size in (
            (passengers_pdf.side == "test")
            .groupby(passengers_pdf[name])
            .agg(["mean", "size"])
            .to_numpy()
        ):
            assert size < 100 or abs(test_fraction - 0.2) <= 2 / math.sqrt(size)

    version_dir = require_version(Location(spark, tmp_path) / "split").folder
    for split, group in passengers_pdf.groupby("side"):
        assert set(
            spark.read.parquet((version_dir / split).path).toPandas().passenger_id
        ) == set(group.passenger_id)


def test_split_depends_on_seed_but_not_on_partitioning_or_row_order(spark, small):
    def assign_splits(df, seed):
        return sorted(
            df.select(
                "passenger_id", RandomSplit(["passenger_id"], seed).role()
            ).collect()
        )

    passengers_df = read_table(spark, small, "passengers")
    assert assign_splits(passengers_df, 42) == assign_splits(
        passengers_df.repartition(7).sortWithinPartitions("name"), 42
    )
    assert assign_splits(passengers_df, 42) != assign_splits(passengers_df, 43)


@pytest.mark.parametrize("written", [[1, 2], [1, 2, 3, 3], [1, 2, 2], [0, 2, 4], []])
def test_detects_missing_duplicate_and_unexpected_keys(spark, written):
    with pytest.raises(ValueError, match="lost, repeated or invented"):
        require_each_key_once(
            spark.range(1, 4), create_df(spark, "id bigint", *zip(written)), "id"
        )


def test_upserts_are_order_independent_and_atomic(
    spark, awkward, tmp_path, monkeypatch
):
    feed = read_arrow_table(awkward, "passenger_feed")
    output = Location(spark, tmp_path / "out")
    first_half_dir = write_tables(
        tmp_path / "first", awkward, passenger_feed=feed[: len(feed) // 2]
    )
    second_half_dir = write_tables(
        tmp_path / "second", awkward, passenger_feed=feed[len(feed) // 2 :]
    )
    scoring.passenger_merge(spark, second_half_dir, output.path)
    rows_before_failure = read_published(output / "passengers").collect()

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_commit_failure(patch)
        scoring.passenger_merge(spark, first_half_dir, output.path)
    assert_same_rows(
        read_published(output / "passengers").collect(), rows_before_failure
    )

    for data_dir in (first_half_dir, awkward):
        assert_matches_sql(
            scoring.passenger_merge(spark, data_dir, output.path),
            awkward,
            scoring_sql.MERGED_PASSENGERS,
        )
    rejected_sql = (
        "SELECT * FROM passenger_feed WHERE passenger_id IS NULL OR recorded_at IS NULL"
    )
    assert_matches_sql(
        read_published(output / "unplaceable_records"), awkward, rejected_sql
    )


def test_backfill_reprocesses_only_uncommitted_and_changed_days(
    spark, awkward, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "out")
    written_days = []
    original_write_days = DailyTable.write_days
    feed = read_arrow_table(awkward, "passenger_feed")
    partial_day = date(2025, 3, 12)
    is_late_arriving = (pc.field("received_at").cast("date32") == partial_day) & (
        pc.field("record_id") > 150
    )
    initial_dir = write_tables(
        tmp_path / "in", awkward, passenger_feed=feed.filter(~is_late_arriving)
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_commit_failure(patch, after=1)
        scoring.daily_scoring_backfill(spark, initial_dir, output_dir, commits=2)

    def spy_write_days(table, df, days):
        assert re.search(
            r"PushedFilters: .*GreaterThanOrEqual\(received_at.*LessThan\(received_at",
            get_physical_plan(df),
        )
        written_days.extend(days)
        original_write_days(table, df, days)

    monkeypatch.setattr(DailyTable, "write_days", spy_write_days)
    all_days = sorted(
        row[0] for row in query(awkward, scoring_sql.SCORES_BY_DAY).fetchall()
    )
    for data_dir, expected_days in [
        (initial_dir, all_days[math.ceil(len(all_days) / 2) :]),
        (initial_dir, []),
        (awkward, [partial_day]),
    ]:
        written_days.clear()
        assert_matches_sql(
            scoring.daily_scoring_backfill(spark, data_dir, output_dir),
            data_dir,
            scoring_sql.SCORES_BY_DAY,
        )
        assert written_days == expected_days
    partition_dirs = Path(output_dir).glob("predictions/received_day=*")
    assert {path.name for path in partition_dirs} == {
        f"received_day={day}" for day in all_days
    }
    stored_rows = spark.read.parquet(f"{output_dir}/predictions").collect()
    assert sorted(row.record_id for row in stored_rows) == sorted(
        set(feed["record_id"].to_pylist())
    )


def test_approx_distinct_counts_are_within_tolerance(spark, any_size):
    passengers_pdf = read_arrow_table(any_size, "passengers").to_pandas(
        integer_object_nulls=True
    )
    rows = profiling.approx_distinct_profile(spark, any_size).collect()
    assert [row.column_name for row in rows] == list(passengers_pdf.columns)
    for row in rows:
        assert (
            row.approx_distinct
            <= row.n_present
            == passengers_pdf[row.column_name].count()
        )
        assert row.approx_distinct == pytest.approx(
            passengers_pdf[row.column_name].nunique(), rel=0.03
        )


def test_reports_frequent_tickets_and_excludes_rare_ones(spark, any_size):
    counts = read_arrow_table(any_size, "passengers").to_pandas().ticket.value_counts()
    rows = profiling.approx_frequent_tickets(spark, any_size).collect()
    n = counts.sum()
    reported = {row.ticket for row in rows}
    assert len(reported) == len(rows)
    assert (
        set(counts.index[counts >= 0.002 * n])
        <= reported
        <= set(counts.index[counts >= 0.001 * n])
    )
    assert all(
        row.n == n and abs(row.approx_count - counts[row.ticket]) <= 0.001 * n
        for row in rows
    )


def test_approx_deciles_are_within_rank_tolerance_and_bin_all_finite_values(
    spark, any_size, tmp_path
):
    report_pdf = profiling.approx_quantile_bins(
        spark, any_size, str(tmp_path)
    ).toPandas()
    bins_pdf = read_published(Location(spark, tmp_path) / "bins").toPandas()
    passengers_pdf = (
        read_arrow_table(any_size, "passengers")
        .to_pandas()
        .merge(bins_pdf, how="outer", validate="1:1")
    )
    for name in ("age", "fare"):
        deciles_pdf = report_pdf[report_pdf.column_name == name]
        is_finite = np.isfinite(passengers_pdf[name])
        values = passengers_pdf[name][is_finite]
        assert list(deciles_pdf.k) == list(range(1, 10))
        for row in deciles_pdf.itertuples():
            assert (row.n, row.n_below) == (len(values), (values < row.boundary).sum())
            assert row.n_below <= (row.k / 10 + 0.001) * row.n + 1
            assert (values <= row.boundary).sum() >= (row.k / 10 - 0.001) * row.n - 1
        assert list(passengers_pdf[f"{name}_bin"][is_finite]) == list(
            np.searchsorted(deciles_pdf.boundary.unique(), values, "right")
        )
        assert passengers_pdf[f"{name}_bin"][~is_finite].isna().all()
