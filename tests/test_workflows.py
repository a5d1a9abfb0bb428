"""End-to-end tests for the workflow jobs and the CLI, from raw records to published output."""

import csv
import logging
import math
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.brute_force import (
    FEATURES,
    LogisticRegressionProblem,
    load_examples,
    load_encoded_features,
    pairwise_concordance,
    weighted_metric,
)
from tests.support import (
    read_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    query,
    write_tables,
)
from tidefit import cli
from tidefit.operators.vectors import disassemble_vector
from tidefit.passengers import sql
from tidefit.passengers.prediction_file import publish_predictions
from tidefit.passengers.preparation import AddTitle
from tidefit.passengers.tables import MANIFEST_HEADER, manifest_format, read_table
from tidefit.plans import ingest_sql, workflows, workflows_sql
from tidefit.sources.csv_files import write_csv
from tidefit.sources.storage import Location
from tidefit.sources.versions import current_version, read_published, require_version

MANIFEST_EXAMPLES_SQL = sql.examples(f"({ingest_sql.ACCEPTED_RECORDS})")


@pytest.fixture(params=["typical", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def write_manifest_files(input_dir, output_dir):
    """Reconstruct the original CSV files from the ``manifest_lines`` table."""
    output_dir.mkdir()
    for name, lines in (
        read_arrow_table(input_dir, "manifest_lines")
        .to_pandas()
        .sort_values("line_no")
        .groupby("file_name")
    ):
        (output_dir / name).write_text(
            "".join(f"{line}\r\n" for line in lines.line), newline=""
        )
    return str(output_dir)


def test_feature_job_accounts_for_every_record(spark, small, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "tidefit"):
        workflows.feature_table_job(spark, small, str(tmp_path))
    output = Location(spark, tmp_path)
    vectors_df = read_published(output / "features")
    manifests_df = read_published(output / "manifests")
    assert_matches_sql(
        disassemble_vector(vectors_df, FEATURES), small, workflows_sql.FEATURE_TABLE
    )
    assert_matches_sql(
        manifest_format().rejected(manifests_df), small, ingest_sql.REJECTED_RECORDS
    )

    records = query(small, ingest_sql.ACCEPTED_RECORDS).df()
    assert vectors_df.count() + read_published(
        output / "incomplete_rows"
    ).count() == len(records)
    missing_counts = {
        row.column_name: row.n_missing
        for row in read_published(output / "missing_values").collect()
    }
    assert missing_counts == records.drop(columns="file_name").isna().sum().to_dict()
    port_counts = {
        (row.stage, row.embarked): row.n
        for row in read_published(output / "port_counts").collect()
    }
    assert (
        port_counts["after", "S"]
        == port_counts["before", "S"] + port_counts["before", None]
    )
    assert all(
        report in caplog.text
        for report in ("missing_values", "age_by_title", "port_counts")
    )


def test_training_job_returns_all_examples_and_evaluates_test_set(
    spark, folder, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "tidefit"):
        rows = workflows.model_training_job(spark, folder, str(tmp_path)).toPandas()
    examples = load_examples(folder, MANIFEST_EXAMPLES_SQL)
    test = rows[rows.side == "test"]
    assert_same_rows(
        zip(rows.passenger_id, rows.survived),
        zip(examples.passenger_id, examples.survived),
    )
    assert len(test) / len(rows) == pytest.approx(0.2, abs=2 / math.sqrt(len(rows)))
    assert (
        rows[rows.side == "train"][["probability", "prediction"]].isna().all(axis=None)
    )
    assert (test.prediction == (test.probability > 0.5)).all()

    (accuracy,), (precision,) = set(rows.accuracy), set(rows.weighted_precision)
    assert accuracy == pytest.approx(np.mean(test.prediction == test.survived))
    assert precision == pytest.approx(
        weighted_metric(test.survived, test.prediction, f1=False)
    )

    unusable_count = read_published(Location(spark, tmp_path) / "unusable_rows").count()
    assert len(rows) + unusable_count == len(query(folder, ingest_sql.ACCEPTED_RECORDS))
    assert "Scored test rows" in caplog.text


def test_roc_job_computes_curve_from_test_scores(spark, folder, tmp_path):
    rows = sorted(workflows.roc_evaluation_job(spark, folder, str(tmp_path)).collect())
    output = Location(spark, tmp_path)
    test = read_published(output / "test_scores").toPandas()
    positive_scores, negative_scores = (
        test.probability[test.survived == label].to_numpy() for label in (1, 0)
    )
    roc_points = {
        ((negative_scores >= t).sum(), (positive_scores >= t).sum())
        for t in [math.inf, *test.probability]
    }
    assert {
        (row.fp, row.tp) for row in read_published(output / "roc_curve").collect()
    } == roc_points

    auc = pairwise_concordance(test.survived, test.probability).mean()
    expected = []
    for step in range(101):
        tp = max(
            (tp for fp, tp in roc_points if 100 * fp <= step * len(negative_scores)),
            default=0,
        )
        expected.append(
            (
                step,
                step / 100,
                tp / len(positive_scores),
                step / 100,
                auc,
                len(positive_scores),
                len(negative_scores),
            )
        )
    assert_same_rows(rows, expected)


def test_tuned_model_test_metrics_are_close_to_reference_fit(spark, typical):
    problem = LogisticRegressionProblem(load_examples(typical, MANIFEST_EXAMPLES_SQL))
    margins = problem.margins(problem.minimiser())
    accuracy = workflows.model_training_job(spark, typical).first().accuracy
    assert accuracy == pytest.approx(np.mean((margins > 0) == problem.y), abs=0.03)
    auc = workflows.roc_evaluation_job(spark, typical).first().auc
    assert auc == pytest.approx(
        pairwise_concordance(problem.y, margins).mean(), abs=0.03
    )


def test_roc_job_returns_null_metrics_for_single_class_or_empty_input(
    spark, small, empty, tmp_path
):
    lines = read_arrow_table(small, "manifest_lines")
    survivors = lines.filter(
        [",0," not in line[: line.find(",") + 3] for line in lines["line"].to_pylist()]
    )
    for input_dir in (write_tables(tmp_path, small, manifest_lines=survivors), empty):
        rows = workflows.roc_evaluation_job(spark, input_dir).collect()
        assert len(rows) == 101
        assert {(row.tpr, row.auc, row.negatives) for row in rows} == {(None, None, 0)}


def test_export_job_writes_one_prediction_per_passenger(spark, folder, tmp_path):
    workflows.prediction_export_job(spark, folder, str(tmp_path))
    rows = (
        workflows.prediction_export_job(spark, folder, str(tmp_path))
        .toPandas()
        .set_index("passenger_id")
    )

    exported_rows = []
    for file in Path(
        require_version(Location(spark, tmp_path) / "predictions_csv").folder.path
    ).glob("*.csv"):
        header, *records = csv.reader(file.read_text().splitlines())
        assert header == ["PassengerId", "Survived"]
        exported_rows += [tuple(map(int, record)) for record in records]
    assert sorted(exported_rows) == sorted(rows.survived.items())

    labelled, unlabelled = load_encoded_features(folder)
    ((reg_param, l1_ratio),) = set(zip(rows.strength, rows.l1_share))
    expected = LogisticRegressionProblem(unlabelled).probabilities(
        LogisticRegressionProblem(labelled, reg_param, l1_ratio).minimiser()
    )
    assert len(rows) == len(unlabelled)
    assert (
        np.abs(rows.probability[unlabelled.passenger_id].to_numpy() - expected).mean()
        < 0.005
    )


def test_export_job_handles_all_null_column(spark, small, tmp_path):
    passengers = read_arrow_table(small, "passengers")
    null_age_table = passengers.set_column(
        5, "age", pa.nulls(len(passengers), pa.float64())
    )
    predictions_df = workflows.prediction_export_job(
        spark, write_tables(tmp_path, small, passengers=null_age_table)
    )
    assert predictions_df.dropna().count() == len(
        read_arrow_table(small, "new_passengers")
    )


def test_export_job_accepts_csv_input(spark, small, tmp_path):
    unlabelled_header = [name for name in MANIFEST_HEADER if name != "Survived"]
    for name, header in [
        ("passengers", MANIFEST_HEADER),
        ("new_passengers", unlabelled_header),
    ]:
        passengers_df = read_table(spark, small, name).toDF(*header)
        write_csv(
            passengers_df.select(*reversed(header)), str(tmp_path / f"{name}.csv")
        )
    assert_matches_sql(
        read_table(spark, str(tmp_path), "passengers"),
        small,
        ingest_sql.EXPORTED_PASSENGERS,
    )
    assert (
        workflows.prediction_export_job(spark, str(tmp_path)).dropna().count()
        == passengers_df.count()
    )


def test_train_then_score_job_scores_all_new_passengers_close_to_reference_fit(
    spark, folder, tmp_path
):
    scores = workflows.train_then_score_job(spark, folder, str(tmp_path)).toPandas()
    assert sorted(scores.passenger_id) == sorted(
        read_arrow_table(folder, "new_passengers")["passenger_id"].to_pylist()
    )
    assert np.isfinite(scores.to_numpy(float)).all()
    assert (scores.family_size == scores.sibsp + scores.parch).all()
    assert (scores.survived == (scores.probability > 0.5)).all()

    ((reg_param, l1_ratio),) = set(zip(scores.strength, scores.l1_share))
    problem = LogisticRegressionProblem(
        load_examples(folder, MANIFEST_EXAMPLES_SQL), reg_param, l1_ratio
    )
    expected = LogisticRegressionProblem(scores).probabilities(problem.minimiser())
    assert np.abs(scores.probability - expected).mean() < 0.01 + 1 / math.sqrt(
        len(problem.y)
    )


def test_training_without_both_classes_keeps_previous_model(
    spark, small, empty, tmp_path
):
    output = Location(spark, tmp_path / "out")
    unlabelled_dir = write_tables(
        tmp_path / "in", small, manifest_lines=read_arrow_table(empty, "manifest_lines")
    )
    no_model_df = workflows.train_then_score_job(spark, unlabelled_dir, output.path)
    baseline_df = workflows.train_then_score_job(spark, small, output.path)
    assert (no_model_df.collect(), no_model_df.dtypes) == ([], baseline_df.dtypes)
    assert_same_rows(
        workflows.train_then_score_job(spark, unlabelled_dir, output.path).collect(),
        baseline_df.collect(),
    )
    assert (output / "model").names() == ["v000001"]


def test_predictions_with_null_class_are_not_published(spark, tmp_path):
    predictions_df = spark.range(3).selectExpr(
        "id AS passenger_id", "nullif(int(id), 2) AS survived"
    )
    with pytest.raises(Exception, match="passenger 2 has no class"):
        publish_predictions(predictions_df, predictions_df, Location(spark, tmp_path))
    assert current_version(Location(spark, tmp_path)) is None


@pytest.mark.parametrize(
    "job", [workflows.feature_table_job, workflows.roc_evaluation_job]
)
def test_job_extracts_titles_in_single_scan(spark, small, monkeypatch, job):
    original_transform = AddTitle._transform
    monkeypatch.setattr(
        AddTitle,
        "_transform",
        lambda stage, df: original_transform(stage, df.where(count_row("line_no"))),
    )
    rows_scanned = spark.sparkContext.accumulator(0)
    count_row = F.udf(
        lambda _: rows_scanned.add(1) or True, "boolean"
    ).asNondeterministic()
    job(spark, small).collect()
    assert rows_scanned.value == len(query(small, ingest_sql.ACCEPTED_RECORDS))


def test_cli_runs_job_on_raw_csv_files(
    spark, small, tmp_path, capsys, caplog, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    csv_dir = write_manifest_files(small, tmp_path / "csv")
    with caplog.at_level(logging.INFO, "tidefit"):
        cli.main(
            [
                "feature_table_job",
                "--input",
                csv_dir,
                "--output",
                str(tmp_path / "out"),
                "--show",
                "2",
            ]
        )
    assert "title_index" in capsys.readouterr().out
    assert_matches_sql(
        read_published(Location(spark, tmp_path) / "out/result"),
        small,
        workflows_sql.FEATURE_TABLE,
    )


def test_cli_lists_all_jobs_and_parses_job_specific_options():
    parser = cli.build_parser()
    assert all(name in parser.format_help() for name in cli.JOBS)
    args = parser.parse_args(
        "stream_scoring --input a --output b --files-per-batch 3".split()
    )
    assert args.files_per_batch == 3
    with pytest.raises(SystemExit):
        parser.parse_args("roc_auc --input a --output b --files-per-batch 3".split())
