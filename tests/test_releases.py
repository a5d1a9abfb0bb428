"""Test the model release workflow, from holdout evaluation to champion/challenger promotion and scoring."""

import pyarrow as pa
import pytest

from tests.brute_force import (
    LogisticRegressionProblem,
    get_coefficients,
    load_examples,
    pairwise_concordance,
    weighted_metric,
)
from tests.support import read_arrow_table, assert_same_rows, query, write_tables
from tidefit.passengers.tables import read_table
from tidefit.plans import evaluation, releases, scoring, steps, training, workflows
from tidefit.sources.storage import Location
from tidefit.sources.versions import read_published

CONFIRMED_OUTCOMES_SQL = """
SELECT passenger_id, last(survived ORDER BY confirmed_at, survived) AS survived
FROM outcomes WHERE survived IN (0, 1) GROUP BY passenger_id"""


def test_holdout_score_log_is_readable_by_evaluation_jobs(spark, small, tmp_path):
    releases.holdout_score_log_job(spark, small, str(tmp_path))
    scores = (
        releases.holdout_score_log_job(spark, small, str(tmp_path))
        .toPandas()
        .sort_values("passenger_id")
    )
    examples = load_examples(small).sort_values("passenger_id")
    first_row = scores.iloc[0]
    holdout = examples[examples.role == "test"]
    tuned_problem = LogisticRegressionProblem(
        examples.drop(holdout.index), first_row.strength, first_row.l1_share
    )
    assert list(scores.passenger_id) == list(holdout.passenger_id)
    assert scores.p_1.to_numpy() == pytest.approx(
        LogisticRegressionProblem(holdout).probabilities(tuned_problem.minimiser()),
        abs=0.02,
    )
    assert (scores.p_0 + scores.p_1).to_numpy() == pytest.approx(1)
    assert list(scores.survival_rate) == pytest.approx(
        list(scores.groupby(scores.p_1 // 0.1).survived.transform("mean"))
    )

    score_log_df = read_published(Location(spark, tmp_path) / "score_log")
    assert score_log_df.dtypes == read_table(spark, small, "score_log").dtypes
    (auc_row,), (threshold_row,) = (
        job(spark, str(tmp_path)).collect()
        for job in (evaluation.roc_auc, evaluation.best_threshold)
    )
    assert (
        auc_row.auc
        == pytest.approx(first_row.auc)
        == pairwise_concordance(scores.survived, scores.p_1).mean()
    )
    assert (
        threshold_row.threshold,
        threshold_row.weighted_f1,
        threshold_row.default_f1,
    ) == (first_row.threshold, first_row.weighted_f1, first_row.default_f1)
    assert threshold_row.weighted_f1 == pytest.approx(
        max(weighted_metric(scores.survived, scores.p_1 >= t) for t in scores.p_1)
    )


def test_empty_training_set_yields_no_score_log_or_challenger(spark, empty):
    assert releases.holdout_score_log_job(spark, empty).isEmpty()
    (champion,) = releases.model_promotion_job(spark, empty).collect()
    assert (
        champion.role,
        champion.n_judged,
        champion.weighted_f1,
        champion.in_use,
    ) == ("champion", 0, None, True)


def test_better_challenger_is_promoted_idempotently(spark, small, tmp_path):
    models = read_arrow_table(small, "saved_models")
    negated_models = [
        model | {"weights": [-weight for weight in model["weights"]]}
        for model in models.to_pylist()
    ]
    data_dir = write_tables(
        tmp_path / "in",
        small,
        saved_models=pa.Table.from_pylist(negated_models, models.schema),
    )
    releases.model_promotion_job(spark, data_dir, str(tmp_path / "out"))
    champion, challenger = releases.model_promotion_job(
        spark, data_dir, str(tmp_path / "out")
    ).collect()
    assert (champion.in_use, challenger.in_use, challenger.model_id) == (
        False,
        True,
        champion.model_id + 1,
    )
    problem = LogisticRegressionProblem(load_examples(small))
    assert problem.objective(get_coefficients(challenger)) == pytest.approx(
        problem.objective(problem.minimiser())
    )

    *previous_models, _ = sorted(
        read_table(spark, str(tmp_path / "out"), "saved_models").collect()
    )
    assert_same_rows(
        previous_models, read_table(spark, data_dir, "saved_models").collect()
    )
    (tmp_path / "out/new_passengers.parquet").symlink_to(
        f"{data_dir}/new_passengers.parquet"
    )
    labeled_scores = (
        scoring.saved_model_scores(spark, str(tmp_path / "out"))
        .toPandas()
        .merge(query(small, CONFIRMED_OUTCOMES_SQL).df())
    )
    assert challenger.n_judged == len(labeled_scores)
    assert challenger.weighted_f1 == pytest.approx(
        weighted_metric(labeled_scores.survived, labeled_scores.prediction)
    )


def test_champion_is_retained_without_confirmed_outcomes(spark, small, empty, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", small, outcomes=read_arrow_table(empty, "outcomes")
    )
    rows = releases.model_promotion_job(spark, data_dir, str(tmp_path)).collect()
    assert [(row.role, row.in_use) for row in rows] == [
        ("champion", True),
        ("challenger", False),
    ]
    assert_same_rows(
        *(
            read_table(spark, path, "saved_models").collect()
            for path in (str(tmp_path), small)
        )
    )


def test_promotion_returns_no_rows_without_saved_models(spark, small, tmp_path):
    data_dir = write_tables(
        tmp_path, small, saved_models=read_arrow_table(small, "saved_models")[:0]
    )
    assert releases.model_promotion_job(spark, data_dir).isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        training.tuning_report,
        training.cross_validation_report,
        training.retrain_with_outcomes,
        steps.mllib_tuning_report,
    ],
    ids=lambda job: job.__name__,
)
def test_model_from_each_training_job_classifies_all_passengers(
    spark, small, awkward, tmp_path, job
):
    job(spark, small, str(tmp_path))
    predictions = [
        row.survived
        for row in workflows.model_scoring_job(
            spark, awkward, str(tmp_path / "model")
        ).collect()
    ]
    assert len(predictions) == len(read_arrow_table(awkward, "new_passengers"))
    assert set(predictions) == {0, 1}
