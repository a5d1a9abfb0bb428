"""Test the training jobs against a brute-force solver on typical and edge-case data."""

import numpy as np
import pyarrow.compute as pc
import pytest

from tests.brute_force import (
    FEATURES,
    LogisticRegressionProblem,
    get_coefficients,
    load_examples,
    load_encoded_features,
    pairwise_concordance,
    weighted_metric,
)
from tests.support import read_arrow_table, assert_same_rows, query, write_tables
from tidefit.operators import training as training_operators
from tidefit.operators.mllib_tuning import fit_on_fixed_split, build_mllib_tuner
from tidefit.operators.stages import read_published_stage
from tidefit.operators.tuning import settings_grid
from tidefit.operators.vectors import assemble_vector
from tidefit.passengers import sql
from tidefit.passengers.tables import read_table
from tidefit.plans import steps, training
from tidefit.sources.storage import Location
from tidefit.sources.versions import committed_versions


@pytest.fixture(params=["small", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_minimises(row, problem):
    assert row.objective == pytest.approx(
        problem.objective(get_coefficients(row)), rel=1e-10
    )
    assert row.objective == pytest.approx(
        problem.objective(problem.minimiser()), rel=1e-6
    )


def assert_within_tolerance(coefficients, examples, params):
    problem = LogisticRegressionProblem(examples, params.strength, params.l1_share)
    minimum = problem.objective(problem.minimiser())
    assert problem.objective(coefficients) == pytest.approx(minimum, rel=2 * params.tol)


def compute_f1(examples, model_row):
    return weighted_metric(
        examples.survived,
        LogisticRegressionProblem(examples).probabilities(get_coefficients(model_row))
        > 0.5,
    )


def load_saved_coefficients(spark, output_dir):
    return np.array(
        read_published_stage(Location(spark, output_dir) / "model")
        .stages[-1]
        .coefficients
    )


def test_logistic_fit_minimises_objective(spark, folder):
    examples = load_examples(folder)
    (row,) = training.logistic_fit(spark, folder).collect()
    assert row.n == len(examples)
    assert_minimises(row, LogisticRegressionProblem(examples))


def test_penalty_path_matches_reference_objective_and_sparsity(spark, folder):
    examples = load_examples(folder)
    rows = training.penalty_path(spark, folder).collect()
    assert {(r.strength, r.l1_share) for r in rows} == {
        (s, a) for s in (0.001, 0.01, 0.1, 1) for a in (0.25, 0.75)
    }
    for row in rows:
        problem = LogisticRegressionProblem(examples, row.strength, row.l1_share)
        assert_minimises(row, problem)
        assert row.log_loss == pytest.approx(problem.log_loss(get_coefficients(row)))
        assert row.n_nonzero == np.count_nonzero(problem.minimiser()[1:])


def test_loss_history_decreases_from_intercept_only_loss_to_minimum(spark, folder):
    problem = LogisticRegressionProblem(load_examples(folder))
    rows = sorted(training.training_loss_history(spark, folder).collect())
    objectives = [row.objective for row in rows]
    assert [row.iteration for row in rows] == list(range(11))
    assert objectives == sorted(objectives, reverse=True)
    assert (
        objectives[0]
        == rows[-1].start_objective
        == pytest.approx(problem.objective(problem.intercept_only()))
    )
    assert objectives[-1] == pytest.approx(
        problem.objective(problem.minimiser()), rel=1e-6
    )


def test_tuning_evaluates_all_candidates_and_refits_first_best(spark, folder, tmp_path):
    examples = load_examples(folder)
    rows = sorted(training.tuning_report(spark, folder, str(tmp_path)).collect())
    train, validation = (
        examples[examples.role == role] for role in ("fit", "validation")
    )
    grid = [
        (s, i, t, a)
        for s in (0.01, 0.1)
        for i in (5, 10)
        for t in (1e-4, 1e-5)
        for a in (0.25, 0.75)
    ]
    assert [(r.strength, r.max_iter, r.tol, r.l1_share) for r in rows] == grid
    for row in rows:
        problem = LogisticRegressionProblem(train, row.strength, row.l1_share)
        assert (row.n_fit, row.n_validation) == (len(train), len(validation))
        assert row.objective == pytest.approx(
            problem.objective(get_coefficients(row)), rel=1e-10
        )
        assert_within_tolerance(get_coefficients(row), train, row)
        assert row.validation_f1 == pytest.approx(compute_f1(validation, row))

    best_candidate = max(rows, key=lambda row: row.validation_f1)
    assert [row for row in rows if row.chosen] == [best_candidate]
    assert_within_tolerance(
        load_saved_coefficients(spark, tmp_path),
        examples[examples.role != "test"],
        best_candidate,
    )


def test_tuning_resumes_without_refitting_finished_candidates(
    spark, small, tmp_path, monkeypatch
):
    original_record = training_operators.FitCache.record
    original_search = training_operators._search_together
    recorded, searched = [], []

    def record_then_interrupt(cache, examples, finished):
        original_record(cache, examples, finished)
        recorded.extend(finished)
        raise InterruptedError

    def search_spy(examples, requests):
        searched.extend(requests)
        return original_search(examples, requests)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(training_operators.FitCache, "record", record_then_interrupt)
        training.tuning_report(spark, small, str(tmp_path))
    assert 0 < len(recorded) < 16

    uninterrupted_rows = training.tuning_report(spark, small).collect()
    monkeypatch.setattr(training_operators, "_search_together", search_spy)
    assert_same_rows(
        training.tuning_report(spark, small, str(tmp_path)).collect(),
        uninterrupted_rows,
    )
    assert not set(recorded) & set(searched)
    assert len(recorded) + len(searched) == 17


def test_cached_fits_are_not_reused_when_input_changes(spark, small, tmp_path):
    passengers = read_arrow_table(small, "passengers")
    flipped = passengers.set_column(
        1, "survived", pc.bit_wise_xor(passengers["survived"], np.int32(1))
    )
    flipped_dir = write_tables(tmp_path / "other", small, passengers=flipped)
    training.tuning_report(spark, small, str(tmp_path / "out"))
    rerun_df = training.tuning_report(spark, flipped_dir, str(tmp_path / "out"))
    assert_same_rows(
        rerun_df.collect(), training.tuning_report(spark, flipped_dir).collect()
    )


def test_cross_validation_holds_out_each_fold(spark, folder, tmp_path):
    examples = load_examples(folder).query("role != 'test'")
    rows = sorted(
        training.cross_validation_report(spark, folder, str(tmp_path)).collect()
    )
    assert [(row.candidate, row.fold) for row in rows] == [
        (c, fold) for c in range(16) for fold in range(3)
    ]
    for row in rows:
        held_out = examples[examples.fold == row.fold]
        train = examples[examples.fold != row.fold]
        assert_within_tolerance(get_coefficients(row), train, row)
        assert (row.n_held_out, row.fold_f1) == (
            len(held_out),
            pytest.approx(compute_f1(held_out, row)),
        )
        assert row.mean_f1 == pytest.approx(
            np.mean([r.fold_f1 for r in rows if r.candidate == row.candidate])
        )

    best_candidate = max(rows, key=lambda row: row.mean_f1)
    assert [row.candidate for row in rows if row.chosen] == [
        best_candidate.candidate
    ] * 3
    assert_within_tolerance(
        load_saved_coefficients(spark, tmp_path), examples, best_candidate
    )


def test_out_of_fold_scores_use_models_trained_on_other_folds(spark, folder):
    examples = load_examples(folder)
    scores = (
        training.out_of_fold_scores(spark, folder).toPandas().set_index("passenger_id")
    )
    assert sorted(scores.index) == sorted(examples.passenger_id)
    assert (scores.prediction == (scores.probability > 0.5)).all()
    for fold, held_out in examples.groupby("fold"):
        expected = LogisticRegressionProblem(held_out).probabilities(
            LogisticRegressionProblem(examples[examples.fold != fold]).minimiser()
        )
        assert (scores.fold[held_out.passenger_id] == fold).all()
        assert scores.probability[held_out.passenger_id].to_numpy() == pytest.approx(
            expected, abs=2e-3
        )


def test_per_segment_models_minimise_each_segment_objective(spark, folder):
    segments = dict(list(load_examples(folder).groupby(["pclass", "embarked"])))
    rows = training.per_segment_models(spark, folder).collect()
    assert sorted((row.pclass, row.embarked) for row in rows) == sorted(segments)
    for row in rows:
        segment = segments[row.pclass, row.embarked]
        assert (row.n, row.n_survived) == (len(segment), segment.survived.sum())
        if segment.survived.nunique() == 2:
            assert_minimises(row, LogisticRegressionProblem(segment))
            assert row.w_pclass == row.w_embarked_index == 0
        else:
            assert set(row[4:]) == {None}


def test_ablation_fits_without_each_feature(spark, folder):
    examples = load_examples(folder)
    rows = training.feature_ablation(spark, folder).collect()
    train = examples[examples.role != "test"]
    test = LogisticRegressionProblem(examples[examples.role == "test"])
    assert [row.dropped for row in rows] == ["none", *FEATURES]
    for row in rows:
        coefficients = get_coefficients(row)
        assert row.dropped == "none" or row[f"w_{row.dropped}"] == 0
        assert_minimises(
            row, LogisticRegressionProblem(train.assign(**{row.dropped: 0.0}))
        )
        assert (row.n_train, row.n_test) == (len(train), len(test.y))
        assert row.test_log_loss == pytest.approx(test.log_loss(coefficients))
        assert row.test_accuracy == pytest.approx(
            np.mean((test.margins(coefficients) > 0) == test.y)
        )


def test_binned_model_uses_training_set_deciles(spark, folder):
    raw = load_examples(folder)
    binned, is_train = raw.copy(), raw.role != "test"
    for name in ("age", "fare"):
        sorted_values = np.sort(raw[name][is_train])
        boundaries = np.unique(
            [sorted_values[-(-k * len(sorted_values) // 10) - 1] for k in range(1, 10)]
        )
        binned[name] = np.searchsorted(boundaries, raw[name], side="right")

    rows = training.binned_feature_model(spark, folder).collect()
    assert [row.variant for row in rows] == ["raw", "binned"]
    for row, examples in zip(rows, (raw, binned)):
        test = LogisticRegressionProblem(examples[~is_train])
        coefficients = get_coefficients(row)
        assert_minimises(row, LogisticRegressionProblem(examples[is_train]))
        assert row.test_log_loss == pytest.approx(test.log_loss(coefficients))
        assert row.test_auc == pytest.approx(
            pairwise_concordance(test.y, test.margins(coefficients)).mean()
        )


def test_retraining_adds_confirmed_passengers_and_keeps_earlier_versions(
    spark, folder, tmp_path
):
    confirmed_sql = f"SELECT *, true AS added FROM new_passengers JOIN {sql.CONFIRMED_OUTCOMES} USING (passenger_id)"
    examples_sql = sql.examples(
        f"(SELECT * FROM passengers UNION ALL BY NAME {confirmed_sql})"
    )
    for _ in range(2):
        (row,) = training.retrain_with_outcomes(spark, folder, str(tmp_path)).collect()

    (counts,) = query(
        folder, f"SELECT count(*) - count(added), count(added) FROM {examples_sql}"
    ).fetchall()
    assert (row.n_old, row.n_added) == counts
    assert_minimises(
        row, LogisticRegressionProblem(load_examples(folder, examples_sql))
    )
    assert len(list(committed_versions(Location(spark, tmp_path) / "model"))) == 2
    assert list(load_saved_coefficients(spark, tmp_path)) == list(get_coefficients(row))


def test_saved_model_scores_raw_rows_with_stored_category_encodings(
    spark, small, tmp_path
):
    training.tuning_report(spark, small, str(tmp_path))
    model = read_published_stage(Location(spark, tmp_path) / "model")
    scored_df = model.transform(read_table(spark, small, "passengers")).select(
        "passenger_id", "probability"
    )
    examples = load_examples(small)
    probabilities = (
        scored_df.toPandas()
        .set_index("passenger_id")
        .probability[examples.passenger_id]
    )
    expected = LogisticRegressionProblem(examples).probabilities(
        load_saved_coefficients(spark, tmp_path)
    )
    assert probabilities.to_numpy() == pytest.approx(expected)


@pytest.mark.parametrize(
    "job",
    [training.logistic_fit, training.penalty_path, training.training_loss_history],
)
def test_single_class_or_empty_input_produces_no_model(
    spark, small, empty, tmp_path, job
):
    survivors = read_arrow_table(small, "passengers").filter(pc.field("survived") == 1)
    assert job(spark, write_tables(tmp_path, small, passengers=survivors)).isEmpty()
    assert job(spark, empty).isEmpty()


@pytest.mark.parametrize(
    ("job", "n_rows"),
    [
        (training.tuning_report, 16),
        (training.cross_validation_report, 48),
        (training.out_of_fold_scores, 0),
        (training.per_segment_models, 0),
        (training.feature_ablation, 11),
        (training.binned_feature_model, 2),
        (training.retrain_with_outcomes, 0),
    ],
)
def test_report_row_counts_on_empty_input(spark, empty, job, n_rows):
    assert job(spark, empty).count() == n_rows


def test_grid_summaries_match_full_reports(spark, folder):
    report = training.tuning_report(spark, folder).toPandas()
    effects = steps.grid_axis_effects(spark, folder).collect()
    assert len(effects) == 8
    for row in effects:
        f1_scores = report.validation_f1[report[row.axis] == row.value]
        assert (row.n_candidates, row.mean_f1, row.best_f1) == (
            8,
            pytest.approx(f1_scores.mean()),
            f1_scores.max(),
        )

    fold_scores = (
        training.cross_validation_report(spark, folder)
        .toPandas()
        .groupby("candidate")
        .fold_f1
    )
    summary_df = steps.cross_validation_summary(spark, folder).select(
        "candidate", "mean_f1", "f1_stddev"
    )
    assert_same_rows(
        summary_df.collect(), fold_scores.agg(["mean", "std"]).itertuples()
    )


def test_mllib_tuning_f1_is_close_to_custom_tuning(spark, typical):
    (mllib_best,) = steps.mllib_tuning_report(spark, typical).where("chosen").collect()
    (custom_best,) = training.tuning_report(spark, typical).where("chosen").collect()
    assert mllib_best.validation_f1 == pytest.approx(
        custom_best.validation_f1, abs=0.03
    )


def test_mllib_tuning_refits_first_best_candidate_on_all_rows(spark, awkward):
    vectors_df = assemble_vector(steps.assembled_features(spark, awkward), FEATURES)
    grid = settings_grid(strength=(0.001, 0.1), l1_share=(0.75,), max_iter=(10,))
    tuned_model = build_mllib_tuner("survived", grid).fit(vectors_df)
    best_params = grid[np.argmax(tuned_model.validationMetrics)]
    best_model = tuned_model.bestModel
    problem = LogisticRegressionProblem(
        load_examples(awkward), best_params.strength, best_params.l1_share
    )
    actual_objective = problem.objective(
        np.array([best_model.intercept, *best_model.coefficients])
    )
    assert actual_objective == pytest.approx(
        problem.objective(problem.minimiser()), rel=1e-3
    )


def test_shared_fit_metrics_match_independent_fits(spark, small):
    vectors_df = assemble_vector(steps.assembled_features(spark, small), FEATURES)
    tuner = build_mllib_tuner(
        "survived",
        settings_grid(
            strength=(0.001,), l1_share=(0.5,), max_iter=(1, 8), tol=(1e-9, 0.3)
        ),
    )
    tuner.getEvaluator().setMetricName("logLoss")
    is_train = vectors_df.passenger_id % 5 > 0
    models = tuner.getEstimator().fit(
        vectors_df.where(is_train), tuner.getEstimatorParamMaps()
    )
    expected_metrics = [
        tuner.getEvaluator().evaluate(model.transform(vectors_df.where(~is_train)))
        for model in models
    ]
    assert len(set(expected_metrics)) == 3
    tuned_model = fit_on_fixed_split(tuner, vectors_df, is_train)
    assert tuned_model.validationMetrics == pytest.approx(expected_metrics)
    assert (
        tuned_model.bestModel.getMaxIter()
        == models[np.argmin(expected_metrics)].getMaxIter()
    )


def test_fresh_model_scores_every_unlabelled_passenger(spark, folder):
    labelled, unlabelled = load_encoded_features(folder)
    scores = (
        steps.fresh_model_scores(spark, folder)
        .toPandas()
        .set_index("passenger_id")
        .loc[unlabelled.passenger_id]
    )
    expected = LogisticRegressionProblem(unlabelled).probabilities(
        LogisticRegressionProblem(labelled).minimiser()
    )
    assert scores.probability_1.to_numpy() == pytest.approx(expected, abs=2e-3)
    assert scores.margin.to_numpy() == pytest.approx(
        np.log(scores.probability_1 / scores.probability_0).to_numpy()
    )
