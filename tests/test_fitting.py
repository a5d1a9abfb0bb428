"""Test the solver against MLlib, closed-form and brute-force solutions, and check its distributed execution."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from tests.brute_force import LogisticRegressionProblem
from tidefit.operators import newton, training_set
from tidefit.operators.logistic import LogisticModel
from tidefit.operators.newton import SolverSettings
from tidefit.operators.online import OnlineLogistic
from tidefit.operators.segments import fit_per_segment
from tidefit.operators.training import FitRequest, fit_logistic, fit_models
from tidefit.operators.training_set import TrainingSet
from tidefit.operators.tuning import k_folds, tune
from tidefit.operators.vectors import assemble_vector
from tidefit.passengers.preparation import GRID
from tidefit.sources.local import create_local_df

FEATURES = ["a", "b", "a_plus_b", "long_tail", "far_from_zero", "constant"]


def generate_ill_conditioned_rows(n, seed=0, sharpness=1.0):
    """Generate labeled rows with collinear, long-tailed, large-offset and constant features."""
    rng = np.random.default_rng(seed)
    a = rng.poisson(1, n)
    b = rng.normal(size=n)
    tail = rng.lognormal(0, 2.5, n)
    columns = [a, b, a + b, tail, 1e9 + rng.integers(0, 1000, n), np.full(n, 0.1)]
    pdf = pd.DataFrame(dict(zip(FEATURES, columns))).astype(float)
    return pdf.assign(
        y=(sharpness * (a - 2 * b + tail / 20 - 2) > rng.logistic(size=n)).astype(float)
    )


def build_problem(pdf, settings=SolverSettings()):
    return LogisticRegressionProblem(
        pdf, settings.strength, settings.l1_share, FEATURES, "y"
    )


def to_spark_df(spark, pdf, partitions=4):
    schema = ", ".join(f"{name} double" for name in pdf.columns)
    return create_local_df(spark, pdf.to_dict("records"), schema).repartition(
        partitions
    )


def solve(pdf, settings):
    block = pdf[["y", *FEATURES]].to_numpy().T
    moments = newton.compute_moments(block)
    return newton.complete(
        newton.search(moments, settings),
        lambda coefs: newton.compute_loss_terms(block, coefs, moments.mean),
    )


@pytest.mark.parametrize(
    "settings",
    [
        SolverSettings(),
        SolverSettings(0.001, 0.75),
        SolverSettings(0.05, 1.0),
        SolverSettings(0.1, 0.0),
    ],
)
@pytest.mark.parametrize(
    ("n", "sharpness"), [(2, 1), (3, 1), (8, 1), (40, 100), (400, 1), (400, 100)]
)
def test_solver_converges_on_tiny_and_separable_problems(n, sharpness, settings):
    samples = [generate_ill_conditioned_rows(n, seed, sharpness) for seed in range(12)]
    for pdf in (sample for sample in samples if sample.y.nunique() == 2):
        problem = build_problem(pdf, settings)
        solution = solve(pdf, settings)
        assert solution.history == sorted(solution.history, reverse=True)
        assert solution.history[-1] == pytest.approx(
            problem.objective(np.array(solution.coefficients))
        )
        assert solution.history[-1] <= problem.objective(problem.minimiser()) * (
            1 + 1e-6
        )
        assert solution.coefficients[-1] == 0


def test_solver_respects_max_iter():
    assert [
        len(
            solve(
                generate_ill_conditioned_rows(400), SolverSettings(max_iter=k)
            ).history
        )
        for k in (0, 1, 2)
    ] == [1, 2, 3]


def test_fit_matches_mllib(spark):
    features = [name for name in FEATURES if name != "far_from_zero"]
    df = to_spark_df(spark, generate_ill_conditioned_rows(3000))
    fit = fit_logistic(df, features, "y", SolverSettings(tol=1e-12))
    mllib_lr = LogisticRegression(
        labelCol="y", regParam=0.01, elasticNetParam=0.25, tol=1e-12, maxIter=300
    )
    mllib_lr = mllib_lr.fit(assemble_vector(df, features))
    assert fit.objective == pytest.approx(
        mllib_lr.summary.objectiveHistory[-1], rel=1e-8
    )
    assert fit.model.coefficients == pytest.approx(
        [mllib_lr.intercept, *mllib_lr.coefficients], abs=1e-3
    )


def test_unregularized_fit_on_binary_feature_recovers_group_log_odds(spark):
    df = spark.range(1000).selectExpr(
        "id % 2 AS x", "int(id div 2 < if(id % 2 = 0, 100, 400)) AS y"
    )
    fit = fit_logistic(df, ["x"], "y", SolverSettings(strength=0, tol=1e-12))
    assert fit.model.coefficients == pytest.approx(
        [math.log(1 / 4), math.log(16)], abs=1e-5
    )


def test_single_class_fit_is_finite_and_predicts_that_class(spark):
    df = spark.range(10).selectExpr("id AS x", "1 AS y")
    fit = fit_logistic(df, ["x"], "y")
    assert (fit.both_labels, fit.objective) == (False, None)
    assert {row.prediction for row in fit.model.transform(df).collect()} == {1}


@pytest.mark.parametrize(
    ("x", "y"),
    [("double('NaN')", "1"), ("double(NULL)", "1"), ("1", "9"), ("1", "int(NULL)")],
)
def test_invalid_feature_or_label_raises(spark, x, y):
    with pytest.raises(PythonException, match="label of 0 or 1 and finite features"):
        fit_logistic(spark.range(1).selectExpr(f"{x} AS x", f"{y} AS y"), ["x"], "y")


def test_missing_feature_yields_null_prediction(spark):
    df = spark.range(2).selectExpr("if(id = 0, double('NaN'), NULL) AS x")
    assert {
        row[1:] for row in LogisticModel(["x"], 0.0, [1.0]).transform(df).collect()
    } == {(None, None, None)}


def test_tree_aggregation_matches_local_fit(spark, monkeypatch):
    pdf = generate_ill_conditioned_rows(500)
    monkeypatch.setattr(training_set, "FAN_IN", 2)
    fit = fit_logistic(to_spark_df(spark, pdf, partitions=7), FEATURES, "y")
    assert fit.model.weights == pytest.approx(
        solve(pdf, SolverSettings()).coefficients[1:]
    )


def test_fit_recovers_from_cache_eviction(spark):
    pdf = generate_ill_conditioned_rows(500)
    with TrainingSet(to_spark_df(spark, pdf), FEATURES, "y") as examples:
        examples.moments([0])
        spark.catalog.clearCache()
        (fit,) = fit_models(examples, [FitRequest()])
    assert fit.model.weights == pytest.approx(
        solve(pdf, SolverSettings()).coefficients[1:]
    )


def test_cross_validated_grid_search_limits_passes_and_unpersists(spark, monkeypatch):
    passes = []
    original_aggregate = TrainingSet.aggregate
    monkeypatch.setattr(
        TrainingSet,
        "aggregate",
        lambda *args: passes.append(1) or original_aggregate(*args),
    )
    with TrainingSet(
        to_spark_df(spark, generate_ill_conditioned_rows(3000)),
        FEATURES,
        "y",
        F.pmod(F.hash("b"), F.lit(3)),
    ) as examples:
        tuning = tune(examples, GRID, k_folds(3))
    assert sum(len(candidate.trials) for candidate in tuning.candidates) == 48
    assert tuning.refit.n == 3000
    assert len(passes) <= 12
    assert not examples._blocks.is_cached


def test_single_task_and_distributed_segment_fits_match_reference(spark):
    pdf = generate_ill_conditioned_rows(2000)
    pdf["segment"] = np.minimum(
        np.random.default_rng(1).geometric(0.4, len(pdf)), 12
    ).astype(float)
    pdf.loc[pdf.segment.isin([2, 11]), "y"] = 1.0
    df = to_spark_df(spark, pdf).withColumn("segment", F.nullif("segment", F.lit(1)))
    models = fit_per_segment(
        df, ["segment"], FEATURES, "y", task_rows=150, segments_per_wave=3
    ).collect()
    assert sorted(model.segment or 1 for model in models) == sorted(
        pdf.segment.unique()
    )
    for model in models:
        segment = pdf[pdf.segment == (model.segment or 1)]
        assert (model.n, model.positives) == (len(segment), segment.y.sum())
        if segment.y.nunique() == 2:
            assert model.objective == pytest.approx(
                build_problem(segment).objective(build_problem(segment).minimiser())
            )
        else:
            assert model.objective is model.intercept is None


def test_online_learning_handles_empty_tiny_and_single_class_batches(spark):
    pdf = generate_ill_conditioned_rows(3000)
    learner = OnlineLogistic.at_zero(FEATURES)
    batches = [pdf[:0], pdf[:20][pdf.y[:20] == 1], pdf[20:24], pdf[24:1000], pdf[1000:]]
    for batch in batches:
        learner = OnlineLogistic.from_json(
            learner.learn(to_spark_df(spark, batch), "y").to_json()
        )
    problem = build_problem(pd.concat(batches), SolverSettings(strength=0))
    assert learner.moments.n == len(problem.y)
    assert (
        problem.log_loss(np.array(learner.model.coefficients))
        < problem.log_loss(problem.minimiser()) + 0.002
    )
