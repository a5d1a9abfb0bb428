"""Test metrics against a hand-computed example, MLlib and their documented error bounds."""

import math

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)

from tests.brute_force import pairwise_concordance
from tests.support import assert_matches_sql, assert_same_rows, create_df
from tidefit.operators.bootstrap import bootstrap_auc
from tidefit.operators.confusion import compute_class_metrics, confusion_counts
from tidefit.operators.curve_summaries import compute_approx_auc
from tidefit.operators.curves import (
    ScoreRanking,
    merge_concordant_pairs,
    tied_pair_credit,
    auc_from_concordant_pairs,
)
from tidefit.plans import evaluation, evaluation_sql

SCORES = [0.9, 0.8, 0.7, 0.6, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1]
LABELS = [1, 1, 1, 1, 0, 1, 0, 1, 0, 0]


@pytest.fixture
def by_hand(spark):
    return create_df(spark, "score double, label int", *zip(SCORES, LABELS))


def test_class_metrics_match_hand_computed_values(by_hand):
    counts_df = confusion_counts(by_hand, [])
    assert counts_df.first().asDict() == {"tp": 4, "fp": 1, "fn": 2, "tn": 3}
    assert compute_class_metrics(counts_df, []).first() == pytest.approx(
        (10, 0.7, 0.72, 0.7030303)
    )


def test_roc_matches_hand_computed_values(by_hand):
    ranking = ScoreRanking(by_hand, rows_per_range=2)
    points = [
        (0, 0),
        (0, 1),
        (0, 2),
        (0, 3),
        (1, 4),
        (1, 5),
        (2, 5),
        (2, 6),
        (3, 6),
        (4, 6),
    ]
    assert sorted(ranking.roc_curve().select("fp", "tp").collect()) == points
    downsampled = sorted(ranking.roc_curve(thinned=True).select("fp", "tp").collect())
    assert downsampled == [point for point in points if point not in [(0, 2), (3, 6)]]
    assert ranking.areas().first() == pytest.approx((6, 4, 41 / 48))
    assert ScoreRanking(
        by_hand.withColumn("score", -by_hand.score)
    ).areas().first().auc == pytest.approx(7 / 48)


def test_curves_are_exact_with_small_range_buckets(spark, awkward):
    ranking = ScoreRanking(
        evaluation.score_label_pairs(spark, awkward), ["scorer"], rows_per_range=3
    )
    assert_matches_sql(ranking.roc_curve(), awkward, evaluation_sql.ROC_CURVE)
    assert_matches_sql(
        ranking.roc_curve(thinned=True), awkward, evaluation_sql.DOWNSAMPLED_ROC_CURVE
    )
    assert_matches_sql(ranking.areas(), awkward, evaluation_sql.ROC_AUC)
    assert_matches_sql(
        ranking.precision_recall_curve(), awkward, evaluation_sql.PRECISION_RECALL_CURVE
    )
    assert_matches_sql(
        ranking.best_thresholds(), awkward, evaluation_sql.BEST_THRESHOLDS
    )


def test_metrics_match_mllib(spark, typical):
    scores_df = evaluation.score_label_pairs(spark, typical).where("scorer = 'run_02'")
    scores_df = scores_df.selectExpr(
        "score AS rawPrediction", "double(score > 0.5) AS prediction", "label"
    )
    class_metrics = (
        evaluation.class_metrics(spark, typical).where("scorer = 'run_02'").first()
    )
    binary_metrics = (
        evaluation.binary_metrics(spark, typical).where("scorer = 'run_02'").first()
    )
    for actual, name in zip(
        class_metrics[2:], ["accuracy", "weightedPrecision", "f1"], strict=True
    ):
        assert actual == pytest.approx(
            MulticlassClassificationEvaluator(metricName=name).evaluate(scores_df)
        )
    for actual, name in zip(
        binary_metrics[1:], ["areaUnderROC", "areaUnderPR"], strict=True
    ):
        assert actual == pytest.approx(
            BinaryClassificationEvaluator(metricName=name, numBins=0).evaluate(
                scores_df
            )
        )


def test_concordant_pair_counts_do_not_overflow_with_trillions_of_rows(spark):
    counts_df = create_df(
        spark,
        "score double, pos bigint, neg bigint",
        (0.9, 3 * 10**12, 10**12),
        (0.1, 10**12, 3 * 10**12),
    )
    merged_df = merge_concordant_pairs(
        counts_df.withColumn("won", tied_pair_credit()), [], "score"
    )
    assert merged_df.select(auc_from_concordant_pairs()).first()[0] == pytest.approx(
        0.75
    )


@pytest.mark.parametrize("tables", ["typical", "awkward", "empty"])
def test_approx_auc_is_within_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = sorted(evaluation.roc_auc(spark, data_dir).collect())
    approximate = sorted(evaluation.approx_roc_auc(spark, data_dir).collect())
    assert approximate == [pytest.approx(tuple(row), abs=0.001) for row in exact]


@pytest.mark.parametrize(
    "score",
    ["x", "0.377 + x * 1e-12", "pow(x, 200)", "round(x, 1)", "if(x < 0.7, 0.5, x)"],
)
def test_approx_auc_is_accurate_on_large_inputs_across_score_distributions(
    spark, score
):
    df = spark.range(300_000, numPartitions=6).selectExpr(
        "rand(1) AS x", "rand(2) AS noise"
    )
    scores_df = df.selectExpr(
        f"double({score}) AS score", "int(noise < pow(x, 4)) AS label"
    )
    assert compute_approx_auc(scores_df, []).first() == pytest.approx(
        tuple(ScoreRanking(scores_df).areas().first()), abs=0.001
    )


@pytest.mark.parametrize("tables", ["typical", "awkward", "empty"])
def test_bootstrap_standard_error_is_close_to_analytic_estimate(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scorers = evaluation.score_label_pairs(spark, data_dir).toPandas().groupby("scorer")
    concordance_by_scorer = {
        name: pairwise_concordance(pdf.label, pdf.score)
        for name, pdf in scorers
        if pdf.label.nunique() == 2
    }
    intervals = evaluation.auc_bootstrap_interval(spark, data_dir).collect()
    assert sorted(row.scorer for row in intervals) == sorted(concordance_by_scorer)
    for row in intervals:
        concordance = concordance_by_scorer[row.scorer]
        analytic_se = math.sqrt(
            concordance.mean(axis=1).var() / concordance.shape[0]
            + concordance.mean(axis=0).var() / concordance.shape[1]
        )
        assert row.auc == pytest.approx(concordance.mean())
        assert row.std_error == pytest.approx(analytic_se, rel=0.3, abs=1e-9)
        assert [row.auc - row.ci_low, row.ci_high - row.auc] == pytest.approx(
            [1.96 * row.std_error] * 2
        )


def test_bootstrap_is_deterministic_regardless_of_partitioning(spark, typical):
    scores_df = evaluation.score_label_pairs(spark, typical)
    first, second = (
        bootstrap_auc(
            ScoreRanking(df, ["scorer"], rows_per_range), chunk_rows=256
        ).collect()
        for df, rows_per_range in [(scores_df, 2048), (scores_df.repartition(5), 100)]
    )
    assert_same_rows(first, second)
    single_chunk_rows = sorted(
        evaluation.auc_bootstrap_interval(spark, typical).collect()
    )
    for chunked, expected in zip(sorted(first), single_chunk_rows, strict=True):
        assert (chunked.auc, chunked.std_error) == (
            pytest.approx(expected.auc),
            pytest.approx(expected.std_error, rel=0.35),
        )
