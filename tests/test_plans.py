"""Test physical plans for column pruning, predicate pushdown, scan and shuffle counts, and disallowed operators."""

import re

import pytest

from tests.support import assert_same_rows, get_physical_plan
from tidefit.passengers import saved_models
from tidefit.passengers.preparation import fit_preprocessing_pipeline
from tidefit.passengers.tables import read_table
from tidefit.plans import (
    cleaning,
    evaluation,
    features,
    profiling,
    scoring,
    splits,
    submissions,
    training,
)


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def get_scanned_columns(plan):
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


@pytest.mark.parametrize(
    ("job", "most_shuffles"),
    [
        (cleaning.impute_age_by_title, 0),
        (cleaning.impute_mode, 0),
        (features.holdout_features, 0),
        (features.category_decode, 0),
        (features.fare_quantile_bins, 0),
        (features.travel_group_features, 2),
        (splits.keyed_split, 0),
        (training.out_of_fold_scores, 0),
        (scoring.model_change_flips, 0),
        (scoring.top_scored_passengers, 1),
        (submissions.submission_validation, 3),
        (profiling.title_survival_summary, 1),
        (profiling.survival_by_category, 1),
        (evaluation.confusion_matrix, 1),
        (evaluation.class_metrics, 1),
        (evaluation.roc_auc, 2),
        (evaluation.roc_curve, 3),
        (evaluation.approx_roc_auc, 2),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_plan_limits_shuffles_and_avoids_python_udfs_and_cross_joins(
    spark, small, job, most_shuffles
):
    plan = get_physical_plan(job(spark, small))
    assert count_shuffles(plan) <= most_shuffles
    assert not re.search("Python|Arrow|Pandas|CartesianProduct|NestedLoop", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small):
    plan = get_physical_plan(profiling.title_survival_summary(spark, small))
    assert get_scanned_columns(plan) == {"survived", "name", "age", "sibsp", "parch"}
    plan = get_physical_plan(evaluation.class_metrics(spark, small))
    assert get_scanned_columns(plan) == {"scorer", "probability", "survived"}
    assert "In(survived, [0,1])" in plan


def test_preprocessing_pipeline_is_fitted_in_one_scan(spark, small):
    passengers_df = read_table(spark, small, "passengers")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    fit_preprocessing_pipeline(
        passengers_df.mapInArrow(count_rows, passengers_df.schema)
    )
    assert rows_read.value == passengers_df.count()


def test_top_scores_are_limited_before_shuffle(spark, small):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_physical_plan(scoring.top_scored_passengers(spark, small)),
    )


def test_score_filter_does_not_recompute_scores(spark, small):
    assert (
        get_physical_plan(scoring.model_change_flips(spark, small)).count("EXP(") == 2
    )


def test_models_share_scans_and_scores_are_independent_of_batch_size(spark, small):
    passengers_df, models_df = (
        read_table(spark, small, name) for name in ("new_passengers", "saved_models")
    )
    single_batch_df, multi_batch_df = (
        saved_models.score_with_models(passengers_df, models_df, size)
        for size in (64, 3)
    )
    assert get_physical_plan(single_batch_df).count("ReadSchema") == 1
    assert single_batch_df.count() == passengers_df.count() * models_df.count()
    assert_same_rows(multi_batch_df.collect(), single_batch_df.collect())
