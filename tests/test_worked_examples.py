"""Test reports on a small synthetic dataset against hand-calculated results."""

import math
from datetime import datetime

import pyarrow as pa
import pytest

from tests.support import read_arrow_table, assert_same_rows, create_df, write_tables
from tidefit.operators.drift import compute_distribution_distances
from tidefit.passengers.tables import MANIFEST_HEADER
from tidefit.plans import (
    diagnostics,
    evaluation,
    features,
    ingest,
    profiling,
    scoring,
    submissions,
)

EARLIER = datetime(2025, 3, 1)
LATER = datetime(2025, 3, 2)


def make_passenger(pclass, sex, age):
    return pclass, "Roe, Dr. Sam", sex, age, 0, 0, "7", 10.0, None, "S"


def model(model_id, intercept, age_weight):
    return (
        model_id,
        intercept,
        [0.0, age_weight, *[0.0] * 8],
        ["male"],
        ["S"],
        ["Mr"],
        3.0,
        30.0,
        0.0,
        0.0,
        10.0,
    )


LINES = [
    ",".join(MANIFEST_HEADER),
    "1,1,3,x,m,22,0,0,007,7.25,,S",
    '3000000000,0,"3",y,m,0.5,0, 1,A 7,8,,S',
    "a,b",
]
SCORES = [
    (1, 0.9, 1),
    (2, 0.9, 0),
    (3, 0.1, 0),
    (4, 0.3, 1),
    (77, 1.0, 1),
    (1, 1.5, 1),
    (1, 0.5, None),
]
TABLES = {
    "passengers": [
        (1, 1, *make_passenger(1, "female", 30.0)),
        (2, 0, *make_passenger(1, "female", 50.0)),
        (3, 0, *make_passenger(3, "male", 20.0)),
        (4, 1, *make_passenger(3, "male", 20.0)),
        (5, None, *make_passenger(3, None, 80.0)),
    ],
    "new_passengers": [
        (11 + k, *make_passenger(2, sex, 25.0))
        for k, sex in enumerate(["female", "male", "Male", "male"])
    ],
    "saved_models": [model(1, -1.0, 0.0), model(2, 35.0, -1.0)],
    "outcomes": [
        *((11, 0, EARLIER), (11, 1, LATER), (12, 0, LATER), (12, 1, LATER)),
        *((13, 0, EARLIER), (13, 9, LATER), (99, 1, LATER)),
    ],
    "submissions": [
        *(
            ("perfect", *prediction)
            for prediction in [(11, 1), (12, 1), (13, 0), (14, 0)]
        ),
        *(
            ("sloppy", *prediction)
            for prediction in [
                (11, 1),
                (11, 1),
                (12, 0),
                (12, 1),
                (13, 2),
                (99, 1),
                (None, None),
            ]
        ),
    ],
    "score_log": [
        ("m", key, [1 - score, score], label, LATER) for key, score, label in SCORES
    ],
    "manifest_lines": [("f", *numbered_line) for numbered_line in enumerate(LINES, 1)],
}
EXPECTED_TYPES = (
    "bigint int int string string double int string string double string string".split()
)

EXPECTED = {
    submissions.submission_grading: [
        ("perfect", 3, 3, 3, 1.0, 1, True),
        ("sloppy", 3, 1, 1, 1 / 3, 2, False),
    ],
    submissions.submission_validation: [
        ("perfect", 4, 0, 0, 0, 0, True),
        ("sloppy", 7, 1, 2, 2, 2, False),
    ],
    scoring.saved_model_comparison: [
        (1, 4, 2, 1 / 3, 0.5, False),
        (2, 4, 3, (4 / 5 + 2 / 3) / 2, 2.5 / 4, True),
    ],
    evaluation.segment_metrics: [
        ("m", 1, "female", 2, 1, 0.5, 0.5),
        ("m", 3, "male", 2, 1, 0.5, 1.0),
        ("m", None, None, 1, 1, 1.0, None),
    ],
    evaluation.score_calibration: [
        ("m", 1, 1, 0.1, 0.0),
        ("m", 3, 1, 0.3, 1.0),
        ("m", 9, 3, 2.8 / 3, 2 / 3),
    ],
    evaluation.best_threshold: [
        ("m", 0.3, 3, 1, 0.6 * 6 / 7 + 0.4 * 2 / 3, 0.6 * 2 / 3 + 0.4 / 2)
    ],
    ingest.manifest_schema_inference: [
        ("f", k + 1, name, EXPECTED_TYPES[k], 0 if name == "Cabin" else 2)
        for k, name in enumerate(MANIFEST_HEADER)
    ],
}


@pytest.fixture(scope="module")
def folder(small, tmp_path_factory):
    tables = {}
    for name, rows in TABLES.items():
        schema = read_arrow_table(small, name).schema
        tables[name] = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
    return write_tables(tmp_path_factory.mktemp("by_hand"), small, **tables)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_report_matches_expected_rows(spark, folder, job):
    assert_same_rows(job(spark, folder).collect(), EXPECTED[job])


def test_category_shift_report_for_sex_column(spark, folder):
    shifts_df = (
        profiling.category_shift_report(spark, folder)
        .filter("column_name = 'sex'")
        .drop("column_name")
    )
    expected = [
        ("female", 2, 1, 0.4, 0.25, False),
        ("male", 2, 2, 0.4, 0.5, False),
        ("Male", 0, 1, 0.0, 0.25, True),
        (None, 1, 0, 0.2, 0.0, False),
    ]
    assert_same_rows(shifts_df.collect(), expected)


def test_statistics_for_correlated_uncorrelated_and_constant_features(spark, folder):
    statistics_df = features.feature_statistics(spark, folder).filter(
        "feature IN ('age', 'pclass', 'sibsp')"
    )
    expected = [
        ("age", 4, 4, 20.0, 50.0, 30.0, math.sqrt(600 / 3), -10 / math.sqrt(600)),
        ("pclass", 4, 4, 1.0, 3.0, 2.0, math.sqrt(4 / 3), 0.0),
        ("sibsp", 4, 0, 0.0, 0.0, 0.0, 0.0, None),
    ]
    assert_same_rows(statistics_df.collect(), expected)


def test_explanations_rank_by_contribution_and_break_ties_by_feature_order(
    spark, folder
):
    explanations_df = diagnostics.prediction_explanations(spark, folder).filter(
        "passenger_id = 11 AND position <= 2"
    )
    assert_same_rows(
        explanations_df.collect(),
        [
            (11, "age", 25.0, 40.0, 15.0, 1, -5.0),
            (11, "pclass", 2.0, 2.2, 0.0, 2, -5.0),
        ],
    )


def test_missing_model_yields_no_explanations_and_null_margin_drift(
    spark, folder, tmp_path
):
    no_models_dir = write_tables(
        tmp_path, folder, saved_models=read_arrow_table(folder, "saved_models")[:0]
    )
    assert diagnostics.prediction_explanations(spark, no_models_dir).isEmpty()
    drift_df = diagnostics.distribution_drift(spark, no_models_dir).filter(
        "column_name IN ('age', 'fare', 'margin')"
    )
    expected = [
        ("age", 5, 4, 40.0, 25.0, 0.6, 25.0),
        ("fare", 5, 4, 10.0, 10.0, 0.0, 10.0),
    ]
    assert_same_rows(
        drift_df.collect(), [*expected, ("margin", 0, 0, None, None, None, None)]
    )


def test_max_cdf_gap_tied_across_ranges_is_reported_at_lowest_value(spark):
    train_df, new_df = (
        create_df(spark, "x int", *zip(range(start, start + 400))) for start in (0, 100)
    )
    distances_df = compute_distribution_distances(
        train_df, new_df, ["x"], rows_per_range=20
    )
    assert_same_rows(
        distances_df.collect(), [("x", 400, 400, 199.5, 299.5, 0.25, 99.0)]
    )
