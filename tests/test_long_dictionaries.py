"""Test passenger jobs with too many distinct titles and ports to inline as plan literals, and a hot key in each."""

import numpy as np
import pyarrow as pa
import pytest

from tests.brute_force import LogisticRegressionProblem, load_examples
from tests.job_statements import BATCH_STATEMENTS
from tests.support import read_arrow_table, assert_matches_sql, write_tables
from tidefit.plans import cleaning, features, steps, training, workflows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def many_values(typical, tmp_path_factory):
    def increase_cardinality(table_name):
        table = read_arrow_table(typical, table_name)
        rows = table.to_pylist()
        for k, row in enumerate(rows[::7]):
            title = "".join(chr(ord("a") + int(digit)) for digit in str(k % 700))
            row.update(name=f"Roe, {title}. Al", embarked=str(k % 300))
        return pa.Table.from_pylist(rows, table.schema)

    data_dir = tmp_path_factory.mktemp("many_values")
    return write_tables(
        data_dir,
        typical,
        passengers=increase_cardinality("passengers"),
        new_passengers=increase_cardinality("new_passengers"),
    )


@pytest.mark.parametrize(
    "job",
    [
        features.category_dictionaries,
        features.fitted_features,
        cleaning.impute_age_by_title,
        steps.assembled_features,
    ],
    ids=lambda job: job.__name__,
)
def test_high_cardinality_preprocessing_matches_reference_sql(spark, many_values, job):
    assert_matches_sql(job(spark, many_values), many_values, BATCH_STATEMENTS[job])


def test_hundreds_of_segments_are_all_fitted(spark, many_values):
    segments = dict(list(load_examples(many_values).groupby(["pclass", "embarked"])))
    rows = training.per_segment_models(spark, many_values).collect()
    assert {(row.pclass, row.embarked): row.n for row in rows} == {
        key: len(pdf) for key, pdf in segments.items()
    }
    for row in [row for row in rows if row.objective is not None][::10]:
        problem = LogisticRegressionProblem(segments[row.pclass, row.embarked])
        assert row.objective == pytest.approx(problem.objective(problem.minimiser()))


def test_model_with_stored_dictionaries_is_saved_and_scores_all_passengers(
    spark, many_values
):
    predictions = workflows.prediction_export_job(spark, many_values).toPandas()
    passengers = read_arrow_table(many_values, "new_passengers").to_pandas()
    assert sorted(predictions.passenger_id) == sorted(passengers.passenger_id)
    assert np.isfinite(predictions.probability).all()
