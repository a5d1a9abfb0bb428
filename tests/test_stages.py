"""Tests for fitting and saving imputers, indexers and binners, with both inline and stored lookups."""

import math
import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    column,
    get_data_dir,
    create_df,
    get_physical_plan,
)
from tidefit.operators.binning import QuantileBinner
from tidefit.operators.curves import ScoreRanking
from tidefit.operators.impute import GroupMeanImputer, ModeImputer, SparseColumnDropper
from tidefit.operators.indexing import CategoryIndexer
from tidefit.operators.lookup import INLINE_LIMIT, InlineLookup, StoredLookup
from tidefit.operators.stages import StagePipeline, publish_stage, read_published_stage
from tidefit.operators.training import LogisticEstimator
from tidefit.passengers.preparation import build_fixed_cleaning_pipeline
from tidefit.passengers.tables import read_table
from tidefit.sources.storage import Location

parametrize_inline_limit = pytest.mark.parametrize(
    "inline_limit", [INLINE_LIMIT, 1], ids=["inline", "stored"]
)


@parametrize_inline_limit
def test_imputes_group_mean_with_global_mean_fallback(spark, inline_limit):
    schema = "g string, x double"
    train_rows = [
        ("a", 1.0),
        ("a", 2.0),
        ("a", math.nan),
        ("b", -2.5),
        (None, 40.0),
        ("c", None),
        ("c", math.inf),
    ]
    imputer = GroupMeanImputer("x", "g", decimals=0, inline_limit=inline_limit).fit(
        create_df(spark, schema, *train_rows)
    )
    test_rows = [
        ("a", None),
        ("b", math.nan),
        (None, None),
        ("c", None),
        ("new", None),
        ("a", 7.25),
    ]
    expected = [
        ("a", 2.0),
        ("b", -3.0),
        (None, 40.0),
        ("c", 10.0),
        ("new", 10.0),
        ("a", 7.25),
    ]
    assert_same_rows(
        imputer.transform(create_df(spark, schema, *test_rows)).collect(), expected
    )


def test_group_mean_is_not_truncated_for_integer_column_grouped_by_date(spark):
    df = create_df(
        spark, "g date, x int", *[(date(2025, 1, 1), x) for x in (1, 2, None)]
    )
    assert sorted(column(GroupMeanImputer("x", "g").fit(df).transform(df), "x")) == [
        1.0,
        1.5,
        2.0,
    ]


def test_mode_imputer_breaks_ties_by_smallest_value(spark):
    df = create_df(
        spark,
        "s string, i int, d double, e string",
        ("b", 10, math.nan, None),
        ("a", 9, math.nan, None),
        (None, None, 2.0, None),
        (None, None, None, None),
    )
    imputer = ModeImputer(df.columns).fit(df)
    assert imputer.fills == {"s": "a", "i": 9, "d": 2.0, "e": None}
    assert imputer.transform(df).collect()[-1] == ("a", 9, 2.0, None)


def test_sparse_column_dropper_keeps_exactly_half_missing_column(spark):
    df = create_df(
        spark,
        "half int, most double",
        (1, None),
        (1, math.nan),
        (None, None),
        (None, 1.0),
    )
    assert SparseColumnDropper().fit(df).transform(df).columns == ["half"]


@parametrize_inline_limit
def test_indexer_orders_by_frequency_then_code_point_and_decodes(spark, inline_limit):
    values = ["z", "z", "\U0001f600", "\uff5e", "b", "", None]
    indexer = CategoryIndexer(["x"], inline_limit=inline_limit).fit(
        create_df(spark, "x string", *zip(values))
    )
    encoded_df = indexer.transform(
        create_df(spark, "x string", *zip([*values[1:], "unseen"]))
    )
    known_rows = [("z", 0), ("", 1), ("b", 2), ("\uff5e", 3), ("\U0001f600", 4)]
    assert_same_rows(encoded_df.collect(), [*known_rows, (None, 5), ("unseen", 5)])
    assert_same_rows(
        indexer.decode(encoded_df).collect(), [*known_rows, (None, 5), (None, 5)]
    )


def test_indexer_returns_null_or_raises_for_unseen_values(spark):
    train_df = create_df(spark, "x string", ("a",))
    unseen_df = create_df(spark, "x string", ("b",))
    assert column(
        CategoryIndexer(["x"], "null").fit(train_df).transform(unseen_df), "x_index"
    ) == [None]
    strict_indexer = CategoryIndexer(["x"], "error").fit(train_df)
    assert column(strict_indexer.transform(train_df), "x_index") == [0]
    with pytest.raises(PySparkException, match="null or unseen x: b"):
        strict_indexer.transform(unseen_df).collect()


def test_indexer_joins_only_large_lookups_and_matches_mllib(spark, small):
    columns = ["sex", "ticket"]
    passengers_df = read_table(spark, small, "passengers")
    indexer = CategoryIndexer(columns).fit(passengers_df)
    assert [type(indexer.dictionaries[name].entries) for name in columns] == [
        InlineLookup,
        StoredLookup,
    ]
    assert "Join" not in get_physical_plan(
        CategoryIndexer(["sex"]).fit(passengers_df).transform(passengers_df)
    )

    mllib_indexer = StringIndexer(
        inputCols=columns, outputCols=["a", "b"], handleInvalid="keep"
    ).fit(passengers_df)
    assert (
        mllib_indexer.transform(indexer.transform(passengers_df))
        .filter("a != sex_index OR b != ticket_index")
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("values", "boundaries"),
    [
        (list(range(1, 9)), [2, 4, 6]),
        ([1, 2, 3, 4, 5, math.nan, math.inf, None], [2, 3, 4]),
        ([7, 7, 7, 7, 7, 9], [7]),
        ([3], [3]),
        ([None], []),
    ],
)
@pytest.mark.parametrize("exact", [True, False])
def test_quartile_boundaries(spark, values, boundaries, exact):
    binner = QuantileBinner(["x"], bins=4, exact=exact).fit(
        create_df(spark, "x double", *zip(values))
    )
    assert binner.boundaries == {"x": boundaries}


def test_cleaning_is_idempotent(spark, awkward):
    cleaned_df = build_fixed_cleaning_pipeline().transform(
        read_table(spark, awkward, "passengers")
    )
    assert_same_rows(
        build_fixed_cleaning_pipeline().transform(cleaned_df).collect(),
        cleaned_df.collect(),
    )


@parametrize_inline_limit
def test_documents_pipeline_scores_match_after_reload(spark, tmp_path, inline_limit):
    data_dir = get_data_dir("sf0.01")
    documents_df, labels_df = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    stages = [
        GroupMeanImputer("n_chars", "source", inline_limit=inline_limit),
        ModeImputer(["lang"]),
        CategoryIndexer(["lang", "source"], inline_limit=inline_limit),
        QuantileBinner(["n_chars"], exact=False),
        LogisticEstimator(["lang_index", "source_index", "n_chars_bin"], "quality"),
    ]
    pipeline = StagePipeline.fit(stages, documents_df.join(labels_df, "doc_id"))
    publish_stage(pipeline, Location(spark, tmp_path))
    original_scores, reloaded_scores = (
        stage.transform(documents_df).select("doc_id", "probability").dropna().collect()
        for stage in (pipeline, read_published_stage(Location(spark, tmp_path)))
    )
    assert sorted(original_scores) == sorted(reloaded_scores)
    assert len(reloaded_scores) == documents_df.count()


def test_stages_work_with_mllib_stages_in_saved_pipeline(spark, small, tmp_path):
    passengers_df = read_table(spark, small, "passengers").filter(
        F.col("survived").isin(0, 1)
    )
    stages = [
        GroupMeanImputer("age", "pclass"),
        CategoryIndexer(["sex"]),
        VectorAssembler(inputCols=["age", "sex_index"], outputCol="features"),
        LogisticRegression(labelCol="survived", maxIter=3),
    ]
    model = Pipeline(stages=stages).fit(passengers_df)
    model.save(str(tmp_path / "model"))
    reloaded = PipelineModel.load(str(tmp_path / "model"))
    assert column(reloaded.transform(passengers_df), "probability") == column(
        model.transform(passengers_df), "probability"
    )


def test_mllib_models_still_score_after_ranking_in_same_session(spark):
    scores_df = spark.range(10).selectExpr("id / 10 AS score", "int(id >= 5) AS label")
    ScoreRanking(scores_df).areas().collect()
    train_df = VectorAssembler(inputCols=["score"], outputCol="features").transform(
        scores_df
    )
    assert column(
        LogisticRegression(maxIter=3).fit(train_df).transform(train_df), "prediction"
    ) == column(scores_df, "label")


def test_readme_example_runs(spark, capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    (example,) = (
        code
        for code in re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
        if "customers" in code
    )
    customers_df = spark.range(2000).selectExpr(
        "id AS customer_id",
        "string(id % 7) AS region",
        "if(id % 11 = 0, NULL, string(id % 3)) AS plan",
        "if(id % 13 = 0, NULL, id % 100) AS income",
        "int(id % 100 < 30) AS churned",
    )
    exec(example, {"customers": customers_df})
    assert re.search(r"\|\s*0\.9\d*\|", capsys.readouterr().out)
