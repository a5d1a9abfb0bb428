"""Test column expressions against hand-computed results."""

import hashlib
import math
import random
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import create_df
from tidefit.functions.draws import portable_bucket
from tidefit.functions.literals import complex_literal
from tidefit.functions.missing import is_finite, is_missing
from tidefit.functions.scores import predicted_class, probability_of
from tidefit.functions.text import extract_text_before, extract_word_before_period
from tidefit.functions.values import (
    bin_index,
    fill_nulls_by_group,
    flag,
    label_index,
    recode,
)


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, data_type, values):
        df = create_df(spark, f"x {data_type}", *[(value,) for value in values])
        return [row[0] for row in df.select(column_fn(F.col("x"))).collect()]

    return evaluate


def test_only_null_and_floating_point_nan_are_missing(spark):
    df = create_df(
        spark,
        "`a.b` string, d double, f float, t timestamp_ntz",
        ("NaN", math.inf, 0.0, datetime(2025, 1, 1)),
        ("", math.nan, math.nan, None),
    )
    flags = df.select(*map(is_missing, df.schema)).collect()
    assert flags == [(False, False, False, False), (False, True, True, True)]


def test_is_finite_excludes_infinity_and_nan(apply):
    values = [0.0, -1e308, math.inf, -math.inf, math.nan, None]
    assert apply(is_finite, "double", values) == [True, True, False, False, False, None]
    assert apply(is_finite, "int", [-(2**31)]) == [True]


def test_extract_word_before_period(apply):
    names = [
        "no dot",
        None,
        "St. X, Mr. Y",
        "1. Roe, Mr. Z",
        "Roe, Mr",
        "x" * 100_000 + " Mlle.",
    ]
    actual = apply(
        lambda x: extract_word_before_period(x, {"Mr": "Mr", "Mlle": "Miss"}),
        "string",
        names,
    )
    assert actual == ["", None, "St", "Mr", "", "Miss"]


def test_fast_path_for_mapped_words_matches_regex_search(apply):
    rng = random.Random(1)
    mapping = {"a": "b", "b": "c", "ab": "ab"}
    texts = [
        "".join(rng.choices("aab. ,é1\n", k=rng.randrange(8))) for _ in range(5000)
    ]
    words = [
        match[1] if (match := re.search(r"([A-Za-z]+)\.", text)) else ""
        for text in texts
    ]
    assert apply(lambda x: extract_word_before_period(x, mapping), "string", texts) == [
        mapping.get(w, w) for w in words
    ]


def test_extract_text_before_trims_only_spaces(apply):
    texts = [" Roe , Al, Bo", "\tRoe,", "Roe", " , Al", None]
    assert apply(lambda x: extract_text_before(x, ","), "string", texts) == [
        "Roe",
        "\tRoe",
        None,
        None,
        None,
    ]


def test_recode_replaces_exact_matches_without_chaining(apply):
    assert apply(
        lambda x: recode(x, {"a": "b", "b": "c"}), "string", ["a", "b", "xa", None]
    ) == ["b", "c", "xa", None]


def test_fill_nulls_by_group_fills_null_but_not_nan(spark):
    df = create_df(
        spark,
        "g string, x double",
        ("a", None),
        ("a", 1.0),
        ("b", None),
        (None, None),
        ("a", math.nan),
    )
    *filled, nan_value = (
        row[0] for row in df.select(fill_nulls_by_group(df.x, df.g, {"a": 5})).collect()
    )
    assert filled == [5.0, 1.0, None, None]
    assert math.isnan(nan_value)


def test_flag_is_never_null(apply):
    assert apply(lambda x: flag(x == 0), "int", [0, 1, None]) == [1, 0, 0]


def test_unseen_values_are_indexed_after_known_labels(apply):
    indices = apply(
        lambda x: label_index(complex_literal(["a", ""], "array<string>"), x),
        "string",
        ["a", "", "A", None],
    )
    assert indices == [0, 1, 2, 2]


def test_bin_index_assigns_boundary_values_to_upper_bin(apply):
    assert apply(
        lambda x: bin_index(x, [1, 2, 5]), "double", [0.9, 1, 4.9, 5, 9, None]
    ) == [0, 1, 2, 3, 3, None]
    assert apply(lambda x: bin_index(x, []), "double", [3, None]) == [0, None]


def test_extreme_margins_saturate_and_zero_margin_predicts_class_zero(apply):
    assert apply(probability_of, "double", [-1e4, 0, 1e4]) == [0.0, 0.5, 1.0]
    assert apply(
        lambda x: predicted_class(probability_of(x)), "double", [-1, 0, 1e-9]
    ) == [0, 0, 1]


def test_portable_bucket_is_reproducible_without_spark(apply):
    keys = [0, -5, 2**63 - 1]
    expected = [
        int(hashlib.md5(f"s:{key}".encode()).hexdigest()[:8], 16) % 10_000
        for key in keys
    ]
    assert apply(lambda x: portable_bucket("s:", x), "bigint", keys) == expected


def test_complex_literal_round_trips_losslessly(spark):
    value = {
        "numbers": [0.1 + 0.2, 5e-324, math.inf],
        "texts": ['"\\\n', "\U0001f600", ""],
    }
    literal = complex_literal(
        value, "struct<numbers:array<double>,texts:array<string>>"
    )
    assert spark.range(1).select(literal).first()[0].asDict() == value
