"""Test that operators for skewed keys and global ordering produce exact results and balanced partitions."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, column, create_df
from tidefit.operators.hot_keys import find_hot_keys, left_join_unique, with_group_sizes
from tidefit.operators.indexing import CategoryIndexer
from tidefit.operators.ordering import (
    RANGE_COLUMN,
    assign_range_buckets,
    add_row_numbers,
    with_running_totals,
)

NUM_ROWS = 90_000

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where a third of the rows share one key and another third have a null key."""
    key_expr = (
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 5000) END"
    )
    return spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "id", f"{key_expr} AS key", "if(id % 10 = 0, id, 0) AS sub"
    )


def max_partition_fraction(df):
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_only_high_frequency_keys_are_hot(lopsided):
    hot_keys, hot_ids = find_hot_keys(lopsided, ["key"], ["id"])
    assert set(column(lopsided.filter(hot_keys.holds_row()), "key")) == {"hot", None}
    assert not hot_ids


def test_hot_keys_are_found_in_one_scan(spark, lopsided):
    rows_read = spark.sparkContext.accumulator(0)
    count_row = F.udf(lambda: rows_read.add(1) or True, "boolean").asNondeterministic()
    assert find_hot_keys(lopsided.filter(count_row()), ["key"])[0]
    assert rows_read.value == NUM_ROWS


def test_skewed_join_is_exact_with_balanced_partitions(spark, lopsided):
    lookup = {"hot": -1, None: -2, **{str(k): k for k in range(0, 5000, 2)}}
    joined_df = left_join_unique(
        lopsided, create_df(spark, "key string, value int", *lookup.items()), "key"
    )
    assert sorted(joined_df.collect()) == [
        (*row, lookup.get(row.key)) for row in lopsided.collect()
    ]
    assert max_partition_fraction(joined_df) < 0.15


def test_join_key_type_mismatch_raises(spark):
    with pytest.raises(TypeError, match="one type on both sides"):
        left_join_unique(spark.range(3), create_df(spark, "id int", (1,)), "id")


def test_stored_dictionary_matches_hot_key_with_narrower_type(spark):
    indexer_model = CategoryIndexer(["id"], inline_limit=0).fit(spark.range(10))
    encoded_df = indexer_model.transform(
        spark.range(NUM_ROWS).selectExpr("int(if(id % 3 = 0, 7, id % 10)) AS id")
    )
    assert encoded_df.filter("id = id_index").count() == NUM_ROWS


def test_skewed_group_sizes_are_exact_with_balanced_partitions(lopsided):
    result_df = with_group_sizes(
        lopsided, {"n": ["key"], "n_sub": ["key", "sub"]}, unique_id="id"
    )
    rows = lopsided.collect()
    key_counts = Counter(row.key for row in rows)
    key_sub_counts = Counter(row[1:] for row in rows)
    assert sorted(result_df.collect()) == [
        (*row, key_counts[row.key], key_sub_counts[row[1:]]) for row in rows
    ]
    assert max_partition_fraction(result_df) < 0.2


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(NUM_ROWS).selectExpr("id", "id % 7 AS rest")
    numbered_df, row_count = add_row_numbers(df, [F.desc("rest"), "id"], "position")
    ordered_ids = [
        row.id for row in sorted(numbered_df.collect(), key=lambda row: row.position)
    ]
    assert sorted(column(numbered_df, "position")) == list(range(row_count))
    assert ordered_ids == sorted(range(NUM_ROWS), key=lambda k: (-(k % 7), k))
    assert len(numbered_df.inputFiles()) == 8


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_accumulate_across_range_buckets(spark, descending):
    rng = random.Random(5)
    groups = {
        "wide": [rng.gauss(0, 1e6) for _ in range(300)]
        + [float("inf"), float("-inf"), 0.0],
        None: [0.25 + k * 2**-54 for k in range(200)],
        "single": [1.0],
    }
    rows, expected = [], []
    for group, values in groups.items():
        values, amounts = sorted(values, reverse=descending), [
            rng.randrange(4) for _ in values
        ]
        for x, n, running_n, next_n in zip(
            values, amounts, accumulate(amounts), [*amounts[1:], None]
        ):
            rows.append((group, x, n))
            expected.append((group, x, n, running_n, sum(amounts), next_n))

    bucketed_df = assign_range_buckets(
        create_df(spark, "g string, x double, n bigint", *rows), "x", rows_per_range=10
    )
    totals_df = with_running_totals(bucketed_df, ["g"], "x", ["n"], descending)
    assert len(set(column(bucketed_df, RANGE_COLUMN))) > 20
    assert_same_rows(
        totals_df.select("g", "x", "n", "running_n", "total_n", "next_n").collect(),
        expected,
    )


def test_single_group_with_narrow_value_range_is_balanced_across_partitions(spark):
    df = spark.range(NUM_ROWS).selectExpr("0.377D + id * 1e-15 AS x", "1L AS n")
    totals_df = with_running_totals(
        assign_range_buckets(df, "x", rows_per_range=200), [], "x", ["n"]
    )
    assert_same_rows(
        totals_df.select("running_n").collect(), zip(range(1, NUM_ROWS + 1))
    )
    assert max_partition_fraction(totals_df) < 0.2
