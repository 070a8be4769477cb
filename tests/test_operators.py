"""Test that skew-safe operators match their built-in equivalents and distribute hot keys across partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, spark_partition_id

from relaylens.operators.joins import lookup_join, tiled_join
from relaylens.operators.ranking import top_per_key
from relaylens.operators.sequences import (
    explode_range,
    exact_percentiles,
    with_row_number,
    with_lag,
    with_running_total,
)
from relaylens.session import configured
from tests.helpers import to_multiset, executed_plan

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "12",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with configured(spark, MANY_PARTITIONS_CONF):
        yield


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(3)
    keys = ["hot"] * 12 + [None, None, "a", "b"]
    records = [
        (
            rng.choice(keys),
            rng.choice([None, *range(60)]),
            row_id,
            rng.choice([None, *range(-3, 9)]),
        )
        for row_id in range(900)
    ]
    return spark.createDataFrame(
        [*records, ("alone", 1, 900, 1)], "key STRING, time INT, id INT, value INT"
    )


def max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("order", ["time, id", "time DESC, id DESC"])
@pytest.mark.parametrize(
    "slicings", [["time DIV 7"], ["struct(time, id DIV 300)", "time", "time DIV 20"]]
)
def test_with_lag_matches_window_lag(rows, order, slicings):
    expected_df = rows.selectExpr(
        "*", f"lag(value) OVER (PARTITION BY key ORDER BY {order})"
    )
    assert to_multiset(with_lag(rows, "key", order, "value", slicings)) == to_multiset(
        expected_df
    )


def test_with_lag_distributes_hot_key(rows):
    lagged_df = with_lag(rows, "key", "time, id", "value", ["time DIV 2"])
    assert max_partition_rows(lagged_df.filter("previous IS DISTINCT FROM 99")) < 300


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_total_matches_window_sum(rows, keys):
    order = [desc("time"), "id"]
    expected_total = coalesce(
        F.sum("value").over(Window.partitionBy(*keys).orderBy(*order)), lit(0)
    )
    actual_df = with_running_total(rows, keys, order, col("value"), "total")
    assert to_multiset(actual_df) == to_multiset(
        rows.withColumn("total", expected_total)
    )
    assert max_partition_rows(actual_df.filter("total > -99")) < 400


def test_row_numbers_start_at_one_for_every_key(rows):
    expected_df = rows.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY id)"
    )
    assert to_multiset(with_row_number(rows, ["key"], ["id"], "place")) == to_multiset(
        expected_df
    )


def test_explode_range_has_no_gaps_at_chunk_boundaries(spark):
    upper_bounds = [1, 1000, 1001, 2500]
    exploded_df = explode_range(
        spark.createDataFrame(zip(upper_bounds), "n BIGINT"), "n", "number"
    )
    assert to_multiset(exploded_df) == to_multiset(
        (bound, number) for bound in upper_bounds for number in range(1, bound + 1)
    )


def test_exact_percentiles_return_observed_values(spark):
    histogram_df = spark.createDataFrame(
        [(None, 1, 9), (None, 50, 1), ("b", 1, 1), ("b", 2, 1), ("b", 3, 1)],
        "key STRING, value INT, n INT",
    )
    percentiles_df = exact_percentiles(
        histogram_df, ["key"], "value", "n", {"p50": 50, "p90": 90, "p91": 91}
    )
    assert set(to_multiset(percentiles_df)) == {(None, 1, 1, 50), ("b", 2, 3, 3)}


def test_top_per_key_limits_before_the_shuffle(rows):
    plan = executed_plan(top_per_key(rows, ["key"], ["id"], 3, "place"))
    assert plan.index("Exchange") < plan.index("3, Partial")


def test_lookup_join_allows_aqe_skew_join_against_aggregates(spark):
    facts_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "if(id < 30000, 0, id) AS key"
    )
    totals_df = facts_df.groupBy("key").count()
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with configured(spark, skew_conf):
        actual_df = lookup_join(facts_df, totals_df, "key")
        expected_df = facts_df.join(totals_df, "key", "left").select(
            "id", "key", "count"
        )
        assert to_multiset(actual_df) == to_multiset(expected_df)
    assert "skew=true" in executed_plan(actual_df)


@pytest.mark.parametrize("lefts, rights", [(8000, 3), (3, 8000)])
def test_tiled_join_matches_inner_join_and_distributes_hot_key(spark, lefts, rights):
    left_df = spark.range(lefts).selectExpr("'k' AS key", "id")
    right_df = spark.range(rights).selectExpr("'k' AS key", "id AS other")
    joined_df = tiled_join(left_df, right_df, "key", "id != other")
    assert to_multiset(joined_df) == to_multiset(
        ("k", left_id, right_id)
        for left_id in range(lefts)
        for right_id in range(rights)
        if left_id != right_id
    )
    assert max_partition_rows(joined_df) < 12_000
