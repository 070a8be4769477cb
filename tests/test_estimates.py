"""Check that sketch estimates stay within their error bounds relative to exact counts."""

from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from relaylens.activity import active_users
from relaylens.cli import jobs
from relaylens.content.virality import find_heavy_hitters
from relaylens.payments.flows import amount_quantiles
from relaylens.session import configured
from relaylens.social.influence import audience_reach
from tests.helpers import run_reference_query

JOBS = jobs()


@pytest.fixture(params=["small_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "job, truth",
    [
        ("network_daily_approx", "network_history"),
        ("active_users_rollup_approx", "wau_mau"),
    ],
)
def test_daily_users(spark, data_dir, job, truth):
    exact_by_date = {
        day["activity_date"]: day for day in run_reference_query(data_dir, truth)
    }
    estimates = JOBS[job](spark, data_dir).collect()
    assert sorted(row.activity_date for row in estimates) == sorted(exact_by_date)
    for row in estimates:
        for column in row.__fields__[1:]:
            exact_count = exact_by_date[row.activity_date][column]
            tolerance = (
                0
                if exact_count == 0 or column == "total_events"
                else max(2, 0.05 * exact_count)
            )
            assert abs(row[column] - exact_count) <= tolerance


def test_upserted_sketches_include_history_and_new_batch(spark, data_dir):
    accounts = defaultdict(set)
    for row in run_reference_query(
        data_dir, "all_sightings", "id, kind, pubkey, created_at::DATE AS day"
    ):
        if (
            None not in row.values()
            and row["kind"] in (0, 1, 3, 6, 7, 9735)
            and row["day"] <= date(2024, 1, 30)
        ):
            accounts[row["day"]].add(row["pubkey"])
    estimates = JOBS["active_users_upsert_approx"](spark, data_dir).collect()
    assert sorted(row.activity_date for row in estimates) == sorted(accounts)
    for end, *counts in estimates:
        windows = (
            [keys for day, keys in accounts.items() if 0 <= (end - day).days < span]
            for span in (1, 7, 30)
        )
        assert counts == pytest.approx(
            [len(set().union(*window)) for window in windows], rel=0.05, abs=2
        )


def test_daily_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    actions_df = spark.range(400_000).selectExpr(
        "string(id DIV 2) AS pubkey",
        "date_add(DATE '2024-01-01', pmod(hash(id), 10)) AS created_date",
    )
    sketches_df = active_users.daily_sketches(actions_df)
    assert sketches_df.agg(F.max(length("accounts"))).first()[0] < 17_000
    estimates = sorted(active_users.estimate_active_accounts(sketches_df).collect())
    for estimate, exact in zip(
        estimates,
        sorted(active_users.active_accounts(actions_df).collect()),
        strict=True,
    ):
        assert estimate[1:] == pytest.approx(exact[1:4], rel=0.05)


def test_amount_quantiles(spark, data_dir):
    amounts = defaultdict(list)
    for payment in run_reference_query(data_dir, "payments"):
        amounts[payment["flow_date"]].append(payment["msats"])
    rows = JOBS["zap_amount_quantiles"](spark, data_dir).collect()
    assert {row[0]: row[1:3] for row in rows} == {
        day: (len(values), sum(values)) for day, values in amounts.items()
    }
    for row in rows:
        values = amounts[row.flow_date]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert estimate in values
            assert (
                sum(msats < estimate for msats in values)
                <= (quantile + 0.005) * len(values) + 1
            )
            assert (
                sum(msats <= estimate for msats in values)
                >= (quantile - 0.005) * len(values) - 1
            )


def test_quantiles_of_many_large_amounts_are_exact_input_values(spark):
    payments_df = spark.range(200_000).selectExpr(
        "timestamp(NULL) AS created_at", f"{2**60 + 1} + 2 * id AS msats"
    )
    [row] = amount_quantiles(payments_df).collect()
    assert row[:3] == (None, 200_000, None) and all(msats % 2 for msats in row[3:])
    assert [(msats - 2**60) / 400_000 for msats in row[3:]] == pytest.approx(
        [0.5, 0.9, 0.99], abs=0.005
    )


def assert_heavy_hitters(actual, counts):
    total = counts.total()
    assert {row.target_id for row in actual} >= {
        target for target in counts if counts[target] * 1000 >= total
    }
    for target, estimate, reported_total in actual:
        assert reported_total == total
        assert counts[target] >= total / 2000 >= abs(estimate - counts[target])


def test_heavy_hitters(spark, data_dir):
    rows = [
        row
        for row in run_reference_query(data_dir, "sightings", "kind, e_values")
        if row["kind"] in (1, 6, 7, 9735)
    ]
    counts = Counter(
        target for row in rows for target in row["e_values"] if target is not None
    )
    assert_heavy_hitters(
        JOBS["heavy_targets_approx"](spark, data_dir).collect(), counts
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    target_expr = "string(if(pmod(hash(id), 4) = 0, pmod(hash(id, 1), 250), 1000 + id))"
    sightings_df = spark.range(0, 300_000, 1, 6).selectExpr(
        "7L AS kind", f"array(array('e', {target_expr})) AS tags"
    )
    counts = Counter(sightings_df.selectExpr("tags[0][1]").toArrow()[0].to_pylist())
    with configured(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "20"},
    ):
        assert_heavy_hitters(find_heavy_hitters(sightings_df).collect(), counts)


def assert_reach(actual, edges):
    followers = defaultdict(set)
    for follower, followee in edges:
        followers[followee].add(follower)
    assert {row.pubkey: row.follower_count for row in actual} == {
        key: len(keys) for key, keys in followers.items()
    }
    for key, _, estimate in actual:
        reach = {key}.union(
            followers[key],
            *(followers.get(follower, ()) for follower in followers[key]),
        )
        assert abs(estimate - len(reach)) <= max(2, 0.1 * len(reach))


def test_audience_reach(spark, data_dir):
    edges = [
        tuple(edge.values()) for edge in run_reference_query(data_dir, "follow_edges")
    ]
    assert_reach(JOBS["audience_reach_approx"](spark, data_dir).collect(), edges)


def test_audience_reach_deduplicates_large_overlapping_audiences(spark):
    edges = [
        (str(node), hub)
        for hub, start in [("x", 0), ("y", 10_000)]
        for node in range(start, start + 20_000)
    ]
    edges += [("x", "z"), ("y", "z"), ("z", "x")]
    assert_reach(
        audience_reach(
            spark.createDataFrame(edges, ["follower", "followee"])
        ).collect(),
        edges,
    )
