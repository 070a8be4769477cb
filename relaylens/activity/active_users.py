"""Daily, weekly and monthly active accounts, as exact counts and HyperLogLog estimates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    date_add,
    datediff,
    expr,
    hll_sketch_agg,
    lead,
    least,
    lit,
    xxhash64,
)

from relaylens.functions.times import utc_day
from relaylens.models.activity import NETWORK_USERS

# Maps each output column to its trailing window length in days.
PERIODS = {"dau": 1, "wau": 7, "mau": 30}
_MAX_PERIOD_DAYS = max(PERIODS.values())

# A HyperLogLog sketch with 2^14 registers takes 16 KB at most and has a standard error of 0.8%.
SKETCH_BITS = 14


def active_accounts(actions: DataFrame) -> DataFrame:
    """Compute exact DAU, trailing WAU and MAU, and stickiness for each day with activity.

    On a given date, each account is counted once, via its latest active day on or before that date.
    This only requires account counts by active day and gap to the next active day. Exploding those
    few aggregates forward avoids replicating every account-day row thirty times.
    """
    account_days = actions.select("pubkey", "created_date").distinct()
    next_active_date = lead("created_date").over(
        Window.partitionBy("pubkey").orderBy("created_date")
    )
    gap_counts = (
        account_days.withColumn(
            "pause",
            least(datediff(next_active_date, "created_date"), lit(_MAX_PERIOD_DAYS)),
        )
        .groupBy("created_date", "pause")
        .count()
    )
    return (
        gap_counts.selectExpr("*", "explode(sequence(0, pause - 1)) AS age")
        .groupBy(date_add("created_date", "age").alias("activity_date"))
        .agg(
            *(
                expr(f"sum(if(age < {days}, count, 0)) AS {name}")
                for name, days in PERIODS.items()
            )
        )
        .filter("dau > 0")
        .selectExpr("*", "dau / mau AS stickiness")
    )


def daily_sketches(actions: DataFrame) -> DataFrame:
    """Build one HLL sketch of active ``accounts`` per ``created_date``, to be stored and merged later."""
    return actions.groupBy("created_date").agg(
        hll_sketch_agg(xxhash64("pubkey"), SKETCH_BITS).alias("accounts")
    )


def estimate_active_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate the counts in :func:`active_accounts` using only the output of :func:`daily_sketches`."""
    estimates = (
        expr(
            f"hll_sketch_estimate(hll_union_agg(if(age < {days}, accounts, NULL))) AS {name}"
        )
        for name, days in PERIODS.items()
    )
    return (
        sketches.selectExpr("*", f"explode(sequence(0, {_MAX_PERIOD_DAYS - 1})) AS age")
        .groupBy(date_add("created_date", "age").alias("activity_date"))
        .agg(*estimates, F.min("age").alias("quiet_days"))
        .filter("quiet_days = 0")
        .drop("quiet_days")
    )


def estimate_daily_participants(sightings: DataFrame) -> DataFrame:
    """For each arrival date, count sightings and estimate distinct npubs, overall and by kind.

    Tasks shuffle one sketch per day and metric instead of one row per user.
    """
    user_exprs = {
        name: f"if(kind = {kind}, npub, NULL)" for kind, name in NETWORK_USERS.items()
    }
    estimates = (
        expr(
            f"hll_sketch_estimate(hll_sketch_agg({user_expr}, {SKETCH_BITS})) AS {name}"
        )
        for name, user_expr in {**user_exprs, "daily_active_users": "npub"}.items()
    )
    return (
        sightings.filter("arrived_at IS NOT NULL")
        .groupBy(expr(utc_day("arrived_at")).alias("activity_date"))
        .agg(count("*").alias("total_events"), *estimates)
    )
