"""Power users, cohort retention and period-over-period activity changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    try_divide,
)

from relaylens.functions.sql import literal, kind_weight
from relaylens.operators.sequences import with_running_total
from relaylens.settings import DEFAULTS, Settings
from relaylens.storage.scratch import materialize_with_metrics


def power_users(
    actions: DataFrame, settings: Settings = DEFAULTS, top_percent: int = 1
) -> DataFrame:
    """Return the ``top_percent`` percent of accounts with the highest total score, including ties.

    The exact threshold comes from a histogram of scores, which avoids sorting the accounts.
    """
    accounts, totals = materialize_with_metrics(
        actions.groupBy("pubkey").agg(
            F.sum(expr(kind_weight("kind", settings.action_weights))).alias(
                "total_score"
            ),
            count("*").alias("action_count"),
            count_distinct("created_date").alias("active_days"),
        ),
        accounts=count("*"),
        score=F.sum("total_score"),
    )
    histogram = accounts.groupBy("total_score").count()
    threshold = (
        with_running_total(
            histogram, [], [desc("total_score")], col("count"), "at_or_above"
        )
        .filter(col("at_or_above") * 100 >= totals["accounts"] * top_percent)
        .agg(F.max("total_score"))
    )
    return accounts.filter(col("total_score") >= threshold.scalar()).withColumn(
        "score_share", try_divide("total_score", lit(totals["score"]))
    )


def cohort_retention(actions: DataFrame) -> DataFrame:
    """Compute weekly retention, with accounts grouped into cohorts by their first active week.

    Weeks start on Monday. Both windows run over aggregates, so each window partition has at most
    one row per calendar week.
    """
    account_weeks = actions.selectExpr(
        "pubkey", "trunc(created_date, 'week') AS week"
    ).distinct()
    active_counts = (
        account_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("pubkey"))
        )
        .groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) DIV 7) AS week_offset")
        )
        .agg(count("*").alias("active_accounts"))
    )
    cohort_size = F.max("active_accounts").over(Window.partitionBy("cohort_week"))
    return active_counts.withColumn("cohort_size", cohort_size).selectExpr(
        "*", "active_accounts / cohort_size AS retention"
    )


def activity_shifts(
    actions: DataFrame, settings: Settings = DEFAULTS, period_days: int = 7
) -> DataFrame:
    """Find periods in which an account's activity started or stopped, or its score at least doubled or halved.

    Periods are ``period_days`` days long and the last one ends today. Each score is also emitted as
    the next period's ``previous_score``, so that period gets a row even if it has no actions.
    """
    last_period_start = literal(settings.days_ago(period_days - 1))
    periods_ago = (
        f"int(datediff({literal(settings.today)}, created_date) DIV {period_days:d})"
    )
    weighted_actions = actions.selectExpr(
        "pubkey",
        f"date_sub({last_period_start}, {periods_ago} * {period_days:d}) AS start",
        f"{kind_weight('kind', settings.action_weights)} AS weight",
    )
    return (
        weighted_actions.selectExpr(
            "pubkey",
            f"stack(2, start, weight, 0L, date_add(start, {period_days:d}), 0L, weight)"
            " AS (period_start, score, previous_score)",
        )
        .filter(f"period_start <= {last_period_start}")
        .groupBy("pubkey", "period_start")
        .agg(
            F.sum("score").alias("score"),
            F.sum("previous_score").alias("previous_score"),
        )
        .selectExpr(
            "*",
            """CASE WHEN score = previous_score THEN NULL
                    WHEN previous_score = 0 THEN 'started'
                    WHEN score = 0 THEN 'stopped'
                    WHEN score >= 2 * previous_score THEN 'rose'
                    WHEN 2 * score <= previous_score THEN 'fell' END AS shift""",
        )
        .filter("shift IS NOT NULL")
    )
