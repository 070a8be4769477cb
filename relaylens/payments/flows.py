"""Payment aggregations. Totals that overflow 64 bits are null, so a forged amount cannot fail a job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, try_sum

from relaylens.functions.times import utc_day

# Maps each output column to its quantile.
QUANTILES = {"p50_msats": 0.5, "p90_msats": 0.9, "p99_msats": 0.99}

_FLOW_DATE = f"{utc_day('created_at')} AS flow_date"


def daily_flows(payments: DataFrame) -> DataFrame:
    """Aggregate payment count, total, maximum and distinct zapped events by day, payer and payee."""
    return payments.groupBy(expr(_FLOW_DATE), "payer", "payee").agg(
        count("*").alias("payment_count"),
        try_sum("msats").alias("total_msats"),
        F.max("msats").alias("max_msats"),
        count_distinct("zapped_event").alias("zapped_events"),
    )


def balances(payments: DataFrame) -> DataFrame:
    """Compute sent and received totals, counterparty counts and the net balance per pubkey.

    Payments are pre-aggregated by payer and payee. This reduces skew from popular payees and avoids
    a distinct count of counterparties.
    """
    pair_totals = payments.groupBy("payer", "payee").agg(
        count("*").alias("payments"),
        expr("sum(CAST(msats AS DECIMAL(19, 0))) AS msats"),
    )

    def build_agg_exprs(
        condition: str, prefix: str, counterparty_count_col: str
    ) -> list[str]:
        return [
            f"sum(if({condition}, payments, 0)) AS {prefix}_count",
            f"try_cast(sum(if({condition}, msats, 0)) AS BIGINT) AS {prefix}_msats",
            f"count_if({condition}) AS {counterparty_count_col}",
        ]

    return (
        pair_totals.selectExpr(
            "stack(2, payer, true, payee, false) AS (pubkey, sent)", "payments", "msats"
        )
        .groupBy("pubkey")
        .agg(
            *map(
                expr,
                build_agg_exprs("sent", "sent", "payees")
                + build_agg_exprs("NOT sent", "received", "payers"),
            )
        )
        .selectExpr("*", "received_msats - sent_msats AS net_msats")
    )


def summarize_signers(payments: DataFrame) -> DataFrame:
    """Aggregate payment count, own payments, distinct payers and total amount per receipt signer.

    The published models attribute a zap to its signer. A signer with many payers is a wallet service,
    so its activity score and zapper counts reflect other users' payments.
    """
    return payments.groupBy(col("pubkey").alias("signer")).agg(
        count("*").alias("payment_count"),
        expr("count_if(payer = pubkey) AS own_payments"),
        count_distinct("payer").alias("payers"),
        try_sum("msats").alias("total_msats"),
    )


def amount_quantiles(payments: DataFrame, sketch_size: int = 4000) -> DataFrame:
    """Compute the daily payment count, total and approximate amount quantiles.

    Quantiles come from a KLL sketch and are always observed amounts. They are exact for up to
    ``sketch_size`` payments a day; beyond that, the default size keeps the rank error within about 0.1%.
    """
    daily_stats = payments.groupBy(expr(_FLOW_DATE)).agg(
        count("*").alias("payment_count"),
        try_sum("msats").alias("total_msats"),
        expr(f"kll_sketch_agg_bigint(msats, {sketch_size:d}) AS sketch"),
    )
    return daily_stats.selectExpr(
        "* EXCEPT (sketch)",
        *(
            f"kll_sketch_get_quantile_bigint(sketch, {quantile}D) AS {name}"
            for name, quantile in QUANTILES.items()
        ),
    )
