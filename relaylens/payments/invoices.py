"""Reconciliation of invoiced and requested zap amounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, zeroifnull

from relaylens.entities import deduplicate_events
from relaylens.functions.times import utc_day
from relaylens.functions.zaps import AMOUNT_PATH, invoice_msats, zap_msats
from relaylens.kinds import ZAP

_AMOUNTS = ("invoiced", "requested")


def reconcile_invoices(
    sightings: DataFrame, amount_path: str = AMOUNT_PATH, mismatch_msats: int = 1000
) -> DataFrame:
    """Return the receipt count and the count and total of invoiced and requested amounts per creation date.

    The published models read amounts from ``amount_path`` in the payer-supplied request. This report
    shows what they miss, and ``mismatch_count`` counts differences of at least ``mismatch_msats``.
    Receipts are deduplicated, null dates form one group, and totals that overflow 64 bits are null.
    """
    receipts = deduplicate_events(
        sightings,
        [ZAP],
        f"CAST({invoice_msats('tags')} AS DECIMAL(19, 0)) AS invoiced",
        f"CAST({zap_msats('tags', 'position', amount_path)} AS DECIMAL(19, 0)) AS requested",
    )
    return receipts.groupBy(expr(f"{utc_day('created_at')} AS zap_date")).agg(
        count("*").alias("receipt_count"),
        *(count(column).alias(f"{column}_count") for column in _AMOUNTS),
        *(
            zeroifnull(F.sum(column)).try_cast("long").alias(f"{column}_msats")
            for column in _AMOUNTS
        ),
        count_if(F.abs(col("invoiced") - col("requested")) >= mismatch_msats).alias(
            "mismatch_count"
        ),
    )
