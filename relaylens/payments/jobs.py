"""Payment jobs that run over the full history of the source tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from relaylens.entities import payments
from relaylens.kinds import ZAP
from relaylens.payments import flows, invoices, rings
from relaylens.settings import DEFAULTS, Settings
from relaylens.sources.tables import read_sightings


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments(read_sightings(spark, data_dir, body=["tags"], kinds=[ZAP]))


def zap_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by day, payer and payee."""
    return flows.daily_flows(_read_payments(spark, data_dir))


def zap_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sent and received totals and counterparty counts per pubkey."""
    return flows.balances(_read_payments(spark, data_dir))


def zap_signers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize receipt signers to distinguish wallet services from direct payers."""
    return flows.summarize_signers(_read_payments(spark, data_dir))


def zap_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and upper quantiles of payment amounts in bounded memory."""
    return flows.amount_quantiles(_read_payments(spark, data_dir))


def zap_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pubkeys involved in payment cycles and group them into rings."""
    return rings.payment_rings(_read_payments(spark, data_dir))


def zap_invoice_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile daily invoice totals with the amounts requested at `zap_amount_path` and count mismatches."""
    receipts = read_sightings(spark, data_dir, body=["tags"], kinds=[ZAP])
    return invoices.reconcile_invoices(receipts, settings.zap_amount_path)
