"""Tests for invoice amount parsing and reconciliation against zap requests. All invoices are synthetic."""

import json

from relaylens.functions.zaps import invoice_msats
from relaylens.payments.invoices import reconcile_invoices
from tests.helpers import to_multiset, sighting, make_sightings_df

AMOUNTS = {
    "lnbc2m1x": 200_000_000,
    "LNBC21U1X": 2_100_000,
    "lntbs11n1": 1_100,
    "lnbc10p1x": 1,
    "lnbc0p1x": 0,
    f"lnbc{'0' * 50}7n1x": 700,
    f"lnbc{2**63 - 1}0p1x": 2**63 - 1,
    **dict.fromkeys(
        [
            f"lnbc{2**63}0p1x",
            f"lnbc{'9' * 50}m1x",
            "lnbc15p1x",
            "lnbc1x",
            "ln5u1",
            " lnbc5u1",
            "lnbc5u",
            "",
        ]
    ),
}


def test_invoice_msats_returns_integer_amount_or_null(spark):
    sightings_df = make_sightings_df(
        spark,
        [sighting(invoice, 9735, tags=[["bolt11", invoice]]) for invoice in AMOUNTS],
    )
    assert (
        dict(sightings_df.selectExpr("id", invoice_msats("tags")).collect()) == AMOUNTS
    )


def test_reconciliation_flags_differences_of_at_least_one_sat_and_deduplicates(spark):
    receipts = [
        sighting(
            str(msats),
            9735,
            at=None,
            tags=[["bolt11", "lnbc10n1"], ["description", json.dumps({"sum": msats})]],
        )
        for msats in (1999, 2000, 0, -(2**63), "many")
    ]
    daily_df = reconcile_invoices(make_sightings_df(spark, receipts * 2), "$.sum")
    assert to_multiset(daily_df) == to_multiset(
        [(None, 5, 5, 4, 5000, 3999 - 2**63, 3)]
    )
