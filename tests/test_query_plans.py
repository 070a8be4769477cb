"""Tests for the physical plan properties needed to scale to large inputs."""

import pytest

from relaylens import read_raw, read_sightings
from relaylens.cli import jobs
from relaylens.loads import flat
from relaylens.models.activity import network_daily
from relaylens.models.staging import dedup_events, latest_profiles
from relaylens.session import configured
from relaylens.sources.parsed import flat_table
from tests.helpers import executed_plan

JOBS = jobs()


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with configured(
        spark,
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.debug.maxToStringFields": "200",
        },
    ):
        yield


@pytest.mark.parametrize(
    "name, scans, shuffles",
    [
        ("zap_events", 1, 0),
        ("dedup_events", 1, 1),
        ("latest_profiles", 1, 1),
        ("user_activity", 1, 1),
        ("network_daily", 1, 2),
        ("follows", 1, 2),
        ("zap_flows", 1, 3),
        ("content_engagement_90d", 1, 3),
        ("orphan_references", 1, 3),
        ("content_engagement", 2, 4),
        ("follow_reciprocity", 1, 4),
    ],
)
def test_each_scan_parses_a_payload_once(spark, small_dir, name, scans, shuffles):
    plan = executed_plan(JOBS[name](spark, small_dir))
    assert plan.count("FileScan") == plan.count('concat({"body":[, payload#') == scans
    assert plan.count("Exchange") <= shuffles
    assert not any(
        node in plan
        for node in ("Python", "Cartesian", "NestedLoop", "Expand", "SinglePartition")
    )


def test_lookback_filters_are_pushed_down_to_raw_scan(spark, small_dir):
    sightings_df = read_sightings(spark, small_dir)
    assert "GreaterThanOrEqual(arrived_at," in executed_plan(
        network_daily(sightings_df)
    )
    assert "GreaterThanOrEqual(ingestion_date," in executed_plan(
        dedup_events(sightings_df)
    )


def test_parsed_size_estimate_prevents_accidental_broadcast(spark, small_dir):
    def estimate_size(df):
        return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()

    assert (
        estimate_size(read_sightings(spark, small_dir).select("id"))
        > estimate_size(read_raw(spark, small_dir)) / 2
    )


def test_models_prune_flat_table_partitions_and_columns(spark, messy_dir, tmp_path):
    table = flat_table(spark, str(tmp_path))
    flat.load_incremental(table, read_raw(spark, messy_dir))
    assert (
        ">= 2024-01-27)]"
        in executed_plan(dedup_events(table.read())).split("PartitionFilters")[1]
    )
    profiles_plan = executed_plan(latest_profiles(table.read()))
    assert "EqualTo(kind,0)" in profiles_plan and "raw_payload" not in profiles_plan
