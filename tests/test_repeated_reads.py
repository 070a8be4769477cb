"""Tests for how much source data the published views scan. All events are synthetic."""

from dataclasses import replace
from datetime import UTC, date, datetime

import pytest

from relaylens import Settings
from relaylens.cli import jobs
from relaylens.loads.landing import land, source_table
from relaylens.models.activity import network_daily
from relaylens.plans.build import publish, sharing_extracts
from relaylens.plans.clock import reading_on
from relaylens.plans.jobs import build_all_models
from relaylens.plans.targets import Target
from relaylens.session import configured
from tests import messy_network
from tests.helpers import (
    to_multiset,
    executed_plan,
    january,
    make_raw_df,
    sighting,
    make_sightings_df,
    stages_run,
    write_tables,
)

SHARED_SOURCE_MODELS = (
    "user_activity",
    "network_daily",
    "content_engagement",
    "top_notes",
)


def rows_read(stages):
    return sum(stage.inputRecords() for stage in stages)


def test_view_skips_landed_rows_before_lookback_regardless_of_session_timestamp_type(
    spark, tmp_path
):
    old_rows = [sighting(str(i), filed=i % 5 + 1) for i in range(500)]
    edge_cases = [
        *[sighting("twice")] * 2,
        (sighting("backfilled")[0], january(27, 0), date(2024, 1, 9)),
        (sighting("unfiled")[0], january(29), None),
        (sighting("undated")[0], None, date(2024, 1, 30)),
        (
            sighting("ancient")[0],
            datetime(1500, 1, 1, 0, 0, 0, 1, UTC),
            date(2024, 1, 30),
        ),
        (None, january(30), date(2024, 1, 30)),
    ]
    int96_rows = [sighting("earlier", filed=28)]
    source = source_table(spark, str(tmp_path / "raw"))
    with configured(spark, {"spark.sql.parquet.outputTimestampType": "INT96"}):
        source.append(make_raw_df(spark, int96_rows))
        land(source, "first", make_raw_df(spark, old_rows + edge_cases))
        assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"
    publish(
        spark,
        source.path,
        Target("stage", str(tmp_path / "tables"), "landed"),
        selection=["network_daily"],
    )
    with stages_run(spark) as stages:
        daily_rows = to_multiset(spark.table("landed.network_daily").collect())
    assert 0 < rows_read(stages) <= len(edge_cases + int96_rows)
    rows = old_rows + edge_cases + int96_rows
    assert (
        daily_rows == to_multiset(network_daily(make_sightings_df(spark, rows)))
        and len(daily_rows) == 4
    )
    assert to_multiset(source.read()) == to_multiset(rows)


def test_build_scans_source_once_per_extract(spark, tmp_path):
    rows = [sighting(str(i), tags=[["e", "0"]]) for i in range(1000)]
    target = Target("stage", str(tmp_path / "tables"), "counted", shared_schemas=())
    with stages_run(spark) as stages:
        models_df = build_all_models(
            spark, write_tables(tmp_path, raw_events=rows), target=target
        )
    max_scans = {
        "flat load": 2,
        "flat table and its views": 5,
        "extracts": 2,
        "other views": 3,
    }
    assert rows_read(stages) // len(rows) <= sum(max_scans.values())
    assert [
        row.row_count
        for row in models_df.collect()
        if row.model in SHARED_SOURCE_MODELS
    ] == [1, 1, 0, 1]
    assert "InMemoryRelation" not in executed_plan(
        spark.table("counted.content_engagement")
    )


@pytest.mark.parametrize(
    "settings",
    [Settings(rolling=True), Settings(count_copies=False, top_notes_lookback_days=9)],
)
def test_cached_extracts_do_not_change_view_results(spark, tmp_path, settings):
    zap_tags = [
        None,
        ["p", "ann"],
        ["e", "long"],
        ["e"],
        ["description", '{"tags": [[], ["amount", "21000"]]}'],
    ]
    edge_cases = [
        *[
            sighting("long", content="é" * 300),
            sighting("zap", 9735, None, tags=zap_tags),
        ]
        * 2,
        sighting("long", content=None, filed=23),
        sighting(None, at=None, tags=[["e", "long"]]),
        (None, january(30), None),
    ]
    data_dir = write_tables(
        tmp_path,
        raw_events=messy_network.tables(seed=3, events=500)["raw_events"] + edge_cases,
    )
    expected = {
        name: to_multiset(
            jobs()[name](spark, data_dir, replace(settings, rolling=False))
        )
        for name in SHARED_SOURCE_MODELS
    }
    target = Target("stage", str(tmp_path / "tables"), "sharing")
    publish(
        spark, f"{data_dir}/raw_events.parquet", target, settings, SHARED_SOURCE_MODELS
    )
    with reading_on(spark, target, settings.today), sharing_extracts(
        spark, target, settings, SHARED_SOURCE_MODELS
    ):
        for name, expected_rows in expected.items():
            view_df = spark.table(f"sharing.{name}")
            assert "InMemoryRelation" in executed_plan(view_df)
            assert expected_rows and to_multiset(view_df) == expected_rows
