"""Tests for catalog publishing, seeds, settings and the CLI."""

import json
import os
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from relaylens import Settings, cli
from relaylens.identity.jobs import impersonator_flags
from relaylens.models.engagement import content_engagement
from relaylens.models.jobs import unfollows_daily
from relaylens.models.reports import export_unfollows
from relaylens.models.staging import zap_events
from relaylens.plans.build import inspect_published, publish, published_name
from relaylens.plans.registry import MODELS, select_models
from relaylens.plans.targets import Target, load_seed, register_table
from relaylens.session import configured
from relaylens.sources.tables import KINDS_SCHEMA
from relaylens.storage.scratch import clearing_steps, materialize, shared_folder
from tests.helpers import (
    to_multiset,
    contact_list,
    make_raw_df,
    sighting,
    make_sightings_df,
    write_tables,
)


@pytest.mark.parametrize(
    "target, custom, schema",
    [
        ("prod", " marts ", "analytics_marts"),
        ("prod", "shared", "shared"),
        ("prod", None, "analytics"),
        ("stage", "marts", "analytics"),
        ("stage", "shared", "shared"),
    ],
)
def test_schema_names(target, custom, schema):
    assert Target(target, "anywhere").schema_for(custom) == schema


def test_select_models_returns_build_order_and_expands_upstream():
    names = [model.name for model in select_models(["top_notes", "+follows"])]
    assert names == [
        "flat_events",
        "dedup_events",
        "latest_contact_lists",
        "follows",
        "top_notes",
    ]
    with pytest.raises(ValueError, match="unknown model"):
        select_models(["follow"])


def test_incremental_build_loads_new_partitions_and_views_are_visible_across_sessions(
    spark, tmp_path
):
    source = str(tmp_path / "raw")
    target = Target("prod", str(tmp_path / "tables"), "daily", shared_schemas=())
    for day, owner in [(29, "ann"), (30, "bob")]:
        raw_df = make_raw_df(spark, [contact_list(owner, owner, ["cy"], filed=day)])
        raw_df.write.partitionBy("ingestion_date").parquet(source, mode="append")
        existing_files = set(tmp_path.glob("tables/**/*.parquet"))
        publish(spark, source, target, Settings(today=date(2024, 1, day)), ["+follows"])
        assert len(existing_files) == day - 29
    followers = spark.newSession().sql("SELECT npub FROM daily_marts.follows").collect()
    assert sorted(row.npub for row in followers) == ["npub-ann", "npub-bob"]
    assert [table.name for table in spark.catalog.listTables("daily_marts")] == [
        "follows"
    ]
    assert inspect_published(spark, target, ["follows"]).passed


def test_model_materialized_as_table_is_unchanged_until_next_build(spark, tmp_path):
    source = str(tmp_path / "raw")
    target = Target("stage", str(tmp_path / "tables"), "stored")

    def add_user(pubkey):
        make_raw_df(spark, [sighting(pubkey, pubkey=pubkey)]).write.parquet(
            source, mode="append"
        )

    def get_model_state():
        return (
            inspect_published(spark, target, ["user_activity"])
            .models.select("materialization", "row_count")
            .first()
        )

    add_user("ann")
    publish(spark, source, target, selection=["user_activity"])
    publish(
        spark, source, target, selection=["user_activity"], as_tables=["user_activity"]
    )
    add_user("bob")
    assert get_model_state() == ("table", 1)
    publish(spark, source, target, selection=["user_activity"])
    assert get_model_state() == ("view", 2)
    with pytest.raises(ValueError, match="only selected"):
        publish(
            spark, source, target, selection=["user_activity"], as_tables=["follows"]
        )


def test_rolling_view_lookback_is_relative_to_query_date(spark, tmp_path):
    now = datetime.now(UTC)
    target = Target("stage", str(tmp_path / "tables"), "rolling")
    rows = [
        (sighting(str(age))[0], now - timedelta(days=age), None) for age in (0, 2, 5)
    ]
    source = f"{write_tables(tmp_path, raw_events=rows)}/raw_events.parquet"
    for rolling, expected_days in [(False, 3), (True, 2)]:
        publish(spark, source, target, Settings(rolling=rolling), ["network_daily"])
        assert spark.table("rolling.network_daily").count() == expected_days


def test_full_build_supports_impersonation_models_column_comments_and_extra_tests(
    spark, small_dir, tmp_path
):
    target = Target("prod", str(tmp_path), "full", shared_schemas=())
    assert (
        len(select_models()) == 11 and len(select_models(["+impersonator_flags"])) == 8
    )
    publish(spark, f"{small_dir}/raw_events.parquet", target, selection=MODELS)
    assert to_multiset(spark.table("full_marts.impersonator_flags")) == to_multiset(
        impersonator_flags(spark, small_dir)
    )
    view_dfs = (
        spark.table(published_name(model, target))
        for model in MODELS.values()
        if model.view
    )
    assert [
        field.name
        for df in view_dfs
        for field in df.schema
        if not field.metadata.get("comment")
    ] == []
    tests = ["follows.relay_hint", "follows.followed_pubkey_hex"]
    report = inspect_published(spark, target, ["follows"], tests)
    passed = {row.column_name: row.passed for row in report.tests.collect()}
    assert passed == {"relay_hint": False, "followed_pubkey_hex": True}
    with pytest.raises(ValueError, match="no column"):
        inspect_published(spark, target, ["follows"], ["follows.nothing"])


def test_zap_amount_json_path_is_configurable(spark):
    sightings_df = make_sightings_df(
        spark,
        [sighting("z", 9735, tags=[["description", '{"pay": {"msats": [1, 21]}}']])],
    )
    assert (
        zap_events(sightings_df, Settings(zap_amount_path="$.pay.msats[1]"))
        .first()
        .amount_msats
        == 21
    )
    with pytest.raises(ValueError, match="JSON path"):
        Settings(zap_amount_path="pay")


def test_register_table_does_not_replace_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="not an external table"):
        register_table(spark, "precious", str(tmp_path), "id BIGINT")
    assert spark.table("precious").count() == 3


def test_seed_values_round_trip_and_invalid_seed_leaves_table_unchanged(
    spark, tmp_path
):
    seed = tmp_path / "kinds.csv"
    target = Target("prod", str(tmp_path / "tables"))
    seed.write_bytes(
        'kind,kind_name,kind_note\n1, a\\b ,"x, ""y""\n😀"\n,NULL,""\n,,\n'.encode()
    )
    expected = to_multiset(
        [(1, " a\\b ", 'x, "y"\n😀'), (None, "NULL", None), (None, None, None)]
    )
    for _ in range(2):
        assert (
            to_multiset(load_seed(spark, target, "kinds", str(seed), KINDS_SCHEMA))
            == expected
        )
    seed.write_text("kind,kind_name,kind_note\none,a,b\n")
    with pytest.raises(Exception, match="kinds.csv"):
        load_seed(spark, target, "kinds", str(seed), KINDS_SCHEMA)
    assert to_multiset(spark.table("raw.kinds")) == expected


def test_settings_override_lookback_weights_and_amount_rule(spark):
    request = json.dumps({"tags": [["amount", "21005"], ["relays", "r"]]})
    zap = sighting("z", 9735, tags=[["e", "n"], ["description", request]], filed=20)
    sightings_df = make_sightings_df(spark, [sighting("n", filed=20), zap])

    def get_scores(**overrides):
        return [
            row.engagement_score
            for row in content_engagement(sightings_df, Settings(**overrides)).collect()
        ]

    assert get_scores() == []
    assert get_scores(today=date(2024, 1, 23)) == [1.0]
    assert get_scores(
        lookback_days=10, zap_amount_by="name", points_per_sat=Decimal(1)
    ) == [22.01]
    with pytest.raises(ValueError, match="must weigh"):
        Settings(action_weights={1: 1})


@pytest.mark.parametrize(
    "name",
    [
        "zap_events",
        "unfollows_daily",
        "user_activity",
        "content_engagement",
        "top_notes",
        "network_daily",
    ],
)
def test_disabling_count_copies_deduplicates_to_latest_sighting(
    spark, tmp_path_factory, name
):
    events = [
        sighting("n"),
        *(sighting(str(kind), kind, tags=[["e", "n"]]) for kind in (1, 6, 7, 9735)),
    ]
    events += [contact_list("a", "ann", "bc"), contact_list("b", "ann", "b")]
    ignored = [
        sighting("n", pubkey="bob", filed=29),
        contact_list("b", "ann", "", filed=28),
        sighting(None, 9735),
    ]
    clean_dir, duplicated_dir = (
        write_tables(tmp_path_factory.mktemp("tables"), raw_events=rows)
        for rows in (events, events * 2 + ignored)
    )
    job = cli.jobs()[name]
    expected = to_multiset(job(spark, clean_dir))
    assert (
        expected
        and to_multiset(job(spark, duplicated_dir, Settings(count_copies=False)))
        == expected
    )


def test_export_preserves_row_order_across_part_files(spark, messy_dir, tmp_path):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        row_count = export_unfollows(
            unfollows_daily(spark, messy_dir), str(tmp_path / "out")
        ).count()
    parts = [
        pq.read_table(part)["row_position"].to_pylist()
        for part in sorted(tmp_path.glob("out/*.parquet"))
    ]
    assert len(parts) > 1
    assert [position for part in parts for position in part] == list(
        range(1, row_count + 1)
    )


def test_materialize_uses_checkpoint_dir_and_cluster_requires_it(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_cleanup_removes_only_results_materialized_in_its_context(spark):
    existing_df = materialize(spark.range(3))
    existing_paths = set(Path(shared_folder(spark)).glob("*/*"))
    with pytest.raises(RuntimeError, match="stopped"), clearing_steps():
        assert materialize(existing_df).count() == 3
        raise RuntimeError("stopped")
    assert (
        existing_paths and set(Path(shared_folder(spark)).glob("*/*")) == existing_paths
    )
    assert existing_df.count() == 3


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda *_: spark)
    return lambda line: cli.main([*line.split(), "--today", "2024-01-30"])


def test_every_job_is_listed_with_description_and_in_readme(capsys):
    assert cli.main(["list"]) == 0
    listed_jobs = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    readme = (Path(cli.__file__).parents[1] / "README.md").read_text()
    assert [name for name, _ in listed_jobs if f"`{name}`" in readme] == list(
        cli.jobs()
    )


def test_run_command_applies_settings(command, tmp_path):
    data_dir = write_tables(tmp_path, raw_events=[sighting("a", filed=20)] * 2)
    overrides = (
        "--set lookback_days=10 --set action_weights=1:9 --set count_copies=false"
    )
    assert (
        command(
            f"run user_activity --data {data_dir} --output {tmp_path}/out {overrides}"
        )
        == 0
    )
    assert pq.read_table(tmp_path / "out")["activity_score"].to_pylist() == [9]


def test_run_command_writes_job_files_to_given_folder(command, tmp_path):
    contact_lists = [contact_list("1", "ann", "bc"), contact_list("2", "ann", "b")]
    options = f"--data {write_tables(tmp_path, raw_events=contact_lists)} --folder {tmp_path}/report"
    assert command(f"run unfollows_ordered_export {options}") == 0
    assert pq.read_table(tmp_path / "report")["npub"].to_pylist() == ["c"]
    with pytest.raises(SystemExit, match="2"):
        command(f"run top_notes {options}")


def test_build_command_exit_code_reflects_data_test_results(command, tmp_path):
    base_dir = os.path.relpath(tmp_path)
    target_args = f"--location {base_dir}/tables --schema verdicts --select user_activity +dedup_events"
    for row, exit_code in [(sighting("a"), 0), (sighting("a", at=None), 1)]:
        write_tables(tmp_path, raw_events=[row])
        assert (
            command(f"build --source {base_dir}/raw_events.parquet {target_args}")
            == exit_code
        )
        assert command(f"test {target_args}") == exit_code


@pytest.mark.parametrize(
    "change",
    [
        "speed=1",
        "points_per_sat=abc",
        "zap_amount_by=luck",
        "action_weights=5:1",
        "count_copies=maybe",
    ],
)
def test_invalid_setting_is_usage_error(command, change):
    with pytest.raises(SystemExit, match="2"):
        command(f"run top_notes --data anywhere --set {change}")


def test_seed_and_stream_commands(spark, command, tmp_path, capsys):
    (tmp_path / "relays.csv").write_text("relay\nwss://a.example\n")
    seed_args = [
        "seed",
        str(tmp_path / "relays.csv"),
        "--table",
        "relays",
        "--columns",
        "relay STRING",
    ]
    assert cli.main([*seed_args, "--location", str(tmp_path / "tables")]) == 0
    assert spark.table("raw.relays").count() == 1
    make_raw_df(spark, [sighting("streamed")]).write.parquet(str(tmp_path / "landing"))
    assert (
        command(
            f"stream flat_events --source {tmp_path}/landing --folder {tmp_path}/job"
        )
        == 0
    )
    assert "streamed" in capsys.readouterr().out


@pytest.mark.parametrize("load", cli.LOAD_COMMANDS)
def test_load_commands_write_target_table(command, messy_dir, tmp_path, load):
    assert (
        command(
            f"load {load} --source {messy_dir}/raw_delivery.parquet --table {tmp_path}/table"
        )
        == 0
    )
    assert list(tmp_path.glob("table/**/*.parquet"))


def test_land_build_clock_and_upkeep_commands_end_to_end(spark, command, tmp_path):
    write_tables(tmp_path, raw_events=[sighting("a", filed=20), sighting("b", 7)])
    for _ in range(2):
        assert (
            command(
                f"land monday --source {tmp_path}/raw_events.parquet --table {tmp_path}/raw"
            )
            == 0
        )
    target_args = f"--location {tmp_path}/tables --schema declared"
    for kinds, exit_code in [([1, 7], 0), ([7], 1)]:
        declarations = {
            "dedup_events.kind": {"tests": {"accepted_values": {"values": kinds}}}
        }
        (tmp_path / "columns.json").write_text(json.dumps(declarations))
        assert command(f"clock 2024-01-21 {target_args}") == 0
        options = f"--select +dedup_events --set rolling=true --declare {tmp_path}/columns.json"
        assert (
            command(f"build --source {tmp_path}/raw {target_args} {options}")
            == exit_code
        )
    assert (
        command(f"upkeep --table {tmp_path}/tables/shared/flat_events --keep-days 5")
        == 0
    )
    assert pq.read_table(tmp_path / "tables/shared/flat_events")["id"].to_pylist() == [
        "b"
    ]
