"""Tests for load output, preservation of unaffected data, and failure recovery."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from relaylens import Settings, flatten, read_sightings
from relaylens.activity.active_users import estimate_active_accounts
from relaylens.cli import jobs
from relaylens.loads import flat, upserts
from relaylens.session import configured
from relaylens.sources.listing import record_arrivals
from relaylens.sources.parsed import Mirror, flat_table
from relaylens.storage.partitioned import PartitionedTable
from tests.helpers import (
    to_multiset,
    contact_list,
    january,
    profile,
    make_raw_df,
    sighting,
    make_sightings_df,
)

HISTORY = [
    sighting("a", filed=10),
    sighting("b", 7, filed=20),
    sighting("c", filed=20),
    sighting("d", filed=None),
]
DELIVERY = [
    sighting("e", filed=10),
    sighting("f", filed=20),
    sighting("g", filed=21),
    sighting("h", filed=22),
]


@pytest.fixture
def table(spark, tmp_path):
    return flat_table(spark, str(tmp_path / "flat"))


def ids(table):
    return "".join(sorted(row.id for row in table.read().collect()))


def files(table, partition="*"):
    return sorted(Path(table.path).glob(f"{table.partition_by}={partition}/*.parquet"))


def test_full_refresh_replaces_everything_and_clusters_by_kind(spark, table):
    flat.load_incremental(table, make_raw_df(spark, HISTORY))
    rows = [sighting(str(kind), kind, filed=25) for kind in (7, 0, 3, 1)] + [
        sighting("x", filed=24)
    ]
    with configured(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        flat.full_refresh(
            table, make_raw_df(spark, rows), Settings(full_refresh_days=5)
        )
    [written_file] = [file for file in files(table) if pq.read_metadata(file).num_rows]
    assert ids(table) == "0137"
    assert pq.ParquetFile(written_file).read()["kind"].to_pylist() == [0, 1, 3, 7]


def test_incremental_load_rewrites_only_from_latest_partition(spark, table):
    assert flat.load_incremental(table, make_raw_df(spark, HISTORY)) == date(1970, 1, 1)
    old_partition_files = files(table, "2024-01-10")
    for watermark_day in (20, 22):
        assert flat.load_incremental(
            table, make_raw_df(spark, HISTORY + DELIVERY)
        ) == date(2024, 1, watermark_day)
        assert ids(table) == "abcfgh"
    assert files(table, "2024-01-10") == old_partition_files


def test_incremental_load_rejects_unknown_strategy(spark, table):
    with pytest.raises(ValueError, match="merge"):
        flat.load_incremental(table, make_raw_df(spark, HISTORY), "merge")


class TaskFailureTable(PartitionedTable):
    def replace_partitions(self, df, convert=None):
        failing_expr = expr("if(id = 'h', raise_error('stopped'), sig)")
        super().replace_partitions(
            df,
            lambda repartitioned_df: convert(repartitioned_df).withColumn(
                "sig", failing_expr
            ),
        )


class PartialWriteFailureTable(PartitionedTable):
    def replace_partitions(self, df, convert=None):
        super().replace_partitions(df.filter("ingestion_date = '2024-01-22'"), convert)
        self.empty_partition("2024-01-20")
        raise RuntimeError("stopped")


class PostWriteFailureTable(PartitionedTable):
    def replace_partitions(self, df, convert=None):
        super().replace_partitions(df, convert)
        raise RuntimeError("stopped")


@pytest.mark.parametrize(
    "failing, meanwhile",
    [
        (TaskFailureTable, "abc"),
        (PartialWriteFailureTable, "ah"),
        (PostWriteFailureTable, "abcfgh"),
    ],
)
def test_interrupted_load_recovers_on_next_run(spark, table, failing, meanwhile):
    flat.load_incremental(table, make_raw_df(spark, HISTORY))
    source_df = make_raw_df(spark, HISTORY + DELIVERY)
    with pytest.raises(Exception, match="stopped"):
        flat.load_incremental(failing(**vars(table)), source_df)
    assert ids(table) == meanwhile
    flat.load_incremental(table, source_df)
    assert ids(table) == "abcfgh"


def test_failed_refresh_preserves_existing_rows(spark, table):
    flat.full_refresh(table, make_raw_df(spark, HISTORY))
    with pytest.raises(Exception, match="stopped"):
        flat.full_refresh(TaskFailureTable(**vars(table)), make_raw_df(spark, DELIVERY))
    assert ids(table) == "abc"
    flat.full_refresh(table, make_raw_df(spark, []))
    assert ids(table) == ""


def test_append_after_failed_refresh_does_not_duplicate_rows(spark, table):
    source_df = make_raw_df(spark, HISTORY)
    with pytest.raises(RuntimeError, match="stopped"):
        flat.full_refresh(PostWriteFailureTable(**vars(table)), source_df)
    flat.load_incremental(table, source_df, flat.Strategy.APPEND)
    assert ids(table) == "abc"


@pytest.mark.parametrize(
    "load", [flat.full_refresh, flat.load_incremental, flat.backfill]
)
def test_load_rejects_directory_with_unrelated_data(spark, table, load):
    make_raw_df(spark, HISTORY).write.partitionBy("ingestion_date").parquet(table.path)
    paths_before = sorted(Path(table.path).rglob("*"))
    with pytest.raises(ValueError, match="holds other data"):
        load(table, make_raw_df(spark, DELIVERY))
    assert sorted(Path(table.path).rglob("*")) == paths_before


def test_backfill_repairs_only_missing_incomplete_and_orphaned_partitions(spark, table):
    flat.load_incremental(
        table, make_raw_df(spark, [*HISTORY, sighting("w", filed=15)])
    )
    complete_partition_files = files(table, "2024-01-20")
    source_df = make_raw_df(
        spark, [*HISTORY, sighting("e", filed=10), sighting("z", filed=5)]
    )
    report = {row[0].day: row[1:] for row in flat.backfill(table, source_df).collect()}
    assert report == {5: (0, 1, True), 10: (1, 2, True), 20: (2, 2, False)}
    assert files(table, "2024-01-20") == complete_partition_files
    files_after_repair = files(table)
    assert not any(row.rewritten for row in flat.backfill(table, source_df).collect())
    assert files(table) == files_after_repair


def test_merge_keeps_latest_record_per_id_regardless_of_batch_order(spark, tmp_path):
    updates = [
        sighting("a", content="moved", filed=21),
        sighting("b", filed=5),
        sighting("d", filed=21),
    ]
    results = []
    for name, batches in {
        "forward": (HISTORY, updates),
        "backward": (updates, HISTORY),
    }.items():
        table = upserts.event_table(spark, str(tmp_path / name))
        for rows in batches:
            upserts.merge_events(table, make_sightings_df(spark, rows))
        upserts.merge_events(table, make_sightings_df(spark, batches[1]))
        assert table.written_by(2).isEmpty()
        results.append(
            to_multiset(table.read().selectExpr("id", "day(ingestion_date)", "content"))
        )
    assert (
        results
        == [
            to_multiset(
                [("a", 21, "moved"), ("b", 20, ""), ("c", 20, ""), ("d", 21, "")]
            )
        ]
        * 2
    )


def test_merging_stale_profiles_writes_no_rows(spark, tmp_path):
    table = upserts.profile_table(spark, str(tmp_path))
    upserts.merge_profiles(
        table,
        make_sightings_df(spark, [profile("2", "ann", "new"), profile("3", None, "x")]),
    )
    stale_df = make_sightings_df(
        spark, [profile("1", "ann", "old"), profile("9", None, "y", at=None)]
    )
    upserts.merge_profiles(table, stale_df)
    assert table.written_by(1).isEmpty()


@pytest.mark.parametrize(
    "open_table, merge, row",
    [
        (
            upserts.event_table,
            upserts.merge_events,
            lambda key, day: sighting(key, at=january(day), filed=day),
        ),
        (
            upserts.profile_table,
            upserts.merge_profiles,
            lambda key, day: profile(key, key, "x", at=january(day)),
        ),
        (
            upserts.follow_table,
            upserts.merge_follows,
            lambda key, day: contact_list(key, key, "xy", at=january(day)),
        ),
    ],
    ids=["events", "profiles", "follows"],
)
def test_merge_writes_only_changed_keys_and_recovers_from_partial_commit(
    spark, tmp_path, open_table, merge, row
):
    table = open_table(spark, str(tmp_path))
    merge(table, make_sightings_df(spark, [row(str(key), 10) for key in range(200)]))
    rows_before = to_multiset(table.read())
    old_files = set(tmp_path.rglob("*.parquet"))
    batch_df = make_sightings_df(
        spark, [row("0", 20), row("new", 20), row("1", 5), row("2", 10)]
    )
    merge(table, batch_df)
    assert table.written_by(1).count() == 2 and old_files < set(
        tmp_path.rglob("*.parquet")
    )

    # Simulate an interrupted commit: a partially written file and no _SUCCESS marker.
    success_marker = max(tmp_path.glob("*/_SUCCESS"))
    success_marker.unlink()
    next(success_marker.parent.glob("*.parquet")).write_text("corrupted for the test")
    assert to_multiset(table.read()) == rows_before
    merge(table, batch_df)
    assert to_multiset(table.read().select("created_at")) == to_multiset(
        [(january(10),)] * 199 + [(january(20),)] * 2
    )


def test_merge_rejects_directory_with_unrelated_data(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("kept")
    with pytest.raises(ValueError, match="holds other data"):
        upserts.merge_events(
            upserts.event_table(spark, str(tmp_path)), make_sightings_df(spark, HISTORY)
        )


def test_stale_contact_list_does_not_restore_deleted_edges(spark, tmp_path):
    table = upserts.follow_table(spark, str(tmp_path))
    for day, followees, expected in [
        (10, "bc", "bc"),
        (20, "", ""),
        (15, "bd", ""),
        (25, "d", "d"),
    ]:
        upserts.merge_follows(
            table,
            make_sightings_df(
                spark, [contact_list(str(day), "a", followees, at=january(day))]
            ),
        )
        assert sorted(
            row.followee for row in upserts.read_current_follows(table).collect()
        ) == list(expected)


@pytest.mark.parametrize(
    "signer, created, filed, edges",
    [
        ("a", 20, 22, ["az"]),
        ("a", 5, 22, ["ax"]),
        ("b", 20, 22, ["ax", "bz"]),
        (None, 20, 22, ["ax"]),
        ("a", 25, 15, ["ay"]),
    ],
)
def test_conflicting_contact_list_duplicates_resolve_to_latest_ingested(
    spark, tmp_path, signer, created, filed, edges
):
    table = upserts.follow_table(spark, str(tmp_path))
    existing = [
        contact_list(key, "a", key, at=january(day), filed=day)
        for key, day in [("x", 10), ("y", 20)]
    ]
    upserts.merge_follows(
        table,
        make_sightings_df(spark, [*existing, contact_list("only", "c", "x", filed=1)]),
    )
    duplicates = [
        contact_list("y", signer, "z", at=january(created), filed=filed),
        contact_list("only", None, "x"),
    ]
    for _ in range(2):
        upserts.merge_follows(table, make_sightings_df(spark, duplicates))
        assert (
            sorted(
                row.follower + row.followee
                for row in upserts.read_current_follows(table).collect()
            )
            == edges
        )
    assert table.written_by(2).isEmpty()


def test_activity_merge_deduplicates_actions_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    table = upserts.activity_table(spark, str(tmp_path / "days"))
    ledger = upserts.activity_ledger(spark, str(tmp_path / "ledger"))
    first_batch = [sighting("a", at=january(5)), sighting("b", at=january(6))]
    upserts.merge_activity(table, ledger, make_sightings_df(spark, first_batch))
    unaffected_files = files(table, "2024-01-06")
    for _ in range(2):
        upserts.merge_activity(
            table,
            ledger,
            make_sightings_df(spark, [first_batch[0], sighting("c", 7, at=january(5))]),
        )
        assert set(
            to_multiset(table.read().selectExpr("day(activity_date)", "activity_score"))
        ) == {(5, 3), (6, 2)}
    assert files(table, "2024-01-06") == unaffected_files


def test_activity_merge_handles_calendar_boundary_dates(spark, tmp_path):
    table = upserts.activity_table(spark, str(tmp_path / "days"))
    ledger = upserts.activity_ledger(spark, str(tmp_path / "ledger"))
    timestamps = [datetime.min, datetime(1582, 10, 10), datetime.max]
    for _ in range(2):
        upserts.merge_activity(
            table,
            ledger,
            make_sightings_df(spark, [sighting("a", at=ts) for ts in timestamps]),
        )
    assert to_multiset(
        table.read().select("activity_date", "notes_published")
    ) == to_multiset((ts.date(), 1) for ts in timestamps)


def test_merged_sketches_count_redelivered_accounts_once(spark, tmp_path):
    def make_activity(accounts, day):
        return [
            sighting(f"{day}-{key}", pubkey=str(key), at=january(day))
            for key in accounts
        ]

    edge_cases = [
        sighting(None),
        sighting("a", pubkey=None),
        sighting("b", at=None),
        sighting("c", 42),
        ("{cut", None, None),
    ]
    late_batch = (
        make_activity(range(2000, 5000), 1) + make_activity(range(10), 20) + edge_cases
    )
    table = upserts.sketch_table(spark, str(tmp_path))
    for rows in (
        make_activity(range(3000), 1) + make_activity(range(4000, 6000), 5),
        late_batch,
        late_batch,
        [],
    ):
        upserts.merge_sketches(table, make_sightings_df(spark, rows))
    actual = {
        row[0].day: row[1:] for row in estimate_active_accounts(table.read()).collect()
    }
    expected = {1: (5000, 5000, 5000), 5: (2000, 6000, 6000), 20: (10, 10, 6000)}
    assert actual == {
        day: pytest.approx(counts, rel=0.03) for day, counts in expected.items()
    }


def test_stored_table_matches_flatten_output(spark, table):
    raw_df = make_raw_df(spark, DELIVERY)
    flat.load_incremental(table, raw_df)
    assert to_multiset(table.read()) == to_multiset(flatten(raw_df))


def write_source_table(spark, folder, rows, by_day=True):
    source_path = str(folder / "raw_events.parquet")
    make_raw_df(spark, rows).write.partitionBy(["ingestion_date"] * by_day).parquet(
        source_path, mode="append"
    )
    return source_path


@pytest.mark.parametrize("body, kinds", [(["content", "tags"], None), ([], [7])])
def test_jobs_parse_only_partitions_missing_or_stale_in_mirror(
    spark, table, tmp_path, body, kinds
):
    Mirror(table, write_source_table(spark, tmp_path, HISTORY)).refresh()
    new_rows = [sighting("backfilled", 7, filed=10), sighting("new", filed=21)]
    mirrored_files = files(table, "2024-01-20")
    source_path = write_source_table(spark, tmp_path, new_rows)
    sightings_df = read_sightings(spark, str(tmp_path), body, kinds, mirror=table.path)
    Mirror(table, source_path).refresh()
    assert (
        ids(table) == "abbackfilledcnew"
        and files(table, "2024-01-20") == mirrored_files
    )
    # Corrupt the source files of the only fully mirrored partition to verify that they are not read.
    for file in tmp_path.glob("raw_events.parquet/ingestion_date=2024-01-20/*.parquet"):
        file.write_text("corrupted for the test")
    assert to_multiset(sightings_df) == to_multiset(
        flatten(make_raw_df(spark, HISTORY + new_rows), body, kinds)
    )


@pytest.mark.parametrize("by_day", [True, False])
def test_read_falls_back_to_source_when_another_load_modifies_mirror(
    spark, table, tmp_path, by_day
):
    def read_ids():
        return sorted(
            row.id
            for row in read_sightings(spark, str(tmp_path), mirror=table.path).collect()
        )

    Mirror(
        table, write_source_table(spark, tmp_path, [sighting("a")], by_day)
    ).refresh()
    flat.load_incremental(
        table, make_raw_df(spark, [sighting("a")]), flat.Strategy.APPEND
    )
    assert (ids(table), read_ids()) == ("aa", ["a"])
    write_source_table(spark, tmp_path, [sighting("b")], by_day)
    assert read_ids() == ["a", "b"]


def test_lookbacks_skip_old_files_but_not_backfilled_undated_or_unrecorded_ones(
    spark, tmp_path
):
    def make_row_arriving_today(event_id, ingestion_day):
        return (
            sighting(event_id)[0],
            january(30),
            ingestion_day and date(2024, 1, ingestion_day),
        )

    source_path = write_source_table(spark, tmp_path, [sighting("old", filed=10)])
    old_files = {f"file://{file}" for file in tmp_path.rglob("part-*.parquet")}
    record_arrivals(
        spark,
        write_source_table(
            spark,
            tmp_path,
            [make_row_arriving_today("a", 10), make_row_arriving_today("b", None)],
        ),
    )
    record_arrivals(spark, source_path)
    write_source_table(spark, tmp_path, [make_row_arriving_today("c", 10)])
    assert jobs()["network_daily"](spark, str(tmp_path)).first().total_events == 3
    for name in (
        "network_daily",
        "user_activity",
        "content_engagement",
        "top_notes",
        "zap_events",
        "unfollows_daily",
    ):
        input_files = set(
            jobs()[name](
                spark, str(tmp_path), Settings(zap_lookback_days=5)
            ).inputFiles()
        )
        assert (
            input_files
            == {f"file://{file}" for file in Path(source_path).rglob("part-*.parquet")}
            - old_files
        )
