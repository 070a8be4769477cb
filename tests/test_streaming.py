"""Test streaming jobs against brute-force results with out-of-order batches, restarts and replays."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from relaylens import Settings, streaming
from relaylens.models.activity import network_daily
from relaylens.models.staging import latest_profiles
from relaylens.session import configured
from relaylens.sources.flatten import FLAT_COLUMNS
from relaylens.sources.tables import stream_raw
from relaylens.storage.sink import UpsertSink
from tests import messy_network, plain
from tests.helpers import (
    arrow_table,
    to_multiset,
    contact_list,
    january,
    sighting,
    make_sightings_df,
)

RAW = messy_network.tables(seed=2, events=500)["raw_events"]
PARSED_EVENTS = [plain.parse_sighting(*row) for row in RAW]
BATCHES = [RAW[start::3] for start in range(3)]


def run(spark, folder, job_type, batches=BATCHES):
    """Run the job and return its result. The second batch fails after being fully written and is replayed."""

    class FailingJob(job_type):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            raise RuntimeError("stopped")

    def process_available_files(job_class):
        source_df = stream_raw(spark, str(folder / "landing"), maxFilesPerTrigger=1)
        job_class(spark, str(folder / "job")).start(
            source_df, partitions=2
        ).awaitTermination()

    (folder / "landing").mkdir()
    for batch_id, rows in enumerate(batches):
        pq.write_table(arrow_table(rows), folder / "landing" / f"{batch_id}.parquet")
        if batch_id == 0:
            process_available_files(job_type)
        elif batch_id == 1 and hasattr(job_type, "apply"):
            with pytest.raises(StreamingQueryException, match="stopped"):
                process_available_files(FailingJob)
    process_available_files(job_type)
    process_available_files(job_type)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
    return to_multiset(job_type(spark, str(folder / "job")).result())


def test_flat_events_writes_each_row_exactly_once(spark, tmp_path):
    assert run(spark, tmp_path, streaming.FlatEventsStream) == to_multiset(
        plain.fields(row, FLAT_COLUMNS) for row in PARSED_EVENTS
    )


def test_multi_file_batch_writes_few_files_clustered_by_kind(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    for file_index in range(8):
        rows = [sighting(f"{file_index}-{day}", filed=day) for day in range(1, 6)]
        rows += [
            sighting(f"{file_index}-{row_index}", kind=row_index % 8)
            for row_index in range(6, 46)
        ]
        pq.write_table(
            arrow_table(rows), tmp_path / "landing" / f"{file_index}.parquet"
        )
    job = streaming.FlatEventsStream(spark, str(tmp_path / "job"))
    # AQE would otherwise coalesce a batch this small into a single task.
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        job.start(
            stream_raw(spark, str(tmp_path / "landing")), partitions=4
        ).awaitTermination()
    assert (
        job.result().count() == 360
        and len(list(tmp_path.glob("job/events/*/*.parquet"))) < 6 + 4
    )
    kinds_per_file = [
        pq.read_table(file)["kind"].to_pylist()
        for file in tmp_path.glob("job/events/*-30/*.parquet")
    ]
    kind_ranges = sorted((min(kinds), max(kinds)) for kinds in kinds_per_file)
    assert len(kind_ranges) == 4 and all(
        previous[1] <= current[0] for previous, current in pairwise(kind_ranges)
    )


def test_uncommitted_batch_files_are_ignored(spark, tmp_path):
    committed_rows = run(spark, tmp_path, streaming.FlatEventsStream, [[sighting("a")]])
    [committed_file] = tmp_path.glob("job/events/*/*.parquet")
    committed_file.with_name("part-of-a-lost-task.parquet").write_bytes(
        committed_file.read_bytes()
    )
    assert (
        to_multiset(streaming.FlatEventsStream(spark, str(tmp_path / "job")).result())
        == committed_rows
    )


def test_dedup_keeps_one_source_row_per_id(spark, tmp_path):
    actual = run(spark, tmp_path, streaming.DedupEventsStream)
    assert sorted(row[0] for row in actual.elements()) == sorted(
        {row.id for row in PARSED_EVENTS} - {None}
    )
    assert actual <= to_multiset(
        plain.fields(row, streaming.DedupEventsStream.columns) for row in PARSED_EVENTS
    )


def test_network_daily_matches_batch_model(spark, tmp_path):
    expected_df = network_daily(
        make_sightings_df(spark, RAW), Settings(lookback_days=36500)
    )
    assert run(spark, tmp_path, streaming.NetworkDailyStream) == to_multiset(
        expected_df
    )


def test_latest_profiles_matches_batch_model(spark, tmp_path):
    assert run(spark, tmp_path, streaming.LatestProfilesStream) == to_multiset(
        latest_profiles(make_sightings_df(spark, RAW))
    )


def test_late_contact_list_retracts_invalidated_unfollows(spark, tmp_path):
    def make_version(day, followees):
        return contact_list(f"v{day}", "a", followees, at=january(day))

    batches = [
        [make_version(10, "bcd"), make_version(20, "b"), make_version(25, "")],
        [
            make_version(15, "abe"),
            make_version(20, "b"),
            contact_list("undated", "a", "xy", at=None),
        ],
        [make_version(5, ["f", "b", "", None])],
    ]
    unfollowed_by_day = {10: "f", 15: "cd", 20: "e", 25: "b"}
    expected = [
        ("a", key, f"v{day}", january(day))
        for day, keys in unfollowed_by_day.items()
        for key in keys
    ]
    assert run(spark, tmp_path, streaming.UnfollowsStream, batches) == to_multiset(
        expected
    )


def test_unfollows_reads_each_row_once_and_handles_ties_duplicates_and_nulls(
    spark, tmp_path
):
    batches = [
        [
            *[contact_list("1", "a", "bcd")] * 50,
            contact_list("3", "a", "b"),
            contact_list("1", "z", "b"),
        ],
        [
            contact_list("2", "a", "bce"),
            contact_list("3", "a", "x"),
            sighting("3", 3, "z", tags=None),
        ],
        [
            contact_list(None, "a", ""),
            contact_list("4", None, ""),
            contact_list("4", "a", "", at=None),
            (None,) * 3,
        ],
    ]
    job = streaming.UnfollowsStream(spark, str(tmp_path / "job"))
    (tmp_path / "landing").mkdir()
    for batch_id, rows in enumerate(batches):
        pq.write_table(arrow_table(rows), tmp_path / "landing" / f"{batch_id}.parquet")
        query = job.start(stream_raw(spark, str(tmp_path / "landing")), partitions=2)
        query.awaitTermination()
        assert sum(progress.numInputRows for progress in query.recentProgress) == len(
            rows
        )
    expected = [("a", "d", "2"), ("a", "c", "3"), ("a", "e", "3"), ("z", "b", "3")]
    assert to_multiset(job.result().drop("unfollowed_at")) == to_multiset(expected)


def test_note_engagement_counts_first_24_hours_regardless_of_arrival_order(
    spark, tmp_path
):
    valid_events = [
        row for row in PARSED_EVENTS if row.id is not None and row.created_at
    ]
    expected = []
    for note_id, published_at in {
        (row.id, row.created_at) for row in valid_events if row.kind == 1
    }:
        engagements = [
            row
            for row in valid_events
            if note_id in plain.values(row, "e")
            and timedelta(0) <= row.created_at - published_at < timedelta(days=1)
        ]
        counts = [
            len({row.id for row in engagements if row.kind == kind})
            for kind in (7, 6, 1, 9735)
        ]
        if any(counts):
            expected.append((note_id, published_at, *counts))
    assert run(spark, tmp_path, streaming.NoteEngagementStream) == to_multiset(expected)


def test_engagement_window_spanning_midnight_is_fully_counted_from_either_day(
    spark, tmp_path
):
    def make_reaction(event_id, created_at):
        return sighting(
            event_id, 7, at=created_at, tags=[["e", "early"], ["e", "late"]]
        )

    published_at = january(5, 23)
    batches = [
        [sighting("early", at=published_at), make_reaction("a", january(5, 23, 30))],
        [make_reaction("b", january(6, 22, 59)), make_reaction("c", january(6, 23))],
        [sighting("late", at=published_at)],
        [],
    ]
    expected = [(note_id, published_at, 2, 0, 0, 0) for note_id in ("early", "late")]
    assert run(spark, tmp_path, streaming.NoteEngagementStream, batches) == to_multiset(
        expected
    )


def test_trending_ranks_every_sliding_window(spark, tmp_path):
    weights = {7: 1, 6: 3, 9735: 10}
    scores_by_window = defaultdict(Counter)
    for row in PARSED_EVENTS:
        if row.kind in weights and row.arrived_at:
            latest_start = row.arrived_at.replace(
                hour=row.arrived_at.hour // 6 * 6, minute=0, second=0, microsecond=0
            )
            for note_id in (
                value for value in plain.values(row, "e") if value is not None
            ):
                for offset_hours in (0, 6, 12, 18):
                    scores_by_window[latest_start - timedelta(hours=offset_hours)][
                        note_id
                    ] += weights[row.kind]
    expected = [
        (window_start, note_id, scores[note_id], rank)
        for window_start, scores in scores_by_window.items()
        for rank, note_id in enumerate(
            sorted(scores, key=lambda key: (-scores[key], key))[:100], 1
        )
    ]
    assert run(spark, tmp_path, streaming.TrendingNotesStream) == to_multiset(expected)


def test_sessions_are_independent_of_arrival_order(spark, tmp_path):
    weights = {0: 1, 1: 2, 3: 1, 6: 3, 7: 1, 9735: 5}
    keys = {
        (row.pubkey, row.created_at, row.id, row.kind)
        for row in PARSED_EVENTS
        if row.kind in weights
    }
    actions = sorted(key for key in keys if None not in key)
    sessions = [[actions[0]]]
    for previous, action in pairwise(actions):
        if action[0] != previous[0] or action[1] - previous[1] > timedelta(minutes=30):
            sessions.append([])
        sessions[-1].append(action)
    expected = [
        (
            *session[0][:2],
            session[-1][1],
            len(session),
            sum(weights[action[3]] for action in session),
        )
        for session in sessions
    ]
    assert run(spark, tmp_path, streaming.UserSessionsStream) == to_multiset(expected)


def test_late_action_merges_sessions_and_empty_batch_is_noop(spark, tmp_path):
    start, end = january(5, 10), january(5, 11)
    batches = [
        [sighting("a", at=start), sighting("b", at=end)],
        [sighting("c", at=january(5, 10, 30))],
        [],
    ]
    assert run(spark, tmp_path, streaming.UserSessionsStream, batches) == to_multiset(
        [("ann", start, end, 3, 6)]
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_sink_reads_are_consistent_across_compaction_replays_and_partial_writes(
    spark, tmp_path, keys
):
    sink = UpsertSink(
        spark, str(tmp_path), "key STRING, value INT", keys, merge_every=2
    )
    change_batches = [
        [("a", 0, False), (None, 0, False)],
        [("a", 1, False), ("b", 1, False)],
        [("b", 2, bool(keys))],
        [(None, 3, False)],
    ]
    expected = []
    for batch_id, rows in enumerate(change_batches):
        previous_snapshot = to_multiset(expected)
        for key, value, deleted in rows:
            expected = [row for row in expected if not keys or row[0] != key] + [
                (key, value)
            ] * (not deleted)
        for _ in range(2):
            sink.write(
                batch_id,
                spark.createDataFrame(rows, "key STRING, value INT, deleted BOOLEAN"),
            )
        assert to_multiset(sink.read(before=batch_id)) == previous_snapshot
        assert to_multiset(sink.read()) == to_multiset(expected)
    uncommitted_dir = tmp_path / f"{4:012d}-{4:012d}"
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_text("half a file")
    assert to_multiset(sink.read()) == to_multiset(expected)
    assert all(f"{0:012d}-{3:012d}" in file for file in sink.read().inputFiles())


def test_compaction_rewrites_only_recent_batches_and_keeps_tombstones(spark, tmp_path):
    sink = UpsertSink(spark, str(tmp_path), "key BIGINT", ["key"], merge_every=2)
    for batch_id in range(6):
        sink.write(
            batch_id,
            spark.range(1).selectExpr(
                f"id + {batch_id % 5} AS key", f"{batch_id == 5} AS deleted"
            ),
        )
    assert sorted(row.key for row in sink.read().collect()) == [1, 2, 3, 4]
    assert pq.read_table(tmp_path / f"{4:012d}-{5:012d}").num_rows == 2


@pytest.mark.parametrize(
    "job_type, table, results",
    [
        (streaming.UnfollowsStream, "lists", 3),
        (streaming.UserSessionsStream, "sessions", 4),
        (streaming.NoteEngagementStream, "filed", 4),
    ],
)
def test_batch_prunes_unrelated_date_partitions(
    spark, tmp_path, job_type, table, results
):
    def ingest_days(*days):
        rows = [
            contact_list(f"list{day}", "ann", [str(day)], at=january(day))
            for day in days
        ]
        for day in days:
            rows += [
                sighting(
                    f"{kind}-{day}", kind, at=january(day), tags=[["e", f"1-{day}"]]
                )
                for kind in (1, 7)
            ]
        pq.write_table(arrow_table(rows), tmp_path / "landing" / f"{days[0]}.parquet")
        job.start(
            stream_raw(spark, str(tmp_path / "landing")), partitions=2
        ).awaitTermination()

    job = job_type(spark, str(tmp_path / "job"))
    (tmp_path / "landing").mkdir()
    ingest_days(1, 10, 20)
    pruned_globs = [
        f"job/{table}/*/part={int(january(day).timestamp()) // 86400}/*.parquet"
        for day in (1, 10)
    ]
    original_contents = {
        file: file.read_bytes()
        for pattern in pruned_globs
        for file in tmp_path.glob(pattern)
    }
    for file in original_contents:
        file.write_text("corrupted for the test")
    ingest_days(25)
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert len(original_contents) == 2 and job.result().count() == results


def test_multi_day_session_can_be_extended_at_both_ends(spark, tmp_path):
    timestamps = [january(5) + timedelta(minutes=30 * step) for step in range(250)]
    rows = [
        sighting(str(step), at=timestamp) for step, timestamp in enumerate(timestamps)
    ]
    actual = run(
        spark, tmp_path, streaming.UserSessionsStream, [rows[1:-1], rows[:1], rows[-1:]]
    )
    assert actual == to_multiset([("ann", timestamps[0], timestamps[-1], 250, 500)])
