"""Tests for shuffle volume and per-task sort size in loads and views. All events are synthetic."""

from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from relaylens import flatten, read_raw, read_sightings
from relaylens.loads import flat, upserts
from relaylens.loads.landing import land, source_table
from relaylens.models.staging import dedup_events
from relaylens.operators.joins import might_contain_sql
from relaylens.plans.build import publish
from relaylens.plans.targets import Target
from relaylens.sources.parsed import flat_table
from relaylens.session import configured
from relaylens.storage import sizing
from tests.helpers import (
    arrow_table,
    to_multiset,
    digest,
    sighting,
    make_sightings_df,
    stages_run,
    write_tables,
)


def test_large_input_partitions_are_landed_and_loaded_without_shuffle(spark, tmp_path):
    late_rows = [sighting("late", filed=day) for day in (5, 6, None)]
    rows = [*late_rows, *(sighting(str(i), i % 3) for i in range(12_000)), *late_rows]
    raw_df = read_raw(spark, write_tables(tmp_path, raw_events=rows))
    source = source_table(spark, str(tmp_path / "raw"))
    table = flat_table(spark, str(tmp_path / "flat"))
    with stages_run(spark) as stages:
        land(source, "first", raw_df)
        flat.full_refresh(table, source.read())
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 100
    assert to_multiset(source.read()) == to_multiset(raw_df) and to_multiset(
        table.read()
    ) == to_multiset(flatten(raw_df.dropna()))
    assert (
        list(
            Counter(
                path.parent for path in tmp_path.glob("*/ingestion_date=*/*.parquet")
            ).values()
        )
        == [1] * 7
    )


def test_small_input_partitions_are_compacted_into_one_file(spark, tmp_path):
    raw_df = spark.range(0, 12_000, 1, 20).selectExpr(
        "'{}' AS payload",
        "timestamp(NULL) AS arrived_at",
        "DATE '2024-01-30' AS ingestion_date",
    )
    table = source_table(spark, str(tmp_path / "raw"))
    land(table, "first", raw_df)
    assert len(table.read().inputFiles()) == 1 and table.read().count() == 12_000


def test_dedup_view_breaks_ties_by_payload_and_shuffles_only_conflicting_payloads(
    spark, tmp_path
):
    large_rows = [
        sighting(str(key), content="".join(digest((key, part)) for part in range(100)))
        for key in range(200)
    ]
    tied_rows = [
        sighting(id, kind, filed=day)
        for id in ("x", None)
        for kind in (7, 3, 1, 6)
        for day in (29, 30)
    ]
    rows = [*large_rows, *large_rows, *tied_rows, (None, *sighting("no payload")[1:])]
    target = Target("stage", str(tmp_path / "tables"), "tied", shared_schemas=())
    publish(
        spark,
        f"{write_tables(tmp_path, raw_events=rows)}/raw_events.parquet",
        target,
        selection=["+dedup_events"],
    )
    view_df = spark.table("tied.dedup_events")
    with stages_run(spark) as stages:
        assert view_df.filter(col("kind") == 1).count() == 202
    assert (
        sum(stage.shuffleWriteBytes() for stage in stages)
        < sum(len(row[0]) for row in large_rows) / 2
    )
    assert to_multiset(view_df) == to_multiset(
        dedup_events(make_sightings_df(spark, rows))
    )


def test_might_contain_has_no_false_negatives_and_few_false_positives(spark):
    predicate = might_contain_sql(
        "xxhash64(id)", "(SELECT xxhash64(id) AS key FROM range(5000))"
    )
    matched_ids = {row.id for row in spark.range(20_000).filter(predicate).collect()}
    assert set(range(5000)) <= matched_ids and len(matched_ids) < 5100


def test_merge_parallelism_scales_with_input_size_regardless_of_session_config(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "TASK_BYTES", 20_000)
    data_dir = tmp_path / "100% odd name"
    data_dir.mkdir()
    raw_table = arrow_table([sighting(digest(key)) for key in range(4000)])
    pq.write_table(raw_table, data_dir / "raw_events.parquet", row_group_size=100)
    table = upserts.event_table(spark, str(data_dir / "events"))
    single_task_conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, single_task_conf), stages_run(spark) as stages:
        max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
        upserts.merge_events(table, read_sightings(spark, str(data_dir)))
        merged_rows = to_multiset(table.read())
        assert (
            spark.conf.get("spark.sql.files.maxPartitionBytes") == max_partition_bytes
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1"
    sort_task_counts = [
        stage.numTasks() for stage in stages if stage.peakExecutionMemory()
    ]
    assert len(sort_task_counts) == 3 and min(sort_task_counts) >= 10
    assert merged_rows == to_multiset(read_sightings(spark, str(data_dir)))
