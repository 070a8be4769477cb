"""Tests for column declarations (descriptions and data tests) and rolling views."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from relaylens import Settings
from relaylens.loads.jobs import flat_events_incremental
from relaylens.models import follows
from relaylens.plans.build import publish
from relaylens.plans.clock import reading_on
from relaylens.plans.declarations import parse_declarations
from relaylens.plans.jobs import (
    build_all_models,
    build_documented_models,
    rolling_model_views,
)
from relaylens.plans.targets import Target
from relaylens.session import configured
from tests.helpers import (
    to_multiset,
    contact_list,
    executed_plan,
    profile,
    sighting,
    write_tables,
)


def test_declared_tests_count_duplicates_and_ignore_nulls_except_not_null(
    spark, tmp_path
):
    contact_lists = [contact_list("1", "ann", "bcc"), contact_list("2", None, "bd")]
    tests = {
        "not_null": {},
        "unique": {},
        "accepted_values": {"values": ["b", "c", "D"]},
        "relationships": {"model": "latest_profiles", "column": "pubkey_hex"},
    }
    text = "It's a \\ ${key}\n"
    declarations = parse_declarations(
        {
            "follows.followed_pubkey_hex": {"description": text, "tests": tests},
            "follows.npub": {"tests": tests},
        }
    )
    data_dir = write_tables(
        tmp_path,
        raw_events=[
            *contact_lists,
            profile("3", "b", "Bob"),
            profile("4", None, "Nobody"),
        ],
    )
    results_df = build_documented_models(spark, data_dir, declarations=declarations)
    assert to_multiset(results_df.drop("model")) == to_multiset(
        (column, test, description, failures, failures == 0)
        for column, description, counts in [
            ("followed_pubkey_hex", text, (0, 4, 1, 3)),
            ("npub", None, (2, 3, 3, 3)),
        ]
        for test, failures in zip(tests, counts)
    )


@pytest.mark.parametrize(
    "document",
    [
        {"nothing.id": {}},
        {"top_notes.id": {}},
        {"follows.npub": {"tests": {"odd": {}}}},
    ],
)
def test_rejects_declaration_with_unknown_model_column_or_test(
    spark, empty_dir, document
):
    with pytest.raises(ValueError, match="unknown|no column"):
        build_documented_models(
            spark, empty_dir, declarations=parse_declarations(document)
        )


def test_query_date_shifts_rolling_window_and_prunes_partitions(spark, tmp_path):
    target = Target("stage", str(tmp_path / "tables"), "moving", shared_schemas=())
    data_dir = write_tables(
        tmp_path, raw_events=[sighting(str(day), filed=day) for day in (10, 20, 30)]
    )
    publish(
        spark,
        f"{data_dir}/raw_events.parquet",
        target,
        Settings(rolling=True),
        ["+dedup_events"],
    )
    for day, row_count in [(13, 3), (14, 2), (31, 1)]:
        untruncated_plan_conf = configured(
            spark, {"spark.sql.maxMetadataStringLength": "1000"}
        )
        with reading_on(spark, target, date(2024, 1, day)), untruncated_plan_conf:
            df = spark.table("moving.dedup_events")
            assert (
                df.count() == row_count
                and f"2024-01-{day - 3}"
                in executed_plan(df).split("PartitionFilters")[1]
            )
    assert spark.table("moving.dedup_events").count() == 0
