"""Helpers for building test inputs and comparing results. All keys, IDs and texts are synthetic."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, date, datetime
from hashlib import sha256
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from relaylens import flatten
from relaylens.crosscheck import load_queries

_UTC_TIMESTAMP = pa.timestamp("us", "UTC")
SCHEMAS = {
    "raw_events": pa.schema(
        {
            "payload": pa.string(),
            "arrived_at": _UTC_TIMESTAMP,
            "ingestion_date": pa.date32(),
        }
    ),
    "event_kinds": pa.schema(
        {"kind": pa.int64(), "kind_name": pa.string(), "kind_note": pa.string()}
    ),
    "account_reviews": pa.schema(
        {
            "review_id": pa.int64(),
            "pubkey": pa.string(),
            "is_impersonator": pa.bool_(),
            "reviewed_at": _UTC_TIMESTAMP,
        }
    ),
}
SCHEMAS["raw_delivery"] = SCHEMAS["raw_events"]


def january(day, hour=12, minute=0, second=0):
    return datetime(2024, 1, day, hour, minute, second, tzinfo=UTC)


def sighting(id, kind=1, pubkey="ann", at=january(30), tags=(), content="", filed=30):
    """Build a well-formed raw event row. ``filed`` is its arrival and ingestion day in January 2024."""
    payload = {
        "id": id,
        "kind": kind,
        "pubkey": pubkey,
        "npub": pubkey and f"npub-{pubkey}",
        "createdAt": at and at.isoformat(),
        "content": content,
        "tags": json.dumps(tags),
    }
    return (
        json.dumps(payload),
        filed and january(filed, 20),
        filed and date(2024, 1, filed),
    )


def contact_list(id, pubkey, followees, **kwargs):
    return sighting(
        id, 3, pubkey, tags=[["p", followee] for followee in followees], **kwargs
    )


def profile(id, pubkey, name, **kwargs):
    return sighting(id, 0, pubkey, content=json.dumps({"name": name}), **kwargs)


def arrow_table(rows, table_name="raw_events"):
    schema = SCHEMAS[table_name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_raw_df(spark, rows):
    return spark.createDataFrame(arrow_table(rows))


def make_sightings_df(spark, rows):
    return flatten(make_raw_df(spark, rows))


def write_tables(folder, **rows):
    """Write all source tables to ``folder``. Tables omitted from ``rows`` are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            arrow_table(rows.get(table_name, []), table_name),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def _normalize_value(value):
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return float(f"{value:.11g}") if isinstance(value, float) else value


def to_multiset(rows):
    """Convert a DataFrame or plain tuples to a multiset of rows with UTC timestamps and rounded floats."""
    return Counter(
        map(
            _normalize_value,
            rows.toArrow().to_pylist() if hasattr(rows, "toArrow") else rows,
        )
    )


def duckdb_query(data_dir, query):
    """Run a DuckDB query on the source tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        result = connection.sql(query)
        return result.columns, result.fetchall()


def run_reference_query(data_dir, query_name, columns="*"):
    """Run one of the library's DuckDB reference queries and return its rows as dictionaries."""
    column_names, rows = duckdb_query(
        data_dir, f"SELECT {columns} FROM ({load_queries()[query_name]})"
    )
    return [dict(zip(column_names, row)) for row in rows]


def assert_matches_duckdb(result, data_dir, query):
    columns, rows = duckdb_query(data_dir, query)
    assert result.columns == columns
    actual = to_multiset(result)
    expected = to_multiset(rows)
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])


def executed_plan(df):
    """Return the physical plan as a string. After an action on ``df``, this is the final adaptive plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def digest(value):
    """Return a SHA-256 hex digest of ``value``, for use as test data that compresses poorly."""
    return sha256(repr(value).encode()).hexdigest()


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with metrics for the stages run inside the block."""
    sc = spark.sparkContext
    job_tag = uuid4().hex
    stages = []
    sc.addJobTag(job_tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stages.extend(
        map(
            jvm_sc.statusStore().lastStageAttempt,
            {stage_id for job in jobs for stage_id in job.stageIds},
        )
    )
