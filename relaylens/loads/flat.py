"""Full refresh, incremental load and backfill of the flat event table from raw rows."""

from datetime import date
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr

from relaylens.settings import DEFAULTS, Settings
from relaylens.sources.flatten import flatten
from relaylens.sources.parsed import reconcile_days
from relaylens.storage.files import Folder
from relaylens.storage.partitioned import PartitionedTable
from relaylens.storage.scratch import materialize

_EPOCH_DATE = date(1970, 1, 1)


class Strategy(StrEnum):
    """Write mode for incremental loads. Appending duplicates the boundary day's rows."""

    REPLACE_DAYS = "replace_days"
    APPEND = "append"


class _LoadJournal:
    """Track each load's start date and completion status using marker files."""

    def __init__(self, table: PartitionedTable) -> None:
        table.create()
        self._folder = Folder(table.spark, f"{table.path}/_loads")
        markers = self._folder.names()
        self.finished_loads = sum(name.endswith(".done") for name in markers)
        self._load = f"{self.finished_loads:08d}"
        prefix = f"{self._load}.from-"
        start_dates = [
            date.fromisoformat(n.removeprefix(prefix))
            for n in markers
            if n.startswith(prefix)
        ]
        self.unfinished_since = min(start_dates, default=None)

    def begin(self, since: date) -> None:
        self._folder.mark(f"{self._load}.from-{since.isoformat()}")

    def finish(self) -> None:
        self._folder.mark(f"{self._load}.done")


def full_refresh(
    table: PartitionedTable, raw: DataFrame, settings: Settings = DEFAULTS
) -> None:
    """Overwrite the table with the raw rows from the last ``settings.full_refresh_days`` days."""
    since = settings.days_ago(settings.full_refresh_days)
    journal = _LoadJournal(table)
    journal.begin(since)
    table.replace_all(raw.filter(col("ingestion_date") >= since), flatten)
    journal.finish()


def get_latest_ingestion_date(table: PartitionedTable) -> date | None:
    """Return the date of the latest non-empty partition, using directory names to avoid a table scan."""
    days = sorted(
        (date.fromisoformat(day) for day in table.stored_partitions() if day),
        reverse=True,
    )
    return next((day for day in days if not table.read([day]).isEmpty()), None)


def was_loaded(table: PartitionedTable) -> bool:
    """Return whether any load has completed (even an empty one) or the table already contains rows."""
    return (
        _LoadJournal(table).finished_loads > 0
        or get_latest_ingestion_date(table) is not None
    )


def load_incremental(
    table: PartitionedTable,
    raw: DataFrame,
    strategy: Strategy | str = Strategy.REPLACE_DAYS,
) -> date:
    """Load raw rows from the latest stored ingestion date onward, and return that date.

    The latest partition is reloaded because it was probably incomplete. Late-arriving rows in
    older source partitions are missed; use :func:`backfill` to load them.

    Partitions are committed one at a time. A failed load may have committed a later partition but
    not an earlier one, so the next load restarts from the same date. That retry overwrites its
    partitions regardless of ``strategy``, since it cannot tell which were already committed.
    """
    is_append = Strategy(strategy) is Strategy.APPEND
    journal = _LoadJournal(table)
    write = (
        table.append
        if is_append and not journal.unfinished_since
        else table.replace_partitions
    )
    since = journal.unfinished_since or get_latest_ingestion_date(table) or _EPOCH_DATE
    journal.begin(since)
    write(raw.filter(col("ingestion_date") >= since), flatten)
    journal.finish()
    return since


def backfill(table: PartitionedTable, raw: DataFrame) -> DataFrame:
    """Reload only the partitions whose row counts differ from the source.

    Returns ``rows_before``, ``rows_after`` and ``rewritten`` for each day of the backfilled table.
    The comparison reads only the ingestion dates.
    """
    counts = materialize(reconcile_days(table, raw))
    mismatches = counts.filter("stored_rows != source_rows").collect()
    if reload_dates := [row.ingestion_date for row in mismatches if row.source_rows]:
        table.replace_partitions(
            raw.filter(col("ingestion_date").isin(reload_dates)), flatten
        )
    for row in mismatches:
        if not row.source_rows:
            table.empty_partition(row.ingestion_date)
    counts_after = (
        table.read().groupBy("ingestion_date").agg(count("*").alias("rows_after"))
    )
    return counts_after.join(counts, "ingestion_date").selectExpr(
        "ingestion_date",
        "stored_rows AS rows_before",
        "rows_after",
        "stored_rows != rows_after AS rewritten",
    )


def summarize_table(table: PartitionedTable) -> DataFrame:
    """Count rows, distinct ids and payload characters per ingestion date and kind."""
    return (
        table.read()
        .groupBy("ingestion_date", "kind")
        .agg(
            count("*").alias("row_count"),
            count_distinct("id").alias("distinct_ids"),
            expr("sum(coalesce(length(raw_payload), 0))").alias("payload_chars"),
        )
    )
