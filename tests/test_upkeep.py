"""Test ingestion and table maintenance, with failures injected at each type of step."""

from contextlib import contextmanager
from datetime import date
from itertools import count

import pyarrow.parquet as pq
import pytest

from relaylens import flatten
from relaylens.loads.landing import land, summarize_ingestion_days, source_table
from relaylens.sources.listing import read_arrived_since
from relaylens.sources.parsed import flat_table
from relaylens.storage.files import Folder
from tests.helpers import to_multiset, january, make_raw_df, sighting

COMPACTION_CUTOFF_DATE = date(2024, 1, 10)


@contextmanager
def stopping(method, call):
    """Inject an InterruptedError before call number `call` of a Folder method and expect the block to raise it."""
    original_method = getattr(Folder, method)
    call_counter = count(1)

    def fail_on_nth_call(*args):
        if next(call_counter) == call:
            raise InterruptedError
        original_method(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, method, fail_on_nth_call)
        yield


def get_data_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in folder.glob("ingestion_date=*/*.parquet")
    }


def create_fragmented_table(spark, folder):
    table = flat_table(spark, str(folder))
    for kind in (7, 1):
        rows = [sighting(f"{kind}-{day}", kind, filed=day) for day in (9, 10, 10, None)]
        table.append(
            make_raw_df(spark, rows + [sighting("alone", filed=20 + kind)]), flatten
        )
    return table


def get_rows_outside_cutoff(table):
    return to_multiset(table.read().filter("(day(ingestion_date) < 10) IS NOT TRUE"))


@pytest.mark.parametrize(
    "method, call, lands_anew", [("mark", 1, True), ("move", 2, False)]
)
def test_interrupted_delivery_is_ingested_exactly_once(
    spark, tmp_path, method, call, lands_anew
):
    table = source_table(spark, str(tmp_path / "raw"))
    raw_df = make_raw_df(
        spark, [sighting("a", filed=5), sighting("a", filed=5), (None, None, None)]
    )
    assert land(table, "first", raw_df)
    initial_mtimes = get_data_file_mtimes(tmp_path / "raw")
    with stopping(method, call):
        land(table, "a/b c.d", raw_df)
    assert [land(table, "a/b c.d", raw_df) for _ in range(2)] == [lands_anew, False]
    assert (
        to_multiset(table.read()) == to_multiset(raw_df) + to_multiset(raw_df)
        and initial_mtimes.items() < get_data_file_mtimes(tmp_path / "raw").items()
    )


def test_lookback_reads_backfilled_and_null_date_files_and_skips_old_files(
    spark, tmp_path
):
    table = source_table(spark, str(tmp_path / "raw"))
    lookback_start = date(2024, 1, 27)
    land(
        table,
        "old",
        make_raw_df(spark, [sighting("a", filed=5), sighting("b", filed=6)]),
    )
    land(
        table,
        "late",
        make_raw_df(
            spark, [("x", january(27, 0), date(2024, 1, 5)), (None, january(28), None)]
        ),
    )
    assert len(read_arrived_since(spark, table.path, lookback_start).inputFiles()) == 2
    summary_df = summarize_ingestion_days(table, lookback_start).selectExpr(
        "day(ingestion_date)", "row_count", "lookback_rows"
    )
    assert to_multiset(summary_df) == to_multiset([(5, 2, 1), (6, 1, 0), (None, 1, 1)])
