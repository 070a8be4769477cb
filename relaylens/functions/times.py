"""Timestamp and UTC date expressions that are independent of the session time zone."""

from datetime import date

# Date, T or a space, time and optional fractional seconds. Year 0 is invalid.
_LOCAL_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
_MAX_TIMESTAMP = "TIMESTAMP '9999-12-31 23:59:59.999999Z'"


def instant(text: str) -> str:
    """Parse an ISO timestamp ending in Z, an offset or no zone (assumed UTC); null for other input.

    Also returns null if the offset shifts the value outside years 1 to 9999, Python's supported range.
    """
    is_in_range = f"try_cast({text} AS TIMESTAMP) BETWEEN {utc_day_start(date.min)} AND {_MAX_TIMESTAMP}"
    return (
        rf"try_cast(CASE WHEN {text} RLIKE r'{_LOCAL_TIMESTAMP_PATTERN}Z\z' THEN {text}"
        rf" WHEN {text} RLIKE r'{_LOCAL_TIMESTAMP_PATTERN}[+-]\d\d:\d\d\z' AND {is_in_range} THEN {text}"
        rf" WHEN {text} RLIKE r'{_LOCAL_TIMESTAMP_PATTERN}\z' THEN concat({text}, 'Z') END AS TIMESTAMP)"
    )


def time_bucket(timestamp: str, bucket_seconds: int) -> str:
    """Return the index of the fixed-width bucket containing ``timestamp``, counted from the Unix epoch."""
    return f"floor(unix_seconds({timestamp}) / {bucket_seconds:d})"


def elapsed_intervals(start: str, end: str, interval_seconds: int) -> str:
    """Count the complete intervals from ``start`` to ``end``; null if ``end`` precedes ``start``."""
    elapsed_micros = f"unix_micros({end}) - unix_micros({start})"
    return f"if({start} <= {end}, ({elapsed_micros}) DIV {interval_seconds * 10**6:d}, NULL)"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of ``timestamp``."""
    return f"date_from_unix_date(CAST({time_bucket(timestamp, 86400)} AS INT))"


def utc_day_start(day: date) -> str:
    """Return a timestamp literal for midnight UTC on ``day``. Comparisons push down to the Parquet scan."""
    return f"TIMESTAMP '{day.isoformat()} 00:00:00Z'"
