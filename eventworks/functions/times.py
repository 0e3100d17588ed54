"""UTC timestamp arithmetic on epoch microseconds, and parsing of window durations such as ``5m``."""

from __future__ import annotations

import re
from time import time_ns

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    regexp_extract,
    substring,
    timestamp_micros,
    translate,
    try_multiply,
    try_to_timestamp,
    unix_micros,
    when,
)

from eventworks.functions.columns import ColumnOrName, as_column, floor_div

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# A window duration is an integer followed by one of these units.
DURATION_UNITS = {"s": SECOND, "m": MINUTE, "h": HOUR}
DURATION_PATTERN = "([0-9]+)([smh])"

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_CLOCK_PATTERN = r"\d\d:\d\d:\d\d"


def parse_duration(text: str) -> int:
    """Parse a duration such as ``30s``, ``10m`` or ``2h`` into microseconds."""
    match = re.fullmatch(DURATION_PATTERN, text)
    if not match or int(match[1]) == 0:
        raise ValueError(
            f"a duration is a positive whole number followed by s, m or h, not {text!r}"
        )
    return int(match[1]) * DURATION_UNITS[match[2]]


def duration_micros(text: Column) -> Column:
    """Column equivalent of `parse_duration` that returns null for invalid durations."""
    amount = regexp_extract(text, rf"\A{DURATION_PATTERN}\z", 1).try_cast("bigint")
    unit_micros = coalesce(
        *(
            when(text.endswith(suffix), micros)
            for suffix, micros in DURATION_UNITS.items()
        )
    )
    return when(amount > 0, try_multiply(amount, unit_micros))


def now_micros() -> int:
    return time_ns() // 1_000


def add_micros(timestamp: ColumnOrName, micros: Column | int) -> Column:
    return timestamp_micros(unix_micros(timestamp) + micros)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return unix_micros(end) - unix_micros(start)


def window_start(timestamp: ColumnOrName, window_micros: Column | int) -> Column:
    """Return the start of the half-open, epoch-aligned tumbling window that contains the timestamp."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(window_micros)))


def window_index(timestamp: ColumnOrName, window_micros: Column | int) -> Column:
    """Return the index of the tumbling window that contains the timestamp, counting from zero at the epoch."""
    return floor_div(unix_micros(timestamp), window_micros)


def utc_day(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(window_index(timestamp, DAY).cast("int"))


def format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp like ``2024-12-30 08:15:02.117``, truncated to milliseconds."""
    micros = unix_micros(timestamp)

    def format_part(unit: int, modulus: int, width: int) -> Column:
        return lpad(floor(pmod(micros, lit(modulus)) / unit).cast("string"), width, "0")

    hms = concat_ws(
        ":",
        format_part(HOUR, DAY, 2),
        format_part(MINUTE, HOUR, 2),
        format_part(SECOND, MINUTE, 2),
    )
    return concat(
        utc_day(timestamp).cast("string"),
        lit(" "),
        hms,
        lit("."),
        format_part(MILLISECOND, SECOND, 3),
    )


def parse_utc_timestamp(text: ColumnOrName) -> Column:
    """Read exactly ``2024-12-20 08:15:02.117`` or ``2024-12-20T08:15:02Z``; null for other or impossible times."""
    text = as_column(text)
    return when(
        text.rlike(rf"\A{_DATE_PATTERN} {_CLOCK_PATTERN}\.\d\d\d\z"),
        try_to_timestamp(concat(text, lit("Z")), lit("yyyy-MM-dd HH:mm:ss.SSSX")),
    ).when(
        text.rlike(rf"\A{_DATE_PATTERN}T{_CLOCK_PATTERN}Z\z"),
        try_to_timestamp(text, lit("yyyy-MM-dd'T'HH:mm:ssX")),
    )


def format_compact_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp like ``20240205T105000Z``, which is safe to use in file names."""
    return concat(
        translate(substring(format_utc_timestamp(timestamp), 1, 19), " -:", "T"),
        lit("Z"),
    )


def parse_compact_timestamp(text: Column) -> Column:
    return try_to_timestamp(text, lit("yyyyMMdd'T'HHmmssX"))
