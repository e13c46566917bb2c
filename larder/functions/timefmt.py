"""Timestamp parsing and calendar parts, without time zones.

Source timestamps are text ``YYYY-MM-DD HH:MM:SS`` with an optional fraction of up to six
digits. They are parsed to ``timestamp_ntz`` so that no session zone can shift them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted text form of a source timestamp.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"

# Upper bound of an open validity interval in versioned dimensions.
OPEN_END = "2099-12-31 00:00:00"


def open_end() -> Column:
    return F.lit(OPEN_END).cast("timestamp_ntz")


def parse_ts(text: Column | str) -> Column:
    """Strictly parse source timestamp text; anything else (or an impossible date) is null."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def to_second(ts: Column | str) -> Column:
    """Drop the fraction of a ``timestamp_ntz``; stays zone-free (``date_trunc`` would not)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "yyyy-MM-dd HH:mm:ss").try_cast("timestamp_ntz")


def format_ts(ts: Column | str, with_fraction: bool = False) -> Column:
    """Print a timestamp as ``YYYY-MM-DD HH:MM:SS``; with ``with_fraction`` keep microseconds when present."""
    c = F.col(ts) if isinstance(ts, str) else ts
    base = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if not with_fraction:
        return base
    micros = F.date_format(c, "SSSSSS")
    return F.when(micros == F.lit("000000"), base).otherwise(F.concat(base, F.lit("."), micros))


def month_start(ts: Column | str) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(c), "month")


def minutes_between(start: Column, end: Column) -> Column:
    """Exact minutes (double) from ``start`` to ``end``, both ``timestamp_ntz``."""
    seconds = F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))
    return seconds.cast("double") / F.lit(60_000_000.0)
