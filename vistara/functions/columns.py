"""Column expressions: dates, trailing windows, patterns and time parsing."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone-less time text accepted in message logs: 'yyyy-mm-dd hh:mm:ss[.fff]'
# or 'yyyy-mm-ddThh:mm:ss[.fff]Z' (the trailing Z is ignored).
ZONELESS_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?"
    r"|T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z)$"
)


def as_of_date(as_of: dt.date | str | None) -> Column:
    """The reference date as a DATE column; today when not given."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def day_floor(day: dt.date | str) -> Column:
    """A fixed cut-off date as a DATE literal."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return F.lit(day)


def window_start(as_of: dt.date | str | None, days: int) -> Column:
    """First date of a trailing window: the reference date minus ``days``."""
    return F.date_sub(as_of_date(as_of), days)


def month_end(col: Column) -> Column:
    """Last day of the month of a date or timestamp."""
    return F.last_day(col)


def like_any(col: Column, patterns: Iterable[str]) -> Column:
    """True when ``col`` is LIKE any of the SQL patterns (% any run, _ one character).

    Patterns are passed as literals, never spliced into SQL text, so quotes
    and non-ASCII letters need no escaping.
    """
    tests = [col.like(p) for p in patterns]
    if not tests:
        return F.lit(False)
    return reduce(lambda a, b: a | b, tests)


def parse_zoneless_time(text: Column) -> Column:
    """Parse message time text to TIMESTAMP_NTZ; any other text becomes NULL.

    The value is read as wall-clock time, so the session time zone never
    shifts it and an epoch number is not mistaken for a time.
    """
    stripped = F.regexp_replace(text, "Z$", "")
    return F.when(text.rlike(ZONELESS_TIME_PATTERN), stripped.try_cast("timestamp_ntz"))
