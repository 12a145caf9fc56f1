"""Column expressions that turn the shop's loosely typed text into typed values.

Everything here is a native Spark expression (regular expressions, ``try_*``
casts), so it stays inside whole-stage code generation and never fails a task
on a bad cell: unparseable input becomes null, or 0 where the caller asks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# Month-first slash dates with an optional time: 4/7/2026, 04/07/2026 13:05, 04/07/2026 13:05:09.
_US = r"^(\d{1,2})/(\d{1,2})/(\d{4})(?:\s+(\d{1,2}):(\d{2})(?::(\d{2}))?)?$"
# Month-name dates: Apr 07, 2026 (optional time).
_MON = r"^([A-Za-z]{3})[A-Za-z]*\.?\s+(\d{1,2}),?\s+(\d{4})(?:\s+(\d{1,2}):(\d{2})(?::(\d{2}))?)?$"
_MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def blank_to_null(c: Column) -> Column:
    """Trim text; empty text becomes null."""
    t = F.trim(c)
    return F.when(t == "", F.lit(None)).otherwise(t)


# The shape an ISO date-time must have once a trailing offset is removed: date, optional time, optional fraction.
_ISO_SHAPE = r"^\d{4}-\d{1,2}-\d{1,2}(?:[T ]\d{1,2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)?$"
_OFFSET = r"\s*(?:Z|[+-]\d{2}:?\d{2})$"


def parse_iso_ntz(c: Column) -> Column:
    """ISO text to a naive timestamp; a trailing ``Z`` or ``+06:00`` is dropped, not converted; else null.

    The shape is checked by one regular expression and the value parsed by
    Spark's own string-to-timestamp cast (``try_cast``: invalid dates are null).
    """
    t = F.regexp_replace(F.trim(c), _OFFSET, "")
    return F.when(t.rlike(_ISO_SHAPE), t.try_cast("timestamp_ntz"))


def parse_month_first_ntz(c: Column) -> Column:
    """Sheet dates: ISO, ``M/d/yyyy`` with optional ``H:mm[:ss]``, or ``MMM d, yyyy``; else null.

    Month-first and month-name text is rewritten to ISO order with regular
    expressions and then parsed by the same native cast as ISO text.
    """
    t = F.trim(c)
    us = F.when(t.rlike(_US), F.regexp_replace(t, r"^(\d{1,2})/(\d{1,2})/(\d{4})", "$3-$1-$2"))
    mon_no = F.array_position(F.array(*[F.lit(m) for m in _MONTHS]), F.lower(F.regexp_extract(t, _MON, 1)))

    def g(i: int) -> Column:
        return F.regexp_extract(t, _MON, i)

    clock = F.when(g(4) != "", F.concat(F.lit(" "), g(4), F.lit(":"), g(5), F.when(g(6) != "", F.concat(F.lit(":"), g(6))).otherwise(F.lit("")))).otherwise(F.lit(""))
    mon = F.when(t.rlike(_MON) & (mon_no > 0), F.concat(g(3), F.lit("-"), mon_no.cast("string"), F.lit("-"), g(2), clock))
    return F.coalesce(parse_iso_ntz(t), parse_iso_ntz(us), parse_iso_ntz(mon))


def money_or_zero(c: Column) -> Column:
    """Decimal text (trimmed) to decimal(18,2); anything that does not parse wholly is 0."""
    t = F.trim(c.cast("string"))
    v = F.when(t.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$"), t.try_cast(MONEY))
    return F.coalesce(v, F.lit(0).cast(MONEY))


def number_or_zero(c: Column) -> Column:
    """Numeric text to double; anything that does not parse wholly is 0."""
    t = F.trim(c.cast("string"))
    v = F.when(t.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$"), t.try_cast("double"))
    return F.coalesce(v, F.lit(0.0))


def week_start(d: Column) -> Column:
    """Monday on or before the date."""
    d = F.to_date(d)
    return F.date_sub(d, ((F.dayofweek(d) + 5) % 7).cast("int"))


def month_start(d: Column) -> Column:
    return F.trunc(F.to_date(d), "MM")


def whole_days_between(later: Column, earlier: Column) -> Column:
    """floor(seconds between two naive timestamps / 86400)."""
    micros = F.timestamp_diff("MICROSECOND", earlier, later)
    return F.floor(micros / F.lit(86_400_000_000)).cast("bigint")
