"""Column expressions used across operators. All stay JVM-side (no UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INVOICE_TS_FORMAT = "yyyy-MM-dd HH:mm:ss"
INVOICE_TS_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def parse_invoice_ts(col: Column | str) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` text to a timestamp without time zone.

    Any other text, empty text or null gives null instead of an error. The
    shape is checked with a regular expression and the value converted by a
    cast, which is several times faster than a pattern-based parser; the cast
    returns null for impossible dates such as 2023-02-30. No time zone is
    involved, so no local clock change can shift a value.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(INVOICE_TS_PATTERN), c.try_cast("timestamp_ntz"))


def floor_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from `start` to `end` (floored, like a timedelta's days)."""
    return F.floor(seconds_between(start, end) / F.lit(86400)).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from `start` to `end`; on timestamps without time zone no clock shift applies."""
    return F.timestamp_diff("SECOND", start, end)


def fractional_days(start: Column, end: Column) -> Column:
    return seconds_between(start, end).cast("double") / F.lit(86400.0)


def norm_code(col: Column | str) -> Column:
    """Product code key: trimmed and upper-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def scoped_key(scope: Column, name: Column) -> Column:
    """One text key for a name within a scope, e.g. a product within an upload.

    Operators that work per product then work per product and scope. The scope is in hexadecimal, so that
    `norm_code` leaves the key as it is.
    """
    return F.concat(F.hex(F.encode(scope, "UTF-8")), F.lit(":"), name)


def key_scope(key: Column) -> Column:
    return F.decode(F.unhex(F.substring_index(key, ":", 1)), "UTF-8")


def scoped_name(key: Column) -> Column:
    return F.substring(key, F.instr(key, ":") + 1, F.length(key))


def display_name(description: Column, code: Column) -> Column:
    """Title-cased product name, or `Product <code>` when there is none."""
    return F.coalesce(F.initcap(description), F.concat(F.lit("Product "), code))


def clamp(col: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(col, F.lit(low)), F.lit(high))


def safe_div(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """num/den, `default` when den is 0 or null (ANSI mode raises on /0)."""
    out = F.when(den != 0, num / den)
    return out.otherwise(F.lit(default)) if default is not None else out


def pct(num: Column, den: Column, default: float | None = 0.0) -> Column:
    return safe_div(num * F.lit(100.0), den, default)


def month_text(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM")


def weekday_mon0(ts: Column) -> Column:
    """Day of week, Monday 0 .. Sunday 6."""
    return F.weekday(ts)


def ntz_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a timestamp without time zone (exact, no clock shift)."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)
