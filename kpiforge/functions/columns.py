"""Column-level helpers shared by all operators.

All helpers return Spark ``Column`` expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading/trailing Unicode white space, the same set Python's str.strip removes
# for ordinary text (Spark's trim only removes the space character).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind; nulls stay null."""
    return F.regexp_replace(col(c), _EDGE_SPACE, "")


def nan_to_null(c: str | Column) -> Column:
    """Turn a floating NaN into NULL so it counts as missing everywhere."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def status_is(c: str | Column, value: str = "success") -> Column:
    """Status test: trimmed text equal to ``value`` ignoring case (null is false)."""
    return F.coalesce(F.lower(strip_ws(c)) == F.lit(value.lower()), F.lit(False))


def is_paid(c: str | Column = "payment_status") -> Column:
    return status_is(c, "success")


def is_completed(c: str | Column = "order_status") -> Column:
    return status_is(c, "completed")


def safe_div(num: str | Column, den: str | Column) -> Column:
    """Division that yields NULL for a zero or null divisor (ANSI-safe)."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def pct(num: str | Column, den: str | Column, digits: int = 2) -> Column:
    """100 * num / den rounded; NULL when den is 0 or null."""
    return F.round(safe_div(col(num) * F.lit(100.0), den), digits)


def day_name(c: str | Column) -> Column:
    """English full day name, e.g. 'Wednesday'."""
    return F.date_format(col(c), "EEEE")


def weekday_monday0(c: str | Column) -> Column:
    """0 for Monday through 6 for Sunday."""
    return F.weekday(col(c))


def ts_lit(value) -> Column:
    """A wall-clock timestamp literal (timestamp_ntz) that does not depend on any time zone."""
    return F.lit(str(value)).cast("timestamp_ntz")


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Whole elapsed days from start to end, floored (negative spans floor down).

    Computed on wall-clock fields (calendar days, then one less when the end's
    time of day is earlier), so the session time zone and its daylight-saving
    shifts never enter.
    """
    s, e = col(start), col(end)
    days = F.datediff(F.to_date(e), F.to_date(s))
    tod = "HH:mm:ss.SSSSSS"
    earlier = F.date_format(e, tod) < F.date_format(s, tod)
    return (days - F.when(earlier, F.lit(1)).otherwise(F.lit(0))).cast("int")


def null_cell_count(columns: list[str], dtypes: dict[str, str]) -> Column:
    """Number of null cells in a row across ``columns`` (NaN counts as null)."""
    parts = []
    for name in columns:
        c = F.col(f"`{name}`")
        missing = c.isNull()
        if dtypes.get(name) in ("double", "float"):
            missing = missing | F.isnan(c)
        parts.append(missing.cast("int"))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def first_day_of_month(c: str | Column) -> Column:
    return F.trunc(F.to_date(col(c)), "month")


def week_ending_sunday(c: str | Column) -> Column:
    """The Sunday closing the Monday-to-Sunday week that holds ``c``."""
    d = F.to_date(col(c))
    return F.next_day(F.date_sub(d, 1), "Sun")
