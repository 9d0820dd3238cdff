"""Column expressions shared by the operators.

They pin down the arithmetic rules the results depend on: rounding halves
to even, fractional day differences at microsecond precision, money summed
as exact decimals, NULL-aware distinct counts and divisions that give NULL
instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000.0

# Money is summed as a decimal wide enough for any realistic total, so the
# result is exact to the cent and independent of partitioning.
MONEY_SUM_TYPE = "decimal(28,2)"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, digits: int = 0) -> Column:
    """Round to ``digits`` decimals, sending exact halves to the even digit."""
    return F.bround(col_(c).cast("double"), digits)


def micros_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in whole microseconds (NULL if either is NULL).

    Zone-less timestamps are subtracted as wall-clock values, giving a
    day-time interval whose fields are summed; no session time zone is
    involved, so a daylight-saving change never adds or drops an hour.
    """
    iv = col_(end) - col_(start)
    return (
        F.extract(F.lit("DAY"), iv).cast("long") * F.lit(86_400_000_000)
        + F.extract(F.lit("HOUR"), iv).cast("long") * F.lit(3_600_000_000)
        + F.extract(F.lit("MINUTE"), iv).cast("long") * F.lit(60_000_000)
        + (F.extract(F.lit("SECOND"), iv) * F.lit(1_000_000)).cast("long")
    )


def days_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in fractional days: 180.5 days is more than 180."""
    return micros_between(start, end) / F.lit(MICROS_PER_DAY)


def money(c: str | Column) -> Column:
    """A money value as an exact decimal (doubles holding cents convert exactly)."""
    return col_(c).cast(MONEY_SUM_TYPE)


def money_sum(c: str | Column) -> Column:
    """Exact sum of money values, NULLs skipped, 0 when there are none."""
    return F.coalesce(F.sum(money(c)), F.lit(0).cast(MONEY_SUM_TYPE))


def count_distinct_with_null(c: str | Column) -> Column:
    """Distinct values, where NULL, if present, counts as one more value."""
    c = col_(c)
    return F.count_distinct(c) + F.max(F.when(c.isNull(), 1).otherwise(0))


def safe_div(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def pct(n: Column, total: Column, digits: int) -> Column:
    """``round(n / total * 100, digits)``, halves to even; NULL on a zero total."""
    return round_half_even(safe_div(n, total) * F.lit(100.0), digits)


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal from a ``datetime``, ``date`` or text.

    Built from text so that neither the Python process's nor the session's
    time zone shifts it.
    """
    if hasattr(value, "isoformat"):
        text = value.isoformat(sep=" ") if hasattr(value, "hour") else value.isoformat()
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def first_of_month(ts: str | Column) -> Column:
    """The first day of the timestamp's month, as a date."""
    return F.trunc(col_(ts).cast("date"), "month")


def months_between_starts(start_month: str | Column, end_month: str | Column) -> Column:
    """Whole calendar months from one month start to another (31 Jan to 1 Feb is 1)."""
    s, e = col_(start_month), col_(end_month)
    return ((F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))).cast("int")


def month_label(month: str | Column) -> Column:
    """English three-letter month, a space and the year, e.g. ``Jan 2017``."""
    return F.date_format(col_(month), "MMM yyyy")


def is_true(c: str | Column) -> Column:
    """TRUE only for TRUE: NULL and FALSE both give FALSE."""
    return F.coalesce(col_(c), F.lit(False))
