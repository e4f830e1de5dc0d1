"""Column expressions for typing, rates and display.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. ANSI mode is assumed: divisions and casts use the ``try_``
forms wherever a bad value must give NULL instead of failing the query.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text of a decimal number: optional sign, digits, optional fraction and exponent.
NUMERIC_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Calendar date text, as the API writes it.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_numeric_text(c: str | Column) -> Column:
    """True when the text is a decimal number (a JSON number decodes to such text)."""
    return _col(c).rlike(NUMERIC_TEXT)


def count_from_text(c: str | Column) -> Column:
    """Count metric: numeric text rounded half away from zero to a long.

    Whole numbers are cast as they are. Text with a fraction is rounded by its
    first decimal, so no digit further on can tip it; only text with an
    exponent goes through a decimal, of 18 places. Text that is not a number,
    or too large for a long, gives NULL.
    """
    c = _col(c)
    whole = F.regexp_extract(c, r"^[+-]?[0-9]+", 0).try_cast("decimal(38,0)")
    away = F.when(c.rlike(r"^[+-]?[0-9]+\.[5-9]"), F.when(c.startswith("-"), -1).otherwise(1)).otherwise(0)
    rounded = F.when(c.rlike("[eE]"), F.round(c.try_cast("decimal(38,18)"), 0)).otherwise(whole + away)
    return F.when(is_numeric_text(c), F.coalesce(c.try_cast("bigint"), rounded.try_cast("bigint")))


def double_from_text(c: str | Column) -> Column:
    """Double metric from numeric text; anything else gives NULL."""
    c = _col(c)
    return F.when(is_numeric_text(c), c.try_cast("double"))


def parse_iso_date(c: str | Column) -> Column:
    """``yyyy-MM-dd`` text to a date; malformed or impossible dates give NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def lenient_numeric(c: str | Column) -> Column:
    """Number from any value, with unparseable text and NaN turned into NULL."""
    c = _col(c).cast("string")
    return F.when(is_numeric_text(c), F.nanvl(c.try_cast("double"), F.lit(None).cast("double")))


def safe_divide(num: str | Column, den: str | Column) -> Column:
    """Division that is NULL when either side is NULL or the divisor is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def cents_to_dollars(cents: str | Column) -> Column:
    return _col(cents).cast("double") / F.lit(100.0)


def ctr(clicks: str | Column, impressions: str | Column) -> Column:
    """Clicks per impression, as a fraction."""
    return safe_divide(clicks, impressions)


def cpc_dollars(cost_cents: str | Column, clicks: str | Column) -> Column:
    """Dollars per click from cost in cents."""
    return safe_divide(cost_cents, clicks) / F.lit(100.0)


def cpm_dollars(cost_cents: str | Column, impressions: str | Column) -> Column:
    """Dollars per thousand impressions from cost in cents (x 1000 / 100 = x 10)."""
    return safe_divide(cost_cents, impressions) * F.lit(10.0)


def sum_or_zero(c: str | Column) -> Column:
    """Sum that is 0 instead of NULL when every value is NULL or there are no rows."""
    return F.coalesce(F.sum(_col(c)), F.lit(0))


def format_count(c: str | Column) -> Column:
    """Thousands separators, no decimals, ties to even; integers are formatted exactly."""
    return F.format_number(_col(c), 0)


def format_money(c: str | Column) -> Column:
    """Thousands separators, exactly two decimals, ties to even."""
    return F.format_number(_col(c).cast("double"), 2)


def epoch_millis(c: str | Column) -> Column:
    """Epoch milliseconds to a timestamp."""
    return F.timestamp_millis(_col(c))


def lookback_bounds(as_of: dt.date, days_back: int = 30) -> tuple[dt.date, dt.date]:
    """The pull window: ``as_of - days_back`` to ``as_of``, both inclusive."""
    return as_of - dt.timedelta(days=days_back), as_of


def lookback_columns(as_of: str | Column, days_back: int = 30) -> tuple[Column, Column]:
    """The pull window as ISO text columns, for building request variables."""
    end = _col(as_of).cast("date")
    return (
        F.date_format(F.date_sub(end, days_back), "yyyy-MM-dd"),
        F.date_format(end, "yyyy-MM-dd"),
    )


def month_start(c: str | Column) -> Column:
    return F.trunc(_col(c), "month")


def week_start_monday(c: str | Column) -> Column:
    """The Monday on or before the date."""
    return F.date_trunc("week", _col(c)).cast("date")
