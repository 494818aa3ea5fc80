"""Parsing of dirty numbers, dates and durations as native Column expressions.

Everything goes through ``try_cast`` so ANSI mode never aborts a job on a
dirty value, and numbers go through decimals rather than doubles: ``'nan'``
cast to a double is NaN, and ``NaN > 0`` is true.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from retailstar.functions.text import _col, strip_text

WIDE_DECIMAL = "decimal(38,10)"
MONEY = "decimal(10,2)"
PERCENT = "decimal(5,2)"

# Currency marks removed before parsing a price; no conversion is applied.
CURRENCY_MARKS = "$,₱"

# English month abbreviations, January first, for dates such as 'Apr 22, 2023'.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec"]

_ISO = r"^\d{4}-\d{2}-\d{2}([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$"
_MDY = r"^(\d{1,2})/(\d{1,2})/(\d{4})([ T](\d{1,2}:\d{2}(:\d{2})?))?$"
_MON = r"^([A-Za-z]{3})[A-Za-z]*\.? +(\d{1,2}), *(\d{4})$"
_DAYS = r"(?i)^(\d+) ?days?$"


def to_decimal(c) -> Column:
    """Exact number from text (surrounding white space ignored), or NULL when it is not a number."""
    return strip_text(c).try_cast(WIDE_DECIMAL)


def parse_money(c) -> Column:
    """Price text to an exact number after removing ``$``, ``,`` and ``₱``."""
    return to_decimal(F.translate(_col(c), CURRENCY_MARKS, ""))


def to_money(c) -> Column:
    """Round half-up to cents and store as ``decimal(10,2)``; overflow gives NULL."""
    return F.round(_col(c), 2).try_cast(MONEY)


def parse_discount(c) -> Column:
    """Discount percent: drop every ``%``, unparseable gives 0, clamp to 0..100."""
    n = F.coalesce(to_decimal(F.regexp_replace(_col(c), "%", "")), F.lit(0).cast(WIDE_DECIMAL))
    clamped = F.least(F.greatest(n, F.lit(0).cast(WIDE_DECIMAL)), F.lit(100).cast(WIDE_DECIMAL))
    return F.round(clamped, 2).cast(PERCENT)


def truncate_to_int(c) -> Column:
    """A number truncated toward zero as an int; NULL when not a number or too large."""
    return to_decimal(c).try_cast("int")


def parse_quantity_strict(c) -> Column:
    """Number truncated toward zero, else leading digits, else NULL.

    ``'4PC'`` and ``'4.9'`` give 4, ``'-3'`` gives -3 and ``'x4'`` gives NULL.
    """
    s = strip_text(c)
    lead = F.regexp_extract(s, r"^([0-9]+)", 1)
    return F.coalesce(truncate_to_int(s), F.when(lead != "", lead.try_cast("int")))


def parse_quantity_lenient(c) -> Column:
    """First run of digits anywhere, else 1: ``'-3'`` gives 3, ``'abc'`` gives 1."""
    digits = F.regexp_extract(F.coalesce(_col(c), F.lit("")), r"([0-9]+)", 1)
    return F.coalesce(F.when(digits != "", digits.try_cast("int")), F.lit(1))


def parse_delay(c) -> Column:
    """Delay in whole days, truncated toward zero; missing or not numeric gives 0."""
    return F.coalesce(truncate_to_int(c), F.lit(0))


def parse_availed_lenient(c) -> Column:
    """True when the text is a non-zero number (``'0.5'`` is true); else false."""
    return F.coalesce(to_decimal(c) != 0, F.lit(False))


def parse_availed_strict(c) -> Column:
    """True when the truncated number is non-zero (``'0.5'`` is false); else false."""
    return F.coalesce(truncate_to_int(c) != 0, F.lit(False))


def parse_timestamp(c) -> Column:
    """Lenient timestamp without zone; a date alone is midnight.

    Accepts ISO (date, or a time after a space or ``T``), then ``MM/DD/YYYY``
    (optionally with a time), then ``Mon D, YYYY``. Anything else, ``NaT``
    and impossible dates give NULL.
    """
    s = strip_text(c)
    iso = F.when(s.rlike(_ISO), s.try_cast("timestamp_ntz"))
    mdy_text = F.concat_ws(" ", F.concat_ws("-", F.regexp_extract(s, _MDY, 3),
                                            F.regexp_extract(s, _MDY, 1),
                                            F.regexp_extract(s, _MDY, 2)),
                           F.regexp_extract(s, _MDY, 5))
    mdy = F.when(s.rlike(_MDY), F.trim(mdy_text).try_cast("timestamp_ntz"))
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]),
                             F.lower(F.regexp_extract(s, _MON, 1)))
    mon_text = F.concat_ws("-", F.regexp_extract(s, _MON, 3), month.cast("string"),
                           F.regexp_extract(s, _MON, 2))
    mon = F.when(s.rlike(_MON) & (month > 0), mon_text.try_cast("timestamp_ntz"))
    return F.coalesce(iso, mdy, mon)


def parse_date(c) -> Column:
    """:func:`parse_timestamp` reduced to its calendar date."""
    return parse_timestamp(c).cast("date")


def bound_date(c, lo, hi) -> Column:
    """The value when ``lo <= c <= hi``, else NULL."""
    c = _col(c)
    return F.when(c.between(F.lit(lo), F.lit(hi)), c)


def iso_prefix_date(c) -> Column:
    """Date of the first ten characters when they form a valid ``YYYY-MM-DD``."""
    head = F.substring(_col(c), 1, 10)
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), head.try_cast("date"))


def add_days(ts, days) -> Column:
    """Timestamp plus a whole number of days, keeping the time of day; NULL outside the years 1 to 9999."""
    ts, days = _col(ts), _col(days)
    room = F.datediff(F.lit("9999-12-31").cast("date"), ts.cast("date"))
    back = F.datediff(F.lit("0001-01-01").cast("date"), ts.cast("date"))
    fits = days.between(back, room)
    return F.when(fits, ts + F.make_dt_interval(days=F.when(fits, days)))


def resolve_eta(eta, order_ts) -> Column:
    """Estimated arrival for the weekly loader.

    NULL when either input is NULL. Otherwise an ISO date of any year, else
    ``MM/DD/YYYY`` with a year in 2000..2030, else ``N day(s)`` added to the
    order time, else NULL.
    """
    s = strip_text(eta)
    ts = _col(order_ts)
    iso = F.when(s.rlike(_ISO), s.try_cast("timestamp_ntz"))
    year = F.regexp_extract(s, _MDY, 3).try_cast("int")
    mdy = F.when(s.rlike(_MDY) & year.between(2000, 2030), parse_timestamp(s))
    n = F.regexp_extract(s, _DAYS, 1)
    rel = F.when(s.rlike(_DAYS), add_days(ts, n.try_cast("int")))
    return F.when(_col(eta).isNotNull() & ts.isNotNull(), F.coalesce(iso, mdy, rel))


def date_key(c) -> Column:
    """Integer ``YYYYMMDD`` of a date or timestamp; NULL stays NULL."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def date_key_in(c, start: dt.date, end: dt.date) -> Column:
    """:func:`date_key`, or NULL when the date lies outside ``start..end``."""
    d = _col(c).cast("date")
    return F.when(d.between(F.lit(start), F.lit(end)), date_key(d))


def campaign_amounts(total, pct, availed) -> tuple[Column, Column, Column]:
    """Gross, discount and net of an attributed order, each rounded to cents.

    The discount is ``total * pct / 100`` when the offer was availed and the
    percentage is known, else 0; net is the total minus the unrounded discount.
    """
    total = _col(total)
    raw_discount = F.when(_col(availed) & _col(pct).isNotNull(),
                          total * _col(pct) * F.lit(0.01).cast("decimal(3,2)")) \
        .otherwise(F.lit(0).cast("decimal(3,2)"))
    return to_money(total), to_money(raw_discount), to_money(total - raw_discount)
