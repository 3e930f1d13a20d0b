"""Column builders for register lines.

Each function returns a ``Column`` built from Spark's native functions, so the
work stays inside whole-stage code generation and needs no Python on executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Six runs of digits (year, month, day, hour, minute, second) separated by any
# non-digit text, e.g. "2016-05-11 08:00:00", "2016/05/11 08:00:00",
# "2016-05-11T08:00:00".  A bare date or junk has fewer runs and does not match.
_SIX_FIELDS = r"^\D*(\d+)\D+(\d+)\D+(\d+)\D+(\d+)\D+(\d+)\D+(\d+)\D*$"
# The usual form with hour 00-23, minute and second 00-59.
_STANDARD = r"^\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_trans_date(text: str | Column = "datetime") -> Column:
    """Register time text to TIMESTAMP_NTZ, or null when it is not a valid time.

    The text must hold exactly six numeric fields in year, month, day, hour,
    minute, second order, separated by anything that is not a digit.  Impossible
    dates (Feb 30, month 0) and times (hour 24, second 60) give null.  No time
    zone is applied, so a wall-clock time inside a daylight-saving gap is kept.
    """
    text = _col(text)
    parts = [F.regexp_extract(text, _SIX_FIELDS, i) for i in range(1, 7)]
    ints = [F.when(p != "", p.try_cast("int")) for p in parts]
    valid_clock = (ints[3] <= 23) & (ints[4] <= 59) & (ints[5] <= 59)
    general = F.when(valid_clock, F.try_make_timestamp_ntz(*ints))
    # Most lines are already "YYYY-MM-DD HH:MM:SS" with a valid clock; one cast
    # (which still rejects impossible dates) is much cheaper than six extractions.
    standard = text.rlike(_STANDARD)
    return F.when(standard, text.try_cast("timestamp_ntz")).otherwise(general)


def is_item_sale(
    trans_type: str | Column = "trans_type",
    total: str | Column = "total",
    item_code: str = "I",
    low: float = 0,
    high: float = 100,
) -> Column:
    """The item-sale rule: an item line with ``low < total < high``, both strict.

    SQL three-valued logic: null when a needed value is null and the other
    parts do not already decide the answer; the type code is case-sensitive.
    """
    trans_type, total = _col(trans_type), _col(total)
    return (trans_type == F.lit(item_code)) & (total > F.lit(low)) & (total < F.lit(high))


def item_key(description: str | Column = "description") -> Column:
    """Product key: the description lower-cased, nothing else changed."""
    return F.lower(_col(description))


def calendar_date(ts: str | Column = "trans_date") -> Column:
    """Calendar day of a timestamp (no time zone shift for TIMESTAMP_NTZ)."""
    return F.to_date(_col(ts))


def matches_pattern(text: str | Column, pattern: str) -> Column:
    """Unanchored regular-expression search in lower-cased text; null text is false."""
    return F.coalesce(F.lower(_col(text)).rlike(pattern), F.lit(False))


def dollar_label(amount: str | Column) -> Column:
    """'$' and the amount with two decimals and thousands commas, e.g. '$1,234.50'."""
    amount = _col(amount)
    sign = F.when(amount < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, F.lit("$"), F.format_number(F.abs(amount), 2))
