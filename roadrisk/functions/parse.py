"""Lenient typing of cleaned text: a value that does not parse becomes null.

Spark runs in ANSI mode, where a plain ``cast`` raises on bad input; every parser
here uses ``try_*`` forms plus a shape check, so one bad line never fails a job.
Each parser is Spark SQL text over a column expression (see
:mod:`roadrisk.functions.text` for why), wrapped as a Column by ``parse``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadrisk.functions.text import q

_TIME = "'^[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$'"

# The usual spellings, which need no further checks.
_FULL_TIME = r"r'^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z'"
_FULL_DATE = r"r'^[0-9]{4}-[0-9]{2}-[0-9]{2}\z'"
_PLAIN_NUMBER = r"r'^-?[0-9]{1,15}([.][0-9]{1,15})?\z'"


def _double_sql(e: str) -> str:
    """Text to a finite double; NaN, infinities, hexadecimal numbers and Java's ``d``/``f`` suffixes are refused."""
    d = f"try_cast({e} AS DOUBLE)"
    return (
        f"CASE WHEN {e} RLIKE {_PLAIN_NUMBER} THEN {d} "
        f"WHEN lower(right({e}, 1)) NOT IN ('d', 'f', 'n', 'y') AND NOT contains(lower({e}), 'x') AND NOT isnan({d}) "
        f"AND abs({d}) <= 1.7976931348623157E308 THEN {d} END"
    )


def id_sql(e: str) -> str:
    """Accident number: integer text, or numeric text (e.g. ``5.00023e+5``) with an integral value."""
    d = _double_sql(e)
    return f"coalesce(try_cast({e} AS BIGINT), CASE WHEN try_cast({d} AS BIGINT) = {d} THEN try_cast({d} AS BIGINT) END)"


def date_sql(e: str) -> str:
    """Calendar date written year-month-day with dashes; impossible dates give null."""
    return f"CASE WHEN {e} RLIKE {_FULL_DATE} THEN try_cast({e} AS DATE) ELSE try_to_date({e}, 'yyyy-M-d') END"


def time_sql(e: str) -> str:
    """Time of day ``H:m:s`` with hour 0-23, normalised to ``HH:mm:ss`` text."""
    h, m, s = (f"try_cast(split_part({e}, ':', {i}) AS INT)" for i in (1, 2, 3))
    return (
        f"CASE WHEN {e} RLIKE {_FULL_TIME} THEN {e} WHEN {e} RLIKE {_TIME} AND {h} <= 23 AND {m} <= 59 AND {s} <= 59 "
        f"THEN format_string('%02d:%02d:%02d', {h}, {m}, {s}) END"
    )


def decimal_sql(e: str) -> str:
    """Decimal number with a decimal comma or point."""
    return _double_sql(f"replace({e}, ',', '.')")


def count_sql(e: str) -> str:
    """Integer count; decimal text such as ``2.0`` is not an integer and gives null."""
    return f"try_cast({e} AS INT)"


def parse_id(name: str) -> Column:
    return F.expr(id_sql(q(name)))


def parse_date(name: str) -> Column:
    return F.expr(date_sql(q(name)))


def parse_time(name: str) -> Column:
    return F.expr(time_sql(q(name)))


def parse_decimal(name: str) -> Column:
    return F.expr(decimal_sql(q(name)))


def parse_count(name: str) -> Column:
    return F.expr(count_sql(q(name)))
