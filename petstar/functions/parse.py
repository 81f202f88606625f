"""Tolerant text -> typed parsing for raw sale rows.

Every parser maps bad text to NULL instead of failing, and gives the same result
whether ``spark.sql.ansi.enabled`` is on or off: the text is validated by a regular
expression first and only then cast with ``try_cast`` or built with ``make_date``,
so no cast ever sees text it could reject.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# ``\z`` is the very end; ``$`` would also match before a last line break.
# Integer text: optional end spaces, optional sign, digits, optionally a dot and
# digits that are dropped (truncation toward zero).
_INT_PATTERN = r"^ *([+-]?\d+)(?:\.\d*)? *\z"
# Decimal or exponent number, or NaN / Infinity, after commas became dots.
_DOUBLE_PATTERN = r"^ *([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|[+-]?(?i:nan|inf|infinity)) *\z"
# Date text: month/day/4-digit year, one or two digits for month and day, no spaces.
_DATE_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: ColumnOrName) -> Column:
    """Drop spaces at both ends; tabs, line breaks, case and Unicode stay."""
    return F.trim(_col(c))


def parse_int(c: ColumnOrName) -> Column:
    """Integer text to int; a dot-and-digits tail is dropped, anything else is NULL.

    Values outside the 32-bit range are NULL.
    """
    digits = F.regexp_extract(_col(c), _INT_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("int"))


def parse_double(c: ColumnOrName) -> Column:
    """Number text to double; every comma is read as a decimal dot.

    So ``'12,5'`` is 12.5 but ``'1,234.5'`` (two dots after the swap) is NULL.
    """
    dotted = F.regexp_replace(_col(c), ",", ".")
    number = F.regexp_extract(dotted, _DOUBLE_PATTERN, 1)
    return F.when(number != "", number.try_cast("double"))


def parse_date(c: ColumnOrName) -> Column:
    """``M/d/yyyy`` text to date; impossible dates (``2/30/2021``) are NULL.

    Built from the three numbers with ``make_date`` after checking the day exists,
    which avoids the datetime parser and its ANSI and legacy-policy failures.
    """
    text = _col(c)
    month = F.regexp_extract(text, _DATE_PATTERN, 1).try_cast("int")
    day = F.regexp_extract(text, _DATE_PATTERN, 2).try_cast("int")
    year = F.regexp_extract(text, _DATE_PATTERN, 3).try_cast("int")
    month_ok = month.between(1, 12) & (year >= 1)
    last_day = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(
        month_ok,
        F.when(day.between(F.lit(1), last_day), F.make_date(year, month, day)),
    )


def is_bad(raw: ColumnOrName, parsed: Column) -> Column:
    """True when the raw text is present but did not parse."""
    return _col(raw).isNotNull() & parsed.isNull()
