"""Parsing of raw text fields into typed values, as pure Spark SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sale date is a 4-digit year, a 1- or 2-digit month and a 1- or 2-digit day
# joined by '-'; the whole text must have this shape and name a real date.
DATE_SHAPE = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# Boolean words accepted for the discount flag, compared in any letter case.
TRUE_WORD = "true"
FALSE_WORD = "false"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(text: Column | str) -> Column:
    """Calendar date of a year-month-day text, or null when it is not one."""
    text = _col(text)
    return F.when(text.rlike(DATE_SHAPE), text.try_cast("date"))


def parse_boolean(text: Column | str) -> Column:
    """True/false for the words 'true'/'false' in any letter case, else null."""
    lowered = F.lower(_col(text))
    return F.when(lowered == TRUE_WORD, F.lit(True)).when(lowered == FALSE_WORD, F.lit(False))


def is_boolean_word(text: Column | str) -> Column:
    """Whether a non-null text is one of the two boolean words (null stays null)."""
    return F.lower(_col(text)).isin(TRUE_WORD, FALSE_WORD)


def full_match(text: Column | str, body: str) -> Column:
    """Whether the whole text matches ``body`` (Java regex syntax); null fails.

    The match is anchored at both ends and tolerates exactly one trailing
    line feed, the way a start-anchored match ending in ``$`` behaves on
    Python strings.
    """
    pattern = r"\A(?:" + body + r")\n?\z"
    return F.coalesce(_col(text).rlike(pattern), F.lit(False))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator, null when either is null or the denominator is 0."""
    return F.try_divide(_col(numerator), _col(denominator))
