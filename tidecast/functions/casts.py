"""Lenient casts of raw CSV text, as the load types its fields.

All rules are JVM expressions, so they stay inside whole-stage code generation
and never throw, whatever the session's ANSI setting: text that does not fit a
rule becomes null instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole or decimal number with an optional sign and at least one digit: "3", "+6", "-2.9", ".5", "5."
INT_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
# The same with an optional exponent: "1e2", "-3.5E-1"
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Year, month and day, optionally followed by a space and a clock time
DATE_TEXT = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(text: Column | str) -> Column:
    """Whole part of a trimmed number ("3.7" -> 3, "-2.9" -> -2); null for other text or beyond int range."""
    t = F.trim(_col(text))
    return F.when(t.rlike(INT_TEXT), t.try_cast("double").try_cast("int"))


def lenient_double(text: Column | str) -> Column:
    """A trimmed decimal number with an optional exponent ("1e2" -> 100.0); null for "n/a", "NaN", "7d" or beyond double range."""
    t = F.trim(_col(text))
    value = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_TEXT) & (F.abs(value) != F.lit(float("inf"))), value)


def lenient_date(text: Column | str) -> Column:
    """The day of a trimmed ``yyyy-m-d`` text with an optional time; null when that day does not exist."""
    t = F.trim(_col(text))
    return F.when(t.rlike(DATE_TEXT), t.try_cast("date"))


def rescued(hinted: dict[str, tuple[Column, Column]], line: Column, overflow: Column) -> Column:
    """JSON object of the raw values that failed their hinted type, or null when nothing failed.

    ``hinted`` gives for each hinted column its raw text and what the cast made of it. Keys
    follow that order: a column whose text is present but whose value is null, then
    ``_corrupt_record`` with the whole line when it has more fields than its header.
    """
    failed = {name: F.when(text.isNotNull() & value.isNull(), text) for name, (text, value) in hinted.items()}
    failed["_corrupt_record"] = F.when(overflow, line)
    doc = F.to_json(F.struct(*[value.alias(name) for name, value in failed.items()]))
    return F.when(F.coalesce(*failed.values()).isNotNull(), doc)


def rescued_json(year_text: Column, date_text: Column, line: Column, overflow: Column) -> Column:
    """:func:`rescued` for the load's two hints, ``year`` as a whole number and ``date`` as a day."""
    return rescued({"year": (year_text, lenient_int(year_text)), "date": (date_text, lenient_date(date_text))}, line, overflow)


def lenient_cast(text: Column, data_type: str) -> Column:
    """The text as ``data_type``: the lenient rules for int, double and date, plain text as it is, else Spark's own cast of the trimmed text."""
    rules = {"int": lenient_int, "double": lenient_double, "date": lenient_date, "string": lambda t: t}
    return rules[data_type](text) if data_type in rules else F.trim(text).try_cast(data_type)
