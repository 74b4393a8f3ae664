"""Cleaning of measurement cell texts.

A cell is a station's value for one hour as text: a number, the
not-recorded marker `nr` (any case), or junk. Plain numbers are cast as a
whole; anything else is read by its longest leading numeric part, and is a
bad value when that part holds no digit. Only ASCII digits count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-cell plain number: optional sign, digits, optional fraction, optional exponent.
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# Longest leading numeric part: optional sign, digits, optional point, digits.
LEADING_NUMBER = r"^-?[0-9]*\.?[0-9]*"

OK = "ok"
NOT_RECORDED = "not_recorded"
BAD_VALUE = "bad_value"


def clean_text(c: Column) -> Column:
    """Trim surrounding white space; empty text becomes null."""
    t = F.regexp_replace(c, r"^[\s\u00a0]+|[\s\u00a0]+$", "")
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def is_not_recorded(raw: Column) -> Column:
    """Null cells and the `nr` marker in any case."""
    return raw.isNull() | (F.lower(raw) == "nr")


def numeric_text(raw: Column) -> Column:
    """The text that is read as the number: the whole cell or its leading part."""
    return F.when(raw.rlike(PLAIN_NUMBER), raw).otherwise(F.regexp_extract(raw, LEADING_NUMBER, 0))


def cell_value(raw: Column) -> Column:
    """Float value of a cell, null when not recorded or bad."""
    txt = numeric_text(raw)
    return F.when(is_not_recorded(raw) | ~txt.rlike("[0-9]"), F.lit(None).cast("float")) \
        .otherwise(txt.try_cast("double").cast("float"))


def cell_status(raw: Column) -> Column:
    """`not_recorded`, `bad_value` or `ok` for a trimmed cell text."""
    return (F.when(is_not_recorded(raw), F.lit(NOT_RECORDED))
            .when(~numeric_text(raw).rlike("[0-9]"), F.lit(BAD_VALUE))
            .otherwise(F.lit(OK)))
