"""Lenient reading of numbers exported as text.

A cell reads as a number when, with surrounding white space removed, it is a
decimal with optional sign, fraction and exponent (``27``, ``27.0``, ``2.7e+01``),
or ``NaN`` or ``Infinity`` in upper or lower case. Null, empty and any other text (``NA``, ``n/a``, ``?``,
prose) read as null. No range is checked.

Spark's own ``try_cast`` is more permissive than that (it also takes ``1d``,
``inf`` and hexadecimal floats), so the text is first matched against the
pattern below and only then cast. Both steps are Catalyst expressions and stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted number text: optional sign, digits with optional fraction, optional
# exponent; or Infinity with optional sign; or NaN. White space may surround it.
NUMBER_TEXT = r"^\s*(?:[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|(?i:infinity))|(?i:nan))\s*$"


def read_number(column: Column | str, data_type: T.DataType | None = None) -> Column:
    """The cell as a double under the lenient rule; text that is not a number is null.

    ``data_type`` is the column's type when known. Numeric columns are cast as
    they are; only text goes through the pattern check.
    """
    c = F.col(column) if isinstance(column, str) else column
    if data_type is not None and not isinstance(data_type, T.StringType):
        return c.cast(T.DoubleType())
    return F.when(c.rlike(NUMBER_TEXT), c.try_cast(T.DoubleType()))


def is_missing(column: Column | str) -> Column:
    """True when a double cell is null or NaN: the cells that cleaning rejects."""
    c = F.col(column) if isinstance(column, str) else column
    return c.isNull() | F.isnan(c)
