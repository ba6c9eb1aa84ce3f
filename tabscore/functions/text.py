"""Number formatting for text reports.

Reports print a winner's scores as the shortest decimal that reads back as the
same double, and candidates to exactly four decimals rounded from the exact
binary value (half to even). The JVM formats doubles differently (Java 17's
``Double.toString`` is not always shortest, and ``%.4f`` rounds half-up from a
decimal string), which shows on means of 4-decimal scores such as 0.80125. So
these two helpers format in Python, Arrow-batched; they only ever see one value
per report line, never table rows.

The formatting functions are built inside :func:`_formatter`, so they are
shipped to Python workers by value and need nothing installed there.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _formatter(four_places: bool):
    def format_values(values: pd.Series) -> pd.Series:
        def one(v):
            if v is None or pd.isna(v):
                return "null"
            return f"{float(v):.4f}" if four_places else repr(float(v))

        return values.map(one)

    return F.pandas_udf(format_values, T.StringType())


def shortest_text(column: Column | str) -> Column:
    """The shortest round-tripping decimal of a double, or ``null``."""
    return _formatter(False)(F.col(column) if isinstance(column, str) else column)


def four_decimals(column: Column | str) -> Column:
    """A double to exactly four decimals, or ``null``."""
    return _formatter(True)(F.col(column) if isinstance(column, str) else column)
