"""Joins that stay balanced when a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscore.llm.scratch import Scratch

_SHARE = 1000


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, scratch: Scratch,
                hot: DataFrame | None = None) -> DataFrame:
    """``rows`` left-joined with ``lookup``, which has one row per ``key``.

    A key is hot when it holds over a thousandth of ``rows``, so there are fewer than a thousand
    hot keys: their part of ``lookup`` is broadcast, and only the other rows are shuffled. Pass
    ``hot``, a bounded part of ``lookup``, where the hot keys are known already. ``rows`` is
    read several times; save it first if it is costly. Keys must not be null.
    """
    if hot is None:
        counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        total = rows.count()
        hot = lookup.join(counts.filter(F.col("_n") * _SHARE > total).select(key), key)
    hot = F.broadcast(scratch.save(hot, "hot"))
    return rows.join(hot, key).unionByName(
        rows.join(hot.select(key), key, "left_anti").join(lookup, key, "left"))
