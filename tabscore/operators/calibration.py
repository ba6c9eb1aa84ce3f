"""How often a class really occurs at each predicted probability (isotonic regression).

Neighbouring scores whose outcomes fall as the score rises are pooled until none do. Pooling may
start anywhere, so every task first pools its own range of scores, and the pools are then pooled
per group. The pools of one range have ever higher shares of whole numbers, so ``n`` rows leave
at most about ``n ** (2/3)`` of them, and no group is worked through row by row in one task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscore.operators.distributions import scores_by_class


def pool_starts(rows: Sequence[int], positives: Sequence[int], first: Sequence[bool]) -> np.ndarray:
    """For each entry the first entry of its pool; entries are in order of score, and ``first`` starts a group."""
    starts: list[int] = []
    sizes: list[int] = []
    hits: list[int] = []
    for i, (n, p) in enumerate(zip(map(int, rows), map(int, positives))):
        start = i
        while starts and not first[start] and hits[-1] * n >= p * sizes[-1]:  # whole numbers, so exact
            start, n, p = starts.pop(), n + sizes.pop(), p + hits.pop()
        starts.append(start)
        sizes.append(n)
        hits.append(p)
    return np.repeat(starts, np.diff([*starts, len(rows)])) if starts else np.zeros(0, dtype=np.int64)


def score_pools(df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Rows and positives per group, class and score, each with the ``pool`` of its range of scores.

    Ranges are drawn from a sample, so write the result before using it more than once.
    """
    keys = [*group, "class"]
    counts = scores_by_class(df, group).filter(F.col("score").isNotNull()).groupBy(*keys, "score").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("positive").alias("positives"))

    def pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = pd.concat(batches, ignore_index=True)
        number = part.groupby(keys, dropna=False, sort=False).ngroup().to_numpy()
        starts = pool_starts(part["rows"], part["positives"], np.diff(number, prepend=-1) != 0)
        yield part.assign(pool=(TaskContext.get().partitionId() << 40) + starts)

    ordered = counts.repartitionByRange(*keys, "score").sortWithinPartitions(*keys, "score")
    return ordered.mapInPandas(pool, f"{_ddl(counts)}, pool bigint")


def calibrated(pools: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per group, class and score of :func:`score_pools`: ``rows`` and the ``calibrated`` probability."""
    keys = [*group, "class"]
    parts = pools.groupBy(*keys, "pool").agg(
        F.min("score").alias("score"), F.sum("rows").alias("rows"), F.sum("positives").alias("positives"))

    def merge(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("score", ignore_index=True)
        starts = pool_starts(part["rows"], part["positives"], np.arange(len(part)) == 0)
        total = part.groupby(starts)[["rows", "positives"]].transform("sum")
        return pd.DataFrame({"pool": part["pool"], "calibrated": total["positives"] / total["rows"]})

    found = parts.groupBy(*keys).applyInPandas(merge, "pool bigint, calibrated double")
    return pools.join(found, "pool").select(*keys, "score", "rows", "calibrated")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
