"""Connected components of a link table, as joins and aggregations.

The alternating star algorithm (Kiveris et al., 2014): every node points its larger
neighbours, then its smaller ones, at the smallest node it knows. The edge table never
grows, a component of any shape becomes a star in a logarithmic number of rounds, and no
component is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscore.llm.scratch import Scratch


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """One star step on edges ``(a, b)`` with ``a > b``."""
    if larger:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    linked = both.join(least, "a")
    if larger:
        out = linked.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = linked.filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        out = moved.unionByName(least.select("a", F.col("m").alias("b")))
    return out.filter("a > b").distinct()


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``(id, label)`` for every id in ``links(a, b)``: the smallest id it can reach.

    Loops, repeated links and nulls are ignored; an empty table gives an empty table.
    """
    edges = scratch.save(
        links.filter("a is not null and b is not null and a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")

    def state(df: DataFrame) -> tuple:
        # Equal sums of row hashes: nothing moved in the last round.
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    before = state(edges)
    while before[0]:
        moved = scratch.save(_star(_star(edges, True), False), "star")
        after = state(moved)
        scratch.drop(edges)
        edges = moved
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("id"), F.col("b").alias("label")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("label")).distinct())
