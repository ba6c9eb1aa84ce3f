"""Balanced shards that keep equal texts together, by longest-processing-time scheduling.

Groups of equal texts are scheduled from the largest to the smallest, each to the shard
with the fewest bytes so far. To schedule any number of groups with a bounded heap, only
groups above 1/500 of a shard are scheduled one by one; there can't be more than 500 per
shard. The many smaller ones are first bundled by hash into 500 bundles per shard, and a
bundle is scheduled as one group. Shards then differ by little more than a bundle, unless a
single group is larger than a shard.

Defined results: a null text counts no bytes and goes with the empty texts. An empty table
gives no rows.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabscore.llm.scratch import Scratch
from tabscore.sources.tables import read_table

SHARDS = 40
ROW_BYTES = 16  # stored with every text
UNITS_PER_SHARD = 500
_SLOT_RANGES = 256  # rows of a shard are numbered in so many parts


def schedule(sizes: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """Unit to shard from ``(size, unit)``: largest first, each to the least loaded shard."""
    load = [(0, shard) for shard in range(shards)]
    placed = {}
    for size, unit in sorted(sizes, key=lambda x: (-x[0], x[1])):
        bytes_so_far, shard = heapq.heappop(load)
        placed[unit] = shard
        heapq.heappush(load, (bytes_so_far + size, shard))
    return placed


def assign_shards(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``id, size, text_crc32, shard, slot`` of every row; slots count from 0 in each shard."""
    spark, text = docs.sparkSession, F.coalesce(F.col(text_col), F.lit(""))
    scratch = Scratch(spark, "sharding")
    digest = F.md5(text)
    rows = scratch.save(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + ROW_BYTES).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        # 126 bits of the text's digest; the first number also picks the bundle.
        F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint").alias("k1"),
        F.conv(F.substring(digest, 17, 15), 16, 10).cast("bigint").alias("k2")), "rows")

    bundles = shards * UNITS_PER_SHARD
    groups = scratch.save(rows.groupBy("k1", "k2").agg(F.sum("size").alias("size")), "groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    big = F.col("size") * bundles >= F.lit(total)
    alone = [(r["size"], r["k1"], r["k2"]) for r in groups.filter(big).collect()]  # at most ``bundles`` rows
    bundle = F.pmod("k1", F.lit(bundles))
    bundled = groups.filter(~big).groupBy(bundle.alias("bundle")).agg(F.sum("size").alias("size")).collect()
    placed = schedule([(r["size"], r["bundle"]) for r in bundled]
                      + [(size, bundles + i) for i, (size, _, _) in enumerate(sorted(alone, reverse=True))], shards)
    of_group = spark.createDataFrame(
        [(k1, k2, placed[bundles + i]) for i, (_, k1, k2) in enumerate(sorted(alone, reverse=True))],
        "k1 bigint, k2 bigint, alone int")
    of_bundle = spark.createDataFrame([(b, s) for b, s in placed.items() if b < bundles], "bundle bigint, bundled int")
    # Both tables have at most ``bundles`` rows, whatever the input's size.
    sharded = (rows.join(F.broadcast(of_group), ["k1", "k2"], "left")
               .withColumn("bundle", bundle).join(F.broadcast(of_bundle), "bundle", "left")
               .select("id", "size", "text_crc32", F.coalesce("alone", "bundled").alias("shard"),
                       F.pmod(F.xxhash64("id"), F.lit(_SLOT_RANGES)).alias("range")))

    counts = sharded.groupBy("shard", "range").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    starts = counts.select("shard", "range", (F.sum("n").over(before) - F.col("n")).alias("start"))
    number = F.row_number().over(Window.partitionBy("shard", "range").orderBy("id", "text_crc32", "size"))
    return sharded.join(starts, ["shard", "range"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("start") + number - 1).alias("slot"))


def document_shards(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every row of ``documents`` in one of 40 shards of nearly equal bytes."""
    return assign_shards(read_table(spark, table_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
