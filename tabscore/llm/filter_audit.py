"""What each text filter removes, alone and in every order, kept up while files arrive.

Five filters judge a document: too short (A), too repetitive (B), too many capitals (C), odd
symbols (D), and a text that a document with a smaller id has too (E). How much a filter
removes depends on the filters before it, so the audit reports all 120 orders.

Files are read as a stream, a few per core in each micro-batch. A to D need only the text. For
E, a table keyed by text remembers the first document of every text, the one with the smallest
id. When a smaller one arrives later, the earlier document has become a copy: the counter that it
was added to is taken back by one, and the counter with E set goes up. A batch therefore adds a
small table of changes per part, label and set of failed filters. Their sums are the counts over
all documents, however the files were cut into batches. A batch that is repeated after a failure
sees the firsts of earlier batches only, and replaces what it wrote itself.

Copies are folded before they are shuffled, so a text that fills a third of the table costs a
row per task and not one per copy.

Defined results: a null text is empty, and a null part is the empty string. Null ids count as
the largest. Of rows that are equal in text and id, one counts as the first and the others as
copies. Documents without a label are neither good nor toxic. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.llm.scratch import Scratch
from tabscore.llm.text_arrays import mix, slices, text_bytes, word_hashes
from tabscore.sources.tables import read_table, stream_path, table_path

FILTERS = "ABCDE"
_COPY = 1 << FILTERS.index("E")
_LARGEST = (1 << 63) - 1
_FILES_PER_CORE = 4
_TEXT = np.uint64(0xD1B54A32D192ED03)  # tells the words of different texts apart
_CHANGE = "part string, good int, toxic int, failed int, times bigint"
_FIRST = "id bigint, part string, good int, toxic int, failed int"

# What the bytes of UTF-8 are: capitals A to Z, the symbols of filter D, starts of a character.
_CAPITAL, _SYMBOL, _START = (np.zeros(256, dtype=bool) for _ in range(3))
_CAPITAL[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] = True
_SYMBOL[list(b"#$%&*|")] = True
_START[[b for b in range(256) if b & 0xC0 != 0x80]] = True


def failed_filters(texts: pa.Array) -> np.ndarray:
    """The filters A to D that each text fails, as bits."""
    data, offsets = text_bytes(texts)
    owner, hashes = word_hashes(data, offsets)
    _, first = np.unique(mix(hashes + owner.astype(np.uint64) * _TEXT), return_index=True)
    words, distinct = (np.bincount(o, minlength=len(texts)) for o in (owner, owner[first]))
    capitals, symbols, characters = (
        np.diff(np.append(0, np.cumsum(kind[data]))[offsets]) for kind in (_CAPITAL, _SYMBOL, _START))
    failed = (words < 200, 100 * distinct < 50 * words, 100 * capitals > 2 * characters, symbols > 0)
    return sum(fails.astype(np.int32) << i for i, fails in enumerate(failed))


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("id", "part", "digest")), pa.array(failed_filters(batch.column("text")))],
            ["id", "part", "digest", "failed"])


def _changes(batch: DataFrame, firsts: DataFrame, firsts_path: str, counts_path: str) -> None:
    """Write the texts that ``batch`` gives a new first document, and how the counters change."""
    spark, first = batch.sparkSession, F.struct("id", "part", "good", "toxic", "failed")
    texts = batch.groupBy("digest", "part", "good", "toxic", "failed").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("times")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        new = texts.groupBy("digest").agg(F.min(first).alias("first"))
        old = firsts.join(new.select("digest"), "digest", "left_semi").groupBy("digest").agg(F.min("first").alias("old"))
        (new.join(old, "digest", "left").filter(F.col("old").isNull() | (F.col("first") < F.col("old")))
         .write.mode("overwrite").parquet(firsts_path))
        moved = spark.read.schema(f"digest string, first struct<{_FIRST}>, old struct<{_FIRST}>").parquet(firsts_path)

        def change(doc: str, copy: bool, times: int) -> Column:
            failed = F.col(f"{doc}.failed").bitwiseOR(F.lit(_COPY if copy else 0))
            return F.struct(*(F.col(f"{doc}.{c}").alias(c) for c in ("part", "good", "toxic")), failed.alias("failed"),
                            F.lit(times).cast("bigint").alias("times"))

        # All documents count as copies first, and then the firsts are moved.
        moves = F.array(change("first", True, -1), change("first", False, 1))
        back = F.array(change("old", False, -1), change("old", True, 1))
        (texts.select("part", "good", "toxic", F.col("failed").bitwiseOR(F.lit(_COPY)).alias("failed"), "times")
         .unionByName(moved.select(F.inline(moves)))
         .unionByName(moved.filter("old is not null").select(F.inline(back)))
         .groupBy("part", "good", "toxic", "failed").agg(F.sum("times").alias("times"))
         .write.mode("overwrite").parquet(counts_path))
    finally:
        texts.unpersist()


def count_failures(documents: DataFrame, labels: DataFrame, home: str, id_col: str = "doc_id",
                   text_col: str = "text", part_col: str = "source") -> DataFrame:
    """Process everything available of the stream ``documents``, and return the changes of the
    counters so far: ``part, good, toxic, failed, times``.

    ``labels(id_col, quality, toxic)`` is a fixed table. The folder ``home`` holds the firsts of
    all texts, the counts and the stream's checkpoint; run again with it, this counts only what
    has arrived since.
    """
    spark = documents.sparkSession
    marks = labels.groupBy(F.col(id_col).cast("bigint").alias("label_id")).agg(
        *(F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0)).alias(out)
          for c, out in (("quality", "good"), ("toxic", "toxic"))))
    text = F.coalesce(F.col(text_col), F.lit(""))
    judged = documents.select(
        F.col(id_col).cast("bigint").alias("id"), F.coalesce(part_col, F.lit("")).alias("part"),
        F.md5(text).alias("digest"), text.alias("text")).mapInArrow(
        _judge, "id bigint, part string, digest string, failed int")

    def add(batch: DataFrame, number: int) -> None:
        rows = batch.join(marks, F.col("id") == F.col("label_id"), "left").select(
            "digest", F.coalesce("id", F.lit(_LARGEST)).alias("id"), "part", F.coalesce("good", F.lit(0)).alias("good"),
            F.coalesce("toxic", F.lit(0)).alias("toxic"), "failed")
        earlier = [f"{home}/firsts/{n}" for n in range(number)]
        firsts = spark.read.schema(f"digest string, first struct<{_FIRST}>").parquet(*earlier) if earlier else (
            spark.createDataFrame([], f"digest string, first struct<{_FIRST}>"))
        _changes(rows, firsts, f"{home}/firsts/{number}", f"{home}/counts/{number}")

    (judged.writeStream.foreachBatch(add).option("checkpointLocation", f"{home}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(_CHANGE).option("recursiveFileLookup", True).parquet(f"{home}/counts")


def audit_orders(counts: DataFrame) -> DataFrame:
    """The audit from ``counts(part, good, toxic, failed, times)``.

    One row per part, order of the filters and step: documents ``kept`` after the step, and of
    those that fail its filter the ``removed`` ones, the ``redundant`` (removed before) and the
    ``unique_fails`` (that fail nothing else); ``good_lost`` and ``toxic_lost`` among the removed;
    ``shapley``, what the filter removes in all orders together.
    """
    bit = {name: 1 << i for i, name in enumerate(FILTERS)}
    steps = [(order, i + 1, bit[order[i]], sum(bit[f] for f in order[:i]))
             for order in map("".join, permutations(FILTERS)) for i in range(len(order))]
    orders = counts.sparkSession.createDataFrame(steps, "filter_order string, step int, own int, earlier int")
    sums = counts.groupBy("part", "good", "toxic", "failed").agg(F.sum("times").alias("times")).filter("times <> 0")
    fails = F.col("failed").bitwiseAND(F.col("own")) != 0
    before = F.col("failed").bitwiseAND(F.col("earlier")) != 0

    def total(condition: Column, name: str) -> Column:
        return F.sum(F.when(condition, F.col("times")).otherwise(0)).alias(name)

    # 600 steps, whatever the data: each set of failed filters is judged at every one.
    steps = sums.join(F.broadcast(orders)).groupBy("part", "filter_order", "step", "own").agg(
        total(~fails & ~before, "kept"), total(fails & ~before, "removed"), total(fails & before, "redundant"),
        total(F.col("failed") == F.col("own"), "unique_fails"), total(fails & ~before & (F.col("good") == 1), "good_lost"),
        total(fails & ~before & (F.col("toxic") == 1), "toxic_lost"))
    shapley = steps.groupBy(F.col("part").alias("p"), F.col("own").alias("o")).agg(F.sum("removed").alias("shapley"))
    return steps.join(shapley, (F.col("part") == F.col("p")) & (F.col("own") == F.col("o"))).drop("p", "o", "own")


def document_filter_audit(spark: SparkSession, table_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The audit of all rows of ``documents``, by source."""
    scratch = Scratch(spark, "filter_audit")
    schema = spark.read.parquet(table_path(table_dir, "documents")).schema
    files = files_per_batch or _FILES_PER_CORE * spark.sparkContext.defaultParallelism
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files).parquet(
        stream_path(table_dir, "documents"))
    return audit_orders(count_failures(stream, read_table(spark, table_dir, "labels"), scratch.path("audit")))
