"""Nearest neighbours by inner product, with one bit per dimension.

Following RaBitQ (Gao and Long, 2024): vectors are turned by a random rotation, and of each
only the signs are kept, with two numbers: its length, and how well the signs match its
direction. From these, the inner product with a query has an unbiased estimate and an error
bound that holds with high probability. For every query the 20th best lower bound is a
threshold; only vectors whose upper bound reaches it are compared exactly, on the original
numbers.

The given queries meet all rows in blocks. A task encodes a block of vectors once, and copies of
the much smaller query blocks pass by it; each returns at most ``k`` rows per query.

Defined results: vectors that are null, empty or zero, or hold null or non-finite
components, and vectors without an id are neither queries nor candidates. All others must have
the same length. Equal scores are ordered by id. Ids should be unique: a row that shares its id
with a query is no candidate for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabscore.llm.scratch import Scratch
from tabscore.llm.vectors import blocked, is_single, unpack, usable
from tabscore.sources.tables import read_table

NEIGHBOURS = 20
QUERY_EVERY = 20
_QUERY_ROWS, _VECTOR_ROWS = 512, 8192
_FIRST = 4  # times k vectors are compared exactly before the bounds are used
_ROUNDING = 1e-5  # of single precision, relative to the bounds
_CONFIDENCE = 1.9  # error bounds of so many standard deviations; the paper's choice


def rotation(dimensions: int, seed: int = 42) -> np.ndarray:
    """A random orthogonal matrix, the same for the same seed."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of the turned vectors, their lengths, and the match of signs and direction."""
    turned = vectors @ turn
    length = np.linalg.norm(vectors, axis=1)
    match = np.abs(turned).sum(axis=1) / (length * np.sqrt(vectors.shape[1]))
    return np.packbits(turned > 0, axis=1), length, match


def estimate(bits: np.ndarray, length: np.ndarray, match: np.ndarray,
             queries: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products (query, vector) and how far off they may be."""
    n = queries.shape[1]
    signs = np.unpackbits(bits, axis=1, count=n).astype(np.float32) * 2 - 1
    scale = (length / (match * np.sqrt(n))).astype(np.float32)
    about = (queries @ turn).astype(np.float32) @ (signs * scale[:, None]).T
    spread = length * np.sqrt(np.maximum(1 - match ** 2, 0)) / match * _CONFIDENCE / np.sqrt(max(1, n - 1))
    return about, np.linalg.norm(queries, axis=1)[:, None].astype(np.float32) * spread[None, :].astype(np.float32)


def best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
         codes: tuple[np.ndarray, np.ndarray, np.ndarray], turn: np.ndarray,
         k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query id, id, score)`` of the ``k`` best of one block of vectors, with its codes, for each query."""
    about, off = estimate(*codes, queries, turn)
    own = query_ids[:, None] == ids[None, :]
    about[own] = -np.inf
    few = _FIRST * k
    reach = np.full(len(query_ids), -np.inf)  # a score that the k best must have
    if len(ids) > few:
        first = np.argpartition(about, len(ids) - few, axis=1)[:, len(ids) - few:]
        exact = np.stack([vectors[rows] @ q for rows, q in zip(first, queries)])
        exact[np.take_along_axis(own, first, axis=1)] = -np.inf
        reach = np.partition(exact, few - k, axis=1)[:, few - k]
    about += off + _ROUNDING * off.max()
    query, vector = np.nonzero((about >= reach[:, None].astype(np.float32)) & ~own)
    score = np.empty(len(query))
    for at in range(0, len(query), 1 << 14):  # bounded memory however many are compared exactly
        part = slice(at, at + (1 << 14))
        score[part] = np.einsum("ij,ij->i", queries[query[part]], vectors[vector[part]])
    good = score >= reach[query] - _ROUNDING * np.abs(reach[query])
    query, vector, score = query[good], vector[good], score[good]
    order = np.lexsort((ids[vector], -score, query))
    query, vector, score = query[order], vector[order], score[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    top = rank < k
    return query_ids[query[top]], ids[vector[top]], score[top]


def _search(k: int, single: bool):
    """Searches each block of vectors with the query blocks that follow it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = None
        for batch in batches:
            for part, asks, ids, data in zip(*(batch.column(c) for c in ("part", "asks", "ids", "data"))):
                numbers, values = unpack(ids, data, single)
                if not asks.as_py():
                    turn = rotation(values.shape[1])
                    block, current = part, (numbers, values, encode(values, turn), turn)
                elif part == block:  # otherwise no vector was dealt to this part
                    found = best(numbers, values, *current, k)
                    yield pa.RecordBatch.from_arrays([pa.array(f) for f in found], ["query_id", "id", "score"])
    return run


def nearest(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
            k: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` nearest other rows of each row where ``is_query``."""
    scratch = Scratch(vectors.sparkSession, "nearest_neighbours")
    rows = vectors.filter(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"),
        F.lit(0).alias("cell"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    count, asked = rows.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    parts = max(1, -(-count // _VECTOR_ROWS))

    def dealt(df: DataFrame, blocks: int) -> DataFrame:
        return blocked(df.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")))

    data = dealt(rows, parts).select("part", F.lit(False).alias("asks"), "ids", "data")
    queries = dealt(rows.filter("is_query"), max(1, -(-asked // _QUERY_ROWS))).select(
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(True).alias("asks"), "ids", "data")
    found = scratch.save(
        data.unionByName(queries).repartition(parts, "part").sortWithinPartitions("part", "asks")
        .mapInArrow(_search(k, is_single(vectors, vector_col)), "query_id bigint, id bigint, score double"), "found")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")


def embedding_neighbours(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every row whose id is divisible by 20."""
    return nearest(read_table(spark, table_dir, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)
