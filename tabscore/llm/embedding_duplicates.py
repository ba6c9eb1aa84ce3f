"""Near-duplicate embeddings: every pair above a cosine, with dual cover trees.

Unit vectors with cosine ``c`` lie ``sqrt(2 - 2c)`` apart, so pairs above a cosine are pairs
within a distance, and the triangle inequality applies.

The top level are cells around a bounded sample of the vectors, each with its covering
radius. Cells are packed into blocks of a few thousand vectors, and every block gets a cover
tree, whose nested levels halve the radius. Two cells meet unless their radii rule out any
pair. Where their blocks meet, both trees are descended together: node pairs that are too
far apart are dropped, node pairs that are near enough as a whole are linked without looking
at their members, and only the rest goes one level down.

Links are counted, and a block pair returns one edge per vector for the components. A group
of near copies therefore never becomes a table of all its pairs.

Defined results: vectors that are null, empty or zero, or hold null or non-finite
components, and vectors without an id link with nothing and are kept. All others must have the
same length. Ids should be unique: rows that share an id get the links of all of them.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.llm.components import components
from tabscore.llm.scratch import Scratch
from tabscore.llm.vectors import blocked, is_single, unpack, usable
from tabscore.sources.tables import read_table

COSINE = 0.9
_BLOCK_ROWS = 4096
_CELL_ROWS, _MOST_CELLS = 16_384, 1024  # a cell per so many vectors; pivots stay a small table
_SAFE = 1e-6  # bounds must clear the limit by this much; nearer cases are computed exactly
_ROUGH = 1e-4  # more than single precision can be off
_LEAF = 64
_TOP_LEVEL = 0.5  # wider balls hold vectors with nothing in common and rule nothing out
_STRIPE = 512  # rows of a product matrix held at once


class Node(NamedTuple):
    """Rows of a block around a centre, and the balls that cover them one level down."""

    rows: np.ndarray
    centres: np.ndarray  # row of each child's centre
    radii: np.ndarray  # covering radius of each child
    nodes: dict  # child number to node, for children of more than one row


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def cover_tree(unit: np.ndarray, rows: np.ndarray, level: float = _TOP_LEVEL) -> Node:
    """The tree over ``rows`` of ``unit``, with balls of radius ``level`` under its root."""
    if len(rows) <= _LEAF or level < _SAFE:
        return Node(rows, rows, np.zeros(len(rows)), {})
    centres, radii, nodes = [], [], {}
    left = rows
    while len(left):
        # Centres in order of rows; each takes what lies within the level's radius.
        away = _distance(unit[left[:_STRIPE]] @ unit[left].T)
        free = np.ones(len(left), dtype=bool)
        for i in range(len(away)):
            if free[i]:
                near = free & (away[i] <= level)
                near[i] = True
                free &= ~near
                members = left[near]
                reach = float(away[i][near].max()) if len(members) > 1 else 0.0
                if len(members) > 1:
                    nodes[len(centres)] = cover_tree(unit, members, min(level, reach) / 2)
                centres.append(left[i])
                radii.append(reach)
        left = left[free]
    return Node(rows, np.array(centres), np.array(radii), nodes)


def linked_rows(a: Node, b: Node, unit: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dual descent of two trees: ``(links per row, edges' rows, edges' other rows)``.

    Counts are exact; the edges connect what the links connect. With ``a is b`` each vector
    also meets itself.
    """
    limit = float(np.sqrt(2 - 2 * cosine))
    count = np.zeros(len(unit), dtype=np.int64)
    none = np.zeros(0, dtype=np.int64)
    ends = [(none, none)]  # blocks may have no links at all
    both = a is not b
    rough = unit.astype(np.float32)

    def link(x: np.ndarray, y: np.ndarray) -> None:
        np.add.at(count, x, 1)
        if both:
            np.add.at(count, y, 1)
        ends.append((x, y))

    def together(ball: Node, side: Node, children: np.ndarray, flipped: bool) -> None:
        """All rows under ``children`` link with all rows of ``ball``, the left one unless flipped."""
        rows = np.concatenate([side.nodes[c].rows if c in side.nodes else side.centres[c:c + 1] for c in children])
        if both or not flipped:
            count[ball.rows] += len(rows)
        if both or flipped:
            count[rows] += len(ball.rows)
        ends.append((np.broadcast_to(ball.rows[0], len(rows)), rows))
        ends.append((ball.rows, np.broadcast_to(rows[0], len(ball.rows))))

    todo = [(a, b)]
    while todo:
        left, right = todo.pop()
        balls, others = (np.fromiter(n.nodes, dtype=np.int64, count=len(n.nodes)) for n in (left, right))
        lone_left, lone_right = (np.setdiff1d(np.arange(len(n.centres)), b) for n, b in ((left, balls), (right, others)))
        # Two single vectors are compared: all in single precision, the near ones exactly.
        columns = right.centres[lone_right]
        for at in range(0, len(lone_left), _STRIPE):
            rows = left.centres[lone_left[at:at + _STRIPE]]
            x, y = np.nonzero(rough[rows] @ rough[columns].T >= cosine - _ROUGH)
            x, y = rows[x], columns[y]
            exact = np.einsum("ij,ij->i", unit[x], unit[y]) >= cosine
            link(x[exact], y[exact])
        # A ball drops what is too far away, links with what is near as a whole, and is
        # opened for the rest. First the left balls with everything, then the right ones
        # with the single vectors that remain.
        for flipped, one, its, other, those in ((False, left, balls, right, np.arange(len(right.centres))),
                                                (True, right, others, left, lone_left)):
            centres = unit[other.centres[those]]
            for ball in its:
                apart = _distance(centres @ unit[one.centres[ball]])
                reach = one.radii[ball] + other.radii[those]
                inside = apart + reach <= limit - _SAFE
                if inside.any():
                    together(one.nodes[ball], other, those[inside], flipped)
                rest = those[~inside & (apart - reach <= limit + _SAFE)]
                if len(rest):
                    opened = one.nodes[ball], _part(other, rest)
                    todo.append(opened[::-1] if flipped else opened)
    return count, *(np.concatenate(side) for side in zip(*ends))


def _part(node: Node, children: np.ndarray) -> Node:
    """The node with some of its children only."""
    return Node(node.rows, node.centres[children], node.radii[children],
                {i: node.nodes[c] for i, c in enumerate(children) if c in node.nodes})


def _least(rows: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The smallest row that each row is connected with."""
    label = np.arange(rows)
    while True:
        least = np.minimum(label[x], label[y])
        new = label.copy()
        np.minimum.at(new, x, least)
        np.minimum.at(new, y, least)
        new = np.minimum(new, new[new])
        if (new == label).all():
            return label
        label = new


def _with_tree(single: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                ids, data = unpack(row.column("ids")[0], row.column("data")[0], single)
                tree = pickle.dumps(cover_tree(_unit(data), np.arange(len(ids))))
                yield pa.RecordBatch.from_arrays([*row.columns, pa.array([tree], pa.binary())],
                                                 [*row.schema.names, "tree"])
    return run


def _shifted(node: Node, by: int) -> Node:
    return Node(node.rows + by, node.centres + by, node.radii, {k: _shifted(n, by) for k, n in node.nodes.items()})


def _compare(cosine: float, single: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for same, *blocks in zip(*(batch.column(c) for c in (
                    "same", "ids", "data", "tree", "b_ids", "b_data", "b_tree"))):
                ids, data = unpack(*blocks[:2], single)
                a = b = pickle.loads(blocks[2].as_buffer())
                if not same.as_py():
                    more_ids, more = unpack(*blocks[3:5], single)
                    b = _shifted(pickle.loads(blocks[5].as_buffer()), len(ids))
                    ids, data = np.concatenate([ids, more_ids]), np.concatenate([data, more])
                count, x, y = linked_rows(a, b, _unit(data), cosine)
                if a is b:
                    count -= 1
                order = np.argsort(ids)  # so that the least row has the least id
                place = np.empty_like(order)
                place[order] = np.arange(len(ids))
                peer = ids[order][_least(len(ids), place[x], place[y])][place]
                linked = count > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v[linked]) for v in (ids, count, peer)], ["id", "n", "peer"])
    return run


def _nearest_pivot(pivots: np.ndarray, single: bool):
    """Adds each vector's cell and its distance from the cell's pivot."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _BLOCK_ROWS):
                part = batch.slice(at, _BLOCK_ROWS)
                values = part.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                product = _unit(values.reshape(part.num_rows, -1)) @ pivots.T
                cell = product.argmax(axis=1)
                away = _distance(product[np.arange(len(cell)), cell])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(cell.astype(np.int32)), pa.array(away)], ["id", "vector", "cell", "away"])
    return run


def embedding_classes(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                      cosine: float = COSINE) -> DataFrame:
    """One row per vector: its id, ``n_links`` (other vectors with at least this cosine),
    ``component_id`` (the smallest id reachable by links, itself included) and ``kept``."""
    spark, single = vectors.sparkSession, is_single(vectors, vector_col)
    scratch = Scratch(spark, "embedding_duplicates")
    every = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"))
    rows = every.filter(usable(F.col("vector")) & F.col("id").isNotNull())
    cells = min(_MOST_CELLS, -(-rows.count() // _CELL_ROWS))
    if not cells:
        return every.select(F.col("id").alias(id_col), F.lit(0).cast("bigint").alias("n_links"),
                            F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(cells).collect()
    pivots = _unit(np.array([r["vector"] for r in sample], dtype=np.float64))
    placed = scratch.save(rows.mapInArrow(
        _nearest_pivot(pivots, single),
        f"id bigint, vector {vectors.schema[vector_col].dataType.simpleString()}, cell int, away double"), "placed")

    # At most 1024 cells: their radii and the pairs that can hold links fit the driver.
    found = placed.groupBy("cell").agg(F.max("away"), F.count(F.lit(1))).collect()
    cell, radius, size = (np.array(v) for v in zip(*sorted(found)))  # so that each pair has its lower cell first
    parts = -(-size // _BLOCK_ROWS)
    reach = radius[:, None] + radius[None, :] + np.sqrt(2 - 2 * cosine) + _SAFE
    x, y = np.nonzero(np.triu(_distance(pivots[cell] @ pivots[cell].T) <= reach))
    meets = spark.createDataFrame(
        [(int(cell[i]), int(cell[j]), int(parts[i]), int(parts[j])) for i, j in zip(x, y)],
        "cell int, b_cell int, parts int, b_parts int")
    count = spark.createDataFrame([(int(c), int(p)) for c, p in zip(cell, parts)], "cell int, parts int")

    blocks = scratch.save(
        blocked(placed.join(F.broadcast(count), "cell")
                .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")))
        .mapInArrow(_with_tree(single), "cell int, part int, ids binary, data binary, tree binary"), "blocks")
    pairs = (meets.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("b_part", F.explode(F.sequence(F.lit(0), F.col("b_parts") - 1)))
             .filter("cell < b_cell or part <= b_part").drop("parts", "b_parts")
             .withColumn("same", F.expr("cell = b_cell and part = b_part")))
    others = blocks.toDF("b_cell", "b_part", "b_ids", "b_data", "b_tree")
    tasks = int((parts[x] * parts[y]).sum())
    links = scratch.save(
        pairs.repartition(min(tasks, 4096), "cell", "part", "b_cell", "b_part")
        .join(blocks, ["cell", "part"]).join(others, ["b_cell", "b_part"])
        .mapInArrow(_compare(cosine, single), "id bigint, n bigint, peer bigint"), "links")
    scratch.drop(placed, blocks)
    labels = components(links.select(F.col("id").alias("a"), F.col("peer").alias("b")), scratch)
    return (every.select("id").join(links.groupBy("id").agg(F.sum("n").alias("n")), "id", "left")
            .join(labels, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n", F.lit(0)).alias("n_links"),
                    F.coalesce("label", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def embedding_near_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Links and components at cosine 0.9 of every row of ``embeddings``."""
    return embedding_classes(read_table(spark, table_dir, "embeddings"))
