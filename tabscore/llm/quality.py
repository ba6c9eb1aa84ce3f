"""Text quality by a factorisation machine.

A document is a sparse vector of its hashed words, of structure statistics (shares of upper
case, digits, symbols and so on, word length, repetition, size), and of metadata columns that the
caller names; statistics are cut into ranges, one feature per range. The model adds to a
linear score an interaction for every pair of features, given by the product of two short
factors. All pairs are summed in linear time, because the sum over pairs is half of (the
square of the sum minus the sum of squares).

The model is learned from every labelled document that is not held out. They are dealt out to groups
of bounded size, one machine is fitted to each group from the same start, and the weights of all
machines are averaged. The average travels with the tasks that score all texts.

Defined results: null and empty texts are scored by their statistics alone. Null metadata
has a range of its own. Without labels of both kinds every document scores 1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.llm.labelled import held_out, known_labels
from tabscore.llm.text_arrays import slices, text_bytes, word_hashes
from tabscore.sources.tables import read_table

GROUP = 8000  # documents that one machine is fitted to
THRESHOLD = 0.5
_WORDS = 1 << 14  # hashed word features
_RANGES = 24  # per statistic
_FACTORS = 8

# Kinds of bytes whose shares are statistics: letters, digits, white space, marks.
_KIND = np.full(256, 7, dtype=np.int64)
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                b" \t", b"\r\n", b".,;:'\"()-?", bytes(range(128, 256)))):
    _KIND[list(_bytes)] = _kind
_KINDS = 8


def features(texts: pa.Array, metadata: list[pa.Array]) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """``(text index, feature, value, number of features)``, sorted by text."""
    rows = len(texts)
    data, offsets = text_bytes(texts)
    size = np.diff(offsets)
    owner, hashes = word_hashes(data, offsets)
    key, times = np.unique(owner * _WORDS + (hashes % np.uint64(_WORDS)).astype(np.int64), return_counts=True)
    text = key // _WORDS
    weight = np.log1p(times)
    norm = np.sqrt(np.bincount(text, weight ** 2, minlength=rows))
    words = np.bincount(owner, minlength=rows)

    kinds = np.bincount(np.repeat(np.arange(rows), size) * _KINDS + _KIND[data], minlength=rows * _KINDS)
    shares = kinds.reshape(rows, _KINDS) / np.maximum(size, 1)[:, None]
    distinct = np.bincount(text, minlength=rows) / np.maximum(words, 1)
    ranges = [np.sqrt(share) * _RANGES for share in shares.T]
    ranges += [distinct * _RANGES, np.log2(size + 1), size / np.maximum(words, 1)]
    for column in metadata:
        value = pc.fill_null(column.cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False)
        ranges.append(np.where(np.isfinite(value), 1 + np.log2(np.maximum(value, 0) + 1), 0))
    table = np.minimum(np.stack(ranges, axis=1), _RANGES - 1).astype(np.int64)
    table += _WORDS + np.arange(table.shape[1]) * _RANGES
    owner = np.concatenate([text, np.repeat(np.arange(rows), table.shape[1])])
    order = np.argsort(owner, kind="stable")
    return (owner[order], np.concatenate([key % _WORDS, table.ravel()])[order],
            np.concatenate([weight / norm[text], np.full(table.size, 0.5)])[order],
            _WORDS + table.shape[1] * _RANGES)


class FactorisationMachine:
    """Logistic model with low-rank interactions between all pairs of features."""

    def __init__(self, size: int, factors: int = _FACTORS, seed: int = 42):
        self.bias = 0.0
        # One linear weight and the factors of each feature.
        self.table = np.random.default_rng(seed).normal(0, 0.02, (size, 1 + factors))
        self.table[:, 0] = 0

    def _sums(self, feature: np.ndarray, value: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        terms = self.table[feature] * value[:, None]
        total = np.add.reduceat(terms, starts)
        squares = np.add.reduceat((terms[:, 1:] ** 2).sum(axis=1), starts)
        return terms, total, self.bias + total[:, 0] + ((total[:, 1:] ** 2).sum(axis=1) - squares) / 2

    def score(self, owner: np.ndarray, feature: np.ndarray, value: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each text; every text has features."""
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        return 1 / (1 + np.exp(-np.clip(self._sums(feature, value, starts)[2], -30, 30)))

    def fit(self, owner: np.ndarray, feature: np.ndarray, value: np.ndarray, label: np.ndarray,
            steps: int = 800, batch: int = 128, rate: float = 0.1, decay: float = 1e-5, seed: int = 42) -> None:
        """About ``steps`` steps of gradient descent with a step size per weight (AdaGrad)."""
        ends = np.searchsorted(owner, np.arange(len(label) + 1))
        seen = np.full_like(self.table, 1e-2)
        self.bias = float(np.log((label.sum() + 1) / (len(label) - label.sum() + 1)))
        random = np.random.default_rng(seed)
        for _ in range(-(-steps * batch // len(label))):
            order = random.permutation(len(label))
            for at in range(0, len(order), batch):
                texts = order[at:at + batch]
                rows = np.concatenate([np.arange(ends[t], ends[t + 1]) for t in texts])
                sizes = ends[texts + 1] - ends[texts]
                starts = np.cumsum(sizes) - sizes
                terms, total, margin = self._sums(feature[rows], value[rows], starts)
                error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - label[texts]) / len(texts)
                slope = np.repeat(total, sizes, axis=0) - terms
                slope[:, 0] = 1
                slope *= (np.repeat(error, sizes) * value[rows])[:, None]
                used, place = np.unique(feature[rows], return_inverse=True)
                step = np.stack([np.bincount(place, column, minlength=len(used)) for column in slope.T], axis=1)
                step += decay * self.table[used]
                seen[used] += step ** 2
                self.table[used] -= rate * step / np.sqrt(seen[used])
                self.bias -= rate * float(error.sum())


def _fit_group(rows: pa.Table, size: int) -> pa.Table:
    """The weights of the features that ``rows(label, feature, value)`` hold; those of -1 are the bias."""
    rows = rows.sort_by([("label", "ascending"), ("feature", "ascending"), ("value", "ascending")])
    packed = [np.frombuffer(v, np.int32) for v in rows["feature"].to_pylist()]
    feature = np.concatenate(packed)
    value = np.frombuffer(b"".join(rows["value"].to_pylist()), np.float32).astype(np.float64)
    model = FactorisationMachine(size)
    model.fit(np.repeat(np.arange(len(packed)), [len(f) for f in packed]), feature, value,
              rows["label"].to_numpy().astype(np.float64))
    used = np.unique(feature)
    weights = np.concatenate([np.full((1, 1 + _FACTORS), model.bias), model.table[used]])
    return pa.table([pa.array(np.concatenate([[-1], used])), *map(pa.array, weights.T.copy())],
                    ["feature", *(f"w{i}" for i in range(1 + _FACTORS))])


def fit_quality(training: DataFrame, metadata: tuple[str, ...] = (), group: int = GROUP) -> FactorisationMachine | None:
    """A model from all rows of ``training(label, draw, text, *metadata)``; None without labels of both kinds.

    ``draw`` is a hash that deals the rows out to groups of about ``group``."""
    size = _WORDS + (_KINDS + 3 + len(metadata)) * _RANGES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            owner, feature, value, _ = features(batch.column("text"), [batch.column(c) for c in metadata])
            ends = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            packed = [[v[a:b].astype(kind).tobytes() for a, b in zip(ends[:-1], ends[1:])]
                      for v, kind in ((feature, np.int32), (value, np.float32))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("part"), batch.column("label"), *(pa.array(p, pa.binary()) for p in packed)],
                ["part", "label", "feature", "value"])

    labels = dict(training.groupBy("label").count().collect())
    if len(labels) < 2:
        return None
    groups = -(-sum(labels.values()) // group)
    weights = [f"w{i}" for i in range(1 + _FACTORS)]
    found = (training.withColumn("part", F.pmod("draw", F.lit(groups)))
             .mapInArrow(run, "part bigint, label int, feature binary, value binary")
             .repartition(groups, "part").groupBy("part")
             .applyInArrow(lambda rows: _fit_group(rows, size), "feature bigint, " + ", ".join(f"{w} double" for w in weights))
             .groupBy("feature").agg(*[F.avg(w).alias(w) for w in weights]).toPandas())  # a row per feature at most
    # Averages differ in their last digits from run to run.
    table = found[weights].to_numpy().round(9)
    feature, model = found["feature"].to_numpy(), FactorisationMachine(size)
    model.table[feature[feature >= 0]] = table[feature >= 0]
    model.bias = float(table[feature < 0][0, 0])
    return model


def score_quality(docs: DataFrame, model: FactorisationMachine | None, id_col: str = "doc_id",
                  text_col: str = "text", metadata: tuple[str, ...] = ()) -> DataFrame:
    """``id_col`` and ``score`` (0 to 1, higher is better) of every row."""
    if model is None:
        return docs.select(id_col, F.lit(1.0).alias("score"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            owner, feature, value, _ = features(batch.column("text"), batch.columns[2:])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(model.score(owner, feature, value))], ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       *[F.col(c).cast("double").alias(f"_{i}") for i, c in enumerate(metadata)])
    return rows.mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, score double").select(
        F.col("id").alias(id_col), "score")


def quality_scores(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = ("n_chars",)) -> DataFrame:
    """Learn from ``labels.quality`` of all documents that are not held out, and score all ``docs``."""
    known = known_labels(labels, "quality")
    # Both tables grow alike, so neither is copied to every task.
    training = docs.select("doc_id", "text", *metadata).join(known.hint("merge"), "doc_id").select(
        "label", F.xxhash64("doc_id", "text").alias("draw"), "text", *metadata)
    return score_quality(docs, fit_quality(training, metadata), metadata=metadata)


def document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quality of every row of ``documents``: a score, and 1 if it is at least 0.5."""
    scores = quality_scores(read_table(spark, table_dir, "documents"), read_table(spark, table_dir, "labels"))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
