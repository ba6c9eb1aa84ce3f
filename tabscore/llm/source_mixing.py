"""Mixing sources to target shares, with weights that change during training.

Each source asks for a share of all words that follows its weight. A source that would have
to repeat its documents more than ``MOST_PASSES`` times stops there, and the others share
what it leaves by weight. Weights may tilt over the course of training: with tilt ``t`` a
source is in demand at ``1 + t`` times its mean at the start and ``1 - t`` times at the end.

The demand of a source, integrated over training, is a curve from 0 to its target. Its
documents are shuffled by a seeded draw and laid end to end, again from the start after
each pass; the point where a document's words lie on that line, put through the inverse of
the curve, is its position in training. Sorting all copies by position gives the order to
train in.

Running sums are taken over hash ranges of each source, so no source is sorted by one task.

Defined results: null sources form one source, the last. Null and empty texts have no words
and are not taken. Repeated rows and rows without an id are documents of their own. The same
input gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabscore.llm.scratch import Scratch
from tabscore.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)  # in the order of the sources' names, repeating
TILTS = (0.5, 0.0, -0.5)  # the heaviest sources early, the lightest late
MOST_PASSES = 3
WORD = r"[^\x20\x09-\x0D]+"
_RANGE_BITS = 12  # hash ranges per source


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   tilts: tuple[float, ...] = TILTS, most: float = MOST_PASSES) -> DataFrame:
    """``source, source_no, source_size, target, tilt`` from ``sizes(source, size)``.

    Filling up by weight: with sources ordered by how soon they reach their limit, a source
    is limited when its limit lies below an even share of what the earlier ones left.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    number = F.row_number().over(by_name) - 1

    def repeating(values: tuple[float, ...]) -> Column:
        return F.element_at(F.array(*[F.lit(float(v)) for v in values]),
                            (F.col("source_no") % len(values) + 1).cast("int"))

    table = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
             .withColumn("source_no", number)
             .withColumn("weight", repeating(weights)).withColumn("tilt", repeating(tilts))
             .withColumn("limit", F.col("source_size") * F.lit(float(most))))
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything)
              - F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, 0)) + F.col("limit"))
             / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
    return (table.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_no", "source_size",
                    F.least("limit", F.col("level") * F.col("weight")).alias("target"), "tilt"))


def position(done: Column, tilt: Column) -> Column:
    """When a source has delivered the fraction ``done`` of its words, as a fraction of training.

    The inverse of the demand curve ``x + tilt * (x - x * x)``.
    """
    return 2 * done / (1 + tilt + F.sqrt(F.greatest((1 + tilt) * (1 + tilt) - 4 * tilt * done, F.lit(0.0))))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                weights: tuple[float, ...] = WEIGHTS, tilts: tuple[float, ...] = TILTS,
                most: int = MOST_PASSES, seed: int = 42, row: Column | None = None) -> DataFrame:
    """One row per document, in training order: ``id, size, source, source_size, target,
    passes`` (how often it is used), ``taken`` (words used, repeats counted) and
    ``positions`` (one number in [0, 1) per use, ascending).

    Give ``row``, a value of its own for every row, to get it back as a column ``row``."""
    scratch = Scratch(docs.sparkSession, "source_mixing")
    draw = F.xxhash64(F.lit(seed), F.col(id_col))
    rows = scratch.save(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        draw.alias("draw"), (F.lit(0) if row is None else row).alias("row")), "sizes")
    targets = scratch.save(source_targets(rows, weights, tilts, most), "targets")
    ranged = (rows.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
              .drop("name").withColumn("range", F.shiftright("draw", 64 - _RANGE_BITS)))

    of_range = ranged.groupBy("source_no", "range").agg(F.sum("size").alias("in_range"))
    earlier = Window.partitionBy("source_no").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    starts = of_range.select("source_no", "range", (F.sum("in_range").over(earlier) - F.col("in_range")).alias("start"))
    inside = (Window.partitionBy("source_no", "range").orderBy("draw", "id", "row")
              .rowsBetween(Window.unboundedPreceding, 0))
    # The middle of the document on its source's line: within half a document of the target.
    middle = F.col("start") + F.sum("size").over(inside) - F.col("size") / 2
    placed = ranged.join(starts, ["source_no", "range"]).withColumn("middle", middle)
    passes = F.when(F.col("size") > 0, F.greatest(
        F.ceil((F.col("target") - F.col("middle")) / F.col("source_size")), F.lit(0))).otherwise(F.lit(0))
    used = placed.withColumn("passes", F.least(passes, F.lit(most)).cast("int"))
    uses = F.when(F.col("passes") > 0, F.transform(
        F.sequence(F.lit(0), F.col("passes") - 1),
        lambda n: position((n * F.col("source_size") + F.col("middle")) / F.col("target"), F.col("tilt"))))
    mixed = scratch.save(used.select(
        "id", "row", "size", "source", "source_size", "target", "passes",
        (F.col("size") * F.col("passes")).alias("taken"),
        F.coalesce(uses, F.array().cast("array<double>")).alias("positions")), "mixed")
    scratch.drop(rows, targets)
    mixed = mixed.drop("row") if row is None else mixed
    return mixed.withColumnRenamed("id", id_col).orderBy(F.try_element_at("positions", F.lit(1)).asc_nulls_last(), id_col)


def training_order(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                   row: Column | None = None, **options) -> DataFrame:
    """The mixed documents in training order, repeats included, with the columns of ``docs``.

    ``row`` is a value of its own for every row that reading ``docs`` again doesn't change, such
    as the place in its file. Without it a numbered copy of ``docs`` is written first.
    """
    doc = F.struct(*docs.columns).alias("doc")
    if row is None:
        rows = Scratch(docs.sparkSession, "training_order").save(
            docs.select(F.monotonically_increasing_id().alias("row"), doc), "documents")
    else:
        rows = docs.select(row.alias("row"), doc)
    mixed = mix_sources(rows.select("row", *(F.col("doc")[c].alias(c) for c in (id_col, source_col, text_col))),
                        id_col, source_col, text_col, row=F.col("row"), **options)
    uses = mixed.filter("passes > 0").select("row", F.explode("positions").alias("position"))
    # Both tables grow alike, so neither is copied to every task.
    return rows.join(uses.hint("merge"), "row").orderBy("position", "row").select("doc.*")


def document_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """How much of every row of ``documents`` the mix takes."""
    mixed = mix_sources(read_table(spark, table_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "passes", "positions")
