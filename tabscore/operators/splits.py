"""Reproducible splits and counts.

* :func:`holdout_split`, :func:`assign_folds`, :func:`bernoulli_sample` draw per
  row from a seeded hash (see :mod:`tabscore.functions.draws`): narrow, no
  shuffle, identical on any cluster size.
* :func:`stratified_split` is exact: the online (holdout) side gets ``ceil(f * N)``
  rows, shared out by class with the largest-remainder rule. One limit per class
  decides every row, and no class is ever ranked as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscore.functions.draws import draw_bits, uniform
from tabscore.functions.numbers import read_number

TRAIN, TEST = "train", "test"
OFFLINE, ONLINE = "offline", "online"

# Hash buckets per class for the exact stratified split; a cut bucket holds about
# 1/65536 of its class.
_BUCKET_BITS = 16
_MOST_BROADCAST = 100_000  # classes, a few MB


def holdout_split(df: DataFrame, test_fraction: float = 0.2, seed: int = 42,
                  split_col: str = "split", id_cols: Sequence[str] | None = None) -> DataFrame:
    """Add ``split``: ``test`` with probability ``test_fraction`` per row, else ``train``."""
    u = uniform(df, "holdout", seed, id_cols)
    return df.withColumn(split_col, F.when(u < F.lit(test_fraction), F.lit(TEST)).otherwise(F.lit(TRAIN)))


def train_test(df: DataFrame, test_fraction: float = 0.2, seed: int = 42,
               id_cols: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """The two sides of :func:`holdout_split`, without the split column."""
    u = uniform(df, "holdout", seed, id_cols)
    is_test = u < F.lit(test_fraction)
    return df.filter(~is_test), df.filter(is_test)


def assign_folds(df: DataFrame, num_folds: int = 3, seed: int = 42, fold_col: str = "fold",
                 id_cols: Sequence[str] | None = None) -> DataFrame:
    """Add an integer fold ``0 .. num_folds-1`` drawn uniformly per row."""
    bits = draw_bits(df, "fold", seed, id_cols)
    return df.withColumn(fold_col, F.pmod(bits, F.lit(num_folds)).cast(T.IntegerType()))


def bernoulli_sample(df: DataFrame, fraction: float | dict[float, float] = 0.2,
                     seed: int = 42, label_col: str = "label",
                     id_cols: Sequence[str] | None = None) -> DataFrame:
    """Keep each row with probability ``fraction`` (or its class's fraction).

    With a per-class mapping, classes not in the mapping are not kept, as in
    ``DataFrame.sampleBy``.
    """
    u = uniform(df, "sample", seed, id_cols)
    if isinstance(fraction, dict):
        p: Column = F.lit(0.0)
        for cls, frac in sorted(fraction.items(), reverse=True):
            p = F.when(F.col(label_col) == F.lit(float(cls)), F.lit(float(frac))).otherwise(p)
    else:
        p = F.lit(float(fraction))
    return df.filter(u < p)


def read_stratum(column: Column) -> Column:
    """A class label for stratification; null and NaN form one stratum (null)."""
    value = read_number(column)
    return F.when(~F.isnan(value), value)


def _as_fraction(f: float) -> Fraction:
    frac = Fraction(str(f))
    if not 0 <= frac <= 1:
        raise ValueError(f"fraction must lie in [0, 1], got {f}")
    return frac


def stratum_quotas(strata_counts: DataFrame, fraction: float = 0.2) -> DataFrame:
    """Online quota per stratum from ``(stratum, n)`` counts.

    The online side has ``ceil(f N)`` rows. Each stratum first gets the floor of its
    exact proportional share; the leftover rows go one each to the strata with the
    largest remainders, lower label first, the null stratum last. Arithmetic is
    exact (38-digit whole numbers), so no rounding error moves a row.

    Returns ``stratum, n, quota``. The input has one row per stratum, so the window
    here sees a handful of rows.
    """
    frac = _as_fraction(fraction)
    num, den = frac.numerator, frac.denominator
    dec = T.DecimalType(38, 0)
    total = Window.partitionBy()
    w = strata_counts.select(
        "stratum", F.col("n").cast(dec).alias("n"),
        F.sum(F.col("n").cast(dec)).over(total).alias("total_rows"))
    # ``div`` and ``%`` on whole numbers: no quotient is rounded on the way.
    w = w.withColumn("online_total", F.expr(
        f"(total_rows * {num}BD + {den - 1}BD) div {den}BD").cast(dec)).withColumn(
        "share", (F.col("online_total") * F.col("n")).cast(dec))
    w = (w.withColumn("floor_share", F.expr("share div total_rows").cast(dec))
          .withColumn("remainder", F.expr("share % total_rows").cast(dec)))
    w = w.withColumn("leftover", (F.col("online_total") - F.sum("floor_share").over(total)).cast(dec))
    order = Window.orderBy(F.col("remainder").desc(), F.col("stratum").isNull(), F.col("stratum"))
    w = w.withColumn("priority", F.row_number().over(order))
    quota = F.col("floor_share") + F.when(F.col("priority") <= F.col("leftover"), 1).otherwise(0)
    return w.select("stratum", F.col("n").cast("bigint").alias("n"), quota.cast("bigint").alias("quota"))


def stratified_split(df: DataFrame, stratum: Column, fraction: float = 0.2, seed: int = 42,
                     split_col: str = "split", id_cols: Sequence[str] | None = None) -> DataFrame:
    """Add ``split`` (``online``/``offline``): exactly the stratum quotas go online.

    Within a stratum the rows with the lowest seeded draws go online. The last draw that does
    is found first, from the label and the row identity alone: rows are counted per stratum and
    top 16 bits of the draw, and only the one bucket per stratum in which its quota runs out is
    looked into. Every row is then decided on its own by comparing its draw with that limit.

    Without a row identity, copies of a row share their draw. If the limit falls among them,
    they are counted and dealt out by number.
    """
    draw = draw_bits(df, "strata", seed, id_cols)
    limits = _last_draws(df.select(stratum.alias("_stratum"), draw.alias("_draw")), fraction)
    rows = limits.collect()  # one per class
    table = df.sparkSession.createDataFrame(rows, limits.schema).withColumnRenamed("_stratum", "_limited")
    if len(rows) <= _MOST_BROADCAST:
        table = F.broadcast(table)
    placed = df.select("*", stratum.alias("_stratum"), draw.alias("_draw")).join(
        table, F.col("_stratum").eqNullSafe(F.col("_limited")), "left")
    online = F.coalesce(F.col("_draw") <= F.col("_last"), F.lit(False))
    decided = placed.withColumn(split_col, F.when(online, F.lit(ONLINE)).otherwise(F.lit(OFFLINE)))
    if any(r["_take"] < r["_sharing"] for r in rows):
        shared = F.coalesce((F.col("_draw") == F.col("_last")) & (F.col("_take") < F.col("_sharing")), F.lit(False))
        decided = decided.filter(~shared).unionByName(_deal_out(placed.filter(shared), split_col))
    return decided.select(*df.columns, split_col)


def _last_draws(draws: DataFrame, fraction: float) -> DataFrame:
    """Per stratum with a quota: the ``_last`` draw that goes online, how many rows are ``_sharing``
    that draw, and how many of them the quota can ``_take``."""
    draws = draws.withColumn("_bucket", F.shiftright("_draw", 53 - _BUCKET_BITS))
    buckets = draws.groupBy("_stratum", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    quotas = stratum_quotas(buckets.groupBy(F.col("_stratum").alias("stratum")).agg(F.sum("_n").alias("n")), fraction)
    cut = _reaching(buckets.join(quotas, F.col("_stratum").eqNullSafe(F.col("stratum"))), "_bucket", "quota")
    cut = cut.select("stratum", F.col("_bucket").alias("_cut"), F.col("_rest").alias("_need"))
    inside = draws.join(cut, F.col("_stratum").eqNullSafe(F.col("stratum")) & (F.col("_bucket") == F.col("_cut")))
    counts = inside.groupBy("_stratum", "_need", "_draw").agg(F.count(F.lit(1)).alias("_n"))
    return _reaching(counts, "_draw", "_need").select(
        "_stratum", F.col("_draw").alias("_last"), F.col("_n").alias("_sharing"), F.col("_rest").alias("_take"))


def _reaching(counts: DataFrame, value: str, quota: str) -> DataFrame:
    """The row of each stratum at which the running sum of ``_n`` reaches the quota, with the ``_rest`` it needs."""
    earlier = Window.partitionBy("_stratum").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    rest = F.col(quota) - F.coalesce(F.sum("_n").over(earlier), F.lit(0))
    return counts.withColumn("_rest", rest).filter((F.col("_rest") > 0) & (F.col("_rest") <= F.col("_n")))


def _deal_out(rows: DataFrame, split_col: str) -> DataFrame:
    """Rows that share their stratum's last draw: as many online as the quota can take."""
    counts = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_stratum").orderBy(*rows.columns).rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("_n").over(earlier), F.lit(0))
    numbered = counts.withColumn("_first", first).withColumn("_number", F.explode(F.sequence(F.lit(1), F.col("_n"))))
    online = F.col("_first") + F.col("_number") <= F.col("_take")
    return numbered.select(*rows.columns, F.when(online, F.lit(ONLINE)).otherwise(F.lit(OFFLINE)).alias(split_col))


def class_counts(df: DataFrame, label: Column) -> DataFrame:
    """Rows per non-null, non-NaN label, in ascending label order."""
    value = label.alias("label")
    return (df.select(value).filter(F.col("label").isNotNull() & ~F.isnan("label"))
            .groupBy("label").agg(F.count(F.lit(1)).alias("rows")).orderBy("label"))


def stratified_class_distribution(df: DataFrame, stratum: Column, fraction: float = 0.2) -> DataFrame:
    """Rows per class in the whole table and on each side of :func:`stratified_split`.

    The split gives every stratum exactly its quota online, so the counts follow
    from one aggregation per stratum without assigning rows.
    """
    strata = df.groupBy(stratum.alias("stratum")).agg(F.count(F.lit(1)).alias("n"))
    q = stratum_quotas(strata, fraction).filter(F.col("stratum").isNotNull())
    sides = F.array(
        F.struct(F.lit("all").alias("split"), F.col("n").alias("rows")),
        F.struct(F.lit(OFFLINE).alias("split"), (F.col("n") - F.col("quota")).alias("rows")),
        F.struct(F.lit(ONLINE).alias("split"), F.col("quota").alias("rows")),
    )
    return (q.select(F.col("stratum").alias("label"), F.inline(sides))
            .select("split", "label", F.col("rows").cast("bigint").alias("rows"))
            .orderBy("split", "label"))


def first_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (all of them if fewer); 0 gives none.

    Runs as a per-task top-n followed by one merge of at most ``n`` rows per task.
    """
    if n < 0:
        raise ValueError("n must be non-negative")
    return df.orderBy(*order_by).limit(n)
