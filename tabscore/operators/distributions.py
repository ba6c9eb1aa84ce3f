"""Exact statistics on the order of values: area under the ROC curve, distance of distributions.

Rows are first counted per distinct value, with partial counts in every task. Running sums over
the values are then taken in two steps, over ranges of values and inside each range, so no group
is sorted by one task, however large its share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANGES = 4096  # per unit of value


def with_sums_below(counts: DataFrame, group: Sequence[str], value: str, sums: Sequence[str]) -> DataFrame:
    """``counts``, which has one row per group and value, with ``<name>_below`` for each of
    ``sums``: its sum over the group's smaller values.

    Null values come first. Null groups are groups like others.
    """
    bound = float(1 << 40)  # infinities go to the outermost ranges
    scaled = F.greatest(F.least(F.col(value) * F.lit(float(_RANGES)), F.lit(bound)), F.lit(-bound))
    rows = counts.select("*", F.struct(*group).alias("_group"), F.floor(
        F.when(F.col(value).isNull(), F.lit(-2 * bound)).otherwise(scaled)).alias("_range"))
    ranges = rows.groupBy("_group", "_range").agg(*[F.sum(c).alias(f"_{c}") for c in sums])
    earlier = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select("_group", "_range", *[
        F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in sums])
    inside = Window.partitionBy("_group", "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(starts, ["_group", "_range"]).select(*counts.columns, *[
        (F.col(f"_{c}") + F.coalesce(F.sum(c).over(inside), F.lit(0))).alias(f"{c}_below") for c in sums])


def scores_by_class(df: DataFrame, group: Sequence[str], classes: int = 3, label: str = "label",
                    probability: str = "probability") -> DataFrame:
    """``*group, class, score, positive``: each row once per class, with the class's entry of
    ``probability`` (null where it is missing, null or NaN) and whether the row belongs to the class."""
    def scored(c: int) -> Column:
        score = F.get(probability, F.lit(c)).cast("double")
        return F.struct(F.lit(float(c)).alias("class"), F.when(~F.isnan(score), score).alias("score"))

    each = df.select(*group, F.col(label).alias("_label"), F.inline(F.array(*map(scored, range(classes)))))
    return each.select(*group, "class", "score", F.col("_label").eqNullSafe(F.col("class")).alias("positive"))


def roc_auc_by_class(df: DataFrame, group: Sequence[str], classes: int = 3, label: str = "label",
                     probability: str = "probability") -> DataFrame:
    """Per group and class: ``positives``, ``negatives`` and ``auc``, the share of pairs of a
    positive and a negative in which the positive has the higher score, ties counting one half.

    A row without a score for a class is left out there. ``auc`` is null without any pair.
    """
    has_score, positive = F.col("score").isNotNull(), F.col("positive")
    counts = scores_by_class(df, group, classes, label, probability).groupBy(*group, "class", "score").agg(
        F.count(F.when(has_score & positive, 1)).alias("positives"),
        F.count(F.when(has_score & ~positive, 1)).alias("negatives"))
    ranked = with_sums_below(counts, [*group, "class"], "score", ["negatives"])
    # Twice the won pairs, as whole numbers: the result doesn't depend on the order of adding.
    won = F.col("positives").cast("decimal(20,0)") * (2 * F.col("negatives_below") + F.col("negatives"))
    total = ranked.groupBy(*group, "class").agg(
        F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives"), F.sum(won).alias("won"))
    pairs = F.col("positives").cast("double") * F.col("negatives")
    return total.select(*group, "class", "positives", "negatives",
                        F.when(pairs > 0, F.col("won").cast("double") / 2 / pairs).alias("auc"))


def _value_counts(df: DataFrame, group: Sequence[str], columns: Sequence[str], times: str) -> DataFrame:
    """``*group, feature, value`` and how often ``df`` has the value in the column ``feature``."""
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in columns])
    return df.select(*group, F.inline(cells)).groupBy(*group, "feature", "value").agg(F.count(F.lit(1)).alias(times))


def distribution_distance(df: DataFrame, reference: DataFrame, group: str, columns: Sequence[str]) -> DataFrame:
    """Per group of ``df`` and column: ``rows``, and ``distance``, the largest difference between
    the shares of values at most x in the group and in ``reference``, over all numbers x.

    Between two values of the group its share stays the same, and the reference's only rises.
    The largest difference is therefore found at one of the group's values or just below it, and
    no group meets all reference values. Values must not be null or NaN. ``distance`` is null
    for an empty reference.
    """
    own = with_sums_below(_value_counts(df, [group], columns, "own"), [group, "feature"], "value", ["own"])
    totals = df.groupBy(group).agg(F.count(F.lit(1)).alias("rows"))
    known = _value_counts(reference, [], columns, "known")
    asked = own.select("feature", "value").distinct().withColumn("known", F.lit(0).cast("bigint"))
    shares = with_sums_below(known.unionByName(asked).groupBy("feature", "value").agg(F.sum("known").alias("known")),
                             ["feature"], "value", ["known"])
    n = reference.count()
    placed = own.join(shares, ["feature", "value"]).join(totals, group)

    def apart(own_rows: Column, known_rows: Column) -> Column:
        return F.abs(own_rows / F.col("rows") - known_rows / F.lit(float(n or 1)))

    below, at = F.col("own_below"), F.col("known_below")
    distance = F.greatest(apart(below, at), apart(below + F.col("own"), at + F.col("known")))
    return placed.groupBy(group, "feature", "rows").agg(
        F.max(distance if n else F.lit(None).cast("double")).alias("distance"))
