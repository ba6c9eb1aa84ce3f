"""Permutation importance: what a model loses when one feature is scrambled."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabscore.functions.draws import identity_columns, uniform
from tabscore.operators import metrics
from tabscore.spec import SURVEY_SPEC, FeatureSpec

_GROUP_ROWS = 100_000
_NONE = ""  # the variant with no feature scrambled


def scramble(df: DataFrame, columns: tuple[str, ...], seed: int = 42) -> DataFrame:
    """``df`` with ``_new_<column>`` for each column: its values, dealt out anew among the rows.

    Rows are split at random into groups of about ``_GROUP_ROWS``, so that no task sorts them all.
    In each group and for each column the rows stand in a random circle, and every row takes the
    value of the next one. The draws depend on the seed and the rows' identity alone.
    """
    groups = -(-df.count() // _GROUP_ROWS) or 1
    ties = identity_columns(df)
    rows = df.withColumn("_group", F.floor(uniform(df, "scramble", seed) * groups))
    for c in columns:
        circle = Window.partitionBy("_group").orderBy(uniform(df, f"scramble {c}", seed), *ties)
        first = F.first(c).over(circle.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        rows = rows.withColumn(f"_new_{c}", F.lead(c).over(circle)).withColumn(
            f"_new_{c}", F.coalesce(f"_new_{c}", first))
    return rows


def scrambled_f1(model: PipelineModel, test: DataFrame, spec: FeatureSpec = SURVEY_SPEC, seed: int = 42) -> DataFrame:
    """Per feature: ``base_f1`` of the clean rows ``test``, ``shuffled_f1`` with the feature's values
    scrambled, ``importance`` (the difference) and ``rank``, ties in feature order."""
    rows = scramble(test.select(spec.label_output, *spec.features, *identity_names(test)), spec.features, seed)
    variants = F.array(*[
        F.struct(F.lit(v).alias("feature"), *[F.col(f"_new_{c}" if c == v else c).alias(c) for c in spec.features])
        for v in (_NONE, *spec.features)])
    scored = model.transform(rows.select(spec.label_output, F.inline(variants)))
    f1 = metrics.weighted_f1(scored, ["feature"], spec.label_output)
    base = f1.filter(F.col("feature") == _NONE).select(F.col("weighted_f1").alias("base_f1"))
    place = F.array_position(F.array(*map(F.lit, spec.features)), F.col("feature"))
    # One row per feature from here on.
    best_first = Window.orderBy(F.col("importance").desc(), place)
    return (f1.filter(F.col("feature") != _NONE).join(F.broadcast(base))
            .select("feature", "base_f1", F.col("weighted_f1").alias("shuffled_f1"),
                    (F.col("base_f1") - F.col("weighted_f1")).alias("importance"))
            .withColumn("rank", F.row_number().over(best_first).cast("int")))


def identity_names(df: DataFrame) -> list[str]:
    """The row key, where the table has one."""
    from tabscore.functions.draws import ROW_KEY

    return [c for c in df.columns if c == ROW_KEY]
