"""Classification metrics as tables.

Everything starts from confusion counts per (group, true class, predicted class):
one aggregation with map-side partial counts, so a hot group costs one partial
row per task. Per-class and weighted metrics are computed from that small table.

Support-weighted F1 of a group is the sum over true classes ``c`` of
``(n_c / N) * 2 TP_c / (2 TP_c + FP_c + FN_c)``; a class that is never predicted
adds 0. This is what ``MulticlassClassificationEvaluator(metricName='f1')`` reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def confusion_counts(df: DataFrame, group: Sequence[str], label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Rows per (group, label, prediction) that occurs."""
    return df.groupBy(*group, label, prediction).agg(F.count(F.lit(1)).alias("rows"))


def class_metrics(confusion: DataFrame, group: Sequence[str], label: str = "label",
                  prediction: str = "prediction") -> DataFrame:
    """Per (group, class) seen as a label or a prediction: support, tp, fp, fn,
    precision, recall and F1 (each 0 when its denominator is 0)."""
    n = F.col("rows")
    roles = F.array(
        F.struct(F.col(label).alias("class"), n.alias("support"), F.lit(0).cast("bigint").alias("predicted"),
                 F.when(F.col(label) == F.col(prediction), n).otherwise(0).cast("bigint").alias("tp")),
        F.struct(F.col(prediction).alias("class"), F.lit(0).cast("bigint").alias("support"), n.alias("predicted"),
                 F.lit(0).cast("bigint").alias("tp")),
    )
    per_class = (confusion.select(*group, F.inline(roles))
                 .groupBy(*group, "class")
                 .agg(F.sum("support").alias("support"), F.sum("predicted").alias("predicted"),
                      F.sum("tp").alias("tp")))
    tp, sup, pred = F.col("tp"), F.col("support"), F.col("predicted")
    return per_class.select(
        *group, "class", sup.cast("bigint").alias("support"), tp.cast("bigint").alias("tp"),
        (pred - tp).cast("bigint").alias("fp"), (sup - tp).cast("bigint").alias("fn"),
        _ratio(tp, pred).alias("precision"), _ratio(tp, sup).alias("recall"),
        _ratio(2 * tp, sup + pred).alias("f1"))


def weighted_f1(df: DataFrame, group: Sequence[str], label: str = "label",
                prediction: str = "prediction") -> DataFrame:
    """Per group: rows and support-weighted F1."""
    return weighted_f1_of(class_metrics(confusion_counts(df, group, label, prediction), group, label, prediction), group)


def weighted_f1_of(per_class: DataFrame, group: Sequence[str]) -> DataFrame:
    """The same from the table of :func:`class_metrics`."""
    return per_class.groupBy(*group).agg(
        F.sum("support").cast("bigint").alias("rows"),
        (F.sum(F.col("support") * F.col("f1")) / F.sum("support")).alias("weighted_f1"))


def majority_baseline(per_class: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per group: the commonest true class (ties to the lower class) and the
    weighted F1 of predicting it for every row, ``(n_m/N) * 2 n_m / (N + n_m)``."""
    labels = per_class.filter(F.col("support") > 0)
    agg = labels.groupBy(*group).agg(
        F.max_by(F.struct(F.col("class"), F.col("support")),
                 F.struct(F.col("support"), -F.col("class"))).alias("m"),
        F.sum("support").alias("total"))
    n_m, total = F.col("m.support").cast("double"), F.col("total").cast("double")
    return agg.select(*group, F.col("m.class").alias("majority_label"),
                      ((n_m / total) * (2 * n_m) / (total + n_m)).alias("majority_f1"))


def f1_against_majority(df: DataFrame, group: Sequence[str], label: str = "label",
                        prediction: str = "prediction") -> DataFrame:
    """Per group: weighted F1, majority class, its F1, and the lift over it."""
    per_class = class_metrics(confusion_counts(df, group, label, prediction), group, label, prediction)
    f1 = per_class.groupBy(*group).agg(
        (F.sum(F.col("support") * F.col("f1")) / F.sum("support")).alias("weighted_f1"))
    base = majority_baseline(per_class, group)
    return (f1.join(base, list(group))
            .select(*group, "weighted_f1", "majority_label", "majority_f1",
                    (F.col("weighted_f1") - F.col("majority_f1")).alias("lift")))
