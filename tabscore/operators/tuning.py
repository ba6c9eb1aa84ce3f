"""Analytics over logged tuning scores.

A tuning log holds, per training run, one row per (family, grid point, fold) with
the fold's F1 (scope ``cv``) and one row per refit point with its holdout F1
(scope ``holdout``). Rules:

* cv rows equal in run, family, grid point, fold and F1 count once; null or NaN F1
  (a failed fit) is ignored;
* a grid point's cv F1 is the plain mean of its measurements;
* a family's best point has the highest cv F1, ties to the lower grid index;
* a run's winner is the family with the highest best cv F1, ties in family
  order (logistic regression, random forest, decision tree); holdout scores never
  decide.

Runs and families are small groups of a large log: every step is a grouped
aggregation (``max_by`` instead of sorting a group) so no group is ever collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabscore.functions.text import four_decimals, shortest_text

# Classifier families in tie-break and report order.
FAMILY_ORDER = ("LogisticRegression", "RandomForest", "DecisionTree")
# Grid parameters of each family, in grid order (the last varies fastest).
GRID_PARAMS = {
    "LogisticRegression": ("regParam", "elasticNetParam"),
    "RandomForest": ("numTrees", "maxDepth"),
    "DecisionTree": ("maxDepth", "minInstancesPerNode"),
}

POINT = ["run_id", "family", "grid_index"]


def family_rank(family: Column) -> Column:
    """Position of a family in :data:`FAMILY_ORDER`; unknown families come after."""
    rank = F.lit(len(FAMILY_ORDER))
    for i, name in reversed(list(enumerate(FAMILY_ORDER))):
        rank = F.when(family == F.lit(name), F.lit(i)).otherwise(rank)
    return rank


# Scores in [0, 1] times 2**62 are exact integers (for scores of at least 2**-10),
# so their sum is exact; see exact_mean.
_FIXED_POINT = 2.0 ** 62


def exact_mean(column: str) -> Column:
    """Mean of F1-like scores in ``[0, 1]`` that does not depend on summation order.

    Scores are summed exactly as fixed-point integers and the sum is rounded once
    to a double before dividing by the count (as ``statistics.fmean`` does), so
    equal multisets of fold scores always give equal means and ties are real ties.
    """
    scaled = (F.col(column) * F.lit(_FIXED_POINT)).cast("long").cast("decimal(38,0)")
    return F.sum(scaled).cast("double") / F.count(column) / F.lit(_FIXED_POINT)


def _scope(scores: DataFrame, scope: str) -> DataFrame:
    """The rows of one scope, with NaN scores as null."""
    return scores.filter(F.col("scope") == scope).withColumn("f1", F.when(~F.isnan("f1"), F.col("f1")))


def cv_measurements(scores: DataFrame) -> DataFrame:
    return _scope(scores, "cv").dropDuplicates(["run_id", "family", "grid_index", "fold", "f1"])


def grid_means(scores: DataFrame) -> DataFrame:
    """Per grid point with any cv row: params as logged, folds scored, mean cv F1."""
    cv = cv_measurements(scores)
    return cv.groupBy(*POINT).agg(
        F.min_by("params", "logged_at").alias("params"),
        F.count_distinct(F.when(F.col("f1").isNotNull(), F.col("fold"))).alias("folds"),
        exact_mean("f1").alias("cv_f1"),
    ).select(*POINT, "params", F.col("folds").cast("bigint").alias("folds"), "cv_f1")


def best_points(scores: DataFrame) -> DataFrame:
    """Per (run, family) with a scored point: its best grid point, params and cv F1."""
    grid = grid_means(scores).filter(F.col("cv_f1").isNotNull())
    best = grid.groupBy("run_id", "family").agg(
        F.max_by(F.struct("grid_index", "params", "cv_f1"),
                 F.struct(F.col("cv_f1"), -F.col("grid_index"))).alias("b"))
    return best.select("run_id", "family", "b.grid_index", "b.params", "b.cv_f1")


def holdout_scores(scores: DataFrame) -> DataFrame:
    """Holdout F1 per refit point; equal copies count once, a null score counts as
    absent, and if a point was logged with different scores the highest is kept."""
    holdout = _scope(scores, "holdout").dropDuplicates(POINT + ["f1"])
    return holdout.groupBy(*POINT).agg(F.max("f1").alias("test_f1"))


def leaderboard(scores: DataFrame) -> DataFrame:
    """Per (run, family): best point, cv F1, holdout F1 and its rank in the run.

    The rank window is partitioned by run and sees one row per family.
    """
    best = best_points(scores).join(holdout_scores(scores), POINT, "left")
    order = Window.partitionBy("run_id").orderBy(F.col("cv_f1").desc(), family_rank(F.col("family")), "family")
    return best.withColumn("rank", F.row_number().over(order).cast("int"))


def winners(scores: DataFrame) -> DataFrame:
    """Per run with any cv score: the winning family's best point with cv and test F1."""
    board = best_points(scores).join(holdout_scores(scores), POINT, "left")
    key = F.struct(F.col("cv_f1"), -family_rank(F.col("family")))
    win = board.groupBy("run_id").agg(
        F.max_by(F.struct("family", "grid_index", "params", "cv_f1", "test_f1"), key).alias("w"))
    return win.select("run_id", "w.family", "w.grid_index", "w.params", "w.cv_f1", "w.test_f1")


def win_counts(scores: DataFrame) -> DataFrame:
    """Runs won per family: the three known families and any other family in the
    log, each listed even when it never wins (zero)."""
    known = scores.sparkSession.createDataFrame([(f,) for f in FAMILY_ORDER], "family string")
    families = scores.select("family").union(known).distinct()
    wins = winners(scores).groupBy("family").agg(F.count(F.lit(1)).alias("wins"))
    return (families.join(wins, "family", "left")
            .select("family", F.coalesce("wins", F.lit(0)).cast("bigint").alias("wins")))


def params_text(family: Column, params: Column) -> Column:
    """``{'name': value, ...}`` with the family's grid parameters first, in grid order."""
    order = F.lit(None).cast("array<string>")
    for name, names in GRID_PARAMS.items():
        order = F.when(family == F.lit(name), F.array(*[F.lit(n) for n in names])).otherwise(order)
    keys = F.map_keys(params)
    known = F.filter(F.coalesce(order, F.array().cast("array<string>")), lambda k: F.array_contains(keys, k))
    ordered = F.array_union(known, keys)
    items = F.transform(ordered, lambda k: F.concat(F.lit("'"), k, F.lit("': "), F.element_at(params, k)))
    return F.concat(F.lit("{"), F.array_join(items, ", "), F.lit("}"))


def report_lines(scores: DataFrame) -> DataFrame:
    """Each run's text report, one row per line: ``run_id, line_no, line``.

    The winner's scores are printed at full precision (shortest round-tripping
    decimal), every candidate's to four decimals. The winner and the candidate
    list come from one aggregation per run; a run has one candidate per family,
    so the collected list is bounded by the number of families.
    """
    board = best_points(scores).join(holdout_scores(scores), POINT, "left").select(
        "run_id", "family", "cv_f1", family_rank(F.col("family")).alias("family_rank"),
        params_text(F.col("family"), F.col("params")).alias("params_text"),
        shortest_text("cv_f1").alias("cv_full"), shortest_text("test_f1").alias("test_full"),
        four_decimals("cv_f1").alias("cv_4"), four_decimals("test_f1").alias("test_4"))
    candidate = F.struct(
        F.col("family_rank"), F.col("family"),
        F.concat(F.col("family"), F.lit(": cv_f1="), F.col("cv_4"), F.lit(", test_f1="), F.col("test_4"),
                 F.lit(", params="), F.col("params_text")).alias("line"))
    winner = F.struct(F.col("family"), F.col("cv_full"), F.col("test_full"), F.col("params_text"))
    per_run = board.groupBy("run_id").agg(
        F.max_by(winner, F.struct(F.col("cv_f1"), -F.col("family_rank"))).alias("w"),
        F.array_sort(F.collect_list(candidate)).alias("candidates"))
    head = F.array(
        F.concat(F.lit("best_algorithm="), F.col("w.family")),
        F.concat(F.lit("best_cv_f1="), F.col("w.cv_full")),
        F.concat(F.lit("best_test_f1="), F.col("w.test_full")),
        F.concat(F.lit("best_params="), F.col("w.params_text")),
        F.lit(""),
        F.lit("--- All candidates ---"),
    )
    lines = F.concat(head, F.transform("candidates", lambda c: c["line"]))
    return per_run.select("run_id", F.posexplode(lines).alias("pos", "line")).select(
        "run_id", (F.col("pos") + 1).cast("int").alias("line_no"), "line")
