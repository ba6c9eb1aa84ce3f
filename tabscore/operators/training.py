"""Tuning and fitting classifiers with MLlib.

Three families, each a pipeline of the feature stages and one classifier, tuned by
k-fold grid search on weighted F1:

* logistic regression - multinomial, at most 50 iterations, with intercept;
  grid ``regParam`` {0.0, 0.1} x ``elasticNetParam`` {0.0, 0.5};
* random forest - seed 42, Gini, 32 bins, bootstrap;
  grid ``numTrees`` {20, 50} x ``maxDepth`` {5, 10};
* decision tree - seed 42, Gini, 32 bins;
  grid ``maxDepth`` {5, 10} x ``minInstancesPerNode`` {1, 10}.

In each grid the last parameter varies fastest. Folds come from a seeded per-row
draw, so they do not depend on partitioning. The best point of each family (ties to the earlier point) is refit
on all training rows; the winner is the family with the best cross-validated F1
(ties to the earlier family). Holdout F1 is reported, never used to choose.

Fitting is distributed by MLlib (gradient aggregation for logistic regression,
per-node histograms for trees); only model parameters and metrics reach the
driver. The fits are independent and are submitted from several driver threads
(:func:`in_threads`), so their jobs share the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from statistics import fmean

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscore.operators.features import FEATURES, feature_pipeline, feature_stages
from tabscore.operators.splits import assign_folds
from tabscore.spec import SURVEY_SPEC, FeatureSpec

FOLD = "fold"
# Rows in all fits that run at the same time. A forest of 50 trees keeps up to 1 KB for each while it grows.
_ROWS_IN_FITS = 16_000_000


@dataclass(frozen=True)
class Family:
    """A classifier family: how to build its estimator and its parameter grid."""

    name: str
    make: Callable[[FeatureSpec], object]
    grid: tuple[tuple[str, tuple], ...]

    def estimator(self, spec: FeatureSpec):
        return self.make(spec)


def _logistic(spec: FeatureSpec):
    return LogisticRegression(featuresCol=FEATURES, labelCol=spec.label_output, family="multinomial",
                              maxIter=50, fitIntercept=True)


def _forest(spec: FeatureSpec):
    # Each row remembers its node in every tree, so that no level starts at the roots again. The trees
    # are the same. Ten levels are quickly computed anew, so no checkpoints are written.
    return RandomForestClassifier(featuresCol=FEATURES, labelCol=spec.label_output, seed=42,
                                  cacheNodeIds=True, checkpointInterval=-1)


def _tree(spec: FeatureSpec):
    return DecisionTreeClassifier(featuresCol=FEATURES, labelCol=spec.label_output, seed=42)


# The families in tie-break order, with their grids (last parameter fastest).
LOGISTIC_REGRESSION = Family("LogisticRegression", _logistic,
                             (("regParam", (0.0, 0.1)), ("elasticNetParam", (0.0, 0.5))))
RANDOM_FOREST = Family("RandomForest", _forest, (("numTrees", (20, 50)), ("maxDepth", (5, 10))))
DECISION_TREE = Family("DecisionTree", _tree, (("maxDepth", (5, 10)), ("minInstancesPerNode", (1, 10))))
FAMILIES = (LOGISTIC_REGRESSION, RANDOM_FOREST, DECISION_TREE)


def grid_settings(family: Family) -> list[dict[str, object]]:
    """The grid points as plain ``{name: value}`` dicts, in grid order."""
    points: list[dict[str, object]] = [{}]
    for name, values in family.grid:
        points = [dict(p, **{name: v}) for p in points for v in values]
    return points


def settings_text(settings: dict[str, object]) -> str:
    """``name=value`` pairs joined by ``, `` in the order given."""
    return ", ".join(f"{k}={v}" for k, v in settings.items())


def model_pipeline(classifier, spec: FeatureSpec = SURVEY_SPEC) -> Pipeline:
    """Feature stages and the classifier, fitted and saved as one unit."""
    return Pipeline(stages=feature_stages(spec) + [classifier])


def f1_evaluator(spec: FeatureSpec = SURVEY_SPEC) -> MulticlassClassificationEvaluator:
    """Support-weighted multiclass F1 over true classes."""
    return MulticlassClassificationEvaluator(labelCol=spec.label_output, predictionCol="prediction",
                                             metricName="f1")


def check_trainable(df: DataFrame, spec: FeatureSpec = SURVEY_SPEC) -> None:
    """Fail early, with a clear message, on rows MLlib cannot learn from.

    Labels must be non-negative whole numbers, and features must be finite (one
    infinite value turns a whole standardized column into NaN). Cleaning keeps
    infinities on purpose, so this is checked here, in one aggregation.
    """
    label = F.col(spec.label_output)
    bad_label = F.count(F.when((label < 0) | (label != F.floor(label)), 1)).alias("bad_label")
    infinite = F.lit(False)
    for c in spec.features:
        infinite = infinite | (F.abs(F.col(c)) == F.lit(float("inf")))
    bad_value = F.count(F.when(infinite, 1)).alias("bad_value")
    row = df.agg(bad_label, bad_value).collect()[0]
    if row["bad_label"]:
        raise ValueError(f"{row['bad_label']} rows have a label that is not a non-negative whole number")
    if row["bad_value"]:
        raise ValueError(f"{row['bad_value']} rows have an infinite feature value")


def evaluate_f1(model, df: DataFrame, spec: FeatureSpec = SURVEY_SPEC) -> float:
    return float(f1_evaluator(spec).evaluate(model.transform(df)))


def majority_class(df: DataFrame, spec: FeatureSpec = SURVEY_SPEC) -> float:
    """The commonest label (ties to the lower one)."""
    row = (df.groupBy(spec.label_output).agg(F.count(F.lit(1)).alias("n"))
           .agg(F.max_by(spec.label_output, F.struct(F.col("n"), -F.col(spec.label_output))).alias("m"))
           .collect()[0])
    return float(row["m"])


def label_counts(df: DataFrame, spec: FeatureSpec = SURVEY_SPEC) -> dict[float, int]:
    """Rows per label, in one aggregation; one entry per class, so it is small."""
    return {r[spec.label_output]: r["n"]
            for r in df.groupBy(spec.label_output).agg(F.count(F.lit(1)).alias("n")).collect()}


def majority_of(counts: dict[float, int]) -> float:
    """The commonest label of a count table (ties to the lower label)."""
    return min(counts, key=lambda label: (-counts[label], label))


def constant_f1_of(counts: dict[float, int], value: float) -> float:
    """Weighted F1 of predicting ``value`` for every row with these label counts:
    ``(n_v / N) * 2 n_v / (N + n_v)``; other classes add 0."""
    total, n = sum(counts.values()), counts.get(value, 0)
    return 0.0 if total == 0 else (n / total) * (2 * n) / (total + n)


def constant_f1(df: DataFrame, value: float, spec: FeatureSpec = SURVEY_SPEC) -> float:
    """Weighted F1 of predicting ``value`` for every row of ``df``."""
    return float(f1_evaluator(spec).evaluate(df.withColumn("prediction", F.lit(float(value)))))


@dataclass
class GridScore:
    family: str
    grid_index: int
    settings: dict[str, object]
    cv_f1: float


@dataclass
class CandidateResult:
    """A tuned family: best point, its scores and the refit pipeline."""

    family: str
    grid_index: int
    settings: dict[str, object]
    cv_f1: float
    test_f1: float | None
    model: PipelineModel | None = field(repr=False, default=None)
    grid: list[GridScore] = field(default_factory=list)


@dataclass(frozen=True)
class PreparedRows:
    """The model vectors and labels that classifiers learn from and are scored on, with the fitted
    feature stages that made them."""

    stages: PipelineModel
    train: DataFrame
    held_out: DataFrame | None
    train_rows: int
    spec: FeatureSpec = SURVEY_SPEC

    def fit(self, family: Family, settings: dict[str, object]) -> PipelineModel:
        """The same model that :func:`fit_pipeline` learns from the rows before preparation."""
        return PipelineModel(self.stages.stages + [_classifier(family, settings, self.spec).fit(self.train)])

    def f1(self, model: PipelineModel) -> float:
        return evaluate_f1(model.stages[-1], self.held_out, self.spec)


@contextmanager
def prepared_rows(train: DataFrame, held_out: DataFrame | None, spec: FeatureSpec = SURVEY_SPEC) -> Iterator[PreparedRows]:
    """Fit the feature stages on ``train`` and keep the vectors of both sides while models are fitted.

    Every classifier passes over its rows many times. All that learn from the same rows share these.
    """
    stages = feature_pipeline(spec).fit(train)
    kept = [persist(stages.transform(df).select(spec.label_output, FEATURES)) for df in (train, held_out) if df is not None]
    try:
        yield PreparedRows(stages, kept[0], kept[1] if len(kept) > 1 else None, kept[0].count(), spec)
    finally:
        for df in kept:
            df.unpersist()


def fits_at_a_time(rows: int, wanted: int) -> int:
    """How many models may learn from ``rows`` rows each at the same time, at most ``wanted``.

    On small tables many fits together keep the cluster busy. On large ones a single fit does, and
    more of them would only push each other's rows out of memory.
    """
    return max(1, min(wanted, _ROWS_IN_FITS // max(1, rows)))


def search_grids(train: DataFrame, families: Sequence[Family] = FAMILIES, spec: FeatureSpec = SURVEY_SPEC,
                 num_folds: int = 3, seed: int = 42, parallelism: int = 2) -> list[list[GridScore]]:
    """Per family, every grid point with its mean ``num_folds``-fold F1.

    Fold by fold, the feature stages are fitted on the fold's training rows, and all points of all families learn from
    the vectors that they give. ``parallelism`` models are fitted at a time for each family, or
    fewer on large tables. Persist ``train`` before.
    """
    folded = train if FOLD in train.columns else assign_folds(train, num_folds, seed, FOLD)
    grids = [grid_settings(family) for family in families]
    # The last points of a grid take the longest, so they start first.
    tasks = sorted(((f, point) for f, grid in enumerate(grids) for point in range(len(grid))), key=lambda t: -t[1])
    scores: dict[tuple[int, int], list[float]] = {task: [] for task in tasks}
    for fold in range(num_folds):
        with prepared_rows(folded.filter(F.col(FOLD) != fold), folded.filter(F.col(FOLD) == fold), spec) as rows:
            def score(task: tuple[int, int]) -> float:
                return rows.f1(rows.fit(families[task[0]], grids[task[0]][task[1]]))

            threads = fits_at_a_time(rows.train_rows, parallelism * len(families))
            for task, f1 in zip(tasks, in_threads(score, tasks, threads)):
                scores[task].append(f1)
    return [[GridScore(family.name, i, settings, fmean(scores[f, i])) for i, settings in enumerate(grids[f])]
            for f, family in enumerate(families)]


def cross_validate(train: DataFrame, family: Family, spec: FeatureSpec = SURVEY_SPEC, num_folds: int = 3,
                   seed: int = 42, parallelism: int = 2) -> list[GridScore]:
    """:func:`search_grids` for one family."""
    return search_grids(train, [family], spec, num_folds, seed, parallelism)[0]


def in_threads(fn: Callable, items: Sequence, threads: int) -> list:
    """``fn`` applied to every item from threads that submit Spark jobs, results in order.

    Jobs keep the caller's job group and scheduler pool, so cancelling the group stops them.
    """
    with ThreadPoolExecutor(max_workers=max(1, threads), thread_name_prefix="fit") as pool:
        jobs = [pool.submit(inheritable_thread_target(partial(fn, item))) for item in items]
        return [job.result() for job in jobs]


def best_index(scores: Sequence[float]) -> int:
    """Index of the highest score, the first one on ties."""
    best = 0
    for i, s in enumerate(scores):
        if s > scores[best]:
            best = i
    return best


def compare_models(train: DataFrame, test: DataFrame | None, families: Sequence[Family] = FAMILIES,
                   spec: FeatureSpec = SURVEY_SPEC, num_folds: int = 3, seed: int = 42,
                   parallelism: int = 2) -> list[CandidateResult]:
    """Tune every family, refit its best point on all of ``train`` and score it on ``test``, if given.

    Results come in family order.
    """
    grids = search_grids(train, families, spec, num_folds, seed, parallelism)
    best = [grid[best_index([g.cv_f1 for g in grid])] for grid in grids]
    with prepared_rows(train, test, spec) as rows:
        def refit(f: int) -> CandidateResult:
            model = rows.fit(families[f], best[f].settings)
            test_f1 = rows.f1(model) if test is not None else None
            return CandidateResult(families[f].name, best[f].grid_index, best[f].settings, best[f].cv_f1, test_f1,
                                   model, grids[f])

        return in_threads(refit, range(len(families)), fits_at_a_time(rows.train_rows, len(families)))


def choose_best(results: Sequence[CandidateResult]) -> CandidateResult:
    """The candidate with the highest cross-validated F1, the earlier one on ties."""
    return results[best_index([r.cv_f1 for r in results])]


def fit_pipeline(train: DataFrame, family: Family, settings: dict[str, object],
                 spec: FeatureSpec = SURVEY_SPEC) -> PipelineModel:
    """Fit one family at one grid point, scaling included, as a single model."""
    return model_pipeline(_classifier(family, settings, spec), spec).fit(train)


def _classifier(family: Family, settings: dict[str, object], spec: FeatureSpec):
    classifier = family.estimator(spec)
    return classifier.copy({classifier.getParam(name): value for name, value in settings.items()})


def persist(df: DataFrame) -> DataFrame:
    """Keep a reused training input in executor memory, spilling to disk; lost
    blocks are recomputed from the scan."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)
