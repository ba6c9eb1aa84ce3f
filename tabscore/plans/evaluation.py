"""Jobs over past training runs: scored holdout rows and logged tuning scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.functions.numbers import read_number
from tabscore.operators import calibration, distributions, metrics, tuning
from tabscore.sources.tables import read_table
from tabscore.sources.workspace import new_run_path

PREDICTIONS = "holdout_predictions"
SCORES = "tuning_scores"
GROUP = ["run_id", "family"]
SUBGROUPS = ("Sex", "Age", "Education", "Income")


def predictions(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, PREDICTIONS)


def scores(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, SCORES)


def confusion_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Scored holdout rows per run, family, true class and predicted class."""
    return metrics.confusion_counts(predictions(spark, table_dir), GROUP).select(
        *GROUP, "label", "prediction", F.col("rows").cast("bigint").alias("rows"))


def holdout_class_distribution(spark: SparkSession, table_dir: str) -> DataFrame:
    """Scored holdout rows per run, family and true class."""
    return (predictions(spark, table_dir).groupBy(*GROUP, "label")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows")))


def weighted_f1(spark: SparkSession, table_dir: str) -> DataFrame:
    """Support-weighted F1 of each run's holdout rows per family."""
    return metrics.weighted_f1(predictions(spark, table_dir), GROUP)


def per_class_f1(spark: SparkSession, table_dir: str) -> DataFrame:
    """Support, tp, fp, fn, precision, recall and F1 per class, run and family."""
    confusion = metrics.confusion_counts(predictions(spark, table_dir), GROUP)
    return metrics.class_metrics(confusion, GROUP)


def f1_vs_majority(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each run and family's holdout F1 against always predicting the commonest class."""
    return metrics.f1_against_majority(predictions(spark, table_dir), GROUP)


def roc_auc_by_class(spark: SparkSession, table_dir: str) -> DataFrame:
    """How well each run and family's probabilities rank the members of each class above all others."""
    return distributions.roc_auc_by_class(predictions(spark, table_dir), GROUP)


def calibrate_probabilities(spark: SparkSession, table_dir: str) -> DataFrame:
    """How often each class really occurs at each probability that a run and family gave it."""
    path = new_run_path(spark, "evaluation", "score_pools")
    calibration.score_pools(predictions(spark, table_dir), GROUP).write.parquet(path)
    return calibration.calibrated(spark.read.parquet(path), GROUP)


def subgroup_f1(spark: SparkSession, table_dir: str) -> DataFrame:
    """Weighted F1 of each run and family for people of each sex, age, education and income.

    A respondent whose survey rows disagree on an answer counts as unknown there. Answers are
    settled to one row per respondent first, so repeated survey rows never multiply predictions.
    """
    survey = read_table(spark, table_dir, "survey_rows")
    numbers = [read_number(F.col(c), survey.schema[c].dataType).alias(c) for c in SUBGROUPS]
    answers = survey.select("resp_id", *numbers).groupBy("resp_id").agg(*[
        f(F.when(~F.isnan(c), F.col(c))).alias(f"{c}_{name}")
        for c in SUBGROUPS for name, f in (("low", F.min), ("high", F.max))])
    settled = answers.select("resp_id", *[F.when(F.col(f"{c}_low") == F.col(f"{c}_high"), F.col(f"{c}_low")).alias(c)
                                          for c in SUBGROUPS])
    counted = (predictions(spark, table_dir).join(settled, "resp_id", "left")
               .groupBy(*GROUP, *SUBGROUPS, "label", "prediction").agg(F.count(F.lit(1)).alias("n")))
    each = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("value")) for c in SUBGROUPS])
    group = [*GROUP, "attribute", "value"]
    confusion = (counted.select(*GROUP, F.inline(each), "label", "prediction", "n")
                 .groupBy(*group, "label", "prediction").agg(F.sum("n").alias("rows")))
    return metrics.weighted_f1_of(metrics.class_metrics(confusion, group), group)


def grid_mean_cv_f1(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean cross-validation F1 of every logged grid point."""
    return tuning.grid_means(scores(spark, table_dir))


def best_params(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each run and family's best grid point by mean cv F1, first point on ties."""
    return tuning.best_points(scores(spark, table_dir))


def best_model(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each run's winning family by cv F1, with its holdout F1 alongside."""
    return tuning.winners(scores(spark, table_dir))


def run_leaderboard(spark: SparkSession, table_dir: str) -> DataFrame:
    """The families of each run ranked by their best cv F1, holdout F1 alongside."""
    return tuning.leaderboard(scores(spark, table_dir)).select(
        "run_id", "family", "grid_index", "cv_f1", "test_f1", "rank")


def family_win_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many runs each family wins by cv F1."""
    return tuning.win_counts(scores(spark, table_dir))


def training_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each run's text report, one row per line."""
    return tuning.report_lines(scores(spark, table_dir))
