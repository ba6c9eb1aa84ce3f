"""Jobs that learn from the survey table: feature vectors, scaling, model fits,
tuning, the saved best model and scoring with it.

Training jobs save what they learn under the shared folder, keyed by a digest
of the input table's files and of the training configuration:
``models/<digest>-<config>/<rows>/``. Every training run adds a version there, with ``model``
(the fitted pipeline), ``report`` (text) and ``candidates`` (a table), and makes it live once it is
complete. Scoring jobs load the live model and train one first only when there is none yet.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.functions.draws import ROW_KEY
from tabscore.operators import (cleaning, distributions, features, importance, messages, metrics, rescue, splits,
                                training)
from tabscore.plans import survey as survey_jobs
from tabscore.plans.requests import decode_and_clean_requests, requests
from tabscore.sources import artifacts, keyed_table
from tabscore.sources.registry import ModelRegistry
from tabscore.sources.tables import evenly, table_path
from tabscore.sources.workspace import input_fingerprint, new_run_path, shared_path
from tabscore.spec import SURVEY_SPEC, FeatureSpec, MissingColumnsError

log = logging.getLogger(__name__)

SPEC = SURVEY_SPEC
KEY = "resp_id"
ALL_ROWS, OFFLINE_ROWS = "all", "offline"
PARALLELISM = 4
# Partitions of the training rows, at least; part of what a forest is learned from.
PARTITIONS = 8
_ROWS_PER_PARTITION = 500_000


@dataclass(frozen=True)
class TrainingSettings:
    """How a training job splits, tunes and spreads its rows.

    ``partitions`` bounds how many tasks can work on one fit; by default it grows with the table.
    """

    folds: int = 3
    test_fraction: float = 0.2
    parallelism: int = PARALLELISM
    partitions: int | None = None


# Whether blood pressure is high, told from other answers.
BLOOD_PRESSURE_SPEC = FeatureSpec(
    label="HighBP",
    binary=("HighChol", "Smoker", "Stroke", "HeartDiseaseorAttack", "PhysActivity", "DiffWalk", "Sex"),
    ordinal=("GenHlth", "Age", "Income"), continuous=("BMI",))


def _clean(spark: SparkSession, table_dir: str) -> DataFrame:
    return survey_jobs.clean_training_rows(spark, table_dir)


def partitions_for(table: DataFrame) -> int:
    """Partitions to train on ``table`` with: the same on every cluster, and more for large tables."""
    return max(PARTITIONS, -(-table.count() // _ROWS_PER_PARTITION))


def _partitions(spark: SparkSession, table_dir: str) -> int:
    return partitions_for(survey_jobs.survey(spark, table_dir))


def assemble_continuous_vector(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every row's three continuous answers as one vector (as an array); invalid cells are NaN."""
    cast = cleaning.cast_known_columns(survey_jobs.survey(spark, table_dir), SPEC)
    packed = features.continuous_assembler(SPEC).transform(cast)
    return packed.select(KEY, features.as_array(features.CONTINUOUS_RAW))


def assemble_feature_vector(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every row's 21 features, unscaled, in the model's slot order; invalid cells are NaN."""
    cast = cleaning.cast_known_columns(survey_jobs.survey(spark, table_dir), SPEC)
    packed = features.raw_feature_assembler(SPEC).transform(cast)
    return packed.select(KEY, features.as_array(features.FEATURES))


def scaler_moments(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean and sample standard deviation of each continuous feature over the clean rows."""
    return features.moments(_clean(spark, table_dir), SPEC)


def standard_scale(spark: SparkSession, table_dir: str) -> DataFrame:
    """Clean rows with their continuous features z-scored by the scaler fitted on them."""
    clean = _clean(spark, table_dir)
    stages = features.feature_pipeline(SPEC).getStages()[:2]
    scaled = Pipeline(stages=stages).fit(clean).transform(clean)
    z = features.as_array(features.CONTINUOUS_SCALED, "z")
    return scaled.select(KEY, z).select(KEY, *[F.col("z")[i].alias(f"{c}_z") for i, c in enumerate(SPEC.continuous)])


def prepare_feature_vectors(spark: SparkSession, table_dir: str) -> DataFrame:
    """Clean rows as 21-slot model vectors from the feature preparation fitted on them."""
    clean = _clean(spark, table_dir)
    vectors = features.feature_pipeline(SPEC).fit(clean).transform(clean)
    return vectors.select(KEY, SPEC.label_output, features.as_array(features.FEATURES))


def score_request_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Clean request messages as model vectors, with the preparation fitted on clean survey rows."""
    prep = features.feature_pipeline(SPEC).fit(_clean(spark, table_dir))
    vectors = prep.transform(decode_and_clean_requests(spark, table_dir))
    return vectors.select("partition", "offset", features.as_array(features.FEATURES))


@contextmanager
def train_test_rows(clean: DataFrame, partitions: int = PARTITIONS,
                    test_fraction: float = 0.2) -> Iterator[tuple[DataFrame, DataFrame]]:
    """The seeded train and test sides of ``clean``, for the duration of a fit.

    The clean rows are dealt out to ``partitions`` partitions, persisted once, and both
    sides are filters of that one cached frame: one scan and one shuffle, and no cached
    data is left behind. Models depend on ``partitions``.
    """
    base = training.persist(evenly(clean, partitions))
    try:
        yield splits.train_test(base, test_fraction, seed=42)
    finally:
        base.unpersist()


def _single_fit(spark: SparkSession, table_dir: str, family: training.Family,
                settings: dict[str, object]) -> DataFrame:
    with train_test_rows(_clean(spark, table_dir), _partitions(spark, table_dir)) as (train, test):
        training.check_trainable(train, SPEC)
        model = training.fit_pipeline(train, family, settings, SPEC)
        test_f1 = training.evaluate_f1(model, test, SPEC)
        train_counts, test_counts = training.label_counts(train, SPEC), training.label_counts(test, SPEC)
    majority_f1 = training.constant_f1_of(test_counts, training.majority_of(train_counts))
    train_rows, test_rows = sum(train_counts.values()), sum(test_counts.values())
    row = (family.name, training.settings_text(settings), train_rows, test_rows, test_f1, majority_f1)
    return spark.createDataFrame([row], "family string, params string, train_rows bigint, test_rows bigint, "
                                        "test_f1 double, majority_f1 double")


def logistic_regression_fit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Multinomial logistic regression (no penalty) on the train rows, scored on the test rows."""
    return _single_fit(spark, table_dir, training.LOGISTIC_REGRESSION, {"regParam": 0.0, "elasticNetParam": 0.0})


def random_forest_fit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Random forest (50 trees, depth 10) on the train rows, scored on the test rows."""
    return _single_fit(spark, table_dir, training.RANDOM_FOREST, {"numTrees": 50, "maxDepth": 10})


def decision_tree_fit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Decision tree (depth 10, at least 10 rows per node) on the train rows, scored on the test rows."""
    return _single_fit(spark, table_dir, training.DECISION_TREE, {"maxDepth": 10, "minInstancesPerNode": 10})


def train_balanced_classifier(spark: SparkSession, table_dir: str, home: str | None = None) -> DataFrame:
    """What the rare classes gain, and the others lose, when all classes weigh the same in training.

    Fits the logistic regression of :func:`logistic_regression_fit` twice, and returns recall and
    precision of both models per class of the test rows. The balanced one is saved, scaling
    included, at ``<home>/model`` (by default in a new folder under the shared one).
    """
    home = home or new_run_path(spark, "models", "balanced")
    settings = {"regParam": 0.0, "elasticNetParam": 0.0}
    label = SPEC.label_output
    with train_test_rows(_clean(spark, table_dir), _partitions(spark, table_dir)) as (train, test):
        training.check_trainable(train, SPEC)
        counts = training.label_counts(train, SPEC)
        weights = F.create_map(*[F.lit(x) for c, n in counts.items() for x in (c, sum(counts.values()) / (len(counts) * n))])
        plain = training.fit_pipeline(train, training.LOGISTIC_REGRESSION, settings, SPEC)
        balanced = training.fit_pipeline(train.withColumn("_weight", weights[F.col(label)]), training.LOGISTIC_REGRESSION,
                                         settings | {"weightCol": "_weight"}, SPEC)
        artifacts.save_model(balanced, f"{home}/model")
        scored = plain.transform(test).select(*SPEC.features, label, F.col("prediction").alias("plain"))
        scored = balanced.transform(scored).select(label, "plain", F.col("prediction").alias("balanced"))
        plainly, evenly_weighted = (
            metrics.class_metrics(metrics.confusion_counts(scored, [], label, m), [], label, m).select(
                "class", F.col("support").alias(f"rows_{m}"), F.col("recall").alias(f"recall_{m}"),
                F.col("precision").alias(f"precision_{m}")) for m in ("plain", "balanced"))
        table = plainly.filter("rows_plain > 0").join(evenly_weighted, "class").select(
            "class", F.col("rows_plain").alias("test_rows"), "recall_plain", "recall_balanced",
            "precision_plain", "precision_balanced")
        rows = table.collect()  # one per class, counted while the split is still cached
    return spark.createDataFrame(rows, table.schema)


def cross_validate_family(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every grid point of each family scored by 3-fold cross-validated F1 on the train rows.

    Each family's best point is refit on all train rows and saved under the shared folder.
    """
    home = new_run_path(spark, "models", "families")
    with train_test_rows(_clean(spark, table_dir), _partitions(spark, table_dir)) as (train, _):
        training.check_trainable(train, SPEC)
        tuned = training.compare_models(train, None, training.FAMILIES, SPEC, parallelism=PARALLELISM)
    for best in tuned:
        artifacts.save_model(best.model, f"{home}/{best.family}")
    rows = [(g.family, g.grid_index, training.settings_text(g.settings), g.cv_f1, g.grid_index == best.grid_index)
            for best in tuned for g in best.grid]
    return spark.createDataFrame(rows, "family string, grid_index int, params string, cv_f1 double, is_best boolean")


def training_fingerprint() -> str:
    """Digest of everything that decides what training learns besides the input:
    library version, feature roles, families and grids, seeds and fractions."""
    import hashlib

    from tabscore import __version__

    config = (__version__, SPEC, [(f.name, f.grid) for f in training.FAMILIES], 42, 0.2, 3)
    return hashlib.sha1(repr(config).encode()).hexdigest()[:12]


def model_home(spark: SparkSession, table_dir: str, rows: str = ALL_ROWS) -> str:
    """Registry folder of the best model learned from this table's files with this
    training configuration."""
    digest = input_fingerprint(spark, table_path(table_dir, survey_jobs.SURVEY))
    return shared_path(spark, "models", f"{digest}-{training_fingerprint()}", rows)


def _labelled_rows(spark: SparkSession, table_dir: str, rows: str) -> DataFrame:
    if rows == ALL_ROWS:
        return _clean(spark, table_dir)
    if rows == OFFLINE_ROWS:
        assigned = survey_jobs.offline_online_assignment(spark, table_dir)
        offline = assigned.filter(F.col("split") == splits.OFFLINE).drop("split")
        return cleaning.prepare_training(offline, SPEC)
    raise ValueError(f"unknown row set {rows!r}")


def report_text(results: list[training.CandidateResult], best: training.CandidateResult) -> list[str]:
    """The training report: winner at full precision, then every candidate to four decimals."""

    def params(settings: dict[str, object]) -> str:
        return "{" + ", ".join(f"'{k}': {v}" for k, v in settings.items()) + "}"

    def four(v: float | None) -> str:
        return "null" if v is None else f"{v:.4f}"

    lines = [f"best_algorithm={best.family}", f"best_cv_f1={best.cv_f1!r}",
             f"best_test_f1={'null' if best.test_f1 is None else repr(best.test_f1)}",
             f"best_params={params(best.settings)}", "", "--- All candidates ---"]
    lines += [f"{r.family}: cv_f1={four(r.cv_f1)}, test_f1={four(r.test_f1)}, params={params(r.settings)}"
              for r in results]
    return lines


def train_and_save(labelled: DataFrame, home: str, spec: FeatureSpec = SPEC,
                   settings: TrainingSettings = TrainingSettings()) -> DataFrame:
    """Split clean labelled rows into train and test, tune every family, and save the winner.

    Writes ``<home>/model`` (scaling and classifier as one pipeline, replacing an
    earlier model), ``<home>/report`` (text) and ``<home>/candidates`` (one row per
    family: best params, cv F1, test F1, whether it won, train and test rows), and returns the latter.
    """
    spark = labelled.sparkSession
    partitions = settings.partitions or partitions_for(labelled)
    with train_test_rows(labelled, partitions, settings.test_fraction) as (train, test):
        training.check_trainable(train, spec)
        results = training.compare_models(train, test, training.FAMILIES, spec, settings.folds,
                                          parallelism=settings.parallelism)
        rows = train.count(), test.count()
    best = training.choose_best(results)
    artifacts.save_model(best.model, f"{home}/model")
    artifacts.write_report(spark, report_text(results, best), f"{home}/report")
    table = spark.createDataFrame(
        [(r.family, training.settings_text(r.settings), r.cv_f1, r.test_f1, r is best, *rows) for r in results],
        "family string, best_params string, cv_f1 double, test_f1 double, is_best boolean, "
        "train_rows bigint, test_rows bigint")
    artifacts.write_table(table.coalesce(1), f"{home}/candidates")
    log.info("saved %s model to %s", best.family, home)
    return spark.read.parquet(f"{home}/candidates")


def run_training(spark: SparkSession, table_dir: str, rows: str = ALL_ROWS) -> DataFrame:
    """Clean, split 80/20, tune every family, save the winner with its report as the live
    version in the model registry of this table. Returns one row per family."""
    registry, version = ModelRegistry(spark, model_home(spark, table_dir, rows)), uuid.uuid4().hex
    trained = train_and_save(_labelled_rows(spark, table_dir, rows), registry.path(version))
    registry.promote(version)
    return trained.drop("train_rows", "test_rows")


def declared_rows(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Clean labelled rows of the declared columns alone; fails naming all that ``df`` lacks."""
    missing = [c for c in spec.known if c not in df.columns]
    if missing:
        raise MissingColumnsError(missing, "declared columns")
    return cleaning.prepare_training(df.select(*spec.known, *({ROW_KEY} & set(df.columns))), spec)


def train_by_declared_roles(spark: SparkSession, table_dir: str, spec: FeatureSpec = BLOOD_PRESSURE_SPEC,
                            settings: TrainingSettings = TrainingSettings(folds=5, test_fraction=0.25),
                            home: str | None = None) -> DataFrame:
    """Tune and save a classifier for the label and features that ``spec`` declares.

    Score rows that hold only the declared features with ``cleaning.prepare_scoring(df, spec)`` and
    the model at ``<home>/model``.
    """
    rows = declared_rows(survey_jobs.survey(spark, table_dir, row_key=True), spec)
    return train_and_save(rows, home or new_run_path(spark, "models", "declared_roles"), spec, settings)


def train_best_classifier(spark: SparkSession, table_dir: str) -> DataFrame:
    """Tune the three families on the clean labelled rows and save the best model."""
    return run_training(spark, table_dir, ALL_ROWS)


def saved_best_model(spark: SparkSession, table_dir: str, rows: str = ALL_ROWS) -> PipelineModel:
    """The live best model for this table (trained first if there is none yet)."""
    registry = ModelRegistry(spark, model_home(spark, table_dir, rows))
    if registry.live() is None:
        run_training(spark, table_dir, rows)
    return artifacts.load_model(f"{registry.path(registry.live())}/model")


_WAVES = 5


def retrain_and_promote(spark: SparkSession, table_dir: str, home: str | None = None) -> DataFrame:
    """Retrain a decision tree as survey answers come in, and put a version live only if it is better.

    Respondents come in five waves, by the remainder of their id. Wave 0 is the test set, and version
    ``k`` learns from waves 1 to ``k``. All versions stay in the model registry at ``home`` (by
    default a new one under the shared folder), whose live version has the highest F1 so far.
    """
    registry = ModelRegistry(spark, home or new_run_path(spark, "models", "retrained"))
    wave = F.pmod(F.col(KEY), F.lit(_WAVES))
    base = training.persist(evenly(_clean(spark, table_dir), _partitions(spark, table_dir)))
    try:
        training.check_trainable(base, SPEC)
        rows = {r["wave"]: r["count"] for r in base.groupBy(wave.alias("wave")).count().collect()}
        found, live, live_f1 = [], 0, -1.0
        for version in range(1, _WAVES):
            model = training.fit_pipeline(base.filter(wave.between(1, version)), training.DECISION_TREE,
                                          {"maxDepth": 10, "minInstancesPerNode": 10}, SPEC)
            artifacts.save_model(model, f"{registry.path(str(version))}/model")
            f1 = training.evaluate_f1(model, base.filter(wave == 0), SPEC)
            better = f1 > live_f1
            if better:
                registry.promote(str(version))
                live, live_f1 = version, f1
            seen = sum(rows.get(w, 0) for w in range(1, version + 1))
            found.append((version, seen, rows.get(0, 0), f1, better, live))
    finally:
        base.unpersist()
    return spark.createDataFrame(found, "version int, train_rows bigint, test_rows bigint, test_f1 double, "
                                        "promoted boolean, live_version int")


def batch_score(spark: SparkSession, table_dir: str) -> DataFrame:
    """Class probabilities and predicted class of every clean unlabelled survey row."""
    model = saved_best_model(spark, table_dir)
    rows = survey_jobs.prepare_scoring_rows(spark, table_dir)
    scored = model.transform(rows)
    return scored.select(KEY, features.as_array("probability"), "prediction")


def model_save_reload(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fit the decision tree, save it, load it back, and score every row with both.

    Both models are applied in the same pass, so each output row compares the
    two predictions of one input row, repeats included.
    """
    with train_test_rows(_clean(spark, table_dir), _partitions(spark, table_dir)) as (train, _):
        model = training.fit_pipeline(train, training.DECISION_TREE, {"maxDepth": 10, "minInstancesPerNode": 10}, SPEC)
    path = new_run_path(spark, "models", "save_reload")
    artifacts.save_model(model, path)
    # Saving again at the same path replaces the model there, as a retrained
    # model replaces the previous one.
    artifacts.save_model(model, path)
    reloaded = artifacts.load_model(path)
    rows = survey_jobs.prepare_scoring_rows(spark, table_dir)
    before = model.transform(rows).select(KEY, *SPEC.features, F.col("prediction").alias("prediction_before"))
    after = reloaded.transform(before)
    return after.select(KEY, "prediction_before", F.col("prediction").alias("prediction_after"))


def score_online_split(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score the held-out online rows with the best model trained on the offline rows.

    The online rows are cleaned without their label; predictions are written
    as a table and returned from it.
    """
    model = saved_best_model(spark, table_dir, OFFLINE_ROWS)
    assigned = survey_jobs.offline_online_assignment(spark, table_dir)
    online = cleaning.prepare_scoring(assigned.filter(F.col("split") == splits.ONLINE).drop("split"), SPEC)
    scored = model.transform(online).select(KEY, F.col("prediction").cast("int").alias("prediction"))
    path = new_run_path(spark, "predictions", "online")
    scored.write.parquet(path)
    return spark.read.parquet(path)


def holdout_confusion(spark: SparkSession, table_dir: str) -> DataFrame:
    """How well a decision tree predicts the class of held-out survey rows.

    Clean the labelled rows, split them 80/20, fit the feature preparation and a
    decision tree (depth 10, at least 10 rows per node) as one pipeline on the
    train rows, score the test rows, and count them by true and predicted class.
    """
    with train_test_rows(_clean(spark, table_dir), _partitions(spark, table_dir)) as (train, test):
        model = training.fit_pipeline(train, training.DECISION_TREE, {"maxDepth": 10, "minInstancesPerNode": 10}, SPEC)
        counts = (metrics.confusion_counts(model.transform(test), [], SPEC.label_output, "prediction")
                  .select(SPEC.label_output, "prediction", F.col("rows").cast("bigint").alias("rows")))
        # At most (classes x classes) cells, counted while the split is still cached.
        cells = counts.collect()
    return spark.createDataFrame(cells, counts.schema).orderBy(SPEC.label_output, "prediction")


def online_split_f1(spark: SparkSession, table_dir: str) -> DataFrame:
    """How the best model trained on the offline rows does on the held-out online rows.

    The online rows of the stratified split are cleaned with their labels, scored
    with that model, and compared with the labels: weighted F1, the commonest
    online class, the F1 of always predicting it, and the lift over it.
    """
    model = saved_best_model(spark, table_dir, OFFLINE_ROWS)
    assigned = survey_jobs.offline_online_assignment(spark, table_dir)
    online = cleaning.prepare_training(assigned.filter(F.col("split") == splits.ONLINE), SPEC)
    scored = model.transform(online).select("split", SPEC.label_output, "prediction")
    result = metrics.f1_against_majority(scored, ["split"], SPEC.label_output, "prediction")
    rows = scored.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    return result.join(rows, "split").select("split", "rows", "weighted_f1", "majority_label",
                                              "majority_f1", "lift")


def feature_importance(spark: SparkSession, table_dir: str) -> DataFrame:
    """How much the saved best model's F1 on the test rows falls when one feature is scrambled."""
    model = saved_best_model(spark, table_dir)
    _, test = splits.train_test(_clean(spark, table_dir), 0.2, seed=42)
    return importance.scrambled_f1(model, test, SPEC)


def feature_drift(spark: SparkSession, table_dir: str) -> DataFrame:
    """How far each UTC day's clean requests lie from the training rows, feature by feature."""
    asked = decode_and_clean_requests(spark, table_dir).withColumn("day", messages.utc_day(messages.INGEST))
    found = distributions.distribution_distance(asked, _clean(spark, table_dir), "day", SPEC.features)
    return found.select("day", "feature", F.col("rows").alias("requests"), F.col("distance").alias("drift"))


# Records of one topic partition that share a folder of the table of predictions.
_OFFSETS_PER_FOLDER = 1_000_000


def predict_records(records: DataFrame, model: PipelineModel) -> DataFrame:
    """One row per broker record, with a class where all features are there, and null elsewhere."""
    position = ["topic", "partition", "offset"]
    decoded = messages.decode_messages(records.withColumn("sender", F.col("key").cast("string")), SPEC,
                                       keep=[*position, "sender"])
    prediction = F.when(cleaning.complete_condition(SPEC.features), F.col("prediction").cast("int"))
    return model.transform(decoded).select(*position, "sender", messages.INGEST, prediction.alias("prediction"))


def score_request_backlog(spark: SparkSession, table_dir: str, path: str | None = None) -> DataFrame:
    """Score the whole request log into a table with one row per record.

    Copies of a record count once. The table at ``path`` (by default one for this log and model
    under the shared folder) is keyed by topic, partition and offset, so a rerun replaces rows.
    """
    position = ["topic", "partition", "offset"]
    model = saved_best_model(spark, table_dir)
    scored = predict_records(requests(spark, table_dir).dropDuplicates(position), model)
    folder = F.floor(F.col("offset") / _OFFSETS_PER_FOLDER).alias("offsets")
    log = input_fingerprint(spark, table_path(table_dir, "score_requests"))
    path = path or shared_path(spark, "predictions", f"requests-{log}-{training_fingerprint()}")
    table = keyed_table.replace_rows(scored.select("*", folder), path, position, ["topic", "partition", "offsets"])
    return table.drop("offsets")


def rescue_bad_requests(spark: SparkSession, table_dir: str, home: str | None = None) -> DataFrame:
    """Score the requests that scoring drops only for how they are written.

    Those that still can't be read are written with their bodies to ``<home>/unreadable`` (by
    default in a new folder under the shared one).
    """
    home = home or new_run_path(spark, "quarantine", "rescued_requests")
    model = saved_best_model(spark, table_dir)
    rescue.reread_messages(requests(spark, table_dir), SPEC).write.parquet(f"{home}/read_again")
    again = spark.read.parquet(f"{home}/read_again")
    readable = cleaning.complete_condition(SPEC.features)
    again.filter(~readable).select("partition", "offset", "value").write.parquet(f"{home}/unreadable")
    return model.transform(again.filter(readable)).select(
        "partition", "offset", "repaired", *SPEC.features, F.col("prediction").cast("int").alias("prediction"))
