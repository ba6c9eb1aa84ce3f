import math

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from tabscore.operators import features, training
from tabscore.plans import models, survey
from tabscore.spec import FeatureSpec

ORACLE_JOBS = ["assemble_continuous_vector", "assemble_feature_vector", "scaler_moments", "standard_scale",
               "prepare_feature_vectors"]


SMALL = FeatureSpec(label="y", binary=(), ordinal=("o",), continuous=("a", "b"))


def test_assembler_keeps_null_as_nan(spark):
    df = spark.createDataFrame([(None, 1.0)], "a double, b double")
    out = features.continuous_assembler(SMALL).transform(df).select(features.as_array(features.CONTINUOUS_RAW))
    v = out.collect()[0][0]
    assert math.isnan(v[0]) and v[1] == 1.0


def test_scaler_uses_sample_deviation_and_zero_for_constant(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    stages = Pipeline(stages=[features.continuous_assembler(SMALL), features.continuous_scaler()])
    out = stages.fit(df).transform(df).select(features.as_array(features.CONTINUOUS_SCALED, "z")).collect()
    assert [r["z"] for r in out] == [[-1.0, 0.0], [0.0, 0.0], [1.0, 0.0]]


def test_scaler_moments_equal_fitted_scaler(spark, sf001):
    clean = survey.clean_training_rows(spark, sf001)
    fitted = Pipeline(stages=features.feature_stages()[:2]).fit(clean).stages[1]
    rows = {r["column_name"]: r for r in models.scaler_moments(spark, sf001).collect()}
    for i, c in enumerate(("BMI", "MentHlth", "PhysHlth")):
        assert rows[c]["mean"] == pytest.approx(fitted.mean[i], rel=1e-12)
        assert rows[c]["stddev"] == pytest.approx(fitted.std[i], rel=1e-12)


def test_grid_order_has_last_parameter_fastest():
    assert training.grid_settings(training.LOGISTIC_REGRESSION) == [
        {"regParam": 0.0, "elasticNetParam": 0.0}, {"regParam": 0.0, "elasticNetParam": 0.5},
        {"regParam": 0.1, "elasticNetParam": 0.0}, {"regParam": 0.1, "elasticNetParam": 0.5}]
    assert training.settings_text({"numTrees": 50, "maxDepth": 10}) == "numTrees=50, maxDepth=10"


def test_best_index_prefers_first_maximum():
    assert training.best_index([0.7, 0.8, 0.8, 0.6]) == 1
    assert training.best_index([0.81, 0.81, 0.80]) == 0


@pytest.mark.parametrize("job", ["logistic_regression_fit", "random_forest_fit", "decision_tree_fit"])
def test_single_fits_beat_the_majority_class(spark, sf001, job):
    row = getattr(models, job)(spark, sf001).collect()[0]
    clean = survey.clean_training_rows(spark, sf001).count()
    assert row["train_rows"] + row["test_rows"] == clean
    assert abs(row["test_rows"] - 0.2 * clean) <= 4 * math.sqrt(0.16 * clean) + 1
    assert row["test_f1"] > row["majority_f1"]


def test_model_save_reload_predicts_the_same(spark, sf001):
    rows = models.model_save_reload(spark, sf001).collect()
    assert len(rows) == survey.prepare_scoring_rows(spark, sf001).count()
    assert all(r["prediction_before"] == r["prediction_after"] for r in rows)


def test_training_saves_a_winner_that_scores_every_clean_row(spark, sf001):
    table = models.train_best_classifier(spark, sf001).collect()
    assert [r["family"] for r in table] == ["LogisticRegression", "RandomForest", "DecisionTree"]
    assert sum(r["is_best"] for r in table) == 1
    best = max(table, key=lambda r: r["cv_f1"])
    assert best["is_best"]
    clean = survey.clean_training_rows(spark, sf001)
    with models.train_test_rows(clean) as (train, test):
        baseline = training.constant_f1(test, training.majority_class(train))
    assert all(r["test_f1"] > baseline for r in table)

    scored = models.batch_score(spark, sf001).collect()
    assert len(scored) == survey.prepare_scoring_rows(spark, sf001).count()
    for r in scored:
        assert abs(sum(r["probability"]) - 1.0) < 1e-9
        assert r["prediction"] == float(max(range(3), key=lambda i: (r["probability"][i], -i)))


def test_scaler_in_a_fitted_model_learns_from_its_training_rows_only(spark, sf0001):
    from tabscore.operators import splits

    clean = survey.clean_training_rows(spark, sf0001)
    train, test = splits.train_test(clean, 0.2, seed=42)
    model = training.fit_pipeline(train, training.DECISION_TREE, {"maxDepth": 5, "minInstancesPerNode": 1})
    scaler = model.stages[1]
    train_means = train.agg(*[F.avg(c) for c in ("BMI", "MentHlth", "PhysHlth")]).collect()[0]
    all_means = clean.agg(*[F.avg(c) for c in ("BMI", "MentHlth", "PhysHlth")]).collect()[0]
    assert list(scaler.mean) == pytest.approx(list(train_means), rel=1e-12)
    assert list(scaler.mean) != pytest.approx(list(all_means), rel=1e-12)


def test_training_refuses_infinite_features_and_bad_labels(spark):
    from tabscore.spec import SURVEY_SPEC

    cols = list(SURVEY_SPEC.features) + ["label"]
    row = [0.0] * len(SURVEY_SPEC.features)
    inf_row = list(row)
    inf_row[-1] = float("inf")
    df = spark.createDataFrame([tuple(row + [1.0]), tuple(inf_row + [0.0])], cols)
    with pytest.raises(ValueError, match="infinite"):
        training.check_trainable(df)
    df = spark.createDataFrame([tuple(row + [1.5])], cols)
    with pytest.raises(ValueError, match="whole number"):
        training.check_trainable(df)


def test_online_split_f1_scores_the_held_out_rows(spark, sf001):
    from tabscore.operators import cleaning, splits

    row = models.online_split_f1(spark, sf001).collect()[0]
    assigned = survey.offline_online_assignment(spark, sf001)
    online = cleaning.prepare_training(assigned.filter(F.col("split") == splits.ONLINE))
    assert row["split"] == "online" and row["rows"] == online.count()
    assert row["weighted_f1"] > row["majority_f1"]
    assert row["lift"] == pytest.approx(row["weighted_f1"] - row["majority_f1"])


def test_closed_form_baseline_equals_the_evaluator(spark, sf001):
    clean = survey.clean_training_rows(spark, sf001)
    counts = training.label_counts(clean)
    majority = training.majority_of(counts)
    assert majority == training.majority_class(clean)
    for value in (0.0, 1.0, 2.0):
        assert training.constant_f1_of(counts, value) == pytest.approx(training.constant_f1(clean, value), abs=1e-12)
