"""Jobs that score, count and publish requests, on the small tables."""

import json
import re
from collections import defaultdict

import pytest

from tabscore.functions.json_codec import decode_features
from tabscore.operators import importance, metrics
from tabscore.plans import evaluation, models, survey
from tabscore.sources.keyed_table import replace_rows
from tabscore.spec import FeatureSpec, MissingColumnsError

NUMBER = re.compile(r"\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|infinity)|nan)\s*", re.I)


def test_the_backlog_has_one_row_per_record_and_reruns_change_nothing(spark, sf0001, tmp_path):
    first = models.score_request_backlog(spark, sf0001, f"{tmp_path}/table")
    rows = sorted(map(str, first.collect()))
    log = spark.read.parquet(f"{sf0001}/score_requests.parquet")
    assert len(rows) == log.select("topic", "partition", "offset").distinct().count()
    assert sorted(map(str, models.score_request_backlog(spark, sf0001, f"{tmp_path}/table").collect())) == rows


def test_replaced_rows(spark, tmp_path):
    def put(rows):
        table = replace_rows(spark.createDataFrame(rows, "k int, folder string, v string"), f"{tmp_path}/t", ["k"], ["folder"])
        return sorted(map(tuple, table.collect()))

    assert put([(1, "01", "a"), (2, "01", "b"), (3, "x", "c")]) == [(1, "01", "a"), (2, "01", "b"), (3, "x", "c")]
    assert put([(2, "01", "new"), (4, "01", "d")]) == [(1, "01", "a"), (2, "01", "new"), (3, "x", "c"), (4, "01", "d")]


def test_quoted_special_numbers_are_a_setting(spark):
    spec = FeatureSpec(label="y", binary=("a", "b", "c", "d"), ordinal=(), continuous=())
    df = spark.createDataFrame([('{"a": "NaN", "b": "-Infinity", "c": "+INF", "d": "1.0"}',)], "value string")
    assert str(tuple(decode_features(df, spec, quoted_special=True).first())) == "(nan, -inf, None, None)"
    assert tuple(decode_features(df, spec).first()) == (None,) * 4


def test_subgroups_add_up_and_repeated_answers_do_not_multiply(spark, sf001):
    got = evaluation.subgroup_f1(spark, sf001).collect()
    predictions = evaluation.predictions(spark, sf001).toPandas()
    answers = defaultdict(set)
    for r in survey.survey(spark, sf001).select("resp_id", "Sex").collect():
        if r.Sex and NUMBER.fullmatch(r.Sex) and float(r.Sex) == float(r.Sex):
            answers[r.resp_id].add(float(r.Sex))
    sex = [next(iter(answers[i])) if len(answers[i]) == 1 else -1.0 for i in predictions["resp_id"]]
    plain = spark.createDataFrame(predictions[["run_id", "family", "label", "prediction"]].assign(sex=sex))
    want = {(r.run_id, r.family, r.sex): (r.rows, round(r.weighted_f1, 12))
            for r in metrics.weighted_f1(plain, ["run_id", "family", "sex"]).collect()}
    assert want == {(r.run_id, r.family, -1.0 if r.value is None else r.value): (r.rows, round(r.weighted_f1, 12))
                    for r in got if r.attribute == "Sex"}
    totals = defaultdict(int)
    for r in got:
        totals[r.run_id, r.family, r.attribute] += r.rows
    assert {(*k, a): n for k, n in predictions.groupby(["run_id", "family"]).size().items()
            for a in evaluation.SUBGROUPS} == totals


def test_scrambled_columns_keep_their_values(spark):
    df = spark.range(500).selectExpr("id", "cast(id % 7 as double) a", "1.0D as b")
    rows = importance.scramble(df, ("a", "b")).toPandas()
    assert sorted(rows["_new_a"]) == sorted(rows["a"]) and (rows["_new_a"] != rows["a"]).mean() > 0.7
    assert (rows["_new_b"] == 1).all()


def test_importance_starts_from_the_winners_test_score(spark, sf0001):
    winner = [r.test_f1 for r in models.run_training(spark, sf0001).collect() if r.is_best]
    found = models.feature_importance(spark, sf0001).collect()
    assert len(found) == 21 and sorted(r["rank"] for r in found) == list(range(1, 22))
    assert all(abs(r.base_f1 - winner[0]) < 1e-9 for r in found)


def test_training_by_declared_roles(spark, sf0001, tmp_path):
    spec = models.BLOOD_PRESSURE_SPEC
    home, settings = str(tmp_path / "model"), models.TrainingSettings(folds=2, test_fraction=0.25, partitions=2)
    rows = models.train_by_declared_roles(spark, sf0001, spec, settings, home).collect()
    clean = models.declared_rows(survey.survey(spark, sf0001), spec).count()
    assert len(rows) == 3 and sum(r.is_best for r in rows) == 1
    assert {r.train_rows + r.test_rows for r in rows} == {clean}
    from tabscore.operators.cleaning import prepare_scoring
    from tabscore.sources.artifacts import load_model

    features = survey.survey(spark, sf0001).select(*spec.features)
    assert load_model(f"{home}/model").transform(prepare_scoring(features, spec)).filter("prediction in (0, 1)").count() > 0
    with pytest.raises(MissingColumnsError, match="HighBP, BMI"):
        models.declared_rows(survey.survey(spark, sf0001).drop("HighBP", "BMI"), spec)


def test_the_split_report_has_totals_and_classes(spark, sf0001):
    survey.split_survey_offline_online(spark, sf0001)
    report = spark.read.json(survey.split_report_path(spark, sf0001)).collect()
    totals = {r.split: r.rows for r in report if r.total}
    assert totals["all"] == totals["offline"] + totals["online"] == survey.survey(spark, sf0001).count()
    classes = [r for r in report if not r.total and r.split == "all"]
    assert sum(r.rows for r in classes) == totals["all"] and json.dumps([r.asDict() for r in classes])
