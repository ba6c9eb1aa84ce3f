"""Requests read again or answered once, calibrated probabilities and balanced training."""

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from tabscore.operators import calibration, rescue
from tabscore.operators.cleaning import prepare_scoring
from tabscore.plans import evaluation, models, requests, survey
from tabscore.sources.artifacts import load_model
from tabscore.spec import SURVEY_SPEC, FeatureSpec


def test_bodies_are_read_again(spark):
    # Made up: one body for each way of writing a request wrongly.
    bodies = {
        '{"Ab": "1.0", "c": 2}': (1.0, 2.0), '{"Ab": " 2.7e+01 ", "c": true}': (27.0, 1.0),
        '[{"ab": 1, "c": false}]': (1.0, 0.0), '[{"Ab": 1, "c": 2}, null]': (None, None), "[]": (None, None),
        '{"ab": 1, "AB": 2, "c": 3}': (None, 3.0), '{"ab": 1, "Ab": "4", "c": 3}': (4.0, 3.0),
        '{"Ab": "true", "c": [1]}': (None, None), '{"Ab": "1", "c": 1} x': (None, None),
        '{"Ab": "1", "c": Infinity}': (1.0, float("inf")), '{"Ab": "1", "c": 1}, {}': (None, None),
        '{"Ab": "1", "c": 1}] [': (None, None), "ping": (None, None), "": (None, None), '{"Ab": "NA", "c": null}': (None, None),
    }
    rows = [(0, i, body.encode()) for i, body in enumerate(bodies)] + [(0, 99, None), (0, 100, b'{"Ab": 1, "c": 2}')]
    df = spark.createDataFrame(rows, "partition int, offset bigint, value binary")
    got = {r.offset: (r.Ab, r.c) for r in rescue.reread_messages(df, FeatureSpec("y", ("Ab", "c"), (), ())).collect()}
    assert got == dict(enumerate(bodies.values())) | {99: (None, None)}


def test_rescued_and_unreadable_requests_are_all_that_were_dropped(spark, sf0001, tmp_path):
    rescued = models.rescue_bad_requests(spark, sf0001, str(tmp_path / "out"))
    left = spark.read.parquet(f"{tmp_path}/out/unreadable").count()
    log = requests.requests(spark, sf0001)
    dropped = log.count() - requests.decode_and_clean_requests(spark, sf0001).count()
    assert 0 < rescued.count() == dropped - left
    assert rescued.filter("size(repaired) = 0 or prediction not in (0, 1, 2)").count() == 0


def isotonic(n, p):
    """The least-squares rising values: the highest, over starts, of the lowest mean over ends."""
    def mean(a, b):
        return sum(p[a:b + 1]) / sum(n[a:b + 1])
    return [max(min(mean(a, b) for b in range(i, len(n))) for a in range(i + 1)) for i in range(len(n))]


def test_calibration_equals_brute_force(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(900):
        s = round(float(rng.random()), 2)
        scores = [[s, 1 - s, None], [s, float("nan"), 0.5], [s], None][i % 4]
        rows.append((i % 2, "ab"[i % 3 == 0], float(rng.random() < s ** 2), scores))
    df = spark.createDataFrame(rows, "run_id bigint, family string, label double, probability array<double>")
    calibration.score_pools(df, ["run_id", "family"]).write.parquet(f"{tmp_path}/pools")
    got = calibration.calibrated(spark.read.parquet(f"{tmp_path}/pools"), ["run_id", "family"])
    want = defaultdict(lambda: [0, 0])
    for run, family, label, scores in rows:
        for c, s in enumerate(scores or []):
            if s is not None and s == s:
                want[run, family, float(c), s][0] += 1
                want[run, family, float(c), s][1] += label == c
    groups = defaultdict(list)
    for key in sorted(want):
        groups[key[:3]].append(key)
    expected = {}
    for keys in groups.values():
        n, p = zip(*(want[k] for k in keys))
        expected |= {k: (r, round(v, 9)) for k, r, v in zip(keys, n, isotonic(n, p))}
    assert {tuple(r[:4]): (r.rows, round(r.calibrated, 9)) for r in got.collect()} == expected


def test_calibrated_rows_add_up(spark, sf0001):
    got = evaluation.calibrate_probabilities(spark, sf0001).groupBy("run_id", "family", "class").agg(
        F.sum("rows").alias("n"), F.sum(F.col("rows") * F.col("calibrated")).alias("p")).collect()
    auc = {tuple(r[:3]): r for r in evaluation.roc_auc_by_class(spark, sf0001).collect()}
    assert got and all(r.n == auc[tuple(r[:3])].positives + auc[tuple(r[:3])].negatives
                       and abs(r.p - auc[tuple(r[:3])].positives) < 1e-6 for r in got)


def test_balanced_training_finds_more_of_the_rare_classes(spark, data_root, tmp_path):
    table_dir = f"{data_root}/sf0.1"  # smaller tables have too few rows of class 1 to tell
    rows = models.train_balanced_classifier(spark, table_dir, str(tmp_path / "balanced")).collect()
    assert {r["class"] for r in rows} == {0.0, 1.0, 2.0}
    assert sum(r.recall_balanced for r in rows) > sum(r.recall_plain for r in rows)
    features = prepare_scoring(survey.survey(spark, table_dir), SURVEY_SPEC)
    assert load_model(f"{tmp_path}/balanced/model").transform(features).filter("prediction = 1").count() > 0
