import pytest

from tabscore.plans import survey

ORACLE_JOBS = [
    "cast_known_columns", "derive_label", "drop_incomplete_rows", "prepare_training_rows",
    "prepare_scoring_rows", "feature_payload", "null_counts_after_cast",
    "quarantine_incomplete_rows", "class_distribution", "limit_rows",
    "class_distribution_by_split", "check_feature_columns",
]


def test_split_sets_round_trip_through_csv(spark, sf001):
    from pyspark.sql import functions as F

    from tabscore.sources.csv_sink import read_split_csv

    out = survey.split_survey_offline_online(spark, sf001).collect()
    raw = survey.survey(spark, sf001)
    assert len(out) == raw.count()
    assigned = survey.offline_online_assignment(spark, sf001)
    for side in ("offline", "online"):
        csv = read_split_csv(spark, survey.split_sets_path(spark, sf001), side)
        got = csv.withColumn("resp_id", F.col("resp_id").cast("bigint")).select(*raw.columns)
        want = assigned.filter(F.col("split") == side).select(*raw.columns)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    counts = {r["split"]: r["count"] for r in spark.createDataFrame(out).groupBy("split").count().collect()}
    assert counts["online"] == -(-len(out) // 5)


def test_csv_fed_training_rows_are_the_clean_offline_rows(spark, sf001):
    from pyspark.sql import functions as F

    from tabscore.operators import cleaning

    got = survey.offline_csv_training_rows(spark, sf001)
    offline = survey.offline_online_assignment(spark, sf001).filter(F.col("split") == "offline").drop("split")
    want = cleaning.prepare_training(offline).select(*got.columns)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def _within(count, n, p):
    import math

    return abs(count - p * n) <= 4 * math.sqrt(n * p * (1 - p)) + 1


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_per_row_draw_jobs_keep_their_laws(spark, request, folder):
    from collections import Counter

    table_dir = request.getfixturevalue(folder)
    clean = survey.prepare_training_rows(spark, table_dir).collect()
    n = len(clean)

    splits_ = Counter(r["split"] for r in survey.holdout_split(spark, table_dir).collect())
    assert splits_["train"] + splits_["test"] == n and _within(splits_["test"], n, 0.2)

    folds = Counter(r["fold"] for r in survey.fold_assignment(spark, table_dir).collect())
    assert set(folds) == {0, 1, 2} and sum(folds.values()) == n
    assert all(_within(c, n, 1 / 3) for c in folds.values())

    per_class = Counter(r["label"] for r in clean)
    kept = Counter(r["label"] for r in survey.approx_stratified_sample(spark, table_dir).collect())
    assert all(_within(kept.get(c, 0), k, 0.2) for c, k in per_class.items())

    counts = {r["split"]: r["rows"] for r in survey.split_counts(spark, table_dir).collect()}
    assert counts["clean"] == n and counts["train"] + counts["test"] == n
    assert counts["raw"] == survey.survey(spark, table_dir).count()
    assert counts["test"] == splits_["test"]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_kept_and_quarantined_rows_account_for_every_row(spark, request, folder):
    table_dir = request.getfixturevalue(folder)
    total = survey.survey(spark, table_dir).count()
    kept = survey.drop_incomplete_rows(spark, table_dir).count()
    quarantined = survey.quarantine_incomplete_rows(spark, table_dir)
    assert kept + quarantined.count() == total
    assert quarantined.filter("size(bad_columns) = 0").count() == 0
    labelled = sum(r["rows"] for r in survey.class_distribution(spark, table_dir).collect())
    unreadable = survey.derive_label(spark, table_dir).filter("label IS NULL OR isnan(label)").count()
    assert labelled + unreadable == total
