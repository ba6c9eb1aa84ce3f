import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tabscore.operators import splits


def tolerance(n, p):
    return 4 * math.sqrt(n * p * (1 - p)) + 1


def labelled(spark, n, shares=(0.84, 0.02, 0.14)):
    rows = []
    for i in range(n):
        u = (i * 7919 % n) / n
        label = 0.0 if u < shares[0] else (1.0 if u < shares[0] + shares[1] else 2.0)
        rows.append((i, label))
    return spark.createDataFrame(rows, "id long, label double")


def test_holdout_split_is_complete_disjoint_and_near_quota(spark):
    df = labelled(spark, 5000)
    out = splits.holdout_split(df, 0.2, id_cols=["id"]).cache()
    assert out.count() == 5000
    test = out.filter(F.col("split") == "test").count()
    assert abs(test - 1000) <= tolerance(5000, 0.2)
    assert out.select("id").distinct().count() == 5000


def test_draws_do_not_depend_on_partitioning(spark):
    df = labelled(spark, 2000)
    a = {r["id"]: r["split"] for r in splits.holdout_split(df.repartition(1), id_cols=["id"]).collect()}
    b = {r["id"]: r["split"] for r in splits.holdout_split(df.repartition(7), id_cols=["id"]).collect()}
    assert a == b
    fa = {r["id"]: r["fold"] for r in splits.assign_folds(df.repartition(3), id_cols=["id"]).collect()}
    fb = {r["id"]: r["fold"] for r in splits.assign_folds(df.repartition(5), id_cols=["id"]).collect()}
    assert fa == fb


def test_folds_are_balanced_and_in_range(spark):
    df = labelled(spark, 6000)
    counts = {r["fold"]: r["count"] for r in splits.assign_folds(df, 3, id_cols=["id"]).groupBy("fold").count().collect()}
    assert set(counts) == {0, 1, 2}
    for c in counts.values():
        assert abs(c - 2000) <= tolerance(6000, 1 / 3)


def test_sample_keeps_about_a_fifth_of_each_class(spark):
    df = labelled(spark, 10000)
    kept = {r["label"]: r["count"] for r in splits.bernoulli_sample(df, 0.2, id_cols=["id"]).groupBy("label").count().collect()}
    total = {r["label"]: r["count"] for r in df.groupBy("label").count().collect()}
    for label, n in total.items():
        assert abs(kept.get(label, 0) - 0.2 * n) <= tolerance(n, 0.2)


def quotas(counts, fraction=Fraction(1, 5)):
    """Brute-force largest-remainder quotas computed with exact fractions."""
    n = sum(counts.values())
    online = math.ceil(fraction * n)
    shares = {k: Fraction(online * c, n) for k, c in counts.items()}
    base = {k: math.floor(s) for k, s in shares.items()}
    left = online - sum(base.values())
    order = sorted(counts, key=lambda k: (-(shares[k] - base[k]), k is None, k if k is not None else 0))
    for k in order[:left]:
        base[k] += 1
    return base


@pytest.mark.parametrize("n", [1, 7, 999, 4001])
def test_stratified_split_meets_exact_quotas(spark, n):
    rows = [(i, [0.0, 0.0, 0.0, 2.0, 1.0, None, float("nan")][i % 7] if i % 11 else 0.0) for i in range(n)]
    df = spark.createDataFrame(rows, "id long, label double")
    stratum = F.when(~F.isnan("label"), F.col("label"))
    out = splits.stratified_split(df, stratum, 0.2, id_cols=["id"]).cache()
    assert out.count() == n
    assert out.select("id").distinct().count() == n
    counts, online = {}, {}
    for r in out.collect():
        k = None if r["label"] is None or math.isnan(r["label"]) else r["label"]
        counts[k] = counts.get(k, 0) + 1
        online[k] = online.get(k, 0) + (r["split"] == "online")
    want = quotas(counts)
    assert online == {k: want[k] for k in counts}


def test_stratified_split_with_a_hot_group_of_copies(spark):
    # A third of the rows are exact copies of one row; row identity still separates them.
    rows = [(0, 0.0)] * 1500 + [(i, float(i % 3)) for i in range(1, 3001)]
    df = spark.createDataFrame(rows, "id long, label double").withColumn("_row_key", F.monotonically_increasing_id())
    out = splits.stratified_split(df, F.col("label"), 0.2).cache()
    counts = {r["label"]: r["count"] for r in df.groupBy("label").count().collect()}
    online = {r["label"]: r["count"] for r in out.filter(F.col("split") == "online").groupBy("label").count().collect()}
    assert online == quotas(counts)


def test_stratified_split_of_copies_without_identity(spark):
    # Most rows of class 0 are copies, so its limit falls among them.
    rows = [(0, 0.0)] * 1500 + [(i, float(i % 3)) for i in range(1, 901)]
    df = spark.createDataFrame(rows, "id long, label double")
    out = splits.stratified_split(df, F.col("label"), 0.2)
    got = sorted((r["id"], r["label"]) for r in out.collect())
    assert got == sorted(rows)
    online = {r["label"]: r["count"] for r in out.filter(F.col("split") == "online").groupBy("label").count().collect()}
    assert online == quotas({r["label"]: r["count"] for r in df.groupBy("label").count().collect()})


def test_distribution_from_quotas_equals_assigned_counts(spark):
    df = labelled(spark, 3001)
    stratum = F.col("label")
    assigned = splits.stratified_split(df, stratum, 0.2, id_cols=["id"])
    counted = {(r["split"], r["label"]): r["count"] for r in assigned.groupBy("split", "label").count().collect()}
    dist = {(r["split"], r["label"]): r["rows"] for r in splits.stratified_class_distribution(df, stratum).collect()}
    for (split, label), rows in dist.items():
        if split == "all":
            assert rows == counted.get(("online", label), 0) + counted.get(("offline", label), 0)
        else:
            assert rows == counted.get((split, label), 0)


def test_first_rows(spark):
    df = spark.createDataFrame([(i % 5,) for i in range(20)], "k long")
    assert splits.first_rows(df, 0, ["k"]).count() == 0
    assert [r["k"] for r in splits.first_rows(df, 6, ["k"]).collect()] == [0, 0, 0, 0, 1, 1]
    assert splits.first_rows(df, 100, ["k"]).count() == 20


def test_quotas_are_exact_for_huge_counts(spark):
    counts = {0.0: 850_000_000_003, 1.0: 20_000_000_001, 2.0: 140_000_000_007, None: 3}
    df = spark.createDataFrame([(k, v) for k, v in counts.items()], "stratum double, n long")
    got = {r["stratum"]: r["quota"] for r in splits.stratum_quotas(df, 0.2).collect()}
    assert got == quotas(counts)
    assert sum(got.values()) == math.ceil(Fraction(1, 5) * sum(counts.values()))


def test_tiny_fractions_of_huge_tables_keep_their_share(spark):
    counts = {0.0: 10 ** 10, 1.0: 3 * 10 ** 9 + 7, 2.0: 12}
    table = spark.createDataFrame(list(counts.items()), "stratum double, n long")
    got = {r["stratum"]: r["quota"] for r in splits.stratum_quotas(table, 1e-7).collect()}
    assert got == quotas(counts, Fraction(1, 10 ** 7))
    assert sum(got.values()) == 1301
