"""Order statistics against comparisons of all pairs and values."""

import math
import random

from tabscore.operators.distributions import distribution_distance, roc_auc_by_class, with_sums_below


def test_auc_equals_the_comparison_of_all_pairs(spark):
    random.seed(5)
    steps = [0.0, 0.25, 0.2500001, 0.5, 1.0, 1e-9, math.inf, -3.0]
    rows = [(g, float(random.randrange(4)), [random.choice(steps), None, random.choice([0.5, math.nan])][:random.choice([3, 3, 1])])
            for g in ("a", "b", None) for _ in range(60)] + [("empty", 0.0, None)]
    got = roc_auc_by_class(spark.createDataFrame(rows, "g string, label double, probability array<double>"), ["g"])
    found = {(r.g, r["class"]): (r.positives, r.negatives, r.auc) for r in got.collect()}
    assert len(found) == 12
    for (g, c), (positives, negatives, auc) in found.items():
        scored = [(label, p[int(c)]) for group, label, p in rows if group == g and p and len(p) > c
                  and p[int(c)] is not None and not math.isnan(p[int(c)])]
        won = [1.0 if x > y else 0.5 if x == y else 0.0 for a, x in scored if a == c for b, y in scored if b != c]
        assert (positives, negatives) == (sum(a == c for a, _ in scored), sum(a != c for a, _ in scored))
        assert auc is None and not won or abs(auc - sum(won) / len(won)) < 1e-12


def test_distance_equals_the_largest_gap_at_any_value(spark):
    random.seed(6)
    pick = [-math.inf, -2.0, 0.0, 0.1, 0.5, 3.0, 3.0001, 90.0, math.inf]
    known = [(random.choice(pick), random.choice(pick[2:5])) for _ in range(50)]
    asked = [(day, random.choice(pick[day:]), random.choice(pick)) for day in (0, 1, 4) for _ in range(day * 5 + 1)]
    df, reference = spark.createDataFrame(asked, "day int, x double, y double"), spark.createDataFrame(known, "x double, y double")
    got = {(r.day, r.feature): (r.rows, round(r.distance, 12))
           for r in distribution_distance(df, reference, "day", ["x", "y"]).collect()}

    def share(values, x):
        return sum(v <= x for v in values) / len(values)

    want = {}
    for day in (0, 1, 4):
        for i, name in enumerate("xy"):
            own, other = [r[i + 1] for r in asked if r[0] == day], [r[i] for r in known]
            want[day, name] = len(own), round(max(abs(share(own, x) - share(other, x)) for x in pick), 12)
    assert got == want
    empty = distribution_distance(df, reference.limit(0), "day", ["x"]).collect()
    assert [r.distance for r in empty] == [None] * 3


def test_sums_below_every_one_of_many_values(spark):
    df = spark.range(20_000).selectExpr("1 as g", "id / 20000 as v", "1L as n")
    assert with_sums_below(df, ["g"], "v", ["n"]).filter("n_below <> round(v * 20000)").isEmpty()
