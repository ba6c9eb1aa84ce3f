import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from tabscore.operators import metrics
from tabscore.plans import evaluation

ORACLE_JOBS = ["confusion_counts", "holdout_class_distribution", "weighted_f1", "per_class_f1",
               "f1_vs_majority", "grid_mean_cv_f1", "best_params", "run_leaderboard", "best_model",
               "family_win_counts"]


def test_weighted_f1_matches_mllib_evaluator(spark, sf001):
    preds = evaluation.predictions(spark, sf001)
    table = {(r["run_id"], r["family"]): r["weighted_f1"] for r in evaluation.weighted_f1(spark, sf001).collect()}
    evaluator = MulticlassClassificationEvaluator(metricName="f1")
    for (run_id, family), value in list(table.items())[:4]:
        group = preds.filter((F.col("run_id") == run_id) & (F.col("family") == family))
        assert evaluator.evaluate(group) == pytest.approx(value, abs=1e-12)


def test_weighted_f1_small_case(spark):
    rows = [(0.0, 0.0)] * 3 + [(0.0, 2.0), (1.0, 0.0), (2.0, 2.0), (2.0, 0.0)]
    df = spark.createDataFrame([("g", l, p) for l, p in rows], "g string, label double, prediction double")
    got = metrics.weighted_f1(df, ["g"]).collect()[0]
    assert got["rows"] == 7
    assert got["weighted_f1"] == pytest.approx(11 / 21)


def test_best_point_ties_go_to_first_index(spark):
    from tabscore.operators import tuning
    import datetime
    t = datetime.datetime(2026, 1, 1)
    scores = [(1, "DecisionTree", i, {"maxDepth": "5"}, "cv", 0, f1, t) for i, f1 in enumerate([0.7, 0.8, 0.8, 0.6])]
    df = spark.createDataFrame(scores, "run_id long, family string, grid_index int, params map<string,string>, "
                                       "scope string, fold int, f1 double, logged_at timestamp")
    assert tuning.best_points(df).collect()[0]["grid_index"] == 1


def test_winner_is_chosen_by_cv_not_holdout(spark):
    from tabscore.operators import tuning
    import datetime
    t = datetime.datetime(2026, 1, 1)
    rows = []
    for fam, cv, test in [("LogisticRegression", 0.80, 0.90), ("RandomForest", 0.81, 0.70), ("DecisionTree", 0.81, 0.95)]:
        rows.append((1, fam, 0, {}, "cv", 0, cv, t))
        rows.append((1, fam, 0, {}, "holdout", None, test, t))
    df = spark.createDataFrame(rows, "run_id long, family string, grid_index int, params map<string,string>, "
                                     "scope string, fold int, f1 double, logged_at timestamp")
    assert tuning.winners(df).collect()[0]["family"] == "RandomForest"


ORDER = ["LogisticRegression", "RandomForest", "DecisionTree"]
GRID = {"LogisticRegression": ["regParam", "elasticNetParam"], "RandomForest": ["numTrees", "maxDepth"],
        "DecisionTree": ["maxDepth", "minInstancesPerNode"]}


def expected_report(board_rows):
    """Report lines built in plain Python from the leaderboard statement's rows."""
    runs = {}
    for run_id, family, grid_index, params, cv_f1, test_f1 in board_rows:
        runs.setdefault(run_id, []).append((family, dict(params), cv_f1, test_f1))
    out = {}
    for run_id, fams in runs.items():
        fams.sort(key=lambda f: ORDER.index(f[0]))
        win = sorted(fams, key=lambda f: (-f[2], ORDER.index(f[0])))[0]

        def ptext(family, params):
            names = [n for n in GRID[family] if n in params] + [n for n in params if n not in GRID[family]]
            return "{" + ", ".join(f"'{n}': {params[n]}" for n in names) + "}"

        def four(v):
            return "null" if v is None else f"{v:.4f}"

        lines = [f"best_algorithm={win[0]}", f"best_cv_f1={win[2]!r}",
                 f"best_test_f1={'null' if win[3] is None else repr(win[3])}",
                 f"best_params={ptext(win[0], win[1])}", "", "--- All candidates ---"]
        lines += [f"{f}: cv_f1={four(c)}, test_f1={four(t)}, params={ptext(f, p)}" for f, p, c, t in fams]
        out[run_id] = lines
    return out


def test_grid_means_equal_fmean_of_distinct_measurements(spark, sf001):
    import statistics

    import pandas as pd

    raw = pd.read_parquet(f"{sf001}/tuning_scores.parquet")
    cv = raw[raw["scope"] == "cv"].drop_duplicates(["run_id", "family", "grid_index", "fold", "f1"])
    want = {}
    for key, g in cv.groupby(["run_id", "family", "grid_index"]):
        vals = [v for v in g["f1"] if pd.notna(v)]
        want[key] = statistics.fmean(vals) if vals else None
    got = {(r["run_id"], r["family"], r["grid_index"]): r["cv_f1"]
           for r in evaluation.grid_mean_cv_f1(spark, sf001).collect()}
    assert got == want


def test_win_counts_list_families_that_never_appear(spark):
    from tabscore.operators import tuning
    import datetime
    t = datetime.datetime(2026, 1, 1)
    rows = [(1, "RandomForest", 0, {}, "cv", 0, 0.8, t)]
    df = spark.createDataFrame(rows, "run_id long, family string, grid_index int, params map<string,string>, "
                                     "scope string, fold int, f1 double, logged_at timestamp")
    got = {r["family"]: r["wins"] for r in tuning.win_counts(df).collect()}
    assert got == {"LogisticRegression": 0, "RandomForest": 1, "DecisionTree": 0}


def test_params_text_puts_grid_parameters_first(spark):
    from tabscore.operators import tuning

    df = spark.createDataFrame(
        [("DecisionTree", {"minInstancesPerNode": "10", "maxDepth": "5"}),
         ("Other", {"b": "2", "a": "1"}),
         ("RandomForest", {"maxDepth": "10", "seed": "42", "numTrees": "20"})],
        "family string, params map<string,string>")
    got = [r["t"] for r in df.select(tuning.params_text(F.col("family"), F.col("params")).alias("t")).collect()]
    assert got[0] == "{'maxDepth': 5, 'minInstancesPerNode': 10}"
    assert got[1] in ("{'b': 2, 'a': 1}", "{'a': 1, 'b': 2}")
    assert got[2] == "{'numTrees': 20, 'maxDepth': 10, 'seed': 42}"


def test_report_prints_null_for_a_missing_holdout_score(spark):
    from tabscore.operators import tuning
    import datetime
    t = datetime.datetime(2026, 1, 1)
    rows = [(7, "LogisticRegression", 0, {"regParam": "0.0", "elasticNetParam": "0.0"}, "cv", f, 0.80125, t)
            for f in (0, 1)]
    df = spark.createDataFrame(rows, "run_id long, family string, grid_index int, params map<string,string>, "
                                     "scope string, fold int, f1 double, logged_at timestamp")
    lines = [r["line"] for r in tuning.report_lines(df).orderBy("line_no").collect()]
    assert lines == ["best_algorithm=LogisticRegression", "best_cv_f1=0.80125", "best_test_f1=null",
                     "best_params={'regParam': 0.0, 'elasticNetParam': 0.0}", "", "--- All candidates ---",
                     f"LogisticRegression: cv_f1={0.80125:.4f}, test_f1=null, "
                     "params={'regParam': 0.0, 'elasticNetParam': 0.0}"]
