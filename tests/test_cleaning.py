import math

from pyspark.sql import functions as F

from tabscore.operators import cleaning
from tabscore.spec import FeatureSpec

SPEC = FeatureSpec(label="y", binary=("a",), ordinal=(), continuous=("b",))


def frame(spark, rows):
    return spark.createDataFrame(rows, "id long, y string, a string, b string, note string")


def test_cast_reads_known_columns_and_leaves_the_rest(spark):
    df = frame(spark, [(1, " 2.0", "1", "2.7e+01", "x"), (2, "NA", "true", "1d", "y")])
    out = cleaning.cast_known_columns(df, SPEC).collect()
    assert dict(out[0].asDict()) == {"id": 1, "y": 2.0, "a": 1.0, "b": 27.0, "note": "x"}
    assert (out[1]["y"], out[1]["a"], out[1]["b"], out[1]["note"]) == (None, None, None, "y")


def test_training_cleaning_keeps_infinity_and_drops_nan_and_null(spark):
    df = frame(spark, [(1, "0", "1", "Infinity", ""), (2, "1", "NaN", "3", ""), (3, None, "1", "3", ""),
                       (4, "2", "0", "-Infinity", ""), (4, "2", "0", "-Infinity", "")])
    out = cleaning.prepare_training(df, SPEC).orderBy("id").collect()
    assert [r["id"] for r in out] == [1, 4, 4]
    assert out[0]["b"] == math.inf and out[0]["label"] == 0.0


def test_scoring_cleaning_ignores_the_label(spark):
    df = frame(spark, [(1, "garbage", "1", "2", ""), (2, "0", "1", "?", "")])
    out = cleaning.prepare_scoring(df, SPEC).collect()
    assert [r["id"] for r in out] == [1] and "y" not in out[0].asDict()


def test_no_known_column_means_no_row_is_dropped(spark):
    df = spark.createDataFrame([(1, None), (2, "x")], "id long, other string")
    assert cleaning.drop_incomplete(df, SPEC).count() == 2


def test_missing_columns_lists_offenders_in_order(spark):
    df = frame(spark, [(1, "NaN", "1", "", "")])
    out = cleaning.with_missing_columns(df, SPEC).collect()[0]
    assert out["bad_columns"] == ["y", "b"] and out["b"] == ""
