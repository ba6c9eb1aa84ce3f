import pytest

from tabscore.plans import survey
from tabscore.sources.tables import read_table
from tabscore.spec import MissingColumnsError


class RecordingBuilder:
    """Stands in for a DataFrame reader or writer and records what is set on it."""

    def __init__(self):
        self.settings = {}

    def format(self, name):
        self.settings["format"] = name
        return self

    def option(self, key, value):
        self.settings[key] = value
        return self


def test_check_feature_columns_names_every_missing_feature(spark, sf0001, tmp_path):
    table_dir = str(tmp_path)
    read_table(spark, sf0001, "survey_rows").drop("Sex", "BMI").write.parquet(f"{table_dir}/survey_rows.parquet")
    read_table(spark, sf0001, "feature_roles").write.parquet(f"{table_dir}/feature_roles.parquet")
    with pytest.raises(MissingColumnsError) as err:
        survey.check_feature_columns(spark, table_dir)
    assert err.value.missing == ["Sex", "BMI"]


def test_check_feature_columns_reports_all_present(spark, sf0001):
    rows = survey.check_feature_columns(spark, sf0001).collect()
    assert len(rows) == 22 and all(r["present"] for r in rows)


def test_feature_payload_fails_on_missing_columns(spark, sf0001, tmp_path):
    table_dir = str(tmp_path)
    read_table(spark, sf0001, "survey_rows").drop("Age").write.parquet(f"{table_dir}/survey_rows.parquet")
    with pytest.raises(MissingColumnsError, match="Age"):
        survey.feature_payload(spark, table_dir)


def test_writers_replace_only_their_own_earlier_output(spark, tmp_path):
    from tabscore.sources import artifacts
    from tabscore.sources.csv_sink import write_split_csv

    other = tmp_path / "other"
    other.mkdir()
    (other / "keep.txt").write_text("not ours")
    df = spark.createDataFrame([(1, "a", "offline")], "id int, v string, split string")
    with pytest.raises(FileExistsError):
        write_split_csv(df, str(other))
    with pytest.raises(FileExistsError):
        artifacts.write_table(df, str(other))
    assert (other / "keep.txt").read_text() == "not ours"
    target = str(tmp_path / "sets")
    write_split_csv(df, target)
    write_split_csv(df, target)
    assert spark.read.option("header", True).csv(f"{target}/split=offline").count() == 1


def test_split_sets_keep_cells_with_line_breaks(spark, tmp_path):
    from tabscore.sources.csv_sink import read_split_csv, write_split_csv

    rows = [("1", "two\nlines"), ("2", "a\r\nb, \"c\""), ("3", None), ("4", ""), ("5", " plain ")]
    df = spark.createDataFrame([(*row, "offline") for row in rows], "id string, v string, split string")
    write_split_csv(df, str(tmp_path / "sets"))
    assert sorted(map(tuple, read_split_csv(spark, str(tmp_path / "sets"), "offline").collect())) == rows


def test_roles_table_declares_the_survey_spec(spark, sf001):
    from tabscore.spec import SURVEY_SPEC, FeatureSpec

    roles = read_table(spark, sf001, "feature_roles").select("column_name", "role", "role_position").collect()
    assert FeatureSpec.from_roles([tuple(r) for r in roles]) == SURVEY_SPEC


def test_input_fingerprint_follows_file_changes(spark, tmp_path):
    from tabscore.sources.workspace import input_fingerprint

    path = str(tmp_path / "t")
    spark.range(10).write.parquet(f"{path}/part=1")
    first = input_fingerprint(spark, path)
    assert input_fingerprint(spark, path) == first
    spark.range(5).write.parquet(f"{path}/part=2")
    assert input_fingerprint(spark, path) != first


def test_row_key_comes_from_parquet_positions_only(spark, sf0001, tmp_path):
    from tabscore.functions.draws import ROW_KEY
    from tabscore.sources.tables import read_csv_table, with_row_key

    keyed = read_table(spark, sf0001, "survey_rows", row_key=True)
    assert keyed.select(ROW_KEY).distinct().count() == keyed.count()
    csv_dir = str(tmp_path / "csv")
    keyed.drop(ROW_KEY).write.option("header", True).csv(csv_dir)
    assert ROW_KEY not in with_row_key(read_csv_table(spark, csv_dir)).columns


def test_row_keys_of_a_partitioned_table_are_unique_and_move_with_it(spark, tmp_path):
    import shutil

    from tabscore.functions.draws import ROW_KEY

    rows = spark.range(1000).selectExpr("id", "id % 5 as part").repartition(1)
    rows.write.partitionBy("part").parquet(str(tmp_path / "a" / "t.parquet"))
    shutil.copytree(tmp_path / "a", tmp_path / "b")
    first, moved = ({r["id"]: r[ROW_KEY] for r in read_table(spark, str(tmp_path / d), "t", row_key=True).collect()}
                    for d in "ab")
    assert len(set(first.values())) == 1000
    assert first == moved


def test_one_csv_file_is_read_by_several_tasks(spark, tmp_path):
    from tabscore.sources.tables import read_csv_table

    path = str(tmp_path / "csv")
    spark.range(20000).coalesce(1).write.option("header", True).csv(path)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
        table = read_csv_table(spark, path, infer_schema=False)
        assert table.rdd.getNumPartitions() > 1
        assert table.distinct().count() == 20000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
