import pytest

from tabscore.__main__ import main


def test_cli_rejects_unknown_jobs():
    assert main(["run", "no_such_job", "/nowhere"]) == 2


def test_publish_then_serve_through_folder_topics(spark, sf0001, tmp_path):
    from tabscore.operators import training
    from tabscore.plans import survey
    from tabscore.sources import artifacts

    model = training.fit_pipeline(survey.clean_training_rows(spark, sf0001), training.DECISION_TREE,
                                  {"maxDepth": 5, "minInstancesPerNode": 1})
    model_path = str(tmp_path / "model")
    artifacts.save_model(model, model_path)
    topic_in, topic_out = str(tmp_path / "in"), str(tmp_path / "out")
    assert main(["publish", f"{sf0001}/survey_rows.parquet", "--input-folder", topic_in]) == 0
    assert main(["serve", model_path, str(tmp_path / "ckpt"), "--input-folder", topic_in,
                 "--output-folder", topic_out, "--starting-offsets", "earliest", "--available-now"]) == 0
    scored = spark.read.parquet(topic_out).count()
    assert scored == survey.prepare_scoring_rows(spark, sf0001).count()


def test_train_command_from_a_csv_export(spark, sf0001, tmp_path):
    from tabscore.sources.artifacts import exists
    from tabscore.sources.tables import read_table

    csv_dir = str(tmp_path / "offline_csv")
    read_table(spark, sf0001, "survey_rows").write.option("header", True).csv(csv_dir)
    home = str(tmp_path / "best")
    assert main(["train", csv_dir, home]) == 0
    candidates = spark.read.parquet(f"{home}/candidates").collect()
    assert [r["family"] for r in candidates] == ["LogisticRegression", "RandomForest", "DecisionTree"]
    assert sum(r["is_best"] for r in candidates) == 1
    assert exists(spark, f"{home}/model/metadata")
    report = [r["value"] for r in spark.read.text(f"{home}/report").collect()]
    assert report[0].startswith("best_algorithm=") and report[5] == "--- All candidates ---"


def test_train_command_with_declared_columns(spark, sf0001, tmp_path):
    home = str(tmp_path / "smokers")
    assert main(["train", f"{sf0001}/survey_rows.parquet", home, "--label", "Smoker", "--binary", "Sex", "HighBP",
                 "--continuous", "BMI", "--folds", "2", "--test-fraction", "0.4", "--partitions", "2"]) == 0
    rows = spark.read.parquet(f"{home}/candidates").first()
    assert 0.3 < rows["test_rows"] / (rows["test_rows"] + rows["train_rows"]) < 0.5
    with pytest.raises(SystemExit):
        main(["train", f"{sf0001}/survey_rows.parquet", home, "--binary", "Sex"])
