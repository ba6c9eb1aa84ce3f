import pytest

from tabscore.plans import models
from tabscore.sources import artifacts
from tabscore.sources.registry import ModelRegistry


def test_live_version_switches_only_to_what_exists(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path / "models"))
    assert registry.live() is None
    with pytest.raises(FileNotFoundError):
        registry.promote("a")
    for version in ("b", "a", "c-1", "b"):  # back to an earlier version at the end
        spark.range(1).write.mode("ignore").parquet(registry.path(version))
        registry.promote(version)
        assert registry.live() == version


def test_retrained_versions_go_live_only_when_better(spark, sf0001, tmp_path):
    home = str(tmp_path / "retrained")
    rows = models.retrain_and_promote(spark, sf0001, home).orderBy("version").collect()
    assert [r["version"] for r in rows] == [1, 2, 3, 4] and rows[0]["promoted"]
    assert len({r["test_rows"] for r in rows}) == 1
    assert [r["train_rows"] for r in rows] == sorted(r["train_rows"] for r in rows)
    for k, row in enumerate(rows):
        best = max(rows[:k + 1], key=lambda r: (r["test_f1"], -r["version"]))
        assert row["live_version"] == best["version"] and row["promoted"] == (row is best)
    registry = ModelRegistry(spark, home)
    assert registry.live() == str(rows[-1]["live_version"])
    for version in "1234":
        artifacts.load_model(f"{registry.path(version)}/model")


def test_a_failed_retrain_leaves_the_live_model(spark, sf0001, monkeypatch, tmp_path):
    monkeypatch.setattr(models, "model_home", lambda *_: str(tmp_path / "best"))

    def save(*, fail):
        def train(labelled, home):
            labelled.limit(1).write.parquet(f"{home}/model")
            if fail:
                raise RuntimeError("lost")
            return labelled.selectExpr("1 as train_rows", "1 as test_rows", "label")
        return train

    monkeypatch.setattr(models, "train_and_save", save(fail=False))
    models.run_training(spark, sf0001)
    registry = ModelRegistry(spark, str(tmp_path / "best"))
    live = registry.live()
    monkeypatch.setattr(models, "train_and_save", save(fail=True))
    with pytest.raises(RuntimeError):
        models.run_training(spark, sf0001)
    assert live is not None and registry.live() == live
