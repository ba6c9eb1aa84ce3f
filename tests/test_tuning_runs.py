"""Grid searches that run at the same time over one cached table."""

from tabscore.operators import training
from tabscore.plans import models


def test_cross_validate_family_scores_every_point_once(spark, sf0001):
    rows = models.cross_validate_family(spark, sf0001).collect()
    assert len(rows) == 12
    for family in training.FAMILIES:
        own = sorted((r for r in rows if r["family"] == family.name), key=lambda r: r["grid_index"])
        assert [r["grid_index"] for r in own] == [0, 1, 2, 3]
        best = training.best_index([r["cv_f1"] for r in own])
        assert [r["is_best"] for r in own] == [i == best for i in range(4)]
    logistic = [r["cv_f1"] for r in rows if r["family"] == "LogisticRegression" and r["grid_index"] < 2]
    assert logistic[0] == logistic[1]  # without a penalty its kind doesn't matter


def test_tuning_leaves_the_shared_cache_alone(spark, sf0001):
    with models.train_test_rows(models._clean(spark, sf0001)) as (train, _):
        train.count()
        before = spark._jsc.sc().getPersistentRDDs().size()
        training.cross_validate(train, training.DECISION_TREE)
        assert spark._jsc.sc().getPersistentRDDs().size() == before


def test_forests_remember_nodes_and_grow_the_same_trees(spark, sf0001):
    settings = {"numTrees": 5, "maxDepth": 10}
    with models.train_test_rows(models._clean(spark, sf0001)) as (train, _):
        forests = [training.fit_pipeline(train, training.RANDOM_FOREST, settings | more).stages[-1]
                   for more in ({}, {"cacheNodeIds": False})]
    assert [forest.getCacheNodeIds() for forest in forests] == [True, False]
    kept, plain = (forest.toDebugString.split("\n", 1)[1] for forest in forests)
    assert kept == plain


def test_models_fitted_on_shared_vectors_are_those_of_the_whole_pipeline(spark, sf0001):
    with models.train_test_rows(models._clean(spark, sf0001)) as (train, test):
        with training.prepared_rows(train, test) as rows:
            for family, settings in ((training.RANDOM_FOREST, {"numTrees": 5, "maxDepth": 5}),
                                     (training.DECISION_TREE, {"maxDepth": 5, "minInstancesPerNode": 1})):
                shared, whole = rows.fit(family, settings), training.fit_pipeline(train, family, settings)
                trees = [model.stages[-1].toDebugString.split("\n", 1)[1] for model in (shared, whole)]
                assert trees[0] == trees[1]
                assert rows.f1(shared) == training.evaluate_f1(whole, test)


def test_large_tables_get_more_partitions_and_fewer_fits_at_a_time(spark):
    assert models.partitions_for(spark.range(1000)) == models.PARTITIONS
    assert models.partitions_for(spark.range(10_000_001)) == 21
    assert [training.fits_at_a_time(rows, 12) for rows in (0, 1_000_000, 8_000_000, 100_000_000)] == [12, 12, 2, 1]
