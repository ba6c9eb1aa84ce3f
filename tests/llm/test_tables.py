"""Sharding, mixing, archives and vector searches against brute force."""

import base64
import hashlib

import numpy as np
import pytest

from tabscore.llm import embedding_duplicates, nearest_neighbours, sharding, source_mixing, warc


def test_shards_are_even_and_keep_equal_texts_together(spark):
    texts = ["same"] * 300 + [f"text {i} " * (i % 7 + 1) for i in range(3000)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sharding.assign_shards(docs, 5).toPandas()
    load = got.groupby("shard")["size"].sum()
    assert len(got) == len(texts) and load.max() - load.min() < 0.01 * load.mean()
    assert got[got["doc_id"] < 300]["shard"].nunique() == 1
    for _, slots in got.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert sharding.assign_shards(docs.limit(0), 5).count() == 0


def test_mix_meets_targets_and_repeats_at_most_three_times(spark):
    rows = [(i, "w " * (i % 9), ["a", "b", "c", None][i % 4] if i > 40 else "rare") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = source_mixing.mix_sources(docs).toPandas()
    assert (got["taken"] <= 3 * got["size"]).all()
    by_source = got.groupby("source", dropna=False).agg(
        {"target": "first", "taken": "sum", "source_size": "first", "size": "sum"})
    assert (by_source["source_size"] == by_source["size"]).all()
    assert abs(by_source["target"].sum() - got["size"].sum()) < 1e-3
    assert ((by_source["target"] - by_source["taken"]).abs() <= 8).all()
    assert by_source.loc["rare", "target"] <= 3 * by_source.loc["rare", "size"]
    assert source_mixing.training_order(docs).count() == got["passes"].sum()


def test_archives_give_back_payloads_that_hold_records(spark, tmp_path):
    # Made up: pages that contain what looks like further records.
    fake = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello"
    pages = [(i, None, [fake * (i % 3) + "x" * (i % 11), "é", None, "WARC/1.1\r\n"][i % 4]) for i in range(200)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    first, want = {}, {}
    for i, _, html in pages:
        data = (html or "").encode()
        one = first.setdefault(data, i)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want[i] = (len(data), digest, "response" if one == i else "revisit", None if one == i else one)
    assert {r[0]: tuple(r[1:]) for r in warc.archive_pages(spark, str(tmp_path)).collect()} == want


def vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((60, 16))
    rows = [(centres[i % 60] + rng.standard_normal(16) * 0.15 * (i % 3)).tolist() for i in range(600)]
    rows += [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15]
    return rows, spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")


@pytest.mark.parametrize("cell_rows, block_rows", [(16_384, 4096), (200, 40)])
def test_embedding_links_equal_brute_force(spark, monkeypatch, cell_rows, block_rows):
    monkeypatch.setattr(embedding_duplicates, "_CELL_ROWS", cell_rows)
    monkeypatch.setattr(embedding_duplicates, "_BLOCK_ROWS", block_rows)
    rows, table = vectors(spark)
    x = np.array(rows[:600])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    got = embedding_duplicates.embedding_classes(table).toPandas().set_index("vec_id").sort_index()
    assert got["n_links"].tolist() == [*(near.sum(axis=1) - 1), 0, 0, 0, 0]
    reach = near
    for _ in range(8):
        reach = (reach.astype(int) @ reach) > 0
    assert got["component_id"].tolist() == [*reach.argmax(axis=1), 600, 601, 602, 603]


def test_a_vector_without_an_id_disturbs_no_links(spark):
    rows = [(5, [1.0, 0.1]), (None, [1.0, 0.0]), (3, [1.0, 0.0]), (9, [0.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {tuple(r) for r in embedding_duplicates.embedding_classes(table).collect()}
    assert got == {(5, 1, 3, False), (None, 0, None, True), (3, 1, 3, True), (9, 0, 9, True)}
    assert embedding_duplicates.embedding_classes(table.limit(0)).count() == 0


def test_groups_that_lie_far_apart_have_no_links():
    rng = np.random.default_rng(5)
    tight = rng.standard_normal((200, 16)) * 0.001
    tight[:, 0] += np.repeat([1.0, -1.0], 100)
    unit = tight / np.linalg.norm(tight, axis=1, keepdims=True)
    one, other = (embedding_duplicates.cover_tree(unit, np.arange(at, at + 100)) for at in (0, 100))
    count, x, y = embedding_duplicates.linked_rows(one, other, unit, 0.9)
    assert not count.any() and len(x) == len(y) == 0


@pytest.mark.parametrize("query_rows, vector_rows", [(512, 8192), (7, 90)])
def test_neighbours_are_found_with_exact_scores(spark, monkeypatch, query_rows, vector_rows):
    monkeypatch.setattr(nearest_neighbours, "_QUERY_ROWS", query_rows)
    monkeypatch.setattr(nearest_neighbours, "_VECTOR_ROWS", vector_rows)
    rows, table = vectors(spark)
    x = np.array(rows[:600])
    table = table.union(spark.createDataFrame([(None, rows[0])], table.schema))  # a vector without an id
    got = nearest_neighbours.nearest(table, table["vec_id"] % 20 == 0, k=10).toPandas()
    found = 0
    for q, own in got.sort_values("rank").groupby("query_id"):
        scores = x @ x[q]
        scores[q] = -np.inf
        assert own["rank"].tolist() == list(range(1, 11))
        assert np.allclose(own["score"], scores[own["vec_id"]], rtol=1e-12)
        assert own.sort_values(["score", "vec_id"], ascending=[False, True])["rank"].tolist() == list(range(1, 11))
        found += len(set(np.argsort(-scores, kind="stable")[:10]) & set(own["vec_id"]))
    assert got["query_id"].nunique() == 30 and found >= 0.9 * 300


def test_neighbours_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, None)],
                                  "vec_id long, embedding array<double>")
    got = nearest_neighbours.nearest(table, table["vec_id"] == 0).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 1.0), (0, 2, 2, 1.0)]
    assert nearest_neighbours.nearest(table.limit(0), table["vec_id"] == 0).count() == 0
