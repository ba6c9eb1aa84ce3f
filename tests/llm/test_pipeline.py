"""The stages from raw documents to token ids, on documents made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tabscore.llm import source_mixing

STAGES = dict(corpus_pipeline.STAGES)
COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars int, label string, _position int, row int"


def text(i, words=80):
    random.seed(i)
    return " ".join(random.choice("river stone cloud maple amber quiet north lantern violet harbor".split())
                    + str(random.randrange(40)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text(i), "en", f"s{i % 3}", i, "x", i, i) for i in range(200)]
    rows += [(300, text(1) + " end", "en", "s1", 1, "x", 1, 1)]  # a near copy of document 1
    rows += [(301, text(301), "en", "s1", 1, "x", 1, 1)] * 3 + [(None, text(302), None, None, None, None, None, None)] * 2
    return spark.createDataFrame(rows + [(303, None, "en", "s1", 0, "x", 0, 0), (304, "", "en", "s1", 0, "x", 0, 0)], COLUMNS)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A table folder whose labels call every tenth document bad and toxic."""
    path = str(tmp_path_factory.mktemp("tables"))
    labels = [(i, int(i % 10 > 0), int(i % 10 == 0)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.mark.parametrize("name", list(STAGES)[:4])
def test_stages_keep_the_columns_and_take_empty_tables(spark, docs, folder, name):
    out = STAGES[name](spark, docs, folder)
    assert out.schema == docs.schema and out.count() > 100
    assert STAGES[name](spark, docs.limit(0), folder).collect() == []


def test_one_of_each_group_of_copies_stays(spark, docs, folder):
    ids = [r.doc_id for r in STAGES["near-duplicate removal"](spark, docs, folder).select("doc_id").collect()]
    assert sorted(ids, key=str) == sorted([*range(200), 301, None, None, 303, 304], key=str)


def test_the_mix_takes_repeated_rows_and_rows_without_id_as_documents_of_their_own(docs):
    # A single source is taken whole, once.
    one = docs.withColumn("source", F.lit("a"))
    taken = source_mixing.training_order(one).groupBy("doc_id").count().collect()
    assert {r.doc_id: r["count"] for r in taken} == {**dict.fromkeys([*range(200), 300], 1), 301: 3, None: 2}


def test_the_training_order_reaches_the_token_ids(spark, docs, folder, tmp_path):
    order = [r.doc_id for r in source_mixing.training_order(docs).collect()]
    source_mixing.training_order(docs).write.parquet(f"{tmp_path}/mixed")
    tokens = STAGES["byte-pair encoding"](spark, spark.read.parquet(f"{tmp_path}/mixed"), folder)
    assert [r.doc_id for r in tokens.orderBy("position").collect()] == order
    assert tokens.select("position").distinct().count() == len(order)
    assert STAGES["byte-pair encoding"](spark, docs, folder).count() == docs.count()


def test_the_mix_never_copies_a_table_that_grows_to_every_task(docs, capsys):
    source_mixing.training_order(docs).explain()
    assert "Broadcast" not in capsys.readouterr().out
