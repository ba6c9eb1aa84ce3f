"""From raw documents to token ids for training, in five stages.

Read the result sorted by ``position`` to train in the order of the mix.

Every stage takes ``(spark, docs, table_dir)`` and returns a DataFrame, which is written as
Parquet and read again as the next stage's ``docs``. Labels to learn from are in
``<table_dir>/labels.parquet``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.llm import byte_pairs, near_duplicates, quality, source_mixing, toxicity
from tabscore.llm.scratch import Scratch
from tabscore.sources.tables import read_table


def _keep(docs: DataFrame, verdicts: DataFrame, good: str) -> DataFrame:
    """The documents whose verdict is good; a missing or repeated id keeps all its rows."""
    rejected = verdicts.filter(f"not ({good})").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scores = quality.quality_scores(docs, read_table(spark, table_dir, "labels"))
    return _keep(docs, Scratch(spark, "pipeline").save(scores, "quality"), f"score >= {quality.THRESHOLD}")


def drop_toxic(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents that are not found toxic."""
    scores = toxicity.toxicity_scores(docs, read_table(spark, table_dir, "labels"))
    return _keep(docs, Scratch(spark, "pipeline").save(scores, "toxicity"), f"score < {toxicity.THRESHOLD}")


def drop_near_copies(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents in training order, as often as the mix of sources takes them."""
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        docs.select(place)
    except AnalysisException:  # not read from files
        place = None
    return source_mixing.training_order(docs, row=place)


def _place(docs: DataFrame) -> DataFrame:
    """Add ``position``, which rises from row to row in the order that ``docs`` was written in.

    Spark numbers the files that it writes by their place in the order, but reads them in any.
    """
    file, row = F.col("_metadata.file_name"), F.col("_metadata.row_index")
    part = F.regexp_extract(file, r"part-(\d+)", 1).try_cast("bigint")
    try:
        return docs.select("doc_id", "text", (F.shiftleft(part, 40) + row).alias("position"))
    except AnalysisException:  # not read from files
        return docs.select("doc_id", "text", F.monotonically_increasing_id().alias("position"))


def encode(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """The documents' ids and token ids, with the ``position`` of each in the training order."""
    texts = _place(docs).select(F.struct("position", "doc_id").alias("document"), "text")
    tokens = byte_pairs.encode_texts(texts, byte_pairs.default_rank_file(), id_col="document")
    return tokens.select("document.*", "token_ids", F.size("token_ids").alias("n_tokens"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_sources),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """All stages, one after the other, over ``documents``."""
    scratch = Scratch(spark, "corpus_pipeline")
    docs = read_table(spark, table_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, table_dir), name.replace(" ", "_"))
    return docs
