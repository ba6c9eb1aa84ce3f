"""Jobs over the scoring request log (records as a message broker delivers them)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.functions.json_codec import encode_json
from tabscore.operators import cleaning, messages
from tabscore.sources.tables import read_table
from tabscore.sources.workspace import new_run_path
from tabscore.spec import SURVEY_SPEC

REQUESTS = "score_requests"
SPEC = SURVEY_SPEC
POSITION = ("partition", "offset")


def requests(spark: SparkSession, table_dir: str) -> DataFrame:
    """The request log."""
    return read_table(spark, table_dir, REQUESTS)


def decode_requests(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every record: partition, offset, the 21 features as doubles, ingest time.

    Quoted NaN and infinities count as numbers here, so that senders who quote them show up.
    """
    return messages.decode_messages(requests(spark, table_dir), SPEC, keep=POSITION, quoted_special=True)


def decode_and_clean_requests(spark: SparkSession, table_dir: str) -> DataFrame:
    """The records the scoring stream keeps: all 21 features present and not NaN."""
    return messages.clean_messages(messages.decode_messages(requests(spark, table_dir), SPEC, keep=POSITION), SPEC)


def quarantine_bad_requests(spark: SparkSession, table_dir: str) -> DataFrame:
    """Records that cleaning drops, with their body text and offending features.

    They are written to a side table (the clean output does not wait on it) and
    returned from there.
    """
    rejected = messages.rejected_messages(requests(spark, table_dir), SPEC, keep=POSITION)
    path = new_run_path(spark, "quarantine", REQUESTS)
    rejected.write.parquet(path)
    return spark.read.parquet(path)


def request_validity_by_sender(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per sender key (unkeyed records as one null sender): received, kept, dropped."""
    sender = F.col("key").cast("string")
    counts = messages.message_validity(requests(spark, table_dir), sender, SPEC)
    return counts.withColumnRenamed("group", "sender")


def encode_request_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each clean request as one JSON object of its features and ingest time."""
    clean = decode_and_clean_requests(spark, table_dir)
    return clean.select(encode_json([*SPEC.features, messages.INGEST]).alias("value"))


def message_roundtrip(spark: SparkSession, table_dir: str) -> DataFrame:
    """Survey rows published as JSON messages, decoded and cleaned again.

    Equals the 21 feature columns of the batch scoring rows, repeats included.
    """
    survey = read_table(spark, table_dir, "survey_rows")
    published = messages.feature_messages(survey, SPEC)
    decoded = messages.decode_messages(published, SPEC, timestamp=None)
    return messages.clean_messages(decoded, SPEC)

