"""Shaping rows into messages and messages back into rows.

* :func:`feature_messages` - one unlabelled JSON object of the features per row.
* :func:`decode_messages` - broker records to feature columns and ingest time.
* :func:`clean_messages` / :func:`rejected_messages` - the two sides of the
  stream's cleaning rule, so every record is accounted for once.
* :func:`prediction_record` - the published shape of a scored row.

All of them are narrow projections and filters on top of a single JSON parse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscore.functions.json_codec import body_text, decode_features, encode_json
from tabscore.functions.numbers import read_number
from tabscore.operators.cleaning import cast_known_columns, complete_condition, missing_columns
from tabscore.spec import SURVEY_SPEC, FeatureSpec

INGEST = "ingest_timestamp"


def utc_day(timestamp: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    micros = F.unix_micros(timestamp)
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


class UnreadableCellsError(ValueError):
    """Raised when feature cells hold text that is no number; ``path`` lists all of them."""

    def __init__(self, count: int, path: str):
        self.count, self.path = count, path
        super().__init__(f"{count} feature cells hold text that is not a number, listed in {path}")


def unreadable_cells(df: DataFrame, spec: FeatureSpec = SURVEY_SPEC, keep: Sequence[str] = ()) -> DataFrame:
    """``keep``, ``column_name`` and ``value`` of every feature cell that is neither empty nor a number."""
    spec.require_features(df.columns)
    text = [c for c in spec.features if isinstance(df.schema[c].dataType, T.StringType)]
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in text]
    listed = F.inline(F.array(*cells)) if cells else F.inline(F.lit(None).cast("array<struct<column_name:string,value:string>>"))
    return df.select(*keep, listed).filter((F.col("value") != "") & read_number("value").isNull())


def feature_payload(df: DataFrame, spec: FeatureSpec = SURVEY_SPEC) -> DataFrame:
    """Exactly the features, as doubles, in feature order; fails first if any is missing."""
    spec.require_features(df.columns)
    return cast_known_columns(df.select(*spec.features), spec)


def feature_messages(df: DataFrame, spec: FeatureSpec = SURVEY_SPEC, value: str = "value") -> DataFrame:
    """One JSON object per row with exactly the feature keys in feature order.

    Unreadable cells are explicit nulls, NaN is the bare token ``NaN``; the label
    and every other column never leave.
    """
    return feature_payload(df, spec).select(encode_json(list(spec.features)).alias(value))


def decode_messages(df: DataFrame, spec: FeatureSpec = SURVEY_SPEC, value: str = "value",
                    timestamp: str | None = "timestamp", keep: Sequence[str] = (),
                    quoted_special: bool = False) -> DataFrame:
    """Records to ``keep`` columns, every feature, then ``ingest_timestamp``.

    One row per record; bodies that do not decode give null features.
    """
    extra: list[Column | str] = list(keep)
    if timestamp is not None:
        extra.append(F.col(timestamp).alias(INGEST))
    decoded = decode_features(df, spec, value, keep=extra, quoted_special=quoted_special)
    tail = [INGEST] if timestamp is not None else []
    return decoded.select(*keep, *spec.features, *tail)


def clean_messages(decoded: DataFrame, spec: FeatureSpec = SURVEY_SPEC) -> DataFrame:
    """Decoded rows whose features are all present and not NaN (infinities stay)."""
    return decoded.filter(complete_condition(spec.features))


def rejected_messages(records: DataFrame, spec: FeatureSpec = SURVEY_SPEC, value: str = "value",
                      keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Records that cleaning drops: ``keep``, the body text and the bad features in order."""
    decoded = decode_features(records, spec, value, keep=[*keep, body_text(value).alias("value_text")])
    bad = missing_columns(spec.features)
    return (decoded.filter(~complete_condition(spec.features))
            .select(*keep, "value_text", bad.alias("bad_features")))


def message_validity(records: DataFrame, group: Column, spec: FeatureSpec = SURVEY_SPEC,
                     value: str = "value") -> DataFrame:
    """Per group: records received, kept by cleaning, and dropped.

    Partial counts are combined inside each task before the shuffle, so a hot
    sender or the unkeyed group adds one row per task, not one per record.
    """
    decoded = decode_features(records, spec, value, keep=[group.alias("group")])
    kept = F.when(complete_condition(spec.features), 1).otherwise(0)
    counts = decoded.groupBy("group").agg(F.count(F.lit(1)).alias("messages"), F.sum(kept).alias("kept"))
    return counts.select("group", F.col("messages").cast("bigint").alias("messages"),
                         F.col("kept").cast("bigint").alias("kept"),
                         (F.col("messages") - F.col("kept")).cast("bigint").alias("dropped"))


def prediction_record(scored: DataFrame, spec: FeatureSpec = SURVEY_SPEC) -> DataFrame:
    """The published shape of a scored row: raw features, integer class, ingest time."""
    return scored.select(*spec.features, F.col("prediction").cast("int").alias("prediction"), INGEST)
