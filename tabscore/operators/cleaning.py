"""Reading survey answers as numbers and dropping incomplete rows.

All operators here are narrow (no shuffle): one projection and at most one filter,
which Catalyst fuses into the scan's code-generated stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscore.functions.numbers import is_missing, read_number
from tabscore.spec import SURVEY_SPEC, FeatureSpec


def present_known(df: DataFrame, spec: FeatureSpec = SURVEY_SPEC) -> list[str]:
    """Known columns (label, then features) that the frame actually has."""
    cols = set(df.columns)
    return [c for c in spec.known if c in cols]


def cast_known_columns(df: DataFrame, spec: FeatureSpec = SURVEY_SPEC) -> DataFrame:
    """Read the label and feature columns that are present as doubles; leave the rest.

    Unreadable text becomes null rather than failing the job, whatever the
    session's ANSI setting.
    """
    known = set(present_known(df, spec))
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return df.select(*[
        read_number(F.col(c), types[c]).alias(c) if c in known else F.col(c)
        for c in df.columns
    ])


def read_cells_once(df: DataFrame, spec: FeatureSpec = SURVEY_SPEC) -> DataFrame:
    """:func:`cast_known_columns` for callers that filter on the numbers.

    A filter on plain columns moves below them and reads each cell as a number a second time.
    It can't move below ``inline``. All known columns are then read, whatever is selected later.
    """
    known = present_known(df, spec)
    if not known:
        return df
    numbers = F.struct(*[read_number(F.col(c), df.schema[c].dataType).alias(c) for c in known])
    return df.select(*[c for c in df.columns if c not in known], F.inline(F.array(numbers))).select(*df.columns)


def derive_label(df: DataFrame, spec: FeatureSpec = SURVEY_SPEC) -> DataFrame:
    """Add the numeric training label as a double copy of the class column."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    source = F.col(spec.label)
    value = source if isinstance(types[spec.label], T.DoubleType) else read_number(source, types[spec.label])
    return df.withColumn(spec.label_output, value)


def complete_condition(columns: Sequence[str]) -> Column:
    """True when none of ``columns`` is null or NaN."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & ~is_missing(c)
    return cond


def drop_incomplete(df: DataFrame, spec: FeatureSpec = SURVEY_SPEC,
                    columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows where any present known column is null or NaN; infinities stay.

    Nothing is imputed and repeated rows stay. With no known column present,
    every row stays.
    """
    subset = list(columns) if columns is not None else present_known(df, spec)
    if not subset:
        return df
    return df.filter(complete_condition(subset))


def missing_columns(columns: Sequence[str]) -> Column:
    """The names, in the given order, of the columns whose cell is null or NaN."""
    flagged = F.array(*[F.when(is_missing(c), F.lit(c)) for c in columns])
    return F.filter(flagged, lambda x: x.isNotNull())


def with_missing_columns(df: DataFrame, spec: FeatureSpec = SURVEY_SPEC,
                         out_col: str = "bad_columns") -> DataFrame:
    """Add the names of the known columns whose cell reads as null or NaN.

    The original cells are kept as they are, so a quarantine table shows the
    text that failed.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    known = present_known(df, spec)
    flagged = F.array(*[F.when(is_missing(read_number(F.col(c), types[c])), F.lit(c)) for c in known])
    return df.withColumn(out_col, F.filter(flagged, lambda x: x.isNotNull()))


def prepare_training(df: DataFrame, spec: FeatureSpec = SURVEY_SPEC) -> DataFrame:
    """Raw labelled rows to clean training rows: numbers, label, complete rows only."""
    return drop_incomplete(derive_label(read_cells_once(df, spec), spec), spec,
                           columns=present_known(df, spec) + [spec.label_output])


def prepare_scoring(df: DataFrame, spec: FeatureSpec = SURVEY_SPEC) -> DataFrame:
    """Rows to score: features read as numbers, rows with any missing feature dropped.

    The label plays no part, so batch tables and decoded stream messages are
    cleaned by the same rule.
    """
    unlabelled = df.drop(spec.label)
    return drop_incomplete(read_cells_once(unlabelled, spec), spec,
                           columns=[c for c in spec.features if c in unlabelled.columns])


def null_counts(df: DataFrame, spec: FeatureSpec = SURVEY_SPEC) -> DataFrame:
    """Per known column: rows, cells reading as null, cells reading as NaN.

    One aggregation pass over the table (partial counts per task, one tiny final
    merge), then an unpivot to one row per column.
    """
    cast = cast_known_columns(df, spec)
    known = present_known(df, spec)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(known):
        aggs.append(F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).alias(f"n{i}"))
        aggs.append(F.sum(F.when(F.isnan(c), 1).otherwise(0)).alias(f"a{i}"))
    totals = cast.agg(*aggs)
    per_column = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"), F.col(f"a{i}").alias("nans"))
        for i, c in enumerate(known)
    ])
    return (totals.select("rows", F.inline(per_column))
            .select("column_name", F.col("rows").cast("bigint").alias("rows"),
                    F.coalesce(F.col("nulls"), F.lit(0)).cast("bigint").alias("nulls"),
                    F.coalesce(F.col("nans"), F.lit(0)).cast("bigint").alias("nans")))
