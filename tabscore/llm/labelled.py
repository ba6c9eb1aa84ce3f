"""Labelled documents to learn from, kept apart from those that judge the result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str = "doc_id") -> Column:
    """A third of all documents, fixed by their ids, whose labels are never learned from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def known_labels(labels: DataFrame, label: str, id_col: str = "doc_id") -> DataFrame:
    """``(id_col, label)`` of all labelled documents that are not held out, a row for each."""
    return (labels.filter(~held_out(id_col) & F.col(label).isin(0, 1)).groupBy(id_col)
            .agg(F.max(F.col(label).cast("int")).alias("label")))
