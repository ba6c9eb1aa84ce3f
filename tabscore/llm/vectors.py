"""Packing an embedding column into matrices that tasks work on whole."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for vectors that have a direction: not null or empty, all components finite, not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def blocked(df: DataFrame) -> DataFrame:
    """Pack ``df(id, cell, part, vector)`` into one row ``(cell, part, ids, data)`` for each part.

    ``data`` holds the numbers as they are in ``vector``, floats or doubles. Callers deal
    out parts so that each holds a few thousand vectors.
    """
    rows = df.groupBy("cell", "part").agg(F.collect_list(F.struct("id", "vector")).alias("rows"))
    return rows.select("cell", "part", "rows.id", "rows.vector").mapInArrow(
        _pack, "cell int, part int, ids binary, data binary")


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            ids, numbers = row.column("id").flatten(), row.column("vector").flatten().flatten()
            packed = [pa.array([x.to_numpy(zero_copy_only=False).tobytes()], pa.binary()) for x in (ids, numbers)]
            yield pa.RecordBatch.from_arrays([row.column("cell"), row.column("part"), *packed],
                                             ["cell", "part", "ids", "data"])


def unpack(ids: pa.Scalar, data: pa.Scalar, single: bool) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a block and its vectors as doubles, one a row."""
    numbers = np.frombuffer(ids.as_buffer(), dtype=np.int64)
    values = np.frombuffer(data.as_buffer(), dtype=np.float32 if single else np.float64)
    return numbers, values.reshape(len(numbers), -1).astype(np.float64)


def is_single(df: DataFrame, vector_col: str) -> bool:
    """Whether the vectors are 32-bit floats."""
    return df.schema[vector_col].dataType.elementType.typeName() == "float"
