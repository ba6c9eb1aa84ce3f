"""Seeded, reproducible per-row random draws.

Each draw is a 64-bit xxHash of ``(seed, salt, row identity)``. Unlike
``rand(seed)``, the value of a row does not depend on how the input is split into
partitions, so a split is the same on one executor or a thousand and is recomputed
identically after an executor is lost. Different salts give independent draws
(train/test split, folds, sampling, stratified ranking).

The row identity is the ``_row_key`` column added by
:func:`tabscore.sources.tables.read_table` (a hash of the file name and the row's
index in that file), so exact copies of a row still draw independently. For frames
without it, every column is hashed; copies then share their draw.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY = "_row_key"
_UNIT_BITS = 53


def identity_columns(df: DataFrame, id_cols: Sequence[str] | None = None) -> list[Column]:
    if id_cols:
        return [F.col(c) for c in id_cols]
    if ROW_KEY in df.columns:
        return [F.col(ROW_KEY)]
    return [F.col(c) for c in df.columns]


def draw_bits(df: DataFrame, salt: str, seed: int = 42,
              id_cols: Sequence[str] | None = None) -> Column:
    """A uniform integer in ``[0, 2**53)`` per row, fixed by seed, salt and identity."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), *identity_columns(df, id_cols))
    return F.shiftrightunsigned(h, 64 - _UNIT_BITS)


def uniform(df: DataFrame, salt: str, seed: int = 42,
            id_cols: Sequence[str] | None = None) -> Column:
    """A uniform double in ``[0, 1)`` per row, fixed by seed, salt and identity."""
    return draw_bits(df, salt, seed, id_cols) / F.lit(float(2 ** _UNIT_BITS))
