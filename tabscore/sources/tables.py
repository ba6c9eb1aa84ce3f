"""Reading the input tables.

Tables are Parquet (or headed CSV) files. Each row read here carries ``_row_key``,
a hash of the file's place in the table and the row's position in the file. It identifies a row even
when the table holds exact copies, which the seeded draws in
:mod:`tabscore.functions.draws` rely on. The key costs nothing to read: it comes
from the scan's hidden ``_metadata`` column, and column pruning still applies.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.functions.draws import ROW_KEY, identity_columns

# Read-side marker for unquoted empty CSV fields (written nulls). Spark's default
# marker is the empty string, which would also turn quoted empty text into null.
UNQUOTED_EMPTY = "\u0000null\u0000"


def table_path(table_dir: str, name: str) -> str:
    return posixpath.join(table_dir, f"{name}.parquet")


def stream_path(table_dir: str, name: str) -> str:
    """The table's path as a glob, for file stream sources.

    A file stream source needs a folder or a glob; ``name.parque[t]`` matches
    exactly the table, whether it is one file or a folder of files.
    """
    return posixpath.join(table_dir, f"{name}.parque[t]")


def with_row_key(df: DataFrame, root: str | None = None) -> DataFrame:
    """Add ``_row_key`` from the file scan's metadata (file path, row index).

    Partition folders reuse file names, so the path below ``root``, the table's own path,
    counts; moving the whole table changes no key. Without ``root`` the full path counts.

    Formats without a row index (CSV, JSON) get no key; seeded draws then hash
    the row's columns instead.
    """
    from pyspark.errors import AnalysisException

    file = F.col("_metadata.file_path")
    if root:
        file = F.substring_index(file, posixpath.basename(root.rstrip("/")), -1)
    try:
        return df.withColumn(ROW_KEY, F.xxhash64(file, F.col("_metadata.row_index")))
    except AnalysisException:
        return df


def read_table(spark: SparkSession, table_dir: str, name: str, row_key: bool = False) -> DataFrame:
    """The Parquet table ``name`` in ``table_dir``; with ``row_key``, plus ``_row_key``."""
    df = spark.read.parquet(table_path(table_dir, name))
    return with_row_key(df, table_path(table_dir, name)) if row_key else df


def evenly(df: DataFrame, partitions: int) -> DataFrame:
    """The rows dealt out by key to ``partitions`` sorted partitions.

    MLlib draws forest samples per partition. With a fixed number and order of rows in each, a
    model depends on the table alone, and not on the cluster or on how the table is split.
    """
    keys = identity_columns(df)
    return df.repartition(partitions, *keys).sortWithinPartitions(*keys)


def read_csv_table(spark: SparkSession, path: str, infer_schema: bool = True,
                   multi_line: bool = False) -> DataFrame:
    """A headed CSV file or folder, cells exactly as written.

    With ``infer_schema`` Spark infers column types (one extra pass over the
    file); without it every column is text and the cleaning step reads numbers.
    Blanks around cells are kept, quoted empty text stays empty text and
    unquoted empty fields are nulls. With ``multi_line`` quoted cells may span lines; each file
    is then read by one task, so it is off unless asked for.
    """
    return (spark.read.option("header", True)
            .option("inferSchema", infer_schema)
            .option("multiLine", multi_line)
            .option("nullValue", UNQUOTED_EMPTY)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path))
