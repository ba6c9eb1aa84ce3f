"""Writing split sets as headed CSV folders.

Cells are written exactly as they are: leading and trailing blanks are kept
(Spark trims them by default when writing CSV), nulls are empty fields and empty
text is ``""``. One write job produces every set, one folder per split value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_split_csv(df: DataFrame, path: str, split_col: str = "split") -> None:
    """Write one headed CSV folder per value of ``split_col`` (``<path>/<split_col>=<value>``),
    replacing earlier sets written at ``path`` (anything else there makes it fail).
    The split column itself is not repeated inside the files."""
    from tabscore.sources.artifacts import replaceable

    if not replaceable(df.sparkSession, path, "_SUCCESS"):
        raise FileExistsError(f"{path} exists and does not hold earlier split sets")
    (df.write.mode("overwrite")
       .partitionBy(split_col)
       .option("header", True)
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .csv(path))


def read_split_csv(spark, path: str, split: str, split_col: str = "split",
                   infer_schema: bool = False) -> DataFrame:
    """Read back one set written by :func:`write_split_csv`.

    Without ``infer_schema`` every column is text, exactly as written; with it
    Spark infers column types first (one extra pass), as a headed CSV export is
    usually read. Either way the cleaning step reads the known columns as numbers.
    Cells may hold line breaks, so a file is read by one task, as it was written by one.
    """
    from tabscore.sources.tables import read_csv_table

    return read_csv_table(spark, f"{path}/{split_col}={split}", infer_schema=infer_schema,
                          multi_line=True)
