"""Parquet tables with one row per key, in which a rerun replaces rows instead of adding them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tabscore.sources.artifacts import exists
from tabscore.sources.workspace import new_run_path


def replace_rows(rows: DataFrame, path: str, keys: Sequence[str], folders: Sequence[str]) -> DataFrame:
    """Put ``rows``, unique by ``keys``, into the table at ``path``, and return the table.

    Rows already there with the same keys are replaced, and others stay. The table has a folder
    for each value of ``folders``, columns that follow from the keys; only folders that get rows
    are written again, after their new content is complete elsewhere. Keys must not be null.
    """
    spark = rows.sparkSession
    staged = new_run_path(spark, "staged_rows")
    rows.write.parquet(f"{staged}/new")
    new = merged = spark.read.schema(rows.schema).parquet(f"{staged}/new")
    if exists(spark, path):
        old = spark.read.schema(rows.schema).parquet(path)
        touched = old.join(new.select(*folders).distinct(), list(folders), "left_semi")
        kept = touched.join(new.select(*keys), list(keys), "left_anti").select(*rows.columns)
        new.unionByName(kept).write.parquet(f"{staged}/merged")
        merged = spark.read.schema(rows.schema).parquet(f"{staged}/merged")
    (merged.repartition(*folders).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*folders).parquet(path))
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
