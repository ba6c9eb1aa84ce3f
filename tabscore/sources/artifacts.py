"""Model artifacts: the fitted pipeline, the text report and the leaderboard.

Everything is written with Spark writers to the shared folder, so a model
saved by a training job can be loaded by any scoring job on any node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession


def replaceable(spark: SparkSession, path: str, marker: str) -> bool:
    """True when ``path`` is free, or holds an earlier output of the same kind
    (recognised by ``marker``, a file or folder inside it)."""
    return not exists(spark, path) or exists(spark, f"{path}/{marker}")


def save_model(model: PipelineModel, path: str) -> None:
    """Write the whole pipeline (scaling and classifier) as one unit.

    A model already at ``path`` is replaced; anything else there is left alone
    and the save fails.
    """
    spark = SparkSession.getActiveSession()
    if spark is not None and not replaceable(spark, path, "metadata"):
        raise FileExistsError(f"{path} exists and does not hold a saved model")
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)


def write_report(spark: SparkSession, lines: Sequence[str], path: str) -> None:
    """Write report lines, in order, as one text file under ``path``, replacing an
    earlier report there."""
    if not replaceable(spark, path, "_SUCCESS"):
        raise FileExistsError(f"{path} exists and does not hold an earlier report")
    rows = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_no int, line string")
    rows.orderBy("line_no").select("line").coalesce(1).write.mode("overwrite").text(path)


def write_table(df: DataFrame, path: str) -> None:
    """Write a table as Parquet, replacing an earlier table written there."""
    if not replaceable(df.sparkSession, path, "_SUCCESS"):
        raise FileExistsError(f"{path} exists and does not hold an earlier table")
    df.write.mode("overwrite").parquet(path)
