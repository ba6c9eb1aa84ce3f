"""Intermediate tables under the cluster's shared folder.

Writing a table and reading it back cuts the lineage: losing an executor afterwards
costs nothing, and a retry sees the rows that were decided the first time.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from tabscore.sources.workspace import new_run_path


class Scratch:
    """The intermediate tables of one run; :meth:`drop` removes those no longer needed."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = new_run_path(spark, "llm", name)
        self._made: dict[int, str] = {}
        self._tables: dict[int, str] = {}
        self._keep: list[DataFrame] = []  # holds the ids of saved frames

    def path(self, name: str) -> str:
        return f"{self.root}/{len(self._made)}-{name}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and return the table read back with the same schema."""
        path = self.path(name)
        df.write.parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self._made[id(saved)] = path
        self._keep.append(saved)
        return saved

    def save_bucketed(self, df: DataFrame, key: str, name: str) -> DataFrame:
        """Like :meth:`save`, in buckets of ``key``: later joins on it don't shuffle this table.

        Have ``df`` partitioned by ``key`` in ``spark.sql.shuffle.partitions`` parts, so that
        every task writes one bucket.
        """
        path, table = self.path(name), f"{name}_{posixpath.basename(self.root)}"
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        df.write.format("parquet").bucketBy(buckets, key).option("path", path).saveAsTable(table)
        saved = self.spark.table(table)
        self._made[id(saved)] = path
        self._tables[id(saved)] = table
        self._keep.append(saved)
        return saved

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that :meth:`save` wrote in this run; nothing may read them any more."""
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for table in tables:
            path = jvm.org.apache.hadoop.fs.Path(self._made[id(table)])
            path.getFileSystem(conf).delete(path, True)
            if id(table) in self._tables:
                self.spark.sql(f"DROP TABLE {self._tables[id(table)]}")
