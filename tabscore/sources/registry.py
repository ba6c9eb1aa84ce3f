"""Versions of a saved model, of which one is live.

Every version has a folder of its own that is never written to again once it is complete.
What is live is told by empty marker files named ``<number>-<version>``: the highest number
counts. A file appears in one step on any file system or object store, so a reader
finds the old version or the new one, both complete, at every moment of a retrain.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tabscore.sources.artifacts import exists


class ModelRegistry:
    """The versions under ``home``, a folder on shared storage."""

    def __init__(self, spark: SparkSession, home: str):
        self.spark, self.home = spark, home

    def path(self, version: str) -> str:
        """Folder to write a version to, and to read it from."""
        return f"{self.home}/versions/{version}"

    def _marker(self) -> tuple[int, str | None]:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.home}/live")
        if not exists(self.spark, str(folder)):
            return 0, None
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).listStatus(folder)
        names = [f.getPath().getName().partition("-") for f in files]
        return max(((int(number), version) for number, _, version in names if number.isdigit()), default=(0, None))

    def live(self) -> str | None:
        """The live version, or None before the first one."""
        return self._marker()[1]

    def promote(self, version: str) -> None:
        """Make ``version`` live. Call it when all of the version is written."""
        if not exists(self.spark, self.path(version)):
            raise FileNotFoundError(f"no version {version} under {self.home}")
        marker = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.home}/live/{self._marker()[0] + 1:08d}-{version}")
        marker.getFileSystem(self.spark._jsc.hadoopConfiguration()).create(marker, False).close()
