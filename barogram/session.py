"""Session-level helpers: the shared work folder and the input tables.

Jobs that write (keyed tables, indexes, topics, stream checkpoints) put their
output under the folder the cluster names in ``spark.checkpoint.dir``, which
every executor can reach. Each run takes a new sub-folder, so nothing written
by an earlier run is ever removed or reused by accident.
"""

from __future__ import annotations

import posixpath
import uuid
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from barogram.schemas import COMMITTED_OFFSET, FILE_LINE, TOPIC_RECORD


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder from ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except PySparkException:
            path = None
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return path


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return posixpath.join(shared_dir(spark), "barogram", f"{job}-{uuid.uuid4().hex[:12]}")


@dataclass(frozen=True)
class Tables:
    """The raw input tables of one deployment, stored as Parquet under ``root``."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return posixpath.join(self.root, f"{name}.parquet")

    def files(self) -> DataFrame:
        """Lines of the CSV export files: path, line_no, line."""
        return self.spark.read.schema(FILE_LINE).parquet(self.path("weather_files"))

    def topic(self) -> DataFrame:
        """Captured records of the observation topics."""
        return self.spark.read.schema(TOPIC_RECORD).parquet(self.path("weather_topic"))

    def cells(self) -> DataFrame:
        """Cells of the keyed observation table left by earlier runs."""
        return self.spark.read.parquet(self.path("weather_cells"))

    def documents(self) -> DataFrame:
        """The search index of yearly statistics."""
        return self.spark.read.parquet(self.path("stats_documents"))

    def offsets(self) -> DataFrame:
        """Committed offsets of the consumer groups."""
        return self.spark.read.schema(COMMITTED_OFFSET).parquet(self.path("consumer_offsets"))

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))
