"""Data lake directory layout shared by all jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tidebook.sources.store import Store


class Lake:
    """The storage areas of one deployment, under a common root directory."""

    def __init__(self, spark: SparkSession, path: str):
        root = Store(spark, path)
        self.spark = spark
        self.lookup_dir = f"{root.path}/lookups"
        self.query_dir = f"{root.path}/queries"
        self.raw = root.area("raw")
        self.backfills = root.area("backfills")
        self.connectors = root.area("connectors")
        self.history = root.area("history")
        self.marts = root.area("marts")
        self.streams = root.area("streams")
        self.streamed_replicas = root.area("streamed_replicas")
        self.quality = root.area("quality")
        self.writeback = root.area("writeback")
        self.migration = root.area("migration")
        self.scores = root.area("scores")
