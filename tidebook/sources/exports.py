"""Reader for JSON exports from the source systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidebook.sources.files import Folder
from tidebook.sources.raw import EXPORT_SCHEMAS


def read_export(
    spark: SparkSession, export_dir: str, table: str, json_lines: bool = False
) -> DataFrame:
    """Read the `<table>` directory if it exists, otherwise `<table>.json`, using the table's declared schema.

    By default each file holds one JSON array and is not splittable, so export large tables as multiple files or as
    JSON Lines, which Spark can split. A malformed file fails the read instead of producing null rows.
    """
    relative_path = table if Folder(spark, export_dir).has(table) else f"{table}.json"
    reader = spark.read.schema(EXPORT_SCHEMAS[table]).options(
        mode="FAILFAST", multiLine=not json_lines
    )
    return reader.json(f"{export_dir}/{relative_path}")
