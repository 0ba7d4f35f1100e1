"""Helpers for reading corpus tables and building document keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.session import configure_session

MAX_DOC_ID = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or dataset `<name>.parquet` from a corpus directory."""
    return configure_session(spark).read.parquet(
        f"{data_dir.rstrip('/')}/{name}.parquet"
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text`, so that other input columns cannot collide with intermediate columns."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def document_key() -> Column:
    """Return a non-null struct key that identifies and orders documents, even when ids are null or duplicated."""
    return F.struct(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID)).alias("id"),
        F.xxhash64(F.col("text").cast("string")).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it matches no column of `df`, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name
