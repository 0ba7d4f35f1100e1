"""Extract the row changes of committed transactions from decoded log messages.

Messages can arrive out of order or duplicated, and a transaction can span pages. Nothing here depends on their order:
a change is joined to its commit by transaction id, and to its table's schema by log sequence number (`lsn`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidebook.functions.logic import first_match, null_as_false
from tidebook.functions.text import convert_text
from tidebook.operators.joins import lookup
from tidebook.operators.rows import union_all
from tidebook.sources.pages import (
    ARRIVAL_ORDER,
    CHANGE_LOG,
    earliest_arrival,
    parse_page_entries,
    filter_pages,
    parse_typed_entries,
)

CONNECTOR, LOG_RESOURCE = CHANGE_LOG

# Operation codes: insert, update and delete; then begin, commit, relation and truncate.
CHANGE_OPS = ("I", "U", "D")
KNOWN_OPS = (*CHANGE_OPS, "B", "C", "R", "T")
# Name prefix of the loader's internal metadata tables.
INTERNAL_PREFIX = "_"
# LSNs that differ only in this many low-order bits belong to the same 4 GB log segment.
LSN_SEGMENT_BITS = 32

MESSAGE_FIELDS = """
    lsn: string, xid: string, op: string, commit_ts: string, relation_id: string, relation_name: string,
    columns: array<struct<name: string, type_id: string, atttypmod: string, part_of_pkey: string>>,
    tuple: array<struct<col_data_category: string, col_data: string>>"""
COLUMNS_TYPE = (
    "array<struct<name:string,type_id:int,atttypmod:int,part_of_pkey:boolean>>"
)
RELATION_SCHEMA_COLUMNS = {
    "relation_id": "string",
    "layout_from": "bigint",
    "layout_to": "bigint",
    "relation_name": "string",
    "columns": COLUMNS_TYPE,
}


def parse_log_entries(pages_df: DataFrame) -> DataFrame:
    """Parse all of the application database's pages into entries. Only change log entries have an `item`.

    Log pages land together and compress well, so one file split can hold gigabytes of messages. The pages are therefore
    rebalanced into partitions of bounded size before they are parsed.
    """
    rebalanced_df = filter_pages(pages_df, CONNECTOR).hint("rebalance", "page_id")
    non_log_df = parse_page_entries(
        rebalanced_df.filter(F.col("resource") != LOG_RESOURCE)
    )
    return union_all(
        [
            parse_typed_entries(rebalanced_df, *CHANGE_LOG, MESSAGE_FIELDS),
            non_log_df.drop("item", "value_names"),
        ]
    )


def get_message_error() -> Column:
    """Return the validation error for an item from `parse_log_entries`, or null if there is none."""
    return first_match(
        (F.col("resource") != LOG_RESOURCE, None),
        (~null_as_false(F.col("item.op").isin(*KNOWN_OPS)), "unknown operation"),
        (convert_text(F.col("item.lsn"), "bigint").isNull(), "message without lsn"),
    )


def decode_messages(entries_df: DataFrame) -> DataFrame:
    """Decode `parse_log_entries` output into typed messages, dropping those without an LSN. Does not deduplicate."""
    decoded_df = entries_df.select("item.*", *ARRIVAL_ORDER).select(
        *(convert_text(F.col(name), "bigint").alias(name) for name in ("lsn", "xid")),
        "op",
        "relation_id",
        "relation_name",
        F.col("columns").try_cast(COLUMNS_TYPE).alias("columns"),
        F.col("tuple").alias("cells"),
        convert_text(F.col("commit_ts"), "timestamp").alias("commit_ts"),
        *ARRIVAL_ORDER,
    )
    return decoded_df.filter("lsn IS NOT NULL")


def deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    """Deduplicate messages by LSN, keeping the earliest delivery."""
    return earliest_arrival(messages_df, ["lsn"])


def get_relation_schemas(messages_df: DataFrame) -> DataFrame:
    """Return each table's schema versions: its name, its columns and the LSN range in which they applied.

    The source resends a table's relation message in every session. Only messages that change the definition start a
    new version, so there is one version per schema change. Consecutive duplicates are first dropped within each log
    segment, to avoid shuffling all of a table's messages into one task.
    """
    definition = F.struct("relation_name", "columns")
    relations_df = messages_df.filter("op = 'R'")
    relation_window = Window.partitionBy("relation_id").orderBy("lsn")
    for window in (
        Window.partitionBy(
            "relation_id", F.shiftright("lsn", LSN_SEGMENT_BITS)
        ).orderBy("lsn"),
        relation_window,
    ):
        is_unchanged = F.equal_null(definition, F.lag(definition).over(window))
        relations_df = relations_df.withColumn("repeats", is_unchanged).filter(
            "NOT repeats"
        )
    return relations_df.select(
        "relation_id",
        "lsn",
        F.lead("lsn").over(relation_window),
        "relation_name",
        "columns",
    ).toDF(*RELATION_SCHEMA_COLUMNS)


def committed_changes(messages_df: DataFrame, schemas_df: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes with a commit and a matching schema. Expects deduplicated messages."""
    commits_df = (
        messages_df.filter("op = 'C'")
        .groupBy("xid")
        .agg(
            F.min("lsn").alias("commit_lsn"),
            F.min_by("commit_ts", "lsn").alias("commit_ts"),
        )
    )
    changes_df = messages_df.filter(F.col("op").isin(*CHANGE_OPS)).drop(
        "relation_name", "columns", "commit_ts"
    )
    in_schema_range = F.expr(
        "lsn > layout_from AND (layout_to IS NULL OR lsn < layout_to)"
    )
    app_schemas_df = schemas_df.filter(
        ~null_as_false(F.col("relation_name").startswith(INTERNAL_PREFIX))
    )
    return lookup(
        lookup(changes_df, commits_df, "xid", "inner"),
        app_schemas_df,
        "relation_id",
        "inner",
        where=in_schema_range,
    )
