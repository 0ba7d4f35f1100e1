"""Tests that a change log stored in a single file is still processed in parallel."""

import pytest
from pyspark.sql import functions as F

from tests.change_log import BIGINT, TEXT, change, commit, relation_message
from tests.helpers import make_page, make_pages_df, rows
from tidebook.queries.options import SAMPLE_OPTIONS, Options
from tidebook.queries.replication import cdc_typed_rows
from tidebook.replication.log import ChangeLog
from tidebook.replication.messages import parse_log_entries
from tidebook.sources.raw import Extract
from tidebook.sources.scratch import cached

TRANSACTIONS = range(1, 201)


@pytest.fixture
def landed(spark, tmp_path, spark_settings):
    """Return a directory with one file that holds a page per transaction and exceeds the target partition size."""
    spark_settings(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )
    log = [[relation_message(1, name="seats", id=BIGINT, seat_role=TEXT)]]
    log += [
        [change(2 * n, n, "I", n, "member", table="seats"), commit(2 * n + 1, n)]
        for n in TRANSACTIONS
    ]
    pages = make_pages_df(
        spark, [make_page("app_db", "changes", messages) for messages in log]
    )
    pages.write.parquet(str(tmp_path / "landed_pages.parquet"))
    return str(tmp_path)


def count_rows_per_partition(df):
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


def test_single_file_is_parsed_across_multiple_partitions(spark, landed):
    with cached(parse_log_entries(Extract(spark, landed).pages())) as entries:
        partition_sizes = count_rows_per_partition(entries)
    assert sum(partition_sizes) == 1 + 2 * len(TRANSACTIONS)
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_typed_rows_are_complete_when_log_spans_partitions(
    spark, landed, tmp_path, monkeypatch
):
    original_add, partition_sizes = ChangeLog.add, []

    def count_and_add(log, entries):
        partition_sizes.extend(count_rows_per_partition(entries))
        original_add(log, entries)

    monkeypatch.setattr(ChangeLog, "add", count_and_add)
    typed_df = cdc_typed_rows(
        spark, landed, Options(SAMPLE_OPTIONS.rules, str(tmp_path / "out"))
    )
    assert rows(typed_df, "id", "seat_role", "lsn") == [
        (n, "member", 2 * n) for n in TRANSACTIONS
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3
