"""End-to-end jobs, each returning a summary of its output."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tidebook.jobs.backfill import Backfill
from tidebook.jobs.daily import run_daily_pipeline
from tidebook.jobs.layout import Lake
from tidebook.jobs.transform import build_marts
from tidebook.plans.marts import compute_control_totals
from tidebook.queries.options import SAMPLE_OPTIONS, Options
from tidebook.sources.raw import Extract

TICKET_BACKFILL_START = datetime(2023, 1, 1, tzinfo=UTC)


def daily_full_run(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Run the daily pipeline, from ingestion to write-back preparation, and return each output's row count."""
    lake = Lake(spark, options.store(spark, "lake").path)
    return run_daily_pipeline(Extract(spark, data_dir), lake, options.rules).outputs


def transform_job(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Build and write every mart from the raw tables, and return each mart's row count and control total."""
    lake = Lake(spark, options.store(spark, "lake").path)
    return compute_control_totals(
        build_marts(
            Extract(spark, data_dir).read, lake.marts, options.rules, lake.lookup_dir
        ).model
    )


def ticket_backfill_ranges(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Backfill tickets by update time in independently reloadable weekly ranges, and return a summary per range."""
    store = options.store(spark, "backfill")
    backfill = Backfill(
        store,
        "support_tickets",
        "updated_at",
        TICKET_BACKFILL_START,
        options.rules.as_of,
    )
    backfill.run(Extract(spark, data_dir).read("support_tickets"))
    return backfill.report("id").withColumnRenamed("key_count", "ticket_count")
