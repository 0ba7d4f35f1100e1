"""Queries for data quality checks and monitoring."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tidebook.jobs.quality import check_marts, check_models, check_sources
from tidebook.plans.marts import SHARED_MODELS, materialize_shared_models
from tidebook.quality import drift, monitors, source_checks
from tidebook.queries.options import SAMPLE_OPTIONS, Options
from tidebook.sources.raw import Extract

FORECAST_HOURS = (0, 6, 24, 48)


def quality_report_job(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Run the key, null and accepted-value checks on the raw tables, store the failing rows and report each check."""
    return check_sources(
        options.warehouse(spark, data_dir), options.store(spark, "quality")
    )


def model_quality_report(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Run the key, null and accepted-value checks on the staging and intermediate models, and report each check."""
    warehouse = materialize_shared_models(
        spark, options.warehouse(spark, data_dir), ("product_summary", "user_identity")
    )
    return check_models(warehouse, options.store(spark, "quality"))


def mart_quality_report(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Run the business-rule and accepted-value checks on the marts, store the failing rows and report each check."""
    warehouse = materialize_shared_models(
        spark, options.warehouse(spark, data_dir), *SHARED_MODELS
    )
    return check_marts(warehouse, options.store(spark, "quality"))


def source_freshness(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return each source's freshness at the as-of time and over the next two days, assuming no further loads."""
    check_times = [
        options.rules.as_of + timedelta(hours=hours) for hours in FORECAST_HOURS
    ]
    return monitors.freshness(Extract(spark, data_dir).read_nested, check_times)


def volume_anomalies(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return the days and hours with anomalous row counts (spikes and outages) for each source."""
    return monitors.volume_anomalies(Extract(spark, data_dir).read_nested)


def schema_drift(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return source field additions, removals and type changes between connector runs."""
    return drift.detect_schema_drift(
        drift.infer_field_types(Extract(spark, data_dir).pages())
    )


def orphan_references(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Return orphaned foreign keys and the number of rows an inner join would drop for each."""
    return source_checks.orphan_references(options.warehouse(spark, data_dir).raw)
