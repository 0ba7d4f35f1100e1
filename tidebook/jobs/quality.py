"""Data quality job: run all checks and monitors, and store their results for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidebook.operators.rows import union_all
from tidebook.plans.warehouse import Warehouse
from tidebook.quality import monitors
from tidebook.quality.checks import run_checks
from tidebook.quality.mart_checks import build_mart_checks
from tidebook.quality.model_checks import MODEL_CHECKS, WAREHOUSE_NAMES
from tidebook.quality.source_checks import SOURCE_CHECKS, orphan_references
from tidebook.session import run_concurrently
from tidebook.sources.raw import RAW_TABLES
from tidebook.sources.store import Store


def check_sources(warehouse: Warehouse, store: Store) -> DataFrame:
    """Run the source checks on all raw rows, store the failures and return the stored report."""

    def read_table(name: str) -> DataFrame:
        return warehouse.raw(name) if name in RAW_TABLES else warehouse.model(name)

    return run_checks(read_table, SOURCE_CHECKS, store.area("sources"))


def check_models(warehouse: Warehouse, store: Store) -> DataFrame:
    """Run the checks on the staging and intermediate models, store the failures and return the stored report."""
    return run_checks(
        lambda name: warehouse.model(WAREHOUSE_NAMES.get(name, name)),
        MODEL_CHECKS,
        store.area("models"),
    )


def check_marts(warehouse: Warehouse, store: Store) -> DataFrame:
    """Run the business rule and label checks on the marts, store the failures and return the stored report."""
    return run_checks(
        warehouse.model, build_mart_checks(warehouse.rules), store.area("marts")
    )


def check_freshness(warehouse: Warehouse, store: Store) -> DataFrame:
    """Store and return the age and freshness status of each source as of the run time."""
    return store.save(
        "freshness", monitors.freshness(warehouse.raw, [warehouse.rules.as_of])
    )


def run_all_checks(warehouse: Warehouse, store: Store) -> DataFrame:
    """Run every check and return its `status`. Volume anomalies and orphaned keys are stored for information only."""
    source_report_df, model_report_df, mart_report_df, freshness_df, *_ = (
        run_concurrently(
            store.spark,
            lambda: check_sources(warehouse, store),
            lambda: check_models(warehouse, store),
            lambda: check_marts(warehouse, store),
            lambda: check_freshness(warehouse, store),
            lambda: store.save(
                "volume_anomalies", monitors.volume_anomalies(warehouse.raw)
            ),
            lambda: store.save("orphan_references", orphan_references(warehouse.raw)),
        )
    )
    return union_all(
        [
            source_report_df,
            model_report_df,
            mart_report_df,
            freshness_df.selectExpr(
                "table_name || '.freshness' AS check_name", "status"
            ),
        ]
    )
