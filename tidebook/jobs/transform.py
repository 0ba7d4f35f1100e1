"""Build all marts from the raw tables."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame

from tidebook.jobs.refresh import REFRESHES
from tidebook.plans.marts import (
    BUILD_STAGES,
    WEEK_PARTITIONED_MARTS,
    register_stored_model,
    get_mart_table,
)
from tidebook.plans.warehouse import Warehouse
from tidebook.quality.checks import failures
from tidebook.quality.mart_checks import KEY_CHECKS
from tidebook.rules import Rules
from tidebook.session import map_concurrently, run_concurrently
from tidebook.sources.lookups import apply_lookups
from tidebook.sources.store import Store

KEY_VIOLATIONS_TABLE = "key_violations"
CUSTOMER_SUCCESS_VIEW = "customer_success_accounts"


def build_marts(
    read_raw: Callable[[str], DataFrame],
    store: Store,
    rules: Rules,
    lookup_dir: str,
    resume: bool = False,
    selected_marts: Collection[str] = (),
    incremental: bool = False,
) -> Warehouse:
    """Overwrite every mart in `store` and return a warehouse backed by the materialized tables.

    Lookups are read from the CSV files in `lookup_dir`. Duplicate keys do not fail the build; they are recorded in
    `key_violations`. With `resume`, tables already built for this run time are skipped. With `selected_marts`, only
    those marts and any missing ones are built, and the rest are read from storage. With `incremental`, the two
    week-partitioned marts are refreshed from recent rows instead of rebuilt.
    """
    warehouse = Warehouse(read_raw, apply_lookups(store.spark, lookup_dir, rules))
    warehouse.create_staging_views()

    def build_mart(name: str) -> DataFrame:
        table = get_mart_table(store, name)
        state = {"as_of": rules.as_of.isoformat()}
        should_build = not selected_marts or name in selected_marts or not table.exists
        if should_build and not (
            resume and table.time_in_state("as_of") == rules.as_of
        ):
            if incremental and name in REFRESHES:
                REFRESHES[name](warehouse, store, state)
                return store.read(name)
            table.replace(warehouse.model(name), state)
        return table.read()

    def build_stages(*stages: Collection[str]) -> None:
        for stage in stages:
            for name, mart_df in zip(
                stage, map_concurrently(store.spark, build_mart, stage), strict=True
            ):
                register_stored_model(warehouse, name, mart_df)

    run_concurrently(
        store.spark,
        lambda: build_stages(*BUILD_STAGES),
        lambda: build_stages(WEEK_PARTITIONED_MARTS),
    )
    warehouse.customer_success_accounts.createOrReplaceTempView(CUSTOMER_SUCCESS_VIEW)
    store.table(KEY_VIOLATIONS_TABLE).replace(failures(warehouse.model, KEY_CHECKS))
    return warehouse
