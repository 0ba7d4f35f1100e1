"""Scratch storage for intermediate results in the cluster's shared checkpoint directory."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tidebook.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It must be configured on a cluster; local sessions fall back to a temporary path in the warehouse directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _new_warehouse_scratch_path(spark)


@cache
def _new_warehouse_scratch_path(spark: SparkSession) -> str:
    return Folder(spark, spark.conf.get("spark.sql.warehouse.dir")).new_temporary_path(
        "scratch"
    )


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for a job with no configured output path."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory for intermediate data that is deleted on application exit."""
    return Folder(spark, get_shared_root(spark)).new_temporary_path("step")


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared directory and read them back, so they are computed once and survive executor loss."""
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession))


def materialize_stages(
    rows: DataFrame, stages: Sequence[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply one or more `stages` in order, materializing each result and deleting it once the next is written."""
    shared_dir = Folder(rows.sparkSession, get_shared_root(rows.sparkSession))
    *intermediate_stages, final_stage = stages
    with ExitStack() as previous_stack:
        for stage in intermediate_stages:
            with ExitStack() as current_stack:
                rows = _write_and_read_back(
                    stage(rows),
                    current_stack.enter_context(shared_dir.passing_path("stage")),
                )
                previous_stack.close()
                previous_stack.push(current_stack.pop_all())
        return materialize(final_stage(rows))


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action instead of waiting for garbage collection."""
    original_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, original_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` until the context exits. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
