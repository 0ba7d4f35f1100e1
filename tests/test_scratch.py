"""Tests for materializing intermediate results in the shared scratch directory."""

from pathlib import Path

import pytest

from tests.helpers import rows
from tidebook.sources.scratch import materialize, materialize_stages, get_shared_root


def list_stage_folders(spark):
    return list(Path(get_shared_root(spark)).glob("stage-*"))


def test_stage_is_deleted_after_next_is_written_and_input_is_preserved(spark):
    input_df = materialize(spark.range(0, 2, numPartitions=1))
    stored_stage_counts = []

    def add_one(df):
        stored_stage_counts.append(
            sum((folder / "rows").exists() for folder in list_stage_folders(spark))
        )
        return df.selectExpr("id + 1 AS id")

    assert rows(materialize_stages(input_df, [add_one] * 4)) == [(4,), (5,)]
    assert (stored_stage_counts, list_stage_folders(spark), rows(input_df)) == (
        [0, 1, 1, 1],
        [],
        [(0,), (1,)],
    )


def test_stage_failure_cleans_up_intermediate_files(spark):
    stages = [lambda df: df, lambda df: df.select("absent"), lambda df: df]
    with pytest.raises(Exception, match="absent"):
        materialize_stages(spark.range(0, 2, numPartitions=1), stages)
    assert list_stage_folders(spark) == []
