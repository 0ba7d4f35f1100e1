"""Configuration options for named queries."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tidebook.plans.warehouse import Warehouse
from tidebook.rules import Rules
from tidebook.sources.raw import Extract
from tidebook.sources.scratch import new_output_path
from tidebook.sources.store import Store


@dataclass(frozen=True)
class Options:
    """Business rules to apply, and the output directory for queries that write tables."""

    rules: Rules
    output_dir: str | None = None

    def warehouse(self, spark: SparkSession, data_dir: str) -> Warehouse:
        """Return a warehouse of models over the raw tables in `data_dir`."""
        return Warehouse(Extract(spark, data_dir).read, self.rules)

    def store(self, spark: SparkSession, job: str) -> Store:
        """Return the job's store under `output_dir` (reused across calls), or in a new shared directory if unset."""
        return Store(
            spark,
            (
                f"{self.output_dir}/{job}"
                if self.output_dir
                else new_output_path(spark, job)
            ),
        )


# Options for the sample dataset: its extract timestamp and placeholder domains for public email providers.
SAMPLE_OPTIONS = Options(
    Rules(
        as_of=datetime(2025, 6, 30, 7, tzinfo=UTC),
        generic_domains=("freemail.example", "postbox.example", "webmail.example"),
    )
)
