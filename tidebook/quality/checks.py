"""Data quality checks that return failing rows, and the summary report built from them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.operators.rows import create_literal_df, union_all
from tidebook.sources.store import Store

ERROR, WARN, PASS = "error", "warn", "pass"


@dataclass(frozen=True)
class RowCheck:
    """Row-level check that fails each row where the SQL predicate `violation` is true. A null result passes."""

    name: str
    table: str
    violation: str
    severity: str = ERROR


@dataclass(frozen=True)
class TableCheck:
    """Table-level check that applies `violations` to the whole table. Each returned row is a failure."""

    name: str
    table: str
    violations: Callable[[DataFrame], DataFrame]
    severity: str = ERROR


Check = RowCheck | TableCheck


def not_null(table: str, column: str, severity: str = ERROR) -> RowCheck:
    """Build a check that the column has no nulls. Empty strings pass."""
    return RowCheck(f"{table}.{column}.not_null", table, f"{column} IS NULL", severity)


def accepted_values(
    table: str, column: str, values: Sequence[str], severity: str = ERROR
) -> RowCheck:
    """Build a check that every non-null value in the column exactly matches one of `values`."""
    values_sql = ", ".join(map(repr, values))
    return RowCheck(
        f"{table}.{column}.accepted_values",
        table,
        f"{column} NOT IN ({values_sql})",
        severity,
    )


def unique(
    table: str, *key: str, severity: str = ERROR, hashes_first: bool = False
) -> TableCheck:
    """Build a uniqueness check that reports one failure per duplicate key. All-null keys are ignored.

    Use `hashes_first` for wide keys that are rarely duplicated: it shuffles their hashes, and only shuffles the full
    keys if a duplicate hash is found. The results are the same either way.
    """

    def find_duplicate_keys(df: DataFrame) -> DataFrame:
        keyed_df = df.dropna("all", subset=key)
        if hashes_first:
            duplicate_hashes = (
                keyed_df.groupBy(F.xxhash64(*key)).count().filter("count > 1")
            )
            keyed_df = keyed_df.filter(duplicate_hashes.agg(F.count("*")).scalar() > 0)
        return (
            keyed_df.groupBy(*key)
            .agg(F.count("*").alias("occurrences"))
            .filter("occurrences > 1")
        )

    return TableCheck(
        f"{table}.{'+'.join(key)}.unique", table, find_duplicate_keys, severity
    )


def find_row_violations(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Return `check_name`, `severity` and the input row as `record` for each row and failed check, in one scan."""
    violation_exprs = (
        f"if({check.violation}, named_struct('check_name', {check.name!r}, 'severity', {check.severity!r}), NULL)"
        for check in checks
    )
    failing_df = df.filter(" OR ".join(f"({check.violation})" for check in checks))
    return failing_df.selectExpr(
        f"inline(array_compact(array({', '.join(violation_exprs)})))",
        "struct(*) AS record",
    )


def failures(
    read_table: Callable[[str], DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return every check's failing rows as `check_name` and a JSON `record`. `read_table` loads a table by name."""
    failure_dfs, row_checks = [], defaultdict(list)
    for check in checks:
        if isinstance(check, RowCheck):
            row_checks[check.table].append(check)
        else:
            violations = check.violations(read_table(check.table))
            failure_dfs.append(
                violations.selectExpr(
                    f"{check.name!r} AS check_name", "struct(*) AS record"
                )
            )
    failure_dfs += [
        find_row_violations(read_table(table), check_group)
        for table, check_group in row_checks.items()
    ]
    return union_all(
        df.selectExpr("check_name", "to_json(record) AS record") for df in failure_dfs
    )


def report(failures_df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its `failures` count and `status`: 'pass', or its severity if it failed."""
    schema = {"check_name": "string", "severity": "string"}
    checks_df = create_literal_df(
        failures_df.sparkSession,
        schema,
        ((check.name, check.severity) for check in checks),
    )
    grouped = union_all([checks_df, failures_df.select("check_name")]).groupBy(
        "check_name"
    )
    counts_df = grouped.agg(
        F.max("severity").alias("severity"),
        F.count_if(F.isnull("severity")).alias("failures"),
    )
    return counts_df.withColumn(
        "status", F.when(F.col("failures") == 0, PASS).otherwise(F.col("severity"))
    )


def run_checks(
    read_table: Callable[[str], DataFrame], checks: Sequence[Check], store: Store
) -> DataFrame:
    """Run all checks, save the `failures` and `report` tables, and return the report. Failed checks do not raise."""
    return store.save(
        "report", report(store.save("failures", failures(read_table, checks)), checks)
    )
