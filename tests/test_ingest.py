"""Test shuffle behaviour, partitioning and compression when ingesting raw tables."""

import gzip
import json
from pathlib import Path

import pyarrow.parquet as pq

from tests.helpers import NOW, rows, written_plans
from tidebook.jobs.ingest import ingest_exports, raw_table
from tidebook.sources.raw import RAW_TABLES


def test_gzipped_exports_are_written_as_monthly_zstd_partitions_without_shuffle(
    store, tmp_path
):
    events = [
        {"id": f"e{n}", "occurred_at": f"2025-0{1 + n % 2}-15T00:00:00Z"}
        for n in range(4)
    ]
    for table in RAW_TABLES:
        (export_dir := tmp_path / "exports" / table).mkdir(parents=True)
        records = events if table == "product_events" else []
        (export_dir / "part.json.gz").write_bytes(
            gzip.compress(json.dumps(records).encode())
        )
    with written_plans() as plans:
        tables = ingest_exports(str(tmp_path / "exports"), store, NOW)

    assert [table for table in tables if "Exchange" in plans[table]] == []
    events_table = raw_table(store, "product_events")
    assert [
        rows(events_table.read([month]), "id") for month in events_table.partitions()
    ] == [
        [("e0",), ("e2",)],
        [("e1",), ("e3",)],
    ]
    files = Path(events_table.path).rglob("*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}
