"""Builders for small test corpora, including edge cases that every operator must handle."""

import random
from importlib.resources import files

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

# Names that the operators use for their intermediate and output columns.
CLASHING_COLUMNS = "key KEY_ _key copy bits score label tokens start width row slot count spans matches runs".split()
MANY_PARTITIONS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
}


def documents(spark, rows, add_clashing_columns=True):
    """Build a DataFrame of `(doc_id, text)` rows, by default with extra columns to test name collisions."""
    ids, texts = zip(*rows, strict=True) if rows else ((), ())
    docs = spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )
    return (
        docs.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})
        if add_clashing_columns
        else docs
    )


def embeddings(spark, rows):
    """Build a DataFrame of `(vec_id, embedding[, label])` rows, with extra columns to test name collisions."""
    columns = ("vec_id", "embedding", "label")
    schema = pa.schema(
        zip(columns, (pa.int64(), pa.list_(pa.float32()), pa.int32()), strict=True)
    )
    table = pa.Table.from_pylist(
        [dict(zip(columns, row, strict=False)) for row in rows], schema
    )
    return spark.createDataFrame(table).withColumns(
        {name: F.lit(name) for name in ("vector", "rank", "row", "block")}
    )


def random_text(seed, n_words, vocab_size=5000):
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "bdfjnpqvxz")
    return " ".join(
        f"w{rng.randrange(vocab_size)}".translate(digits_to_letters)
        for _ in range(n_words)
    )


def edge_case_rows(text):
    """Return rows with null, empty, blank and very long texts, duplicates and null ids. Ids start at 9000."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n"),
        (9003, f"{random_text('long', 60_000)} {text}"),
        (9004, text),
        (9004, text),
        (None, text),
        (None, None),
    ]


def run_reference_sql(name, data_dir, package="tidebook.llm"):
    """Run a query's reference SQL in DuckDB and return the result as an Arrow table."""
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection.sql((files(package) / f"{name}.sql").read_text()).to_arrow_table()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
