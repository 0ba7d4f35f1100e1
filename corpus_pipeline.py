"""Build a training mix from raw documents: filter toxicity, deduplicate, decontaminate, mask PII and mix sources.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory containing `documents`, `labels` and
`benchmark`. All stages except the last preserve their input columns, regardless of name. Null and empty texts count as
duplicates of each other and pass the other filters. Duplicate rows are treated identically until the second stage
deduplicates them, rows with a null id are processed like any other, and empty input produces empty output. Texts are
always processed in full: none is truncated or dropped because of its length.
"""

from __future__ import annotations

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.llm import decontamination, mixing, pii, simhash, toxicity
from tidebook.llm.documents import read_table
from tidebook.llm.queries import toxicity_model
from tidebook.session import get_session
from tidebook.sources.scratch import materialize_stages, releasing_shuffles


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the corpus's toxicity model."""
    return toxicity.drop_toxic(docs, toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. All rows are kept, and null texts stay null."""
    return pii.mask_pii(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix ordered by `position`, weighting each source by the square root of its size.

    The output has as many rows as the input. Overrepresented sources are downsampled, and underrepresented ones repeat
    some documents in a later `epoch`. Schedule columns overwrite input columns of the same name, and a null source is
    treated as a separate source.
    """
    return (
        mixing.mix_sources(docs, mixing.compute_temperature_weights(docs))
        .filter("in_mix")
        .drop("in_mix")
        .orderBy("position")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus. Each stage's output stays in the shared directory until the next is written."""
    stages = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    with releasing_shuffles(spark):
        return materialize_stages(read_table(spark, sf_dir, "documents"), stages)


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line and write the training mix to a new directory."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the training mix")
    args = parser.parse_args(argv)
    run(get_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
