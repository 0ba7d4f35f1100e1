"""Filter a corpus by rules, mine training triples, and publish, verify or compare dataset manifests.

Inputs are Parquet files or folders. Outputs go to folders that must not exist yet, so nothing is overwritten.
"""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

from tidebook.llm import merkle, quality_rules
from tidebook.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tidebook.llm.queries import MINING_SCALE
from tidebook.llm.vectors import quantize
from tidebook.session import get_session

Command = Callable[[SparkSession, Namespace], int | None]


def filter_by_rules(spark: SparkSession, options: Namespace) -> None:
    """Write the documents that pass the quality rules, or a per-source report of what each rule would drop."""
    rules = quality_rules.RULES
    if options.rules:
        rules = quality_rules.read_rules(spark.read.csv(options.rules, header=True))
    apply_rules = (
        quality_rules.rule_report if options.report else quality_rules.drop_low_quality
    )
    apply_rules(spark.read.parquet(options.documents), rules).write.parquet(
        options.output
    )


def mine_negatives(spark: SparkSession, options: Namespace) -> None:
    """Write (anchor, positive, hard negative) triples mined from labelled embeddings."""
    candidates = quantize(
        spark.read.parquet(options.embeddings), options.scale, "label"
    )
    anchors = quantize(spark.read.parquet(options.anchors), options.scale, "label")
    config = MiningConfig(options.positives, options.negatives, tuple(options.window))
    mine_hard_negatives(anchors, candidates, config).write.parquet(options.output)


def publish_manifest(spark: SparkSession, options: Namespace) -> None:
    """Write each document's inclusion proof and print the Merkle root to publish. An empty dataset has no root."""
    merkle.build_manifest(
        merkle.compute_document_leaves(spark.read.parquet(options.documents))
    ).write.parquet(options.output)
    if first_row := spark.read.parquet(options.output).select("root").first():
        print(first_row.root)


def verify(spark: SparkSession, options: Namespace) -> int:
    """Write the ids of documents that fail verification against the trusted Merkle root; exit with 1 if any do."""
    docs, manifest = map(spark.read.parquet, (options.documents, options.manifest))
    results = merkle.verify_documents(docs, manifest, options.root.lower())
    results.filter("NOT verified").select("source", "doc_id").write.parquet(
        options.output
    )
    n_failed = spark.read.parquet(options.output).count()
    print(f"{n_failed} documents do not verify")
    return int(n_failed > 0)


def compare(spark: SparkSession, options: Namespace) -> None:
    """Write the ids of documents that were added, removed or edited between two manifests."""
    merkle.diff_manifests(
        *map(spark.read.parquet, (options.before, options.after))
    ).write.parquet(options.output)


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = ArgumentParser(prog="python -m tidebook.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Command, *inputs: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in inputs:
            subparser.add_argument(argument)
        subparser.add_argument("output", help="new folder for the result")
        return subparser

    rules_parser = add_command("rules", filter_by_rules, "documents")
    rules_parser.add_argument(
        "--rules", help="CSV file with the columns name, of, per, at_least and at_most"
    )
    rules_parser.add_argument(
        "--report",
        action="store_true",
        help="write each rule's cost instead of the documents",
    )

    mining_parser = add_command("negatives", mine_negatives, "anchors", "embeddings")
    defaults = MiningConfig()
    mining_parser.add_argument(
        "--positives", type=int, default=defaults.positives, help="per anchor"
    )
    mining_parser.add_argument(
        "--negatives", type=int, default=defaults.negatives, help="per positive"
    )
    mining_parser.add_argument(
        "--window",
        type=int,
        nargs=2,
        default=defaults.window_percent,
        help="percent of positive's score",
    )
    mining_parser.add_argument(
        "--scale",
        type=int,
        default=MINING_SCALE,
        help="components become floor(scale * x)",
    )

    add_command("manifest", publish_manifest, "documents")
    add_command("verify", verify, "documents", "manifest", "root")
    add_command("changes", compare, "before", "after")
    return parser


def main(argv: list[str] | None = None) -> int:
    """Run one subcommand and return its exit status."""
    options = build_parser().parse_args(argv)
    return options.run(get_session(), options) or 0
