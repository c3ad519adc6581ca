"""Command-line interface for the corpus operators, with one subcommand per report."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from skerry.llm import queries
from skerry.session import get_session

REPORTS = (
    queries.license_report,
    queries.quality_rule_report,
    queries.quality_scores,
    queries.near_duplicate_report,
    queries.repeat_report,
    queries.contamination_report,
    queries.likelihood_scores,
    queries.packing_manifest,
    queries.shard_manifest,
    queries.chat_sequences,
    queries.prefix_report,
    queries.training_triplets,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each report."""
    parser = argparse.ArgumentParser(
        prog="skerry.llm", description="Apply one operator to a whole text corpus."
    )
    subparsers = parser.add_subparsers(metavar="REPORT", required=True)
    for report in REPORTS:
        description = inspect.getdoc(report)
        parameters = inspect.signature(report).parameters
        subparser = subparsers.add_parser(
            report.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(report=report)
        subparser.add_argument(
            "data_dir",
            help="the folder that holds the tables, such as documents.parquet",
        )
        subparser.add_argument(
            "out_dir",
            help=f"the folder for {report.__name__}.parquet, which must not exist yet",
        )
        if "tokenizer_dir" in parameters:
            subparser.add_argument(
                "--tokenizer-dir",
                help="the folder of vocabulary files; default: $TOKENIZER_DIR",
            )
        for name, parameter in parameters.items():
            if parameter.annotation is int:
                subparser.add_argument(
                    f"--{name.replace('_', '-')}", type=int, default=parameter.default
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Write the selected report to a new Parquet table and show its first rows."""
    options = vars(build_parser().parse_args(argv))
    report = options["report"]
    spark = SparkSession.getActiveSession() or get_session()
    report_kwargs = {
        name: options[name]
        for name in inspect.signature(report).parameters
        if name in options
    }
    output_path = f"{options['out_dir']}/{report.__name__}.parquet"
    report(spark, **report_kwargs).write.parquet(output_path)
    spark.read.parquet(output_path).show()
