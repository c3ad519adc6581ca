"""Command-line interface: one subcommand per job, with options derived from its signature, plus ``import``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from skerry.jobs import IMPORT_JOBS, JOBS
from skerry.session import get_session
from skerry.sources import landing
from skerry.sources.csv_files import Headers
from skerry.sources.sinks import publish_table
from skerry.streaming.runner import TriggerConfig


def _parse_datetime(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


class _ColumnAliasAction(argparse.Action):
    """Collect arguments such as ``point_id=code`` into a mapping from column name to header aliases."""

    def __call__(self, parser, namespace, values, option_string=None):
        aliases = dict(getattr(namespace, self.dest))
        for column, separator, header in (value.partition("=") for value in values):
            if not separator:
                parser.error(f"{option_string} takes COLUMN=HEADER, not {column}")
            aliases[column] = [*aliases.get(column, []), header]
        setattr(namespace, self.dest, aliases)


COMMANDS = IMPORT_JOBS | JOBS
OPTION_TYPES = {
    int: int,
    float: float,
    str: str,
    date: date.fromisoformat,
    datetime: _parse_datetime,
}
OPTIONAL_TYPES = {
    option_type | None: parse for option_type, parse in OPTION_TYPES.items()
}
FILE_READERS = {
    "code_changes": landing.read_change_log,
    "length_lines": landing.read_lines,
    "lookup_docs": landing.read_documents,
    "traffic_hours": landing.read_hourly_totals,
}


def _add_options(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, TriggerConfig):
        parser.add_argument(
            "--max-files",
            type=int,
            default=default.max_files,
            help="the most files in one batch",
        )
        parser.add_argument(
            "--poll",
            help='keep running, and look for files at an interval such as "5 minutes"',
        )
    elif type(default) in OPTION_TYPES:
        parser.add_argument(
            flag,
            type=OPTION_TYPES[type(default)],
            default=default,
            help="default: %(default)s",
        )
    elif parameter.annotation == Headers:
        help_text = f"other header names for any of: {', '.join(default)}"
        parser.add_argument(
            flag,
            action=_ColumnAliasAction,
            nargs="+",
            default={},
            metavar="COLUMN=HEADER",
            help=help_text,
        )
    elif parameter.annotation == Sequence[str]:
        parser.add_argument(flag, nargs="+", default=default)
    elif (
        parameter.kind is parameter.KEYWORD_ONLY
        and parameter.annotation in OPTIONAL_TYPES
    ):
        parser.add_argument(flag, type=OPTIONAL_TYPES[parameter.annotation])


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="skerry", description="Turn landed public-data feeds into tidy tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    subparser = subparsers.add_parser(
        "import", help="Create a landed table from downloaded files."
    )
    subparser.add_argument("table", choices=FILE_READERS)
    subparser.add_argument("source", help="the file or folder to read")
    subparser.add_argument(
        "data_dir", help="the data folder, which must not hold this table yet"
    )
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, help="a path to read from")
        subparser.add_argument(
            "out_dir",
            help="the folder for tables, reports and progress; reuse it to resume",
        )
        subparser.add_argument(
            "--export",
            action="store_true",
            help="also write the returned table under results/",
        )
        for parameter in parameters:
            _add_options(subparser, parameter)
    return parser


def import_files(spark: SparkSession, table: str, source: str, data_dir: str) -> None:
    """Create a landed table from source files. Invalid ``traffic_hours`` lines are quarantined in ``data_dir``."""
    options = {"out_dir": data_dir} if table == "traffic_hours" else {}
    FILE_READERS[table](spark, source, **options).write.parquet(
        f"{data_dir}/{table}.parquet"
    )


def run_job(
    spark: SparkSession, name: str, out_dir: str, export: bool, **options
) -> None:
    """Run a job and show its first rows. The result is always exported if the job writes no output itself."""
    if "poll" in options:
        options["pace"] = TriggerConfig(options.pop("max_files"), options.pop("poll"))
    if "out_dir" in inspect.signature(COMMANDS[name]).parameters:
        options["out_dir"] = out_dir
    result_df = COMMANDS[name](spark, **options)
    if export or "out_dir" not in options:
        result_df = publish_table(result_df, out_dir, f"results/{name}")
    result_df.show()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skerry").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or get_session()
    if (name := options.pop("job")) == "import":
        import_files(spark, **options)
    else:
        run_job(spark, name, **options)
