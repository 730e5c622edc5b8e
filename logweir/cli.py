"""Command-line interface: `python -m logweir COMMAND ...`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from logweir import commands
from logweir.queries.catalog import QUERIES
from logweir.session import get_cluster_session

log = logging.getLogger(__name__)

_PREVIEW_ROWS = 40

# argparse settings per command parameter. Parameters with a default become options; the rest are positional.
_ARGUMENTS = {
    "source": {"help": "raw log: a file, glob or folder"},
    "landing": {"help": "folder of daily logs"},
    "lookup": {"help": "CSV file or folder with the columns client and hostname"},
    "parsed": {"help": "folder of the parsed stage"},
    "enriched": {"help": "folder of the enriched stage"},
    "cleaned": {"help": "folder of the cleaned stage"},
    "reports": {"help": "folder of the reports"},
    "root": {
        "help": "folder that holds landing, lookup, parsed, enriched, cleaned and reports"
    },
    "table": {"help": "folder of the table to write"},
    "label": {
        "help": "name of the source, by which a retry finds its lines; by default its path"
    },
    "retry": {
        "action": "store_true",
        "help": "replace what this source has landed before instead of adding to it",
    },
    "overwrite": {
        "action": "store_true",
        "help": "replace the lines of all sources in the days that the log covers",
    },
    "days": {
        "type": date.fromisoformat,
        "nargs": "+",
        "metavar": "DAY",
        "help": "read only these days",
    },
    "force": {
        "type": date.fromisoformat,
        "nargs": "+",
        "metavar": "DAY",
        "help": "redo these days even if finished",
    },
    "before": {
        "type": date.fromisoformat,
        "metavar": "DAY",
        "help": "leave this day and later ones alone",
    },
    "as_of": {
        "type": date.fromisoformat,
        "help": "day from which the retention period is counted back",
    },
    "keep_days": {"type": int, "help": "days before it whose requests stay"},
    "load_no": {"type": int, "help": "number to store with the inserted requests"},
    "store": {"help": "folder of the lookup's versions"},
    "updates": {"help": "Parquet with update_id, client, hostname and resolved_at"},
    "requests": {"help": "Parquet with ip and requested_at"},
    "publish": {"help": "new folder for the current names as CSV"},
    "stage": {"choices": commands.STAGES, "help": "which stage the table is"},
    "datasets": {"help": "folder of logs_<day>.parquet datasets"},
    "job": {"choices": commands.STREAMS, "help": "what to keep current"},
    "watched": {
        "help": "landing zone for parse and reports, enriched stage for clean, otherwise parsed stage"
    },
    "drain": {"action": "store_true", "help": "process what has arrived and stop"},
    "interval": {"help": "how often to look for files, such as '1 minute'"},
    "files_per_batch": {"type": int, "help": "most files to take at a time"},
    "model": {"help": "folder of the saved model"},
    "name": {"choices": QUERIES, "metavar": "name", "help": "one of the queries below"},
    "archive": {
        "help": "root folder of the jobs, or a folder of <table>.parquet files"
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each entry in `COMMANDS`."""
    parser = argparse.ArgumentParser(
        prog="logweir", description="Access-log processing and analytics on Spark."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for command in commands.COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            epilog=_format_query_list() if command is commands.query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_arguments(subparser, command)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 0 on success, or 1 if an input is missing or invalid."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    output_path = arguments.pop("output", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("logweir").setLevel(logging.INFO)
    try:
        result = command(
            get_cluster_session(f"logweir {command.__name__}"), **arguments
        )
    except (FileNotFoundError, ValueError) as exc:
        log.error("%s", exc)
        return 1
    if output_path:
        result.write.parquet(output_path)
    elif result is not None:
        result.show(_PREVIEW_ROWS, truncate=80)
    return 0


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    signature = inspect.signature(command)
    for name, parameter in list(signature.parameters.items())[1:]:
        if parameter.default is parameter.empty:
            parser.add_argument(name, **_ARGUMENTS[name])
        else:
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                default=parameter.default,
                **_ARGUMENTS[name],
            )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--output",
            help="new folder for the whole result as Parquet, in place of a preview",
        )
    parser.set_defaults(command=command)


def _format_query_list() -> str:
    return "queries:\n" + "\n".join(
        f"  {name:28}{query.__doc__}" for name, query in QUERIES.items()
    )
