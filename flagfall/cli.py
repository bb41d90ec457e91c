"""The ``flagfall`` command-line interface.

Every function in :data:`flagfall.commands.COMMANDS` is a subcommand, and its parameters are that subcommand's
options. Months and modes are validated before Spark starts, so invalid values fail fast and nothing is written.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import DataFrame

from flagfall.commands import COMMANDS
from flagfall.commands.audits import BRONZE_CHECKS, FILE_CHECKS
from flagfall.commands.models import MODELS
from flagfall.commands.reports import REPORTS
from flagfall.commands.streams import STREAMS
from flagfall.months import PUBLICATION_LAG, resolve_months
from flagfall.plans.registry import named_queries
from flagfall.session import build_session
from flagfall.sources.tables import WriteMode

_INPUT = "Parquet, a .csv file or table:NAME"
_OPTIONS: dict[str, dict[str, Any]] = {
    "landing": {"help": "folder in which monthly files arrive"},
    "bronze": {"help": "folder of the bronze table"},
    "gold": {"help": "folder of the star schema"},
    "releases": {"help": "folder of the star schema that is published in releases"},
    "quality": {"help": "folder of the quality results"},
    "progress": {"help": "folder in which one backfill records its finished months"},
    "answers": {"help": "folder of the table of answered requests"},
    "checkpoint": {"help": "folder in which one stream keeps its progress"},
    "target": {"help": "folder that is written to"},
    "snapshot": {"help": "folder with an export of every input, a Parquet table each"},
    "zones": {"help": f"the zone lookup: {_INPUT}"},
    "editions": {"help": f"dated editions of the zone lookup: {_INPUT}"},
    "labels": {"help": f"dated code labels: {_INPUT}"},
    "thresholds": {"help": f"quality limits: {_INPUT}"},
    "requests": {"help": f"load requests: {_INPUT}"},
    "mode": {
        "type": WriteMode,
        "choices": list(WriteMode),
        "help": "what happens to old rows (default: %(default)s)",
    },
    "max_files": {
        "type": int,
        "help": "the most files of a bronze month (default: %(default)s)",
    },
    "file_bytes": {
        "type": int,
        "help": "for clusters: a bronze file per so many bytes, in place of a fixed number",
    },
    "stable_ids": {
        "action": "store_true",
        "help": "derive trip ids from the values, so that reloads keep them",
    },
    "database": {"help": "catalog database in which the written tables are registered"},
    "every": {
        "help": "keep running, with a batch at this interval, such as '5 minutes'; otherwise catch up and stop"
    },
    "as_of": {
        "type": date.fromisoformat,
        "help": "the day whose labels count, as YYYY-MM-DD",
    },
    "column": {"help": "name of the new column"},
    "column_type": {"help": "its Spark SQL type (default: %(default)s)"},
    "release": {"type": int, "help": "number of the release"},
    "month": {"metavar": "YYYY-MM", "help": "the month to forecast"},
    "model": {"choices": list(MODELS), "help": "what is predicted"},
    "model_folder": {"help": "folder of the fitted model"},
    "file_check": {"choices": list(FILE_CHECKS), "help": "what to look for"},
    "check": {"choices": list(BRONZE_CHECKS), "help": "what to look for"},
    "stream": {"choices": list(STREAMS), "help": "what to keep current"},
    "report": {
        "choices": list(REPORTS),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "query": {
        "choices": list(named_queries()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
}
_PREVIEW_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    output = options.pop("output", None)
    if "start" in options:
        try:
            options["months"] = resolve_months(
                options.pop("run_date"), options.pop("start"), options.pop("end")
            )
        except ValueError as error:
            parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("flagfall").setLevel(logging.INFO)
    result = command(build_session(f"flagfall {command.__name__}"), **options)
    if output:
        result.write.parquet(output)
    elif result is not None:
        result.show(_PREVIEW_ROWS, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "flagfall", description="Load, check and report on monthly taxi trip files."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        doc = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, command)
    return parser


def _add_options(
    parser: argparse.ArgumentParser, command: Callable[..., DataFrame | None]
) -> None:
    signature = inspect.signature(command)
    for name, parameter in signature.parameters.items():
        if name == "months":
            _add_month_range(parser)
        elif name != "spark":
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            parser.add_argument(f"--{_to_kebab_case(name)}", **kwargs, **_OPTIONS[name])
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--output",
            help="new folder for the whole result; without it the first rows are shown",
        )


def _add_month_range(parser: argparse.ArgumentParser) -> None:
    default_help = f"default: {PUBLICATION_LAG} months before the run date"
    parser.add_argument(
        "--start", metavar="YYYY-MM", help=f"first month ({default_help})"
    )
    parser.add_argument(
        "--end", metavar="YYYY-MM", help=f"last month, included ({default_help})"
    )
    parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        metavar="YYYY-MM-DD",
        help="the day of the run (default: today in UTC)",
    )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
