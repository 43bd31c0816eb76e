"""Command-line interface. Each command prints a report and exits with 0 on success or 1 if it finds a problem."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from chartloom import commands
from chartloom.cohorts.definitions import COHORTS_BY_NAME, STUDY_COHORTS
from chartloom.plans.convert import Release
from chartloom.plans.network import MIN_CELL_COUNT
from chartloom.queries import discover_queries
from chartloom.runtime.session import get_session
from chartloom.schemas.fhir import MAPPED_TYPES


def _folder(help_text: str) -> dict:
    return {"metavar": "FOLDER", "help": help_text}


def _flag_option(help_text: str) -> dict:
    return {"action": "store_true", "help": help_text}


def _int_list_option(help_text: str, nargs: str | None = None) -> dict:
    return {"type": int, "nargs": nargs, "metavar": "N", "help": help_text}


_ARGUMENTS = {
    "--source": _folder("raw .json and .ndjson files, or the landing tables"),
    "--download": _folder("the .csv files of a vocabulary download"),
    "--vocabulary": _folder("the stored vocabulary"),
    "--cdm": _folder("the CDM tables"),
    "--tables": _folder("the tables to work on"),
    "--state": _folder("what the job keeps between runs"),
    "--model": _folder("the saved model"),
    "--results": _folder("where to save the results"),
    "--output": _folder("where to write"),
    "--export": _folder("the output of the command bundles"),
    "--publish": _folder(
        "also publish the result there as a release of a CDM database"
    ),
    "--start-from": _folder(
        "the output of a full conversion, for the first update to go on from"
    ),
    "--copy-from": _folder("start from a copy of this vocabulary"),
    "--name": {
        "default": Release.name,
        "help": "the data source's name, for cdm_source",
    },
    "--abbreviation": {"default": Release.abbreviation, "help": "its short name"},
    "--holder": {"default": Release.holder, "help": "who holds the data"},
    "--description": {"help": "what the data are"},
    "--documentation-reference": {"help": "where the source is documented"},
    "--etl-reference": {"help": "where this conversion is documented"},
    "--today": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "the day to assess dates by",
    },
    "--download-id": {
        "type": int,
        "help": "a number to mark its rows with, such as its date",
    },
    "--cohorts": {
        "nargs": "+",
        "choices": COHORTS_BY_NAME,
        "default": [cohort.name for cohort in STUDY_COHORTS],
    },
    "--overrides": {
        "metavar": "CSV",
        "help": "check_name, field, tolerance_pct, bound, reason",
    },
    "--lifetime-records": _flag_option("accept dates back to 1850"),
    "--exclude": {
        "nargs": "+",
        "default": (),
        "metavar": "TABLE",
        "help": "tables not to check",
    },
    "--catalogue": _flag_option("check every table, field and concept"),
    "--types": {
        "nargs": "+",
        "default": MAPPED_TYPES,
        "metavar": "TYPE",
        "help": "the resource types",
    },
    "--since": {
        "type": datetime.fromisoformat,
        "help": "only what changed after this instant",
    },
    "--server": {"metavar": "URL", "help": "the base of every entry's fullUrl"},
    "--rules": {
        "metavar": "PARQUET",
        "help": "the plausible genders, units and values of concepts",
    },
    "--patients": {
        "nargs": "+",
        "metavar": "ID",
        "help": "the patients' resource ids; by default everyone",
    },
    "--shelves": _int_list_option(
        "the folders to divide a new state among; by default one per 2 million resources"
    ),
    "--old": _int_list_option("the earlier release"),
    "--new": _int_list_option("the later release"),
    "--table": {"help": "the CDM table that the rows are in"},
    "--ids": _int_list_option("the rows' ids", "+"),
    "--drug": _int_list_option("the concept of the study drug"),
    "--comparator": _int_list_option("the concept of the drug to compare it with"),
    "--outcome": _int_list_option("the concept of the diagnosis to count"),
    "--controls": _int_list_option(
        "the negative control outcomes; by default those in negative_controls", "*"
    ),
    "--at-home": _flag_option(
        "the model was trained here, so assess it on the held-out people only"
    ),
    "--site": {"help": "this site's name in the network"},
    "--least-count": {
        "type": int,
        "default": MIN_CELL_COUNT,
        "help": "smaller counts are not released exactly",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep watching, such as '1 minute'; else catch up and stop",
    },
    "--files-per-batch": {
        "type": int,
        "help": "the most files of a table that one batch takes",
    },
    "job": {"choices": commands.STREAM_JOBS},
    "query": {
        "choices": discover_queries(),
        "metavar": "query",
        "help": "one of those listed below",
    },
}

_RELEASE_OPTIONS = "--name --abbreviation --holder --description --documentation-reference --etl-reference"
_THRESHOLD_OPTIONS = "--overrides --lifetime-records"

# (handler, required arguments, optional arguments) for each command.
_COMMANDS = (
    (commands.convert, "--source --cdm", f"--vocabulary --today {_RELEASE_OPTIONS}"),
    (commands.check, "--cdm", "--today"),
    (
        commands.update,
        "--source --state",
        f"--vocabulary --start-from --shelves --publish {_RELEASE_OPTIONS}",
    ),
    (commands.releases, "--tables", ""),
    (commands.restore, "--tables --old", ""),
    (commands.compare, "--cdm --old --results", "--new"),
    (commands.trace, "--cdm --table --ids", "--source"),
    (commands.load_vocabulary, "--download --vocabulary", ""),
    (commands.merge_vocabulary, "--download --download-id --vocabulary", "--copy-from"),
    (commands.cohorts, "--cdm", "--cohorts --results"),
    (
        commands.dashboard,
        "--cdm --results",
        f"--exclude --catalogue --rules --today {_THRESHOLD_OPTIONS}",
    ),
    (commands.plausibility, "--cdm --rules --results", ""),
    (commands.land, "--source --tables", ""),
    (commands.flatten, "--source --output", ""),
    (commands.reconcile, "--source", "--results"),
    (commands.export, "--source --output", "--types --since"),
    (commands.bundles, "--source --output --server", ""),
    (commands.extract, "--export --output", "--patients"),
    (commands.watch, "job --tables --state", "--every --files-per-batch"),
    (commands.train, "--cdm --model", ""),
    (commands.score, "--cdm --model --output", ""),
    (commands.validate, "--cdm --model --site --results", "--at-home"),
    (commands.characterise, "--cdm --results", ""),
    (commands.effect, "--cdm --drug --comparator --outcome --results", "--controls"),
    (commands.site_study, "--cdm --site --results", "--least-count"),
    (commands.pool, "--results", ""),
    (commands.query, "query --tables", "--output"),
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chartloom", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, required, optional in _COMMANDS:
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(run=handler)
        for name in required.split():
            subparser.add_argument(name, **_ARGUMENTS[name]).required = True
        for name in optional.split():
            subparser.add_argument(name, **_ARGUMENTS[name])
        if handler is commands.query:
            subparser.formatter_class = argparse.RawDescriptionHelpFormatter
            subparser.epilog = "\n".join(
                f"{name}\n    {query.__doc__}"
                for name, query in discover_queries().items()
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("chartloom").setLevel(logging.INFO)
    return 0 if args.run(spark or get_session(args.master), args) else 1
