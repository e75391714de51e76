"""Run a job, report or stream. Exit with 0 on success, or log the error and exit with 1.

Each command's arguments and help text are generated from its function's signature and docstring.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymill.errors import ConcurrentPublish, DataError
from tallymill.plans.academic import audits, dry_runs, listings, loads, statistics
from tallymill.plans.census import analysis, cleaning, files, income, profiles
from tallymill.plans.census import reports as census_reports
from tallymill.plans.sales import jobs as sales_jobs
from tallymill.plans.sales import reports as sales_reports
from tallymill.session import start_session
from tallymill.sources.outputs import publishing
from tallymill.sources.tables import read_csv
from tallymill.streaming import academic as academic_streams
from tallymill.streaming import census as census_streams
from tallymill.streaming import sales as sales_streams

logger = logging.getLogger("tallymill")

# Modules scanned for commands: public functions that take ``spark``, then only ARGUMENTS keys.
AREAS = {
    "academic": [loads, audits, dry_runs, listings, statistics, academic_streams],
    "sales": [sales_jobs, sales_reports, sales_streams],
    "census": [
        analysis,
        files,
        cleaning,
        profiles,
        census_reports,
        income,
        census_streams,
    ],
}

# argparse options for each supported command parameter.
ARGUMENTS = {
    "data_dir": {"help": "folder with one <name>.parquet per input table"},
    "folder": {"help": "folder of raw delivered files"},
    "inbox": {"help": "folder in which Parquet files keep arriving"},
    "output_dir": {"help": "folder in which the job publishes its tables"},
    "model_dir": {"help": "output folder of a job that has published a model"},
    "strict": {
        "action": "store_true",
        "help": "stop at bad input instead of quarantining it",
    },
    "interval": {"help": "keep running with this trigger, such as '1 minute'"},
    "expected": {
        "help": "CSV with header section,name,month,value that the result must match"
    },
    "expected_files": {
        "nargs": "+",
        "help": "file names to report as missing if they are absent",
    },
    "year_level": {"type": int, "help": "the year level to list"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected command and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    command, master, save_dir, num_rows = map(
        options.pop, ("command", "master", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        spark = SparkSession.getActiveSession() or start_session(master)
        if options.get("expected"):
            options["expected"] = read_csv(
                spark, options["expected"], sales_jobs.SUMMARY_SCHEMA
            )
        _handle_result(command(spark, **options), command.__name__, save_dir, num_rows)
    except (DataError, ConcurrentPublish, OSError, PySparkException) as exc:
        logger.error("%s failed: %s: %s", command.__name__, type(exc).__name__, exc)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for ``tallymill <area> <command> ...``."""
    parser = argparse.ArgumentParser(
        prog="tallymill", description=__doc__.splitlines()[0]
    )
    area_subparsers = parser.add_subparsers(required=True, metavar="area")
    for area, modules in AREAS.items():
        area_parser = area_subparsers.add_parser(
            area, help=f"jobs, reports and streams on {area} data"
        )
        command_subparsers = area_parser.add_subparsers(
            required=True, metavar="command"
        )
        for module in modules:
            for name, member in vars(module).items():
                if _is_command(name, member, module.__name__):
                    _add_command(command_subparsers, member)
    return parser


def _is_command(name: str, member: object, module_name: str) -> bool:
    if (
        name.startswith("_")
        or not inspect.isfunction(member)
        or member.__module__ != module_name
    ):
        return False
    first_param, *other_params = inspect.signature(member).parameters
    return first_param == "spark" and all(
        parameter in ARGUMENTS for parameter in other_params
    )


def _add_command(subparsers, command: Callable) -> None:
    docstring = inspect.getdoc(command)
    parser = subparsers.add_parser(
        command.__name__.replace("_", "-"),
        help=docstring.splitlines()[0],
        description=docstring,
    )
    parser.set_defaults(command=command)
    _session, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, **ARGUMENTS[parameter.name])
        else:
            flag = "--" + parameter.name.replace("_", "-")
            parser.add_argument(
                flag, default=parameter.default, **ARGUMENTS[parameter.name]
            )
    parser.add_argument("--master", help="Spark master, unless spark-submit names it")
    parser.add_argument(
        "--save", metavar="FOLDER", help="publish the returned table there"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )


def _handle_result(
    result: object, table_name: str, save_dir: str | None, num_rows: int
) -> None:
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        if save_dir:
            with publishing(result.sparkSession, save_dir) as output:
                result = output.replace(table_name, result)
        result.show(num_rows, truncate=60)
