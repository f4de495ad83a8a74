"""Command-line interface for listing jobs, running them and importing spreadsheets."""

import argparse
import ast
import dataclasses
import inspect
import logging
import re
import sys
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException

from platemart.catalog import discover_jobs
from platemart.plans.intake.importing import import_sheets
from platemart.plans.mining.own_files import mine_csv
from platemart.plans.mining.type_codes import K_MAX, K_MIN
from platemart.session import build_session
from platemart.settings import Study
from platemart.sources.csv_files import write_csv
from platemart.sources.outputs import OutputFolder


def _setting(text: str) -> tuple[str, object]:
    """Parse ``name=value``, reading the value as a date or Python literal and falling back to a string."""
    name, _, value = text.partition("=")
    if re.fullmatch(r"\d{4}-\d\d-\d\d", value):
        return name, date.fromisoformat(value)
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return name, value


def _build_job_arguments(job: Callable, settings: dict) -> dict:
    """Validate ``settings`` and build the job's keyword arguments, grouping study fields into a ``Study``."""
    job_params = set(inspect.signature(job).parameters) - {
        "spark",
        "data_dir",
        "output_dir",
    }
    study_fields = (
        {field.name for field in dataclasses.fields(Study)}
        if "study" in job_params
        else set()
    )
    allowed = job_params - {"study"} | study_fields
    if unknown := sorted(set(settings) - allowed):
        raise ValueError(
            f"{job.__name__} has no setting {', '.join(unknown)}; it has: {', '.join(sorted(allowed))}"
        )
    study_kwargs = {
        name: value for name, value in settings.items() if name in study_fields
    }
    job_kwargs = {
        name: value for name, value in settings.items() if name not in study_fields
    }
    return job_kwargs | ({"study": Study(**study_kwargs)} if study_kwargs else {})


def _list(options: argparse.Namespace) -> None:
    for name, job in sorted(discover_jobs().items()):
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    job_kwargs = _build_job_arguments(job, dict(options.set))
    writes_output = "output_dir" in inspect.signature(job).parameters
    spark = build_session(options.master)
    result_df = job(
        spark,
        options.data,
        **job_kwargs,
        **({"output_dir": options.output} if writes_output else {}),
    )
    if options.output and not writes_output:
        result_df = OutputFolder(spark, options.output).write(options.job, result_df)
    if options.csv:
        OutputFolder(spark, options.output).publish(
            f"{options.job}_csv", partial(write_csv, result_df)
        )
    if options.show:
        result_df.show(options.show)


def _import(options: argparse.Namespace) -> None:
    import_sheets(
        build_session(options.master), options.source, options.output, options.separator
    )


def _mine(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    settings = (options.k_min, options.k_max, options.date, options.separator)
    mine_csv(spark, options.file, OutputFolder(spark, options.output), *settings).show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="platemart", description="Vehicle-registration analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(action=_list)

    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.set_defaults(action=_run)
    run_parser.add_argument("job", choices=sorted(discover_jobs()), metavar="job")
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument(
        "--output", help="folder for the job's tables; without it nothing is kept"
    )
    run_parser.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job setting",
    )
    run_parser.add_argument(
        "--csv",
        action="store_true",
        help="also write the result as CSV to the output folder",
    )
    run_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )

    import_parser = subparsers.add_parser(
        "import", help="build input tables from CSV files"
    )
    import_parser.set_defaults(action=_import)
    import_parser.add_argument(
        "source", help="folder with a subfolder of CSV files per table"
    )
    import_parser.add_argument(
        "--output", required=True, help="folder for the input tables"
    )
    import_parser.add_argument("--separator", default=",")

    mine_parser = subparsers.add_parser(
        "mine", help="cluster and mine a sales CSV without importing it"
    )
    mine_parser.set_defaults(action=_mine)
    mine_parser.add_argument("file", help="a CSV file, or a folder of its parts")
    mine_parser.add_argument(
        "--output", required=True, help="folder for the clusters and rules"
    )
    mine_parser.add_argument("--k-min", type=int, default=K_MIN)
    mine_parser.add_argument("--k-max", type=int, default=K_MAX)
    mine_parser.add_argument(
        "--date",
        action="append",
        default=[],
        metavar="HEADER",
        help="a further column of dates",
    )
    mine_parser.add_argument("--separator", default=",")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 2 for invalid input or settings."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if getattr(options, "csv", False) and not options.output:
        parser.error("--csv needs --output")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("platemart").setLevel(logging.INFO)
    try:
        options.action(options)
    except ValueError as error:
        print(f"platemart: {error}", file=sys.stderr)
        return 2
    except AnalysisException as error:
        if not (error.getCondition() or "").startswith("UNRESOLVED_COLUMN"):
            raise
        column = error.getMessageParameters()["objectName"]
        print(f"platemart: an input table lacks the column {column}", file=sys.stderr)
        return 2
    return 0
