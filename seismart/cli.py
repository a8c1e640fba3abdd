"""CLI with one subcommand per job, exposing its parameters as options, plus ``map`` for R2RML runs."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from seismart.plans.catalog import JOBS
from seismart.rdf.ontology import Namespaces
from seismart.rdf.r2rml import MappingRun
from seismart.session import get_session
from seismart.sources.parquet import write_table
from seismart.sources.rdf_files import TURTLE, rdf_format
from seismart.warehouse.build import IncompleteWarehouseError

Jobs = Mapping[str, Callable[..., DataFrame]]

# argparse settings by parameter type annotation. Parameters of other types can only be set from Python.
_OPTIONS = {
    "str": {},
    "str | None": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "Sequence[str]": {"nargs": "+"},
    "Namespaces": {"nargs": 2, "metavar": ("TERMS", "RESOURCES")},
}


def _add_job_subparser(
    subparsers: argparse.Action, name: str, job: Callable[..., DataFrame]
) -> None:
    description = inspect.getdoc(job)
    job_parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    job_parser.add_argument("data_dir", help="folder with the input tables")
    for param in list(inspect.signature(job).parameters.values())[2:]:
        if param.annotation in _OPTIONS:
            option = "--" + param.name.replace("_", "-")
            help_text = f"default: {param.default}"
            job_parser.add_argument(
                option,
                default=argparse.SUPPRESS,
                help=help_text,
                **_OPTIONS[param.annotation],
            )
    job_parser.add_argument(
        "--save",
        metavar="FOLDER",
        help=f"store the result as FOLDER/{name}_result.parquet",
    )
    job_parser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="rows of the result to print",
    )


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="seismart", description="Run a job on the tables of a data folder."
    )
    parser.add_argument(
        "--master",
        help="Spark master, unless spark-submit or the Spark defaults name one",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    map_parser = subparsers.add_parser(
        "map", help="Map CSV files to RDF with an R2RML document."
    )
    map_parser.add_argument(
        "csv_files", nargs="+", help="each becomes a table named by its stem"
    )
    map_parser.add_argument(
        "--mapping", dest="mapping_file", required=True, help="R2RML document in Turtle"
    )
    map_parser.add_argument("--output", required=True, help="folder for the graph")
    map_parser.add_argument(
        "--format", type=rdf_format, default=TURTLE, help="turtle or ntriples"
    )
    for name, job in jobs.items():
        _add_job_subparser(subparsers, name, job)
    return parser


def _run_job(
    spark: SparkSession,
    jobs: Jobs,
    name: str,
    save: str | None,
    show: int,
    **job_kwargs,
) -> None:
    if "namespaces" in job_kwargs:
        job_kwargs["namespaces"] = Namespaces(*job_kwargs["namespaces"])
    result = jobs[name](spark, **job_kwargs)
    if save:
        result = write_table(result, save, f"{name}_result")
    if show:
        result.show(show, truncate=60)


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> int:
    """Run one command and return its exit status."""
    args = vars(_build_parser(jobs).parse_args(argv))
    command = args.pop("command")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("seismart").setLevel(logging.INFO)
    master = args.pop("master")
    spark = SparkSession.getActiveSession() or get_session(master)
    try:
        if command == "map":
            MappingRun(**args).run(spark)
        else:
            _run_job(spark, jobs, command, **args)
    except (
        ValueError,
        FileNotFoundError,
        FileExistsError,
        IncompleteWarehouseError,
    ) as error:
        print(f"seismart {command}: {error}", file=sys.stderr)
        return 1
    return 0
