"""Command-line interface: ``python -m sobremesa JOB --source SOURCE [--output DIR] [options]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from sobremesa import (
    analyses,
    delivery,
    documents,
    graph,
    models,
    plans,
    quality,
    search,
    service,
    streaming,
    warehouse,
)
from sobremesa.session import get_session
from sobremesa.sources import Database, FileSource, Source
from sobremesa.sources.working import WorkingTables

PACKAGES = (
    plans,
    warehouse,
    analyses,
    graph,
    delivery,
    search,
    service,
    documents,
    quality,
    streaming,
    models,
)
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name) for package in PACKAGES for name in package.__all__
}


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    return [
        option
        for option in inspect.signature(job).parameters.values()
        if option.kind is option.KEYWORD_ONLY
    ]


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    flag = "--" + option.name.replace("_", "-")
    default = option.default
    if default is option.empty or default is None:
        parser.add_argument(flag, required=default is option.empty)
    elif isinstance(default, bool):
        parser.add_argument(
            flag, default=default, action=argparse.BooleanOptionalAction
        )
    else:
        parser.add_argument(
            flag, default=default, type=type(default), help="default: %(default)s"
        )


def build_job_parser(
    program: str,
    description: str,
    jobs: Mapping[str, Callable],
    parent_parser: argparse.ArgumentParser,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, taking options from ``parent_parser`` and the job's signature."""
    parent_parser.add_argument(
        "--result", help="new folder that receives the job's whole result as Parquet"
    )
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, parents=[parent_parser], help=doc.partition("\n")[0], description=doc
        )
        for option in _get_job_options(job):
            _add_option(subparser, option)
        if "output" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--output",
                help="folder of the stored tables and reports; without it, a trial run",
            )
        if "database" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--database", help="jdbc: address that receives the dashboard tables"
            )
    return parser


def get_job_kwargs(job: Callable, args: argparse.Namespace) -> dict:
    return {
        name: value
        for name, value in vars(args).items()
        if name in inspect.signature(job).parameters
    }


def write_and_show(result: DataFrame, result_dir: str | None) -> DataFrame:
    """Write the result as Parquet if ``result_dir`` is set, then show its first rows."""
    if result_dir:
        result.write.parquet(result_dir)
        result = result.sparkSession.read.parquet(result_dir)
    result.show(40, truncate=60)
    return result


def _build_parser() -> argparse.ArgumentParser:
    parent_parser = argparse.ArgumentParser(add_help=False)
    parent_parser.add_argument(
        "--source",
        required=True,
        help="folder of the service's tables, or a jdbc: address",
    )
    parent_parser.add_argument(
        "--format",
        default="parquet",
        help="file format of the source (default: %(default)s)",
    )
    parent_parser.add_argument(
        "--files-per-batch", type=int, help="most files that a stream takes on at once"
    )
    parent_parser.add_argument(
        "--jdbc-settings",
        type=Path,
        help="JSON file with the database's properties and table names",
    )
    parent_parser.add_argument(
        "--changes",
        help="output folder of request and merge jobs, to read the tables as changed",
    )
    return build_job_parser(
        "sobremesa", "Analytics for a restaurant ordering service.", JOBS, parent_parser
    )


def _create_database(
    spark: SparkSession, jdbc_url: str, settings_path: Path | None
) -> Database:
    return Database(
        spark,
        jdbc_url,
        **(json.loads(settings_path.read_text()) if settings_path else {}),
    )


def _create_source(spark: SparkSession, args: argparse.Namespace) -> Source:
    if args.source.startswith("jdbc:"):
        source = _create_database(spark, args.source, args.jdbc_settings)
    else:
        source = FileSource(spark, args.source, args.format, args.files_per_batch)
    return WorkingTables(spark, source, args.changes) if args.changes else source


def _has_failed_checks(result: DataFrame) -> bool:
    if "passed" in result.columns:
        return not result.where("NOT passed").isEmpty()
    return "status" in result.columns and not result.where("status = 'FAIL'").isEmpty()


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and show the first rows of its result. Return exit code 1 if a check failed, otherwise 0."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sobremesa").setLevel(logging.INFO)
    spark, job = get_session(), JOBS[args.job]
    job_kwargs = get_job_kwargs(job, args) | {"source": _create_source(spark, args)}
    if job_kwargs.get("database"):
        job_kwargs["database"] = _create_database(
            spark, args.database, args.jdbc_settings
        )
    return int(
        _has_failed_checks(write_and_show(job(spark, **job_kwargs), args.result))
    )
