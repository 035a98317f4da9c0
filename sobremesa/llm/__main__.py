"""CLI entry point: ``python -m sobremesa.llm JOB --source FOLDER [--result FOLDER] [options]``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from sobremesa.cli import write_and_show, build_job_parser, get_job_kwargs
from sobremesa.llm import jobs
from sobremesa.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a corpus job and show the first rows of its result."""
    parent_parser = argparse.ArgumentParser(add_help=False)
    parent_parser.add_argument(
        "--source", required=True, help="folder of the corpus tables"
    )
    jobs_by_name = {name: getattr(jobs, name) for name in jobs.__all__}
    args = build_job_parser(
        "sobremesa.llm",
        "Prepare a text corpus for training.",
        jobs_by_name,
        parent_parser,
    ).parse_args(argv)
    job = jobs_by_name[args.job]
    write_and_show(job(get_session(), **get_job_kwargs(job, args)), args.result)


if __name__ == "__main__":
    main()
