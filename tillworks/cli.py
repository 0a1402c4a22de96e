"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import chain
from pathlib import Path
from typing import NamedTuple

from tillworks.jobs import JOBS, Job
from tillworks.operators.constraints import Rule, parse_rules
from tillworks.session import build_session
from tillworks.sources.topics import StartingOffsets


class Program(NamedTuple):
    """A CLI program and its jobs, grouped by help section title."""

    name: str
    description: str
    jobs: Mapping[str, Sequence[Job]]


TILLWORKS = Program(
    "tillworks",
    "Spark jobs for a multi-tenant retail warehouse and a JSON message feed.",
    JOBS,
)


def rules_file(path: str) -> list[Rule]:
    """Load constraint rules from a JSON file."""
    return parse_rules(json.loads(Path(path).read_text()))


def offsets(text: str) -> StartingOffsets:
    """Accept a keyword such as earliest, or a JSON object of starting offsets by partition."""
    return json.loads(text) if text.startswith("{") else text


_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[str]: {"nargs": "+"},
    Sequence[Rule]: {"type": rules_file, "metavar": "FILE", "help": rules_file.__doc__},
    StartingOffsets: {"type": offsets, "help": offsets.__doc__},
}


def build_parser(program: Program = TILLWORKS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog=program.name,
        description=program.description,
        epilog=_format_job_list(program),
        fromfile_prefix_chars="@",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(
        required=True, metavar="JOB", help="one of the jobs below"
    )
    for job in chain(*program.jobs.values()):
        _add_options(
            subparsers.add_parser(job.__name__, description=inspect.getdoc(job)), job
        )
    return parser


def main(argv: Sequence[str] | None = None, program: Program = TILLWORKS) -> None:
    """Run one job, then write its result as Parquet or show the first rows."""
    args = vars(build_parser(program).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillworks").setLevel(logging.INFO)
    job, master, output = (args.pop(name) for name in ("job", "master", "output"))
    result = job(build_session(f"{program.name} {job.__name__}", master), **args)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        required = parameter.default is parameter.empty
        kwargs = {"required": required, "default": argparse.SUPPRESS}
        if not required and parameter.default is not None:
            kwargs["help"] = f"default: {parameter.default}"
        flag = f"--{parameter.name.replace('_', '-')}"
        subparser.add_argument(
            flag, **kwargs | _ARGPARSE_KWARGS_BY_TYPE[parameter.annotation]
        )
    subparser.add_argument(
        "--master", help="such as local[*]; leave it out under spark-submit"
    )
    subparser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    subparser.set_defaults(job=job)


def _format_job_list(program: Program) -> str:
    lines = []
    for title, jobs in program.jobs.items():
        lines += ["", f"{title}:"]
        lines += [
            f"  {job.__name__:28}{inspect.getdoc(job).splitlines()[0]}" for job in jobs
        ]
    return "\n".join(lines)
