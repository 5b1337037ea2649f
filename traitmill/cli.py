"""Command-line interface for running jobs. Job parameters are exposed as options."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from traitmill.jobs import JOBS
from traitmill.session import build_session
from traitmill.sources.scratch import releasing
from traitmill.sources.store import publish

_CONVERTERS = {str: str, int: int, float: float, date: date.fromisoformat}


@releasing()
def main(
    arguments: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    options = vars(build_parser(jobs).parse_args(arguments))
    job_name = options.pop("job")
    rows_to_show = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("traitmill").setLevel(logging.INFO)
    spark = build_session(f"traitmill {job_name}", options.pop("local_cores"))
    job = jobs[job_name]
    if "out_dir" in inspect.signature(job).parameters:
        result = job(spark, **options)
    else:
        out_dir = options.pop("out_dir")
        result = publish(job(spark, **options), out_dir, job_name)
    if rows_to_show:
        result.show(rows_to_show)


def build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="traitmill", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for job_name, job in jobs.items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(job_name, help=summary, description=docstring), job
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.add_argument("--data-dir", required=True, help="the folder of source tables")
    parser.add_argument("--out-dir", required=True, help="this job's own output folder")
    parser.add_argument(
        "--local-cores", type=int, metavar="N", help="run on this machine"
    )
    parser.add_argument(
        "--show", type=int, metavar="ROWS", help="print some of the result"
    )
    for name, parameter in inspect.signature(job).parameters.items():
        if name not in ("spark", "data_dir", "out_dir"):
            param_type, *_ = typing.get_args(parameter.annotation) or [
                parameter.annotation
            ]
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=_CONVERTERS[param_type],
                default=parameter.default,
                metavar=param_type.__name__.upper(),
                help="default: %(default)s",
            )
