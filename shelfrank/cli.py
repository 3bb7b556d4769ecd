"""Run one job on a folder of source tables."""

from __future__ import annotations

import argparse
import ast
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, is_dataclass, replace

from shelfrank.jobs import JOBS
from shelfrank.session import STORE_DIR_KEY, build_session
from shelfrank.sources.dataset import write_csv
from shelfrank.sources.reports import to_markdown_table


def _parse_assignment(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def build_job_arguments(
    job: Callable, overrides: Sequence[tuple[str, str]]
) -> dict[str, object]:
    """Return the job's default arguments with overrides applied. Keys may be nested, as in `training.size=50`."""
    arguments = {
        name: parameter.default
        for name, parameter in list(inspect.signature(job).parameters.items())[2:]
    }
    for path, text in overrides:
        try:
            value = ast.literal_eval(text)
        except (SyntaxError, ValueError):
            value = text
        arguments = _apply_override(arguments, path.split("."), value)
    return arguments


def _apply_override(target: object, path: Sequence[str], value: object) -> object:
    if not path:
        return value
    current_values = target if isinstance(target, Mapping) else {}
    if is_dataclass(target):
        current_values = {
            field.name: getattr(target, field.name) for field in fields(target)
        }
    if path[0] not in current_values:
        raise ValueError(
            f"no parameter {path[0]!r}; there are: {', '.join(current_values) or 'none'}"
        )
    update = {path[0]: _apply_override(current_values[path[0]], path[1:], value)}
    return (
        replace(target, **update)
        if is_dataclass(target)
        else {**current_values, **update}
    )


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    job_summaries = "\n".join(
        f"  {name:31}{job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="shelfrank",
        description=__doc__,
        epilog=f"jobs:\n{job_summaries}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument(
        "data_dir", help="folder of the source tables, as Parquet or CSV"
    )
    parser.add_argument(
        "--set",
        type=_parse_assignment,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="parameter of the job, such as count=5, split.test_percent=20 or regressors.deep.min_gain=1",
    )
    parser.add_argument(
        "--output",
        help="new folder for the whole result; without it, the first rows are shown",
    )
    parser.add_argument(
        "--format",
        choices=("parquet", "csv", "json"),
        default="parquet",
        help="format of the output",
    )
    parser.add_argument("--rows", type=int, default=20, help="how many rows to show")
    parser.add_argument("--store", help="folder for stored stages, models and reports")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--conf",
        type=_parse_assignment,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    try:
        job_kwargs = build_job_arguments(jobs[args.job], args.set)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("shelfrank").setLevel(logging.INFO)
    spark_conf = dict(args.conf)
    if args.store:
        spark_conf[STORE_DIR_KEY] = args.store

    result_df = jobs[args.job](
        build_session(args.master, spark_conf), args.data_dir, **job_kwargs
    )
    if not args.output:
        print(to_markdown_table(result_df, args.rows), end="")
    elif args.format == "csv":
        write_csv(result_df, args.output)
    else:
        result_df.write.save(args.output, args.format)
