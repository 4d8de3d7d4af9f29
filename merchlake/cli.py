"""Command-line interface: ``python -m merchlake JOB SOURCE [options]``. Keyword-only job parameters become options."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import chain
from typing import get_args, get_origin

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last, to_json

from merchlake.jobs import AREAS, Job
from merchlake.periods import ALL_DAYS, Period
from merchlake.session import build_session

# Maps each option type to its parser and argparse metavar.
OPTION_PARSERS = {
    Period: (Period.parse, "FIRST..LAST"),
    date: (date.fromisoformat, "DAY"),
    int: (int, "N"),
    float: (float, "X"),
    str: (str, None),
}


def summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0].replace("``", "")


def _get_keyword_parameters(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _named_text(option: str) -> tuple[str, str]:
    key, value = option.split("=", 1)
    return key, value


def _get_option_value(
    options: argparse.Namespace, parameter: inspect.Parameter
) -> object:
    value = getattr(options, parameter.name)
    return dict(value) if get_origin(parameter.annotation) is Mapping else value


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    for parameter in _get_keyword_parameters(job):
        option = "--" + parameter.name.replace("_", "-")
        if parameter.annotation is bool:
            subparser.add_argument(option, action="store_true")
            continue
        value_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        parse_value, metavar = OPTION_PARSERS[value_type]
        is_multi_value = get_origin(parameter.annotation) in (Sequence, Mapping)
        default = (
            " ".join(map(str, parameter.default))
            if is_multi_value
            else parameter.default
        )
        if get_origin(parameter.annotation) is Mapping:
            parse_value = _named_text
            metavar = "NAME=TEXT"
            default = " ".join(map("=".join, parameter.default.items()))
        is_unset = default in (None, "", ALL_DAYS, parameter.empty)
        subparser.add_argument(
            option,
            type=parse_value,
            metavar=metavar,
            nargs="+" if is_multi_value else None,
            required=parameter.default is parameter.empty,
            default=parameter.default,
            help=None if is_unset else f"default: {default}",
        )


def build_parser(areas: Mapping[str, Sequence[Job]] = AREAS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "source", help="a lake folder, catalog:DATABASE or csv:FOLDER"
    )
    run_group = common_parser.add_argument_group("session and result")
    run_group.add_argument(
        "--cores",
        type=int,
        metavar="N",
        help="run locally; leave out under spark-submit",
    )
    run_group.add_argument(
        "--order-by",
        nargs="+",
        default=[],
        metavar="COLUMN[:desc]",
        help="nulls come last",
    )
    run_group.add_argument(
        "--save",
        metavar="PATH",
        help="write the whole result to a path that does not exist yet",
    )
    run_group.add_argument(
        "--format",
        choices=("parquet", "csv", "json"),
        default="parquet",
        help="for --save",
    )
    run_group.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="rows to print if the result is not saved",
    )

    overview = (
        f"{area}:\n" + "".join(f"  {job.__name__:31}{summary(job)}\n" for job in jobs)
        for area, jobs in areas.items()
    )
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        prog="merchlake", epilog="\n".join(overview), formatter_class=formatter
    )
    subparsers = parser.add_subparsers(
        metavar="JOB", required=True, help="one of the jobs below"
    )
    for job in chain.from_iterable(areas.values()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__,
            parents=[common_parser],
            description=description,
            formatter_class=formatter,
        )
        subparser.set_defaults(job=job)
        _add_job_options(subparser, job)
    return parser


def _sort_key(key: str) -> Column:
    return (
        desc_nulls_last(key.removesuffix(":desc"))
        if key.endswith(":desc")
        else asc_nulls_last(key)
    )


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.order_by:
        result_df = result_df.orderBy(*map(_sort_key, options.order_by))
    if not options.save:
        result_df.show(options.show, truncate=60)
    elif options.format == "csv":
        arrays_as_json = {
            name: to_json(name)
            for name, dtype in result_df.dtypes
            if dtype.startswith("array")
        }
        whitespace_options = {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        result_df.withColumns(arrays_as_json).write.csv(
            options.save, header=True, escape='"', **whitespace_options
        )
    else:
        result_df.write.save(options.save, format=options.format)


def main(
    argv: Sequence[str] | None = None, areas: Mapping[str, Sequence[Job]] = AREAS
) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = build_parser(areas).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("merchlake").setLevel(logging.INFO)
    job = options.job
    job_kwargs = {
        parameter.name: _get_option_value(options, parameter)
        for parameter in _get_keyword_parameters(job)
    }
    _output_result(
        job(build_session(options.cores), options.source, **job_kwargs), options
    )
