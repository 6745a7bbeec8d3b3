"""Command-line interface: ``python -m ordercast JOB DATA_DIR [options]``.

Each job's arguments and help text are generated from its function signature and docstring.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from ordercast.errors import MissingColumnsError, NothingToLearnError
from ordercast.functions.windows import DateWindow
from ordercast.plans import (
    audits,
    baselines,
    evaluation,
    exports,
    features,
    forecast,
    ingest,
    monthly,
    profiling,
    training,
    upkeep,
)
from ordercast.session import start_session
from ordercast.sources.folders import removing_scratch
from ordercast.streaming import features as live_features
from ordercast.streaming import feeds, scores

Job = Callable[..., DataFrame]

JOB_MODULES = (
    exports,
    ingest,
    features,
    monthly,
    upkeep,
    audits,
    profiling,
    training,
    forecast,
    baselines,
    evaluation,
    live_features,
    feeds,
    scores,
)
DESCRIPTION = (
    "Purchase forecasts on Spark. Write a window as 2017-02-01..2017-03-01, "
    "or as '2017-02-01..<2017-03-01' to leave its end out."
)
_PARSERS = {date: date.fromisoformat, DateWindow: DateWindow.parse}


def discover_jobs(modules: Sequence[types.ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Find the public functions in ``modules`` that take a Spark session and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in function.__annotations__
        and typing.get_type_hints(function)["return"] is DataFrame
    }


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a job parameter as a positional argument, or as an option if it has a default."""
    arg_type = parameter.annotation
    default = parameter.default
    if default is inspect.Parameter.empty:
        parser.add_argument(parameter.name)
        return
    is_sequence = typing.get_origin(arg_type) is Sequence
    if is_sequence or isinstance(arg_type, types.UnionType):
        arg_type = typing.get_args(arg_type)[0]
    if arg_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        kwargs = {
            "type": _PARSERS.get(arg_type, arg_type),
            "nargs": "+" if is_sequence else None,
        }
    default_display = " ".join(map(str, default)) if is_sequence else default
    option = f"--{parameter.name.replace('_', '-')}"
    parser.add_argument(
        option, default=default, help=f"default: {default_display}", **kwargs
    )


def build_parser(
    modules: Sequence[types.ModuleType] = JOB_MODULES, description: str = DESCRIPTION
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ordercast", description=description)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        docstring = inspect.getdoc(job).replace("``", "")
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in list(
            inspect.signature(job, eval_str=True).parameters.values()
        )[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--result-dir", help="write the result to this new Parquet folder"
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[types.ModuleType] = JOB_MODULES,
    description: str = DESCRIPTION,
) -> None:
    """Run the selected job, then write its result to Parquet or show the first rows."""
    args = vars(build_parser(modules, description).parse_args(argv))
    name = args.pop("job")
    result_dir = args.pop("result_dir")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ordercast").setLevel(logging.INFO)
    spark = start_session(name)
    with removing_scratch(spark):
        try:
            result = discover_jobs(modules)[name](spark, **args)
        except (FileNotFoundError, MissingColumnsError, NothingToLearnError) as error:
            raise SystemExit(f"ordercast {name}: {error}") from error
        if result_dir:
            result.write.parquet(result_dir)
        else:
            result.show(truncate=False)
