"""Run any entry point from a shell or a scheduler. Its keyword arguments become options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from typing import Any, get_type_hints

from pyspark.sql import DataFrame

from feedlens.operators.experiments import Arms
from feedlens.periods import Period, utc_now
from feedlens.plans.catalog import ENTRY_POINTS
from feedlens.session import SMALL_DATA_SETTINGS, build_session
from feedlens.sources.inputs import run_sql

Commands = Mapping[str, Callable[..., DataFrame]]


def _parse_period(text: str) -> Period:
    first, last = text.split("..")
    return Period(
        *[date.fromisoformat(bound) if bound else None for bound in (first, last)]
    )


def _parse_arms(text: str) -> Arms:
    return Arms(*map(int, text.split(":")))


# Maps each parameter type to its argparse metavar and parsing function.
OPTION_TYPES: dict[Any, tuple[str, Callable[[str], Any]]] = {
    int: ("N", int),
    float: ("X", float),
    int | None: ("N|none", lambda text: None if text == "none" else int(text)),
    str | None: ("FOLDER", str),
    date: ("YYYY-MM-DD", date.fromisoformat),
    datetime: ("YYYY-MM-DDTHH:MM", datetime.fromisoformat),
    datetime | None: ("YYYY-MM-DDTHH:MM", datetime.fromisoformat),
    Period: ("FIRST..LAST", _parse_period),
    Arms: ("CONTROL:TREATMENT", _parse_arms),
    Sequence[int]: ("N,N,...", lambda text: [*map(int, text.split(","))]),
    Sequence[Arms]: (
        "CONTROL:TREATMENT,...",
        lambda text: [*map(_parse_arms, text.split(","))],
    ),
}


def _add_arguments(
    command: argparse.ArgumentParser, function: Callable[..., DataFrame]
) -> None:
    """Add an option for each keyword-only parameter of ``function``.

    ``now`` and ``run_date`` default to the current UTC time and date. Other parameters with a date
    or period default become required options.
    """
    type_hints = get_type_hints(function)
    now = utc_now()
    time_defaults = {"now": now, "run_date": now.date()}
    for name, parameter in inspect.signature(function).parameters.items():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        flag = "--" + name.replace("_", "-")
        if type_hints[name] is bool:
            command.add_argument(flag, action="store_true")
            continue
        metavar, parse_value = OPTION_TYPES[type_hints[name]]
        if name not in time_defaults and isinstance(parameter.default, (date, Period)):
            command.add_argument(flag, type=parse_value, metavar=metavar, required=True)
        else:
            default = time_defaults.get(name, parameter.default)
            command.add_argument(
                flag,
                type=parse_value,
                metavar=metavar,
                default=default,
                help="[%(default)s]",
            )


def build_parser(entry_points: Commands = ENTRY_POINTS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per entry point, plus ``sql`` for ad hoc statements."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--data", required=True, metavar="FOLDER", help="holds the input tables"
    )
    common.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    common.add_argument(
        "--small", action="store_true", help="tune Spark for small local tables"
    )
    common.add_argument(
        "--save", metavar="FOLDER", help="write the result there as new Parquet"
    )
    common.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print otherwise"
    )

    parser = argparse.ArgumentParser(prog="feedlens", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in {**entry_points, "sql": run_sql}.items():
        docstring = inspect.getdoc(function)
        summary = docstring.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(
            name, parents=[common], help=summary, description=docstring
        )
        command.set_defaults(function=function)
        _add_arguments(command, function)
    commands.choices["sql"].add_argument("statement")
    return parser


def main(
    argv: Sequence[str] | None = None, entry_points: Commands = ENTRY_POINTS
) -> None:
    """Run the command given in ``argv``, which defaults to the command-line arguments."""
    options = vars(build_parser(entry_points).parse_args(argv))
    function, data_dir, master, small_data, save_path, num_rows = (
        options.pop(name)
        for name in ("function", "data", "master", "small", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("feedlens").setLevel(logging.INFO)
    spark = build_session(master, SMALL_DATA_SETTINGS if small_data else {})
    result = function(spark, data_dir, **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(num_rows, truncate=60)
