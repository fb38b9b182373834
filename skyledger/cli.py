"""Command-line interface for `python -m skyledger`."""

import argparse
import inspect
import json
from collections.abc import Sequence

from skyledger.plans.analysis import run_analysis
from skyledger.queries.catalog import Query, catalog
from skyledger.schemas import DEFAULT_COUNTRY, DEFAULT_STATION_PATTERN
from skyledger.session import get_session
from skyledger.sources.folders import write_csv, write_parquet

_WRITERS = {"parquet": write_parquet, "csv": write_csv}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "skyledger", description="Analyse daily weather archives."
    )
    commands = parser.add_subparsers(required=True)

    commands.add_parser("list", help="list the queries").set_defaults(
        command=_list_queries
    )

    analyse = commands.add_parser("analyse", help="run or resume the whole analysis")
    analyse.add_argument("data_dir")
    analyse.add_argument("output_dir")
    analyse.add_argument(
        "--country", default=DEFAULT_COUNTRY, help="for the distance matrix"
    )
    analyse.add_argument(
        "--pattern", default=DEFAULT_STATION_PATTERN, help="ids to extract"
    )
    analyse.set_defaults(command=_run_analysis_command)

    query = commands.add_parser("query", help="run one query")
    query.add_argument("name", choices=catalog(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "parameters", nargs="*", type=_parse_parameter, metavar="parameter=value"
    )
    query.add_argument(
        "--save", metavar="FOLDER", help="store the result instead of showing it"
    )
    query.add_argument("--format", choices=_WRITERS, default="parquet")
    query.set_defaults(command=_run_query_command)
    return parser


def _parse_parameter(text: str) -> tuple[str, object]:
    """Parse `name=value`, decoding the value as JSON and falling back to a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, got {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _parameter_names(query: Query) -> list[str]:
    """Return the query's parameter names, excluding the session and data directory."""
    return list(inspect.signature(query.run).parameters)[2:]


def _query_summary(query: Query) -> str:
    return inspect.getdoc(query.run).splitlines()[0]


def _list_queries(_arguments: argparse.Namespace) -> None:
    entries = [
        f"{name}({', '.join(_parameter_names(query))})\n    {_query_summary(query)}\n"
        for name, query in catalog().items()
    ]
    print("".join(entries), end="")


def _run_analysis_command(arguments: argparse.Namespace) -> None:
    dirs = arguments.data_dir, arguments.output_dir
    run_analysis(get_session(), *dirs, arguments.country, arguments.pattern).show(
        truncate=False
    )


def _run_query_command(arguments: argparse.Namespace) -> None:
    query = catalog()[arguments.name]
    parameters = dict(arguments.parameters)
    if unknown := parameters.keys() - _parameter_names(query):
        raise SystemExit(
            f"{arguments.name} has no parameter {', '.join(sorted(unknown))}"
        )
    if "output_dir" in _parameter_names(query) and "output_dir" not in parameters:
        raise SystemExit(
            f"{arguments.name} stores tables: say where with output_dir=FOLDER"
        )
    result = query.run(get_session(), arguments.data_dir, **parameters)
    if arguments.save:
        _WRITERS[arguments.format](result, arguments.save)
    else:
        result.show(truncate=False)
