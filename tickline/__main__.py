"""Command-line interface: `python -m tickline run|watch|query|describe ...`."""

import argparse
import importlib
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from tickline.config import BadSettings, Settings, parse_toml_value
from tickline.functions.stations import NoDateColumns
from tickline.plans.full_run import STAGES, run_stages
from tickline.session import build_session
from tickline.sources.exports import UnusableExport
from tickline.sources.lake import MissingInputs
from tickline.streaming.ingest import start_ingest_stream

QUERY_MODULES = (
    "exports",
    "lake",
    "sequences",
    "flow",
    "failures",
    "sensors",
    "streams",
    "models",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of `tickline.queries`, keyed by name."""
    modules = [
        importlib.import_module(f"tickline.queries.{name}") for name in QUERY_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickline").setLevel(logging.INFO)
    try:
        arguments.command(arguments, Settings.load(arguments.config, arguments.set))
    except (BadSettings, MissingInputs, NoDateColumns, UnusableExport) as error:
        print(f"tickline: {error}", file=sys.stderr)
        return 2
    return 0


def _run(arguments: argparse.Namespace, settings: Settings) -> None:
    checks = run_stages(
        build_session(settings.spark),
        settings,
        arguments.stages or tuple(STAGES),
        arguments.force,
    )
    print(json.dumps(checks, indent=2))


def _watch(arguments: argparse.Namespace, settings: Settings) -> None:
    start_ingest_stream(
        build_session(settings.spark), settings, every=arguments.every
    ).awaitTermination()


def _query(arguments: argparse.Namespace, settings: Settings) -> None:
    query = discover_queries()[arguments.name]
    parameters = _parse_parameters(query, arguments.param)
    if arguments.out_dir and "out_dir" in _get_default_parameters(query):
        parameters["out_dir"] = arguments.out_dir
    result = query(build_session(settings.spark), arguments.data_dir, **parameters)
    if arguments.save:
        result.write.save(
            arguments.save, settings.format, "errorifexists", compression=settings.codec
        )
    else:
        result.show()


def _describe(arguments: argparse.Namespace, _: Settings) -> None:
    query = discover_queries()[arguments.name]
    print(inspect.getdoc(query))
    if defaults := _get_default_parameters(query):
        print(
            "\nParameters:",
            ", ".join(f"{name}={value!r}" for name, value in defaults.items()),
        )


def _get_default_parameters(query: Callable[..., DataFrame]) -> dict[str, Any]:
    parameters = inspect.signature(query).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _parse_parameters(
    query: Callable[..., DataFrame], assignments: Sequence[str]
) -> dict[str, Any]:
    """Parse `name=value` strings into query arguments. Each value must match the type of its default."""
    defaults = _get_default_parameters(query)
    parameters = {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in defaults:
            raise BadSettings(f"{query.__name__} has no parameter {name}")
        expected_type = str if defaults[name] is None else type(defaults[name])
        parameters[name] = (
            raw_value if expected_type is str else parse_toml_value(raw_value)
        )
        if type(parameters[name]) is not expected_type:
            raise BadSettings(f"{name} must be of type {expected_type.__name__}")
    return parameters


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--config", help="a TOML file with settings")
    common.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="override a setting",
    )
    parser = argparse.ArgumentParser(prog="tickline")
    commands = parser.add_subparsers(required=True)

    run = commands.add_parser(
        "run",
        parents=[common],
        help="turn CSV exports into a lake and labelled sequences",
    )
    run.add_argument(
        "stages", nargs="*", help=f"any of {', '.join(STAGES)}; all by default"
    )
    run.add_argument(
        "--force",
        action="store_true",
        help="also run stages whose output is up to date",
    )
    run.set_defaults(command=_run)

    watch = commands.add_parser(
        "watch", parents=[common], help="ingest CSV exports as they arrive"
    )
    watch.add_argument(
        "--every",
        help='an interval such as "5 minutes"; without it, stop once all files are in',
    )
    watch.set_defaults(command=_watch)

    queries = discover_queries()
    listing = "\n".join(
        f"  {name}: {query.__doc__.splitlines()[0]}" for name, query in queries.items()
    )
    query = commands.add_parser(
        "query",
        parents=[common],
        help="run a ready-made query over a folder of Parquet tables",
        description="Of the settings only spark.* applies, and format and codec to --save. See also --param.",
        epilog=f"queries:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument("name", choices=queries, metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--param",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="set a query's parameter",
    )
    query.add_argument(
        "--out-dir", help="where the query keeps its own tables, models and reports"
    )
    query.add_argument(
        "--save",
        metavar="PATH",
        help="write the result as a new table instead of showing it",
    )
    query.set_defaults(command=_query)

    describe = commands.add_parser(
        "describe", help="tell what a query returns and which parameters it has"
    )
    describe.add_argument("name", choices=queries, metavar="name")
    describe.set_defaults(command=_describe, config=None, set=[])
    return parser


if __name__ == "__main__":
    sys.exit(main())
