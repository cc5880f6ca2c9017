"""Command-line interface. See ``python -m stumpline --help``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame

from stumpline import catalog
from stumpline.plans.full_run import run_analysis
from stumpline.plans.importing import CsvExports, import_exports
from stumpline.plans.views import sql_over_views_query
from stumpline.session import build_session
from stumpline.sources.csv_files import write_csv


def _output_result(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output is None:
        df.show(options.rows, truncate=60)
    elif options.format == "csv":
        write_csv(df, options.output)
    else:
        df.write.format(options.format).save(options.output)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in catalog.get_queries().items():
        print(f"{name:<30} {inspect.getdoc(query).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    query = catalog.get_queries().get(options.query)
    if query is None:
        raise SystemExit(f"There is no query {options.query!r}; see 'stumpline list'.")
    query_kwargs = {}
    for flag, parameter in (("--store", "store_dir"), ("--as-of", "as_of")):
        if value := getattr(options, parameter):
            if parameter not in inspect.signature(query).parameters:
                raise SystemExit(f"{options.query} takes no {flag}.")
            query_kwargs[parameter] = value
    _output_result(query(build_session(), options.data, **query_kwargs), options)


def _run_sql(options: argparse.Namespace) -> None:
    df = sql_over_views_query(
        build_session(), options.data, options.statement, options.as_of
    )
    _output_result(df, options)


def _get_csv_exports(options: argparse.Namespace) -> CsvExports:
    return CsvExports(*(getattr(options, table.name) for table in fields(CsvExports)))


def _run_import(options: argparse.Namespace) -> None:
    import_exports(
        build_session(),
        _get_csv_exports(options),
        options.archive,
        dict(options.option),
    )


def _run_analysis(options: argparse.Namespace) -> None:
    reports = run_analysis(
        build_session(),
        _get_csv_exports(options),
        options.output,
        options.as_of,
        dict(options.option),
    )
    for name in ("archive", *reports):
        print(f"{options.output}/{name}")


def _parse_reader_option(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    date_args = argparse.ArgumentParser(add_help=False)
    date_args.add_argument(
        "--as-of", type=date.fromisoformat, help="yyyy-mm-dd; by default today"
    )

    csv_args = argparse.ArgumentParser(add_help=False)
    for table in fields(CsvExports):
        csv_args.add_argument(
            f"--{table.name}", required=True, help="a CSV file or folder"
        )
    csv_args.add_argument(
        "--option",
        type=_parse_reader_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of Spark's CSV reader, such as dateFormat=M/d/yyyy; may be repeated",
    )

    archive_args = argparse.ArgumentParser(add_help=False, parents=[date_args])
    archive_args.add_argument("--data", required=True, help="the archive folder")
    archive_args.add_argument(
        "--output", help="a new folder for the result; by default it is shown"
    )
    archive_args.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )
    archive_args.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )

    parser = argparse.ArgumentParser(
        prog="stumpline", description="Cricket analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="list the queries").set_defaults(
        command=_list_queries
    )

    run_parser = commands.add_parser(
        "run", parents=[archive_args], help="run a query on an archive"
    )
    run_parser.add_argument("query")
    run_parser.add_argument(
        "--store", dest="store_dir", help="where a job that stores tables keeps them"
    )
    run_parser.set_defaults(command=_run)

    sql_parser = commands.add_parser(
        "sql", parents=[archive_args], help="run SQL on the prepared views"
    )
    sql_parser.add_argument("statement")
    sql_parser.set_defaults(command=_run_sql)

    import_parser = commands.add_parser(
        "import", parents=[csv_args], help="store exports as an archive"
    )
    import_parser.add_argument(
        "--archive", required=True, help="the archive folder to make or finish"
    )
    import_parser.set_defaults(command=_run_import)

    analyse_parser = commands.add_parser(
        "analyse",
        parents=[csv_args, date_args],
        help="import exports and write the standard reports",
    )
    analyse_parser.add_argument(
        "--output", required=True, help="the folder to make or finish"
    )
    analyse_parser.set_defaults(command=_run_analysis)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("stumpline").setLevel(logging.INFO)
    options.command(options)
