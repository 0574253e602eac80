"""The command line. Each command runs one job, and shows or saves the table that it returns."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import tillwise
from tillwise.cleaning.quarantine import ingest_customer_lines
from tillwise.functions.draws import DEFAULT_SEED
from tillwise.plans import analysis, charts, end_to_end, generate, load
from tillwise.plans.dashboard import Dashboard
from tillwise.plans.progress import raise_if_load_incomplete
from tillwise.registry import get_queries
from tillwise.sales.adhoc import run_sql
from tillwise.session import build_session
from tillwise.sources import files
from tillwise.sources.csv_files import write_csv
from tillwise.sources.csv_lines import read_lines
from tillwise.sources.database import Database
from tillwise.sources.tables import Shop, read_shop, write_parquet
from tillwise.sources.warehouse import save_shop
from tillwise.synthesis.dimensions import generate_sample_catalog

_MAX_DISPLAY_ROWS = 40
_MAX_COLUMN_WIDTH = 60
_DATE_ARG_OPTIONS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_QUERY_OPTIONS = ("as_of", "cutoff", "since", "until", "campaign", "seed", "location")


def _open_database(spark: SparkSession, url: str, properties: Path | None) -> Database:
    return Database(
        spark, url, json.loads(properties.read_text()) if properties else {}
    )


def _read_shop(spark: SparkSession, args: argparse.Namespace) -> Shop:
    """The three tables, from a folder or a JDBC address."""
    if args.tables.startswith("jdbc:"):
        return _open_database(spark, args.tables, args.properties).read_shop()
    raise_if_load_incomplete(spark, args.tables)
    return read_shop(spark, args.tables)


def _generate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write three deliberately dirty CSV exports."""
    catalog = (
        spark.read.parquet(args.catalog)
        if args.catalog
        else generate_sample_catalog(spark)
    )
    generate.generate_exports(catalog, args.size, args.seed, args.exports)
    return generate.count_faults(spark, args.exports)


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean the exports and replace the stored tables."""
    summary = load.clean_and_load(spark, args.exports, args.tables)
    load.key_dimensions(spark, args.tables)
    return summary


def _analyze(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export the standard analyses as CSV and write the report."""
    exported = analysis.export_analyses(
        _read_shop(spark, args), args.results, args.as_of
    )
    return analysis.control_totals(exported)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load and analyze in one go, resuming after a stop."""
    return end_to_end.run_pipeline(
        spark, args.exports, args.tables, args.results, args.as_of
    )


def _charts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Shape exported results into the series behind the charts."""
    return charts.write_chart_series(spark, args.results, args.series)


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the dashboard's panels as tables."""
    return Dashboard(_read_shop(spark, args), args.as_of).save(args.panels)["snapshot"]


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read branch customer files, quarantining the lines that do not fit."""
    records = ingest_customer_lines(read_lines(spark, args.files), args.tables)
    return records.groupBy("verdict").count()


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the stored tables into a relational database."""
    raise_if_load_incomplete(spark, args.tables)
    return _open_database(spark, args.url, args.properties).load_shop(
        read_shop(spark, args.tables)
    )


def _register(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Save the stored tables in a database of Spark's catalog."""
    return save_shop(_read_shop(spark, args), args.database)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run SQL over the tables orders, customers and products."""
    return run_sql(_read_shop(spark, args), args.statement, dict(args.set))


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one of the named queries."""
    query = get_queries()[args.name]
    given = {
        name: vars(args)[name]
        for name in _QUERY_OPTIONS
        if vars(args)[name] is not None
    }
    if unused := sorted(given.keys() - inspect.signature(query).parameters.keys()):
        raise SystemExit(f"{args.name} takes no {' and no '.join(unused)}")
    raise_if_load_incomplete(spark, args.tables)
    return query(spark, args.tables, **given)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _add_query_arguments(sub: argparse.ArgumentParser) -> None:
    queries = get_queries()
    sub.add_argument("name", choices=queries, metavar="name")
    sub.add_argument(
        "--as-of", help="the day that a report describes", **_DATE_ARG_OPTIONS
    )
    sub.add_argument(
        "--cutoff",
        help="the first day that a model may not learn from",
        **_DATE_ARG_OPTIONS,
    )
    sub.add_argument(
        "--since", help="the first day that a stream reports on", **_DATE_ARG_OPTIONS
    )
    sub.add_argument(
        "--until",
        help="the last day that a stream or the feeds cover",
        **_DATE_ARG_OPTIONS,
    )
    sub.add_argument("--campaign", help="the name of the campaign to launch")
    sub.add_argument("--seed", type=int, help="what random draws start from")
    sub.add_argument(
        "--location", help="where a job keeps its tables, and resumes from"
    )
    sub.formatter_class = argparse.RawDescriptionHelpFormatter
    sub.epilog = "\n".join(
        f"{name:28} {_get_docstring_summary(query)}" for name, query in queries.items()
    )


def _build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--master", help="Spark master, if spark-submit has not set one"
    )
    shared.add_argument(
        "--properties", type=Path, help="JSON file of JDBC user, password and more"
    )
    shared.add_argument(
        "--save", metavar="PATH", help="a new path; CSV if it ends so, or Parquet"
    )
    parser = argparse.ArgumentParser(prog="tillwise", description=tillwise.__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable, *positional: str) -> argparse.ArgumentParser:
        name = action.__name__.lstrip("_")
        sub = commands.add_parser(
            name, parents=[shared], help=_get_docstring_summary(action)
        )
        sub.set_defaults(action=action)
        for argument in positional:
            sub.add_argument(argument)
        return sub

    sub = command(_generate, "exports")
    sub.add_argument(
        "--size", type=int, default=400, help="customers; each has three orders"
    )
    sub.add_argument("--seed", type=int, default=DEFAULT_SEED)
    sub.add_argument(
        "--catalog", help="Parquet table of category, shelf_no and entries"
    )
    command(_load, "exports", "tables")
    today = {"default": date.today(), "help": "default: today", **_DATE_ARG_OPTIONS}
    command(_analyze, "tables", "results").add_argument("--as-of", **today)
    command(_run, "exports", "tables", "results").add_argument("--as-of", **today)
    command(_charts, "results", "series")
    command(_dashboard, "tables", "panels").add_argument("--as-of", **today)
    command(_ingest, "files", "tables")
    command(_publish, "tables", "url")
    command(_register, "tables", "database")
    sub = command(_sql, "tables", "statement")
    sub.add_argument(
        "--set", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    _add_query_arguments(command(_query, "tables"))
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, and show or save its result."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(tillwise.__name__).setLevel(logging.INFO)
    spark = build_session(args.master)
    if args.save and files.exists(spark, args.save):
        raise SystemExit(
            f"{args.save} exists, and saving there would replace all that it holds"
        )
    result = args.action(spark, args)
    if args.save is None:
        result.show(_MAX_DISPLAY_ROWS, truncate=_MAX_COLUMN_WIDTH)
    elif args.save.endswith(".csv"):
        write_csv(result, args.save)
    else:
        write_parquet(result, args.save)
