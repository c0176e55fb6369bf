"""Build, test and query a warehouse of georeferenced events."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from geoevents.catalog import get_all_queries
from geoevents.dashboard.refresh import compute_frame_sizes, refresh_dashboard
from geoevents.operators.scratch import materialize
from geoevents.quality.declared import run_tests
from geoevents.session import build_session
from geoevents.sources.json_files import read_json_lines
from geoevents.sources.store import Snapshot, Store
from geoevents.warehouse.analyst_sql import NotReadOnly, run_sql
from geoevents.warehouse.build import build_warehouse, run_warehouse_pipeline
from geoevents.warehouse.loading import NoValidReleaseError
from geoevents.warehouse.staging import with_staging
from geoevents.warehouse.summaries import count_table_rows


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("geoevents").setLevel(logging.INFO)
    try:
        return options.command(options)
    except (
        AnalysisException,
        FileNotFoundError,
        NoValidReleaseError,
        NotReadOnly,
    ) as error:
        logging.error("%s", error)
        return 2


def _cmd_run(options: argparse.Namespace) -> int:
    """Load the input and build the whole warehouse from it."""
    spark = build_session()
    if options.input_format == "json":
        warehouse = run_warehouse_pipeline(spark, options.input, options.warehouse)
    else:
        read_input = (
            partial(read_json_lines, spark)
            if options.input_format == "jsonl"
            else spark.read.parquet
        )
        warehouse = build_warehouse(
            Store(spark, options.warehouse), read_input(options.input)
        )
    return _output_result(count_table_rows(with_staging(warehouse)), options)


def _cmd_test(options: argparse.Namespace) -> int:
    """Run the declared data tests. The exit status is 1 if any of them fails."""
    report_df = materialize(
        run_tests(with_staging(_load_published_snapshot(options.warehouse)))
    )
    _output_result(report_df, options)
    return 0 if report_df.filter("not passed").isEmpty() else 1


def _cmd_dashboard(options: argparse.Namespace) -> int:
    """Refresh the dashboard's precomputed frames."""
    warehouse = _load_published_snapshot(options.warehouse)
    return _output_result(
        compute_frame_sizes(
            refresh_dashboard(warehouse, Store(warehouse.spark, options.frames))
        ),
        options,
    )


def _cmd_sql(options: argparse.Namespace) -> int:
    """Run a read-only SQL statement against the warehouse tables."""
    return _output_result(
        run_sql(_load_published_snapshot(options.warehouse), options.statement), options
    )


def _cmd_query(options: argparse.Namespace) -> int:
    """Run a built-in query over a directory of input tables."""
    return _output_result(
        get_all_queries()[options.query](build_session(), options.tables), options
    )


def _cmd_list(options: argparse.Namespace) -> int:
    """List the built-in queries and their descriptions."""
    for name, query in get_all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    return 0


def _load_published_snapshot(warehouse_dir: str) -> Snapshot:
    warehouse = Store(build_session(), warehouse_dir).snapshot()
    if not warehouse.version:
        raise FileNotFoundError(f"no warehouse has been published in {warehouse_dir}")
    return warehouse


def _output_result(df: DataFrame, options: argparse.Namespace) -> int:
    if options.output:
        df.write.save(options.output, format=options.format, header=True)
    else:
        df.show(options.rows, truncate=60)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="geoevents", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )
    output_parser.add_argument(
        "--format", default="parquet", choices=["parquet", "orc", "json", "csv"]
    )
    output_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    warehouse_parser = argparse.ArgumentParser(add_help=False, parents=[output_parser])
    warehouse_parser.add_argument("warehouse", help="the warehouse's folder")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    run_parser = add_command("run", _cmd_run, output_parser)
    run_parser.add_argument(
        "input",
        help="a file or a folder; of release_no=<n> folders, the newest sound one is loaded",
    )
    run_parser.add_argument("warehouse", help="the warehouse's folder")
    run_parser.add_argument(
        "--input-format", default="json", choices=["json", "jsonl", "parquet"]
    )
    add_command("test", _cmd_test, warehouse_parser)
    add_command("dashboard", _cmd_dashboard, warehouse_parser).add_argument(
        "frames", help="the folder for the frames"
    )
    add_command("sql", _cmd_sql, warehouse_parser).add_argument(
        "statement", help="the SQL text"
    )
    query_parser = add_command("query", _cmd_query, output_parser)
    query_parser.add_argument(
        "query",
        choices=get_all_queries(),
        metavar="query",
        help="one of the names that 'list' gives",
    )
    query_parser.add_argument("tables", help="the folder of the input tables")
    add_command("list", _cmd_list)
    return parser
