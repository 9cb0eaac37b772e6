"""Command-line interface. See ``python -m screenmart --help``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from screenmart.plans.analyses import ANALYSES, AnalysisContext
from screenmart.plans.audit import CHECKS, audit
from screenmart.plans.bronze import read_exports
from screenmart.plans.gold import export_wide
from screenmart.plans.incremental import current_screenings, update_from_files
from screenmart.plans.managed import describe_managed, publish_managed
from screenmart.plans.refresh import REPORTS, STAGES, refresh, table_counts
from screenmart.plans.research import export_anonymous
from screenmart.plans.submissions import merge_messages
from screenmart.plans.uploads import ingest_uploads
from screenmart.session import build_session, tune_shuffle_partitions
from screenmart.sources.csv_files import read_lines
from screenmart.sources.folders import Folder
from screenmart.sources.inputs import input_schema, read_input, stream_input
from screenmart.sources.warehouse import Warehouse
from screenmart.streaming import layers, monitors

UPDATES = {
    "files": (update_from_files, "screening_raw"),
    "submissions": (merge_messages, "submissions"),
}
LAYER_STREAMS = {"silver": layers.start_silver, "gold": layers.start_gold}
MONITOR_STREAMS = {
    "daily-rates": monitors.start_daily_rates,
    "current-rates": monitors.start_current_rates,
    "quality-alerts": monitors.start_quality_alerts,
}
_MAX_DISPLAY_ROWS = 200


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.target, args.prefix, args.format)


def _write_or_show(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=40)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild Bronze, Silver and Gold from CSV exports, and report on them."""
    warehouse = _create_warehouse(spark, args)
    refresh(warehouse, args.input, args.at, args.stages, args.reproducible)
    _write_or_show(table_counts(warehouse))
    if "reports" in args.stages:
        reports = warehouse.open(REPORTS)
        for report in map(reports.read, sorted(reports.tables)):
            _write_or_show(report.orderBy(report.columns))


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the three layers as tables that the catalog manages, from CSV exports or Bronze rows in Parquet."""
    if args.parquet:
        bronze_df = spark.read.schema(input_schema("screening_raw")).parquet(args.input)
    else:
        bronze_df = read_exports(spark, args.input, args.at)
    publish_managed(bronze_df, args.target, args.prefix, args.format, args.at)
    _write_or_show(describe_managed(spark, args.prefix))


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the detailed quality checks on the stored Bronze and Silver tables, and keep their findings."""
    _write_or_show(
        audit(_create_warehouse(spark, args), args.checks).orderBy(
            "check_name", "layer", "item"
        ),
        args.output,
    )


def _analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a question, statistic or model on the stored layers."""
    _write_or_show(
        ANALYSES[args.name](
            AnalysisContext(_create_warehouse(spark, args), args.cutoff, args.data)
        ),
        args.output,
    )


def _anonymise(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the stored screenings so that no demographic profile is rare, and print the folder."""
    warehouse = _create_warehouse(spark, args)
    countries_df = read_input(spark, args.data, "countries")
    print(
        export_anonymous(
            warehouse, current_screenings(warehouse), countries_df, args.k
        ).folder
    )


def _load_uploads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load clinic uploads with differing headers, and quarantine their bad lines."""
    ingest_uploads(
        _create_warehouse(spark, args), read_lines(spark, args.input), args.at
    )


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge new Parquet rows: whole loads of screenings into Silver and Gold, or messages from the app."""
    merge_fn, table_name = UPDATES[args.job]
    merge_fn(
        _create_warehouse(spark, args),
        spark.read.schema(input_schema(table_name)).parquet(args.input),
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Feed a layer or a live figure from arriving files."""
    warehouse = _create_warehouse(spark, args)
    options = {"maxBytesPerTrigger": args.batch_bytes}
    if args.job in LAYER_STREAMS and not args.input:
        query = LAYER_STREAMS[args.job](
            warehouse, layers.follow_bronze(warehouse, **options), args.every
        )
    elif not args.input:
        raise SystemExit(f"The {args.job} stream needs --input")
    elif args.job == "bronze":
        query = layers.start_bronze(warehouse, args.input, args.every, **options)
    else:
        table_name = "screening_raw" if args.job in LAYER_STREAMS else "submissions"
        stream_df = stream_input(spark, args.input, table_name, **options)
        query = (LAYER_STREAMS | MONITOR_STREAMS)[args.job](
            warehouse, stream_df, args.every
        )
    query.awaitTermination()


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL over the tables of one layer."""
    _write_or_show(
        _create_warehouse(spark, args).sql(args.statement, args.layer), args.output
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the star as one wide table, and print its folder."""
    print(
        export_wide(
            _create_warehouse(spark, args),
            Warehouse(spark, args.to, args.prefix) if args.to else None,
        )
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the many small folders that a stream has appended to a group of tables."""
    _create_warehouse(spark, args).compact(args.group)


def _list_stale_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the folders that no current table uses."""
    for folder in _create_warehouse(spark, args).stale_folders():
        print(folder)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of screenmart.queries on a folder of input tables."""
    module_name, _, function_name = args.name.partition(".")
    _write_or_show(
        getattr(import_module(f"screenmart.queries.{module_name}"), function_name)(
            spark, args.data
        ),
        args.output,
    )


def _build_parser() -> argparse.ArgumentParser:
    warehouse_options = argparse.ArgumentParser(add_help=False)
    warehouse_options.add_argument(
        "--target", required=True, help="the warehouse's root folder"
    )
    warehouse_options.add_argument(
        "--prefix", default="", help="goes before each layer's name in the catalog"
    )
    warehouse_options.add_argument(
        "--format", default="parquet", help="the tables' storage format, such as orc"
    )
    ingest_options = argparse.ArgumentParser(add_help=False)
    ingest_options.add_argument(
        "--input", required=True, help="the folder of headed CSV files"
    )
    ingest_options.add_argument(
        "--at",
        type=datetime.fromisoformat,
        help="the run's time, in UTC unless it has a zone; by default the present, or that of the refresh to resume",
    )
    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument(
        "--output",
        help="a new folder for the whole result; without it, the first rows are shown",
    )

    parser = argparse.ArgumentParser(
        prog="screenmart", description="Screening questionnaires on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    refresh_parser = add_command("refresh", _refresh, ingest_options, warehouse_options)
    refresh_parser.add_argument(
        "--stages", nargs="+", choices=STAGES, default=STAGES, help="run only these"
    )
    refresh_parser.add_argument(
        "--reproducible",
        action="store_true",
        help="number the screenings the same every time",
    )
    publish_parser = add_command("publish", _publish, ingest_options, warehouse_options)
    publish_parser.add_argument(
        "--parquet", action="store_true", help="the input is Bronze rows in Parquet"
    )
    audit_parser = add_command("audit", _audit, warehouse_options, output_options)
    audit_parser.add_argument(
        "--checks",
        nargs="+",
        choices=CHECKS,
        default=list(CHECKS),
        help="run only these",
    )
    analyse_parser = add_command("analyse", _analyse, warehouse_options, output_options)
    analyse_parser.add_argument("name", choices=ANALYSES)
    analyse_parser.add_argument(
        "--data", help="the folder with the countries, census margins and assessments"
    )
    analyse_parser.add_argument(
        "--cutoff",
        type=datetime.fromisoformat,
        default=datetime.now(timezone.utc),
        help="models learn from the rows before this time and score the rest; waits are observed until then",
    )
    anonymise_parser = add_command("anonymise", _anonymise, warehouse_options)
    anonymise_parser.add_argument(
        "--data", required=True, help="the folder with the countries table"
    )
    anonymise_parser.add_argument(
        "-k", type=int, default=10, help="the fewest rows that a profile may have"
    )
    add_command("uploads", _load_uploads, ingest_options, warehouse_options)
    update_parser = add_command("update", _update, warehouse_options)
    update_parser.add_argument("job", choices=UPDATES)
    update_parser.add_argument(
        "--input", required=True, help="the Parquet file or folder with this run's rows"
    )
    stream_parser = add_command("stream", _stream, warehouse_options)
    stream_parser.add_argument(
        "job", choices=["bronze", *LAYER_STREAMS, *MONITOR_STREAMS]
    )
    stream_parser.add_argument(
        "--input",
        help="the folder to watch; silver and gold otherwise follow the bronze stream",
    )
    stream_parser.add_argument(
        "--every", help='keep running, with a batch this often, such as "1 minute"'
    )
    stream_parser.add_argument(
        "--batch-bytes",
        type=int,
        default=2**36,
        help="the most input to take in one batch",
    )
    sql_parser = add_command("sql", _sql, warehouse_options, output_options)
    sql_parser.add_argument("statement")
    sql_parser.add_argument("--layer", default="gold")
    add_command("export", _export, warehouse_options).add_argument(
        "--to", help="a root folder other than the warehouse's"
    )
    add_command("compact", _compact, warehouse_options).add_argument(
        "group", help="such as gold.star"
    )
    add_command("stale", _list_stale_folders, warehouse_options)
    query_parser = add_command("query", _query, output_options)
    query_parser.add_argument(
        "name", help="module and function, such as questions.top_countries"
    )
    query_parser.add_argument(
        "--data", required=True, help="the folder of input tables"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a SparkSession if none is provided."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("screenmart").setLevel(logging.INFO)
    if spark is None:
        spark, options = build_session(), vars(args)
        tune_shuffle_partitions(
            spark,
            Folder(
                spark, options.get("input") or options.get("target") or args.data
            ).size(),
        )
    args.run(spark, args)
