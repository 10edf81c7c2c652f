"""Run the warehouse jobs from a command line or a scheduler. A failed job exits with an error."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from starloom.catalog import discover_queries
from starloom.functions.text import STOP_WORDS
from starloom.history.dimension import CUSTOMER, PRODUCT
from starloom.history.star import STAR_SOURCES, load_versioned_star
from starloom.plans.catch_up import DAILY_RUN_TIME, catch_up
from starloom.plans.daily import last_run, run_daily_load
from starloom.plans.database_warehouse import DatabaseWarehouse
from starloom.plans.dimensions import fill_calendar
from starloom.plans.extract import extract_pending
from starloom.plans.fact import build_order_fact
from starloom.plans.migration import migrate_fact
from starloom.plans.warehouse import Warehouse
from starloom.quality import audits
from starloom.quality.validation import CHECKED_TABLES, validate
from starloom.reviews import cleaning
from starloom.schemas import DEFAULT_MONEY_SCALE
from starloom.session import build_session
from starloom.sources.jdbc import Database
from starloom.sources.json_files import read_json_files, read_json_lines
from starloom.sources.operational import (
    ORDER_TABLES,
    OrderSources,
    read_raw,
    read_source,
    read_sources,
)
from starloom.sources.source_database import SourceDatabase
from starloom.sources.table import save
from starloom.streaming.dimensions import HistoryStream, NewCustomerStream
from starloom.streaming.fact import FactStream
from starloom.streaming.invoices import OverdueInvoiceStream
from starloom.streaming.job import Feeds
from starloom.streaming.reviews import RatingStream, ReviewCleaningStream
from starloom.streaming.sales import BookedSalesStream, ProductSalesStream

_PREVIEW_ROWS = 40

# Stream factories. Each takes the session, a reader for static source tables, and the CLI arguments.
_STREAMS = {
    "fact": lambda spark, read_static, args: FactStream(
        read_static("customers"), args.warehouse, args.legacy_lag, args.money_scale
    ),
    "new-customers": lambda spark, read_static, args: NewCustomerStream(
        spark, args.warehouse
    ),
    "customer-history": lambda spark, read_static, args: HistoryStream(
        spark, args.warehouse, CUSTOMER
    ),
    "product-history": lambda spark, read_static, args: HistoryStream(
        spark, args.warehouse, PRODUCT
    ),
    "booked-sales": lambda spark, read_static, args: BookedSalesStream(
        read_static("order_headers"), read_static("order_lines"), args.warehouse
    ),
    "product-sales": lambda spark, read_static, args: ProductSalesStream(
        read_static("products"), args.warehouse
    ),
    "overdue-invoices": lambda spark, read_static, args: OverdueInvoiceStream(
        spark, args.warehouse
    ),
    "review-cleaning": lambda spark, read_static, args: ReviewCleaningStream(
        spark, args.warehouse
    ),
    "ratings": lambda spark, read_static, args: RatingStream(spark, args.warehouse),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    args.run(build_session(), args)


def _daily_load(spark: SparkSession, args: Namespace) -> None:
    """Load both dimensions, append new orders and rebuild open ones."""
    if _is_connection_file(args.warehouse):
        warehouse = DatabaseWarehouse(
            spark, _read_connection_config(args.warehouse)[0], args.money_scale
        )
    else:
        warehouse = Warehouse(spark, args.warehouse, args.money_scale)
    sources = _read_pending_sources(spark, args, warehouse, args.run_at)
    if isinstance(warehouse, DatabaseWarehouse):
        print(warehouse.run_daily_load(sources, args.run_at, args.legacy_lag))
    else:
        print(run_daily_load(sources, warehouse, args.run_at, args.legacy_lag))


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Extract only the rows a daily run needs from the database into a source folder."""
    warehouse = Warehouse(spark, args.warehouse, args.money_scale)
    extract = extract_pending(
        _open_source_database(spark, args), warehouse, args.run_at
    )
    for name, df in zip(ORDER_TABLES, vars(extract.sources()).values()):
        df.write.parquet(f"{args.output}/{name}.parquet")
    extract.summary().groupBy("reason").count().show()


def _migrate(spark: SparkSession, args: Namespace) -> None:
    """Migrate a fact table loaded by another job, deduplicating and updating it."""
    print(
        migrate_fact(
            spark.read.parquet(args.old_fact),
            *_open_sources_and_warehouse(spark, args),
            args.legacy_lag,
        )
    )


def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Backfill all missed daily runs of a date range in one pass, and log them."""
    warehouse = Warehouse(spark, args.warehouse, args.money_scale)
    sources = _read_pending_sources(
        spark, args, warehouse, datetime.combine(args.last, DAILY_RUN_TIME)
    )
    run_log = catch_up(
        sources, warehouse, args.first, args.last, legacy_lag=args.legacy_lag
    )
    run_log.orderBy("run_date", ascending=False).show(_PREVIEW_ROWS)


def _snapshot(spark: SparkSession, args: Namespace) -> None:
    """Save a snapshot of the fact table as of a past business day."""
    sources, warehouse = _open_sources_and_warehouse(spark, args)
    snapshot = warehouse.take_snapshot(sources, args.day, args.legacy_lag)
    print(f"{snapshot.count()} rows as of {args.day}")


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Rebuild frozen orders that changed; backfill late-arriving customers and calendar days."""
    sources, warehouse = _open_star_as_of_last_run(spark, args)
    rows_rebuilt = audits.repair_drift(warehouse.fact, sources, args.legacy_lag)
    rows_backfilled = warehouse.fact.repair_customers(
        sources.orders, warehouse.dim_customer.read()
    )
    days_added = fill_calendar(
        warehouse.dim_date, sources.orders, sources.invoices, sources.payments
    )
    print(
        f"{rows_rebuilt} fact rows rebuilt, {rows_backfilled} given their customer, {days_added} calendar days added"
    )


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Check the fact table for drift, orphaned keys and overcounting, and save the findings."""
    sources, warehouse = _open_star_as_of_last_run(spark, args)
    fact = warehouse.fact.read()
    dimensions = (warehouse.dim_date, warehouse.dim_customer)
    findings = {
        "drifted_orders": audits.drifted_orders(fact, build_order_fact(sources)),
        "key_coverage": audits.key_coverage(
            fact, *(table.read() for table in dimensions)
        ),
        "monthly_totals": audits.reconcile_totals(
            fact, sources.orders, sources.lines, args.money_scale
        ),
    }
    for name, df in findings.items():
        print(name)
        save(df, f"{args.warehouse}/audit_{name}").show(_PREVIEW_ROWS)


def _versioned_star(spark: SparkSession, args: Namespace) -> None:
    """Load the versioned customer and product dimensions and the sales fact."""
    fact = load_versioned_star(
        *read_sources(spark, args.sources, *STAR_SOURCES), args.warehouse
    )
    print(f"{fact.count()} rows in fact_sales")


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Count and quarantine the source rows that fail a validation rule."""
    tables = {name: read_raw(spark, args.sources, name) for name in CHECKED_TABLES}
    validate(tables, args.warehouse).orderBy("table_name", "rule_name").show(
        _PREVIEW_ROWS
    )


def _clean_reviews(spark: SparkSession, args: Namespace) -> None:
    """Load JSON review exports into a clean table and a quarantine table."""
    options = {"stop_words": args.stop_words}
    if args.schema:
        options["schema"] = StructType.fromDDL(args.schema)
    if args.lines:
        result = cleaning.load_lines(
            read_json_lines(spark, args.path), args.warehouse, **options
        )
    else:
        result = cleaning.load_files(
            read_json_files(spark, args.path), args.warehouse, **options
        )
    print(
        f"{result.reviews.count()} reviews stored, {result.quarantine.count()} quarantined"
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job."""

    def read_static(name: str):
        if args.sources is None:
            raise SystemExit(
                f"the {args.job} stream needs --sources for its table {name}"
            )
        return read_source(spark, args.sources, name)

    if args.close_out and (args.job != "overdue-invoices" or args.every):
        raise SystemExit("--close-out ends a single run of the overdue-invoices stream")
    job = _STREAMS[args.job](spark, read_static, args)
    feeds = Feeds(spark, args.feeds, args.max_batch_bytes)
    job.start(feeds, args.checkpoint, args.every).awaitTermination()
    if args.close_out:
        print(f"{job.close_out()} more invoices are overdue")


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query, and preview the result or write it to Parquet."""
    df = discover_queries()[args.name](spark, args.sources)
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(_PREVIEW_ROWS)


def _open_sources_and_warehouse(
    spark: SparkSession, args: Namespace
) -> tuple[OrderSources, Warehouse]:
    return _read_order_sources(spark, args), Warehouse(
        spark, args.warehouse, args.money_scale
    )


def _open_star_as_of_last_run(
    spark: SparkSession, args: Namespace
) -> tuple[OrderSources, Warehouse]:
    """Return the sources as of the last run, along with the warehouse."""
    sources, warehouse = _open_sources_and_warehouse(spark, args)
    run_at = last_run(warehouse)
    if run_at is None:
        raise SystemExit(f"nothing has been loaded into {args.warehouse} yet")
    return sources.entered_by(run_at), warehouse


def _read_order_sources(spark: SparkSession, args: Namespace) -> OrderSources:
    if _is_connection_file(args.sources):
        return _open_source_database(spark, args).extract_all()
    return OrderSources.from_parquet(spark, args.sources, args.money_scale)


def _read_pending_sources(
    spark: SparkSession,
    args: Namespace,
    warehouse: Warehouse | DatabaseWarehouse,
    run_at: datetime,
) -> OrderSources:
    """Read the order sources. From a database, fetch only the rows needed for a run at `run_at`."""
    if _is_connection_file(args.sources):
        return extract_pending(
            _open_source_database(spark, args), warehouse, run_at
        ).sources()
    return _read_order_sources(spark, args)


def _open_source_database(spark: SparkSession, args: Namespace) -> SourceDatabase:
    return SourceDatabase(
        spark, *_read_connection_config(args.sources), args.money_scale
    )


def _is_connection_file(location: str) -> bool:
    return location.endswith(".json")


def _read_connection_config(path: str) -> tuple[Database, dict[str, str]]:
    """Read `Database` settings and any `queries`. A file keeps passwords off the command line."""
    settings = json.loads(Path(path).read_text(encoding="utf-8"))
    queries = settings.pop("queries", {})
    return Database(**settings), queries


def _folder(location: str) -> str:
    if _is_connection_file(location):
        raise ArgumentTypeError("this job takes a folder here, not a database")
    return location


def _build_option_parser(flag: str, **kwargs) -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(flag, **kwargs)
    return parser


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    sources_help = "folder of <table>.parquet exports"
    warehouse_help = "folder of the stored tables"
    db_help = ", or the .json connection file of a database"
    sources = _build_option_parser(
        "--sources", required=True, type=_folder, help=sources_help
    )
    sources_or_db = _build_option_parser(
        "--sources", required=True, help=sources_help + db_help
    )
    warehouse = _build_option_parser(
        "--warehouse", required=True, type=_folder, help=warehouse_help
    )
    warehouse_or_db = _build_option_parser(
        "--warehouse", required=True, help=warehouse_help + db_help
    )
    lag = _build_option_parser(
        "--legacy-lag", action="store_true", help="repeat the first lag as the second"
    )
    scale = _build_option_parser(
        "--money-scale",
        type=int,
        default=DEFAULT_MONEY_SCALE,
        help="decimals of prices and amounts",
    )
    run_at = _build_option_parser(
        "--run-at",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="wall-clock time of the source system; now by default",
    )

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command(
        "daily-load", _daily_load, sources_or_db, warehouse_or_db, run_at, lag, scale
    )

    job = add_command("extract", _extract, warehouse, run_at, scale)
    job.add_argument(
        "--sources", required=True, help="the .json connection file of the database"
    )
    job.add_argument(
        "--output", required=True, help="new folder for the extracted tables"
    )

    job = add_command("migrate", _migrate, sources_or_db, warehouse, lag, scale)
    job.add_argument(
        "--old-fact", required=True, help="Parquet export of the fact to take over"
    )

    job = add_command("catch-up", _catch_up, sources_or_db, warehouse, lag, scale)
    job.add_argument(
        "--first", type=date.fromisoformat, required=True, help="first run date"
    )
    job.add_argument(
        "--last", type=date.fromisoformat, required=True, help="last run date"
    )

    job = add_command("snapshot", _snapshot, sources_or_db, warehouse, lag, scale)
    job.add_argument("--day", type=date.fromisoformat, required=True)

    add_command("repair", _repair, sources_or_db, warehouse, lag, scale)
    add_command("audit", _audit, sources_or_db, warehouse, scale)
    add_command("versioned-star", _versioned_star, sources, warehouse)
    add_command("validate", _validate, sources, warehouse)

    job = add_command("clean-reviews", _clean_reviews, warehouse)
    job.add_argument("path", help="file, folder or glob of JSON exports")
    job.add_argument("--lines", action="store_true", help="the files are JSON Lines")
    job.add_argument("--schema", help="fields to keep, as in 'id bigint, text string'")
    job.add_argument("--stop-words", nargs="*", default=STOP_WORDS)

    job = add_command("stream", _stream, warehouse, lag, scale)
    job.add_argument("job", choices=_STREAMS)
    job.add_argument(
        "--feeds", required=True, help="folder with one folder of files per table"
    )
    job.add_argument(
        "--checkpoint", required=True, help="this job's own checkpoint folder"
    )
    job.add_argument(
        "--sources", help="folder of the tables that the job takes as fixed"
    )
    job.add_argument(
        "--every", help="keep running, with a batch every '5 minutes' or the like"
    )
    job.add_argument(
        "--max-batch-bytes", type=int, help="the most that a batch takes from a feed"
    )
    job.add_argument(
        "--close-out",
        action="store_true",
        help="the payment feed is complete: also report what fell due since its last row",
    )

    job = add_command("query", _query, sources)
    job.add_argument(
        "name", choices=discover_queries(), metavar="name", help="%(choices)s"
    )
    job.add_argument("--output", help="new folder to write the result to, as Parquet")
    return parser
