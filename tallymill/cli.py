"""Run a job or a query from the command line."""

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from tallymill import queries
from tallymill.errors import ValidationError
from tallymill.operators.cleaning import FILL_STRATEGIES
from tallymill.operators.csv_records import validate_files
from tallymill.operators.documents import UNKNOWN_RUN
from tallymill.operators.outliers import OUTLIER_METHODS
from tallymill.plans import (
    catalog,
    summary_files,
    transaction_files,
    transactions_daily,
    users,
)
from tallymill.schemas import (
    PAYLOAD_SCHEMA,
    PLATFORMS,
    TRANSACTION_COLUMNS,
    TRANSACTION_SCHEMA,
)
from tallymill.session import build_session
from tallymill.sources import csv_files, files
from tallymill.sources.synthetic import generate_transactions
from tallymill.streaming import transactions as streams
from tallymill.streaming.cohorts import keep_retention
from tallymill.streaming.runner import Progress, read_parquet_stream

log = logging.getLogger(__name__)

STREAMING_JOBS = {
    "dedupe": streams.pass_on_once,
    "daily-summary": streams.keep_daily_summary,
    "customer-metrics": streams.keep_customer_metrics,
    "quality": streams.monitor_quality,
    "cohort-retention": keep_retention,
}


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of tables."""
    result = queries.discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        files.write_parquet(result, args.output)
    else:
        result.show(truncate=40)


def _generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a table of invented transactions."""
    rows = generate_transactions(
        spark, args.rows, datetime.now(), args.customers, seed=args.seed
    )
    files.write_parquet(rows, args.output)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load transaction CSV files with any headers into a typed table."""
    records = csv_files.scan_records(spark, args.input)
    if args.strict:
        validate_files(records, strict=True)
    transaction_files.ingest_csv(records, args.table, args.quarantine, lenient=True)


def _transactions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the daily transaction job on a Parquet table or a folder of CSV files."""
    settings = transactions_daily.Settings(
        completeness_threshold=args.completeness_threshold,
        duplicate_threshold=args.duplicate_threshold,
        outlier_method=args.outlier_method,
        fill_strategy=args.fill_strategy,
        windows=tuple(args.windows),
        min_rows=args.min_rows,
        duplicate_key=tuple(args.duplicate_key),
    )
    run = (args.output, args.run_id, args.run_time, settings, args.resume)
    if args.format == "csv":
        transactions_daily.run_on_files(spark, args.input, *run)
    else:
        transactions_daily.run(spark.read.parquet(args.input), *run)


def _summaries(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate and export a folder of summary documents."""
    summary_files.publish(
        spark, args.input, args.output, args.run_time, args.run_id, args.strict
    )


def _catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the daily catalog job on the platforms' CSV files."""
    paths = {
        platform: path for platform in PLATFORMS if (path := getattr(args, platform))
    }
    catalog.run_daily(
        spark, catalog.scan_title_files(spark, paths), args.output, lenient=True
    )


def _users(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the users of landed responses to the users table."""
    payloads = spark.read.schema(PAYLOAD_SCHEMA).format(args.format).load(args.input)
    users.run_daily(payloads, args.table, args.quarantine, args.start, args.end)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current while Parquet files of transactions land in a folder."""
    arrivals = read_parquet_stream(spark, args.inbox, TRANSACTION_SCHEMA)
    job = STREAMING_JOBS[args.job]
    job(
        arrivals, path=args.table, progress=Progress(args.progress, args.every)
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallymill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action, *positional: str) -> argparse.ArgumentParser:
        name = action.__name__.lstrip("_")
        text = action.__doc__
        sub = commands.add_parser(name, help=text, description=text)
        sub.set_defaults(action=action)
        for argument in positional:
            sub.add_argument(argument)
        return sub

    sub = command(_query)
    purposes = {
        name: query.__doc__.splitlines()[0]
        for name, query in queries.discover_queries().items()
    }
    sub.formatter_class = argparse.RawDescriptionHelpFormatter
    sub.epilog = "\n".join(f"{name}: {purpose}" for name, purpose in purposes.items())
    sub.add_argument("name", choices=purposes, metavar="name")
    sub.add_argument("data_dir")
    sub.add_argument(
        "--output", help="store all rows as Parquet instead of showing the first"
    )

    sub = command(_generate, "output")
    sub.add_argument("--rows", type=int, default=10_000)
    sub.add_argument("--customers", type=int)
    sub.add_argument("--seed", type=int, default=42)

    sub = command(_ingest, "input", "table", "quarantine")
    sub.add_argument(
        "--strict", action="store_true", help="fail on an empty or incomplete file"
    )

    sub = command(_transactions, "input", "output")
    sub.add_argument("--run-id", required=True)
    sub.add_argument("--run-time", type=datetime.fromisoformat, default=datetime.now())
    sub.add_argument(
        "--resume", action="store_true", help="keep what this run id has completed"
    )
    sub.add_argument("--completeness-threshold", type=float)
    sub.add_argument("--duplicate-threshold", type=float)
    sub.add_argument("--outlier-method", choices=OUTLIER_METHODS)
    sub.add_argument("--fill-strategy", choices=FILL_STRATEGIES)
    sub.add_argument("--windows", type=int, nargs="+")
    sub.add_argument("--min-rows", type=int)
    sub.add_argument(
        "--duplicate-key", choices=TRANSACTION_COLUMNS, nargs="+", metavar="COLUMN"
    )
    sub.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    sub.set_defaults(**vars(transactions_daily.Settings()))

    sub = command(_summaries, "input", "output")
    sub.add_argument("--run-id", default=UNKNOWN_RUN)
    sub.add_argument("--run-time", type=datetime.fromisoformat, default=datetime.now())
    sub.add_argument(
        "--strict", action="store_true", help="fail unless every file passes"
    )

    sub = command(_catalog, "output")
    for platform in PLATFORMS:
        sub.add_argument(
            f"--{platform}", metavar="PATH", help="a CSV file or a folder of them"
        )

    sub = command(_users, "input", "table", "quarantine")
    sub.add_argument("--format", choices=("parquet", "json"), default="parquet")
    sub.add_argument("--start", type=datetime.fromisoformat)
    sub.add_argument("--end", type=datetime.fromisoformat)

    sub = command(_stream)
    sub.add_argument("job", choices=STREAMING_JOBS)
    for folder in ("inbox", "table", "progress"):
        sub.add_argument(folder)
    sub.add_argument("--every", help="keep running at an interval such as '1 minute'")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if the data fails validation."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallymill").setLevel(logging.INFO)
    try:
        args.action(SparkSession.getActiveSession() or build_session(), args)
    except ValidationError as error:
        log.error("%s", error)
        return 1
    return 0
