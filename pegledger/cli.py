"""CLI entry point: `python -m pegledger <command>`, or `spark-submit pegledger/__main__.py`."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from pegledger import catalog
from pegledger.clock import now
from pegledger.functions.dates import utc
from pegledger.plans.checks import ChecksFailedError, require_checks_passed, run_checks
from pegledger.plans.drift import audit_drift
from pegledger.plans.models import MODELS, get_declared_checks, select_models
from pegledger.plans.run import RefreshOptions
from pegledger.plans.runner import RunFailedError, compute_control_totals, run_models
from pegledger.plans.warehouse import Warehouse
from pegledger.session import THREADS, build_session
from pegledger.sources import Sources
from pegledger.sources.loader import monthly_inventory, store_by_month
from pegledger.sources.reader import SchemaMismatchError
from pegledger.storage.compaction import ROWS_PER_FILE, compact
from pegledger.streaming.runtime import Streams, run_available_now

_MAX_DISPLAY_ROWS = 20

Command = Callable[[SparkSession, argparse.Namespace], None]


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build or refresh models."""
    sources = _build_sources(spark, args)
    if args.point_in_time:
        sources = sources.as_of(args.run_time or now(spark))
    refresh = RefreshOptions(
        full=args.full_refresh,
        lookback_days=args.lookback_days,
        reopen_days=args.reopen_days,
        new_rows_only=args.new_rows_only,
    )
    warehouse = _build_warehouse(spark, args)
    models = select_models(args.select, args.with_upstream)
    run_models(
        sources, warehouse, models, args.run_time, refresh, args.resume, args.threads
    )
    _show(compute_control_totals(warehouse, models))


def check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the declared checks on stored models."""
    results = run_checks(
        _build_warehouse(spark, args), get_declared_checks(select_models(args.select))
    )
    for result in results:
        print("passed" if result.passed else "FAILED", result)
        if result.violations:
            _show(result.violating_rows)
    require_checks_passed(results)


def drift(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compare production with a development target, and store the differences as model_drift."""
    dev_warehouse = _build_warehouse(spark, args)
    prod_warehouse = replace(dev_warehouse, production=True, suffix="")
    drift_table = dev_warehouse.table("model_drift")
    _show(
        audit_drift(
            prod_warehouse, dev_warehouse, select_models(args.select), drift_table
        )
    )


def show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the first rows of a stored table."""
    _show(_build_warehouse(spark, args).read(args.table))


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the raw tables by month."""
    _show(monthly_inventory(store_by_month(_build_sources(spark, args), args.into)))


def analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run an analysis and store its result under its name, any details as NAME_details."""
    job = catalog.ANALYSES[args.analysis]
    warehouse = _build_warehouse(spark, args)
    table = warehouse.table(args.analysis)
    details = warehouse.table(f"{args.analysis}_details")
    options = (
        {"target": details.location} if "target" in signature(job).parameters else {}
    )
    table.replace(job(spark, args.sources, **options))
    _show(table.read())


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current from files that arrive in a landing folder."""
    batch_sources = _build_sources(spark, args)
    max_files = args.max_files_per_batch
    streams = Streams(
        spark, args.landing, complete=batch_sources, max_files_per_batch=max_files
    )
    writer = catalog.STREAMS[args.job](streams, _build_warehouse(spark, args))
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(writer)


def compact_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite a table's fragmented partitions as fewer files."""
    compacted_partitions = compact(
        _build_warehouse(spark, args).table(args.table), args.rows_per_file
    )
    print(f"Compacted {len(compacted_partitions)} partitions")


def list_unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that a table no longer needs. Nothing is removed."""
    table = _build_warehouse(spark, args).table(args.table)
    for folder in table.unused_folders(timedelta(days=args.retention_days)):
        print(folder)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    source_parser = argparse.ArgumentParser(add_help=False)
    source_parser.add_argument(
        "--sources", required=True, help="location of the raw tables"
    )
    override_parser = argparse.ArgumentParser(add_help=False, parents=[source_parser])
    override_parser.add_argument(
        "--source",
        action="append",
        default=[],
        metavar="NAME=PATH",
        help="read one raw table from another path, or from catalog:DATABASE.TABLE",
    )
    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="location of the stored tables"
    )
    warehouse_parser.add_argument("--target", choices=("dev", "prod"), default="dev")
    warehouse_parser.add_argument(
        "--suffix", default="", help="names a development target of its own"
    )
    warehouse_parser.add_argument(
        "--database", help="also publish the models in this catalog database"
    )
    select_parser = argparse.ArgumentParser(add_help=False)
    select_parser.add_argument("--select", nargs="+", choices=MODELS, metavar="MODEL")

    parser = argparse.ArgumentParser(
        prog="pegledger", description="Stablecoin ledger analytics"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Command, *parents: argparse.ArgumentParser
    ) -> Callable:
        subparser = subparsers.add_parser(name, parents=parents, help=action.__doc__)
        subparser.set_defaults(action=action)
        return subparser.add_argument

    add_argument = add_command(
        "run", run, override_parser, warehouse_parser, select_parser
    )
    add_argument(
        "--with-upstream",
        action="store_true",
        help="also run what the selected models read",
    )
    add_argument(
        "--run-time",
        type=utc,
        help="UTC; by default now, and the view follows the clock",
    )
    add_argument(
        "--point-in-time",
        action="store_true",
        help="see only rows ingested by the run time",
    )
    add_argument(
        "--full-refresh", action="store_true", help="rebuild incremental models"
    )
    add_argument(
        "--new-rows-only",
        action="store_true",
        help="update reports instead of rebuilding",
    )
    add_argument("--lookback-days", type=int, default=RefreshOptions.lookback_days)
    add_argument("--reopen-days", type=int, default=RefreshOptions.reopen_days)
    add_argument(
        "--resume",
        action="store_true",
        help="skip models already written for the run time",
    )
    add_argument("--threads", type=int, default=THREADS)

    add_command("check", check, warehouse_parser, select_parser)
    add_command("drift", drift, warehouse_parser, select_parser)
    add_command("show", show, warehouse_parser)("table")
    add_command("load", load, override_parser)(
        "--into", required=True, help="location of the copy"
    )
    add_command("analyse", analyse, source_parser, warehouse_parser)(
        "analysis", choices=catalog.ANALYSES
    )

    add_argument = add_command("stream", stream, override_parser, warehouse_parser)
    add_argument("job", choices=catalog.STREAMS)
    add_argument(
        "--landing",
        required=True,
        help="holds one folder of arriving files per raw table",
    )
    add_argument("--every", help="keep running at this interval, such as '1 minute'")
    add_argument("--max-files-per-batch", type=int)

    add_argument = add_command("compact", compact_files, warehouse_parser)
    add_argument("table")
    add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)

    add_argument = add_command("unused", list_unused, warehouse_parser)
    add_argument("table")
    add_argument("--retention-days", type=float, default=7)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 if a model, check or schema validation fails."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("pegledger").setLevel(logging.INFO)
    try:
        args.action(build_session(), args)
    except (RunFailedError, ChecksFailedError, SchemaMismatchError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _build_sources(spark: SparkSession, args: argparse.Namespace) -> Sources:
    return Sources(
        spark, args.sources, dict(pair.split("=", 1) for pair in args.source)
    )


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(
        spark, args.warehouse, args.target == "prod", args.suffix, args.database
    )


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)
