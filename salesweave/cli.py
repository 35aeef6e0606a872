"""Command-line interface for running pipeline stages and jobs, and printing reports."""

import argparse
import sys
from collections.abc import Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import SparkSession

from salesweave import jobs
from salesweave.errors import (
    SPARK_ERRORS,
    IntegrityError,
    ParameterError,
    SalesweaveError,
    summarize_error,
)
from salesweave.plans.gold.build import build_gold, describe_gold
from salesweave.plans.incremental.catch_up import catch_up
from salesweave.plans.incremental.compaction import compact_silver
from salesweave.plans.incremental.silver_merge import read_merge_log
from salesweave.plans.refresh import (
    STAGES,
    describe_warehouse,
    load_everything,
    refresh,
)
from salesweave.plans.reports.health import check_warehouse
from salesweave.plans.reports.publish import publish
from salesweave.plans.reports.reports import REPORT_NAMES, report
from salesweave.plans.silver.consolidate import consolidate
from salesweave.plans.silver.export import SILVER_EXPORT, export_silver
from salesweave.plans.silver.from_files import consolidate_exports, load_exports
from salesweave.plans.silver.report import REPORT_TABLE
from salesweave.session import build_session
from salesweave.sources.lake import Lake
from salesweave.sources.warehouse import DEFAULT_DATABASE, Warehouse

_REPORT_OPTIONS = {
    "monthly-revenue": {"month": (str, "show only this month, written as YYYY-MM")},
    "top-products": {
        "limit": (int, "how many products to show; 15 by default"),
        "category": (str, "show only this category's products"),
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Query and input errors print a one-line message."""
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except (SalesweaveError, *SPARK_ERRORS) as error:
        print(f"error: {summarize_error(error)}", file=sys.stderr)
        return 1
    return 0


def _refresh(options: argparse.Namespace) -> None:
    lake = _get_lake(options)
    run_id = options.run_id or uuid4().hex
    warehouse = Warehouse.of(lake, options.database)
    print(f"run {run_id}")
    loader = load_everything if options.data else load_exports
    load_inputs = partial(loader, options.data or options.exports, lake)
    refresh(load_inputs, lake, warehouse, run_id, options.stop_after)
    if options.stop_after in (None, STAGES[-1]):
        describe_warehouse(warehouse).show(truncate=False)
        _print_current_release(warehouse)


def _consolidate(options: argparse.Namespace) -> None:
    lake = _get_lake(options)
    if options.data:
        consolidate(load_everything(options.data, lake), lake)
    else:
        consolidate_exports(options.exports, lake)
    lake.read(REPORT_TABLE).show(truncate=False)


def _aggregate(options: argparse.Namespace) -> None:
    describe_gold(build_gold(_get_lake(options))).show(truncate=False)


def _publish(options: argparse.Namespace) -> None:
    warehouse = _get_warehouse(options)
    publish(_get_lake(options), warehouse).show(truncate=False)
    _print_current_release(warehouse)


def _catch_up(options: argparse.Namespace) -> None:
    lake = _get_lake(options)
    warehouse = _get_warehouse(options)
    if catch_up(options.data, lake, warehouse):
        print("the latest rejected files:")
        read_merge_log(lake).rejected_files.orderBy("landed_at", ascending=False).show(
            truncate=False
        )
    else:
        print("nothing is new")
    _print_current_release(warehouse)


def _roll_back(options: argparse.Namespace) -> None:
    warehouse = _get_warehouse(options)
    warehouse.roll_back()
    _print_current_release(warehouse)


def _check(options: argparse.Namespace) -> None:
    checks_df = check_warehouse(_get_warehouse(options))
    checks_df.show(truncate=False)
    if failed_count := checks_df.filter("status != 'ok'").count():
        raise IntegrityError(f"{failed_count} of the reports cannot be served")


def _compact(options: argparse.Namespace) -> None:
    stats_df = compact_silver(_get_lake(options), options.target_mib * 1024**2)
    stats_df.orderBy("files_before", ascending=False).show(truncate=False)


def _export(options: argparse.Namespace) -> None:
    lake = _get_lake(options)
    export_silver(lake)
    print(lake.path(SILVER_EXPORT))


def _report(options: argparse.Namespace) -> None:
    values = {
        name: getattr(options, name) for name in _REPORT_OPTIONS.get(options.report, ())
    }
    report_kwargs = {name: value for name, value in values.items() if value is not None}
    report_df = report(_get_warehouse(options), options.report, **report_kwargs)
    if report_df.isEmpty():
        hint = "; a month is written as YYYY-MM" if "month" in report_kwargs else ""
        print(f"this report has no rows{hint}")
    else:
        report_df.show(options.rows, truncate=False)


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in jobs.all_jobs().items():
        params = [
            f"[{key}={value}]"
            for key, value in jobs.get_default_parameters(job).items()
        ]
        print(name, *params)
        print(f"    {jobs.get_description(job)}")


def _run_job(options: argparse.Namespace) -> None:
    job = jobs.find_job(options.job)
    raw_params = {
        name: value for name, _, value in (arg.partition("=") for arg in options.set)
    }
    params = jobs.parse_parameters(job, raw_params)
    if jobs.accepts_lake_dir(job):
        params["lake_dir"] = options.lake
    result_df = job(_get_spark_session(options), options.data, **params)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=False)


def _get_spark_session(options: argparse.Namespace) -> SparkSession:
    """Return a SparkSession with non-fatal logging suppressed unless ``--verbose`` is set."""
    spark = build_session()
    if not options.verbose:
        spark.sparkContext.setLogLevel("FATAL")
    return spark


def _get_lake(options: argparse.Namespace) -> Lake:
    if not options.lake:
        raise ParameterError(
            "this command needs --lake, the folder of the stored tables"
        )
    return Lake(_get_spark_session(options), options.lake)


def _get_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse.of(_get_lake(options), options.database)


def _print_current_release(warehouse: Warehouse) -> None:
    print(
        f"the warehouse {warehouse.database} serves release {warehouse.served().number}"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="salesweave", description="Consolidate sales feeds and report on them."
    )
    parser.add_argument("--lake", help="the folder of the stored tables")
    parser.add_argument(
        "--database", help=f"the warehouse's name; {DEFAULT_DATABASE} by default"
    )
    parser.add_argument("--verbose", action="store_true", help="show Spark's own log")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler, help_text: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.set_defaults(command=handler)
        return subparser

    refresh_cmd = add_command("refresh", _refresh, "consolidate, aggregate and publish")
    refresh_cmd.add_argument(
        "--run-id", help="the id of a stopped run, to go on with it"
    )
    refresh_cmd.add_argument("--stop-after", choices=STAGES)
    consolidate_cmd = add_command(
        "consolidate", _consolidate, "build the silver table and its report"
    )
    for cmd in (refresh_cmd, consolidate_cmd):
        source_group = cmd.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--data", help="a folder of raw Parquet tables")
        source_group.add_argument(
            "--exports",
            nargs="+",
            metavar="PATH",
            help="Company A's CSV, then Company B's JSON",
        )
    add_command(
        "aggregate", _aggregate, "build the gold tables from the stored silver table"
    )
    add_command("publish", _publish, "publish the stored silver and gold tables")
    catch_up_cmd = add_command(
        "catch-up", _catch_up, "carry what has newly landed through to the reports"
    )
    catch_up_cmd.add_argument(
        "--data", required=True, help="a folder of raw Parquet tables"
    )
    add_command("roll-back", _roll_back, "serve the release before the present one")
    add_command("check", _check, "try every report, and say why any cannot be served")
    compact_cmd = add_command(
        "compact", _compact, "rewrite the months of silver that lie in small files"
    )
    compact_cmd.add_argument(
        "--target-mib", type=int, default=128, help="the size of a file"
    )
    add_command(
        "export", _export, "export the stored silver table as CSV in date order"
    )

    add_command(
        "jobs", _list_jobs, "list every job with its parameters and what it does"
    )
    run_cmd = add_command("run", _run_job, "run one job from the raw tables")
    run_cmd.add_argument("job", help="a name that the command 'jobs' lists")
    run_cmd.add_argument("--data", required=True, help="a folder of raw Parquet tables")
    run_cmd.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter"
    )
    run_cmd.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    run_cmd.add_argument(
        "--rows", type=int, default=20, help="the most rows to print otherwise"
    )

    report_cmd = add_command("report", _report, "print a report")
    report_subparsers = report_cmd.add_subparsers(dest="report", required=True)
    for name in REPORT_NAMES:
        report_parser = report_subparsers.add_parser(name)
        report_parser.add_argument(
            "--rows", type=int, default=1000, help="the most rows to print"
        )
        for option, (option_type, help_text) in _REPORT_OPTIONS.get(name, {}).items():
            report_parser.add_argument(f"--{option}", type=option_type, help=help_text)
    return parser
