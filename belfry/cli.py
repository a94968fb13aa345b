"""Build the warehouse, run one job, or query built tables with SQL."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame

from belfry.functions.cells import WORKBOOK_ZONE
from belfry.jobs import JOBS
from belfry.loading.inbox import load_inbox
from belfry.plans.queries import build_and_test, daily_warehouse_build, run_report
from belfry.plans.warehouse import TABLES, WideWarehouse, publish_tables
from belfry.publishing.churches import publish_church_views, publish_network_views
from belfry.publishing.live_forms import (
    get_forms_since_last_build,
    register_live_form_views,
)
from belfry.session import build_session
from belfry.settings import DEFAULT_SETTINGS, Settings
from belfry.sources.ledgers import Ledger
from belfry.sources.tables import Table
from belfry.staging.views import publish_views

EXIT_TESTS_FAILED = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    return options.command(options)


def _cmd_list(options: argparse.Namespace) -> int:
    for name, job in JOBS.items():
        print(f"{name:34} {inspect.getdoc(job).splitlines()[0]}")
    return 0


def _cmd_build(options: argparse.Namespace) -> int:
    spark = build_session(options.master)
    raw_dir = options.data or load_inbox(spark, options.inbox, f"{options.output}/raw")
    if options.only:
        warehouse = WideWarehouse(
            spark, raw_dir, _build_settings(options), options.output
        )
        results = build_and_test(warehouse, options.only)
    else:
        table_sizes = daily_warehouse_build(
            spark, raw_dir, options.output, _build_settings(options)
        )
        table_sizes.orderBy("layer", "table_name").show(len(TABLES), truncate=False)
        results = run_report(spark, options.output).read()
    failed_tests = results.filter("not passed").orderBy("subject", "test").collect()
    for test in failed_tests:
        print(f"FAILED {test['test']} on {test['subject']}: {test['failures']}")
    return EXIT_TESTS_FAILED if failed_tests else 0


def _cmd_run(options: argparse.Namespace) -> int:
    job = JOBS[options.job]
    available = {"output_dir": options.output, "settings": _build_settings(options)}
    kwargs = {
        name: available[name]
        for name in inspect.signature(job).parameters
        if name in available
    }
    return _output_result(
        job(build_session(options.master), options.data, **kwargs), options
    )


def _cmd_sql(options: argparse.Namespace) -> int:
    spark = build_session(options.master)
    if options.data:
        publish_views(spark, options.data, options.lineage)
    if options.warehouse:
        publish_tables(spark, options.warehouse)
    return _output_result(spark.sql(options.query), options)


def _cmd_report(options: argparse.Namespace) -> int:
    spark = build_session(options.master)
    if options.church is None:
        publish_network_views(spark, options.warehouse)
    else:
        publish_church_views(spark, options.warehouse, options.church)
    return _output_result(spark.sql(options.query), options)


def _cmd_new_forms(options: argparse.Namespace) -> int:
    spark = build_session(options.master)
    register_live_form_views(spark, options.data, options.warehouse)
    return _output_result(get_forms_since_last_build(spark), options)


def _cmd_compact(options: argparse.Namespace) -> int:
    spark = build_session(options.master)
    for path in options.ledgers:
        Ledger.open(spark, path).compact()
    return 0


def _output_result(result: DataFrame, options: argparse.Namespace) -> int:
    if options.save:
        result = Table(result.sparkSession, options.save).replace(result).read()
    result.show(options.rows, truncate=False)
    return 0


def _build_settings(options: argparse.Namespace) -> Settings:
    return Settings(
        **{field.name: getattr(options, field.name) for field in fields(Settings)}
    )


def _build_parser() -> argparse.ArgumentParser:
    session = argparse.ArgumentParser(add_help=False)
    session.add_argument(
        "--master", help="Spark master, unless the Spark configuration names one"
    )

    settings = argparse.ArgumentParser(add_help=False)
    today = datetime.now(ZoneInfo(WORKBOOK_ZONE)).date()
    settings.add_argument(
        "--as-of", type=date.fromisoformat, default=today, help="default: today"
    )
    settings.add_argument(
        "--watch-misses", type=int, default=DEFAULT_SETTINGS.watch_misses
    )
    settings.add_argument(
        "--drifting-misses", type=int, default=DEFAULT_SETTINGS.drifting_misses
    )
    settings.add_argument("--quiet-days", type=int, default=DEFAULT_SETTINGS.quiet_days)
    settings.add_argument("--whole-list-items", action="store_true")
    settings.add_argument("--keep-unchosen-users", action="store_true")

    result = argparse.ArgumentParser(add_help=False)
    result.add_argument("--save", help="store the whole result as a table at this path")
    result.add_argument(
        "--rows", type=int, default=20, help="rows to print; default: %(default)s"
    )

    parser = argparse.ArgumentParser(prog="belfry", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="list the jobs").set_defaults(command=_cmd_list)

    build = commands.add_parser(
        "build", parents=[session, settings], help="build and test tables"
    )
    source = build.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="folder of raw tables")
    source.add_argument("--inbox", help="folder of delivered files, to be loaded first")
    build.add_argument("--output", required=True, help="warehouse folder")
    build.add_argument(
        "--only",
        nargs="+",
        choices=TABLES,
        metavar="TABLE",
        help="build and test just these tables and their inputs",
    )
    build.set_defaults(command=_cmd_build)

    run = commands.add_parser(
        "run", parents=[session, settings, result], help="run one job"
    )
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--data", required=True, help="folder of raw tables")
    run.add_argument("--output", help="folder for the tables that the job keeps")
    run.set_defaults(command=_cmd_run)

    sql = commands.add_parser(
        "sql", parents=[session, result], help="answer a SQL query"
    )
    sql.add_argument("query")
    sql.add_argument(
        "--warehouse", help="warehouse folder whose tables the query may name"
    )
    sql.add_argument(
        "--data", help="folder of raw tables whose staging views the query may name"
    )
    sql.add_argument(
        "--lineage", action="store_true", help="trace staged rows to their delivery"
    )
    sql.set_defaults(command=_cmd_sql)

    report = commands.add_parser(
        "report", parents=[session, result], help="query reporting views"
    )
    report.add_argument("query")
    report.add_argument(
        "--warehouse", required=True, help="folder of the reporting layer"
    )
    report.add_argument(
        "--church", help="show this church's views instead of the network's"
    )
    report.set_defaults(command=_cmd_report)

    forms = commands.add_parser(
        "new-forms", parents=[session, result], help="list unbuilt forms"
    )
    forms.add_argument("--data", required=True, help="folder of raw tables")
    forms.add_argument("--warehouse", required=True, help="warehouse folder")
    forms.set_defaults(command=_cmd_new_forms)

    compact = commands.add_parser(
        "compact", parents=[session], help="rewrite ledgers as current"
    )
    compact.add_argument("ledgers", nargs="+", metavar="PATH")
    compact.set_defaults(command=_cmd_compact)
    return parser
