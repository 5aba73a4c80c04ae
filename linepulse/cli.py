"""The command line. Every command ends with status 0, or with 1 if the data failed a stage or a check."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from linepulse.jobs import JOBS, STREAMS
from linepulse.operators.checks import ChecksFailed
from linepulse.plans.ingest.daily_run import STAGES, DailyRun
from linepulse.plans.ingest.gated_publish import prepare_candidate, publish_if_valid
from linepulse.plans.ingest.inferred import load_inferred, profile_tables
from linepulse.plans.ingest.layers import register_published_tables
from linepulse.plans.ingest.load import stray_files
from linepulse.plans.ingest.restart import resume_run
from linepulse.plans.quality.rules import (
    parse_rule_file,
    require_all_rules_passed,
    run_rules,
)
from linepulse.session import build_session
from linepulse.sources.csv_files import list_delivery_dates, read_delivery
from linepulse.sources.landing import REJECTED_TABLE
from linepulse.storage.warehouse import LAYERS, QUALITY, RAW, Warehouse
from linepulse.streaming.landing import LandingIngest

log = logging.getLogger(__name__)


class UsageError(Exception):
    """The arguments don't fit the job, or name something that doesn't exist."""


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("linepulse").setLevel(logging.INFO)
    try:
        args.command(args)
    except UsageError as problem:
        parser.error(str(problem))
    except ChecksFailed as failure:
        log.error("%s", failure)
        return 1
    return 0


def run(args: argparse.Namespace) -> None:
    """Load a delivery, build the mart, then test and check it, stopping at the first stage that fails."""
    warehouse = _warehouse(args)
    stages = args.stage or STAGES
    folder, run_date = _resolve_delivery(args)
    if args.stage:
        register_published_tables(warehouse)
    lines = (
        read_delivery(warehouse.spark, folder, run_date) if "load" in stages else None
    )
    DailyRun(warehouse, lines, run_date).execute(strict=True, only=stages)


def publish(args: argparse.Namespace) -> None:
    """Build a delivery's mart out of sight and switch readers to it only if every check passes."""
    warehouse = _warehouse(args)
    folder, run_date = _resolve_delivery(args)
    candidate = prepare_candidate(
        warehouse, read_delivery(warehouse.spark, folder, run_date), run_date
    )
    if not publish_if_valid(warehouse, candidate):
        raise ChecksFailed("; ".join(candidate.problems))


def resume(args: argparse.Namespace) -> None:
    """Load a delivery and build the mart, keeping the tables that an earlier attempt finished."""
    folder, run_date = _resolve_delivery(args)
    resume_run(
        _warehouse(args),
        read_delivery(_get_spark_session(), folder, run_date),
        run_date,
    )


def infer(args: argparse.Namespace) -> None:
    """Load every source of a delivery into the raw layer, declared or not, with types inferred from its values."""
    warehouse = _warehouse(args)
    tables = load_inferred(
        warehouse,
        read_delivery(warehouse.spark, *_resolve_delivery(args), any_source=True),
    )
    profile_tables(warehouse.spark, tables).show(
        sum(len(table.columns) for table in tables.values()), truncate=False
    )
    if strays := stray_files(warehouse.read(RAW, REJECTED_TABLE)):
        raise ChecksFailed("; ".join(strays))


def check(args: argparse.Namespace) -> None:
    """Run the checks of a YAML or JSON file on the tables of a warehouse."""
    warehouse = _warehouse(args)
    with open(args.rules, encoding="utf-8") as file:
        report = run_rules(
            warehouse.spark,
            parse_rule_file(file.read()),
            register_published_tables(warehouse),
        )
    warehouse.replace(QUALITY, "rule_report", report)
    report.show(report.count(), truncate=False)
    require_all_rules_passed(report)


def show(args: argparse.Namespace) -> None:
    """Print the first rows of a stored table, or the names of all tables."""
    tables = register_published_tables(_warehouse(args))
    if args.table is None:
        print("\n".join(tables))
    elif args.table in tables:
        tables[args.table].show(args.rows)
    else:
        raise UsageError(f"{args.table} is none of: {', '.join(tables)}")


def sql(args: argparse.Namespace) -> None:
    """Run one Spark SQL query on the tables of a warehouse and print its first rows."""
    warehouse = _warehouse(args)
    register_published_tables(warehouse)
    warehouse.spark.sql(args.query).show(args.rows, truncate=False)


def unused(args: argparse.Namespace) -> None:
    """List the folders that no table uses, for a retention job to remove while no other job is running."""
    for folder in _warehouse(args).unused_folders():
        print(folder)


def job(args: argparse.Namespace) -> None:
    """Run one job on a folder of Parquet tables, and print or write its result, also if its checks fail."""
    chosen = JOBS[args.name]
    settings = _get_default_params(chosen) | dict(
        _parse_setting(chosen, text) for text in args.set
    )
    if "warehouse_dir" in inspect.signature(chosen).parameters:
        settings["warehouse_dir"] = args.warehouse

    def deliver(result: DataFrame) -> None:
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(args.rows)

    try:
        deliver(chosen(_get_spark_session(), args.tables, **settings))
    except ChecksFailed as failure:
        if failure.result is not None:
            deliver(failure.result)
        raise


def jobs(args: argparse.Namespace) -> None:
    """List the jobs, what each is for and its settings."""
    for name, function in JOBS.items():
        print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")
        for setting, default in _get_default_params(function).items():
            print(
                f"    --set {setting}={','.join(map(str, default)) if isinstance(default, tuple) else default}"
            )


def follow(args: argparse.Namespace) -> None:
    """Keep a live table current from the Parquet files that arrive in <inbox>/<feed>."""
    stream = STREAMS[args.name]
    if stream.reads_tables and not args.tables:
        raise UsageError(f"{args.name} needs --tables")
    warehouse = _warehouse(args)
    live = stream(warehouse, args.tables) if stream.reads_tables else stream(warehouse)
    live.follow(args.inbox, args.every).awaitTermination()


def ingest(args: argparse.Namespace) -> None:
    """Append the CSV files of every delivery to the raw layer as they land."""
    LandingIngest(_warehouse(args)).follow(args.landing, args.every).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="linepulse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[[argparse.Namespace], None], needs_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        if needs_warehouse:
            options.add_argument(
                "--warehouse",
                required=True,
                help="the folder that holds the stored tables",
            )
            options.add_argument(
                "--namespace", action="append", default=[], metavar="LAYER=NAME"
            )
        return options

    running = add(run)
    running.add_argument(
        "--stage",
        action="append",
        choices=STAGES,
        help="run only this stage; may be repeated",
    )
    for options in (running, add(publish), add(resume), add(infer)):
        options.add_argument(
            "--landing",
            required=True,
            help="CSV files, or one yyyy-MM-dd folder of them per day",
        )
        options.add_argument(
            "--run-date",
            type=date.fromisoformat,
            help="by default, the latest delivery",
        )

    add(check).add_argument(
        "--rules", required=True, help="a file with a list under the key 'checks'"
    )

    options = add(show)
    options.add_argument("table", nargs="?", help="such as marts.mart_cx_kpi_rollup")
    options.add_argument("--rows", type=int, default=10)

    options = add(sql)
    options.add_argument("query")
    options.add_argument("--rows", type=int, default=20)

    add(unused)
    add(jobs, needs_warehouse=False)

    options = add(job, needs_warehouse=False)
    options.add_argument(
        "name", choices=JOBS, metavar="name", help="see the command 'jobs'"
    )
    options.add_argument(
        "--tables", required=True, help="the folder that holds <table>.parquet"
    )
    options.add_argument(
        "--warehouse",
        help="where the job stores its tables; by default, a new shared folder",
    )
    options.add_argument("--set", action="append", default=[], metavar="SETTING=VALUE")
    options.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    options.add_argument(
        "--rows", type=int, default=20, help="how many rows to print without --output"
    )

    following, ingesting = add(follow), add(ingest)
    following.add_argument("name", choices=STREAMS)
    following.add_argument("--inbox", required=True)
    following.add_argument(
        "--tables", help="the folder of the static tables, for the jobs that join some"
    )
    ingesting.add_argument(
        "--landing", required=True, help="holds <yyyy-MM-dd>/<source>/*.csv"
    )
    for options in (following, ingesting):
        options.add_argument(
            "--every",
            help="such as '15 minutes'; without it, stop when nothing is waiting",
        )
    return parser


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _warehouse(args: argparse.Namespace) -> Warehouse:
    namespaces = {
        layer: name
        for layer, _, name in (text.partition("=") for text in args.namespace)
    }
    if not set(namespaces) <= set(LAYERS):
        raise UsageError(f"the layers are: {', '.join(LAYERS)}")
    return Warehouse(_get_spark_session(), args.warehouse, namespaces)


def _resolve_delivery(args: argparse.Namespace) -> tuple[str, date]:
    """The folder and the date of the chosen delivery. Files outside dated folders count as today's."""
    days = list_delivery_dates(_get_spark_session(), args.landing)
    run_date = args.run_date or max(days, default=datetime.now(timezone.utc).date())
    if days and run_date not in days:
        raise UsageError(f"{args.landing} holds no delivery of {run_date}")
    return f"{args.landing}/{run_date}" if days else args.landing, run_date


def _get_default_params(function: Callable) -> dict[str, object]:
    parameters = inspect.signature(function).parameters.values()
    defaults = {
        each.name: each.default
        for each in parameters
        if each.default not in (each.empty, None)
    }
    return defaults | {"strict": True} if "strict" in defaults else defaults


def _parse_setting(function: Callable, assignment: str) -> tuple[str, object]:
    name, _, text = assignment.partition("=")
    defaults = _get_default_params(function)
    if name not in defaults:
        raise UsageError(
            f"{function.__name__} has no setting {name}; it has: {', '.join(defaults) or 'none'}"
        )
    try:
        return name, _parse_as_type_of(defaults[name], text)
    except (KeyError, ValueError) as problem:
        raise UsageError(f"{text!r} is no value for {name}") from problem


def _parse_as_type_of(default: object, text: str) -> object:
    """`text` as a value of the same type as `default`."""
    if isinstance(default, tuple):
        return tuple(
            _parse_as_type_of(default[0], part) for part in text.split(",") if part
        )
    if isinstance(default, bool):
        return {"true": True, "false": False}[text.lower()]
    return (
        date.fromisoformat(text) if isinstance(default, date) else type(default)(text)
    )
