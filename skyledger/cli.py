"""Run the weather jobs and reports. The exit status is 1 if a step failed."""

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from skyledger.catalog import all_queries
from skyledger.functions.times import resolve_run_time
from skyledger.plans import maintenance, refine, repairs, steps
from skyledger.plans.fetch import live_replies
from skyledger.plans.lakehouse import Lakehouse
from skyledger.plans.run import StepResult, get_failed_step, run_steps
from skyledger.session import build_session
from skyledger.sources.jdbc import Database
from skyledger.sources.literals import literal_rows
from skyledger.streaming import jobs
from skyledger.streaming.layers import build_gold_writer
from skyledger.streaming.runner import (
    run_available_now,
    run_continuously,
    stream_new_files,
)
from skyledger.weather import BATCH_SCHEMA, CITY_SCHEMA

MONITORS = {
    "conditions": jobs.conditions,
    "quality": jobs.quality,
    "sessions": jobs.sessions,
    "frost": jobs.frost,
    "repairs": jobs.repairs,
    "revisions": jobs.revisions,
}

# Parsers for query parameters passed on the command line, keyed by type.
_PARSERS = {datetime: datetime.fromisoformat, date: date.fromisoformat, str: str}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command is _cmd_run and bool(options.cities) != bool(options.api_url):
        parser.error("--cities and --api-url go together")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    return options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, requires_lakehouse: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        if requires_lakehouse:
            subparser.add_argument(
                "--root", required=True, help="folder of the lakehouse"
            )
            subparser.add_argument(
                "--namespace", help="of its tables; else the folder's name"
            )
        return subparser

    run = add_command("run", _cmd_run)
    _add_run_options(run)
    for resumable_parser in (run, add_command("refine", _cmd_refine)):
        resumable_parser.add_argument(
            "--from-step", help="skip the steps before this one"
        )

    monitor = add_command("monitor", _cmd_monitor)
    monitor.add_argument("name", choices=MONITORS)
    for stream_parser in (monitor, add_command("stream", _cmd_stream)):
        stream_parser.add_argument(
            "--every", help="keep running and look this often, such as '1 minute'"
        )
        stream_parser.add_argument(
            "--batch-bytes", type=int, help="about how much to read per batch"
        )

    backfill = add_command("backfill", _cmd_backfill)
    backfill.add_argument("first_day", type=date.fromisoformat)
    backfill.add_argument("last_day", type=date.fromisoformat)

    add_command("repair", _cmd_repair)
    withdraw = add_command("withdraw", _cmd_withdraw)
    withdraw.add_argument("batches", nargs="+", metavar="BATCH")
    respell = add_command("respell", _cmd_respell)
    respell.add_argument(
        "--cities", required=True, help="CSV or Parquet table of the cities"
    )

    add_command("superseded", _cmd_superseded)
    add_command("list", _cmd_list, requires_lakehouse=False)

    sql = add_command("sql", _cmd_sql)
    sql.add_argument("statement")
    query = add_command("query", _cmd_query, requires_lakehouse=False)
    _add_query_options(query)
    for report_parser in (sql, query, monitor, withdraw, respell):
        report_parser.add_argument(
            "--output", help="write Parquet to this new folder; else show rows"
        )
        report_parser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
    return parser


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--api-url", help="fetch from the hourly weather API at this address"
    )
    source_group.add_argument(
        "--responses", help="take recorded responses from this Parquet table"
    )
    parser.add_argument(
        "--cities", help="CSV or Parquet table of city, latitude and longitude"
    )
    parser.add_argument(
        "--staging-db", type=Path, help="JSON file of JDBC options, with the url"
    )
    parser.add_argument(
        "--serving-db", type=Path, help="JSON file of JDBC options, with the url"
    )
    parser.add_argument(
        "--now", type=datetime.fromisoformat, help="run time; UTC unless it says so"
    )
    parser.add_argument(
        "--keep-going", action="store_true", help="go on after failed responses"
    )


def _add_query_options(query: argparse.ArgumentParser) -> None:
    query.add_argument("name", choices=sorted(all_queries()), metavar="NAME")
    source_group = query.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--root", help="folder of a lakehouse")
    source_group.add_argument(
        "--data", help="folder of input tables, or catalog:PREFIX"
    )
    query.add_argument(
        "--set", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )


def _cmd_run(options: argparse.Namespace) -> int:
    """Run the end-to-end pipeline from the API to the serving table."""
    lake = _open_lakehouse(options)
    spark = lake.spark
    now = resolve_run_time(options.now)
    staging = _build_database(spark, options.staging_db)
    serving = _build_database(spark, options.serving_db)
    pipeline = steps.end_to_end_steps(lake, now, staging=staging, serving=serving)
    if options.responses:
        pipeline = (
            steps.record_step(lake, spark.read.parquet(options.responses)) | pipeline
        )
    if options.api_url:
        cities = _read_cities(spark, options.cities)
        pipeline = (
            steps.fetch_step(lake, cities, live_replies(options.api_url), now)
            | pipeline
        )
    runner = steps.run_past_failed_responses if options.keep_going else run_steps
    return _report_results(runner(pipeline, lake.runs, options.from_step))


def _cmd_refine(options: argparse.Namespace) -> int:
    """Load new landing files and update silver and gold."""
    lake = _open_lakehouse(options)
    return _report_results(
        run_steps(steps.refine_steps(lake), lake.runs, options.from_step)
    )


def _cmd_stream(options: argparse.Namespace) -> int:
    """Stream landing files directly into silver and gold, as an alternative to refine."""
    lake = _open_lakehouse(options)
    writer = build_gold_writer(
        _read_landing_stream(lake, options), lake.silver, lake.gold
    )
    _run_stream(writer, f"{lake.root}/stream_checkpoint", options.every)
    return 0


def _cmd_monitor(options: argparse.Namespace) -> int:
    """Run a streaming monitor over the landing directory and show its metrics or alerts."""
    lake = _open_lakehouse(options)
    prefix = f"{lake.namespace}.{options.name}_"
    context = jobs.JobContext(
        _read_landing_stream(lake, options), lake.monitors / options.name, prefix
    )
    build_job = MONITORS[options.name]
    writer, result = (
        build_job(context, lake.cities())
        if build_job is jobs.frost
        else build_job(context)
    )
    _run_stream(writer, context.checkpoint, options.every)
    return _output_rows(result.read(), options)


def _cmd_backfill(options: argparse.Namespace) -> int:
    """Rebuild a date range in silver from bronze, validate silver, and update gold."""
    lake = _open_lakehouse(options)
    maintenance.backfill_days(
        lake.bronze.read(), lake.silver, options.first_day, options.last_day
    )
    return _check_and_aggregate(lake)


def _cmd_repair(options: argparse.Namespace) -> int:
    """Quarantine rows that fail silver's key and range checks, and update gold."""
    lake = _open_lakehouse(options)
    repairs.repair_silver(lake)
    return _check_and_aggregate(lake)


def _cmd_withdraw(options: argparse.Namespace) -> int:
    """Roll back landing batches from bronze, silver and gold, and show the affected readings."""
    lake = _open_lakehouse(options)
    batches = literal_rows(lake.spark, zip(options.batches), "batch_name STRING")
    return _output_rows(repairs.withdraw_batches(lake, batches), options)


def _cmd_respell(options: argparse.Namespace) -> int:
    """Merge readings with variant city spellings into the configured cities, and update gold."""
    lake = _open_lakehouse(options)
    _output_rows(
        repairs.merge_spellings(lake, _read_cities(lake.spark, options.cities)), options
    )
    return _check_and_aggregate(lake)


def _check_and_aggregate(lake: Lakehouse) -> int:
    pipeline = {
        "check": lambda: refine.check_silver(lake),
        "aggregate": lambda: refine.aggregate(lake),
    }
    return _report_results(run_steps(pipeline, lake.runs))


def _cmd_superseded(options: argparse.Namespace) -> int:
    """Print the data directories that no current table references, for a retention job."""
    for path in _open_lakehouse(options).superseded():
        print(path)
    return 0


def _cmd_list(_: argparse.Namespace) -> int:
    """Print the name and description of every built-in query."""
    for name, query in all_queries().items():
        print(f"{name:32} {query.__doc__.splitlines()[0]}")
    return 0


def _cmd_sql(options: argparse.Namespace) -> int:
    """Run SQL over NAMESPACE.bronze, NAMESPACE.silver and the other tables of a lakehouse."""
    lake = _open_lakehouse(options)
    for table in lake.tables():
        table.ensure()
    return _output_rows(lake.spark.sql(options.statement), options)


def _cmd_query(options: argparse.Namespace) -> int:
    """Run a built-in query over a lakehouse or other input tables."""
    query = all_queries()[options.name]
    type_hints = get_type_hints(query)
    if unknown := [
        name for name, _ in options.set if type_hints.get(name) not in _PARSERS
    ]:
        raise SystemExit(f"{options.name} has no setting {', '.join(unknown)}")
    settings = {name: _PARSERS[type_hints[name]](value) for name, value in options.set}
    spark = build_session()
    data_dir = options.data or Lakehouse(spark, options.root).as_inputs()
    return _output_rows(query(spark, data_dir, **settings), options)


def _open_lakehouse(options: argparse.Namespace) -> Lakehouse:
    return Lakehouse(build_session(), options.root, options.namespace)


def _read_landing_stream(lake: Lakehouse, options: argparse.Namespace) -> DataFrame:
    return stream_new_files(lake.spark, lake.landing, BATCH_SCHEMA, options.batch_bytes)


def _run_stream(writer: DataStreamWriter, checkpoint: str, every: str | None) -> None:
    if every:
        run_continuously(writer, checkpoint, every).awaitTermination()
    else:
        run_available_now(writer, checkpoint)


def _read_cities(spark: SparkSession, path: str) -> DataFrame:
    if path.endswith(".csv"):
        return spark.read.csv(
            path,
            CITY_SCHEMA,
            header=True,
            escape='"',
            mode="FAILFAST",
            enforceSchema=False,
        )
    return spark.read.parquet(path)


def _build_database(spark: SparkSession, settings: Path | None) -> Database | None:
    if settings is None:
        return None
    properties = json.loads(settings.read_text(encoding="utf-8"))
    return Database(spark, properties.pop("url"), properties)


def _report_results(results: list[StepResult]) -> int:
    for result in results:
        rows = "" if result.rows is None else f"{result.rows} rows"
        print(
            f"{result.step:10} {result.outcome:8} {rows} {result.detail or ''}".rstrip()
        )
    return 1 if get_failed_step(results) else 0


def _output_rows(rows: DataFrame, options: argparse.Namespace) -> int:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.rows, truncate=False)
    return 0
