"""Command-line interface. Cluster settings come from ``spark-submit`` or ``spark-defaults.conf``."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from garoa.catalog import QUERIES
from garoa.functions.clock import UTC
from garoa.plans import extract
from garoa.plans.hourly import HourlyRun, unloaded_runs
from garoa.plans.load import SILVER, get_silver_table
from garoa.plans.publishing import publish
from garoa.plans.retraction import retract
from garoa.plans.transform import to_readings
from garoa.session import build_session
from garoa.sources.database import Database
from garoa.sources.service import KEY_VARIABLE, HttpService, RecordedService
from garoa.sources.table import Warehouse
from garoa.streaming.ingest import refresh_gold

log = logging.getLogger(__name__)

_HOUR_FORMAT = "%Y-%m-%dT%H"

# Read credentials from environment variables because CLI arguments are visible in the process list.
_CREDENTIAL_ENV_VARS = {
    "user": "WEATHER_DATABASE_USER",
    "password": "WEATHER_DATABASE_PASSWORD",
}


def _parse_utc_hour(text: str) -> datetime:
    return datetime.strptime(text, _HOUR_FORMAT).replace(tzinfo=timezone.utc)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)


def _get_database(spark: SparkSession, url: str | None) -> Database | None:
    credentials = {
        key: os.environ[name]
        for key, name in _CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    return Database(spark, url, credentials) if url else None


def _run_hourly(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.endpoint:
        service = HttpService(args.endpoint, tasks=args.tasks)
    else:
        service = RecordedService(spark.read.parquet(args.responses))
    if args.places:
        places_df = spark.read.text(args.places).toDF("q")
        requests_df = extract.plan_requests(
            places_df.filter("trim(q) != ''"), args.hour
        )
    else:
        requests_df = spark.read.parquet(args.requests)
    run_id = args.hour.strftime(_HOUR_FORMAT)
    retry_delay = timedelta(seconds=args.retry_delay)
    warehouse = Warehouse(spark, args.warehouse)
    database = _get_database(spark, args.database)
    HourlyRun(warehouse, run_id, args.zone, retry_delay, args.silver, database).collect(
        requests_df, service
    )
    for unloaded_run_id in unloaded_runs(warehouse, args.silver):
        log.warning(
            "Run %s stopped before its load; resume it with --hour", unloaded_run_id
        )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    payloads_df = extract.get_landing(warehouse).stream().drop("landed_at")
    job = refresh_gold(
        warehouse, to_readings(payloads_df), args.zone, "payload_id", args.silver
    )
    if args.once:
        job.run_once()
    else:
        job.start().awaitTermination()


def _run_retract(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    silver = get_silver_table(warehouse, args.silver)
    retract(warehouse, silver, spark.read.parquet(args.ids), args.zone)
    if database := _get_database(spark, args.database):
        publish(warehouse, silver, database)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(QUERIES[args.name](spark, args.dataset), args.output)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    Warehouse(spark, args.warehouse).register_views()
    _write_or_show(spark.sql(args.statement), args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="garoa", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    output_help = "write Parquet to this new folder instead of showing the first rows"
    database_help = f"JDBC address to publish to, with {' and '.join(_CREDENTIAL_ENV_VARS.values())}"

    def add_warehouse_command(
        name: str, handler: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.set_defaults(run=handler)
        subparser.add_argument("warehouse")
        subparser.add_argument(
            "--silver", default=SILVER.name, help="name of the table of readings"
        )
        subparser.add_argument(
            "--zone", default=UTC, help="time zone of gold's days and hours"
        )
        return subparser

    hourly_parser = add_warehouse_command(
        "hourly", _run_hourly, "fetch, land, load and refresh gold, once"
    )
    requests_group = hourly_parser.add_mutually_exclusive_group(required=True)
    requests_group.add_argument(
        "--places", help='text file with one "name,country" per line'
    )
    requests_group.add_argument(
        "--requests", help="Parquet table of requests planned elsewhere"
    )
    service_group = hourly_parser.add_mutually_exclusive_group(required=True)
    service_group.add_argument(
        "--endpoint", help=f"URL of the service, whose key is in {KEY_VARIABLE}"
    )
    service_group.add_argument(
        "--responses", help="Parquet log of responses to replay instead"
    )
    hourly_parser.add_argument(
        "--hour",
        type=_parse_utc_hour,
        default=datetime.now(timezone.utc),
        metavar="YYYY-MM-DDTHH",
        help="the UTC hour that names the run: the present one, or a stopped run's to resume it",
    )
    hourly_parser.add_argument(
        "--tasks", type=int, default=8, help="tasks that call the service at once"
    )
    hourly_parser.add_argument("--database", help=database_help)
    hourly_parser.add_argument(
        "--retry-delay",
        type=float,
        default=extract.RETRY_DELAY.total_seconds(),
        metavar="SECONDS",
    )

    stream_parser = add_warehouse_command(
        "stream", _run_stream, "keep silver and gold current as payloads land"
    )
    stream_parser.add_argument(
        "--once", action="store_true", help="stop after what has landed so far"
    )

    retract_parser = add_warehouse_command(
        "retract", _run_retract, "withdraw readings and correct gold"
    )
    retract_parser.add_argument("ids", help="Parquet table with the readings' id")
    retract_parser.add_argument("--database", help=database_help)

    query_parser = subparsers.add_parser("query", help="run a query on a dataset")
    query_parser.set_defaults(run=_run_query)
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument("dataset")
    query_parser.add_argument("--output", help=output_help)

    sql_parser = subparsers.add_parser(
        "sql", help="run Spark SQL on the tables of a warehouse"
    )
    sql_parser.set_defaults(run=_run_sql)
    sql_parser.add_argument("warehouse")
    sql_parser.add_argument("statement")
    sql_parser.add_argument("--output", help=output_help)

    subparsers.add_parser("list", help="list the queries")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:33}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("garoa").setLevel(logging.INFO)
    args.run(build_session(), args)
