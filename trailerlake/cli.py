"""Command-line interface with one subcommand per job, for use by a scheduler."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame

from trailerlake.catalog import all_queries
from trailerlake.periods import VALID_DATE_RANGE, ONE_DAY, DayRange, midnight
from trailerlake.plans.bi import jobs as bi
from trailerlake.plans.brakes import jobs as brakes
from trailerlake.plans.control.run_log import RunLog
from trailerlake.plans.nightly.jobs import run_nightly_chain
from trailerlake.plans.partners.jobs import last_delivered_table, merge_notices
from trailerlake.plans.positions import backup
from trailerlake.plans.positions import jobs as positions
from trailerlake.plans.register.jobs import (
    load_customer_vehicles,
    publish_service_usage,
)
from trailerlake.plans.reports.desk import RequestDesk
from trailerlake.plans.reports.report import ReportData
from trailerlake.plans.reports.requests import IN_PROCESS
from trailerlake.plans.trips.jobs import ChainResults, run_daily_chain
from trailerlake.plans.warehouse import jobs as warehouse
from trailerlake.session import build_session
from trailerlake.sources.database import Database
from trailerlake.sources.dataset import Dataset
from trailerlake.sources.positions import LOOK_BACK_DAYS, filter_by_insert_days
from trailerlake.sources.tables import Store
from trailerlake.sources.topics import Kafka
from trailerlake.streaming import brakes as brake_streams
from trailerlake.streaming import messages, partners, timelines


def load_positions(data: Dataset, store: Store, args: Namespace) -> None:
    """Load rows from the landing table into the position table."""
    landing_df = data.table("positions")
    if args.landed:
        landing_df = filter_by_insert_days(landing_df, args.landed)
    positions.load_landed_positions(store, landing_df, data.vehicles)
    store.compact()


def load_files(data: Dataset, store: Store, args: Namespace) -> None:
    """Load new JSON Lines files into the position table."""
    positions.load_position_files(
        store, args.folder, data.vehicles, args.default_zone, args.drop_unassigned
    )
    store.compact()


def feed_warehouse(_: Dataset, store: Store, args: Namespace) -> None:
    """Load the position, sensor, rFMS and asset tag feeds for the given insert days."""
    read_positions = partial(_stored_positions, store)
    last_day = DayRange(args.days.last, args.days.last)
    warehouse.load_warehouse_positions(store, read_positions, args.days, args.rerun)
    warehouse.load_warehouse_sensors(store, read_positions, args.days, args.rerun)
    warehouse.load_rfms_positions(
        store, read_positions, args.days, args.now, args.rerun
    )
    warehouse.load_asset_tags(store, read_positions(last_day), last_day)


def deliver_rfms(_: Dataset, store: Store, args: Namespace) -> None:
    """Append rFMS positions for the given insert days to a database and delete expired rows."""
    read_positions = partial(_stored_positions, store)
    database = _database(store, args.connection)
    warehouse.deliver_rfms_positions(
        store, database, read_positions, args.days, args.now, args.rerun
    )


def daily_trips(data: Dataset, store: Store, args: Namespace) -> None:
    """Run the odometer and trip pipeline, which also records coupled trucks and assets."""
    run_daily_chain(
        store, partial(_stored_positions, store), data.vehicles, args.days, args.rerun
    )


def nightly(data: Dataset, store: Store, args: Namespace) -> None:
    """Run the staging, infraction and tire pipeline for the given time-zone buckets."""
    read_positions = partial(_stored_positions, store)
    policies = data.table("usage_policies")
    run_nightly_chain(
        store, read_positions, data.vehicles, policies, args.buckets, args.days
    )


def customer_vehicles(data: Dataset, store: Store, _: Namespace) -> None:
    """Rebuild the customer vehicles table."""
    load_customer_vehicles(store, data.table("fleet_customers"), data.vehicles)


def service_usage(_: Dataset, store: Store, args: Namespace) -> None:
    """Append today's usage of each subscribed service to the register database."""
    database = _database(store, args.connection)
    publish_service_usage(database, _stored_positions(store), args.now.date())


def merge_delivered(_: Dataset, store: Store, args: Namespace) -> None:
    """Merge the notices staged by the stream into the last-delivered table."""
    merge_notices(store, partners.notice_table(store).read(), args.days)


def serve_reports(data: Dataset, store: Store, args: Namespace) -> None:
    """Ingest new report requests, resolve their time ranges and generate the reports."""
    processor = RequestDesk(store, _load_report_data(data, store), args.now)
    if args.again:
        processor.serve_again(args.again)
        return
    processor.submit(data.table("report_requests"))
    processor.dispatch()
    processor.serve_all(IN_PROCESS)
    processor.table.compact()


def extract_bi(data: Dataset, store: Store, args: Namespace) -> None:
    """Run all BI extracts for the windows that are due."""
    report_data = _load_report_data(data, store)
    for extract in bi.EXTRACTS:
        bi.run_extract(store, report_data, extract, args.now, midnight(args.since))


def score_brakes(data: Dataset, store: Store, args: Namespace) -> None:
    """Enrich and flag the braking events stored by the stream, and score the new windows."""
    positions_df = _stored_positions(store, args.days)
    versions = data.table("vehicle_versions")
    brakes.score_stored_events(store, positions_df, data.vehicles, versions, args.days)


def export_days(_: Dataset, store: Store, args: Namespace) -> None:
    """Back up daily partitions of the position table."""
    backup.export_days(positions.position_table(store), args.folder, args.days)


def restore_days(_: Dataset, store: Store, args: Namespace) -> None:
    """Restore the backed-up partitions in a date range and print their row counts."""
    exports = backup.open_backup(store.spark, args.folder)
    days = {day for day in exports.partitions() if day in args.days}
    table = positions.position_table(store)
    backup.restore_days(exports, table, days).show(len(days))
    positions.record_firmware(store, table.read(days))


def trim_log(_data: Dataset, store: Store, _args: Namespace) -> None:
    """Trim the run logs to the latest runs of each job."""
    for log in RunLog.all_in(store):
        log.trim()


def list_unused(_data: Dataset, store: Store, _args: Namespace) -> None:
    """Print the folders that the store's tables no longer reference. Nothing is deleted."""
    for folder in store.unused_folders():
        print(folder)


def stream(data: Dataset, store: Store, args: Namespace) -> None:
    """Run a streaming job that reads from its source table or a Kafka topic."""
    table, start_stream = _STREAMS[args.stream]
    sources = [_stream_source(data, table, args.kafka)]
    if start_stream is brake_streams.start_enrichment_stream:
        sources += [data.stream("positions"), data.vehicles]
    if args.publish_tires:
        if start_stream is not messages.start_message_stream:
            raise SystemExit("Only the messages stream has tire messages to publish.")
        servers, topic = args.publish_tires
        publish = partial(
            Kafka(data.spark, servers).publish, topic=topic, key="vehicle_id"
        )
        start_stream = partial(
            start_stream, outputs=messages.outputs_with_tire_sender(publish)
        )
    start_stream(
        *sources, store, store.checkpoint(args.stream), args.interval
    ).awaitTermination()


def query(data: Dataset, store: Store, args: Namespace) -> None:
    """Run a built-in query, save its result and print the first rows."""
    if args.table:
        raise SystemExit("The ready-made queries read all their tables from --data.")
    df = all_queries()[args.query](data.spark, data.folder)
    if args.into:
        df.write.saveAsTable(args.into)
        data.spark.table(args.into).show()
    else:
        result_table = store.versioned(f"result_{args.query}")
        result_table.replace(df)
        result_table.read().show()


def _stored_positions(store: Store, days: DayRange = VALID_DATE_RANGE) -> DataFrame:
    """Read the position table, pruning partitions before the lookback window for `days`."""
    read_range = DayRange(days.first - LOOK_BACK_DAYS * ONE_DAY, date.max)
    return positions.read_positions(positions.position_table(store), read_range)


def _load_report_data(data: Dataset, store: Store) -> ReportData:
    """Load the report inputs, reusing stored results of upstream jobs where available."""
    stored_inputs = {"positions": _stored_positions(store)}
    if last_delivered_table(store).partitions():
        stored_inputs["delivered"] = last_delivered_table(store).read()
    if positions.firmware_table(store).partitions():
        stored_inputs["firmware"] = positions.firmware_table(store).read()
    return ReportData(data, chain=ChainResults(store), **stored_inputs)


def _database(store: Store, config_path: Path) -> Database:
    return Database(store.spark, **json.loads(config_path.read_text(encoding="utf-8")))


def _stream_source(
    data: Dataset, table: str, kafka_args: Sequence[str] | None
) -> DataFrame:
    if not kafka_args:
        return data.stream(table)
    if table == "positions":
        raise SystemExit(
            "The odometer and trip streams read the landing table, not a topic."
        )
    servers, topic = kafka_args
    kafka = Kafka(data.spark, servers)
    return kafka.frames(topic) if table == "brake_frames" else kafka.messages(topic)


def _utc_time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return (
        parsed.astimezone(timezone.utc)
        if parsed.tzinfo
        else parsed.replace(tzinfo=timezone.utc)
    )


# Maps each stream name to its source table and start function.
_STREAMS = {
    "messages": ("position_messages", messages.start_message_stream),
    "notices": ("partner_messages", partners.start_notice_stream),
    "frames": ("brake_frames", brake_streams.start_frame_stream),
    "brakings": ("brake_frames", brake_streams.start_enrichment_stream),
    "odometer": ("positions", timelines.start_odometer_stream),
    "trips": ("positions", timelines.start_trip_stream),
}

_ARGUMENTS = {
    "--data": {"required": True, "help": "folder of the source tables"},
    "--store": {"required": True, "help": "folder in which the jobs keep their tables"},
    "--table": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("SOURCE", "CATALOG_TABLE"),
        "help": "read a source table from the catalog instead of --data; may be repeated",
    },
    "--days": {
        "required": True,
        "type": DayRange.parse,
        "help": "a day, or FIRST..LAST",
    },
    "--landed": {
        "type": DayRange.parse,
        "help": "read only the rows of these insert days",
    },
    "--again": {
        "nargs": "+",
        "type": int,
        "metavar": "ID",
        "help": "serve just these requests",
    },
    "--rerun": {
        "action": "store_true",
        "help": "run the days even if they are logged as done",
    },
    "--now": {
        "type": _utc_time,
        "help": "the present time in UTC (default: the clock's)",
    },
    "--folder": {"required": True, "help": "folder of the input files or the backup"},
    "--default-zone": {"help": "time zone for vehicles that have none"},
    "--drop-unassigned": {
        "action": "store_true",
        "help": "leave out vehicle ids up to 0",
    },
    "--buckets": {
        "required": True,
        "nargs": "+",
        "help": "the time-zone buckets to serve",
    },
    "--since": {
        "required": True,
        "type": date.fromisoformat,
        "help": "day of the first window",
    },
    "--connection": {
        "required": True,
        "type": Path,
        "help": "JSON file with the JDBC options",
    },
    "--kafka": {"nargs": 2, "metavar": ("SERVERS", "TOPIC"), "help": "read this topic"},
    "--publish-tires": {
        "nargs": 2,
        "metavar": ("SERVERS", "TOPIC"),
        "help": "send the tire messages to this topic instead of the store",
    },
    "--interval": {"help": "keep running, with a batch this often, like '10 seconds'"},
    "--into": {
        "metavar": "CATALOG_TABLE",
        "help": "create this table instead of using the store",
    },
    "stream": {"choices": list(_STREAMS)},
    "query": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of those below",
    },
}

_COMMANDS: dict[Callable[[Dataset, Store, Namespace], None], list[str]] = {
    load_positions: ["--landed"],
    load_files: ["--folder", "--default-zone", "--drop-unassigned"],
    feed_warehouse: ["--days", "--rerun", "--now"],
    deliver_rfms: ["--days", "--connection", "--rerun", "--now"],
    daily_trips: ["--days", "--rerun"],
    nightly: ["--days", "--buckets"],
    customer_vehicles: [],
    service_usage: ["--connection", "--now"],
    merge_delivered: ["--days"],
    serve_reports: ["--again", "--now"],
    extract_bi: ["--since", "--now"],
    score_brakes: ["--days"],
    export_days: ["--days", "--folder"],
    restore_days: ["--days", "--folder"],
    trim_log: [],
    list_unused: [],
    stream: ["stream", "--kafka", "--publish-tires", "--interval"],
    query: ["query", "--into"],
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="trailerlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            epilog=_format_query_list() if command is query else None,
            formatter_class=RawDescriptionHelpFormatter,
        )
        for argument in ("--data", "--store", "--table", *arguments):
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.set_defaults(command=command, now=datetime.now(timezone.utc))
    return parser


def _format_query_list() -> str:
    queries = sorted(all_queries().items())
    return "\n".join(
        f"{name}\n    {inspect.getdoc(fn).splitlines()[0]}" for name, fn in queries
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: the process arguments) and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("trailerlake").setLevel(logging.INFO)

    spark = build_session(f"trailerlake {args.command.__name__}")
    catalog_tables = {source: spark.table(name) for source, name in args.table}
    args.command(
        Dataset(spark, args.data, **catalog_tables), Store(spark, args.store), args
    )
