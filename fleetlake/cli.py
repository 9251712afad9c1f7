"""The command line: list and run jobs, ingest and publish the feeds, and refresh the dashboard."""

import argparse
import inspect
import logging
import math
from collections.abc import Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from fleetlake.operators.rides import RideFilter
from fleetlake.plans.catalog import JOBS
from fleetlake.session import cluster_session, create_local_session
from fleetlake.sources.tables import read_table, table_path
from fleetlake.sources.topics import (
    FolderTopic,
    Topic,
    get_configured_topic,
    parse_start,
    get_topic_name,
)
from fleetlake.streaming.ingest import (
    DRIVERS,
    FEEDS,
    RIDES,
    Feed,
    configured_start,
    ingest_feeds,
)
from fleetlake.streaming.queries import CATCH_UP, DEFAULT_TRIGGER
from fleetlake.workflows.dashboard import refresh_dashboard
from fleetlake.workflows.producer import replay_lakes

_JOB_OPTIONS = ("output", "trigger", "cutoff", "subscribed_at")


def _read_settings(path: str) -> dict[str, str]:
    """Parse a file of `name=value` settings. Put secrets in this file rather than on the command line."""
    lines = (line.strip() for line in Path(path).read_text().splitlines())
    pairs = (line.partition("=") for line in lines if line and not line.startswith("#"))
    return {name.strip(): value.strip() for name, _, value in pairs}


def _parse_datetime(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _create_session(args: argparse.Namespace) -> SparkSession:
    name = f"fleetlake {args.command}"
    return (
        create_local_session(args.local, name, args.settings)
        if args.local
        else cluster_session(name, args.settings)
    )


def _list_jobs(args: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:<29}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    options = {name: value for name in _JOB_OPTIONS if (value := getattr(args, name))}
    if unknown := options.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(
            f"{args.job} takes no {' or '.join(sorted(unknown))}. Any result can be stored with --save."
        )
    result_df = job(_create_session(args), args.data, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows, truncate=40)


def _load_topic(spark: SparkSession, feed: Feed, args: argparse.Namespace) -> Topic:
    folder = getattr(args, f"{feed.name}_folder")
    topic = (
        FolderTopic(folder, get_topic_name(spark, feed.name))
        if folder
        else get_configured_topic(spark, feed.name)
    )
    if topic is None:
        raise SystemExit(f"Name a broker in --settings, or give --{feed.name}-folder.")
    return topic


def _ingest(args: argparse.Namespace) -> None:
    spark = _create_session(args)
    topics = [_load_topic(spark, feed, args) for feed in FEEDS]
    overrides = {
        feed.name: start
        for feed in FEEDS
        if (start := getattr(args, f"{feed.name}_start")) is not None
    }
    starting_offsets = {
        feed.name: configured_start(spark, feed) for feed in FEEDS
    } | overrides
    rides, drivers = ingest_feeds(
        spark, *topics, args.output, starting_offsets, args.trigger, args.seconds
    )
    rides.account().unionByName(drivers.account()).orderBy(
        "feed", "msg_partition"
    ).show(1000)


def _publish(args: argparse.Namespace) -> None:
    spark = _create_session(args)
    topics = [_load_topic(spark, feed, args) for feed in FEEDS]
    publish_stats_df = replay_lakes(
        *(read_table(spark, args.data, feed.table) for feed in FEEDS), *topics
    )
    publish_stats_df.groupBy("feed").sum("messages", "payload_bytes").orderBy(
        "feed"
    ).show()


def _refresh(args: argparse.Namespace) -> None:
    lake_paths = table_path(args.data, RIDES.table), table_path(
        args.data, DRIVERS.table
    )
    ride_filter = RideFilter(*args.hours, args.vehicle_types)
    refresh_dashboard(
        _create_session(args),
        *lake_paths,
        args.output,
        ride_filter,
        args.top,
        args.days,
    )["tiles"].show()


def _build_parser() -> argparse.ArgumentParser:
    session = argparse.ArgumentParser(add_help=False)
    session.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    session.add_argument(
        "--settings",
        type=_read_settings,
        metavar="FILE",
        help="Spark settings as name=value lines",
    )

    parser = argparse.ArgumentParser(prog="fleetlake", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="describe all jobs").set_defaults(
        action=_list_jobs
    )

    run = commands.add_parser(
        "run", parents=[session], help="run one job on a data folder"
    )
    run.set_defaults(action=_run_job)
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--data", required=True, help="the folder with the input tables")
    run.add_argument(
        "--output", help="where the job keeps its tables and checkpoints between runs"
    )
    run.add_argument(
        "--trigger",
        help="for a live result: keep it running, with this time between batches",
    )
    run.add_argument(
        "--cutoff",
        type=_parse_datetime,
        help="for a model: learn from the rides before this UTC time",
    )
    run.add_argument(
        "--subscribed-at",
        type=_parse_datetime,
        help="for a replay from latest: the UTC time of subscribing",
    )
    run.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing it",
    )
    run.add_argument("--rows", type=int, default=24, help="how many rows to show")

    ingest = commands.add_parser(
        "ingest", parents=[session], help="stream both topics into their lakes"
    )
    ingest.set_defaults(action=_ingest)
    ingest.add_argument(
        "--output", required=True, help="the folder for lakes and checkpoints"
    )
    ingest.add_argument(
        "--trigger",
        default=DEFAULT_TRIGGER,
        help=f"the time between batches, or {CATCH_UP}",
    )
    ingest.add_argument(
        "--seconds", type=float, default=math.inf, help="stop after this long"
    )
    for feed in (RIDES.name, DRIVERS.name):
        ingest.add_argument(
            f"--{feed}-folder",
            help="read this folder of messages instead of the broker",
        )
        ingest.add_argument(
            f"--{feed}-start",
            type=parse_start,
            help='latest (the default), earliest or {"0": 42}',
        )

    publish = commands.add_parser(
        "publish",
        parents=[session],
        help="replay both lakes to their topics in time order",
    )
    publish.set_defaults(action=_publish)
    publish.add_argument("--data", required=True, help="the folder with both lakes")
    for feed in (RIDES.name, DRIVERS.name):
        publish.add_argument(
            f"--{feed}-folder",
            help="write to this folder of messages instead of the broker",
        )

    dashboard = commands.add_parser(
        "dashboard", parents=[session], help="refresh the dashboard's tables"
    )
    dashboard.set_defaults(action=_refresh)
    dashboard.add_argument("--data", required=True, help="the folder with both lakes")
    dashboard.add_argument("--output", required=True, help="the folder for the panels")
    dashboard.add_argument(
        "--hours", type=int, nargs=2, default=(0, 23), metavar=("FROM", "TO")
    )
    dashboard.add_argument("--vehicle-types", nargs="*", metavar="CLASS")
    dashboard.add_argument(
        "--days",
        type=date.fromisoformat,
        nargs=2,
        metavar=("FROM", "TO"),
        help="UTC arrival dates",
    )
    dashboard.add_argument(
        "--top", type=int, default=10, help="how many of the busiest drivers to list"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fleetlake").setLevel(logging.INFO)
    args.action(args)
