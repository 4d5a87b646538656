"""Command-line interface. Cluster and broker settings come from the Spark configuration."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime
from itertools import groupby

from kerbflow.analytics.dashboard import (
    REFRESH_INTERVALS_S,
    generate_refresh_times,
    run_refresh_loop,
)
from kerbflow.analytics.scope import Scope
from kerbflow.feeds import FEEDS, Feed
from kerbflow.plans.catalog import PLANS
from kerbflow.session import build_session
from kerbflow.sources import avro_files, json_files, landing
from kerbflow.sources.files import list_files
from kerbflow.sources.kafka import KafkaTopic, get_configured_topic
from kerbflow.sources.messages import TOPIC_PARTITIONS, capture_messages
from kerbflow.sources.storage import Folder, scratch_tables
from kerbflow.sources.tables import Tables
from kerbflow.streaming.job import ALLOWED_LATENESS_MIN, StreamJob
from kerbflow.streaming.reporting import publish_reports, build_zone_overview
from kerbflow.streaming.services import SERVICES, start_services

_FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}
_JOB_OPTIONS = (
    "as_of",
    "hours",
    "zones",
    "interval_s",
    "lateness_min",
    "train_until",
    "out",
)


def _list_jobs(_args: argparse.Namespace) -> None:
    for area, plans in groupby(PLANS.items(), key=lambda item: item[1].area):
        print(area)
        for name, plan in plans:
            print(f"  {name:32} {plan.summary}")


def _parse_job_options(args: argparse.Namespace) -> dict[str, object]:
    """Convert CLI options to job keyword arguments. Exit on a missing or unsupported option."""
    job_params = inspect.signature(PLANS[args.job].run).parameters
    cli_options = {name: vars(args)[name] for name in _JOB_OPTIONS}
    options = {name: value for name, value in cli_options.items() if value is not None}
    if job_params.keys() & {"scope", "as_of"} and "as_of" not in options:
        raise SystemExit(f"{args.job} needs --as-of, the time to report for")
    if "scope" in job_params:
        scope = {
            name: options.pop(name)
            for name in ("as_of", "hours", "zones")
            if name in options
        }
        options["scope"] = Scope(**scope)
    if unsupported := options.keys() - job_params.keys():
        raise SystemExit(f"{args.job} does not take: {', '.join(sorted(unsupported))}")
    return options


def _run_job(args: argparse.Namespace) -> None:
    options = _parse_job_options(args)
    result_df = PLANS[args.job].run(build_session(args.job), args.data_dir, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=False)


def _get_topic(feed: Feed) -> KafkaTopic:
    topic = get_configured_topic(build_session(), feed)
    if topic is None:
        raise SystemExit(
            f"set spark.kerbflow.{feed.name}.servers, .topic, .username and .password"
        )
    return topic


def _run_stream(args: argparse.Namespace) -> None:
    spark = build_session()
    if args.captured:
        topics = {
            feed: Tables(spark, args.captured).stream(feed.message_table)
            for feed in FEEDS
        }
    else:
        topics = {feed: _get_topic(feed).subscribe(spark) for feed in FEEDS}
    dimensions_dir = args.dimensions or args.captured
    folder = Folder(spark, args.out)
    with StreamJob(
        "live", folder, live=not args.once, lateness_min=args.lateness_min
    ) as job:
        start_services(
            job, topics, args.services, dimensions_dir and Tables(spark, dimensions_dir)
        )
        job.supervise()


def _run_dashboard(args: argparse.Namespace) -> None:
    tables = Tables(build_session(), args.data_dir)
    refresh_times = generate_refresh_times(args.interval_s)
    scopes = (
        Scope(as_of, args.hours, args.zones or tables.zones) for as_of in refresh_times
    )
    for summary_df in run_refresh_loop(tables, scopes, Folder(tables.spark, args.out)):
        summary_df.show(truncate=False)


def _run_report(args: argparse.Namespace) -> None:
    build_zone_overview(publish_reports(Folder(build_session(), args.out))).show(
        truncate=False
    )


def _publish(args: argparse.Namespace) -> None:
    feed = _FEEDS_BY_NAME[args.feed]
    topic = _get_topic(feed)
    events_df = Tables(build_session(), args.data_dir).read(feed.table)
    with scratch_tables(events_df.sparkSession) as store:
        topic.publish(store(capture_messages(events_df, feed, args.partitions)))


def _run_import(args: argparse.Namespace) -> None:
    spark = build_session()
    feed = _FEEDS_BY_NAME[args.feed]
    files = json_files.read_json_folder(spark, args.folder)
    _events_df, report = json_files.import_files(files, feed, Folder(spark, args.out))
    print(report)


def _run_avro_import(args: argparse.Namespace) -> None:
    spark = build_session()
    feed = _FEEDS_BY_NAME[args.feed]
    source = Folder(spark, args.folder)
    target = Folder(spark, args.out)
    events_df, rejected_df = avro_files.import_avro(source, feed, target)
    print(f"{events_df.count()} events, {rejected_df.count()} rejected records")


def _run_consolidate(args: argparse.Namespace) -> None:
    spark = build_session()
    feed = _FEEDS_BY_NAME[args.feed]
    files = list_files(spark, args.folder)
    events_df, unreadable_df = landing.consolidate(files, feed, Folder(spark, args.out))
    print(f"{events_df.count()} events, {unreadable_df.count()} unreadable files")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kerbflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler, help_text: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(action=handler)
        return subparser

    add_command("list", _list_jobs, "list the ready-made jobs")

    run = add_command("run", _run_job, "run a ready-made job over a data folder")
    run.add_argument("job", choices=PLANS, metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "--save", help="write the result here as Parquet instead of showing it"
    )
    run.add_argument(
        "--out", help="where a job that writes keeps its outputs and progress"
    )
    run.add_argument(
        "--as-of", type=datetime.fromisoformat, help="such as 2025-03-08T19:30Z"
    )
    run.add_argument(
        "--hours", type=int, help="the dashboard's look-back, or a retention"
    )
    run.add_argument("--zones", nargs="+", help="the dashboard's zones")
    run.add_argument(
        "--interval-s", type=int, help="the seconds between dashboard refreshes"
    )
    run.add_argument(
        "--lateness-min", type=int, help="rows later than this are set aside"
    )
    run.add_argument(
        "--train-until", type=datetime.fromisoformat, help="where a backtest splits"
    )

    stream = add_command("stream", _run_stream, "ingest both topics until stopped")
    stream.add_argument("out")
    stream.add_argument(
        "--with", dest="services", nargs="+", choices=SERVICES, default=[]
    )
    stream.add_argument(
        "--captured", help="read this data folder's topics instead of the broker"
    )
    stream.add_argument(
        "--once", action="store_true", help="handle what is waiting, then stop"
    )
    stream.add_argument(
        "--dimensions", help="the data folder for enrichment and density"
    )
    stream.add_argument(
        "--lateness-min", type=int, default=ALLOWED_LATENESS_MIN, help="as for run"
    )

    dashboard = add_command(
        "dashboard", _run_dashboard, "refresh the dashboard until stopped"
    )
    dashboard.add_argument("data_dir")
    dashboard.add_argument("out")
    dashboard.add_argument(
        "--interval-s", type=int, choices=REFRESH_INTERVALS_S, default=30
    )
    dashboard.add_argument("--hours", type=int, default=24, help="the look-back")
    dashboard.add_argument(
        "--zones", nargs="+", help="by default, those of the zones table"
    )

    report = add_command(
        "report", _run_report, "store the zone reports from a stream's window outputs"
    )
    report.add_argument("out", help="the folder of a stream that runs with analytics")

    publish = add_command(
        "publish", _publish, "replay a landed feed into its broker topic"
    )
    publish.add_argument("feed", choices=_FEEDS_BY_NAME)
    publish.add_argument("data_dir")
    publish.add_argument(
        "--partitions", type=int, default=TOPIC_PARTITIONS, help="of the topic"
    )

    for loader in (
        add_command(
            "import", _run_import, "load a folder of JSON exports into a Parquet table"
        ),
        add_command(
            "import-avro",
            _run_avro_import,
            "load a folder of Avro files into a Parquet table",
        ),
        add_command(
            "consolidate",
            _run_consolidate,
            "rewrite a folder of tiny Parquet files as one table",
        ),
    ):
        loader.add_argument("feed", choices=_FEEDS_BY_NAME)
        loader.add_argument("folder")
        loader.add_argument("out")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kerbflow").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.action(args)
