"""Taxi trips from CSV files, through a message log, into stored tables; and the analyses on top of them."""

from __future__ import annotations

import argparse
import json
import logging
import os
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from curbline import catalog
from curbline.operators import serving
from curbline.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_messages
from curbline.operators.headers import discover_columns
from curbline.operators.records import count_lines, resolve_layouts
from curbline.plans import maintenance, retention
from curbline.plans.batch import BatchJob, EmptyLogError
from curbline.plans.ingestion import ingest_and_summarize, ingest_files
from curbline.quality.files import find_prefix_duplicates, find_missing_columns
from curbline.schemas import HOURLY_TABLE, TRIPS_TABLE
from curbline.session import build_session
from curbline.sources.jdbc import JdbcStore
from curbline.sources.message_log import FileLog, KafkaLog, MessageLog
from curbline.sources.store import ParquetStore, Store
from curbline.sources.trip_files import (
    FORMATS,
    read_header,
    read_trip_files,
    stream_file_paths,
    stream_trip_files,
)
from curbline.streaming.base import DEFAULT_STATE_PARTITIONS, UpsertJob
from curbline.streaming.ingestion import FileFeed, MixedFileFeed
from curbline.streaming.monitors import FeedStretches, QualityMonitor
from curbline.streaming.rollups import (
    ClosedHours,
    CurrentHours,
    DailySummary,
    DistrictDemand,
)
from curbline.streaming.trips import CleanTrips, RecentTrips, ResendFilter

PASSWORD_ENV_VAR = "CURBLINE_JDBC_PASSWORD"

FILE_AUDITS = {
    "columns": lambda files: discover_columns(files.headers),
    "counts": lambda files: count_lines(files.lines, resolve_layouts(files.headers)),
    "missing": lambda files: find_missing_columns(files.headers),
    "copies": lambda files: find_prefix_duplicates(files.lines),
}

MESSAGE_STREAMS = {
    "clean-trips": CleanTrips,
    "current-hours": CurrentHours,
    "closed-hours": ClosedHours,
    "daily-summary": DailySummary,
    "recent-trips": RecentTrips,
    "drop-resends": ResendFilter,
    "quality": QualityMonitor,
    "stretches": FeedStretches,
}

MAINTAINED_TABLES = {
    **MESSAGE_STREAMS,
    "district-demand": partial(DistrictDemand, zones=None),
    "merge-hours": maintenance.MergedHours,
}

Arguments = argparse.Namespace
Parser = argparse.ArgumentParser


def run(spark: SparkSession, args: Arguments) -> None:
    """Publish trip files, load the tables and print the daily summary."""
    _print_rows(
        ingest_and_summarize(
            spark, args.input, args.root, args.format, _build_cleaning_rules(args)
        )
    )


def inspect(spark: SparkSession, args: Arguments) -> None:
    """Look at trip files before publishing them: their columns, line counts, missing fields or copies."""
    _write_or_show(
        FILE_AUDITS[args.audit](read_trip_files(spark, args.input, args.format)), args
    )


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Publish trip files of any layouts to the message log."""
    report = ingest_files(
        spark,
        args.input,
        _create_message_log(spark, args),
        args.format,
        args.delivery,
        refused_path=args.refused,
    )
    _print_json(
        {"published": report.published, "refused_files": report.refused.count()}
    )


def load(spark: SparkSession, args: Arguments) -> None:
    """Append the log's clean trips and their hourly statistics to the tables."""
    if args.jdbc_url and not args.ledger:
        raise ValueError("a load into a database needs --ledger")
    store = _create_store(spark, args)
    job = BatchJob(
        spark,
        _create_message_log(spark, args),
        store,
        args.ledger or store.ledger_path,
        _build_cleaning_rules(args),
    )
    _print_json(asdict(job.run(args.new_only)))


def reload_dates(spark: SparkSession, args: Arguments) -> None:
    """Replace the stored trips of every date that the log covers."""
    trips = clean_messages(
        _create_message_log(spark, args).read(), rules=_build_cleaning_rules(args)
    )
    _print_json(
        {
            "first_new_id": maintenance.reload_dates(
                ParquetStore(spark, args.store), trips
            )
        }
    )


def roll_back(spark: SparkSession, args: Arguments) -> None:
    """Take all that was loaded in a span of time out of both tables, and set it aside."""
    retention.roll_back(
        ParquetStore(spark, args.store),
        args.start,
        args.end,
        ParquetStore(spark, args.set_aside),
    )


def expire(spark: SparkSession, args: Arguments) -> None:
    """Move the trips picked up before a cutoff to cold storage."""
    retention.archive_expired_trips(
        ParquetStore(spark, args.store), args.cutoff, ParquetStore(spark, args.cold)
    )


def spent_files(spark: SparkSession, args: Arguments) -> None:
    """List the files whose rows have all been rolled back or expired, and which can be deleted."""
    store = ParquetStore(spark, args.store)
    _write_or_show(
        store.spent_files(TRIPS_TABLE).union(store.spent_files(HOURLY_TABLE)), args
    )


def merge_hours(spark: SparkSession, args: Arguments) -> None:
    """Merge the log's clean trips into a table with one row per hour, started from the stored hours."""
    table = maintenance.MergedHours(spark, args.table)
    table.start(_create_store(spark, args).read(HOURLY_TABLE))
    _print_json(
        {
            "merged": table.merge(
                args.batch,
                clean_messages(
                    _create_message_log(spark, args).read(),
                    rules=_build_cleaning_rules(args),
                ),
            )
        }
    )


def hourly(spark: SparkSession, args: Arguments) -> None:
    """Print stored hourly statistics, newest day first."""
    _print_rows(
        serving.hourly_stats(
            _create_store(spark, args).read(HOURLY_TABLE),
            args.date,
            args.hour,
            args.limit,
        )
    )


def summary(spark: SparkSession, args: Arguments) -> None:
    """Print trips, mean fare and revenue of one day, or of the latest 30."""
    _print_rows(
        serving.daily_summary(_create_store(spark, args).read(HOURLY_TABLE), args.date)
    )


def trips(spark: SparkSession, args: Arguments) -> None:
    """Print the stored trips with the latest pickups."""
    _print_rows(
        serving.recent_trips(
            _create_store(spark, args).read(TRIPS_TABLE), args.date, args.limit
        )
    )


def feed(spark: SparkSession, args: Arguments) -> None:
    """Publish trip files to the log as they land, each of them once."""
    if args.columns:
        job_type = FileFeed
        files = _read_file_stream(spark, args)
    else:
        job_type = MixedFileFeed
        files = stream_file_paths(spark, args.input, args.piece_size)
    job = job_type(spark, args.root, _create_message_log(spark, args))
    job.start(files, args.every).awaitTermination()
    _print_json({"published": job.published})


def stream(spark: SparkSession, args: Arguments) -> None:
    """Keep a table under the root current while messages arrive."""
    job_type = MESSAGE_STREAMS[args.job]
    state = (
        {"state_partitions": args.state_partitions}
        if issubclass(job_type, UpsertJob)
        else {}
    )
    job = job_type(spark, args.root, _build_cleaning_rules(args), **state)
    job.start(
        _create_message_log(spark, args).stream(args.piece_size), args.every
    ).awaitTermination()


def district_demand(spark: SparkSession, args: Arguments) -> None:
    """Keep the last hour's pickups per district current while zone-layout files land."""
    job = DistrictDemand(
        spark,
        args.root,
        spark.read.parquet(args.zones),
        _build_cleaning_rules(args),
        args.state_partitions,
    )
    job.start(_read_file_stream(spark, args), args.every).awaitTermination()


def current(spark: SparkSession, args: Arguments) -> None:
    """Show or export the table that a streaming job or 'merge-hours' keeps."""
    _write_or_show(MAINTAINED_TABLES[args.job](spark, args.root).read(), args)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named audit, report, model or upkeep job over a data folder."""
    function = catalog.QUERIES[args.name]
    _write_or_show(
        function(
            spark, args.data, **catalog.convert_arguments(function, dict(args.set))
        ),
        args,
    )


def _write_or_show(result: DataFrame, args: Arguments) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _create_message_log(spark: SparkSession, args: Arguments) -> MessageLog:
    if args.log:
        return FileLog(spark, args.log)
    return KafkaLog(
        spark,
        args.kafka_servers,
        args.topic,
        args.topic_partitions,
        dict(args.kafka_option),
    )


def _create_store(spark: SparkSession, args: Arguments) -> Store:
    if args.store:
        return ParquetStore(spark, args.store)
    login = {"user": args.jdbc_user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    properties = {name: value for name, value in login.items() if value} | dict(
        args.jdbc_option
    )
    return JdbcStore(spark, args.jdbc_url, properties)


def _build_cleaning_rules(args: Arguments) -> CleaningRules:
    return CleaningRules(
        **{name: getattr(args, name) for name in asdict(DEFAULT_RULES)}
    )


def _read_file_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    columns = (
        args.columns.split(",") if args.columns else read_header(spark, args.input)
    )
    return stream_trip_files(spark, args.input, columns, args.piece_size)


def _print_json(record: dict) -> None:
    print(json.dumps(record))


def _print_rows(page: DataFrame) -> None:
    """Print the answer of a look-up, which has a thousand rows at most, as one JSON object per line."""
    options = "map('ignoreNullFields', 'false', 'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"
    for (line,) in page.selectExpr(f"to_json(struct(*), {options})").collect():
        print(line)


def _setting(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _file_options(parser: Parser) -> None:
    parser.add_argument(
        "--input", required=True, help="a trip file, a folder of them or a pattern"
    )
    parser.add_argument(
        "--format",
        choices=FORMATS,
        default="csv",
        help="CSV files, or a Parquet table of their lines",
    )


def _landing_options(parser: Parser) -> None:
    parser.add_argument(
        "--input", required=True, help="the folder in which CSV files land"
    )
    parser.add_argument(
        "--columns", help="the header that all of them must have, separated by commas"
    )


def _log_options(parser: Parser) -> None:
    place = parser.add_mutually_exclusive_group(required=True)
    place.add_argument("--log", help="the folder of a file log")
    place.add_argument("--kafka-servers", help="the brokers of a Kafka log")
    parser.add_argument(
        "--kafka-option",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    parser.add_argument("--topic", default="trips")
    parser.add_argument(
        "--topic-partitions",
        type=int,
        help="lets a load of new messages skip the old ones unread",
    )


def _store_options(parser: Parser) -> None:
    place = parser.add_mutually_exclusive_group(required=True)
    place.add_argument("--store", help="the folder of the Parquet tables")
    place.add_argument(
        "--jdbc-url",
        help=f"the database of the tables; its password is read from {PASSWORD_ENV_VAR}",
    )
    parser.add_argument("--jdbc-user")
    parser.add_argument(
        "--jdbc-option",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )


def _rule_options(parser: Parser) -> None:
    limits = parser.add_argument_group("cleaning rules")
    for name, default in asdict(DEFAULT_RULES).items():
        if name.startswith(("min_", "max_")):
            limits.add_argument(
                f"--{name.replace('_', '-')}",
                type=float,
                default=default,
                help="default: %(default)s",
            )
    limits.add_argument(
        "--reject-oversized",
        action="store_true",
        help="drop trips too large to store; do not fail",
    )


def _date_option(parser: Parser) -> None:
    parser.add_argument("--date", help="a pickup date such as 2017-03-10")


def _output_option(parser: Parser) -> None:
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet (default: show the first rows)",
    )


def _stream_options(parser: Parser) -> None:
    parser.add_argument(
        "--root", required=True, help="the folder for the job's progress and tables"
    )
    parser.add_argument(
        "--every", help="an interval such as '1 minute' (default: stop when caught up)"
    )
    parser.add_argument(
        "--piece-size",
        type=int,
        help="the most files, or Kafka messages, to take at a time",
    )


def _state_option(parser: Parser) -> None:
    about = "the tasks that hold an aggregating job's state; fixed by its first run (default: %(default)s)"
    parser.add_argument(
        "--state-partitions", type=int, default=DEFAULT_STATE_PARTITIONS, help=about
    )


def _parquet_store_option(parser: Parser) -> None:
    parser.add_argument(
        "--store", required=True, help="the folder of the Parquet tables"
    )


def _format_query_list() -> str:
    lines = ["queries:"]
    for name, function in catalog.QUERIES.items():
        settings = "".join(
            f" [{parameter}={value}]"
            for parameter, value in catalog.get_default_params(function).items()
        )
        lines += [f"  {name}{settings}", f"      {catalog.get_description(function)}"]
    return "\n".join(lines)


def build_parser() -> Parser:
    parser = Parser(prog="curbline", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master (default: that of spark-submit, or local)"
    )
    parser.add_argument(
        "--conf", type=_setting, action="append", default=[], metavar="NAME=VALUE"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable[[SparkSession, Arguments], None],
        *option_groups: Callable[[Parser], None],
    ) -> Parser:
        own = commands.add_parser(
            action.__name__.replace("_", "-"),
            help=action.__doc__,
            description=action.__doc__,
        )
        own.set_defaults(action=action)
        for add_options in option_groups:
            add_options(own)
        return own

    own = command(run, _file_options, _rule_options)
    own.add_argument(
        "--root", required=True, help="the folder for the log and the tables"
    )
    command(inspect, _file_options, _output_option).add_argument(
        "audit", choices=FILE_AUDITS
    )
    own = command(ingest, _file_options, _log_options)
    own.add_argument(
        "--delivery",
        help="a name for these files; a file log takes each name only once",
    )
    own.add_argument(
        "--refused", help="the folder of a table to which refused files are added"
    )

    own = command(load, _log_options, _store_options, _rule_options)
    own.add_argument(
        "--new-only",
        action="store_true",
        help="take only the messages that no earlier load took",
    )
    own.add_argument(
        "--ledger", help="the folder for the record of loads (default: inside --store)"
    )

    own = command(roll_back, _parquet_store_option)
    own.add_argument(
        "--start",
        required=True,
        help="the first load time to undo, such as 2017-03-10T08:00",
    )
    own.add_argument(
        "--end", required=True, help="the first load time after it to keep"
    )
    own.add_argument(
        "--set-aside", required=True, help="the folder of the store that gets the rows"
    )
    own = command(expire, _parquet_store_option)
    own.add_argument("--cutoff", required=True, help="the first pickup time to keep")
    own.add_argument(
        "--cold", required=True, help="the folder of the store that gets the trips"
    )
    command(spent_files, _parquet_store_option, _output_option)

    command(reload_dates, _log_options, _parquet_store_option, _rule_options)
    own = command(merge_hours, _log_options, _store_options, _rule_options)
    own.add_argument("--table", required=True, help="the folder of the merged table")
    own.add_argument(
        "--batch",
        required=True,
        help="a name for these trips; each name is merged only once",
    )

    own = command(hourly, _store_options, _date_option)
    own.add_argument("--hour", type=int)
    own.add_argument("--limit", type=int, default=serving.DEFAULT_HOURS)
    command(summary, _store_options, _date_option)
    command(trips, _store_options, _date_option).add_argument(
        "--limit", type=int, default=serving.DEFAULT_TRIPS
    )

    command(feed, _landing_options, _log_options, _stream_options)
    own = command(stream, _log_options, _stream_options, _state_option, _rule_options)
    own.add_argument("job", choices=MESSAGE_STREAMS)
    own = command(
        district_demand, _landing_options, _stream_options, _state_option, _rule_options
    )
    own.add_argument(
        "--zones", required=True, help="the Parquet table of the city's zones"
    )

    own = command(current, _output_option)
    own.add_argument("job", choices=MAINTAINED_TABLES)
    own.add_argument("--root", required=True, help="the job's folder")

    own = command(query, _output_option)
    own.epilog, own.formatter_class = (
        _format_query_list(),
        argparse.RawDescriptionHelpFormatter,
    )
    own.add_argument("name", choices=catalog.QUERIES, metavar="NAME")
    own.add_argument(
        "--data",
        required=True,
        help="a folder of Parquet tables, or the root that 'run' filled",
    )
    own.add_argument(
        "--set", type=_setting, action="append", default=[], metavar="PARAMETER=VALUE"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("curbline").setLevel(logging.INFO)
    try:
        args.action(build_session(args.master, dict(args.conf)), args)
    except (ValueError, EmptyLogError, AnalysisException) as error:
        sys.exit(f"curbline: {error}")
