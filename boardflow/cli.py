"""Load a job board's exports, replicate its changes and report on them."""

from __future__ import annotations

import logging
import os
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from boardflow.capture.publish import ALLOW_LIST, TOPIC_PARTITIONS, publish_snapshots
from boardflow.capture.replay import replay_dead_letters
from boardflow.capture.republish import republish_changes
from boardflow.catalog import (
    discover_jobs,
    parse_settings,
    get_job_settings,
    accepts_database,
)
from boardflow.ingest.quote_aware import load_quoted_files
from boardflow.ingest.repair import repair_files
from boardflow.ingest.search_load import load_search_files
from boardflow.ingest.source_table import SourceTable, set_offsets
from boardflow.ingest.tracking_load import load_tracking_files
from boardflow.plans.flows import (
    run_search_flow,
    run_tracking_database_flow,
    run_tracking_flow,
)
from boardflow.plans.streams import STREAMS, StreamSetup
from boardflow.replication.apply import apply_changes
from boardflow.replication.restore import backfill, resync
from boardflow.schemas import CAPTURED_TABLES, SEARCH, TRACKING, CapturedTable
from boardflow.session import build_session, materialize
from boardflow.sinks.database import Database, DatabaseTable
from boardflow.sinks.database_sink import open_sink
from boardflow.sinks.keyed_sink import KeyedSink
from boardflow.sinks.store import Store
from boardflow.sources.dataset import read_table
from boardflow.sources.exports import read_progress_files
from boardflow.sources.topics import KafkaTopics, MessageSource, TopicFolder
from boardflow.streaming.dashboard import Dashboard
from boardflow.streaming.file_arrivals import watch_landing_folder
from boardflow.streaming.health import HealthMonitor
from boardflow.streaming.job import RunOptions
from boardflow.streaming.supervisor import run_streams
from boardflow.streaming.topic_copy import copy_topics, send_to_kafka

TABLES = {"search": SEARCH, "tracking": TRACKING}
# Credentials come from the environment, which keeps them out of process lists and shell histories.
JDBC_VARIABLES = {"user": "BOARDFLOW_JDBC_USER", "password": "BOARDFLOW_JDBC_PASSWORD"}
SOURCE_JDBC_VARIABLES = {
    "user": "BOARDFLOW_SOURCE_JDBC_USER",
    "password": "BOARDFLOW_SOURCE_JDBC_PASSWORD",
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("boardflow").setLevel(logging.INFO)
    args.command(args)


def _jobs(_: Namespace) -> None:
    """List the jobs available to `run`."""
    for name, job in discover_jobs().items():
        settings = "".join(
            f" [{setting}={default}]"
            for setting, default in get_job_settings(job).items()
        )
        print(f"{name}{settings}\n    {job.__doc__.splitlines()[0]}")


def _run(args: Namespace) -> None:
    """Run a job on a dataset folder. If a database is given, reports are appended to a table named after the job."""
    job = discover_jobs()[args.job]
    settings = parse_settings(job, dict(args.set))
    database = _get_database(args)
    if accepts_database(job):
        settings["database"] = database
    result_df = job(_get_spark(), args.data_dir, **settings)
    if database and not accepts_database(job):
        result_df = materialize(result_df)
        database.append(result_df, args.job)
    _write_or_show(result_df, args.output)


def _repair(args: Namespace) -> None:
    """Repair raw tracking exports and write them as pipe-delimited files."""
    print(repair_files(_get_spark(), args.files, args.folder))


def _load(args: Namespace) -> None:
    """Load export files into a source table, resuming where the last load stopped."""
    load_files = load_search_files if args.kind == "search" else load_tracking_files
    print(
        load_files(
            _get_spark(), args.files, args.offsets, args.table, _get_database(args)
        )
    )


def _set_offsets(args: Namespace) -> None:
    """Set the loader offsets from progress files, each named after its export file."""
    set_offsets(read_progress_files(_get_spark(), args.files), args.offsets)


def _load_quoted(args: Namespace) -> None:
    """Parse raw tracking exports as CSV, preserving commas inside quoted fields."""
    load_quoted_files(_get_spark(), args.files, args.table)


def _watch(args: Namespace) -> None:
    """Load tracking exports as they arrive in a landing folder."""
    target = SourceTable(_get_spark(), args.table, TRACKING, _get_database(args))
    watch_landing_folder(
        args.landing, target, args.checkpoint, interval=args.interval
    ).awaitTermination()


def _snapshot(args: Namespace) -> None:
    """Read the source tables from a dataset or database, and publish every row as a snapshot message."""
    spark = _get_spark()
    database = _get_database(args)

    def read_source(table: CapturedTable) -> DataFrame:
        if database:
            # Materialize because publishing scans the rows more than once, and a live table could change in between.
            return materialize(DatabaseTable.of_source(spark, database, table).read())
        return read_table(spark, args.data_dir, table.name)

    sources = {
        table: read_source(table)
        for table in CAPTURED_TABLES
        if table.qualified_name in args.allow
    }
    print(publish_snapshots(sources, args.topics, args.allow))


def _stream(args: Namespace) -> None:
    """Run streams concurrently, each with its own store and checkpoint, and record their health."""
    spark = _get_spark()
    jobs = {
        name: STREAMS[name](
            StreamSetup(
                spark, f"{args.folder}/{name}", args.postings, _get_database(args)
            )
        )
        for name in args.names
    }
    monitor = HealthMonitor(Store(spark, f"{args.folder}/health"), args.stall_seconds)
    options = RunOptions(args.max_rows, args.interval, sample_rows=args.sample)
    run_streams(
        jobs, _get_message_source(args), args.checkpoints, options, monitor=monitor
    )


def _copy_topics(args: Namespace) -> None:
    """Copy the topics into a dataset as input for `run` jobs."""
    copy_topics(
        _get_message_source(args),
        args.data_dir,
        args.checkpoint,
        args.max_rows,
        args.interval,
    ).awaitTermination()


def _send(args: Namespace) -> None:
    """Send the messages in a topic folder, such as a published snapshot, to a Kafka cluster."""
    kafka = KafkaTopics(_get_spark(), args.servers, dict(args.kafka_option))
    send_to_kafka(
        TopicFolder(_get_spark(), args.topics), kafka, args.checkpoint, args.interval
    ).awaitTermination()


def _republish(args: Namespace) -> None:
    """Deduplicate a topic folder's changes and republish them in log order to a new folder and optionally Kafka."""
    spark = _get_spark()
    broker = (
        KafkaTopics(spark, args.broker, dict(args.kafka_option))
        if args.broker
        else None
    )
    messages_df = TopicFolder(spark, args.topics).read()
    target = TopicFolder(spark, args.folder)
    _write_or_show(
        republish_changes(messages_df, target, args.partitions, broker), args.output
    )


def _replay(args: Namespace) -> None:
    """Repair a topic folder's malformed messages, and publish them to another folder for the sink streams."""
    print(
        replay_dead_letters(
            TopicFolder(_get_spark(), args.topics).read(),
            TopicFolder(_get_spark(), args.folder),
        )
    )


def _dashboard(args: Namespace) -> None:
    """Count the postings per minor category in a search sink, even while a stream is writing to it."""
    dashboard = Dashboard(_get_spark(), args.sink, _get_database(args))
    if args.refresh_seconds:
        dashboard.follow(
            lambda counts: _write_or_show(counts, None),
            wait=lambda: time.sleep(args.refresh_seconds),
        )
    else:
        _write_or_show(dashboard.refresh().drop("first_count"), args.output)


def _apply(args: Namespace) -> None:
    """Merge the inserts, updates and deletes from a topic folder into a sink."""
    print(apply_changes(TopicFolder(_get_spark(), args.topics).read(), _sink(args)))


def _resync(args: Namespace) -> None:
    """Resynchronize a sink to match a Parquet dump of its source table."""
    resync(_get_spark().read.parquet(args.dump), _sink(args))


def _backfill(args: Namespace) -> None:
    """Backfill a sink's missing rows from a Parquet dump."""
    backfill(_get_spark().read.parquet(args.dump), _sink(args))


def _flow(args: Namespace) -> None:
    """Run the end-to-end pipeline from export files through a source table, topic and stream into a sink."""
    run_flow = run_search_flow if args.kind == "search" else run_tracking_flow
    _write_or_show(run_flow(_get_spark(), args.files, args.folder), args.output)


def _database_flow(args: Namespace) -> None:
    """Load pipe-delimited tracking files through source and sink databases, and report each line's outcome."""
    source = Database(args.source_url, _read_credentials(SOURCE_JDBC_VARIABLES))
    sink = Database(args.sink_url, _read_credentials(JDBC_VARIABLES))
    options = RunOptions(args.max_rows, sample_rows=args.sample)
    outcomes_df = run_tracking_database_flow(
        _get_spark(), args.files, args.folder, source, sink, args.offsets, options
    )
    _write_or_show(outcomes_df, args.output)


def _show(args: Namespace) -> None:
    """Show or export a table from a store."""
    store = Store(_get_spark(), args.store)
    _write_or_show(store.read(store.table(args.table)), args.output)


def _unused(args: Namespace) -> None:
    """List the superseded folders in a store."""
    for folder in Store(_get_spark(), args.store).unused_folders():
        print(folder)


def _get_spark() -> SparkSession:
    return build_session("boardflow")


def _read_credentials(env_vars: Mapping[str, str]) -> dict[str, str]:
    return {
        name: os.environ[env_var]
        for name, env_var in env_vars.items()
        if env_var in os.environ
    }


def _get_database(args: Namespace) -> Database | None:
    return (
        Database(args.jdbc_url, _read_credentials(JDBC_VARIABLES))
        if args.jdbc_url
        else None
    )


def _get_message_source(args: Namespace) -> MessageSource:
    if args.kafka:
        return KafkaTopics(_get_spark(), args.kafka, dict(args.kafka_option))
    return TopicFolder(_get_spark(), args.topics)


def _sink(args: Namespace) -> KeyedSink:
    return open_sink(_get_spark(), args.sink, TABLES[args.kind], _get_database(args))


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)


def _parse_assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


_ASSIGNMENT_OPTIONS = {
    "action": "append",
    "default": [],
    "type": _parse_assignment,
    "metavar": "NAME=VALUE",
}
_ARGUMENTS = {
    "kind": {"choices": TABLES},
    "names": {"nargs": "+", "choices": STREAMS},
    "--allow": {
        "nargs": "+",
        "default": ALLOW_LIST,
        "help": "tables to capture, as schema.table",
    },
    "--broker": {
        "metavar": "SERVERS",
        "help": "send the records to this Kafka cluster",
    },
    "--data-dir": {"help": "a dataset folder"},
    "--interval": {
        "help": "keep running with a batch at this interval, such as '10 seconds'"
    },
    "--jdbc-url": {
        "help": f"the database of the table; credentials come from {' and '.join(JDBC_VARIABLES.values())}"
    },
    "--kafka": {
        "metavar": "SERVERS",
        "help": "read the topics from this Kafka cluster",
    },
    "--kafka-option": {
        **_ASSIGNMENT_OPTIONS,
        "help": "a further option of Spark's Kafka connector",
    },
    "--max-rows": {"type": int, "help": "the most messages per batch"},
    "--offsets": {"help": "the store that holds each file's offset"},
    "--output": {
        "help": "write all rows to this new Parquet folder instead of showing the first"
    },
    "--partitions": {
        "type": int,
        "default": TOPIC_PARTITIONS,
        "help": "the partitions of each new topic",
    },
    "--postings": {
        "help": "a Parquet dump of the postings, for the streams that look them up"
    },
    "--refresh-seconds": {
        "type": float,
        "help": "keep showing the counts and their growth, with this pause",
    },
    "--sample": {
        "type": int,
        "default": 0,
        "metavar": "ROWS",
        "help": "log each batch's schema and first rows",
    },
    "--set": {**_ASSIGNMENT_OPTIONS, "help": "a parameter of the job"},
    "--stall-seconds": {
        "type": float,
        "default": 600,
        "help": "alert after this long without a finished batch",
    },
    "--topics": {"help": "read the topics from this folder"},
}


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="boardflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    argument_specs = {
        **_ARGUMENTS,
        "job": {"choices": discover_jobs(), "metavar": "job"},
    }

    def add_command(
        name: str,
        handler: Callable[[Namespace], None],
        *arguments: str,
        one_of: Sequence[str] = (),
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for argument in arguments:
            subparser.add_argument(argument, **argument_specs.get(argument, {}))
        if one_of:
            exclusive_group = subparser.add_mutually_exclusive_group(required=True)
            for argument in one_of:
                exclusive_group.add_argument(argument, **argument_specs[argument])

    add_command("jobs", _jobs)
    add_command("run", _run, "job", "data_dir", "--set", "--output", "--jdbc-url")
    add_command("repair", _repair, "files", "folder")
    add_command("load", _load, "kind", "files", "table", "--offsets", "--jdbc-url")
    add_command("set-offsets", _set_offsets, "files", "offsets")
    add_command("load-quoted", _load_quoted, "files", "table")
    add_command(
        "watch", _watch, "landing", "table", "checkpoint", "--interval", "--jdbc-url"
    )
    add_command(
        "snapshot", _snapshot, "topics", "--allow", one_of=("--data-dir", "--jdbc-url")
    )
    source_options = ("--kafka", "--topics")
    read_options = ("--kafka-option", "--max-rows", "--interval")
    stream_options = ("--postings", "--jdbc-url", "--stall-seconds", "--sample")
    add_command(
        "stream",
        _stream,
        "names",
        "folder",
        "checkpoints",
        *read_options,
        *stream_options,
        one_of=source_options,
    )
    add_command(
        "copy-topics",
        _copy_topics,
        "data_dir",
        "checkpoint",
        *read_options,
        one_of=source_options,
    )
    add_command(
        "send", _send, "topics", "servers", "checkpoint", "--kafka-option", "--interval"
    )
    add_command(
        "republish",
        _republish,
        "topics",
        "folder",
        "--partitions",
        "--broker",
        "--kafka-option",
        "--output",
    )
    add_command("replay", _replay, "topics", "folder")
    add_command(
        "dashboard", _dashboard, "sink", "--jdbc-url", "--refresh-seconds", "--output"
    )
    add_command("apply", _apply, "kind", "topics", "sink", "--jdbc-url")
    add_command("resync", _resync, "kind", "dump", "sink", "--jdbc-url")
    add_command("backfill", _backfill, "kind", "dump", "sink", "--jdbc-url")
    add_command("flow", _flow, "kind", "files", "folder", "--output")
    flow_options = ("--offsets", "--max-rows", "--sample", "--output")
    add_command(
        "database-flow",
        _database_flow,
        "files",
        "folder",
        "source_url",
        "sink_url",
        *flow_options,
    )
    add_command("show", _show, "store", "table", "--output")
    add_command("unused", _unused, "store")
    return parser
