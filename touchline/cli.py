"""Command-line interface. Run ``python -m touchline --help`` for usage."""

import argparse
import inspect
import json
import logging
import signal
import threading
from collections.abc import Sequence
from datetime import timedelta
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from touchline.plans.feeds import feed_inbox, load_feed
from touchline.registry import discover_jobs
from touchline.schemas import TABLES, MissingTable, SchemaMismatch
from touchline.session import build_session
from touchline.sinks.jdbc import JdbcOffersTable
from touchline.sinks.offers_table import OffersTable, copy_as_offers_table
from touchline.sinks.tables import AppendLog, OutputOwnershipConflict
from touchline.sources.cdc import RULES_TABLE, CapturedTable
from touchline.sources.csv_feed import PAYLOAD_SCHEMAS, read_feed_files
from touchline.sources.inbox import Inbox
from touchline.sources.jdbc import Database
from touchline.sources.kafka import RECORDS_PER_BATCH, KafkaCluster
from touchline.sources.tables import read_table, read_tables
from touchline.streaming.bet_views import (
    ExposureJob,
    OpenBetsChangelogJob,
    OverdueBetsJob,
)
from touchline.streaming.candidates import AlignedFanOutJob, FanOutJob
from touchline.streaming.capture import ChangelogJob, MirrorJob
from touchline.streaming.job import (
    SERVICE_TRIGGER_INTERVAL,
    JobSettings,
    StreamJob,
    stop_after_batch,
)
from touchline.streaming.landing import RAW_LOGS, build_landing_writer
from touchline.streaming.live_rules import RuleTaggingJob
from touchline.streaming.monitors import HeavyKeysJob, OfferWindowsJob
from touchline.streaming.offers import OffersJob, seed_from_history
from touchline.streaming.publishing import build_publishing_writer
from touchline.streaming.raw_offers import AvroOffersJob, JsonOffersJob
from touchline.streaming.rules_topic import RuleConsumerJob, RulePublisherJob
from touchline.streaming.schema_recovery import AvroDecoderJob
from touchline.streaming.sessions import SessionsJob
from touchline.streaming.table_writer import DeadLetterJob, UpsertJob
from touchline.streaming.throttles import CooldownJob, ResendFilterJob

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "offers": OffersJob,
    "offers-json": JsonOffersJob,
    "offers-avro": AvroOffersJob,
    "candidates": FanOutJob,
    "aligned-candidates": AlignedFanOutJob,
    "rule-tagging": RuleTaggingJob,
    "rules-capture": ChangelogJob,
    "rules-publisher": RulePublisherJob,
    "rules-follower": RuleConsumerJob,
    "avro-decoder": AvroDecoderJob,
    "table-mirror": MirrorJob,
    "upsert": UpsertJob,
    "dead-letters": DeadLetterJob,
    "open-bets-changelog": OpenBetsChangelogJob,
    "exposure": ExposureJob,
    "overdue-bets": OverdueBetsJob,
    "resend-filter": ResendFilterJob,
    "cooldown": CooldownJob,
    "sessions": SessionsJob,
    "offer-windows": OfferWindowsJob,
    "heavy-keys": HeavyKeysJob,
}
_LOCATION_PARAMETERS = ("output_dir", "work_dir", "model_dir")


def _list_jobs() -> None:
    for name, job in discover_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0].replace('``', '')}")


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = discover_jobs()[arguments.name]
    path_kwargs = {
        name: arguments.output
        for name in _LOCATION_PARAMETERS
        if name in inspect.signature(job).parameters
    }
    result_df = job(spark, arguments.data, **path_kwargs)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(truncate=40)


def _load_feed(spark: SparkSession, arguments: argparse.Namespace) -> None:
    lines_df = read_feed_files(
        spark, arguments.files, arguments.topic, arguments.first_seq
    )
    log_df = load_feed(lines_df, arguments.topic, arguments.output)
    print(f"The {arguments.topic} log holds {log_df.count()} records.")
    print(
        f"The next load can start at --first-seq {arguments.first_seq + lines_df.count()}."
    )


def _feed_inbox(spark: SparkSession, arguments: argparse.Namespace) -> None:
    feed_inbox(
        Inbox(spark, arguments.inbox),
        arguments.files,
        arguments.topic,
        arguments.output,
    )


def _create_table(spark: SparkSession, arguments: argparse.Namespace) -> None:
    offers_df = read_table(spark, arguments.data, "player_offers")
    copy_as_offers_table(
        offers_df,
        arguments.table,
        plain=arguments.plain,
        constraints=dict(arguments.check),
    )


def _show_table(spark: SparkSession, arguments: argparse.Namespace) -> None:
    df = OffersTable(spark, arguments.table).read()
    (
        df.filter(df["player_id"].isin(arguments.player)) if arguments.player else df
    ).show(truncate=40)


def _deliver_logs(spark: SparkSession, arguments: argparse.Namespace) -> None:
    logs = {name: read_table(spark, arguments.data, name) for name in arguments.logs}
    inbox = Inbox(spark, arguments.inbox)
    if (last_seq := inbox.last_seq()) is not None and last_seq >= arguments.through:
        print(f"Nothing to deliver: the inbox already reaches seq {last_seq}.")
    inbox.deliver(logs, arguments.through)


def _seed_inbox(spark: SparkSession, arguments: argparse.Namespace) -> None:
    inbox = Inbox(spark, arguments.inbox)
    history_tables = ("bets", "rule_changes")
    if inbox.last_seq() not in (None, arguments.cut):
        raise SystemExit("seed needs a new inbox")
    seed_from_history(
        inbox, *read_tables(spark, arguments.data, *history_tables), arguments.cut
    )


def _load_connection_properties(path: str) -> dict[str, str]:
    """Load connection properties from a JSON file to keep passwords off the command line."""
    try:
        return {
            name: str(value)
            for name, value in json.loads(
                Path(path).read_text(encoding="utf-8")
            ).items()
        }
    except (OSError, ValueError, AttributeError) as error:
        raise argparse.ArgumentTypeError(
            f"{path} is not a readable JSON object"
        ) from error


def _build_stream_job(spark: SparkSession, arguments: argparse.Namespace) -> StreamJob:
    database = (
        Database(spark, arguments.jdbc_url, arguments.properties)
        if arguments.jdbc_url
        else None
    )

    def require_option(option: str):
        if (value := getattr(arguments, option)) is None:
            raise SystemExit(
                f"the job {arguments.job} needs --{option.replace('_', '-')}"
            )
        return value

    def read_snapshot(table: CapturedTable) -> DataFrame:
        if database and not arguments.snapshot:
            return database.read(f"{table.schema_name}.{table.table_name}", table.key)
        return spark.read.parquet(require_option("snapshot"))

    job_type, options = STREAM_JOBS[arguments.job], {}
    if job_type is UpsertJob or (issubclass(job_type, OffersJob) and arguments.table):
        target = require_option("table")
        options["table"] = (
            JdbcOffersTable(database, target)
            if database
            else OffersTable(spark, target)
        )
    if job_type in (AvroOffersJob, AvroDecoderJob, RuleConsumerJob):
        options["writer_schemas"] = partial(
            spark.read.parquet, require_option("writer_schemas")
        )
    if job_type in (AvroOffersJob, RulePublisherJob):
        options["schema_id"] = require_option("schema_id")
    max_clock_skew = timedelta(seconds=arguments.clock_slack)
    paths = arguments.inbox, arguments.output, arguments.state
    settings = JobSettings(
        *paths, arguments.partitions, max_clock_skew, arguments.max_batch_bytes
    )
    job = job_type(spark, settings, **options)
    if arguments.take_over:
        if not isinstance(job, OffersJob):
            raise SystemExit("only the offers jobs keep a ledger to take over from")
        job.take_over(*read_tables(spark, arguments.take_over, "bets", "rule_changes"))
    if isinstance(job, ChangelogJob) or (
        isinstance(job, AvroOffersJob) and (database or arguments.snapshot)
    ):
        job.load_snapshot(
            read_snapshot(job.table if isinstance(job, ChangelogJob) else RULES_TABLE)
        )
    return job


def _await_termination(query: StreamingQuery) -> None:
    """Wait for the query to terminate, stopping it gracefully on SIGINT or SIGTERM."""
    stop_requested = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_requested.set())
    try:
        while not stop_requested.is_set() and not query.awaitTermination(1):
            pass
    finally:
        stop_after_batch(query)


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    if arguments.partitions:
        spark.conf.set("spark.sql.shuffle.partitions", arguments.partitions)
    job = _build_stream_job(spark, arguments)
    if arguments.until_caught_up:
        job.catch_up()
    else:
        _await_termination(job.start(interval=arguments.interval))


def _run_landing_stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    topics_by_log = {
        log: names for log in RAW_LOGS if (names := getattr(arguments, log))
    }
    if not topics_by_log:
        raise SystemExit("name the topics to land with --json, --avro or --changes")
    topics = [name for names in topics_by_log.values() for name in names]
    records_df = KafkaCluster(arguments.servers, arguments.properties).stream(
        spark, topics, arguments.batch_size
    )
    _await_termination(
        build_landing_writer(
            records_df, Inbox(spark, arguments.inbox), arguments.state, topics_by_log
        ).start()
    )


def _publish(spark: SparkSession, arguments: argparse.Namespace) -> None:
    send = partial(
        KafkaCluster(arguments.servers, arguments.properties).send,
        topic=arguments.topic,
    )
    writer = build_publishing_writer(
        AppendLog(spark, arguments.log), send, arguments.state, arguments.key
    )
    _await_termination(writer.trigger(processingTime=arguments.interval).start())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="touchline", description="Reward offers from live match events."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default the one that Spark is configured with",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name the jobs and reports that 'run' knows")

    run_parser = subparsers.add_parser(
        "run", help="run a job or report over a folder of tables"
    )
    run_parser.set_defaults(action=_run)
    run_parser.add_argument("name", choices=discover_jobs(), metavar="NAME")
    run_parser.add_argument(
        "--data", required=True, help="folder of <table>.parquet, or catalog:<database>"
    )
    run_parser.add_argument(
        "--output",
        help="where the job writes its tables or model; by default a scratch folder",
    )
    run_parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing its start",
    )

    load_feed_parser = subparsers.add_parser(
        "load-feed", help="load headered CSV files into a topic's log"
    )
    load_feed_parser.set_defaults(action=_load_feed)
    load_feed_parser.add_argument("topic", choices=PAYLOAD_SCHEMAS)
    load_feed_parser.add_argument("files", help="a file, folder or glob")
    load_feed_parser.add_argument("--output", required=True)
    load_feed_parser.add_argument(
        "--first-seq",
        type=int,
        required=True,
        help="seq of the first line; a repeat loads nothing",
    )

    feed_inbox_parser = subparsers.add_parser(
        "feed-inbox", help="deliver headered CSV files to a streaming job"
    )
    feed_inbox_parser.set_defaults(action=_feed_inbox)
    feed_inbox_parser.add_argument("topic", choices=["bets", "match_events"])
    feed_inbox_parser.add_argument("files", help="a file, folder or glob")
    feed_inbox_parser.add_argument("--inbox", required=True)
    feed_inbox_parser.add_argument(
        "--output", required=True, help="where refused lines go"
    )

    create_table_parser = subparsers.add_parser(
        "create-table", help="set up an offers table from a dump of player_offers"
    )
    create_table_parser.set_defaults(action=_create_table)
    create_table_parser.add_argument("--data", required=True)
    create_table_parser.add_argument("--table", required=True)
    create_table_parser.add_argument(
        "--plain",
        action="store_true",
        help="keep it readable as plain Parquet; upserts cost more",
    )
    create_table_parser.add_argument(
        "--check",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "SQL"),
        help="a constraint",
    )

    show_table_parser = subparsers.add_parser(
        "show-table", help="show rows of an offers table"
    )
    show_table_parser.set_defaults(action=_show_table)
    show_table_parser.add_argument("--table", required=True)
    show_table_parser.add_argument("--player", nargs="+", help="only these players")

    deliver_parser = subparsers.add_parser(
        "deliver", help="hand the next rows of stored logs to an inbox"
    )
    deliver_parser.set_defaults(action=_deliver_logs)
    deliver_parser.add_argument(
        "logs",
        nargs="+",
        choices=[name for name in TABLES if "seq" in TABLES[name].names],
    )
    deliver_parser.add_argument("--data", required=True)
    deliver_parser.add_argument("--inbox", required=True)
    deliver_parser.add_argument(
        "--through", type=int, required=True, help="the highest seq to deliver"
    )

    seed_parser = subparsers.add_parser(
        "seed", help="start a new inbox with the open bets and rules of a past moment"
    )
    seed_parser.set_defaults(action=_seed_inbox)
    seed_parser.add_argument("--data", required=True)
    seed_parser.add_argument("--inbox", required=True)
    seed_parser.add_argument(
        "--cut", type=int, required=True, help="the last seq that counts as history"
    )

    land_parser = subparsers.add_parser(
        "land", help="land Kafka topics in an inbox until SIGINT or SIGTERM"
    )
    land_parser.set_defaults(action=_run_landing_stream)
    format_group = land_parser.add_mutually_exclusive_group()
    format_group.add_argument(
        "--json",
        dest="topic_records",
        nargs="+",
        metavar="TOPIC",
        help="topics with JSON values",
    )
    format_group.add_argument(
        "--avro",
        dest="avro_records",
        nargs="+",
        metavar="TOPIC",
        help="topics with Avro values",
    )
    land_parser.add_argument(
        "--changes",
        dest="db_changes",
        nargs="+",
        metavar="TOPIC",
        help="topics of change records",
    )
    land_parser.add_argument(
        "--batch-size",
        type=int,
        default=RECORDS_PER_BATCH,
        help="the most records per delivery",
    )
    for option in ("--servers", "--inbox", "--state"):
        land_parser.add_argument(option, required=True)

    publish_parser = subparsers.add_parser(
        "publish", help="forward a job's log to a Kafka topic until SIGINT or SIGTERM"
    )
    publish_parser.set_defaults(action=_publish)
    publish_parser.add_argument(
        "log",
        help="the log's folder, such as <output>/offers; it must hold a first batch",
    )
    publish_parser.add_argument(
        "--key", default="msg_key", help="the column that keys the messages"
    )
    for option in ("--servers", "--topic", "--state"):
        publish_parser.add_argument(option, required=True)

    stream_parser = subparsers.add_parser(
        "stream", help="run a streaming job until SIGINT or SIGTERM"
    )
    stream_parser.set_defaults(action=_run_stream)
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    for option in ("--inbox", "--output", "--state"):
        stream_parser.add_argument(option, required=True)
    stream_parser.add_argument(
        "--until-caught-up",
        action="store_true",
        help="stop once the inbox has been read",
    )
    stream_parser.add_argument(
        "--table", help="an existing offers table to upsert into"
    )
    stream_parser.add_argument(
        "--jdbc-url",
        help="the database that holds --table and, without --snapshot, the captured one",
    )
    stream_parser.add_argument(
        "--snapshot",
        help="Parquet dump of the captured table, for jobs that follow one",
    )
    stream_parser.add_argument(
        "--writer-schemas", help="Parquet table of the registered Avro schemas"
    )
    stream_parser.add_argument(
        "--schema-id", type=int, help="the registered id of the offer's Avro schema"
    )
    stream_parser.add_argument(
        "--clock-slack",
        type=float,
        default=1,
        help="seconds by which logged_at may run backwards",
    )
    stream_parser.add_argument(
        "--partitions", type=int, help="shuffle partitions of each batch"
    )
    stream_parser.add_argument(
        "--max-batch-bytes",
        type=int,
        help="a larger backlog is worked off in several batches",
    )
    stream_parser.add_argument(
        "--take-over",
        metavar="DATA",
        help="continue --output from its ledger, with this history",
    )

    for subparser in (publish_parser, stream_parser):
        subparser.add_argument(
            "--interval",
            default=SERVICE_TRIGGER_INTERVAL,
            help="time between looks for new input",
        )
    for subparser in (land_parser, publish_parser, stream_parser):
        subparser.add_argument(
            "--properties",
            type=_load_connection_properties,
            default={},
            help="JSON file of connection properties",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        _list_jobs()
        return
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)
    try:
        arguments.action(build_session(arguments.master), arguments)
    except (OutputOwnershipConflict, MissingTable, SchemaMismatch) as error:
        raise SystemExit(f"touchline: {error}") from error
