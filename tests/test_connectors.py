"""Kafka and JDBC connector tests that run without an external server."""

import json
from datetime import datetime, timedelta

import duckdb
import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameReader, DataFrameWriter

from tests.support.compare import assert_same_rows
from tests.support.story import ScenarioBuilder
from tests.support.tables import create_df
from touchline.cli import main
from touchline.functions.avro_writer import build_avro_schema
from touchline.schemas import BET, MATCH_EVENT, OFFER, TABLES
from touchline.sinks.jdbc import JdbcOffersTable
from touchline.sinks.keyed_log import as_avro_records, from_avro_records
from touchline.sources.inbox import Inbox
from touchline.sources.jdbc import Database, RejectedWrite, build_partition_predicates
from touchline.streaming.job import JobSettings
from touchline.streaming.landing import land_batch, build_landing_writer
from touchline.streaming.publishing import as_messages, build_publishing_writer
from touchline.streaming.raw_offers import AvroOffersJob
from touchline.streaming.table_writer import UpsertJob

KAFKA_SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"


def test_landing_interleaves_partitions_by_timestamp_and_preserves_offset_order(
    split_spark, tmp_path
):
    messages = [
        ("bets", 0, 1),
        ("rules", 0, 2),
        ("bets", 1, 5),
        ("bets", 2, 0),
        ("rules", 1, 6),
    ]
    rows = [
        (b"k", None, topic, 0, offset, datetime(2026, 1, 1) + timedelta(seconds=secs))
        for topic, offset, secs in messages
    ]
    records_df = create_df(split_spark, rows[::-1], KAFKA_SCHEMA)
    inbox = Inbox(split_spark, tmp_path / "inbox")
    records_df.write.parquet(f"{tmp_path}/broker")

    stream_df = split_spark.readStream.schema(KAFKA_SCHEMA).parquet(
        f"{tmp_path}/broker"
    )
    topics = {"topic_records": ["bets", "rules"]}
    build_landing_writer(stream_df, inbox, f"{tmp_path}/state", topics).trigger(
        availableNow=True
    ).start().awaitTermination()
    land_batch(records_df, 0, inbox, topics)
    landed = split_spark.read.parquet(inbox.folder.path).orderBy("seq").collect()
    assert [(row.topic, row.log_offset) for row in landed] == [
        (topic, offset) for topic, offset, _ in messages
    ]
    assert {(row.msg_key, row.msg_value, row.log) for row in landed} == {
        ("k", None, "topic_records")
    }


def test_landing_rejects_inbox_written_by_another_producer(spark, tmp_path):
    inbox = Inbox(spark, tmp_path)
    inbox.deliver(ScenarioBuilder().bet("a").frames(spark), through=1)
    with pytest.raises(ValueError, match="did not deliver"):
        land_batch(
            create_df(spark, [], KAFKA_SCHEMA), 0, inbox, {"topic_records": ["bets"]}
        )


def test_publishes_offers_from_avro_topics_and_cdc_records(spark, tmp_path):
    scenario = ScenarioBuilder().bet("a", player="p").event().event()
    settings = JobSettings.under(tmp_path, partitions=2)
    payload_schemas = {"bets": BET, "match_events": MATCH_EVENT}
    rule = {"event_type": "GOAL", "min_stake": 5, "reward": "edited", "active": True}
    cdc_update = json.dumps(
        {
            "op": "u",
            "after": rule,
            "source": {"schema": "public", "table": "offer_rules"},
        }
    )
    messages = [
        (None, cdc_update.encode(), "changes", 0, 0, datetime(2026, 1, 1, 0, 2, 30))
    ]
    registry = []
    for schema_id, (topic, df) in enumerate(
        scenario.frames(spark, payload_schemas).items()
    ):
        registry.append(
            (schema_id, topic, 1, build_avro_schema(payload_schemas[topic]))
        )
        for row in as_avro_records(df, payload_schemas[topic], schema_id).collect():
            messages.append(
                (
                    row.msg_key.encode(),
                    row.msg_value,
                    topic,
                    0,
                    row.seq,
                    datetime(2026, 1, 1, 0, row.seq),
                )
            )
    topics = {"avro_records": list(payload_schemas), "db_changes": ["changes"]}
    land_batch(
        create_df(spark, messages, KAFKA_SCHEMA),
        0,
        Inbox(spark, settings.inbox),
        topics,
    )

    job = AvroOffersJob(
        spark,
        settings,
        lambda: create_df(spark, registry, TABLES["writer_schemas"]),
        schema_id=9,
    )
    job.load_snapshot(
        ScenarioBuilder().rule(reward="original").frames(spark)["rule_changes"]
    )
    job.catch_up()
    published = []
    for _ in range(2):
        writer = build_publishing_writer(
            job.offers,
            lambda df: published.extend(df.collect()),
            f"{tmp_path}/publisher",
        )
        writer.trigger(availableNow=True).start().awaitTermination()
    offers = from_avro_records(
        create_df(spark, published, "msg_key string, msg_value binary"), OFFER
    ).collect()
    assert [row.key for row in published] == ["p", "p"]
    assert [row.reward for row in offers] == ["original", "edited"]


def test_changelog_is_published_in_order_with_deletes_as_tombstones(spark):
    changes = [("GOAL", 9, "d", 1), ("GOAL", -1, "r", -1), ("GOAL", 4, "u", 0)]
    messages = as_messages(
        create_df(spark, changes, "msg_key string, seq long, op string, batch_id long")
    ).collect()
    assert messages == [
        ("GOAL", '{"seq":-1,"op":"r"}'),
        ("GOAL", '{"seq":4,"op":"u"}'),
        ("GOAL", None),
    ]


@pytest.fixture
def database(spark, monkeypatch):
    """Patch JDBC reads, writes and statement execution to use an in-memory DuckDB connection."""
    connection = duckdb.connect()

    def fake_write(writer, url, table, properties):
        connection.from_arrow(writer._df.toArrow()).create(table)

    def fake_read(reader, url, table, predicates, properties):
        query = " UNION ALL ".join(
            f"SELECT * FROM {table} WHERE {predicate}" for predicate in predicates
        )
        return spark.createDataFrame(pa.table(connection.sql(query)))

    def fake_execute(_, statement, *parameters):
        try:
            connection.execute(statement, parameters)
        except duckdb.ConstraintException as error:
            raise RejectedWrite(str(error)) from error

    monkeypatch.setattr(DataFrameWriter, "jdbc", fake_write)
    monkeypatch.setattr(DataFrameReader, "jdbc", fake_read)
    monkeypatch.setattr(Database, "execute", fake_execute)
    with connection:
        yield connection


def test_partition_predicates_are_balanced_and_match_each_row_once(database):
    database.execute(
        "CREATE TABLE players AS SELECT 'p' || range AS id FROM range(7000)"
    )
    partitions = [
        database.execute(f"FROM players WHERE {predicate}").fetchall()
        for predicate in build_partition_predicates("id", 7)
    ]
    assert all(850 < len(rows) < 1150 for rows in partitions)
    assert sorted(row for rows in partitions for row in rows) == sorted(
        database.execute("FROM players").fetchall()
    )


def test_rules_snapshot_loads_over_jdbc(spark, database, tmp_path):
    columns = "event_type TEXT, min_stake DECIMAL(10, 2), reward TEXT, active BOOLEAN"
    database.execute(
        f"CREATE SCHEMA public; CREATE TABLE public.offer_rules ({columns})"
    )
    database.execute(
        "INSERT INTO public.offer_rules VALUES ('GOAL', 10.10, 'free_bet', true)"
    )
    path_options = [
        f"--{name}={tmp_path}/{name}" for name in ("inbox", "output", "state")
    ]
    main(
        [
            "stream",
            "rules-capture",
            *path_options,
            "--jdbc-url=jdbc:made-up",
            "--until-caught-up",
        ]
    )
    changelog_df = spark.read.parquet(f"{tmp_path}/output/changelog")
    assert_same_rows(
        changelog_df.select("seq", "op", "msg_key", "min_stake"),
        [(-1, "r", "GOAL", 10.1)],
    )


def test_jdbc_upsert_preserves_first_seen_is_idempotent_and_drops_staging_table(
    spark, database
):
    columns = "bet_id TEXT, event_id TEXT, event_type TEXT, stake DOUBLE, reward TEXT"
    database.execute(
        f"CREATE TABLE offers (player_id TEXT PRIMARY KEY, {columns}, updated_at TEXT DEFAULT 'now')"
    )
    database.execute(
        "INSERT INTO offers (player_id, reward, updated_at) VALUES ('known', 'old', 'then')"
    )

    scenario = (
        ScenarioBuilder()
        .message("known", "replaced")
        .message("known", "new")
        .message("fresh", "new")
    )
    table = JdbcOffersTable(Database(spark, "jdbc:made-up"), "offers")
    for _ in range(2):
        table.upsert(
            scenario.frames(spark, ["offer_messages"])["offer_messages"],
            0,
            order=["seq"],
            time="logged_at",
        )
    expected = [("fresh", "new", "now"), ("known", "new", "then")]
    assert_same_rows(table.read().select("player_id", "reward", "updated_at"), expected)
    assert database.execute("SHOW TABLES").fetchall() == [("offers",)]


def test_rejected_offers_are_dead_lettered_without_failing_the_job(
    spark, database, tmp_path
):
    columns = "bet_id TEXT, event_id TEXT, event_type TEXT, stake DOUBLE CHECK (stake < 100), reward TEXT NOT NULL"
    database.execute(f"CREATE TABLE offers (player_id TEXT PRIMARY KEY, {columns})")
    scenario = (
        ScenarioBuilder()
        .message("p", "first")
        .message("p", "second")
        .message("q", None)
        .message("p", stake=500.0)
    )
    settings = JobSettings.under(tmp_path)
    Inbox(spark, settings.inbox).deliver(
        scenario.message("r").frames(spark, UpsertJob.logs), through=scenario.seq
    )

    job = UpsertJob(
        spark, settings, JdbcOffersTable(Database(spark, "jdbc:made-up"), "offers")
    )
    job.catch_up()
    assert_same_rows(
        job.result().select("player_id", "reward"), [("p", "second"), ("r", "free_bet")]
    )
    errors = dict(job.dead_letters.read().select("seq", "error").collect())
    assert errors.keys() == {3, 4}
    assert "NOT NULL" in errors[3] and "CHECK" in errors[4]


def test_sqlstate_distinguishes_rejected_writes_from_other_errors(spark, tmp_path):
    # Derby is bundled with Spark and runs as an embedded in-memory database.
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    database = Database(spark, f"jdbc:derby:memory:{tmp_path.name};create=true")
    database.execute("CREATE TABLE rewards (reward VARCHAR(4) CHECK (reward <> 'bad'))")
    database.execute("INSERT INTO rewards VALUES (?)", "good")
    for reward in ("bad", "far too long"):
        with pytest.raises(RejectedWrite):
            database.execute("INSERT INTO rewards VALUES (?)", reward)
    with pytest.raises(Py4JJavaError):
        database.execute("INSERT INTO absent VALUES ('good')")
