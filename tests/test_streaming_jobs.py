"""Test streaming job restarts, failure recovery, failover and state size."""

import threading
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, input_file_name, md5

from tests.support import avro
from tests.support.compare import assert_same_rows
from tests.support.rough_logs import BET_V1, EVENT_V1
from tests.support.story import KICK_OFF, ScenarioBuilder
from tests.support.tables import create_df, run_sql, stored_rows, write_tables
from touchline.operators.records import union_by_name
from touchline.plans.raw_logs import avro_log_decode
from touchline.schemas import OFFER, RULE, TABLES
from touchline.sinks.offers_table import copy_as_offers_table
from touchline.sources.inbox import Inbox
from touchline.sources.tables import read_table
from touchline.statements import load_statement
from touchline.streaming.bet_views import OverdueBetsJob
from touchline.streaming.candidates import AlignedFanOutJob, FanOutJob
from touchline.streaming.capture import stream_rules_capture
from touchline.streaming.job import JobSettings, running, stop_after_batch
from touchline.streaming.monitors import OfferWindowsJob
from touchline.streaming.offers import OffersJob, seed_from_history
from touchline.streaming.raw_offers import AvroOffersJob, stream_offers_from_avro
from touchline.streaming.rule_delay import stream_rule_effect_delay
from touchline.streaming.rules_topic import RuleConsumerJob, stream_rules_avro_topic
from touchline.streaming.schema_recovery import (
    AvroDecoderJob,
    stream_avro_schema_recovery,
)
from touchline.streaming.sessions import SessionsJob
from touchline.streaming.table_writer import stream_sink_dead_letters
from touchline.streaming.throttles import CooldownJob, ResendFilterJob


@pytest.fixture
def settings(tmp_path):
    return JobSettings.under(tmp_path, partitions=2, clock_slack=timedelta(0))


def deliver(job, scenario):
    Inbox(job.spark, job.settings.inbox).deliver(
        scenario.frames(job.spark, job.logs), through=scenario.seq
    )


def run_incrementally(job, scenario):
    """Deliver the scenario's new records, resume the job from its checkpoint, and return its cumulative result."""
    deliver(job, scenario)
    job.catch_up()
    return job.result().collect()


def test_rule_changes_apply_without_restart(spark, settings):
    job = OffersJob(spark, settings)
    scenario = ScenarioBuilder()
    query = job.start()
    try:
        for step in (
            lambda: scenario.rule().bet("a"),
            lambda: scenario.rule(active=False),
            scenario.delete_rule,
        ):
            deliver(job, step().event())
            query.processAllAvailable()
    finally:
        query.stop()
    reports = job.event_reports.read().select("offered", "inactive", "no_rule")
    assert_same_rows(reports, [(1, 0, 0), (0, 1, 0), (0, 0, 1)])
    assert [row.msg_key for row in job.offers.read().collect()] == ["holder of a"]


def test_graceful_stop_commits_in_flight_batch(spark, settings):
    write_started = threading.Event()

    class InstrumentedJob(ResendFilterJob):
        def write_batch(self, batch, batch_id):
            write_started.set()
            super().write_batch(batch, batch_id)

    job = InstrumentedJob(spark, settings)
    deliver(job, ScenarioBuilder().event())
    query = job.start()
    assert write_started.wait(60)
    stop_after_batch(query, grace=timedelta(minutes=2))
    assert not query.isActive
    assert job.state.has("checkpoint/commits/0")


def test_open_bets_persist_across_restarts_and_are_evicted_on_settlement(
    spark, settings
):
    job = FanOutJob(spark, settings)
    scenario = ScenarioBuilder().bet("a").bet("b", match="m2")
    assert not run_incrementally(job, scenario)
    assert job.open_bets.read().count() == 2
    restarted = FanOutJob(spark, settings)
    restarted.open_bets.compact_after = 2
    assert [
        row.bet_id
        for row in run_incrementally(
            restarted, scenario.event().settle("a").settle("b", match="m2")
        )
    ] == ["a"]
    assert restarted.open_bets.versions().count() == 0


def test_new_hot_key_is_split_across_tasks_and_state_writes_stay_incremental(
    spark, settings, tmp_path
):
    def get_state_bytes():
        return sum(
            path.stat().st_size
            for path in (tmp_path / "state").rglob("*")
            if path.is_file()
        )

    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    job = FanOutJob(session, settings)
    scenario = ScenarioBuilder().bet("a").event()
    num_bets = 300_000
    assert len(run_incrementally(job, scenario)) == 1
    hot_bets = scenario.frames(session)["bets"].withColumn(
        "seq", expr(f"explode(sequence(3L, {num_bets + 1}))")
    )
    Inbox(session, settings.inbox).deliver(
        {"bets": hot_bets.withColumn("bet_id", md5(F.hex("seq")))}, through=num_bets + 1
    )
    job.catch_up()

    bytes_before, scenario.seq = get_state_bytes(), num_bets + 1
    for i in range(20):
        scenario.bet(str(i))
    deliver(job, scenario.event())
    job.catch_up()
    assert get_state_bytes() - bytes_before < 50_000 < bytes_before / 100
    counts_per_task = (
        job.candidates.read_batches([2]).groupBy(input_file_name()).count().collect()
    )
    assert sum(row["count"] for row in counts_per_task) == num_bets + 20
    assert max(row["count"] for row in counts_per_task) < num_bets / 2


def test_offers_from_avro_match_offers_from_predecoded_records(
    spark, rough_dir, tmp_path
):
    schemas = {
        row["schema_id"]: row["schema_json"]
        for row in stored_rows(rough_dir, "writer_schemas")
    }
    rule_changes = run_sql(
        rough_dir, load_statement("stream_rules_capture")
    ).to_pylist()
    decoded = {"bets": [], "match_events": [], "rule_changes": rule_changes}
    corrupt = set()
    for row in stored_rows(rough_dir, "avro_records"):
        outcome, fields = avro.decode(row["topic"], row["msg_value"], schemas)
        if outcome == "ok":
            decoded["bets" if "bet_id" in fields else "match_events"].append(
                row | fields | {"sent_at": KICK_OFF}
            )
        else:
            corrupt.add((row["seq"], outcome))

    expected = run_sql(
        write_tables(tmp_path / "typed", decoded), load_statement("stream_offers")
    )
    assert expected.num_rows
    assert_same_rows(stream_offers_from_avro(spark, rough_dir, str(tmp_path)), expected)
    quarantined = spark.read.parquet(f"{tmp_path}/output/quarantine").filter(
        "source = 'avro_records'"
    )
    assert_same_rows(quarantined.select("seq", "reason"), list(corrupt))


def test_state_preserves_seq_values_beyond_double_precision(spark, settings):
    scenario = ScenarioBuilder()
    scenario.seq = 2**62
    for match in range(20):
        scenario.bet("a", match=f"m{match}")
    (candidate,) = run_incrementally(
        FanOutJob(spark, settings), scenario.event(match="m0")
    )
    assert (candidate.bet_seq, candidate.event_seq) == (2**62 + 1, 2**62 + 21)


def test_job_deduplicates_heavily_duplicated_input(split_spark, settings):
    job = FanOutJob(split_spark, settings)
    scenario = ScenarioBuilder().bet("a").bet("b").event()
    scenario.tables["match_events"] *= 5000
    scenario.tables["bets"] += scenario.tables["bets"][:1] * 5000
    assert sorted(row.bet_id for row in run_incrementally(job, scenario)) == ["a", "b"]
    assert split_spark.read.parquet(settings.inbox).count() == 10_002


@pytest.mark.parametrize("unwritten", ["offers", "event_reports", "dead_letters"])
def test_mid_batch_failover_writes_rows_exactly_once(
    spark, settings, tmp_path, unwritten
):
    def fail_write(*_):
        raise OSError("made-up loss of the machine")

    def create_job(settings):
        return OffersJob(
            spark,
            settings,
            copy_as_offers_table(create_df(spark, [], OFFER), tmp_path / "table"),
        )

    job = create_job(settings)
    scenario = ScenarioBuilder().rule().bet("a").event()
    run_incrementally(job, scenario)
    getattr(job, unwritten).write = fail_write
    with pytest.raises(StreamingQueryException, match="made-up loss"):
        run_incrementally(
            job, scenario.bet("b").bet("c", stake=None).event().settle("b")
        )

    new_job = create_job(replace(settings, state_dir=f"{tmp_path}/new"))
    history = scenario.frames(spark)
    new_job.take_over(history["bets"], history["rule_changes"])
    offers = run_incrementally(new_job, scenario.event())
    assert sorted((row.event_seq, row.bet_id) for row in offers) == [
        (3, "a"),
        (6, "a"),
        (6, "b"),
        (8, "a"),
    ]
    assert_same_rows(
        new_job.event_reports.read().select("event_seq"), [(3,), (6,), (8,)]
    )
    assert_same_rows(new_job.quarantine.read().select("seq"), [(5,)])
    assert_same_rows(new_job.table.read().select("bet_id"), [("a",), ("b",)])
    assert_same_rows(
        new_job.ledger.read().select("run_no", "committed_seq"), [(1, 3), (2, 8)]
    )


def test_running_avro_job_picks_up_new_schema_and_rules_from_topic(spark, settings):
    rule_fields = dict(
        note="string",
        event_type="string",
        min_stake="int",
        reward="string",
        active="boolean",
    )
    fields_by_id = {
        1: BET_V1,
        2: EVENT_V1,
        3: rule_fields,
        4: {"note": "string", **BET_V1},
    }
    registered_ids = [1, 2, 3]
    scenario = (
        ScenarioBuilder()
        .rule(min_stake=10)
        .bet("old")
        .event()
        .bet("new")
        .event()
        .event()
    )
    rows_by_seq = {
        row["seq"]: row | {"note": ""}
        for table in scenario.tables.values()
        for row in table
    }

    def load_schemas():
        versions = [
            (n, "any", n, avro.schema_json(**fields_by_id[n])) for n in registered_ids
        ]
        return create_df(spark, versions, TABLES["writer_schemas"])

    def send_records(*records):
        raw = [(seq, topic, "GOAL", value, KICK_OFF) for seq, topic, value in records]
        Inbox(spark, settings.inbox).deliver(
            {"avro_records": create_df(spark, raw, TABLES["avro_records"])}, raw[-1][0]
        )
        query.processAllAvailable()

    def make_record(seq, topic, schema_id):
        return (
            10 * seq,
            topic,
            avro.encode_confluent_record(
                schema_id, fields_by_id[schema_id], rows_by_seq[seq]
            ),
        )

    job = AvroOffersJob(spark, settings, load_schemas, schema_id=9)
    with running(job) as query:
        send_records(
            make_record(1, "rules", 3),
            make_record(2, "bets", 1),
            make_record(3, "match_events", 2),
        )
        registered_ids.append(4)
        # The first value sent is deliberately corrupt; the null value is a tombstone that deletes the rule.
        next_records = [
            make_record(4, "bets", 4),
            make_record(5, "match_events", 2),
            (55, "rules", None),
            make_record(6, "match_events", 2),
        ]
        send_records((35, "rules", b"?"), *next_records)
    assert_same_rows(
        job.result().select("event_seq", "bet_id"),
        [(30, "old"), (50, "old"), (50, "new")],
    )
    assert_same_rows(job.quarantine.read().select("seq", "reason"), [(35, "bad_frame")])


def test_rules_topic_consumer_materializes_current_rules(
    split_spark, rough_dir, tmp_path
):
    effects = stream_rules_avro_topic(split_spark, rough_dir, str(tmp_path))
    assert_same_rows(
        effects.select("seq"),
        run_sql(rough_dir, "SELECT DISTINCT seq FROM rule_changes"),
    )
    actual = RuleConsumerJob(
        split_spark, JobSettings.under(tmp_path), writer_schemas=None
    ).rules.read()
    expected = run_sql(
        rough_dir,
        f"SELECT {', '.join(RULE.names)} FROM ({load_statement('rules_current')})",
    )
    assert_same_rows(actual.select(*RULE.names), expected)


def test_schema_recovery_decodes_or_quarantines_each_record_once(
    spark, rough_dir, tmp_path
):
    tables = {
        name: stored_rows(rough_dir, name)
        for name in ("avro_records", "writer_schemas")
    }
    for row in tables["writer_schemas"]:
        row["version_no"] = min(row["schema_id"], 2)
    deferred = stream_avro_schema_recovery(
        spark, write_tables(tmp_path / "data", tables), str(tmp_path)
    )
    assert {row.outcome for row in deferred.collect()} == {
        "ok",
        "unknown_schema",
        "bad_body",
        "bad_field",
    }
    job = AvroDecoderJob(spark, JobSettings.under(tmp_path), writer_schemas=None)
    expected = avro_log_decode(spark, rough_dir)
    assert_same_rows(
        union_by_name(job.decoded.read(), job.quarantine.read()).select(
            *expected.columns
        ),
        expected,
    )


def test_new_job_resumes_offers_log_without_previous_state(spark, settings, tmp_path):
    scenario = ScenarioBuilder().rule().bet("a").bet("b").event().settle("b")
    assert len(run_incrementally(OffersJob(spark, settings), scenario)) == 2

    new_settings = replace(
        JobSettings.under(tmp_path / "new", partitions=3),
        output_dir=settings.output_dir,
    )
    history = scenario.frames(spark)
    seed_from_history(
        Inbox(spark, new_settings.inbox),
        history["bets"],
        history["rule_changes"],
        cut=scenario.seq,
    )
    offers = run_incrementally(OffersJob(spark, new_settings), scenario.event())
    assert sorted((row.event_seq, row.bet_id) for row in offers) == [
        (4, "a"),
        (4, "b"),
        (6, "a"),
    ]


def test_events_are_buffered_across_batches_and_flushed_on_finish(spark, settings):
    job = AlignedFanOutJob(spark, settings)
    scenario = ScenarioBuilder().bet("settled").bet("steady").event()
    assert not run_incrementally(job, scenario)
    assert not run_incrementally(
        job,
        scenario.wait(seconds=5)
        .bet("slow", sent_ago=6)
        .bet("new")
        .settle("settled", sent_ago=5),
    )
    emitted = run_incrementally(
        job, scenario.wait(seconds=1).bet("too slow", sent_ago=60).event()
    )
    assert {(row.bet_id, row.waited) for row in emitted} == {
        ("steady", False),
        ("slow", True),
    }
    job.finish()
    assert job.result().count() == 6
    with pytest.raises(RuntimeError, match="finished"):
        job.start()


def test_overdue_alert_fires_once_without_new_rows_for_its_match(spark, settings):
    job = OverdueBetsJob(spark, settings)
    scenario = ScenarioBuilder().bet("late").bet("in time").event("FULL_TIME")
    assert not run_incrementally(job, scenario.wait(hours=6).settle("in time"))
    assert [
        row.bet_id
        for row in run_incrementally(job, scenario.wait(seconds=1).event(match="m2"))
    ] == ["late"]
    assert (
        len(
            run_incrementally(
                job, scenario.event("FULL_TIME").wait(days=1).settle("late")
            )
        )
        == 1
    )


def test_late_bet_merges_two_stored_sessions(spark, settings):
    job = SessionsJob(spark, settings)
    scenario = ScenarioBuilder().bet("a", player="p").wait(hours=1).bet("b", player="p")
    assert len(run_incrementally(job, scenario)) == 2
    scenario.wait(days=9).bet(
        "c",
        player="p",
        match="m2",
        sent_ago=timedelta(days=9, minutes=30).total_seconds(),
    )
    assert run_incrementally(job, scenario) == [
        ("p", KICK_OFF, KICK_OFF + timedelta(hours=1), 3, 2)
    ]


def test_window_counts_include_messages_arriving_days_late(spark, settings):
    job = OfferWindowsJob(spark, settings)
    scenario = ScenarioBuilder().message("p")
    run_incrementally(job, scenario)
    run_incrementally(job, scenario.wait(days=9).message("p"))
    windows = run_incrementally(job, scenario.wait(days=-9).message("p").message("q"))
    assert [(row.offers, row.players) for row in sorted(windows)] == [
        (3, 2),
        (3, 2),
        (1, 1),
        (1, 1),
    ]


def test_each_resend_extends_deduplication_window(spark, settings):
    job = ResendFilterJob(spark, settings)
    scenario = ScenarioBuilder().event().event(match="m2")
    run_incrementally(job, scenario)
    for gap in (10, 10, 11):
        scenario.wait(minutes=gap).event().tables["match_events"][-1]["ts"] = (
            scenario.tables["match_events"][0]["ts"]
        )
    assert sorted(row.seq for row in run_incrementally(job, scenario)) == [1, 2, 5]
    assert job.last_copies.read().count() == 2


@pytest.mark.parametrize("job_type", [ResendFilterJob, CooldownJob])
def test_throttle_handles_out_of_order_timestamps_across_batches_without_clock_slack(
    spark, settings, job_type
):
    job = job_type(spark, settings)
    scenario = ScenarioBuilder()
    run_incrementally(
        job, scenario.event().message("p").wait(days=1).event(match="m2").message("q")
    )
    rows = run_incrementally(job, scenario.wait(days=-1).event().message("p"))
    emitted_seqs = sorted(row.seq for row in rows if getattr(row, "sent", True))
    assert emitted_seqs == ([2, 4] if job_type is CooldownJob else [1, 3])


@pytest.mark.parametrize("job_type", [AlignedFanOutJob, OverdueBetsJob])
def test_buffering_job_records_late_rows_exceeding_clock_slack(
    spark, settings, job_type
):
    job = job_type(spark, replace(settings, clock_slack=timedelta(seconds=5)))
    scenario = ScenarioBuilder().bet("a").event()
    run_incrementally(job, scenario)
    run_incrementally(
        job, scenario.wait(seconds=-5).bet("tolerated").wait(seconds=-1).bet("late")
    )
    assert_same_rows(job.late_rows.read().select("seq", "bet_id"), [(4, "late")])


def test_cdc_rerun_does_not_duplicate_snapshot_or_changes(spark, rough_dir, tmp_path):
    for _ in range(2):
        changelog = stream_rules_capture(spark, rough_dir, str(tmp_path))
    assert_same_rows(
        changelog, run_sql(rough_dir, load_statement("stream_rules_capture"))
    )
    reasons = {
        row.reason
        for row in spark.read.parquet(f"{tmp_path}/output/quarantine").collect()
    }
    assert reasons == {
        "null_envelope",
        "not_object",
        "no_source",
        "unknown_op",
        "bad_image",
    }


def test_accepted_and_rejected_messages_reconcile_with_input(
    spark, rough_dir, tmp_path
):
    rejected = stream_sink_dead_letters(spark, rough_dir, str(tmp_path))
    accepted = spark.read.parquet(f"{tmp_path}/output/accepted")
    messages = run_sql(rough_dir, "SELECT DISTINCT seq FROM offer_messages")
    assert_same_rows(rejected.select("seq").union(accepted.select("seq")), messages)
    assert {row.batch_id for row in rejected.collect()} == {0, 1, 2}


def test_delay_and_impact_are_reported_for_every_rule_change(spark, rough_dir):
    delays = stream_rule_effect_delay(spark, rough_dir, rows_per_second=300)
    impact = run_sql(
        rough_dir,
        f"SELECT rule_seq, candidates, offers FROM ({load_statement('rule_version_impact')})",
    )
    assert_same_rows(delays.select("rule_seq", "candidates", "offers"), impact)
    assert delays.select("delay_seconds").distinct().count() >= 4
    assert (
        delays.filter("delay_seconds > 0 AND batch_rows > 0").count() == impact.num_rows
    )
