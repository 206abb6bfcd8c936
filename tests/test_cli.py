"""CLI tests, run against the shared test SparkSession."""

import re
import shlex
from pathlib import Path

import pytest

from tests.support.story import ScenarioBuilder
from tests.support.tables import write_tables
from touchline.cli import main
from touchline.registry import discover_jobs
from touchline.sinks.offers_table import OffersTable


def run(command):
    main(shlex.split(command))


def test_list_prints_job_descriptions(capsys):
    run("list")
    assert "offers_backfill                 Write the offers" in capsys.readouterr().out


def test_job_catalogue_documents_every_job():
    catalogue = (Path(__file__).parents[1] / "docs/jobs.md").read_text(encoding="utf-8")
    assert sorted(re.findall(r"^\| \[`(\w+)`\]", catalogue, re.MULTILINE)) == sorted(
        discover_jobs()
    )


def test_run_writes_to_output_and_save_paths(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", ScenarioBuilder().rule().bet("a").event().tables
    )
    run(
        f"run offers_backfill --data {data_dir} --output {tmp_path}/out --save {tmp_path}/result"
    )
    assert (tmp_path / "out/offers").is_dir()
    assert spark.read.parquet(f"{tmp_path}/result").count() == 1


@pytest.mark.usefixtures("spark")
def test_load_feed_prints_next_first_seq(tmp_path, capsys):
    (tmp_path / "events.csv").write_text("header\nm1,9,GOAL,1,0,1770000000000\n")
    run(
        f"load-feed match_events {tmp_path}/events.csv --output {tmp_path}/out --first-seq 10"
    )
    assert capsys.readouterr().out.endswith(
        "holds 1 records.\nThe next load can start at --first-seq 12.\n"
    )


@pytest.mark.usefixtures("spark")
def test_stream_reports_missing_required_option(tmp_path):
    with pytest.raises(SystemExit, match="needs --table"):
        run(
            f"stream upsert --inbox {tmp_path}/in --output {tmp_path}/out --state {tmp_path}/state"
        )


def test_offers_stream_writes_table_from_stored_logs_and_csv_feeds(
    spark, tmp_path, capsys
):
    data_dir = write_tables(
        tmp_path / "data",
        ScenarioBuilder().rule().bet("a").rule(reward="undelivered").tables,
    )
    (tmp_path / "bets.csv").write_text(
        "header\nb,p,m1,winner,12,OPEN\nc,q,m1,winner,lots,OPEN\n"
    )
    (tmp_path / "match_events.csv").write_text("header\nm1,9,GOAL,1,0,1770000000000\n")
    path_options = f"--inbox {tmp_path}/in --output {tmp_path}/out"

    run(f"create-table --data {data_dir} --table {tmp_path}/table")
    run(
        f"deliver bets rule_changes --data {data_dir} --inbox {tmp_path}/in --through 2"
    )
    for topic in ("bets", "match_events"):
        run(f"feed-inbox {topic} {tmp_path}/{topic}.csv {path_options}")
    run(
        f"stream offers {path_options} --state {tmp_path}/state --table {tmp_path}/table --until-caught-up"
    )
    stored_offers = OffersTable(spark, tmp_path / "table").read().collect()
    assert sorted((row.bet_id, row.reward) for row in stored_offers) == [
        ("a", "free_bet"),
        ("b", "free_bet"),
    ]
    assert spark.read.parquet(f"{tmp_path}/out/refused_lines/bets").count() == 1
    run(f"show-table --table {tmp_path}/table --player p")
    assert capsys.readouterr().out.count("free_bet") == 1


def test_failover_resumes_from_ledger_and_writes_plain_table(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        ScenarioBuilder().rule().bet("a").event().bet("b", 500.0).event().tables,
    )
    command = f"stream offers --inbox {tmp_path}/in --output {tmp_path}/out --table {tmp_path}/table --until-caught-up"
    run(
        f"create-table --data {data_dir} --table {tmp_path}/table --plain --check modest 'stake < 100'"
    )
    for through, options in ((3, ""), (5, f"--take-over {data_dir}")):
        run(
            f"deliver bets match_events rule_changes --data {data_dir} --inbox {tmp_path}/in --through {through}"
        )
        run(f"{command} --state {tmp_path}/state-{through} {options}")
    offers_df, dead_letters_df = (
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name in ("offers", "dead_letters")
    )
    assert sorted((row.event_seq, row.bet_id) for row in offers_df.collect()) == [
        (3, "a"),
        (5, "a"),
        (5, "b"),
    ]
    assert [
        row.bet_id for row in spark.read.parquet(f"{tmp_path}/table").collect()
    ] == ["a"]
    assert [row.error for row in dead_letters_df.collect()] == [
        "violates constraint modest"
    ]


def test_seed_initializes_new_inbox_with_only_open_bets_and_latest_rules(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data",
        ScenarioBuilder().rule().rule().bet("a").bet("b").settle("a").bet("c").tables,
    )
    run(f"seed --data {data_dir} --inbox {tmp_path}/in --cut 5")
    assert sorted(
        row.seq for row in spark.read.parquet(f"{tmp_path}/in").collect()
    ) == [2, 4]
    with pytest.raises(SystemExit, match="new inbox"):
        run(f"seed --data {data_dir} --inbox {tmp_path}/in --cut 6")
