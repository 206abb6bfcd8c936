"""Edge-case tests for CSV, JSON and Avro. All malformed values are synthetic."""

import json
import math
import struct

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import FloatType

from tests.support import avro
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rough_logs import BET_V1, EVENT_V1
from tests.support.tables import create_df, stored_rows, write_tables
from touchline.functions.clock import epoch_micros, epoch_millis, from_epoch_micros
from touchline.functions.text_cells import cast_cell
from touchline.operators import lookups
from touchline.operators.json_objects import with_json_object
from touchline.plans.feeds import load_feed
from touchline.plans.raw_logs import avro_log_decode, avro_log_publish
from touchline.reports.producers import avro_schema_usage
from touchline.schemas import DOUBLE, FLAG, INT, LONG, TABLES, TEXT, record
from touchline.sinks.keyed_log import (
    as_avro_records,
    as_json_records,
    from_avro_records,
    from_json_records,
)
from touchline.sources import avro_log
from touchline.sources.csv_feed import read_feed_files


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            INT,
            {
                "+08": 8,
                "-2147483648": -(2**31),
                "2147483648": None,
                " 1": None,
                "1.0": None,
                "1\n": None,
            },
        ),
        (
            DOUBLE,
            {
                " .5 ": 0.5,
                "5.": 5.0,
                "1e999": math.inf,
                "NaN": math.nan,
                "nan": None,
                "1d": None,
                "\t1": None,
            },
        ),
        (
            FloatType(),
            {
                "0.1": struct.unpack("f", struct.pack("f", 0.1))[0],
                "1e39": math.inf,
                "inf": None,
            },
        ),
        (FLAG, {"tRuE": True, " true": False, "yes": False, "1": False, "": False}),
    ],
)
def test_cells_are_cast_strictly(spark, data_type, cases):
    cells_df = create_df(spark, [(cell,) for cell in cases], "cell string")
    assert_same_rows(
        cells_df.select("cell", cast_cell(col("cell"), data_type)), list(cases.items())
    )


def test_load_feed_preserves_line_numbers_across_file_splits(split_spark, tmp_path):
    split_spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    (feeds_dir := tmp_path / "feeds").mkdir()
    lines = [
        f"b{line_no},p,m,winner,{'many' if line_no == 150 else line_no},OPEN"
        for line_no in range(2, 201)
    ]
    (feeds_dir / "a.csv").write_text("\r\n".join(["header", *lines]))
    (feeds_dir / "b.csv").write_text(
        'b0,p,m,a header whatever it holds,1,OPEN\n\n"b",,m, winner ,7,OPEN,ignored\n'
    )

    for _ in range(2):
        lines = read_feed_files(split_spark, str(feeds_dir), "bets", first_seq=1001)
        *first_file_rows, last_row = (
            load_feed(lines, "bets", str(tmp_path)).orderBy("seq").collect()
        )
    assert [(row.seq, row.stake) for row in first_file_rows] == [
        (1000 + n, n) for n in range(2, 201) if n != 150
    ]
    assert last_row == (1203, '"b"', '"b"', "", "m", " winner ", 7.0, "OPEN")
    (rejected_row,) = split_spark.read.parquet(
        f"{tmp_path}/refused_lines/bets"
    ).collect()
    assert (
        rejected_row.file_name[-5:],
        rejected_row.line_no,
        rejected_row.bad_field,
    ) == ("a.csv", 150, "stake")


def test_json_is_parsed_strictly(spark):
    cases = {
        '{"name": "7", "n": 7, "x": 7}': ("7", 7, 7.0),
        ' {"x": 1e2, "name": "\\u00e9\\n", "other": {"n": 1}}\n': ("é\n", None, 100.0),
        '{"name": 7, "n": 7.0, "x": "7"}': (None, None, None),
        '{"name": {"a": 1}, "n": [1, {"x": 2}], "x": 3}': (None, None, 3.0),
        '{"name": 1e999, "n": 2147483648, "x": "NaN"}': (None, None, None),
        '{"name": false, "n": true, "x": null}': (None, None, None),
        '{"NAME": "a", "error": "b", "seal": 1}': (None, None, None),
        "{}": (None, None, None),
        **dict.fromkeys(
            [
                '{"n": 1} x',
                '{"n": 1}}',
                '{"n": 1}{"n": 2}',
                '{"n": 1}, "more": 2',
                '[{"n": 1}]',
            ]
        ),
        **dict.fromkeys(
            [
                '{"n": 1,}',
                '{"n": 01}',
                '{"x": NaN}',
                "{'n': 1}",
                '{"n": 1',
                '{"other": "\\q"}',
            ]
        ),
        **dict.fromkeys(
            [
                '{"n": 1}}, "more": {"a": 1',
                '{"n": 1}}, "entries": {"a": {}',
                "null",
                '""',
                "",
                None,
            ]
        ),
    }
    json_df = create_df(spark, [(text,) for text in cases], "text string")
    assert_same_rows(
        with_json_object(json_df, "text", "parsed", record(name=TEXT, n=INT, x=DOUBLE)),
        list(cases.items()),
    )


def test_json_and_avro_records_round_trip(spark):
    schema = record(key=TEXT, amount=DOUBLE)
    rows = [('a\x00\n"', math.nan), ("", math.inf), ("\U0001f3c6", 0.1 + 0.2)]
    for encoded_df, decode in (
        (as_json_records(create_df(spark, rows, schema), schema), from_json_records),
        (as_avro_records(create_df(spark, rows, schema), schema, 1), from_avro_records),
    ):
        assert repr(
            [tuple(row) for row in decode(encoded_df, schema).collect()]
        ) == repr(rows)


@pytest.mark.parametrize("broadcast_limit", [100, 1])
def test_avro_decoding_matches_reference_decoder(
    split_spark, rough_dir, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", broadcast_limit)
    schemas = {
        row["schema_id"]: row["schema_json"]
        for row in stored_rows(rough_dir, "writer_schemas")
    }
    expected = {}
    for row in stored_rows(rough_dir, "avro_records"):
        outcome, fields = avro.decode(row["topic"], row["msg_value"], schemas)
        expected[row["seq"]] = (
            row["seq"],
            row["topic"],
            outcome,
            *map(fields.get, avro_log.FIELDS.names),
        )
    assert len({row[2] for row in expected.values()}) == 6
    assert_same_rows(avro_log_decode(split_spark, rough_dir), list(expected.values()))


def test_schema_usage_matches_reference_counts(spark, rough_dir, tmp_path):
    tables = {
        name: stored_rows(rough_dir, name)
        for name in ("writer_schemas", "avro_records")
    }
    versions = {}
    for row in tables["writer_schemas"]:
        field_names = [
            field["name"] for field in json.loads(row["schema_json"])["fields"]
        ]
        row["topic"] = "bets" if "bet_id" in field_names else "match_events"
        missing_fields = [
            name
            for name in (BET_V1 if row["topic"] == "bets" else EVENT_V1)
            if name not in field_names
        ]
        versions[row["topic"], row["schema_id"]] = (row["version_no"], missing_fields)
    assert ["stake"] in [missing_fields for _, missing_fields in versions.values()]

    usage = {key: {} for key in versions}
    for row in tables["avro_records"]:
        has_valid_header = (
            avro.decode(row["topic"], row["msg_value"], {})[0] == "unknown_schema"
        )
        schema_id = (
            int.from_bytes(row["msg_value"][1:5], "big") if has_valid_header else None
        )
        usage.setdefault((row["topic"], schema_id), {})[row["seq"]] = row["logged_at"]
    expected = [
        (
            *key,
            *versions.get(key, (None, None)),
            len(timestamps),
            max(timestamps.values(), default=None),
        )
        for key, timestamps in usage.items()
    ]
    assert_same_rows(avro_schema_usage(spark, write_tables(tmp_path, tables)), expected)


def test_avro_decoding_supports_schema_evolution(spark):
    fields = {"nothing": "null", "blob": "bytes", **BET_V1, "stake": ["null", "long"]}
    bet = dict.fromkeys(fields, "x") | {"nothing": None, "stake": -(2**40)}
    registry = [
        (9, "bets", 1, avro.schema_json(**fields)),
        (10, "bets", 2, "not json"),
        (11, "bets", 3, '"string"'),
    ]
    records = [
        {
            "seq": id_,
            "topic": "bets",
            "msg_value": avro.encode_confluent_record(id_, fields, bet),
        }
        for id_ in (9, 10, 11)
    ]
    writer_schemas_df = create_df(spark, registry, TABLES["writer_schemas"])
    decoded_df = avro_log.decode_avro(
        create_df(spark, records, TABLES["avro_records"]), writer_schemas_df
    )
    expected = [("ok", -(2.0**40)), ("unknown_schema", None), ("unknown_schema", None)]
    assert_same_rows(decoded_df.select("outcome", "stake"), expected)


def test_published_avro_bytes_match_reference_encoder(spark, rough_dir, tmp_path):
    bets = {row["seq"]: row for row in stored_rows(rough_dir, "bets")}
    complete_bets = [row for row in bets.values() if None not in row.values()]
    expected = [
        (row["seq"], row["bet_id"], avro.encode_confluent_record(258, BET_V1, row))
        for row in complete_bets
    ]
    assert_same_rows(
        avro_log_publish(spark, rough_dir, str(tmp_path), schema_id=258), expected
    )
    assert spark.read.parquet(f"{tmp_path}/unpublished_bets").count() == len(
        bets
    ) - len(complete_bets)


def test_avro_encoding_handles_boundary_values(spark):
    schema = record(text=TEXT, small=INT, large=LONG, real=DOUBLE, flag=FLAG)
    avro_types = dict(zip(schema.names, ["string", "int", "long", "double", "boolean"]))
    rows = [
        ("", 0, 0, -0.0, False),
        ("x" * 63, -64, 64, 5e-324, True),
        ("é" * 32, 2**31 - 1, 2**63 - 1, math.nan, True),
        ("x" * 8192, -(2**31), -(2**63), -math.inf, False),
    ]
    actual = collect_rows(as_avro_records(create_df(spark, rows, schema), schema, 1))
    assert [row["msg_value"] for row in actual] == [
        avro.encode_confluent_record(1, avro_types, dict(zip(avro_types, row)))
        for row in rows
    ]


def test_double_encoding_is_bit_exact_around_powers_of_two(spark):
    powers = [math.ldexp(1, exponent) for exponent in range(-1074, 1024)]
    near_powers = [
        x
        for p in powers
        for x in (
            p,
            math.nextafter(p, 0),
            -math.nextafter(p, math.inf),
            p * math.sqrt(2),
        )
    ]
    values = [*near_powers, math.inf, math.nextafter(math.inf, 0), 0.1]
    actual = collect_rows(
        as_avro_records(
            create_df(spark, zip(values), "real double"), record(real=DOUBLE), 1
        )
    )
    assert [row["msg_value"][5:] for row in actual] == [
        avro.encode("double", value) for value in values
    ]


def test_epoch_conversions_ignore_session_time_zone(split_spark):
    timestamps_df = split_spark.sql(
        "VALUES (TIMESTAMP_NTZ '2026-03-08 02:30:00'), (TIMESTAMP_NTZ '1969-12-31 23:59:59.9995')"
    )
    converted_df = timestamps_df.select(
        epoch_millis("col1"), from_epoch_micros(epoch_micros("col1")) == col("col1")
    )
    assert_same_rows(converted_df, [(1772937000000, True), (-1, True)])
