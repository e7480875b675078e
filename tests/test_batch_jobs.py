"""Test batch job output, validation and repeatability with hand-computed cases. Corrupted payloads are synthetic."""

import base64
import hashlib
import itertools
import zlib
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from roadtally.counters.statements import parse_statements, render_statements
from roadtally.ingest.telemetry import (
    ALTITUDE_CHANNEL,
    METER_CHANNELS,
    POSITION_CHANNEL,
)
from roadtally.plans import archive, ingest, times
from roadtally.sinks.runs import get_latest_run_folder
from tests.support import (
    START,
    make_bundle,
    feed,
    make_gps_fix,
    make_message,
    make_notification,
    make_packet,
    collect_sorted_tuples,
    write_table,
    write_tables,
)


def test_schema_validation_applies_only_to_known_channels(spark, tmp_path):
    cases = {
        make_message(
            fuel="[5]", engine='{"on"', channels={"other": {"Value": [[]]}}
        ): None,
        make_message(
            channels={
                POSITION_CHANNEL: [None, {"Value": None}, {"Value": [None]}],
                ALTITUDE_CHANNEL: None,
            }
        ): None,
        make_message(fuel=[5]): "bad_json",
        make_message(fixes=[make_gps_fix(START, lon={})]): "bad_json",
        make_message(
            channels={
                POSITION_CHANNEL: [
                    {"Value": []},
                    {"Value": [make_gps_fix(START, speed=[])]},
                ]
            }
        ): "bad_json",
        make_message(channels={POSITION_CHANNEL: [{"Value": "no fix"}]}): "bad_json",
        make_message(
            "DEV", channels={METER_CHANNELS["fuel"]: {"Value": 5}}
        ): "bad_json",
        make_message("DEV", channels={METER_CHANNELS["fuel"]: []}): "bad_device",
        make_message("DEV_", channels={METER_CHANNELS["fuel"]: []}): "empty_samples",
    }
    result = ingest.telemetry_ingest(
        spark, write_tables(tmp_path, telemetry=feed(*cases))
    )
    assert [
        error for _, error in collect_sorted_tuples(result, "seq", "error")
    ] == list(cases.values())


def test_rejects_json_payloads_with_trailing_data(spark, tmp_path):
    suffixes = ['],"x":[1', '],"closed":true} junk', ',"x":null', "}}", '},"x":{"y":1']
    tables = write_tables(
        tmp_path,
        telemetry=feed(*(make_message() + suffix for suffix in suffixes)),
        fault_bundles=feed(
            make_bundle(*(make_notification() + suffix for suffix in suffixes))
        ),
        packets=feed(*(make_packet() + suffix.encode() for suffix in suffixes)),
    )
    assert collect_sorted_tuples(ingest.telemetry_ingest(spark, tables), "error") == [
        ("bad_json",)
    ] * len(suffixes)
    assert collect_sorted_tuples(
        ingest.notification_ingest(spark, tables), "error"
    ) == [("bad_json",)] * len(suffixes)
    assert collect_sorted_tuples(ingest.packet_ingest(spark, tables), "status") == [
        ("undecodable",)
    ] * len(suffixes)


def test_as_of_defaults_to_current_time(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        packets=feed(
            make_packet(moment=datetime.now(UTC) - timedelta(hours=23)), make_packet()
        ),
    )
    assert collect_sorted_tuples(times.lookback(spark, tables), "seq") == [(1,)]


def test_unpacks_large_highly_compressed_bundles_and_skips_truncated_ones(
    spark, tmp_path
):
    large_bundle = make_bundle(
        *(f"{line_no}{' ' * (line_no % 5) * 1000}" for line_no in range(3_000)),
        ending="\r\n",
    )
    lines = ingest.unpack_bundles(
        spark,
        write_tables(
            tmp_path, fault_bundles=feed(*[large_bundle] * 30, large_bundle[:-8])
        ),
    )
    counts = lines.groupBy("seq").agg(
        F.count("*"), F.count_if(F.expr("line = line_no || space(line_no % 5 * 1000)"))
    )
    assert collect_sorted_tuples(counts.toDF("seq", "lines", "intact")) == [
        (seq, 3_000, 3_000) for seq in range(1, 31)
    ]


def test_packet_fields_must_be_strings(spark, tmp_path):
    cases = {
        make_packet(): "HB",
        make_packet(code="18", faults=[None, {"code": 1}, {"code": 1}]): "FC",
        make_packet(code="18", faults='[{"code":1,"code":1}]'): "FC",
        b'{"extra":[{"any":1}],"work_status":{"a":null,"b":[null]}}': "ignored",
        make_packet(vehicle=["7"]): "undecodable",
        make_packet(code=18): "undecodable",
        b'{"work_status":{"a":[[]]}}': "undecodable",
    }
    result = ingest.packet_ingest(spark, write_tables(tmp_path, packets=feed(*cases)))
    assert [
        status for _, status in collect_sorted_tuples(result, "seq", "status")
    ] == list(cases.values())


def test_erasure_preserves_unrelated_data_byte_for_byte(spark, tmp_path):
    def encode_bundle(content: bytes) -> str:
        return base64.b64encode(zlib.compress(content)).decode()

    erased = make_notification("7", moment="soon").encode()
    retained = b"\xff\r\n" + make_notification("07").encode() + b"\r"
    bundles = [
        encode_bundle(retained + erased + b"\n \n"),
        encode_bundle(erased + b"\n\t\n"),
        f" {encode_bundle(retained)}",
        encode_bundle(erased)[:-8],
    ]
    tables = write_tables(
        tmp_path,
        fault_bundles=feed(*bundles),
        packets=feed(make_packet("7", code="x"), b"\xff", None),
    )
    vehicles = spark.createDataFrame([("7",), ("7",), (None,)], "vclid string")
    output = str(tmp_path / "out")
    certificate = archive.erase_vehicles(vehicles, tables, output=output)
    assert collect_sorted_tuples(certificate.filter("erased > 0")) == [
        ("7", "fault_bundles", 2, 1),
        ("7", "packets", 1, 0),
    ]
    cleaned_tables = {
        name: spark.read.parquet(
            get_latest_run_folder(spark, output) / f"{name}.parquet"
        )
        for name in archive.OWNER_RESOLVERS
    }
    assert collect_sorted_tuples(cleaned_tables["packets"], "seq", "value") == [
        (2, b"\xff"),
        (3, None),
    ]
    expected = [(1, encode_bundle(retained + b" \n")), *enumerate(bundles[2:], 3)]
    assert (
        collect_sorted_tuples(cleaned_tables["fault_bundles"], "seq", "value")
        == expected
    )


def test_erasure_handles_large_single_file_counter_tables(spark, tmp_path):
    vehicle_ids = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(10_000)]
    rows = [
        {
            "flag": vclid,
            "vclid": vclid,
            "datetime": "2024-01-20",
            "type": "HB",
            "amount": 1,
        }
        for vclid in vehicle_ids
    ]
    table_names = ["notification_counters", "packet_counters"]
    output = str(tmp_path / "out")
    tables = write_tables(tmp_path, **dict.fromkeys(table_names, rows))
    certificate = archive.erase_vehicles(
        spark.createDataFrame([vehicle_ids[:1]], "vclid string"), tables, output=output
    )
    assert collect_sorted_tuples(certificate.filter("erased > 0")) == [
        (vehicle_ids[0], name, 1, 0) for name in table_names
    ]
    for name in table_names:
        cleaned_df = spark.read.parquet(
            get_latest_run_folder(spark, output) / f"{name}.parquet"
        )
        assert collect_sorted_tuples(cleaned_df, "vclid") == sorted(
            zip(vehicle_ids[1:])
        )


def test_parse_statements_round_trips_values_and_rejects_tampering(spark):
    vehicle_ids = ["", "'", "\\", "\\'", "','x", "a\nb", "%s", "'" * 20_000]
    rows = [
        ("fault", seq, 0, 0, vehicle, "2024-01-20", "HB", "")
        for seq, vehicle in enumerate(vehicle_ids)
    ]
    columns = ["feed", "seq", "feed_no", "line_no", "vclid", "datetime", "type", "gj"]
    statements = render_statements(spark.createDataFrame(rows, columns))
    assert collect_sorted_tuples(parse_statements(statements), "seq", "vclid") == list(
        enumerate(vehicle_ids)
    )

    # Simulate tampered statements.
    for tampered_expr in (
        "statement || '; drop table x'",
        "replace(statement, ',1,', ',9,')",
        "string(NULL)",
    ):
        parsed_df = parse_statements(
            statements.selectExpr("seq", f"{tampered_expr} AS statement")
        )
        assert set(collect_sorted_tuples(parsed_df, "error")) == {("bad_statement",)}
