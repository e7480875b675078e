"""End-to-end CLI tests, from argument parsing to output files."""

import json

import pytest

from roadtally.cli import CONTINUOUS_JOBS, main
from roadtally.plans.catalogue import JOBS
from roadtally.sinks.stored_table import StoredTable
from roadtally.sources.streams import read_file_stream
from tests.support import (
    make_bundle,
    feed,
    make_notification,
    make_packet,
    collect_sorted_tuples,
    write_table,
    write_tables,
)


@pytest.mark.parametrize("command, jobs", [("run", JOBS), ("follow", CONTINUOUS_JOBS)])
def test_help_lists_every_job(capsys, command, jobs):
    with pytest.raises(SystemExit):
        main([command, "--help"])
    assert set(jobs) <= set(capsys.readouterr().out.split())


def test_run_writes_report_with_given_options(spark, tmp_path, capsys):
    tables = write_tables(tmp_path, packets=feed(make_packet()))
    main(
        f"run lookback --tables {tables} --output {tmp_path}/out --hours 2 --as-of 2024-01-20T02:00Z".split(),
        spark,
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{capsys.readouterr().out.strip()}/result"), "seq"
    ) == [(1,)]


def test_run_accepts_individual_table_path(spark, tmp_path, capsys):
    write_table(tmp_path / "p", "packets", feed(make_packet()))
    main(
        f"run packet_counts --table packets={tmp_path}/p --output {tmp_path}/out --tz America/Lima".split(),
        spark,
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{capsys.readouterr().out.strip()}/counters"), "flag"
    ) == [("72024-01-19HB",)]


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(SystemExit, match="--table vehicles="):
        main(f"run current_vehicles --output {tmp_path}".split(), spark)


def test_follow_streams_from_directory(spark, tmp_path):
    write_table(
        tmp_path / "in/1.parquet",
        "fault_bundles",
        feed(*[make_bundle(make_notification())] * 3),
    )
    path_args = f"--counters {tmp_path}/counters --output {tmp_path}/out --checkpoint {tmp_path}/checkpoint"
    main(
        f'follow notification_counts --feed old_bundles={tmp_path}/in --offsets {{"old":1}} {path_args}'.split(),
        spark,
    )
    assert collect_sorted_tuples(
        StoredTable(spark, f"{tmp_path}/counters").read(), "amount"
    ) == [(2,)]


def test_kafka_starting_offsets_are_set_per_topic_and_partition(
    spark, tmp_path, monkeypatch
):
    options_by_feed = {}

    def fake_kafka_feed(spark, name, options):
        options_by_feed[name] = options
        return read_file_stream(spark, name, str(tmp_path / "nothing"))

    def run_follow(offsets: str) -> None:
        feed_args = "--feed a_bundles=kafka://broker/beats --feed b_bundles=kafka://broker/faults"
        option_args = (
            "--feed-option failOnDataLoss=false --feed-option b_bundles:minPartitions=9"
        )
        path_args = f"--counters {tmp_path}/counters --output {tmp_path}/out --checkpoint {tmp_path}/checkpoint"
        main(
            f"follow notification_counts {feed_args} {option_args} --offsets {offsets} {path_args}".split(),
            spark,
        )

    (tmp_path / "nothing").mkdir()
    monkeypatch.setattr("roadtally.cli.kafka_feed", fake_kafka_feed)
    run_follow('{"a":{"0":5,"1":0},"b":{"0":70}}')
    assert json.loads(options_by_feed["a_bundles"]["startingOffsets"]) == {
        "beats": {"0": 5, "1": 0}
    }
    assert json.loads(options_by_feed["b_bundles"]["startingOffsets"]) == {
        "faults": {"0": 70}
    }
    assert [options["failOnDataLoss"] for options in options_by_feed.values()] == [
        "false",
        "false",
    ]
    assert [options.get("minPartitions") for options in options_by_feed.values()] == [
        None,
        "9",
    ]
    with pytest.raises(ValueError, match="each of its partitions"):
        run_follow('{"a":5}')
