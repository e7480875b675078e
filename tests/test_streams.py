"""Tests for streaming-specific behaviour: failures, restarts, starting offsets and lookup refreshes."""

import json

import pytest
from pyspark.errors import StreamingQueryException
from roadtally.sinks.stored_table import StoredTable
from roadtally.sources import streams
from roadtally.sources.streams import read_file_stream
from roadtally.streaming import counters, monitors, positions, tracks
from roadtally.streaming.runner import Quarantine
from tests.support import (
    timestamp_at,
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

HOUR = 3_600


class LandingZone:
    """A landing folder for a streaming job's input, with sibling output and checkpoint folders."""

    def __init__(self, spark, base_folder, name: str):
        self.spark = spark
        self.name = name
        self.folder = base_folder / name
        self.sent = 0
        self.folder.mkdir()
        self.stream = read_file_stream(spark, name, str(self.folder))
        self.output = str(base_folder / "output")
        self.checkpoint = str(base_folder / "checkpoint")

    def send(self, *payloads, second: float = 0) -> None:
        staging_path = self.folder / "_draft"
        write_table(
            staging_path,
            self.name,
            feed(*payloads, first_seq=self.sent + 1, received_at=timestamp_at(second)),
        )
        self.sent += len(payloads)
        staging_path.rename(self.folder / f"{self.sent}.parquet")

    def catch_up(self, start_job, *inputs, **options):
        query = start_job(
            *inputs or [self.stream], self.output, self.checkpoint, **options
        )
        query.awaitTermination()
        return query

    def table(self, name: str, *columns: str) -> list[tuple]:
        return collect_sorted_tuples(
            StoredTable(self.spark, f"{self.output}/{name}").read(), *columns
        )


def test_position_feed_refreshes_lookups_every_30_minutes(spark, tmp_path):
    def write_lookup_tables(plate: str, speed_field: str) -> str:
        return write_tables(
            tmp_path / "tables",
            vehicles=[{"vcl_id": "7", "vcl_no": plate}],
            field_dictionary=[{"tpd_id": 1, "tpd_key": "GPSsd"}],
            user_settings=[
                {"tus_tpd_id": 1, "tus_appid": "app", "tus_sendparam": speed_field}
            ],
        )

    landing = LandingZone(spark, tmp_path, "telemetry")
    forwarded = []
    query = positions.start_position_feed(
        landing.stream,
        write_lookup_tables("old", "v"),
        landing.output,
        landing.checkpoint,
        app="app",
        forward=lambda batch_df: forwarded.extend(
            row.value for row in batch_df.collect()
        ),
        interval="100 milliseconds",
    )
    try:
        for second in (0, 1_799, 1_800):
            landing.send(
                make_message(fixes=[make_gps_fix(timestamp_at(second))]), second=second
            )
            query.processAllAvailable()
            write_lookup_tables("new", "kmh")
    finally:
        query.stop()
    assert list(map(json.loads, forwarded)) == [{"plate": "old", "v": 50}] * 2 + [
        {"plate": "new", "kmh": 50}
    ]
    written_df = spark.read.text(f"{landing.output}/records", recursiveFileLookup=True)
    assert sorted(row.value for row in written_df.collect()) == sorted(forwarded)


def test_position_feed_reports_input_metrics_and_quarantines_invalid_records(
    spark, tmp_path
):
    tables_path = write_tables(
        tmp_path / "tables",
        field_dictionary=[{"tpd_id": 1, "tpd_key": "GPSjd"}],
        user_settings=[{"tus_tpd_id": 1, "tus_appid": "all"}],
    )
    landing = LandingZone(spark, tmp_path, "telemetry")
    landing.send(
        "made-up junk",
        make_message(
            fixes=[
                make_gps_fix(timestamp_at(0)),
                make_gps_fix(timestamp_at(1), lon="N/A"),
            ]
        ),
    )
    query = landing.catch_up(
        positions.start_position_feed, landing.stream, tables_path, app="all"
    )
    assert query.recentProgress[0].observedMetrics["input"]["messages"] == 2
    quarantined_df = Quarantine(spark, landing.output).read()
    assert collect_sorted_tuples(quarantined_df, "seq", "item_no", "error") == [
        (1, None, "bad_json"),
        (2, 1, "bad_lon"),
    ]
    assert quarantined_df.filter("seq = 1").first().payload == b"made-up junk"


def test_on_error_fail_writes_no_counts_for_invalid_batch(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, "packets")
    landing.send(make_packet(), b"made-up junk")
    with pytest.raises(StreamingQueryException, match="undecodable at seq 2"):
        landing.catch_up(
            counters.start_packet_counts,
            landing.stream,
            f"{landing.output}/counters",
            on_error="fail",
        )
    assert landing.table("counters") == []


@pytest.mark.parametrize("backlog", [0, 3])
def test_from_latest_skips_backlog_only_on_first_start(spark, tmp_path, backlog):
    landing = LandingZone(spark, tmp_path, "packets")
    for packet_count in (backlog, 1, 1):
        if packet_count:
            landing.send(*[make_packet()] * packet_count)
        landing.catch_up(
            counters.start_packet_counts,
            landing.stream,
            f"{landing.output}/counters",
            from_latest=True,
        )
    assert landing.table("counters", "amount") == [(2,)]


def test_backlog_is_processed_in_bounded_micro_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "BATCH_BYTES_PER_PARTITION", 1)
    landing = LandingZone(spark, tmp_path, "packets")
    for _ in range(3):
        landing.send(make_packet())
    query = landing.catch_up(
        counters.start_packet_counts, landing.stream, f"{landing.output}/counters"
    )
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1, 1]
    assert landing.table("counters", "amount") == [(3,)]


def test_checkpoint_overrides_new_starting_offsets(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, "heartbeat_bundles")
    for offset in (1, 99):
        landing.send(make_bundle(make_notification()), make_bundle(make_notification()))
        inputs = {"heartbeat": landing.stream}, f"{landing.output}/counters"
        landing.catch_up(
            counters.start_notification_counts, *inputs, offsets={"heartbeat": offset}
        )
    assert landing.table("counters", "amount") == [(3,)]


def test_takeover_uses_per_partition_offsets_and_ignores_new_offsets_on_restart(
    spark, tmp_path
):
    landing = LandingZone(spark, tmp_path, "fault_bundles")
    for offset, starting_offsets in enumerate([{1: 1, 2: 0, 4: 9}, {1: 0, 2: 9}]):
        landing.sent = offset * streams.MAX_TOPIC_PARTITIONS
        landing.send(
            make_bundle(make_notification()),
            make_bundle() if offset else make_bundle(make_notification(kind="FC")),
            "made-up junk",
        )
        inputs = {"fault": landing.stream}, f"{landing.output}/counters"
        landing.catch_up(
            counters.start_partition_takeover,
            *inputs,
            offsets={"fault": starting_offsets},
        )
    partition_stats = [row[1:] for row in landing.table("partitions")]
    assert partition_stats == [
        (1, 1, 2, 0, 1, 0),
        (2, 0, 2, 0, 0, 1),
        (3, 0, 2, 2, 0, 0),
        (4, 9, 9, 0, 0, 0),
    ]
    assert landing.table("counters", "type", "amount") == [("FC", 1), ("HB", 1)]


def test_message_three_days_late_is_counted_in_original_window(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, "packets")
    for second in (0, 72 * HOUR, 73 * HOUR, 1):
        landing.send(b"abc", second=second)
        landing.catch_up(monitors.start_throughput, {"packets": landing.stream})
    assert landing.table(
        "throughput", "window_start", "messages", "total_bytes", "max_bytes"
    )[0] == (timestamp_at(0), 2, 6, 3)


def test_deduplication_writes_each_notification_once_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("roadtally.sinks.stored_table.FOLDERS_PER_MERGE", 2)
    landing = LandingZone(spark, tmp_path, "fault_bundles")
    lines = [make_notification(moment=timestamp_at(second)) for second in range(4)]
    for count in range(1, 5):
        landing.send(make_bundle(*lines[:count]))
        landing.catch_up(counters.start_deduplication, {"fault": landing.stream})
    notifications_df = spark.read.parquet(
        f"{landing.output}/notifications", recursiveFileLookup=True
    )
    assert collect_sorted_tuples(notifications_df, "line") == [
        (line,) for line in lines
    ]
    assert not list(tmp_path.glob("output/quarantine/*"))


def test_statement_consumer_applies_statement_feed_incrementally(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, "fault_bundles")
    counters_path = str(tmp_path / "counters")
    for _ in range(2):
        landing.send(make_bundle(make_notification("o'k\n\\")))
        landing.catch_up(counters.start_statements, {"fault": landing.stream})
        statement_stream = read_file_stream(
            spark, "statements", f"{landing.output}/statements"
        )
        consumer_paths = str(tmp_path / "consumer"), str(
            tmp_path / "consumer-checkpoint"
        )
        counters.start_statement_consumer(
            statement_stream, counters_path, *consumer_paths
        ).awaitTermination()
    assert collect_sorted_tuples(
        StoredTable(spark, counters_path).read(), "vclid", "amount", "gj"
    ) == [("o'k\n\\", 2, "G6")]


def test_late_point_merges_trips_across_midnight_and_is_counted_once(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, "telemetry")
    snapshots = []
    for seconds in ([-600, 600], [0, 600], [0]):
        landing.send(
            make_message(
                fixes=[
                    make_gps_fix(timestamp_at(second), speed=10 + landing.sent)
                    for second in seconds
                ]
            ),
            second=HOUR,
        )
        landing.catch_up(tracks.start_trips)
        snapshots.append(
            landing.table("trips", "start_ts", "end_ts", "points", "max_v")
        )
    separate_trips = [
        (timestamp_at(-600), timestamp_at(-600), 1, 10),
        (timestamp_at(600), timestamp_at(600), 1, 10),
    ]
    merged_trips = [(timestamp_at(-600), timestamp_at(600), 3, 11)]
    assert snapshots == [separate_trips, merged_trips, merged_trips]


def test_silence_alert_opens_after_timeout_and_closes_when_vehicle_resumes(
    spark, tmp_path
):
    landing = LandingZone(spark, tmp_path, "packets")
    snapshots = []
    for payload, second in [
        (make_packet(), 0),
        (None, 12 * HOUR),
        (None, 12 * HOUR + 1),
        (make_packet(), 20 * HOUR),
    ]:
        landing.send(payload, second=second)
        landing.catch_up(monitors.start_silence_alerts)
        snapshots.append(landing.table("alerts", "alert_at", "resumed_at"))
    assert snapshots == [
        [],
        [],
        [(timestamp_at(12 * HOUR), None)],
        [(timestamp_at(12 * HOUR), timestamp_at(20 * HOUR))],
    ]
