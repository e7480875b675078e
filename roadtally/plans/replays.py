"""Run the streaming jobs against recorded feeds.

Each function replays its feeds in at least `batches` batches, stopping the query after every batch and restarting
it from its checkpoint, and returns the job's final stored output.
"""

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadtally.functions.clock import timestamp_literal, period_start
from roadtally.plans.inputs import BUNDLE_FEEDS
from roadtally.positions.records import record_names
from roadtally.sinks.runs import JobRun, new_run
from roadtally.sinks.stored_table import StoredTable
from roadtally.sources.streams import from_kafka_records
from roadtally.sources.tables import FEED_SCHEMAS, Tables, read_feed, read_table
from roadtally.streaming import counters, monitors, positions, tracks
from roadtally.streaming.replay import BATCHES, Replay

_BUNDLE_TABLES = {feed: f"{feed}_bundles" for feed in BUNDLE_FEEDS}


def _read_recorded_feeds(
    spark: SparkSession, tables: Tables, *names: str
) -> dict[str, DataFrame]:
    return {name: read_feed(spark, tables, name) for name in names}


def _get_bundle_feeds(replay: Replay) -> dict[str, DataFrame]:
    return {feed: replay.feeds[name] for feed, name in _BUNDLE_TABLES.items()}


def _run_replay(
    run: JobRun,
    replay: Replay,
    start_job: Callable[..., StreamingQuery],
    *inputs,
    **options,
) -> None:
    output = run.folder.path
    checkpoint = run.folder / "_checkpoint"
    run.facts["input_messages"] = replay.play(
        partial(start_job, *inputs, output, checkpoint, **options)
    )


def _read_stored_table(run: JobRun, name: str) -> DataFrame:
    return StoredTable(run.spark, run.folder / name).read()


def _read_published_points(run: JobRun) -> DataFrame:
    return (
        positions.open_point_log(run.spark, run.folder.path)
        .read()
        .filter("error IS NULL")
    )


def _copy_counters(run: JobRun, tables: Tables, name: str) -> str:
    path = run.folder / "counters"
    counters.open_counter_table(run.spark, path, name).start_from(
        read_table(run.spark, tables, name)
    )
    return path


def position_feed_stream(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    app: str = "slim",
    batches: int = BATCHES,
) -> DataFrame:
    """Return all records the streaming position feed publishes for `app`, with lookups loaded once at startup."""
    replay = Replay(_read_recorded_feeds(spark, tables, "telemetry"), batches)
    with new_run(spark, output) as run:
        _run_replay(
            run,
            replay,
            positions.start_position_feed,
            replay.feeds["telemetry"],
            tables,
            app=app,
            refresh_seconds=0,
        )
    published_df = _read_published_points(run).withColumn("names", record_names())
    return published_df.select(
        "seq",
        "point_no",
        "imei",
        "plate",
        "lon",
        "lat",
        "real_time_fuel",
        "names",
        "value",
    )


def position_feed_refresh(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    app: str = "dispatch",
    refresh_seconds: int = positions.REFRESH_SECONDS,
    batches: int = BATCHES,
) -> DataFrame:
    """Replay the streaming position feed, periodically refreshing the vehicle and subscription lookups."""
    replay = Replay(_read_recorded_feeds(spark, tables, "telemetry"), batches)
    start_job = partial(
        positions.start_position_feed, app=app, refresh_seconds=refresh_seconds
    )
    with new_run(spark, output) as run:
        _run_replay(run, replay, start_job, replay.feeds["telemetry"], tables)
    derived_columns = {
        "refreshed_at": period_start("received_at", refresh_seconds),
        "names": record_names(),
    }
    published_df = _read_published_points(run).withColumns(derived_columns)
    return published_df.select(
        "seq",
        "point_no",
        "refreshed_at",
        "imei",
        "plate",
        "date",
        "alt",
        "v",
        "real_time_fuel",
        "names",
        "value",
    )


def fuel_rate_stream(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Compute fuel consumption per 100 km as messages arrive, keeping each device's latest readings as state."""
    replay = Replay(_read_recorded_feeds(spark, tables, "telemetry"), batches)
    with new_run(spark, output) as run:
        _run_replay(run, replay, positions.start_fuel_rates, replay.feeds["telemetry"])
    return positions.open_rate_log(spark, run.folder.path).read()


def latest_positions_stream(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Return the incrementally updated table of each vehicle's latest position."""
    replay = Replay(_read_recorded_feeds(spark, tables, "telemetry"), batches)
    with new_run(spark, output) as run:
        _run_replay(
            run, replay, tracks.start_latest_positions, replay.feeds["telemetry"]
        )
    return _read_stored_table(run, "positions")


def trips_stream(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Return the incrementally updated trip table, where late-arriving points can extend or merge trips."""
    replay = Replay(_read_recorded_feeds(spark, tables, "telemetry"), batches)
    with new_run(spark, output) as run:
        _run_replay(run, replay, tracks.start_trips, replay.feeds["telemetry"])
    return _read_stored_table(run, "trips")


def notification_statements(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Return the counter upsert SQL statements published from the bundle streams, one per notification."""
    replay = Replay(
        _read_recorded_feeds(spark, tables, *_BUNDLE_TABLES.values()), batches
    )
    with new_run(spark, output) as run:
        _run_replay(run, replay, counters.start_statements, _get_bundle_feeds(replay))
    return counters.open_statement_log(spark, run.folder.path).read().drop("feed_no")


def notification_counts_stream(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Return a copy of the stored notification counters, updated from the bundle streams."""
    replay = Replay(
        _read_recorded_feeds(spark, tables, *_BUNDLE_TABLES.values()), batches
    )
    with new_run(spark, output) as run:
        table_path = _copy_counters(run, tables, "notification_counters")
        _run_replay(
            run,
            replay,
            counters.start_notification_counts,
            _get_bundle_feeds(replay),
            table_path,
        )
    return _read_stored_table(run, "counters")


def notification_counts_from_offsets(
    spark: SparkSession,
    tables: Tables,
    *,
    stopped_at: datetime,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Count notifications, resuming each feed from the offset a previous consumer had reached at `stopped_at`."""
    offsets = {}
    for feed, name in _BUNDLE_TABLES.items():
        consumed_df = read_table(spark, tables, name).filter(
            F.col("received_at") < timestamp_literal(stopped_at)
        )
        if (offset := consumed_df.agg(F.max("seq")).first()[0]) is not None:
            offsets[feed] = offset
    replay = Replay(
        _read_recorded_feeds(spark, tables, *_BUNDLE_TABLES.values()), batches
    )
    start_job = partial(counters.start_notification_counts, offsets=offsets)
    with new_run(spark, output) as run:
        _run_replay(
            run, replay, start_job, _get_bundle_feeds(replay), run.folder / "counters"
        )
    return _read_stored_table(run, "counters")


def resume_topics_from_offsets(
    topics: Mapping[str, DataFrame],
    offsets: Mapping[str, Mapping[int, int]],
    *,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Resume each partition of the recorded bundle topics from its own offset and report what was consumed.

    `topics` maps each feed to its records, in the schema of Spark's Kafka source.
    """
    table_names = {feed: f"{feed}_bundles" for feed in topics}
    replay = Replay(
        {
            name: from_kafka_records(topics[feed], name)
            for feed, name in table_names.items()
        },
        batches,
    )
    streams = {feed: replay.feeds[name] for feed, name in table_names.items()}
    with new_run(next(iter(topics.values())).sparkSession, output) as run:
        _run_replay(
            run,
            replay,
            counters.start_partition_takeover,
            streams,
            run.folder / "counters",
            offsets=offsets,
        )
    return _read_stored_table(run, "partitions")


def notification_dedup_stream(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Deduplicate notifications so that each is emitted once, even when bundles are redelivered."""
    replay = Replay(
        _read_recorded_feeds(spark, tables, *_BUNDLE_TABLES.values()), batches
    )
    with new_run(spark, output) as run:
        _run_replay(
            run, replay, counters.start_deduplication, _get_bundle_feeds(replay)
        )
    return counters.open_notification_log(spark, run.folder.path).read()


def packet_counts_stream(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Return a copy of the stored packet counters, updated from the packet stream."""
    replay = Replay(_read_recorded_feeds(spark, tables, "packets"), batches)
    with new_run(spark, output) as run:
        table_path = _copy_counters(run, tables, "packet_counters")
        _run_replay(
            run,
            replay,
            counters.start_packet_counts,
            replay.feeds["packets"],
            table_path,
        )
    return _read_stored_table(run, "counters")


def packet_counts_from_latest(
    spark: SparkSession,
    tables: Tables,
    *,
    started_at: datetime,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Return the packet counts of a job that first starts at `started_at` and skips the existing backlog."""
    is_backlog = F.col("received_at") < timestamp_literal(started_at)
    replay = Replay(
        _read_recorded_feeds(spark, tables, "packets"), batches, backlog=is_backlog
    )
    start_job = partial(counters.start_packet_counts, from_latest=True)
    with new_run(spark, output) as run:
        _run_replay(
            run, replay, start_job, replay.feeds["packets"], run.folder / "counters"
        )
    return _read_stored_table(run, "counters")


def fault_bursts_stream(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Return alerts for vehicles that reported at least six faults within a six-hour sliding window."""
    replay = Replay(_read_recorded_feeds(spark, tables, "packets"), batches)
    with new_run(spark, output) as run:
        _run_replay(run, replay, monitors.start_fault_bursts, replay.feeds["packets"])
    return _read_stored_table(run, "alerts")


def silence_alerts_stream(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Return alerts for vehicles that sent no packets for twelve hours. An alert closes when reporting resumes."""
    replay = Replay(
        _read_recorded_feeds(spark, tables, "packets"),
        batches,
        F.unix_micros("received_at"),
    )
    with new_run(spark, output) as run:
        _run_replay(run, replay, monitors.start_silence_alerts, replay.feeds["packets"])
    return _read_stored_table(run, "alerts")


def heartbeat_match_stream(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Check each heartbeat packet for a matching notification within six hours."""
    recorded_feeds = _read_recorded_feeds(
        spark, tables, "packets", *_BUNDLE_TABLES.values()
    )
    replay = Replay(recorded_feeds, batches, F.unix_micros("received_at"))
    with new_run(spark, output) as run:
        _run_replay(
            run,
            replay,
            monitors.start_heartbeat_match,
            replay.feeds["packets"],
            _get_bundle_feeds(replay),
        )
    return _read_stored_table(run, "matches").drop("received_at")


def feed_throughput_stream(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Count messages and bytes per feed in five-minute windows, before any parsing."""
    recorded_feeds = {name: read_table(spark, tables, name) for name in FEED_SCHEMAS}
    replay = Replay(recorded_feeds, batches, F.unix_micros("received_at"))
    with new_run(spark, output) as run:
        _run_replay(run, replay, monitors.start_throughput, replay.feeds)
    return _read_stored_table(run, "throughput")
