"""Streaming jobs for the notification and packet feeds: counters, statements and deduplication."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadtally.counters.daily import count_notifications, count_packets
from roadtally.counters.statements import (
    COUNTER_TABLE,
    count_statements,
    parse_statements,
    render_statements,
)
from roadtally.counters.table import CounterTable
from roadtally.functions.clock import LOCAL_ZONE
from roadtally.ingest.notifications import (
    EMISSION_STANDARDS,
    Standards,
    explode_all_lines,
    parse_lines,
    parse_notifications,
    union_feeds,
)
from roadtally.ingest.packets import (
    FAULT_CODE,
    HEARTBEAT_CODES_ABOVE,
    Decoder,
    decode_json,
    parse_packets,
)
from roadtally.operators.folding import MergeRule
from roadtally.operators.lineage import cached
from roadtally.sinks import LoadId
from roadtally.sinks.batch_log import BatchLog
from roadtally.sinks.jdbc import JdbcCounters
from roadtally.sinks.runs import OnError
from roadtally.sinks.stored_table import StoredTable, utc_day_partition
from roadtally.sources.jdbc import JdbcTable
from roadtally.sources.streams import Offsets, decode_partition_offset
from roadtally.sources.tables import SCHEMAS, STATEMENT_SCHEMA
from roadtally.streaming.runner import (
    Forwarder,
    Quarantine,
    get_initial_offsets,
    filter_from_offsets,
    skip_backlog_once,
    start,
)


def open_counter_table(
    spark: SparkSession, location: str | JdbcTable, name: str
) -> CounterTable | JdbcCounters:
    if isinstance(location, JdbcTable):
        return JdbcCounters(spark, location)
    return CounterTable(
        spark, location, SCHEMAS[name], has_twins=name == "packet_counters"
    )


def start_notification_counts(
    bundles: Mapping[str, DataFrame],
    counters: str | JdbcTable,
    output: str,
    checkpoint: str,
    *,
    offsets: Offsets | None = None,
    tz: str = LOCAL_ZONE,
    standards: Standards = EMISSION_STANDARDS,
    on_error: OnError = "quarantine",
    interval: str | None = None,
) -> StreamingQuery:
    """Add notification counts to the counter table, starting each bundle feed from its entry in `offsets`.

    The counter table is the only state. No watermark is needed to bound it, so late events are never dropped.
    """
    spark = next(iter(bundles.values())).sparkSession
    bundles_df = union_feeds(
        filter_from_offsets(
            bundles, get_initial_offsets(spark, offsets or {}, checkpoint)
        )
    )
    table = open_counter_table(spark, counters, "notification_counters")
    quarantine = Quarantine(spark, output, on_error)

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        quarantine.take(batch_df, load_id, item_no="line_no")
        table.add(count_notifications(batch_df.filter("error IS NULL")), load_id)

    return start(
        parse_notifications(bundles_df, tz, standards).drop("line"),
        process_batch,
        checkpoint,
        interval,
    )


def start_partition_takeover(
    bundles: Mapping[str, DataFrame],
    counters: str | JdbcTable,
    output: str,
    checkpoint: str,
    *,
    offsets: Mapping[str, Mapping[int | str, int]],
    tz: str = LOCAL_ZONE,
    standards: Standards = EMISSION_STANDARDS,
    on_error: OnError = "quarantine",
    interval: str | None = None,
) -> StreamingQuery:
    """Resume counting partitioned topics from a stopped consumer group's per-partition offsets.

    The table `<output>/partitions` tracks each partition's starting offset, the offset to resume from, and
    the number of malformed bundles, heartbeats and faults consumed since the takeover.
    """
    spark = next(iter(bundles.values())).sparkSession
    start_offsets = get_initial_offsets(spark, offsets, checkpoint)
    table = open_counter_table(spark, counters, "notification_counters")
    quarantine = Quarantine(spark, output, on_error)
    count_conditions = {
        "bad_bundles": "error = 'bad_bundle'",
        "heartbeats": "type = 'HB'",
        "faults": "type = 'FC'",
    }
    merge_rule = MergeRule(
        ["feed", "partition_no"],
        sums=list(count_conditions),
        maxima=["start_offset", "next_offset"],
    )
    schema = "feed string, partition_no int, " + ", ".join(
        f"{name} bigint" for name in [*merge_rule.maxima, *count_conditions]
    )
    partitions_table = StoredTable(
        spark, f"{output}/partitions", schema, fold=merge_rule
    )
    if not partitions_table.version:
        initial_rows = [
            (feed, int(partition), start_offset, start_offset, 0, 0, 0)
            for feed in start_offsets
            for partition, start_offset in start_offsets[feed].items()
        ]
        partitions_table.append(
            spark.createDataFrame(initial_rows, schema), LoadId("takeover")
        )
    partition_no, offset = decode_partition_offset()

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        quarantine.take(batch_df.filter("NOT blank"), load_id, item_no="line_no")
        table.add(count_notifications(batch_df.filter("error IS NULL")), load_id)
        partition_stats_df = batch_df.groupBy(
            "feed", partition_no.alias("partition_no")
        ).agg(
            F.expr("0L AS start_offset"),
            F.max(offset + 1).alias("next_offset"),
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            ),
        )
        partitions_table.append(partition_stats_df, load_id)

    lines_df = explode_all_lines(
        union_feeds(filter_from_offsets(bundles, start_offsets))
    )
    return start(
        parse_lines(lines_df, tz, standards).drop("line"),
        process_batch,
        checkpoint,
        interval,
    )


def start_packet_counts(
    packets: DataFrame,
    counters: str | JdbcTable,
    output: str,
    checkpoint: str,
    *,
    from_latest: bool = False,
    tz: str = LOCAL_ZONE,
    decoder: Decoder = decode_json,
    fault_code: int = FAULT_CODE,
    heartbeats_above: int = HEARTBEAT_CODES_ABOVE,
    on_error: OnError = "quarantine",
    interval: str | None = None,
) -> StreamingQuery:
    """Add counts of heartbeat packets and individual faults to the counter table.

    With `from_latest`, the first run skips the source's backlog; later runs resume from the checkpoint.
    """
    if from_latest:
        skip_backlog_once(packets, checkpoint)
    table = open_counter_table(packets.sparkSession, counters, "packet_counters")
    quarantine = Quarantine(packets.sparkSession, output, on_error)

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        quarantine.take(batch_df, load_id, "packets")
        table.add(count_packets(batch_df), load_id)

    parsed_df = parse_packets(packets, tz, decoder, fault_code, heartbeats_above)
    return start(parsed_df.drop("fault_codes"), process_batch, checkpoint, interval)


def open_statement_log(spark: SparkSession, output: str) -> BatchLog:
    """Open the log of statements published by `start_statements`, each with its notification's source position."""
    return BatchLog(spark, f"{output}/statements", STATEMENT_SCHEMA)


def start_statements(
    bundles: Mapping[str, DataFrame],
    output: str,
    checkpoint: str,
    *,
    counter_table: str = COUNTER_TABLE,
    tz: str = LOCAL_ZONE,
    standards: Standards = EMISSION_STANDARDS,
    on_error: OnError = "quarantine",
    forward: Forwarder | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish one counter-incrementing SQL upsert per notification to `<output>/statements`."""
    bundles_df = union_feeds(bundles)
    statement_log = open_statement_log(bundles_df.sparkSession, output)
    quarantine = Quarantine(bundles_df.sparkSession, output, on_error)

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        quarantine.take(batch_df, load_id, item_no="line_no")
        published_df = statement_log.append(
            render_statements(batch_df.filter("error IS NULL"), counter_table), load_id
        )
        if forward:
            forward(published_df.withColumnRenamed("statement", "value"))

    return start(
        parse_notifications(bundles_df, tz, standards).drop("line"),
        process_batch,
        checkpoint,
        interval,
    )


def start_statement_consumer(
    statements: DataFrame,
    counters: str | JdbcTable,
    output: str,
    checkpoint: str,
    *,
    counter_table: str = COUNTER_TABLE,
    on_error: OnError = "quarantine",
    interval: str | None = None,
) -> StreamingQuery:
    """Parse the statement feed and apply its increments to the counter table in bulk, without executing the SQL."""
    table = open_counter_table(
        statements.sparkSession, counters, "notification_counters"
    )
    quarantine = Quarantine(statements.sparkSession, output, on_error)

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        quarantine.take(batch_df, load_id, item_no="line_no")
        table.add(count_statements(batch_df.filter("error IS NULL")), load_id)

    return start(
        parse_statements(statements, counter_table), process_batch, checkpoint, interval
    )


def open_notification_log(spark: SparkSession, output: str) -> BatchLog:
    """Open the log of notifications written by `start_deduplication`."""
    return BatchLog(
        spark,
        f"{output}/notifications",
        "line string, vclid string, type string, occurred_at timestamp",
    )


def start_deduplication(
    bundles: Mapping[str, DataFrame],
    output: str,
    checkpoint: str,
    *,
    on_error: OnError = "quarantine",
    interval: str | None = None,
) -> StreamingQuery:
    """Append each distinct notification line once to `<output>/notifications`, whose files are never rewritten.

    Copies of a line share their time, so a batch is checked against just the digests of the times that it mentions.
    Copies may thus come any time later, without a state store that grows for ever.
    """
    bundles_df = union_feeds(bundles)
    spark = bundles_df.sparkSession
    time_col = "occurred_at"
    digests_table = StoredTable(
        spark,
        f"{output}/digests",
        f"digest binary, {time_col} timestamp",
        utc_day_partition(time_col),
        sort_by=time_col,
    )
    notification_log = open_notification_log(spark, output)
    quarantine = Quarantine(spark, output, on_error)

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        quarantine.take(batch_df, load_id, item_no="line_no")
        lines_df = (
            batch_df.filter("error IS NULL")
            .select("line", "vclid", "type", time_col)
            .distinct()
        )
        digest = F.unhex(F.sha2("line", 256))
        with cached(lines_df.withColumn("digest", digest)) as candidates_df:
            new_lines_df = notification_log.append(
                digests_table.unseen(candidates_df, ["digest", time_col]), load_id
            )
        digests_table.append(new_lines_df.withColumn("digest", digest), load_id)

    return start(parse_notifications(bundles_df), process_batch, checkpoint, interval)
