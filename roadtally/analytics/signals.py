"""Time series for configurable channels, such as engine speed or battery voltage."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.analytics.tracks import clean_track
from roadtally.functions.clock import LOCAL_ZONE, clock_is_plausible, local_day
from roadtally.functions.numbers import parse_reading
from roadtally.ingest.channels import (
    parse_channel_map,
    get_first_sample,
    get_last_channel_text,
    sample_number,
)
from roadtally.ingest.packets import parse_packets
from roadtally.ingest.telemetry import explode_points, parse_messages
from roadtally.operators.lineage import evaluate_once


def extract_telemetry_readings(
    feed: DataFrame, channels: Mapping[str, str], tz: str = LOCAL_ZONE
) -> DataFrame:
    """Extract the first sample of each signal's channel, timestamped by the message's latest point on the clean track."""
    samples = F.array(
        *(
            get_first_sample(get_last_channel_text("channels", channel))
            for channel in channels.values()
        )
    )
    channels_df = evaluate_once(feed, channels=parse_channel_map("value"))
    values_df = evaluate_once(
        channels_df, numbers=F.transform(samples.cast("array<string>"), sample_number)
    )
    messages = parse_messages(values_df, keep=["numbers"]).filter("error IS NULL")
    track = clean_track(explode_points(messages, tz, ["lon", "lat", "v"]), ["numbers"])
    timestamped_df = track.groupBy("seq", "vclid", "numbers").agg(
        F.max("ts").alias("ts")
    )
    return _explode_signals(timestamped_df, list(channels), F.col("numbers"))


def extract_packet_readings(
    feed: DataFrame, channels: Mapping[str, str], codes: Sequence[int], codes_above: int
) -> DataFrame:
    """Extract each signal's first channel entry from the selected packet types, timestamped by a plausible send time."""
    packet_filter = (
        F.col("code").isin(list(codes)) | (F.col("code") > codes_above)
    ) & clock_is_plausible("sent_at")
    packets = parse_packets(feed, keep=["packet"]).filter(
        packet_filter & F.isnotnull("vclid")
    )
    values = F.array(
        *(
            parse_reading(F.get(F.col("packet.work_status")[channel], 0))
            for channel in channels.values()
        )
    )
    return _explode_signals(
        packets.withColumnRenamed("sent_at", "ts"), list(channels), values
    )


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by vehicle, signal and timestamp, keeping the first to arrive."""
    aggs = F.min_by("value", "seq").alias("value"), F.min("seq").alias("seq")
    return readings.groupBy("vclid", "signal", "ts").agg(*aggs)


def summarize_daily_readings(readings: DataFrame, tz: str = LOCAL_ZONE) -> DataFrame:
    """Compute the count, min, max, mean and last value per vehicle, signal and local day."""
    return readings.groupBy(
        "vclid", "signal", local_day("ts", tz).alias("datetime")
    ).agg(
        F.expr("count(*) AS readings"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
        F.expr("avg(value) AS mean_value"),
        F.expr("max_by(value, ts) AS last_value"),
    )


def _explode_signals(df: DataFrame, signals: list[str], values: Column) -> DataFrame:
    signal_map = F.map_from_arrays(F.lit(signals), values).cast("map<string, double>")
    readings = df.select(
        "vclid", "ts", "seq", F.explode(signal_map).alias("signal", "value")
    )
    return readings.filter(F.abs("value") < float("inf"))
