"""Parse telemetry messages and extract their GPS points."""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.functions.clock import LOCAL_ZONE, parse_local_time
from roadtally.functions.numbers import parse_decimal, parse_meter_reading, round_exact
from roadtally.functions.payloads import mask_quoted_brackets, parse_json
from roadtally.operators.lineage import evaluate_once

# Output column name -> channel name used by the terminals.
METER_CHANNELS = {
    "fuel": "J_0001_00_250_Timing@double",
    "odometer": "J_0001_EE_917_Timing@double",
}
STATUS_CHANNELS = {
    "gate_state": "TY_0002_00_16@int",
    "engine": "TY_0002_00_15@int",
    "acc": "TY_0002_00_12@int",
}
POSITION_CHANNEL = "TY_0002_00_4@string"
ALTITUDE_CHANNEL = "TY_0002_00_4_GeoAltitude@double"
CHANNELS = {
    **METER_CHANNELS,
    **STATUS_CHANNELS,
    "positions": POSITION_CHANNEL,
    "altitudes": ALTITUDE_CHANNEL,
}

# GPS measure name -> (source field path, decimal places).
MEASURES = {
    "lon": ("positions.Lo", 6),
    "lat": ("positions.La", 6),
    "alt": ("altitudes.Altitude", 1),
    "ang": ("positions.Direction", 1),
    "v": ("positions.Speed", 1),
}

DEVICE_PREFIX_LENGTH = 4

_SCALAR_CHANNELS = [*METER_CHANNELS.values(), *STATUS_CHANNELS.values()]
_LIST_CHANNELS = {
    POSITION_CHANNEL: ("PstnTime", "Lo", "La", "Direction", "Speed"),
    ALTITUDE_CHANNEL: ("Altitude",),
}
_POSITION_ALTITUDE_PAIRS_EXPR = "IF(array_size(positions) = array_size(altitudes), arrays_zip(positions, altitudes), NULL)"


def _build_message_schema(aliases: tuple[tuple[str, str], ...] = ()) -> str:
    """Build the message DDL schema, with scalars as strings. Unknown channels are ignored regardless of type."""
    value_types = dict.fromkeys(_SCALAR_CHANNELS, "string")
    for channel, fields in _LIST_CHANNELS.items():
        value_types[channel] = (
            f"array<struct<{', '.join(f'{field}: string' for field in fields)}>>"
        )
    names = (
        dict(aliases).get(channel, channel).replace("`", "``")
        for channel in value_types
    )
    channels_ddl = ", ".join(
        f"`{name}`: array<struct<Value: {dtype}>>"
        for name, dtype in zip(names, value_types.values())
    )
    return f"struct<DeviceID: string, Parameter: struct<{channels_ddl}>>"


def _channel_path(channel: str) -> str:
    return f"message.Parameter.`{channel}`"


def _first_value(channel: str) -> Column:
    return F.expr(f"get({_channel_path(channel)}, 0).Value")


@cache
def _parse_message_json(aliases: tuple[tuple[str, str], ...]) -> Column:
    return parse_json("value", _build_message_schema(aliases)).cast(
        _build_message_schema()
    )


def _has_nested_scalar(aliases: tuple[tuple[str, str], ...]) -> Column:
    """Check whether a scalar field contains an array or object. Only the few suspect messages are reparsed."""
    scalar_exprs = [f"{_channel_path(channel)}.Value" for channel in _SCALAR_CHANNELS]
    for channel, fields in _LIST_CHANNELS.items():
        scalar_exprs += [
            f"get({_channel_path(channel)}, 0).Value.{field}" for field in fields
        ]
    has_bracket = F.expr(f"concat_ws('', {', '.join(scalar_exprs)})").rlike(r"[\[{]")
    has_multiple_samples = F.expr(
        " OR ".join(
            f"array_size({_channel_path(channel)}) > 1" for channel in _LIST_CHANNELS
        )
    )
    masked = parse_json(mask_quoted_brackets("value"), _build_message_schema(aliases))
    return F.when(
        has_multiple_samples | has_bracket,
        F.to_json(masked["Parameter"]).rlike(r':"[\[{]'),
    )


@cache
def _error_column(aliases: tuple[tuple[str, str], ...]) -> Column:
    sample_counts = (
        F.array_size(_channel_path(channel))
        for channel in [*_SCALAR_CHANNELS, *_LIST_CHANNELS]
    )
    return (
        F.when(F.isnull("message.Parameter") | _has_nested_scalar(aliases), "bad_json")
        .when(
            F.expr(f"coalesce(length(message.DeviceID), 0) < {DEVICE_PREFIX_LENGTH}"),
            "bad_device",
        )
        .when(F.least(*sample_counts) == 0, "empty_samples")
    )


@cache
def _message_columns() -> list[Column]:
    columns = {
        "device_id": F.col("message.DeviceID"),
        "vclid": F.substr("message.DeviceID", F.lit(DEVICE_PREFIX_LENGTH + 1)),
        **{
            name: parse_meter_reading(_first_value(channel))
            for name, channel in METER_CHANNELS.items()
        },
        **{
            name: F.coalesce(_first_value(channel), F.lit(""))
            for name, channel in STATUS_CHANNELS.items()
        },
        "positions": _first_value(POSITION_CHANNEL),
        "altitudes": _first_value(ALTITUDE_CHANNEL),
    }
    return [
        F.when(F.isnull("error"), column).alias(name)
        for name, column in columns.items()
    ]


def parse_messages(
    feed: DataFrame, channels: Mapping[str, str] | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each raw message into a typed row, using the first sample of each channel.

    Invalid messages have `error` set to `bad_json` (unparseable JSON or a malformed known channel), `bad_device`
    (missing or too short device ID) or `empty_samples`. Unparseable meter readings default to 0 and missing
    statuses to ''. The GPS arrays are passed through in `positions` and `altitudes` for `explode_points`.

    `channels` overrides channel names in `CHANNELS`, and `keep` lists additional input columns to pass through.
    """
    aliases = tuple(
        (CHANNELS[column], name) for column, name in (channels or {}).items()
    )
    parsed = evaluate_once(
        evaluate_once(feed, message=_parse_message_json(aliases)),
        error=_error_column(aliases),
    )
    payload = F.expr("IF(error IS NULL, NULL, value) AS payload")
    return parsed.select(
        "seq", "received_at", "error", payload, *_message_columns(), *keep
    )


def parse_valid_messages(feed: DataFrame) -> DataFrame:
    return parse_messages(feed).filter("error IS NULL").drop("error", "payload")


def extract_gps_times(messages: DataFrame) -> DataFrame:
    """Extract the raw timestamp string of each point that `explode_points` would return."""
    return messages.selectExpr(
        "seq",
        f"posexplode({_POSITION_ALTITUDE_PAIRS_EXPR}.positions.PstnTime) AS (point_no, gpstime)",
    )


@cache
def _measure_columns(name: str) -> tuple[Column, Column]:
    field_path, scale = MEASURES[name]
    return parse_decimal(f"point.{field_path}").alias(f"exact_{name}"), round_exact(
        f"exact_{name}", scale
    )


def explode_points(
    messages: DataFrame,
    tz: str = LOCAL_ZONE,
    measures: Sequence[str] = tuple(MEASURES),
    keep_empty: bool = False,
) -> DataFrame:
    """Return one row per GPS point, with `point_no`, `gpstime`, `ts`, rounded measures and the message columns.

    Positions and altitudes are zipped by index; arrays of different lengths produce no points. Unparseable
    timestamps and measures become null. With `keep_empty`, a message without points yields a row with null `point_no`.
    """
    message_cols = [
        name for name in messages.columns if name not in ("positions", "altitudes")
    ]
    explode = F.posexplode_outer if keep_empty else F.posexplode
    points = messages.select(
        *message_cols,
        explode(F.expr(_POSITION_ALTITUDE_PAIRS_EXPR)).alias("point_no", "point"),
    ).select(
        *message_cols,
        "point_no",
        F.expr("point.positions.PstnTime AS gpstime"),
        *(_measure_columns(name)[0] for name in measures),
    )
    parsed = evaluate_once(
        points,
        ts=parse_local_time("gpstime", tz),
        **{name: _measure_columns(name)[1] for name in measures},
    )
    return parsed.select(*message_cols, "point_no", "gpstime", "ts", *measures)
