"""Decode binary packets and classify them as heartbeats, fault reports or other traffic."""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.functions.clock import LOCAL_ZONE, local_day
from roadtally.functions.numbers import parse_integer
from roadtally.functions.payloads import mask_quoted_brackets, parse_json
from roadtally.operators.lineage import evaluate_once

# The keys of a packet's type code, send time and fault list.
CODE_KEY = "kmxTimeStamp3"
TIME_KEY = "MsgTime@long"
FAULT_CHANNEL = "TY_0002_00_1193_2@string"

# The type code of a fault report, and the exclusive lower bound for heartbeat codes.
FAULT_CODE = 18
HEARTBEAT_CODES_ABOVE = 10_000

# Valid timestamp range in epoch milliseconds (years 1 to 9999, inclusive).
_TIME_RANGE = (-62_135_596_800_000, 253_402_300_799_999)

IS_COUNTED = "status IN ('HB', 'FC')"

# Decodes a packet's bytes into struct<device_id: string, base_info: map<string, string>,
# work_status: map<string, array<string>>>, or null if they are not a valid packet.
Decoder = Callable[[Column], Column]

_PACKET_SCHEMA_TEMPLATE = "struct<device_id: {0}, base_info: map<string, {0}>, work_status: map<string, array<{0}>>>"

# Fast path: packets in the canonical gateway format contain only strings and nulls, so they skip the type check.
_NULLABLE_STRING_PATTERN = r'(?:"(?:[^"\\]++|\\.)*+"|null)'
_CANONICAL_PACKET_PATTERN = (
    rf'\A\{{"device_id":{_NULLABLE_STRING_PATTERN},"base_info":\{{(?:{_NULLABLE_STRING_PATTERN}:{_NULLABLE_STRING_PATTERN},?)*+\}},'
    rf'"work_status":\{{(?:{_NULLABLE_STRING_PATTERN}:\[(?:{_NULLABLE_STRING_PATTERN},?)*+\],?)*+\}}\}}\z'
)


def decode_json(payload: Column) -> Column:
    """Decode a UTF-8 JSON packet in which every value must be a string or null."""

    def has_only_strings(packet: Column) -> Column:
        values = F.concat(
            F.array(packet["device_id"]),
            F.coalesce(F.map_values(packet["base_info"]), F.array()),
            F.coalesce(
                F.flatten(F.array_compact(F.map_values(packet["work_status"]))),
                F.array(),
            ),
        )
        return F.forall(
            values,
            lambda value: F.isnull(value)
            | F.schema_of_variant(value).isin("STRING", "VOID"),
        )

    text = payload.cast("string")
    variant_packet = F.array(
        parse_json(text, _PACKET_SCHEMA_TEMPLATE.format("variant"))
    )
    is_valid = F.is_valid_utf8(text) & (
        text.rlike(_CANONICAL_PACKET_PATTERN)
        | F.forall(variant_packet, has_only_strings)
    )
    return F.when(is_valid, parse_json(text, _PACKET_SCHEMA_TEMPLATE.format("string")))


@cache
def _decode_payload(decoder: Decoder) -> Column:
    return decoder(F.col("value"))


@cache
def _header_columns() -> dict[str, Column]:
    return {
        "code": parse_integer(F.expr(f"packet.base_info['{CODE_KEY}']")),
        "millis": parse_integer(F.expr(f"packet.base_info['{TIME_KEY}']"), "bigint"),
    }


@cache
def _body_columns(fault_code: int) -> dict[str, Column]:
    fault_list = F.expr(f"get(packet.work_status['{FAULT_CHANNEL}'], 0)")
    return {
        "sent_at": F.when(
            F.col("millis").between(*_TIME_RANGE), F.timestamp_millis("millis")
        ),
        "faults": F.when(
            F.col("code") == fault_code,
            parse_json(mask_quoted_brackets(fault_list), "array<string>"),
        ),
    }


def parse_packets(
    feed: DataFrame,
    tz: str = LOCAL_ZONE,
    decoder: Decoder = decode_json,
    fault_code: int = FAULT_CODE,
    heartbeat_threshold: int = HEARTBEAT_CODES_ABOVE,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse each packet into a typed row with a `status`.

    `HB` and `FC` are heartbeats and fault reports, and `ignored` is other traffic. `undecodable`, `bad_code`,
    `bad_time` and `bad_faults` are rejection reasons. A fault report has `fault_count` entries in `fault_codes`,
    with null for faults without a code. `keep` lists extra columns to retain: feed columns or the decoded `packet`.
    """
    decoded = evaluate_once(feed, packet=_decode_payload(decoder))
    typed = evaluate_once(
        evaluate_once(decoded, **_header_columns()), **_body_columns(fault_code)
    )
    status = F.expr(f"""
        CASE WHEN packet IS NULL THEN 'undecodable'
             WHEN code IS NULL AND packet.base_info['{CODE_KEY}'] IS NOT NULL THEN 'bad_code'
             WHEN code IS NULL OR (code <> {fault_code:d} AND code <= {heartbeat_threshold:d}) THEN 'ignored'
             WHEN sent_at IS NULL THEN 'bad_time'
             WHEN code <> {fault_code:d} THEN 'HB'
             WHEN faults IS NULL THEN 'bad_faults'
             ELSE 'FC' END
    """)
    is_rejected = "status NOT IN ('HB', 'FC', 'ignored')"
    return evaluate_once(typed, status=status).select(
        "seq",
        "received_at",
        "status",
        F.expr(f"IF({is_rejected}, status, NULL) AS error"),
        F.expr(f"IF({is_rejected}, value, NULL) AS payload"),
        F.expr("packet.device_id AS vclid"),
        "code",
        "sent_at",
        local_day("sent_at", tz).alias("datetime"),
        F.expr("IF(status = 'FC', array_size(faults), NULL) AS fault_count"),
        F.when(F.expr("status = 'FC'"), _parse_fault_codes()).alias("fault_codes"),
        *keep,
    )


@cache
def _parse_fault_codes() -> Column:
    raw_codes = F.expr(
        "transform(faults, fault -> IF(fault LIKE '{%', get_json_object(fault, '$.code'), NULL))"
    )
    return F.transform(raw_codes, lambda code: parse_integer(code))


def counted_packets(
    feed: DataFrame, tz: str = LOCAL_ZONE, decoder: Decoder = decode_json
) -> DataFrame:
    """Parse packets, keeping only valid heartbeats and fault reports."""
    return parse_packets(feed, tz, decoder).filter(IS_COUNTED).drop("error", "payload")
