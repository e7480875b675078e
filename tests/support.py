"""Test helpers for building payloads and tables and comparing results."""

import base64
import io
import json
import math
import zlib
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from roadtally.ingest.packets import CODE_KEY, FAULT_CHANNEL, TIME_KEY
from roadtally.ingest.telemetry import (
    ALTITUDE_CHANNEL,
    METER_CHANNELS,
    POSITION_CHANNEL,
    STATUS_CHANNELS,
)
from roadtally.sources.tables import SCHEMAS

SHANGHAI = ZoneInfo("Asia/Shanghai")
START = datetime(2024, 1, 20, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def mark_thorough_except(names: Iterable[str], *always_run: str) -> list:
    """Return pytest parameters, marking all except those in `always_run` as thorough."""
    return [
        pytest.param(name, marks=() if name in always_run else pytest.mark.thorough)
        for name in names
    ]


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def to_local_date(moment: datetime) -> str:
    return moment.astimezone(SHANGHAI).date().isoformat()


def make_gps_fix(
    moment: datetime, lon=112.5, lat=33.5, speed=50.0, heading=90.0
) -> dict:
    local_time = f"{moment.astimezone(SHANGHAI):%Y-%m-%d %H:%M:%S}"
    return {
        "PstnTime": local_time,
        "Lo": lon,
        "La": lat,
        "Direction": heading,
        "Speed": speed,
    }


def make_message(
    device="DEV_7", fixes=None, altitudes=None, channels=None, **readings
) -> str:
    """Build a telemetry payload. `readings` are keyed by column name: fuel, odometer, gate_state, engine, acc."""
    channel_data = {
        (METER_CHANNELS | STATUS_CHANNELS)[name]: [{"Value": value}]
        for name, value in readings.items()
    }
    if fixes is not None:
        fix_altitudes = [40.0] * len(fixes) if altitudes is None else altitudes
        channel_data[POSITION_CHANNEL] = [{"Value": fixes}]
        channel_data[ALTITUDE_CHANNEL] = [
            {"Value": [{"Altitude": altitude} for altitude in fix_altitudes]}
        ]
    return json.dumps(
        {"DeviceID": device, "Parameter": channel_data | (channels or {})},
        ensure_ascii=False,
    )


def make_notification(
    vehicle="7",
    kind="HB",
    moment: datetime | str | None = START,
    version="2.601.000",
    **extra_fields,
) -> str:
    event_time = (
        moment.isoformat(timespec="milliseconds")
        if isinstance(moment, datetime)
        else moment
    )
    fields = {
        "Equipment_ID": vehicle,
        "Message_Type": kind,
        "Occurrence_Date_Time": event_time,
        "Notification_Version": version,
    }
    return json.dumps(fields | extra_fields, ensure_ascii=False)


def make_bundle(*lines: str, ending: str = "\n") -> str:
    return base64.b64encode(zlib.compress(ending.join(lines).encode())).decode()


def make_packet(
    vehicle="7",
    code="10001",
    moment: datetime | str | None = START,
    faults: list | str | None = None,
) -> bytes:
    event_time = (
        str(round(moment.timestamp() * 1000))
        if isinstance(moment, datetime)
        else moment
    )
    status = (
        {}
        if faults is None
        else {
            FAULT_CHANNEL: [faults if isinstance(faults, str) else json.dumps(faults)]
        }
    )
    header = {CODE_KEY: code, TIME_KEY: event_time}
    return json.dumps(
        {"device_id": vehicle, "base_info": header, "work_status": status}
    ).encode()


def write_table(path: Path, name: str, rows: Iterable[dict]) -> None:
    columns = (column.split() for column in SCHEMAS[name].split(", "))
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type]) for column, data_type in columns
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables; any not provided are written empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def feed(
    *payloads, first_seq: int = 1, received_at: datetime = timestamp_at(86_400)
) -> list[dict]:
    return [
        {"seq": seq, "received_at": received_at, "value": value}
        for seq, value in enumerate(payloads, first_seq)
    ]


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def collect_rows(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, with all timestamps normalized to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = (
        (
            field.with_type(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    )
    return table.cast(pa.schema(fields)).to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns or "*"))),
        key=_sort_key,
    )


def _sort_key(values: Iterable) -> tuple:
    """Build a sort key that compares exact values before floats, so rounding error cannot reorder rows."""
    values = list(values)
    exact_keys = [
        (0,) if value is None or isinstance(value, (float, dict)) else (1, value)
        for value in values
    ]
    return exact_keys, [value for value in values if isinstance(value, float)]


def assert_same_rows(
    result: DataFrame | list[dict], expected: Iterable[dict], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, comparing floats with a relative tolerance."""
    actual = collect_rows(result) if isinstance(result, DataFrame) else result
    expected = list(expected)

    def sort_rows(rows: list[dict]) -> list[dict]:
        return sorted(
            rows, key=lambda row: _sort_key(row[name] for name in sorted(row))
        )

    def values_match(a, b) -> bool:
        return (
            a == b
            or isinstance(a, float)
            and b is not None
            and math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-12)
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)
