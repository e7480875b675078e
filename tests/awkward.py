"""Small edge-case tables with ties, nulls, unusual IDs and boundary values. All data is synthetic,
including the deliberately corrupted payloads.
"""

import base64
import itertools
import random
import zlib
from datetime import timedelta, timezone
from pathlib import Path

from roadtally.ingest.telemetry import METER_CHANNELS, POSITION_CHANNEL
from tests.support import (
    timestamp_at,
    make_bundle,
    to_local_date,
    make_gps_fix,
    make_message,
    make_notification,
    make_packet,
)

HOUR, DAY = 3_600, 86_400
IDS = ["7", "07", "7 ", "", "null", "o'k", "b\\'", "车9", "😀", "ｚ"]
# Typical locations, the date line, the pole, and both sides of the prime meridian and the equator.
PLACES = [
    (112.29, 33.49),
    (112.29, 33.49),
    (179.97, -16.5),
    (10.0, 89.9),
    (-0.05, -0.05),
]
VERSIONS = ["2.004.004", "2.004.004", "2.601.000", "2.602.002", " 2.601.000", None]


def _random_sender(rng: random.Random) -> str:
    return IDS[0] if rng.random() < 1 / 3 else rng.choice(IDS)


def _random_added_at(rng: random.Random):
    return rng.choice(
        [
            None,
            timestamp_at(-DAY),
            timestamp_at(
                rng.randrange(10) * DAY + rng.choice([0, 0.000001, 1_799, 1_800])
            ),
        ]
    )


def _simulate_arrivals(
    rng: random.Random, payloads: list[tuple[float, object]]
) -> list[dict]:
    """Delay and duplicate some payloads. `seq` only roughly follows `received_at` and has a large gap halfway."""
    payloads = payloads + rng.choices(payloads[:40], k=len(payloads) // 12)
    delays = [0, 0, 0, 0, 0.0015, 60, 6 * HOUR, -HOUR, -HOUR - 1, 7 * DAY]
    arrivals = [(seconds + rng.choice(delays), value) for seconds, value in payloads]
    arrivals.sort(key=lambda pair: pair[0] + rng.choice([0] * 15 + [-2 * DAY]))
    rows = [
        {
            "seq": 3 * index - 50 + (index > len(arrivals) // 2) * 2**61,
            "received_at": timestamp_at(seconds),
            "value": value,
        }
        for index, (seconds, value) in enumerate(arrivals)
    ]
    return rng.sample(rows, len(rows))


def _generate_track(
    rng: random.Random, start: int, origin: tuple[float, float]
) -> list[tuple[int, float, float, float]]:
    (lon, lat), seconds, speed, track = origin, start, 60.0, []
    east, north = rng.choice([(1, 0), (1, -1), (-1, -1), (0, -1)])
    for _ in range(rng.choice([1, 50, 70])):
        track.append((seconds, round(lon, 7), round(lat, 7), speed))
        speed = (
            rng.choice([0.0, 0.95, 1.0, 10.0, 80.0, 85.25, 85.25])
            if rng.random() < 0.2
            else speed
        )
        gap = rng.choice([1, 30, 30, 30, 60, 60, 60] * 6 + [600, 601])
        degrees = speed * gap / HOUR / 160
        seconds += gap
        lon = (lon + east * degrees + 180) % 360 - 180
        lat = lat + north * degrees * rng.random()
    return (
        track
        if rng.random() < 0.5
        else [
            (start + track[-1][0] - seconds, *rest)
            for seconds, *rest in reversed(track)
        ]
    )


def _generate_messages(rng: random.Random) -> list[tuple[float, str | None]]:
    def maybe_corrupt(value, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.03 else value

    payloads = []
    for _ in range(22):
        track = _generate_track(
            rng,
            rng.randrange(40) * 6 * HOUR - rng.choice([900, 2 * HOUR + 900]),
            rng.choice(PLACES),
        )
        for vehicle in dict.fromkeys(_random_sender(rng) for _ in range(3)):
            fuel, odometer, engine = 500.0, 9_000.0, 1
            for start in range(0, len(track), 2):
                fuel = fuel + maybe_corrupt(rng.randrange(9) / 20, 9, -1)
                odometer = odometer + rng.choice([0, 0.5, 0.8, 1.25])
                engine = rng.choice([0, 1, "1", None]) if rng.random() < 0.2 else engine
                fixes = [
                    make_gps_fix(
                        timestamp_at(seconds),
                        maybe_corrupt(lon, 181, "NaN", lon / 2, " +1.5e1 "),
                        maybe_corrupt(str(lat), None, "1d"),
                        maybe_corrupt(speed, ""),
                    )
                    | maybe_corrupt(
                        {},
                        {"PstnTime": "2024-02-30 08:00:00"},
                        {"PstnTime": None},
                        {"Lo": 0, "La": "-0.0"},
                    )
                    for seconds, lon, lat, speed in track[
                        start : start + rng.choice([2, 2, 3])
                    ]
                ]
                text = make_message(
                    maybe_corrupt(f"DEV_{vehicle}", f"ALT_{vehicle}", "DEV", None),
                    fixes,
                    maybe_corrupt(
                        [rng.randrange(2_000) / 20 for _ in fixes],
                        [1.0] * 4,
                        [None] * len(fixes),
                    ),
                    maybe_corrupt(
                        {},
                        {"x": "ok"},
                        {"X": [{"Value": 1e30}]},
                        {POSITION_CHANNEL: []},
                        {METER_CHANNELS["fuel"]: [{"Value": [1]}]},
                    ),
                    fuel=maybe_corrupt(f"{fuel:.2f}", "N/A", "1e3", 1e7, 10**7, None),
                    odometer=maybe_corrupt(odometer, 1, "5\n", 0.0001),
                    engine=engine,
                    gate_state=maybe_corrupt(0, 1, "[ajar]", True),
                )
                payloads.append(
                    (
                        track[start][0],
                        maybe_corrupt(
                            text, text[:70], text + "}", f"[{text}]", "", None
                        ),
                    )
                )
    return payloads


def _with_signals(
    payloads: list[tuple[float, str | None]],
) -> list[tuple[float, str | None]]:
    samples = itertools.cycle(
        [
            '[{"Value":900}]',
            '[{"Value":"-1.5"}]',
            '[{"Value":"1e3"}]',
            '[{"Value":1e999}]',
            "7",
        ]
    )
    channels = '"Parameter": {{"XQ_0007_00_31@int":{},"XQ_0007_00_44@double":{},'
    return [
        (
            seconds,
            text
            and text.replace(
                '"Parameter": {', channels.format(next(samples), next(samples))
            ),
        )
        for seconds, text in payloads
    ]


def _with_battery(
    payloads: list[tuple[float, bytes | None]],
) -> list[tuple[float, bytes | None]]:
    entries = itertools.cycle(
        [b'["24.5","1"]', b'["27"]', b'["N/A"]', b"[]", b'["-0.25"]']
    )
    return [
        (
            seconds,
            payload
            and payload.replace(
                b": {}}", b': {"XQ_0007_00_52@double":%s}}' % next(entries)
            ),
        )
        for seconds, payload in payloads
    ]


def _bundles(rng: random.Random, events: list) -> list[tuple[float, str | None]]:
    payloads = []
    for vehicle, event_type, seconds in rng.sample(events, len(events) // 2):
        event_time = timestamp_at(seconds).astimezone(
            timezone(timedelta(minutes=rng.choice([0, 480, -210])))
        )
        line = make_notification(
            rng.choice([vehicle] * 20 + [None, 7]),
            rng.choice([event_type] * 20 + ["hb", None]),
            event_time,
            rng.choice(VERSIONS),
        )
        edge_case_lines = ["", " \t", line, f" {line}", line[:30], "[]"]
        edge_case_lines += [
            make_notification(moment="2024-01-20T09:15:02Z"),
            make_notification(Remark="a\u2028b\x85"),
        ]
        text = make_bundle(
            *rng.sample([line, *rng.sample(edge_case_lines, 2)], 3),
            ending=rng.choice(["\n", "\r", "\r\n"]),
        )
        url_safe = (
            base64.urlsafe_b64encode(zlib.compress(b"\xff\n" + line.encode()) + b"tail")
            .decode()
            .rstrip("=")
        )
        edge_case_bundles = [
            f"{text[:9]}\r\n {text[9:]}",
            url_safe,
            text[:-8],
            "%%%",
            "",
            None,
            make_bundle(),
        ]
        payloads.append((seconds, rng.choice([text] * 20 + edge_case_bundles)))
    return payloads


def _generate_packets(
    rng: random.Random, events: list
) -> list[tuple[float, bytes | None]]:
    entries = [{"code": code} for code in (9, 10, "10", -3, 111, 2**31, 1.5)] + [
        None,
        5,
        {},
    ]
    payloads = []
    for vehicle, event_type, seconds in events:
        code = rng.choice(
            ["10001" if event_type == "HB" else "18"] * 25
            + ["018", "+18", "18.0", " 18", "10000", str(2**31), None]
        )
        faults = rng.choice(
            [rng.choices(entries, k=rng.randrange(7))] * 15 + ["{}", "[1,", None]
        )
        sent_at = rng.choice(
            [timestamp_at(seconds)] * 40 + ["1705708800", "-1", "9" * 17, "soon", None]
        )
        payload = make_packet(
            rng.choice([vehicle] * 15 + [None]), code, sent_at, faults
        )
        malformed = [
            payload[:40],
            payload.replace(b"base", b"\xff"),
            b'{"base_info":[]}',
            b"",
            None,
        ]
        payloads.append((seconds, rng.choice([payload] * 40 + malformed)))
    return payloads


def _generate_counters(rng: random.Random, vehicle_ids: list) -> list[dict]:
    rows = []
    for _ in range(160):
        vehicle = rng.choice(vehicle_ids)
        event_type = rng.choice(["HB", "FC"])
        day = rng.choice(
            [to_local_date(timestamp_at(rng.randrange(-8, 3) * DAY))] * 15
            + ["2024-02-30", "2024-01-2"]
        )
        counter = {
            "flag": f"{'null' if vehicle is None else vehicle}{day}{event_type}",
            "vclid": vehicle,
            "type": event_type,
        }
        stored_day = rng.choice([day] * 15 + ["2024-01-05", "2024-01-21"])
        rows.append(
            counter
            | {
                "datetime": stored_day,
                "amount": rng.randrange(14),
                "gj": rng.choice(["", "G4", "G6"]),
            }
        )
    return rows
