"""Single-machine reference implementations that compute the expected output of each job.

Jobs with a SQL definition run on DuckDB. The others are implemented here in plain Python.
"""

import base64
import heapq
import itertools
import json
import math
import re
import statistics
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from contextlib import suppress
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from functools import cache
from operator import itemgetter

import duckdb
import numpy as np

from roadtally.plans import definitions
from roadtally.sources.tables import SCHEMAS
from tests.jobs import CUTOVER
from tests.support import SHANGHAI, to_local_date, collect_rows

FEEDS = ("heartbeat", "fault")
MAX_TIMESTAMP = datetime.max.replace(tzinfo=UTC)
MILLISECOND = timedelta(milliseconds=1)


class Truth:
    """`truth[name]` returns the expected rows of a job, or the rows of an input table."""

    def __init__(self, data_dir):
        self.tables = str(data_dir)
        self._database = duckdb.connect()
        for name in SCHEMAS:
            self._database.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)

    @cache
    def __getitem__(self, name: str) -> list[dict]:
        if name in REFERENCE_JOBS:
            return list(REFERENCE_JOBS[name](self))
        query = f"FROM {name}" if name in SCHEMAS else definitions.sql(name)
        return collect_rows(self._database.sql(query).to_arrow_table())


REFERENCE_JOBS = {}


def answer(function):
    REFERENCE_JOBS[function.__name__] = function
    return function


def group_by(rows: Iterable[dict], *keys: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*keys)(row)].append(row)
    return groups


def select_columns(row: dict, columns: str) -> dict:
    return {name: row[name] for name in columns.split()}


def max_row_by(rows: Iterable[dict], columns: str) -> dict:
    """Return the maximum row by the given columns, with nulls sorting lowest."""
    return max(
        rows,
        key=lambda row: [
            (0,) if row[name] is None else (1, row[name]) for name in columns.split()
        ],
    )


def parse_date(text: str) -> date | None:
    try:
        return date.fromisoformat(text)
    except ValueError:
        return None


def decode_bundle(value: str | None) -> str | None:
    try:
        encoded = "".join((value or "").split()).rstrip("=")
        compressed = base64.b64decode(
            encoded.replace("-", "+").replace("_", "/") + "=" * (-len(encoded) % 4),
            validate=True,
        )
        return zlib.decompress(compressed).decode(errors="replace")
    except (ValueError, zlib.error):
        return None


def _parse_notification(line: str) -> dict:
    null_fields = dict.fromkeys(["vclid", "type", "occurred_at", "datetime", "gj"])
    try:
        fields = json.loads(line)
        raw_time = fields.get("Occurrence_Date_Time")
    except (ValueError, AttributeError):
        return null_fields | {"error": "bad_json"}
    try:
        event_time = datetime.fromisoformat(
            re.fullmatch(r"\d{4}-..-..T..:..:..\.\d{3}(Z|[+-]..:..)", raw_time)[0]
        )
    except (ValueError, TypeError):
        return null_fields | {"error": "bad_time"}
    return {
        "error": None,
        "vclid": (
            "null"
            if fields.get("Equipment_ID") is None
            else str(fields["Equipment_ID"])
        ),
        "type": "HB" if fields.get("Message_Type") == "HB" else "FC",
        "occurred_at": event_time.astimezone(UTC),
        "datetime": to_local_date(event_time),
        "gj": {"2.004.004": "G5", "2.601.000": "G6", "2.602.002": "G4"}.get(
            fields.get("Notification_Version"), ""
        ),
    }


@answer
def lines(truth) -> Iterator[dict]:
    """Parse and yield all non-blank bundle lines in arrival order."""
    bundles = [
        row | {"feed": feed} for feed in FEEDS for row in truth[f"{feed}_bundles"]
    ]
    for bundle in sorted(bundles, key=itemgetter("seq")):
        for line_no, line in enumerate(
            re.split("\r\n|\r|\n", decode_bundle(bundle["value"]) or "")
        ):
            if line.strip(" \t"):
                yield bundle | {"line_no": line_no, "line": line} | _parse_notification(
                    line
                )


@answer
def notifications(truth):
    return (row for row in truth["lines"] if not row["error"])


@answer
def counted_packets(truth):
    return (row for row in truth["decoded_packets"] if row["status"] in ("HB", "FC"))


@answer
def unpack_bundles(truth):
    return (select_columns(row, "feed seq line_no line") for row in truth["lines"])


@answer
def notification_ingest(truth):
    return (
        select_columns(row, "feed seq line_no error vclid type occurred_at datetime gj")
        for row in truth["lines"]
    )


def _upsert_event_counters(
    existing: Iterable[dict], events: Iterable[dict]
) -> list[dict]:
    counters = {row["flag"]: dict(row) for row in existing}
    for event in events:
        flag = event["vclid"] + event["datetime"] + event["type"]
        counters.setdefault(
            flag,
            select_columns(event, "vclid datetime type gj")
            | {"flag": flag, "amount": 0},
        )["amount"] += 1
    return list(counters.values())


@answer
def notification_counts(truth):
    return _upsert_event_counters([], truth["notifications"])


@answer
def notification_counts_stream(truth):
    return _upsert_event_counters(
        truth["notification_counters"], truth["notifications"]
    )


@answer
def notification_counts_from_offsets(truth):
    offsets = {
        feed: max(
            (
                row["seq"]
                for row in truth[f"{feed}_bundles"]
                if row["received_at"] < CUTOVER
            ),
            default=-math.inf,
        )
        for feed in FEEDS
    }
    return _upsert_event_counters(
        [], (row for row in truth["notifications"] if row["seq"] > offsets[row["feed"]])
    )


@answer
def merge_notification_counters(truth):
    old_amounts = {row["flag"]: row["amount"] for row in truth["notification_counters"]}
    for row in truth["notification_counts_stream"]:
        added = row["amount"] - old_amounts.get(row["flag"], 0)
        yield row | {
            "added": added,
            "action": (
                "inserted"
                if row["flag"] not in old_amounts
                else "updated" if added else "kept"
            ),
        }


@answer
def counter_backfill(truth):
    def in_range(row):
        return "2024-01-20" <= row["datetime"] <= "2024-01-24"

    first_seq = {
        key: rows[0]["seq"]
        for key, rows in group_by(truth["lines"], "feed", "value").items()
    }
    deduplicated = (
        row
        for row in truth["notifications"]
        if row["seq"] == first_seq[row["feed"], row["value"]]
    )
    yield from (
        row | {"restated": True}
        for row in _upsert_event_counters([], deduplicated)
        if in_range(row)
    )
    yield from (
        row | {"restated": False}
        for row in truth["notification_counts_stream"]
        if not in_range(row)
    )


def _parse_nonstandard_time(text) -> dict:
    hms = r"\d\d:\d\d:\d\d"
    offset = r"(Z|[+-]\d\d:\d\d)"
    for pattern_no, pattern in enumerate(
        [f"T{hms}{offset}", rf" {hms}\.\d{{3}}{offset}", rf"T{hms}\.\d{{3}}"], 1
    ):
        with suppress(TypeError, ValueError):
            parsed = datetime.fromisoformat(
                re.fullmatch(r"\d{4}-\d\d-\d\d" + pattern, text)[0]
            )
            localized = parsed.replace(tzinfo=parsed.tzinfo or SHANGHAI)
            return {"pattern_no": pattern_no, "occurred_at": localized.astimezone(UTC)}
    return {}


@answer
def quarantine_recovery(truth):
    standards = {
        "2.004.004": "G5",
        "2.601.000": "G6",
        "2.602.002": "G4",
        "3.100.007": "G7",
    }
    recovered = []
    for row in truth["lines"]:
        if row["error"] == "bad_time":
            fields = json.loads(row["line"])
            key = select_columns(row, "feed seq line_no")
            if parsed_time := _parse_nonstandard_time(
                fields.get("Occurrence_Date_Time")
            ):
                repaired = fields | {
                    "Occurrence_Date_Time": parsed_time["occurred_at"].isoformat(
                        timespec="milliseconds"
                    )
                }
                standard = {"gj": standards.get(fields.get("Notification_Version"), "")}
                recovered.append(
                    key
                    | _parse_notification(json.dumps(repaired))
                    | parsed_time
                    | standard
                )
            else:
                yield key | dict.fromkeys(
                    ["pattern_no", "occurred_at", "flag", "amount", "gj"]
                )
    counters = group_by(
        _upsert_event_counters(truth["notification_counts_stream"], recovered), "flag"
    )
    for row in recovered:
        (counter,) = counters[row["vclid"] + row["datetime"] + row["type"]]
        yield select_columns(
            row, "feed seq line_no pattern_no occurred_at"
        ) | select_columns(counter, "flag amount gj")


def _iter_signal_readings(truth) -> Iterator[tuple]:
    """Yield (seq, vehicle, signal, timestamp, raw value) for every candidate reading."""
    payloads = {
        (name, row["seq"]): row
        for name in ("telemetry", "packets")
        for row in truth[name]
    }
    for seq, points in group_by(truth["clean_track"], "seq").items():
        channels = json.loads(payloads["telemetry", seq]["value"])["Parameter"]
        for signal, channel in {
            "rpm": "XQ_0007_00_31@int",
            "coolant": "XQ_0007_00_44@double",
        }.items():
            with suppress(LookupError, TypeError):
                value = channels[channel][0]["Value"]
                yield seq, points[0]["vclid"], signal, max(
                    point["ts"] for point in points
                ), value
    for row in truth["packet_ingest"]:
        with suppress(LookupError, TypeError):
            raw = payloads["packets", row["seq"]]
            in_window = (
                timedelta(days=-30)
                <= row["sent_at"] - raw["received_at"]
                <= timedelta(hours=1)
            )
            if (
                row["vclid"] is not None
                and in_window
                and (row["code"] in (17, 19) or row["code"] > 10_000)
            ):
                entries = json.loads(raw["value"])["work_status"][
                    "XQ_0007_00_52@double"
                ]
                yield row["seq"], row["vclid"], "battery", row["sent_at"], entries[0]


@answer
def signal_history(truth):
    daily_series = defaultdict(dict)
    for _, vehicle, signal, ts, value in sorted(
        _iter_signal_readings(truth), key=itemgetter(0)
    ):
        is_decimal = isinstance(value, str) and re.fullmatch(
            r"-?[0-9]+([.][0-9]+)?", value
        )
        is_number = is_decimal or type(value) in (int, float)
        if is_number and math.isfinite(float(value)):
            daily_series[vehicle, signal, to_local_date(ts)].setdefault(
                ts, float(value)
            )
    for (vehicle, signal, day), series in daily_series.items():
        values = [series[ts] for ts in sorted(series)]
        stats = (
            len(values),
            min(values),
            max(values),
            statistics.fmean(values),
            values[-1],
        )
        columns = "vclid signal datetime readings min_value max_value mean_value last_value".split()
        yield dict(zip(columns, (vehicle, signal, day, *stats)))


@answer
def notification_statements(truth):
    for row in truth["notifications"]:
        vehicle = re.sub(r"['\\]", lambda match: match[0] * 2, row["vclid"])
        day = row["datetime"]
        event_type = row["type"]
        statement = (
            "insert into notification_counters(vclid,datetime,type,amount,flag,GJ)"
            f"values('{vehicle}','{day}','{event_type}',1,'{vehicle}{day}{event_type}','{row['gj']}')"
            " on  DUPLICATE key update amount=amount+1"
        )
        yield select_columns(row, "feed seq line_no") | {"statement": statement}


@answer
def notification_dedup_stream(truth):
    return (
        select_columns(rows[0], "line vclid type occurred_at")
        for rows in group_by(truth["notifications"], "line").values()
    )


def _upsert_packet_counters(
    existing: Iterable[dict], increments: Iterable[dict]
) -> Iterator[dict]:
    counters = group_by(map(dict, existing), "flag")
    for increment in sorted(increments, key=itemgetter("seq")):
        for row in counters.setdefault(
            increment["flag"],
            [select_columns(increment, "flag vclid datetime type") | {"amount": 0}],
        ):
            row["amount"] += 1
    return itertools.chain(*counters.values())


def _in_force(rows: list[dict], as_of: datetime) -> list[dict]:
    return [row for row in rows if row["added_at"] is None or row["added_at"] <= as_of]


def _get_app_ids(truth) -> set[str]:
    return {row["tus_appid"] for row in truth["user_settings"]} - {None}


def _get_most_common_standards(truth) -> dict[str, str]:
    counts = Counter(
        (row["vclid"], row["gj"]) for row in truth["notifications"] if row["gj"]
    )
    return defaultdict(str, sorted(counts, key=lambda pair: (counts[pair], pair[1])))


def _sum_column(rows: Iterable[dict], name: str):
    return sum(row[name] for row in rows)


def _sum_amount_for_type(counters: Iterable[dict], event_type: str) -> int:
    return sum(row["amount"] for row in counters if row["type"] == event_type)


def _vehicles(rows: Iterable[dict]) -> int:
    return len({row["vclid"] for row in rows})


@answer
def fuel_by_standard(truth):
    standards = _get_most_common_standards(truth)
    vehicle_totals = (
        {
            "gj": standards[vehicle],
            "km": _sum_column(legs, "km"),
            "litres": _sum_column(legs, "litres"),
        }
        for vehicle, legs in group_by(truth["fuel_legs"], "vclid").items()
    )
    for gj, rows in group_by(
        (row for row in vehicle_totals if row["km"] > 0), "gj"
    ).items():
        km = _sum_column(rows, "km")
        litres = _sum_column(rows, "litres")
        median = statistics.median(100 * row["litres"] / row["km"] for row in rows)
        yield dict(
            gj=gj,
            vehicles=len(rows),
            km=km,
            litres=litres,
            per_100km=100 * litres / km,
            median_per_100km=median,
        )


@answer
def standard_changes(truth):
    reported = (
        row for row in truth["notifications"] if row["gj"] and row["vclid"] != "null"
    )
    for vehicle, rows in group_by(reported, "vclid").items():
        standard_by_time = dict(sorted((row["occurred_at"], row["gj"]) for row in rows))
        runs = [
            (gj, list(times))
            for gj, times in itertools.groupby(standard_by_time, standard_by_time.get)
        ]
        for (old, _), (new, times) in itertools.pairwise(runs):
            yield {
                "vclid": vehicle,
                "changed_at": times[0],
                "old_gj": old,
                "new_gj": new,
                "instants": len(times),
            }


@answer
def events_by_feed(truth):
    reports = (row for row in truth["counted_packets"] if row["fault_count"] != 0)
    events = itertools.chain(
        (
            row | {"event_at": row["occurred_at"], "feed": "notifications"}
            for row in truth["notifications"]
        ),
        (
            row | {"event_at": row["sent_at"], "type": row["status"], "feed": "packets"}
            for row in reports
        ),
    )
    return (row for row in events if row["vclid"] not in (None, "null"))


@answer
def missing_events(truth):
    for rows in group_by(truth["events_by_feed"], "vclid", "event_at", "type").values():
        for feed in {"notifications", "packets"} - {row["feed"] for row in rows}:
            first_received = min(row["received_at"] for row in rows)
            yield select_columns(rows[0], "vclid event_at type") | {
                "missing_from": feed,
                "first_received_at": first_received,
            }


@answer
def counter_rollup(truth):
    rolled_up_columns = {
        "day_standard": [],
        "day": ["gj"],
        "standard": ["datetime"],
        "total": ["datetime", "gj"],
    }
    for level, columns in rolled_up_columns.items():
        counters = (
            row | dict.fromkeys(columns) for row in truth["notification_counts_stream"]
        )
        for rows in group_by(counters, "datetime", "gj").values():
            yield select_columns(rows[0], "datetime gj") | {
                "level": level,
                "heartbeats": _sum_amount_for_type(rows, "HB"),
                "faults": _sum_amount_for_type(rows, "FC"),
                "vehicles": _vehicles(rows),
                "faulty_vehicles": _vehicles(
                    row for row in rows if row["type"] == "FC"
                ),
            }


@answer
def fault_codes_by_standard(truth):
    standards = _get_most_common_standards(truth)
    for gj, events in group_by(
        (row | {"gj": standards[row["vclid"]]} for row in truth["fault_events"]), "gj"
    ).items():
        ranking = sorted(
            (-_vehicles(rows), -len(rows), code)
            for code, rows in group_by(events, "fault_code").items()
        )
        for rank, (vehicles, count, code) in enumerate(ranking, start=1):
            share = -vehicles / _vehicles(events)
            yield dict(
                gj=gj,
                fault_code=code,
                events=-count,
                vehicles=-vehicles,
                vehicle_share=share,
                place=rank,
            )


@answer
def fault_spikes(truth):
    faults = Counter()
    for row in truth["notification_counts_stream"]:
        if (
            row["type"] == "FC"
            and row["vclid"] != "null"
            and parse_date(row["datetime"])
        ):
            faults[row["vclid"], parse_date(row["datetime"])] += row["amount"]
    for (vehicle, day), count in faults.items():
        previous_week = sum(
            faults[vehicle, day - timedelta(lag)] for lag in range(1, 8)
        )
        if count >= 10 and 7 * count > 3 * previous_week:
            yield {
                "vclid": vehicle,
                "datetime": day.isoformat(),
                "faults": count,
                "previous_week": previous_week,
            }


@answer
def fault_code_sets(truth):
    reports = [
        sorted(row["fault_code"] for row in rows)
        for rows in group_by(truth["fault_events"], "vclid", "sent_at").values()
    ]
    code_counts = Counter(itertools.chain(*reports))

    def is_frequent(count):
        return count >= 5 and count * 200 >= len(reports)

    def mine_itemsets(codes, matching_reports):
        extensions = Counter(
            code
            for report in matching_reports
            for code in report
            if not codes or code > codes[-1]
        )
        for code, count in extensions.items():
            if is_frequent(count):
                yield [*codes, code], count
                yield from mine_itemsets(
                    [*codes, code],
                    [report for report in matching_reports if code in report],
                )

    for codes, count in mine_itemsets([], reports):
        if len(codes) > 1:
            support = count / len(reports)
            lift = support / math.prod(
                code_counts[code] / len(reports) for code in codes
            )
            yield dict(
                codes=",".join(map(str, codes)),
                set_size=len(codes),
                reports=count,
                support=support,
                lift=lift,
            )


@answer
def feed_quality(truth):
    verdicts = {
        "telemetry": [(row, row["error"] or "ok") for row in truth["checked_messages"]],
        "packets": [(row, row["status"]) for row in truth["decoded_packets"]],
        "notifications": [(row, row["error"] or "ok") for row in truth["lines"]],
    }
    for table in ("heartbeat_bundles", "fault_bundles"):
        verdicts[table] = [
            (row, "bad_bundle" if decode_bundle(row["value"]) is None else "ok")
            for row in truth[table]
        ]
    for source, results in verdicts.items():
        totals = Counter(to_local_date(row["received_at"]) for row, _ in results)
        for (day, verdict), count in Counter(
            (to_local_date(row["received_at"]), verdict) for row, verdict in results
        ).items():
            yield dict(
                source=source,
                received_day=day,
                verdict=verdict,
                records=count,
                share=count / totals[day],
            )


@answer
def late_arrivals(truth):
    arrivals = {row["seq"]: row["received_at"] for row in truth["telemetry"]}
    sources = {
        "points": [
            (row["ts"], arrivals[row["seq"]])
            for row in truth["track_points"]
            if row["ts"]
        ],
        "notifications": [
            (row["occurred_at"], row["received_at"]) for row in truth["notifications"]
        ],
        "packets": [
            (row["sent_at"], row["received_at"]) for row in truth["counted_packets"]
        ],
    }
    limits = {
        "ahead": 0,
        "minute": 60,
        "hour": 3_600,
        "day": 86_400,
        "week": 604_800,
        "older": math.inf,
    }
    bands = defaultdict(list)
    for source, events in sources.items():
        for occurred_at, received_at in events:
            band = next(
                band
                for band, limit in limits.items()
                if (received_at - occurred_at).total_seconds() < limit
            )
            bands[source, band].append(
                to_local_date(occurred_at) < to_local_date(received_at)
            )
    for (source, band), flags in bands.items():
        yield {
            "source": source,
            "band": band,
            "events": len(flags),
            "earlier_day": sum(flags),
        }


@answer
def heartbeat_match_stream(truth):
    notifications_by_key = group_by(
        truth["notifications"], "type", "vclid", "occurred_at"
    )
    for row in truth["counted_packets"]:
        if row["status"] == "HB" and row["vclid"] not in (None, "null"):
            lags = (
                other["received_at"] - row["received_at"]
                for other in notifications_by_key["HB", row["vclid"], row["sent_at"]]
            )
            delays = [
                lag // MILLISECOND for lag in lags if abs(lag) <= timedelta(hours=6)
            ]
            yield select_columns(row, "seq vclid sent_at") | {
                "matches": len(delays),
                "delay_ms": min(delays, default=None),
            }


def find_connected_components(nodes: Iterable, neighbours) -> Iterator[list]:
    """Yield each connected component as a list of nodes."""
    unvisited = set(nodes)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            discovered = unvisited.intersection(neighbours(node))
            unvisited -= discovered
            component.extend(discovered)
        yield component


@answer
def vehicle_identity_groups(truth):
    entries = group_by(
        (row for row in truth["vehicles"] if row["vcl_id"] is not None), "vcl_id"
    )
    match_keys = {
        vehicle: {
            (name, row[name])
            for row in rows
            for name in ("vcl_no", "tmnlil_tmnl_id")
            if row[name]
        }
        for vehicle, rows in entries.items()
    }
    for group in find_connected_components(
        match_keys,
        lambda vehicle: (
            other for other in match_keys if match_keys[other] & match_keys[vehicle]
        ),
    ):
        yield from (
            {"vclid": vehicle, "group_id": min(group), "group_size": len(group)}
            for vehicle in group
        )


@answer
def points_at_sites(truth):
    cells = defaultdict(list)
    for row in truth["clean_track"]:
        if row["v"] < 1:
            cells[
                tuple(
                    math.floor(Decimal(str(row[axis])) * 1000)
                    for axis in ("lon", "lat")
                )
            ].append(row)
    dense_cells = (cell for cell, rows in cells.items() if len(rows) >= 3)
    for site in find_connected_components(
        dense_cells,
        lambda cell: itertools.product(
            *(range(index - 1, index + 2) for index in cell)
        ),
    ):
        site_key = dict(zip(("cell_x", "cell_y"), min(site)))
        yield from (
            row | site_key | {"cells": len(site)}
            for cell in site
            for row in cells[cell]
        )


@answer
def stop_sites(truth):
    for rows in group_by(truth["points_at_sites"], "cell_x", "cell_y").values():
        centroid = {
            axis: _sum_column(rows, axis) / len(rows) for axis in ("lon", "lat")
        }
        yield select_columns(rows[0], "cell_x cell_y cells") | {
            "points": len(rows),
            "vehicles": _vehicles(rows),
        } | centroid


@answer
def site_visits(truth):
    visits = []
    for row in sorted(truth["points_at_sites"], key=itemgetter("vclid", "ts")):
        visit_key = select_columns(row, "vclid cell_x cell_y")
        same_key = visits and visit_key.items() <= visits[-1].items()
        if not same_key or row["ts"] - visits[-1]["left_at"] > timedelta(minutes=10):
            visits.append(visit_key | {"arrived_at": row["ts"]})
        visits[-1] |= {
            "left_at": row["ts"],
            "seconds": (row["ts"] - visits[-1]["arrived_at"]) // timedelta(seconds=1),
        }
    return visits


def exact_page_rank(edges: list[tuple]) -> dict:
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[nodes.index(target), nodes.index(source)] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, scores.tolist()))


@answer
def zone_rank(truth):
    flows = truth["trip_flows"]
    incoming = group_by(flows, "destination")
    outgoing = group_by(flows, "origin")
    for zone, score in exact_page_rank(
        [itemgetter("origin", "destination", "trips")(row) for row in flows]
    ).items():
        yield dict(
            zone=zone,
            score=score,
            trips_in=_sum_column(incoming[zone], "trips"),
            trips_out=_sum_column(outgoing[zone], "trips"),
        )


@answer
def fastest_routes(truth):
    outgoing = group_by(truth["trip_flows"], "origin")
    queue = [
        (
            0.0,
            0,
            None,
            max(
                sorted(outgoing), key=lambda zone: _sum_column(outgoing[zone], "trips")
            ),
        )
    ]
    visited = set()
    while queue:
        seconds, hops, previous, zone = heapq.heappop(queue)
        if zone not in visited:
            visited.add(zone)
            yield {
                "zone": zone,
                "seconds": seconds,
                "hops": hops,
                "previous_zone": previous,
            }
            for row in outgoing[zone]:
                heapq.heappush(
                    queue,
                    (
                        seconds + row["median_seconds"],
                        hops + 1,
                        zone,
                        row["destination"],
                    ),
                )


def douglas_peucker(points: list[complex], tolerance: float) -> list[int]:
    """Return the indices of the points retained by Douglas-Peucker simplification."""

    def simplify_segment(start: int, end: int) -> list[int]:
        def distance(index: int) -> float:
            chord = points[end] - points[start]
            offset = points[index] - points[start]
            return (
                abs(offset - chord * min(max((offset / chord).real, 0), 1))
                if chord
                else abs(offset)
            )

        farthest = max(range(start + 1, end), key=distance, default=None)
        if farthest is None or distance(farthest) <= tolerance:
            return []
        return [
            *simplify_segment(start, farthest),
            farthest,
            *simplify_segment(farthest, end),
        ]

    return sorted({0, *simplify_segment(0, len(points) - 1), len(points) - 1})


@answer
def track_simplify(truth):
    for (_, start), rows in group_by(
        sorted(truth["track_steps"], key=itemgetter("ts")), "vclid", "trip"
    ).items():
        lon_scale = math.cos(math.radians(rows[0]["lat"]))
        for index in douglas_peucker(
            [
                complex(111195 * row["lon"] * lon_scale, 111195 * row["lat"])
                for row in rows
            ],
            50,
        ):
            yield select_columns(rows[index], "vclid ts lon lat") | {"start_ts": start}
