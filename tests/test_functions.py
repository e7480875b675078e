"""Test column expressions against Python's numeric and datetime behavior."""

import math
import random
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from roadtally.analytics import times
from roadtally.functions import clock, geo, numbers, payloads
from tests.support import START, make_bundle, collect_rows


def evaluate(spark, expression, data_type: str, inputs) -> list:
    df = spark.createDataFrame(list(enumerate(inputs)), f"no int, x {data_type}")
    return [
        row["y"] for row in collect_rows(df.orderBy("no").select(expression.alias("y")))
    ]


def assert_maps(spark, expression, data_type: str, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, expression, data_type, cases))) == cases


@pytest.mark.parametrize("places", [1, 6])
def test_round_exact_uses_exact_binary_value(spark, places):
    rng = random.Random(places)
    midpoints = [
        (rng.randrange(-(10**exponent), 10**exponent) + 0.5) / 10**places
        for exponent in range(17)
        for _ in range(200)
    ]
    adjacent_floats = [
        math.nextafter(midpoint, direction)
        for midpoint in midpoints
        for direction in (-math.inf, math.inf)
    ]
    inputs = [0.15, 0.25, 0.35, 0.45, 5e-7, 5e-324, 1e308, *midpoints, *adjacent_floats]
    assert evaluate(spark, numbers.round_exact("x", places), "double", inputs) == [
        round(x, places) for x in inputs
    ]


def test_round_exact_returns_null_for_non_finite_values(spark):
    assert (
        evaluate(
            spark,
            numbers.round_exact("x", 1),
            "double",
            [math.inf, -math.inf, math.nan, None],
        )
        == [None] * 4
    )


def test_parse_meter_reading_defaults_to_zero_unless_plain_decimal(spark):
    invalid_cases = dict.fromkeys(
        ["1e3", ".5", "5.", "+1", " 1", "1\n", "１２", "", None], 0.0
    )
    assert_maps(
        spark,
        numbers.parse_meter_reading("x"),
        "string",
        {"-1.5": -1.5, "007": 7.0} | invalid_cases,
    )


def test_parse_decimal_allows_sign_exponent_and_spaces(spark):
    invalid_cases = dict.fromkeys(
        ["NaN", "Infinity", "1d", "0x1p3", "1 2", ".", "", None]
    )
    assert_maps(
        spark,
        numbers.parse_decimal("x"),
        "string",
        {" +1.5E1 ": 15.0, ".5": 0.5, "5.": 5.0} | invalid_cases,
    )


def test_parse_integer_rejects_overflow_and_malformed_input(spark):
    invalid_cases = dict.fromkeys(["18.0", " 18", "2147483648", ""])
    assert_maps(
        spark,
        numbers.parse_integer("x"),
        "string",
        {"018": 18, "+18": 18, "-2147483648": -(2**31)} | invalid_cases,
    )


def test_format_fixed_point_rounds_shortest_repr_half_away_from_zero(spark):
    cases = {2.675: "2.68", -0.001: "-0.00", 12345678.9: "12345678.90", None: None}
    assert_maps(spark, numbers.format_fixed_point("x", 2), "double", cases)


def test_parse_local_time_is_strict(spark):
    invalid_inputs = [
        "2024-02-30 00:00:00",
        "2024-01-20 24:00:00",
        "2024-01-20 08:00:60",
        "2024-1-20 08:00:00",
        "",
        None,
    ]
    cases = {
        "2024-01-20 08:00:00": START,
        " 2024-01-20 08:00:00": None,
    } | dict.fromkeys(invalid_inputs)
    assert_maps(spark, clock.parse_local_time("x", clock.LOCAL_ZONE), "string", cases)


def test_local_time_in_session_time_zone_dst_gap_round_trips(spark):
    round_trip = clock.local_time_text(
        clock.parse_local_time("x", clock.LOCAL_ZONE), clock.LOCAL_ZONE
    )
    inputs = [
        "2024-03-10 02:30:00",
        "1969-12-31 23:59:59",
        "0001-01-02 00:00:00",
        "9999-12-31 23:59:59",
    ]
    assert evaluate(spark, round_trip, "string", inputs) == inputs


def test_parse_iso_time_requires_milliseconds_and_offset(spark):
    invalid_cases = dict.fromkeys(
        ["2024-01-20T00:00:00Z", "2024-01-20T00:00:00.000", "2024-02-30T00:00:00.000Z"]
    )
    cases = (
        dict.fromkeys(
            ["2024-01-20T00:00:00.000Z", "2024-01-19T20:30:00.000-03:30"], START
        )
        | invalid_cases
    )
    assert_maps(spark, clock.parse_iso_time("x"), "string", cases)


def test_timestamp_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        clock.timestamp_literal(datetime(2024, 1, 20))


def test_shift_times_uses_elapsed_hours_and_calendar_days_across_dst(spark):
    df = spark.createDataFrame([("2024-03-30 12:00:00",)], "text string")
    [row] = collect_rows(times.shift_times(df, "text", 24, 1, START, "Europe/Berlin"))
    assert (row["hours_shifted"], row["days_shifted"]) == (
        "2024-03-31 13:00:00",
        "2024-03-31 12:00:00",
    )


def test_local_time_text_supports_custom_format(spark):
    formatted = clock.local_time_text("x", clock.LOCAL_ZONE, "MM/dd/yyyy HH:mm:ss.SSS")
    assert_maps(
        spark,
        formatted,
        "timestamp",
        {datetime(2020, 5, 11, 20, 49, 25, 7000, UTC): "05/12/2020 04:49:25.007"},
    )


def test_grid_index_uses_decimal_cell_boundaries(spark):
    assert_maps(
        spark,
        geo.grid_index("x", 100),
        "double",
        {112.29: 11229, 112.289999: 11228, -0.000001: -1, -0.0: 0},
    )


def test_distance_km_handles_antimeridian_and_antipodes(spark):
    distances_km = evaluate(
        spark,
        geo.distance_km(F.lit(179.5), F.lit(0.0), "x", F.lit(0.0)),
        "double",
        [-179.5, -0.5],
    )
    assert distances_km == pytest.approx([6371 * math.pi / 180, 6371 * math.pi])


def test_parse_json_requires_single_complete_value_matching_schema(spark):
    # Synthetic corrupted payloads.
    invalid_inputs = [
        '{"a":"x"} y',
        '{"a":"x"}}',
        '{"a":"x"},{}',
        '[{"a":"x"}]',
        "{'a':'x'}",
        '{"a":"x","b":1}',
    ]
    invalid_inputs += [
        '{"a":"x"}],"x":[1',
        '{"a":"x"},"x":null',
        '{"a":"x"}}} y',
        '{}},"members":{"":{"a":"x"}',
    ]
    invalid_inputs += ["null", "", None]
    parsed = payloads.parse_json("x", "struct<a: string, b: array<string>>")["a"]
    assert_maps(
        spark,
        parsed,
        "string",
        {' {"a":"x","c":[{}]} ': "x"} | dict.fromkeys(invalid_inputs),
    )


def test_deflate_and_inflate_round_trip(spark):
    text = "".join(random.Random(0).choices("abc 车😀 ", k=5_000))
    [encoded] = evaluate(
        spark, payloads.deflate_text("x"), "string", [f"{text}\r\n\rlast"]
    )
    assert encoded.isprintable()
    cases = {
        encoded: [text, "", "last"],
        encoded[:-12]: None,
        make_bundle(): [],
        "": None,
        None: None,
    }
    inflated_df = payloads.inflate_lines(
        spark.createDataFrame(enumerate(cases), "seq int, value string")
    )
    assert [row.lines for row in inflated_df.orderBy("seq").collect()] == list(
        cases.values()
    )
