"""Parse heartbeat and fault notifications from compressed bundles."""

from collections.abc import Mapping
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.functions.clock import LOCAL_ZONE, local_day, parse_iso_time
from roadtally.functions.payloads import inflate_lines, parse_json
from roadtally.operators.lineage import evaluate_once

# Maps each notification version to its emission standard.
Standards = Mapping[str, str]
EMISSION_STANDARDS = {"2.004.004": "G5", "2.601.000": "G6", "2.602.002": "G4"}

# Placeholder used in the counters for a missing sender id.
UNKNOWN_SENDER = "null"

# Sort key that orders notifications by arrival.
ARRIVAL_ORDER = ("seq", "feed_no", "line_no")

_NOTIFICATION_SCHEMA = "struct<Equipment_ID: string, Message_Type: string, Occurrence_Date_Time: string, Notification_Version: string>"


def union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union batch or streaming bundle feeds, tagging each row with its source `feed`.

    Ties on `seq` are broken by the order of `feeds`: the feed listed first is treated as the earlier arrival.
    """
    tagged_feeds = (
        bundles.withColumns({"feed": F.lit(name), "feed_no": F.lit(feed_no)})
        for feed_no, (name, bundles) in enumerate(feeds.items())
    )
    return reduce(DataFrame.unionByName, tagged_feeds)


def explode_all_lines(bundles: DataFrame) -> DataFrame:
    """Explode bundles into one row per line, with a `blank` flag.

    A bundle without lines yields one row with a null `line_no`, marked `blank` if empty or `bad_bundle` if unreadable.
    """
    exploded = inflate_lines(bundles).selectExpr(
        "* EXCEPT (value, lines)",
        "IF(lines IS NULL, 'bad_bundle', NULL) AS error",
        "value AS payload",
        "posexplode_outer(lines) AS (line_no, line)",
    )
    lines = exploded.withColumn("line_no", F.expr("first_line_no + line_no")).drop(
        "first_line_no"
    )
    return lines.withColumn(
        "blank", F.expr(r"coalesce(trim(LEADING ' \t' FROM line) = '', error IS NULL)")
    )


def unpack(bundles: DataFrame) -> DataFrame:
    """Return one row per non-blank line, plus one `bad_bundle` row with a null `line_no` per unreadable bundle."""
    return explode_all_lines(bundles).filter("NOT blank").drop("blank")


@cache
def _notification_columns(
    tz: str, versions: tuple[tuple[str, str], ...]
) -> dict[str, Column]:
    standards = F.create_map(*(F.lit(text) for pair in versions for text in pair)).cast(
        "map<string, string>"
    )
    columns = {
        "vclid": F.coalesce("fields.Equipment_ID", F.lit(UNKNOWN_SENDER)),
        "type": F.expr("IF(fields.Message_Type = 'HB', 'HB', 'FC')"),
        "datetime": local_day("occurred_at", tz),
        "gj": F.coalesce(
            F.try_element_at(standards, "fields.Notification_Version"), F.lit("")
        ),
    }
    return {
        "error": F.expr(
            "coalesce(error, CASE WHEN fields IS NULL THEN 'bad_json' WHEN occurred_at IS NULL THEN 'bad_time' END)"
        ),
        "payload": F.expr("IF(occurred_at IS NULL, coalesce(line, payload), NULL)"),
        **{
            name: F.when(F.isnotnull("occurred_at"), column)
            for name, column in columns.items()
        },
    }


def with_fields(lines: DataFrame) -> DataFrame:
    """Parse each line into a `fields` struct of strings, which is null if the line is not a JSON object."""
    return evaluate_once(lines, fields=parse_json("line", _NOTIFICATION_SCHEMA))


def with_notification_columns(
    parsed: DataFrame, tz: str, standards: Standards
) -> DataFrame:
    """Derive `error`, `payload` and the columns described in `parse_lines` from `fields` and `occurred_at`."""
    return parsed.withColumns(_notification_columns(tz, tuple(standards.items()))).drop(
        "fields"
    )


def parse_lines(
    lines: DataFrame, tz: str = LOCAL_ZONE, standards: Standards = EMISSION_STANDARDS
) -> DataFrame:
    """Add each line's sender, type, event timestamp, local date and emission standard (`gj`).

    Only the exact type `HB` is a heartbeat; everything else is a fault, regardless of the source feed.
    Invalid lines are rejected as `bad_json` or `bad_time`.
    """
    parsed = evaluate_once(
        with_fields(lines), occurred_at=parse_iso_time("fields.Occurrence_Date_Time")
    )
    return with_notification_columns(parsed, tz, standards)


def parse_notifications(
    bundles: DataFrame, tz: str = LOCAL_ZONE, standards: Standards = EMISSION_STANDARDS
) -> DataFrame:
    """Unpack merged bundle feeds and parse their lines, keeping rejected bundles and lines."""
    return parse_lines(unpack(bundles), tz, standards)


def parse_valid_notifications(
    bundles: DataFrame, tz: str = LOCAL_ZONE, standards: Standards = EMISSION_STANDARDS
) -> DataFrame:
    return (
        parse_notifications(bundles, tz, standards)
        .filter("error IS NULL")
        .drop("error", "payload")
    )
