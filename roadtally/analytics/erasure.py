"""Erase all data for specified vehicles from the raw feeds and counters."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.functions.payloads import remove_bundle_lines
from roadtally.ingest.notifications import UNKNOWN_SENDER, unpack, with_fields
from roadtally.ingest.packets import parse_packets
from roadtally.ingest.telemetry import DEVICE_PREFIX_LENGTH, parse_messages
from roadtally.operators.lineage import stage
from roadtally.operators.lookup import LookupTable


class ErasureResult(NamedTuple):
    """The `cleaned` table, plus `removed`, which has one row (`vclid`, `repacked_seq`) per deleted row or line."""

    cleaned: DataFrame
    removed: DataFrame


def _with_message_owner(feed: DataFrame) -> DataFrame:
    owner_sql = f"IF(error IS NULL, vclid, substr(device_key, {DEVICE_PREFIX_LENGTH + 1})) AS owner"
    return parse_messages(feed, keep=["device_key", "value"]).selectExpr(
        *feed.columns, owner_sql
    )


def _get_line_owners(bundles: DataFrame) -> DataFrame:
    parsed_lines = with_fields(unpack(bundles)).filter("fields IS NOT NULL")
    return parsed_lines.select(
        "seq",
        "line_no",
        F.coalesce("fields.Equipment_ID", F.lit(UNKNOWN_SENDER)).alias("owner"),
    )


def _with_packet_owner(feed: DataFrame) -> DataFrame:
    return parse_packets(feed, keep=["value"]).selectExpr(
        *feed.columns, "vclid AS owner"
    )


def _with_counter_owner(counters: DataFrame) -> DataFrame:
    return counters.selectExpr("*", "vclid AS owner")


# Maps each table name to the function that resolves the `owner` of its rows or bundle lines.
OWNER_RESOLVERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "telemetry": _with_message_owner,
    "heartbeat_bundles": _get_line_owners,
    "fault_bundles": _get_line_owners,
    "packets": _with_packet_owner,
    "notification_counters": _with_counter_owner,
    "packet_counters": _with_counter_owner,
}


class VehicleEraser:
    """Erases data whose vehicle id exactly matches a `vclid` in the given DataFrame."""

    def __init__(self, vehicles: DataFrame):
        self._lookup = LookupTable(
            vehicles.selectExpr("vclid AS owner", "true AS is_erased")
            .dropna()
            .distinct(),
            ["owner"],
        )
        self.vehicles = self._lookup.rows.selectExpr("owner AS vclid")

    def traces_in(self, table_name: str, df: DataFrame) -> DataFrame:
        """Return the rows or bundle lines that belong to an erased vehicle, for a table in `OWNER_RESOLVERS`."""
        return self._lookup.attach(OWNER_RESOLVERS[table_name](df))

    def erase(self, table_name: str, df: DataFrame) -> ErasureResult:
        """Remove the vehicles' rows or bundle lines, preserving all other data byte for byte.

        Affected bundles are repacked, or dropped if only blank lines remain.
        """
        if OWNER_RESOLVERS[table_name] is not _get_line_owners:
            flagged = stage(
                self._lookup.attach(OWNER_RESOLVERS[table_name](df), "left")
            )
            removed = flagged.filter("is_erased").selectExpr(
                "owner AS vclid", "bigint(NULL) AS repacked_seq"
            )
            return ErasureResult(
                flagged.filter("is_erased IS NULL").select(*df.columns), removed
            )

        matched_lines = stage(self.traces_in(table_name, df))
        affected_bundles = matched_lines.groupBy("seq").agg(
            F.collect_list("line_no").alias("line_nos")
        )
        repacked = stage(
            df.join(affected_bundles, "seq").withColumn(
                "value", remove_bundle_lines("value", "line_nos")
            )
        )
        repacked = repacked.filter("value IS NOT NULL").select(*df.columns)
        removed = matched_lines.join(
            repacked.selectExpr("seq", "seq AS repacked_seq"), "seq", "left"
        )
        cleaned = df.join(affected_bundles, "seq", "left_anti").unionByName(repacked)
        return ErasureResult(
            cleaned, removed.selectExpr("owner AS vclid", "repacked_seq")
        )
