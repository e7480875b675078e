"""Many-to-one joins that handle skewed join keys."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.operators.lineage import checkpoint
from roadtally.operators.slices import get_shuffle_partitions


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(r"(-?\d+)([kmgt]?)b?", setting.strip().lower()).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t"].index(unit)


def salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the keys plus a salt to spread hot keys across all tasks.

    Each lookup row is replicated only for the salts that occur with its key, so rare keys add no extra copies.
    `facts` is scanned twice and should be materialised. `how` is `inner` or `left`.
    """
    salted_facts = facts.withColumn(
        "_salt",
        F.pmod(F.xxhash64(*facts.columns), get_shuffle_partitions(facts.sparkSession)),
    )
    salted_lookup = (
        salted_facts.select(*keys, "_salt").distinct().join(lookup, list(keys))
    )
    return salted_facts.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


class LookupTable:
    """A table with one row per key, checkpointed and sized once so that each join can choose a strategy."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.rows = checkpoint(rows)
        self.size_bytes = (
            self.rows.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
            or 0
        )

    def attach(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join the lookup to `facts`, using a broadcast join if it is small enough and a salted join otherwise."""
        if self.size_bytes <= get_broadcast_threshold(facts.sparkSession):
            return facts.join(F.broadcast(self.rows), self.keys, how)
        # The row ID gives duplicate rows different salts, and the checkpoint keeps it stable across retries.
        facts_with_id = checkpoint(
            facts.withColumn("_row", F.monotonically_increasing_id())
        )
        return salted_join(facts_with_id, self.rows, self.keys, how).drop("_row")
