"""Parallel proportionate-fair (Pfair) scheduling for arbitrary weights (Baruah et al., 1996).

Block j of a lane with weight w is released at slot floor(j / w) and is due before slot ceil((j + 1) / w).
Slots are assigned to released blocks earliest deadline first (EDF), which keeps each lane less than one block
away from its proportional share in every prefix of the schedule.

EDF is sequential, but few blocks cross the boundary between two spans of slots. The blocks that are released and
due within a span leave at most two idle slots per lane, and only those are available to blocks that cross a
boundary. A bottom-up pass therefore propagates idle slots to progressively wider spans, and a top-down pass assigns
each span's blocks to its child spans. The result matches sequential EDF, while each task holds only a bounded
number of rows for one span.

That bound grows with the number of lanes, so large spans are recursively bisected by priority into small tiers.
The slots taken by the higher-priority half do not depend on its internal order and are derived from a running sum.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtally.operators.lineage import stage
from roadtally.operators.slices import get_shuffle_partitions

SPAN_SLOTS = 2048
_MIN_FAN_IN = 4
_FREE_SLOT = 2**31 - 1


def build_fair_schedule(
    spark: SparkSession,
    quotas: Sequence[int] | DataFrame,
    length: int,
    span_slots: int = SPAN_SLOTS,
) -> DataFrame:
    """Return the assigned `lane`, `block`, `release` and `deadline` for each `slot` below `length`.

    `quotas` is a DataFrame of `lane` and `quota`, or a list indexed by lane. A lane's weight is its fraction of the
    total quota, and deadline ties go to the lowest lane. Quotas must be positive and sum to less than 10**18.
    `span_slots` affects performance only, never the result.
    """
    if not isinstance(quotas, DataFrame):
        quota_array = F.from_json(F.lit(str(list(quotas))), "array<bigint>")
        quotas = spark.range(1).select(F.posexplode(quota_array).alias("lane", "quota"))
    num_lanes, period = (
        total or 1 for total in quotas.agg(F.count("*"), F.sum("quota")).first()
    )
    span_sizes = [span_slots]
    fan_in = max(_MIN_FAN_IN, span_slots // num_lanes)
    while span_sizes[-1] < length:
        span_sizes.append(span_sizes[-1] * fan_in)

    def schedule_level(df: DataFrame, span_size: int) -> DataFrame:
        max_jobs = min(
            fan_in * num_lanes, span_size if span_size < length else length + num_lanes
        )
        return _assign_jobs_to_slots(
            _assign_tiers(df, span_size, ((max_jobs - 1) // span_slots).bit_length())
        )

    fits_sql = "release div {span} = (deadline - 1) div {span} AND deadline <= {length}"
    levels = (
        F.when(F.expr(fits_sql.format(span=size, length=length)), level)
        for level, size in enumerate(span_sizes)
    )
    jobs = _get_released_blocks(quotas, period, length, span_slots).select(
        F.coalesce(*levels, F.lit(len(span_sizes) - 1)).alias("level"),
        F.col("release").alias("slot"),
        F.struct("deadline", "lane", "block", "release").alias("job"),
    )
    jobs_by_level = [
        jobs.filter(F.col("level") == level).drop("level")
        for level in range(len(span_sizes))
    ]

    null_job = F.lit(None).cast(jobs.schema["job"].dataType)
    idle_slots = [
        spark.range(length).select(F.col("id").alias("slot"), null_job.alias("job"))
    ]
    for span_size, level_jobs in zip(span_sizes[:-1], jobs_by_level):
        idle_slots.append(
            stage(
                schedule_level(idle_slots[-1].union(level_jobs), span_size).filter(
                    "job IS NULL"
                )
            )
        )
    scheduled = jobs_by_level[0].limit(0)
    for span_size, level_jobs, slots in reversed(
        list(zip(span_sizes, jobs_by_level, idle_slots))
    ):
        scheduled = schedule_level(slots.union(level_jobs).union(scheduled), span_size)
    return stage(scheduled.select("slot", "job.*"))


def _multiply_divide(
    value: Column, numerator: Column, denominator: Column, round_up: bool = False
) -> Column:
    """Compute `value * numerator / denominator` as an integer, even if the intermediate product exceeds 64 bits."""
    product = value.cast("decimal(18)") * numerator.cast("decimal(18)")
    return F.call_function(
        "div", product + (denominator - 1) if round_up else product, denominator
    )


def _get_released_blocks(
    quotas: DataFrame, quota_sum: int, length: int, batch_size: int
) -> DataFrame:
    """Return `lane`, `block`, `release` and `deadline` for every block released before slot `length`."""
    period = F.lit(quota_sum).cast("long")
    quota = F.col("quota")
    block = F.col("block")
    first = F.col("first")
    lanes = quotas.withColumn(
        "last", _multiply_divide(F.lit(length), quota, period, round_up=True) - 1
    ).filter("last >= 0")
    batches = lanes.withColumn(
        "first", F.explode(F.sequence(F.lit(0), "last", F.lit(batch_size)))
    )
    repartitioned = batches.repartition(
        min(get_shuffle_partitions(quotas.sparkSession), length // batch_size + 1),
        "lane",
        "first",
    )
    return repartitioned.withColumn(
        "block", F.explode(F.sequence(first, F.least(first + batch_size - 1, "last")))
    ).select(
        "lane",
        "block",
        _multiply_divide(block, period, quota).alias("release"),
        _multiply_divide(block + 1, period, quota, round_up=True).alias("deadline"),
    )


def _assign_tiers(df: DataFrame, span_size: int, tier_bits: int) -> DataFrame:
    """Add `span` and `tier` columns, splitting each span into `2 ** tier_bits` priority tiers.

    Jobs are tiered by deadline, and a free slot gets the tier of the job that will fill it.
    A row with a null job is a free slot. For a job row, `slot` only identifies the span that the job belongs to.
    """
    is_free, tier = F.isnull("job"), F.col("tier")
    job_tier = (
        F.ntile(2**tier_bits).over(Window.partitionBy("span", is_free).orderBy("job"))
        - 1
        if tier_bits
        else 0
    )
    df = df.withColumn("span", F.expr(f"slot div {span_size}"))
    df = df.withColumn("tier", F.when(is_free, 0).otherwise(job_tier))
    for bit in reversed(range(tier_bits)):
        window = Window.partitionBy("span", F.shiftright(tier, bit + 1))
        window = window.orderBy(F.coalesce("job.release", "slot"), is_free, "job")
        delta = F.when(is_free, -1).otherwise(1 - F.getbit(tier, F.lit(bit)))
        df = df.withColumn(
            "balance",
            F.sum(delta).over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        # The balance (high-priority jobs minus slots) hits a new minimum exactly at slots with no such job pending.
        previous_min = F.least(
            F.min("balance").over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )
        df = df.withColumn(
            "tier", tier + (F.col("balance") < previous_min).cast("int") * 2**bit
        ).drop("balance")
    return df


def _assign_jobs_to_slots(df: DataFrame) -> DataFrame:
    """Assign each free `slot` the released `job` with the earliest deadline in its span and tier, or null if none."""
    slots, jobs = (
        F.sort_array(F.collect_list(column))
        for column in (F.when(F.isnull("job"), F.col("slot")), "job")
    )
    grouped = df.groupBy("span", "tier").agg(slots.alias("slots"), jobs.alias("jobs"))
    assigned_jobs = F.transform(
        _select_earliest_deadline_jobs(F.col("slots"), F.col("jobs.release")),
        lambda index: F.get("jobs", index),
    )
    return grouped.filter("size(slots) > 0").select(
        F.inline(F.arrays_zip("slots", assigned_jobs)).alias("slot", "job")
    )


def _select_earliest_deadline_jobs(slots: Column, releases: Column) -> Column:
    """For each slot in ascending order, return the lowest index in `releases` of a released, unassigned job, or -1."""

    def make_state(pending: Column, assigned: Column) -> Column:
        return F.struct(pending.alias("waiting"), assigned.alias("served"))

    def make_event(time: Column, index: Column) -> Column:
        return F.struct(time.alias("time"), index.alias("place"))

    # Accumulate into a string: Spark copies the state at every step, strings in bulk but arrays element by element.
    def process_event(acc: Column, event: Column) -> Column:
        pending, assigned = acc["waiting"], acc["served"]
        next_job = F.coalesce(F.array_min(pending), F.lit(-1))
        after_slot = make_state(
            F.array_remove(pending, next_job),
            F.concat(assigned, F.lit(" "), next_job.cast("string")),
        )
        after_release = make_state(F.array_append(pending, event["place"]), assigned)
        return F.when(event["place"] == _FREE_SLOT, after_slot).otherwise(after_release)

    events = F.concat(
        F.transform(releases, make_event),
        F.transform(slots, lambda slot: make_event(slot, F.lit(_FREE_SLOT))),
    )
    assigned = F.aggregate(
        F.sort_array(events),
        make_state(F.array().cast("array<int>"), F.lit("")),
        process_event,
    )["served"]
    return F.split(F.ltrim(assigned), " ").cast("array<int>")
