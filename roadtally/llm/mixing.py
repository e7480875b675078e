"""Weighted source interleaving that keeps each source less than one block from its target share in every prefix.

Each source's documents are shuffled, split into blocks and assigned to the slots of a proportionate-fair schedule.
Only ids are shuffled until the final order is known. Uses only built-in Spark functions.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtally.llm.pfair import SPAN_SLOTS, build_fair_schedule
from roadtally.llm.ranking import with_shuffled_rank
from roadtally.operators.lineage import stage
from roadtally.operators.lookup import LookupTable

_WEIGHT_DIGITS = 14


def compute_temperature_weights(
    docs: DataFrame, temperature: float = 2.0, size: Column | None = None
) -> DataFrame:
    """Return weights (`source`, `weight`) that downsample sources with above-average document count or total `size`.

    Those sources get weight `mean * (total / mean) ** (1 / temperature)`; all others get their total. No source is
    oversampled, so a very small one cannot end the mixture early.
    """
    totals = _sum_sizes_by_source(_get_document_sizes(docs, size))
    mean = totals.agg(F.avg("total")).first()[0] or 1.0
    weight = F.least(
        F.col("total").cast("double"),
        mean * F.pow(F.col("total") / mean, 1 / temperature),
    )
    return totals.select("source", weight.alias("weight"))


def schedule_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | DataFrame,
    *,
    size: Column | None = None,
    block_size: int = 1,
    span_slots: int = SPAN_SLOTS,
    seed: int = 0,
) -> DataFrame:
    """Assign every row of `docs` (`doc_id`, `source`) a position in a mixture with the given relative weights.

    Each source's documents are shuffled by `seed` and split into blocks of `block_size`. Returns `doc_id`, `source`,
    the effective `weight` in the schedule, the `block` within the source, its `release`, `deadline` and `slot`,
    the document's `position` and `in_mixture`. The mixture ends at the first slot whose source is exhausted.
    Surplus blocks are appended source by source, with null release and deadline.

    If `size` is given (e.g. a token count), weights, blocks and positions use that unit instead of documents.
    A document then belongs to the block in which it starts, and a size that is null or below 1 is treated as 1.

    Weights are rounded to 14 digits relative to their sum. Sources are scheduled individually, whatever their number.
    A source without a positive weight gets no slots and is excluded from the mixture; a weight without documents is
    ignored. A null source is treated as "". Rows with a null or duplicate id are scheduled separately. Deadline ties
    are broken by ascending source name. Empty input returns no rows.
    """
    if min(block_size, span_slots) < 1:
        raise ValueError("block_size and span_slots must be positive")
    doc_sizes = _get_document_sizes(docs, size)
    sources = _with_quotas(
        stage(
            _sum_sizes_by_source(doc_sizes).join(
                _build_weight_table(docs.sparkSession, weights), "source"
            )
        ),
        block_size,
    )
    bottleneck_expr = F.min_by(
        F.struct("stock", "quota"), (F.col("stock") + 1) / F.col("quota")
    )
    period, bottleneck = sources.agg(
        F.coalesce(F.sum("quota"), F.lit(1)), bottleneck_expr
    ).first()

    missed_deadline = (
        -(-(bottleneck.stock + 1) * period // bottleneck.quota) if bottleneck else 0
    )
    quotas = sources.selectExpr("source AS lane", "quota")
    schedule = build_fair_schedule(
        docs.sparkSession, quotas, missed_deadline, span_slots
    ).withColumnRenamed("lane", "source")
    missing_blocks = schedule.join(
        sources.selectExpr("source", "stock AS block"), ["source", "block"]
    )
    end_slot = missing_blocks.agg(F.min("slot")).first()[0] or 0
    mixture = schedule.filter(F.col("slot") < end_slot)

    ranked = with_shuffled_rank(doc_sizes, "source", doc_sizes.columns, seed, "size")
    weighted = LookupTable(_with_surplus_shift(sources, mixture), ["source"]).attach(
        ranked, "left"
    )
    blocks = weighted.withColumn("block", F.expr(f"rank div {block_size}")).join(
        mixture, ["source", "block"], "left"
    )
    slot = F.coalesce("slot", end_slot + F.col("shift") + F.col("block"))
    return blocks.select(
        "doc_id",
        "source",
        F.zeroifnull(F.col("quota") / period).alias("weight"),
        F.when(F.isnotnull("quota"), F.col("block")).alias("block"),
        "release",
        "deadline",
        slot.alias("slot"),
        (slot * block_size + F.col("rank") % block_size).alias("position"),
        F.isnotnull("deadline").alias("in_mixture"),
    )


def mix_documents(
    docs: DataFrame,
    weights: Mapping[str, float] | DataFrame,
    *,
    size: Column | None = None,
    **options,
) -> DataFrame:
    """Return the documents in the mixture planned by `schedule_sources`, in order and with all their columns.

    Rows with the same id and source (including nulls) count as one document and are kept or dropped together.
    """
    unique_docs = (
        _get_document_sizes(docs, size)
        .groupBy("doc_id", "source")
        .agg(F.max("size").alias("size"))
    )
    plan = schedule_sources(unique_docs, weights, size=F.col("size"), **options)
    positions = stage(
        plan.filter("in_mixture").select(
            F.struct("doc_id", "source").alias("key"), "position"
        )
    )
    keyed_docs = docs.select(
        F.struct("doc_id", _source_column()).alias("key"), F.struct("*").alias("row")
    )
    return (
        keyed_docs.join(positions.hint("shuffle_hash"), "key")
        .orderBy("position")
        .select("row.*")
    )


def _source_column() -> Column:
    return F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source")


def _get_document_sizes(docs: DataFrame, size: Column | None) -> DataFrame:
    clamped_size = F.lit(1) if size is None else F.greatest(size, F.lit(1))
    return docs.select(
        "doc_id", _source_column(), clamped_size.cast("long").alias("size")
    )


def _sum_sizes_by_source(doc_sizes: DataFrame) -> DataFrame:
    return doc_sizes.groupBy("source").agg(F.sum("size").alias("total"))


def _build_weight_table(
    spark: SparkSession, weights: Mapping[str, float] | DataFrame
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_map = F.map_from_arrays(
            F.lit(list(weights)), F.lit([float(weight) for weight in weights.values()])
        )
        weights = spark.range(1).select(
            F.explode(weight_map.cast("map<string, double>")).alias("source", "weight")
        )
    valid_weights = weights.filter(
        (F.col("weight") > 0) & (F.col("weight") < float("inf"))
    )
    return valid_weights.groupBy(_source_column()).agg(F.sum("weight").alias("weight"))


def _with_quotas(sources: DataFrame, block_size: int) -> DataFrame:
    """Return each `source` with its integer weight (`quota`), block count (`stock`) and range partition id (`part`)."""
    magnitude = 10.0 ** math.ceil(
        math.log10(sources.agg(F.sum("weight")).first()[0] or 1.0)
    )
    quota = F.greatest(
        F.rint(F.col("weight") / magnitude * 10**_WEIGHT_DIGITS).cast("long"), F.lit(1)
    )
    n_blocks = F.expr(f"(total + {block_size - 1}) div {block_size}")
    columns = (
        quota.alias("quota"),
        n_blocks.alias("stock"),
        F.spark_partition_id().alias("part"),
    )
    return stage(sources.repartitionByRange("source").select("source", *columns))


def _with_surplus_shift(sources: DataFrame, mixture: DataFrame) -> DataFrame:
    """Return each `source` with its `quota` and the `shift` from surplus block index to offset after the mixture."""
    block_counts = sources.join(mixture.groupBy("source").count(), "source", "left")
    surplus = block_counts.withColumn("surplus", F.col("stock") - F.zeroifnull("count"))
    totals = surplus.groupBy("part").agg(F.sum("surplus").alias("total"))
    offsets = totals.select(
        "part",
        (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"),
    )
    running_total = F.col("before") + F.sum("surplus").over(
        Window.partitionBy("part").orderBy("source")
    )
    shift = (running_total - F.col("stock")).alias("shift")
    return surplus.join(F.broadcast(offsets), "part").select("source", "quota", shift)
