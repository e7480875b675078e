"""Connected components."""

import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.operators.lineage import stage
from roadtally.operators.lookup import salted_join

ARROW_BATCHES_PER_CHUNK = 50

# Pickle this module by value so executors can run the NumPy code without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_component(
    nodes: DataFrame, node_col: str, links: DataFrame, name: str
) -> DataFrame:
    """Label each node with the smallest node in its connected component, given edges `links` (`a`, `b`).

    `nodes` must be distinct. Paths are first compressed within each chunk, then by alternating large-star and
    small-star steps (Kiveris et al., 2014). The iteration count grows only logarithmically with path length.
    """
    directed_edges = links.filter("a <> b").selectExpr(
        "greatest(a, b) AS child", "least(a, b) AS parent"
    )
    # Sort so that chunks are deterministic across task retries.
    sorted_edges = directed_edges.repartitionByRange(
        "parent", "child"
    ).sortWithinPartitions("parent", "child")
    edges = stage(
        sorted_edges.mapInArrow(_compress_paths, directed_edges.schema).distinct()
    )
    while not _is_star_forest(edges):
        edges = stage(_small_star(stage(_large_star(edges))))
    roots = edges.toDF(node_col, name)
    return nodes.join(roots, node_col, "left").withColumn(
        name, F.coalesce(name, node_col)
    )


def find_component_roots(size: int, endpoints: np.ndarray) -> np.ndarray:
    """Return the smallest connected node for each node in `range(size)`, computed in memory.

    Each column of `endpoints` is one edge.
    """
    parents = np.arange(size)
    while np.ptp(endpoint_roots := parents[endpoints], axis=0).any():
        np.minimum.at(parents, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
    return parents


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one edge, and therefore points directly to a root."""
    endpoints = edges.selectExpr(
        "stack(2, child, true, parent, false) AS (node, is_child)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(is_child) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    joined = salted_join(
        edges,
        _get_min_parents(edges).withColumnRenamed("child", "parent"),
        ["parent"],
        "left",
    )
    return joined.selectExpr("child", "coalesce(least, parent) AS parent").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Reattach each node and its other parents to its smallest parent."""
    joined = salted_join(edges, _get_min_parents(edges), ["child"])
    return joined.selectExpr(
        "IF(parent = least, child, parent) AS child", "least AS parent"
    ).distinct()


def _compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each bounded chunk of edges with a star forest that has the same connected components."""
    for chunk in itertools.batched(batches, ARROW_BATCHES_PER_CHUNK):
        edges = pa.concat_batches(chunk)
        nodes = pc.unique(pa.concat_arrays(edges.columns)).sort()
        endpoints = np.stack(
            [pc.index_in(column, nodes).to_numpy() for column in edges.columns]
        )
        roots = find_component_roots(len(nodes), endpoints)
        children = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            [nodes.take(children), nodes.take(roots[children])], schema=edges.schema
        )
