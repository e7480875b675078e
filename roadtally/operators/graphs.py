"""PageRank and shortest paths over a table of edges (`source`, `target`).

Both run several iterations per checkpoint. Every node has a self-loop that carries its state forward,
so each iteration adds only one join and one aggregation to the query plan.
"""

import itertools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.operators.least_squares import compute_gram_matrix
from roadtally.operators.lineage import checkpoint, stage

RANK_STEPS_PER_CHECKPOINT = 8
PATH_STEPS_PER_CHECKPOINT = 4


def _with_self_loops(edges: DataFrame) -> DataFrame:
    nodes = edges.selectExpr("explode(array(source, target)) AS source").distinct()
    self_loops = nodes.selectExpr(
        "source", "source AS target", "0D AS weight", "true AS is_loop"
    )
    return stage(
        edges.selectExpr(
            "source", "target", "double(weight)", "false AS is_loop"
        ).unionByName(self_loops)
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each `node` and its PageRank `score`, using edge `weight`. Dangling nodes distribute their score uniformly.

    Scores are proportional to the solution of y = 1 + damping * inflow(y), iterated until no node's residual
    exceeds `tolerance`. After each batch of iterations, the linear combination of steps that minimises the
    residual is applied (restarted GMRES), which takes about a third as many steps as plain iteration.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    transitions = _with_self_loops(
        edges.join(out_weights, "source").withColumn(
            "weight", F.expr("weight / outflow") * damping
        )
    )
    state = transitions.filter("is_loop").selectExpr("source", "0D AS y", "1D AS t0")
    terms = [f"t{step}" for step in range(RANK_STEPS_PER_CHECKPOINT + 1)]
    residual_deltas = [
        f"({term} - {next_term})" for term, next_term in itertools.pairwise(terms)
    ]
    extrapolate = True
    while True:
        for step, term in enumerate(terms[1:]):
            carried_cols = (
                F.expr(f"max(IF(is_loop, {name}, NULL)) AS {name}")
                for name in ["y", *terms[: step + 1]]
            )
            inflow = F.expr(f"sum({terms[step]} * weight) AS {term}")
            state = (
                transitions.join(state, "source")
                .groupBy(F.expr("target AS source"))
                .agg(*carried_cols, inflow)
            )
        state = checkpoint(state)

        weights = (
            _solve_extrapolation_weights(state, residual_deltas, damping)
            if extrapolate
            else None
        )
        extrapolate = weights is not None
        weights = weights if extrapolate else np.ones(len(residual_deltas))
        state = state.selectExpr(
            "source",
            f"y + {_build_weighted_sum_sql(weights, terms)} AS y",
            f"t0 - {_build_weighted_sum_sql(weights, residual_deltas)} AS t0",
        )
        total, max_residual = state.selectExpr("sum(y)", "max(abs(t0))").first()
        if max_residual is None or max_residual <= tolerance:
            return state.select(
                F.col("source").alias("node"),
                (F.col("y") / (total or 1.0)).alias("score"),
            )


def _solve_extrapolation_weights(
    state: DataFrame, residual_deltas: list[str], damping: float
) -> np.ndarray | None:
    """Return the step weights that minimise the residual, or None if they miss plain iteration's convergence bound."""
    gram = compute_gram_matrix(state, [*residual_deltas, "t0"])
    normal_matrix = gram[:-1, :-1]
    rhs = gram[:-1, -1]
    squared_error = gram[-1, -1]
    weights = np.linalg.lstsq(normal_matrix, rhs, rcond=1e-13)[0]
    return (
        weights
        if squared_error - weights @ rhs
        <= squared_error * damping ** (2 * len(residual_deltas))
        else None
    )


def _build_weighted_sum_sql(weights: np.ndarray, terms: list[str]) -> str:
    return (
        "("
        + " + ".join(f"{weight:.17e} * {term}" for weight, term in zip(weights, terms))
        + ")"
    )


def shortest_paths(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return each `node` reachable from `start_nodes` with its minimum `cost`. Ties are broken by fewest `hops`,
    then by smallest `previous` node. The cost of an edge is its `weight`, which must be non-negative.
    """
    edges_with_loops = _with_self_loops(edges)
    state = start_nodes.selectExpr(
        "node AS source",
        "struct(0D AS cost, 0 AS hops, IF(false, node, NULL) AS previous) AS best",
        "true AS improved",
    )
    candidate_sql = "IF(is_loop, best, struct(best.cost + weight AS cost, best.hops + 1 AS hops, source AS previous))"
    active_edge_types = F.expr("explode(IF(improved, array(true, false), array(true)))")
    while not state.filter("improved").isEmpty():
        for _ in range(PATH_STEPS_PER_CHECKPOINT):
            state = (
                edges_with_loops.join(
                    state.withColumn("is_loop", active_edge_types),
                    ["source", "is_loop"],
                )
                .groupBy(F.expr("target AS source"))
                .agg(
                    F.expr(f"min({candidate_sql}) AS best"),
                    F.expr("min(IF(is_loop, best, NULL)) AS before"),
                )
                .selectExpr("source", "best", "NOT best <=> before AS improved")
            )
        state = checkpoint(state)
    return state.selectExpr("source AS node", "best.*")
