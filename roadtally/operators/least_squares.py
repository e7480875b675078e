"""Ordinary least squares for a small number of terms, computed in a single aggregation."""

import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame


def compute_gram_matrix(df: DataFrame, terms: Sequence[str]) -> np.ndarray:
    """Return the Gram matrix (sums of pairwise products) of the SQL expressions in `terms`."""
    pairs = itertools.combinations_with_replacement(terms, 2)
    sums = df.selectExpr(
        *(f"coalesce(sum(({a}) * ({b})), 0D)" for a, b in pairs)
    ).first()
    upper = np.zeros((len(terms), len(terms)))
    upper[np.triu_indices(len(terms))] = sums
    return upper + np.triu(upper, 1).T


def fit_least_squares(df: DataFrame, terms: Sequence[str], target: str) -> list[float]:
    """Regress `target` on `terms` without an intercept and return the coefficients.

    If the terms are collinear or the input is empty, one of the equally good solutions is returned.
    """
    gram = compute_gram_matrix(df, [*terms, target])
    norms = np.sqrt(np.diag(gram)[:-1])
    norms[norms == 0] = 1
    scaled_coefficients = np.linalg.lstsq(
        gram[:-1, :-1] / np.outer(norms, norms), gram[:-1, -1] / norms, rcond=1e-13
    )[0]
    return (scaled_coefficients / norms).tolist()
