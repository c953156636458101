"""How much of the variation in a target each measure explains, alone and on top of the others."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions.columns import nan_to_null
from kpiforge.operators.stats import CHURN_FEATURES
from kpiforge.sources.tables import read_table
from kpiforge.streaming.upserts import current_accounts

DEPENDENT = 1e-10  # smallest eigenvalue of the correlation matrix below which measures count as dependent


def covariances(df: DataFrame, columns: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Covariance of every pair of columns and the number of rows in which both have a value.

    One aggregate over the rows gives all pairs. Each task keeps means and co-moments, which merge without
    losing digits, and no row is copied for a pair. Covariances of pairs without rows are NaN.
    """
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    clean = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns])
    found = clean.agg(*[F.covar_pop(columns[i], columns[j]) for i, j in pairs],
                      *[F.count_if(F.col(columns[i]).isNotNull() & F.col(columns[j]).isNotNull()) for i, j in pairs]).first()
    matrix, rows = np.empty((len(columns),) * 2), np.empty((len(columns),) * 2, np.int64)
    for at, (i, j) in enumerate(pairs):
        matrix[i, j] = matrix[j, i] = np.nan if found[at] is None else found[at]
        rows[i, j] = rows[j, i] = found[len(pairs) + at]
    return matrix, rows


def explained_variation(df: DataFrame, target: str, features: list[str]) -> DataFrame:
    """Least-squares fits of a target on features, with a constant, over rows where none is missing.

    Returns a row for each feature: `customers` (rows used), its `coefficient` in the fit on all features,
    `alone_pct` (what it explains by itself) and `added_pct` (what it adds to the others). The row 'all' has
    what all features explain. The three are null if the target is constant or the features depend on
    each other.
    """
    complete = df.dropna(subset=[target, *features])
    matrix, counts = covariances(complete, [*features, target])
    n, k = int(counts[-1, -1]), len(features)
    nothing = [(name, n, None, None, None) for name in [*features, "all"]]
    rows = nothing
    spread = np.sqrt(np.diag(matrix))
    if n and (spread > 0).all():
        related = matrix / np.outer(spread, spread)
        if np.linalg.eigvalsh(related[:k, :k])[0] > DEPENDENT:
            def explained(chosen: list[int]) -> float:
                return float(related[chosen, k] @ np.linalg.solve(related[np.ix_(chosen, chosen)], related[chosen, k])) if chosen else 0.0

            slopes = np.linalg.solve(related[:k, :k], related[:k, k]) * spread[k] / spread[:k]
            everything = explained(list(range(k)))
            rows = [(name, n, float(slopes[i]), 100 * explained([i]), 100 * (everything - explained([j for j in range(k) if j != i])))
                    for i, name in enumerate(features)] + [("all", n, None, 100 * everything, None)]
    return df.sparkSession.createDataFrame(rows, "feature string, customers long, coefficient double, alone_pct double, added_pct double")


def run_churn_variation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What explains churn, from the current record of each customer."""
    return explained_variation(current_accounts(read_table(spark, tables_dir, "accounts")), "churned", CHURN_FEATURES)
