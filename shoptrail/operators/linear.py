"""Solve sparse linear systems `x = b + A x` that arise from random walks."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, lit

from shoptrail.operators.joins import replicate_per_salt, find_hot_keys, with_salt
from shoptrail.workspace import (
    cached,
    materialize,
    release_materialized,
    read_materialized,
    clone_session,
    choose_aggregation_partitions,
)

STEPS_PER_PASS = 8
_STALL_RATIO = 0.9


def solve_fixed_point(
    constants: DataFrame, coefficients: DataFrame, tolerance: float = 1e-11
) -> DataFrame:
    """Return `node, value` where each node's value is its constant plus the weighted values of its sources.

    `constants` holds `node, constant` for every unknown and `coefficients` one `node, source, weight` per
    pair; nodes are bigints. Inputs must be non-negative, and the weight matrix must have spectral radius below 1.
    A node that is unreachable from any positive constant gets exactly zero.

    Uses restarted GMRES (Saad and Schultz, 1986) in a power basis. Each pass multiplies the residual by the
    matrix several times, with one join each, and then adds the linear combination of those vectors that minimizes
    the residual. Only their inner products are collected. Stops when the relative residual is within `tolerance`.
    """
    spark = constants.sparkSession
    coefficients = materialize(coefficients)
    constants, off_diagonal = _eliminate_self_loops(constants, coefficients)
    hot_keys = find_hot_keys(off_diagonal, ["source"])
    constants_with_salts = constants.join(
        hot_keys.withColumnRenamed("source", "node"), "node", "left"
    )
    initial_state = materialize(
        constants_with_salts.selectExpr(
            "node", "_salts", "0D AS value", "constant AS power_0"
        )
    )
    # Zero-weight diagonal entries carry each node's existing columns through a multiplication.
    entries = materialize(
        with_salt(
            off_diagonal.union(initial_state.selectExpr("node", "node", "0D")),
            hot_keys,
            ["source"],
        )
    )
    join_keys = ["source"] if hot_keys.isEmpty() else ["source", "_salt"]

    # Disable AQE: all steps have the same known size and no skew, so replanning would only add overhead.
    num_partitions = str(choose_aggregation_partitions(entries))
    solver_session = clone_session(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": num_partitions,
        },
    )
    with cached(
        read_materialized(entries, solver_session).repartition(*join_keys)
    ) as matrix:
        solution = _iterate(
            read_materialized(initial_state, solver_session),
            matrix,
            join_keys,
            tolerance,
        )
    release_materialized(coefficients, initial_state, entries)
    return read_materialized(solution, spark)


def _iterate(
    state: DataFrame, matrix: DataFrame, join_keys: list[str], tolerance: float
) -> DataFrame:
    """Run GMRES passes until convergence. `state` holds each node's current `value` and its residual, `power_0`."""
    checkpoint = state
    target_norm = None
    best_norm = np.inf
    while True:
        for step in range(STEPS_PER_PASS):
            state = _with_next_power(state, matrix, join_keys, step)
        previous = checkpoint
        checkpoint = materialize(state)
        release_materialized(previous)

        norm_before, norm_after, weights = _minimize_residual(checkpoint)
        target_norm = target_norm or tolerance * norm_before
        best_norm = min(best_norm, norm_before)
        if norm_after > max(target_norm, _STALL_RATIO * best_norm):
            # Restarts can stall on a long chain. Fall back to fixed-point iteration: slow, but it always converges.
            weights = np.ones(STEPS_PER_PASS)
        residual = _linear_combination(-np.diff(weights, prepend=1, append=0)).alias(
            "power_0"
        )
        state = checkpoint.select(
            "node",
            "_salts",
            (col("value") + _linear_combination(weights)).alias("value"),
            residual,
        )
        if norm_after <= target_norm:
            solution = materialize(
                state.select("node", greatest("value", lit(0.0)).alias("value"))
            )
            release_materialized(checkpoint)
            return solution


def _eliminate_self_loops(
    constants: DataFrame, coefficients: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Solve each equation for its own unknown, so that self-loops cost no iterations."""
    self_loops = coefficients.filter("node = source").selectExpr(
        "node", "1 - weight AS leaving"
    )
    off_diagonal = coefficients.filter("node != source").join(
        self_loops, "node", "left"
    )
    return (
        constants.join(self_loops, "node", "left").selectExpr(
            "node", "constant / coalesce(leaving, 1) AS constant"
        ),
        off_diagonal.selectExpr(
            "node", "source", "weight / coalesce(leaving, 1) AS weight"
        ),
    )


def _with_next_power(
    state: DataFrame, matrix: DataFrame, join_keys: list[str], step: int
) -> DataFrame:
    """Multiply the latest basis vector by the matrix and add the result as the next power column.

    Only the vectors are shuffled. Without salting that takes one shuffle, as the next join reuses the
    aggregation's partitioning.
    """
    vectors = state.withColumnRenamed("node", "source")
    if "_salt" in join_keys:
        vectors = replicate_per_salt(
            vectors.withColumn("_kept", col("_salts"))
        ).withColumnRenamed("_kept", "_salts")
    passthrough_exprs = [
        f"max(if(node = source, {column}, NULL)) AS {column}"
        for column in state.columns[1:]
    ]
    agg_exprs = map(
        expr, [*passthrough_exprs, f"sum(weight * power_{step}) AS power_{step + 1}"]
    )
    return (
        matrix.join(vectors.hint("shuffle_hash"), join_keys)
        .groupBy("node")
        .agg(*agg_exprs)
    )


def _minimize_residual(powers: DataFrame) -> tuple[float, float, np.ndarray]:
    """Return the current residual norm, an upper bound on the updated norm, and each power's least-squares weight."""
    # Adding power k to the solution subtracts (power k - power k+1) from the residual.
    vectors = [
        "power_0",
        *(f"(power_{step} - power_{step + 1})" for step in range(STEPS_PER_PASS)),
    ]
    rows, columns = np.triu_indices(len(vectors))
    inner_products = powers.selectExpr(
        *(
            f"coalesce(sum({vectors[i]} * {vectors[j]}), 0)"
            for i, j in zip(rows, columns)
        )
    ).first()
    gram = np.empty((len(vectors), len(vectors)))
    gram[rows, columns] = gram[columns, rows] = inner_products

    norms = np.sqrt(gram.diagonal())
    scale = np.where(norms > 0, norms, 1)[1:]
    weights = (
        np.linalg.lstsq(
            gram[1:, 1:] / np.outer(scale, scale), gram[0, 1:] / scale, 1e-14
        )[0]
        / scale
    )
    residual_weights = np.array([1, *-weights])
    rounding_error = np.finfo(float).eps * (abs(residual_weights) @ norms) ** 2
    return (
        norms[0],
        np.sqrt(abs(residual_weights @ gram @ residual_weights) + rounding_error),
        weights,
    )


def _linear_combination(weights: Sequence[float]) -> Column:
    return sum(
        col(f"power_{step}") * float(weight) for step, weight in enumerate(weights)
    )
