"""Absorption probabilities of a Markov chain built from transition counts.

The probabilities solve ``x = success + P x``. Each multiplication by ``P`` is one pass: a join of transitions with
states, followed by an aggregation. Fixed-point iteration would need one pass per step, and a bot looping between
pages produces walks millions of steps long. Instead, self-loops are normalized out, chains of single-successor
states are contracted by pointer jumping, and the remaining system is solved with BiCGSTAB (van der Vorst, 1992),
which needs only a few sums from each pass.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.algorithms.joins import skew_safe_join, estimated_bytes
from cartflow.session import get_shuffle_partitions
from cartflow.sources.scratch import materialize, materialize_with_metrics

_MAX_ITERATIONS = 2_000
# Transition probabilities below this threshold can't affect the result at double precision.
_NEGLIGIBLE = 1e-18


def compute_absorption_probabilities(
    transitions: DataFrame, tolerance: float = 1e-13
) -> DataFrame:
    """Return one row per ``state`` with its transition count (``moves``) and success probability (``chance``).

    ``transitions`` has one row per distinct transition: ``state``, ``target`` and ``count``. A null target marks
    absorption, with ``succeeds`` indicating success or failure. Absorption must be reachable from every state.
    The solver stops when every probability is within ``tolerance`` of the weighted mean over its state's
    transitions. The probability is exactly 0 for states that can't reach success.
    """
    transitions = materialize(
        transitions.repartition(
            get_shuffle_partitions(transitions.sparkSession), "state", "target"
        )
    )
    count, target = F.col("count"), F.col("target")
    is_exit = ~target.eqNullSafe(F.col("state"))
    targets_other_state = target != F.col("state")
    exit_count = F.sum(F.when(is_exit, count))
    states = materialize(
        transitions.groupBy("state").agg(
            F.sum(count).alias("moves"),
            exit_count.alias("leaving"),
            (
                F.sum(F.when(target.isNull() & F.col("succeeds"), count).otherwise(0))
                / exit_count
            ).alias("success"),
            F.when(
                F.count_if(targets_other_state) == 1,
                F.max(F.when(targets_other_state, target)),
            ).alias("next"),
            (F.sum(F.when(targets_other_state, count)) / exit_count).alias("passing"),
        )
    )
    transition_probs = skew_safe_join(
        transitions.filter(targets_other_state),
        states.select("state", "leaving"),
        ["state"],
        "inner",
    )
    transition_probs = transition_probs.select(
        "state", "target", (count / F.col("leaving")).alias("share")
    )
    chains = _resolve_chain_ends(
        states.dropna(subset="next").select("state", "next", "passing", "success")
    )
    transition_probs = materialize(
        _contract_chains(transition_probs.withColumn("gain", F.lit(0.0)), chains)
    )
    success_terms = states.select("state", "success").union(
        transition_probs.filter("gain > 0").select("state", "gain")
    )
    absorption_probs = _solve_linear_system(
        transition_probs.drop("gain"),
        success_terms.groupBy("state").agg(F.sum("success").alias("success")),
        tolerance,
    )
    return states.select("state", "moves").join(absorption_probs, "state")


def _contract_chains(transition_probs: DataFrame, chains: DataFrame) -> DataFrame:
    """Redirect transitions that enter a chain to its end, adding the success probability along it to ``gain``."""
    joined = skew_safe_join(
        transition_probs, chains.toDF("target", "end", "passing", "success"), ["target"]
    )
    return joined.select(
        "state",
        F.coalesce("end", "target").alias("target"),
        (F.col("share") * F.coalesce("passing", F.lit(1.0))).alias("share"),
        (F.col("gain") + F.col("share") * F.coalesce("success", F.lit(0.0))).alias(
            "gain"
        ),
        F.isnotnull("end").alias("jumped"),
    )


def _resolve_chain_ends(chain_edges: DataFrame) -> DataFrame:
    """Find the chain end for each single-successor state by pointer jumping, doubling the distance each pass."""
    chains = chain_edges.toDF("state", "target", "share", "gain")
    num_active = True
    while num_active:
        active_count_expr = F.count_if(F.col("jumped") & (F.col("share") > _NEGLIGIBLE))
        chains, metrics = materialize_with_metrics(
            _contract_chains(chains, chains), moving=active_count_expr
        )
        chains = chains.drop("jumped")
        num_active = metrics["moving"]
    return chains


def _solve_linear_system(
    transition_probs: DataFrame, rhs: DataFrame, tolerance: float
) -> DataFrame:
    """Solve ``(I - P) x = rhs`` with BiCGSTAB. Vectors are columns, and scalars are aggregated on materialization."""
    solution = F.col("chance")
    residual = F.col("residual")
    direction = F.col("direction")
    direction_product = F.col("pushed")
    residual_product = F.col("smoothed")
    # Use a pseudorandom shadow residual so that graph symmetry can't make it orthogonal to another vector.
    shadow_residual = F.xxhash64("state") / 2.0**63
    rhs, rhs_metrics = materialize_with_metrics(rhs, size=estimated_bytes(rhs))
    vectors = rhs.selectExpr(
        "state", "0D AS chance", "success AS residual", "success AS direction"
    )
    for _ in range(_MAX_ITERATIONS):
        vectors, bicg_metrics = materialize_with_metrics(
            _with_matvec_product(
                vectors, transition_probs, "direction", "pushed", rhs_metrics["size"]
            ),
            worst=F.max(F.abs(residual)),
            residual=F.sum(shadow_residual * residual),
            pushed=F.sum(shadow_residual * direction_product),
        )
        if (bicg_metrics["worst"] or 0) <= tolerance:
            break
        step_size = bicg_metrics["residual"] / bicg_metrics["pushed"]
        vectors = vectors.withColumns(
            {
                "chance": solution + step_size * direction,
                "residual": residual - step_size * direction_product,
            }
        )
        vectors, stabilizer_metrics = materialize_with_metrics(
            _with_matvec_product(
                vectors, transition_probs, "residual", "smoothed", rhs_metrics["size"]
            ),
            worst=F.max(F.abs(residual)),
            smoothed=F.sum(shadow_residual * residual_product),
            cosine=F.try_divide(
                F.sum(residual * residual_product),
                _norm(residual) * _norm(residual_product),
            ),
            ratio=F.try_divide(_norm(residual), _norm(residual_product)),
        )
        if stabilizer_metrics["worst"] <= tolerance:
            break
        # The lower bound on the cosine's magnitude prevents stagnation (Sleijpen and van der Vorst, 1995).
        step_size = (
            math.copysign(
                max(abs(stabilizer_metrics["cosine"]), 0.7),
                stabilizer_metrics["cosine"],
            )
            * stabilizer_metrics["ratio"]
        )
        next_residual = residual - step_size * residual_product
        next_direction = next_residual - stabilizer_metrics["smoothed"] / bicg_metrics[
            "pushed"
        ] * (direction - step_size * direction_product)
        vectors = vectors.withColumns(
            {
                "chance": solution + step_size * residual,
                "residual": next_residual,
                "direction": next_direction,
            }
        )
    else:
        raise RuntimeError(f"the walk did not settle in {_MAX_ITERATIONS} iterations")
    return vectors.select(
        "state", F.least(F.greatest(F.lit(0.0), solution), F.lit(1.0)).alias("chance")
    )


def _norm(vector: Column) -> Column:
    return F.sqrt(F.sum(vector * vector))


def _with_matvec_product(
    vectors: DataFrame,
    transition_probs: DataFrame,
    vector_col: str,
    output_col: str,
    size: int,
) -> DataFrame:
    """Add ``output_col``, the matrix-vector product ``(I - P) v`` for the vector ``v`` in ``vector_col``."""
    joined = skew_safe_join(
        transition_probs,
        vectors.select(F.col("state").alias("target"), vector_col),
        ["target"],
        "inner",
        size=size,
    )
    terms = joined.select(
        "state", (-F.col("share") * F.col(vector_col)).alias(output_col)
    )
    combined = vectors.withColumn(output_col, F.col(vector_col)).unionByName(
        terms, allowMissingColumns=True
    )
    return combined.groupBy("state").agg(
        *(F.sum(name).alias(name) for name in combined.columns[1:])
    )
