"""Absorption probabilities for Markov chains defined by transition counts.

``transitions_df`` has one row per ``chain``, ``state`` and ``next_state`` (all strings), with the count in
``n_moves``. Transition probabilities are proportional to these counts. A state with no outgoing transitions is
absorbing, and the goal must be such a state.

Counting transitions is the most expensive step and is left to the caller. Chains with few states, such as funnel
stages, are solved in closed form, one task per chain. If any chain is too large for one task, all chains are solved
with iterative joins instead, until the remaining probability mass is negligible at double precision.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from funnelhouse.functions.expressions import literal, named_columns
from funnelhouse.operators.groups import SplitGroups
from funnelhouse.sources.storage import (
    materialize,
    materialize_with_count,
    observe_metrics,
)

# A dense matrix with this many states takes 128 MB.
MAX_DENSE_STATES = 4_000
_TOLERANCE = 1e-13


def absorption_probabilities(
    transitions_df: DataFrame, goal: str, max_dense_states: int = MAX_DENSE_STATES
) -> DataFrame:
    """Return the probability (``chance``) of reaching the goal per ``chain`` and ``state`` with outgoing transitions."""
    if _fits_in_single_task(transitions_df, max_dense_states):
        return _solve_dense(transitions_df, goal, start=None).drop("chance_without")
    reversed_df = _transition_probabilities(transitions_df).selectExpr(
        "chain", "next_state AS state", "state AS next_state", "share"
    )
    seeds_df = transitions_df.selectExpr(
        "chain", "CAST(NULL AS STRING) AS blocked", f"{literal(goal)} AS state"
    ).distinct()
    return (
        transitions_df.select("chain", "state")
        .distinct()
        .join(_propagate_probability(seeds_df, reversed_df), ["chain", "state"], "left")
        .selectExpr("chain", "state", "coalesce(arrived, 0) AS chance")
    )


def absorption_probabilities_after_removal(
    transitions_df: DataFrame,
    start: str,
    goal: str,
    max_dense_states: int = MAX_DENSE_STATES,
) -> DataFrame:
    """Return, per ``chain``, the probability (``chance``) of reaching the goal from ``start`` avoiding each ``state``.

    ``start`` must have no incoming transitions, so its own row holds the baseline probability with no state removed.
    Every walk must be able to reach an absorbing state.
    """
    if _fits_in_single_task(transitions_df, max_dense_states):
        return _solve_dense(transitions_df, goal, start).selectExpr(
            "chain", "state", "chance_without AS chance"
        )
    seeds_df = transitions_df.selectExpr(
        "chain", "state AS blocked", f"{literal(start)} AS state"
    ).distinct()
    return (
        _propagate_probability(seeds_df, _transition_probabilities(transitions_df))
        .groupBy("chain", "blocked")
        .agg(*named_columns(chance=f"sum(if(state = {literal(goal)}, arrived, 0))"))
        .withColumnRenamed("blocked", "state")
    )


def _fits_in_single_task(transitions_df: DataFrame, max_states: int) -> bool:
    state_counts_df = transitions_df.groupBy("chain").agg(
        *named_columns(n_states="count(DISTINCT state)")
    )
    return state_counts_df.where(f"n_states > {max_states}").isEmpty()


def _solve_dense(transitions_df: DataFrame, goal: str, start: str | None) -> DataFrame:
    """Compute absorption probabilities, with and without state removal, from the fundamental matrix.

    Entry (i, j) of the fundamental matrix is the expected number of visits to state j starting from state i.
    """

    def solve(chain_pdf: pd.DataFrame) -> pd.DataFrame:
        states = pd.Index(sorted(set(chain_pdf["state"])))
        source = states.get_indexer(chain_pdf["state"])
        target = states.get_indexer(chain_pdf["next_state"])
        transition_probs = (
            chain_pdf["n_moves"]
            / chain_pdf.groupby("state")["n_moves"].transform("sum")
        ).to_numpy()
        transition_matrix = np.zeros((len(states), len(states)))
        transition_matrix[source[target >= 0], target[target >= 0]] = transition_probs[
            target >= 0
        ]
        direct_probs = np.bincount(
            source,
            transition_probs * (chain_pdf["next_state"] == goal).to_numpy(),
            len(states),
        )

        # Cycles that never reach the goal would make the matrix singular, so treat their states as absorbing.
        reaches_goal = direct_probs > 0
        while (
            expanded := reaches_goal | (transition_matrix @ reaches_goal > 0)
        ).sum() > reaches_goal.sum():
            reaches_goal = expanded
        fundamental_matrix = np.linalg.inv(
            np.eye(len(states)) - transition_matrix * reaches_goal[:, None]
        )

        goal_probs = np.clip(fundamental_matrix @ direct_probs, 0, 1) * reaches_goal
        removal_probs = np.zeros(len(states))
        if start in states:
            start_idx = states.get_loc(start)
            via_state_probs = (
                fundamental_matrix[start_idx]
                / fundamental_matrix.diagonal()
                * goal_probs
            )
            via_state_probs[start_idx] = 0
            removal_probs = np.clip(
                goal_probs[start_idx] - via_state_probs, 0, goal_probs[start_idx]
            )
        return pd.DataFrame(
            {
                "chain": chain_pdf["chain"].iloc[0],
                "state": states,
                "chance": goal_probs,
                "chance_without": removal_probs,
            }
        )

    schema = "chain STRING, state STRING, chance DOUBLE, chance_without DOUBLE"
    return (
        transitions_df.select("chain", "state", "next_state", "n_moves")
        .groupBy("chain")
        .applyInPandas(solve, schema)
    )


def _transition_probabilities(transitions_df: DataFrame) -> DataFrame:
    """Normalise counts into per-state probabilities (``share``), excluding self-loops as they do not affect outcomes."""
    outgoing_df, n_rows = materialize_with_count(
        transitions_df.where("state != next_state")
    )
    totals_df = outgoing_df.groupBy("chain", "state").agg(
        *named_columns(n_out="sum(n_moves)")
    )
    return materialize(
        SplitGroups.fit(outgoing_df, ["chain", "state"], ["next_state"], n_rows)
        .join(outgoing_df, totals_df)
        .selectExpr("chain", "state", "next_state", "n_moves / n_out AS share")
    )


def _propagate_probability(
    seeds_df: DataFrame, transition_probs_df: DataFrame
) -> DataFrame:
    """Propagate unit probability mass from each seed, avoiding its blocked state. ``arrived`` is the total per state."""
    mass_df = seeds_df.selectExpr("*", "1D AS arrived", "1D AS moving")
    residual = 1.0
    while residual > _TOLERANCE:
        propagated_df = (
            mass_df.where("moving > 0")
            .join(transition_probs_df, ["chain", "state"])
            .where("NOT next_state <=> blocked")
            .selectExpr(
                "chain", "blocked", "next_state AS state", "moving * share AS moving"
            )
            .selectExpr("*", "moving AS arrived")
        )
        mass_df, observation = observe_metrics(
            propagated_df.unionByName(
                mass_df.selectExpr(
                    "chain", "blocked", "state", "arrived", "0D AS moving"
                )
            )
            .groupBy("chain", "blocked", "state")
            .agg(*named_columns(arrived="sum(arrived)", moving="sum(moving)")),
            moving="coalesce(max(moving), 0)",
        )
        mass_df = materialize(mass_df)
        residual = observation.get["moving"]
    return mass_df
