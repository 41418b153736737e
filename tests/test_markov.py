import itertools
from collections import Counter

import pytest

from funnelhouse.operators.markov import (
    absorption_probabilities,
    absorption_probabilities_after_removal,
)
from funnelhouse.plans.expected_sql import DEALS
from funnelhouse.plans.history.expected_sql import STAGE_TRANSITIONS
from funnelhouse.plans.history.timelines import stage_win_probability
from funnelhouse.plans.reports.journeys import origin_removal_effect
from tests.comparing import as_tuples, assert_same_rows, run_sql
from tests.sample_tables import create_dataframe

FIXTURE_PAIRS = [
    ("spark", "sample_dir"),
    ("strained_spark", "awkward_dir"),
    ("spark", "empty_dir"),
]


def compute_absorption_probabilities(transitions, absorbing_state, removed_state=None):
    outgoing_counts = Counter()
    for (state, _), count in transitions.items():
        outgoing_counts[state] += count
    probs = Counter()
    for _ in range(600):
        prev_probs = probs
        probs = Counter({absorbing_state: 1.0})
        for (state, target), count in transitions.items():
            probs[state] += (
                count
                / outgoing_counts[state]
                * (0.0 if target == removed_state else prev_probs[target])
            )
    return probs


@pytest.mark.parametrize(
    "max_dense_states", [100, 0], ids=["closed form", "repeated joins"]
)
def test_absorption_probabilities_match_hand_computed_values(spark, max_dense_states):
    def create_chain(*transitions):
        state, next_state, counts = zip(*transitions, strict=True)
        return create_dataframe(
            spark,
            chain=["c"] * len(transitions),
            state=state,
            next_state=next_state,
            n_moves=counts,
        )

    absorbing = [
        ("s", "a", 1),
        ("s", "b", 1),
        ("a", "a", 7),
        ("a", "b", 1),
        ("a", "end", 1),
        ("b", "win", 1),
    ]
    closed_cycle = [("t", "x", 3), ("t", "s", 1), ("x", "y", 1), ("y", "x", 1)]
    assert_same_rows(
        absorption_probabilities(
            create_chain(*absorbing, *closed_cycle), "win", max_dense_states
        )
        .drop("chain")
        .collect(),
        [("s", 0.75), ("a", 0.5), ("b", 1.0), ("t", 0.1875), ("x", 0.0), ("y", 0.0)],
    )
    assert_same_rows(
        absorption_probabilities_after_removal(
            create_chain(*absorbing), "s", "win", max_dense_states
        )
        .drop("chain")
        .collect(),
        [("s", 0.75), ("a", 0.5), ("b", 0.0)],
    )


@pytest.mark.parametrize(("session", "tables"), FIXTURE_PAIRS)
def test_stage_win_probability_matches_value_iteration(request, session, tables):
    data_dir = request.getfixturevalue(tables)
    chains = {}
    expected = []
    for origin, state, target, count, *_ in as_tuples(
        run_sql(data_dir, STAGE_TRANSITIONS)
    ):
        if state not in ("won", "lost"):
            chains.setdefault(origin, {})[state, target] = count
    for origin, transitions in chains.items():
        probs = compute_absorption_probabilities(transitions, "won")
        for stage in {state for state, _ in transitions}:
            expected.append(
                (
                    origin,
                    stage,
                    sum(n for edge, n in transitions.items() if edge[0] == stage),
                    probs[stage],
                )
            )
    assert_same_rows(
        stage_win_probability(request.getfixturevalue(session), data_dir).collect(),
        expected,
    )


@pytest.mark.parametrize(("session", "tables"), FIXTURE_PAIRS)
def test_removal_effect_matches_value_iteration_with_each_origin_removed(
    request, session, tables
):
    data_dir = request.getfixturevalue(tables)
    sql = f"""WITH {DEALS} SELECT address, origin_label, state FROM deals
        WHERE address IS NOT NULL AND created IS NOT NULL ORDER BY address, created, id"""
    transitions, n_paths = Counter(), Counter()
    for _, deals in itertools.groupby(
        as_tuples(run_sql(data_dir, sql)), lambda deal: deal[0]
    ):
        origins, outcome = [], "end"
        for _, origin, status in deals:
            origins.append(origin)
            if status == "GANHO":
                outcome = "win"
                break
        transitions.update(itertools.pairwise(["start", *origins, outcome]))
        n_paths.update(set(origins))
    baseline = compute_absorption_probabilities(transitions, "win")["start"]
    removal_probs = {
        origin: compute_absorption_probabilities(transitions, "win", origin)["start"]
        for origin in n_paths
    }
    assert_same_rows(
        origin_removal_effect(request.getfixturevalue(session), data_dir).collect(),
        [
            (origin, n_paths[origin], baseline, prob, 1 - prob / baseline)
            for origin, prob in removal_probs.items()
        ],
    )
