"""Contact journey reports: origin attribution and handoff to the closing team.

Contacts are identified by email address. The form's placeholder address accounts for a large share of all deals,
so this key is heavily skewed. These reports avoid pairwise joins within an address and never shuffle all deals of
the hot key to a single task.
"""

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.functions.expressions import named_columns
from funnelhouse.functions.measures import safe_divide, total
from funnelhouse.operators.asof import asof_join
from funnelhouse.operators.groups import (
    SplitGroups,
    following,
    remaining_sum,
    row_number,
    running_sum,
)
from funnelhouse.operators.markov import absorption_probabilities_after_removal
from funnelhouse.plans.deals import WON, deduplicate_deals, read_lead_deals
from funnelhouse.sources.storage import materialize, materialize_with_count
from funnelhouse.sources.tables import read_table


def _prepare_journeys(
    deals: DataFrame, **expressions: str
) -> tuple[DataFrame, SplitGroups]:
    """Return deals with a non-null address and creation time, and the grouping for per-address window functions."""
    valid_deals, n_deals = materialize_with_count(
        deals.filter("address IS NOT NULL AND created_at IS NOT NULL").select(
            "address", "created_at", "id", "origin", *named_columns(**expressions)
        )
    )
    return valid_deals, SplitGroups.fit(
        valid_deals, ["address"], ["created_at", "id"], n_deals
    )


def closer_handoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each closer deal to its contact's latest prior lead, returning the lead's origin and the handoff time."""
    closers = deduplicate_deals(
        read_table(spark, data_dir, "closer_export"), "address", "created_at"
    ).drop("row_no")
    leads = read_lead_deals(spark, data_dir, "address", "created_at", "origin").drop(
        "row_no"
    )
    matched = asof_join(
        closers,
        leads,
        ["address"],
        time="created_at",
        tie_break=["id"],
        direction="backward",
    )
    return matched.selectExpr(
        "id AS closer_id",
        "match.id AS lead_id",
        "match.origin AS origin",
        "CAST(created_at - match.created_at AS BIGINT) AS handoff_seconds",
        "n_candidates AS n_earlier_leads",
    )


def origin_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute won value to origins using first-touch, last-touch and linear attribution.

    In the linear model, a sale at position *k* credits 1/*k* of its value to each of the first *k* touches, so a
    deal's credit is the sum of those shares from its own position onward.
    """
    deals = read_lead_deals(
        spark, data_dir, "address", "created_at", "origin", "status", "value"
    )
    touches, by_address = _prepare_journeys(deals, sale=f"if({WON}, value, NULL)")
    numbered_touches = by_address.window(touches, place=row_number())
    return (
        by_address.window(
            numbered_touches,
            later_sales=remaining_sum("sale"),
            shares=remaining_sum("sale / place"),
        )
        .groupBy("origin")
        .agg(
            *named_columns(
                first_touch=total("later_sales", "place = 1"),
                last_touch=total("sale"),
                linear=total("shares"),
            )
        )
    )


def origin_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each origin's Markov chain removal effect: the share of conversions that would be lost without it.

    A contact's path runs from ``start`` through the origins of their deals. It terminates in ``win`` at the first
    won deal, or in ``end`` if none was won.
    """
    deals = read_lead_deals(
        spark, data_dir, "address", "created_at", "origin", "status"
    )
    touches, by_address = _prepare_journeys(deals, won=f"if({WON}, 1, 0)")
    steps = (
        by_address.window(
            touches,
            place=row_number(),
            wins_so_far=running_sum("won"),
            next_origin=following("origin"),
        )
        .filter("wins_so_far = won")
        .selectExpr(
            "address",
            "stack(2, if(place = 1, 'start', NULL), origin,"
            " origin, if(won = 1, 'win', coalesce(next_origin, 'end'))) AS (state, next_state)",
        )
        .filter("state IS NOT NULL")
    )
    counts = materialize(
        steps.groupingSets(
            [["state", "next_state"], ["state"]], "state", "next_state"
        ).agg(*named_columns(n_moves="count(*)", n_paths="count(DISTINCT address)"))
    )
    transitions = counts.filter("next_state IS NOT NULL").selectExpr(
        "'origins' AS chain", "*"
    )
    probabilities = materialize(
        absorption_probabilities_after_removal(transitions, start="start", goal="win")
    )
    return (
        counts.filter("next_state IS NULL AND state != 'start'")
        .join(probabilities, "state")
        .withColumn(
            "base_probability",
            probabilities.filter("state = 'start'").select("chance").scalar(),
        )
        .selectExpr(
            "state AS origin",
            "n_paths",
            "base_probability",
            "chance AS without_probability",
            f"1 - {safe_divide('chance', 'base_probability')} AS removal_effect",
        )
    )
