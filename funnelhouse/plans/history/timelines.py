"""Deal history from snapshots: SCD Type 2 versions, stage transitions, time in stage and month-end funnels."""

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.functions.expressions import named_columns
from funnelhouse.functions.measures import month_start, seconds_between, total
from funnelhouse.operators.groups import (
    Measure,
    SplitGroups,
    following,
    previous,
    remaining_sum,
    row_number,
)
from funnelhouse.operators.markov import absorption_probabilities
from funnelhouse.operators.picking import get_latest_records
from funnelhouse.operators.ranking import compute_exact_summary
from funnelhouse.plans.deals import (
    LOST,
    OPEN,
    SNAPSHOT_ORDER,
    WON,
    read_deal_timelines,
    select_derived_columns,
)
from funnelhouse.plans.history.merges import TRACKED_VALUES
from funnelhouse.sources.storage import materialize, output_folder, write_parquet
from funnelhouse.sources.tables import read_table


def filter_state_changes(
    snapshots_df: DataFrame,
    deal_groups: SplitGroups,
    state_expr: str,
    **measures: Measure,
) -> DataFrame:
    """Return each deal's first snapshot and every snapshot where the ``state_expr`` struct changes.

    Additional ``measures`` are computed over all snapshots, before the unchanged ones are dropped.
    """
    states_df = snapshots_df.selectExpr("*", f"{state_expr} AS state")
    return deal_groups.window(
        states_df, state_before=previous("state"), **measures
    ).filter("NOT state <=> state_before")


def deal_history_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each deal, starting a new version whenever a tracked value changes."""
    snapshots_df, deal_groups = read_deal_timelines(spark, data_dir, *TRACKED_VALUES)
    changes_df = filter_state_changes(
        snapshots_df,
        deal_groups,
        f"struct({', '.join(TRACKED_VALUES)})",
        n_left=remaining_sum("1L"),
    )
    numbered_df = deal_groups.window(
        changes_df,
        version_no=row_number(),
        next=following("struct(exported_at, n_left)"),
    )
    versions_df = numbered_df.selectExpr(
        "id",
        "version_no",
        *TRACKED_VALUES,
        "exported_at AS valid_from",
        "next.exported_at AS valid_to",
        "next IS NULL AS is_current",
        "n_left - coalesce(next.n_left, 0) AS n_snapshots",
    )
    return write_parquet(versions_df, f"{output_folder(spark, out_dir)}/deal_history")


def time_in_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the hours open deals spend in each stage, to identify funnel bottlenecks.

    An interval ends at the first snapshot in another stage or no longer open. Otherwise it counts as ongoing.
    """
    snapshots_df, deal_groups = read_deal_timelines(spark, data_dir, "status", "stage")
    changes_df = filter_state_changes(
        snapshots_df, deal_groups, f"struct(if({OPEN}, stage, NULL) AS open_stage)"
    )
    durations_df = (
        deal_groups.window(changes_df, ended_at=following("exported_at"))
        .filter(OPEN)
        .selectExpr(
            "stage", f"{seconds_between('exported_at', 'ended_at')} / 3600 AS hours"
        )
    )
    return compute_exact_summary(
        durations_df, ["stage"], "hours", {"median_hours": 0.5, "p90_hours": 0.9}
    ).withColumnsRenamed(
        {"n_values": "n_finished", "n_nulls": "n_ongoing", "mean": "mean_hours"}
    )


def get_deal_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per transition between states (``won``, ``lost`` or a stage), with the deal's prior origin."""
    snapshots_df, deal_groups = read_deal_timelines(
        spark, data_dir, "status", "stage", "origin"
    )
    states_df = snapshots_df.selectExpr(
        "*",
        f"CASE WHEN {WON} THEN 'won' WHEN {LOST} THEN 'lost' ELSE stage END AS state",
    )
    return (
        deal_groups.window(states_df, before=previous("struct(origin, state)"))
        .filter("state != before.state")
        .selectExpr(
            "id",
            "before.origin AS origin",
            "before.state AS from_state",
            "state AS to_state",
        )
    )


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count state transitions per origin, with each one's share of all transitions out of its source state."""
    return (
        get_deal_transitions(spark, data_dir)
        .groupBy("origin", "from_state", "to_state")
        .agg(*named_columns(n_moves="count(*)", n_deals="count(DISTINCT id)"))
        .selectExpr(
            "*",
            "n_moves / sum(n_moves) OVER (PARTITION BY origin, from_state) AS share",
        )
    )


def stage_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a deal is eventually won, per origin and stage.

    Uses an absorbing Markov chain of the observed transitions, including cycles and backward transitions.
    """
    transition_counts_df = materialize(
        get_deal_transitions(spark, data_dir)
        .filter("from_state NOT IN ('won', 'lost')")
        .groupBy(
            *named_columns(chain="origin", state="from_state", next_state="to_state")
        )
        .agg(*named_columns(n_moves="count(*)"))
    )
    return (
        transition_counts_df.groupBy("chain", "state")
        .agg(*named_columns(n_moves="sum(n_moves)"))
        .join(absorption_probabilities(transition_counts_df, "won"), ["chain", "state"])
        .selectExpr(
            "chain AS origin", "state AS stage", "n_moves", "chance AS win_probability"
        )
    )


def month_end_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate open deals by stage at each month end, forward-filling deals with no snapshot that month.

    Snapshots are deduplicated to one per deal and month before any window is applied, and states are aggregated by
    validity range before that range is exploded into months.
    """
    snapshots_df = read_table(spark, data_dir, "deal_snapshots")
    last_month = snapshots_df.selectExpr(month_start("max(exported_at)")).scalar()
    states_df = select_derived_columns(
        snapshots_df,
        "id",
        *SNAPSHOT_ORDER,
        "status",
        "stage",
        "value",
        since=month_start("exported_at"),
    )
    return (
        get_latest_records(states_df, ["id", "since"], SNAPSHOT_ORDER)
        .selectExpr(
            "*",
            "add_months(lead(since) OVER (PARTITION BY id ORDER BY since), -1) AS until",
        )
        .filter(OPEN)
        .groupBy("stage", "since", "until")
        .agg(*named_columns(n_deals="count(*)", value=total("value")))
        .withColumn("last_month", last_month)
        .selectExpr(
            "*",
            "explode(sequence(0, int(months_between(coalesce(until, last_month), since)))) AS age",
        )
        .groupBy(*named_columns(month="add_months(since, age)"), "stage")
        .agg(
            *named_columns(
                open_deals="sum(n_deals)",
                open_value="sum(value)",
                carried_over=total("n_deals", "age > 0"),
            )
        )
    )
