"""Streaming jobs for contact activity: repeated form submissions and handoffs to the closing team."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from funnelhouse.functions.expressions import named_columns
from funnelhouse.operators.asof import asof_join
from funnelhouse.operators.columns import union_tagged
from funnelhouse.operators.groups import SplitGroups
from funnelhouse.operators.merging import filter_by_keys
from funnelhouse.plans.deals import select_derived_columns
from funnelhouse.sources.batch_tables import AppendTable, LowerBound, UpsertTable
from funnelhouse.sources.storage import observe_metrics, output_folder
from funnelhouse.sources.tables import EXPORT_TABLES
from funnelhouse.streaming.running import (
    AVAILABLE_NOW,
    Trigger,
    replay_table,
    start_foreach_batch,
)

# Export columns required by these jobs.
CONTACT_COLUMNS = ("row_no", "id", "email", "created_at")
SESSION_GAP_SECONDS = 30 * 60
HANDOFF_DEADLINE_SECONDS = 7 * 24 * 60 * 60

_SESSION_GAP = f"INTERVAL {SESSION_GAP_SECONDS} SECONDS"


def _select_valid_contacts(export: DataFrame, *extra_columns: str) -> DataFrame:
    contacts = select_derived_columns(
        export, *extra_columns, "id", "address", "created_at"
    )
    return contacts.filter("address IS NOT NULL AND created_at IS NOT NULL")


def _time_bucket(seconds: int) -> str:
    """Return a SQL expression for the index of the ``seconds``-wide time bucket that contains ``created_at``."""
    return f"CAST(created_at - TIMESTAMP_NTZ '1900-01-01' AS BIGINT) DIV {seconds}"


def _sessions_table(spark: SparkSession, folder: str) -> UpsertTable:
    schema = "address STRING, first_at TIMESTAMP_NTZ, last_at TIMESTAMP_NTZ, n_submissions BIGINT, min_id BIGINT"
    return UpsertTable(spark, f"{folder}/sessions", schema, key=["address", "first_at"])


def _compute_session_updates(
    stored_sessions: DataFrame, new_submissions: DataFrame
) -> DataFrame:
    """Return new and extended sessions, plus a zero-submission tombstone for each session merged into an earlier one.

    Submissions in the same half hour always share a session, so they are pre-aggregated. This limits skew: even the
    placeholder address contributes at most one row per half hour to its window partition.
    """
    aggregations = {
        "last_at": "max(last_at)",
        "n_submissions": "sum(n_submissions)",
        "min_id": "min(min_id)",
    }
    partial_sessions = (
        new_submissions.selectExpr(
            "*", "created_at AS last_at", "1L AS n_submissions", "id AS min_id"
        )
        .groupBy("address", *named_columns(period=_time_bucket(SESSION_GAP_SECONDS)))
        .agg(*named_columns(first_at="min(created_at)", **aggregations))
        .selectExpr(*stored_sessions.columns, "true AS is_new")
    )
    window_spec = "PARTITION BY address ORDER BY first_at"
    session_cutoff = f"max(last_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + {_SESSION_GAP}"
    # Emit two rows per input: its submission count at the merged session's start, and a zero count at its own start.
    stack_expr = """stack(
        2,
        session_start, n_submissions, is_new,
        first_at, 0L, NOT is_new AND first_at != session_start
    ) AS (first_at, n_submissions, changed)"""
    return (
        partial_sessions.unionByName(stored_sessions.selectExpr("*", "false AS is_new"))
        .selectExpr("*", f"first_at <= {session_cutoff} AS continues")
        .selectExpr(
            "*",
            f"max(if(continues, NULL, first_at)) OVER ({window_spec}) AS session_start",
        )
        .selectExpr("address", "last_at", "min_id", stack_expr)
        .groupBy("address", "first_at")
        .agg(*named_columns(**aggregations, changed="any(changed)"))
        .filter("changed")
    )


def start_submission_bursts(
    leads: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Sessionize submissions by address with a maximum gap of 30 minutes. A late row may merge two sessions."""
    spark = leads.sparkSession
    sessions = _sessions_table(spark, folder)
    submissions = AppendTable(
        spark,
        f"{folder}/submissions",
        "created_at TIMESTAMP_NTZ, address STRING, id BIGINT",
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        deduplicated, observation = observe_metrics(
            submissions.unseen(
                _select_valid_contacts(batch), batch_id, submissions.schema.names
            ),
            oldest="string(min(created_at))",
        )
        new_submissions = submissions.append(deduplicated, batch_id)
        if observation.get["oldest"] is None:
            return
        # A session's last_at never decreases, so if any version passes this filter, the current version does too.
        within_gap = (
            f"last_at >= TIMESTAMP_NTZ '{observation.get['oldest']}' - {_SESSION_GAP}"
        )
        filter_by_address = filter_by_keys(new_submissions, ["address"])
        stored_sessions = sessions.read(
            before=batch_id, narrow=lambda df: filter_by_address(df.filter(within_gap))
        )
        sessions.upsert(
            _compute_session_updates(stored_sessions, new_submissions),
            batch_id,
            delete_where="n_submissions = 0",
        )

    return start_foreach_batch(leads, process_batch, folder, trigger)


def read_submission_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sessions with more than one submission."""
    return _sessions_table(spark, folder).read().filter("n_submissions > 1")


def stream_submission_bursts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect bursts of form submissions in the lead stream, where one contact creates duplicate deals."""
    folder = f"{output_folder(spark, out_dir)}/submission_bursts"
    leads = replay_table(spark, data_dir, "lead_export", folder, CONTACT_COLUMNS)
    start_submission_bursts(leads, folder).awaitTermination()
    return read_submission_bursts(spark, folder)


def _handoffs_table(spark: SparkSession, folder: str) -> UpsertTable:
    schema = """row_no BIGINT, lead_id BIGINT, lead_at TIMESTAMP_NTZ, closer_id BIGINT, closer_at TIMESTAMP_NTZ,
        handed_over BOOLEAN"""
    return UpsertTable(spark, f"{folder}/handoffs", schema, key=["row_no"])


def start_handoff_deadline(
    leads: DataFrame, closers: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Match each lead row to the first closer row with the same address in the following seven days, if any.

    Either side may arrive first. A lead's match falls in the same week or the next, so each batch reads only the weeks
    around its rows and reprocesses only the existing leads that one of its closer rows could match.
    """
    spark = leads.sparkSession
    sides = {
        "lead": _select_valid_contacts(leads, "row_no"),
        "closer": _select_valid_contacts(closers, "row_no"),
    }
    contacts = union_tagged(sides, "side").selectExpr(
        "*", f"{_time_bucket(HANDOFF_DEADLINE_SECONDS)} AS week"
    )
    history_table = AppendTable(spark, f"{folder}/history", contacts.schema, "week")
    handoffs = _handoffs_table(spark, folder)
    within_deadline = (
        f"match.created_at <= created_at + INTERVAL {HANDOFF_DEADLINE_SECONDS} SECONDS"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch, observation = observe_metrics(
            batch, first_week="min(week)", last_week="max(week)"
        )
        new_contacts = history_table.append(batch, batch_id)
        if observation.get["first_week"] is None:
            return
        first_week = observation.get["first_week"]
        last_week = observation.get["last_week"]
        history = history_table.read_through(
            batch_id, LowerBound("week", first_week - 1)
        ).filter(f"week <= {last_week + 1}")
        new_closers = new_contacts.filter("side = 'closer'").selectExpr(
            "address", "explode(array(week - 1, week)) AS week"
        )
        existing_leads = history.filter("side = 'lead' AND NOT is_new")
        by_week = SplitGroups.fit(existing_leads, ["address", "week"], ["row_no"])
        affected_leads = history.filter("side = 'lead' AND is_new").unionByName(
            by_week.join(existing_leads, new_closers.distinct(), "left_semi")
        )
        matched = asof_join(
            affected_leads.drop("side", "week"),
            history.filter("side = 'closer'").drop("side", "week"),
            ["address"],
            time="created_at",
            tie_break=["id", "row_no"],
            direction="forward",
        )
        updates = matched.selectExpr(
            "*", f"if({within_deadline}, match, NULL) AS closer"
        ).filter("is_new OR closer.is_new")
        handoffs.upsert(
            updates.selectExpr(
                "row_no",
                "id AS lead_id",
                "created_at AS lead_at",
                "closer.id AS closer_id",
                "closer.created_at AS closer_at",
                "closer IS NOT NULL AS handed_over",
            ),
            batch_id,
        )

    return start_foreach_batch(contacts, process_batch, folder, trigger)


def read_handoff_deadline(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lead rows with their handoffs."""
    return _handoffs_table(spark, folder).read()


def stream_handoff_deadline(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the lead and closer streams, and return whether each lead was handed over within seven days."""
    folder = f"{output_folder(spark, out_dir)}/handoff_deadline"
    leads, closers = (
        replay_table(spark, data_dir, table, folder, CONTACT_COLUMNS)
        for table in EXPORT_TABLES.values()
    )
    start_handoff_deadline(leads, closers, folder).awaitTermination()
    return read_handoff_deadline(spark, folder)
