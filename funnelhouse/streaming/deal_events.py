"""Deal events derived from consecutive snapshots. A late snapshot may add or retract an event.

Deal history is kept in a table rather than one state store entry per deal, so that a very long history is spread
across tasks. Each batch reprocesses only the affected deals and rewrites only the rows adjacent to its snapshots.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from funnelhouse.functions.expressions import named_columns
from funnelhouse.operators.groups import Measure, SplitGroups, following, previous
from funnelhouse.plans.deals import (
    LOST,
    OPEN,
    OPEN_OR_CLOSED,
    SNAPSHOT_ORDER,
    WON,
    select_derived_columns,
)
from funnelhouse.sources.batch_tables import AppendTable, LowerBound, UpsertTable
from funnelhouse.sources.storage import output_folder
from funnelhouse.streaming.running import (
    AVAILABLE_NOW,
    Trigger,
    replay_table,
    start_foreach_batch,
)

STALLED_AFTER = f"INTERVAL {14 * 24} HOURS"

_SNAPSHOT_COLUMNS = "snapshot_id BIGINT, id BIGINT, exported_at TIMESTAMP_NTZ, status STRING, seller_email STRING"


def _recompute_deal_history(
    history_table: AppendTable, batch_id: int, deals: DataFrame, **measures: Measure
) -> DataFrame:
    """Compute window measures over the full history of the given deals, without reading the history of older deals."""
    history = history_table.read_through(batch_id, LowerBound.least_of(deals, "id"))
    by_deal = SplitGroups.fit(history, ["id"], SNAPSHOT_ORDER)
    return by_deal.window(
        by_deal.join(history, deals.select("id").distinct(), "left_semi"), **measures
    )


def _status_feed_table(spark: SparkSession, folder: str) -> UpsertTable:
    schema = """snapshot_id BIGINT, id BIGINT, exported_at TIMESTAMP_NTZ, event STRING, previous_status STRING,
        seller_email STRING, value DOUBLE"""
    return UpsertTable(spark, f"{folder}/feed", schema, key=["snapshot_id"])


def start_status_changes(
    snapshots: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain a feed of ``won``, ``lost`` and ``reopened`` events. A deal counts as open before its first snapshot."""
    spark = snapshots.sparkSession
    schema = f"{_SNAPSHOT_COLUMNS}, value DOUBLE"
    history_table = AppendTable(spark, f"{folder}/history", schema, cluster_by="id")
    feed = _status_feed_table(spark, folder)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        statuses = select_derived_columns(batch, *history_table.schema.names).filter(
            OPEN_OR_CLOSED
        )
        new_snapshots = history_table.append(
            history_table.unseen(statuses, batch_id, ["snapshot_id"], bounded_by=batch),
            batch_id,
        )
        events = (
            _recompute_deal_history(
                history_table,
                batch_id,
                new_snapshots,
                before=previous("struct(status, is_new)"),
            )
            .select(
                "*",
                *named_columns(
                    previous_status="coalesce(before.status, 'ABERTO')",
                    event=f"CASE WHEN {WON} THEN 'won' WHEN {LOST} THEN 'lost' ELSE 'reopened' END",
                ),
            )
            .filter("if(is_new, status != previous_status, before.is_new)")
        )
        feed.upsert(events, batch_id, delete_where="status = previous_status")

    return start_foreach_batch(snapshots, process_batch, folder, trigger)


def read_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the feed of status change events."""
    return _status_feed_table(spark, folder).read()


def stream_status_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Derive won, lost and reopened events from the snapshot stream, correcting them as late snapshots arrive."""
    folder = f"{output_folder(spark, out_dir)}/status_changes"
    start_status_changes(
        replay_table(spark, data_dir, "deal_snapshots", folder), folder
    ).awaitTermination()
    return read_status_changes(spark, folder)


def _alerts_table(spark: SparkSession, folder: str) -> UpsertTable:
    schema = """snapshot_id BIGINT, id BIGINT, stage STRING, seller_email STRING, alert_at TIMESTAMP_NTZ,
        resumed_at TIMESTAMP_NTZ"""
    return UpsertTable(spark, f"{folder}/alerts", schema, key=["snapshot_id"])


def start_stalled_deals(
    snapshots: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain an alert for each snapshot of an open deal that is not followed by another within 14 days.

    Uses event time (the latest export time seen), not processing time. Each batch reprocesses its own deals and those
    whose 14-day timeout expires as the batch advances event time.
    """
    spark = snapshots.sparkSession
    schema = f"{_SNAPSHOT_COLUMNS}, stage STRING, alert_at TIMESTAMP_NTZ"
    history_table = AppendTable(spark, f"{folder}/history", schema, cluster_by="id")
    alerts = _alerts_table(spark, folder)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_snapshots = select_derived_columns(
            batch,
            *history_table.schema.names,
            alert_at=f"exported_at + {STALLED_AFTER}",
        )
        new_snapshots = history_table.append(
            history_table.unseen(batch_snapshots, batch_id, ["snapshot_id"]), batch_id
        )
        prev_event_time = history_table.greatest("exported_at", batch_id)
        event_time = history_table.greatest("exported_at", batch_id + 1)
        if event_time is None:
            return
        event_time_sql = f"TIMESTAMP_NTZ '{event_time}'"
        prev_event_time_sql = f"TIMESTAMP_NTZ '{prev_event_time or event_time}'"
        timed_out = history_table.read(
            batch_id, LowerBound("alert_at", prev_event_time)
        ).filter(f"{OPEN} AND alert_at < {event_time_sql}")
        alert_updates = (
            _recompute_deal_history(
                history_table,
                batch_id,
                new_snapshots.unionByName(timed_out),
                next=following("struct(exported_at, is_new)"),
            )
            .filter(OPEN)
            .selectExpr("*", "next.exported_at AS resumed_at")
            .selectExpr(
                "*", f"coalesce(resumed_at, {event_time_sql}) > alert_at AS stalled"
            )
            .filter(
                f"stalled OR (NOT is_new AND next.is_new AND alert_at < {prev_event_time_sql})"
            )
        )
        alerts.upsert(alert_updates, batch_id, delete_where="NOT stalled")

    return start_foreach_batch(snapshots, process_batch, folder, trigger)


def read_stalled_deals(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stalled deal alerts."""
    return _alerts_table(spark, folder).read()


def stream_stalled_deals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process the snapshot stream and return an alert for each time an open deal had no snapshot for over 14 days."""
    folder = f"{output_folder(spark, out_dir)}/stalled_deals"
    start_stalled_deals(
        replay_table(spark, data_dir, "deal_snapshots", folder), folder
    ).awaitTermination()
    return read_stalled_deals(spark, folder)
