"""Incremental streaming aggregates. Each micro-batch computes deltas and upserts only the affected groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from funnelhouse.functions.expressions import named_columns
from funnelhouse.functions.measures import total
from funnelhouse.operators.columns import union_all
from funnelhouse.operators.merging import filter_by_keys, get_rows_to_upsert
from funnelhouse.operators.picking import get_latest_records
from funnelhouse.plans.deals import (
    OPEN,
    SNAPSHOT_ORDER,
    COLUMN_EXPRESSIONS,
    WON,
    select_derived_columns,
)
from funnelhouse.sources.batch_tables import AppendTable, UpsertTable
from funnelhouse.sources.storage import materialize, observe_metrics, output_folder
from funnelhouse.streaming.running import (
    AVAILABLE_NOW,
    Trigger,
    replay_table,
    start_foreach_batch,
)

LATE_AFTER = "INTERVAL 24 HOURS"

# Floating-point subtraction doesn't exactly undo addition, so the funnel's running total is stored as a decimal.
# Amounts that overflow the decimal are summed separately in ``outsize_value``, recomputed whenever one of them changes.
_DECIMAL_SUM_TYPE = "DECIMAL(38, 9)"
_DECIMAL_CAST = "try_cast({} AS DECIMAL(28, 9))"
_OVERFLOWS_DECIMAL = "({0} IS NOT NULL AND try_cast({0} AS DECIMAL(28, 9)) IS NULL)"


def apply_deltas(
    totals: DataFrame, deltas: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Add the deltas to the existing totals, returning only the keys that have at least one delta row."""
    sums = {
        column: total(column) for column in totals.columns if column not in key_columns
    }
    return (
        union_all([totals, deltas.selectExpr("*", "true AS touched")])
        .groupBy(*key_columns)
        .agg(*named_columns(**sums, touched="any(touched)"))
        .filter("touched")
    )


def _funnel_table(spark: SparkSession, folder: str) -> UpsertTable:
    schema = f"origin STRING, stage STRING, open_deals BIGINT, exact_value {_DECIMAL_SUM_TYPE}, outsize_value DOUBLE"
    return UpsertTable(spark, f"{folder}/funnel", schema, key=["origin", "stage"])


def start_open_funnel(
    snapshots: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a query that maintains the count and value of open deals per origin and stage.

    When a deal is updated, its contribution is retracted from its previous group.
    """
    spark = snapshots.sparkSession
    schema = """id BIGINT, exported_at TIMESTAMP_NTZ, snapshot_id BIGINT, origin STRING, stage STRING, status STRING,
        value DOUBLE"""
    deals = UpsertTable(spark, f"{folder}/deals", schema, key=["id"])
    funnel = _funnel_table(spark, folder)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = get_latest_records(
            select_derived_columns(batch, *deals.columns), ["id"], SNAPSHOT_ORDER
        )
        existing = deals.read(before=batch_id, narrow=filter_by_keys(batch, ["id"]))
        updates, overflow_metrics = observe_metrics(
            get_rows_to_upsert(incoming, existing, ["id"], SNAPSHOT_ORDER),
            n_deals=f"count_if({_OVERFLOWS_DECIMAL.format('value')} OR {_OVERFLOWS_DECIMAL.format('replaced.value')})",
        )
        updates = materialize(updates)
        deals.upsert(updates, batch_id)
        totals = funnel.read(before=batch_id)
        deltas = (
            union_all(
                [
                    updates.selectExpr("*", "1L AS sign"),
                    updates.selectExpr("replaced.*", "-1L AS sign"),
                ]
            )
            .filter(OPEN)
            .selectExpr(
                *funnel.key,
                "sign AS open_deals",
                f"{_DECIMAL_CAST.format('sign * value')} AS exact_value",
            )
        )
        if overflow_metrics.get["n_deals"]:
            overflow_deals = deals.read(before=batch_id + 1).filter(
                f"{OPEN} AND {_OVERFLOWS_DECIMAL.format('value')}"
            )
            overflow_values = overflow_deals.selectExpr(
                *funnel.key, "value AS outsize_value"
            )
            deltas = union_all(
                [
                    deltas,
                    overflow_values,
                    totals.filter("outsize_value != 0").select(*funnel.key),
                ]
            )
            totals = totals.withColumn("outsize_value", lit(0.0))
        funnel.upsert(
            apply_deltas(totals, deltas, funnel.key),
            batch_id,
            delete_where="open_deals = 0",
        )

    return start_foreach_batch(snapshots, process_batch, folder, trigger)


def read_open_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Read the count and value of open deals per origin and stage."""
    return (
        _funnel_table(spark, folder)
        .read()
        .selectExpr(
            "origin",
            "stage",
            "open_deals",
            "double(exact_value) + outsize_value AS open_value",
        )
    )


def stream_open_funnel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process the snapshots as a stream and return the count and value of open deals per origin and stage."""
    folder = f"{output_folder(spark, out_dir)}/open_funnel"
    start_open_funnel(
        replay_table(spark, data_dir, "deal_snapshots", folder), folder
    ).awaitTermination()
    return read_open_funnel(spark, folder)


def _activity_table(spark: SparkSession, folder: str) -> UpsertTable:
    schema = """export_date DATE, origin STRING, n_snapshots BIGINT, n_deals BIGINT, n_won BIGINT, won_value DOUBLE,
        n_late BIGINT"""
    return UpsertTable(
        spark, f"{folder}/activity", schema, key=["export_date", "origin"]
    )


def start_daily_activity(
    snapshots: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a query that counts snapshots, distinct deals and wins per export date and origin.

    Snapshots that arrive more than a day late count only toward ``n_late`` and are stored as is in ``late_snapshots``.
    """
    spark = snapshots.sparkSession
    activity = _activity_table(spark, folder)
    late_table = AppendTable(spark, f"{folder}/late_snapshots", snapshots.schema)
    schema = "snapshot_id BIGINT, export_date DATE, origin STRING, id BIGINT, status STRING, value DOUBLE"
    on_time_table = AppendTable(spark, f"{folder}/on_time_snapshots", schema)
    is_late = f"received_at > exported_at + {LATE_AFTER}"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        late_df = late_table.append(
            late_table.unseen(batch.filter(is_late), batch_id, ["snapshot_id"]),
            batch_id,
        )
        new_df = on_time_table.unseen(
            batch.filter(f"NOT {is_late}"), batch_id, ["snapshot_id"]
        )
        derived_df = select_derived_columns(
            new_df,
            "snapshot_id",
            "origin",
            "id",
            "status",
            "value",
            export_date="date(exported_at)",
        )
        on_time_df = on_time_table.append(derived_df, batch_id)
        deltas = [
            late_df.select(
                *named_columns(
                    export_date="date(exported_at)",
                    origin=COLUMN_EXPRESSIONS["origin"],
                    n_late="1L",
                )
            ),
            on_time_df.selectExpr(*activity.key, "1L AS n_snapshots"),
            on_time_df.filter(WON).selectExpr(
                *activity.key, "1L AS n_won", "value AS won_value"
            ),
            on_time_table.unseen(
                on_time_df, batch_id, [*activity.key, "id"]
            ).selectExpr(*activity.key, "1L AS n_deals"),
        ]
        activity.upsert(
            apply_deltas(
                activity.read(before=batch_id), union_all(deltas), activity.key
            ),
            batch_id,
        )

    return start_foreach_batch(snapshots, process_batch, folder, trigger)


def read_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Read the activity counts per export date and origin."""
    return _activity_table(spark, folder).read()


def stream_daily_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the snapshot stream by export date and origin, quarantining snapshots more than a day late."""
    folder = f"{output_folder(spark, out_dir)}/daily_activity"
    start_daily_activity(
        replay_table(spark, data_dir, "deal_snapshots", folder), folder
    ).awaitTermination()
    return read_daily_activity(spark, folder)
