"""Derived deal columns shared by reporting, history and streaming jobs, defined once over the raw export columns."""

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.functions.expressions import identifier
from funnelhouse.functions.parsing import amount, day_first_date, day_first_time
from funnelhouse.functions.text import address, digits, label, standardised
from funnelhouse.layouts import LEADS
from funnelhouse.operators.groups import SplitGroups
from funnelhouse.operators.picking import get_latest_records
from funnelhouse.sources.tables import read_table, repartition_small_scan

# Predicates on the standardised status.
OPEN = "status = 'ABERTO'"
WON = "status = 'GANHO'"
LOST = "status = 'PERDIDO'"
CLOSED = "status IN ('GANHO', 'PERDIDO')"
KNOWN_STATUSES = "('ABERTO', 'GANHO', 'PERDIDO')"
OPEN_OR_CLOSED = f"status IN {KNOWN_STATUSES}"

# A deal's snapshots are ordered by event time, not arrival time.
SNAPSHOT_ORDER = ("exported_at", "snapshot_id")


def label_expr(column: str) -> str:
    """Build a grouping key from an export column, defaulting to the unknown placeholder for its silver name."""
    return label(identifier(column), LEADS.columns[column])


COLUMN_EXPRESSIONS = {
    "nome": label_expr("name"),
    "email": label_expr("email"),
    "address": address("email"),
    "phone": digits("complete_phone"),
    "seller_email": label_expr("user_email"),
    "seller_name": label_expr("user_name"),
    "origin": label_expr("origin"),
    "stage": label_expr("stage"),
    "status": standardised("status"),
    "value": amount("value"),
    "created_at": day_first_time("created_at"),
    "created_on": day_first_date("created_at"),
    "won_on": day_first_date("won_at"),
    "lost_on": day_first_date("lost_at"),
}
# Requires the derived columns status, won_on and lost_on.
CLOSED_ON = f"CASE WHEN {WON} THEN won_on WHEN {LOST} THEN lost_on END"


def select_derived_columns(
    raw_df: DataFrame, *columns: str, **expressions: str
) -> DataFrame:
    """Select derived columns by name, plus extra expressions over the raw columns. Other names are selected as is."""
    projection = {
        name: COLUMN_EXPRESSIONS.get(name, identifier(name)) for name in columns
    } | expressions
    return raw_df.selectExpr(
        *(
            f"{expression} AS {identifier(name)}"
            for name, expression in projection.items()
        )
    )


def deduplicate_deals(
    export_df: DataFrame, *columns: str, **expressions: str
) -> DataFrame:
    """Return the last exported row for each deal ``id``, with its ``row_no`` and the requested columns."""
    return get_latest_records(
        select_derived_columns(export_df, "id", "row_no", *columns, **expressions),
        ["id"],
        ["row_no"],
    )


def lead_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lead export, partitioned for lightweight cleaning of a few columns."""
    return repartition_small_scan(
        read_table(spark, data_dir, "lead_export"), "row_no", light_work=True
    )


def read_lead_deals(
    spark: SparkSession, data_dir: str, *columns: str, **expressions: str
) -> DataFrame:
    """Read the lead export and deduplicate it to one row per deal."""
    return deduplicate_deals(lead_rows(spark, data_dir), *columns, **expressions)


def read_deal_timelines(
    spark: SparkSession, data_dir: str, *columns: str
) -> tuple[DataFrame, SplitGroups]:
    """Return deduplicated snapshots with the requested columns, and the grouping for per-deal window functions."""
    snapshots = read_table(spark, data_dir, "deal_snapshots")
    by_deal = SplitGroups.fit(snapshots, ["id"], SNAPSHOT_ORDER)
    return (
        select_derived_columns(snapshots, "id", *SNAPSHOT_ORDER, *columns).distinct(),
        by_deal,
    )
