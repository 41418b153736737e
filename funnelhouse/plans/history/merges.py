"""Tables maintained by incremental upserts. Each merge writes only the changed rows."""

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.functions.expressions import named_columns
from funnelhouse.functions.parsing import integer
from funnelhouse.functions.text import unknown_placeholder
from funnelhouse.operators.groups import SplitGroups, row_number
from funnelhouse.operators.merging import filter_by_keys, get_rows_to_upsert
from funnelhouse.operators.picking import get_latest_records
from funnelhouse.plans.deals import (
    SNAPSHOT_ORDER,
    COLUMN_EXPRESSIONS,
    deduplicate_deals,
    select_derived_columns,
)
from funnelhouse.plans.gold.dimensions import CUSTOMER, conformed_dimension
from funnelhouse.plans.gold.star import build_conformed_silver
from funnelhouse.sources.batch_tables import UpsertTable
from funnelhouse.sources.storage import (
    materialize_with_count,
    output_folder,
    scratch_scope,
    write_parquet,
)
from funnelhouse.sources.tables import read_table

# Deal columns used for change detection.
TRACKED_VALUES = ("status", "stage", "seller_email", "value")


def current_deals_table(spark: SparkSession, base_dir: str) -> UpsertTable:
    """Return the table holding the latest snapshot of each deal."""
    schema = """id BIGINT, snapshot_id BIGINT, exported_at TIMESTAMP_NTZ, dt_criacao DATE, nome STRING, email STRING,
        status_atual STRING, estagio STRING, valor DOUBLE, usuario_email STRING, de_origem STRING"""
    return UpsertTable(spark, f"{base_dir}/current_deals", schema, key=["id"])


def merge_snapshots(table: UpsertTable, snapshots: DataFrame) -> None:
    """Upsert a batch into :func:`current_deals_table`. Late or replayed snapshots never overwrite a newer one."""
    incoming_df = select_derived_columns(
        snapshots,
        "id",
        *SNAPSHOT_ORDER,
        "nome",
        "email",
        dt_criacao=COLUMN_EXPRESSIONS["created_on"],
        status_atual=COLUMN_EXPRESSIONS["status"],
        estagio=COLUMN_EXPRESSIONS["stage"],
        valor=COLUMN_EXPRESSIONS["value"],
        usuario_email=COLUMN_EXPRESSIONS["seller_email"],
        de_origem=COLUMN_EXPRESSIONS["origin"],
    )
    existing_df = table.read(
        narrow=filter_by_keys(snapshots, ["id"]), columns=["id", *SNAPSHOT_ORDER]
    )
    upserts_df = get_rows_to_upsert(
        get_latest_records(incoming_df, ["id"], SNAPSHOT_ORDER),
        existing_df,
        ["id"],
        SNAPSHOT_ORDER,
    )
    table.upsert(upserts_df, table.next_batch_id())


def split_by_arrival_time(snapshots: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split snapshots into consecutive, equal ``received_at`` intervals, using filters that can be pushed down."""
    min_time, max_time = snapshots.selectExpr(
        "min(received_at)", "max(received_at)"
    ).first()
    if min_time is None:
        return []
    boundaries = [
        f"TIMESTAMP_NTZ '{min_time + (max_time - min_time) * i / n_batches}'"
        for i in range(1, n_batches)
    ]
    lower_bounds = ["true", *(f"received_at >= {boundary}" for boundary in boundaries)]
    upper_bounds = [*(f"received_at < {boundary}" for boundary in boundaries), "true"]
    return [
        snapshots.filter(f"{lower} AND {upper}")
        for lower, upper in zip(lower_bounds, upper_bounds, strict=True)
    ]


def deal_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_batches: int = 3
) -> DataFrame:
    """Upsert snapshot batches into the current deals table in arrival order, and return its rows."""
    table = current_deals_table(spark, output_folder(spark, out_dir))
    for batch_df in split_by_arrival_time(
        read_table(spark, data_dir, "deal_snapshots"), n_batches
    ):
        merge_snapshots(table, batch_df)
    return table.read()


def known_deals_table(spark: SparkSession, base_dir: str) -> UpsertTable:
    """Return the table of tracked values for every deal ever seen. Deals removed from the CRM are soft-deleted."""
    schema = "id BIGINT, status STRING, stage STRING, seller_email STRING, value DOUBLE, is_deleted BOOLEAN"
    return UpsertTable(spark, f"{base_dir}/known_deals", schema, key=["id"])


def merge_full_export(
    table: UpsertTable, export_df: DataFrame, batch_id: int, report_path: str
) -> DataFrame:
    """Merge a full export into :func:`known_deals_table`, and write and return a report of the action per deal."""
    tracked_struct = f"struct({', '.join(TRACKED_VALUES)})"
    existing_df = (
        table.read(before=batch_id)
        .filter("NOT is_deleted")
        .selectExpr("id", f"{tracked_struct} AS old")
    )
    incoming_df = deduplicate_deals(export_df, *TRACKED_VALUES).selectExpr(
        "id", f"{tracked_struct} AS new"
    )
    action_expr = """CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete'
        WHEN old = new THEN 'keep' ELSE 'update' END"""
    report_df = write_parquet(
        existing_df.join(incoming_df, "id", "full").selectExpr(
            "id",
            f"{action_expr} AS action",
            *(f"coalesce(new, old).{column} AS {column}" for column in TRACKED_VALUES),
            "old.status AS previous_status",
            "old.stage AS previous_stage",
        ),
        report_path,
    )
    table.upsert(
        report_df.filter("action != 'keep'").selectExpr(
            "*", "action = 'delete' AS is_deleted"
        ),
        batch_id,
    )
    return report_df


def full_refresh_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Seed known deals from the latest snapshots, then merge the lead export: insert, update, keep or soft-delete."""
    base_dir = output_folder(spark, out_dir)
    table = known_deals_table(spark, base_dir)
    if table.next_batch_id() == 0:
        snapshots = select_derived_columns(
            read_table(spark, data_dir, "deal_snapshots"),
            "id",
            *SNAPSHOT_ORDER,
            *TRACKED_VALUES,
        )
        table.upsert(
            get_latest_records(snapshots, ["id"], SNAPSHOT_ORDER).selectExpr(
                "*", "false AS is_deleted"
            ),
            0,
        )
    export_df = read_table(spark, data_dir, "lead_export")
    return merge_full_export(
        table, export_df, table.next_batch_id(), f"{base_dir}/merge_report"
    )


def customer_table(spark: SparkSession, base_dir: str) -> UpsertTable:
    """Return the incremental customer dimension table.

    ``phone_seen`` identifies the snapshot the phone number came from, and is null if it came from the export.
    """
    schema = """pk_cliente BIGINT, nome STRING, email STRING, fone_completo STRING, is_new BOOLEAN,
        phone_seen STRUCT<exported_at: TIMESTAMP_NTZ, snapshot_id: BIGINT>"""
    return UpsertTable(
        spark, f"{base_dir}/{CUSTOMER.table}", schema, key=[CUSTOMER.key]
    )


@scratch_scope()
def merge_customers(table: UpsertTable, snapshots: DataFrame) -> None:
    """Upsert customers with their latest phone into :func:`customer_table`. New ones get the next surrogate keys."""
    order_key = "struct(exported_at, snapshot_id)"
    incoming_df = (
        select_derived_columns(
            snapshots, "nome", "email", *SNAPSHOT_ORDER, phone=integer("complete_phone")
        )
        .groupBy("nome", "email")
        .agg(
            *named_columns(
                first_snapshot="min(snapshot_id)",
                last=f"max(struct({order_key} AS seen, phone)) FILTER (WHERE phone IS NOT NULL)",
            )
        )
    )
    existing_df = table.read()
    changes_df, n_changes = materialize_with_count(
        incoming_df.join(existing_df, ["nome", "email"], "left")
        .filter(
            "pk_cliente IS NULL OR last.seen > phone_seen OR (last IS NOT NULL AND phone_seen IS NULL)"
        )
        .select(
            "pk_cliente",
            "nome",
            "email",
            "first_snapshot",
            *named_columns(
                fone_completo=f"coalesce(string(last.phone), {unknown_placeholder('fone_completo')})",
                is_new="coalesce(is_new, true)",
                phone_seen="last.seen",
            ),
        )
    )
    max_key = existing_df.selectExpr("coalesce(max(pk_cliente), 0)").first()[0]
    new_customers_df = (
        SplitGroups.fit(changes_df, [], ["first_snapshot"], n_changes)
        .window(
            changes_df.filter("pk_cliente IS NULL").drop("pk_cliente"),
            place=row_number(),
        )
        .selectExpr(f"place + {max_key} AS pk_cliente", *changes_df.columns[1:])
    )
    table.upsert(
        changes_df.filter("pk_cliente IS NOT NULL").unionByName(new_customers_df),
        table.next_batch_id(),
    )


def dim_customer_incremental(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Seed the customer dimension from the lead export, then merge in the snapshots. Surrogate keys never change."""
    table = customer_table(spark, output_folder(spark, out_dir))
    if table.next_batch_id() == 0:
        customers_df = conformed_dimension(
            build_conformed_silver(spark, data_dir), CUSTOMER
        )
        table.upsert(
            customers_df.selectExpr("*", "false AS is_new", "NULL AS phone_seen"), 0
        )
    merge_customers(table, read_table(spark, data_dir, "deal_snapshots"))
    return table.read().drop("phone_seen")
