"""Jobs that preview, filter and union the latest full exports, and write them back to CSV."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.functions.csv_text import to_csv_record
from funnelhouse.functions.expressions import identifier, literal, named_columns
from funnelhouse.functions.text import without_markers
from funnelhouse.layouts import CLOSER
from funnelhouse.operators.columns import map_text_columns, union_tagged
from funnelhouse.plans.deals import OPEN_OR_CLOSED, COLUMN_EXPRESSIONS
from funnelhouse.session import run_concurrently
from funnelhouse.sources.csv_files import write_csv
from funnelhouse.sources.storage import (
    observe_metrics,
    output_folder,
    get_size_bytes,
    write_parquet,
)
from funnelhouse.sources.tables import EXPORT_TABLES, read_table, repartition_small_scan

log = logging.getLogger(__name__)

_OVERVIEW_COLUMNS = (
    "row_no",
    "id",
    "created_at",
    "name",
    "email",
    "status",
    "stage",
    "value",
)


def union_exports(
    spark: SparkSession, data_dir: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to the lead and closer exports separately, then union them by name, tagged by ``source``."""
    exports = {
        source: transform(read_table(spark, data_dir, table))
        for source, table in EXPORT_TABLES.items()
    }
    return union_tagged(exports, "source")


def export_preview(spark: SparkSession, data_dir: str, n_rows: int = 5) -> DataFrame:
    """Return the first ``n_rows`` rows of each export to confirm it is accessible and spot-check its contents."""
    return union_exports(
        spark,
        data_dir,
        lambda df: df.select(*_OVERVIEW_COLUMNS).orderBy("row_no").limit(n_rows),
    )


def status_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open, won and lost rows from both exports, with normalized status values."""
    return (
        union_exports(spark, data_dir, lambda df: df.select(*_OVERVIEW_COLUMNS))
        .select(
            "source",
            "row_no",
            "id",
            *named_columns(status=COLUMN_EXPRESSIONS["status"]),
            "stage",
            "value",
        )
        .filter(OPEN_OR_CLOSED)
        .selectExpr(
            "source",
            "row_no",
            "id",
            "left(status, 1) || lower(substr(status, 2)) AS status",
            "stage",
            "value",
        )
    )


def overwrite_source_partition(
    exports: DataFrame, source: str, table_path: str
) -> None:
    """Overwrite only this source's partition of the combined table, even if the source has no rows."""
    write_parquet(
        exports.filter(f"source = {literal(source)}").drop("source"),
        f"{table_path}/source={source}",
    )


def multi_source_union(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    refresh: str = CLOSER.name,
) -> DataFrame:
    """Load both exports into one bronze table with a merged schema, then refresh a single source's partition."""
    table_path = f"{output_folder(spark, out_dir)}/all_exports"
    exports = union_exports(spark, data_dir, lambda df: df)
    run_concurrently(
        spark,
        lambda source: overwrite_source_partition(exports, source, table_path),
        EXPORT_TABLES,
    )
    overwrite_source_partition(exports, refresh, table_path)
    return (
        spark.read.schema(exports.schema)
        .parquet(table_path)
        .select(
            "source",
            *_OVERVIEW_COLUMNS,
            "user_email",
            "origin",
            "utm_campaign",
            "segment",
            "city",
            "state",
        )
    )


def csv_export_write(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the lead export to bronze as CSV and return each row's serialized record and its size."""
    path = f"{output_folder(spark, out_dir)}/lead_export"
    export = map_text_columns(
        repartition_small_scan(read_table(spark, data_dir, "lead_export"), "row_no"),
        without_markers,
    )
    payload, metrics = observe_metrics(export.drop("row_no"), n_rows="count(*)")
    write_csv(payload, path)
    log.info(
        "Wrote %d rows, %d bytes, to %s",
        metrics.get["n_rows"],
        get_size_bytes(spark, path),
        path,
    )
    record_expr = to_csv_record(
        f"CAST({identifier(column)} AS STRING)" for column in payload.columns
    )
    return export.select("row_no", *named_columns(csv_record=record_expr)).selectExpr(
        "*",
        "CAST(length(csv_record) AS BIGINT) AS n_chars",
        "CAST(octet_length(csv_record) AS BIGINT) AS n_bytes",
    )
