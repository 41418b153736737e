"""Schemas and readers for the raw CRM tables. Each is a Parquet file or folder at ``<data_dir>/<table>.parquet``."""

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from funnelhouse.functions.parsing import integer
from funnelhouse.layouts import CLOSER, LEADS
from funnelhouse.operators.columns import map_columns
from funnelhouse.sources.csv_files import read_numbered_csv
from funnelhouse.sources.storage import exists, get_size_bytes

_BIGINT_COLUMNS = (
    "row_no",
    "id",
    "snapshot_id",
    "source_id",
    "file_id",
    "capture_id",
    "block_no",
    "account_id",
    "message_id",
)
_TIMESTAMP_COLUMNS = (
    "exported_at",
    "received_at",
    "modified_at",
    "captured_at",
    "data_token",
)
_ROW_GROUP_THRESHOLD = 3
_SMALL_TABLE_BYTES = 12 * 2**20


def _declared_type(column: str) -> DataType:
    if column in _BIGINT_COLUMNS:
        return LongType()
    return TimestampNTZType() if column in _TIMESTAMP_COLUMNS else StringType()


def _schema(*columns: str) -> StructType:
    return StructType(
        [StructField(column, _declared_type(column)) for column in columns]
    )


SCHEMAS = {
    "lead_export": _schema("row_no", *LEADS.table_columns, "utm_campaign"),
    "closer_export": _schema("row_no", *CLOSER.table_columns),
    "deal_snapshots": _schema(
        "snapshot_id",
        "id",
        "exported_at",
        "received_at",
        "created_at",
        "name",
        "email",
        "complete_phone",
        "status",
        "stage",
        "value",
        "user_email",
        "user_name",
        "origin",
    ),
    "export_sources": _schema("source_id", "source_name", "layout", "url"),
    "export_files": _schema(
        "file_id", "source_id", "file_name", "modified_at", "content"
    ),
    "page_captures": _schema(
        "capture_id", "source_id", "captured_at", "current_url", "total_text"
    ),
    "page_blocks": _schema("capture_id", "block_no", "data_cy", "css_class", "text"),
    "access_tokens": _schema("token", "data_token", "account_id"),
    "inbox_messages": _schema(
        "message_id",
        "account_id",
        "received_at",
        "sender_title",
        "sender_text",
        "bold_text",
        "body",
    ),
}

# Maps each layout to the table that holds its latest full export.
EXPORT_TABLES = {LEADS.name: "lead_export", CLOSER.name: "closer_export"}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a raw table."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_export(
    spark: SparkSession, data_dir: str, table: str, light_work: bool = False
) -> DataFrame:
    """Read an export with its actual columns, allowing for schema drift as boards add and remove custom fields.

    Declared columns use their declared types; others keep their stored types. If there is no Parquet table,
    fall back to the CRM's ``<table>.csv``.
    """
    path = table_path(data_dir, table)
    csv_path = f"{data_dir}/{table}.csv"
    if not exists(spark, path) and exists(spark, csv_path):
        export = map_columns(
            read_numbered_csv(spark, csv_path, CLOSER.stored_as), {"id": integer}
        )
    else:
        declared_fields = {field.name: field for field in SCHEMAS[table]}
        schema = StructType(
            [
                declared_fields.get(field.name, field)
                for field in spark.read.parquet(path).schema
            ]
        )
        export = spark.read.schema(schema).parquet(path)
    return repartition_small_scan(export, "row_no", light_work)


def query_tables(
    spark: SparkSession, data_dir: str, sql: str, tables: Iterable[str]
) -> DataFrame:
    """Run a SQL query that references the raw tables by name, leaving the session's views unchanged."""
    dataframes = {table: read_table(spark, data_dir, table) for table in tables}
    ctes = ", ".join(f"{table} AS (SELECT * FROM {{{table}}})" for table in dataframes)
    query = sql.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} ({query}\n)", **dataframes)


def repartition_small_scan(
    scan: DataFrame, key: str, light_work: bool = False
) -> DataFrame:
    """Repartition a table with very few row groups across all cores by a unique key, before per-row processing.

    Each row group is read by a single task, so such a table would otherwise be cleaned on one core. Larger tables are
    returned unchanged, without a shuffle. So are tiny ones if ``light_work`` is set, meaning that only cheap
    operations on a few columns follow.
    """
    spark = scan.sparkSession
    files = scan.inputFiles()
    if len(files) > _ROW_GROUP_THRESHOLD:
        return scan
    if sum(get_size_bytes(spark, unquote(uri)) for uri in files) <= _SMALL_TABLE_BYTES:
        should_repartition = not light_work
    else:
        # A large file has many splits, but those without a row group are empty.
        should_repartition = (
            scan.selectExpr("spark_partition_id()").distinct().count()
            <= _ROW_GROUP_THRESHOLD
        )
    return (
        scan.repartition(spark.sparkContext.defaultParallelism, key)
        if should_repartition
        else scan
    )
