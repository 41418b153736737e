"""Streaming ingestion into the bronze, silver and fact tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from funnelhouse.functions.parsing import amount, integer
from funnelhouse.functions.text import cleaned
from funnelhouse.layouts import LEADS
from funnelhouse.operators.columns import map_columns
from funnelhouse.operators.merging import get_rows_to_upsert
from funnelhouse.operators.picking import get_latest_records
from funnelhouse.plans.gold.dimensions import (
    DIMENSIONS,
    EXPORT_ORDER,
    Dimension,
    conformed_dimension,
)
from funnelhouse.plans.gold.facts import UNMATCHED_COUNTS, build_fact
from funnelhouse.plans.gold.star import (
    build_conformed_silver,
    publish_dimensions,
    log_unmatched_counts,
)
from funnelhouse.plans.silver.exports import to_silver
from funnelhouse.sources.batch_tables import AppendTable, UpsertTable
from funnelhouse.sources.downloads import (
    FILE_ORDER,
    read_valid_records,
    readable_files,
    with_header,
)
from funnelhouse.sources.storage import (
    is_complete,
    materialize,
    observe_metrics,
    output_folder,
)
from funnelhouse.streaming.running import (
    AVAILABLE_NOW,
    Trigger,
    replay_table,
    start_foreach_batch,
)


def _current_files_table(spark: SparkSession, folder: str) -> UpsertTable:
    schema = (
        "source_id BIGINT, modified_at TIMESTAMP_NTZ, file_id BIGINT, stored_in BIGINT"
    )
    return UpsertTable(spark, f"{folder}/current_files", schema, key=["source_id"])


def _file_records_table(spark: SparkSession, folder: str) -> AppendTable:
    schema = "source_id BIGINT, record_no BIGINT, file_id BIGINT, id BIGINT, status STRING, stage STRING, value DOUBLE"
    return AppendTable(spark, f"{folder}/records", schema)


def start_bronze_files(
    downloads: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a query that ingests each source's latest readable download, ignoring older or unreadable files.

    A file's records are written before its source's current-file pointer is updated. This replaces all of that
    source's records atomically without affecting other sources.
    """
    spark = downloads.sparkSession
    current_files = _current_files_table(spark, folder)
    records = _file_records_table(spark, folder)
    parsers = {"id": integer, "status": cleaned, "stage": cleaned, "value": amount}

    def process_batch(files: DataFrame, batch_id: int) -> None:
        latest = get_latest_records(
            readable_files(files).select("source_id", *FILE_ORDER),
            ["source_id"],
            FILE_ORDER,
        )
        updates = materialize(
            get_rows_to_upsert(
                latest, current_files.read(before=batch_id), ["source_id"], FILE_ORDER
            )
        )
        new_files = with_header(files.join(updates, "file_id", "left_semi"))
        raw_records = read_valid_records(
            new_files, list(parsers), keep=["source_id", "file_id"]
        )
        records.write_batch(map_columns(raw_records, parsers), batch_id)
        current_files.upsert(
            updates.selectExpr("*", f"{batch_id} AS stored_in"), batch_id
        )

    return start_foreach_batch(downloads, process_batch, folder, trigger)


def read_bronze_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of each source's current file, skipping batches whose files have all been superseded."""
    current = _current_files_table(spark, folder).read()
    records = _file_records_table(spark, folder).read_batches(
        current.selectExpr("collect_set(stored_in)").first()[0]
    )
    return records.join(current, "file_id", "left_semi").select(*records.columns)


def stream_bronze_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the downloads as a stream and return the records of each source's latest readable export."""
    folder = f"{output_folder(spark, out_dir)}/bronze_files"
    start_bronze_files(
        replay_table(spark, data_dir, "export_files", folder), folder
    ).awaitTermination()
    return read_bronze_files(spark, folder)


def _silver_table(spark: SparkSession, folder: str) -> AppendTable:
    schema = """snapshot_id BIGINT, id BIGINT, exported_at TIMESTAMP_NTZ, dt_criacao DATE, nome STRING, email STRING,
        fone_completo BIGINT, status_atual STRING, estagio STRING, valor DOUBLE, usuario_email STRING,
        usuario_nome STRING, de_origem STRING"""
    return AppendTable(spark, f"{folder}/silver_snapshots", schema)


def start_silver_ingest(
    snapshots: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a query that appends each cleaned, typed snapshot to silver once, however late its duplicates arrive."""
    silver = _silver_table(snapshots.sparkSession, folder)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        silver.append(
            to_silver(silver.unseen(batch, batch_id, ["snapshot_id"]), LEADS), batch_id
        )

    return start_foreach_batch(snapshots, process_batch, folder, trigger)


def read_silver_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the silver snapshots table."""
    return _silver_table(spark, folder).read()


def stream_silver_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream cleaned, deduplicated snapshots into the silver table and return it."""
    folder = f"{output_folder(spark, out_dir)}/silver_ingest"
    start_silver_ingest(
        replay_table(spark, data_dir, "deal_snapshots", folder), folder
    ).awaitTermination()
    return read_silver_ingest(spark, folder)


def _snapshot_fact_table(spark: SparkSession, folder: str) -> AppendTable:
    schema = """snapshot_id BIGINT, id BIGINT, exported_at TIMESTAMP_NTZ, status_atual STRING, valor DOUBLE,
        pk_cliente BIGINT, pk_vendedor BIGINT, pk_pipeline BIGINT, pk_estagio BIGINT"""
    return AppendTable(spark, f"{folder}/fact_snapshots", schema)


def start_fact_load(
    snapshots: DataFrame,
    dimensions: Mapping[Dimension, DataFrame],
    folder: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a query that appends one fact row per snapshot, with conformed dimension keys (null if unmatched)."""
    fact = _snapshot_fact_table(snapshots.sparkSession, folder)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        fact_df = build_fact(
            to_silver(batch, LEADS), dimensions, ["snapshot_id"]
        ).select(*fact.schema.names)
        new_df, metrics = observe_metrics(
            fact.unseen(fact_df, batch_id, ["snapshot_id"], bounded_by=batch),
            **UNMATCHED_COUNTS,
        )
        fact.append(new_df, batch_id)
        log_unmatched_counts(metrics.get)

    return start_foreach_batch(snapshots, process_batch, folder, trigger)


def read_fact_load(spark: SparkSession, folder: str) -> DataFrame:
    """Read the snapshot fact table."""
    return _snapshot_fact_table(spark, folder).read()


def _get_or_publish_dimensions(
    spark: SparkSession, data_dir: str, folder: str
) -> dict[Dimension, DataFrame]:
    """Publish the dimensions on the first run and reuse them afterwards, so keys stay stable when a load resumes."""
    paths = {dimension: f"{folder}/{dimension.table}" for dimension in DIMENSIONS}
    if all(is_complete(spark, path) for path in paths.values()):
        return {
            dimension: spark.read.parquet(path) for dimension, path in paths.items()
        }
    leads = build_conformed_silver(spark, data_dir)
    return publish_dimensions(
        leads, folder, conformed_dimension, EXPORT_ORDER, leads.count()
    )


def stream_fact_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the lead export's conformed dimensions, join the snapshot stream to them, and return the fact table."""
    folder = f"{output_folder(spark, out_dir)}/fact_load"
    dimensions = _get_or_publish_dimensions(spark, data_dir, folder)
    start_fact_load(
        replay_table(spark, data_dir, "deal_snapshots", folder), dimensions, folder
    ).awaitTermination()
    return read_fact_load(spark, folder)
