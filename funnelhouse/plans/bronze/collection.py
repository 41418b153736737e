"""Full refresh of the bronze layer: replace every listed board's extract, isolating failures per board."""

import logging

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from funnelhouse.functions.expressions import named_columns
from funnelhouse.operators.picking import get_latest_records
from funnelhouse.plans.bronze.cards import (
    CARD_COLUMNS,
    IS_CARD,
    read_blocks_by_page,
    select_card_blocks,
    parse_cards,
)
from funnelhouse.sources.csv_files import replace_csv_partitions
from funnelhouse.sources.downloads import (
    IS_READABLE,
    current_file_ids,
    with_header,
    with_record_counts,
)
from funnelhouse.sources.storage import (
    materialize,
    observe_metrics,
    output_folder,
    list_partition_values,
    write_parquet,
)
from funnelhouse.sources.tables import read_table, repartition_small_scan
from funnelhouse.sources.whole_files import write_whole_files

log = logging.getLogger(__name__)

IS_STORED = "outcome = 'stored'"
EXPORTS_FOLDER = "exports"


def validate_downloads(sources: DataFrame, files: DataFrame) -> DataFrame:
    """Join each source to its latest CSV file, with the validation ``outcome`` and size metrics.

    The outcome is ``no_file``, ``unreadable`` or ``stored``. There is no fallback to older files, which would present
    stale deals as current.
    """
    latest_files = repartition_small_scan(files, "file_id").join(
        materialize(current_file_ids(files)), "file_id", "left_semi"
    )
    validated = with_record_counts(with_header(latest_files)).select(
        "source_id",
        *named_columns(outcome=f"if({IS_READABLE}, 'stored', 'unreadable')"),
        "file_id",
        *named_columns(
            n_columns=f"if({IS_READABLE}, CAST(size(header) AS BIGINT), NULL)"
        ),
        "n_records",
        "n_bad",
        *named_columns(
            n_bytes=f"if({IS_READABLE}, CAST(octet_length(content) AS BIGINT), NULL)"
        ),
    )
    return sources.join(validated, "source_id", "left").fillna({"outcome": "no_file"})


def write_download_report(outcomes: DataFrame, path: str) -> DataFrame:
    """Write each source's outcome to Parquet and log a warning if any source failed."""
    outcomes, metrics = observe_metrics(
        outcomes, n_sources="count(*)", n_failed=f"count_if(NOT {IS_STORED})"
    )
    report = write_parquet(outcomes, path)
    if n_failed := metrics.get["n_failed"]:
        log.warning(
            "%d of %d sources have no readable export; see %s",
            n_failed,
            metrics.get["n_sources"],
            path,
        )
    return report


def write_extracts(report: DataFrame, files: DataFrame, path: str) -> None:
    """Write each source's export, exactly as downloaded, to ``<path>/source_id=<n>/export.csv``.

    For failed sources, no file is created and any existing file is truncated. Sources not in the report are unchanged.
    """
    name_expr = "concat('source_id=', source_id, '/export.csv') AS name"
    exports = files.join(report.filter(IS_STORED), "file_id", "left_semi").selectExpr(
        name_expr, "content"
    )
    to_truncate = report.filter(f"NOT {IS_STORED}").selectExpr(
        name_expr, "NULL AS content"
    )
    write_whole_files(exports.unionByName(to_truncate), path)


def list_stored_sources(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``source_id`` of each partition directory under ``path``."""
    source_ids = [
        int(value) for value in list_partition_values(spark, path, "source_id")
    ]
    return spark.createDataFrame(
        pa.table({"source_id": pa.array(source_ids, pa.int64())})
    )


def bronze_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite each listed source's bronze extract with its latest download and return the outcome per source."""
    folder = output_folder(spark, out_dir)
    sources = read_table(spark, data_dir, "export_sources").select(
        "source_id", "source_name"
    )
    files = read_table(spark, data_dir, "export_files")
    report = write_download_report(
        validate_downloads(sources, files), f"{folder}/refresh_report"
    )
    write_extracts(report, files, f"{folder}/{EXPORTS_FOLDER}")
    return report


def bronze_collect_with_fallback(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest each source's export, falling back to the cards in its latest page capture, and report the method used.

    Card extracts have a different schema from exports, so they go to a separate folder that silver never reads. For
    listed sources not ingested from cards in this run, existing card extracts are truncated to their header. Unlisted
    sources are unchanged.
    """
    folder = output_folder(spark, out_dir)
    report = bronze_refresh(spark, data_dir, folder)
    captures = read_table(spark, data_dir, "page_captures").drop("total_text")
    fallback_captures = materialize(
        get_latest_records(captures, ["source_id"], ["captured_at", "capture_id"])
        .join(report.filter(f"NOT {IS_STORED}"), "source_id", "left_semi")
        .selectExpr("capture_id", "source_id", "current_url AS url_origem")
    )
    by_page = read_blocks_by_page(spark, data_dir)
    card_blocks = materialize(
        by_page.join(
            select_card_blocks(by_page, fallback_captures), fallback_captures, "inner"
        )
    )
    card_counts = card_blocks.groupBy("source_id", "capture_id").agg(
        *named_columns(n_cards=f"count_if({IS_CARD})")
    )
    stale_sources = list_stored_sources(spark, f"{folder}/cards").join(
        report, "source_id", "left_semi"
    )
    cards = parse_cards(card_blocks).select("source_id", *CARD_COLUMNS)
    replace_csv_partitions(
        cards,
        card_counts.select("source_id").union(stale_sources),
        "id",
        f"{folder}/cards",
    )

    return report.join(card_counts, "source_id", "left").selectExpr(
        "source_id",
        f"CASE WHEN {IS_STORED} THEN 'export' WHEN n_cards IS NOT NULL THEN 'cards' ELSE 'failed' END AS method",
        f"if({IS_STORED}, file_id, NULL) AS file_id",
        "capture_id",
        "coalesce(n_records, n_cards) AS n_rows",
    )
