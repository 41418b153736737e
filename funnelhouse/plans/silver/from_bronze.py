"""Standalone job that builds the silver layer from each source's stored bronze extract.

Silver has one Parquet table per layout, partitioned by source: ``<silver>/<layout>/source_id=<n>``. Boards can add
custom columns, so any that the layout doesn't map are preserved by name in the ``unmapped`` map column.
"""

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from funnelhouse.functions.expressions import literal, literals
from funnelhouse.functions.parsing import DAY_FIRST
from funnelhouse.functions.text import cleaned
from funnelhouse.layouts import AMOUNT_COLUMNS, CLOSER, INTEGER_COLUMNS, LEADS, Layout
from funnelhouse.operators.columns import MissingColumnsError
from funnelhouse.plans.bronze.collection import EXPORTS_FOLDER, list_stored_sources
from funnelhouse.plans.silver.exports import (
    closer_to_silver,
    leads_to_silver,
    or_missing,
)
from funnelhouse.session import run_concurrently
from funnelhouse.sources.downloads import (
    IS_CSV,
    IS_READABLE,
    read_download_folder,
    read_valid_records,
    with_header,
    with_record_counts,
)
from funnelhouse.sources.partitions import copy_partitions, replace_partitions
from funnelhouse.sources.storage import (
    exists,
    many_small_files,
    materialize,
    observe_metrics,
    scratch_scope,
    write_parquet,
)

log = logging.getLogger(__name__)

REPORT_TABLE = "source_report"


def has_layout(layout: Layout) -> str:
    """Return a SQL predicate on a source's ``layout``. Any value other than the closer layout is treated as leads."""
    return f"(layout <=> {literal(CLOSER.name)}) = {layout.name == CLOSER.name}"


@scratch_scope()
def build_silver(
    sources: DataFrame,
    bronze_dir: str,
    silver_dir: str,
    date_formats: Sequence[str] = DAY_FIRST,
) -> DataFrame:
    """Overwrite each listed source's silver partition from its extract, parsed using the extract's own header.

    Sources without a readable extract end up with no rows. Unlisted sources and the bronze layer are not modified.
    Returns the stored report: each source's ``outcome``, valid and malformed record counts, and the layout columns
    it is missing (``absent_columns``).
    """
    spark = sources.sparkSession
    if not exists(spark, bronze_dir):
        raise FileNotFoundError(f"There is no bronze layer at {bronze_dir}.")
    extracts = with_header(_read_extracts(spark, f"{bronze_dir}/{EXPORTS_FOLDER}"))
    report = _write_source_report(sources, extracts, f"{silver_dir}/{REPORT_TABLE}")

    def write_silver_table(layout: Layout) -> None:
        path = f"{silver_dir}/{layout.name}"
        nonempty_sources = report.filter(f"n_records > 0 AND {has_layout(layout)}")
        files = extracts.join(nonempty_sources, "source_id", "left_semi")
        records = read_valid_records(
            files, layout.table_columns, keep=["source_id"], with_unmapped=True
        )
        if layout is CLOSER:
            silver = closer_to_silver(records, date_formats)
        else:
            unmapped = expr(
                f"transform_values(unmapped, (_name, _text) -> {or_missing(cleaned('_text'))})"
            )
            silver = leads_to_silver(records, date_formats).withColumn(
                "unmapped", unmapped
            )
        existing_sources = list_stored_sources(spark, path).join(
            report, "source_id", "left_semi"
        )
        replace_partitions(
            silver,
            existing_sources.join(nonempty_sources, "source_id", "left_anti"),
            "record_no",
            path,
        )

    run_concurrently(spark, write_silver_table, [LEADS, CLOSER])
    return report


def read_silver(
    spark: SparkSession, silver_dir: str, layout: Layout, required: Collection[str] = ()
) -> DataFrame:
    """Read a layout's silver table across all sources. Raises if any source's files lack a ``required`` column."""
    if required:
        with scratch_scope():
            copy_silver_columns(spark, silver_dir, layout, required, required=True)
    schema = _silver_schema(layout).add("source_id", "long")
    with many_small_files(spark):
        return spark.read.schema(schema).parquet(f"{silver_dir}/{layout.name}")


def copy_silver_columns(
    spark: SparkSession,
    silver_dir: str,
    layout: Layout,
    columns: Collection[str],
    required: bool = False,
) -> DataFrame:
    """Copy ``source_id`` and selected :func:`read_silver` columns to one scratch table, for jobs needing all sources.

    If ``required`` is true, raises :class:`MissingColumnsError` when any source's files lack one of the columns.
    """
    path = f"{silver_dir}/{layout.name}"
    schema = StructType(
        [field for field in _silver_schema(layout) if field.name in columns]
    )
    df = copy_partitions(spark, path, "source_id", schema)
    missing_df = (
        df.selectExpr("source_id", "explode(absent_columns) AS name")
        .groupBy("name")
        .min("source_id")
    )
    if required and (missing := dict(missing_df.collect())):
        details = ", ".join(
            f"{name} (source {missing[name]})"
            for name in schema.names
            if name in missing
        )
        raise MissingColumnsError(f"{path} lacks the required columns: {details}")
    return df.drop("absent_columns")


def _silver_schema(layout: Layout) -> StructType:
    types = dict.fromkeys(INTEGER_COLUMNS, "BIGINT") | dict.fromkeys(
        AMOUNT_COLUMNS, "DOUBLE"
    )
    names = dict.fromkeys([*layout.columns.values(), *layout.added])
    columns_ddl = ", ".join(f"`{name}` {types.get(name, 'STRING')}" for name in names)
    return StructType.fromDDL(
        f"record_no BIGINT, {columns_ddl}, unmapped MAP<STRING, STRING>"
    )


def _read_extracts(spark: SparkSession, path: str) -> DataFrame:
    """Materialize the extracts into one scratch table, so that each file is opened only once."""
    if not exists(spark, path):
        return spark.sql("SELECT 0L AS source_id, '' AS content LIMIT 0")
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with many_small_files(spark):
        extracts = (
            read_download_folder(spark, path)
            .filter(IS_CSV)
            .select("source_id", "content")
        )
        # Spark packs the largest files into the same input partitions, so repartition to avoid skew during parsing.
        return materialize(extracts.repartition(n_partitions, "source_id"))


def _write_source_report(
    sources: DataFrame, extracts: DataFrame, path: str
) -> DataFrame:
    expected_columns = f"if({has_layout(CLOSER)}, array({literals(CLOSER.columns)}), array({literals(LEADS.columns)}))"
    extract_stats = with_record_counts(extracts.filter("content != ''")).drop("content")
    report = sources.join(extract_stats, "source_id", "left").selectExpr(
        "source_id",
        "layout",
        f"CASE WHEN header IS NULL THEN 'no_extract' WHEN {IS_READABLE} THEN 'stored' ELSE 'unreadable' END AS outcome",
        "n_records",
        "n_bad",
        f"if({IS_READABLE}, array_except({expected_columns}, header), NULL) AS absent_columns",
    )
    report, metrics = observe_metrics(
        report,
        failed="count_if(outcome != 'stored')",
        incomplete="count_if(size(absent_columns) > 0)",
        damaged="count_if(n_bad > 0)",
    )
    report = write_parquet(report, path)
    if any(metrics.get.values()):
        log.warning(
            "Sources that failed, lack columns or have bad records: %s; see %s",
            metrics.get,
            path,
        )
    return report
