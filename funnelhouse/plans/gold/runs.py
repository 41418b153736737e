"""Multi-layer pipeline runs, starting from bronze."""

import logging
import time
from collections import ChainMap
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Self

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from funnelhouse.functions.expressions import named_columns
from funnelhouse.functions.parsing import DAY_FIRST
from funnelhouse.layouts import CLOSER, LEADS, Layout
from funnelhouse.operators.columns import union_all, union_tagged
from funnelhouse.plans.bronze.collection import (
    IS_STORED,
    bronze_refresh,
    validate_downloads,
    write_download_report,
)
from funnelhouse.plans.gold.dimensions import DIMENSIONS, RECORD_ORDER
from funnelhouse.plans.gold.facts import DIMENSION_COLUMNS, DIMENSION_SOURCES
from funnelhouse.plans.gold.from_silver import build_gold, denormalize_fact
from funnelhouse.plans.gold.star import FACT_TABLE, publish_conformed_star, publish_star
from funnelhouse.plans.silver.exports import leads_to_silver, to_silver
from funnelhouse.plans.silver.from_bronze import (
    build_silver,
    copy_silver_columns,
    has_layout,
)
from funnelhouse.session import run_concurrently
from funnelhouse.sources.csv_files import read_csv, write_csv
from funnelhouse.sources.downloads import read_valid_records, with_header
from funnelhouse.sources.partitions import write_partitioned
from funnelhouse.sources.storage import (
    is_complete,
    materialize,
    observe_metrics,
    output_folder,
    scratch_scope,
    write_parquet,
)
from funnelhouse.sources.tables import read_export, read_table, repartition_small_scan

log = logging.getLogger(__name__)

BRONZE_TABLE = "lead_export"
SILVER_TABLE = "silver_leads"

_AUDIT_SCHEMA = pa.schema(
    {
        "layer": pa.string(),
        "output_name": pa.string(),
        "present": pa.bool_(),
        "n_rows": pa.int64(),
        "n_null_keys": pa.int64(),
    }
)


@dataclass(frozen=True)
class LayerPaths:
    """Bronze, silver and gold directories, as local paths or URIs on any file system configured in Spark."""

    bronze: str
    silver: str
    gold: str

    @classmethod
    def under(cls, root: str) -> Self:
        """Return the default layer paths under ``root``."""
        return cls(f"{root}/bronze", f"{root}/silver", f"{root}/gold")


class LayerFailedError(RuntimeError):
    """Raised when a layer fails to build. Downstream layers are not run."""

    def __init__(self, layer: str):
        super().__init__(f"The {layer} layer failed; later layers were not run.")
        self.layer = layer


@contextmanager
def _track_layer_build(layer: str) -> Iterator[None]:
    log.info("Building %s", layer)
    start_time = time.monotonic()
    try:
        yield
    except Exception as error:
        log.error("Building %s failed: %s", layer, error)
        raise LayerFailedError(layer) from error
    log.info("Built %s in %.1f s", layer, time.monotonic() - start_time)


def run_layers(export_df: DataFrame, layers: LayerPaths) -> DataFrame:
    """Write a lead export to bronze, build silver and the classic star schema, and return the output audit.

    Every layer overwrites its outputs, so a run that failed at any point can be recovered by rerunning it.
    """
    spark = export_df.sparkSession
    with _track_layer_build("bronze"):
        write_csv(export_df, f"{layers.bronze}/{BRONZE_TABLE}")
    with _track_layer_build("silver"):
        bronze_df, metrics = observe_metrics(
            read_csv(spark, f"{layers.bronze}/{BRONZE_TABLE}", export_df.schema),
            n_rows="count(*)",
        )
        silver_df = write_parquet(
            leads_to_silver(bronze_df), f"{layers.silver}/{SILVER_TABLE}"
        )
    with _track_layer_build("gold"):
        star = publish_star(silver_df, layers.gold)
    return audit_outputs(
        spark, layers, bronze_rows=metrics.get["n_rows"], silver_rows=star.silver_rows
    )


def audit_outputs(
    spark: SparkSession,
    layers: LayerPaths,
    bronze_rows: int | None = None,
    silver_rows: int | None = None,
) -> DataFrame:
    """Return one audit row per expected output.

    Each row reports whether the output is complete and readable, its row count and, for the fact table, the number
    of rows with a null foreign key. A caller that has just scanned all of stored bronze or silver can pass its row
    count to avoid a second scan.
    """
    gold_tables = [*(dimension.table for dimension in DIMENSIONS), FACT_TABLE]
    layer_by_table = {BRONZE_TABLE: "bronze", SILVER_TABLE: "silver"} | dict.fromkeys(
        gold_tables, "gold"
    )
    known_row_counts = {BRONZE_TABLE: bronze_rows, SILVER_TABLE: silver_rows}
    counts, paths_to_count = {}, {}
    for name, layer in layer_by_table.items():
        path = f"{getattr(layers, layer)}/{name}"
        if not is_complete(spark, path):
            log.warning("%s is missing or unfinished", path)
        elif known_row_counts.get(name) is None:
            paths_to_count[name] = path
        else:
            counts[name] = {"n_rows": known_row_counts[name]}
    if paths_to_count:
        counts |= _count_readable_outputs(spark, paths_to_count)
    audit_rows = [
        {"layer": layer, "output_name": name, "present": name in counts}
        | counts.get(name, {})
        for name, layer in layer_by_table.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(audit_rows, _AUDIT_SCHEMA))


def _count_readable_outputs(
    spark: SparkSession, paths: Mapping[str, str]
) -> dict[str, dict]:
    """Count the rows of all readable outputs in one query, falling back to one query per output if it fails."""
    any_null_key = " OR ".join(f"{dimension.key} IS NULL" for dimension in DIMENSIONS)

    def read_null_key_flags(name: str) -> DataFrame:
        df = (
            read_csv(spark, paths[name])
            if name == BRONZE_TABLE
            else spark.read.parquet(paths[name])
        )
        return df.select(
            *named_columns(unkeyed=any_null_key if name == FACT_TABLE else "false")
        )

    try:
        tables = dict(
            zip(paths, run_concurrently(spark, read_null_key_flags, paths), strict=True)
        )
        group_counts = (
            union_tagged(tables, "name").groupBy("name", "unkeyed").count().collect()
        )
    except (PySparkException, Py4JJavaError) as error:
        if len(paths) > 1:
            return dict(
                ChainMap(
                    *(
                        _count_readable_outputs(spark, {name: path})
                        for name, path in paths.items()
                    )
                )
            )
        log.warning("%s can't be read: %s", *paths.values(), error)
        return {}

    counts = {
        name: {"n_rows": 0, "n_null_keys": 0 if name == FACT_TABLE else None}
        for name in paths
    }
    for name, has_null_key, n_rows in group_counts:
        counts[name]["n_rows"] += n_rows
        if has_null_key:
            counts[name]["n_null_keys"] = n_rows
    return counts


def etl_full_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run bronze, silver and gold on the lead export, and return the audit of the seven outputs."""
    export_df = read_export(spark, data_dir, "lead_export")
    return run_layers(export_df, LayerPaths.under(output_folder(spark, out_dir)))


@scratch_scope()
def run_all_sources(
    sources: DataFrame, files: DataFrame, layers: LayerPaths
) -> DataFrame:
    """Build silver from each source's latest download, publish one conformed star schema and return its fact table.

    Silver has one table per layout, partitioned by source. Sources without a readable download are skipped and
    listed in ``source_report`` in the bronze directory.
    """
    with _track_layer_build("bronze"):
        validation_df = validate_downloads(sources, files).select(
            "source_id", "layout", "outcome", "file_id"
        )
        report_df = write_download_report(
            validation_df, f"{layers.bronze}/source_report"
        )

    with _track_layer_build("silver"):
        contents_df = repartition_small_scan(files, "file_id")

        def write_silver_table(layout: Layout) -> DataFrame:
            layout_report_df = report_df.filter(f"{IS_STORED} AND {has_layout(layout)}")
            latest_files_df = with_header(
                contents_df.join(layout_report_df, "file_id", "left_semi")
            )
            # Read the columns the star schema needs from any file that has them, even if its layout omits them.
            layout = replace(layout, columns=layout.columns | DIMENSION_SOURCES)
            records_df = read_valid_records(
                latest_files_df, layout.table_columns, keep=["source_id"]
            )
            # Gold scans these rows several times, which is far cheaper from one table than from a file per source.
            layout_silver_df = materialize(to_silver(records_df, layout))
            write_partitioned(
                layout_silver_df,
                "source_id",
                "record_no",
                f"{layers.silver}/{layout.name}",
            )
            return layout_silver_df

        silver_df = union_all(map(write_silver_table, [LEADS, CLOSER]))

    with _track_layer_build("gold"):
        gold_input_df = silver_df.select(
            *RECORD_ORDER,
            "id",
            "dt_criacao",
            "status_atual",
            "valor",
            *DIMENSION_COLUMNS,
        )
        return publish_conformed_star(gold_input_df, layers.gold, RECORD_ORDER).fact


def etl_all_sources_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build one conformed star schema from the downloaded files of all sources, across layouts."""
    sources, files = (
        read_table(spark, data_dir, table)
        for table in ("export_sources", "export_files")
    )
    return run_all_sources(
        sources, files, LayerPaths.under(output_folder(spark, out_dir))
    )


def silver_from_bronze(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    date_formats: Sequence[str] = DAY_FIRST,
) -> DataFrame:
    """Refresh bronze, build each source's silver from its stored extract, and return the layouts' common columns."""
    layers = _build_bronze_and_silver(spark, data_dir, out_dir, date_formats)
    common_columns = [
        *RECORD_ORDER,
        *(name for name in LEADS.columns.values() if name in CLOSER.columns.values()),
    ]
    layout_exprs = {
        LEADS.name: ("de_origem", "string(NULL)"),
        CLOSER.name: ("string(NULL)", "userid"),
    }
    return union_all(
        copy_silver_columns(
            spark,
            layers.silver,
            layout,
            [*common_columns, *layout_exprs[layout.name], "unmapped"],
        )
        .selectExpr(
            *common_columns, *layout_exprs[layout.name], "unmapped['utm_campaign']"
        )
        .toDF(*common_columns, "de_origem", "closer_userid", "utm_campaign")
        for layout in (LEADS, CLOSER)
    )


def gold_from_silver(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    date_formats: Sequence[str] = DAY_FIRST,
) -> DataFrame:
    """Write bronze and silver, publish the conformed star schema from silver, and return the denormalized fact."""
    layers = _build_bronze_and_silver(spark, data_dir, out_dir, date_formats)
    return denormalize_fact(build_gold(spark, layers.silver, layers.gold))


def _build_bronze_and_silver(
    spark: SparkSession, data_dir: str, out_dir: str | None, date_formats: Sequence[str]
) -> LayerPaths:
    layers = LayerPaths.under(output_folder(spark, out_dir))
    with _track_layer_build("bronze"):
        bronze_refresh(spark, data_dir, layers.bronze)
    with _track_layer_build("silver"):
        build_silver(
            read_table(spark, data_dir, "export_sources"),
            layers.bronze,
            layers.silver,
            date_formats,
        )
    return layers
