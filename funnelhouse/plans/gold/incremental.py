"""Incremental loading of a conformed star schema over all sources.

A load reads only the sources that have a new export. It writes their new dimension members, then their fact rows, and
finally commits by pointing those sources at the new rows. Readers see the previous state until that commit, so
referential integrity always holds and an interrupted load can safely be rerun.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from funnelhouse.layouts import LEADS
from funnelhouse.operators.groups import SplitGroups, row_number
from funnelhouse.plans.gold.dimensions import (
    DIMENSIONS,
    RECORD_ORDER,
    Dimension,
    conformed_dimension,
)
from funnelhouse.plans.gold.facts import DIMENSION_SOURCES, build_fact
from funnelhouse.plans.silver.exports import to_silver
from funnelhouse.session import run_concurrently
from funnelhouse.sources.batch_tables import AppendTable, UpsertTable
from funnelhouse.sources.downloads import (
    IS_READABLE,
    current_file_ids,
    read_valid_records,
    with_header,
)
from funnelhouse.sources.storage import (
    materialize,
    materialize_with_count,
    observe_metrics,
    output_folder,
    scratch_scope,
)
from funnelhouse.sources.tables import read_table, repartition_small_scan

log = logging.getLogger(__name__)

# A new star schema is backfilled as of each of these dates before all files are loaded.
BACKFILL_DAYS = ("2024-11-01", "2024-12-01")

_FIELDS = ("id", "created_at", "status", "value", *DIMENSION_SOURCES)
_FACT_SCHEMA = f"""source_id BIGINT, record_no BIGINT, file_id BIGINT, load_no BIGINT, id BIGINT, dt_criacao DATE,
    status_atual STRING, valor DOUBLE, {", ".join(f"{dimension.key} BIGINT" for dimension in DIMENSIONS)}"""
_REPORT_SCHEMA = "load_no BIGINT, source_id BIGINT, file_id BIGINT, outcome STRING"


class IncrementalStarSchema:
    """A star schema stored under ``base_dir``. Load *n* corresponds to batch *n* - 1 of each table."""

    def __init__(self, spark: SparkSession, base_dir: str):
        def open_dimension_table(dimension: Dimension) -> AppendTable:
            columns_ddl = ", ".join(
                f"{name} STRING" for name in dimension.columns.values()
            )
            return AppendTable(
                spark,
                f"{base_dir}/{dimension.table}",
                f"{dimension.key} BIGINT, {columns_ddl}",
            )

        self._members = {
            dimension: open_dimension_table(dimension) for dimension in DIMENSIONS
        }
        self._facts = AppendTable(spark, f"{base_dir}/fact_leads", _FACT_SCHEMA)
        self._reports = AppendTable(spark, f"{base_dir}/load_report", _REPORT_SCHEMA)
        schema = "source_id BIGINT, file_id BIGINT, load_no BIGINT"
        self._loaded = UpsertTable(
            spark, f"{base_dir}/loaded_files", schema, key=["source_id"]
        )

    def n_loads(self) -> int:
        """Return the number of committed loads."""
        return self._loaded.next_batch_id()

    def fact(self) -> DataFrame:
        """Return the fact rows from each source's latest load. Fully superseded batches are not read."""
        loaded_files = self._loaded.read()
        fact_df = self._facts.read_batches(
            loaded_files.selectExpr("collect_set(load_no - 1)").first()[0]
        )
        return fact_df.join(loaded_files, ["source_id", "load_no"], "left_semi").select(
            *fact_df.columns
        )

    def dimension(self, dimension: Dimension) -> DataFrame:
        """Return the dimension's members from all committed loads."""
        return self._members[dimension].read(before=self.n_loads())

    def report(self) -> DataFrame:
        """Return the ``outcome`` per load and source: ``loaded``, ``unchanged``, ``unreadable`` or ``no_file``."""
        return self._reports.read(before=self.n_loads())

    @scratch_scope()
    def load(self, sources: DataFrame, files: DataFrame) -> None:
        """Replace the rows of each listed source whose current file is readable and not yet loaded."""
        batch_id = self.n_loads()
        loaded_files = self._loaded.read(before=batch_id).selectExpr(
            "source_id", "file_id AS loaded_file"
        )
        source_state = materialize(
            sources.select("source_id")
            .join(current_file_ids(files), "source_id", "left")
            .join(loaded_files, "source_id", "left")
        )
        changed_sources = source_state.filter("file_id IS DISTINCT FROM loaded_file")
        files_to_load = with_header(
            repartition_small_scan(files, "file_id").join(
                changed_sources, "file_id", "left_semi"
            )
        ).filter(IS_READABLE)
        report = self._store_report(source_state, files_to_load, batch_id)

        records = read_valid_records(
            files_to_load, _FIELDS, keep=["source_id", "file_id"]
        )
        silver, n_rows = materialize_with_count(
            to_silver(records, LEADS).withColumn("load_no", lit(batch_id + 1))
        )
        dimension_dfs = run_concurrently(
            files.sparkSession,
            lambda dimension: self._extend(dimension, silver, n_rows, batch_id),
            DIMENSIONS,
        )
        dimensions = dict(zip(DIMENSIONS, dimension_dfs, strict=True))
        self._facts.write_batch(
            build_fact(silver, dimensions, RECORD_ORDER, n_rows), batch_id
        )
        self._loaded.upsert(report.filter("outcome = 'loaded'"), batch_id)

    def _store_report(
        self, source_state: DataFrame, files_to_load: DataFrame, batch_id: int
    ) -> DataFrame:
        outcome_expr = """CASE WHEN file_id IS NULL THEN 'no_file' WHEN file_id = loaded_file THEN 'unchanged'
            WHEN is_readable THEN 'loaded' ELSE 'unreadable' END"""
        flagged_sources = source_state.join(
            files_to_load.selectExpr("source_id", "true AS is_readable"),
            "source_id",
            "left",
        )
        report, outcome_counts = observe_metrics(
            flagged_sources.selectExpr(
                "*", f"{batch_id + 1} AS load_no", f"{outcome_expr} AS outcome"
            ),
            **{
                name: f"count_if(outcome = '{name}')"
                for name in ("loaded", "unchanged", "unreadable", "no_file")
            },
        )
        report = self._reports.append(report, batch_id)
        log.info("Sources in load %d: %s", batch_id + 1, outcome_counts.get)
        return report

    @scratch_scope()
    def _extend(
        self, dimension: Dimension, silver: DataFrame, n_rows: int, batch_id: int
    ) -> DataFrame:
        """Append new members with the next surrogate keys, in order of first appearance, and return the full dimension."""
        table = self._members[dimension]
        key = dimension.key
        members = conformed_dimension(silver, dimension, RECORD_ORDER, n_rows)
        if max_key := table.greatest(key, before=batch_id):
            existing_members = table.read(before=batch_id)
            new_members, n_new = materialize_with_count(
                members.join(
                    existing_members, list(dimension.join_columns.values()), "left_anti"
                )
            )
            ranked_members = SplitGroups.fit(new_members, [], [key], n_new).window(
                new_members, place=row_number()
            )
            members = ranked_members.withColumn(key, col("place") + max_key)
        table.append(members, batch_id)
        return table.read(before=batch_id + 1)


def etl_incremental_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    backfill_days: Sequence[str] = BACKFILL_DAYS,
) -> DataFrame:
    """Update the star schema over all sources, reloading only changed sources and preserving existing surrogate keys."""
    sources, files = (
        read_table(spark, data_dir, table)
        for table in ("export_sources", "export_files")
    )
    star = IncrementalStarSchema(
        spark, f"{output_folder(spark, out_dir)}/incremental_star"
    )
    for cutoff_date in backfill_days[star.n_loads() :]:
        star.load(
            sources,
            files.filter(col("modified_at") < lit(cutoff_date).cast("timestamp_ntz")),
        )
    star.load(sources, files)
    return star.fact()
