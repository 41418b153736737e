"""Detect the date formats used in the exports, to help configure ``date_formats`` for the silver jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.functions.expressions import named_columns
from funnelhouse.functions.parsing import (
    DATE_FORMATS,
    parse_date_with_formats,
    detect_date_format,
)
from funnelhouse.layouts import LEADS
from funnelhouse.operators.columns import union_tagged
from funnelhouse.sources.storage import output_folder, write_parquet
from funnelhouse.sources.tables import EXPORT_TABLES, read_table

# Maps each export date field to the output column holding its detected format.
_FORMAT_COLUMNS = {
    "created_at": "created_format",
    "won_at": "won_format",
    "lost_at": "lost_format",
}


def parse_export_dates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    date_formats: Sequence[str] = tuple(DATE_FORMATS),
) -> DataFrame:
    """Parse each date in both exports with the first matching format, and record which format matched.

    Also writes ``date_format_report``, with value counts by export, column and format, including unparseable values.
    """
    date_exprs = {
        LEADS.columns[field]: parse_date_with_formats(field, date_formats)
        for field in _FORMAT_COLUMNS
    }
    format_exprs = {
        name: detect_date_format(field, date_formats)
        for field, name in _FORMAT_COLUMNS.items()
    }
    exports = {
        source: read_table(spark, data_dir, table).select(
            "row_no", "id", *named_columns(**date_exprs, **format_exprs)
        )
        for source, table in EXPORT_TABLES.items()
    }
    folder = output_folder(spark, out_dir)
    parsed = write_parquet(union_tagged(exports, "source"), f"{folder}/export_dates")

    stack_args = ", ".join(
        f"'{field}', {name}" for field, name in _FORMAT_COLUMNS.items()
    )
    counts = (
        parsed.selectExpr(
            "source",
            f"stack({len(_FORMAT_COLUMNS)}, {stack_args}) AS (column_name, date_format)",
        )
        .filter("date_format IS NOT NULL")
        .groupBy("source", "column_name", "date_format")
        .agg(*named_columns(n_fields="count(*)"))
    )
    write_parquet(counts, f"{folder}/date_format_report")
    return parsed
