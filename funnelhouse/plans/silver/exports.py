"""Transform bronze exports into silver tables. All transformations are row-level, with no shuffle or deduplication."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.functions.expressions import literal
from funnelhouse.functions.parsing import (
    DAY_FIRST,
    amount,
    parse_date_with_formats,
    integer,
)
from funnelhouse.functions.text import MISSING_TEXT, cleaned, without_markers
from funnelhouse.layouts import (
    AMOUNT_COLUMNS,
    CLOSER,
    DATE_COLUMNS,
    INTEGER_COLUMNS,
    LEADS,
    Layout,
)
from funnelhouse.operators.columns import (
    add_missing_columns,
    map_columns,
    map_text_columns,
    rename_columns,
    text_columns,
)
from funnelhouse.operators.profiling import promote_types
from funnelhouse.sources.storage import output_folder, write_parquet
from funnelhouse.sources.tables import read_export

_NUMBER_COLUMNS = dict.fromkeys(INTEGER_COLUMNS, integer) | dict.fromkeys(
    AMOUNT_COLUMNS, amount
)


def to_silver(
    export: DataFrame,
    layout: Layout,
    text_transform: Callable[[str], str] = cleaned,
    date_formats: Sequence[str] = DAY_FIRST,
) -> DataFrame:
    """Rename columns to their silver names, parse numbers, and normalize dates to yyyy-MM-dd strings.

    Dates are parsed with the first matching format in ``date_formats``. ``text_transform`` is applied to all other
    string columns. Mapped columns may be missing, and unmapped columns pass through.
    """
    renamed = rename_columns(export, layout.silver_names, before_merge=without_markers)
    parsers = _NUMBER_COLUMNS | dict.fromkeys(
        DATE_COLUMNS,
        lambda text: f"string({parse_date_with_formats(text, date_formats)})",
    )
    transforms = {
        column: parsers.get(column, text_transform) for column in text_columns(renamed)
    }
    return add_missing_columns(map_columns(renamed, transforms), layout.added)


def or_missing(text: str) -> str:
    """Return a SQL expression that replaces null with the leads silver table's ``nan`` sentinel."""
    return f"coalesce({text}, {literal(MISSING_TEXT)})"


def leads_to_silver(
    export: DataFrame, date_formats: Sequence[str] = DAY_FIRST
) -> DataFrame:
    """Build the leads silver table with single-line text. Null strings become ``nan``, as its consumers expect."""
    return map_text_columns(
        to_silver(export, LEADS, date_formats=date_formats), or_missing
    )


def closer_to_silver(
    export: DataFrame, date_formats: Sequence[str] = DAY_FIRST
) -> DataFrame:
    """Build the closing team's silver table, preserving the original text and nulls."""
    return to_silver(export, CLOSER, without_markers, date_formats)


def silver_leads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    date_formats: Sequence[str] = DAY_FIRST,
) -> DataFrame:
    """Build and write the silver table for the lead export."""
    silver = leads_to_silver(read_export(spark, data_dir, "lead_export"), date_formats)
    return write_parquet(silver, f"{output_folder(spark, out_dir)}/silver_leads")


def silver_closer(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    date_formats: Sequence[str] = DAY_FIRST,
) -> DataFrame:
    """Build and write the silver table for the closing team's export."""
    silver = closer_to_silver(
        read_export(spark, data_dir, "closer_export"), date_formats
    )
    return write_parquet(silver, f"{output_folder(spark, out_dir)}/silver_closer")


def typed_export(
    spark: SparkSession, data_dir: str, table: str = "closer_export"
) -> DataFrame:
    """Read an export and cast each column to its narrowest lossless type, for boards that have no layout yet."""
    return promote_types(read_export(spark, data_dir, table))
