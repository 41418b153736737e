"""Profiling and validation of the raw exports and snapshots."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.functions.expressions import named_columns
from funnelhouse.functions.measures import seconds_between
from funnelhouse.functions.parsing import amount, day_first_time, integer
from funnelhouse.functions.text import is_present, is_null_token, normalised
from funnelhouse.operators.columns import map_text_columns, union_tagged
from funnelhouse.operators.groups import SplitGroups, following_min
from funnelhouse.operators.profiling import count_per_text_column, infer_types
from funnelhouse.plans.deals import KNOWN_STATUSES, COLUMN_EXPRESSIONS
from funnelhouse.sources.storage import materialize, output_folder, write_parquet
from funnelhouse.sources.tables import EXPORT_TABLES, read_table, repartition_small_scan

LATE_AFTER_SECONDS = 3_600

# Maps each parse error type to the silver layer's parser and the export columns it applies to.
_PARSE_CHECKS = {
    "bad_date": (day_first_time, ("created_at", "won_at", "lost_at")),
    "bad_integer": (integer, ("ddi", "phone", "complete_phone")),
    "bad_amount": (amount, ("value",)),
}


def _profile_exports(
    spark: SparkSession, data_dir: str, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    exports = {
        table: repartition_small_scan(read_table(spark, data_dir, table), "row_no")
        for table in EXPORT_TABLES.values()
    }
    return union_tagged(
        {table: profile_fn(df) for table, df in exports.items()}, "table_name"
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and null tokens in each text column of both exports, before and after null cleaning."""
    conditions = {
        "n_rows": "true",
        "nulls_before": "value IS NULL",
        "n_tokens": is_null_token("value"),
    }
    profile_df = _profile_exports(
        spark, data_dir, lambda df: count_per_text_column(df, **conditions)
    )
    return profile_df.selectExpr("*", "nulls_before + n_tokens AS nulls_after")


def column_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest data type for each text column of both exports, without sampling."""
    return _profile_exports(spark, data_dir, infer_types)


def normalize_text_columns(
    spark: SparkSession, data_dir: str, table: str = "closer_export"
) -> DataFrame:
    """Apply the gold layer's null cleaning, trimming and upper-casing to every text column of a table."""
    return map_text_columns(read_table(spark, data_dir, table), normalised)


def with_validation_errors(export_df: DataFrame) -> DataFrame:
    """Add ``problems``, an array of (``column_name``, ``problem``, ``raw_value``) structs, empty for valid rows."""
    # Materialize first so Spark knows how small this side is and can avoid shuffling the whole export for the join.
    duplicate_ids = materialize(
        export_df.groupBy("id")
        .agg(*named_columns(_last_row="max(row_no)", _n_rows="count(*)"))
        .filter("_n_rows > 1")
        .drop("_n_rows")
    )
    checks = [
        (column, error_type, f"{is_present(column)} AND {parser(column)} IS NULL")
        for error_type, (parser, columns) in _PARSE_CHECKS.items()
        for column in columns
    ]
    checks.append(
        (
            "status",
            "bad_status",
            f"({COLUMN_EXPRESSIONS['status']} IN {KNOWN_STATUSES}) IS NOT TRUE",
        )
    )
    checks.append(("id", "superseded", "row_no < _last_row"))
    error_exprs = ", ".join(
        f"if({is_invalid}, struct('{column}' AS column_name, '{error_type}' AS problem, string({column}) AS raw_value), NULL)"
        for column, error_type, is_invalid in checks
    )
    return (
        SplitGroups.fit(export_df, ["id"], ["row_no"])
        .join(export_df, duplicate_ids)
        .select("*", *named_columns(problems=f"array_compact(array({error_exprs}))"))
        .drop("_last_row")
    )


def lead_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report unknown statuses, superseded rows and unparseable values that silver would silently set to null.

    A single write partitions all rows into ``verdict=passed`` and ``verdict=quarantined``. Quarantined rows include
    their validation errors.
    """
    validated_df = with_validation_errors(
        repartition_small_scan(read_table(spark, data_dir, "lead_export"), "row_no")
    ).selectExpr("*", "if(size(problems) = 0, 'passed', 'quarantined') AS verdict")
    written_df = write_parquet(
        validated_df,
        f"{output_folder(spark, out_dir)}/validated_leads",
        partition_by=["verdict"],
    )
    return written_df.filter("verdict = 'quarantined'").selectExpr(
        "row_no", "id", "inline(problems)"
    )


def snapshot_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report snapshot arrival delays, duplicate deliveries and out-of-order arrivals per export date."""
    raw_df = read_table(spark, data_dir, "deal_snapshots")
    snapshots = raw_df.groupBy("snapshot_id", "id", "exported_at", "received_at").agg(
        *named_columns(n_copies="count(*)")
    )
    # Break ties on arrival time so snapshots exported together are never out of order relative to each other.
    deal_groups = SplitGroups.fit(
        raw_df, ["id"], ["exported_at", "received_at", "snapshot_id"]
    )
    return (
        deal_groups.window(snapshots, first_later_arrival=following_min("received_at"))
        .select(
            "*",
            *named_columns(
                export_date="date(exported_at)",
                delay=seconds_between("exported_at", "received_at"),
            ),
        )
        .groupBy("export_date")
        .agg(
            *named_columns(
                n_rows="sum(n_copies)",
                n_snapshots="count(*)",
                mean_delay="avg(delay)",
                max_delay="max(delay)",
                n_late=f"count_if(delay > {LATE_AFTER_SECONDS})",
                n_overtaken="count_if(first_later_arrival < received_at)",
            )
        )
    )
