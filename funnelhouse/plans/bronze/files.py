"""Parse downloaded export files, detect schema drift in their headers, and diff consecutive exports."""

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.functions.expressions import literal, literals, named_columns
from funnelhouse.functions.parsing import amount, integer
from funnelhouse.functions.text import standardised
from funnelhouse.layouts import CLOSER, LEADS
from funnelhouse.operators.groups import SplitGroups
from funnelhouse.sources.downloads import (
    IS_CSV,
    IS_READABLE,
    read_valid_records,
    read_records,
    readable_files,
    with_header,
)
from funnelhouse.sources.storage import materialize, output_folder, write_parquet
from funnelhouse.sources.tables import read_table, repartition_small_scan

SCANNED_COLUMNS = (
    "id",
    "created_at",
    "name",
    "email",
    "ddi",
    "phone",
    "status",
    "stage",
    "origin",
    "value",
    "deal_notes",
)
# Header columns used as join keys between the fact table and its dimensions.
JOIN_KEY_COLUMNS = ("name", "email", "user_email", "user_name", "origin", "stage")


def csv_export_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse every downloaded CSV file into records, and quarantine malformed records and unreadable files."""
    output_dir = output_folder(spark, out_dir)
    files = read_table(spark, data_dir, "export_files")
    records = write_parquet(
        read_records(
            readable_files(repartition_small_scan(files, "file_id")),
            SCANNED_COLUMNS,
            keep=["file_id"],
        ),
        f"{output_dir}/records",
    )
    bad_records = records.filter("is_bad").selectExpr(
        "file_id", "record_no", "'bad_record' AS problem", "bad_record AS text"
    )
    unreadable_files = (
        with_header(files.filter(IS_CSV))
        .filter(f"NOT {IS_READABLE}")
        .selectExpr(
            "file_id",
            "NULL AS record_no",
            "'unreadable_file' AS problem",
            "content AS text",
        )
    )
    write_parquet(bad_records.unionByName(unreadable_files), f"{output_dir}/quarantine")
    return records.drop("bad_record")


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's header with its source's layout and report missing, unmapped and colliding column names."""
    files = read_table(spark, data_dir, "export_files")
    sources = read_table(spark, data_dir, "export_sources").select(
        "source_id", "layout"
    )
    headers = readable_files(files).select("file_id", "source_id", "header")
    is_closer = f"layout = {literal(CLOSER.name)}"
    drift_expr = """map(
        'missing', array_except(expected, header),
        'unmapped', array_except(header, expected),
        'collision', filter(array_distinct(header), _name -> array_contains(repeated, lower(_name)))
    )"""
    return (
        SplitGroups.fit(files, ["source_id"], ["file_id"])
        .join(headers, sources, "inner")
        .select(
            "*",
            *named_columns(
                expected=f"if({is_closer}, array({literals(CLOSER.columns)}), array({literals(LEADS.columns)}))",
                lowered="sort_array(transform(header, _name -> lower(_name)))",
            ),
        )
        .selectExpr(
            "*",
            "filter(lowered, (_name, _no) -> _name = get(lowered, _no + 1)) AS repeated",
        )
        .selectExpr(
            "file_id", "source_id", f"explode({drift_expr}) AS (problem, names)"
        )
        .selectExpr("file_id", "source_id", "explode(names) AS column_name", "problem")
        .selectExpr(
            "*", f"column_name IN ({literals(JOIN_KEY_COLUMNS)}) AS is_join_key"
        )
    )


def export_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deals added, removed, or changed in status, stage or value between each source's two latest exports."""
    files = read_table(spark, data_dir, "export_files")
    # Spark applies the top-two limit per task before the shuffle, so a source with many files does not cause skew.
    latest_two_files = materialize(
        readable_files(files)
        .selectExpr(
            "source_id",
            "file_id",
            "row_number() OVER (PARTITION BY source_id ORDER BY modified_at DESC, file_id DESC) AS age",
        )
        .filter("age <= 2")
        .selectExpr(
            "file_id",
            "age = 1 AS is_new",
            "count(*) OVER (PARTITION BY source_id) AS n_files",
        )
        .filter("n_files = 2")
    )
    files_to_compare = with_header(
        repartition_small_scan(files, "file_id").join(latest_two_files, "file_id")
    )
    state_expr = f"struct({standardised('status')} AS status, {standardised('stage')} AS stage, {amount('value')} AS value)"
    return (
        read_valid_records(
            files_to_compare,
            ["id", "status", "stage", "value"],
            keep=["source_id", "is_new"],
        )
        .select(
            "source_id",
            "is_new",
            "record_no",
            *named_columns(id=integer("id"), state=state_expr),
        )
        .filter("id IS NOT NULL")
        .groupBy("source_id", "id")
        .agg(
            *named_columns(
                old="max_by(state, record_no) FILTER (WHERE NOT is_new)",
                new="max_by(state, record_no) FILTER (WHERE is_new)",
            )
        )
        .filter("NOT old <=> new")
        .selectExpr(
            "source_id",
            "id",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
            *(
                f"{version}.{field} AS {version}_{field}"
                for field in ("status", "stage", "value")
                for version in ("old", "new")
            ),
        )
    )
