"""Parse downloaded export files (one row per file) into records, using each file's own header."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.functions import csv_text
from funnelhouse.functions.expressions import (
    identifier,
    literal,
    literals,
    named_columns,
)
from funnelhouse.functions.text import without_markers
from funnelhouse.operators.picking import get_latest_records

# Order files by modification time, breaking ties by id.
FILE_ORDER = ("modified_at", "file_id")
# Excludes partial downloads, which have suffixes such as .csv.tmp.
IS_CSV = "endswith(file_name, '.csv')"
# Sign-in pages, empty files and null content have no id column. Requires the header column added by with_header.
IS_READABLE = "coalesce(array_contains(header, 'id'), false)"


def read_download_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in ``<folder>/source_id=<n>/`` into the ``export_files`` schema."""
    source_id = f"regexp_extract(path, {literal(r'/source_id=(-?[0-9]+)/[^/]+$')}, 1)"
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return files.select(
        *named_columns(
            file_id="xxhash64(path, modificationTime)",
            source_id=f"try_cast({source_id} AS BIGINT)",
            file_name="substring_index(path, '/', -1)",
            modified_at="timestampadd(MILLISECOND, unix_millis(modificationTime), TIMESTAMP_NTZ '1970-01-01')",
            content="make_valid_utf8(CAST(content AS STRING))",
        )
    ).filter("source_id IS NOT NULL")


def current_file_ids(files: DataFrame) -> DataFrame:
    """Return ``source_id`` and ``file_id`` of each source's latest CSV file, without reading file content."""
    file_metadata = files.filter(IS_CSV).select("source_id", *FILE_ORDER)
    return get_latest_records(file_metadata, ["source_id"], FILE_ORDER).drop(
        "modified_at"
    )


def with_header(files: DataFrame) -> DataFrame:
    """Add ``header``, the array of a file's column names."""
    return files.select("*", *named_columns(header=csv_text.header("content")))


def readable_files(files: DataFrame) -> DataFrame:
    """Return the CSV files that contain an export, with a ``header`` column added."""
    return with_header(files.filter(IS_CSV)).filter(IS_READABLE)


def with_record_counts(files: DataFrame) -> DataFrame:
    """Add ``n_records`` (well-formed) and ``n_bad`` to files with a ``header``; both are null for unreadable files."""
    # A well-formed record has exactly one field from the last header column on, so earlier fields need not be split.
    record_tails = f"transform({csv_text.split_records('content')}, _whole -> {csv_text.record_from_field('_whole', 'size(header)')})"
    malformed_flags = f"transform({_split_fields(record_tails)}, _fields -> {csv_text.is_malformed('_fields', '1')})"
    flagged_files = files.select(
        "*", *named_columns(_verdicts=f"if({IS_READABLE}, {malformed_flags}, NULL)")
    )
    return flagged_files.select(
        *files.columns,
        *named_columns(
            n_records="CAST(array_size(filter(_verdicts, (_bad, _no) -> _no > 0 AND NOT _bad)) AS BIGINT)",
            n_bad="CAST(array_size(filter(_verdicts, (_bad, _no) -> _no > 0 AND _bad)) AS BIGINT)",
        ),
    )


def read_records(
    files: DataFrame,
    columns: Mapping[str, str] | Sequence[str],
    keep: Sequence[str],
    with_unmapped: bool = False,
) -> DataFrame:
    """Explode readable files into one row per record, without a shuffle.

    ``columns`` are the header names to extract, or a mapping from output name to header name. Null markers, missing
    columns and a missing last field are all read as null. For duplicate header names, the first occurrence is used.
    Each row also has the file columns in ``keep``, ``record_no`` (1-based), ``is_bad`` and, for malformed records,
    the raw text in ``bad_record``. All values of a malformed record are null. ``with_unmapped`` adds the file's
    remaining columns as the map ``unmapped``.
    """
    columns = (
        columns if isinstance(columns, Mapping) else {name: name for name in columns}
    )
    mapped_names = f"array({literals(columns.values())})"
    unmapped_names = (
        f"array_except(header, {mapped_names})"
        if with_unmapped
        else "CAST(array() AS ARRAY<STRING>)"
    )
    unmapped_expr = f"map_from_arrays(_others, slice(_values, {len(columns) + 1}, size(_others))) AS unmapped"
    positions = f"transform(concat({mapped_names}, {unmapped_names}), _name -> int(array_position(header, _name)) - 1)"
    selected_fields = "transform(_positions, _position -> get(_fields, _position))"
    unquoted_fields = (
        f"transform({selected_fields}, _field -> {csv_text.unquote_field('_field')})"
    )
    return (
        files.select(
            *keep,
            "content",
            *named_columns(
                _positions=positions, _width="size(header)", _others=unmapped_names
            ),
        )
        .selectExpr(
            "* EXCEPT (content)",
            f"posexplode({_split_fields(csv_text.split_records('content'))}) AS (record_no, _fields)",
        )
        .filter("record_no > 0")
        .select("*", *named_columns(is_bad=csv_text.is_malformed("_fields", "_width")))
        .select(
            "*",
            *named_columns(
                _values=f"if(is_bad, NULL, transform({unquoted_fields}, _text -> {without_markers('_text')}))"
            ),
        )
        .selectExpr(
            *keep,
            "CAST(record_no AS BIGINT) AS record_no",
            "is_bad",
            *(
                f"_values[{index}] AS {identifier(name)}"
                for index, name in enumerate(columns)
            ),
            *([unmapped_expr] if with_unmapped else []),
            "if(is_bad, array_join(_fields, ','), NULL) AS bad_record",
        )
    )


def read_valid_records(
    files: DataFrame,
    columns: Mapping[str, str] | Sequence[str],
    keep: Sequence[str],
    with_unmapped: bool = False,
) -> DataFrame:
    """Return only the well-formed records from :func:`read_records`."""
    return (
        read_records(files, columns, keep, with_unmapped)
        .filter("NOT is_bad")
        .drop("is_bad", "bad_record")
    )


def _split_fields(records: str) -> str:
    return f"transform({records}, _record -> {csv_text.split_fields('_record')})"
