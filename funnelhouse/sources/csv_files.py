"""Read and write folders of CSV files with a common header, so that all values round-trip losslessly."""

import uuid
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby, pairwise
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, expr, lit, to_csv
from pyspark.sql.types import LongType, StringType, StructField, StructType

from funnelhouse.functions.expressions import identifier, literal, named_columns
from funnelhouse.sources.partitions import TASK_SCHEMES
from funnelhouse.sources.storage import (
    REPLACE_OPTIONS,
    REPLACE_PARTITIONS_OPTIONS,
    materialize_with_count,
    qualified_uri,
    scratch_scope,
)
from funnelhouse.sources.whole_files import make_filesystem_factory

# RFC 4180 quoting with LF line endings. Spark's defaults would escape with backslashes and trim values.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multiline CSV files are not splittable, so keep each file small enough for a single task to read.
_RECORDS_PER_FILE = 250_000
_FILE_NAME = "rows.csv"


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite the CSV folder at ``path``. Nulls are written as empty fields, and empty strings as ``""``."""
    writer = rows.write.options(
        **_CSV_OPTIONS, **REPLACE_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE
    )
    writer.save(path, format="csv", mode="overwrite")


@scratch_scope()
def replace_csv_partitions(
    rows: DataFrame, partitions: DataFrame, order: str, path: str
) -> None:
    """Overwrite only the ``<path>/<column>=<value>`` partitions listed in the single-column ``partitions`` DataFrame.

    Empty partitions get a header-only file. ``order`` gives the row number within each partition, and large
    partitions are split across tasks. For small files, the open and commit overhead of Spark's writer far exceeds
    the write time, so tasks write small partitions directly where possible.
    """
    (key,) = partitions.columns
    uri = qualified_uri(rows.sparkSession, path)
    if urlsplit(uri).scheme in TASK_SCHEMES and rows.schema[key].dataType == LongType():
        skipped_keys, n_skipped = materialize_with_count(
            _write_small_partitions(rows, partitions, order, uri)
        )
        join_condition = expr(f"{key} <=> _left")
        rows, partitions = (
            (
                df.join(skipped_keys, join_condition, "left_semi")
                if n_skipped
                else df.limit(0)
            )
            for df in (rows, partitions)
        )
    fields = [column for column in rows.columns if column != key]
    n_tasks = rows.sparkSession.sparkContext.defaultParallelism
    task_expr = (
        f"int(pmod(hash({key}) + _order DIV {_RECORDS_PER_FILE}, {n_tasks})) AS _task"
    )
    string_exprs = (
        f"string({identifier(field)}) AS {identifier(field)}" for field in fields
    )
    records = rows.selectExpr(key, f"{order} AS _order", task_expr, *string_exprs)
    files = records.select(key, "_task").union(
        partitions.selectExpr(key, "0 AS _order", task_expr).drop("_order")
    )
    # Spark writes no file for an empty partition, so emit each file's header as a data row that sorts first.
    headers = files.distinct().selectExpr(key, "NULL", "_task", *map(literal, fields))
    lines = (
        records.union(headers)
        .repartitionById(n_tasks, "_task")
        .sortWithinPartitions(key, "_order")
    )
    writer = lines.drop("_order", "_task").write.options(
        **_CSV_OPTIONS | {"header": "false"}, **REPLACE_PARTITIONS_OPTIONS
    )
    writer.save(path, format="csv", mode="overwrite", partitionBy=key)


def _write_small_partitions(
    rows: DataFrame, partitions: DataFrame, order: str, uri: str
) -> DataFrame:
    """Write one file per partition when the result is evaluated, using a temporary file renamed on completion.

    Returns the skipped partition keys in ``_left``: null keys, and partitions that need multiple files or contain
    another writer's files.
    """
    (key,) = partitions.columns
    open_filesystem = make_filesystem_factory(rows.sparkSession, uri)

    def write_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_filesystem()
        skipped_keys = []
        for value, lines in groupby(
            (line for batch in batches for line in batch.to_pylist()),
            lambda line: line[key],
        ):
            folder, header = f"{root}/{key}={value}", next(lines)
            file_names = {
                file.base_name
                for file in fs.get_file_info(FileSelector(folder, allow_not_found=True))
            }
            if not header["_fits"] or any(
                not name.startswith((".", "_")) for name in file_names - {_FILE_NAME}
            ):
                skipped_keys.append(value)
                continue
            temp_path = f"{folder}/.{uuid.uuid4().hex}"
            fs.create_dir(folder)
            with fs.open_output_stream(temp_path, buffer_size=2**16) as file:
                file.write(header["_text"])
                # A row containing only a single null produces no line, matching Spark's writer.
                file.writelines(line["_text"] or b"" for line in lines)
            fs.move(temp_path, f"{folder}/{_FILE_NAME}")
        yield pa.record_batch({"_left": pa.array(skipped_keys, pa.int64())})

    def to_csv_line(exprs: Iterable[str]) -> Column:
        record = to_csv(expr(f"struct({', '.join(exprs)})"), _CSV_OPTIONS)
        return (
            concat(record, lit(_CSV_OPTIONS["lineSep"])).cast("binary").alias("_text")
        )

    fields = [column for column in rows.columns if column != key]
    records = rows.select(
        key,
        *named_columns(
            _order=order,
            _fits=f"{key} IS NOT NULL AND ({order} < {_RECORDS_PER_FILE}) IS TRUE",
        ),
        to_csv_line(f"string({identifier(field)})" for field in fields),
    )
    headers = (
        records.select(key, "_fits")
        .union(partitions.selectExpr(key, f"{key} IS NOT NULL"))
        .groupBy(key)
        .agg(
            *named_columns(_order="NULL", _fits="bool_and(_fits)"),
            to_csv_line(map(literal, fields)),
        )
    )
    lines = (
        records.filter("_fits")
        .union(headers)
        .repartition(key)
        .sortWithinPartitions(key, "_order")
    )
    return lines.drop("_order").mapInArrow(write_partitions, "_left BIGINT")


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a folder written by :func:`write_csv`. Fails if a header or record doesn't match the schema."""
    reader = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        # The default would drop NUL characters in quoted fields.
        charToEscapeQuoteEscaping='"',
        # Use a sentinel that never occurs in the data, so only empty fields are null and "" stays an empty string.
        nullValue=uuid.uuid4().hex,
    )
    return reader.csv(path, schema)


def read_numbered_csv(
    spark: SparkSession, path: str, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Read an external CSV file, or part files with a common header, as string columns with a leading ``row_no``.

    ``row_no`` starts at 1 and increases by file name, then record order, with gaps between files. ``column_mapping``
    renames header fields, which Spark would otherwise suffix with an index if they differ only in case.
    """
    # With a CRLF line separator, Spark would also rewrite CRLF inside quotes, so use LF and strip trailing CRs later.
    options = {
        "multiLine": True,
        "lineSep": "\n",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
    }
    header = [
        (name or "").strip('\ufeff"\r')
        for name in spark.read.csv(path, **options).first()
    ]
    schema = StructType(
        [StructField(column_mapping.get(name, name), StringType()) for name in header]
    )
    records = spark.read.csv(path, schema, header=True, **options)
    columns = [*map(identifier, records.columns), "NULL"]
    value_exprs = [
        rf"if(endswith({field}, '\r') AND {next_field} IS NULL, left({field}, length({field}) - 1), {field}) AS {field}"
        for field, next_field in pairwise(columns)
    ]

    file_names = sorted(uri.rpartition("/")[2] for uri in records.inputFiles())
    file_index = spark.createDataFrame(
        pa.table({"_file": file_names, "_part": range(len(file_names))})
    )
    # The low 33 bits of the id are the row index within a task, and each task reads whole files in record order.
    return (
        records.filter(rf"NOT ({columns[0]} <=> '\r' AND {columns[1]} IS NULL)")
        .selectExpr(
            "*", "_metadata.file_name AS _file", "monotonically_increasing_id() AS _id"
        )
        .join(file_index, "_file", "left")
        .selectExpr(f"_part * {2**33} + _id % {2**33} + 1 AS row_no", *value_exprs)
    )
