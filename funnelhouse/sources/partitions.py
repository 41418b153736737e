"""Read and write Parquet tables with a very large number of small partitions, such as one per source.

Spark's writer commits partitions sequentially on the driver. Here each task commits its own partitions.
Spark's reader takes far longer to open a small file than to read it, so these files are also decoded with PyArrow.
"""

import uuid
from collections.abc import Iterator
from itertools import groupby, pairwise
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from funnelhouse.functions.expressions import literal
from funnelhouse.sources.storage import (
    REPLACE_OPTIONS,
    REPLACE_PARTITIONS_OPTIONS,
    many_small_files,
    materialize,
    materialize_with_count,
    qualified_uri,
    scratch_scope,
    write_text_file,
    write_parquet,
)
from funnelhouse.sources.whole_files import make_filesystem_factory

_FILE_NAME = "rows.parquet"
# File systems that PyArrow can open with Spark's configuration. All others fall back to Spark's writer.
TASK_SCHEMES = ("file", "s3a")
_CHUNK_BYTES = 2**22


def write_partitioned(rows: DataFrame, key: str, order: str, path: str) -> None:
    """Overwrite the whole table at ``path`` using :func:`replace_partitions`, then write the ``_SUCCESS`` marker."""
    no_marker_options = REPLACE_OPTIONS | {
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
    }
    rows.limit(0).write.options(**no_marker_options).parquet(
        path, mode="overwrite", partitionBy=key
    )
    replace_partitions(rows, rows.select(key).limit(0), order, path)
    write_text_file(rows.sparkSession, f"{path}/_SUCCESS", "")


@scratch_scope()
def replace_partitions(
    rows: DataFrame, emptied: DataFrame, order: str, path: str
) -> None:
    """Overwrite the partitions ``<path>/<key>=<n>`` present in ``rows``, and truncate those listed in ``emptied``.

    The partition key is the only column of ``emptied`` and must be a non-null integer. Each partition is sorted by
    ``order`` and written by a single task, which moves the file into place once it is complete. Readers therefore
    never see a partial file, and task retries are idempotent.
    """
    (key,) = emptied.columns
    uri = qualified_uri(rows.sparkSession, path)
    if urlsplit(uri).scheme in TASK_SCHEMES:
        skipped_keys, n_skipped = materialize_with_count(
            _write_from_tasks(rows, emptied, order, uri)
        )
        rows, emptied = (
            df.join(skipped_keys, key, "left_semi") if n_skipped else df.limit(0)
            for df in (rows, emptied)
        )
    for (partition_value,) in emptied.collect():
        write_parquet(rows.drop(key).limit(0), f"{path}/{key}={partition_value}")
    rows.write.options(**REPLACE_PARTITIONS_OPTIONS).parquet(
        path, mode="overwrite", partitionBy=key
    )


def copy_partitions(
    spark: SparkSession, path: str, key: str, data_schema: StructType
) -> DataFrame:
    """Copy ``key`` and the ``data_schema`` columns from all partitions into one scratch table.

    Each file is read once, in full. Columns missing from a file are null and are listed in ``absent_columns``.
    """
    schema = StructType(
        [
            *data_schema,
            *StructType.fromDDL(f"{key} BIGINT, absent_columns ARRAY<STRING>"),
        ]
    )
    names = data_schema.names
    arrow_schema = to_arrow_schema(schema)

    def decode_file(partition_value: int, content: pa.Buffer) -> pa.Table:
        file = pq.ParquetFile(pa.BufferReader(content))
        if not file.metadata.num_rows:
            return arrow_schema.empty_table()
        file_columns = {name.lower(): name for name in file.schema_arrow.names}
        column_mapping = {
            name: file_columns[name.lower()]
            for name in names
            if name.lower() in file_columns
        }
        rows = file.read(list(column_mapping.values()), use_threads=False)
        n_rows = file.metadata.num_rows
        absent = pa.scalar(
            [name for name in names if name not in column_mapping],
            pa.list_(pa.string()),
        )
        arrays = (
            rows[column_mapping[name]] if name in column_mapping else pa.nulls(n_rows)
            for name in names
        )
        return pa.Table.from_arrays(
            [*arrays, pa.repeat(partition_value, n_rows), pa.repeat(absent, n_rows)],
            schema=arrow_schema,
        )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffered_tables, n_bytes = [], 0
            for file_no, (partition_value, content) in enumerate(
                zip(batch[key].to_pylist(), batch["content"], strict=True), 1
            ):
                buffered_tables.append(
                    decode_file(partition_value, content.as_buffer())
                )
                n_bytes += content.as_buffer().size
                if n_bytes >= _CHUNK_BYTES or file_no == len(batch):
                    yield from pa.concat_tables(
                        buffered_tables
                    ).combine_chunks().to_batches()
                    buffered_tables, n_bytes = [], 0

    key_expr = f"try_cast(regexp_extract(path, {literal(rf'/{key}=(-?[0-9]+)/[^/]+$')}, 1) AS BIGINT) AS {key}"
    with many_small_files(spark):
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(path)
        )
        return materialize(
            files.selectExpr(key_expr, "content")
            .where(f"{key} IS NOT NULL")
            .mapInArrow(decode_batches, schema)
        )


def _write_from_tasks(
    rows: DataFrame, emptied: DataFrame, order: str, uri: str
) -> DataFrame:
    """Write partitions when evaluated, returning the keys skipped because their folders hold another writer's files."""
    (key,) = emptied.columns
    open_filesystem = make_filesystem_factory(rows.sparkSession, uri)

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            values = batch.drop_columns([key, "_is_row"])
            for start, end in pairwise(
                [*np.unique(keys, return_index=True)[1], len(keys)]
            ):
                yield keys[start], values.slice(
                    start, batch["_is_row"][start:end].true_count
                )

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = open_filesystem()
        skipped_keys = []
        for partition_value, chunks in groupby(
            split_by_key(batches), lambda pair: pair[0]
        ):
            folder = f"{root}/{key}={partition_value}"
            file_system.create_dir(folder)
            other_files = {
                file.base_name
                for file in file_system.get_file_info(FileSelector(folder))
            } - {_FILE_NAME}
            if any(not name.startswith((".", "_")) for name in other_files):
                skipped_keys.append(partition_value)
                continue
            temp_path, (_, first_chunk) = f"{folder}/.{uuid.uuid4().hex}", next(chunks)
            with pq.ParquetWriter(
                temp_path,
                first_chunk.schema,
                file_system,
                store_schema=False,
                write_statistics=False,
            ) as writer:
                writer.write_batch(first_chunk)
                for _, chunk in chunks:
                    writer.write_batch(chunk)
            file_system.move(temp_path, f"{folder}/{_FILE_NAME}")
        yield pa.record_batch({key: pa.array(skipped_keys, pa.int64())})

    return (
        rows.selectExpr("*", "true AS _is_row")
        .unionByName(
            emptied.selectExpr("*", "false AS _is_row"), allowMissingColumns=True
        )
        .repartition(
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), key
        )
        .sortWithinPartitions(key, "_is_row", order, ascending=[True, False, True])
        .mapInArrow(write_batches, f"{key} BIGINT")
    )
