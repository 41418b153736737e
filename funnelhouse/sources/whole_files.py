"""A sink for whole files. Spark can read files as rows, but its text writer adds newlines and generates file names."""

import posixpath
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, S3FileSystem
from pyspark.sql import DataFrame, SparkSession

from funnelhouse.sources.storage import hadoop_setting, qualified_uri

# Maps Hadoop s3a settings to the equivalent PyArrow options.
_S3_OPTIONS = {
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
}


def make_filesystem_factory(
    spark: SparkSession, uri: str
) -> Callable[[], tuple[FileSystem, str]]:
    """Return a factory that tasks call to open a URI's file system, using Spark's endpoint and credentials for s3a."""
    scheme, bucket, path, *_ = urlsplit(uri)
    if scheme != "s3a":
        return lambda: FileSystem.from_uri(uri)
    options = {
        option: hadoop_setting(spark, f"fs.s3a.bucket.{bucket}.{name}")
        or hadoop_setting(spark, f"fs.s3a.{name}")
        for name, option in _S3_OPTIONS.items()
    }
    return lambda: (S3FileSystem(**options), bucket + unquote(path))


def write_whole_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``content`` verbatim as UTF-8 to ``<folder>/<name>``, overwriting any existing file.

    Null content truncates an existing file but does not create a new one. Files are never deleted.

    Tasks write through PyArrow's file systems and move each file into place once it is complete, so readers
    never see a partial file and task retries are idempotent.
    """
    open_filesystem = make_filesystem_factory(
        files.sparkSession, qualified_uri(files.sparkSession, folder)
    )

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = open_filesystem()
        for batch in batches:
            for name, content in zip(
                batch["name"].to_pylist(), batch["content"], strict=True
            ):
                path = posixpath.join(root, name)
                if (
                    not content.is_valid
                    and file_system.get_file_info(path).type == FileType.NotFound
                ):
                    continue
                temp_path = posixpath.join(
                    posixpath.dirname(path), f".{uuid.uuid4().hex}"
                )
                file_system.create_dir(posixpath.dirname(path))
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer() if content.is_valid else b"")
                file_system.move(temp_path, path)
            yield batch.select(["name"])

    files.select("name", "content").mapInArrow(
        write_batches, "name STRING"
    ).write.format("noop").mode("append").save()
