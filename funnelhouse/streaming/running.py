"""Helpers for replaying stored tables as streams and starting streaming queries."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from funnelhouse.sources.storage import (
    REPLACE_OPTIONS,
    exists,
    file_version,
    is_complete,
    scratch_scope,
)
from funnelhouse.sources.tables import read_table, table_path

# Keyword arguments for DataStreamWriter.trigger. Pass {"processingTime": "1 minute"} for a long-running job.
Trigger = Mapping[str, object]
AVAILABLE_NOW: Trigger = {"availableNow": True}


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    folder: str,
    columns: Sequence[str] = ("*",),
    n_batches: int = 3,
) -> DataFrame:
    """Replay a stored table as a stream of about ``n_batches`` micro-batches, for a backfill.

    A directory is streamed in place, and files added later are picked up on the next start. A single-file table is
    split into smaller files under ``folder``, once per version of that file.
    """
    df = read_table(spark, data_dir, table).select(*columns)
    path = table_path(data_dir, table)
    landing_dir = f"{folder}/landing/{table}"
    if version := file_version(spark, path):
        if not is_complete(spark, f"{landing_dir}/{version}"):
            writer = df.write.options(
                **REPLACE_OPTIONS, maxRecordsPerFile=math.ceil(df.count() / n_batches)
            )
            writer.parquet(f"{landing_dir}/{version}", mode="overwrite")
        df = spark.read.schema(df.schema).parquet(f"{landing_dir}/{version}")
        path = f"{landing_dir}/*"
    elif exists(spark, landing_dir):
        # The file is now a directory. Unlike a directory path, a glob lets the stream finish a batch of landing files.
        path = f"{path}/*"
    files_per_batch = max(1, round(len(df.inputFiles()) / n_batches))
    # By default the file source ignores files that are a week older than the newest one it has seen.
    reader = spark.readStream.schema(df.schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.parquet(path)


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch and checkpoints to ``<folder>/checkpoint``.

    On restart, an unfinished batch is replayed with the same id, so ``process_batch`` must be idempotent.
    """

    def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch, batch_id)

    writer = stream.writeStream.foreachBatch(process_with_cleanup).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    return writer.trigger(**trigger).start()
