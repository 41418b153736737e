"""Parquet tables written in numbered batches, for incremental loads and ``foreachBatch`` sinks.

Each batch is one folder, ``<path>/batch=<n>``, and is committed only once its write completes. A job that derives
batch *n* from the snapshot ``before=n`` is therefore idempotent: after an interruption at any point, a rerun
overwrites its own folder with the same rows. A table supports only one writer at a time.

Both table types compact automatically, and a batch resolves folders by batch id instead of listing them, so the
cost of a batch doesn't grow with the number of previous batches.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType, LongType, StructType, TimestampNTZType

from funnelhouse.operators.picking import get_latest_records
from funnelhouse.sources.storage import (
    list_complete_subfolders,
    is_complete,
    read_text_file,
    write_text_file,
    write_parquet,
)

_BATCH_PREFIX = "batch="
# Holds the maximum of each id and time column in a compacted folder. Written last, so it is also the commit marker.
_MAX_VALUES_FILE = "_maxima.json"


class LowerBound(NamedTuple):
    """An inclusive lower bound on an id or time column. Times are ISO strings, and None matches no rows."""

    column: str
    value: int | str | None

    @classmethod
    def least_of(cls, df: DataFrame, column: str) -> Self:
        """Create a bound from the minimum value of ``column`` in ``df``."""
        return cls(column, df.selectExpr(_min_max_expr(df, "min", column)).first()[0])


def _min_max_expr(df: DataFrame, agg_func: str, column: str) -> str:
    is_long = df.schema[column].dataType == LongType()
    return (
        f"CAST({agg_func}({column}) AS {'BIGINT' if is_long else 'STRING'}) AS {column}"
    )


class AppendTable:
    """An append-only table with batch ids starting at 0.

    Every ``fan_in`` batches are compacted into one folder under ``_merged``, and every ``fan_in`` compacted folders
    are compacted again, recursively. Compacted rows are sorted by ``cluster_by``, which defaults to the first column.
    After compaction, the original batch folders are read only by :meth:`read_batches`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        cluster_by: str | None = None,
        fan_in: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._cluster_by = cluster_by or self.schema.names[0]
        self._fan_in = fan_in

    def next_batch_id(self) -> int:
        """Return the id following the last committed batch. Requires a directory listing."""
        names = list_complete_subfolders(self.spark, self.path)
        return (
            max((int(name.removeprefix(_BATCH_PREFIX)) for name in names), default=-1)
            + 1
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return is_complete(self.spark, self._folder(batch_id))

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch using the table schema, compact if due, and return the written rows."""
        written = self.write_batch(df, batch_id)
        # Compact only earlier batches, since this one may still be replayed.
        size = self._fan_in
        while batch_id > 0 and batch_id % size == 0:
            self._merge(batch_id - size, batch_id)
            size *= self._fan_in
        return written

    def write_batch(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch like :meth:`append` but without compaction, for tables read only by :meth:`read_batches`."""
        typed = df.selectExpr(
            *(
                f"CAST({c.name} AS {c.dataType.simpleString()}) AS {c.name}"
                for c in self.schema
            )
        )
        return write_parquet(typed, self._folder(batch_id))

    def unseen(
        self,
        df: DataFrame,
        batch_id: int,
        key: Sequence[str],
        bounded_by: DataFrame | None = None,
    ) -> DataFrame:
        """Deduplicate ``df`` on ``key`` (must be non-null) and drop keys already stored before ``batch_id``.

        Put a column that increases over time first in the key. The lookup then skips stored rows below that column's
        minimum in ``df``, or in ``bounded_by``, an upstream DataFrame that is cheaper to evaluate.
        """
        deduplicated = df.dropDuplicates(list(key))
        if batch_id == 0:
            return deduplicated
        existing = self.read(
            batch_id,
            LowerBound.least_of(df if bounded_by is None else bounded_by, key[0]),
        )
        return deduplicated.join(existing, list(key), "left_anti")

    def read_through(self, batch_id: int, since: LowerBound | None = None) -> DataFrame:
        """Read a batch's rows, flagged ``is_new``, along with earlier rows that satisfy the ``since`` bound."""
        new_rows = self.read_batches([batch_id]).selectExpr("*", "true AS is_new")
        return new_rows.unionByName(
            self.read(batch_id, since).selectExpr("*", "false AS is_new")
        )

    def read(
        self, before: int | None = None, since: LowerBound | None = None
    ) -> DataFrame:
        """Read all rows, or only batches with an id less than ``before``.

        ``since`` prunes compacted folders using their stored maximums, and skips data in the remaining folders using
        Parquet statistics.
        """
        folders = dict(
            self._covering(0, self.next_batch_id() if before is None else before)
        )
        if since is None:
            return self._scan(list(folders))
        column, min_value = since
        if min_value is None:
            return self._scan([])
        candidates = [
            folder
            for folder, maxima in folders.items()
            if maxima.get(column, min_value) >= min_value
        ]
        return self._scan(candidates).filter(
            col(column) >= lit(min_value).cast(self.schema[column].dataType)
        )

    def greatest(self, column: str, before: int) -> int | str | None:
        """Return the maximum id or time in batches below ``before``, using stored statistics for compacted folders."""
        folders = dict(self._covering(0, before))
        without_stats = self._scan(
            [folder for folder, maxima in folders.items() if column not in maxima]
        )
        candidates = [
            without_stats.selectExpr(
                _min_max_expr(without_stats, "max", column)
            ).first()[0]
        ]
        candidates += [maxima.get(column) for maxima in folders.values()]
        return max((value for value in candidates if value is not None), default=None)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the rows of the given batches."""
        return self._scan([self._folder(batch_id) for batch_id in batch_ids])

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            null_columns = ", ".join(
                f"CAST(NULL AS {c.dataType.simpleString()}) AS {c.name}"
                for c in self.schema
            )
            return self.spark.sql(f"SELECT {null_columns} LIMIT 0")
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _covering(self, start: int, stop: int) -> Iterator[tuple[str, dict]]:
        """Yield the fewest committed folders covering batches ``[start, stop)``, each with its column maximums."""
        while start < stop:
            size = 1
            while (
                start % (size * self._fan_in) == 0
                and start + size * self._fan_in <= stop
            ):
                size *= self._fan_in
            while size > 1 and not (
                maxima_json := read_text_file(
                    self.spark,
                    f"{self._merged(start, start + size)}/{_MAX_VALUES_FILE}",
                )
            ):
                size //= self._fan_in
            if size > 1:
                yield self._merged(start, start + size), json.loads(maxima_json)
            elif self.has_batch(start):
                yield self._folder(start), {}
            start += size

    def _merge(self, start: int, stop: int) -> None:
        folder = self._merged(start, stop)
        inputs = list(dict(self._covering(start, stop)))
        if inputs == [folder]:
            return
        clustered = (
            self._scan(inputs)
            .repartitionByRange(self._cluster_by)
            .sortWithinPartitions(self._cluster_by)
        )
        written = write_parquet(clustered, folder)
        stats_columns = [
            c.name
            for c in self.schema
            if isinstance(c.dataType, LongType | DateType | TimestampNTZType)
        ]
        max_exprs = ", ".join(
            _min_max_expr(written, "max", column) for column in stats_columns
        )
        write_text_file(
            self.spark,
            f"{folder}/{_MAX_VALUES_FILE}",
            written.selectExpr(f"to_json(struct({max_exprs}))").first()[0],
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{_BATCH_PREFIX}{batch_id}"

    def _merged(self, start: int, stop: int) -> str:
        return f"{self.path}/_merged/{start}-{stop - 1}"


class UpsertTable:
    """A merge-on-read table with one row per key. Batches write only changed rows, and the last write per key wins.

    Every ``compact_every``-th batch is a full snapshot, so a read never merges more than that many folders. Older
    folders are no longer read and can be expired by a storage retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        compact_every: int = 32,
    ):
        self.key = list(key)
        self._compact_every = compact_every
        self._changes = AppendTable(
            spark, path, f"{schema}, _batch BIGINT, _deleted BOOLEAN"
        )
        self.columns = self._changes.schema.names[:-2]

    def next_batch_id(self) -> int:
        """Return the id following the last committed batch."""
        return self._changes.next_batch_id()

    def upsert(self, df: DataFrame, batch_id: int, delete_where: str = "false") -> None:
        """Upsert ``df``, which must have at most one row per key. Rows matching ``delete_where`` delete their key."""
        changes = df.selectExpr(
            *self.columns,
            f"{batch_id}L AS _batch",
            f"({delete_where}) IS TRUE AS _deleted",
        )
        if batch_id > 0 and batch_id % self._compact_every == 0:
            existing = self._changes.read_batches(self._live_batches(batch_id))
            changes = get_latest_records(
                existing.unionByName(changes), self.key, ["_batch"]
            ).filter("NOT _deleted")
        self._changes.write_batch(changes, batch_id)

    def read(
        self,
        before: int | None = None,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding batch ``before``.

        ``narrow`` filters to the relevant keys before their versions are merged, so that only those are shuffled.
        ``columns`` must include the key.
        """
        batch_ids = self._live_batches(before)
        changes = self._changes.read_batches(batch_ids).selectExpr(
            *(columns or self.columns), "_batch", "_deleted"
        )
        if narrow and batch_ids:
            changes = narrow(changes)
        if len(batch_ids) > 1:
            changes = get_latest_records(changes, self.key, ["_batch"])
        return changes.filter("NOT _deleted").selectExpr(*(columns or self.columns))

    def _live_batches(self, before: int | None) -> list[int]:
        """Return committed batch ids, newest first, back to and including the latest full snapshot."""
        batch_ids = []
        for batch_id in reversed(
            range(self.next_batch_id() if before is None else before)
        ):
            if self._changes.has_batch(batch_id):
                batch_ids.append(batch_id)
                if batch_id % self._compact_every == 0:
                    break
        return batch_ids
