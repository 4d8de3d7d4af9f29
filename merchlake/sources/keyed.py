"""A merge-on-read table with one row per key, which accepts small batches without a rewrite for each one."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from merchlake.operators.picks import last_per_key
from merchlake.sources import files
from merchlake.sources.output import Output, key_bucket

# Pending changes are merged once they reach this fraction of the base table's size, or this many batches.
MERGE_THRESHOLD_RATIO = 0.25
MAX_WAITING_BATCHES = 200


@dataclass(frozen=True)
class KeyedTable:
    """A table that keeps the latest row per ``key`` (single or composite), as ordered by the ``newest_by`` columns.

    The table is partitioned by ``partition_by``, which must be immutable per key, or else by a hash bucket of the
    first key column. Even a small batch has keys across all partitions, so merging it would rewrite the whole table.
    Batches are therefore staged separately, still visible to `read`, until enough accumulate to justify a rewrite.
    The latest row is selected whether it is staged or merged, so every step is safe to retry after a failure.
    """

    output: Output
    name: str
    schema: StructType
    key: str | Sequence[str]
    newest_by: Sequence[str]
    partition_by: str | None = None

    def upsert(self, rows: DataFrame) -> None:
        """Deduplicate and stage a batch, then merge all pending batches if they reach the size threshold."""
        self.put_aside(self._newest(rows))
        if self._waiting_note()["bytes"] >= MERGE_THRESHOLD_RATIO * self._size(
            self.name
        ):
            self.merge()

    def put_aside(self, rows: DataFrame) -> None:
        """Stage a batch in a single write, for callers that will `merge` after their last batch."""
        self._finish_merge()
        pending_state = self._waiting_note()
        batch_name = self._batch(pending_state["batches"])
        batch_count = pending_state["batches"] + 1
        self.output.write(batch_name, rows)
        self.output.remember(
            self._note,
            {
                "batches": batch_count,
                "bytes": pending_state["bytes"] + self._size(batch_name),
            },
        )
        if batch_count >= MAX_WAITING_BATCHES:
            self.merge()

    def merge(self) -> None:
        """Merge all pending batches into the affected partitions, making them visible to any Parquet reader."""
        if self._waiting_note()["batches"]:
            pending_df = self._waiting()
            if not self.partition_by:
                pending_df = pending_df.withColumn("bucket", key_bucket(self._key[0]))
            self.output.upsert(
                self.name,
                pending_df,
                self._key,
                self.newest_by,
                self.partition_by or "bucket",
            )
            self.output.remember(self._note, None)

    def read(self) -> DataFrame:
        """Return the latest row for each key, including pending changes."""
        stored_df = self.output.read(self.name, self.schema)
        if not self._waiting_note()["batches"]:
            return stored_df
        pending_df = self._waiting()
        pending_keys_df = pending_df.select(*self._key)
        upserted_df = self._newest(
            pending_df.unionByName(stored_df.join(pending_keys_df, self._key, "semi"))
        )
        return upserted_df.unionByName(
            stored_df.join(pending_keys_df, self._key, "anti")
        )

    @property
    def _key(self) -> list[str]:
        return [self.key] if isinstance(self.key, str) else list(self.key)

    @property
    def _note(self) -> str:
        return f"{self.name}_waiting"

    def _finish_merge(self) -> None:
        stored_schema = (
            self.schema
            if self.partition_by
            else StructType([*self.schema]).add("bucket", "long")
        )
        self.output.finish_merge(
            self.name, stored_schema, self.partition_by or "bucket"
        )

    def _batch(self, number: int) -> str:
        return f"_changes/{self.name}/{number}"

    def _waiting_note(self) -> dict[str, int]:
        return self.output.recall(self._note) or {"batches": 0, "bytes": 0}

    def _waiting(self) -> DataFrame:
        paths = (
            self.output.path(self._batch(number))
            for number in range(self._waiting_note()["batches"])
        )
        return self.output.spark.read.schema(self.schema).parquet(*paths)

    def _newest(self, rows: DataFrame) -> DataFrame:
        return last_per_key(rows, self._key, self.newest_by)

    def _size(self, name: str) -> int:
        return files.get_size_in_bytes(self.output.spark, self.output.path(name))
