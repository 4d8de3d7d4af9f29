"""Read and write a job's output folder of named Parquet tables and small JSON reports."""

import json
import logging
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from operator import itemgetter
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from merchlake.operators.picks import last_per_key
from merchlake.sources import files
from merchlake.sources.database import (
    CATALOG_PREFIX,
    IDENTIFIER_PATTERN,
    BucketSpec,
    Database,
    parse_catalog_location,
)
from merchlake.sources.scratch import make_unique_path, working_folder

log = logging.getLogger(__name__)

# Part of the storage layout: changing this value requires rebuilding existing tables.
NUM_KEY_BUCKETS = 8

# The folder name Spark uses for a null or empty partition value.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def key_bucket(key: str) -> Column:
    """Return a hash bucket column for partitioning an upserted table whose key has no date."""
    return pmod(xxhash64(key), lit(NUM_KEY_BUCKETS))


def parse_partition_value(encoded: str) -> str:
    """Decode the value of a ``<column>=<encoded>`` partition folder, returning '' if it is null or empty."""
    return "" if encoded == HIVE_DEFAULT_PARTITION else unquote(encoded, "latin-1")


class Output:
    """Manage the tables and reports under ``location``, which defaults to a unique path in the shared folder.

    ``catalog:<database>`` stores them in the database's folder, and ``catalog:<database>@<folder>`` in the given folder.
    In both cases, each table is published to the catalog as soon as it is written, so SQL can query it by name.
    Internal tables, whose names start with an underscore, are not published.

    A write only ever overwrites the named table within the folder. Each table supports one writer at a time.
    """

    def __init__(self, spark: SparkSession, location: str | None = None) -> None:
        self.spark, self.database = spark, None
        if location and location.startswith(CATALOG_PREFIX):
            self.database = Database(spark, *parse_catalog_location(location))
            location = self.database.folder
        self.folder = (location or make_unique_path(spark)).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the named table or file."""
        return f"{self.folder}/{name}"

    def is_complete(self, name: str) -> bool:
        """Return whether the table has the ``_SUCCESS`` marker of a completed `write`."""
        return files.exists(self.spark, self.path(f"{name}/_SUCCESS"))

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a table, or an empty DataFrame if it is missing. Partition columns keep their position and type."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if not files.exists(self.spark, self.path(name)):
            return (
                self.spark.range(0)
                .select(lit(None).cast(schema).alias("row"))
                .select("row.*")
            )
        df = self.spark.read.schema(schema).parquet(self.path(name))
        return df if df.columns == schema.names else df.select(*schema.names)

    def published(
        self, name: str, schema: str, partition_by: str | None = None
    ) -> DataFrame:
        """Read a table through the catalog, publishing it if needed. Fall back to `read` if there is no database."""
        if not self._sql_name(name) or not files.exists(self.spark, self.path(name)):
            return self.read(name, schema)
        parsed_schema = StructType.fromDDL(schema)
        self.database.publish(
            self._sql_name(name), self.path(name), parsed_schema, partition_by
        )
        return self.spark.table(self.database.full_name(self._sql_name(name))).select(
            *parsed_schema.names
        )

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return a DataFrame that reads the written files."""
        return self._write(name, _rebalance(df, partition_by), partition_by)

    def write_measured(
        self,
        name: str,
        df: DataFrame,
        metrics: Mapping[str, Column],
        partition_by: str | None = None,
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like `write`, but also return aggregate metrics observed during the write. ``DISTINCT`` is not supported.

        Metrics are collected after the last shuffle, where Spark counts each task once regardless of retries.
        """
        observation = Observation()
        aggregates = (
            metric.alias(metric_name) for metric_name, metric in metrics.items()
        )
        written_df = self._write(
            name,
            _rebalance(df, partition_by).observe(observation, *aggregates),
            partition_by,
        )
        return written_df, observation.get

    def append(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Append rows to a table."""
        with self._publishing(name, df, partition_by):
            _create_writer(_rebalance(df, partition_by), partition_by).mode(
                "append"
            ).parquet(self.path(name))

    def append_new(self, name: str, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Append only rows whose key is not already in the table, making reruns idempotent."""
        if files.exists(self.spark, self.path(name)):
            df = df.join(self.read(name, df.schema), list(key_columns), "anti").select(
                *df.columns
            )
        self.append(name, df)

    def partitions(self, name: str, partition_by: str) -> dict[str, str]:
        """Map each existing partition's value, as a string, to its path, using only the folder names."""
        partition_paths = {}
        for entry in files.list_names(self.spark, self.path(name)):
            column, _, value = entry.partition("=")
            if column == partition_by:
                partition_paths[parse_partition_value(value)] = self.path(
                    f"{name}/{entry}"
                )
        return partition_paths

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: str,
        owned: Collection[str] = (),
        buckets: BucketSpec | None = None,
        in_place: bool = False,
    ) -> None:
        """Dynamically overwrite the partitions present in ``df``, leaving the others unchanged.

        ``owned`` lists the partition values this load is responsible for; those that exist but receive no rows are
        emptied. ``buckets`` requires a catalog database. Set ``in_place`` to skip the shuffle when ``df`` is already
        clustered by ``partition_by`` into evenly sized tasks.
        """

        def save(writer: DataFrameWriter, path: str) -> None:
            if buckets:
                self.database.save_in_buckets(writer, path, buckets)
            else:
                writer.parquet(path)

        with self._publishing(name, df, partition_by, buckets):
            existing = self.partitions(name, partition_by) if owned else {}
            markers = {
                existing[value]: f"{existing[value]}/_outdated"
                for value in existing.keys() & owned
            }
            for marker in markers.values():
                files.write_text(self.spark, marker, "")
            save(
                _create_writer(
                    _rebalance(df, None if in_place else partition_by, buckets),
                    partition_by,
                    "dynamic",
                ),
                self.path(name),
            )
            # Overwriting a partition deletes its marker, so a remaining marker means it received no rows.
            for partition_path, marker in markers.items():
                if files.exists(self.spark, marker):
                    save(_create_writer(df.drop(partition_by).limit(0)), partition_path)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key_columns: Sequence[str],
        order_by: Sequence[str],
        partition_by: str,
    ) -> None:
        """Upsert rows using `merge`, keeping the latest record per key. The operation is idempotent."""

        def keep_latest(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return last_per_key(
                existing_df.unionByName(updates_df), key_columns, order_by
            )

        self.merge(
            name, last_per_key(df, key_columns, order_by), partition_by, keep_latest
        )

    def merge(
        self,
        name: str,
        df: DataFrame,
        partition_by: str,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing_df, df)``; no others are read or written.

        ``partition_by`` must be a date or `key_bucket` that never changes for a key. Merged partitions are staged before
        they overwrite existing ones, so an interruption loses no data: the next merge completes the pending commit.
        """
        self.finish_merge(name, df.schema, partition_by)
        with working_folder(self.spark, self.path("_staging")) as folder:
            # Materialize the updates to compute them once and detach a micro-batch from its session's static plans.
            staging_path = f"{folder}/new"
            df.write.parquet(staging_path)
            updates_df = self.spark.read.schema(df.schema).parquet(staging_path)
            affected_partitions = [
                row[0] for row in updates_df.select(partition_by).distinct().collect()
            ]
            if self.partitions(name, partition_by).keys() & map(
                str, affected_partitions
            ):
                existing_df = self.read(name, df.schema).filter(
                    col(partition_by).isin(affected_partitions)
                )
                staging_path = f"{folder}/merged"
                merge_fn(existing_df, updates_df).to(updates_df.schema).write.parquet(
                    staging_path
                )
            self.remember(f"{name}_staged", staging_path)
            self.finish_merge(name, df.schema, partition_by)

    def finish_merge(self, name: str, schema: StructType, partition_by: str) -> None:
        """Commit any pending partitions staged by `merge`."""
        if staging_path := self.recall(f"{name}_staged"):
            self.replace_partitions(
                name, self.spark.read.schema(schema).parquet(staging_path), partition_by
            )
            self.remember(f"{name}_staged", None)

    def report(self, name: str, **metrics: object) -> None:
        """Log a run's metrics and save them to ``reports/<name>.json``."""
        report_json = json.dumps(metrics, ensure_ascii=False, default=str)
        log.info("%s in %s: %s", name, self.folder, report_json)
        files.write_text(
            self.spark, self.path(f"reports/{name}.json"), report_json + "\n"
        )

    def remember(self, name: str, progress: object) -> None:
        """Save a job's progress as a JSON checkpoint for the next run.

        Checkpoint versions alternate between two files, so an interrupted write leaves the previous version intact.
        """
        version = self._newest_note(name)["number"] + 1
        checkpoint_json = json.dumps(
            {"number": version, "progress": progress}, default=str
        )
        files.write_text(self.spark, self._note_path(name, version), checkpoint_json)

    def recall(self, name: str) -> Any:
        """Return the progress from the latest complete checkpoint for ``name``, or None if there is none."""
        return self._newest_note(name)["progress"]

    def _write(self, name: str, df: DataFrame, partition_by: str | None) -> DataFrame:
        with self._publishing(name, df, partition_by):
            _create_writer(df, partition_by).parquet(self.path(name))
        return self.read(name, df.schema)

    def _sql_name(self, name: str) -> str | None:
        table_name = name.removesuffix(".parquet")
        return (
            table_name
            if self.database and IDENTIFIER_PATTERN.fullmatch(table_name)
            else None
        )

    @contextmanager
    def _publishing(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None,
        buckets: BucketSpec | None = None,
    ) -> Iterator[None]:
        """Reject a table name owned by someone else before the block writes any files, then publish the table on exit."""
        if table_name := self._sql_name(name):
            self.database.definition(table_name)
        yield
        if table_name:
            self.database.publish(
                table_name, self.path(name), df.schema, partition_by, buckets
            )

    def _newest_note(self, name: str) -> dict[str, Any]:
        checkpoints = [{"number": 0, "progress": None}]
        for slot in range(2):
            with suppress(json.JSONDecodeError):
                checkpoints.append(
                    json.loads(files.read_text(self.spark, self._note_path(name, slot)))
                )
        return max(checkpoints, key=itemgetter("number"))

    def _note_path(self, name: str, version: int) -> str:
        return self.path(f"_progress/{name}.{version % 2}.json")


def _rebalance(
    df: DataFrame, partition_by: str | None, buckets: BucketSpec | None = None
) -> DataFrame:
    """Rebalance so that a small partition or bucket is written as one file and a large one is split across tasks."""
    if buckets:
        return (
            df.withColumn("_bucket", buckets.number())
            .hint("rebalance", partition_by, "_bucket")
            .drop("_bucket")
        )
    return df.hint("rebalance", partition_by) if partition_by else df


def _create_writer(
    df: DataFrame, partition_by: str | None = None, overwrite_mode: str = "static"
) -> DataFrameWriter:
    writer = df.write.mode("overwrite")
    return (
        writer.partitionBy(partition_by).option(
            "partitionOverwriteMode", overwrite_mode
        )
        if partition_by
        else writer
    )
