"""Detect changes to a lake table and refresh its summaries incrementally.

A *load* is one partition of a table partitioned by load day, or one file of any other Parquet table. Its *version*
(``stamp``) is a hash of its files' paths, sizes and modification times, computed from a listing without opening them.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, lit, regexp_extract, when, xxhash64

from merchlake.functions.text import null_to_empty
from merchlake.operators.frames import union_by_name
from merchlake.operators.steps import run_all
from merchlake.sources.database import parse_catalog_location, get_published_layout
from merchlake.sources.output import Output, parse_partition_value
from merchlake.sources.schemas import LOAD_DAY_COLUMNS
from merchlake.sources.tables import (
    Source,
    is_database,
    get_lake_folder,
    read_table,
    table_path,
)

LoadVersions = Mapping[str, int | None]


class LoadChanges(NamedTuple):
    """The loads that have been ``added``, ``replaced`` or ``removed``."""

    added: list[str]
    replaced: list[str]
    removed: list[str]


@dataclass(frozen=True, eq=False)
class Loads:
    """A table's ``rows``, the ``key`` expression identifying each row's load, and current load versions (``stamps``).

    Filters on the key prune partitions and files, so excluded loads are never opened.
    """

    rows: DataFrame
    key: Column
    stamps: LoadVersions
    by_day: bool = False

    def still_has(self, load: str, version: int | None) -> bool:
        """Check whether a load is still at ``version``. Unversioned loads cannot be verified and count as changed."""
        return version is not None and self.stamps.get(load) == version

    def changes_since(self, prev_versions: LoadVersions) -> LoadChanges:
        """Return the loads added, replaced or removed since ``prev_versions``."""
        replaced = [
            load
            for load in self.stamps.keys() & prev_versions
            if not self.still_has(load, prev_versions[load])
        ]
        return LoadChanges(
            sorted(self.stamps.keys() - prev_versions),
            sorted(replaced),
            sorted(prev_versions.keys() - self.stamps),
        )

    def only(self, loads: Collection[str]) -> DataFrame:
        """Return the rows in the given loads."""
        return self.rows.filter(self.key.isin(list(loads)))

    def without(self, loads: Collection[str]) -> DataFrame:
        """Return the rows outside the given loads, including rows from loads that arrived after the file listing."""
        return self.rows.filter(~self.key.isin(list(loads)))


def list_loads(spark: SparkSession, source: Source, table: str) -> Loads:
    """List the loads of a table in a Parquet lake directory, or of a table published by this library.

    Any other table is treated as a single unversioned load. Files are listed before the table is read, so a file
    that arrives in between is detected as a change on the next run.
    """
    if is_database(source):
        return _list_published_loads(spark, source, table)
    folder = get_lake_folder(source)
    if folder is None:
        return _build_unversioned_load(read_table(spark, source, table))
    day_versions, file_versions = _get_load_versions(
        spark, table_path(folder, table), table
    )
    df = read_table(spark, source, table)
    return (
        _build_daily_loads(df, table, day_versions)
        if day_versions
        else _build_file_loads(df, file_versions)
    )


def _list_published_loads(spark: SparkSession, source: str, table: str) -> Loads:
    """List a catalog table's loads, ignoring unregistered partitions, whose files are not yet part of the table."""
    name = f"{parse_catalog_location(source)[0]}.{table}"
    layout = get_published_layout(spark, name)
    if layout is None or layout.partitioned_by not in (
        [],
        [LOAD_DAY_COLUMNS.get(table)],
    ):
        return _build_unversioned_load(read_table(spark, source, table))
    day_versions, file_versions = _get_load_versions(spark, layout.path, table)
    # The session caches a table's file listing; without a refresh, these versions could be paired with stale rows.
    spark.catalog.refreshTable(name)
    df = read_table(spark, source, table)
    if not layout.partitioned_by:
        return _build_file_loads(df, file_versions)
    registered_days = (
        parse_partition_value(partition.partition("=")[2])
        for partition in layout.partitions
    )
    return _build_daily_loads(
        df, table, {day: day_versions.get(day) for day in registered_days}
    )


def _get_load_versions(
    spark: SparkSession, path: str, table: str
) -> tuple[LoadVersions, LoadVersions]:
    """Return the versions of the load-day partitions under ``path``, and of the files outside those partitions."""
    partition_pattern = (
        rf"/{table}(?:\.parquet)?/(?:[^/]+/)*{LOAD_DAY_COLUMNS.get(table)}=([^/]+)/"
    )
    day_partition = regexp_extract("file_path", partition_pattern, 1)
    listing = (
        spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        .select("_metadata.*")
        # Spark sizes tasks by file size, but only metadata is read here, so fewer tasks are needed.
        .coalesce(spark.sparkContext.defaultParallelism)
        .groupBy(
            day_partition.alias("day"),
            when(day_partition == "", col("file_path")).alias("file"),
        )
        .agg(bit_xor(xxhash64("file_path", "file_size", "file_modification_time")))
        .collect()
    )
    day_versions = {
        parse_partition_value(unquote(day)): version
        for day, _, version in listing
        if day
    }
    return day_versions, {file: version for day, file, version in listing if not day}


def _build_daily_loads(df: DataFrame, table: str, versions: LoadVersions) -> Loads:
    return Loads(df, null_to_empty(LOAD_DAY_COLUMNS[table]), versions, by_day=True)


def _build_file_loads(df: DataFrame, versions: LoadVersions) -> Loads:
    return Loads(df, col("_metadata.file_path"), versions)


def _build_unversioned_load(df: DataFrame) -> Loads:
    return Loads(df, lit(""), {"": None})


@dataclass(frozen=True)
class LoadSummaries:
    """A stored table of summary rows per ``table_name`` and ``load``, tagged with the load's version (``stamp``).

    ``summarise`` takes a table name and a subset of its rows with a ``load`` column, and returns ``load`` and
    ``columns``. A load that produces no summary is stored as a single row of nulls.
    """

    output: Output
    name: str
    columns: str
    summarise: Callable[[str, DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Read the summaries as of the last `refresh`."""
        return self.output.read(
            self.name, f"table_name string, load string, stamp bigint, {self.columns}"
        )

    def covers(self, table: str) -> bool:
        """Check whether summaries have been stored for a table."""
        return table in self.output.partitions(self.name, "table_name")

    def current(self, table: str, loads: Loads) -> DataFrame:
        """Return a table's up-to-date summaries, reading the same loads as `refresh` but writing nothing."""
        stored_df = self.read().filter(col("table_name") == table)
        stored_versions = stored_df.select("load", "stamp").distinct().collect()
        unchanged_loads = [
            load for load, version in stored_versions if loads.still_has(load, version)
        ]
        recomputed_df = self.summarise(
            table, loads.without(unchanged_loads).withColumn("load", loads.key)
        )
        return (
            stored_df.filter(col("load").isin(unchanged_loads))
            .select(*recomputed_df.columns)
            .unionByName(recomputed_df)
        )

    def refresh(self, source: Source, tables: Sequence[str]) -> dict[str, LoadChanges]:
        """Compute summaries for added and replaced loads, drop those of removed loads, and return changes per table.

        Nothing is written if nothing has changed. A table's versions and summaries are replaced together, so an
        interrupted refresh is safe to retry.
        """
        spark, stored_df = self.output.spark, self.read()
        current_loads = run_all(
            spark, lambda table: list_loads(spark, source, table), tables
        )
        prev_versions = {table: {} for table in tables}
        for table, load, version in (
            stored_df.select("table_name", "load", "stamp").distinct().collect()
        ):
            prev_versions.setdefault(table, {})[load] = version
        changes = {
            table: current_loads[table].changes_since(prev_versions[table])
            for table in tables
        }
        if stale_tables := [table for table in tables if any(changes[table])]:
            updated_df = union_by_name(
                self._updated(stored_df, table, current_loads[table], changes[table])
                for table in stale_tables
            )
            self.output.replace_partitions(
                self.name, updated_df, "table_name", owned=stale_tables
            )
        return changes

    def _updated(
        self, stored_df: DataFrame, table: str, loads: Loads, changes: LoadChanges
    ) -> DataFrame:
        unchanged_df = stored_df.filter(
            (col("table_name") == table)
            & ~col("load").isin(changes.replaced + changes.removed)
        )
        loads_to_read = changes.added + changes.replaced
        if not loads_to_read:
            return unchanged_df
        versions = pa.table(
            {
                "load": loads_to_read,
                "stamp": pa.array(map(loads.stamps.get, loads_to_read), pa.int64()),
            }
        )
        summaries_df = self.summarise(
            table, loads.only(loads_to_read).withColumn("load", loads.key)
        )
        recomputed_df = self.output.spark.createDataFrame(versions).join(
            summaries_df, "load", "left"
        )
        return unchanged_df.unionByName(
            recomputed_df.withColumn("table_name", lit(table)).to(stored_df.schema)
        )
