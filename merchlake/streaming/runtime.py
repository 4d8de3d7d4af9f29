"""Read lake tables as streams and run streaming queries until all available data is processed."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from merchlake.sources import files
from merchlake.sources.database import CATALOG_PREFIX, parse_catalog_location
from merchlake.sources.output import Output
from merchlake.sources.schemas import SCHEMAS
from merchlake.sources.tables import (
    CSV_PREFIX,
    RAW_PREFIX,
    conform_to_schema,
    read_table,
    table_path,
)

# The minimum number of micro-batches per backlog, and the maximum number of files per micro-batch.
MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 2000
MAX_ROWS_PER_COPIED_FILE = 200_000

# Defaults, applied only if the session does not set them.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs an extra read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession, source: str, name: str, output: Output
) -> DataFrame:
    """Read a lake table as a stream with its declared schema.

    A table stored as a folder is streamed directly. Spark cannot stream a single file, so each version of a single-file
    table is first copied once into smaller files under ``output``. The jobs ignore the resulting duplicate rows.
    """
    if not isinstance(source, str) or source.startswith((CSV_PREFIX, RAW_PREFIX)):
        raise ValueError(
            "a stream needs a lake folder or a catalog database as its source"
        )
    if source.startswith(CATALOG_PREFIX):
        reader = spark.readStream.option("maxFilesPerTrigger", MAX_FILES_PER_BATCH)
        database, _ = parse_catalog_location(source)
        return conform_to_schema(reader.table(f"{database}.{name}"), name)

    stream_path = backlog_path = table_path(source, name)
    if files.is_file(spark, stream_path):
        snapshot_name = (
            f"_backlog/{name}/{files.get_modification_time(spark, stream_path)}"
        )
        backlog_path = _split_into_files(
            read_table(spark, source, name), output, snapshot_name
        )
        stream_path = output.path(f"_backlog/{name}/*")
    files_per_batch = min(
        max(files.count_files(spark, backlog_path) // MIN_BATCHES, 1),
        MAX_FILES_PER_BATCH,
    )
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(stream_path)
    )


def _split_into_files(df: DataFrame, output: Output, name: str) -> str:
    if not output.is_complete(name):
        rows_per_file = min(
            math.ceil(df.count() / MIN_BATCHES), MAX_ROWS_PER_COPIED_FILE
        )
        df.write.option("maxRecordsPerFile", rows_per_file).mode("overwrite").parquet(
            output.path(name)
        )
    return output.path(name)


def run_until_caught_up(writer: DataStreamWriter, output: Output, name: str) -> None:
    """Run a streaming query from its checkpoint in ``output`` until all available data is processed."""
    writer = writer.option(
        "checkpointLocation", output.path(f"_checkpoints/{name}")
    ).trigger(availableNow=True)
    with _use_state_store_settings(output.spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_state_store_settings(spark: SparkSession) -> Iterator[None]:
    settings = dict(STATE_STORE_SETTINGS)
    # Each shuffle partition has a state store for the checkpoint's lifetime. With static allocation, use one per core.
    if spark.conf.get("spark.dynamicAllocation.enabled", "false") != "true":
        settings["spark.sql.shuffle.partitions"] = spark.sparkContext.defaultParallelism
    # A streaming query copies the session config at startup, so the caller's session can be restored afterwards.
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
