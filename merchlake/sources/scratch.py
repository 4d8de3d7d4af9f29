"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates lineage, and gives the planner accurate size statistics.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from merchlake.sources import files


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="merchlake-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, parent: str | None = None) -> str:
    """Return a unique path under ``parent``, which defaults to the shared folder."""
    return f"{parent or get_shared_folder(spark)}/merchlake-{uuid4().hex}"


def materialize(df: DataFrame, parent: str | None = None) -> DataFrame:
    """Write ``df`` to a unique Parquet path and read it back, so it is computed only once."""
    path = make_unique_path(df.sparkSession, parent)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def working_folder(spark: SparkSession, parent: str | None = None) -> Iterator[str]:
    """Yield a temporary folder path that is deleted on success and kept for recovery on failure."""
    folder = make_unique_path(spark, parent)
    yield folder
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)
