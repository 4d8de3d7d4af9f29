"""File utilities for any Hadoop file system that Spark is configured to use."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, as resolved by Spark's readers and writers."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at the path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Check whether an existing path is a file rather than a directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isFile()


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in epoch milliseconds."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getModificationTime()


def count_files(spark: SparkSession, folder: str) -> int:
    """Count the files under a directory recursively."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getFileCount()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a directory's immediate children; empty if the directory is missing."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)]


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory; 0 if the path is missing."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        file_system.getContentSummary(hadoop_path).getLength()
        if file_system.exists(hadoop_path)
        else 0
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file. Return '' if it is missing or an interrupted write left it with an invalid checksum."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    try:
        with closing(file_system.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() not in (
            "ChecksumException",
            "EOFException",
        ):
            raise
        return ""


def write_text(
    spark: SparkSession, path: str, text: str, parts_folder: str | None = None
) -> None:
    """Write a short string to a file, then append the Spark part files in ``parts_folder``, if given, as streams."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    parts = (
        sorted(
            name for name in list_names(spark, parts_folder) if name.startswith("part-")
        )
        if parts_folder
        else []
    )
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())
        for part in parts:
            part_file_system, part_path = resolve_hadoop_path(
                spark, f"{parts_folder}/{part}"
            )
            with closing(part_file_system.open(part_path)) as part_stream:
                part_stream.transferTo(stream)
