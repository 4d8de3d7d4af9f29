"""Register Parquet tables in a Spark catalog database so that they can be queried with SQL.

The tables are external: the catalog tracks their names, schemas and partitions, but does not manage their files. With
a metastore, registrations persist. Without one, they are lost when the application ends and restored by republishing.
"""

import json
import re
from hashlib import sha256
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from merchlake.sources import files

CATALOG_PREFIX = "catalog:"

IDENTIFIER_PATTERN = re.compile(r"[A-Za-z]\w*", re.ASCII)

# Marks a table as published by this library. Its value is used to detect location or schema changes.
DEFINITION_PROPERTY = "merchlake.definition"


class BucketSpec(NamedTuple):
    """Bucketing by ``key`` into ``count`` buckets, using the same hash partitioning as a shuffle on that key."""

    key: str
    count: int

    def number(self) -> Column:
        """Return the row's bucket ID."""
        return pmod(F.hash(self.key), lit(self.count))


class TableLayout(NamedTuple):
    """A table's ``path``, partition columns (``partitioned_by``) and partition directory names (``partitions``)."""

    path: str
    partitioned_by: list[str]
    partitions: list[str]


def get_published_layout(spark: SparkSession, name: str) -> TableLayout | None:
    """Return the storage layout of a table published by this library.

    Return None for any other table, since its files may not reflect its contents.
    """
    if DEFINITION_PROPERTY not in dict(
        spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
    ):
        return None
    metadata = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0]
    )
    partition_cols = metadata.get("partition_columns", [])
    partitions = (
        [row[0] for row in spark.sql(f"SHOW PARTITIONS {name}").collect()]
        if partition_cols
        else []
    )
    return TableLayout(metadata["location"], partition_cols, partitions)


def parse_catalog_location(location: str) -> tuple[str, str]:
    """Parse ``catalog:<database>@<folder>`` into (database, folder); the folder is '' if omitted."""
    name, _, folder = location.removeprefix(CATALOG_PREFIX).partition("@")
    return name, folder


class Database:
    """The catalog database ``name``, created if missing. ``folder`` defaults to its location in the catalog."""

    def __init__(self, spark: SparkSession, name: str, folder: str = "") -> None:
        if not IDENTIFIER_PATTERN.fullmatch(name):
            raise ValueError(
                f"a database needs a name of letters, digits and underscores, not {name!r}"
            )
        # The catalog would resolve a relative path against its warehouse directory.
        folder = folder and files.qualify_path(spark, folder)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{name}` {'LOCATION :folder' if folder else ''}",
            {"folder": folder},
        )
        self.spark, self.name = spark, name
        self.folder = folder or spark.catalog.getDatabase(name).locationUri

    def full_name(self, table: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"`{self.name}`.`{table}`"

    def definition(self, table: str) -> str | None:
        """Return the hash of a table's published definition, or None if the table does not exist.

        Raise ValueError if it is not an external table published by this library.
        """
        name = self.full_name(table)
        if not self.spark.catalog.tableExists(name):
            return None
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
        if (
            DEFINITION_PROPERTY not in properties
            or self.spark.catalog.getTable(name).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{name} was not published by this library, and is left as it is"
            )
        return properties[DEFINITION_PROPERTY]

    def publish(
        self,
        table: str,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
        buckets: BucketSpec | None = None,
    ) -> None:
        """Register or refresh an external table over the files at ``path``. The partition column comes last in SQL."""
        name = self.full_name(table)
        path = files.qualify_path(self.spark, path)
        clauses = [f"({schema.toNullable().toDDL()}) USING parquet"]
        if partition_by:
            clauses.append(f"PARTITIONED BY (`{partition_by}`)")
        if buckets:
            clauses.append(
                f"CLUSTERED BY (`{buckets.key}`) INTO {buckets.count} BUCKETS"
            )
        definition_hash = sha256(" ".join([*clauses, path]).encode()).hexdigest()
        if self.definition(table) != definition_hash:
            clauses.append(
                f"LOCATION :path TBLPROPERTIES ('{DEFINITION_PROPERTY}' = '{definition_hash}')"
            )
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self.spark.sql(f"CREATE TABLE {name} {' '.join(clauses)}", {"path": path})
        self.spark.sql(
            f"REPAIR TABLE {name} SYNC PARTITIONS"
            if partition_by
            else f"REFRESH TABLE {name}"
        )

    def save_in_buckets(
        self, writer: DataFrameWriter, path: str, buckets: BucketSpec
    ) -> None:
        """Write bucketed Parquet files to ``path``.

        Spark only supports bucketed writes to a table. Using a staging table keeps the published one readable.
        """
        staging_table = self.full_name(f"writing_{uuid4().hex}")
        writer.bucketBy(buckets.count, buckets.key).sortBy(buckets.key).saveAsTable(
            staging_table, "parquet", path=path
        )
        self.spark.sql(f"DROP TABLE {staging_table}")
