"""Ingest raw files into the ``landed_files`` table.

Inbox files are laid out as ``<kind>/<subject>.<ext>`` or, for weekly reports, as
``<kind>/<Monday's date>/<subject>.<ext>``. The subject is a search keyword or a table name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    make_valid_utf8,
    regexp_extract,
    struct,
)

from merchlake.functions.days import parse_iso_date
from merchlake.operators.windows import with_global_windows, running_sum
from merchlake.sources.output import Output
from merchlake.sources.schemas import SCHEMAS
from merchlake.sources.scratch import materialize, working_folder

LANDED_FILES_TABLE = "landed_files.parquet"
FILE_KINDS = (
    "trend",
    "news",
    "board",
    "product_csv",
    "adjustment_csv",
    "schema_doc",
    "catalog_entry",
)
INBOX_PATH_PATTERN = (
    rf"/({'|'.join(FILE_KINDS)})/(?:([\d-]{{10}})/)?([^/]+?)(?:-schema)?\.\w+\z"
)

# A rewritten file has a different modification time, so it is treated as a new file.
FILE_IDENTITY_COLUMNS = ("landed_at", "kind", "subject", "week_start")


def land_files(spark: SparkSession, source: str, *, out: str) -> DataFrame:
    """Append new files from the inbox directory ``source`` to the ``landed_files`` table in the lake directory ``out``.

    IDs continue from the current maximum in order of modification time, so the latest file for a subject has
    the highest ID. Files that do not match the inbox layout are ignored. No files are moved or deleted.
    """
    output = Output(spark, out)
    stored_df = output.read(LANDED_FILES_TABLE, SCHEMAS["landed_files"])
    file_key = struct(*FILE_IDENTITY_COLUMNS).alias("identity")
    incoming_df = (
        spark.read.load(source, format="binaryFile", recursiveFileLookup=True)
        .filter(col("path").rlike(INBOX_PATH_PATTERN))
        .select(
            regexp_extract("path", INBOX_PATH_PATTERN, 1).alias("kind"),
            regexp_extract("path", INBOX_PATH_PATTERN, 3).alias("subject"),
            parse_iso_date(regexp_extract("path", INBOX_PATH_PATTERN, 2)).alias(
                "week_start"
            ),
            expr(
                "timestampadd(MICROSECOND, unix_micros(modificationTime), TIMESTAMP_NTZ '1970-01-01') landed_at"
            ),
            make_valid_utf8(col("content").cast("string")).alias("body"),
        )
    )
    with working_folder(spark) as folder:
        new_files_df = materialize(
            incoming_df.select("*", file_key).join(
                stored_df.select(file_key), "identity", "anti"
            ),
            folder,
        )
        numbered_df = with_global_windows(
            new_files_df, FILE_IDENTITY_COLUMNS, {"number": running_sum(lit(1))}
        )
        max_file_id = stored_df.agg(F.max("file_id")).first()[0] or 0
        output.append(
            LANDED_FILES_TABLE,
            numbered_df.withColumn("file_id", col("number") + max_file_id).select(
                *stored_df.columns
            ),
        )
    return output.read(LANDED_FILES_TABLE, stored_df.schema)
