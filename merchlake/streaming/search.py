"""Stream incoming trend files into a table of daily search index values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, posexplode

from merchlake.functions.days import week_start
from merchlake.plans.weekly.search import parse_index_points
from merchlake.sources.keyed import KeyedTable
from merchlake.sources.output import Output
from merchlake.sources.scratch import materialize, working_folder
from merchlake.streaming.runtime import run_until_caught_up, read_stream

INDEX_TABLE = "search_index"
INDEX_SCHEMA = "keyword string, period date, ratio double, file_id bigint"


def stream_search_index_upsert(
    spark: SparkSession, source: str, *, out: str | None = None
) -> DataFrame:
    """Upsert each keyword's daily index value from the latest file that contains that day.

    A malformed file or a missing day never deletes an existing value. Each invalid file is quarantined once.
    """
    output = Output(spark, out)
    reason_expr = "CASE WHEN keyword IS NULL THEN 'no keyword' WHEN points IS NULL THEN 'no readable data list' END"
    parsed_df = (
        read_stream(spark, source, "landed_files", output)
        .filter("kind = 'trend'")
        .select(
            "file_id",
            col("subject").alias("keyword"),
            parse_index_points().alias("points"),
        )
        .withColumn("reason", expr(reason_expr))
    )
    table = KeyedTable(
        output,
        INDEX_TABLE,
        _explode_data_points(parsed_df).schema,
        ["keyword", "period"],
        ["file_id", "entry_no"],
        "week",
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        with working_folder(spark) as folder:
            responses = materialize(batch_df, folder)
            invalid_files = (
                responses.filter("reason IS NOT NULL").drop("points").distinct()
            )
            output.append_new(f"{INDEX_TABLE}_quarantine", invalid_files, ["file_id"])
            table.put_aside(_explode_data_points(responses))

    run_until_caught_up(
        parsed_df.writeStream.foreachBatch(write_batch), output, INDEX_TABLE
    )
    table.merge()
    return output.read(INDEX_TABLE, INDEX_SCHEMA)


def _explode_data_points(responses: DataFrame) -> DataFrame:
    return (
        responses.filter("reason IS NULL")
        .select("keyword", "file_id", posexplode("points").alias("entry_no", "point"))
        .select(
            "keyword",
            "point.*",
            "file_id",
            "entry_no",
            week_start(col("point.period")).alias("week"),
        )
    )
