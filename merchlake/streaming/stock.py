"""Streaming jobs over the stock event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from merchlake.functions.days import business_day, week_start
from merchlake.operators.skew import find_hot_values
from merchlake.plans.stock.events import build_movement_aggregates, read_stock_snapshot
from merchlake.plans.stock.skus import read_all_skus
from merchlake.sources.keyed import KeyedTable
from merchlake.sources.output import Output
from merchlake.sources.scratch import materialize, working_folder
from merchlake.streaming.runtime import run_until_caught_up, read_stream

ALERT_SCHEMA = """
    event_id bigint, event_at timestamp_ntz, stock_id bigint, sku_id bigint, after_quantity bigint, severity string,
    sku_code string, biz_partner_id bigint, warehouse_id bigint"""


def stream_daily_stock_movement(
    spark: SparkSession, source: str, *, out: str | None = None
) -> DataFrame:
    """Incrementally update stock movements per business day and SKU, counting each event once even if it is late.

    Each micro-batch is staged once. The affected day partitions are rewritten after all available data is processed.
    """
    output = Output(spark, out)
    table_name = "daily_stock_movement"
    totals = (
        read_stream(spark, source, "stock_usage_ro", output)
        .select(
            "id",
            business_day("updated_at").alias("event_day"),
            "sku_id",
            "type",
            "delta",
        )
        .dropDuplicates(["id"])
        .groupBy("event_day", "sku_id")
        .agg(count("*").alias("event_cnt"), *build_movement_aggregates())
    )
    # event_cnt increases monotonically, so the row with the highest count is the latest.
    table = KeyedTable(
        output,
        table_name,
        totals.schema,
        ["sku_id", "event_day"],
        ["event_cnt"],
        "event_day",
    )
    writer = totals.writeStream.outputMode("update")
    run_until_caught_up(
        writer.foreachBatch(lambda batch_df, _: table.put_aside(batch_df)),
        output,
        table_name,
    )
    table.merge()
    return table.read()


def stream_stock_balance_upsert(
    spark: SparkSession, source: str, *, out: str | None = None
) -> DataFrame:
    """Upsert each stock's current balance. A late or duplicate event never overwrites a newer one.

    The target table tracks each stock's latest event, so the stream is stateless.
    """
    output = Output(spark, out)
    table_name = "stock_balance"
    balances = (
        read_stream(spark, source, "stock_usage_ro", output)
        .withColumnsRenamed(
            {
                "after_quantity": "balance",
                "id": "last_event_id",
                "updated_at": "last_event_at",
            }
        )
        .select("stock_id", "sku_id", "balance", "last_event_id", "last_event_at")
    )
    table = KeyedTable(
        output,
        table_name,
        balances.schema,
        "stock_id",
        ["last_event_at", "last_event_id"],
    )
    run_until_caught_up(
        balances.writeStream.foreachBatch(lambda batch_df, _: table.upsert(batch_df)),
        output,
        table_name,
    )
    return table.read()


def stream_stockout_alerts(
    spark: SparkSession, source: str, *, out: str | None = None
) -> DataFrame:
    """Append one alert for every event that depletes or oversells a stock, with the SKU's owner and warehouse.

    Deleted SKUs are excluded. Unknown SKUs still raise alerts, since their master data may arrive late.
    The stream is stateless: each task deduplicates its events before the shuffle, and each micro-batch is anti-joined
    against existing alerts in its own week partitions only. A replayed batch therefore appends only missing alerts.
    """
    output = Output(spark, out)
    table_name = "stockout_alerts"
    stockout_events = (
        read_stream(spark, source, "stock_usage_ro", output)
        .filter("before_quantity > 0 AND after_quantity <= 0")
        .selectExpr(
            "id AS event_id",
            "updated_at AS event_at",
            "stock_id",
            "sku_id",
            "after_quantity",
        )
        .withColumn("week", week_start(business_day("event_at")))
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        # Streaming joins are planned once and never split for skew. Materialize so joins adapt to batch size and keys.
        with working_folder(spark) as folder:
            events = materialize(batch_df.distinct(), folder)
            weeks = [row.week for row in events.select("week").distinct().collect()]
            existing_alerts = output.read(
                table_name, "event_id bigint, week date"
            ).filter(col("week").isin(weeks))
            output.append(
                table_name,
                _enrich_alerts(events, source).join(
                    existing_alerts, "event_id", "anti"
                ),
                "week",
            )

    run_until_caught_up(
        stockout_events.writeStream.foreachBatch(write_batch), output, table_name
    )
    return output.read(table_name, ALERT_SCHEMA)


def _enrich_alerts(events: DataFrame, source: str) -> DataFrame:
    """Enrich a micro-batch with master data, shuffling only matching lookup rows and salting hot keys."""
    spark = events.sparkSession
    lookups = {
        "sku_id": read_all_skus(spark, source).select(
            "sku_id", "sku_code", "biz_partner_id", "deleted_at"
        ),
        "stock_id": read_stock_snapshot(spark, source).select(
            "stock_id", "warehouse_id"
        ),
    }
    alerts = events.withColumn(
        "severity", expr("if(after_quantity < 0, 'oversold', 'empty')")
    )
    for join_key, hot_keys in find_hot_values(events, list(lookups)).items():
        lookup_df = lookups[join_key].join(
            events.select(join_key).distinct(), join_key, "semi"
        )
        alerts = hot_keys.renamed(join_key, ["event_id"]).join(
            alerts, lookup_df, "left"
        )
    return alerts.filter("deleted_at IS NULL").drop("deleted_at")
