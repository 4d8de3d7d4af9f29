"""Tests for registering outputs as catalog tables and publishing the lake with bucketed order tables."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from merchlake.defaults import REVIEW_WEEK
from merchlake.periods import Period
from merchlake.plans.extract.sheets import Extract
from merchlake.plans.fulfilment.dashboard import sku_dashboard
from merchlake.plans.lake.publishing import publish_lake
from merchlake.plans.orders.book import OrderMartInputs
from merchlake.plans.orders.mart import build_mart
from merchlake.plans.orders.mart_store import order_mart, reload_mart_days
from merchlake.sources.output import Output
from merchlake.specs import build_spec_sql
from tests.executions import count_files_read, get_shuffled_tables
from tests.lakes import (
    partition_lake_by_load_day,
    make_order_line,
    order,
    payment,
    write_load,
)
from tests.results import assert_same_rows, list_data_files, explain_plan, rows, run_sql


def make_sales_tables(krw_amount, *days):
    timestamps = dict(enumerate(f"2026-{day} 03:00" for day in days))
    return dict(
        payment_ro=[payment(order_id, ts) for order_id, ts in timestamps.items()],
        orders_ro=[
            order(order_id, ts, base_currency_payment_amount=krw_amount)
            for order_id, ts in timestamps.items()
        ],
        order_line_ro=[
            make_order_line(order_id, order_id, ts)
            for order_id, ts in timestamps.items()
        ],
    )


def list_table_names(spark, database):
    return {
        row.tableName
        for row in spark.sql(f"SHOW TABLES IN {database}")
        .filter("NOT isTemporary")
        .collect()
    }


def test_catalog_query_reflects_reloaded_day_and_prunes_partitions(
    spark, lake, database
):
    days = ("02-28", "03-01", "03-31", "04-01")
    catalog_uri = f"catalog:{database}"
    month_sql = f"SELECT completed_dt, krw_amount FROM {database}.order_mart WHERE completed_dt LIKE '2026-03%'"
    order_mart(spark, lake(**make_sales_tables(100, *days)), out=catalog_uri)
    assert rows(spark.sql(month_sql)) == [("2026-03-01", 100), ("2026-03-31", 100)]

    reload_mart_days(
        spark,
        lake(**make_sales_tables(250, *days)),
        days=Period.parse("2026-03-31"),
        out=catalog_uri,
    )

    assert rows(spark.sql(month_sql)) == [("2026-03-01", 100), ("2026-03-31", 250)]
    assert re.search(
        r"PartitionFilters: \[.*completed_dt", explain_plan(spark.sql(month_sql))
    )
    assert count_files_read(spark.sql(month_sql)) == 2


def test_all_job_outputs_are_registered_as_external_tables(
    spark, tiny_lake, out, database
):
    dashboard = sku_dashboard(spark, tiny_lake, out=f"catalog:{database}@{out}")

    assert list_table_names(spark, database) == {
        "sku_dashboard",
        "sku_backlog",
        "sku_shortage",
        "sku_done",
    }
    assert rows(spark.table(f"{database}.sku_dashboard")) == rows(dashboard)
    spark.sql(f"DROP TABLE {database}.sku_dashboard")
    assert list_data_files(out, "sku_dashboard")


def test_catalog_table_tracks_partition_and_schema_changes(spark, tmp_path, database):
    output = Output(spark, f"catalog:{database}@{tmp_path}/it's a folder")
    df = spark.range(4).selectExpr("id", "CAST(id % 2 AS string) AS part")

    output.write("numbers", df, "part")
    output.write("_working", df)
    output.append(
        "numbers", df.limit(1).withColumn("part", lit(None).cast("string")), "part"
    )
    assert rows(spark.table(f"{database}.numbers")) == [
        (0, "0"),
        (0, None),
        (1, "1"),
        (2, "0"),
        (3, "1"),
    ]
    output.write("numbers", df.filter("id = 3"), "part")
    assert rows(spark.sql(f"SHOW PARTITIONS {database}.numbers")) == [("part=1",)]
    output.write("numbers", spark.range(1).selectExpr("'x' AS `other name`"))

    assert spark.table(f"{database}.numbers").first().asDict() == {"other name": "x"}
    assert list_table_names(spark, database) == {"numbers"}


def test_table_not_published_by_library_is_never_overwritten(spark, database):
    output = Output(spark, f"catalog:{database}")
    spark.range(3).write.saveAsTable(f"{database}.theirs")

    with pytest.raises(ValueError, match="not published by this library"):
        output.write("theirs", spark.range(1))
    with pytest.raises(ValueError, match="letters, digits"):
        Output(spark, "catalog:a`; DROP DATABASE b")
    assert spark.table(f"{database}.theirs").count() == 3


@pytest.mark.parametrize("partition_by", [None, "part"])
@pytest.mark.parametrize(
    ("kept", "expected"),
    [("id < 5", (5, 10)), ("id < 0", (0, None)), ("false", (0, None))],
)
def test_metrics_are_collected_during_write(spark, out, partition_by, kept, expected):
    df = (
        spark.range(100)
        .selectExpr("id", "id % 3 AS part")
        .filter(kept)
        .distinct()
        .orderBy("id")
    )
    metric_exprs = {"rows": F.count("*"), "total": F.sum("id")}

    written_df, metrics = Output(spark, out).write_measured(
        "numbers", df, metric_exprs, partition_by
    )

    assert (metrics["rows"], metrics["total"]) == expected
    assert written_df.count() == expected[0]


def test_bucketed_order_tables_are_joined_without_shuffle(spark, tiny_lake, database):
    session = spark.newSession()
    catalog_uri = f"catalog:{database}"
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    publish_lake(session, tiny_lake, out=catalog_uri, buckets=8)
    marts = [
        build_mart(OrderMartInputs(session, source))
        for source in (tiny_lake, catalog_uri)
    ]
    extracts = [
        Extract(session, source, REVIEW_WEEK).orders()
        for source in (tiny_lake, catalog_uri)
    ]

    for table in ("payment_ro", "orders_ro"):
        assert [table in get_shuffled_tables(mart) for mart in marts] == [True, False]
    assert ["orders_ro" in get_shuffled_tables(orders) for orders in extracts] == [
        True,
        False,
    ]
    assert_same_rows(
        order_mart(session, catalog_uri).collect(),
        run_sql(tiny_lake, build_spec_sql("order_mart"))[1],
    )
    assert rows(extracts[0]) == rows(extracts[1]) != []


def test_republishing_copies_only_changed_partitions(
    spark, lake, tmp_path, out, database
):
    source = partition_lake_by_load_day(
        lake(**make_sales_tables(100, "03-01", "03-02", "03-03", "03-04")),
        tmp_path / "by_day",
    )
    catalog_uri = f"catalog:{database}@{out}"
    publish_lake(spark, source, out=catalog_uri, buckets=4)
    unchanged_files = list_data_files(out, "orders_ro/log_date=20260301")
    write_load(
        source, "orders_ro", "20260302", [order(1, base_currency_payment_amount=5)]
    )
    write_load(source, "orders_ro", "20260303", [])
    Path(source, "orders_ro.parquet", "log_date=20260304", "part-0.parquet").unlink()
    write_load(source, "stock_usage_ro", "2026-03-24", [{}])

    copied_counts = dict(
        rows(
            publish_lake(spark, source, out=catalog_uri, buckets=4),
            "table_name",
            "copied_cnt",
        )
    )

    assert {table: count for table, count in copied_counts.items() if count} == {
        "orders_ro": 2
    }
    paid_orders_sql = f"SELECT /*+ MERGE(o) */ o.* FROM {database}.orders_ro o JOIN {database}.payment_ro ON ref_id = o.id"
    assert rows(spark.sql(paid_orders_sql), "base_currency_payment_amount") == [
        (5,),
        (100,),
    ]
    assert rows(spark.table(f"{database}.stock_usage_ro"), "dt") == [("2026-03-24",)]
    assert list_data_files(out, "orders_ro/log_date=20260301") == unchanged_files
    with pytest.raises(ValueError, match="stored in 4 buckets"):
        publish_lake(spark, source, out=catalog_uri, buckets=8)
