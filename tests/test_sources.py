"""Tests for reading tables from different source types and for fault-tolerant writes."""

import os
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from merchlake.plans.weekly.exports import product_export_load
from merchlake.sources import keyed
from merchlake.sources.inbox import land_files
from merchlake.sources.output import Output
from merchlake.sources.scratch import materialize, get_shared_folder, working_folder
from merchlake.sources.tables import read_table
from tests.executions import plans_run
from tests.failures import stopping_at
from tests.results import assert_same_rows, list_data_files, rows

SCHEMA = "day string, key bigint, version bigint"


def test_csv_tables_apply_declared_schema_by_column_name(spark, tmp_path):
    csv_text = '\ufeffkind,_id,i18n,createdat\r\nmall,9007199254740993,"[""a,b""]",2026-03-23 01:56:16.326\r\n'
    (tmp_path / "master_ro.csv").write_text(csv_text, encoding="utf-8")

    df = read_table(spark, f"csv:{tmp_path}", "master_ro")

    assert rows(df, "_id", "kind", "name", "i18n", "createdat") == [
        (2**53 + 1, "mall", None, ["a,b"], datetime(2026, 3, 23, 1, 56, 16, 326000))
    ]


def test_catalog_source_matches_file_source(spark, tiny_lake):
    file_df = read_table(spark, tiny_lake, "stock_ro")
    file_df.select(*reversed(file_df.columns)).createOrReplaceGlobalTempView("stock_ro")
    assert_same_rows(
        read_table(spark, "catalog:global_temp", "stock_ro").collect(),
        file_df.collect(),
    )


def test_files_are_ingested_once_with_increasing_ids(spark, tmp_path, out):
    def write_inbox_file(path, body, mtime):
        file = tmp_path / "inbox" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(body, encoding="utf-8")
        os.utime(file, (mtime, mtime))

    write_inbox_file("trend/2026-03-23/달 Album.json", "{}", 200)
    write_inbox_file(
        "product_csv/2026-03-23/page1.csv", "header\nCup,Moon,10,5,5,100\n", 100
    )
    write_inbox_file("notes.txt", "not in the layout", 100)
    land_files(spark, str(tmp_path / "inbox"), out=out)
    write_inbox_file("schema_doc/cart_ro-schema.md", "# cart_ro", 50)

    landed_df = land_files(spark, str(tmp_path / "inbox"), out=out)

    assert rows(landed_df, "file_id", "kind", "subject", "week_start") == [
        (1, "product_csv", "page1", date(2026, 3, 23)),
        (2, "trend", "달 Album", date(2026, 3, 23)),
        (3, "schema_doc", "cart_ro", None),
    ]
    assert rows(product_export_load(spark, out), "product_name", "score") == [
        ("Cup", 7.0)
    ]


def test_scratch_tables_use_session_checkpoint_dir(spark):
    with working_folder(spark) as scratch_dir:
        assert scratch_dir.startswith(spark.conf.get("spark.checkpoint.dir"))
        assert materialize(spark.range(3), scratch_dir).count() == 3
    assert not Path(scratch_dir).exists()
    assert Path(scratch_dir).parent.exists()


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def upsert(output, *new_rows):
    output.upsert(
        "table",
        output.spark.createDataFrame(new_rows, SCHEMA),
        ["day", "key"],
        ["version"],
        "day",
    )


def test_upsert_keeps_latest_rows_and_rewrites_only_affected_partitions(spark, out):
    output = Output(spark, out)
    upsert(output, ("a", 1, 5), ("a", 2, 5), ("b", 1, 5))
    original_files = list_data_files(out, "table/day=b")

    upsert(output, ("a", 1, 4), ("a", 2, 6), ("c", 1, 1))

    assert rows(output.read("table", SCHEMA)) == [
        ("a", 1, 5),
        ("a", 2, 6),
        ("b", 1, 5),
        ("c", 1, 1),
    ]
    assert list_data_files(out, "table/day=b") == original_files
    assert not list_data_files(out, "_staging")


def test_upsert_recovers_from_interrupted_partition_swap_without_data_loss(spark, out):
    output = Output(spark, out)
    upsert(output, ("a", 1, 1), ("a", 2, 1))
    with stopping_at("replace_partitions", call=1):
        upsert(output, ("a", 2, 2))
    # Simulate the worst case: the old partition is deleted but its replacement has not been moved into place.
    for file in list_data_files(out, "table"):
        file.unlink()

    upsert(output, ("b", 1, 1))

    assert rows(output.read("table", SCHEMA)) == [("a", 1, 1), ("a", 2, 2), ("b", 1, 1)]


@pytest.mark.parametrize("length", [0, 9])
def test_truncated_progress_file_falls_back_to_previous_version(spark, out, length):
    output = Output(spark, out)
    for days in (["a"], ["a", "b"], ["a", "b", "c"]):
        output.remember("days", days)
    (latest_file,) = (
        file
        for file in Path(out, "_progress").glob("days.*")
        if "c" in file.read_text()
    )
    # Truncate the file to simulate a partial write.
    latest_file.write_text(latest_file.read_text()[:length])

    assert output.recall("days") == ["a", "b"]
    output.remember("days", ["d"])
    assert output.recall("days") == ["d"]


def test_keyed_table_buffers_small_batches_until_compaction_threshold(
    spark, out, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_WAITING_BATCHES", 3)
    base_df = spark.range(20_000).selectExpr("id AS key", "5L AS version")
    table = keyed.KeyedTable(
        Output(spark, out), "table", base_df.schema, "key", ["version"]
    )
    table.upsert(base_df)
    original_files = list_data_files(out, "table")

    def upsert_batch(*new_rows):
        table.upsert(spark.createDataFrame(new_rows, base_df.schema))

    with plans_run(spark) as plans:
        upsert_batch((1, 6), (2, 4))
        upsert_batch((1, 7), (-1, 1))
    assert not [plan for _, plan in plans if f"{out}/table" in plan]
    assert list_data_files(out, "table") == original_files
    assert (table.read().count(), rows(table.read().filter("version <> 5"))) == (
        20_001,
        [(-1, 1), (1, 7)],
    )

    with stopping_at("replace_partitions", call=1):
        upsert_batch((3, 9))
    upsert_batch((3, 9))
    assert rows(
        spark.read.parquet(f"{out}/table").filter("version <> 5").drop("bucket")
    ) == [(-1, 1), (1, 7), (3, 9)]
    upsert_batch((1, 6))
    assert rows(table.read().filter("version <> 5")) == [(-1, 1), (1, 7), (3, 9)]


def test_reads_epoch_milliseconds_as_timestamps(strained, tmp_path):
    pq.write_table(
        pa.table({"id": [1, 2], "updated_at": [1774230976326, None]}),
        tmp_path / "stock_usage_ro.parquet",
    )
    (tmp_path / "stock_usage_ro.csv").write_text("id,updated_at\n1,1774230976326\n2,\n")
    for prefix in ("raw:", "csv:"):
        log_df = read_table(strained, f"{prefix}{tmp_path}", "stock_usage_ro")
        assert rows(log_df, "id", "updated_at") == [
            (1, datetime(2026, 3, 23, 1, 56, 16, 326000)),
            (2, None),
        ]
