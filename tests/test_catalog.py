"""Tests for table profiling, schema document round trips and the stored catalog."""

import json
import re
from pathlib import Path

import pytest

from merchlake.plans.catalog.documents import schema_doc_columns
from merchlake.plans.catalog.lookups import daily_code_counts, json_field_values
from merchlake.plans.catalog.profiles import table_profiles
from merchlake.plans.catalog.relations import foreign_key_discovery
from merchlake.plans.catalog.sync import catalog_diff, catalog_sync, tables_to_catalog
from merchlake.plans.catalog.types import column_type_inference
from merchlake.plans.catalog.values import column_enum_detection, json_key_discovery
from merchlake.plans.fulfilment.deliveries import delivery_json_fields
from merchlake.plans.quality.integrity import FOREIGN_KEYS
from tests.executions import plans_run, count_table_scans
from tests.results import list_data_files, report, rows, read_stored_rows

# Column name -> (values, expected inferred type) for an all-string table that is not in the lake.
TEXT_COLUMNS = {
    "id": (["1", "2"], "BIGINT"),
    "cart_id": (["7", "x"], "VARCHAR"),
    "paid_at": (["2026-03-23 01:00:00", None], "TIMESTAMP"),
    "due_date": (["2026-03-23", "2026-03-24"], "VARCHAR"),
    "item_info": (
        ['{"name":"a|b"}', '{"name":"' + "x" * 90 + '","it\'s":1}'],
        "VARCHAR (JSON)",
    ),
    "flag": (["1", "0"], "BIGINT"),
    "shown": (["yes", "0"], "BOOLEAN"),
    "price": (["500.00", "-2"], "BIGINT"),
    "rate": (["1", "0.05"], "DOUBLE"),
    "odd. name": ([None, None], "VARCHAR"),
    "log_date": (["20260323", "20260324"], "VARCHAR"),
}


@pytest.fixture(scope="module")
def carts(spark):
    records = zip(*(values for values, _ in TEXT_COLUMNS.values()))
    return spark.createDataFrame(
        list(records), ", ".join(f"`{name}` string" for name in TEXT_COLUMNS)
    )


def test_type_inference_checks_names_first_and_numbers_before_booleans(spark, carts):
    inferred_df = column_type_inference(spark, {"carts": carts}, tables=["carts"])
    expected = {name: data_type for name, (_, data_type) in TEXT_COLUMNS.items()}
    assert dict(rows(inferred_df, "column_name", "inferred_type")) == expected


def test_enum_detection_thresholds(spark):
    df = spark.range(1000).selectExpr(
        "id",
        "id % 8 AS eight",
        "id % 9 AS nine",
        "id % 15 AS status",
        "id % 16 AS type",
        "1 AS constant",
        "id % 2 * 100 AS narrow",
        "id % 2 * 101 AS wide",
        "repeat('x', 79 + id % 2) AS short",
        "repeat('x', 80 + id % 2) AS long",
    )
    enums_df = column_enum_detection(spark, {"numbers": df}, tables=["numbers"])
    assert set(rows(enums_df, "column_name")) == {
        ("eight",),
        ("status",),
        ("narrow",),
        ("short",),
    }


def test_schema_docs_round_trip_and_lookup_queries_run(spark, carts, lake, out):
    source = {"carts": carts, "empty": carts.limit(0)}
    profile_df = table_profiles(
        spark, source, out=out, tables=["carts", "missing", "empty"]
    )

    assert list(report(out, "table_profiles")["failed"]) == ["missing"]
    assert set(
        rows(
            profile_df.filter("table_name = 'empty'"),
            "row_cnt",
            "null_pct",
            "distinct_cnt",
        )
    ) == {(0, 0, 0)}

    document = Path(out, "documents", "carts-schema.md").read_text(encoding="utf-8")
    parsed_df = schema_doc_columns(
        spark,
        lake(landed_files=[dict(kind="schema_doc", subject="carts", body=document)]),
    )
    columns = {name: details for _, _, name, *details in rows(parsed_df)}
    assert list(columns) == list(TEXT_COLUMNS)
    assert columns["paid_at"] == ["ts", True, []]
    assert columns["item_info"] == ["json", False, []]
    assert columns["shown"] == ["bool", False, ["0", "yes"]]

    carts.createOrReplaceTempView("carts")
    lookup_queries = re.findall(r"```sql\n(.*?);\n```", document, re.DOTALL)
    assert [spark.sql(query).count() for query in lookup_queries] == [1, 1, 2, 1]


def test_all_json_keys_are_documented_in_a_single_scan(spark, lake, out):
    keys = [f"key{i:02}" for i in range(12)]
    source = lake(
        delivery_item_ro=[
            dict(item_info=json.dumps(dict.fromkeys(keys[:count])))
            for count in (12, 1, 1)
        ]
    )

    with plans_run(spark) as plans:
        table_profiles(spark, source, out=out, tables=["delivery_item_ro"])

    document = Path(out, "documents", "delivery_item_ro-schema.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"`item_info` has `(\w+)` in (\d) rows", document) == list(
        zip(keys, "311111111111")
    )
    assert count_table_scans(plans) == {"delivery_item_ro": 1}


def test_tables_sync_to_catalog_via_schema_docs(spark, carts, lake, out):
    manual_entries = [
        make_catalog_entry("carts", ["id", "ts", "PK"]),
        make_catalog_entry("other", ["x", "ts", ""]),
    ]
    catalog_sync(spark, lake(landed_files=manual_entries), out=out)
    options = dict(
        out=out,
        tables=["carts", "missing", "Order lists"],
        descriptions={"carts": "Open\ncarts"},
    )
    source = {
        "carts": carts,
        "Order lists": spark.range(1200).selectExpr(
            "array(id) AS i18n", "array(id) AS ids"
        ),
    }

    actual = rows(tables_to_catalog(spark, source, **options))

    assert {row[:6] for row in actual} == {
        ("Order lists", "Order lists 테이블 데이터.", None, None, "order", 1200),
        ("carts", "Open carts", "log_date", "id", "by hand", 2),
        ("other", None, None, None, "by hand", None),
    }
    assert [row[6:] for row in actual[:3]] == [
        (1, "i18n", "json", False, []),
        (2, "ids", "varchar", False, []),
        (1, "id", "bigint", False, ["1", "2"]),
    ]
    assert list(report(out, "table_profiles")["failed"]) == ["missing"]
    annotations = {
        table["table_name"]: table["columns"][0]["annotation"]
        for table in read_stored_rows(out, "catalog")
    }
    assert annotations["carts"] == "PK"
    catalog_files = list_data_files(out, "catalog")
    assert rows(tables_to_catalog(spark, source, **options)) == actual
    assert list_data_files(out, "catalog") == catalog_files


def test_discovers_all_declared_foreign_keys(spark, small_lake):
    discovered = {
        (f"{row[0]}.{row[1]}", f"{row[2]}.{row[3]}")
        for row in foreign_key_discovery(spark, small_lake).collect()
    }
    assert FOREIGN_KEYS.items() <= discovered


def test_foreign_key_discovery_includes_unmatched_id_columns(spark):
    source = {
        "users": spark.range(10, 13),
        "carts": spark.range(4).selectExpr(
            "id", "string(id + 11) user_id", "id + 12 old_id", "int(NULL) no_id"
        ),
    }
    assert rows(foreign_key_discovery(spark, source, tables=list(source))) == [
        ("carts", "no_id", None, None, 0, 0, None),
        ("carts", "old_id", None, None, 4, 0, 0),
        ("carts", "user_id", "users", "id", 4, 2, 0.5),
    ]


def test_code_counts_group_by_load_date_and_include_nulls(spark, lake):
    source = lake(
        orders_ro=[
            dict(status="A"),
            dict(status="A"),
            dict(),
            dict(status="A", log_date="20260330"),
        ]
    )
    assert rows(daily_code_counts(spark, source)) == [
        ("20260324", "A", 2),
        ("20260324", None, 1),
        ("20260330", "A", 1),
    ]


def test_fields_and_keys_are_extracted_only_from_valid_json(spark, lake):
    # The first two payloads are intentionally malformed.
    payloads = [
        '{"name":"a"},null]',
        '{"name":"b"},{"x":1}] junk',
        '{"name":"c","salePrice":{"amount":1,"x":1,"x":2}}',
        '{"salePrice":[{"amount":2}],"name":7}',
        '{"salePrice":"free","name":null}',
    ]
    source = lake(delivery_item_ro=[dict(item_info=payload) for payload in payloads])

    assert rows(
        delivery_json_fields(spark, source), "id", "item_name", "sale_price"
    ) == [
        (1, None, None),
        (2, None, None),
        (3, "c", 1),
        (4, "7", None),
        (5, None, None),
    ]
    keys_df = json_key_discovery(spark, source, tables=["delivery_item_ro"])
    assert rows(keys_df, "json_key", "row_cnt") == [("name", 3), ("salePrice", 3)]
    assert rows(json_field_values(spark, source).filter("row_key <> 3")) == [
        (4, "name", "7"),
        (4, "salePrice", None),
        (5, "name", None),
        (5, "salePrice", "free"),
    ]


def make_catalog_entry(table, *columns):
    return dict(
        kind="catalog_entry",
        subject=table,
        body=json.dumps({"domain": "by hand", "cols": columns}),
    )


def make_schema_doc(table, *lines):
    return dict(kind="schema_doc", subject=table, body="\n".join(lines))


CATALOG_FILES = [
    make_catalog_entry("cart_ro", ["id", "varchar", "PK"], ["gone", "ts", "audit"]),
    make_catalog_entry("undocumented_ro", ["id", "bigint", ""]),
    make_schema_doc(
        "cart_ro",
        "| `state` | VARCHAR | | Old text |",
        "| `id` | BIGINT | 1 | |",
        "**Enum values:**",
        "- `state`: A / B",
    ),
    make_schema_doc("Payment_x_ro", "| `id` | BIGINT | 1 | |"),
]


def test_schema_drift_lists_added_removed_and_retyped_columns(spark, lake):
    assert rows(catalog_diff(spark, lake(landed_files=CATALOG_FILES))) == [
        ("Payment_x_ro", "id", "new_table", None, "bigint", None),
        ("cart_ro", "gone", "removed", "ts", None, "audit"),
        ("cart_ro", "id", "retyped", "varchar", "bigint", "PK"),
        ("cart_ro", "state", "added", None, "varchar", None),
    ]


def test_sync_preserves_manual_metadata_and_overwrites_documented_fields(
    spark, lake, out
):
    expected = [
        ("Payment_x_ro", "payment", 1, "id", "bigint", ""),
        ("cart_ro", "by hand", 1, "state", "varchar", ""),
        ("cart_ro", "by hand", 2, "id", "bigint", "PK"),
        ("undocumented_ro", "by hand", 1, "id", "bigint", ""),
    ]
    assert (
        rows(catalog_sync(spark, lake(landed_files=CATALOG_FILES), out=out)) == expected
    )
    assert report(out, "catalog_sync") == {"synced_tables": 1, "new_tables": 1}

    updated_doc = make_schema_doc(
        "cart_ro",
        "| `state` | VARCHAR | | New text (nullable) |",
        "| `id` | BIGINT | 1 | |",
    )
    assert (
        rows(
            catalog_sync(
                spark, lake(landed_files=[*CATALOG_FILES, updated_doc]), out=out
            )
        )
        == expected
    )
    assert report(out, "catalog_sync") == {"synced_tables": 2, "new_tables": 0}
    state_column = next(
        table
        for table in read_stored_rows(out, "catalog")
        if table["table_name"] == "cart_ro"
    )["columns"][0]
    assert (
        state_column["description"],
        state_column["nullable"],
        state_column["enum_values"],
    ) == ("New text", True, [])
