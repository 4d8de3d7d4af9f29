"""Tests for landed files with nonstandard layouts. All products, articles and metrics are synthetic."""

import csv
import io
import json
import random
from datetime import date, timedelta

from pyspark.sql.functions import col

from merchlake.functions.json_text import parse_records
from merchlake.plans.quality.landed_files import landed_file_audit
from merchlake.plans.stock.adjustments import adjustment_csv_load
from merchlake.plans.weekly.articles import board_post_picks, news_article_picks
from merchlake.plans.weekly.exports import (
    NAME_COLUMNS,
    NUMERIC_COLUMN_PARSERS,
    product_export_load,
)
from merchlake.plans.weekly.rank_history import product_rank_history
from merchlake.plans.weekly.search import search_trend_change
from merchlake.specs import build_spec_sql
from tests.results import assert_same_rows, rows, run_sql, read_stored_rows

MONDAY = date(2026, 3, 23)


def make_landed_file(kind, body, subject="moon", days_later=0):
    return dict(
        kind=kind, subject=subject, week_start=MONDAY + timedelta(days_later), body=body
    )


def make_product_export(*lines, days_later=0):
    return make_landed_file("product_csv", "\r\n".join(lines), days_later=days_later)


def trend(subject, current_ratio, previous_ratio):
    points = f'{{"period":"2026-03-23","ratio":{current_ratio}}},{{"period":"2026-03-16","ratio":{previous_ratio}}}'
    return make_landed_file("trend", f'{{"results":[{{"data":[{points}]}}]}}', subject)


def test_columns_are_resolved_by_name_from_each_file_header(spark, lake, out):
    source = lake(
        landed_files=[
            make_product_export(
                '\ufeff"gmv",note,buyer_cnt,product_name,buyer_cnt',
                '9.9,"a, b",?,"The ""A"", B ",2',
                "",
                "1,2,3",
            ),
            make_product_export(
                "Product_Name, visitor_cnt,artist_name,",
                "x,1,Moon,",
                '"open,,"",',
                "a,b,c,d,e,f",
            ),
            make_product_export("visitor_cnt", "many", "4"),
        ]
    )

    loaded_df = product_export_load(spark, source, out=out, by_name=True)

    assert rows(
        loaded_df, "file_id", "line_no", *NAME_COLUMNS, *NUMERIC_COLUMN_PARSERS
    ) == [
        (1, 1, 'The "A", B', "", 0, 2, 0, 9),
        (2, 1, "", "Moon", 0, 0, 0, 0),
        (2, 2, "", "", 0, 0, 0, 0),
        (3, 2, "", "", 4, 0, 0, 0),
    ]
    quarantined_rows = read_stored_rows(out, "product_export_quarantine")
    assert sorted(
        (row["file_id"], row["line_no"], row["reason"]) for row in quarantined_rows
    ) == [
        (1, 3, "wrong number of cells"),
        (2, 3, "wrong number of cells"),
        (3, 1, "visitor_cnt is unreadable"),
    ]


def test_adjustment_columns_are_resolved_by_name_only_when_enabled(spark, lake):
    source = lake(
        landed_files=[
            make_landed_file(
                "adjustment_csv", "updated_at,sku_id,id\n2026-03-24 03:00:00.000,5,1"
            )
        ]
    )

    assert rows(
        adjustment_csv_load(spark, source, by_name=True), "id", "sku_id", "status"
    ) == [(1, 5, None)]
    assert rows(adjustment_csv_load(spark, source)) == []


def test_rank_history_handles_ties_and_looks_back_exactly_one_week(spark, lake):
    header = "product_name,visitor_cnt,buyer_cnt"
    files = [
        make_product_export(header, "a,100,100", "a,1,1", "b,0,2", "c,1,0"),
        make_product_export("buyer_cnt,visitor_cnt,product_name", "9,9,a", "0,3, a "),
        make_product_export(header, "a,8,1", "c,16,1", days_later=7),
        make_product_export(header, "b,1,0", days_later=8),
        make_product_export(header, "b,1,0", days_later=14),
        make_product_export(header, "a,1,1") | dict(week_start=None),
    ]
    columns = (
        "product_name",
        "conversion_pct",
        "week_rank",
        "prev_rank",
        "visitor_change",
        "buyer_change",
    )

    history = rows(
        product_rank_history(spark, lake(landed_files=files)), "week_start", *columns
    )

    assert [((week - MONDAY).days, *row) for week, *row in history] == [
        (0, "a", 0, 1, None, None, None),
        (0, "b", 0, 1, None, None, None),
        (0, "c", 0, 3, None, None, None),
        (7, "a", 12.5, 2, 1, 5, 1),
        (7, "c", 6.2, 1, 3, 15, 1),
        (8, "b", 0, 1, None, None, None),
        (14, "b", 0, 1, None, None, None),
    ]
    assert rows(product_rank_history(spark, lake())) == []


def test_ranks_are_independent_of_column_order_when_week_spans_multiple_tasks(
    strained, lake
):
    rng = random.Random(1)
    columns = [*NAME_COLUMNS, *NUMERIC_COLUMN_PARSERS]
    records_per_file = [
        [
            dict(zip(columns, (f'"{n}", x', "", rng.choice([0, n]), n % 2, 1, 5)))
            for n in product_ids
        ]
        for product_ids in (rng.sample(range(900), 300) for _ in range(4))
    ]

    def write_exports(order_columns):
        files = []
        for i, records in enumerate(records_per_file):
            writer = csv.DictWriter(buffer := io.StringIO(), order_columns(columns))
            writer.writeheader()
            writer.writerows(records)
            files.append(
                make_product_export(buffer.getvalue(), days_later=7 * min(i, 1))
            )
        return lake(landed_files=files)

    shuffled_source = write_exports(lambda names: rng.sample(names, len(names)))
    standard_source = write_exports(list)

    _, expected = run_sql(standard_source, build_spec_sql("product_rank_history"))
    assert_same_rows(
        product_rank_history(strained, shuffled_source).collect(), expected
    )


def test_parse_records_matches_stdlib_json(spark):
    edge_cases = [
        "7",
        "null",
        "[]",
        '[{"t":"in a list"}]',
        "{}",
        '{ "t" : "a", "t" : "b\\\\" }',
    ]
    edge_cases += ['{"t":"say \\"hi\\""}', '"{}"']
    edge_cases += [
        json.dumps('{"t":"in a string"}'),
        '"{\\u0022t\\u0022:\\u0022x\\u0022}"',
        '{"u":{"v":1,"v":2},"t":"c"}',
    ]
    rng = random.Random(2)
    documents = [
        f'{{"a":[{{"b":[{",".join(rng.choices(edge_cases, k=size % 6))}]}},3]}}'
        for size in range(60)
    ]
    invalid_documents = [
        '{"a":[]}',
        '{"a":[3,{"b":[]}]}',
        '{"a":[{"b":{}}]}',
        '{"a":[{"b":"[]"}]}',
        '{"a":[{"b":[]}]} x',
    ]
    invalid_documents += [
        '{"a":{"b":[]}}',
        json.dumps({"a": ['{"b":[]}']}),
        '[{"a":[{"b":[]}]}]',
        None,
    ]
    documents_df = spark.createDataFrame(
        [(text,) for text in documents + invalid_documents], "body string"
    )

    actual = dict(
        documents_df.select(
            "body", parse_records(col("body"), ["a", "b"], "t string")["t"]
        ).collect()
    )

    arrays = {text: json.loads(text)["a"][0]["b"] for text in documents}
    expected = {
        text: [
            item.get("t") if isinstance(item, dict) else None for item in arrays[text]
        ]
        for text in arrays
    }
    assert actual == expected | dict.fromkeys(invalid_documents)


def test_reports_and_audit_agree_on_duplicate_keys_and_scalar_elements(spark, lake):
    items_json = '{"items":[{"title":"a","title":"b"},7]}'
    trend_json = (
        '{"results":[{"data":[7,{"period":"2026-03-23","ratio":1,"ratio":40}]}]}'
    )
    source = lake(
        landed_files=[
            make_landed_file("news", items_json),
            make_landed_file("board", items_json),
            make_landed_file("trend", trend_json),
        ]
    )

    assert (
        rows(landed_file_audit(spark, source), "finding", "record_cnt")
        == [("ok", 2)] * 3
    )
    assert rows(search_trend_change(spark, source), "this_avg") == [(40,)]
    for job in (news_article_picks, board_post_picks):
        assert rows(job(spark, source), "position", "title") == [(1, "b"), (2, "")]


def test_large_and_high_precision_search_ratios_are_rounded_correctly(spark, lake):
    files = [
        trend("huge", "1e18", "4e17"),
        trend("long", "0.25000000000004", 0.25),
        trend("steep", "1e15", 0.5),
    ]

    changes_df = search_trend_change(spark, lake(landed_files=files))

    assert rows(changes_df, "keyword", "this_avg", "prev_avg", "change_pct") == [
        ("huge", 1e18, 4e17, 150),
        ("long", 0.3, 0.2, 50),
        ("steep", 1e15, 0.5, float(2 * 10**17 - 100)),
    ]
