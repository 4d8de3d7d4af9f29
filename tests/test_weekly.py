"""Tests for the weekly reports. All products, search responses and articles are synthetic."""

import csv
import io
import json
from datetime import date, timedelta

import pytest

from merchlake.periods import Period
from merchlake.plans.weekly import commentary
from merchlake.plans.weekly.any_period import period_trend_report, trend_report
from merchlake.plans.weekly.articles import board_post_picks, news_article_picks
from merchlake.plans.weekly.exports import product_export_load
from merchlake.plans.weekly.products import top_products_by_buyers
from merchlake.plans.weekly.reports import (
    weekly_report_from_export,
    weekly_report_from_mart,
)
from merchlake.plans.weekly.search import (
    RISING,
    search_sales_correlation,
    search_trend_change,
    search_trend_scaled,
)
from merchlake.specs import build_spec_sql
from tests.lakes import make_order_line, order, payment
from tests.results import assert_same_rows, report, rows, run_sql, read_stored_rows

MONDAY = date(2026, 3, 23)
EXPORT_HEADER = "product_name,artist_name,visitor_cnt,buyer_cnt,order_cnt,gmv"


def make_landed_file(kind, subject, body):
    return dict(kind=kind, subject=subject, week_start=MONDAY, body=body)


def trend(keyword, ratios_by_offset, *extra_entries):
    data = [
        {"period": str(MONDAY + timedelta(offset)), "ratio": ratio}
        for offset, ratio in ratios_by_offset.items()
    ]
    return make_landed_file(
        "trend", keyword, json.dumps({"results": [{"data": [*extra_entries, *data]}]})
    )


def make_news_file(keyword, *days):
    items = [
        {"title": f"<b>Day</b> {day}", "pubDate": f"Mon, {day} Mar 2026 09:00:00 +0900"}
        for day in days
    ]
    return make_landed_file("news", keyword, json.dumps({"items": items}))


def make_product_export(*lines):
    return make_landed_file("product_csv", None, "\n".join([EXPORT_HEADER, *lines]))


def test_trend_change_uses_latest_response_and_reports_malformed_files(
    spark, lake, out
):
    invalid_entries = (
        7,
        None,
        {"period": "2026-03-23", "ratio": "99"},
        {"period": "2026-3-24", "ratio": 99},
    )
    files = [
        trend("broken", {0: 1}),
        make_landed_file("trend", "broken", '{"results":[{"data":['),
        trend("empty", {}),
        trend("halves", {-7: 40, 0: 42.0, 6: 42.1, 7: 99}, *invalid_entries),
    ]

    changes_df = search_trend_change(spark, lake(landed_files=files), out=out)

    assert rows(changes_df) == [
        ("empty", MONDAY, 0, 0, 0, "보합"),
        ("halves", MONDAY, 42.0, 40.0, 5.0, "보합"),
    ]
    assert report(out, "trend_responses")["unusable_files"] == 1
    assert [
        file["file_id"]
        for file in read_stored_rows(out, report(out, "trend_responses")["listed_in"])
    ] == [2]


def test_responses_with_duplicate_json_keys_are_parsed(spark, lake, out):
    point = '{"period":"2026-03-23","ratio":1,"ratio":30}'
    files = [
        make_landed_file(
            "trend",
            "twice",
            f'{{"results":[{{"title":"a","title":"b","data":[{point}]}}]}}',
        ),
        make_landed_file("trend", "no list", f'{{"results":{{"data":[{point}]}}}}'),
        make_landed_file(
            "board",
            "twice",
            '{"items":[{"title":"old","title":"new"},{"title":"plain"}]}',
        ),
        make_landed_file("board", "no list", '{"items":{"title":"old","title":"new"}}'),
    ]
    source = lake(landed_files=files)

    assert rows(search_trend_change(spark, source, out=out), "keyword", "this_avg") == [
        ("twice", 30.0)
    ]
    assert rows(board_post_picks(spark, source), "position", "title") == [
        (1, "new"),
        (2, "plain"),
    ]


def test_news_falls_back_to_older_articles_only_when_week_has_none(spark, lake):
    files = [
        make_news_file("fresh", 30, 29, 23, 22),
        make_news_file("stale", 22, 21, 20, 19, 18, 17),
    ]
    selected_articles = rows(
        news_article_picks(spark, lake(landed_files=files)),
        "keyword",
        "position",
        "title",
    )
    assert [title for _, _, title in selected_articles] == [
        f"Day {day}" for day in (29, 23, 22, 21, 20, 19, 18)
    ]


def test_csv_round_trip_preserves_product_names(spark, lake, out):
    names = ['"Moon"', 'a "b", c', '""', '"', "back\\slash\\", 'x\\",y', "#1", ","]
    csv_buffer = io.StringIO()
    csv_rows = [[name, " 달 ", 1, "", 2, "-3.9"] for name in names]
    csv.writer(csv_buffer).writerows(
        [EXPORT_HEADER.split(","), *csv_rows, ["short", 1]]
    )

    products_df = product_export_load(
        spark,
        lake(
            landed_files=[make_landed_file("product_csv", None, csv_buffer.getvalue())]
        ),
        out=out,
    )

    expected = [(line_no, name, "달", 0, -3) for line_no, name in enumerate(names, 1)]
    assert (
        rows(products_df, "line_no", "product_name", "artist_name", "buyer_cnt", "gmv")
        == expected
    )
    assert [
        (row["file_id"], row["line"])
        for row in read_stored_rows(out, "product_export_quarantine")
    ] == [(1, "short,1")]


@pytest.fixture
def week_of_two_products(lake):
    """Two products tied at a score of exactly 1.2, a tie floating point would miss. Only Cap has valid trend data."""
    files = [
        make_product_export("Cup,Moon,0,2,2,-1", "Cap,Moon,3,0,0,25000"),
        make_landed_file("trend", "Cup", "<html>Bad gateway</html>"),
        trend("Cap", {-1: 10, 0: 10, 6: 30}),
        make_news_file("Moon Cup", 24),
    ]
    return lake(landed_files=files)


def test_ties_preserve_input_order_and_failed_search_nulls_only_trend_fields(
    spark, week_of_two_products, out
):
    products_df = weekly_report_from_export(spark, week_of_two_products, out=out)

    assert rows(
        products_df, "position", "product_name", "gmv_10k", "direction", "news_text"
    ) == [
        (1, "Cup", -1, None, "- [2026-03-24] Day 24: "),
        (2, "Cap", 2, "상승", "관련 뉴스 없음"),
    ]
    cup, cap = sorted(
        read_stored_rows(out, "weekly_export_report"),
        key=lambda record: record["position"],
    )
    assert (cup["trend"], len(cup["articles"])) == (None, 1)
    assert [point["ratio"] for point in cap["trend"]["daily"]] == [10, 30]


def test_weights_and_top_n_are_configurable_and_empty_week_raises(
    spark, week_of_two_products
):
    top_product_df = weekly_report_from_export(
        spark, week_of_two_products, top=1, visitor_weight=1, buyer_weight=0
    )
    assert rows(top_product_df, "product_name", "score") == [("Cap", 3)]
    with pytest.raises(ValueError, match="no product"):
        weekly_report_from_export(spark, week_of_two_products, week=date(2026, 3, 30))


def test_commentary_includes_metrics_and_flags_missing_data(
    spark, week_of_two_products
):
    cup, cap = (
        commentary.weekly_trend_commentary(spark, week_of_two_products)
        .orderBy("position")
        .collect()
    )

    assert "10.0에서 20.0(+100.0%, 상승)" in cap.outside_reaction
    assert cap.link_to_sales.endswith(commentary.LOW_CONVERSION_MESSAGES[RISING])
    assert cap.outlook == commentary.OUTLOOK_UP
    assert "Day 24" in cup.outside_reaction
    assert cup.link_to_sales.endswith(commentary.UNKNOWN_TREND_MESSAGE)
    assert cup.commentary.endswith(commentary.OUTLOOK_UNKNOWN)


def test_mart_report_loads_only_requested_week(spark, tiny_lake, out):
    _, all_week_rows = run_sql(tiny_lake, build_spec_sql("weekly_report_from_mart"))

    actual_rows = weekly_report_from_mart(
        spark, tiny_lake, out=out, week=date(2026, 3, 25), top=2
    ).collect()

    assert_same_rows(
        actual_rows, [row for row in all_week_rows if row[0] == MONDAY and row[1] <= 2]
    )
    assert report(out, "order_mart") == {
        "last_load": "2026-03-23..2026-03-29",
        "finished_days": 7,
    }
    assert len(read_stored_rows(out, "weekly_mart_report")) == 2


def make_purchase_tables(*purchases):
    """Build source tables with one paid order of 100 won per (day of March, user ID, product name) tuple."""
    orders = [
        (order_id, f"2026-03-{day} 03:00", user_id, name)
        for order_id, (day, user_id, name) in enumerate(purchases)
    ]
    return dict(
        payment_ro=[
            payment(order_id, ts, user_id=user_id)
            for order_id, ts, user_id, _ in orders
        ],
        orders_ro=[order(order_id, ts) for order_id, ts, _, _ in orders],
        order_line_ro=[
            make_order_line(order_id, order_id, ts, product_name=name, artist_id=1)
            for order_id, ts, _, name in orders
        ],
        master_ro=[dict(kind="artist", name="Moon", bizpartnerid=1)],
    )


def test_top_products_rank_by_distinct_buyers_and_attribute_gmv_to_first_order_line(
    spark, lake
):
    tables = make_purchase_tables(
        (23, 1, "Cap"),
        (24, 1, "Cap"),
        (29, 2, "Cup"),
        (29, 3, "Cup"),
        (29, 4, ""),
        (30, 1, "Cap"),
    )
    tables["order_line_ro"].append(
        make_order_line(9, 1, product_name="Bag", artist_id=1)
    )
    assert rows(top_products_by_buyers(spark, lake(**tables))) == [
        (MONDAY, 1, "Cup", "Moon", 2, 2, 200),
        (MONDAY, 2, "Bag", "Moon", 1, 1, 0),
        (MONDAY, 3, "Cap", "Moon", 1, 2, 200),
        (date(2026, 3, 30), 1, "Cap", "Moon", 1, 1, 100),
    ]


def test_period_spanning_two_weeks_merges_responses_into_one_report(spark, lake, out):
    def make_news_body(*days):
        return json.dumps(
            {
                "items": [
                    {"title": f"t{day}", "pubDate": f"Mon, {day} Mar 2026"}
                    for day in days
                ]
            }
        )

    next_week = dict(week_start="2026-03-30")
    files = [
        # Each response contributes only the period's days within its own week, plus the same days a week earlier.
        trend("Cap", {1: 99, 2: 30, 7: 99, -6: 99, -5: 10}),
        trend("Cap", {7: 60, 9: 99, 2: 99, 0: 50}) | next_week,
        make_landed_file("news", "Cap", make_news_body(26, 24)),
        make_landed_file("news", "Cap", make_news_body(31)) | next_week,
        make_landed_file("news", "Moon", make_news_body(20)),
        # Intentionally truncated JSON.
        make_landed_file("news", "Moon", make_news_body(30)[:-1]) | next_week,
    ]
    purchase_tables = make_purchase_tables(
        (24, 9, "Cup"), (25, 1, "Cap"), (31, 1, "Cap"), (30, 2, "Cap"), (29, 3, "Cup")
    )

    report_df = trend_report(
        spark,
        lake(landed_files=files, **purchase_tables),
        out=out,
        end_day=date(2026, 3, 31),
    )

    assert set(rows(report_df, "start_day", "end_day")) == {
        (date(2026, 3, 25), date(2026, 3, 31))
    }
    assert rows(
        report_df,
        "position",
        "product_name",
        "buyer_cnt",
        "gmv",
        "product_change_pct",
        "product_news",
    ) == [
        (1, "Cap", 2, 300, 50.0, "- [2026-03-31] t31: \n- [2026-03-26] t26: "),
        (2, "Cup", 1, 100, None, "없음"),
    ]
    assert set(rows(report_df, "artist_news")) == {("- [2026-03-20] t20: ",)}
    assert len(read_stored_rows(out, "period_report")) == 2


def test_monday_to_sunday_period_matches_weekly_report(spark, small_lake, out):
    weekly_rows = (
        weekly_report_from_mart(spark, small_lake, out=out, week=MONDAY)
        .drop("week_start")
        .collect()
    )
    period_df = period_trend_report(
        spark, small_lake, out=out, period=Period.week_of(MONDAY)
    )
    assert_same_rows(period_df.drop("start_day", "end_day").collect(), weekly_rows)


def test_header_mismatch_is_reported_and_file_still_loads(spark, lake, out):
    body = (
        "product_name,artist_name,buyer_cnt,visitor_cnt,order_cnt,gmv\nCup,Moon,1,2,3,4"
    )
    products_df = product_export_load(
        spark, lake(landed_files=[make_landed_file("product_csv", None, body)]), out=out
    )
    assert rows(products_df, "product_name", "visitor_cnt") == [("Cup", 1)]
    (warning,) = read_stored_rows(out, "product_export_quarantine")
    assert (warning["line_no"], warning["reason"]) == (0, "header differs")


def test_first_board_posts_are_selected_and_cleaned_regardless_of_date(spark, lake):
    posts = [
        dict(
            title=" <b>A</b> &amp;quot; ",
            link="l",
            cafename="<Fans>",
            postdate="202001019",
        ),
        dict(postdate="", pubDate="Xxx, 03 Mar 2026 18:40"),
        dict(postdate="2026"),
        *[dict(title="later")] * 3,
    ]
    actual_rows = rows(
        board_post_picks(
            spark,
            lake(
                landed_files=[
                    make_landed_file("board", "Cap", json.dumps({"items": posts}))
                ]
            ),
        )
    )
    assert [row[2:] for row in actual_rows] == [
        (1, "A &quot;", "l", "<Fans>", "20200101"),
        (2, "", "", "", "2026-03-03"),
        (3, "", "", "", ""),
        (4, "later", "", "", ""),
        (5, "later", "", "", ""),
    ]


def test_weekly_trend_points_are_min_max_scaled_in_input_order(spark, lake):
    source = lake(
        landed_files=[
            trend("Cap", {-1: 100, 3: 40, 0: 20, 6: 25, 7: 0}),
            trend("Cup", {0: 5, 1: 5}),
        ]
    )
    assert rows(
        search_trend_scaled(spark, source), "keyword", "position", "ratio", "scaled"
    ) == [
        ("Cap", 1, 40, 1),
        ("Cap", 2, 20, 0),
        ("Cap", 3, 25, 0.25),
        ("Cup", 1, 5, 0),
        ("Cup", 2, 5, 0),
    ]


def test_search_sales_correlation_uses_dates_in_trend_response(spark, lake):
    def make_sale(name, day, quantity, status="CONFIRMED"):
        return dict(
            product_name=name,
            created_at=f"2026-03-{day} 03:00",
            quantity=quantity,
            status=status,
        )

    source = lake(
        landed_files=[
            trend(keyword, {-1: 10, 0: 20, 1: 30}) for keyword in ("Cap", "Cup", "Bag")
        ],
        order_line_ro=[
            make_sale(" Cap ", 23, 2),
            make_sale("Cap", 24, 1),
            make_sale("Cap", 22, 9, "FAILED"),
        ]
        + [make_sale("Cup", 10, 1), make_sale("bag", 23, 1)],
    )
    assert rows(search_sales_correlation(spark, source)) == [
        ("Cap", MONDAY, 3, 3, 0.5),
        ("Cup", MONDAY, 3, 0, None),
    ]
