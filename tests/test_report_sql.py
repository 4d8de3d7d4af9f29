"""Tests for ad hoc SQL over the reports and the SQL-based stock check."""

from datetime import date

import pytest
from pyspark.errors import ParseException

from merchlake.cli import main
from merchlake.operators.steps import run_all
from merchlake.periods import ALL_DAYS, Period
from merchlake.plans.kits.stock_check import transfer_order_stock_check
from merchlake.plans.lake.report_sql import (
    PERIOD_REPORTS,
    PERIOD_INDEPENDENT_REPORTS,
    report_sql,
)
from tests.lakes import NOON, make_stock_event, make_bom_entry, write_lake
from tests.results import explain_plan, rows, read_stored_rows


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Build a lake where kit 1 (2 x SKU 2, 1 x SKU 3, 0 x SKU 4) is delivered by partner 7 in two weeks of March."""
    deliveries = [
        (7, 1, 2, NOON),
        (7, 1, 1, "2026-03-30 03:00"),
        (8, 2, 5, NOON),
        (8, 1, 9, "2026-04-09 03:00"),
    ]
    return write_lake(
        tmp_path_factory.mktemp("shop"),
        sku_ro=[
            dict(id=1, composition_type="BOM"),
            *(dict(id=sku, name=f"part {sku}") for sku in (2, 3, 4)),
        ],
        bundled_sku_ro=[
            make_bom_entry(1, 2, 2),
            make_bom_entry(1, 3),
            make_bom_entry(1, 4, 0),
        ],
        stock_ro=[
            dict(sku_id=2, physical_quantity=4),
            dict(sku_id=4, physical_quantity=-3),
        ],
        stock_usage_ro=[
            make_stock_event(1, NOON, 2, 8, sku_id=2),
            make_stock_event(2, NOON, 8, 4, sku_id=2),
        ],
        delivery_item_ro=[
            dict(zip(("biz_partner_id", "sku_id", "quantity", "started_at"), row))
            for row in deliveries
        ],
    )


def test_stock_check_compares_demand_across_weeks_with_shared_stock(spark, shop):
    def run_stock_check(partner_id):
        return rows(
            transfer_order_stock_check(
                spark, shop, period=Period.parse("2026-03"), partner_id=partner_id
            )
        )

    all_partner_rows = [
        (7, 2, "part 2", 6, 11, 2, 6, 0, -4, 4, 3),
        (7, 3, "part 3", 3, 3, None, None, None, None, None, None),
        (7, 4, "part 4", 0, 0, -3, 0, 0, 0, -3, 0),
        (8, 2, "part 2", 5, 11, 2, 6, 0, -4, 4, 3),
    ]
    assert run_stock_check(None) == run_stock_check("") == all_partner_rows
    assert run_stock_check(8) == run_stock_check(" 8") == all_partner_rows[3:]
    assert run_stock_check(0) == []


def test_prevents_sql_injection(spark, shop):
    # Synthetic payload that would alter the query if it were interpolated instead of bound.
    payload = "x' OR '1' = '1' --\\' {sku_ro} :partner_id ${spark.app.name}"
    query = (
        "SELECT :name, count(*), '{a:1}' FROM sku_ro WHERE name = :name -- not :partner"
    )

    assert rows(
        report_sql(spark, shop, statement=query, parameters={"name": payload})
    ) == [(payload, 0, "{a:1}")]
    with pytest.raises(ValueError, match="1 OR 1"):
        report_sql(spark, shop, statement="SELECT :partner_id", partner_id="1 OR 1 = 1")
    with pytest.raises(ValueError, match="first_day"):
        report_sql(spark, shop, statement="SELECT 1", parameters={"first_day": "today"})
    with pytest.raises(ParseException):
        report_sql(spark, shop, statement="DROP TABLE sku_ro")


def test_period_binds_parameters_and_filters_reports(spark, shop):
    query = "SELECT :first_day, :last_day, sum(quantity) FROM Work_Order_Kits WHERE week_start <= :last_day;"

    def query_total(period):
        return tuple(
            report_sql(
                spark, shop, statement=query, period=Period.parse(period)
            ).first()
        )

    assert run_all(spark, query_total, ["2026-03-24", "2026-03", "2026-03-25.."]) == {
        "2026-03-24": (date(2026, 3, 24), date(2026, 3, 24), 2),
        "2026-03": (date(2026, 3, 1), date(2026, 3, 31), 3),
        "2026-03-25..": (date(2026, 3, 25), date.max, 10),
    }
    assert not spark.catalog.tableExists("work_order_kits")


def test_date_basis_selects_work_order_timestamp_column(spark, lake):
    delivery = dict(
        sku_id=1, biz_partner_id=7, started_at=NOON, completed_at="2026-03-31 03:00"
    )
    source = lake(
        sku_ro=[dict(id=1, composition_type="BOM")], delivery_item_ro=[delivery]
    )

    def query_weeks(**options):
        query = "SELECT week_start FROM work_order_kits"
        return rows(
            report_sql(
                spark,
                source,
                statement=query,
                period=Period.parse("2026-03"),
                **options,
            )
        )

    assert query_weeks() == [(date(2026, 3, 23),)]
    assert query_weeks(date_basis="completed_at") == [(date(2026, 3, 30),)]
    with pytest.raises(ValueError, match="date_basis"):
        query_weeks(date_basis="started_at OR true")


def test_pushes_down_partner_filter_and_preserves_sort_order(spark, shop):
    query = "FROM work_order_kits SELECT quantity WHERE :partner_id IS NULL OR biz_partner_id = :partner_id ORDER BY 1"

    kits_df = report_sql(spark, shop, statement=query, period=ALL_DAYS, partner_id=7)

    assert "EqualTo(biz_partner_id,7)" in explain_plan(kits_df)
    assert [row.quantity for row in kits_df.collect()] == [1, 2]


def test_every_report_is_queryable_by_name(spark, shop):
    subqueries = ", ".join(
        f"(SELECT count(*) FROM {job.__name__})"
        for job in (*PERIOD_REPORTS, *PERIOD_INDEPENDENT_REPORTS)
    )
    assert len(report_sql(spark, shop, statement=f"SELECT {subqueries}").columns) == 15


def test_cli_runs_sql_statement(spark, shop, out):
    query = "SELECT sku_id FROM ledger_period_statement WHERE closing_stock < :floor AND :partner_id IS NULL"

    main(
        [
            "report_sql",
            shop,
            "--statement",
            query,
            "--partner-id",
            "",
            "--parameters",
            "floor=0",
            "--save",
            out,
        ]
    )

    assert read_stored_rows(out, "") == [{"sku_id": 4}]
