"""Compare sketch-based jobs with exact results on inputs large enough to force approximation."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from merchlake.functions import sketches
from merchlake.plans.catalog.values import approx_column_cardinality
from merchlake.plans.fulfilment.deliveries import delivery_lead_time_quantiles
from merchlake.plans.orders.buyers import approx_rolling_buyers
from merchlake.plans.stock.traffic import heavy_hitter_skus
from merchlake.specs import build_spec_sql
from tests.lakes import NOON
from tests.results import rows, run_sql


@pytest.fixture(autouse=True)
def many_lanes(monkeypatch):
    """Force a two-level sketch merge, even for small tables."""
    monkeypatch.setattr(sketches, "TASKS_PER_LANE", 1)


def close_to(exact):
    return pytest.approx(exact, rel=0.04, abs=1)


def test_column_cardinalities(spark, small_lake):
    profile_sql = f"SELECT table_name, column_name, row_cnt - null_cnt, distinct_cnt FROM ({build_spec_sql('table_profiles')})"
    _, exact = run_sql(small_lake, f"{profile_sql} WHERE distinct_cnt IS NOT NULL")

    estimated = rows(approx_column_cardinality(spark, small_lake))

    assert estimated == [
        (*exact_fields, close_to(distinct_count))
        for *exact_fields, distinct_count in sorted(exact)
    ]
    assert all(
        distinct_count <= non_null_count
        for _, _, non_null_count, distinct_count in estimated
    )


def test_cardinalities_merge_across_tasks_and_include_empty_table_columns(spark):
    df = spark.range(200_000).selectExpr(
        "id", "string(id % 50000) AS name", "int(NULL) AS nothing"
    )

    estimated_df = approx_column_cardinality(
        spark, {"full": df, "none": df.limit(0)}, tables=["full", "none"]
    )

    counts = [row[2:] for row in rows(estimated_df)]
    assert (
        counts
        == [(200_000, close_to(200_000)), (200_000, close_to(50_000))] + [(0, 0)] * 4
    )


def test_rolling_buyers(spark, lake):
    rng = random.Random(4)
    start = datetime(2026, 3, 1)
    days = rng.choices(
        [start + timedelta(day) for day in range(40) if day % 5], k=15_000
    )
    users = [rng.choice([None, 0, rng.randrange(9000)]) for _ in days]
    orders = [
        dict(status="COMPLETED", user_id=user, completed_at=day)
        for user, day in zip(users, days)
    ]
    lines = [
        dict(order_id=order_id, biz_partner_id=rng.choice([None, 1, 1, 2]))
        for order_id in [*range(1, 15_001)] * 2
    ]
    source = lake(orders_ro=orders, order_line_ro=lines)

    _, exact = run_sql(source, build_spec_sql("exact_rolling_buyers"))

    expected = [
        (partner, day, *map(close_to, buyer_counts))
        for partner, day, *buyer_counts in sorted(exact)
    ]
    assert rows(approx_rolling_buyers(spark, source)) == expected


def test_lead_time_quantiles(spark, lake):
    rng = random.Random(5)
    created_at = datetime.fromisoformat(NOON)
    minutes = sorted(int(rng.lognormvariate(8, 1)) for _ in range(8000))
    items = [
        dict(
            delivery_id=delivery_id,
            status="COMPLETED",
            completed_at=created_at + timedelta(minutes=lead_time),
        )
        for delivery_id, lead_time in enumerate([*minutes, -1])
    ]
    extra_items = [item | dict(completed_at=created_at) for item in items[:3000]]

    quantiles_df = delivery_lead_time_quantiles(
        spark, lake(delivery_item_ro=items + extra_items)
    )
    [(warehouse, region, count, *estimates)] = rows(quantiles_df)

    assert (warehouse, region, count) == (None, None, len(minutes))
    for quantile, hours in zip((0.5, 0.9, 0.99), estimates, strict=True):
        assert (
            minutes[math.floor((quantile - 0.002) * count)]
            <= hours * 60
            <= minutes[math.ceil((quantile + 0.002) * count)]
        )


def test_heavy_hitters_when_sku_cardinality_exceeds_sketch_capacity(spark):
    events_df = spark.range(300_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN bigint(sqrt(pmod(hash(id), 40000))) ELSE id + 1000 END AS sku_id",
        f"TIMESTAMP_NTZ '{NOON}' AS updated_at",
    )
    exact = Counter(
        dict(events_df.groupBy("sku_id").count().filter("count > 1").collect())
    )

    estimated = dict(
        rows(
            heavy_hitter_skus(spark, {"stock_usage_ro": events_df}),
            "sku_id",
            "approx_rows",
        )
    )

    assert {sku for sku, count in exact.items() if count >= 600} <= estimated.keys()
    assert all(
        exact[sku] >= 300 and abs(count - exact[sku]) <= 150
        for sku, count in estimated.items()
    )
