"""Tests for the prediction models: holdout accuracy, absence of data leakage, and edge-case inputs."""

from pathlib import Path
from statistics import fmean

import pytest
from pyspark.sql.functions import col, when

from merchlake.plans.models.claim_risk import claim_risk_model
from merchlake.plans.models.delivery_time import delivery_time_model
from merchlake.plans.models.demand import sku_demand_forecast
from merchlake.sources.schemas import SCHEMAS
from merchlake.sources.tables import read_table
from merchlake.specs import build_spec_sql
from tests.lakes import make_stock_event
from tests.results import report, rows, run_sql

CUTOFF = "'2026-03-29 15:00:00'"
HOLDOUT_TIMESTAMP = "TIMESTAMP_NTZ '2026-04-01'"


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, small_lake, out):
    demand_sql = f"SELECT sku_id, event_day, sum(abs(out_complete_qty)) FROM ({build_spec_sql('stock_events')}) GROUP BY ALL"
    demand = {
        (sku, day.toordinal()): units
        for sku, day, units in run_sql(small_lake, demand_sql)[1]
        if units
    }

    result = sku_demand_forecast(spark, small_lake, out=out)
    forecast = result.collect()

    first_day = min(row.forecast_day for row in forecast).toordinal()
    assert len(forecast) == 7 * len({sku for sku, day in demand if day < first_day})
    for sku, day, actual, naive, predicted in forecast:
        assert (actual, naive) == (
            demand.get((sku, day.toordinal()), 0),
            demand.get((sku, day.toordinal() - 7), 0),
        )
        assert predicted >= 0
    model_mse = fmean((row.forecast_qty - row.actual_qty) ** 2 for row in forecast)
    assert model_mse < fmean((row.naive_qty - row.actual_qty) ** 2 for row in forecast)
    assert sum(row.forecast_qty for row in forecast) == pytest.approx(
        sum(row.actual_qty for row in forecast), rel=0.5
    )
    assert report(out, "demand_forecast")["model_mse"] == pytest.approx(model_mse)

    history = read_table(spark, small_lake, "stock_usage_ro").filter(
        "updated_at < '2026-04-12 15:00:00'"
    )
    history_only_forecast = rows(
        sku_demand_forecast(spark, {"stock_usage_ro": history})
    )
    assert [row[-1] for row in history_only_forecast] == pytest.approx(
        [row[-1] for row in rows(result)]
    )


def test_forecasts_from_a_single_sale(spark, lake):
    events = [
        make_stock_event(1, "2026-04-12 03:00", 14, 0),
        make_stock_event(2, "2026-04-14 03:00", 5, 0, sku_id=2),
    ]
    forecast = rows(
        sku_demand_forecast(spark, lake(stock_usage_ro=events)),
        "sku_id",
        "forecast_qty",
    )
    assert forecast == [(1, pytest.approx(1.35, abs=0.01))] * 7


def test_claim_risk_ranks_holdout_lines_and_ignores_claims_after_cutoff(
    spark, small_lake, out
):
    has_claim_sql = "id IN (SELECT order_line_id FROM claim_line_ro WHERE type = 'PURCHASED') IS TRUE"
    holdout_sql = f"SELECT id, ({has_claim_sql})::INT FROM ({build_spec_sql('sold_lines')}) WHERE sales_day >= DATE '2026-03-30'"

    scores = rows(claim_risk_model(spark, small_lake, out=out))

    assert [score[:2] for score in scores] == sorted(
        run_sql(small_lake, holdout_sql)[1]
    )
    negative_scores, positive_scores = (
        [risk for _, outcome, risk in scores if outcome == label] for label in (0, 1)
    )
    auc = fmean(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    assert auc >= 0.56
    assert fmean(negative_scores + positive_scores) == pytest.approx(
        len(positive_scores) / len(scores), abs=0.05
    )
    assert report(out, "claim_risk")["auc"] == pytest.approx(auc, abs=0.005)
    assert Path(out, "claim_risk_model", "metadata").exists()

    tables = {name: read_table(spark, small_lake, name) for name in SCHEMAS}
    tables["claim_line_ro"] = tables["claim_line_ro"].filter(f"created_at < {CUTOFF}")
    # Add an orphan line with no matching order and nulls in all remaining columns.
    orphan_line = spark.sql(
        f"SELECT -1L id, -1L order_id, 1L quantity, 'CONFIRMED' status, {HOLDOUT_TIMESTAMP} created_at"
    )
    tables["order_line_ro"] = tables["order_line_ro"].unionByName(
        orphan_line, allowMissingColumns=True
    )
    orphan_risk, *history_only_risks = (
        risk for _, _, risk in rows(claim_risk_model(spark, tables))
    )
    assert 0 < orphan_risk < 1
    assert history_only_risks == pytest.approx(
        [risk for _, _, risk in scores], abs=1e-6
    )


def test_delivery_time_model_beats_mean_baseline_and_handles_unseen_countries(
    spark, small_lake, out
):
    items = read_table(spark, small_lake, "delivery_item_ro")
    unseen_items = spark.sql(
        f"SELECT -id AS id, -id AS delivery_id, {HOLDOUT_TIMESTAMP} AS started_at FROM range(1, 3)"
    )
    unseen_items = unseen_items.withColumn(
        "receiver_country", when(col("id") == -1, "ZZ")
    )
    hours_sql = "if(status = 'COMPLETED' AND completed_at >= started_at, epoch(completed_at - started_at) / 3600, NULL)"
    deliveries_sql = (
        "(FROM delivery_item_ro QUALIFY id = min(id) OVER (PARTITION BY delivery_id))"
    )
    _, holdout_rows = run_sql(
        small_lake,
        f"SELECT delivery_id, {hours_sql} FROM {deliveries_sql} WHERE started_at >= {CUTOFF}",
    )
    _, [(mean_hours,)] = run_sql(
        small_lake,
        f"SELECT avg({hours_sql}) FROM {deliveries_sql} WHERE completed_at < {CUTOFF}",
    )

    source = {
        "delivery_item_ro": items.unionByName(unseen_items, allowMissingColumns=True)
    }
    predictions = rows(delivery_time_model(spark, source, out=out))

    assert {row[0]: row[1] for row in predictions} == pytest.approx(
        {-2: None, -1: None, **dict(holdout_rows)}
    )
    assert all(0 < predicted < 1000 for _, _, predicted in predictions)
    labeled_predictions = [
        (actual, predicted)
        for _, actual, predicted in predictions
        if actual is not None
    ]
    model_mae = fmean(
        abs(actual - predicted) for actual, predicted in labeled_predictions
    )
    assert model_mae <= 0.7 * fmean(
        abs(actual - mean_hours) for actual, _ in labeled_predictions
    )
    assert report(out, "delivery_time")["model_mae_hours"] == pytest.approx(model_mae)


def test_model_raises_without_training_examples(spark, lake):
    with pytest.raises(ValueError, match="no examples"):
        delivery_time_model(spark, lake())
