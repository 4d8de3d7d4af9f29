"""Forecast daily shipped units per SKU for the next week.

Most SKUs sell only a few units a week, too few to estimate their own weekly seasonality. The model therefore
multiplies each SKU's exponentially smoothed level by weekday factors pooled across all SKUs. Both are simple
aggregates, so days without sales do not need to be zero-filled.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    lit,
    pmod,
    when,
)

from merchlake.defaults import FORECAST_START
from merchlake.functions.numbers import total
from merchlake.periods import Period
from merchlake.plans.stock.events import (
    aggregate_daily_movements,
    filter_shipments,
    read_stock_log,
)
from merchlake.sources.output import Output
from merchlake.sources.scratch import materialize, working_folder
from merchlake.sources.tables import Source

DAYS_PER_WEEK = 7

# Smoothing half-life: the weight of a day's demand in the level halves after this many days.
HALF_LIFE_DAYS = 14.0

# Average a new SKU's sales over at least this many days, because launch sales overstate its demand.
MIN_HISTORY_DAYS = 14


def sku_demand_forecast(
    spark: SparkSession,
    source: Source,
    *,
    out: str | None = None,
    first_day: date = FORECAST_START,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast daily shipped units for the seven days from ``first_day``, for each SKU with sales history.

    The model uses only data before ``first_day``. ``actual_qty`` is the shipped quantity and ``naive_qty`` is the
    quantity shipped a week earlier. Reports the mean squared error of the model and of this seasonal naive baseline.
    """
    output = Output(spark, out)
    read_period = Period(last=first_day + timedelta(days=DAYS_PER_WEEK - 1))
    # Days are offsets from first_day (day 0), so historical days are negative.
    shipped = (
        aggregate_daily_movements(
            filter_shipments(read_stock_log(spark, source, read_period))
        )
        .select(
            "sku_id",
            datediff("event_day", lit(first_day)).alias("day"),
            col("shipped_units").alias("units"),
        )
        .filter("units > 0")
    )
    with working_folder(spark) as scratch_dir:
        forecast = output.write(
            "demand_forecast",
            _compute_forecast(
                materialize(shipped, scratch_dir), first_day, half_life_days
            ),
        )

    metrics = forecast.selectExpr(
        "avg(pow(forecast_qty - actual_qty, 2)) AS model_mse",
        "avg(pow(naive_qty - actual_qty, 2)) AS naive_mse",
        "sum(forecast_qty) AS forecast_total",
        "sum(actual_qty) AS actual_total",
    )
    output.report("demand_forecast", **metrics.first().asDict())
    return forecast


def _compute_forecast(
    demand: DataFrame, first_day: date, half_life_days: float
) -> DataFrame:
    day, days_ahead = col("day"), col("ahead")
    decay = 0.5 ** (1 / half_life_days)
    weight_sum = (1 - F.pow(decay, greatest(-F.min(day), lit(MIN_HISTORY_DAYS)))) / (
        1 - decay
    )
    weekday_factors = _compute_weekday_factors(demand.filter(day < 0))
    return (
        demand.groupBy("sku_id")
        .agg(
            F.min(day).alias("first_sale"),
            (total(col("units") * F.pow(decay, -1 - day), day < 0) / weight_sum).alias(
                "level"
            ),
            array(
                *(
                    total("units", day == offset)
                    for offset in range(-DAYS_PER_WEEK, DAYS_PER_WEEK)
                )
            ).alias("two_weeks"),
        )
        .filter("first_sale < 0")
        .withColumn("ahead", explode(lit(list(range(DAYS_PER_WEEK)))))
        .select(
            "sku_id",
            date_add(lit(first_day), days_ahead).alias("forecast_day"),
            get("two_weeks", days_ahead + DAYS_PER_WEEK).alias("actual_qty"),
            get("two_weeks", days_ahead).alias("naive_qty"),
            (col("level") * get(weekday_factors, days_ahead)).alias("forecast_qty"),
        )
    )


def _compute_weekday_factors(history: DataFrame) -> Column:
    """Return each forecast day's ratio of weekday mean to overall mean demand, or 1 for an unseen weekday."""
    units = col("units")
    daily_demand = history.groupBy("day").agg(F.sum("units").alias("units"))
    factors = (
        avg(when(pmod("day", DAYS_PER_WEEK) == offset, units)) / avg(units)
        for offset in range(DAYS_PER_WEEK)
    )
    return daily_demand.agg(
        array(*(coalesce(factor, lit(1.0)) for factor in factors))
    ).scalar()
