"""Predict delivery transit time at warehouse dispatch."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    dayname,
    expr,
    greatest,
    lit,
    log,
    when,
)

from merchlake.defaults import MODEL_CUTOFF
from merchlake.functions.days import business_day, hours_between
from merchlake.periods import start_of
from merchlake.plans.fulfilment.deliveries import read_deliveries
from merchlake.plans.models.training import train_and_save_model
from merchlake.sources.output import Output
from merchlake.sources.scratch import materialize, working_folder
from merchlake.sources.tables import Source

FEATURES = ("region", "receiver_country", "warehouse", "weekday")

# Shorter transit times are recording artefacts and would dominate the fit after the log transform.
MIN_TRANSIT_HOURS = 1.0


def _build_delivery_features(spark: SparkSession, source: Source) -> DataFrame:
    is_delivered = expr("status = 'COMPLETED' AND completed_at >= started_at")
    return (
        read_deliveries(
            spark,
            source,
            "status",
            "started_at",
            "completed_at",
            "region",
            "receiver_country",
            "warehouse_id",
        )
        .filter("started_at IS NOT NULL")
        .withColumns(
            {
                "actual_hours": when(
                    is_delivered, hours_between("started_at", "completed_at")
                ),
                "warehouse": col("warehouse_id").cast("string"),
                "weekday": dayname(business_day("started_at")),
            }
        )
    )


def delivery_time_model(
    spark: SparkSession,
    source: Source,
    *,
    out: str | None = None,
    cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Return ``predicted_hours`` and ``actual_hours`` in transit for deliveries started on or after ``cutoff``.

    Fits a linear regression on log transit hours, using deliveries completed before the cutoff. The log
    transform keeps predictions positive and limits the influence of outliers. Saves the model and predictions,
    and reports the mean absolute error of both the model and a training-mean baseline.
    """
    output = Output(spark, out)
    cutoff_ts = start_of(cutoff)
    estimator = LinearRegression(solver="l-bfgs", regParam=0.001, maxIter=50, tol=1e-4)

    with working_folder(spark) as scratch_dir:
        deliveries = materialize(_build_delivery_features(spark, source), scratch_dir)
        train_df = deliveries.filter(
            col("actual_hours").isNotNull() & (col("completed_at") < cutoff_ts)
        )
        label = log(greatest("actual_hours", lit(MIN_TRANSIT_HOURS)))
        model = train_and_save_model(
            output,
            "delivery_time_model",
            train_df.withColumn("label", label),
            FEATURES,
            estimator,
        )
        scored = model.transform(deliveries.filter(col("started_at") >= cutoff_ts))
        predictions = output.write(
            "delivery_time",
            scored.selectExpr(
                "delivery_id", "actual_hours", "exp(prediction) AS predicted_hours"
            ),
        )
        training_mean = train_df.agg(avg("actual_hours")).first()[0]

    metrics = predictions.agg(
        count("actual_hours").alias("arrived_deliveries"),
        avg(F.abs(col("actual_hours") - col("predicted_hours"))).alias(
            "model_mae_hours"
        ),
        avg(F.abs(col("actual_hours") - training_mean)).alias(
            "training_mean_mae_hours"
        ),
    )
    output.report("delivery_time", **metrics.first().asDict())
    return predictions
