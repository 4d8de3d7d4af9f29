"""Predict which sold lines are likely to be cancelled, returned or exchanged."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, floor, lit, log1p, min_by, struct, when

from merchlake.defaults import MODEL_CUTOFF
from merchlake.functions.days import business_day
from merchlake.functions.numbers import clamp_non_negative
from merchlake.operators.skew import find_hot_keys
from merchlake.periods import start_of
from merchlake.plans.models.training import train_and_save_model
from merchlake.plans.orders.book import sold_lines
from merchlake.plans.orders.claims import IS_PURCHASED
from merchlake.sources.output import Output
from merchlake.sources.scratch import materialize, working_folder
from merchlake.sources.tables import Source, read_table

# All of these features are known at purchase time and are used as is.
CATEGORICAL_FEATURES = (
    "option_name",
    "product_type",
    "receiver_country",
    "payment_currency",
    "payment_method",
)

# Nearly all claims are filed within this many days of the purchase.
CLAIM_WINDOW_DAYS = 10


def _build_purchase_features(
    spark: SparkSession, source: Source, cutoff: date
) -> DataFrame:
    """Return every sold line with its features and the timestamp of its first claim."""
    first_payment_attempts = (
        read_table(spark, source, "payment_ro")
        .groupBy(col("ref_id").alias("order_id"))
        .agg(
            min_by("payment_method", struct("created_at", "id")).alias("payment_method")
        )
    )
    orders = read_table(spark, source, "orders_ro").selectExpr(
        "id AS order_id", "payment_currency"
    )
    claims = (
        read_table(spark, source, "claim_line_ro")
        .filter(IS_PURCHASED)
        .groupBy("order_line_id")
        .agg(F.min("created_at").alias("claimed_at"))
    )
    lines = sold_lines(spark, source)
    hot_order_keys = find_hot_keys(lines, "order_id", ["order_line_id"])

    # Lines sold just before the cutoff are right-censored: they had little time to be claimed. Adding the unobserved
    # fraction of the claim window as a feature keeps them from biasing the predicted risk downwards.
    days_observed = datediff(lit(cutoff), business_day("created_at"))
    unobserved_fraction = when(
        days_observed > 0, clamp_non_negative(1 - days_observed / CLAIM_WINDOW_DAYS)
    ).otherwise(0.0)
    return (
        hot_order_keys.join(
            lines, orders.join(first_payment_attempts, "order_id", "left"), "left"
        )
        .join(claims, "order_line_id", "left")
        .select(
            "order_line_id",
            "created_at",
            "claimed_at",
            *CATEGORICAL_FEATURES,
            (col("quantity") > 1).alias("several_units"),
            floor(log1p(clamp_non_negative("base_currency_amount")))
            .cast("string")
            .alias("amount_band"),
            unobserved_fraction.alias("unseen_window"),
        )
    )


def claim_risk_model(
    spark: SparkSession,
    source: Source,
    *,
    out: str | None = None,
    cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Return the predicted claim ``risk`` and actual ``claimed`` label for each line sold on or after ``cutoff``.

    A logistic regression is trained on earlier lines, using only claims made before the cutoff. The model and
    the scores are saved, and the area under the ROC curve is reported.
    """
    output = Output(spark, out)
    cutoff_timestamp = start_of(cutoff)
    features = (*CATEGORICAL_FEATURES, "several_units", "amount_band", "unseen_window")
    # With standardization disabled, regularization shrinks the rare, noisy categories the most.
    estimator = LogisticRegression(
        family="binomial", regParam=0.002, standardization=False, maxIter=50, tol=1e-4
    )

    with working_folder(spark) as scratch_dir:
        purchases = materialize(
            _build_purchase_features(spark, source, cutoff), scratch_dir
        )
        claimed_before_cutoff = when(
            col("claimed_at") < cutoff_timestamp, 1.0
        ).otherwise(0.0)
        training_df = purchases.filter(col("created_at") < cutoff_timestamp).withColumn(
            "label", claimed_before_cutoff
        )
        model = train_and_save_model(
            output, "claim_risk_model", training_df, features, estimator
        )
        scores = model.transform(
            purchases.filter(col("created_at") >= cutoff_timestamp)
        ).select(
            "order_line_id",
            col("claimed_at").isNotNull().cast("int").alias("claimed"),
            vector_to_array("probability")[1].alias("risk"),
        )
        scores = output.write("claim_risk", scores)

    metrics = scores.selectExpr(
        "count(*) AS lines", "avg(claimed) AS claimed_share", "avg(risk) AS mean_risk"
    ).first()
    has_both_classes = metrics.lines and 0 < metrics.claimed_share < 1
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", labelCol="claimed"
    )
    output.report(
        "claim_risk",
        **metrics.asDict(),
        auc=evaluator.evaluate(scores) if has_both_classes else None,
    )
    return scores
