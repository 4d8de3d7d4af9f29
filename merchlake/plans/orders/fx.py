"""Exchange rates, which each order carries as packed text such as ``100JPY/KRW=931.5;KRW/KRW=1.0``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, regexp_substr, when

from merchlake.sources.schemas import MONEY_TYPE
from merchlake.sources.tables import Source, read_table

# The quoted currency pair for each currency. JPY is quoted per 100 units.
CURRENCY_PAIRS = {"JPY": "100JPY/KRW", "USD": "USD/KRW"}

DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)\z"

# Rates matching this pattern fit the widest decimal type that can multiply MONEY_TYPE without precision loss.
SHORT_NUMBER = r"^\d{1,7}(\.\d{1,10})?\z"
SHORT_RATE = "decimal(19,12)"
CONVERTED_AMOUNT_TYPE = "decimal(38,14)"


def extract_exchange_rate() -> Column:
    """Extract an order's raw rate: '1' for KRW, null if the pair is missing, or the currency code if unsupported."""
    currency = col("payment_currency")
    rate = when(currency == "KRW", "1")
    for code, pair in CURRENCY_PAIRS.items():
        rate = rate.when(
            currency == code,
            regexp_substr("exchange_rates", lit(f"(?<={pair}=)[0-9.]+")),
        )
    return rate.otherwise(currency)


def krw_per_unit(currency_col: str) -> Column:
    """Parse ``exchange_rate`` as a double in KRW per currency unit, returning null if it is not numeric."""
    rate = when(col("exchange_rate").rlike(DECIMAL_PATTERN), col("exchange_rate"))
    # Divide by 100 by appending an exponent before the cast, so the value is rounded only once.
    return (
        when(col(currency_col) == "JPY", concat(rate, lit("e-2")))
        .otherwise(rate)
        .cast("double")
    )


def convert_to_krw(amount_col: str, currency_col: str) -> Column:
    """Convert an amount to KRW at the row's ``exchange_rate``, unless it is already in KRW.

    The result is exact for any realistic rate. Rates with more digits fall back to double precision.
    """
    approx_amount = (col(amount_col) * krw_per_unit(currency_col)).try_cast(
        CONVERTED_AMOUNT_TYPE
    )
    converted = coalesce(
        _multiply_by_rate_exact(amount_col, currency_col), approx_amount
    )
    return when(
        col(currency_col) == "KRW", col(amount_col).cast(CONVERTED_AMOUNT_TYPE)
    ).otherwise(converted)


def _multiply_by_rate_exact(amount_col: str, currency_col: str) -> Column:
    """Multiply an amount by its rate in decimal arithmetic, returning null if rounding would be required."""
    rate = when(col("exchange_rate").rlike(SHORT_NUMBER), col("exchange_rate")).cast(
        SHORT_RATE
    )
    return col(amount_col).try_cast(MONEY_TYPE) * when(
        col(currency_col) == "JPY", rate / 100
    ).otherwise(rate).cast(SHORT_RATE)


def order_fx_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's exchange rate and its payment amount converted to KRW without rounding."""
    exact_amount = _multiply_by_rate_exact("payment_amount", "payment_currency").cast(
        "double"
    )
    return (
        read_table(spark, source, "orders_ro")
        .withColumn("exchange_rate", extract_exchange_rate())
        .withColumn("krw_per_unit", krw_per_unit("payment_currency"))
        .withColumn(
            "converted_amount",
            coalesce(exact_amount, col("payment_amount") * col("krw_per_unit")),
        )
        .selectExpr(
            "id AS order_id",
            "payment_currency",
            "exchange_rate",
            "krw_per_unit",
            "converted_amount",
        )
    )
