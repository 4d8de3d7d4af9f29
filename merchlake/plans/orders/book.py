"""Order mart inputs: source table filters and business day assignment."""

from collections.abc import Iterable
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from merchlake.functions.days import business_day, load_day, is_loaded_on_time
from merchlake.operators.frames import union_by_name
from merchlake.operators.layout import DayPartitioning, plan_day_partitions
from merchlake.operators.skew import (
    HotKeys,
    broadcast_if_small,
    find_hot_values,
    is_broadcastable,
)
from merchlake.operators.steps import run_all
from merchlake.periods import ALL_DAYS, COMPACT_DATE_FORMAT, Period
from merchlake.plans.orders.master_data import (
    artist_partner_names,
    project_business_models,
)
from merchlake.sources.tables import Source, read_table

# Matches successful payments, including those cancelled later. Excludes null statuses.
IS_PAID = "status <> 'REQUESTED'"

# Matches order lines that count as sales outside the mart.
IS_SOLD = "status IN ('COMPLETED', 'CONFIRMED') AND deleted_at IS NULL"

SALES_TABLES = ("payment_ro", "orders_ro", "order_line_ro")

# Cached properties that each trigger a small Spark job, for payment matching and for the full mart respectively.
MATCHING_PROBES = (
    "artist_names",
    "project_models",
    "hot_in_lines",
    "orders_with_many_payments",
)
MART_PROBES = (
    *MATCHING_PROBES,
    "hot_in_claims",
    "bundles_stay_in_orders",
    "has_few_names",
)

# Estimated row size of an order line after all mart joins: about 60 columns of 8 bytes.
MART_ROW_BYTES = 512


def sold_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read the order lines that count as sales outside the mart, renaming ``id`` to ``order_line_id``."""
    return (
        read_table(spark, source, "order_line_ro")
        .filter(IS_SOLD)
        .withColumnRenamed("id", "order_line_id")
    )


def get_last_closed_day(spark: SparkSession, source: Source, since: date) -> date:
    """Return the last day closed to late-arriving rows if it is on or after ``since``, otherwise an earlier day.

    A day closes when the next day's load is complete, which is inferred from the start of a later load. Tables
    are replicated independently, so all must have reached that point. Claims can be sparse, so they do not block
    closing if none were loaded around or after ``since``.
    """
    is_recent = Period(since).widened(1).has_day_text("log_date", COMPACT_DATE_FORMAT)
    loads = union_by_name(
        read_table(spark, source, table)
        .filter(is_recent)
        .select(lit(table).alias("table"), "log_date")
        for table in (*SALES_TABLES, "claim_line_ro")
    )
    latest_load_days = dict.fromkeys(SALES_TABLES, since)
    # Collects only one row per table and load day.
    for table, day in loads.distinct().select("table", load_day()).collect():
        latest_load_days[table] = max(latest_load_days.get(table, since), day or since)
    return min(latest_load_days.values()) - timedelta(days=2)


class OrderMartInputs:
    """Order mart inputs for a period, each prepared once and shared across the mart's steps.

    A row is included only if it was loaded within one day of its business day, so building a period
    requires only its own load days plus one on each side.
    """

    def __init__(
        self, spark: SparkSession, source: Source, period: Period = ALL_DAYS
    ) -> None:
        self.spark = spark
        self.source = source
        self.period = period
        self._loaded: dict[str, DataFrame] = {}

    def loaded(self, table: str) -> DataFrame:
        """Return a table filtered to the load days that can contain rows for the period."""
        if table not in self._loaded:
            load_day_filter = self.period.widened(1).has_day_text(
                "log_date", COMPACT_DATE_FORMAT
            )
            self._loaded[table] = read_table(self.spark, self.source, table).filter(
                load_day_filter
            )
        return self._loaded[table]

    def dated(self, table: str, timestamp_col: str) -> DataFrame:
        """Return a table's on-time rows for the period, with the business day of ``timestamp_col`` as ``dt``."""
        return (
            self.loaded(table)
            .filter(self.period.has_instant(timestamp_col))
            .withColumn("dt", business_day(timestamp_col))
            .filter(is_loaded_on_time("dt"))
        )

    @cached_property
    def payments(self) -> DataFrame:
        """Successful payments, dated by completion day. Not deduplicated."""
        return self.dated("payment_ro", "completed_at").filter(IS_PAID)

    @cached_property
    def orders(self) -> DataFrame:
        """Completed orders, dated by completion day."""
        return self.dated("orders_ro", "completed_at").filter("status = 'COMPLETED'")

    @cached_property
    def lines(self) -> DataFrame:
        """Order lines in any status, dated by creation day."""
        return self.dated("order_line_ro", "created_at")

    @cached_property
    def artist_names(self) -> DataFrame:
        """The `artist_partner_names` lookup, broadcast if small enough."""
        return broadcast_if_small(artist_partner_names(self.spark, self.source))

    @cached_property
    def project_models(self) -> DataFrame:
        """The `project_business_models` lookup, broadcast if small enough."""
        return broadcast_if_small(project_business_models(self.spark, self.source))

    @cached_property
    def countries(self) -> DataFrame:
        """Country lookup with ``code`` and ``name`` columns."""
        return (
            read_table(self.spark, self.source, "master_ro")
            .filter("kind = 'country'")
            .select("code", "name")
        )

    @cached_property
    def hot_in_lines(self) -> dict[str, HotKeys]:
        """Hot order, bundle and order product keys with too many lines for one task."""
        return find_hot_values(
            self.loaded("order_line_ro"),
            ["order_id", "order_bundle_id", "order_product_id"],
        )

    @cached_property
    def hot_in_claims(self) -> dict[str, HotKeys]:
        """Hot order and order line keys with too many claims for one task."""
        return find_hot_values(
            self.loaded("claim_line_ro"), ["order_id", "order_line_id"]
        )

    @cached_property
    def orders_with_many_payments(self) -> HotKeys:
        """Hot order keys with too many payments for one task."""
        return find_hot_values(self.loaded("payment_ro"), ["ref_id"])["ref_id"].renamed(
            "order_id", ["payment_id"]
        )

    @property
    def orders_with_many_lines(self) -> HotKeys:
        """Hot order keys from `hot_in_lines`, configured for a skew join."""
        return self.hot_in_lines["order_id"].renamed("order_id", ["order_line_id"])

    @property
    def orders_with_many_claims(self) -> HotKeys:
        """Hot order keys from `hot_in_claims`, configured for a skew join."""
        return self.hot_in_claims["order_id"].renamed("order_id", ["order_line_id"])

    @cached_property
    def bundles_stay_in_orders(self) -> bool:
        """Whether every bundle belongs to a single order, as expected."""
        by_bundle = self.loaded("order_line_ro").groupBy("order_bundle_id")
        return (
            by_bundle.agg(expr("min(order_id) < max(order_id) AS is_shared"))
            .filter("is_shared")
            .count()
            == 0
        )

    @cached_property
    def has_few_names(self) -> bool:
        """Whether the artist and country lookups are small enough to broadcast, avoiding a shuffle."""
        return is_broadcastable(
            artist_partner_names(self.spark, self.source)
        ) and is_broadcastable(self.countries)

    @cached_property
    def layout(self) -> DayPartitioning:
        """The mart's partitioning per day, sized for its order lines plus any hot-key payments."""
        hot_payments = self.payments.withColumnRenamed("ref_id", "order_id").filter(
            self.orders_with_many_payments.is_hot()
        )
        return plan_day_partitions(
            union_by_name(df.select("dt") for df in (self.lines, hot_payments)),
            "dt",
            MART_ROW_BYTES,
        )

    def probe(self, property_names: Iterable[str]) -> None:
        """Evaluate the named properties concurrently, for a job that needs all of them."""
        run_all(self.spark, lambda name: getattr(self, name), property_names)
