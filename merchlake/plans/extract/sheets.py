"""Row selection rules for a period extract. A row is *new* if it was created in the period."""

from collections.abc import Callable
from concurrent.futures import Future
from datetime import date
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode

from merchlake.operators.frames import union_by_name
from merchlake.operators.picks import first_per_key
from merchlake.operators.skew import find_hot_keys
from merchlake.periods import COMPACT_DATE_FORMAT, Period
from merchlake.plans.fulfilment.deliveries import with_item_names
from merchlake.plans.stock.adjustments import read_latest_adjustments
from merchlake.sources.load_index import read_period
from merchlake.sources.scratch import materialize
from merchlake.sources.tables import Source, read_table

SHEETS = (
    "stock_usage",
    "stock",
    "adjustment",
    "sku",
    "sku_group",
    "bundled_sku",
    "incoming",
    "incoming_item",
    "outgoing",
    "outgoing_item",
    "delivery",
    "delivery_item",
    "order_bundle",
    "order_line",
    "orders",
)

# Header-level columns, which the lake denormalizes onto each item row.
WAREHOUSE_ORDER_COLUMNS = "created_at updated_at completed_at status warehouse_id biz_partner_id ref_type ref_id".split()
DELIVERY_COLUMNS = """created_at started_at completed_at status type origin_delivery_id outgoing_id biz_partner_id
    warehouse_id region receiver_country pre_sale_deliver_start""".split()
ORDER_BUNDLE = "order_id receiver_country receiving_type delivery_fee base_currency_delivery_fee".split()
SKU_GROUP_COLUMNS = "biz_partner_id group_created_at group_deleted_at".split()

# Filter columns and join keys that determine which rows and headers belong to an extract.
FILTER_COLUMNS = """id created_at updated_at completed_at deleted_at log_date kind status ref_type ref_id header_id sku_id
    outgoing_id delivery_id order_id order_bundle_id""".split()


def stored_once(
    cut: Callable[["Extract"], DataFrame],
) -> Callable[["Extract"], DataFrame]:
    """Materialize a subset of a large table on first use. Other callers block and share the result or exception."""

    @wraps(cut)
    def wrapper(extract: "Extract") -> DataFrame:
        new_future = Future()
        if (cached_future := extract.cuts.setdefault(cut, new_future)) is new_future:
            try:
                new_future.set_result(extract.store(cut(extract)))
            except BaseException as error:
                new_future.set_exception(error)
        return cached_future.result()

    return wrapper


class Extract:
    """Builder for the fifteen `SHEETS` of one period, with one method per sheet. ``id`` is unique within a sheet.

    Each sheet lazily reads only the tables it needs, so a broken table does not affect unrelated sheets.
    Each large table is filtered to the period once and materialized in ``scratch`` for its sheets to reuse. With
    ``ids_only``, only `FILTER_COLUMNS` are materialized and the other columns of those subsets are null.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        period: Period,
        scratch: str | None = None,
        ids_only: bool = False,
    ) -> None:
        self.spark = spark
        self.source = source
        self.period = period
        self.scratch = scratch
        self.ids_only = ids_only
        self.cuts: dict[Callable, Future[DataFrame]] = {}

    def store(self, cut: DataFrame) -> DataFrame:
        """Materialize a table subset and read it back."""
        if not self.ids_only:
            return materialize(cut, self.scratch)
        return materialize(
            cut.select(*(name for name in cut.columns if name in FILTER_COLUMNS)),
            self.scratch,
        ).to(cut.schema)

    def sheet(self, name: str) -> DataFrame:
        """Build the sheet with the given name."""
        if name not in SHEETS:
            raise ValueError(f"unknown sheet {name!r}; choose from {', '.join(SHEETS)}")
        return getattr(self, name)()

    def stock_usage(self) -> DataFrame:
        """Return new stock events, deduplicated by ``id``."""
        return self._new_events().dropDuplicates(["id"])

    def stock(self) -> DataFrame:
        """Return new stock records."""
        return self._new("stock_ro")

    def adjustment(self) -> DataFrame:
        """Return adjustments completed in the period."""
        completed_df = read_latest_adjustments(self.spark, self.source).filter(
            "status = 'COMPLETED'"
        )
        return completed_df.filter(self.period.has_instant("updated_at"))

    def sku(self) -> DataFrame:
        """Return SKUs with stock movements in the period and all kits, including soft-deleted ones."""
        sku_ids_df = union_by_name(
            [self._moved_skus(), self._table("bundled_sku_ro").select("sku_id")]
        )
        return self._table("sku_ro").join(
            sku_ids_df.distinct().toDF("id"), "id", "semi"
        )

    def sku_group(self) -> DataFrame:
        """Return all SKU groups."""
        return _extract_headers(
            self._table("sku_ro"), "sku_group_id", SKU_GROUP_COLUMNS
        )

    def bundled_sku(self) -> DataFrame:
        """Return the bill of materials entries whose kit or component had stock movements in the period."""
        bom_df = self._table("bundled_sku_ro")
        exploded_df = bom_df.withColumn(
            "moved_id", explode(array("sku_id", "bundled_sku_id"))
        )
        # The materialized keys come directly from a scan, so AQE can split partitions skewed by a common component.
        return (
            exploded_df.join(self._moved_skus().toDF("moved_id"), "moved_id", "semi")
            .drop("moved_id")
            .distinct()
        )

    def incoming(self) -> DataFrame:
        """Return the warehouse order headers for `incoming_item`."""
        return _extract_headers(
            self.incoming_item(), "header_id", WAREHOUSE_ORDER_COLUMNS
        )

    def incoming_item(self) -> DataFrame:
        """Return new incoming items that were also completed in the period."""
        received_df = self._new_warehouse_items().filter(
            "kind = 'INCOMING' AND status = 'COMPLETED'"
        )
        return received_df.filter(self.period.has_instant("completed_at"))

    def outgoing(self) -> DataFrame:
        """Return the warehouse order headers for `outgoing_item`."""
        return _extract_headers(
            self.outgoing_item(), "header_id", WAREHOUSE_ORDER_COLUMNS
        )

    def outgoing_item(self) -> DataFrame:
        """Return new outgoing items that were last updated in the period."""
        return self._new_outgoing().filter(self.period.has_instant("updated_at"))

    def delivery(self) -> DataFrame:
        """Return the delivery headers for `delivery_item`."""
        return _extract_headers(
            self._new_delivery_items(), "delivery_id", DELIVERY_COLUMNS
        )

    def delivery_item(self) -> DataFrame:
        """Return new delivery items of new outgoing orders, with item and option names parsed from their JSON."""
        return with_item_names(self._new_delivery_items()).drop("item")

    def order_bundle(self) -> DataFrame:
        """Return the order bundle headers for `order_line`."""
        return _extract_headers(self.order_line(), "order_bundle_id", ORDER_BUNDLE)

    def order_line(self) -> DataFrame:
        """Return new order lines, loaded within a day of the period, for bundles referenced by new outgoing orders."""
        return self._loaded(self._shipped_lines()).filter(
            self.period.has_instant("created_at")
        )

    def orders(self) -> DataFrame:
        """Return orders, loaded within a day of the period, with a line in a bundle referenced by new outgoing orders."""
        order_ids_df = self._shipped_lines().selectExpr("order_id AS id").distinct()
        return self._loaded(self._table("orders_ro")).join(order_ids_df, "id", "semi")

    def _table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source, name)

    def _new(self, table: str) -> DataFrame:
        return read_period(self.spark, self.source, table, self.period, "created_at")

    def _loaded(self, df: DataFrame) -> DataFrame:
        return df.filter(
            self.period.widened(1).has_day_text("log_date", COMPACT_DATE_FORMAT)
        )

    @stored_once
    def _new_events(self) -> DataFrame:
        return self._new("stock_usage_ro")

    @stored_once
    def _moved_skus(self) -> DataFrame:
        return self._new_events().select("sku_id").distinct()

    @stored_once
    def _new_warehouse_items(self) -> DataFrame:
        return self._new("warehouse_item_ro")

    def _new_outgoing(self) -> DataFrame:
        return self._new_warehouse_items().filter("kind = 'OUTGOING'")

    @stored_once
    def _new_delivery_items(self) -> DataFrame:
        outgoing_ids_df = self._new_outgoing().selectExpr("header_id AS outgoing_id")
        return _semi_join_keys(self._new("delivery_item_ro"), outgoing_ids_df)

    @stored_once
    def _shipped_lines(self) -> DataFrame:
        # ref_id is free text; non-numeric values are cast to null and never match.
        bundle_items_df = self._new_outgoing().filter("ref_type = 'ORDER_BUNDLE'")
        bundle_ids_df = bundle_items_df.selectExpr(
            "try_cast(ref_id AS bigint) AS order_bundle_id"
        )
        # These lines can be of any age, but ids increase over time, so a range filter lets Parquet skip most other rows.
        min_id, max_id = bundle_ids_df.selectExpr(
            "min(order_bundle_id)", "max(order_bundle_id)"
        ).first()
        return _semi_join_keys(
            self._table("order_line_ro").filter(
                col("order_bundle_id").between(min_id, max_id)
            ),
            bundle_ids_df,
        )


class RecentSkuExtract(Extract):
    """An ids-only extract whose SKU master is limited to recently created, non-deleted SKUs with stock movements."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        period: Period,
        scratch: str,
        earliest_sku_day: date,
    ) -> None:
        super().__init__(spark, source, period, scratch, ids_only=True)
        self.recent = Period(earliest_sku_day, period.last)

    def sku(self) -> DataFrame:
        """Return recently created, non-deleted SKUs with stock movements in the period."""
        skus_df = (
            self._table("sku_ro")
            .filter("deleted_at IS NULL")
            .filter(self.recent.has_instant("created_at"))
        )
        return skus_df.join(self._moved_skus().toDF("id"), "id", "semi")

    def sku_group(self) -> DataFrame:
        """Return the recently created, non-deleted groups for `sku`."""
        skus_df = (
            self.sku()
            .filter("group_deleted_at IS NULL")
            .filter(self.recent.has_instant("group_created_at"))
        )
        return _extract_headers(skus_df, "sku_group_id", SKU_GROUP_COLUMNS)


def _semi_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` on the single column of ``keys_df``; both sides may have hot keys."""
    (join_key,) = keys_df.columns
    return (
        find_hot_keys(df, join_key, ["id"])
        .join(df, keys_df.distinct(), "semi")
        .select(*df.columns)
    )


def _extract_headers(
    items_df: DataFrame, header_key: str, columns: list[str]
) -> DataFrame:
    """Return one row per header, taken from its first item, with ``header_key`` renamed to ``id``."""
    headers_df = items_df.filter(col(header_key).isNotNull()).select(
        header_key, "id", *columns
    )
    return (
        first_per_key(headers_df, [header_key], ["id"])
        .drop("id")
        .withColumnRenamed(header_key, "id")
    )
