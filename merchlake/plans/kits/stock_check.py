"""Check transfer orders against the stock ledger using analyst-style Spark SQL."""

from pyspark.sql import DataFrame, SparkSession

from merchlake.defaults import REVIEW_WEEK
from merchlake.periods import Period
from merchlake.plans.lake.report_sql import report_sql
from merchlake.sources.tables import Source

# Filter by partner last, since a SKU's total demand spans all partners. Each window partition has one row per partner.
STOCK_SHORTAGE_SQL = """
WITH needs AS (
    SELECT biz_partner_id, sku_id, sku_name,
           sum(quantity) AS need_qty,
           sum(sum(quantity)) OVER (PARTITION BY sku_id) AS total_need_qty
    FROM work_order_components
    GROUP BY biz_partner_id, sku_id, sku_name
), ledger AS (
    SELECT *, greatest(opening_stock + incoming_qty + adjustment_qty, 0) AS supply
    FROM ledger_period_statement
)
SELECT biz_partner_id, sku_id, sku_name, need_qty, total_need_qty,
       opening_stock, incoming_qty, adjustment_qty, out_complete_qty, closing_stock,
       nvl2(supply, greatest(total_need_qty - supply, 0), NULL) AS uncovered_qty
FROM needs LEFT JOIN ledger USING (sku_id)
WHERE :partner_id IS NULL OR biz_partner_id = :partner_id
"""


def transfer_order_stock_check(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = REVIEW_WEEK,
    partner_id: str | int | None = None,
    statement: str | None = None,
) -> DataFrame:
    """Return the component demand and stock shortfall for each partner's deliveries in a period.

    Partners share a SKU's stock, so ``uncovered_qty`` compares their combined demand with opening stock plus
    receipts and adjustments. It is null for a SKU without a ledger row. ``partner_id`` filters rows without changing
    their values. Pass a custom ``statement`` for `report_sql` to apply a different rule.
    """
    return report_sql(
        spark,
        source,
        statement=statement or STOCK_SHORTAGE_SQL,
        period=period,
        partner_id=partner_id,
    )
