"""Expose reports as tables for ad hoc Spark SQL queries."""

import re
from collections.abc import Mapping
from datetime import date
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from merchlake.defaults import REVIEW_WEEK
from merchlake.periods import Period
from merchlake.plans.kits import sales, work_orders
from merchlake.plans.orders import claims, paid_lines, products
from merchlake.plans.stock import backcalc, journals, skus
from merchlake.sources.schemas import SCHEMAS
from merchlake.sources.tables import Source, read_table

WORK_ORDER_REPORTS = (
    work_orders.work_order_shipped,
    work_orders.work_order_components,
    work_orders.work_order_kits,
)
PERIOD_REPORTS = (
    backcalc.ledger_backcalc_sku,
    backcalc.ledger_backcalc_partner,
    backcalc.ledger_period_statement,
    journals.ledger_movement_detail,
    *WORK_ORDER_REPORTS,
    sales.bom_lookup,
    sales.component_demand,
    paid_lines.paid_order_lines,
    products.order_products,
    claims.claim_rollup,
)
PERIOD_INDEPENDENT_REPORTS = (
    journals.ledger_relative,
    journals.ledger_first_last,
    skus.sku_directory,
)

# Default bounds for open-ended periods, so that BETWEEN works for every period.
EARLIEST_DAY = date(1600, 1, 1)
LATEST_DAY = date.max


def report_sql(
    spark: SparkSession,
    source: Source,
    *,
    statement: str,
    period: Period = REVIEW_WEEK,
    partner_id: str | int | None = None,
    date_basis: str = "started_at",
    parameters: Mapping[str, object] = MappingProxyType({}),
) -> DataFrame:
    """Run a SQL query with a period's ledgers, work orders and other reports available as tables.

    Reference reports by job name and lake tables by table name. The query may use ``:first_day``, ``:last_day``,
    ``:partner_id`` and any additional ``parameters``; Spark binds them as values, which prevents SQL injection. Reports
    include all partners to allow comparison with overall totals. ``:partner_id`` is null if the partner is missing
    or empty, so filter with ``:partner_id IS NULL OR biz_partner_id = :partner_id``. ``date_basis`` is the delivery
    timestamp column used to assign deliveries to work orders.

    The query and its reports are optimised as one plan. The table names are scoped to this query, so any number of
    queries for different periods can share a session.
    """
    partner_id_text = "" if partner_id is None else str(partner_id).strip()
    builtin_parameters = {
        "first_day": period.first or EARLIEST_DAY,
        "last_day": period.last or LATEST_DAY,
        "partner_id": int(partner_id_text) if partner_id_text else None,
    }
    if conflicting_names := sorted(builtin_parameters.keys() & parameters):
        raise ValueError(
            f"{', '.join(conflicting_names)} can be set only through the period and the partner"
        )
    tables = _build_referenced_tables(spark, source, statement, period, date_basis)
    query = statement.strip().removesuffix(";")
    if tables:
        # Spark substitutes a temporary view for each {placeholder}, so escape the query's own braces by doubling them.
        ctes = ", ".join(f"{name} AS (TABLE {{{name}}})" for name in tables)
        query = f"WITH {ctes} ({query.replace('{', '{{').replace('}', '}}')}\n)"
    return spark.sql(query, builtin_parameters | dict(parameters), **tables)


def _build_referenced_tables(
    spark: SparkSession, source: Source, statement: str, period: Period, date_basis: str
) -> dict[str, DataFrame]:
    """Build only the reports and tables named in the statement, since some reports sample data during planning."""
    tokens = set(re.findall(r"\w+", statement.lower()))
    kwargs_by_job = {
        **dict.fromkeys(PERIOD_INDEPENDENT_REPORTS, {}),
        **dict.fromkeys(PERIOD_REPORTS, {"period": period}),
        **dict.fromkeys(
            WORK_ORDER_REPORTS, {"period": period, "date_basis": date_basis}
        ),
    }
    return {
        **{
            job.__name__: job(spark, source, **kwargs)
            for job, kwargs in kwargs_by_job.items()
            if job.__name__ in tokens
        },
        **{
            table: read_table(spark, source, table)
            for table in SCHEMAS
            if table in tokens
        },
    }
