"""Registry of the jobs that can be run by name, grouped by business area."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from merchlake.plans.catalog import (
    documents,
    lookups,
    profiles,
    relations,
    sync,
    types,
    values,
)
from merchlake.plans.extract import jobs as extracts
from merchlake.plans.fulfilment import backlog, dashboard, deliveries, trace, warehouse
from merchlake.plans.kits import sales as kit_sales
from merchlake.plans.kits import stock_check, structure, work_orders
from merchlake.plans.lake import indexing, publishing, report_sql
from merchlake.plans.models import claim_risk, delivery_time, demand
from merchlake.plans.orders import audits as order_audits
from merchlake.plans.orders import (
    buyers,
    cash,
    claims,
    coupons,
    fx,
    kpi,
    mart_store,
    master_data,
    paid_lines,
    products,
    restatement,
    sales,
)
from merchlake.plans.quality import integrity, landed_files, loads
from merchlake.plans.stock import (
    adjustments,
    audits,
    backcalc,
    chain,
    incremental,
    journals,
    log_index,
    shortages,
    skus,
    traffic,
    valuation,
    verified,
)
from merchlake.plans.weekly import (
    any_period,
    articles,
    commentary,
    exports,
    rank_history,
    reports,
    search,
)
from merchlake.plans.weekly import products as weekly_products
from merchlake.sources import inbox
from merchlake.streaming import orders as live_orders
from merchlake.streaming import search as live_search
from merchlake.streaming import stock as live_stock

Job = Callable[..., DataFrame]

AREAS: dict[str, list[Job]] = {
    "Order mart": [
        mart_store.order_mart,
        mart_store.reload_mart_days,
        mart_store.refresh_order_mart,
        restatement.order_mart_restatement,
        kpi.daily_kpi_report,
        kpi.daily_kpi_excluding_partner,
        paid_lines.paid_order_lines,
        products.order_products,
        claims.claim_rollup,
        coupons.coupon_discounts,
        fx.order_fx_rates,
        master_data.project_business_models,
        master_data.artist_partner_names,
    ],
    "Sales checks and analyses": [
        order_audits.mart_leakage_audit,
        order_audits.order_amount_reconciliation,
        order_audits.double_payments,
        cash.daily_cash_statement,
        sales.partner_sales_rollup,
        sales.products_bought_together,
        claims.product_claim_rates,
        coupons.coupon_policy_performance,
        buyers.buyer_cohort_retention,
        buyers.approx_rolling_buyers,
    ],
    "Stock ledgers": [
        backcalc.ledger_backcalc_sku,
        backcalc.ledger_backcalc_partner,
        backcalc.ledger_period_statement,
        backcalc.daily_stock_position,
        journals.ledger_movement_detail,
        journals.ledger_first_last,
        journals.ledger_relative,
        chain.stock_chain_balances,
        verified.ledger_chain_report,
        verified.ledger_daily_summary,
        incremental.ledger_incremental_merge,
        adjustments.adjustment_csv_load,
        skus.sku_directory,
    ],
    "Stock checks and analyses": [
        verified.ledger_reconciliation,
        audits.ledger_method_comparison,
        audits.balance_chain_breaks,
        audits.snapshot_drift,
        audits.shipped_vs_ledger,
        adjustments.adjustment_reconciliation,
        shortages.stockout_episodes,
        shortages.oversold_order_lines,
        valuation.stock_cover_and_value,
        valuation.stock_age_fifo,
        traffic.heavy_hitter_skus,
    ],
    "Kits": [
        work_orders.work_order_shipped,
        work_orders.work_order_components,
        work_orders.work_order_kits,
        work_orders.work_order_forms,
        stock_check.transfer_order_stock_check,
        kit_sales.bom_lookup,
        kit_sales.kit_sales_backout,
        kit_sales.component_demand,
        structure.kit_buildable_quantity,
        structure.bom_multilevel_explosion,
        structure.component_shortfall,
        structure.kit_families,
    ],
    "Fulfilment": [
        dashboard.sku_dashboard,
        warehouse.sku_fulfilment,
        backlog.warehouse_backlog_history,
        warehouse.inbound_receipt_accuracy,
        trace.order_to_delivery_trace,
        deliveries.delivered_quantities,
        deliveries.delivery_json_fields,
        deliveries.delivery_lead_time_quantiles,
        deliveries.redelivery_chains,
    ],
    "Extracts": [
        extracts.period_extract,
        extracts.refresh_extract_bom,
        extracts.period_order_chain,
        extracts.period_extract_to_dashboard,
        extracts.dashboard_from_extract,
        extracts.row_count_audit,
    ],
    "Weekly report": [
        reports.weekly_report_from_export,
        reports.weekly_report_from_mart,
        any_period.trend_report,
        any_period.period_trend_report,
        commentary.weekly_trend_commentary,
        weekly_products.top_products_by_buyers,
        weekly_products.product_core_keywords,
        exports.product_export_load,
        rank_history.product_rank_history,
        search.search_trend_change,
        search.search_trend_scaled,
        search.search_sales_correlation,
        articles.news_article_picks,
        articles.board_post_picks,
    ],
    "Catalog": [
        profiles.table_profiles,
        types.column_type_inference,
        values.column_enum_detection,
        values.json_key_discovery,
        values.approx_column_cardinality,
        relations.foreign_key_discovery,
        lookups.latest_rows,
        lookups.daily_code_counts,
        lookups.json_field_values,
        documents.schema_doc_columns,
        sync.catalog_diff,
        sync.catalog_sync,
        sync.tables_to_catalog,
    ],
    "Lake upkeep": [
        inbox.land_files,
        landed_files.landed_file_audit,
        loads.load_day_row_counts,
        loads.latest_load_status_counts,
        integrity.referential_integrity_audit,
        indexing.index_loads,
        log_index.append_stock_events,
        log_index.stock_log_load_index,
    ],
    "SQL": [
        report_sql.report_sql,
        publishing.publish_lake,
    ],
    "Predictions": [
        demand.sku_demand_forecast,
        claim_risk.claim_risk_model,
        delivery_time.delivery_time_model,
    ],
    "Streams": [
        live_stock.stream_daily_stock_movement,
        live_stock.stream_stock_balance_upsert,
        live_stock.stream_stockout_alerts,
        live_orders.stream_paid_orders_hourly,
        live_search.stream_search_index_upsert,
    ],
}

JOBS: dict[str, Job] = {job.__name__: job for jobs in AREAS.values() for job in jobs}
