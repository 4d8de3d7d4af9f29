"""Declared schemas of the lake tables. The first column of each is its key."""

from merchlake.periods import COMPACT_DATE_FORMAT, ISO_DATE_FORMAT

MONEY_TYPE = "decimal(18,2)"

# The date format of each load day column.
LOAD_DAY_FORMATS = {"log_date": COMPACT_DATE_FORMAT, "dt": ISO_DATE_FORMAT}

SCHEMAS = {
    # One row per stock event. Rows with the same id are exact duplicates.
    "stock_usage_ro": """
        id bigint, created_at timestamp_ntz, updated_at timestamp_ntz, sku_id bigint, stock_id bigint,
        type string, before_quantity bigint, after_quantity bigint, delta bigint, ref_type string,
        ref_id bigint, dt string""",
    # The current stock of a SKU in a warehouse.
    "stock_ro": """
        id bigint, created_at timestamp_ntz, updated_at timestamp_ntz, sku_id bigint, warehouse_id bigint,
        physical_quantity bigint, available_quantity bigint, reserved_quantity bigint, version bigint""",
    # One row per SKU, with the SKU group that identifies its owner.
    "sku_ro": """
        id bigint, created_at timestamp_ntz, updated_at timestamp_ntz, name string, sku_code string,
        barcode string, composition_type string, type string, status string, manufacturer_id bigint,
        price_amount string, currency string, deleted_at timestamp_ntz, sku_group_id bigint,
        biz_partner_id bigint, group_created_at timestamp_ntz, group_deleted_at timestamp_ntz""",
    # Bill of materials: the kit sku_id contains quantity units of bundled_sku_id.
    "bundled_sku_ro": """
        id bigint, created_at timestamp_ntz, updated_at timestamp_ntz, sku_id bigint,
        bundled_sku_id bigint, quantity bigint""",
    # One row per payment attempt. Rows with the same id are exact duplicates.
    "payment_ro": f"""
        id bigint, created_at timestamp_ntz, updated_at timestamp_ntz, ref_type string, ref_id bigint,
        user_id bigint, amount {MONEY_TYPE}, canceled_amount {MONEY_TYPE}, requested_currency string,
        payment_method string, payment_method_i18n string, status string, completed_at timestamp_ntz,
        member_key string, user_country string, log_date string""",
    # One row per order.
    "orders_ro": f"""
        id bigint, created_at timestamp_ntz, updated_at timestamp_ntz, user_id bigint, status string,
        completed_at timestamp_ntz, payment_amount {MONEY_TYPE}, payment_currency string,
        base_currency_payment_amount {MONEY_TYPE}, exchange_rates string, device string, user_agent string,
        deleted_at timestamp_ntz, log_date string""",
    # One row per order line, with its bundle, the product as ordered, and its coupons.
    "order_line_ro": f"""
        id bigint, created_at timestamp_ntz, updated_at timestamp_ntz, order_id bigint,
        order_bundle_id bigint, order_product_id bigint, product_item_id bigint, sku_id bigint,
        quantity bigint, amount {MONEY_TYPE}, base_currency_amount {MONEY_TYPE}, option_name string,
        product_item_type string, status string, deleted_at timestamp_ntz, delivery_fee {MONEY_TYPE},
        base_currency_delivery_fee {MONEY_TYPE}, receiver_country string, receiving_type string,
        product_id bigint, product_name string, product_type string, biz_partner_id bigint,
        artist_id bigint, artist_name string, mall_id bigint, mall_name string, project_id bigint,
        coupons array<struct<
            coupon_policy_id: bigint, benefit_type: string, coupon_type: string,
            base_currency_applied_discount_amount: {MONEY_TYPE}, discount_amount: {MONEY_TYPE},
            discount_rate: {MONEY_TYPE}, max_discount_amount: {MONEY_TYPE}, min_applicable_price: {MONEY_TYPE},
            i18n: string>>,
        log_date string""",
    # One row per claimed order line, with its claim header.
    "claim_line_ro": f"""
        id bigint, created_at timestamp_ntz, updated_at timestamp_ntz, claim_id bigint, order_id bigint,
        order_bundle_id bigint, order_line_id bigint, sku_id bigint, quantity bigint, type string,
        claim_updated_at timestamp_ntz, claim_type string, claim_reason string, status string,
        description string, refund_amount {MONEY_TYPE}, refund_currency string,
        delivery_fees array<struct<
            updated_at: timestamp_ntz, refunded_delivery_fee: {MONEY_TYPE}, return_delivery_fee: {MONEY_TYPE}>>,
        log_date string""",
    # One row per item of an outgoing or incoming warehouse order, with its order header.
    "warehouse_item_ro": """
        id bigint, kind string, header_id bigint, created_at timestamp_ntz, updated_at timestamp_ntz,
        completed_at timestamp_ntz, status string, warehouse_id bigint, biz_partner_id bigint,
        ref_type string, ref_id string, order_line_id bigint, sku_id bigint, quantity bigint,
        outgoing_quantity bigint, incoming_quantity bigint, damaged_quantity bigint,
        missing_quantity bigint""",
    # One row per delivery item, with its delivery header.
    "delivery_item_ro": """
        id bigint, created_at timestamp_ntz, delivery_id bigint, sku_id bigint, product_id bigint,
        quantity bigint, order_line_id bigint, item_info string, status string, type string,
        origin_delivery_id bigint, outgoing_id bigint, biz_partner_id bigint, warehouse_id bigint,
        region string, receiver_country string, started_at timestamp_ntz, completed_at timestamp_ntz,
        pre_sale_deliver_start string, order_snapshot string, log_date string""",
    # Master data for partners, artists, malls, contracts, projects and countries; kind is the discriminator column.
    "master_ro": """
        _id bigint, kind string, bizpartnerid bigint, name string, code string, profile string,
        businessmodeltype string, i18n array<string>, subprojects array<string>,
        createdat timestamp_ntz, deletedat timestamp_ntz""",
    # One row per file received from an external source. Rows with the same file_id are exact duplicates.
    "landed_files": """
        file_id bigint, kind string, subject string, week_start date, landed_at timestamp_ntz,
        body string""",
}

# The load day column of each table that is loaded daily. See `LOAD_DAY_FORMATS` for the date formats.
LOAD_DAY_COLUMNS = {
    "stock_usage_ro": "dt",
    **dict.fromkeys(
        (
            "payment_ro",
            "orders_ro",
            "order_line_ro",
            "claim_line_ro",
            "delivery_item_ro",
        ),
        "log_date",
    ),
}

REPLICA_TABLES = tuple(name for name in SCHEMAS if name.endswith("_ro"))

# The header ID column of each denormalized table that repeats header fields on every item row.
HEADER_ID_COLUMNS = {
    "sku_ro": "sku_group_id",
    "order_line_ro": "order_bundle_id",
    "claim_line_ro": "claim_id",
    "warehouse_item_ro": "header_id",
    "delivery_item_ro": "delivery_id",
}
