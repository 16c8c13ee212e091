"""Column lists and table schemas."""

# Columns that every order export must have.
REQUIRED_COLUMNS = (
    "order_item_quantity",
    "order_date_dateorders",
    "category_name",
    "days_for_shipping_real",
    "days_for_shipment_scheduled",
    "order_status",
    "sales",
    "order_profit_per_order",
)

# Export columns that are cast to numeric types.
NUMERIC_COLUMNS = (
    "order_item_quantity",
    "days_for_shipping_real",
    "days_for_shipment_scheduled",
    "sales",
    "order_profit_per_order",
    "order_item_discount",
    "order_item_discount_rate",
    "order_item_product_price",
    "order_item_profit_ratio",
    "order_item_total",
)

# Export columns that are trimmed of leading and trailing whitespace.
TEXT_COLUMNS = (
    "category_name",
    "order_status",
    "shipping_mode",
    "customer_country",
    "order_country",
    "market",
    "department_name",
    "product_name",
)

# Columns in which a negative value marks an export as corrupt.
COUNT_COLUMNS = (
    "order_item_quantity",
    "days_for_shipping_real",
    "days_for_shipment_scheduled",
)

# Stock policy metrics, in output column order.
POLICY_STATISTICS = (
    "avg_daily_demand",
    "std_daily_demand",
    "avg_lead_time",
    "std_lead_time",
)
STOCK_LEVELS = ("safety_stock", "cycle_stock", "rop")
POLICY_METRICS = (*POLICY_STATISTICS, *STOCK_LEVELS)

FORECAST_BAND = ("yhat", "yhat_lower", "yhat_upper")
FORECAST_COMPONENTS = ("trend", "weekly", "yearly")

# Common grouping keys. Saved actuals and forecasts name the category column `category`.
CATEGORY = ("category_name",)
PRODUCT = ("product_name",)
SITE = ("site_id",)
SITE_CATEGORY = ("site_id", "category_name")
SITE_SERIES = ("site_id", "category")

ORDER_LINE_TYPES = {
    "order_item_id": "bigint",
    "order_id": "bigint",
    "site_id": "bigint",
    "order_date_dateorders": "string",
    "order_status": "string",
    "category_name": "string",
    "department_name": "string",
    "product_name": "string",
    "market": "string",
    "order_country": "string",
    "customer_country": "string",
    "shipping_mode": "string",
    "days_for_shipping_real": "double",
    "days_for_shipment_scheduled": "double",
    "order_item_quantity": "double",
    "order_item_product_price": "double",
    "sales": "double",
    "order_item_discount_rate": "double",
    "order_item_discount": "double",
    "order_item_total": "double",
    "order_item_profit_ratio": "double",
    "order_profit_per_order": "double",
    "order_note": "string",
}
ORDER_LINE_COLUMNS = tuple(ORDER_LINE_TYPES)
ID_COLUMNS = ("order_item_id", "order_id", "site_id")

# Column types of the persisted order table, shared by all jobs that write to it.
STORED_LINE_TYPES = {
    "file_id": "bigint",
    **ORDER_LINE_TYPES,
    "extra_columns": "map<string,string>",
    "order_date": "date",
}

_ORDER_LINE_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in ORDER_LINE_TYPES.items()
)
_RAW_ORDER_LINE_SCHEMA = ", ".join(f"{name} string" for name in ORDER_LINE_COLUMNS)

TABLE_SCHEMAS = {
    "order_lines": _ORDER_LINE_SCHEMA,
    "order_extract": f"row_id bigint, {_RAW_ORDER_LINE_SCHEMA}",
    "order_updates": (
        "update_id bigint, change_type string, changed_at timestamp_ntz, "
        f"received_at timestamp_ntz, {_ORDER_LINE_SCHEMA}"
    ),
    "extract_files": "file_id bigint, file_name string, received_at timestamp_ntz, content binary",
    "stock_counts": (
        "count_id bigint, site_id bigint, category_name string, counted_at timestamp_ntz, "
        "received_at timestamp_ntz, on_hand double"
    ),
    "saved_policies": (
        "site_id bigint, saved_at timestamp_ntz, line_no int, category_name string, "
        + ", ".join(f"{name} double" for name in POLICY_METRICS)
    ),
    "saved_actuals": "site_id bigint, ds date, y double, category string",
    "saved_forecasts": (
        "site_id bigint, saved_at timestamp_ntz, line_no int, ds date, yhat double, "
        "yhat_lower double, yhat_upper double, category string"
    ),
    "scenario_settings": "scenario_id bigint, service_level string, z double, lt_multiplier double",
}
