"""DuckDB SQL equivalents of the table loads."""

from depotlens.plans.common_sql import (
    is_blank_or_parsed,
    day,
    within_length_limits,
    known,
    parse_timestamp,
    empty_to_null,
)

PRIMARY_KEYS = {
    "suppliers": "supplier_id",
    "supply_items": "item_id",
    "warehouses": "warehouse_id",
    "stock_levels": "stock_level_id",
    "purchase_orders": "order_id",
    "order_items": "order_item_id",
    "shipments": "shipment_id",
    "shipment_reports": "report_id",
    "supplier_reviews": "review_id",
    "maintenance_logs": "log_id",
    "procurement_documents": "document_id",
    "user_questions": "question_id",
}

PARENT_TABLES = {
    "supply_items": ["suppliers"],
    "stock_levels": ["supply_items", "warehouses"],
    "order_items": ["purchase_orders", "supply_items"],
    "shipments": ["warehouses"],
    "shipment_reports": ["shipments"],
    "supplier_reviews": ["suppliers"],
    "maintenance_logs": ["supply_items"],
    "procurement_documents": ["suppliers"],
}


def _build_validation_rules(
    dates: tuple = (), times: tuple = (), **max_lengths: int
) -> dict[str, str]:
    """Map each rejection reason to the SQL predicate that a valid row must satisfy."""
    return (
        {
            f"{name} exceeds {limit}": within_length_limits(**{name: limit})
            for name, limit in max_lengths.items()
        }
        | {
            f"{name} is not a valid date": is_blank_or_parsed(day(name), name)
            for name in dates
        }
        | {
            f"{name} is not a valid time": is_blank_or_parsed(
                parse_timestamp(name), name
            )
            for name in times
        }
    )


_VALUE_RULES = {
    "suppliers": _build_validation_rules(
        times=("contract_start_date", "contract_end_date"),
        supplier_name=100,
        contact_name=100,
        contact_phone=20,
        contact_email=100,
        address=255,
    ),
    "supply_items": _build_validation_rules(item_name=100, item_type=50),
    "warehouses": _build_validation_rules(warehouse_location=100, manager_name=100),
    "purchase_orders": _build_validation_rules(
        ("order_date", "expected_delivery"), actual_delivery=50, status=20
    ),
    "shipments": _build_validation_rules(
        ("shipment_date",), destination=100, shipment_status=50
    ),
    "shipment_reports": _build_validation_rules(submitted_by=100),
    "supplier_reviews": _build_validation_rules(submitted_by=100),
    "procurement_documents": _build_validation_rules(
        times=("date_uploaded",), document_name=100
    ),
    "user_questions": _build_validation_rules(question_text=500),
}

_RULES = {
    table: {f"{key} is null": f"{key} IS NOT NULL", **_VALUE_RULES.get(table, {})}
    for table, key in PRIMARY_KEYS.items()
}


def valid_rows_sql(table: str, parent_prefix: str = "") -> str:
    """Build a subquery of distinct valid rows, without enforcing primary key uniqueness."""
    fk_checks = [
        known(PRIMARY_KEYS[parent], parent_prefix + parent)
        for parent in PARENT_TABLES.get(table, [])
    ]
    conditions = " AND ".join([*_RULES[table].values(), *fk_checks])
    return f"(SELECT DISTINCT * FROM {table} WHERE {conditions})"


LOAD_SUPPLIERS = f"""
SELECT supplier_id,
       {empty_to_null("supplier_name", "contact_name", "contact_phone", "contact_email", "address")},
       {parse_timestamp("contract_start_date")} AS contract_start_date,
       {parse_timestamp("contract_end_date")} AS contract_end_date
FROM {valid_rows_sql("suppliers")}"""

LOAD_SUPPLY_ITEMS = f"""
SELECT * REPLACE ({empty_to_null("item_name", "item_type", "weight_category")})
FROM {valid_rows_sql("supply_items")}"""

LOAD_WAREHOUSES = f"""
SELECT * REPLACE ({empty_to_null("warehouse_location", "manager_name")}) FROM {valid_rows_sql("warehouses")}"""

LOAD_STOCK_LEVELS = f"SELECT * FROM {valid_rows_sql('stock_levels')}"

LOAD_ORDER_ITEMS = f"SELECT * FROM {valid_rows_sql('order_items')}"

LOAD_PURCHASE_ORDERS = f"""
SELECT order_id, {day("order_date")} AS order_date, {day("expected_delivery")} AS expected_delivery,
       {empty_to_null("actual_delivery")}, {day("actual_delivery")} AS actual_delivery_date,
       supplier_id, {empty_to_null("status")}
FROM {valid_rows_sql("purchase_orders")}"""

LOAD_SHIPMENTS = f"""
SELECT DISTINCT ON (shipment_id) *
FROM (SELECT shipment_id, {day("shipment_date")} AS shipment_date, warehouse_id,
             {empty_to_null("destination", "shipment_status")}
      FROM {valid_rows_sql("shipments")})
ORDER BY shipment_id, shipment_date, warehouse_id, destination, shipment_status"""

_LOAD_STATS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS input_rows,
               (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
               (SELECT count(DISTINCT {key}) FROM loaded_{table}) AS loaded_rows"""
    for table, key in PRIMARY_KEYS.items()
)

LOAD_ALL_TABLES = f"""
WITH {", ".join(f"loaded_{table} AS {valid_rows_sql(table, 'loaded_')}" for table in PRIMARY_KEYS)}
SELECT table_name, input_rows, input_rows - distinct_rows AS repeated_rows,
       distinct_rows - loaded_rows AS rejected_rows, loaded_rows
FROM ({_LOAD_STATS})"""

RULE_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{reason}' AS reject_reason, count(*) AS row_count
        FROM {table} WHERE NOT ({condition}) HAVING count(*) > 0"""
    for table, rules in _RULES.items()
    for reason, condition in rules.items()
)
