"""Supply chain table definitions: source feed schemas and load validation rules."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

VECTOR_TYPE = "array<float>"
QUANTITY_TYPE = "decimal(28,6)"
PRICE_TYPE = "decimal(10,2)"

# Dimension of the embeddings in the source feeds. They are only comparable with each other.
FEED_DIMENSION = 96


@dataclass(frozen=True)
class TableSpec:
    """Schema and load rules for a table.

    Attributes:
        columns: Name and type of each column in the feed.
        key: The primary key, or None for a table that is not deduplicated.
        repeats: Whether the feed is known to contain duplicate keys.
        limits: Maximum string length per column, in code points.
        days, times: String columns that must parse as, and are stored as, dates or timestamps.
        lenient_days: String columns stored unchanged, alongside a parsed ``<name>_date`` column.
        parents: Foreign keys, as a mapping from column to referenced table.
        precedence: Sort columns for deduplication. The first row for each key is loaded.
        text, vector: The free-text column and its embedding column.
        feed: The shared feed to read from, if any, filtered to ``edge_label`` = the table name.
    """

    name: str
    key: str | None
    columns: Mapping[str, str]
    repeats: bool = False
    limits: Mapping[str, int] = field(default_factory=dict)
    days: tuple[str, ...] = ()
    times: tuple[str, ...] = ()
    lenient_days: tuple[str, ...] = ()
    parents: Mapping[str, str] = field(default_factory=dict)
    precedence: tuple[str, ...] = ()
    text: str | None = None
    vector: str | None = None
    feed: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


# Tables in a regular load, ordered so that parent tables precede their children.
CORE_TABLES = (
    TableSpec(
        "suppliers",
        key="supplier_id",
        columns={
            "supplier_id": "bigint",
            "supplier_name": "string",
            "contact_name": "string",
            "contact_phone": "string",
            "contact_email": "string",
            "address": "string",
            "contract_start_date": "string",
            "contract_end_date": "string",
        },
        limits={
            "supplier_name": 100,
            "contact_name": 100,
            "contact_phone": 20,
            "contact_email": 100,
            "address": 255,
        },
        times=("contract_start_date", "contract_end_date"),
    ),
    TableSpec(
        "supply_items",
        key="item_id",
        columns={
            "item_id": "bigint",
            "item_name": "string",
            "item_type": "string",
            "unit_price": PRICE_TYPE,
            "quantity_in_stock": "bigint",
            "supplier_id": "bigint",
            "weight_category": "string",
        },
        limits={"item_name": 100, "item_type": 50},
        parents={"supplier_id": "suppliers"},
    ),
    TableSpec(
        "warehouses",
        key="warehouse_id",
        columns={
            "warehouse_id": "bigint",
            "warehouse_location": "string",
            "capacity": QUANTITY_TYPE,
            "manager_name": "string",
            "supplier_id": "bigint",
        },
        limits={"warehouse_location": 100, "manager_name": 100},
    ),
    TableSpec(
        "stock_levels",
        key="stock_level_id",
        columns={
            "stock_level_id": "bigint",
            "item_id": "bigint",
            "warehouse_id": "bigint",
            "quantity_in_stock": QUANTITY_TYPE,
        },
        parents={"item_id": "supply_items", "warehouse_id": "warehouses"},
    ),
    TableSpec(
        "purchase_orders",
        key="order_id",
        columns={
            "order_id": "bigint",
            "order_date": "string",
            "expected_delivery": "string",
            "actual_delivery": "string",
            "supplier_id": "bigint",
            "status": "string",
        },
        limits={"actual_delivery": 50, "status": 20},
        days=("order_date", "expected_delivery"),
        lenient_days=("actual_delivery",),
    ),
    TableSpec(
        "order_items",
        key="order_item_id",
        columns={
            "order_item_id": "bigint",
            "order_id": "bigint",
            "item_id": "bigint",
            "quantity_ordered": QUANTITY_TYPE,
            "price_per_unit": PRICE_TYPE,
        },
        repeats=True,
        parents={"order_id": "purchase_orders", "item_id": "supply_items"},
    ),
    TableSpec(
        "shipments",
        key="shipment_id",
        columns={
            "shipment_id": "bigint",
            "shipment_date": "string",
            "warehouse_id": "bigint",
            "destination": "string",
            "shipment_status": "string",
        },
        repeats=True,
        limits={"destination": 100, "shipment_status": 50},
        days=("shipment_date",),
        parents={"warehouse_id": "warehouses"},
        precedence=("shipment_date", "warehouse_id", "destination", "shipment_status"),
    ),
    TableSpec(
        "shipment_reports",
        key="report_id",
        columns={
            "report_id": "bigint",
            "shipment_id": "bigint",
            "report_text": "string",
            "report_date": "timestamp_ntz",
            "submitted_by": "string",
            "report_text_vector": VECTOR_TYPE,
        },
        repeats=True,
        limits={"submitted_by": 100},
        parents={"shipment_id": "shipments"},
        text="report_text",
        vector="report_text_vector",
    ),
    TableSpec(
        "supplier_reviews",
        key="review_id",
        columns={
            "review_id": "bigint",
            "supplier_id": "bigint",
            "review_text": "string",
            "rating": "decimal(2,1)",
            "review_date": "timestamp_ntz",
            "submitted_by": "string",
            "supply_review_vector": VECTOR_TYPE,
            "transit_delay_category": "string",
        },
        limits={"submitted_by": 100},
        parents={"supplier_id": "suppliers"},
        text="review_text",
        vector="supply_review_vector",
    ),
    TableSpec(
        "maintenance_logs",
        key="log_id",
        columns={
            "log_id": "bigint",
            "item_id": "bigint",
            "maintenance_date": "date",
            "log_text": "string",
            "technician_id": "bigint",
            "next_service_date": "date",
            "log_text_vector": VECTOR_TYPE,
        },
        repeats=True,
        parents={"item_id": "supply_items"},
        text="log_text",
        vector="log_text_vector",
    ),
    TableSpec(
        "procurement_documents",
        key="document_id",
        columns={
            "document_id": "bigint",
            "document_name": "string",
            "document_text": "string",
            "supplier_id": "bigint",
            "date_uploaded": "string",
            "document_text_vector": "string",
        },
        repeats=True,
        limits={"document_name": 100},
        times=("date_uploaded",),
        parents={"supplier_id": "suppliers"},
        precedence=("date_uploaded", "document_name", "document_text", "supplier_id"),
        text="document_text",
        vector="document_text_vector",
    ),
    TableSpec(
        "user_questions",
        key="question_id",
        columns={
            "question_id": "bigint",
            "question_text": "string",
            "question_vector": VECTOR_TYPE,
        },
        limits={"question_text": 500},
        text="question_text",
        vector="question_vector",
    ),
)

# Tables delivered separately from the regular load.
EXTRA_TABLES = (
    TableSpec(
        "personnel",
        key="personnel_id",
        columns={
            "personnel_id": "bigint",
            "first_name": "string",
            "last_name": "string",
            "rank": "string",
            "role": "string",
            "assigned_warehouse": "bigint",
        },
        limits={"first_name": 50, "last_name": 50, "rank": 30, "role": 100},
        parents={"assigned_warehouse": "warehouses"},
    ),
    TableSpec(
        "shipment_items",
        key="shipment_item_id",
        columns={
            "shipment_item_id": "bigint",
            "shipment_id": "bigint",
            "item_id": "bigint",
            "quantity_shipped": QUANTITY_TYPE,
        },
        repeats=True,
        parents={"shipment_id": "shipments", "item_id": "supply_items"},
    ),
    TableSpec(
        "customer_questions",
        key=None,
        columns={
            "customer_id": "bigint",
            "cust_question": "string",
            "embedding": VECTOR_TYPE,
        },
        text="cust_question",
        vector="embedding",
    ),
)

# Graph edge tables, for sources that provide them. Otherwise edges are derived from foreign keys.
EDGE_TABLES = tuple(
    TableSpec(
        name,
        key="id",
        columns={"id": "bigint", source_key: "bigint", "item_id": "bigint"},
        repeats=True,
        parents={source_key: source_table, "item_id": "supply_items"},
        feed="delivered_edges",
    )
    for name, source_table, source_key in (
        ("order_contains_item", "purchase_orders", "order_id"),
        ("order_item_contains_item", "order_items", "order_item_id"),
        ("maintenance_log_for_item", "maintenance_logs", "log_id"),
    )
)

# Feeds that are not loaded directly: the combined edge feed and input batches for the models.
OTHER_FEEDS = (
    TableSpec(
        "delivered_edges",
        key="id",
        columns={
            "id": "bigint",
            "edge_label": "string",
            "order_id": "bigint",
            "order_item_id": "bigint",
            "log_id": "bigint",
            "item_id": "bigint",
        },
        repeats=True,
    ),
    TableSpec(
        "new_reviews",
        key="review_id",
        columns={
            "review_id": "bigint",
            "supplier_id": "bigint",
            "review_text": "string",
            "supply_review_vector": VECTOR_TYPE,
        },
        repeats=True,
    ),
    TableSpec(
        "new_orders",
        key="order_id",
        columns={
            "order_id": "bigint",
            "order_date": "string",
            "expected_delivery": "string",
            "supplier_id": "bigint",
        },
        repeats=True,
    ),
)

TABLES = {
    spec.name: spec for spec in CORE_TABLES + EXTRA_TABLES + EDGE_TABLES + OTHER_FEEDS
}

# Maps each table to its free-text category column and the embedding column derived from it.
CATEGORY_COLUMNS = {
    "supply_items": ("weight_category", "weight_category_vector"),
    "supplier_reviews": ("transit_delay_category", "transit_delay_vector"),
}
