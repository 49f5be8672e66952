"""Declarative definitions of the store's tables: columns, keys and constraints."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INTEGER = LongType()
TEXT = StringType()
MONEY = DecimalType(18, 2)
TIME = TimestampNTZType()


@dataclass(frozen=True, eq=False)
class Table:
    """An exported table. Constraints are not enforced; the quality checks report violations."""

    name: str
    columns: Mapping[str, DataType]
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    parents: tuple["Table", ...] = ()
    text_dates: tuple[str, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)

    @property
    def key(self) -> str:
        """The primary key column. Foreign keys in child tables use the same name."""
        return next(iter(self.columns))

    def schema(self, typed: bool = False) -> StructType:
        """Return the export schema or, if `typed`, the loaded schema with `DateType` dates."""
        return StructType(
            [
                StructField(
                    name, DateType() if typed and name in self.text_dates else data_type
                )
                for name, data_type in self.columns.items()
            ]
        )


ROLES = Table(
    "store_roles", {"role_id": INTEGER, "role_name": TEXT}, required=("role_name",)
)
STATUSES = Table(
    "statuses",
    {"status_id": INTEGER, "status_name": TEXT},
    required=("status_name",),
    unique=("status_name",),
)
CATEGORIES = Table(
    "categories",
    {"category_id": INTEGER, "category_name": TEXT},
    required=("category_name",),
)
MANUFACTURERS = Table(
    "manufacturers",
    {"manufacturer_id": INTEGER, "manufacturer_name": TEXT},
    required=("manufacturer_name",),
)
SUPPLIERS = Table(
    "suppliers",
    {"supplier_id": INTEGER, "supplier_name": TEXT},
    required=("supplier_name",),
)
PICKUP_POINTS = Table(
    "pickup_points",
    {"point_id": INTEGER, "address": TEXT, "work_hours": TEXT, "phone": TEXT},
    required=("address",),
)
USERS = Table(
    "store_users",
    {"user_id": INTEGER, "full_name": TEXT, "login": TEXT, "role_id": INTEGER},
    required=("full_name", "login"),
    unique=("login",),
    parents=(ROLES,),
)
PRODUCTS = Table(
    "products",
    {
        "article": TEXT,
        "product_name": TEXT,
        "category_id": INTEGER,
        "manufacturer_id": INTEGER,
        "supplier_id": INTEGER,
        "price": MONEY,
        "discount": INTEGER,
        "stock": INTEGER,
        "description": TEXT,
        "photo": TEXT,
        "warranty_months": INTEGER,
    },
    required=("product_name", "price", "stock"),
    parents=(CATEGORIES, MANUFACTURERS, SUPPLIERS),
    defaults={"discount": 0},
)
ORDERS = Table(
    "store_orders",
    {
        "order_id": TEXT,
        "order_date": TEXT,
        "delivery_date": TEXT,
        "point_id": INTEGER,
        "user_id": INTEGER,
        "receive_code": INTEGER,
        "status_id": INTEGER,
    },
    required=("order_date",),
    parents=(PICKUP_POINTS, USERS, STATUSES),
    text_dates=("order_date", "delivery_date"),
)
ORDER_ITEMS = Table(
    "order_items",
    {"order_item_id": INTEGER, "order_id": TEXT, "article": TEXT, "quantity": INTEGER},
    required=("quantity",),
    parents=(ORDERS, PRODUCTS),
)
PRODUCT_LOGS = Table(
    "product_logs",
    {
        "log_id": INTEGER,
        "action": TEXT,
        "article": TEXT,
        "product_name": TEXT,
        "user_name": TEXT,
        "details": TEXT,
        "action_time": TIME,
    },
)

PRODUCT_CHANGES = Table(
    "product_changes",
    {
        "seq": INTEGER,
        "change_type": TEXT,
        **PRODUCTS.columns,
        "user_name": TEXT,
        "action_time": TIME,
    },
    required=("change_type", "user_name", "action_time"),
)
PHOTO_FILES = Table(
    "photo_files",
    {"photo": TEXT, "size_bytes": INTEGER, "modified_at": TIME},
    required=("size_bytes", "modified_at"),
)

# Outputs of a change merge: the catalog with each product's last seq, and the rejected changes.
MERGED_PRODUCTS = Table(PRODUCTS.name, {**PRODUCTS.columns, "last_seq": INTEGER})
REJECTED_CHANGES = Table(
    "rejected_changes", {**PRODUCT_CHANGES.columns, "reason": TEXT}
)

# Outputs of order repair (quarantined rows, repair log) and the daily close (orphan references).
QUARANTINE_TABLES = {
    table: Table(
        f"quarantined_{table.name}",
        {**table.columns, "reason": TEXT},
        text_dates=table.text_dates,
    )
    for table in (ORDERS, ORDER_ITEMS)
}
ORDER_REPAIRS = Table(
    "order_repairs",
    dict.fromkeys(["table_name", "row_key", "outcome", "old_value", "new_value"], TEXT),
)
ORPHAN_REFERENCES = Table(
    "orphan_references",
    dict.fromkeys(["table_name", "row_key", "column_name", "rule", "value"], TEXT),
)

# Every store has the core tables. Feed tables are stored alongside them and may have duplicates.
CORE_TABLES = (
    ROLES,
    STATUSES,
    CATEGORIES,
    MANUFACTURERS,
    SUPPLIERS,
    USERS,
    PRODUCTS,
    ORDERS,
    ORDER_ITEMS,
    PRODUCT_LOGS,
)
OPTIONAL_TABLES = (PICKUP_POINTS,)
FEED_TABLES = (PRODUCT_CHANGES, PHOTO_FILES)
TABLES = {table.name: table for table in CORE_TABLES + OPTIONAL_TABLES + FEED_TABLES}

# Status names that the analyses filter on.
STATUS_NEW = "Новый"
STATUS_CANCELLED = "Отменён"
