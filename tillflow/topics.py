"""Schema definitions for the shop's event topics.

Validation, staging, dead-letter repair and drift profiling all derive their rules from these definitions.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import StrEnum


class FieldType(StrEnum):
    """The logical data type of a field."""

    TEXT = "text"
    UUID = "uuid"
    INT = "int"
    MONEY = "money"
    BOOLEAN = "boolean"
    DATE = "date"
    TIME = "time"

    @property
    def json_type(self) -> str:
        """The JSON type that producers must use for this field type."""
        if self in (FieldType.INT, FieldType.MONEY):
            return "number"
        return "boolean" if self is FieldType.BOOLEAN else "string"


@dataclass(frozen=True)
class Field:
    """A top-level field in an event schema.

    ``required``, ``nullable``, ``choices`` and ``minimum`` are enforced at ingestion. ``default`` replaces
    a missing or null value at staging. With ``may_be_empty``, an empty string means "not known yet".
    Fields with the same name must have the same type in every topic.
    """

    name: str
    kind: FieldType = FieldType.TEXT
    required: bool = True
    nullable: bool = False
    may_be_empty: bool = False
    choices: tuple[str, ...] | None = None
    minimum: int | None = None
    default: str | int | bool | None = None


ENVELOPE_FIELDS = (
    Field("event_id", FieldType.UUID),
    Field("event_timestamp", FieldType.TIME),
    Field("schema_version", required=False),
)
DEFAULT_SCHEMA_VERSION = "1.0"


@dataclass(frozen=True)
class Topic:
    """An event topic. ``entity`` is the entity type its events describe and ``key`` is that entity's primary key."""

    name: str
    entity: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]

    @property
    def field_names(self) -> list[str]:
        """The names of the topic-specific fields, excluding the envelope."""
        return [field.name for field in self.fields]

    @property
    def declared_fields(self) -> tuple[Field, ...]:
        """The shared envelope fields, followed by the topic-specific fields."""
        return ENVELOPE_FIELDS + self.fields


# Allowed values for the enum fields.
CURRENCIES = ("USD", "EUR", "INR")
ORDER_STATUSES = ("PLACED", "CONFIRMED", "CANCELLED", "FULFILLED")
PAYMENT_METHODS = ("CARD", "UPI", "PAYPAL", "NET_BANKING")
PAYMENT_STATUSES = ("SUCCESS", "FAILED", "PENDING", "REFUNDED")
SHIPPING_STATUSES = ("PENDING", "SHIPPED", "IN_TRANSIT", "DELIVERED")

ORDERS = Topic(
    "orders_events",
    entity="orders",
    key=("order_id",),
    fields=(
        Field("order_id"),
        Field("user_id"),
        Field("product_id"),
        Field("quantity", FieldType.INT, minimum=1, default=1),
        Field("unit_price", FieldType.MONEY, minimum=0, default=0),
        Field("total_amount", FieldType.MONEY, minimum=0, default=0),
        Field("currency", choices=CURRENCIES, default="USD"),
        Field("order_status", choices=ORDER_STATUSES, default="PLACED"),
    ),
)

PAYMENTS = Topic(
    "payments_events",
    entity="payments",
    key=("payment_id",),
    fields=(
        Field("payment_id"),
        Field("order_id"),
        Field("user_id"),
        Field("amount", FieldType.MONEY, minimum=0, default=0),
        Field("currency", choices=CURRENCIES, default="USD"),
        Field("payment_method", choices=PAYMENT_METHODS, default="CARD"),
        Field("payment_status", choices=PAYMENT_STATUSES, default="PENDING"),
    ),
)

USERS = Topic(
    "users_events",
    entity="users",
    key=("user_id",),
    fields=(
        Field("user_id"),
        Field("email"),
        Field("full_name"),
        Field("city", required=False),
        Field("country", required=False),
        Field("signup_ts", FieldType.TIME, required=False, may_be_empty=True),
        Field("is_active", FieldType.BOOLEAN, default=False),
    ),
)

PRODUCTS = Topic(
    "product_catalog_events",
    entity="products",
    key=("product_id",),
    fields=(
        Field("product_id"),
        Field("sku"),
        Field("product_name"),
        Field("category", required=False),
        Field("unit_price", FieldType.MONEY, minimum=0, default=0),
        Field("is_active", FieldType.BOOLEAN, default=True),
    ),
)

SHIPPING = Topic(
    "shipping_events",
    entity="shipping",
    key=("shipment_id",),
    fields=(
        Field("shipment_id"),
        Field("order_id"),
        Field("carrier"),
        Field("shipping_status", choices=SHIPPING_STATUSES),
        Field("estimated_delivery_date", FieldType.DATE, may_be_empty=True),
        Field(
            "shipped_timestamp",
            FieldType.TIME,
            required=False,
            nullable=True,
            may_be_empty=True,
        ),
        Field(
            "delivered_timestamp",
            FieldType.TIME,
            required=False,
            nullable=True,
            may_be_empty=True,
        ),
    ),
)

INVENTORY = Topic(
    "inventory_events",
    entity="inventory",
    key=("product_id", "warehouse_id"),
    fields=(
        Field("product_id"),
        Field("sku"),
        Field("warehouse_id"),
        Field("stock_level", FieldType.INT, minimum=0),
        Field("reorder_level", FieldType.INT, minimum=0),
    ),
)

WAREHOUSE_TOPICS = (USERS, PRODUCTS, ORDERS, PAYMENTS, SHIPPING)
EVENT_TOPICS = (*WAREHOUSE_TOPICS, INVENTORY)
EVENT_TOPIC_NAMES = tuple(topic.name for topic in EVENT_TOPICS)
DEAD_LETTER_TOPIC = "dlq_events"

# User ID shared by all unauthenticated visitors.
GUEST_USER_ID = "USR-0000"
