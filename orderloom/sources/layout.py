"""Schema definitions for the six sources of an extract."""

from collections.abc import Mapping
from dataclasses import dataclass

from orderloom.operators.dedup import POSITION_COLUMN

AMOUNT = "decimal(18,6)"


@dataclass(frozen=True, eq=False)
class Source:
    """A source's column names and types. Files may omit the `optional` columns, which no load requires."""

    name: str
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()

    def __repr__(self) -> str:
        return self.name

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]

    @property
    def schema(self) -> str:
        """The DDL schema, starting with `file_pos`, the unique row position that defines source order."""
        return ", ".join(
            f"{name} {data_type}"
            for name, data_type in {POSITION_COLUMN: "bigint", **self.columns}.items()
        )


ORDERS = Source(
    "raw_orders",
    {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": "string",
    },
)

ITEMS = Source(
    "raw_order_items",
    {
        "order_id": "string",
        "order_item_id": "int",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "string",
        "price": AMOUNT,
        "freight_value": AMOUNT,
    },
    optional=("seller_id", "shipping_limit_date"),
)

PAYMENTS = Source(
    "raw_payments",
    {
        "order_id": "string",
        "payment_sequential": "int",
        "payment_type": "string",
        "payment_installments": "int",
        "paid_amount": AMOUNT,
    },
    optional=("paid_amount",),
)

CUSTOMERS = Source(
    "raw_customers",
    {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_city": "string",
        "customer_state": "string",
    },
)

PRODUCTS = Source(
    "raw_products", {"product_id": "string", "product_category_name": "string"}
)

REVIEWS = Source("raw_reviews", {"doc": "string"})

CSV_SOURCES = (ORDERS, ITEMS, PAYMENTS, CUSTOMERS, PRODUCTS)
SOURCES = (*CSV_SOURCES, REVIEWS)
