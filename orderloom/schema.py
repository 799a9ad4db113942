"""The star schema: five dimensions and an order fact, with the key and length constraints that loads enforce."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
MONEY = DecimalType(10, 2)

# Defaults for values that are missing from the sources.
NOT_INFORMED = "Not informed"  # city, state and product category
NOT_DEFINED = "Not defined"  # payment method
MISSING_NUMBER = -1  # review score and installments


@dataclass(frozen=True)
class Field:
    """A warehouse column. `width` is the maximum string length, in characters."""

    name: str
    data_type: DataType = TEXT
    width: int | None = None
    references: Table | None = None


@dataclass(frozen=True, eq=False)
class Table:
    """A warehouse table whose first `key_fields` fields form its primary key.

    For a table with a surrogate key, `natural_key` names the unique column that identifies a dimension member.
    """

    name: str
    fields: tuple[Field, ...]
    natural_key: str | None = None
    key_fields: int = 1

    def __getitem__(self, name: str) -> Field:
        return {field.name: field for field in self.fields}[name]

    def __repr__(self) -> str:
        return self.name

    @property
    def primary_key(self) -> str:
        return self.fields[0].name

    @property
    def key_columns(self) -> list[str]:
        return self.columns[: self.key_fields]

    @property
    def merge_key(self) -> str:
        """The column used to match incoming rows to existing rows."""
        return self.natural_key or self.primary_key

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.references]

    @property
    def schema(self) -> StructType:
        """The Spark schema. Constraints are stored as column metadata, which Parquet preserves."""
        return StructType(
            [
                StructField(field.name, field.data_type, True, self._constraints(field))
                for field in self.fields
            ]
        )

    def _constraints(self, field: Field) -> dict[str, object]:
        constraints = {
            "primary_key": field.name in self.key_columns,
            "unique": field.name == self.natural_key,
            "max_length": field.width,
            "references": field.references and field.references.name,
        }
        return {name: value for name, value in constraints.items() if value}


DIM_ORDER_STATUS = Table(
    "dim_order_status",
    (Field("status_id"), Field("order_status", width=40)),
    natural_key="order_status",
)

DIM_TIME = Table(
    "dim_time",
    (
        Field("order_time_id"),
        Field("order_datetime", TimestampNTZType()),
        Field("order_day", width=20),
        Field("order_month", width=20),
        Field("order_trimester", IntegerType()),
        Field("order_year", IntegerType()),
        Field("order_date", DateType()),
        Field("order_hour"),
    ),
    natural_key="order_datetime",
)

DIM_CUSTOMER = Table(
    "dim_customer",
    (
        Field("customer_id"),
        Field("customer_city", width=80),
        Field("customer_state", width=2),
    ),
)

DIM_PRODUCT = Table(
    "dim_product", (Field("product_id"), Field("product_category", width=80))
)

DIM_PAYMENT_METHOD = Table(
    "dim_payment_method",
    (Field("payment_method_id"), Field("payment_method", width=50)),
    natural_key="payment_method",
)

FACT_ORDER = Table(
    "fact_order",
    (
        Field("order_id"),
        Field("score", IntegerType()),
        Field("payment_value", MONEY),
        Field("product_price", MONEY),
        Field("freight_value", MONEY),
        Field("installments", ShortType()),
        Field("number_of_items", ShortType()),
        Field("order_time_id", references=DIM_TIME),
        Field("order_customer_id", references=DIM_CUSTOMER),
        Field("order_product_id", references=DIM_PRODUCT),
        Field("order_payment_method_id", references=DIM_PAYMENT_METHOD),
        Field("order_status_id", references=DIM_ORDER_STATUS),
    ),
)

# An optional seventh table, for Parquet warehouses.
FACT_ORDER_ITEM = Table(
    "fact_order_item",
    (
        Field("order_id", references=FACT_ORDER),
        Field("order_item_id", IntegerType()),
        Field("product_id", references=DIM_PRODUCT),
        Field("product_price", MONEY),
        Field("freight_value", MONEY),
    ),
    key_fields=2,
)

MEASURES = (
    "score",
    "payment_value",
    "product_price",
    "freight_value",
    "installments",
    "number_of_items",
)

DIMENSIONS = (DIM_ORDER_STATUS, DIM_TIME, DIM_CUSTOMER, DIM_PRODUCT, DIM_PAYMENT_METHOD)
SURROGATE_DIMENSIONS = tuple(table for table in DIMENSIONS if table.natural_key)
TABLES = (*DIMENSIONS, FACT_ORDER)


class Star(Protocol):
    """Read interface for the six star schema tables, implemented by warehouses, snapshots and previews."""

    def read(self, table: Table) -> DataFrame: ...
