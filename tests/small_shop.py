"""A synthetic five-order extract and its hand-computed expected warehouse output."""

import csv
import json
from datetime import datetime
from decimal import Decimal
from pathlib import Path

from pyspark.sql import SparkSession

from orderloom.operators.frames import create_literal_df
from orderloom.sources.extract import Extract
from orderloom.sources.layout import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    Source,
)
from tests.support import add_file_pos, raw_id, stored_id

SourceRows = dict[Source, list[tuple]]


def order(
    order_alias: str, customer_alias: str, status: str | None, purchased_at: str | None
) -> tuple:
    return raw_id(order_alias), raw_id(customer_alias), status, purchased_at


def item(
    order_alias: str,
    item_number: int,
    product_alias: str,
    price: str,
    freight: str | None,
) -> tuple:
    return (
        raw_id(order_alias),
        item_number,
        raw_id(product_alias),
        None,
        None,
        Decimal(price),
        freight and Decimal(freight),
    )


def make_payment_row(
    order_alias: str,
    sequence_number: int,
    payment_type: str | None,
    installments: int | None,
) -> tuple:
    return raw_id(order_alias), sequence_number, payment_type, installments, None


def make_review_row(order_alias: str, **fields) -> tuple:
    return (json.dumps({"order_id": raw_id(order_alias), **fields}),)


def sources() -> SourceRows:
    return {
        ORDERS: [
            order("o1", "c1", "delivered", "2017-10-15 00:30:00"),
            order("o2", "c2", "delivered", "2018-03-31 23:59:59"),
            order("o3", "c3", "canceled", "2018-04-01 00:00:00"),
            order("o4", "c1", "shipped", "2016-02-29 12:00:00"),
            order("o5", "c2", "delivered", "2018-03-31 23:59:59"),
            order("o1", "c1", "returned", "2017-10-16 08:00:00"),
        ],
        ITEMS: [
            item("o1", 1, "p1", "100.00", "10.00"),
            item("o2", 2, "p2", "20.00", "2.50"),
            item("o2", 1, "p1", "100.00", "10.00"),
            item("o4", 1, "p3", "9.99", "0.01"),
            item("o4", 3, "p3", "9.99", "0.01"),
            item("o5", 1, "p1", "50.00", None),
            item("o9", 1, "p1", "1.00", "1.00"),
        ],
        PAYMENTS: [
            make_payment_row("o1", 1, "credit_card", 3),
            make_payment_row("o2", 2, "voucher", 1),
            make_payment_row("o2", 1, "credit_card", 6),
            make_payment_row("o2", 3, "voucher", 1),
            make_payment_row("o4", 1, "bank_slip", None),
            make_payment_row("o4", 1, "bank_slip", 2),
            make_payment_row("o5", 1, "credit_card", 0),
        ],
        CUSTOMERS: [
            (raw_id("c1"), "u1", "são paulo", "SP"),
            (raw_id("c1"), "u1", "campinas", "SP"),
            (raw_id("c2"), "u2", None, "RJ"),
            (raw_id("c3"), "u3", "recife", "PE"),
            (raw_id("c4"), "u4", "natal", "RN"),
        ],
        PRODUCTS: [
            (raw_id("p1"), "toys"),
            (raw_id("p1"), "garden"),
            (raw_id("p2"), None),
            (raw_id("p3"), "nan"),
            (raw_id("p4"), "books"),
        ],
        REVIEWS: [
            make_review_row("o1", review_score=5),
            make_review_row("o2", review_score="4"),
            make_review_row("o4", review_score="nan"),
            make_review_row("o5"),
            make_review_row("o9", review_score=1),
        ],
    }


def denormalized_orders() -> list[tuple]:
    def to_decimals(*amounts: str | None) -> list[Decimal | None]:
        return [amount and Decimal(amount) for amount in amounts]

    c1 = (stored_id("c1"), "são paulo", "SP")
    c2 = (stored_id("c2"), "Not informed", "RJ")
    c3 = (stored_id("c3"), "recife", "PE")
    p1 = (stored_id("p1"), "toys")
    p2 = (stored_id("p2"), "Not informed")
    p3 = (stored_id("p3"), "Not informed")
    measures = {
        "o1": (5, *to_decimals("110.00", "100.00", "10.00"), 3, 1),
        "o2": (4, *to_decimals("45.00", "20.00", "2.50"), 1, 2),
        "o3": (-1, None, None, None, -1, None),
        "o4": (-1, *to_decimals("30.00", "9.99", "0.01"), -1, 3),
        "o5": (-1, *to_decimals(None, "50.00", None), 0, 1),
    }
    attributes = {
        "o1": (datetime(2017, 10, 15, 0, 30), *c1, *p1, "credit_card", "delivered"),
        "o2": (
            datetime(2018, 3, 31, 23, 59, 59),
            *c2,
            *p2,
            "credit_card, voucher",
            "delivered",
        ),
        "o3": (datetime(2018, 4, 1), *c3, None, None, "Not defined", "canceled"),
        "o4": (datetime(2016, 2, 29, 12), *c1, *p3, "bank_slip", "shipped"),
        "o5": (datetime(2018, 3, 31, 23, 59, 59), *c2, *p1, "credit_card", "delivered"),
    }
    return [
        (stored_id(alias), *measures[alias], *attributes[alias]) for alias in measures
    ]


def make_extract(spark: SparkSession, source_rows: SourceRows) -> Extract:
    return Extract(
        lambda source: create_literal_df(
            spark, add_file_pos(source_rows[source]), source.schema
        )
    )


def write_source_files(folder: Path, source_rows: SourceRows) -> dict[Source, str]:
    folder.mkdir()
    for source, records in source_rows.items():
        with open(folder / source.name, "w", encoding="utf-8", newline="") as file:
            if source is REVIEWS:
                file.writelines(f"{document}\n" for (document,) in records)
            else:
                csv.writer(file).writerows([source.columns, *records])
    return {source: str(folder / source.name) for source in source_rows}
