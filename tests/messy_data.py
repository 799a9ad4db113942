"""Generate a small dataset of edge cases. All data, including the corrupt documents, is synthetic."""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from tests.support import raw_id, stored_id

MISSING_VALUES = (None, "", "NA", "nan", "null", "#N/A")
STATUSES = (
    "delivered",
    "shipped",
    "canceled",
    "Delivered",
    "delivered ",
    "x" * 40,
    "x" * 40 + "  ",
    "y" * 41,
    " ",
)
PAYMENT_TYPES = (
    "credit_card",
    "voucher",
    "bank_slip",
    "Voucher",
    "voucher ",
    "z" * 50 + " ",
    "é",
    "\U0001f4b3",
    "￮",
)
CITIES = (
    "são paulo",
    "são paulo",
    " SÃO \t PAULO ",
    'rio, "novo"',
    "two\nlines",
    "crlf\r\nline\n\nend",
    "lone\rreturn",
    "back\\slash\\",
    '"',
    "c" * 80 + "   ",
    "c" * 81,
    "\U0001f3d9" * 80,
    "Not informed",
)
STATES = ("SP", "SP", "RJ", "RJ", "sp", "SP  ", "SPX", " S")
CATEGORIES = (
    "toys",
    "books",
    "garden",
    "café",
    "Toys",
    "k" * 80 + " ",
    "k" * 81,
    "Not informed",
)
STORED_STATUSES = ("delivered", "delivered", "lost", None, None)
STORED_METHODS = ("credit_card", "credit_card, voucher", "a, a, , b", "Not defined")
EDGE_CASE_TIMESTAMPS = (
    "2017-10-15 00:30:00",
    "2018-02-17 23:30:00",
    "2016-02-29 12:00:00",
    "0001-01-01 00:00:00",
    "1582-10-10 10:00:00",
    "2018-02-30 10:00:00",
    "2018-01-01 24:00:00",
    "2018-01-01 10:00:60",
    "0000-01-01 00:00:00",
    "2018-1-1 10:00:00",
    "2018-01-01T10:00:00",
    "2018-01-01 10:00:00\n",
    "2018-01-01",
)
EDGE_CASE_AMOUNTS = (
    "0",
    "-0.004",
    "0.005",
    "-12.345",
    "99999999.994",
    "99999999.995",
    "999999999999.999999",
)
EDGE_CASE_INTEGERS = (0, -1, 32767, 32768, -32769, 2**31 - 1)
SCORES = (
    *"1 2 3 4 5 5 -1 0 4.75 -0.5 4e0 2147483647.9 2147483648 1e30 null true [4] {}".split(),
    *map(
        json.dumps,
        (
            "4",
            "4.0",
            "-3.9",
            "007",
            "nan",
            "",
            " 4",
            "4.",
            ".5",
            "+4",
            "4e0",
            "4\n",
            "٤",
            "9" * 12,
        ),
    ),
)
NON_OBJECT_JSON = (None, "", "[]", "4", '"text"', '[{"_id": "x"}]')
MALFORMED_JSON = ("{'_id': 'x'}", '{"_id": "x"} tail', "{}{}", "{}, 1", "{}]")


class MessyDataGenerator:
    """Generate the twelve tables with key skew: a third of references use one hot order, customer or product key."""

    def __init__(self, seed: int, orders: int = 240):
        self._random = Random(seed)
        self._sizes = {
            "o": orders,
            "c": orders // 3,
            "p": orders // 8,
            "u": orders // 2,
        }

    def tables(self) -> dict[str, list[tuple]]:
        num_orders = self._sizes["o"]
        sources = {
            "raw_orders": (self._order, 2 * num_orders),
            "raw_order_items": (self._item, 4 * num_orders),
            "raw_payments": (self._payment, 2 * num_orders),
            "raw_customers": (self._customer, 2 * num_orders),
            "raw_products": (self._product, num_orders // 2),
            "raw_reviews": (self._review, 2 * num_orders),
        }
        return {
            name: self._rows(make_row, count)
            for name, (make_row, count) in sources.items()
        } | self._stored()

    def _rows(self, make_row, count: int) -> list[tuple]:
        return [
            (position, *make_row())
            for position in self._random.sample(range(-count, 50 * count), count)
        ]

    def _order(self) -> tuple:
        return (
            self._id("o"),
            self._id("c"),
            self._text(STATUSES),
            self._text([self._timestamp()]),
        )

    def _item(self) -> tuple:
        seller_id = self._text(("s1", "s2", "s3"))
        return (
            self._id("o"),
            self._number(),
            self._id("p"),
            seller_id,
            None,
            self._amount(),
            self._amount(),
        )

    def _payment(self) -> tuple:
        return (
            self._id("o"),
            self._number(),
            self._text(PAYMENT_TYPES),
            self._number(),
            self._amount(),
        )

    def _customer(self) -> tuple:
        return self._id("c"), self._id("u"), self._text(CITIES), self._text(STATES)

    def _product(self) -> tuple:
        return self._id("p"), self._text(CATEGORIES)

    def _review(self) -> tuple:
        fields = {
            "_id": json.dumps(f"r{self._random.randrange(self._sizes['o'])}"),
            self._mostly("order_id", ["order\\u005fid", "Order_Id"]): json.dumps(
                self._id("o")
            ),
            "review_score": self._random.choice(SCORES),
            "review_created_at": json.dumps(self._timestamp()),
            "review_comment": json.dumps(self._random.choice(CITIES)),
            "origin": '{"review_score": 1, "order_id": "nested"}',
        }
        pairs = [
            f'"{name}" : {self._mostly(value, ["null"])}'
            for name, value in fields.items()
        ]
        document = (
            " {"
            + ", ".join(self._random.sample(pairs, self._mostly(6, range(6))))
            + "} "
        )
        return (
            self._mostly(document, (*NON_OBJECT_JSON, *MALFORMED_JSON, document[:-2])),
        )

    def _stored(self) -> dict[str, list[tuple]]:
        def make_stored_ids(prefix: str) -> list[str]:
            return [stored_id(f"{prefix}{i}") for i in range(1, self._sizes[prefix], 3)]

        def maybe_null(value):
            return self._mostly(value, [None])

        def sample_nullable(values):
            return maybe_null(self._random.choice(values))

        def sample_foreign_key(dim_rows: list[tuple]) -> str | None:
            dim_row = self._random.choice(
                [dim_rows[0], *self._random.sample(dim_rows, 2)]
            )
            return self._mostly(dim_row[0], [None, stored_id("unknown")])

        def sample_amount() -> Decimal | None:
            return self._mostly(
                Decimal(self._random.randrange(1, 40)) / 4,
                [None, Decimal(-5), Decimal(90_000)],
            )

        def get_time_attributes(ts: datetime) -> tuple:
            return (
                ts,
                f"{ts:%A}",
                f"{ts:%B}",
                (ts.month + 2) // 3,
                ts.year,
                ts.date(),
                f"{ts:%T}",
            )

        timestamps = [datetime(2017, 10, 15, 0, 30)] * 2 + [
            self._moment() for _ in range(40)
        ]
        times = [
            (stored_id(f"t{i}"), *map(maybe_null, get_time_attributes(ts)))
            for i, ts in enumerate(timestamps)
        ]
        statuses = [
            (stored_id(f"s{i}"), name) for i, name in enumerate(STORED_STATUSES)
        ]
        payment_methods = [(stored_id(name), name) for name in STORED_METHODS]
        customers = [
            (key, sample_nullable(CITIES[:6]), sample_nullable(STATES[:5]))
            for key in make_stored_ids("c")
        ]
        products = [
            (key, sample_nullable(CATEGORIES[:4])) for key in make_stored_ids("p")
        ]
        facts = [
            (
                key,
                self._random.choice((-1, -1, None, 0, 1, 2, 3, 4, 5)),
                *(sample_amount() for _ in range(3)),
                *(maybe_null(self._random.randrange(-1, 4)) for _ in range(2)),
                *map(
                    sample_foreign_key,
                    (times, customers, products, payment_methods, statuses),
                ),
            )
            for key in make_stored_ids("o")
        ]
        return {
            "stored_dim_order_status": statuses,
            "stored_dim_time": times,
            "stored_dim_customer": customers,
            "stored_dim_product": products,
            "stored_dim_payment_method": payment_methods,
            "stored_fact_order": facts,
        }

    def _id(self, prefix: str) -> str | None:
        alias = f"{prefix}{0 if self._random.random() < 1 / 3 else self._random.randrange(self._sizes[prefix])}"
        hex_id, uuid = raw_id(alias), stored_id(alias)
        alternate_formats = (
            hex_id.upper(),
            uuid,
            f"{{{uuid.upper()}}}",
            f"urn:uuid:{uuid}",
            f"}}-{hex_id}uuid:{{",
        )
        malformed = (
            f"{hex_id} ",
            f"{hex_id}\n",
            hex_id[1:],
            f"g{hex_id[1:]}",
            f"-{{{hex_id}}}",
        )
        return self._mostly(
            self._mostly(hex_id, alternate_formats), (*malformed, *MISSING_VALUES)
        )

    def _text(self, values) -> str | None:
        return self._mostly(self._random.choice(values), MISSING_VALUES)

    def _moment(self) -> datetime:
        return datetime(2017, 9, 20) + timedelta(
            hours=self._random.randrange(0, 24 * 130, 6)
        )

    def _timestamp(self) -> str:
        return self._mostly(str(self._moment()), EDGE_CASE_TIMESTAMPS)

    def _amount(self) -> Decimal | None:
        return self._mostly(
            Decimal(self._random.randrange(100_000)) / 1000,
            [None, *map(Decimal, EDGE_CASE_AMOUNTS)],
        )

    def _number(self) -> int | None:
        return self._mostly(self._random.randrange(1, 5), (None, *EDGE_CASE_INTEGERS))

    def _mostly(self, default, edge_cases):
        return (
            self._random.choice(edge_cases) if self._random.random() < 0.12 else default
        )
