"""Round-trip tests for CSV and JSON Lines files. The malformed files are synthetic."""

import csv
import gzip
from decimal import Decimal
from random import Random

import pytest

from orderloom.functions.text import MISSING_MARKERS
from orderloom.session import overriding
from orderloom.sources.extract import Extract
from orderloom.sources.files import (
    MissingColumnsError,
    UnbalancedQuotesError,
    read_csv,
    read_json_lines,
)
from orderloom.sources.ingest import ingest_items, read_records
from orderloom.sources.layout import CUSTOMERS, ORDERS, PAYMENTS, PRODUCTS
from tests.support import DST_TIMEZONE_CONF, sort_rows, to_tuples

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "1",
}
SINGLE_LINE_FRAGMENTS = (
    "a",
    "ã",
    " ",
    ",",
    '"',
    '""',
    "\\",
    "#",
    "NA",
    "\t",
    "\U0001f3d9",
    "customer_id",
)
LINE_BREAKS = ("\n", "\r\n", "\r", "\n\n")
PRODUCT_HEADER = "product_id,product_category_name\n"


@pytest.mark.parametrize(
    "pieces",
    [SINGLE_LINE_FRAGMENTS, SINGLE_LINE_FRAGMENTS + LINE_BREAKS],
    ids=["one_line", "line_breaks"],
)
@pytest.mark.parametrize(
    "line_end, quoting",
    [("\r\n", csv.QUOTE_MINIMAL), ("\n", csv.QUOTE_ALL)],
    ids=["crlf", "lf"],
)
def test_preserves_text_and_row_order_across_splits_and_column_orders(
    spark, tmp_path, pieces, line_end, quoting
):
    rng = Random(0)
    columns = [*CUSTOMERS.columns, "unused"]
    records = [
        {name: "".join(rng.choices(pieces, k=rng.randrange(5))) for name in columns}
        for _ in range(600)
    ]
    for file_name, file_records in {
        "a [1].csv": records[:250],
        "a_2.csv": [],
        "b %20.csv": records[250:],
    }.items():
        with open(tmp_path / file_name, "w", encoding="utf-8", newline="") as file:
            writer = csv.DictWriter(
                file, rng.sample(columns, 5), lineterminator=line_end, quoting=quoting
            )
            writer.writeheader()
            writer.writerows(file_records)

    with overriding(spark, SMALL_SPLITS_CONF):
        actual = sort_rows(read_records(spark, str(tmp_path), CUSTOMERS))

    assert actual == [
        (
            row_number,
            *(
                None if record[name] in MISSING_MARKERS else record[name]
                for name in CUSTOMERS.columns
            ),
        )
        for row_number, record in enumerate(records, start=1)
    ]


def test_value_can_span_multiple_splits(spark, tmp_path):
    category = "line\n" * 1000
    (tmp_path / "products.csv").write_text(f'{PRODUCT_HEADER}a,"{category}"\n\nb,toys')
    with overriding(spark, SMALL_SPLITS_CONF):
        assert sort_rows(read_records(spark, str(tmp_path), PRODUCTS)) == [
            (1, "a", category),
            (2, "b", "toys"),
        ]


def test_handles_bom_gzip_blank_lines_and_literal_quotes(spark, tmp_path):
    (tmp_path / "1.csv").write_text(
        f'{PRODUCT_HEADER}a,5" disks\n\nb\n{PRODUCT_HEADER}', encoding="utf-8-sig"
    )
    (tmp_path / "2.csv.gz").write_bytes(
        gzip.compress(f"{PRODUCT_HEADER}c,toys\n".encode())
    )
    assert sort_rows(read_records(spark, str(tmp_path), PRODUCTS)) == [
        (1, "a", '5" disks'),
        (2, "b", None),
        (3, "product_id", "product_category_name"),
        (4, "c", "toys"),
    ]


def test_ingest_items_casts_types_when_optional_columns_are_missing(tmp_path, folder):
    path = tmp_path / "items.csv"
    path.write_text(
        "freight_value,price,product_id,order_item_id,order_id\n-0.000001,12.5,p,3.0,o\n,NA,,,o\n"
    )
    assert sort_rows(ingest_items(str(path), folder)) == [
        (1, "o", 3, "p", Decimal("12.5"), Decimal("-0.000001")),
        (2, "o", None, None, None, None),
    ]


def test_missing_required_column_raises(spark, tmp_path):
    (tmp_path / "1.csv").write_text(PRODUCT_HEADER)
    (tmp_path / "2.csv").write_text("product_id\na\n")
    with pytest.raises(
        MissingColumnsError, match="2.csv has no column product_category_name"
    ):
        read_records(spark, str(tmp_path), PRODUCTS)


def test_unclosed_quote_raises(spark, tmp_path):
    (tmp_path / "1.csv").write_text(f'{PRODUCT_HEADER}a,"toys\nb,books\n')
    with pytest.raises(Exception, match="Unbalanced quotes"):
        read_records(spark, str(tmp_path), PRODUCTS).collect()


def test_unbalanced_quote_is_detected_before_multiline_record_assembly(spark, tmp_path):
    (tmp_path / "1.csv").write_text(
        PRODUCT_HEADER + 'a,"toys\n' + "b,books\n" * 1000 + 'c,5" disks\n'
    )
    with overriding(spark, SMALL_SPLITS_CONF), pytest.raises(
        UnbalancedQuotesError, match="1.csv"
    ):
        read_csv(spark, str(tmp_path), PRODUCTS, max_record_bytes=5000)


def test_multiline_quote_handling_matches_python_csv_reader(spark, tmp_path):
    rng = Random(0)
    fields = (
        "a",
        '5" disks',
        '"two\nlines"',
        '"x"y"',
        '""',
        '"""\n,\n"""',
        ' "b',
        '"\n"z',
        "",
    )
    body = "".join(f"{i},{rng.choice(fields)}\n" for i in range(500))
    (tmp_path / "1.csv").write_text("\n" * 1000 + f" \r\n{PRODUCT_HEADER}{body}")
    with overriding(spark, SMALL_SPLITS_CONF):
        actual = sort_rows(read_records(spark, str(tmp_path), PRODUCTS))
    assert [row[1:] for row in actual] == [
        (key, category or None) for key, category in csv.reader(body.splitlines(True))
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_invalid_numbers_and_extra_fields_are_quarantined_with_raw_text(
    spark, tmp_path, folder, ansi
):
    reasons_by_record = {
        "b,12x,voucher,1,1": "bad_payment_sequential",
        'c,1,"a\nb",1000000000000,1e30': "bad_payment_installments,bad_paid_amount",
        "d,1,voucher,1,1,,more": "surplus_fields",
    }
    path = tmp_path / "payments.csv"
    path.write_text(
        "\n".join(
            [
                ",".join(PAYMENTS.columns),
                "a,1,voucher,NA,2.5,,",
                *reasons_by_record,
                "e,2",
            ]
        )
    )
    with overriding(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = sort_rows(read_records(spark, str(path), PAYMENTS, quarantine=folder))
    assert actual == [(1, "a", 1, "voucher", None), (2, "e", 2, None, None)]
    assert dict(to_tuples(folder.read().select("text", "reasons"))) == reasons_by_record


def test_read_json_lines_preserves_order(spark, tmp_path):
    documents = [f'{{"n": {i}}}' for i in range(500)]
    (tmp_path / "1.json").write_text("\n".join(documents[:300]))
    (tmp_path / "2.json").write_text("\n".join(documents[300:]))
    with overriding(spark, SMALL_SPLITS_CONF):
        assert [
            document for _, document in sort_rows(read_json_lines(spark, str(tmp_path)))
        ] == documents


def test_empty_review_export_has_no_documents(spark, tmp_path):
    (tmp_path / "reviews.json").touch()
    assert read_json_lines(spark, str(tmp_path)).isEmpty()


def test_supports_custom_purchase_timestamp_format(spark, tmp_path):
    (tmp_path / "orders.csv").write_text(
        f"{','.join(ORDERS.columns)}\na,,,15/10/2017 00:30\nb,,,soon\n"
    )
    with overriding(spark, DST_TIMEZONE_CONF):
        orders_df = Extract.from_files(
            spark, {ORDERS: str(tmp_path)}, "dd/MM/yyyy HH:mm"
        ).orders
    assert sorted(to_tuples(orders_df.select("order_purchase_timestamp"))) == [
        ("2017-10-15 00:30:00",),
        ("soon",),
    ]
