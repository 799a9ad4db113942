"""Edge-case tests for column functions. The corrupt JSON documents are synthetic."""

from datetime import datetime

from pyspark.sql.functions import col, format_string

from orderloom.functions.documents import get_integer_field, parse_json_object
from orderloom.functions.ids import canonical_id, surrogate_id
from orderloom.functions.text import trim_excess_padding, folded_name
from orderloom.functions.times import parse_timestamp
from orderloom.operators.frames import create_literal_df
from orderloom.sources.reviews import documents_from_rows, profile_fields, parse_reviews
from tests.support import raw_id, stored_id, to_tuples


def applied(spark, column_fn, inputs) -> dict:
    df = create_literal_df(
        spark, [(text,) for text in inputs], "text string"
    ).repartition(1)
    return dict(to_tuples(df.select("text", column_fn(col("text")))))


def test_canonical_id(spark):
    hex_id, uuid = raw_id("x"), stored_id("x")
    valid_ids = (
        hex_id,
        hex_id.upper(),
        uuid,
        f"{{{uuid}}}",
        f"urn:uuid:{uuid}",
        f"{{urn:{hex_id}",
    )
    malformed = (
        None,
        "",
        hex_id[1:],
        f"{hex_id}0",
        f" {hex_id}",
        f"{hex_id}\n",
        f"URN:{hex_id}",
        f"０{hex_id[1:]}",
    )
    expected = dict.fromkeys(valid_ids, uuid) | dict.fromkeys(malformed)
    assert applied(spark, canonical_id, expected) == expected


def test_surrogate_ids_are_canonical_and_distinguish_null_from_strings(spark):
    ids = applied(
        spark,
        lambda text: canonical_id(surrogate_id("t", text)),
        (None, "", " ", "null"),
    ).values()
    assert None not in ids and len(set(ids)) == 4


def test_parse_timestamp(spark):
    malformed = (
        "2017-02-29 00:00:00",
        "0000-01-01 00:00:00",
        "2017-01-01",
        "2017-01-01 00:00:00Z",
        "epoch",
        None,
    )
    expected = {
        "2016-02-29 23:59:59": datetime(2016, 2, 29, 23, 59, 59)
    } | dict.fromkeys(malformed)
    assert applied(spark, parse_timestamp, expected) == expected


def test_trim_excess_padding(spark):
    expected = {
        "a": "a",
        "a   ": "a ",
        "ab ": "ab",
        "ab\t": "ab\t",
        "abc ": "abc ",
        None: None,
    }
    assert (
        applied(spark, lambda text: trim_excess_padding(text, 2), expected) == expected
    )


def test_folded_name(spark):
    expected = {
        " SÃO\r\n\tPaulo ": "sao paulo",
        "são": "sao",
        "İZMIR": "izmir",
        "Ørsted": "ørsted",
        None: None,
    }
    assert applied(spark, folded_name, expected) == expected


def test_parse_json_object_accepts_only_a_single_object(spark):
    invalid = (
        "",
        "[{}]",
        "1",
        "{",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        "{} x",
        "{}{}",
        "{}, 0",
        "{}, 0]",
        None,
    )
    expected = dict.fromkeys(("{}", ' {"a": {"b": []}}\r'), True) | dict.fromkeys(
        invalid, False
    )
    assert (
        applied(spark, lambda text: parse_json_object(text).isNotNull(), expected)
        == expected
    )


def test_duplicate_json_keys_are_valid_and_use_last_top_level_value(spark):
    expected = {
        '{"n": 4, "origin": {"k": 1, "k": 2, "n": 1}}': 4,
        '{"tags": [{"}": "\\":{", "}" : 0}], "n"\n: "5"}': 5,
        '{"n": 1, "n": 2}': 2,
        '{"n": 1, "n": 2': None,
        '{"n": 1, "n": 2} {"n": 3}': None,
    }
    assert (
        applied(
            spark,
            lambda text: get_integer_field(parse_json_object(text), "n"),
            expected,
        )
        == expected
    )
    documents_df = create_literal_df(
        spark, list(enumerate(expected)), "file_pos long, doc string"
    )
    assert {
        name for (name,) in to_tuples(profile_fields(documents_df).select("field_name"))
    } == {"n", "origin", "tags"}


def test_get_integer_field(spark):
    valid = {
        "4": 4,
        "4.75": 4,
        "-0.9": 0,
        "4e1": 40,
        "2.1e9": 2_100_000_000,
        '"4.0"': 4,
        '"-07"': -7,
    }
    invalid = (
        "2147483648",
        "1e400",
        "true",
        "null",
        "[4]",
        '"nan"',
        '" 4"',
        '"4e1"',
        '"+4"',
        '"4."',
    )
    expected = valid | dict.fromkeys(invalid)

    def parse_field(value):
        return get_integer_field(
            parse_json_object(format_string('{"n": %s}', value)), "n"
        )

    assert applied(spark, parse_field, expected) == expected


def test_connector_rows_are_parsed_as_reviews(spark):
    schema = "file_pos long, order_id string, review_score double"
    connector_df = create_literal_df(spark, [(1, "a", 4.7), (2, None, None)], schema)
    reviews_df = parse_reviews(documents_from_rows(connector_df)).select(
        "order_id", "score", "is_corrupt"
    )
    assert to_tuples(reviews_df) == [("a", 4, False), (None, None, False)]
