"""Small test corpora. All texts, URLs and labels are synthetic."""

from collections.abc import Iterable, Mapping
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderloom.operators.frames import create_literal_df
from tests.support import to_tuples

TEXT = pa.string()
LONG = pa.int64()
INT = pa.int32()
SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": LONG, "text": TEXT, "lang": TEXT, "source": TEXT, "n_chars": LONG}
    ),
    "labels": pa.schema({"doc_id": LONG, "quality": INT, "toxic": INT}),
    "pages": pa.schema({"page_id": LONG, "url": TEXT, "html": TEXT}),
    "embeddings": pa.schema({"vec_id": LONG, "embedding": pa.list_(pa.float32())}),
}
# Names that the operators use internally for temporary columns.
CONFLICTING_COLUMNS = "row id size document version suspect sender fingerprint copy_no evidence score spans kept start".split()
SYLLABLES = "ba ko mi ré su ta ne ßo li du ván pe".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a repartitioned DataFrame from (doc_id, text) rows, with extra columns to test for name collisions."""
    df = create_literal_df(spark, list(rows), "doc_id long, text string").repartition(
        num_partitions
    )
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def ids_and_texts(docs: DataFrame) -> list[tuple]:
    """Return (doc_id, text) rows from a filtered `documents` DataFrame, asserting its extra columns are unchanged."""
    assert docs.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    rows = to_tuples(docs)
    assert all(list(row[2:]) == CONFLICTING_COLUMNS for row in rows)
    return [row[:2] for row in rows]


def make_edge_case_documents() -> list[tuple]:
    """Return (doc_id, text) rows covering nulls, duplicate rows, IDs and texts, shared passages, and very long text."""
    shared_passage = generate_text(100, 60)
    return [
        *((doc_id, generate_text(doc_id, 40)) for doc_id in range(10)),
        (10, None),
        (11, ""),
        (12, " \n\t"),
        (13, "Één"),
        (14, "één"),
        (15, "ÉéN"),
        (16, generate_text(1, 40)),
        (17, generate_text(17, 60_000)),
        (18, generate_text(17, 60_000) + " more"),
        (19, f"{generate_text(19, 30)} {shared_passage} {generate_text(20, 5)}"),
        (20, f"{shared_passage}\n{generate_text(21, 30)}\n{shared_passage}"),
        (21, "a" * 5000),
        (22, generate_text(22, 50)),
        (22, generate_text(22, 50)),
        (22, generate_text(23, 50)),
        (-5, generate_text(2, 40)),
        (None, generate_text(3, 40)),
        (None, generate_text(24, 40)),
        (None, None),
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = Random(0)
    html = f"<p>{generate_text(0, 50)}</p>"
    hosts = (
        "example.org",
        "WWW.Example.ORG",
        "notexample.org",
        "org",
        "a.com",
        "a.com:80",
        "a.net",
        "É.org",
        "",
    )
    paths = (
        "",
        "/",
        "/es/1",
        "/es",
        "/en/12?a=1&b=2",
        "/en/2#/es/",
        "/fr/",
        "/de/x.html",
        "/DE/",
        "?/de/",
    )
    urls = [f"https://{host}{path}" for host in hosts for path in paths]
    urls += [
        None,
        "",
        "example.org/es/",
        "://org/",
        "a://b.com/de/://org/",
        "http://a.org/\r\nx",
        "http://" + "a" * 50_000,
    ]
    pages = [
        (page_id, url, rng.choice([None, "", "é" * 49, "é" * 50, html, url]))
        for page_id, url in enumerate(urls)
    ]
    vectors = [
        (5 * index, [rng.randint(-2, 2) / 200 for _ in range(4)])
        for index in range(-10, 80)
    ]
    degenerate_vectors = (
        None,
        [0.5, None, 0, 0],
        [float("nan"), 0, 0, 0],
        [float("inf"), 0, 0, 0],
        [0.0] * 4,
    )
    return {
        "documents": [
            (
                doc_id,
                text,
                rng.choice(["en", "de", None]),
                rng.choice(["a", "b", None]),
                None,
            )
            for doc_id, text in make_edge_case_documents()
        ],
        "labels": [
            *((doc_id, 1, doc_id % 2) for doc_id in range(10)),
            (0, 1, 1),
            (10, None, None),
            (None, 0, 1),
            (99, 7, 0),
        ],
        "pages": [*pages, pages[3], (None, urls[0], html), (200, None, html * 2000)],
        "embeddings": [
            *vectors,
            vectors[0],
            (None, [1.0] * 4),
            *((1000 + 50 * n, v) for n, v in enumerate(degenerate_vectors)),
        ],
    }


def write_corpus(folder: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write the corpus tables as Parquet and return the folder path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder: str, name: str, *columns: str) -> list[tuple]:
    return to_tuples(
        pq.read_table(
            f"{folder}/{name}.parquet", columns=list(columns or SCHEMAS[name].names)
        )
    )


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{folder}/{name}.parquet')"
            )
        return connection.sql(sql).to_arrow_table()
