"""Test helpers for writing small Parquet datasets and comparing results."""

import math
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from hashlib import md5
from io import StringIO
from pathlib import Path
from uuid import UUID

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from orderloom.schema import TABLES, Star
from orderloom.sources.layout import AMOUNT, SOURCES

# Disable automatic broadcast joins and partition coalescing so small inputs use the same plans as large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
# This time zone has a DST gap from 00:00 to 01:00 on 15 October 2017.
DST_TIMEZONE_CONF = {"spark.sql.session.timeZone": "America/Sao_Paulo"}

ARROW_TYPES = {"string": pa.string(), "int": pa.int32(), AMOUNT: pa.decimal128(18, 6)}
SCHEMAS = {
    **{
        source.name: pa.schema(
            {"file_pos": pa.int64()}
            | {name: ARROW_TYPES[t] for name, t in source.columns.items()}
        )
        for source in SOURCES
    },
    **{f"stored_{table.name}": to_arrow_schema(table.schema) for table in TABLES},
}


def raw_id(alias: str) -> str:
    return md5(alias.encode()).hexdigest()


def stored_id(alias: str) -> str:
    return str(UUID(raw_id(alias)))


def add_file_pos(rows: Iterable[tuple]) -> list[tuple]:
    """Prepend a `file_pos` value to each source row."""
    return [(10 * position, *row) for position, row in enumerate(rows)]


def write_data_folder(folder: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write one Parquet file per table and return the folder path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_data_folder(folder: str) -> dict[str, list[tuple]]:
    return {
        name: to_tuples(pq.read_table(f"{folder}/{name}.parquet")) for name in SCHEMAS
    }


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{folder}/{name}.parquet')"
            )
        return connection.sql(sql).to_arrow_table()


def to_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows sorted by their non-float values, with nulls first."""
    rows = to_tuples(rows) if isinstance(rows, DataFrame | pa.Table) else rows
    return sorted(
        rows,
        key=lambda row: [
            (1, v) if v is not None and not isinstance(v, float) else (0,) for v in row
        ],
    )


def read_star_tables(star: Star) -> dict[str, list[tuple]]:
    return {table.name: sort_rows(star.read(table)) for table in TABLES}


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, comparing floats with a relative tolerance of 1e-9."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, folder: str, sql: str) -> None:
    actual = result_df.toArrow()
    expected = run_sql(folder, sql)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
