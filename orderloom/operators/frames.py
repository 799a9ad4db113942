"""Helpers for creating and transforming DataFrames."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.functions.ids import pack_id, unpack_id
from orderloom.functions.text import marker_to_null

# Name suffixes that identify id columns.
ID_SUFFIXES = ("_id", "source_key", "source_product")


def markers_to_null(rows: DataFrame) -> DataFrame:
    """Replace `NA`, `nan` and other missing-value markers with null in every string column."""
    return rows.withColumns(
        {
            name: marker_to_null(col(name))
            for name, dtype in rows.dtypes
            if dtype == "string"
        }
    )


def packed(rows: DataFrame) -> DataFrame:
    """Encode id columns as binary. Ids make up most shuffle data, and the shuffle codec can't compress them as strings."""
    return rows.withColumns({name: pack_id(name) for name in _id_columns(rows)})


def unpack_id_columns(rows: DataFrame, *sources: DataFrame) -> DataFrame:
    """Decode id columns back to strings in a DataFrame derived from the `packed` form of `sources`."""
    id_columns = {name for source in sources for name in _id_columns(source)}
    return rows.withColumns(
        {name: unpack_id(name) for name in rows.columns if name in id_columns}
    )


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that must be evaluated only once per row.

    Spark inlines a regular column's expression into every filter on it, including null checks inferred
    from joins. It doesn't inline generator output, so the values are passed through a generator. They are
    computed beforehand because Spark's size estimates ignore the row width that a generator adds.
    """
    computed = rows.withColumns(
        {f"_{name}": column for name, column in columns.items()}
    )
    return computed.select(
        *rows.columns, explode_records({name: col(f"_{name}") for name in columns})
    )


def explode_records(*records: Mapping[str, Column]) -> Column:
    """Return a generator column that emits one row per record, where each record maps names to columns."""
    return inline(
        array(
            *(
                struct(*(value.alias(name) for name, value in record.items()))
                for record in records
            )
        )
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so it has a known size and needs no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def scalar_aggregate(rows: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate as a scalar subquery that any other DataFrame can use."""
    return rows.select(aggregate).scalar()


def _id_columns(rows: DataFrame) -> list[str]:
    return [
        name
        for name, dtype in rows.dtypes
        if dtype == "string" and name.endswith(ID_SUFFIXES)
    ]
