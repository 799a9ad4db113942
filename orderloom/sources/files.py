"""Parallel CSV and JSON Lines readers that preserve record order.

Deduplication keeps the *first* occurrence of a row, so each record gets a `file_pos` ordered by file
name and then by position within the file. The upper bits hold the index of the record's file split,
and the lower bits hold its row index within the task that read the split.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    bool_and,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    row_number,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    url_decode,
    when,
)

from orderloom.functions.text import marker_to_null
from orderloom.operators.constraints import (
    REASONS_COLUMN,
    filter_valid_rows,
    rejected,
    with_rejection_reasons,
)
from orderloom.operators.dedup import POSITION_COLUMN
from orderloom.operators.frames import with_columns_evaluated_once
from orderloom.operators.joins import Lookup, enrich
from orderloom.operators.sizing import size_in_bytes
from orderloom.operators.windows import (
    SLICE,
    max_before,
    apply_range_windows,
    apply_sliced_windows,
    sum_before,
)
from orderloom.sources import quoting
from orderloom.sources.layout import AMOUNT, Source
from orderloom.storage.scratch import materialize

ROW_BITS = 33
MAX_SPLITS = 1 << 29
# A multiline record larger than this is assumed to contain an unbalanced quote.
MAX_RECORD_BYTES = 64 << 20


class MissingColumnsError(ValueError):
    """A CSV file's header lacks columns that the source requires."""


class UnbalancedQuotesError(ValueError):
    """A quoted value is unterminated, so subsequent record boundaries can't be determined."""


class CsvRecords(NamedTuple):
    rows: DataFrame
    unreadable: DataFrame
    """Malformed records excluded from `rows`, with columns `file_pos`, `file`, `text` and `reasons`."""


def read_csv(
    spark: SparkSession,
    path: str,
    source: Source,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> CsvRecords:
    """Read a source's typed columns from the UTF-8 CSV files at `path`: a file, directory or glob.

    Columns are resolved from each file's header, and undeclared columns are ignored. Blank lines are skipped and
    missing fields are null. Strings are preserved, including missing-value markers. A record is malformed if it has
    values beyond the header's columns, or a numeric field that is neither valid for its type nor such a marker.
    """
    scan = spark.read.text(path, lineSep="\n")
    lines = _with_file_metadata(scan)
    line = col("value")
    first_line = F.min(when(~_is_blank(line), struct("split", "row", "value"))).alias(
        "header"
    )
    splits = materialize(
        lines.groupBy("file", "size", "split").agg(
            first_line, *quoting.quote_state_aggregates(line)
        )
    )
    files = _with_header_layouts(
        splits.groupBy("file", "size").agg(F.min("header").alias("header")),
        source,
        scan,
        path,
    )

    is_continuation = quoting.continues_record(splits, line)
    lines = lines.withColumn(
        "continues", lit(False) if is_continuation is None else is_continuation
    )
    lines = _with_file_position(lines, files, scan).filter(
        (col("continues") | ~_is_blank(line))
        & expr("split != header.split OR row != header.row")
    )
    if is_continuation is None:
        records = materialize(_parse_records(lines, source, lit(False)))
    else:
        is_multiline = col("continues") | col("stays_open")
        lines = with_columns_evaluated_once(
            lines, stays_open=quoting.ends_in_quotes(line, col("continues"))
        )
        staged_df = materialize(
            _parse_records(lines, source, is_multiline, "continues", "stays_open")
        )
        multiline_df = enrich(
            _joined(staged_df.filter(is_multiline), max_record_bytes),
            Lookup(files, "file"),
            spread_by=POSITION_COLUMN,
        )
        single_line_df = staged_df.filter(~is_multiline).drop("continues", "stays_open")
        records = single_line_df.union(
            materialize(_parse_records(multiline_df, source, lit(False)))
        )
    return CsvRecords(
        filter_valid_rows(records).select(POSITION_COLUMN, *source.columns),
        rejected(records).select(POSITION_COLUMN, "file", "text", REASONS_COLUMN),
    )


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line of the files at `path` as an unparsed `doc` with its `file_pos`."""
    scan = spark.read.text(path, lineSep="\n")
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select("_metadata.file_path", "length")
        .toDF("file", "size")
    )
    return _with_file_position(
        _with_file_metadata(scan), _assign_first_splits(files, scan), scan
    ).select(POSITION_COLUMN, col("value").alias("doc"))


def number_records(records: DataFrame) -> DataFrame:
    """Replace the `file_pos` of rows from `read_csv` with a consecutive, 1-based `record_no`.

    The global sort covers only one row per split. Records are shuffled only for splits whose positions have gaps.
    """
    records = records.withColumn("split", shiftright(POSITION_COLUMN, ROW_BITS))
    first_pos = F.min(POSITION_COLUMN)
    row_count = count("*")
    has_gaps = F.max(POSITION_COLUMN) - first_pos >= row_count
    splits = records.groupBy("split").agg(
        first_pos.alias("first_pos"),
        row_count.alias("size"),
        has_gaps.alias("has_gaps"),
    )
    splits = materialize(
        apply_range_windows(splits, ["split"], earlier=sum_before("size"))
    )
    enriched_df = enrich(records, Lookup(splits, "split"), spread_by=POSITION_COLUMN)

    def with_record_number(df: DataFrame, split_row_number: Column) -> DataFrame:
        record_no = (col("earlier") + split_row_number).alias("record_no")
        return df.select(record_no, *records.drop(POSITION_COLUMN, "split").columns)

    return with_record_number(
        enriched_df.filter("NOT has_gaps"), col(POSITION_COLUMN) - col("first_pos") + 1
    ).union(
        with_record_number(
            enriched_df.filter("has_gaps"),
            row_number().over(Window.partitionBy("split").orderBy(POSITION_COLUMN)),
        )
    )


def _with_file_metadata(scan: DataFrame) -> DataFrame:
    """Add each line's `file` path, file `size`, `split` byte offset and `row` index within the task."""
    return scan.select(
        "value",
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_size").alias("size"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().bitwiseAND((1 << ROW_BITS) - 1).alias("row"),
    )


def _split_number(offset_column: str, scan: DataFrame) -> Column:
    """Map a byte offset to a split index, using buckets smaller than any split so that indices don't collide."""
    return expr(f"{offset_column} div {size_in_bytes(scan) // MAX_SPLITS + 1}")


def _assign_first_splits(files: DataFrame, scan: DataFrame) -> DataFrame:
    """Add `first_split`, the global index of each file's first split."""
    split_counts = files.withColumn("splits", _split_number("size", scan) + 1)
    return materialize(
        apply_range_windows(
            split_counts, [_name("file")], first_split=sum_before("splits")
        ).drop("size", "splits")
    )


def _with_file_position(
    lines: DataFrame, files: DataFrame, scan: DataFrame
) -> DataFrame:
    position = shiftleft(
        col("first_split") + _split_number("split", scan), ROW_BITS
    ) + col("row")
    return enrich(lines, Lookup(files, "file"), spread_by="split").withColumn(
        POSITION_COLUMN, position
    )


def _with_header_layouts(
    files: DataFrame, source: Source, scan: DataFrame, path: str
) -> DataFrame:
    """Validate headers and add each file's `first_split`, field count (`width`) and column indices (`places`)."""
    header_names = transform(quoting.raw_fields(col("header.value")), quoting.unquoted)
    column_indices = array(
        *(array_position(header_names, name).cast("int") - 1 for name in source.columns)
    )
    files = _assign_first_splits(
        files.dropna(subset="header").withColumns(
            {"width": size(header_names), "places": column_indices}
        ),
        scan,
    )
    missing_columns = array_except(lit(source.required), header_names).alias("absent")
    least_complete_file = (
        files.select(_name("file").alias("name"), missing_columns)
        .orderBy(size("absent").desc(), "name")
        .first()
    )
    if least_complete_file is None:
        raise MissingColumnsError(f"{path} holds no file with a header")
    if least_complete_file.absent:
        raise MissingColumnsError(
            f"{least_complete_file.name} has no column {', '.join(least_complete_file.absent)}"
        )
    return files


def _parse_records(
    records: DataFrame, source: Source, keep_raw_text: Column, *extra_columns: str
) -> DataFrame:
    """Parse typed columns and `reasons`, retaining `file` and `text` only if rejected or `keep_raw_text` is true."""
    records = with_columns_evaluated_once(
        records, fields=quoting.raw_fields(col("value"))
    )
    string_values = {
        name: quoting.unquoted(get("fields", col("places")[i]))
        for i, name in enumerate(source.columns)
    }
    numeric_types = {
        name: data_type
        for name, data_type in source.columns.items()
        if data_type != "string"
    }
    # Exports write integers as `3.0` in columns with missing values, so cast through decimal first.
    numeric_values = {
        name: col(name).try_cast(AMOUNT).try_cast(data_type)
        for name, data_type in numeric_types.items()
    }
    surplus_fields = F.slice("fields", col("width") + 1, size("fields"))
    validated_df = with_rejection_reasons(
        records.withColumns(string_values),
        surplus_fields=(size("fields") > col("width"))
        & (array_join(surplus_fields, "") != ""),
        **{
            f"bad_{name}": value.isNull() & marker_to_null(col(name)).isNotNull()
            for name, value in numeric_values.items()
        },
    )
    needs_raw_text = keep_raw_text | col(REASONS_COLUMN).isNotNull()
    lineage_columns = when(needs_raw_text, col("file")).alias("file"), when(
        needs_raw_text, col("value")
    ).alias("text")
    return validated_df.withColumns(numeric_values).select(
        POSITION_COLUMN,
        *source.columns,
        REASONS_COLUMN,
        *lineage_columns,
        *extra_columns,
    )


def _joined(lines: DataFrame, max_record_bytes: int) -> DataFrame:
    """Reassemble multiline records, checking each record's size before collecting its lines."""
    lines = lines.select(
        POSITION_COLUMN, "file", "text", "continues", "stays_open"
    ).withColumns(
        {
            "start": when(~col("continues"), col(POSITION_COLUMN)),
            SLICE: shiftright(POSITION_COLUMN, ROW_BITS),
        }
    )
    lines = materialize(
        apply_sliced_windows(lines, "file", last_start=max_before("start"))
    )
    records = lines.groupBy("file", coalesce("start", "last_start").alias("record"))

    record_bytes = F.sum(octet_length("text") + 1)
    is_unbalanced = (bool_and("stays_open") | (record_bytes > max_record_bytes)).alias(
        "is_unbalanced"
    )
    if (
        unbalanced := records.agg(is_unbalanced)
        .filter("is_unbalanced")
        .select(_name("file"))
        .first()
    ):
        raise UnbalancedQuotesError(f"Unbalanced quotes in {unbalanced[0]}")
    text = array_join(
        sort_array(collect_list(struct(POSITION_COLUMN, "text")))["text"], "\n"
    )
    return records.agg(text).toDF("file", POSITION_COLUMN, "value")


def _is_blank(line: Column) -> Column:
    return btrim(line, lit(" \t\r")) == ""


def _name(uri_column: str) -> Column:
    return url_decode(replace(uri_column, lit("+"), lit("%2B")))
