"""CSV quote handling for files that are split across parallel tasks.

A quote at the start of a field opens a quoted value, in which commas and line breaks are literal and quotes are
escaped by doubling. Quotes elsewhere are literal, as are all backslashes. Spark's built-in reader supports
multiline values only by reading each file in a single task.

A line's final quote state depends on its content and initial state. A line either *resets* the state regardless of
how it began (`settles`), or propagates it, toggled if the line *opens* a quoted value. The state after a sequence of
lines is therefore the parity of the opening lines, counted from the last reset. The same applies to whole splits.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    expr,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    when,
    xxhash64,
)

QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"[^,]*+|[^",][^,]*+)?+'
UNCLOSED_QUOTE_PATTERN = rf'\A(?:{FIELD_PATTERN},)*+"{QUOTED_TEXT_PATTERN}\z'


def raw_fields(record: Column) -> Column:
    """Split a complete record into raw fields, preserving quotes and stripping a trailing carriage return."""
    record = when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )
    quote_aware_fields = regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G({FIELD_PATTERN}),")
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def unquoted(field: Column) -> Column:
    """Unquote and unescape a field from `raw_fields`, returning null if it is empty."""
    quoted_text, suffix = (
        regexp_extract(field, rf'(?s)\A"({QUOTED_TEXT_PATTERN})"(.*)', group)
        for group in (1, 2)
    )
    value = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), value)
        .otherwise(field)
    )


def ends_in_quotes(line: Column, begins_in_quotes: Column | bool) -> Column:
    prefixed_line = when(lit(begins_in_quotes), concat(lit('"'), line)).otherwise(line)
    return when(
        line.contains('"'), prefixed_line.rlike(UNCLOSED_QUOTE_PATTERN)
    ).otherwise(lit(begins_in_quotes))


def quote_state_aggregates(line: Column) -> list[Column]:
    """Build the `settles`, `opens` and `has_line_breaks` aggregates over a split's lines, ordered by `row`."""
    opens_quote = ends_in_quotes(line, False)
    last_reset_row = F.max(when(opens_quote == ends_in_quotes(line, True), col("row")))
    opening_rows = collect_list(when(opens_quote, col("row")))
    opens_since_reset = F.filter(
        opening_rows, lambda row: row >= coalesce(last_reset_row, lit(0))
    )
    return [
        last_reset_row.isNotNull().alias("settles"),
        (size(opens_since_reset) % 2).alias("opens"),
        (size(opening_rows) > 0).alias("has_line_breaks"),
    ]


def continues_record(splits: DataFrame, line: Column) -> Column | None:
    """Flag the lines of an unmodified scan that begin inside quotes, or return None if no line does.

    `splits` holds the `quote_state_aggregates` for each `file` and `split`. Tasks receive only the IDs of splits
    that begin inside quotes and track the quote state from there, which avoids shuffling the lines.
    """
    preceding_splits = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_id = xxhash64("file", "split")
    opens_before_reset = F.max(when(col("settles"), col("opened"))).over(
        preceding_splits
    )
    has_line_breaks, continuation_split_ids = (
        splits.withColumn(
            "opened", coalesce(F.sum("opens").over(preceding_splits), lit(0))
        )
        .withColumn("when_settled", coalesce(opens_before_reset, lit(0)))
        .agg(
            bool_or("has_line_breaks"),
            collect_set(when(expr("(opened - when_settled) % 2 = 1"), split_id)),
        )
        .first()
    )
    if not has_line_breaks:
        return None

    @arrow_udf("boolean")
    def begins_in_quotes(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        quote_states = dict.fromkeys(continuation_split_ids, True)
        for batch in batches:
            split_ids, opens_quote, stays_open = (
                column.to_numpy(zero_copy_only=False) for column in batch
            )
            start_states = np.zeros(len(split_ids), bool)
            for split in np.unique(split_ids).tolist():
                mask = split_ids == split
                toggles = np.append(quote_states.get(split, False), opens_quote[mask])
                resets = np.append(True, opens_quote[mask] == stays_open[mask])
                toggle_counts = np.cumsum(toggles)
                end_states = (
                    toggle_counts
                    - np.maximum.accumulate(
                        np.where(resets, toggle_counts - toggles, 0)
                    )
                ) % 2 == 1
                start_states[mask], quote_states[split] = (
                    end_states[:-1],
                    end_states[-1],
                )
            yield pa.array(start_states)

    # Mark the stateful UDF as nondeterministic so that Spark evaluates it exactly once for every line.
    return begins_in_quotes.asNondeterministic()(
        split_id, ends_in_quotes(line, False), ends_in_quotes(line, True)
    )
