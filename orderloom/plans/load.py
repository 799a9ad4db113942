"""The insert-only load: stage, validate, quarantine and insert, with dimensions before the fact table.

A load inserts only new keys and never updates a stored row. This makes it idempotent, so an interrupted
load can be completed by rerunning it.
"""

from __future__ import annotations

import logging
import re
from collections import Counter
from dataclasses import dataclass, field
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, replace, when

from orderloom.operators.constraints import (
    REASONS_COLUMN,
    filter_valid_rows,
    conform_to_schema,
    rejected,
)
from orderloom.operators.frames import packed
from orderloom.plans.dimensions import (
    SOURCE_KEY,
    CandidateBuilders,
    catalogue_candidate_builders,
    order_candidate_builders,
    time_id,
)
from orderloom.plans.fact import (
    strip_redundant_text,
    normalize_order_keys,
    get_new_orders,
    restore_source_text,
    unstored_orders,
    append_missing_id_rejects,
)
from orderloom.plans.orders import build_detailed_orders, deduplicate_customers
from orderloom.schema import DIM_CUSTOMER, DIM_PRODUCT, DIM_TIME, FACT_ORDER, Table
from orderloom.session import run_concurrently
from orderloom.sources.extract import Extract
from orderloom.storage.folder import StagingTables
from orderloom.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass
class LoadReport:
    """Inserted, updated and rejected row counts per table. `load_id` identifies the load's quarantine."""

    load_id: str
    inserted: Counter[Table] = field(default_factory=Counter)
    updated: Counter[Table] = field(default_factory=Counter)
    rejected: Counter[Table] = field(default_factory=Counter)
    unreadable_records: int = 0


@dataclass(frozen=True)
class StagedRows:
    """A table's candidate rows, read back from staging."""

    table: Table
    rows: DataFrame
    accepted_count: int
    rejected_count: int


class Load:
    """Context manager for the steps of one load. Drops its staging tables on exit.

    Reuse a `load_id` only to retry that same load. A rejected row that is still unresolved in an earlier
    load's quarantine stays there, unless `requarantine` is set.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        load_id: str | None = None,
        requarantine: bool = False,
    ):
        if load_id is not None and not re.fullmatch(r"[\w.-]+", load_id):
            raise ValueError(
                f"A load id names a folder, so it may hold only letters, digits and ._-: {load_id!r}"
            )
        self.warehouse = warehouse
        self.report = LoadReport(
            load_id or f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
        )
        self.stages = StagingTables(warehouse.folder)
        self._requarantine = requarantine
        warehouse.running_load = self.report.load_id

    def __enter__(self) -> Load:
        return self

    def __exit__(self, *exc_info) -> None:
        self.warehouse.running_load = ""
        self.stages.drop()

    def stage_orders(self, extract: Extract) -> DataFrame:
        """Stage the extract's normalized orders once, for reuse by the five tables derived from them."""
        self.quarantine_unreadable(extract)
        return restore_source_text(
            self.stages.write(
                "orders",
                strip_redundant_text(
                    normalize_order_keys(build_detailed_orders(extract))
                ),
            )
        )

    def quarantine_unreadable(self, extract: Extract) -> None:
        if extract.unreadable is not None:
            quarantined = self.warehouse.quarantine.unreadable_records(
                self.report.load_id
            )
            if not quarantined.is_complete():
                quarantined.write(extract.unreadable, replace=True)
            self.report.unreadable_records = quarantined.read().count()

    def stage(self, table: Table, candidates: DataFrame) -> StagedRows:
        """Materialize candidate rows in staging, since they are computed from the table they will modify.

        For facts, only rejected rows keep their source text, as it would store every id twice.
        For members keyed by a source id, `source_key` is written only if it differs from the id without hyphens.
        For valid time members, the id is written only if it differs from the one derived from the timestamp.
        """
        is_valid = col(REASONS_COLUMN).isNull()
        if table.foreign_keys:
            source_text_columns = [
                name
                for name, dtype in candidates.dtypes
                if dtype == "string" and name not in table.columns
            ]
            candidates = candidates.withColumns(
                {name: when(~is_valid, col(name)) for name in source_text_columns}
            )
        has_source_ids = table in (DIM_CUSTOMER, DIM_PRODUCT)
        unhyphenated_id = replace(table.columns[0], lit("-"))
        if has_source_ids:
            candidates = candidates.withColumn(
                SOURCE_KEY,
                when(~unhyphenated_id.eqNullSafe(col(SOURCE_KEY)), col(SOURCE_KEY)),
            )
        if table is DIM_TIME:
            actual_id = col(table.primary_key)
            derived_id = when(is_valid, time_id())
            candidates = candidates.withColumn(
                table.primary_key, when(~derived_id.eqNullSafe(actual_id), actual_id)
            )
        rows, counts = self.stages.write_counting(
            table.name, candidates, accepted_count=is_valid, rejected_count=~is_valid
        )
        if table is DIM_TIME:
            rows = rows.withColumn(table.primary_key, coalesce(actual_id, derived_id))
        if has_source_ids:
            rows = rows.withColumn(SOURCE_KEY, coalesce(SOURCE_KEY, unhyphenated_id))
        return StagedRows(table, rows, **counts)

    def quarantine(self, staged: StagedRows) -> None:
        if staged.rejected_count:
            quarantine = self.warehouse.quarantine
            rows = rejected(staged.rows)
            rows = (
                rows
                if self._requarantine
                else quarantine.not_yet_open(staged.table, rows)
            )
            quarantine.write(staged.table, self.report.load_id, rows)
        self.report.rejected[staged.table] = staged.rejected_count

    def commit(self, staged: StagedRows) -> None:
        """Quarantine the rejected rows, then insert the valid ones."""
        self.quarantine(staged)
        if staged.accepted_count:
            self.warehouse.insert(
                staged.table,
                conform_to_schema(filter_valid_rows(staged.rows), staged.table),
            )
        self.report.inserted[staged.table] = staged.accepted_count
        log.info(
            "%s: %d inserted, %d rejected",
            staged.table.name,
            staged.accepted_count,
            staged.rejected_count,
        )

    def merge(self, table: Table, candidates: DataFrame) -> None:
        self.commit(self.stage(table, candidates))

    def merge_dimensions(self, builders: CandidateBuilders) -> None:
        warehouse = self.warehouse
        run_concurrently(
            warehouse.spark,
            lambda table: self.merge(table, builders[table](warehouse.read(table))),
            builders,
        )


def extract_candidate_builders(
    orders: DataFrame, extract: Extract
) -> CandidateBuilders:
    """Return candidate builders for all five dimensions from an extract and its staged orders."""
    return order_candidate_builders(
        orders, deduplicate_customers(packed(extract.customers))
    ) | catalogue_candidate_builders(extract.products)


def load_extract(
    extract: Extract, warehouse: Warehouse, load_id: str | None = None
) -> LoadReport:
    """Load an extract, creating any missing tables. Rejected rows are quarantined and don't stop the load."""
    warehouse.create_tables()
    with Load(warehouse, load_id) as load:
        orders = load.stage_orders(extract)
        load.merge_dimensions(extract_candidate_builders(orders, extract))
        if not load.report.inserted.total():
            # An extract with no new members was most likely loaded before, so few of its orders need validation.
            orders = restore_source_text(
                load.stages.write("unstored_orders", unstored_orders(orders, warehouse))
            )
        load.merge(
            FACT_ORDER,
            append_missing_id_rejects(
                get_new_orders(orders, warehouse), extract.orders
            ),
        )
    return load.report
