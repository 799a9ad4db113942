"""All-or-nothing loading, for warehouses that must not accept a partially valid extract."""

from dataclasses import dataclass

from pyspark.sql.functions import col

from orderloom.plans.fact import get_new_orders
from orderloom.plans.load import Load, LoadReport, extract_candidate_builders
from orderloom.plans.preview import StarPreview
from orderloom.quality.checks import (
    find_dangling_references,
    domain_violations,
    repeated_keys,
)
from orderloom.schema import FACT_ORDER
from orderloom.session import run_concurrently
from orderloom.sources.extract import Extract
from orderloom.storage.folder import Folder
from orderloom.storage.warehouse import Warehouse


@dataclass(frozen=True)
class StrictReport:
    """Violation counts per check. The violating rows are saved in `<evidence>/<check name>`."""

    load: LoadReport
    violations: dict[str, int]
    evidence: Folder

    @property
    def committed(self) -> bool:
        return not any(self.violations.values())


def load_strictly(extract: Extract, warehouse: Warehouse) -> StrictReport:
    """Stage all six tables, run every check, and commit only if all checks pass."""
    spark = warehouse.spark
    warehouse.create_tables()
    with Load(warehouse) as load:
        orders = load.stage_orders(extract)
        builders = extract_candidate_builders(orders, extract)
        staged_dims = run_concurrently(
            spark,
            lambda table: load.stage(table, builders[table](warehouse.read(table))),
            builders,
        )
        preview = StarPreview(
            warehouse, {table: staged.rows for table, staged in staged_dims.items()}
        )
        staged_fact = load.stage(FACT_ORDER, get_new_orders(orders, preview))

        checks = {
            "check_keys": repeated_keys(orders, extract, warehouse),
            "check_foreign_keys": find_dangling_references(staged_fact.rows),
            "check_domains": domain_violations(orders, extract, warehouse),
            "missing_order_id": extract.orders.filter(col("order_id").isNull()),
        }
        if extract.unreadable is not None:
            checks["unreadable_records"] = extract.unreadable
        violations_dir = warehouse.folder / "violations" / load.report.load_id
        violation_counts = run_concurrently(
            spark,
            lambda name: (violations_dir / name).save(checks[name]).count(),
            checks,
        )

        report = StrictReport(load.report, violation_counts, violations_dir)
        if report.committed:
            with warehouse.all_or_nothing(load.report.load_id):
                run_concurrently(
                    spark, lambda table: load.commit(staged_dims[table]), staged_dims
                )
                load.commit(staged_fact)
    return report
