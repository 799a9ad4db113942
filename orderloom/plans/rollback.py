"""Roll back the latest load of a Parquet warehouse using its batch logs."""

from collections import Counter

from orderloom.schema import DIMENSIONS, FACT_ORDER, FACT_ORDER_ITEM, Table
from orderloom.storage.warehouse import ParquetWarehouse


def roll_back(warehouse: ParquetWarehouse, load_id: str) -> Counter[Table]:
    """Roll back a load's inserts, updates and rejects, and return the number of rows removed per table.

    Facts are rolled back before dimensions, so an interrupted rollback preserves referential integrity and can be
    completed by rerunning it. Data files are not deleted. Raises ValueError before making any change if there are
    later writes, since they may depend on this load. Summaries and streams that consumed the load must be rebuilt.
    """
    tables = (FACT_ORDER_ITEM, FACT_ORDER, *DIMENSIONS)
    writes = sorted(
        write
        for table in tables
        for log in (warehouse.inserts(table), warehouse.updates(table))
        for write in log.writes()
    )
    writer_ids = [write.author for write in writes]
    if load_id in writer_ids and set(writer_ids[writer_ids.index(load_id) :]) != {
        load_id
    }:
        raise ValueError(f"Only the latest load can be undone, and {load_id} isn't")

    removed_counts = Counter()
    for table in tables:
        for log, is_insert_log in (warehouse.updates(table), False), (
            warehouse.inserts(table),
            True,
        ):
            for batch in [
                write.batch for write in log.writes() if write.author == load_id
            ]:
                if is_insert_log:
                    removed_counts[table] += log.read_batches([batch]).count()
                log.withdraw(batch)
        if load_id in warehouse.quarantine.open_loads(table):
            warehouse.quarantine.close(table, load_id)
    return removed_counts
