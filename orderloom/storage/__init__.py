"""Storage layer: warehouses, staging tables, the quarantine and the shared scratch folder."""
