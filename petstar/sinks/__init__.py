"""Sinks: whole-table publishing to Parquet through the catalog, JDBC, and exports."""

from petstar.sinks.tables import CatalogTarget, JdbcTarget, TableTarget, new_run_id

__all__ = ["CatalogTarget", "JdbcTarget", "TableTarget", "new_run_id"]
