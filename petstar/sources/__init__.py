"""Sources: the raw sale schema, star tables on disk, CSV exports and JDBC."""
from petstar.sources.tables import StarTables, read_table

__all__ = [ "StarTables", "read_table"]
