"""Sources and sinks: Parquet tables, JDBC databases, SQL views."""
from martforge.sources.parquet import check_disjoint_roots, read_table, write_table
from martforge.sources.tables import SOURCE_TABLES, load_tables, require_tables, table_path
from martforge.sources.views import register_views, sql

__all__ = [
    "SOURCE_TABLES",
    "check_disjoint_roots",
    "load_tables",
    "read_table",
    "register_views",
    "require_tables",
    "sql",
    "table_path",
    "write_table",
]
