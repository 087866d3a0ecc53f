"""Reading the registry, the landed API attempts and the consolidated history."""

from fleetsync.sources.tables import SchemaMismatchError, Registry, load_registry, read_table, table

__all__ = ["SchemaMismatchError", "Registry", "load_registry", "read_table", "table"]
