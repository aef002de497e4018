"""Sources and sinks: input tables, raw statement lines and the report warehouse."""

from ledgerkit.sources.tables import SchemaMismatch, conform, read_ledger, read_table, table_path
from ledgerkit.sources.warehouse import (
    ensure_checkpoint_dir,
    read_version_table,
    storage_root,
    version_path,
    write_table,
    write_version_table,
)

__all__ = [
    "SchemaMismatch", "conform", "read_ledger", "read_table", "table_path",
    "ensure_checkpoint_dir", "read_version_table", "storage_root", "version_path",
    "write_table", "write_version_table",
]
