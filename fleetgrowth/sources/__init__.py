"""Sources and sinks: declared table schemas, scans, uploads and maintained tables."""

from fleetgrowth.sources.tables import TableSet, scan_table, table_path
from fleetgrowth.sources.uploads import read_tax_id_upload

__all__ = ["TableSet", "scan_table", "table_path", "read_tax_id_upload"]
