"""Inputs: the Parquet table folder and submitted JSON array files."""

from roomledger.sources.json_files import read_json_array_records
from roomledger.sources.tables import TABLE_NAMES, read_table, read_tables

__all__ = ["TABLE_NAMES", "read_json_array_records", "read_table", "read_tables"]
