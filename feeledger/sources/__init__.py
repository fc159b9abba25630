"""Readers for the raw extracts: Parquet tables, multi-part folders and CSV exports."""

from feeledger.sources.tables import (read_table, read_parts, read_union, find_table,
                                      source_dir_of, pick_single)

__all__ = ["read_table", "read_parts", "read_union", "find_table", "source_dir_of", "pick_single"]
