"""Writers for rollup tables, notes and key-value figures."""

from feeledger.sinks.tables import (write_table, write_tables, write_section_rows, write_daily_partitions,
                                   written_days)

__all__ = ["write_table", "write_tables", "write_section_rows", "write_daily_partitions", "written_days"]
