"""Import of the contract export: checked first, then published as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feeledger.plans.contracts import DuplicateContracts, conform_contracts, duplicate_id_rows
from feeledger.session import scratch_path
from feeledger.sinks.tables import write_table
from feeledger.sources.contract_export import read_contract_export


def import_contract_export(spark: SparkSession, path: str, out_dir: str, name: str = "contract_master") -> DataFrame:
    """Import the CSV export at ``path`` and write it as table ``name`` under ``out_dir``.

    The export is parsed once into a staged table. Only when its checks pass is it published: an export
    without contract ids, or with repeated ones (DuplicateContracts has their number), leaves no table and an
    earlier one as it was. Columns that an export lacks are NULL.
    """
    conformed = conform_contracts(read_contract_export(spark, path))
    staged = scratch_path(spark, "contract-import")
    conformed.write.parquet(staged)
    table = spark.read.parquet(staged)
    repeated = duplicate_id_rows(table).first()["duplicate_rows"]
    if repeated:
        raise DuplicateContracts(int(repeated))
    return spark.read.parquet(write_table(table, out_dir, name))
