"""What changed between two exports of the agreements, to be read before the new one is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger.operators.notes import note_rows
from feeledger.operators.scalars import with_scalars
from feeledger.sinks.tables import write_section_rows, write_table


def latest_rows(agreed: DataFrame) -> DataFrame:
    """One row per contract_id: the one updated last, and of several the greatest by its other columns."""
    rest = [c for c in agreed.columns if c not in ("contract_id", "updated_at")]
    return agreed.groupBy("contract_id").agg(F.max(F.struct("updated_at", *rest)).alias("row")).select("contract_id", "row.*").select(agreed.columns)


def export_diff(previous: DataFrame, new: DataFrame, out_dir: str) -> DataFrame:
    """Added and removed ids and every changed value, written as ``contract_export_diff`` under ``out_dir`` with notes.

    An id in one export only has one row, without a column. Values are compared as text, as they stand: NULL equals
    NULL only, and case and spaces count. A column that one export lacks is NULL there. The notes count the ids of each
    kind, and those of each change of ``contract_state``.
    """
    columns = sorted({*previous.columns, *new.columns} - {"contract_id"})

    def side(export: DataFrame, name: str) -> DataFrame:
        text = [(F.col(c) if c in export.columns else F.lit(None)).cast("string").alias(c) for c in columns]
        return latest_rows(export).select("contract_id", F.struct(*text).alias(name))

    def row(status: str, column: str | None = None):
        old, now = (F.col(s)[column] if column else F.lit(None).cast("string") for s in ("old", "new"))
        return F.struct(F.lit(status).alias("status"), F.lit(column).cast("string").alias("column_name"), old.alias("old_value"), now.alias("new_value"))

    changes = F.filter(F.array(*[row("changed", c) for c in columns]), lambda r: ~r["old_value"].eqNullSafe(r["new_value"]))
    rows = F.when(F.col("old").isNull(), F.array(row("added"))).when(F.col("new").isNull(), F.array(row("removed"))).otherwise(changes)
    both = side(previous, "old").join(side(new, "new"), "contract_id", "full")
    diff = previous.sparkSession.read.parquet(write_table(both.select("contract_id", F.inline(rows)), out_dir, "contract_export_diff"))

    def ids(status: str):
        return F.countDistinct(F.when(F.col("status") == status, F.col("contract_id"))).alias(status)

    counts = with_scalars(diff.agg(ids("added"), ids("removed"), ids("changed")), new.agg(F.countDistinct("contract_id").alias("ids")))
    text = F.format_string("%d ids were added, %d removed, %d changed, %d stayed the same", "added", "removed", "changed", F.expr("ids - added - changed"))
    states = diff.where("column_name = 'contract_state'").groupBy("old_value", "new_value").agg(F.count("*").alias("ids"))
    step = F.format_string("%s to %s", F.coalesce("old_value", F.lit("none")), F.coalesce("new_value", F.lit("none")))
    notes = note_rows(counts, "export diff", "info", "ids", text).unionByName(note_rows(states, "export diff", "info", step, F.format_string("%d ids", "ids")))
    write_section_rows(notes.drop("section"), out_dir, "notes", "export diff")
    return diff
