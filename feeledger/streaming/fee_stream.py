"""Ingest satellite fee part files as they land and keep daily totals current.

Each micro-batch normalises its new files into fee lines and writes them to
the fee-line table under ``batch_id=<n>``, overwriting only that partition.
A replayed batch (after a crash between the write and the commit of the
stream's progress) rewrites the same partition, so every file lands exactly
once. The stream's checkpoint records which files were read, so a restart
resumes at the next unread file. Daily totals are read from the fee-line
table, so they always equal the batch rollup over everything ingested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feeledger.plans.cities import FEE_LINE_COLUMNS, fee_lines_wide
from feeledger.plans.satellite import satellite_daily


def lines_path(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}/lines"


def checkpoint_path(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}/_progress"


def _writer(master: DataFrame, state_dir: str):
    out = lines_path(state_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if "src_file" not in batch.columns:
            batch = batch.withColumn("src_file", F.col("_metadata.file_path"))
        lines = (fee_lines_wide(batch, master).select(*FEE_LINE_COLUMNS)
                 .withColumn("batch_id", F.lit(batch_id)))
        (lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(out))

    return write_batch


def start_fee_lines_stream(spark: SparkSession, source: str, schema, master: DataFrame, state_dir: str,
                           files_per_batch: int = 8, available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream over Parquet part files under ``source`` (a path or glob).

    ``master`` is the city master, a small static lookup joined to every batch.
    With ``available_now`` the stream reads what has landed and stops.
    """
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source))
    w = (stream.writeStream.foreachBatch(_writer(master, state_dir))
         .option("checkpointLocation", checkpoint_path(state_dir)))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def ingested_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(lines_path(state_dir)).drop("batch_id")


def fee_stream_daily(spark: SparkSession, state_dir: str) -> DataFrame:
    """Daily totals per scope over every line ingested so far."""
    return satellite_daily(ingested_lines(spark, state_dir))


def fee_stream_notes(spark: SparkSession, state_dir: str) -> DataFrame:
    """Data-quality notes over every line ingested so far (fee identity breaks)."""
    from feeledger.plans.cities import fee_line_notes
    return fee_line_notes(ingested_lines(spark, state_dir))
