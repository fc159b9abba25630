"""Keyword ad results maintained from the ad fact as loads arrive.

A row counts for its day when its load date lies in [day - 30, day + 1];
that is a predicate on the row itself, so no watermark is needed and the
result does not depend on arrival order. Each micro-batch aggregates its
counting rows to the result grain and writes those partial sums under
``batch_id=<n>`` (overwriting only that partition, so a replayed batch is
not counted twice), together with the number of rows it dropped as too
late or too early. The result is the sum of the partials; ``compact``
folds them into one snapshot so the partial table stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feeledger.plans.ads import ad_day, in_load_window

KEYS = ["day", "advertiser", "keyword", "match_type", "campaign_id"]
SUMS = {"impressions": "impression_served", "clicks": "clicks", "budget_consumed": "budget_consumed",
        "direct_sales": "direct_sales"}


def _paths(state_dir: str) -> dict[str, str]:
    base = state_dir.rstrip("/")
    return {"partials": f"{base}/partials", "dropped": f"{base}/dropped", "progress": f"{base}/_progress"}


def _writer(state_dir: str):
    p = _paths(state_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        kw = (batch.where((F.col("sub_campaign_id") != -1) & (F.col("campaign_type") == "PRODUCT_LISTING")
                          & (F.col("l1_category_id") == -1))
              .withColumn("day", ad_day()).withColumn("advertiser", F.trim("advertiser_name"))
              .withColumn("_ok", in_load_window(F.col("day"), F.col("insert_ds_ist"))))
        kw = kw.persist()
        part = (kw.where("_ok").groupBy(*KEYS).agg(*[F.sum(src).alias(out) for out, src in SUMS.items()])
                .withColumn("batch_id", F.lit(batch_id)))
        (part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(p["partials"]))
        dropped = (kw.agg(F.count(F.when(~F.col("_ok"), 1)).alias("dropped_rows"),
                          F.count(F.lit(1)).alias("keyword_rows"))
                   .withColumn("batch_id", F.lit(batch_id)))
        (dropped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(p["dropped"]))
        kw.unpersist()

    return write_batch


def start_ads_keyword_stream(spark: SparkSession, source: str, schema, state_dir: str,
                             files_per_batch: int = 4, available_now: bool = True) -> StreamingQuery:
    """Start the stream over ad-fact files under ``source`` (a path or glob)."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    w = (stream.writeStream.foreachBatch(_writer(state_dir))
         .option("checkpointLocation", _paths(state_dir)["progress"]))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def keyword_results(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current keyword results: the partial sums added up per key."""
    parts = spark.read.parquet(_paths(state_dir)["partials"])
    return parts.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in SUMS])


def dropped_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """Rows left out as loaded outside the window, per batch and in total."""
    return spark.read.parquet(_paths(state_dir)["dropped"])


def compact(spark: SparkSession, state_dir: str, snapshot_dir: str) -> DataFrame:
    """Write the summed partials as one snapshot table and return it (cuts the
    lineage of many small batch partitions)."""
    keyword_results(spark, state_dir).write.mode("overwrite").parquet(snapshot_dir)
    return spark.read.parquet(snapshot_dir)


def dropped_note(spark: SparkSession, state_dir: str) -> DataFrame:
    """One note with the rows left out so far as loaded outside the window."""
    from feeledger.operators.notes import note_rows
    agg = dropped_rows(spark, state_dir).agg(F.sum("dropped_rows").alias("d"), F.sum("keyword_rows").alias("k"))
    return note_rows(agg, "ads", "info", "late or early loads",
                     F.format_string("%d of %d keyword rows were loaded outside [day - 30, day + 1] and not counted",
                                     F.coalesce("d", F.lit(0)), F.coalesce("k", F.lit(0))))
