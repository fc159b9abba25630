"""Prepare a training corpus: one run from raw documents to encoded texts.

Each stage works on what the one before it kept and is written as a table of
its own, so a run that stops can be read up to its last stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.llm import contamination, near_copies, passages, pieces, toxicity
from feeledger.session import scratch_path
from feeledger.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score as toxic go."""
    scored = toxicity.score_texts(docs, toxicity.train_on_folder(spark, sf_dir))
    return scored.where(F.col("score") < toxicity.TOXIC_FROM).select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id stays, once."""
    grouped = near_copies.group_near_copies(docs)
    alone = F.col("row.doc_id").isNull()
    kept = grouped.where(alone | (F.col("row.doc_id") == F.col("component_id")))
    once = kept.where(~alone).select("row.*").dropDuplicates(["doc_id"])
    return once.unionByName(kept.where(alone).select("row.*"))


def cut_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages that an earlier document holds are cut; a document that is nothing else goes."""
    cut = passages.remove_repeated_passages(docs).where("n_removed = 0 OR n_removed < n_words")
    text = {"text": F.col("kept_text"), "n_chars": F.when(F.col("n_removed") > 0, F.length("kept_text").cast("long"))
            .otherwise(F.col("row.n_chars"))}
    return cut.select(*[text.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which benchmark passages are a twentieth or more go."""
    found = contamination.find_matches(docs, read_table(spark, sf_dir, "benchmark"))
    return contamination.mark_contaminated(found).where(~F.col("contaminated")).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each text, beside its id."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    return pieces.encode_documents(docs, path, keep=["doc_id"]).select("row.doc_id", "piece_ids", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_passages),
    ("benchmark passages", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again."""
    docs, folder = read_table(spark, sf_dir, "documents"), scratch_path(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
