"""Clusters of vectors around centroids, from dictionaries of the short pieces they are made of.

Vectors are cut into blocks of a few dimensions. Rounded components take few
values, so the vectors that a task holds together have far fewer different blocks
than vectors. They are written once as dictionaries of distinct blocks and codes.
Each round then measures every distinct block against the centroids once and adds
the distances up by code; sums for the new centroids are counts of codes times blocks.
Everything is exact: a vector can be restored from its codes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feeledger.llm import vectors
from feeledger.llm.texts import quoted
from feeledger.session import scratch_path
from feeledger.sources.tables import read_table

# Dimensions in a block.
BLOCK = 2


def encode(points: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Code of each block of each point, and the distinct blocks that the codes stand for."""
    codes, blocks = [], []
    for at in range(0, points.shape[1], BLOCK):
        block = points[:, at:at + BLOCK]
        code = np.zeros(len(points), np.int64)
        for column in block.T:
            low, high = column.min(), column.max()
            _, first, code = np.unique(code * (high - low + 1) + column - low, return_index=True, return_inverse=True)
        codes.append(code)
        blocks.append(block[first])
    return np.array(codes), blocks


def distances(codes: np.ndarray, blocks: list[np.ndarray], centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each encoded point to each centroid."""
    out = np.zeros((codes.shape[1], len(centroids)), np.int64)
    for b, block in enumerate(blocks):
        apart = block[:, None, :] - centroids[None, :, b * BLOCK:(b + 1) * BLOCK]
        out += (apart * apart).sum(axis=2)[codes[b]]
    return out


def totals(codes: np.ndarray, blocks: list[np.ndarray], cluster: np.ndarray, number: int) -> np.ndarray:
    """Points in each cluster, then the sums of their components."""
    parts = [np.bincount(cluster, minlength=number)[:, None]]
    for code, block in zip(codes, blocks):
        times = np.bincount(cluster * len(block) + code, minlength=number * len(block))
        parts.append(times.reshape(number, -1) @ block)
    return np.hstack(parts)


def group(table: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", length: int = 64, clusters: int = 16,
          rounds: int = 3, scale: int = 64, seed: int = 1, keep: list[str] | None = None) -> tuple[DataFrame, np.ndarray]:
    """Return (``row``, ``cluster``, ``distance``) for each vector, and the final centroids.

    ``row`` is a struct of the ``keep`` columns (all by default) and ``distance`` is squared, between points of
    floor(``scale`` * x). The first centroids are the vectors whose ids come first by a hash with ``seed``.

    Vectors that are null, hold null or non-finite components or have another ``length`` are left out.
    Repeated rows each count, and among equal ids the smaller vector comes first. Of equally near centroids
    the first one is taken. An empty table gives no rows; with fewer vectors than ``clusters`` there are fewer centroids.
    """
    spark, folder = table.sparkSession, scratch_path(table.sparkSession, "clusters")
    rows = table.select(F.struct(*[quoted(c) for c in (table.columns if keep is None else keep)]).alias("row"),
                        quoted(vec_id).alias("id"), quoted(vector).alias("vector")).where(vectors.whole(F.col("vector"), length))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = [r["vector"] for r in rows.select("id", "vector").orderBy(order, "vector").limit(clusters).collect()]
    centroids = vectors.scaled(np.array(first, np.float64).reshape(-1, length), scale)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes, blocks = encode(vectors.points(batch.column(1), length, scale))
                kept = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(0))
                yield pa.RecordBatch.from_arrays(
                    [kept, vectors.lists(codes.reshape(1, -1)), vectors.lists(np.array([[len(b) for b in blocks]])),
                     vectors.lists(np.concatenate([b.ravel() for b in blocks])[None])], names=["rows", "codes", "sizes", "blocks"])

    def read(batches: Iterator[pa.RecordBatch], at: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, list[np.ndarray]]]:
        for batch in batches:
            for i in range(batch.num_rows):
                codes, sizes, flat = (batch.column(at + c)[i].values.to_numpy() for c in range(3))
                widths = [min(BLOCK, length - b * BLOCK) for b in range(len(sizes))]
                cuts = np.cumsum(sizes * widths)[:-1]
                blocks = [b.reshape(-1, w) for b, w in zip(np.split(flat, cuts), widths)]
                yield batch.slice(i, 1), codes.reshape(len(sizes), -1), blocks

    def summed(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), 1 + length), np.int64)
        for _, codes, blocks in read(batches, 0):
            sums += totals(codes, blocks, distances(codes, blocks, centroids).argmin(axis=1), len(centroids))
        yield pa.RecordBatch.from_arrays([vectors.lists(sums.reshape(1, -1))], names=["sums"])

    def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
        for one, codes, blocks in read(batches, 1):
            apart = distances(codes, blocks, centroids)
            yield pa.RecordBatch.from_arrays([one.column(0)[0].values, pa.array(apart.argmin(axis=1).astype(np.int32)), pa.array(apart.min(axis=1))],
                                             names=["row", "cluster", "distance"])

    stored = T.StructType([T.StructField("rows", T.ArrayType(rows.schema["row"].dataType)),
                           *T.StructType.fromDDL("codes array<long>, sizes array<long>, blocks array<long>")])
    rows.select("row", "vector").mapInArrow(write, stored).write.parquet(folder)
    encoded = spark.read.schema(stored).parquet(folder)
    for _ in range(rounds if first else 0):
        sums = vectors.total(encoded.select("codes", "sizes", "blocks").mapInArrow(
            lambda batches, centroids=centroids: summed(batches, centroids), "sums array<long>"), "sums", len(centroids) * (1 + length))
        count, sums = np.split(sums.reshape(len(centroids), -1), [1], axis=1)
        centroids = np.where(count > 0, sums // np.maximum(count, 1), centroids)
    out = T.StructType([rows.schema["row"], *T.StructType.fromDDL("cluster int, distance long")])
    return encoded.mapInArrow(lambda batches: assigned(batches, centroids), out), centroids


def run_group_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster of each vector, with the distances summed over its cluster and over all."""
    grouped, centroids = group(read_table(spark, sf_dir, "embeddings"), keep=["vec_id"])
    path = scratch_path(spark, "clustered")
    grouped.select("row.vec_id", "cluster", "distance").write.parquet(path)
    rows = spark.read.parquet(path)
    sums = dict(rows.groupBy("cluster").agg(F.sum("distance")).collect())
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = spark.createDataFrame([(c, s, sum(sums.values()), names[c]) for c, s in sums.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return rows.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
