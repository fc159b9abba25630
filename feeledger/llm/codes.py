"""Vectors compressed to one byte for each part, with codebooks trained on all of them.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry in its position's codebook. Training is Lloyd's algorithm on
integers, so results are exact and do not depend on how the rows are spread.

From the second round on, a task knows each part's entry and exact distance. Where
that entry stayed in place, only entries that moved can be nearer, so the part is
compared with those alone; all other parts are compared with every entry.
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
from feeledger.operators.grouping import null_safe_join
from feeledger.session import scratch_path
from feeledger.sources.tables import read_table


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry for each point, the lowest of equals, and the squared distance."""
    exact = np.float64 if max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0)) < 1 << 22 else np.int64
    a, b = points.astype(exact), entries.astype(exact)
    apart = (b * b).sum(axis=1) - 2 * (a @ b.T)
    best = apart.argmin(axis=1)
    return best, (apart[np.arange(len(a)), best] + (a * a).sum(axis=1)).astype(np.int64)


def reassign(points: np.ndarray, entries: np.ndarray, moved: np.ndarray, held: np.ndarray, apart: np.ndarray) -> None:
    """Bring the held entries and distances of one part position up to date, in place."""
    free = moved[held]
    if free.any():
        held[free], apart[free] = nearest(points[free], entries)
    if free.all() or not moved.any():
        return
    fixed = np.flatnonzero(~free)
    other, distance = nearest(points[fixed], entries[moved])
    other = np.flatnonzero(moved)[other]
    nearer = (distance < apart[fixed]) | ((distance == apart[fixed]) & (other < held[fixed]))
    held[fixed[nearer]], apart[fixed[nearer]] = other[nearer], distance[nearer]


class Codebooks:
    """Entries by part position, and which of them the last update moved."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries  # position, entry, component
        self.moved = np.ones(entries.shape[:2], bool)

    def totals(self, points: np.ndarray, held: np.ndarray) -> np.ndarray:
        """Number of parts of each entry, then the sums of their components."""
        positions, size, width = self.entries.shape
        out = np.zeros((positions, size, 1 + width), np.int64)
        for p in range(positions):
            out[p, :, 0] = np.bincount(held[:, p], minlength=size)
            for c in range(width):  # sums of one batch are exact as floats
                out[p, :, 1 + c] = np.bincount(held[:, p], weights=points[:, p, c], minlength=size)
        return out

    def update(self, totals: np.ndarray) -> Codebooks:
        """Codebooks whose used entries are the means of their parts, rounded down."""
        count, sums = totals[..., :1], totals[..., 1:]
        after = Codebooks(np.where(count > 0, sums // np.maximum(count, 1), self.entries))
        after.moved = (after.entries != self.entries).any(axis=2)
        return after

    def sha256(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def compress(table: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", parts: int = 16, entries: int = 64,
             rounds: int = 2, scale: int = 256, keep: list[str] | None = None) -> tuple[DataFrame, Codebooks]:
    """Return (``row``, ``code``, ``error``) for each vector, and the trained codebooks.

    ``row`` is a struct of the ``keep`` columns (all by default), ``code`` has a byte for each part and
    ``error`` is the squared distance between the scaled vector and its code. Components count as
    floor(``scale`` * x). The codebooks, of 256 ``entries`` at most, begin with the vectors of the smallest ids.

    Vectors that are null or empty, hold null or non-finite components, or differ in length from that
    of the smallest id are left out. Repeated rows each count, and among equal ids the smaller vector
    comes first. An empty table gives no rows; with fewer vectors than ``entries``, the codebooks are shorter.
    """
    spark, folder = table.sparkSession, scratch_path(table.sparkSession, "codes")
    rows = table.select(F.struct(*[quoted(c) for c in (table.columns if keep is None else keep)]).alias("row"),
                        quoted(vec_id).alias("id"), quoted(vector).alias("vector")).where(vectors.whole(F.col("vector")))
    first = [r["vector"] for r in rows.select("id", "vector").orderBy("id", "vector").limit(entries).collect()]
    length = len(first[0]) if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    start = vectors.scaled(np.array([v for v in first if len(v) == length], np.float64).reshape(-1, length), scale)
    books = Codebooks(start.reshape(-1, parts, length // parts).transpose(1, 0, 2).copy())
    state = T.StructType([T.StructField("row", rows.schema["row"].dataType), *T.StructType.fromDDL("points array<long>, code binary, apart array<long>, totals array<long>")])

    def assign(batches: Iterator[pa.RecordBatch], books: Codebooks, begin: bool) -> Iterator[pa.RecordBatch]:
        totals, last = np.zeros(books.entries.shape[:2] + (1 + length // parts,), np.int64), None
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            if begin:
                flat = vectors.points(batch.column(1), length, scale)
                held, apart = np.zeros((n, parts), np.int64), np.zeros((n, parts), np.int64)
            else:
                flat, apart = (batch.column(c).flatten().to_numpy().reshape(n, -1).copy() for c in (1, 3))
                held = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(n, parts).astype(np.int64)
            cut = flat.reshape(n, parts, -1)
            for p in range(parts):
                reassign(cut[:, p], books.entries[p], books.moved[p], held[:, p], apart[:, p])
            totals += books.totals(cut, held)
            last = pa.RecordBatch.from_arrays(
                [batch.column(0), vectors.lists(flat), pa.array([h.tobytes() for h in held.astype(np.uint8)], pa.binary()), vectors.lists(apart),
                 pa.nulls(n, pa.list_(pa.int64()))], names=state.names)
            yield last
        if last is not None:  # one more row hands over what the task has summed up
            yield pa.RecordBatch.from_arrays([pa.nulls(1, t) for t in last.schema.types[:-1]] + [vectors.lists(totals.reshape(1, -1))],
                                             names=state.names)

    at = rows.where(F.size("vector") == length).select("row", "vector")
    for step in range(rounds + 1):
        path = f"{folder}/{step}"
        at.mapInArrow(lambda batches, books=books, begin=not step: assign(batches, books, begin), state).write.parquet(path)
        written = spark.read.schema(state).parquet(path)
        at = written.where("totals IS NULL")
        if step < rounds:
            totals = vectors.total(written.where("totals IS NOT NULL"), "totals", books.entries.size + books.moved.size)
            books = books.update(totals.reshape(parts, -1, 1 + length // parts))
    error = F.aggregate("apart", F.lit(0).cast("long"), lambda a, b: a + b)
    return at.select("row", "code", error.alias("error")), books


def run_compress_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Code and error of each vector, with the error summed over its label."""
    coded, books = compress(read_table(spark, sf_dir, "embeddings"), keep=["vec_id", "label"])
    rows = coded.select("row.*", F.lower(F.hex("code")).alias("code"), "error")
    by_label = rows.groupBy("label").agg(F.sum("error").alias("label_error"))
    return null_safe_join(rows, by_label, ["label"]) \
        .select("vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256"))
