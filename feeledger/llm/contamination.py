"""Benchmark passages in training documents, found with suffix arrays of the documents.

A task takes its documents in shards and sorts, for each, the suffixes (word
positions) that can begin a benchmark passage at all. Every suffix of the
benchmark is then binary-searched in each of these arrays. Hits that follow
each other in both texts join to longest verbatim matches with their places.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.llm import texts
from feeledger.sources.tables import read_table

# Words in a row that make a match; a shorter item matches as a whole.
WINDOW = 13
# Benchmark text held by a task at once; a larger benchmark is searched in blocks.
BLOCK_BYTES = 32_000_000
# Bytes of documents in a suffix array.
SHARD_BYTES = 4 << 20
# Digits, letters and all that is not ASCII, after A-Z became a-z.
WORD = texts.byte_table((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))

MATCHES = "array<struct<item_id: string, item_start: bigint, doc_start: bigint, n_words: bigint>>"


def hashed_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of all texts, and the offsets of each text's words."""
    data, offsets = texts.utf8(column)
    data = texts.LOWER[data]
    starts, ends, at = texts.words(data, offsets, WORD)
    return texts.word_hashes(data, starts, ends), at


def suffix_words(hashes: np.ndarray, at: np.ndarray, first: np.ndarray, ends: np.ndarray, depth: int) -> np.ndarray:
    """The first ``depth`` words of each suffix, 0 past the end of its text."""
    places = first[:, None] + np.arange(depth)
    return np.where(places < ends[:, None], hashes[np.minimum(places, max(len(hashes) - 1, 0))], np.uint64(0))


@dataclass
class BenchmarkSuffixes:
    """Every suffix of the benchmark that is long enough to match, equal ones once."""

    words: np.ndarray  # suffixes x window
    length: np.ndarray  # words that must match
    seeds: np.ndarray  # sorted hashes of their first words
    seed_words: int
    places: list[np.ndarray]  # of each suffix: rows of (item, start)
    items: list[str]

    @classmethod
    def of(cls, items: list[tuple[object, str | None]], window: int) -> BenchmarkSuffixes:
        hashes, at = hashed_words(pa.array([t for _, t in items], pa.string()))
        size = np.diff(at)
        owner = texts.owners(at)
        start = np.arange(len(hashes)) - at[owner]
        length = np.minimum(size, window)[owner]
        fits = start + length <= size[owner]
        first, owner, start, length = np.flatnonzero(fits), owner[fits], start[fits], length[fits]
        rows = suffix_words(hashes, at, first, first + length, window)
        rows, same = np.unique(rows, axis=0, return_inverse=True) if len(rows) else (rows, np.empty(0, int))
        same = same.ravel()
        order = np.argsort(same, kind="stable")
        groups = np.split(np.stack([owner, start], axis=1)[order], np.flatnonzero(np.diff(same[order])) + 1)
        length = (rows != 0).sum(axis=1)
        seed_words = int(min(3, length.min())) if len(rows) else 1
        seeds = np.unique(seed_hashes(rows.ravel(), np.arange(len(rows)) * window, seed_words))
        return cls(rows, length, seeds, seed_words, groups, [str(i) if i is not None else "" for i, _ in items])


def seed_hashes(hashes: np.ndarray, first: np.ndarray, n: int) -> np.ndarray:
    out = hashes[first]
    for i in range(1, n):
        out = texts.mix(out) + hashes[first + i]
    return out


def bound(suffixes: np.ndarray, order_of: np.ndarray, length: np.ndarray, after: bool) -> np.ndarray:
    """Binary search of each test suffix in sorted suffixes: the first that is not
    smaller or, with ``after``, the first whose first ``length`` words are greater."""
    low, high = np.zeros(len(order_of), np.int64), np.full(len(order_of), len(suffixes), np.int64)
    counted = np.arange(suffixes.shape[1]) < length[:, None]
    every = np.arange(len(order_of))
    while (open_ := low < high).any():
        middle = np.minimum((low + high) // 2, len(suffixes) - 1)
        there = suffixes[middle]
        differs = (there != order_of) & counted
        column = differs.argmax(axis=1)
        less = np.where(differs[every, column], there[every, column] < order_of[every, column], after)
        low, high = np.where(open_ & less, middle + 1, low), np.where(open_ & ~less, middle, high)
    return low


def search(hashes: np.ndarray, at: np.ndarray, tests: BenchmarkSuffixes) -> np.ndarray:
    """Longest matches as rows of (document, item, item start, document start, words)."""
    n = tests.seed_words
    if len(hashes) < n or not len(tests.words):
        return np.empty((0, 5), np.int64)
    ends = np.repeat(at[1:], np.diff(at))
    first = np.arange(len(hashes) - n + 1)
    seeds = seed_hashes(hashes, first, n)
    # A small bit table drops nearly all places before the exact look-up.
    table = np.zeros(1 << 20, bool)
    table[tests.seeds & np.uint64(0xFFFFF)] = True
    first = first[table[seeds & np.uint64(0xFFFFF)]]
    place = np.minimum(np.searchsorted(tests.seeds, seeds[first]), len(tests.seeds) - 1)
    first = first[tests.seeds[place] == seeds[first]]
    if not len(first):
        return np.empty((0, 5), np.int64)
    suffixes = suffix_words(hashes, at, first, ends[first], tests.words.shape[1])
    order = np.lexsort(suffixes.T[::-1])
    first, suffixes = first[order], suffixes[order]
    low = bound(suffixes, tests.words, tests.length, after=False)
    high = bound(suffixes, tests.words, tests.length, after=True)
    hits = []
    for i in np.flatnonzero(low < high):
        where, there = first[low[i]:high[i]], tests.places[i]
        hits.append(np.column_stack([np.repeat(where, len(there)), np.tile(there, (len(where), 1)),
                                     np.full(len(where) * len(there), tests.length[i])]))
    if not hits:
        return np.empty((0, 5), np.int64)
    where, item, start, length = np.concatenate(hits).T
    doc = np.searchsorted(at, where, "right") - 1
    order = np.lexsort((where, where - start, item, doc))
    where, item, start, length, doc = (x[order] for x in (where, item, start, length, doc))
    new = np.ones(len(where), bool)
    new[1:] = (np.diff(where) != 1) | (np.diff(start) != 1) | (np.diff(item) != 0) | (np.diff(doc) != 0)
    head = np.flatnonzero(new)
    tail = np.append(head[1:], len(where)) - 1
    return np.column_stack([doc[head], item[head], start[head], where[head] - at[doc[head]],
                            where[tail] + length[tail] - where[head]])


def blocks_of(benchmark: DataFrame, item: str, text: str, block_bytes: int) -> Iterator[list[tuple]]:
    """The benchmark's items in blocks of bounded size, read one after the other; one block at least."""
    block, size, any_ = [], 0, False
    for row in benchmark.select(texts.quoted(item), texts.quoted(text)).toLocalIterator():
        block.append(tuple(row))
        size += len(row[1] or "")
        if size >= block_bytes:
            yield block
            block, size, any_ = [], 0, True
    if block or not any_:
        yield block


def find_matches(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                 item_text: str = "text", window: int = WINDOW, keep: list[str] | None = None,
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return ``row`` (the kept columns), ``n_words`` and ``matches`` for each document.

    A match is a longest stretch of words that stands both in the document and
    in a benchmark item, of ``window`` words at least or the whole of a shorter
    item; a match names the item and both places. Nothing is shuffled. Null and
    empty texts have no words and match nothing; so does an empty benchmark.
    Items with equal texts are all named, repeated documents get equal results.
    """
    keep = docs.columns if keep is None else keep
    rows = docs.select(F.struct(*[texts.quoted(c) for c in keep]).alias("row"), texts.quoted(text).alias("text"),
                       F.lit(0).cast("long").alias("n_words"), F.array().cast(MATCHES).alias("matches"))
    schema = rows.schema
    for block in blocks_of(benchmark, item, item_text, block_bytes):
        rows = rows.mapInArrow(_searcher(BenchmarkSuffixes.of(block, window)), schema)
    return rows.drop("text")


def _searcher(tests: BenchmarkSuffixes):
    kind = pa.list_(pa.struct([("item_id", pa.string()), ("item_start", pa.int64()),
                               ("doc_start", pa.int64()), ("n_words", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.slices(batch, 1, SHARD_BYTES):
                hashes, at = hashed_words(part.column(1))
                found = part.column(3)
                new = search(hashes, at, tests)
                if len(new):
                    lists = found.to_pylist()
                    for doc, item, start, where, n in new.tolist():
                        lists[doc].append({"item_id": tests.items[item], "item_start": start, "doc_start": where, "n_words": n})
                    found = pa.array(lists, kind)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(np.diff(at), pa.int64()), found],
                                                 names=part.schema.names)
    return run


def words_hit(matches: Column) -> Column:
    """Words of a document inside any match, each counted once."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(
        m["doc_start"].alias("start"), (m["doc_start"] + m["n_words"]).alias("end"))))
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, F.struct(zero.alias("n"), zero.alias("upto")),
        lambda a, s: F.struct((a["n"] + F.greatest(zero, s["end"] - F.greatest(s["start"], a["upto"]))).alias("n"),
                              F.greatest(s["end"], a["upto"]).alias("upto")),
        lambda a: a["n"])


def mark_contaminated(matched: DataFrame) -> DataFrame:
    """Add ``n_hit``, ``item_ids`` (sorted) and ``contaminated``: a twentieth of the words or more are hit."""
    return matched.withColumn("n_hit", words_hit(F.col("matches"))) \
        .withColumn("item_ids", F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))) \
        .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def run_find_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = find_matches(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"), keep=["doc_id"])
    return mark_contaminated(found).select(
        "row.doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
        F.array_max(F.transform("matches", lambda m: m["n_words"])).alias("longest_match"))
