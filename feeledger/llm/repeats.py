"""Windows of symbols that also stand in an earlier document, exact at any size.

Comparing every window of every document would shuffle many times the corpus.
Instead each window is filed under its anchor, the k-gram in it with the
smallest hash: equal windows have equal anchors. Neighbouring windows with one
anchor form a run, and one row for each run is shuffled:

1. All runs of an anchor are equal: every run but those of the first document
   repeats it, window by window.
2. They differ (a passage begins or ends there, or a copy was edited): only
   these runs are opened, and their windows compared one by one. Windows of
   words are few and travel as hashes; runs of bytes travel as text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger.llm import texts
from feeledger.session import scratch_path

# Symbols of all texts of a string array, and the offsets of each text's symbols.
Symbols = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
LAST = (1 << 63) - 1  # order of documents without an id: after all others
RUNS = "anchor long, run long, doc long, start int, windows int"
SPANS = "array<struct<start: int, stop: int>>"


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of each ``width`` neighbours."""
    count = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(values)] = values
    ahead = np.minimum.accumulate(blocks.reshape(-1, width), axis=1).ravel()
    behind = np.minimum.accumulate(blocks.reshape(-1, width)[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def runs(values: np.ndarray, at: np.ndarray, window: int, gram: int, base: int
         ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, texts.Rolling]:
    """Anchor, first window and number of windows of each run, the text it is in, and the hashes."""
    rolling = texts.Rolling(values, base)
    none = np.empty(0, np.int64)
    if len(values) < window:
        return none.astype(np.uint64), none, none, none, rolling
    place = np.arange(len(values) - gram + 1)
    grams = rolling.of(place, place + gram)
    bits = np.uint64(int(len(values)).bit_length())
    ranked = (grams >> bits << bits) | place.astype(np.uint64)  # of equal hashes the first place wins
    anchor = (window_minima(ranked, window - gram + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    ends = np.repeat(at[1:], np.diff(at))[:len(anchor)]
    first = np.flatnonzero(np.arange(len(anchor)) + window <= ends)
    if not len(first):
        return none.astype(np.uint64), none, none, none, rolling
    new = np.ones(len(first), bool)
    new[1:] = (np.diff(first) != 1) | (np.diff(anchor[first]) != 0)
    head = np.flatnonzero(new)
    start = first[head]
    return grams[anchor[start]], start, np.diff(np.append(head, len(first))), np.searchsorted(at, start, "right") - 1, rolling


def earlier_in_text(values: np.ndarray, at: np.ndarray, window: int, gram: int, base: int) -> np.ndarray:
    """Starts of the windows that also start earlier in the same text."""
    anchors, _, _, owner, rolling = runs(values, at, window, gram, base)
    own = texts.mix(anchors ^ texts.mix(owner.astype(np.uint64)))
    order = np.argsort(own)
    twice = np.unique(owner[order[1:]][own[order[1:]] == own[order[:-1]]]) if len(own) else owner
    found = [np.empty(0, np.int64)]
    for text in twice:
        first = np.arange(at[text], at[text + 1] - window + 1)
        hashes = rolling.of(first, first + window)
        order = np.argsort(hashes, kind="stable")
        found.append(first[order[1:]][hashes[order[1:]] == hashes[order[:-1]]])
    return np.concatenate(found)


def repeated_spans(docs: DataFrame, symbols: Symbols, window: int, gram: int, base: int) -> DataFrame:
    """Find what each document repeats from documents before it.

    ``docs`` has ``row``, ``doc`` (long) and ``text``, as ``identified`` gives them. Returns ``doc`` and ``spans``, the
    stretches of symbols covered by windows that also stand in a document with a
    smaller ``doc``; documents that repeat nothing are left out.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.slices(batch, 1):
                values, at = symbols(part.column(1))
                anchor, start, count, owner, rolling = runs(values, at, window, gram, base)
                run = rolling.of(start, start + count - 1 + window)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(run.view(np.int64)), part.column(0).take(pa.array(owner)),
                     pa.array((start - at[owner]).astype(np.int32)), pa.array(count.astype(np.int32))],
                    names=["anchor", "run", "doc", "start", "windows"])

    def open_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.slices(batch, 2):
                values, at = symbols(part.column("text"))
                rolling = texts.Rolling(values, base)
                lists = part.column("runs")
                owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
                start, count = (lists.flatten().field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
                fits = at[owner] + start + count - 1 + window <= at[owner + 1]
                owner, start, count = owner[fits], start[fits], count[fits]
                step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                owner, first = np.repeat(owner, count), np.repeat(start, count) + step
                place = at[owner] + first
                half = window // 2
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rolling.of(place, place + window).view(np.int64)),
                     pa.array(rolling.of(place, place + half).view(np.int64)),
                     part.column("doc").take(pa.array(owner)), pa.array(first.astype(np.int32))],
                    names=["whole", "half", "doc", "start"])

    def open_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.slices(batch, 2):
                contents, lists = part.column("text").cast(pa.binary()).to_pylist(), part.column("runs").to_pylist()
                rows = [(r["anchor"], i, r["start"], contents[i][r["start"]:r["start"] + r["windows"] - 1 + window])
                        for i, own in enumerate(lists) for r in own]
                rows = [r for r in rows if len(r[3]) >= window]
                anchor, owner, start, content = zip(*rows) if rows else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor, pa.int64()), part.column("doc").take(pa.array(owner, pa.int64())),
                     pa.array(start, pa.int32()), pa.array(content, pa.binary())], names=["anchor", "doc", "start", "content"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_anchor, seen, first_in = None, np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:  # by anchor, then document; an anchor may go on over many batches
            for part in texts.slices(batch, 3):
                anchor, doc = part.column("anchor").to_numpy(), part.column("doc").to_numpy()
                values, at = texts.utf8(part.column("content"))
                place = np.arange(len(values))
                place = place[place + window <= np.repeat(at[1:], np.diff(at))]
                owner = np.searchsorted(at, place, "right") - 1
                whole = texts.Rolling(values, base).of(place, place + window) ^ texts.mix(anchor.view(np.uint64))[owner]
                if anchor[0] != open_anchor:
                    seen, first_in = seen[:0], first_in[:0]
                hashes, docs_ = np.append(seen, whole), np.append(first_in, doc[owner])
                order = np.lexsort((docs_, hashes))
                head = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order][:1]))
                first = np.empty(len(order), np.int64)
                first[order] = np.repeat(docs_[order[head]], np.diff(np.append(head, len(order))))
                again = np.flatnonzero(first[len(seen):] < doc[owner])
                # What the last anchor has shown so far is kept for its next texts, each window once.
                own = np.append(np.full(len(seen), anchor[0]), anchor[owner])[order[head]] == anchor[-1]
                open_anchor, seen, first_in = anchor[-1], hashes[order[head]][own], docs_[order[head]][own]
                place, owner = place[again], owner[again]
                new = np.flatnonzero((np.diff(place, prepend=-2) != 1) | (np.diff(owner, prepend=-1) != 0))
                last = np.append(new[1:], len(place))[:len(new)] - 1
                start = part.column("start").to_numpy()[owner[new]] + place[new] - at[owner[new]]
                stop = start + place[last] - place[new] + window
                yield pa.RecordBatch.from_arrays([pa.array(doc[owner[new]]), pa.array(start.astype(np.int32)),
                                                  pa.array(stop.astype(np.int32))], names=["doc", "start", "stop"])

    spark = docs.sparkSession
    found = docs.select("doc", "text").mapInArrow(find, RUNS)
    by_anchor = found.groupBy("anchor").agg(F.min("doc").alias("first"), F.max("doc").alias("last"),
                                            F.min("run").alias("low"), F.max("run").alias("high")) \
        .where("first < last").select("anchor", "first", (F.col("low") != F.col("high")).alias("differ"))
    path = scratch_path(spark, "repeated-runs")
    found.drop("run").join(by_anchor, "anchor").where("differ OR doc > first") \
        .select(F.when(F.col("differ"), F.col("anchor")).alias("anchor"), "doc", "start", "windows").write.parquet(path)
    shared = spark.read.parquet(path)
    equal = shared.where("anchor IS NULL").select("doc", "start", (F.col("start") + F.col("windows") - 1 + window).alias("stop"))
    to_open = shared.where("anchor IS NOT NULL").groupBy("doc")
    # Whole rows are joined here, so that the texts are shuffled once for this and for the final cut.
    if symbols is texts.utf8:
        runs_of = to_open.agg(F.collect_list(F.struct("anchor", "start", "windows")).alias("runs"))
        opened = docs.join(runs_of, "doc").select("row", "doc", "text", "runs").mapInArrow(open_text, "anchor long, doc long, start int, content binary")
        single = opened.repartition("anchor").sortWithinPartitions("anchor", "doc").mapInArrow(compare, "doc long, start int, stop int")
    else:
        runs_of = to_open.agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
        opened = docs.join(runs_of, "doc").select("row", "doc", "text", "runs").mapInArrow(open_, "whole long, half long, doc long, start int")
        first = opened.groupBy("whole", "half").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
        single = opened.join(first.drop("last"), ["whole", "half"]).where("doc > first") \
            .select("doc", "start", (F.col("start") + window).alias("stop"))
    return equal.unionByName(single).groupBy("doc").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def cut(docs: DataFrame, spans: DataFrame, func: Callable[[pa.Array, pa.Array], list[pa.Array]], fields: str) -> DataFrame:
    """Join ``spans`` to ``docs`` (row, doc, text) and apply ``func`` to texts and spans.

    Returns ``row`` and ``fields``. Documents without spans get an empty list.
    """
    from pyspark.sql import types as T
    joined = docs.join(spans, "doc", "left").select("row", "text", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))
    schema = T.StructType([joined.schema["row"], *T.StructType.fromDDL(fields)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.slices(batch, 1):
                yield pa.RecordBatch.from_arrays([part.column(0), *func(part.column(1), part.column(2))], names=schema.names)

    return joined.mapInArrow(run, schema)


def marks(spans: pa.Array, at: np.ndarray) -> np.ndarray:
    """Marks of the symbols inside any span; spans past the end of their text are clipped."""
    owner = np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy(zero_copy_only=False))
    start, stop = (spans.flatten().field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
    start, stop = (np.minimum(at[owner] + x, at[owner + 1]) for x in (start, stop))
    return texts.covered(int(at[-1]), start, stop - start)


def identified(docs: DataFrame, doc_id: str, text: str, keep: list[str]) -> DataFrame:
    """Columns row, doc and text of the documents, for ``cut``."""
    return docs.select(F.struct(*[texts.quoted(c) for c in keep]).alias("row"),
                       F.coalesce(texts.quoted(doc_id).cast("long"), F.lit(LAST)).alias("doc"), texts.quoted(text).alias("text"))
