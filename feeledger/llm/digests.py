"""Fingerprints that tell how much of one document stands in another.

Every stretch of ``WINDOW`` bytes is a feature. How mixed its bytes are (their
entropy) puts it in a class, and the fewer features of the whole corpus are in a
class, the less likely two unrelated texts share one of them. Where a feature is the
rarest of its neighbours it is selected and inserted into a Bloom filter; a full
filter is followed by the next. Two fingerprints are alike as far as their filters
share more bits than chance explains.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger.llm import texts, vectors

WINDOW = 24
# A feature stands in as many groups of neighbours as a window has bytes, and is selected if it is the rarest in this many.
LEAST_WINS = 6
# Entropy classes from one repeated byte to all bytes different; below the first of the useful
# ones are runs of blanks and signs, which say little and are taken last.
CLASSES = 1024
LEAST_MIXED = 400
# A filter takes this many features, each setting a few of its bits.
FEATURES = 160
BITS = 2048
BITS_EACH = 5


def entropy_classes(data: np.ndarray) -> np.ndarray:
    """Class of the stretch of ``WINDOW`` bytes that begins at each position."""
    n = len(data) - WINDOW + 1
    if n < 1:
        return np.empty(0, np.int64)
    ahead, behind = np.ones(len(data), np.uint8), np.ones(len(data), np.uint8)  # equal bytes within a window, itself included
    for k in range(1, WINDOW):
        same = data[k:] == data[:-k]
        ahead[:-k] += same
        behind[k:] += same
    count = np.arange(WINDOW + 1, dtype=np.float64)
    weight = np.round(count * np.log2(np.maximum(count, 1)) * (1 << 20)).astype(np.int64)
    step = np.diff(weight, prepend=0)  # what the last of so many equal bytes adds
    change = np.zeros(n, np.int64)
    change[0] = weight[np.bincount(data[:WINDOW])].sum()
    change[1:] = step[behind[WINDOW:]] - step[ahead[:n - 1]]
    return (CLASSES - 1) * (weight[WINDOW] - np.cumsum(change)) // weight[WINDOW]


def within(offsets: np.ndarray, length: int) -> np.ndarray:
    """Marks of the positions where a window lies inside one text."""
    inside = np.ones(max(length - WINDOW + 1, 0), bool)
    for back in range(1, WINDOW):
        cut = offsets[1:-1] - back
        inside[cut[(cut >= 0) & (cut < len(inside))]] = False
    return inside


def class_ranks(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Rank of each entropy class, the rarest in all documents first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(CLASSES, np.int64)
        for batch in batches:
            for part in texts.slices(batch, 0):
                data, offsets = texts.utf8(part.column(0))
                times += np.bincount(entropy_classes(data)[within(offsets, len(data))], minlength=CLASSES)
        yield pa.RecordBatch.from_arrays([vectors.lists(times[None])], names=["times"])

    times = vectors.total(docs.select(texts.quoted(text).cast("string").alias("text")).mapInArrow(count, "times array<long>"), "times", CLASSES)
    order = np.lexsort((times, np.arange(CLASSES) < LEAST_MIXED))
    ranks = np.empty(CLASSES, np.int64)
    ranks[order] = np.arange(CLASSES)
    return ranks


def selected(data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Positions of the features that are the rarest around them."""
    rank = ranks[entropy_classes(data)]
    if not len(rank):
        return np.empty(0, np.int64)
    # Windows across two texts separate their groups; so do the places added before and after all.
    never = np.int64(CLASSES)
    rank = np.where(within(offsets, len(data)), rank, never)
    pad = np.full(WINDOW - 1, never)
    lowest = np.concatenate([pad, rank, pad]) << 32 | np.arange(len(rank) + 2 * len(pad))
    size = 1
    while size < WINDOW:
        step = min(size, WINDOW - size)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        size += step
    winners = lowest[lowest >> 32 < never] & 0xFFFFFFFF
    return np.flatnonzero(np.bincount(winners - len(pad), minlength=len(rank)) >= LEAST_WINS)


def filters(column: pa.Array, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Filters of all texts as rows of bytes, and the offsets of each text's own."""
    data, offsets = texts.utf8(column)
    length = np.diff(offsets)
    short = np.flatnonzero((length > 0) & (length < WINDOW))  # the whole text is its only feature
    chosen = selected(data, offsets, ranks)
    owner = np.concatenate([np.searchsorted(offsets, chosen, "right") - 1, short])
    start = np.concatenate([chosen, offsets[short]])
    feature = texts.Rolling(data, texts.BYTE_BASE).of(start, start + np.minimum(WINDOW, length[owner]))
    order = np.lexsort((start, feature, owner))  # a repeated feature counts where it stands first
    first = order[np.append(True, (np.diff(feature[order]) != 0) | (np.diff(owner[order]) != 0))[:len(order)]]
    first = first[np.argsort(start[first])]
    owner, feature = owner[first], feature[first]
    ends = np.searchsorted(owner, np.arange(len(column) + 1))
    at = np.zeros(len(column) + 1, np.int64)
    np.cumsum(-(-np.diff(ends) // FEATURES), out=at[1:])
    row = at[owner] + (np.arange(len(owner)) - ends[owner]) // FEATURES
    bits = np.zeros((at[-1], BITS), bool)
    for k in range(BITS_EACH):
        bits[row, (feature >> np.uint64(12 * k)).astype(np.int64) % BITS] = True
    return np.packbits(bits, axis=1), at


def fingerprint_texts(docs: DataFrame, ranks: np.ndarray, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Return ``row`` (a struct of the ``keep`` columns, all by default) and ``fingerprint`` for each document.

    ``ranks`` comes from ``class_ranks``; only fingerprints made with the same ranks can be compared. Whole texts
    are read, however long. Equal texts have equal fingerprints, null and empty texts an empty one. Rows
    are handled one by one, so repeated rows repeat and an empty table gives no rows.
    """
    def written(column: pa.Array) -> list[pa.Array]:
        bits, at = filters(column, ranks)
        return [pa.array([base64.b64encode(bits[a:b].tobytes()).decode() for a, b in zip(at[:-1], at[1:])], pa.string())]

    return texts.annotate(docs, written, "fingerprint string", text, keep)


def alike(left: str | None, right: str | None) -> float:
    """Likeness of two fingerprints from 0 to 1; equal ones, empty ones included, have 1."""
    if (left or "") == (right or ""):
        return 1.0
    a, b = (np.frombuffer(base64.b64decode(x or ""), np.uint64).reshape(-1, BITS // 64) for x in (left, right))
    if not len(a) or not len(b):
        return 0.0
    if (len(a), left) > (len(b), right):  # the shorter one is looked for in the longer one
        a, b = b, a
    size, other = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (a, b))
    best = np.zeros(len(a))
    for i in range(len(a)):
        shared = np.bitwise_count(a[i] & b).sum(axis=1, dtype=np.int64)
        chance, most = size[i] * other / BITS, np.minimum(size[i], other)
        best[i] = np.clip((shared - chance) / (most - chance + 1e-9), 0, 1).max()
    return float((best * size).sum() / size.sum())


def add_likeness(pairs: DataFrame, likeness: dict[str, tuple[str, str]]) -> DataFrame:
    """Add a column for each name in ``likeness``: that of the two fingerprint columns given for it."""
    measure = F.arrow_udf(lambda a, b: pa.array(map(alike, a.to_pylist(), b.to_pylist()), pa.float64()), "double")
    return pairs.withColumns({name: measure(texts.quoted(a), texts.quoted(b)) for name, (a, b) in likeness.items()})
