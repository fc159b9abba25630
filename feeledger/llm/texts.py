"""Texts as numpy arrays inside Spark tasks.

Arrow hands a task the UTF-8 bytes of many texts as one buffer. The helpers
here find words and hash them over the whole buffer at once, so operators work
on a few hundred texts per numpy call instead of one text per Python call.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 1 << 20
# Bytes that Spark hands to Python at once. By default it counts rows alone, so memory would grow with the texts' length.
BATCH_BYTES = 8 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Odd multipliers of the rolling hashes of bytes and of words.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xC2B2AE3D27D4EB4F


def quoted(name: str):
    """The column of exactly this name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def annotate(docs: DataFrame, func: Callable[[pa.Array], list[pa.Array]], fields: str,
             text: str = "text", keep: Iterable[str] | None = None) -> DataFrame:
    """Apply ``func`` to the text column, without a shuffle.

    Returns a column ``row`` (a struct of the ``keep`` columns; all by default)
    beside the columns of ``fields``, so names in ``docs`` cannot clash with
    the new ones. ``func`` gets a string array and returns one array per field.
    A session without a limit on the bytes of Arrow batches gets ``BATCH_BYTES``.
    """
    if docs.sparkSession.conf.get(BATCH_SETTING, None) is None:
        docs.sparkSession.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    keep = docs.columns if keep is None else list(keep)
    plain = docs.select(F.struct(*[quoted(c) for c in keep]).alias("row"),
                        quoted(text).cast("string").alias("text"))
    added = T.StructType.fromDDL(fields)
    schema = T.StructType([plain.schema["row"], *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                yield pa.RecordBatch.from_arrays([part.column(0), *func(part.column(1))],
                                                 names=schema.names)

    return plain.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into parts of at most ``limit`` bytes of text, one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(ends):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield batch.slice(at, to - at)
        at = to


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Cut batches that are sorted by ``key`` anew, so that equal keys stand together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if held and (cut or held[0].column(key)[0].as_py() != keys[0]):
            yield pa.concat_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield batch.slice(0, cut)
        held.append(batch.slice(cut))
    if held:
        yield pa.concat_batches(held)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array and the offsets of its texts; null is an empty text."""
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """True for bytes inside the inclusive ranges."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


# Every byte but white space (space, tab to carriage return).
NOT_SPACE = ~byte_table((0x20, 0x20), (0x09, 0x0D))
# A-Z to a-z, all else as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def words(data: np.ndarray, offsets: np.ndarray, of_word: np.ndarray = NOT_SPACE
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and end byte of each word, and the offsets of each text's words.

    A word is a longest run of bytes that ``of_word`` marks, within one text.
    """
    inside = of_word[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for b in (base, pow(base, -1, 1 << 64)):
        p = np.full(1 << bits, b, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


class Rolling:
    """Hashes of any stretch of a sequence from one pass over it (modulo 2**64)."""

    def __init__(self, values: np.ndarray, base: int):
        self.up, self.down = _powers(base, max(16, int(len(values) + 1).bit_length()))
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * self.up[:len(values)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return Rolling(data, BYTE_BASE).of(starts, ends)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of each stretch between neighbouring offsets; 0 for an empty one."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def covered(size: int, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    """Marks of the positions inside any stretch [start, start + length)."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths, -1)
    return np.cumsum(change[:-1]) > 0


def owners(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the text that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
