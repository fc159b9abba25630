"""Removal of passages that earlier documents hold already, word by word.

A passage recurs when 50 words in a row also stand in a document with a smaller
id. Each word inside such a stretch is cut; the first document keeps its own.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.llm import repeats, texts
from feeledger.sources.tables import read_table

WINDOW = 50
GRAM = 12


def word_symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = texts.utf8(column)
    starts, ends, at = texts.words(data, offsets)
    return texts.word_hashes(data, starts, ends), at


def cut_words(column: pa.Array, spans: pa.Array) -> list[pa.Array]:
    """Number of words and of cut words, the text without those, and its words joined by single spaces."""
    data, offsets = texts.utf8(column)
    starts, ends, at = texts.words(data, offsets)
    gone = repeats.marks(spans, at)
    # A cut word goes with the white space behind it.
    upto = np.append(starts[1:], len(data))
    upto = np.minimum(upto, np.repeat(offsets[1:], np.diff(at)))
    kept = ~texts.covered(len(data), starts[gone], upto[gone] - starts[gone])
    inside = texts.covered(len(data), starts[~gone], ends[~gone] - starts[~gone])
    last = np.zeros(len(data) + 1, bool)
    last[ends[~gone & (ends < np.repeat(offsets[1:], np.diff(at)))]] = True  # one space behind each kept word
    removed = texts.sums(gone, at)
    text, bare = [], []
    for i, is_null in enumerate(column.is_null().to_pylist()):
        a, b = offsets[i], offsets[i + 1]
        if not removed[i]:
            whole = data[a:b].tobytes()
            text.append(None if is_null else whole)
        else:
            text.append(data[a:b][kept[a:b]].tobytes())
        part = data[a:b].copy()
        part[last[a:b]] = 0x20
        bare.append(hashlib.sha256(part[inside[a:b] | last[a:b]].tobytes().removesuffix(b" ")).hexdigest())
    return [pa.array(np.diff(at), pa.int64()), pa.array(removed, pa.int64()),
            pa.array(text, pa.binary()).cast(pa.string()), pa.array(bare)]


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: list[str] | None = None,
                             window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Return ``row`` (the kept columns), ``n_words``, ``n_removed``, ``kept_text`` and ``kept_sha256``.

    Passages are judged on the input, not on what other cuts leave. White space
    stays as it is around kept words; ``kept_sha256`` is of the kept words
    joined by single spaces. Null stays null, an empty or short text stays
    whole. Documents without an id count as later than all others. Rows that
    share an id are one document: they do not repeat each other, and what is
    found in one is cut from all.
    """
    rows = repeats.identified(docs, doc_id, text, docs.columns if keep is None else keep)
    spans = repeats.repeated_spans(rows, word_symbols, window, gram, texts.WORD_BASE)
    return repeats.cut(rows, spans, cut_words, "n_words long, n_removed long, kept_text string, kept_sha256 string")


def run_remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every document keeps once passages of earlier ones are cut."""
    return remove_repeated_passages(read_table(spark, sf_dir, "documents"), keep=["doc_id"]) \
        .select("row.doc_id", "n_words", "n_removed", "kept_sha256")
