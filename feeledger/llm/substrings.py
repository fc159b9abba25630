"""Removal of long byte strings that the corpus holds earlier.

Every byte is cut that lies in a string of 100 bytes which also starts earlier:
in a document with a smaller id, or further up in the same one.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from feeledger.llm import repeats, texts
from feeledger.sources.tables import read_table

WINDOW = 100
GRAM = 24


def remove_repeated_strings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: list[str] | None = None,
                            window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Return ``row`` (the kept columns), ``n_bytes``, ``n_removed``, ``n_spans``, ``kept`` and ``kept_sha256``.

    Strings are judged on the input, and overlaps count. ``kept`` is binary, as
    a cut may fall inside a character. A null text is empty; texts shorter than
    ``window`` stay whole. Documents without an id count as later than all
    others. Rows that share an id are one document: they do not repeat each
    other, and what is found in one is cut from all.
    """
    def cut_bytes(column: pa.Array, spans: pa.Array) -> list[pa.Array]:
        data, at = texts.utf8(column)
        again = repeats.earlier_in_text(data, at, window, gram, texts.BYTE_BASE)
        gone = repeats.marks(spans, at) | texts.covered(len(data), again, window)
        head = gone.copy()
        head[1:] &= ~gone[:-1]
        borders = at[at < len(data)]
        head[borders] = gone[borders]
        kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(at[:-1], at[1:])]
        return [pa.array(np.diff(at), pa.int64()), pa.array(texts.sums(gone, at), pa.int64()),
                pa.array(texts.sums(head, at), pa.int64()), pa.array(kept, pa.binary()),
                pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())]

    rows = repeats.identified(docs, doc_id, text, docs.columns if keep is None else keep)
    spans = repeats.repeated_spans(rows, texts.utf8, window, gram, texts.BYTE_BASE)
    return repeats.cut(rows, spans, cut_bytes, "n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")


def run_remove_repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every document keeps once repeated byte strings are cut."""
    return remove_repeated_strings(read_table(spark, sf_dir, "documents"), keep=["doc_id"]) \
        .select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
