"""Quality rules on repetition: how much of a text lies in repeated phrases and lines.

Rolling hashes of n-grams of several lengths, computed for many texts at once,
find the n-grams that a text holds twice or more. A text fails when the
characters inside them, or inside repeated lines, pass a share of its
characters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.llm import texts
from feeledger.sources.tables import read_table

# Longest share of a text's characters inside repeated n-grams, by n.
MOST_REPEATED = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
# Longest share of a text's characters inside lines that repeat an earlier one.
MOST_IN_REPEATED_LINES = 0.20
SYMBOLS = texts.byte_table(*[(ord(c), ord(c)) for c in "#*$%&|<>"])

FIELDS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "dup_line_chars long, dup_ngram_chars array<long>")


def repeated(keys: np.ndarray, owner: np.ndarray, first_too: bool = True) -> np.ndarray:
    """Marks of keys that their owner holds more than once; without ``first_too``
    the first of each is left out."""
    own = texts.mix(keys ^ texts.mix(owner.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(own, kind="quicksort" if first_too else "stable")
    same = own[order[1:]] == own[order[:-1]]
    marks = np.zeros(len(keys), bool)
    marks[order[1:]] = same
    if first_too:
        marks[order[:-1]] |= same
    return marks


def measure(column: pa.Array, lengths: tuple[int, ...] = tuple(MOST_REPEATED)) -> list[pa.Array]:
    """The figures of ``FIELDS`` for each text; lengths ascend, the first is that of n_repeat_words."""
    data, offsets = texts.utf8(column)
    starts, ends, at = texts.words(data, offsets)
    owner = texts.owners(at)
    chars = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=chars[1:])
    word_chars = chars[ends] - chars[starts]
    byte_hash = texts.Rolling(data, texts.BYTE_BASE)
    grams = texts.Rolling(byte_hash.of(starts, ends), texts.WORD_BASE)

    inside, repeat_words = [], None
    first = np.arange(len(starts))
    for n in lengths:  # a repeated n-gram begins with a repeated shorter one
        first = first[first + n <= at[owner[first] + 1]]
        first = first[repeated(grams.of(first, first + n), owner[first])]
        marks = texts.covered(len(starts), first, n)
        inside.append(texts.sums(word_chars * marks, at))
        if repeat_words is None:
            repeat_words = texts.sums(marks, at)

    breaks = np.flatnonzero(data == 0x0A)
    line_from = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    line_to = np.sort(np.concatenate([breaks, offsets[1:]]))
    line_words = np.searchsorted(starts, line_from), np.searchsorted(starts, line_to)
    some = line_words[0] < line_words[1]
    line_from, line_to, from_word, to_word = (x[some] for x in (line_from, line_to, *line_words))
    line_owner = owner[from_word]
    again = repeated(byte_hash.of(line_from, line_to), line_owner, first_too=False)
    line_at = np.searchsorted(line_owner, np.arange(len(offsets)))
    so_far = np.concatenate([[0], np.cumsum(word_chars)])

    per_text = [np.diff(at), texts.sums(word_chars, at), texts.sums(SYMBOLS[data], offsets),
                texts.sums(again, line_at), repeat_words,
                texts.sums((so_far[to_word] - so_far[from_word]) * again, line_at)]
    lists = np.stack(inside, axis=1).ravel()
    steps = np.arange(0, len(lists) + 1, len(lengths), dtype=np.int32)
    return [pa.array(x, pa.int64()) for x in per_text] + [pa.ListArray.from_arrays(pa.array(steps), pa.array(lists, pa.int64()))]


def repetition_rules(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Measure repetition and judge each text.

    Returns ``row`` (the kept columns), the figures, ``base_failed`` (under ten
    words, or over a fifth of the words in 5-word phrases that occur twice) and
    ``kept``. A null or empty text has no words and fails. Rows are judged one
    by one: repeated rows get equal results, and an empty table gives none.
    """
    out = texts.annotate(docs, measure, FIELDS, text, keep)
    calm = F.col("dup_line_chars") <= MOST_IN_REPEATED_LINES * F.col("word_chars")
    for i, most in enumerate(MOST_REPEATED.values()):
        calm &= F.col("dup_ngram_chars")[i] <= most * F.col("word_chars")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return out.withColumn("base_failed", failed).withColumn("kept", ~failed & calm)


def run_repetition_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repetition figures and verdict of every document."""
    docs = read_table(spark, sf_dir, "documents")
    return repetition_rules(docs, keep=["doc_id"]).select("row.doc_id", *[
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "dup_line_chars", "dup_ngram_chars"])
