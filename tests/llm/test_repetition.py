import re
from collections import Counter

import corpus

from feeledger.llm import repetition


def by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    chars = sum(map(len, words))
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    seen, again = set(), []
    for x in lines:
        again += [x] if x in seen else []
        seen.add(x)
    inside = {}
    for n in repetition.MOST_REPEATED:
        grams = [tuple(words[i:i + n]) for i in range(len(words) - n + 1)]
        count = Counter(grams)
        inside[n] = {i + j for i, g in enumerate(grams) if count[g] > 1 for j in range(n)}
    in_lines = sum(len(w) for x in again for w in re.findall(r"[^\x20\x09-\x0D]+", x))
    shares = [sum(len(words[i]) for i in inside[n]) for n in inside]
    failed = len(words) < 10 or 100 * len(inside[5]) > 20 * len(words)
    calm = in_lines <= repetition.MOST_IN_REPEATED_LINES * chars and all(
        s <= most * chars for s, most in zip(shares, repetition.MOST_REPEATED.values()))
    return (len(words), chars, len(re.findall(r"[#*$%&|<>]", text or "")), len(again), len(inside[5]),
            failed, not failed and calm, in_lines, shares)


def test_figures_equal_a_count_by_hand(docs):
    got = {r["doc_id"]: tuple(r)[1:] for r in repetition.repetition_rules(docs).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "dup_line_chars", "dup_ngram_chars").collect()}
    want = {i: by_hand(t) for i, t in corpus.documents()}
    assert got == want
    assert {w[6] for w in want.values()} == {True, False}


def test_no_documents(no_docs):
    assert repetition.repetition_rules(no_docs).count() == 0
