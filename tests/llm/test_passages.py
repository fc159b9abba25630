import hashlib
import random
import re

import corpus
import pytest

from feeledger.llm import passages


def by_hand(rows, window):
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t or "")
    first = {}
    for i, t in sorted(rows, key=lambda r: r[0]):
        w = split(t)
        for a in range(len(w) - window + 1):
            first.setdefault(tuple(w[a:a + window]), i)
    out = {}
    for i, t in rows:
        w = split(t)
        gone = {a + j for a in range(len(w) - window + 1) if first[tuple(w[a:a + window])] < i for j in range(window)}
        kept = [x for a, x in enumerate(w) if a not in gone]
        out[i] = len(w), len(gone), hashlib.sha256(" ".join(kept).encode()).hexdigest(), kept
    return out


@pytest.mark.parametrize("window, gram", [(50, 12), (8, 3)])
def test_equals_a_comparison_of_all_windows(docs, window, gram):
    got = passages.remove_repeated_passages(docs, window=window, gram=gram).select(
        "row.doc_id", "n_words", "n_removed", "kept_sha256", "kept_text", "row.n_words").collect()
    want = by_hand(corpus.documents(), window)
    texts = dict(corpus.documents())
    assert {r[0]: tuple(r)[1:4] for r in got} == {i: w[:3] for i, w in want.items()}
    assert any(0 < w[1] < w[0] for w in want.values()) and any(0 < w[1] == w[0] for w in want.values())
    for r in got:
        assert re.findall(r"[^\x20\x09-\x0D]+", r["kept_text"] or "") == want[r["doc_id"]][3]
        assert r["n_removed"] or r["kept_text"] == texts[r["doc_id"]]


def test_edited_copies(spark):
    rng = random.Random(3)  # made-up copies with an edit each
    base = corpus.words(rng, 400, 50)
    rows = []
    for i in range(60):
        w = list(base[rng.randrange(50):])
        w[rng.randrange(len(w))] = "edit"
        rows.append((i, " ".join(w)))
    got = passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
    want = by_hand(rows, 50)
    assert {r["row"]["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in got.collect()} == \
        {i: w[:3] for i, w in want.items()}


def test_rows_without_id_and_repeated_rows(spark, no_docs):
    text = " ".join(map(str, range(60)))
    rows = [(None, text), (1, text), (1, text), (None, None)]
    got = passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["row"]["doc_id"]), r["n_removed"]) for r in got) == [("1", 0), ("1", 0), ("None", 0), ("None", 60)]
    assert passages.remove_repeated_passages(no_docs).count() == 0
