import hashlib

import corpus
import pytest

from feeledger.llm import substrings


def by_hand(rows, window):
    seen, out = set(), {}
    for i, t in sorted(rows):
        data, gone = (t or "").encode(), set()
        for a in range(len(data) - window + 1):
            if data[a:a + window] in seen:
                gone |= set(range(a, a + window))
            seen.add(data[a:a + window])
        kept = bytes(b for a, b in enumerate(data) if a not in gone)
        out[i] = (len(data), len(gone), sum(a - 1 not in gone for a in gone), hashlib.sha256(kept).hexdigest(), kept)
    return out


@pytest.mark.parametrize("window, gram", [(100, 24), (20, 7)])
def test_equals_a_comparison_of_all_strings(docs, window, gram):
    got = substrings.remove_repeated_strings(docs, window=window, gram=gram).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept").collect()
    want = by_hand(corpus.documents(), window)
    assert {r[0]: (*r[1:5], bytes(r[5])) for r in got} == want
    assert any(w[2] > 1 for w in want.values())


def test_rows_without_id_and_no_rows(spark, no_docs):
    text = "".join(map(str, range(90)))
    rows = [(None, text), (1, text), (1, text), (2, None)]
    got = substrings.remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["row"]["doc_id"]), r["n_removed"]) for r in got) == [("1", 0), ("1", 0), ("2", 0), ("None", len(text))]
    assert substrings.remove_repeated_strings(no_docs).count() == 0
