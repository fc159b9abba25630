import random
import re

import corpus
import pytest

from feeledger.llm import contamination


@pytest.fixture(scope="module")
def items():
    """Made-up benchmark items: passages of the documents, short ones, copies and odd rows."""
    texts = dict(corpus.documents())
    bare = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t)
    passage = bare(texts[1])
    rng = random.Random(5)
    return [(1, " ".join(passage[:40]).upper()), (2, "; ".join(passage[10:23])), (12, " ".join(passage[10:22])),
            (3, None), (4, ""), (5, "one"), (6, "p q r s t u"), (7, " ".join(corpus.words(rng, 50))),
            (8, " ".join(passage[:40])), (9, "x " * 20), (10, "?!")]


def by_hand(text, items, window=13):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                                 re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    for item, content in items:
        own = split(content)
        n = min(window, len(own))
        wanted = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if n and tuple(words[i:i + n]) in wanted:
                hit |= set(range(i, i + n))
                found.add(str(item))
    return len(words), len(hit), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(words)


@pytest.mark.parametrize("block_bytes", [contamination.BLOCK_BYTES, 100])
def test_equals_a_search_by_hand(spark, docs, items, block_bytes):
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.mark_contaminated(contamination.find_matches(docs, benchmark, block_bytes=block_bytes))
    got = {r["doc_id"]: tuple(r)[1:] for r in
           found.select("row.doc_id", "n_words", "n_hit", "item_ids", "contaminated").collect()}
    want = {i: by_hand(t, items) for i, t in corpus.documents()}
    assert got == want
    assert {w[3] for w in want.values()} == {True, False}


def test_longest_matches_are_verbatim(spark, docs, items):
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t.lower())
    texts, contents = dict(corpus.documents()), {str(i): t for i, t in items}
    rows = contamination.find_matches(docs, benchmark).selectExpr("row.doc_id", "inline(matches)").collect()
    assert any(r["n_words"] > 13 for r in rows)
    for r in rows:
        doc, item = split(texts[r["doc_id"]]), split(contents[r["item_id"]])
        a, b, n = r["doc_start"], r["item_start"], r["n_words"]
        assert doc[a:a + n] == item[b:b + n]
        assert doc[a + n:a + n + 1] != item[b + n:b + n + 1] or a + n == len(doc) or b + n == len(item)


def test_empty_tables(spark, docs, no_docs):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    rows = contamination.find_matches(docs, benchmark).collect()
    assert len(rows) == docs.count() and not any(r["matches"] for r in rows) and any(r["n_words"] for r in rows)
    assert contamination.find_matches(no_docs, benchmark).count() == 0
