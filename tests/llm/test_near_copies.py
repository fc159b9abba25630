import random
import re

import corpus
import numpy as np
import pyarrow as pa
import pytest

from feeledger.llm import near_copies


def by_hand(rows, size, percent):
    sets = {}
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        n = min(size, len(w))
        sets[i] = {tuple(w[a:a + n]) for a in range(len(w) - n + 1)} if n else set()
    top = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and sets[b]:
                    top[a] = top[b] = min(top[a], top[b])
        if all(top[a] == top[top[a]] for a in top):
            break
    return {i: (len(sets[i]), top[i]) for i in sets}


def families(seed):
    """Made-up texts with chains of ever more edited copies."""
    rng, rows = random.Random(seed), []
    for _ in range(6):
        words = corpus.words(rng, rng.choice([4, 25, 90, 200]))
        for _ in range(8):
            words = list(words)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                words[rng.randrange(len(words))] = rng.choice(["x", "Y", "zz"])
            rows.append(" ".join(words))
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, size, percent):
    rows = families(size) + [(100 + i, t) for i, t in corpus.documents()]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS doc").repartition(4)
    got = near_copies.group_near_copies(docs, size=size, percent=percent).collect()
    want = by_hand(rows, size, percent)
    assert {r["row"]["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == want
    assert len({t for _, t in want.values()}) < len(rows) - 20


@pytest.mark.parametrize("block", [4096, 7])
def test_large_families_lose_no_link(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BOX", 4)
    monkeypatch.setattr(near_copies, "BLOCK", block)
    rows = families(7)
    got = near_copies.group_near_copies(spark.createDataFrame(rows, "doc_id long, text string"), size=3, percent=80).collect()
    assert {r["row"]["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == by_hand(rows, 3, 80)


def test_odd_rows(spark, no_docs):
    rows = [(None, "a b c"), (None, "a b c"), (1, "a b c"), (1, "a b c"), (2, "A  b\tC"), (3, None), (4, "")]
    got = near_copies.group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["row"]["doc_id"]), str(r["component_id"])) for r in got) == \
        [("1", "1"), ("1", "1"), ("2", "1"), ("3", "3"), ("4", "4"), ("None", "None"), ("None", "None")]
    assert near_copies.group_near_copies(no_docs).count() == 0


def test_two_groups_are_joined_by_one_link():
    """Of many alike members in two groups, each is named once and one link joins them."""
    sets = [[*range(100), 1000 + i] for i in range(40)]
    n = len(sets)
    hashes = np.array(sets, np.uint64)
    rows = pa.RecordBatch.from_pydict({
        "key": [7] * n, "shingle": [0] * n, "set": list(range(n)), "n_shingles": [101] * n, "top": [i % 2 for i in range(n)],
        "counts": [near_copies.group_counts(h, near_copies.FINE) for h in hashes], "carried": [s[:near_copies.CARRIED] for s in sets],
        "shingles": sets})
    named = list(near_copies.unsettled([rows], 80))
    assert sorted(s for b in named for s in b.column("set").to_pylist()) == list(range(n))
    assert sum(b.num_rows for b in near_copies.joining_links([rows], 80)) == 1
    assert sum(b.num_rows for b in near_copies.joining_links([rows], 99)) == 0
