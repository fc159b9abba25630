import base64
import math
import random
from collections import Counter

import corpus
import numpy as np
import pyarrow as pa

from feeledger.llm import digests, texts

RANKS = np.random.default_rng(0).permutation(digests.CLASSES)


def entropy(window):
    counts = Counter(window).values()
    return -sum(c / len(window) * math.log2(c / len(window)) for c in counts) / math.log2(len(window))


def selected_by_hand(data):
    """Each window and its rank; then the rarest, leftmost one of every group of neighbours."""
    size = digests.WINDOW
    ranks = [RANKS[int(digests.entropy_classes(np.frombuffer(data[i:i + size], np.uint8))[0])] for i in range(len(data) - size + 1)]
    wins = Counter()
    if not ranks:
        return []
    for first in range(1 - size, len(ranks)):
        group = range(max(first, 0), min(first + size, len(ranks)))
        wins[min(group, key=lambda i: (ranks[i], i))] += 1
    return [i for i in sorted(wins) if wins[i] >= digests.LEAST_WINS]


def test_entropy_classes_follow_the_formula():
    data = "".join(t or "" for _, t in corpus.documents()).encode()[:20_000]
    got = digests.entropy_classes(np.frombuffer(data, np.uint8))
    want = [entropy(data[i:i + digests.WINDOW]) * (digests.CLASSES - 1) for i in range(len(got))]
    assert np.abs(got - want).max() <= 1.01
    assert got.max() < digests.CLASSES


def test_selected_features_equal_those_of_a_plain_search():
    rows = [(t or "").encode() for _, t in corpus.documents()]
    data, offsets = texts.utf8(pa.array([r.decode() for r in rows]))
    got = digests.selected(data, offsets, RANKS)
    want = [offsets[i] + p for i, r in enumerate(rows) for p in selected_by_hand(r)]
    assert got.tolist() == want


def test_corpus_counts_set_the_ranks(spark, docs, no_docs):
    ranks = digests.class_ranks(docs)
    counts = Counter()
    for _, t in corpus.documents():
        data = np.frombuffer((t or "").encode(), np.uint8)
        counts.update(digests.entropy_classes(data).tolist())
    order = np.argsort(ranks)
    useful = [c for c in order if c >= digests.LEAST_MIXED]
    assert sorted(ranks) == list(range(digests.CLASSES)) and order[:len(useful)].tolist() == useful
    assert [counts[c] for c in useful] == sorted(counts[c] for c in useful)
    assert sorted(digests.class_ranks(no_docs)) == list(range(digests.CLASSES))


def test_likeness_shows_the_shared_part(spark, docs, no_docs):
    got = {r["row"]["doc_id"]: r for r in digests.fingerprint_texts(docs, RANKS).collect()}
    own = dict(corpus.documents())
    prints = {i: r["fingerprint"] for i, r in got.items()}
    assert {i: r["row"]["text"] for i, r in got.items()} == own
    assert prints[7] == prints[3] and prints[40] == prints[41] == ""
    assert digests.alike(prints[40], prints[3]) == 0 and digests.alike(None, "") == 1
    long = max((i for i in own if i < 40), key=lambda i: len(own[i]))
    other = next(i for i in own if i % 4 == 0 and i != long and len(own[i] or "") > 400)
    halves = spark.createDataFrame([(own[long][:len(own[long]) // 2] + own[other],)], "text string")
    half = digests.fingerprint_texts(halves, RANKS).first()["fingerprint"]
    assert 0.3 < digests.alike(prints[long], half) == digests.alike(half, prints[long]) < 0.8
    assert digests.alike(prints[long], prints[other]) < 0.2
    assert digests.fingerprint_texts(no_docs, RANKS).count() == 0


def test_very_long_texts_fill_several_filters(spark):
    text = " ".join(corpus.words(random.Random(1), 300_000, 10**6))
    assert len(text) > texts.SLICE_BYTES
    bits, at = digests.filters(pa.array([text, "short", text[:500_000], None]), RANKS)
    assert at[1] > 100 and at[2] == at[1] + 1 and at[4] == at[3]
    whole, part = (base64.b64encode(bits[at[i]:at[i + 1]].tobytes()).decode() for i in (0, 2))
    assert digests.alike(whole, part) > 0.9
    pairs = digests.add_likeness(spark.createDataFrame([(whole, part)], "a string, b string"), {"near": ("a", "b")})
    assert pairs.first()["near"] == digests.alike(whole, part)
