import os
from functools import lru_cache

import corpus
import pytest

from feeledger.llm import pieces

# A small made-up vocabulary: log scores, all bytes, and no piece for some characters.
PLAIN = {"▁": -3.0, "▁▁": -4.0, "a": -2.0, "b": -2.5, "ab": -3.1, "ba": -3.0, "▁ab": -3.5, "aba": -5.2, "é": -4.0, "éa": -5.0}


@pytest.fixture(scope="module")
def small():
    names = [None, *PLAIN]
    return pieces.Vocabulary(names + [None] * 256, [0.0, *PLAIN.values()] + [0.0] * 256, [len(names) + b for b in range(256)])


def best_score(vocabulary, word):
    @lru_cache(None)
    def after(at):
        if at == len(word):
            return 0.0
        cuts = [PLAIN[word[at:to]] + after(to) for to in range(at + 1, len(word) + 1) if word[at:to] in PLAIN]
        return max(cuts + [vocabulary.unknown + after(at + 1)] * (word[at] not in PLAIN))
    return after(0)


@pytest.mark.parametrize("word", ["abab", "abababa", "ébaab", "xaby", "日本ab", "a" * 100, "abba" * 30, "éé", "  ab"])
def test_cuts_have_the_best_score(small, word):
    encoder = pieces.Encoder(small)
    ids = encoder.encode([word])[0].tolist()
    in_bytes = sum(i >= len(PLAIN) + 1 for i in ids)
    lacking = [c for c in word if c not in "ab é"]
    assert in_bytes == sum(len(c.encode()) for c in lacking)
    score = sum(small.scores[i] for i in ids if i <= len(PLAIN)) + len(lacking) * small.unknown
    marked = ("▁" + word.replace(" ", "▁"))
    assert score == pytest.approx(best_score(small, marked), rel=1e-5)
    assert encoder.decode(encoder.encode([word])[0]) == word


def test_round_trip_of_documents(spark, docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    extra = spark.createDataFrame([(100, "a ▁ b▁▁c ", 0), (101, "\x00 \t x  y\n\n", 0), (102, " lead", 0)], docs.schema)
    rows = pieces.encode_documents(docs.union(extra), path).collect()
    assert len(rows) == docs.count() + 3
    for r in rows:
        assert r["decoded"] == r["row"]["text"]
        assert (r["piece_ids"] is None) == (r["row"]["text"] is None)
    assert pieces.encode_documents(no_docs, path).count() == 0


def test_many_new_words_are_searched_in_portions(small, monkeypatch):
    sizes, search = [], pieces.encode_words
    monkeypatch.setattr(pieces, "encode_words", lambda v, words: sizes.append(sum(map(len, words))) or search(v, words))
    text = " ".join(f"ab{i}" for i in range(60_000))
    encoder = pieces.Encoder(small)
    assert encoder.decode(encoder.encode([text])[0]) == text
    assert max(sizes) < pieces.SEARCH_BYTES + 10 and sum(sizes) == len(text) + 1
