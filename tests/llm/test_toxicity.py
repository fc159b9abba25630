import random

import corpus
import pytest

from feeledger.llm import toxicity

INSULTS = ["blarghead", "nitwurst", "dunderklotz"]  # made up for the test


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(1), []
    for i in range(400):
        words = corpus.words(rng, rng.choice([20, 60, 150]))
        if i % 5 == 0:
            for _ in range(1 + len(words) // 40):
                words[rng.randrange(len(words))] = rng.choice(INSULTS)
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return toxicity.train(labelled, labelled.select("doc_id", "toxic"), landmarks=8)


def test_held_out_texts_and_altered_insults(spark, model):
    rng = random.Random(2)
    rows = []
    for insult in ["blarghead", "blarg-head", "b l a r g h e a d", "BLARGHEAD!", "nitxwurst", "dunderklotzen", "n1twurst"]:
        rows.append((insult, " ".join(corpus.words(rng, 20) + [insult] + corpus.words(rng, 20))))
    rows += [(None, " ".join(corpus.words(rng, 40))) for _ in range(60)]
    scored = toxicity.score_texts(spark.createDataFrame(rows, "insult string, text string"), model).collect()
    toxic = {r["row"]["insult"]: r["score"] for r in scored if r["row"]["insult"]}
    assert min(toxic.values()) >= 0.7, toxic
    assert sum(r["score"] >= 0.7 for r in scored if not r["row"]["insult"]) <= 1


def test_insults_among_words_of_the_same_syllables(spark):
    """Made-up languages: one is common, in the other harmless words resemble the insult."""
    rng, rows = random.Random(3), []
    syllables = "re eux ment ou tion elle an vi que ier ai eau pa tre".split()
    for i in range(1500):
        rare, toxic = i % 3 == 0, i % 7 == 0
        size = rng.choice([60, 150, 400])
        if rare:
            words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(size)]
        else:
            words = corpus.words(rng, size)
        for _ in range(1 + size // 60 if toxic else 0):
            words[rng.randrange(size)] = "reeux" + rng.choice(["ment", "ou", "an", "vi"]) if rare else rng.choice(INSULTS)
        rows.append((i, " ".join(words), int(toxic), rare))
    made = spark.createDataFrame(rows, "doc_id long, text string, toxic int, rare boolean")
    model = toxicity.train(made.where("doc_id < 1000"), made.select("doc_id", "toxic"))
    scored = toxicity.score_texts(made.where("doc_id >= 1000 AND rare AND toxic = 1"), model).collect()
    assert sum(r["score"] >= 0.7 for r in scored) >= 0.7 * len(scored)


def test_odd_texts(docs, no_docs, model):
    scored = toxicity.score_texts(docs, model).collect()
    assert len(scored) == docs.count() and all(0 <= r["score"] <= 1 for r in scored)
    assert all(r["score"] < 0.5 for r in scored if not (r["row"]["text"] or "").strip())
    assert toxicity.score_texts(no_docs, model).count() == 0


def test_training_without_both_kinds(spark, docs):
    for labels in ([], [(1, 0), (2, 0), (3, None)]):
        known = spark.createDataFrame(labels, "doc_id long, toxic int")
        scores = {r["score"] for r in toxicity.score_texts(docs, toxicity.train(docs, known)).collect()}
        assert len(scores) == 1 and 0 < scores.pop() <= 0.5
