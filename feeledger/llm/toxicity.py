"""Toxicity scores from a support vector machine with a string kernel.

Two words are alike as far as they share subsequences of three letters, gaps
allowed at a discount, so an insult is found with letters inserted, left out
or spaced apart. The kernel is computed against a few landmark words only
(Nystroem's method); a text is the sum of its words in that space, and a linear
machine trained on labelled texts separates toxic from clean ones.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.llm import texts
from feeledger.session import scratch_path
from feeledger.sources.tables import read_table

# Labelled texts used for training: a sample by hash, however many there are.
TRAINING_ROWS = 8000
LANDMARKS = 40
# Letters from the first to the last of a subsequence, and the discount for each.
SPAN = 5
DECAY = 0.7
# Words less like every landmark than this count as unlike.
LEAST_ALIKE = 0.6
# One machine takes likeness as it is and finds altered insults. Where words are built of the
# same few endings, many harmless ones are half like an insult; a second machine takes likeness
# to this power and tells them apart. The surer one counts.
SHARPNESS = 6
TOXIC_FROM = 0.7

# A letter of its own before each word, so beginnings weigh more.
WORD_START = 27
STEPS = [(a, b) for b in range(2, SPAN) for a in range(1, b)]


def _letters() -> np.ndarray:
    """Letter number (1-26) of each UTF-8 byte: case and accents are dropped, digits
    stand for the letters they look like."""
    table = np.zeros(256, np.int32)
    for i, c in enumerate("abcdefghijklmnopqrstuvwxyz", 1):
        table[ord(c)] = table[ord(c.upper())] = i
    for digit, c in {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s"}.items():
        table[ord(digit)] = table[ord(c)]
    for point in range(0xC0, 0x100):  # second byte of the accented Latin letters
        table[chr(point).encode()[1]] = table[min(ord(unicodedata.normalize("NFD", chr(point))[0]), 255) if point != 0xDF else ord("s")]
    return table


LETTER = _letters()
ACCENTED = "".join(chr(p) for p in range(0xE0, 0x100) if unicodedata.normalize("NFD", chr(p))[0] in "aceinouy")
PLAIN = "".join(unicodedata.normalize("NFD", c)[0] for c in ACCENTED)


def subsequences(letters: np.ndarray, word: np.ndarray, most: np.ndarray):
    """Yield for each pair of steps the triples within one word that ``most`` gives a weight:
    where they begin, their codes, and the discount."""
    high, middle = letters << 10, letters << 5
    for a, b in STEPS:
        if len(letters) > b:
            codes = high[:-b] + middle[a:a - b] + letters[b:]
            hit = np.flatnonzero((most[codes] > 0) & (word[:-b] == word[b:]))
            yield hit, codes[hit], DECAY ** (b + 1)


def spelled(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of all texts, the word of each, and the text of each word.

    Signs inside a word are dropped, and single letters in a row make one word.
    """
    starts, ends, at = texts.words(data, offsets)
    number = LETTER[data]
    inside = np.zeros(len(data) + 1, np.int64)
    np.cumsum(number > 0, out=inside[1:])
    size = inside[ends] - inside[starts]
    owner = texts.owners(at)
    joined = np.zeros(len(size), bool)
    joined[1:] = (size[1:] <= 1) & (size[:-1] <= 1) & (owner[1:] == owner[:-1])
    word = np.cumsum(~joined, dtype=np.int32) - np.int32(1)
    letters, word = number[number > 0], np.repeat(word, size)
    head = np.flatnonzero(np.diff(word, prepend=-1))
    return np.insert(letters, head, WORD_START), np.insert(word, head, word[head]), owner[~joined]


@dataclass
class Landmarks:
    """Landmark words as weights of their letter triples."""

    words: list[str]

    def __post_init__(self) -> None:
        weights, every = np.zeros((1 << 15, len(self.words)), np.float32), np.ones(1 << 15, np.float32)
        for i, w in enumerate(self.words):
            letters = np.append(np.int32(WORD_START), LETTER[np.frombuffer(w.encode(), np.uint8)])
            for _, codes, weight in subsequences(letters, np.zeros(len(letters)), every):
                np.add.at(weights[:, i], codes, weight)
        size = (weights ** 2).sum(axis=0)
        self.weights = weights / np.maximum(size, 1e-9)
        self.most = self.weights.max(axis=1, initial=0)
        alike = (weights.T @ weights) / np.sqrt(np.maximum(np.outer(size, size), 1e-9))
        values, vectors = np.linalg.eigh(alike + 0.1 * np.eye(len(size)))
        self.alike, self.whiten = alike, (vectors / np.sqrt(values)) @ vectors.T

    def features(self, column: pa.Array) -> np.ndarray:
        """Each text in the landmarks' space, by plain and then by sharpened likeness."""
        data, offsets = texts.utf8(column)
        letters, word, text = spelled(data, offsets)
        bound, found = np.zeros(len(text)), []
        for first, codes, weight in subsequences(letters, word, self.most):
            found.append((word[first], codes, weight))
            bound += np.bincount(found[-1][0], self.most[codes] * weight, len(text))
        near = np.flatnonzero(bound >= LEAST_ALIKE)  # no other word can be alike enough
        place = np.full(len(text), -1)
        place[near] = np.arange(len(near))
        alike = np.zeros((len(near), len(self.words)), np.float32)
        for owner, codes, weight in found:
            keep = place[owner] >= 0
            owner, codes = place[owner[keep]], codes[keep]
            if len(owner):
                order = np.argsort(owner, kind="stable")
                owner, codes = owner[order], codes[order]
                head = np.flatnonzero(np.diff(owner, prepend=-1))
                alike[owner[head]] += np.add.reduceat(self.weights[codes], head, axis=0) * np.float32(weight)
        alike = np.minimum(np.where(alike >= LEAST_ALIKE, alike, 0), 1)
        size = np.bincount(text, minlength=len(offsets) - 1)[:, None]
        head = np.flatnonzero(np.diff(text[near], prepend=-1))
        sides = []
        for counted in (alike, alike ** SHARPNESS):
            total = np.zeros((len(size), len(self.words)))
            if len(near):
                total[text[near[head]]] = np.add.reduceat(counted, head, axis=0, dtype=np.float64)
            sides.append(np.log1p(total * 200 / (size + 50)) @ self.whiten)  # insults by length, with few words worth less
        return np.hstack(sides)


@dataclass
class Machine:
    weights: np.ndarray  # the last one is the constant
    slope: float
    shift: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        margin = x @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -50, 50)))


@dataclass
class Model:
    landmarks: Landmarks
    machines: list[Machine]  # for plain and for sharpened likeness

    def scores(self, column: pa.Array) -> list[pa.Array]:
        sides = np.split(self.landmarks.features(column), 2, axis=1)
        return [pa.array(np.max([m.scores(x) for m, x in zip(self.machines, sides)], axis=0))]


def fit_machine(x: np.ndarray, y: np.ndarray, cost: float = 1.0, steps: int = 30) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton's method; y is 1 or -1."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        inside = y * (x @ w) < 1
        a = x[inside]
        new = np.linalg.solve(np.eye(len(w)) / cost + a.T @ a, a.T @ y[inside])
        if np.allclose(new, w, atol=1e-8):
            break
        w = new
    return w


def fit_probability(margin: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn margins into probabilities (Platt's method)."""
    few, many = toxic.sum(), (~toxic).sum()
    target = np.where(toxic, (few + 1) / (few + 2), 1 / (many + 2))
    z, p = np.column_stack([margin, np.ones(len(margin))]), np.array([1.0, 0.0])
    for _ in range(50):
        guess = 1 / (1 + np.exp(-np.clip(z @ p, -50, 50)))
        gradient = z.T @ (guess - target) + 1e-3 * p
        p = p - np.linalg.solve((z.T * (guess * (1 - guess))) @ z + 1e-3 * np.eye(2), gradient)
    return float(p[0]), float(p[1])


def choose_landmarks(sample: DataFrame, count: int) -> list[str]:
    """Word stems that mark toxic texts most clearly, none much like another.

    ``sample`` has text and toxic. Each different word of a text counts for its stems.
    """
    plain = F.translate(F.lower("text"), ACCENTED, PLAIN)
    stems = F.flatten(F.transform(F.array_distinct(F.split(plain, "[^a-z]+")), lambda w: F.transform(
        F.when(F.length(w) >= 4, F.sequence(F.lit(4), F.least(F.lit(10), F.length(w)))).otherwise(F.array().cast("array<int>")),
        lambda n: F.substring(w, F.lit(1), n))))
    size = sample.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    toxic, clean = size["toxic"] or 0, size["n"] - (size["toxic"] or 0)
    seen = sample.select("toxic", F.explode(stems).alias("stem")).groupBy("stem") \
        .agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")).where("bad >= 3")
    odds = F.log((F.col("bad") + 0.5) / (toxic + 1)) - F.log((F.col("n") - F.col("bad") + 0.5) / (clean + 1))
    ranked = seen.where(odds > 1).orderBy((F.col("bad") * odds).desc(), F.length("stem").desc(), "stem").limit(12 * count).collect()
    names = [r["stem"] for r in ranked]
    alike, chosen = Landmarks(names).alike if names else np.zeros((0, 0)), []
    for i in range(len(names)):
        if len(chosen) < count and all(alike[i, j] < 0.6 for j in chosen):
            chosen.append(i)
    return [names[i] for i in chosen]


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, landmarks: int = LANDMARKS) -> Model:
    """Train on at most ``rows`` labelled texts, those with the smallest hash of their id.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (1, 0 or null,
    which is left out). Without texts of both kinds every score is the share of
    toxic ones, or 0.5 if there are none at all.
    """
    spark = docs.sparkSession
    known = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    picked = [(r["doc_id"], r["toxic"]) for r in known.collect()]  # ``rows`` pairs of numbers at most
    known = spark.createDataFrame(picked, known.schema)
    sample = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    path = scratch_path(spark, "toxicity-sample")
    sample.write.parquet(path)
    sample = spark.read.parquet(path)
    found = Landmarks(choose_landmarks(sample, landmarks))
    measured = texts.annotate(sample, lambda c: [pa.array(list(found.features(c)), pa.list_(pa.float64()))],
                              "features array<double>", keep=["toxic"]).select("row.toxic", "features").collect()
    toxic = np.array([r["toxic"] for r in measured], bool)
    if len(set(toxic.tolist())) < 2 or not found.words:
        share = (toxic.sum() + 1) / (len(toxic) + 2)
        return Model(found, [Machine(np.zeros(len(found.words) + 1), 1.0, float(np.log(share / (1 - share))))] * 2)
    machines = []
    for x in np.split(np.array([r["features"] for r in measured]), 2, axis=1):
        weights = fit_machine(x, np.where(toxic, 1.0, -1.0))
        machines.append(Machine(weights, *fit_probability(x @ weights[:-1] + weights[-1], toxic)))
    return Model(found, machines)


def score_texts(docs: DataFrame, model: Model, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Return ``row`` (the kept columns) and ``score``, the probability that a text is toxic.

    Every text is scored by itself and whole; null and empty texts get the score
    of a text without any insult. An empty table gives no rows.
    """
    return texts.annotate(docs, model.scores, "score double", text, keep)


def held_out(doc_id: Column) -> Column:
    """A third of the documents, by a checksum of their id, never used for training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def train_on_folder(spark: SparkSession, sf_dir: str) -> Model:
    labels = read_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    return train(read_table(spark, sf_dir, "documents"), labels)


def run_score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, by a model trained on two thirds of the labels."""
    scored = score_texts(read_table(spark, sf_dir, "documents"), train_on_folder(spark, sf_dir), keep=["doc_id"])
    return scored.select("row.doc_id", F.coalesce(held_out(F.col("row.doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
