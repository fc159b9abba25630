"""SentencePiece encoding and decoding of documents.

Words are cut into the pieces whose log scores add up highest (Viterbi search
over a double-array trie of the vocabulary). Characters without a piece become
byte pieces, so decoding gives back the very text. A task encodes all words
that are new to it together, one numpy step per word position, and looks up
the others.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.llm import texts
from feeledger.sources.tables import read_table

SPACE = "▁"  # stands for a space in pieces
MODEL_FILE = "piece_bpe_32k.model"
# Words remembered by a task; past this many it starts afresh.
KNOWN_WORDS = 300_000
# Words up to this many bytes are searched together, longer ones one by one.
LONG_WORD = 48
# Bytes of new words searched at once; each takes a few hundred bytes of memory.
SEARCH_BYTES = 1 << 17
# Cells of the trie that are searched at once for a free place.
STRIDE = 1024
# How far below the worst piece a character without a piece scores.
UNKNOWN_PENALTY = 10.0
# No piece has a space mark behind another character, so texts split here.
WORD = re.compile(r" +[^ ]*|[^ ]+")


@dataclass
class Vocabulary:
    """Pieces by id, with a log score each; special pieces have no score."""

    pieces: list[str | None]
    scores: list[float]
    byte_ids: list[int]
    trie: DoubleArray = field(init=False)

    def __post_init__(self) -> None:
        used = {p.replace(SPACE, " ").encode(): i for i, p in enumerate(self.pieces) if p}
        self.trie = DoubleArray.of(used)
        self.unknown = min((self.scores[i] for i in used.values()), default=0.0) - UNKNOWN_PENALTY
        self.bytes_of = [b"" if p is None else p.replace(SPACE, " ").encode() for p in self.pieces]
        for value, i in enumerate(self.byte_ids):
            self.bytes_of[i] = bytes([value])

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Read a SentencePiece model file. Merge-ordered vocabularies state ranks instead of
        log scores; a rank r then scores as a word of that rank does, -log(r)."""
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        plain = [not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)) for i in ids]
        pieces = [model.id_to_piece(i) if plain[i] else None for i in ids]
        # Pieces with a mark inside would join words; only runs of marks have that.
        pieces = [None if p and SPACE in p.lstrip(SPACE) else p for p in pieces]
        stated = [model.get_score(i) for i in ids]
        values = [s for s, p in zip(stated, pieces) if p]
        ranked = all(s == int(s) for s in values)
        scores = [-float(np.log(min(len(pieces), -s) + 2)) if ranked else s for s in stated]
        return cls(pieces, scores, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])


@dataclass
class DoubleArray:
    """A trie in flat arrays: the child of ``node`` for a byte is ``base[node] + byte``
    where ``check`` names the node as its parent."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray  # piece id, or -1
    depth: int

    @classmethod
    def of(cls, keys: dict[bytes, int]) -> DoubleArray:
        size = 8 * STRIDE + 4 * sum(map(len, keys))
        base, check, value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        check[0] = 0
        ordered = sorted(keys)
        level, free = [(0, 0, 0, len(ordered))], 1
        while level:
            node, depth, low, high = level.pop()
            if low < high and len(ordered[low]) == depth:
                value[node] = keys[ordered[low]]
                low += 1
            if low == high:
                continue
            groups, at = [], low
            while at < high:
                byte, first = ordered[at][depth], at
                while at < high and ordered[at][depth] == byte:
                    at += 1
                groups.append((byte, first, at))
            children = np.array([g[0] for g in groups])
            at = free
            while True:  # the first place where every child finds a free cell
                fits = np.ones(STRIDE, bool)
                for byte in children:
                    fits &= check[at + byte:at + byte + STRIDE] < 0
                if fits.any():
                    at += int(fits.argmax())
                    break
                at += STRIDE
            if len(children) > 1 and at > free + STRIDE:
                free = at - STRIDE  # cells before that are nearly all taken
            base[node] = at
            check[at + children] = node
            level += [(at + byte, depth + 1, first, last) for byte, first, last in groups]
        last = int(np.flatnonzero(check >= 0)[-1]) + 257
        return cls(base[:last], check[:last], value[:last], max(map(len, keys), default=0))

    def matches(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length: which of the starts have a piece of it before their end, and its id."""
        node, alive = np.zeros(len(starts), np.int32), np.arange(len(starts))
        for length in range(1, self.depth + 1):
            alive = alive[starts[alive] + length <= ends[alive]]
            to = self.base[node[alive]] + data[starts[alive] + length - 1]
            to = np.minimum(to, len(self.check) - 1)
            good = (self.check[to] == node[alive]) & (to > 0)
            alive, to = alive[good], to[good]
            if not len(alive):
                return
            node[alive] = to
            ids = self.value[to]
            yield length, alive[ids >= 0], ids[ids >= 0]


def encode_words(vocabulary: Vocabulary, words: list[bytes]) -> list[bytes]:
    """Ids of the best pieces of each word, packed as 32-bit integers."""
    sizes = np.array([len(w) for w in words], np.int64)
    data = np.frombuffer(b"".join(words), np.uint8)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    begins = (data & 0xC0) != 0x80  # first bytes of characters
    starts = np.flatnonzero(begins)
    char_end = np.append(starts[1:], len(data))
    ends = np.repeat(offsets[1:], sizes)[starts]
    # All pieces that start at each character: id and score by length in bytes.
    width = max(vocabulary.trie.depth, 4) + 1
    row = np.full(len(data), -1)
    row[starts] = np.arange(len(starts))
    score = np.full((width, len(starts)), -np.inf, np.float32)
    piece = np.full((width, len(starts)), -1, np.int32)
    scores = np.array(vocabulary.scores, np.float32)
    for length, where, ids in vocabulary.trie.matches(data, starts, ends):
        score[length, where], piece[length, where] = scores[ids], ids
    alone = char_end - starts, np.arange(len(starts))
    lacking = piece[alone] < 0
    score[alone] = np.where(lacking, np.float32(vocabulary.unknown), score[alone])

    best = np.full(len(data) + len(words), -np.inf, np.float64)  # one place more than bytes in each word
    back = np.full((2, len(best)), -1, np.int32)  # length and id of the piece that ends here
    shift = np.arange(len(words))
    best[offsets[:-1] + shift] = 0.0
    together = np.flatnonzero(sizes <= LONG_WORD)
    for at in range(int(sizes[together].max(initial=0))):
        together = together[sizes[together] > at]
        here = together[begins[offsets[together] + at]]
        relax(best, back, offsets[here] + here + at, score, piece, row[offsets[here] + at], sizes[here] - at)
    for word in np.flatnonzero(sizes > LONG_WORD):
        first = offsets[word]
        for at in np.flatnonzero(begins[first:first + sizes[word]]):
            relax(best, back, np.array([first + word + at]), score, piece, row[first + at:first + at + 1], sizes[word:word + 1] - at)

    byte_before = np.zeros(len(best), np.uint8)
    byte_before[np.arange(len(data)) + np.repeat(shift, sizes) + 1] = data
    length, ids = np.where(back[1] < 0, 1, back[0]), np.where(back[1] < 0, np.array(vocabulary.byte_ids)[byte_before], back[1])
    return trace_back(length, ids.astype(np.int32), offsets[:-1] + shift, offsets[1:] + shift)


def trace_back(length: np.ndarray, ids: np.ndarray, first: np.ndarray, last: np.ndarray) -> list[bytes]:
    """Follow the best cuts of all words from their ends to their starts."""
    at, steps, left = last.copy(), [], np.flatnonzero(last > first)
    count = np.zeros(len(first), np.int64)
    while len(left):
        here = at[left]
        steps.append((left, ids[here]))
        at[left] = here = here - length[here]
        count[left] += 1
        left = left[here > first[left]]
    ends = np.cumsum(count)
    flat = np.empty(int(ends[-1]) if len(ends) else 0, np.int32)
    for step, (word, found) in enumerate(steps):
        flat[ends[word] - 1 - step] = found
    packed, cuts = flat.tobytes(), (4 * np.concatenate([[0], ends])).tolist()
    return [packed[a:b] for a, b in zip(cuts, cuts[1:])]


def relax(best: np.ndarray, back: np.ndarray, at: np.ndarray, score: np.ndarray, piece: np.ndarray,
          row: np.ndarray, room: np.ndarray) -> None:
    """Extend the best cuts up to ``at`` by every piece that starts there; ``row`` finds its scores."""
    for length in range(1, min(len(score), int(room.max(initial=0)) + 1)):
        gain = score[length][row]
        fits = np.flatnonzero(gain > -np.inf)
        total, to = best[at[fits]] + gain[fits], at[fits] + length
        better = total > best[to]
        to, fits = to[better], fits[better]
        best[to], back[0, to], back[1, to] = total[better], length, piece[length][row[fits]]


class Encoder:
    """Encodes texts with a memory of the words seen."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.known = vocabulary, {}

    def encode(self, batch: Iterable[str | None]) -> list[np.ndarray | None]:
        # A space goes before each text.
        split = [None if t is None else WORD.findall(" " + t) if t else [] for t in batch]
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        new = list(set(chain.from_iterable(s for s in split if s)).difference(self.known))
        plain = [w for w in new if SPACE not in w]
        words = [w.encode() for w in plain]
        cuts = np.flatnonzero(np.diff(np.cumsum([len(w) for w in words]) // SEARCH_BYTES)) + 1
        for a, b in pairwise([0, *cuts.tolist(), len(words)]):
            self.known.update(zip(plain[a:b], encode_words(self.vocabulary, words[a:b])))
        # A space mark that stands in the text itself is kept as bytes, apart from real spaces.
        mark = np.array([self.vocabulary.byte_ids[b] for b in SPACE.encode()], np.int32).tobytes()
        for word in set(new).difference(plain):
            self.known[word] = mark.join(encode_words(self.vocabulary, [p.encode() for p in word.split(SPACE)]))
        look_up = self.known.__getitem__
        return [None if s is None else np.frombuffer(b"".join(map(look_up, s)), np.int32) for s in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, without the space that encoding put before it."""
        return b"".join(map(self.vocabulary.bytes_of.__getitem__, ids.tolist())).decode(errors="replace")[1:]


def encode_documents(docs: DataFrame, model_path: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Return ``row`` (the kept columns), ``piece_ids`` and ``decoded``, the text that the ids give back.

    The model file is read once, where the job is planned. Null stays null, an
    empty text has no pieces; rows are encoded one by one, an empty table gives none.
    """
    vocabulary = Vocabulary.from_file(model_path)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    made: list[Encoder] = []  # one for each task

    def run(column: pa.Array) -> list[pa.Array]:
        if not made:
            made.append(Encoder(shared.value))
        ids = made[0].encode(column.to_pylist())
        decoded = [None if i is None else made[0].decode(i) for i in ids]
        steps = np.concatenate([[0], np.cumsum([0 if i is None else len(i) for i in ids])]).astype(np.int32)
        flat = np.concatenate([np.empty(0, np.int32), *[i for i in ids if i is not None]])
        lists = pa.ListArray.from_arrays(pa.array(steps), pa.array(flat), mask=pa.array([i is None for i in ids]))
        return [lists, pa.array(decoded, pa.string())]

    return texts.annotate(docs, run, "piece_ids array<int>, decoded string", text, keep)


def run_encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pieces of every document and the text that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    docs = read_table(spark, sf_dir, "documents")
    return encode_documents(docs, path, keep=["doc_id"]).select(
        "row.doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "decoded")
