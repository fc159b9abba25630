"""Small documents for the tests; all of their text is made up."""

import random

SYLLABLES = ["ka", "lo", "mi", "ter", "an", "só", "ver", "ü", "ne", "ra"]


def words(rng: random.Random, n: int, vocabulary: int = 400) -> list[str]:
    return ["".join(SYLLABLES[int(d)] for d in str(rng.randrange(vocabulary))) for _ in range(n)]


def documents(seed: int = 0, n: int = 40) -> list[tuple[int, str | None]]:
    """Random texts, copies, near copies, shared passages and odd rows, by ascending id."""
    rng = random.Random(seed)
    passage, base = words(rng, 70), words(rng, 300)
    texts = []
    for i in range(n):
        w = words(rng, rng.choice([3, 40, 120, 260]))
        if i % 4 == 1:
            at = rng.randrange(len(w))
            w[at:at] = passage[rng.choice([0, 0, 9]):rng.choice([70, 70, 61])]
        if i % 5 == 2:
            w = list(base)
            for _ in range(i % 3):
                w[rng.randrange(len(w))] = "changed"
        joints = [rng.choice([" ", " ", " ", "\n", "  "]) for _ in w]
        texts.append("".join(a + b for a, b in zip(w, joints)))
    texts[7] = texts[3]
    texts[20] = texts[6] * 2
    odd = [None, "", "   \n\n \t", "one", "a\nb\na\n\na", "x " * 400, "y" * 500 + "\n" + "y" * 500,
           " ".join(["p q r s t u"] * 60), "\u3000\u00a0é\u2028 \U0001F600 end"]
    return list(enumerate(texts + odd))
