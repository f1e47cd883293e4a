"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

WORDS = "alpha beta Gamma delta épsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(words))


def edited(text: str, places: list[int]) -> str:
    words = text.split(" ")
    for p in places:
        words[p] = "changed"
    return " ".join(words)


def documents() -> list[tuple[int, str | None]]:
    """NULL, empty, blank, one-word, repeated, nearly repeated and long texts."""
    base = prose(1, 120)
    texts = [
        None, "", " \n\t ", "word", "word", "one two three", "One TWO three", base, base, base.upper(),
        edited(base, [60]), edited(base, [3, 60]), edited(base, [3, 30, 60, 90, 110]), prose(2, 120),
        prose(2, 120) + " " + prose(3, 10), "x " * 300, "a\n\na\n b\na\n", prose(4, 3000), prose(4, 3000) + " end",
        "Ünïcode “quotes” — and emoji 😀 " * 4,
    ]
    return list(enumerate(texts))


def frame(spark, rows=None, **more):
    """The documents with columns whose names operators use themselves, were they careless."""
    rows = documents() if rows is None else rows
    extra = {"hash": "h", "size": 1, "kind": None, "epoch": 7} | more
    return spark.createDataFrame(
        [(i, t, *extra.values()) for i, t in rows], "doc_id bigint, text string, hash string, size int, kind string, epoch int"
    )
