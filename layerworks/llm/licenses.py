"""Find licences in texts: notice phrases, identifier tags and the expressions behind them.

An Aho-Corasick automaton finds every phrase at once over the text's lower-case words, so line
breaks and punctuation inside a notice do not matter.  An expression after an identifier tag is
put into postfix order by the shunting-yard method and evaluated: AND takes the stricter side, OR
the freer one, WITH keeps its licence.  The score is that openness (0 closed, 1 free), the lowest
over everything the text states; a text that states no licence scores 0.

NULL and empty texts have no words and no labels.  Malformed expressions count by the licences
they name, the strictest deciding.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerworks.llm.words import ALNUM_LOWER, as_bytes

#: Notices that name a licence outright, by label.
NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Wording that belongs to one licence without naming it, and notices of further licences.
WORDING = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "creative commons attribution": "cc-by",
    "cc0": "cc0",
    "all rights reserved": "all-rights-reserved",
}
#: How freely a text under each label may be reused.
OPENNESS = {
    "cc0": 1.0, "unlicense": 1.0, "mit": 0.95, "isc": 0.95, "bsd": 0.95, "apache": 0.9, "cc-by": 0.85,
    "mpl": 0.6, "epl": 0.6, "lgpl": 0.5, "gpl": 0.3, "agpl": 0.2, "all-rights-reserved": 0.05,
}
_TAG = re.compile(r"spdx-license-identifier:[ \t]*(?=[^\r\n])", re.IGNORECASE)
_TOKEN = re.compile(r"[\r\n()]|[A-Za-z0-9.+-]+")
_BINDS = {"or": 1, "and": 2, "with": 3}


def label_of(identifier: str) -> str:
    """Label of an identifier such as ``Apache-2.0``: its family when known, else itself."""
    name = identifier.lower().rstrip("+")
    families = sorted((f for f in OPENNESS if name == f or name.startswith(f + "-")), key=len)
    return families[-1] if families else name


def postfix(text: str, at: int = 0) -> list[str]:
    """Operands and operators of the licence expression at a place of a text, in postfix order (shunting-yard).

    Reading stops where the expression ends: at the end of the line, a second operand in a row or an
    unmatched bracket.
    """
    out: list[str] = []
    held: list[str] = []
    operand_next = True
    for found in _TOKEN.finditer(text, at):
        token = found[0]
        word = token.lower()
        if word in _BINDS and not operand_next:
            while held and held[-1] != "(" and _BINDS[held[-1]] >= _BINDS[word]:
                out.append(held.pop())
            held.append(word)
            operand_next = True
        elif token == "(" and operand_next:
            held.append(token)
        elif token == ")" and not operand_next and "(" in held:
            while held[-1] != "(":
                out.append(held.pop())
            held.pop()
        elif operand_next and word not in _BINDS and token not in "()\r\n":
            out.append(token)
            operand_next = False
        else:
            break
    return out + [h for h in reversed(held) if h != "("]


def evaluate(text: str, at: int = 0) -> tuple[set[str], float]:
    """Labels that the expression at a place of a text names, and how freely it lets the text be used."""
    labels: set[str] = set()
    stack: list[tuple[str, float]] = []
    for token in postfix(text, at):
        if token not in _BINDS:
            label = label_of(token)
            stack.append((label, OPENNESS.get(label, 0.5)))
        elif len(stack) >= 2:
            right, left = stack.pop(), stack.pop()
            if token == "with":
                stack.append(left)
                continue
            labels |= {left[0], right[0]}
            stack.append((left[0], (min if token == "and" else max)(left[1], right[1])))
    return labels | {s[0] for s in stack}, min((s[1] for s in stack), default=0.0)


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in {**NOTICES, **WORDING}.items():
        found.add_word(f" {phrase} ", (phrase in NOTICES, label, len(phrase) + 2))
    found.add_word(" spdx license identifier ", (False, "", 0))
    found.make_automaton()
    return found


def scan_text(raw: bytes) -> dict:
    """Licence findings of one UTF-8 text; see :func:`find_licenses` for the fields."""
    words = raw.translate(ALNUM_LOWER).split()
    joined = f" {b' '.join(words).decode('utf-8', 'replace')} "
    starts: list[int] = []
    base, labels, scores = set(), set(), []
    tagged = False
    at = word = 0
    for end, (notice, label, length) in _automaton().iter(joined):
        if not label:
            tagged = True
            continue
        labels.add(label)
        scores.append(OPENNESS[label])
        if notice:
            base.add(label)
            start = end - length + 1
            word += joined.count(" ", at, start) if start >= at else -joined.count(" ", start, at)
            at = start
            starts.append(word)
    text = raw.decode("utf-8", "replace") if tagged else ""
    for tag in _TAG.finditer(text):
        named, score = evaluate(text, tag.end())
        labels |= named
        scores.append(score)
    return {
        "n_words": len(words),
        "n_base": len(starts),
        "first_word": min(starts, default=None),
        "last_word": max(starts, default=None),
        "base_labels": ",".join(sorted(base)),
        "labels": ",".join(sorted(labels)),
        "score": min(scores, default=0.0),
    }


_FIELDS = {
    "n_words": pa.int64(),
    "n_base": pa.int64(),
    "first_word": pa.int64(),
    "last_word": pa.int64(),
    "base_labels": pa.string(),
    "labels": pa.string(),
    "score": pa.float64(),
}


def find_licenses(text: Column) -> Column:
    """Struct per text: words, places of notices (``n_base``, first and last by word), labels, score."""

    @F.arrow_udf(
        "struct<n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,"
        "base_labels:string,labels:string,score:double>"
    )
    def scan(column: pa.Array) -> pa.Array:
        return pa.array([scan_text(raw) for raw in as_bytes(column)], pa.struct(_FIELDS))

    return scan(text)


def license_report(docs: DataFrame) -> DataFrame:
    """Licence findings of every document."""
    return docs.select("doc_id", find_licenses(F.col("text")).alias("found")).select("doc_id", "found.*")
