"""Words of many texts at once, as arrays of 64-bit hashes.

Texts arrive in Arrow batches.  ``text_chunks`` regroups them into chunks of about a megabyte, and
``Words`` splits and hashes every word of a chunk with whole-array operations, so no Python object
is made per word.  A text is never cut: one longer than a chunk forms its own, and memory is about
60 bytes per byte of the longest text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_SEPARATOR = 0x20


def byte_table(is_word, lower: bool) -> bytes:
    """Translation of bytes for :class:`Words`: separators become spaces, A-Z lower case on request."""
    out = bytearray(256)
    for b in range(256):
        folded = b + 32 if lower and 0x41 <= b <= 0x5A else b
        out[b] = folded if is_word(folded) else _SEPARATOR
    return bytes(out)


#: ASCII letters and digits and every character beyond ASCII, in lower case.
ALNUM_LOWER = byte_table(lambda b: 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80, lower=True)
#: Everything between white space (tab to carriage return, space).
SPACED = byte_table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D, lower=False)
SPACED_LOWER = byte_table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D, lower=True)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[np.uint64, np.ndarray] = {}


def _powers_of(base: np.uint64, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, CHUNK_BYTES * 5 // 4), base, dtype=np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if len(have) <= 2 * CHUNK_BYTES:
            _powers[base] = have
    return have


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of each 64-bit value over all its bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


#: An odd value for each byte.
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE) | np.uint64(1)


class Words:
    """The words of a chunk of texts.

    ``raw`` holds the joined bytes, ``text_at`` where each text starts in it.  Word ``i`` spans
    ``starts[i]:ends[i]`` and hashes to ``hashes[i]``; text ``t`` owns words
    ``first[t]:first[t + 1]``.
    """

    def __init__(self, texts: list[bytes], table: bytes):
        n = len(texts)
        self.raw = b"\n".join(texts) + b"\n"
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=n)
        self.text_at = np.concatenate(([0], np.cumsum(lengths + 1)))
        folded = np.frombuffer(self.raw.translate(table), dtype=np.uint8)
        inside = np.empty(len(folded) + 1, dtype=bool)
        inside[0] = False
        np.not_equal(folded, _SEPARATOR, out=inside[1:])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[0::2], edges[1::2]
        total = np.zeros(len(folded) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[folded] * _powers_of(_BASE, len(folded))[: len(folded)], out=total[1:])
        sums = (total[self.ends] - total[self.starts]) * _powers_of(_BASE_INVERSE, len(folded))[self.starts]
        self.hashes = mix(sums)
        self.first = np.searchsorted(self.starts, self.text_at)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words, by its first word; runs may cross texts."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = hashes[:n].copy()
    for k in range(1, width):
        out *= _STEP
        out += hashes[k : k + n]
    return mix(out)


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; NULL counts as empty."""
    return [b"" if x is None else x for x in column.cast(pa.large_binary()).to_pylist()]


def text_chunks(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches holding about ``CHUNK_BYTES`` of text each, with their texts."""
    for batch in batches:
        texts = as_bytes(batch.column(column))
        start = held = 0
        for i, text in enumerate(texts):
            if held and held + len(text) > CHUNK_BYTES:
                yield batch.slice(start, i - start), texts[start:i]
                start, held = i, 0
            held += len(text) + 1
        if start < len(texts):
            yield batch.slice(start), texts[start:]
