"""Token ids of many texts at once, with a tokenizer file of the ``tokenizers`` library.

A byte-level tokenizer never joins a character with the white space after it, nor a letter with a
full stop or comma, so a text can be cut there and its pieces encoded apart.  Most pieces (a space
and a word) repeat: a worker encodes a distinct piece once, many in one call, and looks it up
afterwards.
"""

from __future__ import annotations

import functools
import json

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

#: Pieces used last that a worker remembers at least (and twice as many at most), and the longest, in bytes.
REMEMBERED = 300_000
LONGEST_REMEMBERED = 64


def _cuttable(settings: str) -> bool:
    """Whether the tokenizer splits texts where :func:`cuts` does and changes nothing beforehand."""
    spec = json.loads(settings)
    split = spec.get("pre_tokenizer") or {}
    return (
        spec.get("normalizer") is None
        and split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not split.get("add_prefix_space", True)
        and not any(t.get("lstrip") or t.get("rstrip") or any(c.isspace() or c in ".,;:!?" for c in t["content"]) for t in spec["added_tokens"])
    )


def _marked(spans: list[tuple[int, int]]) -> np.ndarray:
    marks = np.zeros(256, dtype=bool)
    for first, last in spans:
        marks[first : last + 1] = True
    return marks


_GAPS = _marked([(0x20, 0x20), (0x0A, 0x0A)])
_SOLID = _marked([(0x21, 0x7E)])
_LETTERS = _marked([(0x41, 0x5A), (0x61, 0x7A)])
_STOPS = _marked([(ord(c), ord(c)) for c in ".,;:!?"])


def cuts(raw: np.ndarray) -> np.ndarray:
    """Places of spaces and line feeds after what is surely no white space, and of stops after ASCII letters."""
    solid = _SOLID[raw]
    # A letter of two bytes: no white space starts with a byte from C3 to DF.
    solid[1:] |= (raw[1:] >= 0x80) & (raw[1:] < 0xC0) & (raw[:-1] >= 0xC3) & (raw[:-1] < 0xE0)
    return np.flatnonzero(_GAPS[raw[1:]] & solid[:-1] | _STOPS[raw[1:]] & _LETTERS[raw[:-1]]) + 1


class Encoder:
    """Encodes chunks of texts; ``settings`` is the content of a tokenizer file."""

    def __init__(self, settings: str):
        self.tokenizer = Tokenizer.from_str(settings)
        self.cuttable = _cuttable(settings)
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        if self.cuttable:
            vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
            added = {i: len(t.content.encode()) for i, t in self.tokenizer.get_added_tokens_decoder().items()}
            # A byte-level token has a character for each of its bytes.
            sizes = {i: len(t) for t, i in vocabulary.items()} | added
            self.sizes = np.zeros(max(sizes) + 1, dtype=np.int64)
            self.sizes[list(sizes)] = list(sizes.values())

    def _joined_ids(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of pieces that can stand behind each other in one text."""
        ids = np.array(self.tokenizer.encode(b"".join(pieces).decode(), add_special_tokens=False).ids, dtype="<u4")
        until = np.cumsum(self.sizes[ids])
        ends = np.searchsorted(until, np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))) + 1
        raw, at = ids.tobytes(), [0, *(4 * ends).tolist()]
        return [raw[a:b] for a, b in zip(at, at[1:])]

    def _ids(self, pieces: list[bytes]) -> list[bytes]:
        texts = [p.decode("utf-8", "replace") for p in pieces]
        return [np.array(e.ids, dtype="<u4").tobytes() for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _look_up(self, pieces: list[bytes]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        ids = list(map(self.known.get, pieces))
        missing = [i for i, found in enumerate(ids) if found is None]
        for i in missing:
            ids[i] = self.older.get(pieces[i])
        new = [i for i in missing if ids[i] is None]
        joined = [i for i in new if pieces[i][0] in b" \n" and 0x21 <= pieces[i][-1] < 0x7F]
        apart = [i for i in new if not (pieces[i][0] in b" \n" and 0x21 <= pieces[i][-1] < 0x7F)]
        for places, encode in ((joined, self._joined_ids), (apart, self._ids)):
            if places:
                for i, found in zip(places, encode([pieces[i] for i in places])):
                    ids[i] = found
        self.known.update((pieces[i], ids[i]) for i in missing if len(pieces[i]) <= LONGEST_REMEMBERED)
        return ids

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has."""
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        if not self.cuttable:
            parts = self._ids(texts)
            return np.frombuffer(b"".join(parts), dtype="<u4"), np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        joined = b"".join(texts)
        ends = np.cumsum(lengths)
        bounds = np.sort(np.concatenate(([0], ends, cuts(np.frombuffer(joined, dtype=np.uint8)))), kind="stable")
        bounds = bounds[np.concatenate(([True], bounds[1:] != bounds[:-1]))]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(joined)])
        coded = pieces.dictionary_encode()
        ids = self._look_up(_cells(coded.dictionary))
        sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
        which = coded.indices.to_numpy()
        flat = gather(np.frombuffer(b"".join(ids), dtype="<u4"), (np.cumsum(sizes) - sizes)[which], sizes[which])
        until = np.concatenate(([0], np.cumsum(sizes[which])))
        places = until[np.searchsorted(bounds, ends)]
        return flat, np.diff(places, prepend=0)


def _cells(column: pa.Array) -> list[bytes]:
    """The values of a large binary column that starts at its buffers' start and has no NULLs."""
    _, bounds, raw = column.buffers()
    at, raw = np.frombuffer(bounds, dtype=np.int64)[: len(column) + 1].tolist(), raw.to_pybytes() if raw else b""
    return [raw[a:b] for a, b in zip(at, at[1:])]


@functools.lru_cache(maxsize=1)
def encoder(settings: str) -> Encoder:
    """The worker's encoder, which stays from task to task."""
    return Encoder(settings)


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs ``values[start : start + size]`` behind each other."""
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)]
