"""Fast encoding of whole text columns with a given byte-pair tokenizer.

Byte-pair tokenizers split a text into small pieces first and merge only within
them. Some of these splits are certain from the bytes alone: between a letter
and an ASCII character that is none, and before white space that follows
something else. Texts are cut at those places, each distinct piece is encoded
once by the ``tokenizers`` library, and the ids are put together again. The
result is the library's own encoding of the whole text, at a fraction of the
time. A text that spells one of the tokenizer's special tokens is encoded by the
library as a whole.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from creditlens.llm.bytetext import LOWER, SPACE, gather_runs, span_hashes, text_blocks

LETTER = np.zeros(256, dtype=bool)
LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
ASCII = np.arange(256) < 128
#: ASCII characters that are printed: after one of them white space begins anew.
SOLID = ASCII & (np.arange(256) > 32) & (np.arange(256) < 127)

SLOTS = 1 << 21
MOST_PIECES = 1_500_000

_encoders: dict[str, "Encoder"] = {}


def encoder(path: str) -> "Encoder":
    """The encoder for a tokenizer file, made once in each Python worker."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


class Encoder:
    """Encodes text columns; remembers the ids of a bounded number of pieces."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        #: What special tokens look like in a text.
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        letters = "".join(map(chr, range(ord("a"), ord("z") + 1)))
        same = lambda a, b: self.tokenizer.encode(a, add_special_tokens=False).ids == self.tokenizer.encode(b, add_special_tokens=False).ids
        #: Whether the tokenizer ignores case and white space, so that more pieces are alike.
        self.folds = same(letters.upper(), letters) and same(" a\n b", "a b") and same(" ", "")
        self.forget()

    def forget(self) -> None:
        """Lets go of the remembered pieces; tasks do so when they end, as their worker lives on."""
        self.known: dict[int, int] = {}
        self.pool, self.used = np.zeros(1 << 20, np.uint32), 0
        self.starts, self.lengths = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
        self.slot_hash, self.slot_piece = np.zeros(SLOTS, np.uint64), np.full(SLOTS, -1, np.int32)

    def encode(self, column: pa.Array):
        """Yields runs of whole texts: first, end, ids of all, offsets of each text's ids."""
        for first, end, data, offsets in text_blocks(column):
            ids, bounds = self._encode(data, offsets)
            yield first, end, *self._with_special(data, offsets, ids, bounds)

    def _with_special(self, data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids and bounds, with those texts encoded anew that may hold a special token."""
        text = data.tobytes()
        marked = {i for token in self.special if token in text for i in range(len(offsets) - 1) if token in text[offsets[i] : offsets[i + 1]]}
        if not marked:
            return ids, bounds
        parts = [
            np.array(self.tokenizer.encode(data[offsets[i] : offsets[i + 1]].tobytes().decode(), add_special_tokens=False).ids, np.uint32) if i in marked else ids[a:b]
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]))
        ]
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])

    def _encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        if self.folds:
            data = LOWER[data]
        letter = LETTER[data]
        # the second byte of an accented Latin letter, without the signs for times and divided by
        letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        cut = np.zeros(len(data), bool)
        cut[1:] = letter[:-1] & ASCII[data[1:]] & ~LETTER[data[1:]]
        cut[1:] |= SPACE[data[1:]] & SOLID[data[:-1]]
        if self.folds:
            cut[1:] |= SPACE[data[:-1]] & SOLID[data[1:]]
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        if self.folds:
            solid = ~(SPACE[data[starts]] & SPACE[data[ends - 1]] & (ends - starts == 1))
            starts, ends = starts[solid], ends[solid]
        pieces = self._pieces(data, starts, ends)
        lengths = self.lengths[pieces]
        ids = gather_runs(self.pool, self.starts[pieces], lengths)
        totals = np.concatenate([[0], np.cumsum(lengths)])
        return ids, totals[np.searchsorted(starts, offsets)]

    def _pieces(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of each piece; new ones are encoded."""
        hashes = span_hashes(data, starts, ends)
        slots = (hashes >> np.uint64(43)).astype(np.int64)
        pieces = np.where(self.slot_hash[slots] == hashes, self.slot_piece[slots], -1)
        missing = np.flatnonzero(pieces < 0)
        if len(missing):
            distinct, at, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
            if len(self.known) + len(distinct) > MOST_PIECES and self.known:
                self.forget()
                return self._pieces(data, starts, ends)
            numbers = np.array([self.known.get(h, -1) for h in distinct.tolist()], np.int64)
            new = np.flatnonzero(numbers < 0)
            text = data.tobytes()
            found = [text[s:e].decode("utf-8", "replace") for s, e in zip(starts[missing[at[new]]].tolist(), ends[missing[at[new]]].tolist())]
            numbers[new] = self._learn(distinct[new], found)
            taken = (distinct >> np.uint64(43)).astype(np.int64)
            self.slot_hash[taken], self.slot_piece[taken] = distinct, numbers
            pieces[missing] = numbers[back]
        return pieces

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> np.ndarray:
        first, low = len(self.known), 0
        numbers = np.arange(first, first + len(texts))
        while first + len(texts) > len(self.starts):
            self.starts, self.lengths = np.tile(self.starts, 2), np.tile(self.lengths, 2)
        for low in range(0, len(texts), 20_000):
            encoded = [e.ids for e in self.tokenizer.encode_batch_fast(texts[low : low + 20_000], add_special_tokens=False)]
            lengths = np.array([len(ids) for ids in encoded], np.int64)
            total = int(lengths.sum())
            while self.used + total > len(self.pool):
                self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
            self.pool[self.used : self.used + total] = [i for ids in encoded for i in ids]
            at = slice(first + low, first + low + len(encoded))
            self.starts[at], self.lengths[at] = self.used + np.cumsum(lengths) - lengths, lengths
            self.used += total
        self.known.update(zip(hashes.tolist(), numbers.tolist()))
        return numbers
