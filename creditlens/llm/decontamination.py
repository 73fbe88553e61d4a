"""Benchmark passages in documents, found with a generalised suffix automaton.

The automaton of all test items, word by word, tells for every position of a
document the longest run of words ending there that some item holds. A window
is a run of ``window`` words of an item, or a whole shorter item; the document
words inside any occurrence of a window are hit. Numpy first singles out the
places where enough neighbouring words are neighbours in some item too; only
those are streamed through the automaton.

Automata are broadcast, so each holds at most ``ITEM_WORDS`` words of items; a
larger benchmark is dealt out over several, which are applied one after another.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.bytetext import LOWER, mix, span_hashes, spans, text_blocks
from creditlens.sources.scratch import Scratch

ITEM_WORDS = 200_000

WORD = np.ones(256, dtype=bool)
WORD[:128] = False
WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1)]] = True

HITS = "array<struct<start:long,end:long,first:long,last:long>>"


def words_of(data: np.ndarray, offsets: np.ndarray):
    """Hashes, starts and ends of all words (A-Z lower-cased), and the words before each text."""
    low = LOWER[data]
    starts, ends, first = spans(WORD[low], offsets)
    return span_hashes(low, starts, ends), starts, ends, first


def _pairs(words: np.ndarray) -> np.ndarray:
    return mix(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:])


class ItemAutomaton:
    """Suffix automaton over the words of several items, with the windows that end in each state."""

    def __init__(self, items: list[tuple[int | None, np.ndarray]], window: int):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.shortest = min((min(window, len(w)) for _, w in items if len(w)), default=window)
        known = [np.unique(np.concatenate([f(w) for _, w in items if len(w)] or [np.zeros(0, np.uint64)])) for f in (lambda w: w, _pairs)]
        self.words, self.pairs = known
        coded = [(item, np.searchsorted(self.words, words).tolist()) for item, words in items]
        for _, codes in coded:
            last = 0
            for code in codes:
                last = self._extend(last, code)
        ends: dict[int, dict[int, set]] = {}
        for item, codes in coded:
            size = min(window, len(codes))
            state = length = 0
            for i, code in enumerate(codes):
                state, length = self.step(state, length, code)
                while self.length[self.link[state]] >= size and state:
                    state = self.link[state]
                length = min(length, self.length[state])
                if i + 1 >= size:
                    ends.setdefault(state, {}).setdefault(size, set()).add(item)
        #: Of each state, the windows (length, items) that end in it, and the next state with any up its links.
        self.windows = {state: sorted(found.items()) for state, found in ends.items()}
        self.marked = [-1] * len(self.link)
        for state in sorted(range(len(self.link)), key=self.length.__getitem__):
            self.marked[state] = state if state in ends else self.marked[self.link[state]] if state else -1

    def _extend(self, last: int, code: int) -> int:
        have = self.next[last].get(code)
        if have is not None and self.length[have] == self.length[last] + 1:
            return have
        if have is not None:
            return self._split(last, code, have)
        new = self._state({}, self.length[last] + 1)
        while last >= 0 and code not in self.next[last]:
            self.next[last][code] = new
            last = self.link[last]
        if last < 0:
            self.link[new] = 0
        else:
            have = self.next[last][code]
            self.link[new] = have if self.length[have] == self.length[last] + 1 else self._split(last, code, have)
        return new

    def _state(self, following: dict[int, int], length: int) -> int:
        self.next.append(following)
        self.link.append(0)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, last: int, code: int, have: int) -> int:
        """A state of its own for the shorter runs of ``have``."""
        new = self._state(dict(self.next[have]), self.length[last] + 1)
        self.link[new], self.link[have] = self.link[have], new
        while last >= 0 and self.next[last].get(code) == have:
            self.next[last][code] = new
            last = self.link[last]
        return new

    def step(self, state: int, length: int, code: int) -> tuple[int, int]:
        """The state and length of the longest run that ends with one more word."""
        while state and code not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        following = self.next[state].get(code)
        return (0, 0) if following is None else (following, length + 1)

    def occurrences(self, codes: list[int]):
        """(end, longest window ending there, items) for the words of one place."""
        state = length = 0
        for i, code in enumerate(codes, 1):
            state, length = self.step(state, length, code)
            longest, items, at, most = 0, set(), self.marked[state], length
            while at >= 0:
                most = length if at == state else self.length[at]
                for size, found in self.windows[at]:
                    if size <= most:
                        longest = max(longest, size)
                        items |= found
                at = self.marked[self.link[at]] if at else -1
            if longest:
                yield i, longest, items

    def search(self, words: np.ndarray, first: np.ndarray):
        """Per text with any occurrence: its number, hit word spans, items."""
        if not len(self.words) or not len(words):
            return
        at = np.searchsorted(self.words, words)
        at[at == len(self.words)] = 0
        inside = self.words[at] == words
        if self.shortest > 1 and len(words) > 1:
            both = np.flatnonzero(inside[:-1] & inside[1:])
            pair = mix(words[both] * np.uint64(0x9E3779B97F4A7C15) + words[both + 1])
            place = np.searchsorted(self.pairs, pair)
            place[place == len(self.pairs)] = 0
            linked = np.zeros(len(words), bool)
            linked[both] = self.pairs[place] == pair
            ends = first[1:-1] - 1
            linked[ends[ends >= 0]] = False  # the next word is another text's
            # a run of linked words ends with one that only follows
            inside = linked.copy()
            inside[1:] |= linked[:-1]
            starts = np.flatnonzero(linked & ~np.concatenate([[False], linked[:-1]]))
            stops = np.flatnonzero(~linked & np.concatenate([[False], linked[:-1]])) + 1
        else:
            starts, stops, _ = spans(inside, first)
        long_enough = stops - starts >= self.shortest
        starts, stops = starts[long_enough], stops[long_enough]
        text_of = np.searchsorted(first, starts, "right") - 1
        found: dict[int, tuple[list, set]] = {}
        for text, start, stop in zip(text_of.tolist(), starts.tolist(), stops.tolist()):
            for end, longest, items in self.occurrences(at[start:stop].tolist()):
                runs, all_items = found.setdefault(text, ([], set()))
                low, high = start + end - longest, start + end
                while runs and runs[-1][1] >= low:
                    low = min(low, runs.pop()[0])
                runs.append((low, high))
                all_items |= items
        yield from ((text, runs, items) for text, (runs, items) in found.items())


def _searched(automaton, keep_text: bool, most: float | None = None):
    def run(batches):
        """(..., text, n_words, hits, items) -> the same with this automaton's hits; without the text unless it is kept.

        With ``most`` only the first column and the text stay, the hits cut out
        of it; texts of which more than that share is hit go.
        """
        for batch in batches:
            texts = batch.column(batch.num_columns - 4)
            for start, end, data, offsets in text_blocks(texts):
                words, opens, closes, first = words_of(data, offsets)
                hits, items = (batch.column(batch.num_columns - k).slice(start, end - start).to_pylist() for k in (2, 1))
                hits = [runs and [tuple(run.values()) for run in runs] for runs in hits]
                for text, runs, found in automaton.value.search(words, first):
                    base = offsets[text]
                    spans_ = [(int(a - first[text]), int(b - first[text]), int(opens[a] - base), int(closes[b - 1] - base)) for a, b in runs]
                    hits[text] = _united((hits[text] or []) + spans_)
                    items[text] = sorted({*(items[text] or []), *(i for i in found if i is not None)})
                if most is not None:
                    yield _cut(batch.slice(start, end - start), hits, np.diff(first), most)
                    continue
                kept = [c.slice(start, end - start) for c in batch.columns[: -3 if keep_text else -4]]
                struct = pa.array([h and [dict(zip(("start", "end", "first", "last"), run)) for run in h] for h in hits], batch.schema.field("hits").type)
                names = [n for i, n in enumerate(batch.schema.names) if keep_text or i != batch.num_columns - 4]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(np.diff(first)), struct, pa.array(items, pa.list_(pa.int64()))], names=names)

    return run


def _cut(batch: pa.RecordBatch, hits: list, n_words: np.ndarray, most: float) -> pa.RecordBatch:
    """(document, text) without the hit stretches, and without the rows of which more than ``most`` is hit."""
    texts, kept = batch.column(1).to_pylist(), np.ones(len(hits), bool)
    for i, runs in enumerate(hits):
        if runs:
            kept[i] = sum(run[1] - run[0] for run in runs) <= most * n_words[i]
            raw, ends = texts[i].encode(), [0, *(run[3] for run in runs)]
            texts[i] = b"".join(raw[a:b] for a, b in zip(ends, [*(run[2] for run in runs), len(raw)])).decode()
    rows = pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, batch.column(1).type)], names=batch.schema.names[:2])
    return rows.filter(pa.array(kept))


def _united(runs: list[tuple]) -> list[tuple]:
    out: list[tuple] = []
    for a in sorted(runs):
        if out and a[0] <= out[-1][1]:
            b = out.pop()
            a = (b[0], max(a[1], b[1]), b[2], max(a[3], b[3]))
        out.append(a)
    return out


def _each_automaton(documents: DataFrame, benchmark: DataFrame, scratch: Scratch, window: int, text_column: str, item_column: str, item_words: int, last):
    """Applies the automata of all items one after another; ``last`` turns the final one into the result."""
    spark = documents.sparkSession
    items = benchmark.select(F.col(item_column).cast("long"), F.col("text")).where("text is not null")
    out = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != text_column]).alias("document"), F.col(text_column).alias("text"),
        F.lit(None).cast("long").alias("n_words"), F.lit(None).cast(HITS).alias("hits"), F.lit(None).cast("array<long>").alias("items"),
    )
    held, size, parts = [], 0, 0
    automaton = lambda: spark.sparkContext.broadcast(ItemAutomaton(held, window))
    # a streamed read: the driver holds the hashed words of one automaton at a time
    for item, text in items.toLocalIterator():
        raw = np.frombuffer(text.encode(), np.uint8)
        words = words_of(raw, np.array([0, len(raw)]))[0]
        if held and size + len(words) > item_words:
            parts += 1
            out, held, size = scratch.keep(out.mapInArrow(_searched(automaton(), True), out.schema), f"passages-{parts}"), [], 0
        held.append((item, words))
        size += len(words)
    return last(out, automaton())


def find_passages(
    documents: DataFrame, benchmark: DataFrame, scratch: Scratch, window: int = 10, text_column: str = "text", item_column: str = "item_id", item_words: int = ITEM_WORDS, keep_text: bool = True
) -> DataFrame:
    """``document`` (all columns but the text), text if it is kept, n_words, hits, items.

    ``hits`` are the hit stretches of a document in order: start and end in
    words, first and last in bytes of its UTF-8 text; null when there are none.
    ``items`` are the ids of the items with an occurring window, ascending.
    Null and empty texts have no words; items without words match nothing; an
    item without an id marks words but is not named. Rows that repeat an id, or
    have none, are searched like any other. Documents may have columns of any
    name, as they stay in a column of their own.
    """
    last = lambda rows, automaton: rows.mapInArrow(_searched(automaton, keep_text), rows.schema if keep_text else rows.drop("text").schema)
    return _each_automaton(documents, benchmark, scratch, window, text_column, item_column, item_words, last)


def remove_passages(
    documents: DataFrame, benchmark: DataFrame, scratch: Scratch, most: float = 0.5, window: int = 10, text_column: str = "text", item_column: str = "item_id", item_words: int = ITEM_WORDS
) -> DataFrame:
    """The documents with all benchmark passages cut out of their texts, without those of which more than the share ``most`` is hit.

    A text is searched and cut in the same step, so a task has one Python worker.
    """
    def final(rows: DataFrame, automaton) -> DataFrame:
        return rows.mapInArrow(_searched(automaton, False, most), rows.select("document", "text").schema)

    cut = _each_automaton(documents, benchmark, scratch, window, text_column, item_column, item_words, final)
    return cut.select("document.*", F.col("text").alias(text_column))
