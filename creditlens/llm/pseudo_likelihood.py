"""Scores documents by masked pseudo-likelihood under a small network trained on the corpus itself.

Texts are read as symbols: frequent words are symbols of their own, and all
other words are spelt in pieces of at most four bytes. Every single byte is a
piece, so any text can be spelt. Which words and pieces are symbols follows
from their counts over the whole corpus; a larger corpus has more of them, up to
65,536, and spells its other words.
Every symbol is predicted from the three on either side of it, first its class
and then its place there, and a document's score is the sum of the
log-probabilities.

Training is data-parallel over all documents: in each round every task starts
from the same weights, learns to predict a share of its documents' symbols in
numpy, and returns its weights, which are averaged in steps of a bounded number.
The shares of all rounds together are the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.bytetext import LOWER, SPACE, span_hashes, spans, text_blocks
from creditlens.sources.scratch import Scratch

PIECES = [4, 2, 1]  # bytes
FEWEST, MOST = 64, 256  # classes, and symbols in each
SIDE, HIDDEN = 3, 32
RUN = 8192  # symbols learnt from or scored at once
ROUNDS = 2
AVERAGED = 32

OFFSETS = [o for o in range(-SIDE, SIDE + 1) if o]


def _cut(starts: np.ndarray, ends: np.ndarray, inner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans cut into pieces of ``size`` bytes, the last one shorter; ``inner`` pieces do not begin a word."""
    n = -(-(ends - starts) // size)
    nth = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n)
    pieces = np.repeat(starts, n) + size * nth
    return pieces, np.minimum(pieces + size, np.repeat(ends, n)), np.repeat(inner, n) | (nth > 0)


def _piece_keys(low: np.ndarray, starts: np.ndarray, ends: np.ndarray, inner: np.ndarray) -> np.ndarray:
    """A number for each piece that holds its bytes, its length and whether it begins a word."""
    length = ends - starts
    keys = length.astype(np.uint64) << np.uint64(32) | inner.astype(np.uint64) << np.uint64(35)
    for k in range(int(length.max(initial=0))):
        byte = low[np.minimum(starts + k, len(low) - 1)].astype(np.uint64)
        keys |= np.where(k < length, byte, np.uint64(0)) << np.uint64(8 * k)
    return keys


BYTES = np.concatenate([_piece_keys(np.arange(256), np.arange(256), np.arange(1, 257), np.full(256, inner)) for inner in (False, True)])


def _counts(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[bool, np.ndarray, np.ndarray]]:
    """Keys and counts of the words, then of the pieces that they can be spelt in."""
    low = LOWER[data]
    starts, ends, _ = spans(~SPACE[low], offsets)
    keys, at, n = np.unique(span_hashes(low, starts, ends), return_index=True, return_counts=True)
    yield True, keys, n
    for size in PIECES[:-1]:
        n_pieces = -(-(ends[at] - starts[at]) // size)
        pieces, place = np.unique(_piece_keys(low, *_cut(starts[at], ends[at], np.zeros(len(at), bool), size)), return_inverse=True)
        yield False, pieces, np.bincount(place, np.repeat(n, n_pieces), len(pieces)).astype(np.int64)


@dataclass
class Vocabulary:
    """Keys of words (64-bit hashes) and pieces in order, the symbol of each, and the symbols' counts."""

    keys: np.ndarray
    symbol: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray, classes: int) -> "Vocabulary":
        """All single bytes and the given keys, the most frequent first."""
        other = ~np.isin(keys, BYTES)
        keys = np.concatenate([keys[other], BYTES])
        counts = np.concatenate([counts[other], np.full(len(BYTES), 0.5)])
        by_count = np.lexsort([keys, -counts])
        keys, every = keys[by_count], np.zeros(classes**2)
        every[: len(keys)] = counts[by_count]
        order = np.argsort(keys)
        return cls(keys[order], order.astype(np.int32), every)

    def read(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The symbols of all texts, how many lie before each text, and how many words do."""
        low = LOWER[data]
        starts, ends, words = spans(~SPACE[low], offsets)
        inner, line = np.zeros(len(starts), bool), np.full(len(data), -1, np.int32)
        keys = span_hashes(low, starts, ends)
        for size in [*PIECES, 0]:
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            known = self.keys[at] == keys
            line[starts[known]] = self.symbol[at[known]]
            if known.all():
                break
            starts, ends, inner = _cut(starts[~known], ends[~known], inner[~known], size)
            keys = _piece_keys(low, starts, ends, inner)
        at = np.flatnonzero(line >= 0)
        return line[at], np.searchsorted(at, offsets), words


class Network:
    """Weighted embeddings of the symbols around, tanh, softmax over the classes and over the symbols of one.

    All weights are rows of one table. The last hidden unit is always 1, so the
    last column holds the levels. Each step works in the memory of the one
    before, which saves the time that fresh pages take.
    """

    def __init__(self, classes: int, weights: np.ndarray):
        n = classes**2
        self.classes, self.gap, self.weights = classes, n, np.array(weights, np.float32).reshape(-1, HIDDEN + 1)
        self.speed = np.full_like(self.weights, 0.1)
        self.touched = np.zeros(len(self.weights))
        self.held: dict[str, np.ndarray] = {}
        self.near, self.inside, self.top, self.side, self.lift = np.split(self.weights, np.cumsum([n + 1, n, classes, len(OFFSETS)]))

    @classmethod
    def untrained(cls, vocabulary: Vocabulary) -> "Network":
        """Predicts every symbol by its count alone."""
        counts = vocabulary.counts + 1e-6
        classes = round(len(counts) ** 0.5)
        size = 2 * len(counts) + 1 + classes + len(OFFSETS) + 1
        network = cls(classes, np.random.default_rng(7).normal(0, 0.1, (size, HIDDEN + 1)))
        network.side += 1
        each = counts.reshape(classes, classes)
        network.inside[:, -1] = np.log(each / each.sum(1, keepdims=True)).ravel()
        network.top[:, -1] = np.log(each.sum(1) / each.sum())
        network._bound(network.weights)
        return network

    def _room(self, name: str, *shape: int) -> np.ndarray:
        """Memory under this name, with whatever the last step left there."""
        size = int(np.prod(shape))
        if name not in self.held or len(self.held[name]) < size:
            self.held[name] = np.empty(size, np.float32)
        return self.held[name][:size].reshape(shape)

    def _rows(self, name: str, table: np.ndarray, at: np.ndarray) -> np.ndarray:
        # "clip" writes straight to the given memory; all places are within the table
        return table.take(at, 0, out=self._room(name, len(at), table.shape[1]), mode="clip")

    @staticmethod
    def _bound(table: np.ndarray) -> None:
        # keeps every exponential within single precision
        level = np.clip(table[:, -1], -20, 20)
        np.clip(table, -2, 2, out=table)
        table[:, -1] = level

    def _forward(self, line: np.ndarray):
        """For the symbols of a line but the outer ones, in order of their classes.

        Embeddings (a column for each symbol), places, hidden units, targets,
        runs of each class, probabilities times their sums, and the sums.
        """
        n = len(line) - 2 * SIDE
        seen, hidden, part = (self._room(name, HIDDEN + 1, size) for name, size in (("seen", len(line)), ("sum", n), ("part", n)))
        seen[:] = self._rows("rows", self.near, line).T
        hidden[:] = self.lift.T
        for k, o in enumerate(OFFSETS):
            hidden += np.multiply(self.side[k][:, None], seen[:, SIDE + o : SIDE + o + n], out=part)
        target = line[SIDE : SIDE + n]
        order = np.argsort((target // self.classes).astype(np.int16), kind="stable")
        order = order[: n - np.count_nonzero(target == self.gap)]  # gaps have the last class
        rows = self._room("rows", n, HIDDEN + 1)
        rows[:] = np.tanh(hidden, out=hidden).T
        hidden = self._rows("hidden", rows, order)
        hidden[:, -1] = 1
        target = target[order]
        ends = np.searchsorted(target // self.classes, np.arange(self.classes + 1))
        runs = [(a, b, slice(c * self.classes, (c + 1) * self.classes)) for c, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())) if a < b]
        p = self._room("p", 2, len(order), self.classes)
        np.matmul(hidden, self.top.T, out=p[0])
        for a, b, own in runs:
            np.matmul(hidden[a:b], self.inside[own].T, out=p[1, a:b])
        np.exp(p, out=p)
        return seen, order, hidden, target, runs, p, p @ np.ones(self.classes, np.float32)

    def log_probability(self, line: np.ndarray) -> np.ndarray:
        """Of each symbol but the outer ones; 0 for gaps."""
        _, order, _, target, _, p, total = self._forward(line)
        at, out = np.arange(len(order)), np.zeros(len(line) - 2 * SIDE)
        found = np.stack([p[0, at, target // self.classes], p[1, at, target % self.classes]])
        out[order] = (np.log(np.maximum(found, 1e-37)) - np.log(total)).sum(0)
        return out

    def learn(self, line: np.ndarray, rate: float = 0.1) -> int:
        """One step on all symbols but the outer ones, with a step size of its own for each weight."""
        seen, order, hidden, target, runs, p, total = self._forward(line)
        n, at = len(line) - 2 * SIDE, np.arange(len(order))
        first = len(self.near)
        slope = self._room("slope", *self.weights[first:].shape)
        slope[:] = 0
        inside, top, side, lift = np.split(slope, np.cumsum([self.gap, self.classes, len(OFFSETS)]))
        p[0, at, target // self.classes] -= total[0]
        p[1, at, target % self.classes] -= total[1]
        shares = np.divide(hidden, total[:, :, None], out=self._room("shares", 2, *hidden.shape))
        top[:] = p[0].T @ shares[0]
        back, within = self._room("back", 2, *hidden.shape)
        np.matmul(p[0], self.top, out=back)
        back /= total[0][:, None]
        for a, b, own in runs:
            np.matmul(p[1, a:b], self.inside[own], out=within[a:b])
            np.matmul(p[1, a:b].T, shares[1, a:b], out=inside[own])
        self.touched[first : first + self.gap] += np.repeat(np.bincount(target // self.classes, minlength=self.classes), self.classes)
        self.touched[first + self.gap :] += len(order)
        within /= total[1][:, None]
        back += within
        np.multiply(hidden, hidden, out=hidden)
        back *= np.subtract(1, hidden, out=hidden)
        rows = self._room("rows", n, HIDDEN + 1)
        rows[:] = 0
        rows[order] = back
        inner, part, around = self._room("sum", HIDDEN + 1, n), self._room("part", HIDDEN + 1, n), self._room("around", *seen.shape)
        inner[:] = rows.T
        lift[0] = inner.sum(1)
        around[:] = 0
        for k, o in enumerate(OFFSETS):
            around[:, SIDE + o : SIDE + o + n] += np.multiply(self.side[k][:, None], inner, out=part)
            side[k] = np.einsum("ij,ij->i", inner, seen[:, SIDE + o : SIDE + o + n])
        count = np.bincount(line, minlength=first)
        symbols = np.flatnonzero(count)
        place = (np.cumsum(count > 0) - 1)[line]
        self.touched[symbols] += count[symbols]
        self._step(symbols, np.stack([np.bincount(place, row) for row in around], 1, out=self._room("near", len(symbols), HIDDEN + 1), casting="same_kind"), rate)
        self._step(slice(first, None), slope, rate)
        return len(order)

    def _step(self, rows, slope: np.ndarray, rate: float) -> None:
        some = not isinstance(rows, slice)
        speed, weights = (self._rows(name, table, rows) if some else table[rows] for name, table in (("speed", self.speed), ("weights", self.weights)))
        part = np.multiply(slope, slope, out=self._room("part", *slope.shape))
        speed += part
        slope *= rate
        slope /= np.sqrt(speed, out=part)
        weights -= slope
        self._bound(weights)
        if some:
            self.speed[rows], self.weights[rows] = speed, weights


def _line(symbols: np.ndarray, first: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """All symbols with gaps around the texts, and where each lies there."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    place = np.arange(len(symbols)) + SIDE * (text + 1)
    line = np.full(len(symbols) + SIDE * len(first), gap, np.int32)
    line[place] = symbols
    return line, place


def shares(n: int, rounds: int) -> list[list[tuple[int, int]]]:
    """Runs of a line of ``n`` symbols for each round, in mixed order; together they hold every symbol once."""
    size = min(RUN, max(256, n // 64))
    starts = np.random.default_rng(n).permutation(np.arange(0, n, size)).tolist()
    return [[(a, min(a + size, n)) for a in starts[turn::rounds]] for turn in range(rounds)]


@dataclass
class LanguageModel:
    vocabulary: Vocabulary
    classes: int
    weights: np.ndarray


WEIGHTS = "touched binary, weights binary"


def _row(touched: np.ndarray, weights: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"touched": [touched.astype(np.float64).tobytes()], "weights": [weights.astype(np.float32).tobytes()]})


def _averaged(batches):
    """Each row of weights counts by how often a task has learnt it."""
    total, touched = None, 0
    for batch in batches:
        for n, row in zip(batch.column(0), batch.column(1)):
            n = np.frombuffer(n.as_py(), np.float64)
            part = np.frombuffer(row.as_py(), np.float32).reshape(len(n), -1) * n[:, None]
            total, touched = part if total is None else total + part, touched + n
    if total is not None:
        yield _row(touched, total / np.maximum(touched, 1)[:, None])


def fit_vocabulary(texts: DataFrame, scratch: Scratch) -> Vocabulary:
    """The most frequent words and pieces of all texts; their number grows as the square root of the words'."""

    def count(batches):
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column(0), 16 << 20):
                for word, keys, n in _counts(data, offsets):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), word)), pa.array(keys.view(np.int64)), pa.array(n)], names=["word", "key", "n"])

    table = texts.mapInArrow(count, "word boolean, key long, n long").groupBy("word", "key").agg(F.sum("n").alias("n"))
    table = scratch.keep(table, "counts")
    # how many keys have each count tells from which count on they are symbols
    sizes = table.groupBy("n").agg(F.count("*").alias("keys"), F.count_if("word").alias("words")).orderBy(F.desc("n")).toArrow()
    n, keys, words = (sizes.column(c).to_numpy() for c in ("n", "keys", "words"))
    classes = int(np.clip(np.ceil(float(n @ words) ** 0.25), FEWEST, MOST))
    fitting = n[np.cumsum(keys) <= classes**2 - len(BYTES)]
    chosen = table.where(F.col("n") >= int(fitting[-1] if len(fitting) else 1 << 62)).select("key", "n").toArrow()
    return Vocabulary.of(chosen.column("key").to_numpy().view(np.uint64), chosen.column("n").to_numpy().astype(float), classes)


def fit_language_model(documents: DataFrame, scratch: Scratch, text_column: str = "text", rounds: int = ROUNDS) -> LanguageModel:
    """Counts all words, then trains on every symbol of all documents. Works for a corpus without words too."""
    texts = documents.select(F.col(text_column).alias("text")).where("text is not null")
    vocabulary = fit_vocabulary(texts, scratch)
    network = Network.untrained(vocabulary)
    classes, weights = network.classes, network.weights

    def trainer(shared, turn: int):
        def train(batches):
            vocabulary, start = shared.value
            network, learnt = Network(classes, start), 0
            for batch in batches:
                for _, _, data, offsets in text_blocks(batch.column(0)):
                    symbols, first, _ = vocabulary.read(data, offsets)
                    line, _ = _line(symbols, first, network.gap)
                    for a, b in shares(len(line) - 2 * SIDE, rounds)[turn]:
                        learnt += network.learn(line[a : b + 2 * SIDE])
            if learnt:
                yield _row(network.touched, network.weights)

        return train

    for turn in range(rounds):
        shared = documents.sparkSession.sparkContext.broadcast((vocabulary, weights))
        name = f"weights-{turn}"
        learnt = scratch.keep(texts.mapInArrow(trainer(shared, turn), WEIGHTS), name)
        left, step = learnt.count(), 0
        while left > 1:
            left, step = -(-left // AVERAGED), step + 1
            learnt = scratch.keep(learnt.repartition(left).mapInArrow(_averaged, WEIGHTS), f"{name}-{step}")
        for row in learnt.collect():
            known = np.frombuffer(row.touched, np.float64) > 0
            weights = np.where(known[:, None], np.frombuffer(row.weights, np.float32).reshape(weights.shape), weights)
    return LanguageModel(vocabulary, classes, weights)


def score_documents(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: id, n_words, log_likelihood (summed over all symbols), mean_log_likelihood (a word).

    A null or empty text has no words, a sum of 0 and a null mean. Rows without
    an id and rows that repeat one are scored like any other.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        network, vocabulary = Network(shared.value.classes, shared.value.weights), shared.value.vocabulary
        for batch in batches:
            for begin, end, data, offsets in text_blocks(batch.column(1)):
                symbols, first, words = vocabulary.read(data, offsets)
                line, place = _line(symbols, first, network.gap)
                found = np.zeros(len(line))
                for low in range(SIDE, len(line) - SIDE, RUN):
                    part = line[low - SIDE : low + RUN + SIDE]
                    found[low : low + len(part) - 2 * SIDE] = network.log_probability(part)
                total = np.concatenate([[0], np.cumsum(found[place])])
                sums, n = total[first[1:]] - total[first[:-1]], np.diff(words)
                mean = pa.array(sums / np.maximum(n, 1), mask=n == 0)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, end - begin), pa.array(n), pa.array(sums), mean], names=["id", "n", "sum", "mean"])

    out = documents.select(F.col(id_column).cast("long"), text_column).mapInArrow(score, "id long, n long, sum double, mean double")
    return out.toDF(id_column, "n_words", "log_likelihood", "mean_log_likelihood")
