"""Text quality from document statistics by histogram gradient-boosted trees.

Statistics of whole texts are computed in the tasks. The trees are fitted in
numpy on the statistics of a bounded labelled sample: every statistic is cut
into at most 64 bins, and a level of a tree needs one weighted count per bin.
The model is three arrays (statistic, cut and value of each node of complete
binary trees), through which numpy moves all documents of a batch at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.bytetext import SPACE, span_hashes, spans, text_blocks
from creditlens.llm.labelled import labelled_sample

#: Labelled documents that the trees are fitted on, at most.
SAMPLE = 20_000

_KINDS = {
    "lower": range(ord("a"), ord("z") + 1), "upper": range(ord("A"), ord("Z") + 1), "digit": range(ord("0"), ord("9") + 1),
    "space": [0x20, *range(0x09, 0x0E)], "line": [0x0A], "stop": b".,;:", "call": b"!?", "bar": b"|<>{}[]=_\\/", "mark": b"#$%&*@~^+", "wide": range(128, 256),
}
_COUNTED = np.zeros((256, len(_KINDS)))
for _i, _bytes in enumerate(_KINDS.values()):
    _COUNTED[list(_bytes), _i] = 1

STATISTICS = ["bytes", "words", "word length", "longest word", "repeated next", "repeated later", "distinct", "one-byte words", *_KINDS]


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of ``STATISTICS`` for every text; shares are 0 for an empty one."""
    n = len(offsets) - 1
    starts, ends, first = spans(~SPACE[data], offsets)
    hashes, lengths, counts = span_hashes(data, starts, ends), ends - starts, np.diff(first)
    text = np.repeat(np.arange(n), counts)
    sizes, words = np.maximum(np.diff(offsets), 1), np.maximum(counts, 1)
    share = lambda at, weights=None: np.bincount(text[at], weights, n) / words
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1]))
    later = np.flatnonzero((hashes[2:] == hashes[:-2]) & (text[2:] == text[:-2]))
    longest, distinct = np.zeros(n), np.zeros(n)
    some = np.flatnonzero(counts)
    if len(some):
        longest[some] = np.maximum.reduceat(lengths, first[some])
    kinds = np.zeros((n, len(_KINDS)))
    for i in range(n):
        kinds[i] = np.bincount(data[offsets[i] : offsets[i + 1]], minlength=256) @ _COUNTED
        own = np.sort(hashes[first[i] : first[i + 1]])
        distinct[i] = np.count_nonzero(own[1:] != own[:-1]) + (len(own) > 0)
    columns = [np.log1p(np.diff(offsets)), np.log1p(counts), share(slice(None), lengths), np.log1p(longest), share(again), share(later), distinct / words, share(np.flatnonzero(lengths == 1))]
    return np.column_stack([*columns, kinds / sizes[:, None]])


@dataclass
class Trees:
    """Complete binary trees: node i goes on to 2i + 1, or to 2i + 2 above its cut."""

    statistic: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        inner = self.statistic.shape[1]
        for statistic, cut, value in zip(self.statistic, self.cut, self.value):
            node = np.zeros(len(x), np.int64)
            while node.size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, statistic[node]] > cut[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 3, rate: float = 0.15, bins: int = 64, smooth: float = 5.0) -> Trees:
    """Logistic boosting; without rows of both labels, the score is their smoothed share."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    base, inner = float(np.log(share / (1 - share))), 2**depth - 1
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), base)
    if len(np.unique(y)) < 2:
        return model
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.column_stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)])
    n, width = binned.shape
    flat, total = binned + np.arange(width) * bins, np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, weight, node = y - p, p * (1 - p), np.zeros(n, np.int64)
        for level in range(depth):
            nodes, first = 2**level, 2**level - 1
            cells = ((node - first)[:, None] * width * bins + flat).ravel()
            g, h = (np.bincount(cells, np.repeat(v, width), nodes * width * bins).reshape(nodes, width, bins).cumsum(2) for v in (slope, weight))
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + smooth) + (g_all - g) ** 2 / (h_all - h + smooth) - g_all**2 / (h_all + smooth)
            for k in range(nodes):
                best = int(gain[k].argmax())
                statistic, place = divmod(best, bins)
                if gain[k].flat[best] > 1e-6 and place < len(cuts[statistic]):
                    model.statistic[t, first + k], model.cut[t, first + k] = statistic, cuts[statistic][place]
            node = 2 * node + 1 + (x[np.arange(n), model.statistic[t, node]] > model.cut[t, node])
        leaf = node - inner
        g, h = (np.bincount(leaf, v, inner + 1) for v in (slope, weight))
        model.value[t] = rate * g / (h + smooth)
        total += model.value[t][leaf]
    return model


def fit_quality(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", most: int = SAMPLE) -> Trees:
    """Trees for ``labels.quality``, from at most ``most`` documents that are not held out."""

    def measure(batches):
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(1)):
                rows = pa.array(list(statistics(data, offsets)), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), batch.column(2).slice(first, end - first), rows], names=["id", "label", "x"])

    sample = labelled_sample(documents, labels, "quality", most, id_column, text_column)
    rows = sorted(sample.mapInArrow(measure, "id long, label int, x array<double>").collect())
    x = np.array([r.x for r in rows]).reshape(len(rows), len(STATISTICS))
    return fit_trees(x, np.array([r.label for r in rows], float))


def quality_score(model: Trees, text: Column | str) -> Column:
    """Likelihood from 0 to 1 that a text is good. Null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([model.score(statistics(data, offsets)) for _, _, data, offsets in text_blocks(texts)] or [np.zeros(0)]))

    return score(text)
