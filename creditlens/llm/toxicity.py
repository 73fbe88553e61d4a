"""Toxic text by compression distance: which of two dictionaries shortens it more.

One zstandard dictionary is made of what toxic training text says more often
than ordinary text, one of what ordinary text says most. Windows of a text, a
word each, are compressed with both. How long a window comes out under either
dictionary says how well each knows it; the thresholds between the two lengths
are calibrated on the training texts as log-odds for each pair of lengths. A
document's score follows from its two most toxic windows.

Short words cost whole bytes, too coarse for a comparison, so every byte is
written twice, and a fixed run that both dictionaries hold leads each window.
Workers remember the lengths of the words they have seen, up to a bound.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.bytetext import LOWER, span_hashes, spans, text_blocks
from creditlens.llm.labelled import labelled_sample

#: Labelled documents to learn from, words in each dictionary, remembered words: at most.
SAMPLE = 12_000
DICTIONARY_WORDS = 6_000
MOST_WORDS = 2_000_000

#: Around each window: a run that both dictionaries end with, and a rest in which zstandard looks for no more matches.
LEAD, REST = b"0123456789abcdef=!?;:+-*/<>", b"\1\2\3\4\5\6\7\1"
LENGTHS = 32

WORD = np.ones(256, dtype=bool)
WORD[:128] = False
WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1)]] = True


def _doubled(word: bytes) -> bytes:
    return np.repeat(np.frombuffer(word, np.uint8), 2).tobytes()


@dataclass
class Dictionaries:
    """Two dictionaries of equal size; ``cells`` numbers the pairs of lengths that words come out with."""

    toxic: bytes
    ordinary: bytes
    _ready: tuple | None = field(default=None, repr=False)
    _seen: dict = field(default_factory=dict, repr=False)

    def __getstate__(self):
        return {"toxic": self.toxic, "ordinary": self.ordinary, "_ready": None, "_seen": {}}

    def __setstate__(self, state):
        self.__dict__.update(state)

    def _compressors(self):
        if self._ready is None:
            made = []
            for content in (self.toxic, self.ordinary):
                known = zstandard.ZstdCompressionDict(content + LEAD, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                known.precompute_compress(9)
                compress = zstandard.ZstdCompressor(9, dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False).compress
                made += [compress, len(compress(LEAD + REST))]
            self._ready = tuple(made)
        return self._ready

    def cells(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's cell, and the words before each text."""
        low = LOWER[data]
        starts, ends, first = spans(WORD[low], offsets)
        distinct, at, back = np.unique(span_hashes(low, starts, ends), return_index=True, return_inverse=True)
        if len(self._seen) > MOST_WORDS:
            self._seen.clear()
        toxic, base_toxic, ordinary, base_ordinary = self._compressors()
        cells, text = np.empty(len(distinct), np.int64), low.tobytes()
        for i, (h, s, e) in enumerate(zip(distinct.tolist(), starts[at].tolist(), ends[at].tolist())):
            cell = self._seen.get(h)
            if cell is None:
                window = LEAD + b"  " + _doubled(text[s:e]) + b"  " + REST
                a, b = len(toxic(window)) - base_toxic, len(ordinary(window)) - base_ordinary
                size = min(e - s, 15)
                cell = self._seen[h] = (size * LENGTHS + min(max(a, 0), LENGTHS - 1)) * LENGTHS + min(max(b, 0), LENGTHS - 1)
            cells[i] = cell
        return cells[back], first


CELLS = 16 * LENGTHS * LENGTHS


@dataclass
class ToxicityModel:
    dictionaries: Dictionaries
    odds: np.ndarray
    slope: float
    level: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        cells, first = self.dictionaries.cells(data, offsets)
        evidence = np.array([_evidence(self.odds, cells[a:b]) for a, b in zip(first[:-1], first[1:])])
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.level, -30, 30)))


def _evidence(odds: np.ndarray, cells: np.ndarray) -> float:
    """Log-odds of the two most toxic words; a missing word counts as an ordinary one."""
    return float(np.sort(np.append(odds[cells], [-1.0, -1.0]))[-2:].sum())


def _log_odds(cells: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Of each cell, how much oftener toxic texts have it; unseen cells count as slightly ordinary."""
    counts = np.zeros((2, CELLS))
    for own, label in zip(cells, toxic):
        counts[int(label), own] += 1
    n = np.maximum(np.bincount(toxic.astype(int), minlength=2), 1)
    return np.log((counts[1] + 0.2) / n[1]) - np.log((counts[0] + 0.2 * n[0] / n[1]) / n[0])


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and level by Newton steps, held back a little."""
    design, w = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        curve = (design * (p * (1 - p))[:, None]).T @ design + np.diag([0.05, 0.001])
        w = w + np.clip(np.linalg.solve(curve, design.T @ (y - p) - np.array([0.05, 0.001]) * w), -2, 2)
    return float(w[0]), float(w[1])


def fit_toxicity(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", most: int = SAMPLE) -> ToxicityModel:
    """Dictionaries and thresholds for ``labels.toxic``, from at most ``most`` documents that are not held out."""
    sample = labelled_sample(documents, labels, "toxic", most, id_column, text_column)

    def words(batches):
        """(word, label, texts with it) of each block."""
        for batch in batches:
            marks = batch.column(2).to_numpy()
            for begin, end, data, offsets in text_blocks(batch.column(1)):
                low = LOWER[data]
                starts, ends, first = spans(WORD[low], offsets)
                text = np.repeat(np.arange(end - begin), np.diff(first))
                found = np.unique(np.rec.fromarrays([span_hashes(low, starts, ends), text]), return_index=True)[1]
                raw = low.tobytes()
                rows = pa.table({"word": [raw[s:e] for s, e in zip(starts[found].tolist(), ends[found].tolist())], "label": marks[begin:end][text[found]]})
                yield from rows.group_by(["word", "label"]).aggregate([([], "count_all")]).rename_columns(["word", "label", "n"]).cast(
                    pa.schema([("word", pa.binary()), ("label", pa.int32()), ("n", pa.int64())])).to_batches()

    spark = documents.sparkSession
    totals = dict(sample.groupBy("label").count().collect())
    n_toxic, n_ordinary = totals.get(1, 0), totals.get(0, 0)
    counts = sample.mapInArrow(words, "word binary, label int, n long").groupBy("word").agg(
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("toxic"), F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("ordinary")
    ).where("toxic + ordinary >= 2 and length(word) between 2 and 40")
    oftener = F.col("toxic") * (n_ordinary + 1) > 10 * (F.col("ordinary") + 0.5) * (n_toxic + 1)
    pick = lambda df, by: [bytes(r.word) for r in df.orderBy(F.col(by).desc(), "word").limit(DICTIONARY_WORDS).collect()]
    # the most frequent words lie last, where a dictionary is cheapest to refer to
    toxic, ordinary = (b"".join(b"  " + _doubled(w) for w in reversed(pick(df, by))) + b"  " for df, by in ((counts.where(oftener).where(F.col("toxic") >= F.least(F.lit(4), F.lit(max(2, n_toxic // 20)))), "toxic"), (counts.where(~oftener), "ordinary")))
    size = min(len(toxic), len(ordinary), 1 << 16)
    dictionaries = Dictionaries(toxic[-size:], ordinary[-size:])

    def cells(batches):
        for batch in batches:
            for begin, end, data, offsets in text_blocks(batch.column(1)):
                found, first = dictionaries.cells(data, offsets)
                own = [np.unique(found[a:b]) for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays([*(batch.column(i).slice(begin, end - begin) for i in (0, 2)), pa.array(own, pa.list_(pa.int64()))], names=["id", "label", "cells"])

    rows = sorted(sample.mapInArrow(cells, "id long, label int, cells array<long>").collect())
    own, y = [np.array(r.cells, np.int64) for r in rows], np.array([r.label for r in rows], float)
    odds, evidence, fold = _log_odds(own, y), np.zeros(len(y)), np.arange(len(y)) % 2
    for k in (0, 1):  # thresholds are calibrated on texts that the log-odds have not seen
        part = _log_odds([c for c, f in zip(own, fold) if f != k], y[fold != k])
        evidence[fold == k] = [_evidence(part, c) for c, f in zip(own, fold) if f == k]
    slope, level = _logistic(evidence, y) if len(np.unique(y)) == 2 else (0.0, -30.0 if not y.any() else 30.0)
    return ToxicityModel(dictionaries, odds, slope, level)


def toxicity_score(model: ToxicityModel, text: Column | str) -> Column:
    """Likelihood from 0 to 1 that a text is toxic. Null counts as empty, and an empty text as ordinary."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([model.score(data, offsets) for _, _, data, offsets in text_blocks(texts)] or [np.zeros(0)]))

    return score(text)
