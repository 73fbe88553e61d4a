"""Embedding links equal those of all pairs; likelihoods tell the corpus' own language from shuffled words."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from creditlens.llm.pseudo_likelihood import RUN, SIDE, Network, Vocabulary, fit_language_model, score_documents, shares
from creditlens.llm.range_join import range_join
from creditlens.sources.scratch import Scratch
from tests.llm import plain


def vectors() -> list[tuple]:
    """Tight groups, a chain around a circle, lone vectors, and odd ones."""
    draw, rows = np.random.default_rng(6), []
    for _ in range(8):
        centre = draw.normal(size=12)
        rows += [centre + draw.normal(scale=0.28, size=12) for _ in range(25)]
    rows += [np.concatenate([[np.cos(a), np.sin(a)], np.zeros(10)]) for a in np.linspace(0, 3, 12)]
    rows += [draw.normal(size=12) for _ in range(80)]
    out = [(i * 7 % 997, [float(np.float32(x)) for x in v]) for i, v in enumerate(rows)]
    same = out[3][1]
    return out + [(2000, None), (2001, []), (2002, [0.0] * 12), (2003, [None, 1.0]), (2004, [float("nan"), 1.0]), (2005, [float("inf")] * 12), (2006, same), (2007, same), (2007, same), (None, same), (2008, [1.0, 0.0]), (2009, [3e38, 0.0])]


@pytest.mark.parametrize("cell, block", [(2048, 512), (20, 8)])
def test_equals_all_pairs(spark, cell, block):
    rows = vectors()
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, cell int")
    with Scratch(spark, "test") as scratch:
        got = [tuple(r)[:4] for r in range_join(table, scratch, cell=cell, block=block).collect()]
    assert Counter(got) == Counter(plain.embedding_links(rows))


def test_two_cells_meet_once(spark):
    """Vectors at random angles: each may have neighbours in every cell."""
    kept = {}

    class Watched(Scratch):
        def keep(self, df, name):
            kept[name] = super().keep(df, name)
            return kept[name]

    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(np.random.default_rng(3).normal(size=(200, 12)))], "vec_id long, embedding array<float>")
    with Watched(spark, "test") as scratch:
        range_join(table, scratch, cosine=0.5, cell=40).collect()
        places = kept["links-12"].collect()
    home = {r.id: r.cell for r in places if r.own}
    visits = {(home[r.id], r.cell) for r in places if not r.own}
    assert len(home) == 200 and visits
    assert not visits & {(there, here) for here, there in visits}


def test_no_vectors(spark):
    with Scratch(spark, "test") as scratch:
        assert range_join(spark.createDataFrame([], "vec_id long, embedding array<float>"), scratch).collect() == []


def test_word_order_counts(spark):
    """Made-up sentences follow one pattern; the same words in any order are less likely."""
    draw = random.Random(1)
    sentence = lambda: " ".join(draw.choice(part) for part in (["the", "a"], ["cat", "dog", "bird"], ["sees", "hears"], ["no", "one"], ["tree", "hill"], ["."]))
    text = lambda: " ".join(sentence() for _ in range(20))
    corpus = spark.createDataFrame([(i, text()) for i in range(1500)], "doc_id long, text string")
    new = [text() for _ in range(20)]
    shuffled = [" ".join(draw.sample(t.split(), len(t.split()))) for t in new]
    asked = spark.createDataFrame([(i, t) for i, t in enumerate(new + shuffled)] + [(98, None), (99, "")], "doc_id long, text string")
    with Scratch(spark, "test") as scratch:
        scores = {r.doc_id: r for r in score_documents(asked, fit_language_model(corpus, scratch)).collect()}
    with Scratch(spark, "test") as scratch:
        none = fit_language_model(corpus.limit(0), scratch)
        assert score_documents(asked, none).count() == 42
    assert all(scores[i].log_likelihood > scores[i + 20].log_likelihood + 10 for i in range(20))
    assert [(scores[i].n_words, scores[i].log_likelihood, scores[i].mean_log_likelihood) for i in (98, 99)] == [(0, 0.0, None)] * 2


def test_misplaced_content_words_cost(spark):
    """Made-up texts alternate 200 common words with rarer ones of a single subject; words of mixed subjects are less likely."""
    draw = random.Random(2)
    text = lambda subject: " ".join(f"c{draw.randrange(200)} s{subject()}w{draw.randrange(50)}" for _ in range(60))
    one = lambda: text(lambda own=draw.randrange(8): own)
    corpus = spark.createDataFrame([(i, one() + " c1" * 20) for i in range(4000)], "doc_id long, text string")
    asked = spark.createDataFrame([(i, one() if i < 30 else text(lambda: draw.randrange(8))) for i in range(60)], "doc_id long, text string")
    with Scratch(spark, "test") as scratch:
        scores = {r.doc_id: r.log_likelihood for r in score_documents(asked, fit_language_model(corpus, scratch)).collect()}
    sound, mixed = (np.mean([scores[i] for i in ids]) for ids in (range(30), range(30, 60)))
    assert sound > mixed + 60  # a factor of e for each rare word


def test_unseen_words_inherit_no_counts(spark):
    """Made-up words: the unseen ones share the first 20 bits of their hash with the frequent word."""
    corpus = spark.createDataFrame([(i, "they often go home " * 20) for i in range(200)], "doc_id long, text string")
    words = ["often", "vozbnv", "hcvcwp", "lsyosk", "qibyrz", "ufiopm"]
    asked = spark.createDataFrame([(i, f"they {w} go home") for i, w in enumerate(words)], "doc_id long, text string")
    with Scratch(spark, "test") as scratch:
        scores = {r.doc_id: r.log_likelihood for r in score_documents(asked, fit_language_model(corpus, scratch)).collect()}
    assert all(scores[0] > scores[i] + 5 for i in range(1, 6))


@pytest.mark.parametrize("n", [0, 1, 255, 257, 20_000, 3_000_001])
def test_every_symbol_is_learnt_once(n):
    runs = sorted(run for turn in shares(n, 2) for run in turn)
    assert [a for a, _ in runs] + [n] == [0] * (n > 0) + [b for _, b in runs] + [n] * (n == 0)


def test_steps_share_their_memory():
    """Later steps need little new memory, and what earlier ones left there changes no result."""
    draw = np.random.default_rng(3)
    counts = 1e6 / np.arange(1, 64**2 + 1)
    network = Network.untrained(Vocabulary(np.zeros(0), np.zeros(0), counts))
    lines = [draw.choice(64**2, n + 2 * SIDE, p=counts / counts.sum()) for n in (RUN, 700, RUN)]
    lines[1][300:310] = network.gap
    network.learn(lines[0])
    tracemalloc.start()
    try:
        for line in lines:
            network.learn(line)
        assert tracemalloc.get_traced_memory()[1] < 2 << 20
    finally:
        tracemalloc.stop()
    for line in lines:
        assert np.array_equal(network.log_probability(line), Network(64, network.weights).log_probability(line))
    fresh = Network(64, network.weights)
    fresh.speed, fresh.touched = network.speed.copy(), network.touched.copy()
    for one in (network, fresh):
        one.learn(lines[1])
    assert np.array_equal(network.weights, fresh.weights) and np.array_equal(network.speed, fresh.speed)
