"""Personal data in texts: strict patterns, and a skip-chain random field that keeps labels consistent.

Patterns find e-mail addresses, IP addresses, card and phone numbers; these
spans always stay. Other number groups and address-like words become nodes of a
conditional random field together with them. Neighbours in the text share a
potential. All mentions of a document with the same or similar content, such as
a phone number that appears again without its country code, share one more node
if a pattern finds one of them, and that node has the pattern's label. Message passing
over all documents of a batch carries the labels along these links; a mention
that becomes certain enough is added.

The field's weights are fitted by pseudo-likelihood on a bounded sample, with
the patterns' labels as the truth and each mention's neighbours as given. What
no pattern finds although one finds the same content elsewhere is not learnt from.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents that the field's weights are fitted on, at most.
SAMPLE = 4_000

KINDS = ["email", "ip", "card", "phone"]

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9][0-9.]{6,}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MENTION = re.compile(r"[0-9](?:[\x20().-]{0,3}[0-9])+|[^\s@<>,;]{1,64}@[^\s@<>,;]{1,255}")
_ANY = re.compile(r"[0-9@]")
_DIGITS = re.compile(r"[0-9]+")


def _luhn(digits: str) -> bool:
    turned = [int(d) for d in reversed(digits)]
    return (sum(turned[::2]) + sum(sum(divmod(2 * d, 10)) for d in turned[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of what the strict patterns find, leftmost first within a kind."""
    found, free = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append((0, start, m.end()))
            free = m.end()
    for m in (ip for dotted in _DOTTED.finditer(text) for ip in _IP.finditer(text, *dotted.span())):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.group().split(".")):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() <= 37:
            digits = "".join(_DIGITS.findall(m.group()))
            if 16 <= len(digits) <= 19 and _luhn(digits):
                found.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= sum(map(len, _DIGITS.findall(m.group()))) <= 15:
            found.append((3, *m.span()))
    return found


def _traits(text: str) -> list[int]:
    digits = sum(map(len, _DIGITS.findall(text)))
    return [1, "@" in text, digits >= 16, 8 <= digits < 16, digits < 8, text.count(".") == 3, " " in text or "-" in text]


def _mentions(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int, str]]:
    """(label, start, end, content) in text order; label 0 is none, 1 to 4 a pattern's kind."""
    nodes = [(kind + 1, start, end) for kind, start, end in base]
    taken = sorted((start, end) for _, start, end in nodes)
    at = 0
    for m in _MENTION.finditer(text):
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if at == len(taken) or taken[at][0] >= m.end():
            if "@" in m.group() or sum(map(len, _DIGITS.findall(m.group()))) >= 7:
                nodes.append((0, *m.span()))
    return [(label, s, e, text[s:e].lower() if "@" in text[s:e] else "".join(_DIGITS.findall(text[s:e]))) for label, s, e in sorted(nodes, key=lambda n: (n[1], n[2]))]


def _alike(nodes: list[tuple[int, int, int, str]]) -> list[list[int]]:
    """Mentions of the same or similar content, where there are several."""
    groups: dict[str, list[int]] = {}
    for i, (_, _, _, content) in enumerate(nodes):
        groups.setdefault(content.partition("@")[0] + "@" if "@" in content else content[-9:], []).append(i)
    return [group for group in groups.values() if len(group) > 1]


class SkipChainField:
    """Weights of traits (a row each) and of label pairs, of neighbours and of a mention and its content."""

    def __init__(self, traits: np.ndarray, chain: np.ndarray, skip: np.ndarray):
        self.traits, self.pairs = traits, np.stack([chain, skip])

    def marginals(self, traits: np.ndarray, labels: np.ndarray, links: np.ndarray, kinds: np.ndarray, most: int = 1000) -> np.ndarray:
        """Label probabilities of all nodes. Labels above 0 are evidence; messages run both ways on every link until they settle."""
        own = traits @ self.traits
        own[labels > 0] = -50.0
        own[labels > 0, labels[labels > 0]] = 0.0
        source, target = np.concatenate([links, links[:, ::-1]]).T
        potential = np.concatenate([self.pairs[kinds], self.pairs[kinds].transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(links))
        messages = np.zeros((len(source), 5))
        for _ in range(most if len(source) else 0):  # a field may swing for ever
            belief = own.copy()
            np.add.at(belief, target, messages)
            new = (belief[source] - messages[back])[:, :, None] + potential
            top = new.max(1, keepdims=True)
            new = np.log(np.exp(new - top).sum(1)) + top[:, 0]
            change = 0.5 * (new - new.max(1, keepdims=True) - messages)
            messages = messages + change
            if np.abs(change).max() < 1e-4:
                break
        np.add.at(own, target, messages)
        own = np.exp(own - own.max(1, keepdims=True))
        return own / own.sum(1, keepdims=True)


def _examples(text: str) -> list[tuple[int, ...]]:
    """Of every mention whose label is known: label, traits, and how many neighbours and contents have each label."""
    nodes = _mentions(text, pattern_spans(text))
    around = np.zeros((len(nodes), 2, 5), int)
    for i in range(len(nodes) - 1):
        around[i, 0, nodes[i + 1][0]] += 1
        around[i + 1, 0, nodes[i][0]] += 1
    unknown = set()
    for group in _alike(nodes):
        found = Counter(nodes[i][0] for i in group)
        for i in group:
            others = found - Counter([nodes[i][0]])
            around[i, 1, max(others, key=lambda label: (label > 0, others[label], label))] = 1
        if len(found) > 1:
            unknown.update(i for i in group if not nodes[i][0])
    return [(node[0], *map(int, _traits(text[node[1] : node[2]])), *near.ravel().tolist()) for i, (node, near) in enumerate(zip(nodes, around)) if i not in unknown]


def fit_field(texts: list[str], steps: int = 300) -> SkipChainField:
    """The field of the given texts' mentions."""
    return fit_examples(Counter(example for text in texts for example in _examples(text)), steps)


def fit_examples(examples: dict[tuple[int, ...], int], steps: int = 300) -> SkipChainField:
    """Pseudo-likelihood: every mention's label given its traits and its neighbours' labels; equal examples count together."""
    rows, labels, weight = [e[1:] for e in examples], [e[0] for e in examples], np.array([*examples.values()], float)
    n_traits = len(_traits(""))
    x, y = np.array(rows, float).reshape(-1, n_traits + 10), np.eye(5)[np.array(labels, int)]
    w, speed = np.zeros((n_traits + 10, 5)), np.zeros((n_traits + 10, 5))
    # made-up counts say that a content has one label, even one that a mention has only once in hundreds, should the sample hold no repeats
    w[n_traits + 5 :] = 9 * np.eye(5)
    prior = w.copy()
    for _ in range(steps if len(x) else 0):
        p = np.exp(x @ w - (x @ w).max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        speed = 0.9 * speed + x.T @ (weight[:, None] * (y - p)) / weight.sum() - 0.003 * (w - prior)
        w += 0.3 * speed
    chain, skip = w[n_traits : n_traits + 5], w[n_traits + 5 :]
    return SkipChainField(w[:n_traits], (chain + chain.T) / 2, (skip + skip.T) / 2)


def find_spans(texts: list[str | None], field: SkipChainField, certain: float = 0.9) -> list[list[tuple[int, int, int, bool]]]:
    """Per text (kind, start, end, by pattern), by kind and start."""
    out, traits, labels, links, kinds, places = [], [], [], [], [], []
    for i, text in enumerate(texts):
        base = pattern_spans(text) if text and _ANY.search(text) else []
        out.append([(*span, True) for span in base])
        if base:  # without a pattern's span there is no label to carry on
            nodes = _mentions(text, base)
            if len(nodes) > len(base):
                first, groups = len(labels), _alike(nodes)
                links += [(first + n, first + n + 1) for n in range(len(nodes) - 1)]
                kinds += [0] * (len(nodes) - 1)
                traits += [_traits(text[s:e]) for _, s, e, _ in nodes]
                labels += [n[0] for n in nodes]
                places += [(i, s, e) for _, s, e, _ in nodes]
                for group in groups:
                    found = Counter(nodes[n][0] for n in group if nodes[n][0])
                    if not found:  # saying a number twice does not make it personal
                        continue
                    links += [(first + n, len(labels)) for n in group]
                    kinds += [1] * len(group)
                    traits.append([0] * len(traits[0]))
                    labels.append(max(found, key=lambda label: (found[label], label)))
                    places.append(None)
    if labels:
        labels = np.array(labels)
        p = field.marginals(np.array(traits, float), labels, np.array(links, np.int64).reshape(-1, 2), np.array(kinds, np.int64))
        for n in np.flatnonzero((labels == 0) & (p[:, 1:].max(1) >= certain)).tolist():
            i, start, end = places[n]
            out[i].append((int(p[n, 1:].argmax()), start, end, False))
    return [sorted(spans) for spans in out]


def fit_personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", most: int = SAMPLE) -> SkipChainField:
    """Weights from the whole texts of at most ``most`` documents with a digit or an @, in the order of their ids' hash.

    The tasks turn each mention into a row of small numbers; the driver gets the
    different rows and how often each occurs.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where(F.col("text").rlike("[0-9@]"))
    chosen = texts.select(F.xxhash64("id").alias("mark"), "id").orderBy("mark", "id").limit(most).select("id").distinct()

    def examples(batches):
        for batch in batches:
            found = Counter(example for text in batch.column(0).to_pylist() for example in _examples(text))
            yield pa.RecordBatch.from_pydict({"example": [*map(list, found)], "n": [*found.values()]}, pa.schema([("example", pa.list_(pa.int64())), ("n", pa.int64())]))

    rows = texts.join(F.broadcast(chosen), "id").select("text").mapInArrow(examples, "example array<long>, n long")
    counted = rows.groupBy("example").agg(F.sum("n").alias("n")).orderBy("example").collect()
    return fit_examples({tuple(r.example): r.n for r in counted})


SPANS = "array<struct<kind:string,start:long,end:long,by_pattern:boolean>>"


def personal_spans(field: SkipChainField, text: Column | str) -> Column:
    """Spans of personal data in code points, end exclusive. A null or empty text has none."""

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())])
        found = []
        for low in range(0, len(texts), 512):
            found += find_spans(texts.slice(low, 512).to_pylist(), field)
        return pa.array([[(KINDS[k], s, e, b) for k, s, e, b in spans] for spans in found], pa.list_(kind))

    return find(text)


def masked_text(field: SkipChainField, text: Column | str) -> Column:
    """The text with every span replaced by its kind in angle brackets; spans that overlap become one, named for the first."""

    def mask(text: str | None, found: list[tuple[int, int, int, bool]]) -> str | None:
        out, at = [], 0
        for kind, start, end, _ in sorted(found, key=lambda s: (s[1], -s[2])):
            if start >= at:
                out += [text[at:start], f"<{KINDS[kind]}>"]
            at = max(at, end)
        return "".join([*out, text[at:]]) if out else text

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        out = []
        for low in range(0, len(texts), 512):
            some = texts.slice(low, 512).to_pylist()
            out += map(mask, some, find_spans(some, field))
        return pa.array(out, pa.string())

    return masked(text)
