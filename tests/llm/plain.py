"""The operators' results stated plainly: every pair, every window, every pattern, one text at a time."""

from __future__ import annotations

import hashlib
import re

import numpy as np

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text: str | None, size: int = 5) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if len(words) < size:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i : i + size]) for i in range(len(words) - size + 1))


def components(links: list[tuple[int, int]], n: int) -> list[int]:
    """The smallest node that each of n nodes reaches."""
    root = list(range(n))
    for _ in range(n):
        before = root.copy()
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    return root


def near_copies(rows: list[tuple[int | None, str | None]], percent: int = 85) -> list[tuple]:
    """(id, n_shingles, component_id, kept) of every row, all pairs compared."""
    sets = [shingles(text) for _, text in rows]
    at: dict = {}
    for i, own in enumerate(sets):
        for s in own:
            at.setdefault(s, []).append(i)
    linked = []
    for i, own in enumerate(sets):
        if rows[i][0] is None:
            continue
        for j in {j for s in own for j in at[s] if j > i and rows[j][0] is not None}:
            both = len(own & sets[j])
            if 100 * both >= percent * (len(own) + len(sets[j]) - both):
                linked.append((i, j))
    root = components(linked, len(rows))
    least: dict[int, int] = {}
    for (name, _), r in zip(rows, root):
        if name is not None:
            least[r] = min(least.get(r, name), name)
    return [(name, len(own), None if name is None else least[r], name is None or name == least[r]) for (name, _), own, r in zip(rows, sets, root)]


def benchmark_overlap(rows, items, window: int = 10) -> list[tuple]:
    """(id, n_words, n_hit, items) of every row."""
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    windows: dict[tuple, set] = {}
    for item, text in items:
        own = words(text)
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            windows.setdefault(tuple(own[i : i + size]), set()).add(item)
    sizes, out = sorted({len(w) for w in windows}), []
    for name, text in rows:
        own, found = words(text), set()
        hit = [False] * len(own)
        for size in sizes:
            for i in range(len(own) - size + 1):
                if (held := windows.get(tuple(own[i : i + size]))) is not None:
                    hit[i : i + size] = [True] * size
                    found |= held
        out.append((name, len(own), sum(hit), sorted(str(i) for i in found if i is not None)))
    return out


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def personal_data(text: str | None) -> list[tuple[str, int, int]]:
    """What the four patterns find, by kind and start."""
    text, found = text or "", []
    digits = lambda s: re.sub(r"[^0-9]", "", s)

    def luhn(number: str) -> bool:
        total = 0
        for i, d in enumerate(reversed(number)):
            d = int(d) * (1 + i % 2)
            total += d - 9 * (d > 9)
        return total % 10 == 0

    found += [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m.group().split("."))]
    found += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(digits(m.group())) <= 19 and luhn(digits(m.group()))]
    found += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m.group())) <= 15]
    return found


def embedding_links(rows, cosine: float = 0.9) -> list[tuple]:
    """(id, n_links, component_id, kept) of every row, all pairs compared."""
    sound = [i for i, (name, v) in enumerate(rows) if name is not None and v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)]
    linked = []
    for length in {len(rows[i][1]) for i in sound}:
        same = [i for i in sound if len(rows[i][1]) == length]
        x = np.array([rows[i][1] for i in same], float)
        x /= np.abs(x).max(1, keepdims=True)
        x /= np.sqrt((x**2).sum(1, keepdims=True))
        linked += [(same[a], same[b]) for a, b in np.argwhere(np.triu(x @ x.T >= cosine, 1)).tolist()]
    root, counts = components(linked, len(rows)), np.bincount(np.array(linked, int).reshape(-1), minlength=len(rows))
    least: dict[int, int] = {}
    for (name, _), r in zip(rows, root):
        if name is not None:
            least[r] = min(least.get(r, name), name)
    return [(name, int(n), None if name is None else least[r], name is None or name == least[r]) for (name, _), n, r in zip(rows, counts, root)]


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def merkle_tree(leaves: list[str], width: int = 3) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and of each leaf what lies left and right of it and of its ancestors."""
    paths: list[list[tuple[str, str]]] = [[] for _ in leaves]
    nodes = [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for k in range(0, len(nodes), width):
            run = nodes[k : k + width]
            for m, (_, below) in enumerate(run):
                for i in below:
                    paths[i].append(("".join(d for d, _ in run[:m]), "".join(d for d, _ in run[m + 1 :])))
            above.append((digest(*[d for d, _ in run]), [i for _, below in run for i in below]))
        nodes = above
    return nodes[0][0], paths


def whitening(vectors: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows' covariance: its largest eigenvalues and their eigenvectors, a column each."""
    distinct = np.unique(vectors, axis=0)
    centred = distinct - distinct.mean(0)
    values, components = np.linalg.eigh(centred.T @ centred / len(distinct))
    order = np.argsort(-values)[:most]
    return values[order], components[:, order]
