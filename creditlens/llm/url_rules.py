"""Allow and block rules for URLs in a trie over reversed host labels and path segments.

A rule names a host, which stands for all of its subdomains too, and the
beginning of a path. The trie leads from the last host label to the first, then
through whole path segments; what a rule's path has after its last slash may
end within a segment. The longest rule that fits decides. The trie goes to the
executors in one broadcast, so the number of rules has a bound.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_RULES = 1_000_000


class RuleTrie:
    """Nodes are dictionaries: text keys lead on, ``ENDS`` holds the rules that end there by their last, partial segment."""

    PATH, ENDS = 0, 1

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        """``rules``: (verdict, host, path). A rule given twice is blocked if either entry blocks it."""
        self.root: dict = {}
        for count, (verdict, host, path) in enumerate(rules, 1):
            if verdict not in ("allow", "block") or not path.startswith("/"):
                raise ValueError(f"no rule: {verdict} {host}{path}")
            if count > MOST_RULES:
                raise ValueError(f"more than {MOST_RULES} rules")
            node = self.root
            for label in reversed(host.split(".")):
                node = node.setdefault(label, {})
            node = node.setdefault(self.PATH, {})
            *segments, rest = path.split("/")[1:]
            for segment in segments:
                node = node.setdefault(segment, {})
            ends = node.setdefault(self.ENDS, {})
            if ends.get(rest, ("", "allow"))[1] == "allow":
                ends[rest] = (host + path, verdict)

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest fitting rule and its verdict; among equally long ones that of the longest host."""
        if not path.startswith("/"):
            return None
        best, node = None, self.root
        segments = path.split("/")[1:]
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            at = node.get(self.PATH)
            for segment in segments:
                if at is None:
                    break
                for rest, rule in at.get(self.ENDS, {}).items():
                    if segment.startswith(rest) and (best is None or len(rule[0]) >= len(best[0])):
                        best = rule
                at = at.get(segment)
        return best


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], url: Column | str = "url", default: str = "allow") -> DataFrame:
    """All columns of ``pages`` and ``judged``: host, path, rule and verdict of each URL.

    The host lies between the first ``://`` and the next ``/``, ``?`` or ``#``
    and has A-Z lower-cased; the path ends before ``?`` or ``#``. A null URL or
    one without ``://`` has an empty host and path. No rule fits a URL without
    a path; such URLs, and all others that no rule fits, get the default verdict.
    """
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judge(urls: pd.Series) -> pd.DataFrame:
        rows = []
        for text in urls:
            rest = (text or "").partition("://")[2].partition("#")[0].partition("?")[0]
            host, slash, path = rest.partition("/")
            host, path = host.translate(lower), slash + path
            rows.append((host, path, *(trie.value.find(host, path) or (None, default))))
        return pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"])

    return pages.withColumn("judged", judge(url))
