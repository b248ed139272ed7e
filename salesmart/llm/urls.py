"""Allow and block lists for URLs, matched in a trie.

A rule names a host, with all its subdomains, and a path prefix. The trie has
the host labels from the top-level domain downwards and then the segments of
the path, so one walk finds the longest rule, which decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A million rules take a few hundred MB as a trie, the most that each executor should hold.
MAX_RULES = 1_000_000


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str
    path: str = "/"


class Node:
    """``labels`` and ``segments`` lead on to longer hosts and paths;
    ``rules`` has the rules that end here, by the beginning they ask of the
    next path segment."""

    __slots__ = ("labels", "segments", "rules")

    def __init__(self) -> None:
        self.labels: dict[str, Node] = {}
        self.segments: dict[str, Node] = {}
        self.rules: dict[str, tuple[str, str]] = {}


def build_trie(rules: Iterable[Rule]) -> Node:
    """The same host and path twice: block wins over allow."""
    root = Node()
    for verdict, host, path in rules:
        node = root
        for label in reversed(host.lower().split(".")):
            node = node.labels.setdefault(label, Node())
        *whole, begun = path.split("/")
        for segment in whole:
            node = node.segments.setdefault(segment, Node())
        if node.rules.get(begun, ("allow",))[0] == "allow":
            node.rules[begun] = (verdict, host.lower() + path)
    return root


def longest_match(root: Node, host: str, path: str) -> tuple[str, str] | None:
    """Verdict and text of the rule with the longest host, and among those the
    longest path."""
    hosts, node = [], root
    for label in reversed(host.split(".")):
        node = node.labels.get(label)
        if node is None:
            break
        hosts.append(node)
    for node in reversed(hosts):
        found = None
        for segment in path.split("/"):
            fits = [begun for begun in node.rules if segment.startswith(begun)]
            if fits:
                found = node.rules[max(fits, key=len)]
            node = node.segments.get(segment)
            if node is None:
                break
        if found:
            return found
    return None


def _ascii_lower(c: Column) -> Column:
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (lower case) and path of a URL; both are empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(_ascii_lower(host), F.lit("")), F.coalesce(path, F.lit(""))


def filter_urls(pages: DataFrame, rules: Iterable[Rule], default: str = "allow") -> DataFrame:
    """``pages`` (any columns, ``url`` among them) with ``host``, ``path``,
    ``rule`` and ``verdict``; a page without a matching rule has a null rule
    and the verdict ``default``.

    A null, empty or malformed URL has an empty host and path. Existing
    columns of these four names are replaced. More than ``MAX_RULES`` rules
    raise an error, as every executor holds the whole trie.
    """
    rules = list(rules)
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; a trie is sent to executors for up to {MAX_RULES}")
    trie = pages.sparkSession.sparkContext.broadcast([tuple(r) for r in rules])

    @F.pandas_udf("rule string, verdict string")
    def match(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        root = build_trie(trie.value)
        for hosts, paths in batches:
            found = [longest_match(root, h, p) or (default, None) for h, p in zip(hosts, paths, strict=True)]
            yield pd.DataFrame({"rule": [r for _, r in found], "verdict": [v for v, _ in found]})

    host, path = url_parts(F.col("url"))
    found = match("host", "path")
    return pages.withColumns({"host": host, "path": path}).withColumns({"rule": found["rule"], "verdict": found["verdict"]})
