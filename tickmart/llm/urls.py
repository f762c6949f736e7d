"""URL filter with allow and block entries of hosts and paths.

The entries form a trie: host labels from the last to the first, then path
segments. It is sent to the tasks whole, so its size is bounded.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_RULES = 1_000_000
_UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_PARTS = re.compile(r"://([^/?#]*)([^?#]*)")


def split_url(url: str | None) -> tuple[str, str]:
    """Host and path of a URL; both empty without ``://``."""
    parts = _PARTS.search(url or "")
    return (parts[1].translate(_UPPER), parts[2]) if parts else ("", "")


@dataclass
class Node:
    """Where some labels and segments lead.

    ``ends`` maps the unfinished last segment of each rule that ends here
    (often empty) to the rule and its verdict.
    """

    labels: dict[str, Node] = field(default_factory=dict)
    segments: dict[str, Node] = field(default_factory=dict)
    ends: dict[str, tuple[str, str]] = field(default_factory=dict)

    def add(self, rule: str, verdict: str) -> None:
        host, slash, path = rule.partition("/")
        node = self
        for label in reversed(host.translate(_UPPER).split(".")):
            node = node.labels.setdefault(label, Node())
        *segments, end = (slash + path).split("/")
        for segment in segments:
            node = node.segments.setdefault(segment, Node())
        if end not in node.ends or verdict == "block":
            node.ends[end] = (rule, verdict)

    def find(self, host: str, path: str) -> tuple[str | None, str | None]:
        """Rule and verdict of the longest match: most labels, then the longest path."""
        found: tuple[str | None, str | None] = (None, None)
        node: Node | None = self
        for label in reversed(host.split(".")):
            node = node.labels.get(label)
            if node is None:
                break
            found = node._below(path) or found
        return found

    def _below(self, path: str) -> tuple[str, str] | None:
        found, node, rest = None, self, path
        while node:
            fitting = [end for end in node.ends if rest.startswith(end)]
            found = node.ends[max(fitting, key=len)] if fitting else found
            segment, slash, rest = rest.partition("/")
            node = node.segments.get(segment) if slash else None
        return found


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]], default: str = "allow") -> DataFrame:
    """Judge every page's URL by the longest entry that fits it.

    ``rules`` are pairs of ``allow`` or ``block`` and a host with an optional
    path, such as ``("block", "example.com/ads/")``. An entry fits its host and
    all subdomains if the URL's path starts with the entry's. The entry with
    more host labels wins, then the one with the longer path; the same entry
    given twice blocks. A URL that no entry fits gets ``default``. Null URLs
    and those without ``://`` have an empty host and path. Repeated rows come
    back repeated; an empty table gives no rows.

    Returns ``page_id, host, path, rule, verdict``.
    """
    if len(rules) > MOST_RULES:
        raise ValueError(f"more than {MOST_RULES} rules")
    trie = Node()
    for verdict, rule in rules:
        if verdict not in ("allow", "block"):
            raise ValueError(f"neither allow nor block: {verdict}")
        trie.add(rule, verdict)
    shared = pages.sparkSession.sparkContext.broadcast(trie)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [split_url(url) for url in batch.column(1).to_pylist()]
            found = [(host, path, *shared.value.find(host, path)) for host, path in parts]
            host, path, rule, verdict = (pa.array(c, pa.string()) for c in (zip(*found, strict=True) if found else [[]] * 4))
            yield pa.record_batch([batch.column(0), host, path, rule, verdict.fill_null(default)], ["page_id", "host", "path", "rule", "verdict"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", F.col("url").cast("string")).mapInArrow(run, f"page_id {kind}, host string, path string, rule string, verdict string")
