"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Documents with equal fingerprints are one point. A tree of vantage points cuts
the 64-bit space into shards: points within a radius of the vantage point go
left, others right. By the triangle inequality two points that differ in at
most ``distance`` bits can only be parted if both lie that near to the border,
so a point also visits every shard that its neighbours may live in. Each shard
is searched by a tree of its own, and hands back a star of links for each
group it finds instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.llm.components import components
from tickmart.llm.staging import staged

SHARD_POINTS = 65_536
SAMPLE = 16_384  # points that the top tree is fitted on
PAIRS_AT_ONCE = 1 << 19
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, width: int) -> int:
    """The 64-bit SimHash of the text's ``width``-word shingles."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    count = max(1, len(words) - width + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False)) if len(words) > width else iter([b" ".join(words)])
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), "<u8", count).view("u1").reshape(-1, 8)
    ones = np.zeros(64, "int64")
    for start in range(0, count, HASHES_AT_ONCE):
        ones += np.unpackbits(hashes[start : start + HASHES_AT_ONCE], axis=1, bitorder="little").sum(0, "int64")
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, fingerprint`` (signed long) for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), width) for t in batch.column(1)], "u8").view("i8")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {kind}, fingerprint long")


def bits_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


#: A tree is either a shard's number, or vantage point, radius, and the trees within and beyond it.
Tree = int | tuple[np.uint64, int, "Tree", "Tree"]


def fit_tree(points: np.ndarray, shards: int) -> Tree:
    """A tree with about ``shards`` leaves that hold equal shares of ``points``."""
    number = iter(range(2 * shards))

    def grow(own: np.ndarray, leaves: int) -> Tree:
        if leaves > 1 and len(own) > 1:
            tries = own[:: max(1, len(own) // 16)][:16]
            apart = bits_apart(tries[:, None], own[None])
            best = int(apart.std(1).argmax())
            radius = int(np.median(apart[best]))
            within = apart[best] <= radius
            if not within.all():
                return tries[best], radius, grow(own[within], leaves // 2), grow(own[~within], leaves // 2)
        return next(number)

    return grow(points, shards)


def visits(tree: Tree, points: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Shard, indices of the points it needs, and which of them live there."""

    def walk(node: Tree, own: np.ndarray, home: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        if not len(own):
            return
        if isinstance(node, int):
            yield node, own, home
            return
        vantage, radius, near, far = node
        apart = bits_apart(points[own], vantage).astype(int)
        go = apart - distance <= radius
        yield from walk(near, own[go], home[go] & (apart[go] <= radius))
        go = apart + distance > radius
        yield from walk(far, own[go], home[go] & (apart[go] > radius))

    return walk(tree, np.arange(len(points)), np.ones(len(points), bool))


class Groups:
    """Groups of points, each named by its smallest index."""

    def __init__(self, size: int) -> None:
        self.root = np.arange(size)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            a, b = self.root[a], self.root[b]
            apart = a != b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (up := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = up


def near_groups(points: np.ndarray, home: np.ndarray, distance: int) -> np.ndarray:
    """For each point the index of the smallest one it is linked with in this shard.

    Links of two points that only visit are left to the shards they live in.
    """
    groups = Groups(len(points))
    work = [(np.flatnonzero(home), np.arange(len(points)), 0)]
    while work:
        a, b, depth = work.pop()
        if len(a) * len(b) > PAIRS_AT_ONCE:
            vantage = points[a[(depth * 7919) % len(a)]]
            from_a, from_b = (bits_apart(points[x], vantage).astype(int) for x in (a, b))
            radius = int(np.median(from_a))
            within = from_a <= radius
            if depth < 24 and not within.all():
                work.append((a[within], b[from_b - distance <= radius], depth + 1))
                work.append((a[~within], b[from_b + distance > radius], depth + 1))
                continue
        step = max(1, PAIRS_AT_ONCE // max(1, len(b)))
        for start in range(0, len(a), step):
            own = a[start : start + step]
            i, j = np.nonzero(bits_apart(points[own][:, None], points[b][None]) <= distance)
            groups.join(own[i], b[j])
    return groups.root


def near_links(points: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints ``distance`` or fewer bits apart.

    Two linked points may lack a link of their own, but are always joined by a
    path of true links.
    """
    count = points.count()
    shards = 1 << max(0, (max(1, count) - 1) // SHARD_POINTS).bit_length()
    some = points.where(F.pmod(F.xxhash64("fingerprint"), F.lit(max(1, count // SAMPLE))) == 0).collect() if shards > 1 else []
    shared = points.sparkSession.sparkContext.broadcast(fit_tree(np.array([r[0] for r in some], "i8").view("u8"), shards))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = batch["fingerprint"].to_numpy("i8")
            parts = [(np.full(len(own), shard), prints[own], home, own) for shard, own, home in visits(shared.value, prints.view("u8"), distance)]
            if parts:
                shard, found, home, own = map(np.concatenate, zip(*parts, strict=True))
                lives = np.empty(len(prints), int)
                lives[own[home]] = shard[home]
                need = shard >= lives[own]  # a pair meets where the later of the two lives
                yield pd.DataFrame({"shard": shard[need], "fingerprint": found[need], "home": home[need]})

    def search(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("fingerprint")
        prints = group["fingerprint"].to_numpy("i8")
        root = near_groups(prints.view("u8"), group["home"].to_numpy(), distance)
        linked = root != np.arange(len(root))
        return pd.DataFrame({"a": prints[linked], "b": prints[root[linked]]})

    routed = points.mapInPandas(route, "shard int, fingerprint long, home boolean")
    return routed.groupBy("shard").applyInPandas(search, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 3, distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by ``distance`` or fewer differing bits.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    text counts as empty, and all texts without words have fingerprint zero.
    Groups are closed over chains of links. ``component_id`` is the smallest
    ``doc_id`` of the group (null ids come last). Repeated rows come back
    repeated; an empty table gives no rows.

    Returns ``doc_id, fingerprint, component_id`` with the fingerprint as 16
    hexadecimal digits.
    """
    prints = staged(fingerprints(docs, width))
    points = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    roots = components(near_links(points.select("fingerprint"), distance))
    grouped = points.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = staged(grouped.groupBy("root").agg(F.min("first").alias("component_id")))
    named = staged(grouped.join(smallest, "root").select("fingerprint", "component_id"))
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
