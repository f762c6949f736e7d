"""Draws the documents that look most like a target, by importance weights.

A document's features are its runs of consecutive words, hashed to buckets by
CRC-32. A bucket's gain tells how much more frequent it is in the target than in
the documents. Gumbel noise on the summed gains makes the highest scores a
weighted sample without replacement.

The CRCs of many features are formed together: features of equal length are the
rows of one matrix of bytes, and all their CRCs advance column by column.
"""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.llm.ordering import numbered

DOCS_AT_ONCE = 512
PIECE_BYTES = 1 << 20
# Distinct features that a task remembers before it starts anew.
MOST_KNOWN = 1 << 20

# ASCII letters and digits and all other characters make words; A-Z count as a-z.
_FOLDED = bytes(c if c >= 0x80 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def _crc_steps() -> np.ndarray:
    """The CRC-32 of every single byte, without the inversions at both ends."""
    steps = np.arange(256, dtype="u4")
    for _ in range(8):
        steps = np.where(steps & 1, steps >> 1 ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


_STEPS = _crc_steps()


def crcs(features: list[bytes]) -> np.ndarray:
    """The CRC-32 of every feature."""
    found = np.empty(len(features), "u4")
    lengths = np.fromiter(map(len, features), "i8", len(features))
    order = np.argsort(lengths, kind="stable")
    cuts = np.flatnonzero(np.diff(lengths[order])) + 1
    for places in np.split(order, cuts) if len(order) else []:
        length = int(lengths[places[0]])
        if length > 256 * len(places):  # a few endless words: too few rows for a matrix to pay
            found[places] = [zlib.crc32(features[i]) for i in places]
            continue
        rows = np.frombuffer(b"".join([features[i] for i in places]), "u1").reshape(len(places), length)
        crc = np.full(len(places), 0xFFFFFFFF, "u4")
        for column in np.ascontiguousarray(rows.T):
            crc = crc >> 8 ^ _STEPS[(crc ^ column) & 255]
        found[places] = ~crc
    return found


def pieces(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text, about a megabyte at a time."""
    folded = (text or "").encode().translate(_FOLDED)
    start = 0
    while start < len(folded):
        end = folded.find(b" ", start + PIECE_BYTES)
        end = len(folded) if end < 0 else end
        yield folded[start:end].split()
        start = end


class Buckets:
    """The buckets of features, each distinct feature hashed once."""

    def __init__(self, longest: int, buckets: int) -> None:
        self.longest, self.buckets = longest, buckets
        self._forget()

    def _forget(self) -> None:
        self.known: defaultdict[bytes, int] = defaultdict()
        self.known.default_factory = self.known.__len__
        self.found = np.empty(0, "i8")

    def of(self, features: list[bytes]) -> np.ndarray:
        if len(self.known) > MOST_KNOWN:
            self._forget()
        places = np.fromiter(map(self.known.__getitem__, features), "i8", len(features))
        if len(self.known) > len(self.found):
            fresh = list(islice(self.known, len(self.found), None))
            self.found = np.concatenate([self.found, crcs(fresh) % self.buckets])
        return self.found[places]

    def read(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For some texts at a time: the buckets of all features, each one's text, and the word counts."""
        features: list[bytes] = []
        owners, ends = [0], [0]
        words = np.zeros(len(texts), "i8")
        for row, text in enumerate(texts):
            before: list[bytes] = []
            for piece in pieces(text):
                words[row] += len(piece)
                features += piece
                for length in range(2, self.longest + 1):
                    run = before[len(before) - min(len(before), length - 1) :] + piece
                    features += map(b" ".join, zip(*(run[i:] for i in range(length)), strict=False))
                before = (before + piece)[-self.longest :]
                owners.append(row)
                ends.append(len(features))
                if len(features) > PIECE_BYTES:
                    yield self.of(features), np.repeat(owners, np.diff(ends, prepend=0)), words * 0
                    features, owners, ends = [], [row], [0]
        yield self.of(features), np.repeat(owners, np.diff(ends, prepend=0)), words


def bucket_counts(docs: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, read = np.zeros(buckets, "i8"), Buckets(longest, buckets)
        for batch in batches:
            for start in range(0, batch.num_rows, DOCS_AT_ONCE):
                for found, _, _ in read.read(batch.column(0).slice(start, DOCS_AT_ONCE).to_pylist()):
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    # One row for each bucket comes back, however many texts there are.
    rows = docs.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(buckets, "i8")
    counts[rows["bucket"].astype(int)] = rows["n"].astype("i8")
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares, rounded down."""
    size = float(len(source))
    total, wanted = source.sum() + size, target.sum() + size
    return np.array([math.floor(1000 * math.log((t + 1) * total / ((s + 1) * wanted))) for s, t in zip(source.astype(float), target.astype(float), strict=True)], "i8")


def resample(
    docs: DataFrame, target: DataFrame, percent: int, seed: int, longest: int = 1, buckets: int = 10_000, least_words: int = 20
) -> DataFrame:
    """Weigh every document by its likeness to ``target`` and draw ``percent`` of those with ``least_words``.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; other
    columns are ignored. Words hold ASCII letters and digits and all characters
    beyond ASCII; A-Z are lower-cased. Features are runs of one to ``longest``
    words. Equal scores go to the smaller ``doc_id`` (null first). ``seed`` and
    ``doc_id`` fix the noise, so a second run draws the same documents.

    Returns ``doc_id, n_features, weight, score, rank``: ranks count from 1
    among the drawn and are null for the rest. A null text has no features and
    weight 0. Repeated rows come back repeated and share a score; an empty table
    gives no rows, and an empty target only weighs buckets against each other.
    """
    gain = docs.sparkSession.sparkContext.broadcast(gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = Buckets(longest, buckets)
        for batch in batches:
            for start in range(0, batch.num_rows, DOCS_AT_ONCE):
                some = batch.slice(start, DOCS_AT_ONCE)
                features, weight, words = np.zeros((3, some.num_rows), "i8")
                for found, owner, counted in read.read(some.column(1).to_pylist()):
                    features += np.bincount(owner, minlength=some.num_rows)
                    np.add.at(weight, owner, gain.value[found])
                    words += counted
                yield pa.record_batch([some.column(0), *map(pa.array, (features, weight, words))], ["doc_id", "n_features", "weight", "words"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    weighed = docs.select("doc_id", F.col("text").cast("string")).mapInArrow(weigh, f"doc_id {kind}, n_features long, weight long, words long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(share))))
    short = F.col("words") < least_words
    placed = numbered(scored, [short, F.col("score").desc(), F.col("doc_id"), F.col("n_features")])
    drawn = placed.where(~short).count() * percent // 100
    rank = F.when(F.col("position") < drawn, F.col("position") + 1)
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
