"""Best-fit packing of tokenized documents into fixed-length sequences.

Tokenizing runs in tasks and yields one row per piece. How pieces combine
depends on their lengths alone, so the packing problem is solved once on the
count of pieces of each length (at most ``limit`` numbers, however many
documents there are). The solution says which range of sequences takes which
pieces of a length; each piece finds its place from its rank in its length.

Before best-fit, Martello and Toth's dominance rule fixes small sets for good:
a set that holds a given piece, and into which every other feasible set with
that piece could be exchanged without using more sequences, is used as it is.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmart.llm.staging import staged

END = b"\0\0\0\0"  # id 0 closes each document
CACHED_WORDS = 600_000
ROWS_AT_ONCE = 2048

# Letters with plain punctuation behind them: the tokenizer lower-cases the
# letters and cuts between the two parts, so both parts can be looked up alone.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


class WordIds:
    """Token ids of words by a tokenizer that never joins across white space.

    Ids are kept as little-endian unsigned 32-bit bytes. Both stores are
    emptied when they reach ``CACHED_WORDS``, which only costs time.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {"": b""}

    def __call__(self, words: list[str]) -> list[bytes]:
        known = self.words
        missing = {w: _split(w) for w in words if w not in known}
        new = list({p for parts in missing.values() for p in parts if p not in self.parts})
        for start in range(0, len(new), 10_000):
            some = new[start : start + 10_000]
            encoded = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            self.parts.update((p, array("I", e.ids).tobytes()) for p, e in zip(some, encoded, strict=True))
        known.update((w, b"".join([self.parts[p] for p in parts])) for w, parts in missing.items())
        found = [known[w] for w in words]
        if len(known) > CACHED_WORDS:
            known.clear()
        if len(self.parts) > CACHED_WORDS:
            self.parts = {"": b""}
        return found


def _split(word: str) -> tuple[str, ...]:
    plain = _PLAIN.fullmatch(word)
    return (plain[1].lower(), plain[2]) if plain else (word,)


_LOADED: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """The tokenizer of this worker process, loaded once."""
    if path not in _LOADED:
        _LOADED[path] = WordIds(path)
    return _LOADED[path]


def document_ids(texts: pa.Array, path: str) -> Iterator[bytes]:
    """Each text's ids with the closing id, as little-endian 32-bit bytes."""
    words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = words.flatten().dictionary_encode()
    ids = word_ids(path)(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
    size = np.fromiter(map(len, ids), "i8", len(ids)) // 4
    start = np.cumsum(size) - size
    known = np.frombuffer(b"".join(ids), "<u4")
    places = coded.indices.to_numpy()
    each = size[places]  # ids of each word in turn
    ends = np.cumsum(each)
    every = known[np.repeat(start[places] - (ends - each), each) + np.arange(ends[-1] if len(ends) else 0)].tobytes()
    last = np.append(0, ends)[np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))] * 4
    for begin, end in zip([0, *last.tolist()], last.tolist(), strict=False):
        yield every[begin:end] + END


PIECES = "doc_id {id}, piece int, start long, length int, ids_crc32 long, task int, place long"


def pieces(docs: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """One row per piece of at most ``limit`` tokens.

    ``task`` and ``place`` number the pieces of each length within the task
    that cut them.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        placed = [0] * (limit + 1)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                some = batch.slice(first, ROWS_AT_ONCE)
                rows: list[tuple] = []
                for doc, data in enumerate(document_ids(some.column(1), tokenizer)):
                    for piece, start in enumerate(range(0, len(data), 4 * limit)):
                        ids = data[start : start + 4 * limit]
                        length = len(ids) // 4
                        rows.append((doc, piece, start // 4, length, zlib.crc32(ids), task, placed[length]))
                        placed[length] += 1
                doc, *columns = map(list, zip(*rows, strict=True))
                kinds = (pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [some.column(0).take(pa.array(doc)), *map(pa.array, columns, kinds)],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "task", "place"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(cut, PIECES.format(id=kind))


class Slots(NamedTuple):
    """Places for ``count`` pieces of one length.

    The sequences from ``first`` to ``first + sequences - 1`` take one piece
    each in turn, from offset ``base`` on, until the pieces are used up.
    """

    count: int
    first: int
    sequences: int
    base: int


def plan(counts: dict[int, int], limit: int) -> dict[int, list[Slots]]:
    """Where the pieces of each length go, given how many there are."""
    left = {length: n for length, n in counts.items() if n}
    slots: dict[int, list[Slots]] = {length: [] for length in left}
    used = 0
    for members, times in fixed_sets(left, limit):
        base = 0
        for length in members:
            slots[length].append(Slots(times, used, times, base))
            base += length
        used += times
    best_fit(left, limit, used, slots)
    return slots


def fixed_sets(left: dict[int, int], limit: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Take sets that dominate all others with their longest piece out of ``left``.

    Each comes with the number of times that it is used.
    """
    for seed in sorted(left, reverse=True):
        while left.get(seed):
            left[seed] -= 1
            mate = _dominating_mate(sorted(x for x, n in left.items() if n), left, limit - seed)
            left[seed] += 1
            if mate is None:
                break
            times = left[seed] if not mate else left[seed] // 2 if mate == seed else min(left[seed], left[mate])
            left[seed] -= times
            if mate:
                left[mate] -= times
            yield (seed, mate) if mate else (seed,), times


def _dominating_mate(lengths: list[int], left: dict[int, int], room: int) -> int | None:
    """The piece that fills ``room`` best of all sets of pieces; 0 if none fits.

    None if no single piece is proven to be as good as any set.
    """
    fitting = lengths[: bisect_right(lengths, room)]
    if not fitting:
        return 0
    largest = fitting[-1]
    if largest == room:
        return largest
    smallest = [x for x in fitting[:3] for _ in range(min(left[x], 3))][:3]
    if sum(smallest[:2]) > room or len(smallest) < 2:
        return largest
    if sum(smallest) <= room and len(smallest) == 3:
        return None
    best, low, high = 0, 0, len(fitting) - 1
    while low <= high:
        both = fitting[low] + fitting[high]
        if both > room or (low == high and left[fitting[low]] < 2):
            high -= 1
        else:
            best = max(best, both)
            low += 1
    return largest if largest >= best else None


def best_fit(left: dict[int, int], limit: int, used: int, slots: dict[int, list[Slots]]) -> int:
    """Best-fit decreasing: each piece goes where it leaves the least room.

    Sequences with equal room are handled as one range. Returns how many
    sequences there are in all.
    """
    open_ranges: dict[int, list[tuple[int, int]]] = {}  # room: (first sequence, how many)
    rooms: list[int] = []
    for length in sorted(left, reverse=True):
        need = left[length]
        while need:
            room = next((r for r in rooms if r >= length), None)
            if room is None:
                room, first = limit, used
                many = -(-need // (limit // length))
                used += many
            else:
                first, many = open_ranges[room].pop()
            each = room // length
            full = min(many, need // each)
            rest = 0 if full == many else min(need - full * each, each)
            if full:
                slots[length].append(Slots(full * each, first, full, limit - room))
            if rest:
                slots[length].append(Slots(rest, first + full, 1, limit - room))
            need -= full * each + rest
            for begin, n, now in (
                (first, full, room - each * length),
                (first + full, int(rest > 0), room - rest * length),
                (first + full + int(rest > 0), many - full - int(rest > 0), room),
            ):
                if n and now:
                    open_ranges.setdefault(now, []).append((begin, n))
            rooms = sorted(r for r, ranges in open_ranges.items() if ranges)
    return used


def pack(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """Pack all documents into as few sequences of ``limit`` tokens as possible.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A
    document is its text's ids and a closing id 0, so a null or empty text is
    one token. Only documents longer than ``limit`` are cut. Every row is
    packed on its own, so repeated rows and null ids are kept; an empty table
    gives no rows. ``tokenizer`` is a tokenizers file whose tokens never span
    white space.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    """
    cut = staged(pieces(docs, tokenizer, limit))
    counts = cut.groupBy("task", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    total = counts.groupBy("length").agg(F.sum("n").alias("n")).collect()  # one row per length
    places = plan({r["length"]: r["n"] for r in total}, limit)
    shared = docs.sparkSession.sparkContext.broadcast({
        length: (np.cumsum([0, *(s.count for s in slots)])[:-1], np.array(slots, "int64").reshape(-1, 4))
        for length, slots in places.items()
    })

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            sequence, offset = np.empty_like(ranks), np.empty_like(ranks)
            for length in np.unique(lengths).tolist():
                own = np.flatnonzero(lengths == length)
                starts, slots = shared.value[length]
                at = np.searchsorted(starts, ranks[own], "right") - 1
                turn, sequence[own] = np.divmod(ranks[own] - starts[at], slots[at, 2])
                sequence[own] += slots[at, 1]
                offset[own] = slots[at, 3] + turn * length
            kept = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            kept[3] = kept[3].cast(pa.int64())
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    ranked = cut.join(first, ["task", "length"]).withColumn("rank", F.col("place") + F.col("first"))
    return ranked.drop("task", "place", "first").mapInArrow(
        place, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
