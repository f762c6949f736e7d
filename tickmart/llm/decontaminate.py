"""Find documents that contain test items of a benchmark, also edited ones.

A word n-gram that a document shares with an item says where in the document the
item would lie. Of the shared n-grams that agree on the place, the rarest one
among all documents is the seed: the passage around it is cut out and goes to the
item. If it has enough of the item's words, in any order, both are aligned by
Smith and Waterman's algorithm, which sees through edits.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmart.llm.staging import staged

FILTER_BITS = 24  # a fixed filter of 2 MB, whatever the size of the benchmark
ROWS_AT_ONCE = 512
PLACES_AT_ONCE = 4096
_MIX = np.uint64(0x9E3779B97F4A7C15)


def gram_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first word and hash of each n-gram; a shorter text is one n-gram."""
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, ""))))
    coded = words.flatten().dictionary_encode()
    known = np.array([xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()], "u8")
    hashes = known[coded.indices.to_numpy()]
    lengths = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype("i8")
    row = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    mixed = np.zeros(len(row), "u8")
    for ahead in range(size):
        inside = np.arange(len(row) - ahead)
        same = row[inside + ahead] == row[inside]
        mixed[inside[same]] = (mixed[inside[same]] ^ hashes[inside[same] + ahead]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    whole = (place == 0) | (place + size <= lengths[row])
    return row[whole], place[whole], mixed[whole]


def grams(rows: DataFrame, size: int, wanted: np.ndarray | None = None) -> DataFrame:
    """``key, place, gram`` of all n-grams, or of those that pass the filter."""
    shared = rows.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                some = batch.slice(start, ROWS_AT_ONCE)
                row, place, gram = gram_hashes(some.column(1), size)
                if shared.value is not None:
                    slot = gram >> np.uint64(64 - FILTER_BITS)
                    found = (shared.value[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype("u1")) & 1 == 1
                    row, place, gram = row[found], place[found], gram[found]
                yield pa.RecordBatch.from_arrays(
                    [some.column(0).take(pa.array(row)), pa.array(place.astype("i4")), pa.array(gram.view("i8"))],
                    ["key", "place", "gram"],
                )

    kind = rows.schema["key"].dataType.simpleString()
    return rows.select("key", "text").mapInArrow(run, f"key {kind}, place int, gram long")


def gram_filter(items: DataFrame) -> np.ndarray:
    """A bit for each value of the leading bits of the items' n-gram hashes."""
    slots = items.select(F.shiftrightunsigned("gram", 64 - FILTER_BITS).alias("slot"))
    parts = slots.groupBy(F.shiftright("slot", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits"))
    found = parts.toPandas()  # at most 2 ** (FILTER_BITS - 6) numbers
    bits = np.zeros(1 << FILTER_BITS - 6, "<i8")
    bits[found["at"].astype(int)] = found["bits"].astype("i8")
    return bits.view("u1")


def align(item: list[str], words: list[str]) -> tuple[float, int, int]:
    """Best local alignment: its share of a full match, and the words it covers.

    An equal word counts 1, a replaced, added or missing one -0.5.
    """
    number = {w: i for i, w in enumerate(dict.fromkeys(item))}
    text = np.array([number.get(w, -1) for w in words])
    width = np.arange(len(text) + 1) / 2
    score, begin = np.zeros(len(text) + 1), np.arange(len(text) + 1)
    best = (0.0, 0, 0)
    for word in item:
        step = np.zeros_like(score)
        step[1:] = score[:-1] + np.where(text == number[word], 1.0, -0.5)
        came = np.concatenate([[0], begin[:-1]])
        skip = score - 0.5 > step
        step, came = np.where(skip, score - 0.5, step), np.where(skip, begin, came)
        came = np.where(step <= 0, np.arange(len(step)), came)
        # An added word costs 0.5: the best start to the left, less the way from there.
        level = np.maximum(step, 0) + width
        score = np.maximum.accumulate(level)
        source = np.maximum.accumulate(np.where(level >= score, np.arange(len(level)), 0))
        score, begin = score - width, came[source]
        if score.max() > best[0]:
            end = int(score.argmax())
            best = (float(score[end]), int(begin[end]), end)
    return best[0] / max(1, len(item)), best[1], best[2]


def contaminated(docs: DataFrame, items: DataFrame, size: int = 5, threshold: float = 0.6) -> DataFrame:
    """Documents that hold a benchmark item, or most of one.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``; other columns are ignored. Words are split at white space and
    A-Z are lower-cased. Texts shorter than ``size`` words are one seed; texts
    that are null or have no words match nothing. Pairs that share an n-gram
    count from an alignment score of ``threshold``, as a share of the item.
    Rows equal in id and text are one document or item. Empty tables give no
    rows.

    Returns ``doc_id, item_id, score, first_word, last_word``: the best
    place of the item in the document, by word numbers from 0.
    """
    docs, items = (
        t.select(F.struct(F.col(c).alias("id"), F.xxhash64(F.col("text").cast("string")).alias("text")).alias("key"), F.col("text").cast("string").alias("text"))
        for t, c in ((docs, "doc_id"), (items, "item_id"))
    )
    words = F.size(F.split(F.trim("text"), r"[\x20\x09-\x0D]+")).alias("words")
    items = staged(items.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).dropDuplicates(["key"]))
    own = staged(grams(items, size))
    hits = staged(grams(docs, size, gram_filter(own)))
    seeds = own.join(items.select("key", words), "key").select(F.col("key").alias("item"), "words", F.col("place").alias("at"), "gram")
    seeds = staged(seeds.join(hits.groupBy("gram").agg(F.count("*").alias("seen")), "gram"))
    found = hits.join(seeds, "gram").select("key", "item", "words", "seen", (F.col("place") - F.col("at")).alias("start"))
    # Half an item long. Added words can move the rest of an item by its length, so a passage has room for 3/2 more on each side.
    band = F.floor(F.col("start") / F.greatest(F.lit(1), F.floor(F.col("words") / 2)))
    places = found.groupBy("key", "item", "words", band.alias("band")).agg(F.min(F.struct("seen", "start"))["start"].alias("start"))
    # A document that shares a phrase with very many items comes in several rows.
    many = F.ceil(F.count("*").over(Window.partitionBy("key")) / PLACES_AT_ONCE)
    dealt = places.withColumn("part", F.pmod(F.xxhash64("item", "band"), many))
    regions = staged(dealt.groupBy("key", "part").agg(F.collect_list(F.struct("item", "words", "start")).alias("regions")))
    joined = docs.alias("d").join(regions.alias("r"), F.col("d.key").eqNullSafe(F.col("r.key"))).select("d.key", "text", "regions")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text = batch.column(1)[row].as_py().encode().lower().split()
                regions = batch.column(2)[row].values
                lows, passages = [], []
                for count, start in zip(regions.field("words").to_pylist(), regions.field("start").to_pylist(), strict=True):
                    slack = count + count // 2 + size
                    lows.append(max(0, start - slack))
                    passages.append(b" ".join(text[lows[-1] : max(0, start + count + slack)]).decode())
                key = batch.column(0).take(pa.array([row] * len(lows), pa.int32()))
                yield pa.record_batch([key, regions.field("item"), pa.array(lows, pa.int32()), pa.array(passages)], ["key", "item", "low", "passage"])

    keys = [t.schema["key"].dataType.simpleString() for t in (docs, items)]
    # Written down, so that no task needs two Python workers at once.
    passages = staged(joined.mapInArrow(cut, f"key {keys[0]}, item {keys[1]}, low int, passage string"))
    pairs = passages.join(items.select(F.col("key").alias("item"), F.col("text").alias("item_text")), "item").select("key", "item", "low", "passage", "item_text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, spans = [], []
            for row, (low, passage, text) in enumerate(zip(*(batch.column(c).to_pylist() for c in (2, 3, 4)), strict=True)):
                item, near = text.encode().lower().split(), passage.encode().split()
                if (Counter(item) & Counter(near)).total() / len(item) < threshold:
                    continue  # no alignment has more equal words
                share, first, end = align(item, near)
                if share >= threshold:
                    kept.append(row)
                    spans.append((share, low + first, low + end - 1))
            share, first, last = zip(*spans, strict=True) if spans else ((), (), ())
            names = [batch.column(c).take(pa.array(kept, pa.int32())) for c in (0, 1)]
            yield pa.record_batch([*names, pa.array(share, pa.float64()), pa.array(first, pa.int32()), pa.array(last, pa.int32())], ["key", "item", "score", "first_word", "last_word"])

    scored = pairs.mapInArrow(score, f"key {keys[0]}, item {keys[1]}, score double, first_word int, last_word int")
    best = scored.groupBy("key", "item").agg(F.max(F.struct("score", "first_word", "last_word")).alias("best"))
    return best.select(F.col("key.id").alias("doc_id"), F.col("item.id").alias("item_id"), "best.*")
