"""Removal of lines whose template recurs across documents.

Lines are parsed by a tree of fixed depth, as log parsers do: the first level
is the number of tokens, the next ones are the leading tokens. A token with a
digit is a variable field and matches any other. Below a leaf the remaining
tokens form up to ``FIELDS`` fields of neighbouring tokens. Two lines of a leaf
have one template if most of their fields are equal, whichever these are. Lines
are found by a key for each choice of fields that suffices, so no two lines are
ever compared with each other.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.llm.staging import staged

LEADING = 3
FIELDS = 8
_DIGIT = re.compile(r"\d")


def parse(line: str, least: int) -> tuple[int, int, list[int]] | None:
    """Hashes of the line's leaf, of all its tokens, and of its fields.

    None for lines of fewer than ``least`` tokens.
    """
    tokens = line.split()
    if len(tokens) < least:
        return None
    if _DIGIT.search(line):
        tokens = ["<*>" if _DIGIT.search(t) else t for t in tokens]
    rest = len(tokens) - LEADING
    count = max(0, min(FIELDS, rest))
    cuts = [LEADING + rest * i // count for i in range(count + 1)] if count else []
    fields = [xxhash.xxh32_intdigest(" ".join(tokens[a:b])) - 2**31 for a, b in zip(cuts, cuts[1:], strict=False)]
    leaf = f"{len(tokens)} {' '.join(tokens[:LEADING])}"
    return _signed(leaf), _signed(" ".join(tokens)), fields


def _signed(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - 2**63


def parsed_lines(rows: DataFrame, least: int) -> DataFrame:
    """``doc, line, leaf, whole, fields`` for every line of ``least`` tokens or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                some = batch.slice(start, 512)
                found: tuple[list, ...] = ([], [], [], [], [])
                for doc, text in enumerate(some.column(1)):
                    for number, line in enumerate((text.as_py() or "").split("\n")):
                        if parts := parse(line, least):
                            for column, value in zip(found, (doc, number, *parts), strict=True):
                                column.append(value)
                docs, *columns = found
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [some.column(0).take(pa.array(docs, pa.int32())), *map(pa.array, columns, kinds)],
                    ["doc", "line", "leaf", "whole", "fields"],
                )

    kind = rows.schema["doc"].dataType.simpleString()
    return rows.select("doc", "text").mapInArrow(run, f"doc {kind}, line int, leaf long, whole long, fields array<int>")


def _shared(lines: DataFrame, *keys: str) -> DataFrame:
    """The keys that lines of two or more documents have, and the first of those documents."""
    seen = lines.groupBy(*keys).agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
    return staged(seen.where("first != last").drop("last"))


def _choices(equal: float) -> Column:
    """For each number of fields from 1, all sets of places that hold the share ``equal`` of them."""
    sets = [combinations(range(size), max(1, math.ceil(size * equal - 1e-9))) for size in range(1, FIELDS + 1)]
    return F.array(*[F.array(*[F.array(*map(F.lit, places)) for places in some]) for some in sets])


def recurring_lines(lines: DataFrame, equal: float) -> DataFrame:
    """``doc, line`` of lines that an earlier document has too, be it with other variable fields."""
    same = _shared(lines, "whole")
    exact = lines.join(same, "whole").where("doc != first").select("doc", "line")
    leaves = lines.where(F.size("fields") > 0).groupBy("leaf").agg(
        *[f(c).alias(f"{f.__name__}_{c}") for c in ("doc", "whole") for f in (F.min, F.max)]
    )
    leaves = staged(leaves.where("min_doc != max_doc and min_whole != max_whole").select("leaf"))
    near = staged(lines.join(leaves, "leaf", "left_semi"))
    # Equal lines are compared once, for the first document that has them.
    kinds = near.groupBy("leaf", "whole", "fields").agg(F.min("doc").alias("doc"))
    places = F.explode(F.element_at(_choices(equal), F.size("fields")))
    keys = kinds.select("leaf", "whole", "fields", "doc", places.alias("places"))
    chosen = F.transform("places", lambda place: F.get("fields", place))
    keys = staged(keys.select("whole", "doc", F.xxhash64("leaf", "places", chosen).alias("key")))
    later = keys.join(_shared(keys, "key"), "key").where("doc != first").select("whole", "doc").distinct()
    return exact.union(near.join(later, ["whole", "doc"]).select("doc", "line"))


def _copies(docs: DataFrame) -> DataFrame:
    """``doc, first`` of documents whose whole text an earlier document ``first`` has."""
    texts = docs.select("doc", F.col("doc")["text"].alias("hash"))
    return staged(texts.join(_shared(texts, "hash"), "hash").where("doc != first").select("doc", "first").distinct())


def _without(text: Column, dropped: Column) -> Column:
    """``text`` less the lines whose numbers are in ``dropped``, which ascend."""

    def marks(line: Column, i: Column) -> Column:
        stay = line - F.coalesce(F.get(dropped, i - 1), F.lit(-1)) - 1
        return F.concat(F.array_repeat(F.lit(True), stay), F.array(F.lit(False)))

    keep = F.flatten(F.transform(dropped, marks))
    kept = F.zip_with(F.split(text, "\n"), keep, lambda line, stays: F.when(F.coalesce(stays, F.lit(True)), line))
    return F.when(dropped.isNull(), text).otherwise(F.array_join(kept, "\n"))


def drop_recurring_lines(docs: DataFrame, min_tokens: int = 3, equal: float = 0.75, spare_copies: bool = False) -> DataFrame:
    """Drop lines whose template recurs across documents; the first document keeps them.

    Documents come in the order of ``doc_id``, nulls first. Lines of fewer
    than ``min_tokens`` tokens stay, as do lines that only one document has,
    however often. Lines that aren't equal count as one template if at least
    the share ``equal`` of the fields behind the leading tokens is equal. With
    ``spare_copies`` a document whose whole text an earlier one has loses the
    same lines as that one, so that both stay equal. Rows equal in ``doc_id``
    and text are one document. A null text stays null; an empty table gives no
    rows.

    Returns all rows and columns of ``docs`` with ``text`` (and ``n_chars``, if
    there) brought up to date, and ``dropped_lines`` (replaced if there).
    """
    text = F.col("text").cast("string")
    rows = docs.select(F.struct("doc_id", F.xxhash64(text).alias("text")).alias("doc"), text.alias("text"), F.struct("*").alias("row"))
    lines = staged(parsed_lines(rows, min_tokens))
    if spare_copies:
        copies = _copies(rows)
        lines = staged(lines.join(copies, "doc", "left_anti"))
    drop = recurring_lines(lines, equal).groupBy("doc").agg(F.sort_array(F.collect_set("line")).alias("lines"))
    if spare_copies:
        drop = staged(drop)
        drop = drop.union(copies.join(drop.withColumnRenamed("doc", "first"), "first").select("doc", "lines"))
    joined = rows.drop("text").alias("r").join(staged(drop).alias("d"), F.col("r.doc").eqNullSafe(F.col("d.doc")), "left")
    text = F.col("row")["text"].cast("string")
    left = joined.select("row", _without(text, F.col("lines")).alias("left"), F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines")).alias("n"))
    changed = {"text": F.col("left"), "n_chars": F.length("left").cast("long")}
    return left.select(
        *[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns if c != "dropped_lines"],
        F.col("n").alias("dropped_lines"),
    )
