"""Exact top-k search by inner product, with a three-phase uniform threshold.

A vector is cut into slices of its components, and a score is the sum of the
slices' partial scores. First each query meets a single shard of the vectors,
which lists the entries with the highest partial scores of each slice. The k-th
best complete score among them is a safe cutoff, as any k entries give one. An
entry can only reach the cutoff if one of its ``SLICES`` partial scores is at
least the cutoff over ``SLICES``; every shard collects the entries that do and
resolves only their scores.

Queries meet vectors in blocks: every task holds one shard of the vectors and
one block of the queries, both of bounded size, and compares them in steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmart.llm.staging import staged

SLICES = 2
SHARD_ROWS = 8192
BLOCK_ROWS = 8192
SCORES_AT_ONCE = 1 << 22
EXACT = 2.0**53
LIMITS = np.iinfo("i8")


def scaled(vectors: DataFrame, id_column: str, column: str, scale: float) -> DataFrame:
    """``id, values``: each usable vector as whole numbers, packed as doubles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for vector in batch.column(1):
                with np.errstate(over="ignore", invalid="ignore"):
                    values = np.floor(scale * np.array(vector.as_py() or [np.nan], "f8"))
                packed.append(values.tobytes() if np.isfinite(values).all() else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["id", "values"])

    rows = vectors.select(F.col(id_column).cast("long"), F.col(column).cast("array<double>"))
    packed = rows.mapInArrow(run, "id long, values binary").where("id is not null and values is not null")
    return packed.groupBy("id").agg(F.min("values").alias("values"))


def _matrix(packed: pd.Series, width: int) -> np.ndarray:
    """A row for each vector, filled up with zeros."""
    rows = np.zeros((len(packed), width))
    for row, data in zip(rows, packed, strict=True):
        row[: len(data) // 8] = np.frombuffer(data)
    return rows


def partial_scores(queries: np.ndarray, vectors: np.ndarray) -> list[np.ndarray]:
    """For each slice of the components the scores of all queries and vectors, exactly."""
    if np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1] >= EXACT:
        whole = np.vectorize(int, otypes=[object])
        queries, vectors = whole(queries), whole(vectors)
    cuts = np.linspace(0, queries.shape[1], SLICES + 1).astype(int)
    return [queries[:, a:b] @ vectors[:, a:b].T for a, b in zip(cuts, cuts[1:], strict=False)]


def local_lists(parts: list[np.ndarray], k: int) -> np.ndarray:
    """True for the ``k`` entries with the highest partial scores of each slice."""
    listed = np.zeros(parts[0].shape, bool)
    k = min(k, listed.shape[1])
    for part in parts:
        np.put_along_axis(listed, np.argpartition(-part, k - 1, axis=1)[:, :k], True, axis=1)
    return listed


def search(group: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best entries of one shard for one block of queries.

    Without a cutoff an entry counts if it is in a local list; the query's own
    row takes a place in the lists, so they are one longer.
    """
    width = int(group["values"].map(len).max()) // 8
    queries, vectors = group[group["asks"]], group[~group["asks"]]
    if queries.empty or vectors.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    asked = _matrix(queries["values"], width)
    own, cutoff = queries["id"].to_numpy(), queries["cutoff"].to_numpy("f8", na_value=np.nan)
    step = max(k + 1, SCORES_AT_ONCE // len(queries))
    steps = (vectors.iloc[start : start + step] for start in range(0, len(vectors), step))
    return _first(pd.concat([compare(own, asked, cutoff, s["id"].to_numpy(), _matrix(s["values"], width), k) for s in steps]), k)


def _first(found: pd.DataFrame, k: int) -> pd.DataFrame:
    return found.sort_values(["score", "vec_id"], ascending=[False, True]).groupby("query_id").head(k)


def compare(own: np.ndarray, asked: np.ndarray, cutoff: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The best ``k`` of some vectors for each query."""
    parts = partial_scores(asked, vectors)
    bound = np.where(cutoff > LIMITS.min, cutoff, -np.inf) / SLICES
    enough = local_lists(parts, k + 1) if np.isnan(cutoff).all() else np.logical_or.reduce([~(p < bound[:, None]) for p in parts])
    query, entry = np.nonzero(enough & (own[:, None] != ids[None]))
    score = sum(p[query, entry] for p in parts)
    score = np.array([min(max(int(s), LIMITS.min), LIMITS.max) for s in score], "i8") if score.dtype == object else score.astype("i8")
    found = pd.DataFrame({"query_id": own[query], "vec_id": ids[entry], "score": score})
    return _first(found[~(score < cutoff[query])], k)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(vectors: DataFrame, queries: Column, k: int = 5, scale: float = 256, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Queries are the rows where ``queries`` holds; all other rows compete for
    them. Components are multiplied by ``scale`` and rounded down first. Ties
    go to the smaller id. Rows without an id, and vectors that are null, empty
    or hold null or non-finite components, take no part. A shorter vector
    counts as filled up with zeros. Of rows with the same id one is used.
    Scores beyond the range of a long are set to its end.

    Returns ``query_id, rank, vec_id, score``.
    """
    asked = vectors.where(queries).select(F.col(id_column).cast("long").alias("id")).distinct()
    rows = staged(scaled(vectors, id_column, column, scale))
    asking = rows.join(asked, "id", "left_semi")
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    blocks = max(1, -(-asking.count() // BLOCK_ROWS))

    def part(parts: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")

    def run(asking: DataFrame, met_blocks: Column, met_shards: Column) -> DataFrame:
        """Search the shards that each block of queries meets."""
        entries = rows.select("id", "values", F.lit(None).cast("double").alias("cutoff"), F.lit(False).alias("asks"), part(shards).alias("shard"))
        asks = asking.select("id", "values", "cutoff", F.lit(True).alias("asks"), part(blocks).alias("block"))
        met = entries.withColumn("block", F.explode(met_blocks)).unionByName(asks.withColumn("shard", F.explode(met_shards)))
        return met.groupBy("shard", "block").applyInPandas(lambda group: search(group, k), "query_id long, vec_id long, score long")

    # First every block meets the shard of its own number, counted round the shards.
    first_blocks = F.when(F.col("shard") < blocks, F.sequence("shard", F.greatest("shard", F.lit(blocks - 1)), F.lit(shards)))
    listed = _best(run(asking.withColumn("cutoff", F.lit(None).cast("double")), first_blocks, F.array(F.col("block") % shards)), k)
    cutoffs = listed.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("cutoff"))
    # A query with fewer than k others keeps all of them.
    known = asking.join(cutoffs, "id", "left").withColumn("cutoff", F.coalesce("cutoff", F.lit(float("-inf"))))
    return _best(run(known, F.sequence(F.lit(0), F.lit(blocks - 1)), F.sequence(F.lit(0), F.lit(shards - 1))), k).select("query_id", "rank", "vec_id", "score")
