"""Merkle manifest of a table: one digest that vouches for every row.

A row's digest is a leaf. Leaves with the same value in one column form a tree
in which up to eight neighbours share a parent, and the roots of these trees
form one more tree. A digest is the SHA-256 of its children's, as hex text.

A parent keeps a copy of its hash state from before each child. To check a row,
hashing resumes from the copy at its place with the row's present digest and
the children to the right of it, up to the root; those to the left are never
hashed again.

Trees are built in blocks of 4096 neighbours, so a task never holds more than
one block and the digests that lead from it to the root.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.llm.ordering import numbered
from tickmart.llm.staging import staged

CHILDREN = 8
LEVELS = 4
BLOCK = CHILDREN**LEVELS

_STEPS = "array<struct<left: binary, right: binary>>"
_NODE = "tree string, position long, digest string, size long"
_PATH = "tree string, position long, steps " + _STEPS + ", subroot string, root string"


def leaf(columns: Sequence[Column]) -> Column:
    """SHA-256 of the values, each after its length in bytes; a null is ``-``."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


class Parent(NamedTuple):
    """A node above a run of children, with the hash state from before each."""

    digest: bytes
    states: list
    left: list[bytes]
    right: list[bytes]


def parent(run: Sequence[bytes]) -> Parent:
    state, states = sha256(), []
    for child in run:
        states.append(state.copy())
        state.update(child)
    left = [b"".join(run[:i]) for i in range(len(run))]
    right = [b"".join(run[i + 1 :]) for i in range(len(run))]
    return Parent(state.hexdigest().encode(), states, left, right)


def levels_above(digests: list[bytes], size: int) -> list[list[Parent]]:
    """The parents over a block of a tree of ``size`` nodes, level by level."""
    levels: list[list[Parent]] = []
    while len(levels) < LEVELS and size > 1:
        levels.append([parent(digests[i : i + CHILDREN]) for i in range(0, len(digests), CHILDREN)])
        digests, size = [p.digest for p in levels[-1]], -(-size // CHILDREN)
    return levels


def _block_root(block: pa.Table) -> pa.Table:
    block = block.sort_by("position")
    size = block["size"][0].as_py()
    digests = [d.encode() for d in block["digest"].to_pylist()]
    levels = levels_above(digests, size)
    top = levels[-1][0].digest if levels else digests[0]
    place, size = block["position"][0].as_py() // BLOCK, -(-size // BLOCK)
    return pa.table([[block["tree"][0].as_py()], [place], [top.decode()], [size]], ["tree", "position", "digest", "size"])


def _steps(levels: list[list[Parent]], place: int) -> list[dict[str, bytes]]:
    """The siblings on each side, from a block's node at ``place`` up to its root."""
    steps = []
    for level in levels:
        place, slot = divmod(place, CHILDREN)
        steps.append({"left": level[place].left[slot], "right": level[place].right[slot]})
    return steps


def _extend_paths(block: pa.Table, above: pa.Table) -> pa.Table:
    block = block.sort_by("position")
    levels = levels_above([d.encode() for d in block["digest"].to_pylist()], block["size"][0].as_py())
    upper = above["steps"][0].as_py()
    steps = pa.array([_steps(levels, i) + upper for i in range(len(block))], above.schema.field("steps").type)
    same = [pa.array([above[c][0].as_py()] * len(block), pa.string()) for c in ("subroot", "root")]
    return pa.table([block["tree"], block["position"], steps, *same], ["tree", "position", "steps", "subroot", "root"])


def _check_rows(block: pa.Table, above: pa.Table) -> pa.Table:
    block = block.sort_by("position")
    levels = levels_above([d.encode() for d in block["digest"].to_pylist()], block["size"][0].as_py())
    upper = above["steps"][0].as_py()
    resumed = [(sha256(s["left"]), s["right"]) for s in upper]
    # Siblings from each parent up to the root, the lowest level first.
    tails = [b"".join(s["left"] + s["right"] for s in upper)]
    for level in reversed(levels[1:]):
        tails = [p.left[i] + p.right[i] + tail for p, tail in zip(level, tails, strict=True) for i in range(len(p.states))]
    proofs, folded = [], []
    for place, now in enumerate(block["now"].to_pylist()):
        digest, proof = now.encode(), tails[place // CHILDREN if levels else 0]
        if levels:
            lowest, slot = levels[0][place // CHILDREN], place % CHILDREN
            proof = lowest.left[slot] + lowest.right[slot] + proof
        for level in levels:
            place, slot = divmod(place, CHILDREN)
            state = level[place].states[slot].copy()
            state.update(digest + level[place].right[slot])
            digest = state.hexdigest().encode()
        for before, right in resumed:
            state = before.copy()
            state.update(digest + right)
            digest = state.hexdigest().encode()
        proofs.append(sha256(proof).hexdigest())
        folded.append(digest.decode())
    root = above["root"][0].as_py()
    same = [pa.array([above[c][0].as_py()] * len(block), pa.string()) for c in ("subroot", "root")]
    names = ["key", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    return pa.table([block["key"], block["digest"], *same, pa.array(proofs), pa.array(folded), pa.array([f == root for f in folded])], names)


def _per_block(nodes: DataFrame, above: DataFrame, run: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``run`` to each block with the path from its root to the top."""
    above = above.groupBy("tree", F.col("position").alias("block"))
    return nodes.groupBy("tree", F.floor(F.col("position") / BLOCK).alias("block")).cogroup(above).applyInArrow(run, schema)


def _block_roots(nodes: DataFrame) -> DataFrame:
    blocks = nodes.select("tree", "position", "digest", "size").groupBy("tree", F.floor(F.col("position") / BLOCK).alias("block"))
    return staged(blocks.applyInArrow(_block_root, _NODE))


def _paths(nodes: DataFrame, most: int, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The way from every node to the root; the largest tree has ``most`` nodes.

    ``finish`` gives the paths of nodes that are the roots of their trees.
    """
    if most <= 1:
        return finish(nodes)
    above = _paths(_block_roots(nodes), -(-most // BLOCK), finish)
    return staged(_per_block(nodes, above, _extend_paths, _PATH))


def _topmost(nodes: DataFrame) -> DataFrame:
    return nodes.select("tree", "position", F.expr(f"cast(array() as {_STEPS})").alias("steps"), F.col("digest").alias("subroot"), F.col("digest").alias("root"))


def _join_trees(roots: DataFrame) -> DataFrame:
    """Paths of the trees' roots in the one tree above them."""
    placed = numbered(roots.select("tree", "digest"), [F.col("tree")])
    nodes = placed.select(F.lit("").alias("tree"), "position", "digest", "size", F.col("tree").alias("of"))
    paths = _paths(nodes.drop("of"), roots.count(), _topmost).drop("tree", "subroot")
    found = nodes.join(paths, "position")
    return staged(found.select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("position"), "steps", F.col("digest").alias("subroot"), "root"))


def manifest(
    rows: DataFrame, columns: Sequence[str], key: str, by: str, current: dict[str, Column] | None = None
) -> DataFrame:
    """Digests of every row up to a single root, and whether the rows still match it.

    ``columns`` are hashed in the order given. Rows with equal ``by`` form a
    tree, ordered by ``key``; the trees are ordered by ``by`` (bytewise, null
    first). Null keys come first in a tree, rows with equal keys in the order of
    their digests. ``current`` has the present value of columns that may have
    changed since; without it, rows are checked as they are.

    Returns ``key`` under its own name, ``leaf``, the ``subroot`` of its tree,
    the common ``root``, ``proof_sha256`` (the digest of all siblings between
    leaf and root, from left to right in each level), ``folded_root`` (the root
    that follows from the present row) and ``verified`` (whether that is the
    root). Repeated rows come back repeated; an empty table gives no rows.
    """
    present = current or {}
    tree = F.coalesce(F.concat(F.lit("="), F.col(by).cast("string")), F.lit(""))
    then = leaf([F.col(c) for c in columns])
    now = leaf([present.get(c, F.col(c)) for c in columns]) if present else then
    leaves = rows.select(F.col(key).alias("key"), tree.alias("tree"), then.alias("digest"), now.alias("now"))
    nodes = numbered(leaves, [F.col("key"), F.col("digest")], by="tree")
    most = nodes.agg(F.max("size")).first()[0]
    above = _paths(_block_roots(nodes), -(-(most or 0) // BLOCK), _join_trees)
    kind = rows.schema[key].dataType.simpleString()
    schema = f"key {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return _per_block(nodes, above, _check_rows, schema).withColumnRenamed("key", key)
