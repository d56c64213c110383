"""A dataset manifest: one digest over all rows, and proof that a row belongs to it.

Rows are the leaves of hash trees, one for each group, whose roots are the
leaves of a last tree. While a tree is built, each parent keeps a copy of its
SHA-256 state before every child. To check a row as received, the state before
its place goes on with the received row and the siblings to the right, level by
level: nothing to the left is hashed again.

Trees are cut into blocks of consecutive nodes. A task holds the states of one
block; only digests travel between tasks.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurekit.llm.places import placed
from featurekit.llm.tables import written

#: Children of a node, and levels of a tree that one task builds at once.
CHILDREN, LEVELS = 3, 8

NODES = "tree long, place long, total long, digest string"
PATHS = "tree long, place long, subroot string, root string, left array<string>, right array<string>"
CHECKED = "id {}, leaf string, subroot string, root string, proof string, folded_root string"


def row_digest(columns: Iterable[Column]) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, a colon and its text, or a dash if it is null."""

    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


class Level(NamedTuple):
    """Neighbouring nodes, and for each the state of its parent before it."""

    digests: list[str]
    states: list

    def run(self, place: int) -> tuple[list[str], list[str]]:
        """The siblings to the left and to the right."""
        first = place - place % CHILDREN
        return self.digests[first:place], self.digests[place + 1 : first + CHILDREN]


def built(digests: list[str], total: int, most: int) -> tuple[list[Level], str]:
    """Up to ``most`` levels over a block of nodes, and its root; ``total`` is the number of nodes of the whole tree."""
    levels = []
    while total > 1 and len(levels) < most:
        states, above = [], []
        for first in range(0, len(digests), CHILDREN):
            state = sha256()
            for digest in digests[first : first + CHILDREN]:
                states.append(state.copy())
                state.update(digest.encode())
            above.append(state.hexdigest())
        levels.append(Level(digests, states))
        digests, total = above, -(-total // CHILDREN)
    return levels, digests[0]


def folded(digest: str, place: int, levels: list[Level]) -> str:
    """The root of a block if ``digest`` stood at ``place``."""
    for level in levels:
        state = level.states[place].copy()
        state.update("".join([digest, *level.run(place)[1]]).encode())
        digest, place = state.hexdigest(), place // CHILDREN
    return digest


def _block_root(most: int):
    def run(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("place")
        tree, first, total = (nodes[c][0].as_py() for c in ("tree", "place", "total"))
        block = CHILDREN**most
        root = built(nodes["digest"].to_pylist(), total, most)[1]
        return pa.table({"tree": [tree], "place": [first // block], "total": [-(-total // block)], "digest": [root]})

    return run


def _node_paths(most: int):
    """The siblings of each node of a block on its way to the root of the dataset."""

    def run(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("place")
        levels, _ = built(nodes["digest"].to_pylist(), nodes["total"][0].as_py(), most)
        (rest,) = above.to_pylist()
        rows = []
        for i, (tree, place) in enumerate(zip(nodes["tree"].to_pylist(), nodes["place"].to_pylist())):
            runs = [["".join(side) for side in level.run(i // CHILDREN**k)] for k, level in enumerate(levels)]
            sides = {side: [run[at] for run in runs] + rest[side] for at, side in enumerate(("left", "right"))}
            rows.append(rest | sides | {"tree": tree, "place": place})
        return pa.Table.from_pylist(rows, above.schema)

    return run


def _checked_block(most: int):
    """Each row's proof, and the root of the dataset with the row as received in its place."""

    def run(leaves: pa.Table, above: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("place")
        levels, _ = built(leaves["digest"].to_pylist(), leaves["total"][0].as_py(), most)
        (rest,) = above.to_pylist()
        upper = [(sha256(left.encode()), right.encode()) for left, right in zip(rest["left"], rest["right"])]
        end = "".join(left + right for left, right in zip(rest["left"], rest["right"]))
        proofs, roots = [], []
        for i, digest in enumerate(leaves["received"].to_pylist()):
            siblings = (side for k, level in enumerate(levels) for side in level.run(i // CHILDREN**k))
            proofs.append("".join(sibling for side in siblings for sibling in side) + end)
            digest = folded(digest, i, levels)
            for before, right in upper:
                state = before.copy()
                state.update(digest.encode() + right)
                digest = state.hexdigest()
            roots.append(digest)
        columns = {"id": leaves["id"], "leaf": leaves["digest"]}
        columns |= {name: pa.array([rest[name]] * len(leaves), pa.string()) for name in ("subroot", "root")}
        return pa.table(columns | {"proof": pa.array(proofs, pa.string()), "folded_root": pa.array(roots, pa.string())})

    return run


def _by_block(nodes: DataFrame, most: int):
    return nodes.groupBy("tree", F.floor(F.col("place") / CHILDREN**most).alias("block"))


def _storeys(nodes: DataFrame, most: int) -> list[DataFrame]:
    """``nodes``, then the roots of their blocks, and so on until every tree has a single node."""
    storeys = [nodes]
    largest = nodes.agg(F.max("total")).first()[0] or 0
    while largest > 1:
        blocks = _by_block(storeys[-1].select("tree", "place", "total", "digest"), most)
        storeys.append(written(blocks.applyInArrow(_block_root(most), NODES), "block-roots"))
        largest = -(-largest // CHILDREN**most)
    return storeys


def _paths(storeys: list[DataFrame], above: DataFrame, most: int) -> DataFrame:
    """Paths of the nodes of the first storey, given those of the last."""
    for nodes in reversed(storeys[:-1]):
        blocks = _by_block(nodes.select("tree", "place", "total", "digest"), most)
        above = written(blocks.cogroup(above.groupBy("tree", "place")).applyInArrow(_node_paths(most), PATHS), "node-paths")
    return above


def checked_rows(
    docs: DataFrame,
    columns: Iterable[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    group: str = "source",
    order: str = "doc_id",
    received: dict[str, str] | None = None,
    levels: int = LEVELS,
) -> DataFrame:
    """Put all rows into one manifest and check each row as received against it.

    A leaf is the `row_digest` of ``columns``. Within a ``group`` leaves ascend
    by ``order``, equal ones by digest; groups ascend too, null first. Every
    `CHILDREN` neighbours become one node until one is left. ``received`` names,
    for some of ``columns``, the column that holds the value to check; other
    values are checked as they are.

    Returns a row for each input row: the ``order`` column, leaf, subroot (of its
    group), root (of the dataset), proof (the digests of all siblings from the
    leaf up, left to right), folded_root (with the row as received) and verified.
    Repeated rows are leaves of their own; ids, groups and all values may be
    null; other columns are ignored; an empty table gives no rows. A task holds
    `CHILDREN` ** ``levels`` leaves at a time, which doesn't change the result.
    """
    columns, received = list(columns), received or {}
    values = [F.col(f"`{c}`") for c in columns]
    offered = [F.col(f"`{received.get(c, c)}`") for c in columns]
    leaves = docs.select(
        F.col(f"`{group}`").alias("group"), F.col(f"`{order}`").alias("id"),
        row_digest(values).alias("digest"), row_digest(offered).alias("received"),
    )
    leaves = written(placed(written(leaves, "row-digests"), "group", ["id", "digest"]).drop("group"), "leaves")
    trees = _storeys(leaves, levels)
    subroots = trees[-1].select(F.lit(0).alias("all"), F.col("tree").alias("of"), "digest")
    tops = _storeys(written(placed(subroots, "all", ["of"]), "subroots"), levels)
    none = F.array().cast("array<string>")
    root = tops[-1].select("tree", "place", F.lit("").alias("subroot"), F.col("digest").alias("root"), none.alias("left"), none.alias("right"))
    above = _paths(tops, root, levels).drop("tree", "subroot").join(tops[0].select("place", "of", F.col("digest").alias("subroot")), "place")
    above = above.select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("place"), "subroot", "root", "left", "right")
    above = _paths(trees[1:], above, levels) if len(trees) > 1 else above
    checked = _by_block(leaves, levels).cogroup(above.groupBy("tree", "place")).applyInArrow(
        _checked_block(levels), CHECKED.format(leaves.schema["id"].dataType.simpleString())
    )
    return checked.withColumn("verified", F.col("folded_root") == F.col("root")).withColumnRenamed("id", order)
