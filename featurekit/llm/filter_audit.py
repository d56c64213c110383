"""How text filters interact: what each one removes, in every order in which they could be applied.

Documents are first counted by the set of filters that they fail, so that a part
of the corpus is a few weighted sets. A decision diagram asks for one filter
after another; each node holds the weight of the documents that reach it, and
equal nodes are one. Exchanging two neighbouring levels gives the diagram of the
next order, and its path of passed filters gives the steps.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurekit.sources.tables import read_table

#: Names of the document filters: few words, repeated words, many capitals, symbols, copies.
FILTERS = "ABCDE"


class Node(NamedTuple):
    """The weights of all documents at a node, and the nodes of those that pass and fail its filter. None: no documents."""

    weight: tuple[int, ...]
    passed: Node | None = None
    failed: Node | None = None


class Diagram:
    """A decision diagram over sets of failed filters."""

    def __init__(self, masks: dict[tuple[bool, ...], tuple[int, ...]], filters: int):
        self.nodes: dict[tuple[int, int], Node] = {}
        self.size = len(next(iter(masks.values())))
        self.root = self._built(masks, filters, ())

    def _built(self, masks: dict, filters: int, path: tuple[bool, ...]) -> Node | None:
        if len(path) == filters:
            return Node(masks[path]) if path in masks else None
        return self._node(self._built(masks, filters, (*path, False)), self._built(masks, filters, (*path, True)))

    def _node(self, passed: Node | None, failed: Node | None) -> Node | None:
        """The one node with these branches."""
        if passed is None and failed is None:
            return None
        weights = [n.weight for n in (passed, failed) if n]
        node = Node(tuple(map(sum, zip(*weights))), passed, failed)
        return self.nodes.setdefault((id(passed), id(failed)), node)

    def _swapped(self, node: Node | None, level: int) -> Node | None:
        if node is None:
            return None
        if level:
            return self._node(self._swapped(node.passed, level - 1), self._swapped(node.failed, level - 1))
        passed, failed = (n or Node(()) for n in (node.passed, node.failed))
        return self._node(self._node(passed.passed, failed.passed), self._node(passed.failed, failed.failed))

    def swap(self, level: int) -> None:
        """Exchange the filters of a level and the next."""
        self.root = self._swapped(self.root, level)

    def steps(self, filters: int) -> Iterator[tuple[tuple[int, ...], tuple[int, ...]]]:
        """Weights kept and removed by each filter in turn: the branches along the path of documents that pass."""
        none, node = (0,) * self.size, self.root
        for _ in range(filters):
            passed, failed = (node.passed, node.failed) if node else (None, None)
            yield passed.weight if passed else none, failed.weight if failed else none
            node = passed


def neighbour_swaps(n: int) -> Iterator[int]:
    """Places to exchange with the next, one after another, to see every order of ``n`` things once.

    The last thing travels to the front and back; at each end the others move on by one swap.
    """
    if n > 1:
        for turn, inner in enumerate([*neighbour_swaps(n - 1), None]):
            yield from range(n - 2, -1, -1) if turn % 2 == 0 else range(n - 1)
            if inner is not None:
                yield inner + (turn % 2 == 0)


def _audited(filters: Sequence[str], counts: Sequence[str]):
    """All steps of all orders for the weighted sets of one part."""

    def run(rows: pa.Table) -> pa.Table:
        held = rows.to_pylist()
        diagram = Diagram({tuple(r[f] for f in filters): tuple(r[c] for c in counts) for r in held}, len(filters))
        order, found = list(filters), []
        for swap in [None, *neighbour_swaps(len(filters))]:
            if swap is not None:
                diagram.swap(swap)
                order[swap], order[swap + 1] = order[swap + 1], order[swap]
            found += [("".join(order), step, order[step - 1], *both) for step, both in enumerate(diagram.steps(len(filters)), 1)]
        fails = {f: removed[0] for _, step, f, _, removed in found if step == 1}
        alone = {f: removed[0] for _, step, f, _, removed in found if step == len(filters)}
        total = dict.fromkeys(filters, 0)
        for _, _, f, _, removed in found:
            total[f] += removed[0]
        out = [
            {"part": held[0]["part"], "filter_order": names, "step": step, "kept": kept[0], "removed": removed[0], "redundant": fails[f] - removed[0],
             "unique_fails": alone[f], "shapley": total[f]} | {f"{c}_lost": n for c, n in zip(counts[1:], removed[1:])}
            for names, step, f, kept, removed in found
        ]
        return pa.Table.from_pylist(out, pa.schema([
            ("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32()),
            *((c, pa.int64()) for c in ("kept", "removed", "redundant", "unique_fails", "shapley", *(f"{c}_lost" for c in counts[1:]))),
        ]))

    return run


def filter_orders(counted: DataFrame, filters: Sequence[str] = FILTERS, counts: Sequence[str] = ("documents", "good", "toxic")) -> DataFrame:
    """What each filter removes at each step of every order, for each part of a corpus.

    ``counted`` has part (text), a boolean column for each of the ``filters``
    (true: failed; names of one character), and ``counts``, the first of which
    is the number of documents. Rows of equal sets are added up.

    Returns part, filter_order, step (from 1) and, for the filter of that step,
    documents kept after it, removed by it, redundant (failing it, but removed
    before), unique_fails (failing it alone) and shapley (removed, summed over all
    orders); then what it removes of each further count, as NAME_lost. Every part
    has all orders, also if nothing fails. An empty table gives no rows.
    """
    masks = counted.groupBy("part", *filters).agg(*[F.sum(c).cast("long").alias(c) for c in counts])
    lost = "".join(f", {c}_lost long" for c in counts[1:])
    schema = f"part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, shapley long{lost}"
    return masks.groupBy("part").applyInArrow(_audited(filters, counts), schema)


def text_failures(text: Column) -> dict[str, Column]:
    """Whether a text has under 200 words, under half of them distinct, over 3% capitals, or a symbol of markup or code."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """Documents, good and toxic ones among them, by part and failed `FILTERS`; E fails for copies of a text with a smaller id.

    Null texts and parts count as empty ones. Documents without label are
    neither good nor toxic; one of several labels is enough. Repeated rows count
    each. Rows that share the smallest id of a text all pass E; null is the
    smallest. Copies are counted where they are read, so that thousands of them
    meet as a few sums.
    """
    texts = docs.select(F.col(f"`{id}`").alias("id"), F.coalesce(F.col(f"`{part}`"), F.lit("")).alias("part"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    key = F.struct(F.xxhash64("text"), F.xxhash64(F.lit(1), "text")).alias("key")
    failed = texts.select("id", "part", key, *[c.alias(name) for name, c in text_failures(F.col("text")).items()])
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(*[F.max((F.col(c) == 1).cast("long")).alias(n) for c, n in (("quality", "good"), ("toxic", "toxic"))])
    counts, own = ("documents", "good", "toxic"), ("part", "key", *FILTERS[:-1])
    by_id = failed.join(known, "id", "left").groupBy("id", *own).agg(
        F.count(F.lit(1)).alias("documents"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts[1:]]
    )
    by_text = by_id.groupBy(*own).agg(F.min(F.struct("id", *counts)).alias("first"), *[F.sum(c).alias(c) for c in counts])
    is_first = F.col("first.id").eqNullSafe(F.min(F.struct("first.id")).over(Window.partitionBy("key"))["id"])
    passing = [F.when(is_first, F.col(f"first.{c}")).otherwise(0).alias(c) for c in counts]
    split = by_text.select(*own, *[F.col(c).alias(f"all_{c}") for c in counts], *passing)
    both = F.array(
        F.struct(F.lit(False).alias("E"), *[F.col(c) for c in counts]),
        F.struct(F.lit(True).alias("E"), *[(F.col(f"all_{c}") - F.col(c)).alias(c) for c in counts]),
    )
    return split.select("part", *FILTERS[:-1], F.explode(both).alias("counted")).select("part", *FILTERS[:-1], "counted.*").where("documents > 0")


def document_filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five document filters in all 120 orders, by language."""
    return filter_orders(failure_counts(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")))
