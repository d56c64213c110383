"""Targets against sharing in plain steps, and taken words against their targets."""

import math
import re

from pyspark.sql import functions as F

from featurekit.llm.mixture import mixed_copies, source_targets


def shared(sizes, weights=(1, 2, 3), most=3):
    """Share the total by weight; hold those above their limit at it and share the excess among the others."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, left = dict.fromkeys(names, 0.0), set(names), float(sum(sizes.values()))
    while open_ and left > 1e-9:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / total
        left = sum(max(target[s] - most * sizes[s], 0) for s in open_)
        for s in list(open_):
            if target[s] >= most * sizes[s]:
                target[s] = most * sizes[s]
                open_.discard(s)
    return target


def test_targets_equal_repeated_sharing(spark):
    for sizes in ({"a": 1000, "b": 10, "c": 1, None: 500, "é": 70, "z": 0}, {"a": 5}, {"a": 0, None: 0}, {"b": 3, "a": 3, "～": 9, "\U0001f44d": 4000}):
        found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
        expected = shared(sizes)
        assert len(found) == len(sizes)
        assert all(math.isclose(row.target, expected[row.source], rel_tol=1e-9, abs_tol=1e-6) for row in found)


def mixed(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("size", F.lit("x")).withColumn("copies", F.lit(9))
    return mixed_copies(docs, **options).collect()


def test_sources_come_near_their_targets_in_whole_copies(spark):
    rows = [(i, ("a", "a", "a", "b", "c", None)[i % 6], "word " * (i * i % 97 + (4000 if i % 300 == 0 else 1))) for i in range(1500)]
    found = mixed(spark, rows)
    assert sorted(r.doc_id for r in found) == list(range(1500))
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text)) for i, _, text in rows}
    totals = {}
    for r in found:
        assert r.size == sizes[r.doc_id] and r.taken == r.copies * r.size <= 3 * r.size
        totals.setdefault((r.source_size, r.target), []).append(r.taken)
    assert len(totals) == 4
    assert all(abs(sum(taken) - target) <= 2 for (_, target), taken in totals.items())
    assert sorted(found) == sorted(mixed(spark, rows)), "another run takes the same"
    assert sorted(found) != sorted(mixed(spark, rows, seed=1)), "another seed takes others"


def test_long_and_short_texts_of_a_large_source_are_drawn_alike(spark):
    rows = [(i, "ab"[i % 2], "word " * (400 if i % 4 < 2 else 1)) for i in range(4000)]
    found = [r for r in mixed(spark, rows, weights=(1, 3))]
    share = {size: sum(r.copies for r in found if r.size == size and r.doc_id % 2 == 0) for size in (1, 400)}
    assert abs(share[1] - 500) < 75 and abs(share[400] - 500) < 75, "half of source a is wanted"


def test_null_empty_and_repeated_rows(spark):
    rows = [(1, None, None), (None, "a", ""), (2, "a", "one two"), (2, "a", "one two"), (None, "b", "\n x \t"), (3, "b", "long text " * 100_000)]
    found = mixed(spark, rows)
    assert len(found) == 6 and all(0 <= r.taken <= 3 * r.size for r in found)
    assert len({r.taken for r in found if r.doc_id == 2}) == 1
    assert mixed(spark, []) == []
