"""Filter orders against applying the filters one after another."""

import itertools
import re

from pyspark.sql import functions as F

from featurekit.llm.filter_audit import FILTERS, failure_counts, filter_orders, neighbour_swaps


def test_swaps_visit_every_order_once():
    for n in range(1, 6):
        order = list(range(n))
        seen = {tuple(order)}
        for at in neighbour_swaps(n):
            order[at], order[at + 1] = order[at + 1], order[at]
            seen.add(tuple(order))
        assert len(seen) == len(list(itertools.permutations(range(n)))) == 1 + len(list(neighbour_swaps(n)))


def one_after_another(docs, labels):
    """Rows are (doc_id, lang, text); labels map ids to (quality, toxic)."""

    def fails(row):
        text = row[2] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        smaller = any((other[2] or "") == text and (other[0] is None, other[0] or 0) != (row[0] is None, row[0] or 0)
                      and (other[0] is None or (row[0] is not None and other[0] < row[0])) for other in docs)
        tests = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 bool(re.search(r"[#$%&*|]", text)), smaller)
        return {f for f, failed in zip(FILTERS, tests) if failed}

    expected = []
    for part in {row[1] or "" for row in docs}:
        own = [(fails(row), labels.get(row[0], (0, 0))) for row in docs if (row[1] or "") == part]
        rows, shapley = [], dict.fromkeys(FILTERS, 0)
        for order in itertools.permutations(FILTERS):
            left = own
            for step, f in enumerate(order, 1):
                removed, left = [d for d in left if f in d[0]], [d for d in left if f not in d[0]]
                shapley[f] += len(removed)
                redundant = sum(f in d[0] for d in own) - len(removed)
                lost = [sum(d[1][i] == 1 for d in removed) for i in (0, 1)]
                rows.append(["".join(order), step, len(left), len(removed), redundant, sum(d[0] == {f} for d in own), *lost, f])
        expected += [(part, *row[:-1], shapley[row[-1]]) for row in rows]
    return sorted(expected)


def audited(spark, docs, labels):
    frame = spark.createDataFrame(docs, "doc_id long, lang string, text string").withColumn("part", F.lit("x")).withColumn("good", F.lit(7))
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()], "doc_id long, quality long, toxic long")
    found = filter_orders(failure_counts(frame, marks))
    return sorted(map(tuple, found.select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley").collect()))


def test_all_orders_equal_filters_applied_in_turn(spark):
    words = [f"w{i}" for i in range(250)]
    texts = [" ".join(words), " ".join(words[:50] * 5), " ".join(w.upper() for w in words), " ".join(words) + " #", "Short #", "", None, "\n a\tb ", " ".join(words)]
    docs = [(i * 5 % 23, (None, "", "en", "de")[i % 4], texts[i % len(texts)]) for i in range(22)]
    docs += [docs[3], (None, "en", "Short #"), (100, "en", "long text " * 50_000)]
    labels = {i: (i % 2, int(i % 3 == 0)) for i in range(0, 20, 2)}
    assert audited(spark, docs, labels) == one_after_another(docs, labels)


def test_parts_without_failures_have_all_orders(spark):
    docs = [(1, "en", " ".join(f"w{i}" for i in range(200)))]
    found = audited(spark, docs, {})
    assert len(found) == 600 and {row[3:] for row in found} == {(1, 0, 0, 0, 0, 0, 0)}


def test_empty_tables(spark):
    assert audited(spark, [], {}) == []
