"""The dataset manifest against one that is hashed in full, row by row."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from featurekit.llm.manifest import checked_rows


def digest(text):
    return sha256(text.encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def whole_trees(rows, received):
    """The expected result, with every changed tree built anew. Rows are (doc_id, source, text)."""

    def levels(nodes):
        below = []
        while len(nodes) > 1:
            below.append(nodes)
            nodes = [digest("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
        return below, nodes[0]

    def leaf(row, text):
        return digest("".join(map(field, (row[0], row[1], text))))

    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    for own in groups.values():
        own.sort(key=lambda row: (row[0] is not None, row[0] or 0, leaf(row, row[2])))
    leaves = {s: [leaf(row, row[2]) for row in groups[s]] for s in names}
    top, root = levels([levels(leaves[s])[1] for s in names])
    expected = []
    for at, name in enumerate(names):
        below, subroot = levels(leaves[name])
        for i, row in enumerate(groups[name]):
            proof = ""
            for nodes, place in [(n, i // 3**k) for k, n in enumerate(below)] + [(n, at // 3**k) for k, n in enumerate(top)]:
                first = place - place % 3
                proof += "".join(nodes[first:place] + nodes[place + 1 : first + 3])
            changed = leaves[name][:i] + [leaf(row, received(row[2]))] + leaves[name][i + 1 :]
            others = [levels(changed)[1] if s == name else levels(leaves[s])[1] for s in names]
            new_root = levels(others)[1]
            expected.append((row[0], leaf(row, row[2]), subroot, root, proof, new_root, new_root == root))
    return expected


def compared(spark, rows, levels):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    docs = docs.withColumn("received", F.translate("text", "\n", "")).withColumn("tree", F.lit("other")).withColumn("digest", F.lit(1))
    found = checked_rows(docs, ("doc_id", "source", "text"), received={"text": "received"}, levels=levels)
    expected = whole_trees(rows, lambda text: text and text.replace("\n", ""))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_proofs_equal_whole_trees_for_any_block_size(spark, levels):
    rows = [(i * 7 % 101, "abcde"[min(i % 9, 4)], f"line {i}\nend" if i % 3 else f"line {i}") for i in range(40)]
    compared(spark, rows, levels)


def test_null_repeated_and_long_rows(spark):
    rows = [(1, None, None), (1, None, None), (None, "", ""), (None, "é", "\n"), (3, "é", "long\ntext " * 100_000), (2, "\U0001f44d", "ok"), (2, "～", "-")]
    compared(spark, rows, 1)


def test_a_single_row_is_its_own_root(spark):
    compared(spark, [(5, "a", "one\ntwo")], 8)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert checked_rows(docs, ("doc_id", "source", "text")).collect() == []
