"""Exact similarity join of documents on shingles of words, as groups of linked documents.

Two sets that are similar enough share one of their rarest shingles, so only
those few (the prefix) are indexed. An index list holds the sets that have a
shingle in their prefix, by position: where the set order puts it, rarest first.
Lists are cut into blocks of about equal size and position, and blocks that
can't hold linked sets are skipped whole.

Groups of copies would still make lists with a square number of pairs. So each
list first compares its sets only with its head, the set with the fewest rarer
shingles. Linked sets form components, and only sets of different components
need more answers. Those are derived from the head's: with the overlaps of two
sets with the head known, their own overlap is bounded, and most pairs are
settled without comparing them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.llm.components import connected_components
from featurekit.llm.tables import written
from featurekit.llm.words import hashed_words, mixed, run_hashes, text_batches
from featurekit.sources.tables import read_table

#: Counters over which the occurrences of all shingles are spread to order them by rarity, and how many a row holds.
COUNTERS, BLOCK = 1 << 18, 1 << 12

#: Entries of an index list that one task sorts together; longer lists are split.
LIST_PART = 20_000

#: Index entries that one group of lists should hold, and the least number of groups.
GROUP_ENTRIES, LEAST_GROUPS = 1_000_000, 1024

#: Least number of bits that bound from above how many shingles two sets share; larger sets have a bit or two for each shingle.
PARITY_BITS = 1024

#: Steps in which a block of an index list spans a doubling of set sizes, and a set from its first shingle to its last.
SIZE_STEPS, PLACE_STEPS = 8, 64

#: Bits that tell apart documents whose sets are needed.
MARKS = 1 << 24

SUMMARY = "id long, n_shingles long, set_key long, parities array<long>, block int, occurrences array<long>"
ENTRIES = "lists int, shingle array<long>, part array<int>, set_key array<long>, size array<int>, position array<int>"
LISTED = "shingle long, set_key long, size int, position int, head long, head_size int, head_position int"


def _ordered(doc: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The order by document and value. One sort of joined upper bits will do unless they are equal for different values."""
    key = (doc.astype(np.uint64) << np.uint64(48)) | (values >> np.uint64(16))
    order = np.argsort(key)
    same = key[order[1:]] == key[order[:-1]]
    if doc.max(initial=0) >> 16 or np.any(same & (values[order[1:]] != values[order[:-1]])):
        return np.lexsort((values, doc))
    return order


def _shingles(texts: pa.StringArray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in order of their hash, and where each text starts. Shorter texts are one shingle."""
    hashes, begins = hashed_words(texts)
    runs, sizes = run_hashes(hashes, length), np.diff(begins)
    full = np.maximum(sizes - length + 1, 0)
    doc = np.repeat(np.arange(len(sizes)), full)
    runs = runs[np.repeat(begins[:-1] - (np.cumsum(full) - full), full) + np.arange(len(doc))] if len(doc) else runs[:0]
    short = np.flatnonzero((sizes > 0) & (sizes < length))
    if len(short):
        whole = [run_hashes(hashes[begins[i] : begins[i + 1]], sizes[i])[0] + np.uint64(sizes[i]) for i in short]
        runs, doc = np.concatenate([runs, np.array(whole, np.uint64)]), np.concatenate([doc, short])
    order = _ordered(doc, runs)
    runs, doc = runs[order], doc[order]
    new = np.ones(len(doc), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (doc[1:] != doc[:-1])
    return runs[new], np.searchsorted(doc[new], np.arange(len(sizes) + 1))


def _set_keys(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each set, equal for equal sets."""
    with np.errstate(over="ignore"):
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles))])
        sums = total[starts[1:]] - total[starts[:-1]]
        return mixed(sums + np.diff(starts).astype(np.uint64)).view(np.int64)


def _parities(shingles: np.ndarray, starts: np.ndarray) -> pa.Array:
    """For each set, whether an odd number of its shingles falls on each of its bits, as an array of longs."""
    sizes = np.diff(starts)
    widths = np.maximum(PARITY_BITS, 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
    first = np.concatenate([[0], np.cumsum(widths)])
    places = np.repeat(first[:-1], sizes) + (shingles & np.repeat(widths - 1, sizes).astype(np.uint64)).astype(np.int64)
    longs = np.packbits((np.bincount(places, minlength=first[-1]) & 1).astype(np.uint8)).view(np.int64)
    return pa.ListArray.from_arrays(pa.array((first // 64).astype(np.int32)), pa.array(longs))


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(46)).astype(np.int64)


def _summaries(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        names = ["id", "n_shingles", "set_key", "parities", "block", "occurrences"]
        for batch in text_batches(batches):
            shingles, starts = _shingles(batch.column("text"), length)
            counts += np.bincount(_counter(shingles), minlength=COUNTERS)
            n = batch.num_rows
            own = [batch.column("id"), pa.array(np.diff(starts)), pa.array(_set_keys(shingles, starts)), _parities(shingles, starts)]
            yield pa.RecordBatch.from_arrays([*own, pa.nulls(n, pa.int32()), pa.nulls(n, pa.list_(pa.int64()))], names=names)
        blocks = COUNTERS // BLOCK
        empty = [*[pa.nulls(blocks, pa.int64())] * 3, pa.nulls(blocks, pa.list_(pa.int64()))]
        held = pa.ListArray.from_arrays(pa.array(np.arange(blocks + 1, dtype=np.int32) * BLOCK), pa.array(counts))
        yield pa.RecordBatch.from_arrays([*empty, pa.array(np.arange(blocks, dtype=np.int32)), held], names=names)

    return run


def _least_overlap(size: np.ndarray, percent: int) -> np.ndarray:
    """Shingles that a set must share with any set it links to."""
    return (percent * size + 99) // 100


def _prefixes(shared, length: int, percent: int, groups: int):
    """Index entries of the rarest shingles of each set: a row for each group of lists that a batch has entries of."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occurrences = shared.value
        rank = np.empty(COUNTERS, np.uint64)
        rank[np.argsort(occurrences, kind="stable")] = np.arange(COUNTERS, dtype=np.uint64)
        # A counter has its share of all rare shingles besides a frequent one.
        parts_of = 1 + np.maximum(occurrences - int(np.median(occurrences)), 0) // LIST_PART
        for batch in text_batches(batches):
            shingles, starts = _shingles(batch.column("text"), length)
            keys, sizes = _set_keys(shingles, starts), np.diff(starts)
            _, once = np.unique(keys, return_index=True)  # equal sets have equal entries
            wanted = np.zeros(len(keys), bool)
            wanted[once] = True
            doc = np.repeat(np.arange(len(sizes)), sizes)
            rarity = (rank[_counter(shingles)] << np.uint64(46)) | (shingles & np.uint64((1 << 46) - 1))
            order = _ordered(doc, rarity)
            position = np.arange(len(doc)) - starts[doc]
            keep = wanted[doc] & (position <= (sizes - _least_overlap(sizes, percent))[doc])
            picked, doc, position = shingles[order[keep]], doc[keep], position[keep]
            parts = parts_of[_counter(picked)]
            part = np.where(parts > 1, 1 + keys[doc] % parts, 0)  # 0: the list is whole
            group = (mixed(picked + part.astype(np.uint64)) % np.uint64(groups)).astype(np.int64)
            order = np.argsort(group, kind="stable")
            used, first = np.unique(group[order], return_index=True)
            offsets = pa.array(np.append(first, len(group)).astype(np.int32))
            columns = [picked.view(np.int64), part.astype(np.int32), keys[doc], sizes[doc].astype(np.int32), position.astype(np.int32)]
            lists = [pa.ListArray.from_arrays(offsets, pa.array(c[order])) for c in columns]
            yield pa.RecordBatch.from_arrays(
                [pa.array(used.astype(np.int32)), *lists], names=["lists", "shingle", "part", "set_key", "size", "position"]
            )

    return run


def _with_heads(entries: pa.Table) -> pa.Table:
    """The entries of a group of lists beside the first of their list; lists of one set are dropped unless they are part of a longer one."""
    names = ["shingle", "part", "set_key", "size", "position"]
    columns = {n: np.concatenate([c.flatten().to_numpy() for c in entries[n].chunks]) for n in names}
    order = np.lexsort([columns[n] for n in ("set_key", "position", "part", "shingle")])
    columns = {n: c[order] for n, c in columns.items()}
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(columns["shingle"]) != 0) | (np.diff(columns["part"]) != 0)
    once = new.copy()  # equal sets from different batches lie side by side
    once[1:] |= np.diff(columns["set_key"]) != 0
    columns, first = {n: c[once] for n, c in columns.items()}, np.flatnonzero(new[once])
    sizes = np.diff(np.append(first, once.sum()))
    head = np.repeat(first, sizes)
    at = np.flatnonzero((np.repeat(sizes, sizes) > 1) | (columns["part"] > 0))
    own = {n: columns[n][at] for n in ("shingle", "set_key", "size", "position")}
    return pa.table(own | {"head": columns["set_key"][head[at]]} | {f"head_{n}": columns[n][head[at]] for n in ("size", "position")})


def _sets(length: int, wanted):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = wanted.value
        for batch in batches:
            at = batch.column("mark").to_numpy()
            maybe = (marks[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
            for part in text_batches(iter([batch.filter(pa.array(maybe))])):
                shingles, starts = _shingles(part.column("text"), length)
                lists = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(shingles.view(np.int64)))
                keys = pa.array(_set_keys(shingles, starts))
                yield pa.RecordBatch.from_arrays([part.column("id"), keys, lists], names=["id", "set_key", "shingles"])

    return run


def sets_of(keys: DataFrame, members: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """The shingles of the sets in ``keys`` (set_key), each read from one document.

    A bitmap of fixed size tells most other documents apart where they are read,
    so few texts are taken apart again and none is shuffled; a join drops the rest.
    """
    spark = texts.sparkSession
    wanted = written(members.join(keys.distinct(), "set_key", "left_semi").groupBy("set_key").agg(F.min("id").alias("id")), "wanted-sets")
    mark = F.pmod(F.xxhash64("id"), F.lit(MARKS))
    bucket, place = F.bitmap_bucket_number(mark + 1), F.bitmap_bit_position(mark + 1)  # these count from one
    bitmaps = wanted.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(place).alias("bits"))
    held = np.zeros(MARKS // 8, np.uint8)
    for row in bitmaps.collect():  # as many as `MARKS` fill
        held[(row.bucket - 1) * 4096 : row.bucket * 4096] = np.frombuffer(row.bits, np.uint8)
    found = texts.select("id", "text", mark.alias("mark")).mapInArrow(
        _sets(length, spark.sparkContext.broadcast(held)), "id long, set_key long, shingles array<long>"
    )
    # Both steps go by set_key, so the sets are shuffled once.
    return written(found.drop("id").dropDuplicates(["set_key"]).join(wanted, "set_key", "left_semi"), "sets")


def _linked(overlap: Column, size: Column, other: Column, percent: int) -> Column:
    """Whether the overlap is at least ``percent`` of the union, in whole numbers."""
    return (100 + percent) * overlap >= percent * (size + other)


def _possible(a: str, b: str, percent: int) -> Column:
    """Whether two entries of a list can be linked, if its shingle is the first they share: by their sizes and positions."""
    left = [F.col(f"{x}size") - F.col(f"{x}position") for x in (a, b)]
    return _linked(F.least(*left).cast("long"), F.col(f"{a}size").cast("long"), F.col(f"{b}size"), percent)


def _in_blocks(entries: DataFrame) -> DataFrame:
    """Index entries with the ``block`` of their list: those of about the same size and position."""
    step = F.floor(F.log2("size") * SIZE_STEPS) * PLACE_STEPS
    return entries.withColumn("block", (step + F.floor(F.col("position") * PLACE_STEPS / F.col("size"))).cast("int"))


def _open_blocks(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs of blocks (shingle, block, s_block) that may hold linked sets of different components, the second one strangers.

    A block is judged by its smallest set and by the most shingles that one of
    its sets has left, so all others are skipped without pairing their entries.
    A list has few blocks, however many sets it holds.
    """
    blocks = entries.groupBy("shingle", "block").agg(
        F.min("size").cast("long").alias("least"), F.max(F.col("size") - F.col("position")).cast("long").alias("left"),
        F.min("component").alias("low"), F.max("component").alias("high"), F.max(F.col("component") != F.col("main")).alias("strange"),
    )
    others = blocks.where("strange").select("shingle", *(F.col(c).alias(f"s_{c}") for c in ("block", "least", "left", "low", "high")))
    several = (F.least("low", "s_low") != F.greatest("high", "s_high"))
    reachable = _linked(F.least("left", "s_left"), F.col("least"), F.col("s_least"), percent)
    return blocks.join(others, "shingle").where(several & reachable).select("shingle", "block", "s_block")


def _folded(parities: Column, length: Column) -> Column:
    """Parities over fewer bits: a bit of the result stands for all that lie ``length`` longs apart."""
    parts = F.sequence(F.lit(0), (F.size(parities) / length).cast("int") - 1)
    none = F.array_repeat(F.lit(0).cast("long"), length)
    return F.aggregate(parts, none, lambda held, i: F.zip_with(held, F.slice(parities, i * length + 1, length), lambda x, y: x.bitwiseXOR(y)))


def _close(pairs: DataFrame, signs: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (a, a_size, b, b_size) without those whose parities differ in more bits than linked sets have shingles of their own."""
    both = pairs.join(signs.select(F.col("set_key").alias("b"), F.col("parities").alias("b_parities")), "b").join(
        signs.select(F.col("set_key").alias("a"), F.col("parities").alias("a_parities")), "a"
    )
    length = F.least(F.size("a_parities"), F.size("b_parities"))
    folded = [_folded(F.col(c), length) for c in ("a_parities", "b_parities")]
    apart = F.aggregate(F.zip_with(*folded, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, k: n + k)
    size = F.col("a_size").cast("long") + F.col("b_size")
    return both.where(_linked(F.floor((size - apart) / 2), F.col("a_size").cast("long"), F.col("b_size"), percent)).select(*pairs.columns)


def _overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (a, a_size, b, b_size) with the number of shingles that both have."""
    of_b = sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("b_shingles"))
    of_a = sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("a_shingles"))
    common = F.size(F.array_intersect("a_shingles", "b_shingles")).cast("long")
    return pairs.join(of_b, "b").join(of_a, "a").select("a", "a_size", "b", "b_size", common.alias("overlap"))


def linked_documents(
    docs: DataFrame, id: str = "doc_id", text: str = "text", length: int = 5, percent: int = 75
) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` percent.

    A document is the set of its distinct ``length``-word shingles, A-Z in lower
    case; a shorter text is one shingle, a null or blank one an empty set that
    links with nothing. Returns id, n_shingles and component_id, the smallest id
    that links reach. Rows without id are left out; repeated rows stay and are
    linked with each other. Other columns of ``docs`` are ignored.

    No link is lost: every pair is compared, ruled out by exact bounds, or known
    to lie in one component.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{text}`").cast("string").alias("text")).where("id is not null")
    summary = written(texts.mapInArrow(_summaries(length), SUMMARY), "set-summaries")
    members = summary.where("id is not null").select("id", "n_shingles", "set_key")
    signs = written(summary.where("n_shingles > 0").select("set_key", "parities").dropDuplicates(["set_key"]), "parities")
    occurrences = np.zeros(COUNTERS, np.int64)
    counted = summary.where("block is not null").select("block", F.posexplode("occurrences").alias("place", "n")).where("n > 0")
    totals = counted.groupBy((F.col("block") * BLOCK + F.col("place")).alias("counter")).agg(F.sum("n").alias("n")).toArrow()
    occurrences[totals["counter"].to_numpy()] = totals["n"].to_numpy()

    shared = spark.sparkContext.broadcast(occurrences)
    groups = max(LEAST_GROUPS, int(occurrences.sum()) * (100 - percent) // 100 // GROUP_ENTRIES)
    entries = texts.mapInArrow(_prefixes(shared, length, percent, groups), ENTRIES)
    lists = written(entries.groupBy("lists").applyInArrow(_with_heads, LISTED), "index-lists")

    with_head = lists.where("set_key != head").where(_possible("", "head_", percent))
    pairs = with_head.select(F.col("head").alias("a"), F.col("head_size").alias("a_size"), F.col("set_key").alias("b"), F.col("size").alias("b_size"))
    pairs = written(_close(pairs.distinct(), signs, percent), "head-pairs")
    sizes = ["a", "a_size", "b", "b_size"]
    ends = pairs.select(F.col("a").alias("set_key")).union(pairs.select("b"))
    answers = written(_overlaps(pairs, sets_of(ends, members, texts, length)), "head-answers")
    links = answers.where(_linked(F.col("overlap"), F.col("a_size"), F.col("b_size"), percent)).select("a", "b")
    linked = connected_components(links)

    # A set needs further answers only in lists that hold sets of several components. Few pairs of a set and
    # its head stand for many entries, so components are looked up for those, and most lists are left out unread.
    known = answers.select(F.col("a").alias("head"), F.col("b").alias("set_key"), "overlap")
    heads = lists.select("head", "set_key").distinct().join(known, ["head", "set_key"], "left")
    heads = heads.join(linked.select(F.col("node").alias("set_key"), "component"), "set_key", "left")
    heads = heads.join(linked.select(F.col("node").alias("head"), F.col("component").alias("head_component")), "head", "left")
    heads = written(
        heads.select(
            "head", "set_key", F.coalesce("component", "set_key").alias("component"), F.coalesce("head_component", "head").alias("head_component"),
            "overlap",
        ),
        "heads",
    )
    apart = heads.where("component != head_component").select("head", "set_key")
    in_parts = lists.where("set_key = head").groupBy("shingle").count().where("count > 1").select("shingle")
    open_lists = lists.select("shingle", "head", "set_key").join(apart, ["head", "set_key"], "left_semi").select("shingle").union(in_parts).distinct()
    labelled = written(
        lists.select("shingle", "set_key", "size", "position", "head").join(open_lists, "shingle", "left_semi")
        .join(heads.drop("head_component"), ["head", "set_key"])
        .withColumn("overlap", F.when(F.col("head") == F.col("set_key"), F.col("size").cast("long")).otherwise(F.col("overlap"))),
        "labelled-lists",
    )
    mixed_lists = labelled.groupBy("shingle").agg(F.min("component").alias("main"), F.max("component").alias("other")).where("main != other")
    open_entries = written(_in_blocks(labelled.join(mixed_lists.select("shingle", "main"), "shingle")), "open-entries")
    strangers = open_entries.where("component != main").select("shingle", *(F.col(c).alias(f"s_{c}") for c in open_entries.columns if c != "shingle"))
    # Two sets share at most what both share with the head, and what both have besides.
    besides = F.least(F.col("size") - F.col("overlap"), F.col("s_size") - F.col("s_overlap"))
    bound = F.when(F.col("head") == F.col("s_head"), F.least("overlap", "s_overlap") + besides)
    derived = F.coalesce(_linked(bound, F.col("size").cast("long"), F.col("s_size"), percent), F.lit(True))
    once = (F.col("s_component") != F.col("component")) & ((F.col("component") == F.col("main")) | (F.col("s_set_key") < F.col("set_key")))
    facing = open_entries.join(_open_blocks(open_entries, percent), ["shingle", "block"]).join(strangers, ["shingle", "s_block"])
    rest = facing.where(once & _possible("", "s_", percent) & derived)
    rest = rest.select(F.col("set_key").alias("a"), F.col("size").alias("a_size"), F.col("s_set_key").alias("b"), F.col("s_size").alias("b_size"))
    answered = answers.select(*sizes).union(answers.select("b", "b_size", "a", "a_size"))
    further = written(_close(rest.distinct().join(answered, sizes, "left_anti"), signs, percent), "further-pairs")
    if not further.isEmpty():
        ends = further.select(F.col("a").alias("set_key")).union(further.select("b"))
        answers = _overlaps(further, sets_of(ends, members, texts, length))
        more = answers.where(_linked(F.col("overlap"), F.col("a_size"), F.col("b_size"), percent)).select("a", "b")
        linked = connected_components(links.union(more))
    linked = linked.withColumnRenamed("node", "set_key")

    own = F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_key"))
    labelled_docs = members.join(linked, "set_key", "left").select("id", "n_shingles", own.alias("component"))
    least = labelled_docs.where("component is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    return labelled_docs.join(least, "component", "left").select(
        F.col("id").alias(id), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its number of shingles and the group of near copies that it belongs to."""
    return linked_documents(read_table(spark, base_dir, "documents"))
