"""Language-model scores from a log-frequency Bloom filter.

The filter holds word and word-pair counts of the whole training corpus,
rounded down to powers of two: a gram with a count of level j was put in once
for each level up to j, and probing level after level until one is missing
gives its count back. It grows with the corpus and is sent to every worker in
parts, of which a task holds one at a time. Exact counts of single words never
leave the cluster: frequent words are few by definition and travel with the
filter, the others are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.llm.tables import written
from featurekit.llm.words import mixed, split_words, text_batches, word_hashes
from featurekit.sources.tables import read_table

#: Bits of the filter that a task holds at once, probes of a level, and least number of bits for every entry.
FILTER_BITS, PROBES, BITS_PER_ENTRY = 1 << 28, 5, 12

#: Text bytes that are scored at once, and grams that are looked up at once; both bound the memory of a task.
SCORED_BYTES, LOOKED_UP = 4 << 20, 1 << 18

#: A word is frequent if it makes up one token in so many; there are at most so many of them.
FREQUENT = 1_000_000

#: Share of the word-pair estimate in a probability; single words get the rest.
PAIR_WEIGHT = 0.2

#: Hashes that stand for the start and the end of a text.
START, END = np.uint64(0x5BD1E995), np.uint64(0x1B873593)


class CountFilter(NamedTuple):
    """Rounded gram counts. Grams belong to shards; each has its bits in one of the parts, or in none (-1) if it has no grams."""

    parts: list[Broadcast]
    part: np.ndarray
    start: np.ndarray
    size: np.ndarray

    def counts(self, grams: np.ndarray) -> np.ndarray:
        """The count of each gram, rounded down to a power of two; 0 for unknown ones."""
        found = np.zeros(len(grams), np.int64)
        for i, shared in enumerate(self.parts):
            bits = shared.value
            for first in range(0, len(grams), LOOKED_UP):
                self._look_up(i, bits, grams[first : first + LOOKED_UP], found[first : first + LOOKED_UP])
            if len(self.parts) > 1 and hasattr(shared, "_path"):
                vars(shared).pop("_value", None)  # a broadcast keeps what it has read, but can read it again
        return found

    def _look_up(self, part: int, bits: np.ndarray, grams: np.ndarray, found: np.ndarray) -> None:
        """Put the counts of the grams that belong to a part into ``found``."""
        shard, low = gram_places(grams, len(self.part))
        active, level = np.flatnonzero(self.part[shard] == part), 0
        while len(active):
            for probe in range(PROBES):
                own = shard[active]
                at = probed_bits(low[active], level, probe, self.size[own]) + self.start[own]
                active = active[(bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1]
            found[active] = 1 << level
            level += 1


def gram_places(grams: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Shard of each gram, from the upper bits of its hash, and the lower 32 bits."""
    return ((grams >> np.uint64(40)) % np.uint64(shards)).astype(np.int64), (grams & np.uint64(0xFFFFFFFF)).astype(np.uint64)


def probed_bits(low: np.ndarray, level: int, probe: int, size: int | np.ndarray) -> np.ndarray:
    """Place of one probe of a level within a shard's bits."""
    salt = np.uint64((level * PROBES + probe + 1) << 32)
    return (mixed(low | salt) % np.uint64(size)).astype(np.int64)


def pairs(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    return mixed(mixed(before) * np.uint64(3) + after)


def _with_ends(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens (words, then the end of each text), of the token before each, and the text of each."""
    words = split_words(batch.column("text"))
    tokens = np.insert(word_hashes(words.distinct)[words.codes], words.starts[1:], END)
    first = words.starts[:-1] + np.arange(batch.num_rows)
    before = np.concatenate([[START], tokens[:-1]]).astype(np.uint64)
    before[first] = START
    return tokens, before, np.repeat(np.arange(batch.num_rows), np.diff(words.starts) + 1)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        tokens, n = np.unique(_with_ends(batch)[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(n)], names=["word", "n"])


def _gram_counts(shards: int):
    """A row for each shard that a batch has grams of, with the lower bits of their hashes and their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            tokens, before, _ = _with_ends(batch)
            grams, n = np.unique(np.concatenate([mixed(tokens), pairs(before, tokens)]), return_counts=True)
            shard, low = gram_places(grams, shards)
            order = np.argsort(shard, kind="stable")
            starts = np.searchsorted(shard[order], np.arange(shards + 1)).astype(np.int32)
            lists = [
                pa.ListArray.from_arrays(pa.array(starts), pa.array(x[order]))
                for x in (low.astype(np.uint32).view(np.int32), n.astype(np.int32))
            ]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(shards, dtype=np.int32)), *lists], names=["shard", "low", "n"])

    return run


def _filled(least: int):
    """Sum the counts of a shard and put them into its bits, which are at least so many and enough for all levels."""

    def run(table: pa.Table) -> pa.Table:
        low = np.concatenate([c.flatten().to_numpy() for c in table["low"].chunks]).view(np.uint32)
        n = np.concatenate([c.flatten().to_numpy() for c in table["n"].chunks])
        grams, place = np.unique(low, return_inverse=True)
        levels = np.log2(np.maximum(np.bincount(place, n, len(grams)), 1)).astype(np.int64) + 1
        size = -(-max(least, int(levels.sum()) * BITS_PER_ENTRY) // 8) * 8
        bits = np.zeros(size, bool)
        for level in range(int(levels.max(initial=0))):
            held = grams[levels > level].astype(np.uint64)
            for probe in range(PROBES):
                bits[probed_bits(held, level, probe, size)] = True
        packed = np.packbits(bits, bitorder="little").tobytes()
        return pa.table({"shard": table["shard"][:1], "bits": pa.array([packed], pa.binary())})

    return run


def build_filter(texts: DataFrame, tokens: int, bits: int = FILTER_BITS) -> CountFilter:
    """The filter of all words and word pairs of ``texts`` (text), which have about that many tokens.

    Shards grow in number with the corpus so that each fits one task. Only the
    finished bits reach the driver, which sends them on in parts of up to
    ``bits``, or of one shard if that is larger.
    """
    shards = 1 << max(math.ceil(math.log2(max(tokens, 1) / 2_000_000)), 4)
    counted = texts.select("text").mapInArrow(_gram_counts(shards), "shard int, low array<int>, n array<int>")
    filled = counted.where("size(low) > 0").groupBy("shard").applyInArrow(_filled(bits // shards), "shard int, bits binary")
    part, start, size = np.full(shards, -1), np.zeros(shards, np.int64), np.ones(shards, np.int64)
    parts: list[Broadcast] = []
    held = bytearray()

    def send() -> None:
        parts.append(texts.sparkSession.sparkContext.broadcast(np.frombuffer(bytes(held), np.uint8)))
        held.clear()

    for row in filled.toLocalIterator():
        if held and (len(held) + len(row.bits)) * 8 > bits:
            send()
        part[row.shard], start[row.shard], size[row.shard] = len(parts), len(held) * 8, len(row.bits) * 8
        held += row.bits
    if held:
        send()
    return CountFilter(parts, part, start, size)


class Model(NamedTuple):
    """The frequent words with their exact counts, and the divisor of word probabilities."""

    words: np.ndarray
    counts: np.ndarray
    divisor: float
    documents: int


PARTIAL = "id long, word long, n long, unpaired long, n_tokens long, n_known long, base double, score double"


def _partial_scores(shared, grams: CountFilter, pair_weight: float):
    """Per text a row of sums over frequent words and known pairs, and a row for each of its other words.

    The sums are complete, so the word of their row doesn't matter.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: Model = shared.value
        names = [f.split()[0] for f in PARTIAL.split(", ")]

        def exact(tokens: np.ndarray) -> np.ndarray:
            """Exact counts of frequent words, -1 for others."""
            if not len(model.words):
                return np.full(len(tokens), -1)
            at = np.minimum(np.searchsorted(model.words, tokens), len(model.words) - 1)
            return np.where(model.words[at] == tokens, model.counts[at], -1)

        for batch in text_batches(batches, most=SCORED_BYTES):
            tokens, before, doc = _with_ends(batch)
            distinct, code = np.unique(tokens, return_inverse=True)
            sure = exact(distinct)
            found = grams.counts(np.concatenate([mixed(distinct), pairs(before, tokens)]))
            rounded = np.where(sure < 0, found[: len(distinct)], sure)
            most = np.where(sure < 0, 2 * rounded, sure)[np.concatenate([[0], code[:-1]])]
            most = np.where(before == START, model.documents, most)
            frequent, least = sure[code] >= 0, rounded[code]
            pair = np.where((most > 0) & (least > 0), found[len(distinct) :], 0)
            paired = pair > 0
            word = (least + 0.5) / model.divisor
            with np.errstate(divide="ignore"):
                mix = pair_weight * np.minimum(pair, most) / np.maximum(most, 1) + (1 - pair_weight) * word
            n, settled = batch.num_rows, frequent | paired
            sums = [
                np.bincount(doc, minlength=n),
                np.bincount(doc[frequent & (least > 0)], minlength=n),
                np.bincount(doc[frequent], np.log10(word[frequent]), n).astype(float),
                np.bincount(doc[settled], np.log10(mix[settled]), n).astype(float),
            ]
            empty = pa.nulls(n, pa.int64())
            anywhere = pa.array(mixed(np.arange(n, dtype=np.uint64) + tokens[0]).view(np.int64))  # spreads rows that need no count
            yield pa.RecordBatch.from_arrays([batch.column("id"), anywhere, empty, empty, *map(pa.array, sums)], names=names)
            other = np.flatnonzero(~frequent)
            keys, place, count = np.unique(doc[other] * len(distinct) + code[other], return_inverse=True, return_counts=True)
            unpaired = np.bincount(place, ~paired[other], len(keys)).astype(np.int64)
            ids = batch.column("id").take(pa.array(keys // len(distinct)))
            words = pa.array(distinct[keys % len(distinct)].view(np.int64))
            rest = [pa.nulls(len(keys), t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.float64())]
            yield pa.RecordBatch.from_arrays([ids, words, pa.array(count), pa.array(unpaired), *rest], names=names)

    return run


def score_documents(
    docs: DataFrame, train: Column, id: str = "doc_id", text: str = "text", pair_weight: float = PAIR_WEIGHT, bits: int = FILTER_BITS
) -> DataFrame:
    """log10 probabilities of all texts under a model of those for which ``train`` is true.

    Tokens are words, A-Z in lower case, and one end per text; a null text has
    the end alone. A word has the probability (count + 0.5) / (all tokens + 0.5 *
    (distinct tokens + 1)). After a known pair its share is added, taken from
    rounded counts. Rounding never raises a probability, so those of all words
    after another sum up to one at most, but for rare false hits of the filter.

    Returns id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (words alone) and score. Rows that share an id count as one
    document. Without training texts every token has the same probability.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{text}`").cast("string").alias("text"), F.coalesce(train, F.lit(False)).alias("train")
    )
    learnt = texts.where("train").select("text")
    words = written(learnt.mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("n").alias("distinct")).first()
    ends = words.where(F.col("word") == int(END)).first()
    known = words.where(F.col("n") * FREQUENT >= total.tokens).toLocalIterator()
    frequent = np.array([(r.word, r.n) for r in known], np.int64).reshape(-1, 2)
    hashes, counts = frequent[:, 0].astype(np.uint64), frequent[:, 1]
    order = np.argsort(hashes)
    divisor = total.tokens + 0.5 * (total.distinct + 1)
    model = spark.sparkContext.broadcast(Model(hashes[order], counts[order], divisor, ends.n if ends else 0))
    grams = build_filter(learnt, total.tokens, bits)
    partial = texts.select("id", "text").mapInArrow(_partial_scores(model, grams, pair_weight), PARTIAL)
    joined = partial.join(words.withColumnRenamed("n", "count"), "word", "left")
    probability = F.log10((F.coalesce("count", F.lit(0)) + 0.5) / divisor)
    known = F.when(F.col("count") > 0, F.col("n")).otherwise(0)
    by_id = joined.groupBy("id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.coalesce("n_known", known)).alias("n_known"),
        F.sum(F.coalesce("base", F.col("n") * probability)).alias("base_score"),
        F.sum(F.coalesce("score", F.col("unpaired") * (probability + math.log10(1 - pair_weight)))).alias("score"),
    )
    return by_id.select(F.col("id").alias(id), "n_tokens", "n_known", F.lit(total.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all documents by a model of four fifths of them; the rest shows how it does on unseen texts."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scores = score_documents(read_table(spark, base_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
