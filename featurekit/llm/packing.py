"""Training sequences packed along a space-filling curve.

Each document's hashed token counts are projected to a few dimensions, whose
Hilbert key gives documents with similar words neighbouring places. Documents
are sorted by that key and laid end to end, so every sequence is full and holds
related texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurekit.llm.tables import written
from featurekit.llm.tokens import WordTokenizer, tokenizer_file
from featurekit.llm.words import mixed, text_batches
from featurekit.sources.tables import read_table

#: Buckets of the hashed vectors, dimensions they are projected to, and bits of each dimension on the curve.
BUCKETS, DIMENSIONS, BITS = 256, 3, 12

TOKENISED = "row long, id long, curve_key long, n_tokens long, token_bytes binary"


def document_vectors(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Unit vectors of signed, hashed token counts, damped by a square root; zero for texts without tokens."""
    spread = mixed(ids.astype(np.uint64))
    n, doc = len(starts) - 1, np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    place = doc * BUCKETS + (spread % np.uint64(BUCKETS)).astype(np.int64)
    counts = np.bincount(place, 1.0 - 2.0 * (spread >> np.uint64(63)), n * BUCKETS).reshape(n, BUCKETS)
    vectors = np.sign(counts) * np.sqrt(np.abs(counts))
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def projected(vectors: np.ndarray) -> np.ndarray:
    """Random projection to whole coordinates of `BITS` bits."""
    directions = np.random.default_rng(7).standard_normal((BUCKETS, DIMENSIONS))
    side = 1 << BITS
    return np.clip((vectors @ directions / 6 + 0.5) * side, 0, side - 1).astype(np.int64)


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of each point (rows of whole coordinates) on the Hilbert curve through the cube of side 2**bits."""
    x = points.T.copy()
    n = len(x)
    for bit in range(bits - 1, 0, -1):  # undo the rotations and reflections of each level, from the coarsest
        high, low = np.int64(1 << bit), np.int64((1 << bit) - 1)
        for i in range(n):
            flip = (x[i] & high) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(flip, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << bit), (1 << bit) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> bit & 1)
    return key


def _tokenised(spec, end_id: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(spec.value)
        row = TaskContext.get().partitionId() << 40
        for batch in text_batches(batches):
            ids, starts = tokenizer.encode(batch.column("text"))
            keys = hilbert_keys(projected(document_vectors(ids, starts)))
            ends = starts[1:]
            with_end = np.insert(ids, ends, end_id).astype(f"<u{width}")
            at = starts + np.arange(len(starts))
            blob = pa.Array.from_buffers(
                pa.binary(), len(ends), [None, pa.py_buffer((at * width).astype(np.int32)), pa.py_buffer(with_end)]
            )
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + np.arange(len(ends))), batch.column("id"), pa.array(keys), pa.array(np.diff(at)), blob],
                names=["row", "id", "curve_key", "n_tokens", "token_bytes"],
            )
            row += len(ends)

    return run


def _running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the tokens of a sorted partition: where each document starts."""
    part, total = TaskContext.get().partitionId(), 0
    for batch in batches:
        n = batch.column("n_tokens").to_numpy()
        ends = total + np.cumsum(n)
        total = int(ends[-1]) if len(n) else total
        columns = [batch.column("row"), batch.column("n_tokens"), pa.array(np.full(len(n), part)), pa.array(ends - n)]
        yield pa.RecordBatch.from_arrays(columns, names=["row", "n_tokens", "part", "first"])


def pack_documents(
    docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text", length: int = 2048, end_id: int = 1, width: int = 4
) -> DataFrame:
    """Pack all texts into sequences of ``length`` tokens and return their pieces.

    A document is its token ids and ``end_id``; a null or empty text is that one
    id. Documents are cut where a sequence ends. All sequences are full but the
    last. Each row is a piece: id, start and length (in the document's ids),
    doc_tokens, sequence_id and offset (its place in the sequence), and
    token_bytes, its ids as little-endian unsigned integers of ``width`` bytes
    (2 if the vocabulary allows). Rows come in no particular order. Other
    columns of ``docs`` are ignored; repeated rows are packed as often as they
    occur, ids may be null, and an empty table gives no pieces.

    ``tokenizer`` is the path, on the driver, of a file for `WordTokenizer`.
    Only keys and lengths are sorted; the ids move once, to meet their place.
    Equal keys are told apart by row, so that thousands of copies are dealt out
    over several tasks. Only the token total of each sorted partition is
    gathered, to number the tokens across partitions.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as f:
        spec = spark.sparkContext.broadcast(f.read())
    texts = docs.select(F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    tokenised = written(texts.mapInArrow(_tokenised(spec, end_id, width), TOKENISED), "token-ids")
    slim = tokenised.select("row", "curve_key", "n_tokens")
    along = slim.repartitionByRange("curve_key", "row").sortWithinPartitions("curve_key", "row")
    placed = written(along.mapInArrow(_running, "row long, n_tokens long, part long, first long"), "curve-order")
    totals = placed.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    bases = totals.select("part", F.coalesce(before, F.lit(0)).alias("base"))
    first = F.col("first") + F.col("base")
    last = first + F.col("n_tokens") - 1

    def piece(sequence):
        start = F.greatest(first, sequence * length)
        size = F.least(last + 1, (sequence + 1) * length) - start
        return F.struct(
            (start - first).alias("start"), size.alias("length"), F.col("n_tokens").alias("doc_tokens"),
            sequence.alias("sequence_id"), (start - sequence * length).alias("offset"),
            F.substring("token_bytes", ((start - first) * width + 1).cast("int"), (size * width).cast("int")).alias("token_bytes"),
        )

    sequences = F.sequence(F.floor(first / length), F.floor(last / length))
    numbered = placed.join(F.broadcast(bases), "part").select("row", "first", "base")
    pieces = tokenised.join(numbered, "row").select(F.col("id").alias(id), F.explode(F.transform(sequences, piece)).alias("p"))
    return pieces.select(id, "p.*")


def wide_ids(token_bytes: Column) -> Column:
    """Ids of two bytes each as ids of four bytes."""
    return F.unhex(F.regexp_replace(F.hex(token_bytes), "(.{4})", "$10000"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: one row per piece, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"), width=2)
    return pieces.select(
        "doc_id", "start", "length", F.crc32(wide_ids(F.col("token_bytes"))).alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
