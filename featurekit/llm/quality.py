"""Quality filter: fixed repetition rules, then a calibrated classifier on hashed n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurekit.llm.samples import lowest
from featurekit.llm.tables import rows_with_text
from featurekit.llm.words import (
    Words, mixed, per_text, run_hashes, split_before, split_words, text_batches, text_bytes, word_hashes,
)
from featurekit.sources.tables import read_table

#: Hash buckets for words and for runs of `GRAM` bytes, training rows per label, and the least probability to keep.
BUCKETS, GRAM, SAMPLE, KEEP = 2048, 4, 1000, 0.3

SYMBOLS = "#*$%&|<>"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class QualityModel(NamedTuple):
    """Weights of the word and byte-run buckets, and slope and offset that turn their sum into a log-odds."""

    words: np.ndarray
    grams: np.ndarray
    slope: float
    offset: float


def _white(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def _repeated_words(words: Words) -> np.ndarray:
    """Per text, words that lie in some run of three found at least twice in it."""
    n, sizes = len(words.codes), np.diff(words.starts)
    flagged = np.zeros(n, bool)
    if n >= 3:
        doc = np.repeat(np.arange(len(sizes)), sizes)
        at = np.flatnonzero(doc[2:] == doc[:-2])
        keys = run_hashes(mixed(words.codes.astype(np.uint64) + np.uint64(1)), 3)[at] + mixed(doc[at].astype(np.uint64) + np.uint64(1))
        _, place, found = np.unique(keys, return_inverse=True, return_counts=True)
        at = at[found[place] > 1]
        for k in range(3):
            flagged[at + k] = True
    return per_text(flagged, words.starts)


def _repeated_lines(texts: pa.StringArray) -> np.ndarray:
    """Per text, lines with a word that equal an earlier line."""

    def after_breaks(data: np.ndarray) -> np.ndarray:
        marks = np.zeros(len(data), bool)
        marks[1:] = data[:-1] == 10
        return marks

    lines = split_before(texts, after_breaks)
    plain = pc.replace_substring(lines.distinct, "\n", "").dictionary_encode()  # a last line has no break
    with_word = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(plain.dictionary)), 0).to_numpy(zero_copy_only=False)
    codes = plain.indices.to_numpy(zero_copy_only=False)[lines.codes]
    doc = np.repeat(np.arange(len(texts)), np.diff(lines.starts))
    keep = with_word[codes] if len(codes) else np.zeros(0, bool)
    doc, codes = doc[keep], codes[keep]
    distinct = np.unique(doc * (len(plain.dictionary) + 1) + codes) // (len(plain.dictionary) + 1)
    return np.bincount(doc, minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))


def measures(texts: pa.StringArray, words: Words) -> dict[str, np.ndarray]:
    """The counts named in `MEASURES`, per text."""
    data, starts = text_bytes(texts)
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS.encode())] = True
    return {
        "n_words": np.diff(words.starts),
        "word_chars": per_text(((data & 0xC0) != 0x80) & ~_white(data), starts),
        "n_symbols": per_text(symbol[data], starts),
        "n_dup_lines": _repeated_lines(texts),
        "n_repeat_words": _repeated_words(words),
    }


def _buckets(texts: pa.StringArray, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of each word; bucket of each run of bytes and the text it begins in."""
    by_word = (word_hashes(words.distinct) % np.uint64(BUCKETS)).astype(np.int64)
    data, starts = text_bytes(texts)
    n = max(len(data) - GRAM + 1, 0)
    packed = np.zeros(n, np.uint32)
    for k in range(GRAM):
        packed = packed << np.uint32(8) | data[k : k + n]
    grams = (packed * np.uint32(0x9E3779B1)) >> np.uint32(32 - 11)
    ends = np.minimum(np.maximum(starts[1:] - GRAM + 1, starts[:-1]), n)  # runs within their text
    return by_word[words.codes], grams, np.stack([np.minimum(starts[:-1], n), ends])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Share of each text's words and byte runs in each bucket."""
    for batch in text_batches(batches):
        texts = batch.column("text")
        words = split_words(texts, lower=False)
        by_word, grams, (first, end) = _buckets(texts, words)
        rows = []
        for i in range(len(texts)):
            own, runs = by_word[words.starts[i] : words.starts[i + 1]], grams[first[i] : end[i]]
            shares = [np.bincount(x, minlength=BUCKETS) / max(len(x), 1) for x in (own, runs)]
            rows.append(np.concatenate(shares).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(rows, pa.binary())], names=["quality", "features"])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(features: np.ndarray, quality: np.ndarray, steps: int = 300) -> QualityModel:
    """Logistic regression on four fifths of the rows, calibrated on the rest; both labels weigh the same."""
    scale = 1 / np.sqrt((features**2).mean(axis=0) + 1e-8)
    held = np.arange(len(quality)) % 5 == 4
    x, y = features[~held] * scale, quality[~held]
    share = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9)) / len(y)
    weights, bias, square = np.zeros(x.shape[1]), 0.0, np.full(x.shape[1], 1e-8)
    for _ in range(steps):
        error = (_logistic(x @ weights + bias) - y) * share
        slope = x.T @ error + 1e-4 * weights
        square += slope**2
        weights -= 0.05 * slope / np.sqrt(square)
        bias -= error.sum()
    raw, y = features[held] @ (weights * scale) + bias, quality[held]
    slope, offset = 1.0, 0.0
    if 0 < y.sum() < len(y):
        share = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean())) / len(y)
        for _ in range(500):
            error = (_logistic(slope * raw + offset) - y) * share
            slope, offset = max(slope - 0.2 * float(error @ raw), 0.05), offset - 0.2 * float(error.sum())
    folded = (weights * scale).astype(np.float32)
    return QualityModel(folded[:BUCKETS], folded[BUCKETS:], slope, slope * bias + offset)


def train_on(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel | None:
    """Train on up to ``sample`` (1000 at most) documents with quality 1 and as many with 0, drawn by hash of their id.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality. None if the
    labelled documents don't show both.
    """
    most = min(sample, 1000)
    order = Window.partitionBy("quality").orderBy("spread", "doc_id")
    known = docs.where("text is not null").select("doc_id").join(labels.where("quality in (0, 1)"), "doc_id")
    known = known.select("doc_id", F.col("quality").cast("long").alias("quality"), F.xxhash64("doc_id").alias("spread"))
    drawn = lowest(known, "quality", "spread", most).withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)
    drawn = drawn.select("doc_id", "quality")
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("quality", "text")
    found = sorted((r.quality, bytes(r.features)) for r in rows.mapInArrow(_features, "quality long, features binary").collect())
    quality = np.array([q for q, _ in found], float)
    if not 0 < quality.sum() < len(quality):
        return None
    features = np.frombuffer(b"".join(f for _, f in found), np.float32).reshape(len(found), -1)
    shuffled = np.random.default_rng(5).permutation(len(found))
    return fit(features[shuffled], quality[shuffled])


def _scored(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: QualityModel | None = shared.value
        for batch in text_batches(batches):
            texts = batch.column("text")
            words = split_words(texts, lower=False)
            found = measures(texts, words)
            good = np.ones(len(texts))
            if model:
                by_word, grams, (first, end) = _buckets(texts, words)
                total = per_text(model.words[by_word].astype(float), words.starts) / np.maximum(found["n_words"], 1)
                running = np.concatenate([[0], np.cumsum(model.grams[grams], dtype=float)])
                total += (running[end] - running[first]) / np.maximum(end - first, 1)
                good = _logistic(model.slope * total + model.offset)
            columns = [batch.column("row"), *(pa.array(found[m].astype(np.int64)) for m in MEASURES), pa.array(good)]
            yield pa.RecordBatch.from_arrays(columns, names=["row", *MEASURES, "quality_score"])

    return run


def judge(rows: DataFrame, model: QualityModel | None, min_words: int = 50, max_repeated: int = 50, keep: float = KEEP) -> DataFrame:
    """``rows`` has ``row``, of any type, and ``text``, or only a ``row`` with the string field ``text``.

    The result has ``row``, `MEASURES`, quality_score, base_failed and kept.
    A text fails the base rules with fewer than ``min_words`` words, or when more
    than ``max_repeated`` percent of them lie in repeated runs of three. Others
    are kept from a probability of ``keep`` on; all of them without a model. Null
    texts have no words.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)
    schema = rows.select("row", *(F.lit(0).cast("long").alias(m) for m in MEASURES), F.lit(0.0).alias("quality_score")).schema
    scored = rows_with_text(rows).mapInArrow(_scored(shared), schema)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return scored.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("quality_score") >= keep))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repetition counts, quality score and verdict for every document."""
    docs = read_table(spark, base_dir, "documents")
    model = train_on(docs, read_table(spark, base_dir, "labels"))
    judged = judge(docs.select(F.struct("doc_id").alias("row"), "text"), model)
    return judged.select("row.*", *MEASURES, "base_failed", "kept", "quality_score")
