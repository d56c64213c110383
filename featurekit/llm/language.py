"""Language of whole texts, by a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows, each filter keeps its
highest value, and a softmax layer turns these into probabilities. The network
is trained in numpy on a bounded sample; documents are scored window by window
in Arrow batches and get the mean over all their windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurekit.llm.samples import lowest
from featurekit.llm.tables import rows_with_text
from featurekit.llm.words import text_batches, text_bytes
from featurekit.sources.tables import read_table

#: Bytes in a window, widths of the filters, and filters of each width.
WINDOW, WIDTHS, FILTERS = 256, (2, 3, 4), 12

#: Training texts per language.
SAMPLE = 400

UNKNOWN = "und"


class ByteNetwork(NamedTuple):
    """Filter weights by width (place, byte, filter), output weights and bias, and the languages."""

    filters: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray
    languages: list[str]


def _responses(filters: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Each filter's value at each place of each window."""
    places = windows.shape[1] - len(filters) + 1
    total = filters[0][windows[:, :places]]
    for k in range(1, len(filters)):
        total += filters[k][windows[:, k : k + places]]
    return total


def probabilities(network: ByteNetwork, windows: np.ndarray) -> np.ndarray:
    """A row of language probabilities for each window of bytes."""
    pooled = np.concatenate([_responses(f, windows).max(axis=1) for f in network.filters], axis=1)
    scores = np.maximum(pooled, 0) @ network.output + network.bias
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def windows_of(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts in windows (the last of a text is padded with zeros), the text of each, and its bytes."""
    data, starts = text_bytes(texts)
    sizes = np.diff(starts)
    counts = -(-sizes // WINDOW)
    of = np.repeat(np.arange(len(counts)), counts)
    first = np.cumsum(counts) - counts
    padded = np.zeros(len(of) * WINDOW, np.uint8)
    for at, start, size in zip(first * WINDOW, starts, sizes):
        padded[at : at + size] = data[start : start + size]
    used = np.minimum(sizes[of] - (np.arange(len(of)) - first[of]) * WINDOW, WINDOW)
    return padded.reshape(-1, WINDOW), of, used


def train(texts: list[str], labels: list[str], steps: int = 600, batch: int = 32, seed: int = 3) -> ByteNetwork:
    """Fit the network to labelled texts by gradient descent with adaptive steps."""
    languages = sorted(set(labels))
    windows, of, used = windows_of(pa.array(texts, pa.string()))
    wanted = np.array([languages.index(x) for x in labels], int)[of]
    windows, wanted = windows[used >= WINDOW // 8], wanted[used >= WINDOW // 8]
    draw = np.random.default_rng(seed)
    filters = [draw.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    output = draw.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    network = ByteNetwork(filters, output, bias, languages)
    if len(languages) < 2 or not len(windows):
        return network
    squares = [np.full_like(x, 1e-8) for x in (*filters, output, bias)]

    def step(weights: np.ndarray, square: np.ndarray, slope: np.ndarray) -> None:
        square += slope * slope
        weights -= 0.05 * slope / np.sqrt(square)

    for _ in range(steps):
        rows = draw.integers(0, len(windows), batch)
        x, responses = windows[rows], [_responses(f, windows[rows]) for f in filters]
        peaks = [r.argmax(axis=1) for r in responses]
        pooled = np.concatenate([np.take_along_axis(r, p[:, None], 1)[:, 0] for r, p in zip(responses, peaks)], axis=1)
        hidden = np.maximum(pooled, 0)
        error = hidden @ output + bias
        error = np.exp(error - error.max(axis=1, keepdims=True))
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(batch), wanted[rows]] -= 1
        error /= batch
        back = (error @ output.T) * (pooled > 0)
        step(output, squares[-2], hidden.T @ error)
        step(bias, squares[-1], error.sum(axis=0))
        for k, (weights, peak) in enumerate(zip(filters, peaks)):
            slope = np.zeros_like(weights)
            own = back[:, k * FILTERS : (k + 1) * FILTERS]
            for j in range(len(weights)):
                np.add.at(slope[j], (np.take_along_axis(x, peak + j, 1), np.arange(FILTERS)), own)
            step(weights, squares[k], slope)
    return network


def train_on(docs: DataFrame, text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> ByteNetwork:
    """Train on one window of up to ``sample`` different texts (1000 at most) of every language.

    Which texts and where in them is drawn by hash, so the same table gives the
    same network. Rows without text or language don't count.
    """
    spread = F.xxhash64(F.col(f"`{text}`"))
    place = F.pmod(spread, F.greatest(F.length(f"`{text}`") - WINDOW, F.lit(1))) + 1
    labelled = docs.where(F.col(f"`{text}`").isNotNull() & F.col(f"`{lang}`").isNotNull()).select(
        F.col(f"`{lang}`").alias("lang"), spread.alias("spread"),
        F.substr(F.col(f"`{text}`"), place.cast("int"), F.lit(WINDOW)).alias("window"),
    )
    most = min(sample, 1000)
    order = Window.partitionBy("lang").orderBy("spread", "window")
    drawn = lowest(labelled, "lang", "spread", most).distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)
    rows = sorted((r.lang, r.window) for r in drawn.select("lang", "window").collect())
    return train([w for _, w in rows], [x for x, _ in rows])


def _predicted(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network: ByteNetwork = shared.value
        for batch in text_batches(batches):
            texts = batch.column("text")
            windows, of, used = windows_of(texts)
            n, k = len(texts), len(network.languages)
            total = np.zeros((n, k))
            for at in range(0, len(windows) if k else 0, 512):
                part = slice(at, at + 512)
                weighted = probabilities(network, windows[part]) * used[part, None]
                for j in range(k):
                    total[:, j] += np.bincount(of[part], weighted[:, j], n)
            size = np.maximum(pc.binary_length(texts).to_numpy(), 1)
            letters = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
            known = letters.astype(bool) & bool(k)
            best = total.argmax(axis=1) if k else np.zeros(n, int)
            names = np.array([*network.languages, UNKNOWN], object)
            score = total.max(axis=1) / size if k else np.zeros(n)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(names[np.where(known, best, k)], pa.string()), pa.array(np.where(known, np.minimum(score, 1), 0.0))],
                names=["row", "lang_pred", "score"],
            )

    return run


def predict(rows: DataFrame, network: ByteNetwork) -> DataFrame:
    """``rows`` has ``row``, of any type, and ``text``, or only a ``row`` with the string field ``text``.

    The result has ``row``, lang_pred and score.
    The score is the mean probability of the language over the whole text. Texts
    that are null or have no letter are `UNKNOWN` with score 0, as are all if the
    network knows no language.
    """
    shared = rows.sparkSession.sparkContext.broadcast(network)
    schema = rows.select("row", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return rows_with_text(rows).mapInArrow(_predicted(shared), schema)


def held_out(id: Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that no training sees."""
    return F.coalesce(F.crc32(id.cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language and score of every document, from a network trained on three quarters of the labelled ones."""
    docs = read_table(spark, base_dir, "documents")
    out = held_out(F.col("doc_id"), 4, 2)
    rows = docs.select(F.struct("doc_id", out.alias("held_out")).alias("row"), "text")
    return predict(rows, train_on(docs.where(~out))).select("row.*", "lang_pred", "score")
