"""Token counts of the sections of documents, from one encoding of each whole document."""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.llm.tokens import CACHED_WORDS, tokenizer_file
from featurekit.llm.words import BATCH_BYTES, expanded, split_before
from featurekit.sources.tables import read_table

#: How the byte-level vocabulary splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RULES = ("first", "most")


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Marks white space after something that surely is none: no token reaches across."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    marks = np.zeros(len(data), bool)
    if len(data) > 2:
        letter = (data[1:-1] >= 0x80) & (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)  # two-byte characters from U+00C0 on
        marks[2:] = space[2:] & (((data[1:-1] < 0x80) & ~space[1:-1]) | letter)
    return marks


class LosslessTokenizer:
    """Ids of whole texts under a byte-level vocabulary of ranks, whose tokens together spell the text."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.sizes = np.zeros(max(table.values()) + 1, np.int64)
        for token, rank in table.items():
            self.sizes[rank] = len(token)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and where each text starts among them."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        words, known = split_before(texts, _word_starts), self.known
        packed = []
        for word in words.distinct.to_pylist():
            ids = known.get(word)
            if ids is None:
                ids = known[word] = np.array(self.encoding.encode_ordinary(word), np.int32).tobytes()
            packed.append(ids)
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        ids, ends = expanded(np.frombuffer(b"".join(packed), np.int32), np.cumsum(sizes) - sizes, sizes, words.codes)
        return ids, ends[words.starts]


def owners(starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, rule: str) -> np.ndarray:
    """The section that each token counts for; section ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``.

    Tokens over one section belong to it. Of those over several, ``first`` gives
    a token to the section of its first byte, ``most`` to the one that holds
    most of its bytes, and to the first of equals.
    """
    owner = np.searchsorted(bounds, starts, side="right") - 1
    if rule == "most":
        last = np.searchsorted(bounds, ends - 1, side="right") - 1
        for t in np.flatnonzero(last > owner):
            edges = np.clip(bounds[owner[t] : last[t] + 2], starts[t], ends[t])
            owner[t] += np.argmax(np.diff(edges))
    return owner


def _attributed(ranks, rule: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = LosslessTokenizer(ranks.value)
        for whole in batches:
            rows = max(1, whole.num_rows * BATCH_BYTES // max(whole.nbytes, 1))
            for at in range(0, whole.num_rows, rows):
                batch = whole.slice(at, rows)
                lists = batch.column("sections")
                sections = lists.flatten()
                texts = pc.fill_null(sections.field("text"), "")
                of = np.repeat(np.arange(len(lists)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
                bounds = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy())]).astype(np.int64)
                first = np.searchsorted(of, np.arange(len(lists) + 1))
                data = b"".join(texts.cast(pa.binary()).to_pylist())
                documents = pa.StringArray.from_buffers(
                    len(lists), pa.py_buffer(bounds[first].astype(np.int32)), pa.py_buffer(data)
                )
                ids, _ = tokenizer.encode(documents)
                ends = np.cumsum(tokenizer.sizes[ids])
                starts = ends - tokenizer.sizes[ids]
                owner = owners(starts, ends, bounds, rule)
                crossing = ends > bounds[owner + 1]
                crossing |= starts < bounds[owner]
                n = len(sections)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array(of)), sections.field("name"),
                        pa.array(np.arange(n) - first[of]), pa.array(np.bincount(owner, minlength=n)),
                        pa.array(np.bincount(owner[crossing], minlength=n)),
                    ],
                    names=["id", "name", "section", "n_tokens", "n_crossing"],
                )

    return run


def count_section_tokens(docs: DataFrame, sections: Column, ranks: str, id: str = "doc_id", rule: str = "most") -> DataFrame:
    """Tokens of each section when its whole document is encoded at once.

    ``sections`` is an array of (name, text) that make up a document in order,
    such as its fields or lines; null texts count as empty and a null array as
    no sections. Each token counts for one section by ``rule`` (see `owners`),
    so the counts of a document add up to its length in tokens. ``ranks`` is the
    path, on the driver, of a byte-level vocabulary.

    Returns a row per section: id, section (from 0), name, n_tokens, and
    n_crossing, how many of these also reach into another section. Other columns
    of ``docs`` are ignored, ids may be null and repeated rows stay.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    with open(ranks, "rb") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    parts = docs.select(
        F.col(f"`{id}`").cast("long").alias("id"), sections.cast("array<struct<name:string,text:string>>").alias("sections")
    )
    counted = parts.mapInArrow(_attributed(spec, rule), "id long, name string, section long, n_tokens long, n_crossing long")
    return counted.select(F.col("id").alias(id), "section", "name", "n_tokens", "n_crossing")


def lines_of(text: Column) -> Column:
    """The lines of a text as sections, each with the line break that ends it."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n", -1)
    return F.transform(
        lines,
        lambda line, i: F.struct(
            F.lit("line").alias("name"), F.when(i < F.size(lines) - 1, F.concat(line, F.lit("\n"))).otherwise(line).alias("text")
        ),
    )


def line_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every line of every document, to see which passages a token budget goes to."""
    docs = read_table(spark, base_dir, "documents")
    return count_section_tokens(docs, lines_of(F.col("text")), tokenizer_file("byte_bpe_50k.tiktoken")).drop("name")
