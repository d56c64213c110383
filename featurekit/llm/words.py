"""Words of whole text columns in Arrow batches: runs of characters other than ASCII white space."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Text bytes handled at once, which bounds the memory of a task.
BATCH_BYTES = 4 << 20

#: Longest word, in bytes, that is hashed together with others.
LONG_WORD = 64


class Words(NamedTuple):
    """Words of several texts: text ``i`` has ``codes[starts[i]:starts[i + 1]]``, which index ``distinct``."""

    codes: np.ndarray
    starts: np.ndarray
    distinct: pa.StringArray


def text_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after another, and where each starts (with the end as last entry)."""
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8)[starts[0] : starts[-1]] if data else np.empty(0, np.uint8)
    return held, starts - starts[0]


def per_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring starts."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[starts])


def text_batches(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``most`` bytes of text, at least one row each; null texts become empty.

    Batches without the column have it as a field of their ``row``, which then crosses to Python only once.
    """
    for batch in batches:
        at = batch.schema.get_field_index(column)
        if at < 0:
            at = batch.num_columns
            batch = batch.append_column(column, pc.struct_field(batch.column("row"), column))
        batch = batch.set_column(at, column, pc.fill_null(batch.column(at), ""))
        size = np.cumsum(pc.binary_length(batch.column(at)).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = size[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(size, before + most, side="right")))
            yield batch.slice(start, end - start)
            start = end


def split_words(texts: pa.StringArray, lower: bool = True) -> Words:
    """Words in order, A-Z in lower case unless told otherwise."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    starts = lists.offsets.to_numpy().astype(np.int64)
    starts -= starts[0]
    empty = pc.index(encoded.dictionary, "").as_py()
    if empty >= 0:  # left by white space at either end
        full = codes != empty
        starts = np.concatenate([[0], np.cumsum(full)])[starts]
        codes = codes[full]
    return Words(codes, starts, encoded.dictionary)


def split_before(texts: pa.StringArray, cuts: Callable[[np.ndarray], np.ndarray]) -> Words:
    """Texts cut, without loss, before each byte that ``cuts`` marks among their UTF-8 bytes."""
    data, starts = text_bytes(texts)
    marks = cuts(data)
    marks[starts[:-1][starts[:-1] < len(data)]] = True
    at = np.append(np.flatnonzero(marks), len(data))
    parts = pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data)))
    encoded = parts.dictionary_encode()
    return Words(encoded.indices.to_numpy(zero_copy_only=False), np.searchsorted(at[:-1], starts), encoded.dictionary)


def expanded(values: np.ndarray, first: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``values[first[c] : first[c] + sizes[c]]`` for each code in turn, and where each begins in the result."""
    n = sizes[codes]
    ends = np.concatenate([[0], np.cumsum(n)])
    return values[np.repeat(first[codes] - ends[:-1], n) + np.arange(ends[-1])], ends


def word_hashes(words: pa.StringArray) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process. Words are read eight bytes at a time, very long ones singly."""
    data, starts = text_bytes(words)
    sizes = np.diff(starts)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, np.uint64, padded, strides=(1,))
    out = sizes.astype(np.uint64)
    at = np.flatnonzero(sizes <= LONG_WORD)
    for done in range(0, LONG_WORD, 8):
        left = sizes[at] - done
        unused = (8 * np.maximum(8 - left, 0)).astype(np.uint64)
        out[at] = mixed(out[at] * np.uint64(0x9E3779B97F4A7C15) + (eight[starts[at] + done] << unused))
        at = at[left > 8]
        if not len(at):
            break
    for i in np.flatnonzero(sizes > LONG_WORD):
        out[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i + 1]])
    return out


def hashed_words(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, A-Z in lower case, and where each text starts (with the end as last entry)."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = lists.flatten()
    starts = lists.offsets.to_numpy().astype(np.int64)
    full = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0  # white space at either end leaves empty ones
    return word_hashes(words)[full], np.concatenate([[0], np.cumsum(full)])[starts - starts[0]]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` neighbours, in order. ``hashes`` must be spread over the whole range."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n]
    for k in range(1, length):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[k : n + k]
    return mixed(out)
