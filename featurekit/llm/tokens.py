"""Token ids of whole texts, encoding each distinct word once."""

from __future__ import annotations

import os
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from featurekit.llm.words import expanded, split_words

#: Words whose ids a worker keeps between batches.
CACHED_WORDS = 700_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, int]:
    """The characters by which byte-level vocabularies write bytes: visible Latin-1 as it is, others from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: b for b in shown} | {b: 256 + i for i, b in enumerate(hidden)}


class WordTokenizer:
    """Ids of texts under a tokenizer that drops white space, so that words are independent of each other.

    ``spec`` is the content of a ``tokenizers`` JSON file whose vocabulary is
    byte-level, lower case and split between letters and punctuation. Plain
    words go straight to its merge model; the tokenizer itself encodes others.
    """

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.known: dict[str, bytes] = {}
        self.other: dict[str, bytes] = {}

    def _plain(self, word: str) -> bytes | None:
        """Ids of a word of composed letters, in which only case needs normalising."""
        lowered = word.lower()
        ids = self.known.get(lowered)
        if ids is None:
            letters = lowered
            if not letters.isascii():
                if max(letters) >= "ɐ" or not letters.isalpha():
                    return None
                letters = letters.encode().decode("latin-1").translate(self.letters)
            ids = self.known[lowered] = array("i", [t.id for t in self.model.tokenize(letters)]).tobytes()
        return ids

    def _ids(self, word: str) -> bytes:
        """Ids of a word, split between letters and final punctuation as the tokenizer does."""
        core = word.rstrip(".,;:!?")
        ids = self._plain(core) if core.isalpha() else None
        if ids is None:
            core, ids = "", b""
        tail = word[len(core) :]
        if tail:
            end = self.other.get(tail)
            if end is None:
                end = self.other[tail] = array("i", self.tokenizer.encode(tail, add_special_tokens=False).ids).tobytes()
            ids += end
        return ids

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and where each text starts among them (with the end as last entry)."""
        for cache in (self.known, self.other):
            if len(cache) > CACHED_WORDS:
                cache.clear()
        words = split_words(texts, lower=False)
        packed = [self._ids(w) for w in words.distinct.to_pylist()]
        ids = np.frombuffer(b"".join(packed), np.int32)
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        first = np.cumsum(sizes) - sizes
        all_ids, ends = expanded(ids, first, sizes, words.codes)
        return all_ids, ends[words.starts]
