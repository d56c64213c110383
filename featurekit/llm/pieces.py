"""Subword pieces of whole texts by best-path segmentation, and back.

A text is a row of marked words: spaces, written as the mark, and what follows
them. Pieces never reach across marked words, so each distinct word is segmented
once. Sorted words are a depth-first walk through their trie: a word keeps the
forward scores of the prefix that it shares with the one before.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from featurekit.llm.tokens import CACHED_WORDS, tokenizer_file
from featurekit.llm.words import expanded, split_before, text_batches
from featurekit.sources.tables import read_table

#: Written for a space. A text's own mark is cut out as a word and spelled in bytes.
MARK = "▁"


def read_pieces(model: SentencePieceProcessor) -> tuple[dict[str, tuple[int, float]], list[int]]:
    """Pieces with id and log-probability, and the ids of the 256 byte pieces.

    Merge vocabularies hold ranks, which are whole numbers, instead of
    probabilities; pieces then get those of Zipf's law for their place.
    """
    ids = range(model.get_piece_size())
    in_bytes = [i for i in ids if model.is_byte(i)]
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    scores = [model.get_score(i) for i in plain]
    if all(score.is_integer() for score in scores):
        total = math.log(sum(1 / (rank + 1) for rank in range(len(plain))))
        scores = [-math.log(rank + 1) - total for rank in range(len(plain))]
    pieces = {model.id_to_piece(i): (i, score) for i, score in zip(plain, scores)}
    if len(in_bytes) != 256 or any(MARK in p.lstrip(MARK) or "\n" in p for p in pieces):
        raise ValueError("the vocabulary needs byte pieces and none that reach across words or lines")
    return pieces, in_bytes


class Segmenter:
    """Best segmentation of marked words; characters without a piece are spelled in bytes."""

    def __init__(self, pieces: dict[str, tuple[int, float]], in_bytes: list[int]):
        self.ids = {piece: i for piece, (i, _) in pieces.items()}
        self.scores = {piece: score for piece, (_, score) in pieces.items()}
        self.in_bytes = in_bytes
        self.longest = max(map(len, pieces))
        self.unknown = min(self.scores.values()) - 10

    def segment(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Each word, in sorted order, with its piece ids. Equal scores go to the longer last piece."""
        score_of, id_of, longest, unknown = self.scores.get, self.ids.get, self.longest, self.unknown
        scores, froms, previous = [0.0], [0], ""
        for word in sorted(words):
            shared, most = 0, min(len(word), len(previous))
            while shared < most and word[shared] == previous[shared]:
                shared += 1
            del scores[shared + 1 :], froms[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                start = end - 1
                best = scores[start] + unknown
                for begin in range(end - longest if end > longest else 0, end):
                    score = score_of(word[begin:end])
                    if score is not None and scores[begin] + score > best:
                        best, start = scores[begin] + score, begin
                scores.append(best)
                froms.append(start)
            previous, out, end = word, [], len(word)
            while end:
                start = froms[end]
                piece = id_of(word[start:end])
                if piece is None:
                    out += [self.in_bytes[b] for b in reversed(word[start].encode())]
                else:
                    out.append(piece)
                end = start
            yield word, out[::-1]


def _marked_words(data: np.ndarray) -> np.ndarray:
    """Marks where a run of spaces begins, and both ends of line breaks and of the text's own marks."""
    marks = np.zeros(len(data), bool)
    space, line = data == 32, data == 10
    marks[1:] = (space[1:] & ~space[:-1]) | line[1:] | line[:-1]
    first, *rest = MARK.encode()
    at = np.flatnonzero(data == first)
    at = at[at + len(rest) < len(data)]
    for k, byte in enumerate(rest, 1):
        at = at[data[at + k] == byte]
    marks[at] = True
    after = at + len(rest) + 1
    marks[after[after < len(data)]] = True
    return marks


class PieceCodec:
    """Texts to piece ids and back, without loss. A space is put before each text and taken off again."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        pieces, in_bytes = read_pieces(processor)
        self.segmenter = Segmenter(pieces, in_bytes)
        self.known: dict[str, bytes] = {}
        self.spelled = [b""] * processor.get_piece_size()
        for piece, (i, _) in pieces.items():
            self.spelled[i] = piece.replace(MARK, " ").encode()
        for byte, i in enumerate(in_bytes):
            self.spelled[i] = bytes([byte])

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and where each text starts among them."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        words = split_before(pc.binary_join_element_wise(" ", texts, ""), _marked_words)
        keys = pc.replace_substring(pc.replace_substring(words.distinct, MARK, ""), " ", MARK).to_pylist()
        self.known[""] = array("i", [self.segmenter.in_bytes[b] for b in MARK.encode()]).tobytes()
        new = {key for key in keys if key not in self.known}
        for key, ids in self.segmenter.segment(new):
            self.known[key] = array("i", ids).tobytes()
        packed = [self.known[key] for key in keys]
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        ids, ends = expanded(np.frombuffer(b"".join(packed), np.int32), np.cumsum(sizes) - sizes, sizes, words.codes)
        return ids, ends[words.starts]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join([self.spelled[i] for i in ids.tolist()])[1:].decode()


def _encoded(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model.value)
        for batch in text_batches(batches):
            ids, starts = codec.encode(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists], names=["id", "pieces"])

    return run


def _decoded(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = [codec.decode(x.values.to_numpy()) if x.is_valid else None for x in part.column("pieces")]
                yield part.append_column("text", pa.array(texts, pa.string()))

    return run


def encode_pieces(docs: DataFrame, model: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Piece ids (``pieces``) of each whole text, by id.

    A null text is encoded like an empty one, as a lone space. Repeated rows
    stay, ids may be null and other columns are ignored. ``model`` is the path,
    on the driver, of a SentencePiece file.
    """
    with open(model, "rb") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    texts = docs.select(F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    return texts.mapInArrow(_encoded(spec), "id long, pieces array<int>").withColumnRenamed("id", id)


def decode_pieces(encoded: DataFrame, model: str, id: str = "doc_id") -> DataFrame:
    """The texts that `encode_pieces` was given, beside their ``pieces``; null for null."""
    with open(model, "rb") as f:
        spec = encoded.sparkSession.sparkContext.broadcast(f.read())
    rows = encoded.select(F.col(f"`{id}`").cast("long").alias("id"), "pieces")
    return rows.mapInArrow(_decoded(spec), "id long, pieces array<int>, text string").withColumnRenamed("id", id)


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Piece ids of every document, with a digest of the text decoded from them to compare with the source."""
    model = tokenizer_file("piece_bpe_32k.model")
    decoded = decode_pieces(encode_pieces(read_table(spark, base_dir, "documents"), model), model)
    return decoded.select("doc_id", "pieces", F.size("pieces").cast("long").alias("n_pieces"), F.sha2("text", 256).alias("decoded_sha256"))
