"""Packing, token attribution and pieces against the tokenizers' own libraries."""

import io
import itertools

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, SentencePieceTrainer
from tokenizers import Tokenizer

from featurekit.llm.attribution import LosslessTokenizer, count_section_tokens, lines_of, owners
from featurekit.llm.packing import document_vectors, hilbert_keys, pack_documents
from featurekit.llm.pieces import MARK, PieceCodec, Segmenter, decode_pieces, encode_pieces, read_pieces
from featurekit.llm.tokens import WordTokenizer, tokenizer_file
from tests.llm.conftest import ODD_TEXTS

WORDS, RANKS, PIECES = map(tokenizer_file, ("word_bpe_49k.json", "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def texts():
    """Odd texts and made-up mixtures of letters, marks, white space and control strings."""
    draw = np.random.default_rng(4)
    letters = list("ab é\n\t .,'s▁<|> 中0́AÉ ")
    return [t or "" for t in ODD_TEXTS] + ["it's <|endoftext|>x"] + ["".join(draw.choice(letters, draw.integers(0, 40))) for _ in range(500)]


def test_word_ids_equal_the_tokenizers(texts):
    spec = open(WORDS, encoding="utf-8").read()
    ids, starts = WordTokenizer(spec).encode(pa.array(texts))
    expected = Tokenizer.from_str(spec).encode_batch(texts, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in itertools.pairwise(starts)] == [e.ids for e in expected]


def test_lossless_ids_equal_the_tokenizers(texts):
    tokenizer = LosslessTokenizer(open(RANKS, "rb").read())
    ids, starts = tokenizer.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in itertools.pairwise(starts)] == [tokenizer.encoding.encode_ordinary(t) for t in texts]


def test_pieces_decode_to_the_same_text(texts):
    codec = PieceCodec(open(PIECES, "rb").read())
    ids, starts = codec.encode(pa.array(texts))
    assert [codec.decode(ids[a:b]) for a, b in itertools.pairwise(starts)] == texts


def test_segments_have_the_best_score():
    """Against all ways to cut a word, under a made-up vocabulary."""
    pieces = {p: (i, s) for i, (p, s) in enumerate({MARK: -3.0, MARK + "a": -2.5, "a": -3.1, "b": -3.0, "ab": -4.2, "ba": -4.0, "bab": -5.5}.items())}
    segmenter = Segmenter(pieces, list(range(100, 356)))
    words = {MARK + "".join(w) for n in range(6) for w in itertools.product("ab", repeat=n)}

    def best(word):
        return max([0.0] if not word else [pieces[word[:k]][1] + best(word[k:]) for k in range(1, len(word) + 1) if word[:k] in pieces])

    score = {i: s for i, s in pieces.values()}
    found = dict(segmenter.segment(words))
    assert set(found) == words
    for word, ids in found.items():
        assert sum(score[i] for i in ids) == pytest.approx(best(word))


def test_pieces_of_odd_rows(odd_docs):
    decoded = decode_pieces(encode_pieces(odd_docs, PIECES), PIECES)
    assert sorted(r.text for r in decoded.collect()) == sorted(t or "" for t in ODD_TEXTS)


@pytest.mark.parametrize("rule, owner", [("first", [0, 0, 1, 3]), ("most", [0, 1, 1, 3])])
def test_tokens_over_a_boundary_follow_the_rule(rule, owner):
    """Sections end at 4, 9, 9 and 12; the second token has one byte in the first section and two in the next."""
    starts, ends = np.array([0, 3, 6, 9]), np.array([3, 6, 9, 12])
    assert owners(starts, ends, np.array([0, 4, 9, 9, 12]), rule).tolist() == owner


def test_section_counts_add_up_to_the_document(odd_docs):
    got = count_section_tokens(odd_docs, lines_of(F.col("text")), RANKS).groupBy("doc_id").agg(F.sum("n_tokens").alias("n")).collect()
    tokenizer = LosslessTokenizer(open(RANKS, "rb").read())
    expected = {None if i == 3 else i: len(tokenizer.encoding.encode_ordinary(t or "")) for i, t in enumerate(ODD_TEXTS)}
    assert {r.doc_id: r.n for r in got} == expected


def test_hilbert_curve_visits_every_place_by_single_steps():
    points = np.array(list(itertools.product(range(8), repeat=3)))
    keys = hilbert_keys(points, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_texts_with_the_same_words_have_close_vectors():
    ids, starts = np.array([5, 6, 7, 7, 6, 5, 90, 91, 92]), np.array([0, 3, 6, 9, 9])
    vectors = document_vectors(ids, starts)
    assert vectors[0] @ vectors[1] == pytest.approx(1) and abs(vectors[0] @ vectors[2]) < 0.9 and not vectors[3].any()


def test_packing_keeps_every_id_once_and_leaves_no_gap(odd_docs):
    pieces = pack_documents(odd_docs, WORDS, length=64).collect()
    tokenizer = Tokenizer.from_file(WORDS)
    for i, text in enumerate(ODD_TEXTS):
        own = sorted((p for p in pieces if p.doc_id == (None if i == 3 else i)), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.token_bytes for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
    places = sorted(p.sequence_id * 64 + p.offset for p in pieces)
    ends = sorted(p.sequence_id * 64 + p.offset + p.length for p in pieces)
    assert places == [0, *ends[:-1]]
    assert pack_documents(odd_docs.limit(0), WORDS).count() == 0


def test_probabilities_of_a_vocabulary_are_used():
    """A vocabulary learnt from made-up words."""
    draw, model = np.random.default_rng(5), io.BytesIO()
    texts = [" ".join("".join(draw.choice(["ka", "to", "mi", "re", "sul"], draw.integers(1, 4))) for _ in range(20)) for _ in range(200)]
    SentencePieceTrainer.train(
        sentence_iterator=iter(texts), model_writer=model, model_type="unigram", vocab_size=330, byte_fallback=True,
        hard_vocab_limit=False, minloglevel=2,
    )
    processor = SentencePieceProcessor(model_proto=model.getvalue())
    found, _ = read_pieces(processor)
    assert found and all(score == processor.get_score(i) for i, score in found.values())
    ids, starts = PieceCodec(model.getvalue()).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == processor.encode(texts)
