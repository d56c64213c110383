"""Common lines, quality rules and languages against plain Python on small rows."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from featurekit.llm import language, lines, quality
from featurekit.llm.tables import unpacked, whole_rows
from featurekit.llm.words import split_words

WORD = r"[^\x20\x09-\x0D]+"
A_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_common_lines_go_everywhere_and_others_keep_their_order(spark):
    rows = [(i, f"Menu\nown {i}\n  MENU\t\n\nÀ la carte") for i in range(4)] + [(9, None), (10, "menu"), (10, "menu")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = lines.drop_common_lines(docs, min_documents=4).orderBy("doc_id").collect()
    kept = [f"own {i}\n" for i in range(4)] + ["", "", ""]
    assert [r.text for r in got] == kept
    assert [(r.n_lines, r.n_dropped) for r in got] == [(5, 3)] * 4 + [(1, 0), (1, 1), (1, 1)]


def test_common_lines_match_plain_counting(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(A_Z)
    found = Counter(k for t in texts.values() for k in {key(x) for x in t.split("\n")} if k)
    expected = {i: "\n".join(x for x in t.split("\n") if found[key(x)] < 3) for i, t in texts.items()}
    assert {r.doc_id: r.text for r in lines.drop_common_lines(docs, min_documents=3).collect()} == expected


def test_line_removal_keeps_odd_rows_and_replaces_clashing_columns(odd_docs):
    got = lines.drop_common_lines(odd_docs)
    assert got.columns == [*odd_docs.columns, "n_dropped"] and got.count() == odd_docs.count()
    assert lines.drop_common_lines(odd_docs.limit(0)).count() == 0


def measured(text: str) -> tuple[int, ...]:
    words = re.findall(WORD, text)
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    with_word = [x for x in text.split("\n") if re.search(WORD, x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(with_word) - len(set(with_word)), len(repeated)


def test_quality_measures_match_plain_counting():
    texts = ["", "a b c a b c", "one\none\n one\n\n \none", "é # ü\x0b$x\tb", "x " * 9, "a b", "b c a b c"]
    found = quality.measures(pa.array(texts), split_words(pa.array(texts), lower=False))
    assert list(zip(*(found[m].tolist() for m in quality.MEASURES))) == [measured(t) for t in texts]


def test_quality_model_tells_held_out_texts_apart(spark):
    """Made-up texts: plain words are good, words with trailing symbols are not."""
    draw = np.random.default_rng(1)
    word = lambda: "".join(draw.choice(list("aeioulnrst"), 6))
    text = lambda good: " ".join(word() + ("" if good else "$$$") for _ in range(80))
    docs = spark.createDataFrame([(i, text(i % 2)) for i in range(300)], "doc_id long, text string")
    labels = docs.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    judged = quality.judge(docs.where("doc_id >= 200").select("doc_id", F.col("doc_id").alias("row"), "text"), quality.train_on(docs, labels))
    assert all(r.kept == bool(r.row % 2) for r in judged.collect())


def test_quality_without_labels_uses_the_rules_alone(odd_docs):
    assert quality.train_on(odd_docs, odd_docs.select("doc_id", F.lit(1).alias("quality"))) is None
    judged = quality.judge(whole_rows(odd_docs, text=F.col("text")), None)
    got = unpacked(judged, odd_docs.columns, kept=F.col("kept"))
    assert got.count() == odd_docs.count() and not got.where("kept").count()  # short, or one phrase over and over


def test_network_recognises_held_out_texts():
    """Made-up languages: syllables over different letters."""
    draw = np.random.default_rng(2)
    syllables = {"aa": ["ka", "to", "mi"], "bb": ["ße", "lü", "gro"], "cc": ["qui", "ñe", "za"]}
    text = lambda lang: " ".join("".join(draw.choice(syllables[lang], 3)) for _ in range(60))
    labels = [lang for lang in syllables for _ in range(40)]
    network = language.train([text(x) for x in labels], labels, steps=150)
    windows, of, _ = language.windows_of(pa.array([text(x) for x in labels]))
    best = language.probabilities(network, windows).argmax(axis=1)
    assert np.mean([network.languages[b] == labels[i] for b, i in zip(best, of)]) > 0.97


def test_copies_of_a_text_are_learnt_from_once(spark, monkeypatch):
    rows = [(f"text number {i}", "en") for i in range(6) for _ in range(9)]
    monkeypatch.setattr(language, "train", lambda texts, labels: texts)
    assert language.train_on(spark.createDataFrame(rows, "text string, lang string"), sample=6) == sorted({t for t, _ in rows})


def test_windows_hold_every_byte_once():
    texts = ["", "a" * 700, "é", "b" * language.WINDOW]
    windows, of, used = language.windows_of(pa.array(texts))
    for i, text in enumerate(texts):
        assert b"".join(bytes(w[:n]) for w, n in zip(windows[of == i], used[of == i])) == text.encode()


@pytest.mark.parametrize("labelled", [True, False])
def test_language_of_odd_rows(odd_docs, labelled):
    docs = odd_docs if labelled else odd_docs.withColumn("lang", F.lit(None).cast("string"))
    got = {r.row.doc_id: r for r in language.predict(whole_rows(odd_docs, text=F.col("text")), language.train_on(docs)).collect()}
    assert len(got) == odd_docs.count()
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (0, 1, 2))
    assert got[4].lang_pred == ("en" if labelled else "und")
