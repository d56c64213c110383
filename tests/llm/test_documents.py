"""Similar documents, fingerprints, chat threads and n-gram scores on small rows."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from featurekit.llm import bloom_model, chat, similar_sets, syncmers
from featurekit.llm.words import mixed, word_hashes

WORD = r"[^\x20\x09-\x0D]+"


def grouped(texts: dict) -> dict:
    """Size and group of each document by comparing all pairs."""
    words = {i: re.findall(WORD, (t or "").lower()) for i, t in texts.items()}
    sets = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set()) for i, w in words.items()}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_groups_match_comparing_all_pairs(spark):
    """Made-up texts: edited copies of a few originals, chains of edits, and short texts."""
    draw = np.random.default_rng(6)
    originals = [[f"w{draw.integers(400)}" for _ in range(n)] for n in (30, 80, 200, 6)]
    texts = {900: None, 901: " ", 902: "two words", 903: "Two Words", 904: "two  words again"}
    for i in range(160):
        words = list(originals[i % 4])
        for _ in range(draw.integers(0, 1 + len(words) // 25)):
            words[draw.integers(len(words))] = f"x{draw.integers(10**6)}"
        originals[i % 4] = words if i % 7 == 0 else originals[i % 4]
        texts[i] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets.linked_documents(docs).collect()}
    assert got == grouped(texts)


def test_pages_of_one_template_are_not_paired(spark):
    """Made-up pages: most of each is a common template, in places that leave it among their rarest shingles, but none is similar to another."""
    template = " ".join(f"t{i}" for i in range(84))
    texts = {i: template + "".join(f" p{i}x{k}" for k in range(20 + i % 6)) for i in range(120)}
    texts |= {500 + i: f"{texts[i]} more" for i in range(0, 120, 10)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets.linked_documents(docs).collect()}
    assert got == grouped(texts) and len({group for _, group in got.values()}) == 120


def test_skipped_blocks_hold_no_linked_sets(spark):
    """Made-up index entries of one list: each pair that sizes and positions allow lies in blocks that are open to each other."""
    draw = np.random.default_rng(2)
    sizes = draw.integers(20, 400, 300)
    rows = [(7, i, int(s), int(draw.integers(0, s // 4 + 1)), i, 0) for i, s in enumerate(sizes)]
    entries = spark.createDataFrame(rows, "shingle long, set_key long, size int, position int, component long, main long")
    entries = similar_sets._in_blocks(entries)
    block = {r.set_key: r.block for r in entries.collect()}
    blocks = {(r.block, r.s_block) for r in similar_sets._open_blocks(entries, 75).collect()}
    pairs = [
        (block[a], block[b]) for _, a, s, p, _, _ in rows for _, b, t, q, _, _ in rows
        if a != b and b != 0 and 175 * min(s - p, t - q) >= 75 * (s + t)
    ]
    assert pairs and set(pairs) <= blocks and len(blocks) < len(set(block.values())) ** 2 / 2


def test_groups_of_odd_rows(odd_docs):
    got = {r.doc_id: r for r in similar_sets.linked_documents(odd_docs).collect()}
    assert len(got) == odd_docs.count() - 1  # the row without id
    assert got[5].component_id == 4 and got[0].n_shingles == 0 and got[1].component_id == 1
    assert similar_sets.linked_documents(odd_docs.limit(0)).count() == 0


def test_closed_syncmers_have_their_least_run_at_an_edge(spark):
    words = [f"w{i * i % 23}" for i in range(60)]
    row = spark.createDataFrame([(words,)], "w array<string>").select(
        F.transform("w", lambda w: F.xxhash64(w)).alias("h"), syncmers.anchors(F.col("w")).alias("a")
    )
    inner = F.transform("h", lambda x, i: F.xxhash64(x, F.get("h", i + 1)))
    h, g, a = row.select("h", inner, "a").first()
    expected = [i for i in range(len(h) - 4) if min(g[i], g[i + 3]) == min(g[i : i + 4])]
    assert [x.position for x in a] == expected


def test_fingerprints_are_equal_for_equal_texts_and_near_for_edited_ones(spark):
    """Made-up texts of random words."""
    draw = np.random.default_rng(8)
    a, b = (" ".join(f"w{draw.integers(10**6)}" for _ in range(600)) for _ in range(2))
    edited = " ".join(a.split()[:400] + b.split()[:200])
    rows = [(a, a), (a, edited), (a, b), (None, " "), (None, a), ("one two", "one two")]
    both = spark.createDataFrame(rows, "a string, b string").select(*(syncmers.sketch_of(F.col(c)).alias(c) for c in "ab"))
    got = both.select(syncmers.likeness(F.col("a"), F.col("b")), *(syncmers.fingerprint(F.col(c)) for c in "ab")).collect()
    assert [r[0] for r in got] == [1, pytest.approx(0.5, abs=0.2), pytest.approx(0, abs=0.05), 1, 0, 1]
    assert got[0][1] == got[0][2] != "" and got[3][1] == ""


def test_likeness_goes_by_position(spark):
    """Made-up texts of random words: a passage shared by long texts, sections in another order, and an inserted word."""
    draw = np.random.default_rng(9)
    a, b = ([f"w{draw.integers(10**6)}" for _ in range(6000)] for _ in range(2))
    others = [b[:4000] + a[1000:1300] + b[4300:], a[3000:] + a[:3000], a[:3000] + ["new"] + a[3000:]]
    pairs = spark.createDataFrame([(" ".join(a), " ".join(x)) for x in others], "a string, b string")
    got = [r[0] for r in pairs.select(syncmers.likeness(*(syncmers.sketch_of(F.col(c)) for c in "ab"))).collect()]
    assert got == [pytest.approx(300 / 11700, abs=0.01), pytest.approx(1 / 3, abs=0.03), pytest.approx(1, abs=0.01)]


def test_best_branch_of_each_tree_is_formatted(spark):
    """A made-up tree: 1 has the replies 2 and 3, and 3 has the reply 4. Tree 2 is a cycle."""
    rows = [
        (1, 1, None, "user", "hi", 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", "good <|im_end|>", 0.9),
        (1, 4, 3, None, None, 0.5), (2, 1, 2, "user", "x", 1.0), (2, 2, 1, "user", "y", 1.0), (3, 7, 6, "assistant", "orphan", None),
    ]
    messages = spark.createDataFrame(rows, "tree long, message long, parent long, role string, text string, score double")
    out = chat.conversations_from_trees(messages, branches=2).select(
        "tree", "branch", chat.read_turns(F.col("text")).alias("turns"), chat.learnt_texts(F.col("text"), F.col("loss_spans")).alias("learnt")
    )
    got = {(r.tree, r.branch): ([tuple(t) for t in r.turns], r.learnt) for r in out.collect()}
    assert got == {
        (1, 1): ([("user", "hi"), ("assistant", "good <|im_end|>"), ("", "")], ["good <|im_end|>"]),
        (1, 2): ([("user", "hi"), ("assistant", "bad")], ["bad"]),
        (3, 1): ([("assistant", "orphan")], ["orphan"]),
    }


def test_control_strings_come_back(spark):
    texts = ["</s>[INST] ok [/INST]", "<\\s>", "<\\\\|im_start|>", "<<s>>", "a\nb\\n", "<|im_end|>\n" * 3]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", chat.escape(F.col("t")).alias("e"))
    for r in df.select("t", "e", chat.unescape(F.col("e")).alias("back")).collect():
        assert r.back == r.t and not any(c in r.e for c in chat.CONTROL_STRINGS)


def test_base_scores_are_exact_and_known_pairs_score_higher(spark):
    """Made-up texts; those with even ids are learnt from."""
    texts = {i: f"the cat sat on mat{i % 5} The END" for i in range(40)} | {41: "on the sat", 43: None, 45: "unseen words"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in bloom_model.score_documents(docs, F.col("doc_id") % 2 == 0, bits=1 << 20).collect()}
    tokens = {i: [*(t or "").lower().split(), None] for i, t in texts.items()}
    counts = Counter(w for i, t in tokens.items() if i % 2 == 0 for w in t)
    total = sum(counts.values())
    for i, t in tokens.items():
        expected = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in t)
        assert got[i].base_score == pytest.approx(expected)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(t), sum(counts[w] > 0 for w in t), total)
    assert got[1].score > got[1].base_score and got[45].score < got[45].base_score


def test_filter_gives_counts_rounded_down(spark):
    docs = spark.createDataFrame([(" ".join(f"w{i}" for i in range(300) for _ in range(1 + i % 9)),)], "text string")
    held = bloom_model.build_filter(docs, 3000, bits=1 << 20)
    found = held.counts(mixed(word_hashes(pa.array([f"w{i}" for i in range(300)] + [f"no{i}" for i in range(300)]))))
    expected = [1 << int(math.log2(1 + i % 9)) for i in range(300)] + [0] * 300
    assert np.mean(found == expected) > 0.99 and (found >= expected).all()


def test_filter_grows_until_it_holds_all_grams(spark):
    """Made-up words, more than a single part of the filter has room for; every word and pair occurs once."""
    docs = spark.createDataFrame([(i, " ".join(f"w{i}x{k}" for k in range(500))) for i in range(8)], "doc_id long, text string")
    held = bloom_model.build_filter(docs, 4000, bits=1 << 14)
    words = word_hashes(pa.array([f"w{i}x{k}" for i in range(8) for k in range(500)]))
    assert len(held.parts) > 1 and (held.counts(mixed(words)) >= 1).all()
    small, large = (
        {r.doc_id: r.score for r in bloom_model.score_documents(docs, F.lit(True), bits=b).collect()} for b in (1 << 14, 1 << 24)
    )
    assert small == pytest.approx(large, rel=0.01)


def test_scores_of_odd_rows(odd_docs):
    nothing_learnt = bloom_model.score_documents(odd_docs, F.lit(None).cast("boolean"), bits=1 << 20).collect()
    assert len(nothing_learnt) == odd_docs.count() and all(r.n_known == 0 and r.score <= 0 for r in nothing_learnt)
