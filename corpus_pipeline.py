"""From raw documents to packed training sequences, stage by stage.

Each stage gets the documents that the one before it kept, with the same
columns, and its result is written before the next one reads it. The last stage
returns the pieces of packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.llm import language, lines, packing, quality, similar_sets
from featurekit.llm.tables import unpacked, whole_rows, with_row_keys, written
from featurekit.llm.tokens import tokenizer_file
from featurekit.sources.tables import read_table

#: Least mean probability of a text's language. Of 2,499 labelled texts that the network had not seen, all but two
#: reached it; encoded data, random letters and words of other languages mostly stay below.
LEAST_LANGUAGE_SCORE = 0.55


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which a language is recognised with some certainty; texts without letters, noise and other languages go."""
    predicted = language.predict(whole_rows(docs), language.train_on(docs))
    known = (F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return unpacked(predicted.where(known), docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the repetition rules and the quality classifier."""
    model = quality.train_on(docs, read_table(spark, sf_dir, "labels"))
    return unpacked(quality.judge(whole_rows(docs), model).where("kept"), docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that many different texts share. Exact copies keep theirs, for one of them to stay."""
    kept = lines.drop_common_lines(docs, copies_count=False).select(*docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row, that with the smallest id, of each group of near copies.

    Every row counts, also if others have the same id or if it has none; of
    equal ids one stays, and a row without id only if its group has no id.
    """
    keyed = with_row_keys(docs, "keyed-documents")
    groups = similar_sets.linked_documents(keyed.select("key", F.col("row.text").alias("text")), id="key")
    ids = keyed.select("key", F.col("row.doc_id").alias("doc_id"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")).alias("first")
    kept = groups.join(ids, "key").groupBy("component_id").agg(first).select("first.key")
    return unpacked(keyed.join(kept, "key", "left_semi"), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of neighbouring documents, one row per piece."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), width=2)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_texts),
    ("common lines", drop_boilerplate),
    ("near duplicates", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
