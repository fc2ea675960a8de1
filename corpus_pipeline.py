"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and is written as Parquet
before the next one reads it. Run it on a data folder with::

    spark-submit --py-files shopflow.zip corpus_pipeline.py FOLDER OUTPUT
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm import decontamination, near_text, packing, pseudonyms, toxicity
from shopflow.llm.queries import pseudonym_key, tokenizer_path
from shopflow.llm.staging import stage
from shopflow.sources.tables import read_table

# A benchmark item of fewer words, such as an answer, also stands in clean documents.
LEAST_ITEM_WORDS = 5


def _text_key(docs: DataFrame) -> Column:
    """What stands for a text in the stages that filter. It needs no column of its own, so any
    columns of ``docs`` pass, and no doc_id, which may be missing or repeated."""
    return F.xxhash64(docs["text"])


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(_text_key(docs).alias("doc_id"), "text")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but those whose text is one of ``rejected``; a text is judged alike in all rows."""
    keys = rejected.select(F.col("doc_id").alias("rejected")).distinct()
    return docs.join(keys, _text_key(docs) == keys["rejected"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove toxic documents, judged by what the labelled ones among ``docs`` teach."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return _without(docs, toxicity.score_severity(_texts(docs), model).where("toxic"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group that shares 80 % of its runs of five words: that with the
    smallest doc_id. Texts without words have no duplicates."""
    groups = near_text.near_duplicates(_texts(docs)).where("n_shingles > 0").groupBy(
        F.col("doc_id").alias("key")).agg(F.min("component_id").alias("component"))
    rows = docs.where(F.col("text").rlike(r"[^ \t-\r]")).select(F.struct("*").alias("doc"), _text_key(docs).alias("key"))
    unnamed = F.col("doc.doc_id").isNull()
    first = F.min(F.struct(unnamed.alias("unnamed"), "doc.doc_id", "key")).alias("first")
    chosen = rows.join(groups, "key").groupBy("component").agg(first).select("first.key")
    nth = F.row_number().over(Window.partitionBy("key").orderBy(unnamed, "doc.doc_id"))
    kept = rows.join(chosen, "key", "left_semi").withColumn("nth", nth).where("nth = 1").select("doc.*")
    return kept.unionByName(docs.where(~F.coalesce(F.col("text").rlike(r"[^ \t-\r]"), F.lit(False))))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold ten successive words of a benchmark item, or the whole of
    an item of five to nine words. Shorter items remove nothing."""
    items = read_table(spark, sf_dir, "benchmark").where(
        F.size(decontamination.words_of(F.col("text"))) >= LEAST_ITEM_WORDS)
    return _without(docs, decontamination.find_passages(_texts(docs), items).where("contaminated"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by pseudonyms; n_chars follows the new text."""
    changed = pseudonyms.pseudonymise(docs, pseudonym_key(spark))
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else changed


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document's pieces in training sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
