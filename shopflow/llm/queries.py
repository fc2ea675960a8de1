"""The operators applied to the tables of a data folder, each over its whole table."""

from __future__ import annotations

import logging
import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import (
    clustering,
    decontamination,
    language,
    near_text,
    near_vectors,
    nearest_vectors,
    packing,
    page_text,
    periodic_runs,
    pseudonyms,
    repeated_text,
    token_files,
    toxicity,
)
from shopflow.session import fresh_dir
from shopflow.sources.tables import read_table

PSEUDONYM_KEY = "spark.shopflow.pseudonym.key"
log = logging.getLogger(__name__)


def tokenizer_path(folder: str | None = None) -> str:
    """The word-level BPE definition in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pseudonym_key(spark: SparkSession) -> str:
    """The session's setting ``spark.shopflow.pseudonym.key``. Where it is unset, a random key
    is drawn and set: its pseudonyms link documents within this session only."""
    if not spark.conf.get(PSEUDONYM_KEY, ""):
        log.warning("%s is unset: pseudonyms will differ from those of other sessions", PSEUDONYM_KEY)
        spark.conf.set(PSEUDONYM_KEY, secrets.token_hex(32))
    return spark.conf.get(PSEUDONYM_KEY)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents grouped by their overlap in pairs of words, one of each group marked kept."""
    return near_text.near_duplicates(read_table(spark, base_dir, "documents"), words=2)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, base_dir, "documents"), tokenizer_path())


def pseudonymised_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with personal data replaced by pseudonyms."""
    return pseudonyms.pseudonymise(read_table(spark, base_dir, "documents"), pseudonym_key(spark))


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document occurs in the benchmark."""
    return decontamination.find_passages(read_table(spark, base_dir, "documents"),
                                         read_table(spark, base_dir, "benchmark"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents written as token files and read back: position, length and checksum."""
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, base_dir, "documents"), tokenizer_path(), path)
    return token_files.read_token_digests(spark, path)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, predicted from its text."""
    return language.identify_languages(read_table(spark, base_dir, "documents"))


def toxic_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The expected severity of toxic language in every document."""
    documents = read_table(spark, base_dir, "documents")
    return toxicity.score_severity(documents, toxicity.train(documents, read_table(spark, base_dir, "labels")))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_text(read_table(spark, base_dir, "pages"))


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Embeddings grouped by cosine within their label, with each one's number of links."""
    return near_vectors.near_vectors(read_table(spark, base_dir, "embeddings"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere."""
    return (repeated_text.remove_repeats(read_table(spark, base_dir, "documents"))
            .withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept"))


def clustered_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cluster of every embedding of 64 components, with a checksum of its centroid."""
    return (clustering.cluster_vectors(read_table(spark, base_dir, "embeddings"))
            .withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid"))


def neighbouring_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest others of every fiftieth embedding."""
    embeddings = read_table(spark, base_dir, "embeddings")
    return nearest_vectors.nearest_vectors(embeddings, embeddings.where("vec_id % 50 = 0"))


def periodic_run_digests(documents: DataFrame) -> DataFrame:
    """Per document the number of its periodic runs, the run with the most periods (the first
    one among equals) and checksums of all runs and of the text without their repetitions."""
    def more_periods(a: Column, b: Column) -> Column:
        return a["length"] * b["period"] > b["length"] * a["period"]

    # Runs come ordered by start and period, so an equal later one doesn't replace the best.
    found = periodic_runs.collapse_runs(documents).withColumn("best", F.aggregate(
        "runs", F.get("runs", F.lit(0)), lambda best, run: F.when(more_periods(run, best), run).otherwise(best)))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
