"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of at most ``DOCS_PER_LANGUAGE`` labelled documents of each
language; which ones depends on a hash of their ids alone. The log-probabilities, one row a
language, are broadcast, and every text is scored by a product with its n-gram counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.hashing import mix
from shopflow.llm.sampling import first_per_label

DOCS_PER_LANGUAGE = 500
# A language must have at least one in so many labelled documents; rarer ones are mostly typing
# errors, and the model has a row for each language.
LEAST_SHARE = 1000
SIZES = (1, 2, 3)
BUCKETS = 1 << 14
SMOOTHING = 0.5
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def ngram_counts(text: str) -> np.ndarray | None:
    """How many of the text's n-grams fall in each bucket; None for a text without letters.

    Letters count in lower case, and each stretch of other characters as one blank.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype="<u4")
    letter = _letters()[codes]
    if not letter.any():
        return None
    codes = np.where(letter, codes, 32)
    blank = ~letter
    codes = codes[~(blank & np.roll(blank, 1)) | (np.arange(len(codes)) == 0)].astype(np.uint64)
    counts, grams = np.zeros(BUCKETS, dtype=np.int64), np.zeros(len(codes), dtype=np.uint64)
    for size in range(1, max(SIZES) + 1):
        grams = grams[:len(codes) - size + 1] * np.uint64(0x110000) + codes[size - 1:]
        if size in SIZES:
            counts += np.bincount((mix(grams + np.uint64(size << 62)) % np.uint64(BUCKETS)).astype(np.int64),
                                  minlength=BUCKETS)
    return counts


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            counts = ngram_counts(text)
            if counts is not None:
                totals[lang] = totals.get(lang, 0) + np.append(counts, 1)
    if totals:
        yield pd.DataFrame({"lang": list(totals), "counts": list(totals.values())})


def train(documents: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Learn from ``documents`` (doc_id, text, lang); rows without text or lang don't count.

    Languages with less than one in ``LEAST_SHARE`` labelled documents are not learned, so
    there are as many at most. Returns the languages in order and, for each, the log-probabilities of the buckets and,
    last, of the language itself.
    """
    labelled = documents.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL")
    sizes = labelled.groupBy("lang").count()
    total = sizes.agg(F.sum("count")).first()[0] or 0
    common = sizes.where(F.col("count") * LEAST_SHARE >= total).select("lang")
    labelled = labelled.join(F.broadcast(common), "lang", "left_semi")
    chosen = first_per_label(labelled.select("doc_id", "lang"), "lang", [F.xxhash64("doc_id"), F.col("doc_id")],
                             docs_per_language).select("doc_id").distinct()
    counted = (labelled.join(F.broadcast(chosen), "doc_id", "left_semi").select("lang", "text")
               .mapInPandas(_counted, "lang string, counts array<long>")
               .select("lang", F.posexplode("counts").alias("bucket", "n"))
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
               .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("bucket", "n"))).alias("counts")))
    rows = sorted((row.lang, [c.n for c in row.counts]) for row in counted.collect())
    counts = np.array([c for _, c in rows], dtype=np.float64).reshape(len(rows), BUCKETS + 1)
    grams, docs = counts[:, :-1] + SMOOTHING, counts[:, -1:]
    return [lang for lang, _ in rows], np.log(np.hstack([grams / grams.sum(1, keepdims=True), docs / docs.sum()]))


def predict(text: Column, model: tuple[list[str], np.ndarray], documents: DataFrame) -> Column:
    """A struct of lang_pred and score, the probability of that language, for ``text``.

    A null text, one without letters, and every text if nothing was learned, give ``und``
    and 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        languages, weights = shared.value
        for texts in batches:
            rows = []
            for one in texts:
                counts = ngram_counts(one) if one and languages else None
                if counts is None:
                    rows.append((UNDETERMINED, 0.0))
                    continue
                used = np.flatnonzero(counts)
                logs = weights[:, used] @ counts[used] + weights[:, -1]
                best = int(logs.argmax())
                rows.append((languages[best], float(1 / np.exp(logs - logs[best]).sum())))
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    return scored(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a fifth of them, by the id's CRC-32."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def identify_languages(documents: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> DataFrame:
    """Predict the language of each of ``documents`` (doc_id, text, lang) from its text.

    Training leaves out the documents that ``held_out`` names, so that accuracy can be
    measured on these. Returns doc_id, held_out, lang_pred and score for every row.
    """
    documents = documents.select("doc_id", "text", "lang", held_out(F.col("doc_id")).alias("held_out"))
    model = train(documents.where("NOT held_out"), docs_per_language)
    return (documents.withColumn("found", predict(F.col("text"), model, documents))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))
