"""Severity of toxic text: cumulative-link ordinal regression on sparse word features.

Grades run from 0 (clean) to 3. The model has one weight for each feature, shared by all
grades, and a rising threshold for each grade above 0: the chance that a text's grade is
``k`` or more is the logistic function of its weighted features less threshold ``k``. The
expected severity is the sum of these chances.

Features are words and beginnings of words that toxic documents hold far more often than
clean ones do; a feature's
value says that it is there and grows with the square root of its share of the text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.sampling import first_per_label
from shopflow.llm.staging import stage

# Up to 1000, Spark cuts each label's rows down before it brings them together.
DOCS_PER_LABEL = 1000
MAX_FEATURES = 5000
MIN_DOCS, MIN_DOC_SHARE = 3, 0.005
MIN_LIFT = 20
# A toxic document's grade goes by the share of its words that are features.
GRADE_SHARES = (0.015, 0.03)
GRADES = len(GRADE_SHARES) + 1
# Letters of a word's beginning, which is a feature of its own, marked by a tilde.
STEM = 4
# What a feature counts for being there at all, also in a long text.
PRESENT = 1.0
# The expected severity from which a text counts as toxic; clean ones stay well below.
TOXIC_SEVERITY = 0.25
WORD = re.compile(r"[^\W\d_]+")


class SeverityModel(NamedTuple):
    features: dict[str, int]
    weights: np.ndarray
    thresholds: np.ndarray


def feature_values(text: str | None, features: dict[str, int]) -> tuple[list[int], np.ndarray, float]:
    """The features in a text, their values, and the share of its words that are features."""
    words = WORD.findall((text or "").lower())
    found = Counter(features[word] for word in words if word in features)
    found.update(features[stem] for stem in (word[:STEM] + "~" for word in words) if stem in features)
    shares = np.fromiter(found.values(), dtype=np.float64, count=len(found)) / max(1, len(words))
    return list(found), PRESENT + 10 * np.sqrt(shares), float(shares.sum())


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def fit_ordinal(values: np.ndarray, grades: np.ndarray, top: int, penalty: float = 1e-4,
                steps: int = 600, rate: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of the most likely cumulative-link model, by Adam."""
    n, k = values.shape
    first = np.concatenate([np.zeros(k), [1.0], np.zeros(top - 1)])  # later thresholds as log steps
    parameters, mean, spread = first.copy(), np.zeros_like(first), np.zeros_like(first)
    for step in range(1, steps + 1):
        weights, gaps = parameters[:k], np.exp(parameters[k + 1:])
        thresholds = np.concatenate([[-np.inf], parameters[k] + np.concatenate([[0], np.cumsum(gaps)]), [np.inf]])
        score = values @ weights
        above, beyond = _sigmoid(score - thresholds[grades]), _sigmoid(score - thresholds[grades + 1])
        chance = np.maximum(above - beyond, 1e-12)
        by_score = (above + beyond - 1) / n
        by_threshold = (np.bincount(grades, above * (1 - above) / chance, top + 2)
                        - np.bincount(grades + 1, beyond * (1 - beyond) / chance, top + 2))[1:-1] / n
        later = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([values.T @ by_score + penalty * weights, later[:1], later[1:] * gaps])
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.999 * spread + 0.001 * gradient**2
        parameters -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return parameters[:k], parameters[k] + np.concatenate([[0], np.cumsum(np.exp(parameters[k + 1:]))])


def train(documents: DataFrame, labels: DataFrame, docs_per_label: int = DOCS_PER_LABEL) -> SeverityModel | None:
    """Learn from ``documents`` (doc_id, text) with ``labels`` (doc_id, toxic 0 or 1).

    Takes at most ``docs_per_label`` toxic and as many clean documents, chosen by a hash of
    their ids. None if either kind is missing.
    """
    labelled = (labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL")
                .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    chosen = first_per_label(labelled, "toxic", [F.xxhash64("doc_id")], docs_per_label)
    words = F.array_remove(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+")), "")
    sample = stage(documents.where("text IS NOT NULL").select("doc_id", "text")
                   .join(F.broadcast(chosen), "doc_id").withColumn("words", words)
                        # copies mostly share the long word of the lowest hash; one of them is enough
                   .withColumn("lowest", F.coalesce(F.array_min(F.transform(
                       F.filter("words", lambda word: F.length(word) >= 8), lambda word: F.xxhash64(word))), "doc_id"))
                   .dropDuplicates(["toxic", "lowest"]), "toxic-sample")
    sizes = {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    stems = F.array_distinct(F.transform("words", lambda word: F.concat(F.substring(word, 1, STEM), F.lit("~"))))
    by_word = (sample.select("toxic", F.explode(F.concat("words", stems)).alias("word")).groupBy("word")
               .agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean")))
    lift = F.col("toxic") / sizes[1] * sizes[0] / (F.col("clean") + 0.5)
    found = (by_word.where((F.col("toxic") >= min(sizes[1], max(MIN_DOCS, MIN_DOC_SHARE * sizes[1]))) & (lift >= min(MIN_LIFT, sizes[0])))
             .orderBy(F.desc("toxic"), "word").limit(MAX_FEATURES).collect())
    features = {row.word: i for i, row in enumerate(found)}
    if not features:
        return None

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [feature_values(text, features) for text in batch["text"]]
            yield pd.DataFrame(rows, columns=["own", "amounts", "share"]).assign(toxic=batch["toxic"].to_numpy())

    rows = (sample.select("text", "toxic")
            .mapInPandas(measured, "own array<int>, amounts array<double>, share double, toxic int").collect())
    values = np.zeros((len(rows), len(features)), dtype=np.float32)
    for value, row in zip(values, rows, strict=True):
        value[row.own] = row.amounts
    grades = np.array([row.toxic * (1 + np.searchsorted(GRADE_SHARES, row.share, "right")) for row in rows])
    return SeverityModel(features, *fit_ordinal(values, grades, GRADES))


def score_severity(documents: DataFrame, model: SeverityModel | None) -> DataFrame:
    """Return doc_id, severity (0 to 3), grade and toxic for each of ``documents``.

    ``grade`` is the highest that is more likely than not, and ``toxic`` says that the
    severity is ``TOXIC_SEVERITY`` or more. Null and empty texts, and all texts without a model, have severity 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("severity double, grade int")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for texts in batches:
            rows = []
            for text in texts:
                own, amounts, share = feature_values(text, model.features) if model else ([], None, 0)
                if share:
                    chances = _sigmoid(model.weights[own] @ amounts - model.thresholds)
                    rows.append((float(chances.sum()), int((chances >= 0.5).sum())))
                else:
                    rows.append((0.0, 0))
            yield pd.DataFrame(rows, columns=["severity", "grade"])

    return (documents.select("doc_id", scored("text").alias("found")).select("doc_id", "found.*")
            .withColumn("toxic", F.col("severity") >= TOXIC_SEVERITY))
