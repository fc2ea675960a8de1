"""Benchmark passages in training documents.

Words are runs of ASCII letters and digits and of all other characters beyond ASCII; A-Z
count as lower case. A benchmark item's windows are its runs of ``WINDOW`` words; a shorter
item is one window. The documents are scanned first for halves of windows at every few
words only, which no window can slip through, against a set of hashes. Around each hit the
whole windows are then compared. If the set is small enough to be broadcast, both happen
where a document is read, and no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.staging import stage

WINDOW = 10
# Hashes that every executor can hold; a larger benchmark is joined by shuffling.
BROADCAST_ROWS = 2_000_000
KEYS = ("doc_id", "text_key")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The normalised words of a text; none for null."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_remove(parts, "")


def _runs(words: Column, size: Column | int, step: int = 1) -> Column:
    """Hashes of the runs of ``size`` words that begin at every ``step`` words."""
    size = size if isinstance(size, Column) else F.lit(size)
    last = F.size(words) - size
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last, F.lit(step)),
                                         lambda i: F.xxhash64(F.slice(words, i + 1, size))))


def _spots(words: Column, size: int) -> Column:
    """Each run of ``size`` words: its first and last word, counted from 1, and its hash."""
    return F.transform(_runs(words, size), lambda window, i: F.struct(
        (i + 1).alias("start"), (i + size).alias("end"), window.alias("window")))


def _bounded(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _spots_in_place(worded: DataFrame, probes: DataFrame, sizes: list[int]) -> tuple[DataFrame, DataFrame]:
    """Each text's n_words, and the runs of ``sizes`` words around every occurring probe. These are
    hashed in the task that reads the text, so that no text is shuffled.

    ``probes`` must fit a broadcast: any other join would move the words along with every probe.
    """
    size, at, start = F.col("size"), F.col("at"), F.col("start")
    half = F.floor((size + 1) / 2).cast("int")
    ats = F.when(F.size("words") >= size, F.sequence(F.lit(0), F.size("words") - half, size - half + 1))
    starts = F.when(F.col("hit"), F.sequence(F.greatest(F.lit(0), at - size + half), F.least(at, F.size("words") - size)))
    spotted = stage(
        worded.select("*", F.explode_outer(F.array(*map(F.lit, sizes)).cast("array<int>")).alias("size"))
        .select("*", F.explode_outer(ats).alias("at"))
        .withColumn("probe", F.when(at.isNotNull(), F.xxhash64(F.slice("words", at + 1, half))))
        .join(F.broadcast(probes.withColumn("hit", F.lit(True))), "probe", "left")
        .select("*", F.explode_outer(starts).alias("start"))
        .where(start.isNotNull() | (F.coalesce(at, F.lit(0)) == 0))
        .select(*KEYS, F.size("words").cast("long").alias("n_words"), (start + 1).alias("start"), (start + size).alias("end"),
                F.when(start.isNotNull(), F.xxhash64(F.slice("words", start + 1, size))).alias("window")), "spotted")
    return (spotted.groupBy(*KEYS).agg(F.max("n_words").alias("n_words")),
            spotted.where("window IS NOT NULL").drop("n_words"))


def _spots_by_shuffle(worded: DataFrame, probes: DataFrame, sizes: list[int]) -> tuple[DataFrame, DataFrame]:
    """As ``_spots_in_place``, for any number of probes: a shuffle of hashes tells which texts
    hold one, and these return all their runs."""
    halves = {n: (n + 1) // 2 for n in sizes}
    no_probes = F.array().cast("array<bigint>")
    own = F.flatten(F.array(no_probes, *(F.coalesce(_runs(F.col("words"), half, n - half + 1), no_probes)
                                         for n, half in halves.items())))
    scanned = stage(worded.select(*KEYS, F.size("words").cast("long").alias("n_words"), F.explode_outer(own).alias("probe"))
                    .join(probes.withColumn("hit", F.lit(True)), "probe", "left")
                    .groupBy(*KEYS).agg(F.max("n_words").alias("n_words"), F.max("hit").alias("hit")), "scanned")
    suspects = scanned.where("hit").select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
    no_spots = F.array().cast("array<struct<start:int,end:int,window:bigint>>")
    spots = F.flatten(F.array(no_spots, *(F.coalesce(_spots(F.col("words"), n), no_spots) for n in sizes)))
    found = (worded.join(suspects, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left_semi")
             .select(*KEYS, F.explode(spots).alias("spot")).select(*KEYS, "spot.*"))
    return scanned.drop("hit"), found


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Report benchmark windows in ``documents`` (doc_id, text) from ``benchmark`` (item_id, text).

    Returns per document: doc_id, n_words, n_hit (words inside any window's occurrence),
    n_items (items with occurring windows), items_sha256 (of their ids, sorted as strings
    and joined by commas) and contaminated (n_hit > 0). Null, empty and wordless texts have
    no windows and no hits. Rows equal in doc_id and text give one row. Items without an
    item_id count for n_hit only.
    """
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(WINDOW))
    windows = stage(items.withColumn("size", size).select(
        "item_id", "size", "words", F.explode(_runs(F.col("words"), F.col("size"))).alias("window")), "windows")
    sizes = sorted(row.size_ for row in windows.select(F.col("size").alias("size_")).distinct().collect())

    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    worded = texts.select(*KEYS, words_of(F.col("text")).alias("words"))
    # A window of n words holds every run of half its words that begins inside its first half.
    probes = stage(windows.dropDuplicates(["size", "words"]).select(F.explode(_runs(
        F.col("words"), F.floor((F.col("size") + 1) / 2).cast("int"))).alias("probe")).distinct(), "probes")
    search = _spots_in_place if probes.count() <= BROADCAST_ROWS else _spots_by_shuffle
    scanned, spots = search(worded, probes, sizes)

    known = windows.select("window", "item_id").distinct()
    hits = stage(spots.join(_bounded(known.select("window").distinct()), "window"), "hits")
    # Words in overlapping occurrences count once: each adds what lies beyond the ones before.
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "end"))), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda done, spot: F.struct(
            (done["n"] + F.greatest(F.lit(0), spot["end"] - F.greatest(done["end"], spot["start"] - 1))).alias("n"),
            F.greatest(done["end"], spot["end"]).alias("end")), lambda done: done["n"].cast("long"))
    ids = F.collect_set(F.col("item_id").cast("string"))
    per_items = (hits.select(*KEYS, "window").distinct().join(_bounded(known), "window").groupBy(*KEYS)
                 .agg(F.size(ids).cast("long").alias("n_items"),
                      F.sha2(F.array_join(F.sort_array(ids), ",").cast("binary"), 256).alias("items_sha256")))
    found = hits.groupBy(*KEYS).agg(covered.alias("n_hit"))
    for part in (found, per_items):
        part = part.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), *part.columns[2:])
        scanned = scanned.join(part, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")),
                               "left").drop("id", "key")
    return scanned.select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("items_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"))
