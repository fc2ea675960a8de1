"""Long passages that occur more than once, found with suffix arrays.

A string of ``LENGTH`` bytes is repeated if it starts at two places. Each such string has an
anchor: of the ``GRAM``-byte runs in it, the first of those with the lowest hash. Equal
strings have equal anchors at the same place, so only texts around a shared anchor need to
be compared. The starts that have an anchor in common form a stretch; equal stretches are
repeated as a whole, and one of them stands for all. Stretches that share an anchor but
differ are sorted by suffixes, where repeated strings are neighbours whose common prefix
has ``LENGTH`` bytes.

Where too many stretches share an anchor for one task, each is split by where its strings
start. The strings of a part share more bytes around the anchor, and these take the anchor's
place, so that stretches which differ there part ways. Parts of a single string are equal
if they still share an anchor, so splitting always ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.hashing import prefix_hashes, range_hashes, rolling_hashes
from shopflow.llm.staging import stage
from shopflow.llm.suffix_sorting import sort_suffixes

LENGTH, GRAM = 400, 64
# Stretches sorted in one go, in bytes, and the most that one anchor may bring.
SORTED_BYTES, MOST_STRETCHES = 400_000, 1_000
# Parts into which the stretches of an anchor with more are split at a time.
PARTS = 8


def _encoded(text: str | bytes | None) -> bytes:
    return text if isinstance(text, bytes) else (text or "").encode("utf-8", "replace")


def anchors(prefix: np.ndarray, length: int, gram: int) -> np.ndarray:
    """The anchor's position for each start of a string of ``length`` bytes."""
    ranked = rolling_hashes(prefix, gram)
    width, n = length - gram + 1, len(ranked)
    ranked &= np.uint64(0xFFFFFFFF00000000)
    ranked |= np.arange(n, dtype=np.uint64)
    # Lowest value of each window: of the end of one block and the beginning of the next.
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:n] = ranked
    blocks = padded.reshape(-1, width)
    onward = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    lowest = np.minimum(back[:n - width + 1], onward[width - 1:n])
    return (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _stretches(length: int, gram: int, width: int):
    """Runs of starts with the same anchor: their place, the anchor's and the bytes' hash.

    Runs are split where the distance to the anchor reaches a multiple of ``width``. The
    bytes that strings at all distances of such a part share are hashed as its anchor; these
    are the anchor alone if ``width`` covers all distances, and the whole string if it is 1.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            columns = {"doc": [], "first": [], "n_starts": [], "anchor": [], "stretch": []}
            for doc, text in zip(batch["doc"], batch["text"], strict=True):
                data = np.frombuffer(_encoded(text), dtype=np.uint8)
                if len(data) < length:
                    continue
                prefix = prefix_hashes(data)
                anchor = anchors(prefix, length, gram)
                part = (anchor - np.arange(len(anchor))) // width
                first = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(part, prepend=-1) != 0))
                n_starts, at, nearest = np.diff(first, append=len(anchor)), anchor[first], part[first] * width
                farthest = np.minimum(nearest + width - 1, length - gram)
                own = (np.full(len(first), doc), first, n_starts, range_hashes(prefix, at - nearest, at - farthest + length),
                       range_hashes(prefix, first, first + n_starts + length - 1))
                for column, values in zip(columns.values(), own, strict=True):
                    column.append(values.astype(np.int64))
            if columns["doc"]:
                yield pd.DataFrame({name: np.concatenate(parts) for name, parts in columns.items()})
    return run


def _cut(length: int):
    """The bytes of the stretches listed for each text."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, places in zip(batch["text"], batch["places"], strict=True):
                data = _encoded(text)
                rows += [(p["anchor"], p["stretch"], p["n_stretches"],
                          data[p["first"]:p["first"] + p["n_starts"] + length - 1]) for p in places]
            yield pd.DataFrame(rows, columns=["anchor", "stretch", "n_stretches", "data"])
    return run


def repeated_starts(stretches: list[bytes], length: int) -> list[np.ndarray]:
    """For each stretch, which of its starts begin a string that another start begins too."""
    text = b"".join(stretches)
    sizes = np.array([len(s) for s in stretches])
    ends = np.cumsum(sizes)
    whole = np.ones(len(text), dtype=bool)  # strings that lie inside their stretch
    whole[(ends[:, None] - np.arange(1, length)).reshape(-1)] = False
    order = sort_suffixes(text, length, whole)
    prefix = prefix_hashes(np.frombuffer(text, dtype=np.uint8))
    strings = range_hashes(prefix, order, order + length)
    common = strings[1:] == strings[:-1]  # a common prefix of the whole length
    repeated = np.zeros(len(text), dtype=bool)
    repeated[order[1:][common]] = repeated[order[:-1][common]] = True
    return [repeated[end - size:end - length + 1] for end, size in zip(ends, sizes, strict=True)]


def _runs(flags: np.ndarray, length: int) -> list[dict[str, int]]:
    """The bytes that the flagged starts cover, as runs relative to the first start."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))
    return [{"start": int(a), "end": int(b) + length - 1} for a, b in zip(edges[::2], edges[1::2], strict=True)]


def _sorted_runs(length: int):
    """Compare the stretches of each anchor; rows come sorted by anchor."""
    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        flags = repeated_starts(list(rows["data"]), length)
        return pd.DataFrame({"stretch": rows["stretch"], "runs": [_runs(f, length) for f in flags]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None
        for batch in batches:
            rows = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
            # Cut between anchors, into parts of about the size to sort.
            last = rows["anchor"].iloc[-1]
            size, begin = 0, 0
            anchor, sizes = rows["anchor"].to_numpy(), rows["data"].map(len).to_numpy()
            for i in range(1, len(rows)):
                size += sizes[i - 1]
                if anchor[i] != anchor[i - 1] and (size >= SORTED_BYTES or anchor[i] == last):
                    yield compared(rows.iloc[begin:i])
                    size, begin = 0, i
            waiting = rows.iloc[begin:]
        if waiting is not None:
            yield compared(waiting)
    return run


def _removed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text, runs in zip(batch["doc_id"], batch["text"], batch["runs"], strict=True):
            data = _encoded(text)
            kept, n_spans, at = [], 0, 0
            if runs is not None:
                end = -1
                for run in sorted(runs, key=lambda r: r["start"]):
                    if run["start"] > end:
                        n_spans += 1
                        kept.append(data[at:run["start"]])
                    at = end = max(end, run["end"])
            kept = b"".join([*kept, data[at:]])
            rows.append((doc_id, len(data), len(data) - len(kept), n_spans, kept))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]).astype({"doc_id": "Int64"})


def _repeated_runs(texts: DataFrame, length: int, gram: int, width: int) -> DataFrame:
    """The bytes that repeated strings cover in ``texts`` (doc, text), as runs of each doc."""
    found = stage(texts.mapInPandas(_stretches(length, gram, width),
                                    "doc long, first int, n_starts int, anchor long, stretch long"), "stretches")
    # One of each stretch; where an anchor has several, they are compared.
    distinct = stage(found.groupBy("anchor", "stretch").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc", "first", "n_starts")).alias("one")), "distinct-stretches")
    shared = distinct.groupBy("anchor").agg(F.count("*").alias("n_stretches")).where("n_stretches > 1")
    places = (distinct.join(shared, "anchor")
              .groupBy("one.doc").agg(F.collect_list(F.struct(
                  "anchor", "stretch", "n_stretches", "one.first", "one.n_starts")).alias("places")))
    cut = stage(texts.dropDuplicates(["doc"]).join(places, "doc").select("text", "places")
                .mapInPandas(_cut(length), "anchor long, stretch long, n_stretches long, data binary"), "cut-stretches")

    runs_type = "array<struct<start:int,end:int>>"
    runs = (cut.where(F.col("n_stretches") <= MOST_STRETCHES).repartition("anchor").sortWithinPartitions("anchor")
            .select("anchor", "stretch", "data").mapInPandas(_sorted_runs(length), f"stretch long, runs {runs_type}"))
    many = cut.where(F.col("n_stretches") > MOST_STRETCHES).select(F.col("stretch").alias("doc"), F.col("data").alias("text"))
    if not many.isEmpty():
        runs = runs.unionByName(_repeated_runs(many, length, gram, max(1, width // PARTS)).withColumnRenamed("doc", "stretch"))
    runs = stage(runs.where(F.size("runs") > 0), "runs")

    whole = F.array(F.struct(F.lit(0).alias("start"), (F.col("n_starts") + length - 1).alias("end")))
    # One written table of what to remove: a stretch with many places meets one join alone,
    # with no grouping in its stage, and Spark can split it there.
    copied = distinct.where("copies > 1").select("stretch", F.lit(True).alias("copied"), F.lit(None).cast(runs_type).alias("runs"))
    marked = stage(copied.unionByName(runs.withColumn("copied", F.lit(False))).groupBy("stretch")
                   .agg(F.max("copied").alias("copied"), F.max("runs").alias("runs")), "marked-stretches")
    return (found.join(marked, "stretch").withColumn("runs", F.when(F.col("copied"), whole).otherwise(F.col("runs")))
            .select("doc", F.transform("runs", lambda run: F.struct(
                (run["start"] + F.col("first")).alias("start"), (run["end"] + F.col("first")).alias("end"))).alias("runs"))
            .groupBy("doc").agg(F.flatten(F.collect_list("runs")).alias("runs")))


def remove_repeats(documents: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Remove every byte that a repeated string of ``length`` bytes covers, all its
    occurrences included, from ``documents`` (doc_id, text).

    Texts count as UTF-8 bytes; strings don't reach across documents and are judged on the
    input. Returns per row: doc_id, n_bytes, n_removed, n_spans (the removed runs) and kept,
    the bytes left. Null texts count as empty, and texts shorter than ``length`` stay. Rows
    that repeat others are copies of them like any other text.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("doc"))
    runs = _repeated_runs(texts.select("doc", "text"), length, gram, length - gram + 1)
    return texts.join(runs, "doc", "left").select("doc_id", "text", "runs").mapInPandas(
        _removed, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
