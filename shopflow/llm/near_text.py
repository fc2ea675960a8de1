"""Near-duplicate documents by MinHash, confirmed on the full word sets.

A document's set holds its distinct runs of ``words`` words. One-permutation hashing splits
the hash range into ``BANDS * ROWS`` bins and keeps each bin's smallest hash; an empty bin
borrows from a bin that a fixed random sequence picks for it (optimal densification). The
bins are read in bands, and documents that agree in a whole band share a bucket. A pair of
similarity 0.8 shares none of the 40 buckets with probability 1.3e-7.

Documents with equal sets are one class, and only one of them is compared. A bucket gives
star-shaped candidate links, from its smallest member to each other one, so their number is
linear in the bucket's size. Where a member turns out to be unlike that centre, it may still
be near another member. Members of such buckets first meet as sketches of one byte per bin,
which tell pages that merely share boilerplate from those that may be near. Only documents
that are connected by likely links are then compared, in blocks of bounded size that spread
over tasks. So no bucket is too large, and none loses a link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from shopflow.llm.components import connected_components
from shopflow.llm.hashing import mix, shingle_hashes
from shopflow.llm.staging import stage

BANDS, ROWS = 40, 5
BINS = BANDS * ROWS
# Documents that must all be compared with each other do so in blocks of about so many
# characters, a tile of so many documents at a time. Runs of words that so many of them hold
# are counted by multiplying matrices of so many columns, the others one by one.
BLOCK_CHARS, TILE, OFTEN, WIDTH = 4_000_000, 256, 16, 4_096
# Sketches that meet in one task, and how many standard errors below the wanted similarity
# their agreement may lie.
BLOCK_SKETCHES, STANDARD_ERRORS = 2_000, 6


@lru_cache(maxsize=256)
def _borrowed_bins(attempt: int) -> np.ndarray:
    """For every bin, the bin that it borrows from at this attempt."""
    return (mix(np.arange(BINS, dtype=np.uint64) + np.uint64((attempt + 1) << 32))
            % np.uint64(BINS)).astype(np.int64)


def lowest_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash in each bin of a set of 64-bit hashes that isn't empty."""
    bins = ((shingles >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
    starts = np.flatnonzero(np.diff(bins, prepend=np.uint64(BINS)))  # hashes come in order
    lowest = np.zeros(BINS, dtype=np.uint64)
    filled = np.zeros(BINS, dtype=bool)
    used = bins[starts].astype(np.int64)
    lowest[used] = np.minimum.reduceat(mix(shingles), starts)
    filled[used] = True
    empty, attempt = np.flatnonzero(~filled), 0
    while len(empty):
        source = _borrowed_bins(attempt)[empty]
        found = filled[source]
        lowest[empty[found]] = lowest[source[found]]
        empty, attempt = empty[~found], attempt + 1
    return lowest


def band_keys(lowest: np.ndarray) -> np.ndarray:
    """The bucket keys, one per band."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in lowest.reshape(BANDS, ROWS).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def _shingles(text: str | None, words: int) -> np.ndarray:
    """The hashes of a text's runs of words; ``bytes.lower`` changes A-Z alone."""
    return shingle_hashes((text or "").encode("utf-8", "replace").lower(), words)


def _fingerprints(words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                shingles = _shingles(text, words)
                if len(shingles):
                    key = [int(np.bitwise_xor.reduce(shingles).view(np.int64)),
                           int(mix(shingles).sum(dtype=np.uint64).view(np.int64))]
                    lowest = lowest_hashes(shingles)
                    rows.append((doc_id, len(shingles), key, band_keys(lowest), lowest.astype(np.uint8).tobytes()))
                else:
                    rows.append((doc_id, 0, None, None, None))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_key", "bands", "sketch"])
    return run


def _similarities(words: int):
    """Count what two texts' sets share and hold together."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shared, either, last, b_set = [], [], None, None
            for a_text, b_text in zip(batch["a_text"], batch["b_text"], strict=True):
                if b_text != last:
                    last, b_set = b_text, _shingles(b_text, words)
                a_set = _shingles(a_text, words)
                both = len(np.intersect1d(a_set, b_set, assume_unique=True))
                shared.append(both)
                either.append(len(a_set) + len(b_set) - both)
            yield batch[["a", "b"]].assign(shared=shared, either=either)
    return run


def _likely_links(percent: int):
    """Compare the sketches of two blocks of a bucket, or of several small buckets, and return
    links that connect whatever may be near. Small sets fill few bins, so their sketches may
    differ more."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["bucket", "own"])
        ids, label, links = group["member"].to_numpy(), np.arange(len(group)), []
        buckets, own = group["bucket"].to_numpy(), group["own"].to_numpy()
        starts = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
        sketches = np.frombuffer(b"".join(group["sketch"]), dtype=np.uint8).reshape(len(group), BINS)
        error = np.sqrt(0.25 / np.minimum(group["n_shingles"].to_numpy(), BINS / 2))
        for x, y in chain.from_iterable(map(meeting_tiles, np.split(own, starts[1:]), starts.tolist())):
            least = percent / 100 - STANDARD_ERRORS * np.maximum(error[x, None], error[y])
            unite(label, np.argwhere(equal_bins(sketches[x], sketches[y]) >= least * BINS) + (x.start, y.start),
                  ids, links)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")
    return run


def equal_bins(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many bins each sketch of ``a`` equals each one of ``b``."""
    if len(a) * len(b) <= 8 * TILE:
        return (a[:, None] == b).sum(axis=2)
    equal = np.zeros((len(a), len(b)), dtype=np.uint8)
    for own, other in zip(np.ascontiguousarray(a.T), np.ascontiguousarray(b.T), strict=True):
        equal += own[:, None] == other
    return equal


def meeting_tiles(own: np.ndarray, start: int = 0) -> Iterator[tuple[slice, slice]]:
    """The pairs of tiles in which all rows of a block meet each other or, where there are two
    blocks, those of the other one. ``own`` is the block of each row from ``start`` on, in order."""
    end = start + len(own)
    cut = start + int(np.searchsorted(own, own[0], side="right"))
    two = cut < end
    for i in range(cut if two else start, end, TILE):
        for j in range(start, cut if two else i + 1, TILE):
            yield slice(i, min(i + TILE, end)), slice(j, min(j + TILE, cut))


def unite(label: np.ndarray, pairs: np.ndarray, ids: np.ndarray, links: list) -> None:
    """Add to ``links`` those of ``pairs`` (of places) that join two groups of equal ``label``."""
    while len(pairs := pairs[label[pairs[:, 0]] != label[pairs[:, 1]]]):
        ends = label[pairs]
        most = np.bincount(ends.ravel()).argmax()  # the group with the most pairs takes in all it meets
        touching = (ends[:, 0] == most) | (ends[:, 1] == most)
        joined, places = np.unique(ends[touching].sum(axis=1) - most, return_index=True)
        links.extend((ids[x], ids[y]) for x, y in pairs[touching][places])
        label[np.isin(label, joined)] = most


def shared_runs(sets: list[np.ndarray]) -> Callable[[slice, slice], np.ndarray]:
    """A function that counts what each set in one slice shares with each set in another."""
    _, codes, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    columns = np.empty(len(times), dtype=np.int64)
    columns[np.argsort(-times, kind="stable")] = np.arange(len(times))  # the most frequent come first
    n_often, n_columns = int((times >= OFTEN).sum()), int((times > 1).sum())
    ends = np.cumsum([0] + [len(s) for s in sets])
    codes = columns[codes]

    @lru_cache(maxsize=None)
    def entries(start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns and rows of a tile, ordered by column."""
        own = codes[ends[start]:ends[stop]]
        rows = np.repeat(np.arange(stop - start), np.diff(ends[start:stop + 1]))
        order = np.argsort(own, kind="stable")
        order = order[:np.searchsorted(own[order], n_columns)]
        return own[order], rows[order]

    def matrix(tile: slice, first: int) -> np.ndarray:
        own, rows = entries(tile.start, tile.stop)
        width = min(WIDTH, n_often - first)
        part = slice(*np.searchsorted(own, (first, first + width)))
        filled = np.zeros((tile.stop - tile.start, width), dtype=np.float32)
        filled[rows[part], own[part] - first] = 1
        return filled

    def count(x: slice, y: slice) -> np.ndarray:
        shape = x.stop - x.start, y.stop - y.start
        often = sum((matrix(x, c) @ matrix(y, c).T for c in range(0, n_often, WIDTH)), np.zeros(shape, np.float32))
        (x_own, x_rows), (y_own, y_rows) = entries(x.start, x.stop), entries(y.start, y.stop)
        rare = np.searchsorted(x_own, n_often)
        low, high = (np.searchsorted(y_own, x_own[rare:], side=side) for side in ("left", "right"))
        n = high - low
        met = np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)
        cells = np.repeat(x_rows[rare:], n) * shape[1] + y_rows[met]
        return often.astype(np.int64) + np.bincount(cells, minlength=shape[0] * shape[1]).reshape(shape)
    return count


def _spanning_links(words: int, percent: int):
    """Compare all documents of two blocks with each other and return links that connect
    whatever is connected there."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("own", kind="stable")
        ids, label, links = group["node"].to_numpy(), np.arange(len(group)), []
        sets = [_shingles(text, words) for text in group["text"]]
        sizes, shared_by = np.array([len(s) for s in sets]), shared_runs(sets)
        for x, y in meeting_tiles(group["own"].to_numpy()):
            shared = shared_by(x, y)
            either = sizes[x, None] + sizes[y] - shared
            unite(label, np.argwhere(shared * 100 >= either * percent) + (x.start, y.start), ids, links)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")
    return run


def _met(members: DataFrame, group: str, member: str) -> GroupedData:
    """Rows dealt into the ``n_blocks`` of their ``group`` and grouped so that every two blocks
    meet once."""
    own, other = F.pmod(F.xxhash64(member), "n_blocks").cast("int"), F.col("other")
    return (members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
            .groupBy(group, F.least("own", other).alias("i"), F.greatest("own", other).alias("j")))


def _links(classes: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Confirmed links (a, b) that connect all near-duplicates in the buckets of ``classes``."""
    buckets = classes.select(F.explode("bands").alias("bucket"), F.col("doc_id").alias("member"))
    centres = (buckets.groupBy("bucket").agg(F.min("member").alias("centre"), F.count("*").alias("n"))
               .where("n > 1"))
    spokes = stage(buckets.join(centres, "bucket").where("member != centre"), "spokes")
    pairs = spokes.select(F.col("member").alias("a"), F.col("centre").alias("b")).distinct()
    compared = stage(
        pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("a_text")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("b_text")), "b")
        .select("a", "b", "a_text", "b_text")
        .mapInPandas(_similarities(words), "a long, b long, shared long, either long")
        .withColumn("near", F.col("shared") * 100 >= F.col("either") * percent), "similarities")

    # Where a bucket of three or more holds a document unlike its centre, that one can
    # still be near another member.
    unlike = (spokes.where("n > 2")
              .join(compared.where("NOT near").select(F.col("a").alias("member"), F.col("b").alias("centre")),
                    ["member", "centre"], "left_semi").groupBy("bucket")
              .agg(F.first("n").alias("n"), F.ceil(F.first("n") / BLOCK_SKETCHES).cast("int").alias("n_blocks")))
    unlike = stage(unlike, "unlike")
    # Most buckets are small, so many of them go to one task's function at a time.
    packs = (unlike.agg(F.sum("n")).first()[0] or 0) // BLOCK_SKETCHES + 1
    unlike = unlike.withColumn("pack", F.when(F.col("n_blocks") == 1, F.pmod(F.xxhash64("bucket"), F.lit(packs)))
                               .otherwise(F.col("bucket"))).drop("n")
    sketches = classes.select(F.col("doc_id").alias("member"), "sketch", "n_shingles")
    likely = _met(buckets.join(unlike, "bucket").join(sketches, "member"), "pack", "member").applyInPandas(
        _likely_links(percent), "a long, b long")
    groups = connected_components(likely)
    members = groups.join(texts.withColumnRenamed("doc_id", "node"), "node")
    blocks = (members.groupBy("component").agg(
        F.ceil(F.sum(F.length("text")) / BLOCK_CHARS).cast("int").alias("n_blocks")))
    met = _met(members.join(blocks, "component"), "component", "node").applyInPandas(
        _spanning_links(words, percent), "a long, b long")
    return compared.where("near").select("a", "b").unionByName(met)


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word runs overlap by ``percent`` % or more.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per row of it: doc_id, n_shingles (the set's size), component_id (the smallest doc_id
    reachable over links, itself included) and kept (it is that document). A-Z count as
    lower case and ASCII white space separates words. A text of fewer words counts as one
    run; null, empty and blank texts have no runs and are linked with nothing. Rows that
    repeat a doc_id share its group. A row without doc_id is kept, in no group.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    prints = stage(texts.mapInPandas(
        _fingerprints(words), "doc_id long, n_shingles long, set_key array<long>, bands array<long>, sketch binary"),
        "fingerprints")
    classes = stage(prints.where("set_key IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_key")
                    .agg(F.min(F.struct("doc_id", "bands", "n_shingles", "sketch")).alias("first"))
                    .select("set_key", "first.*"), "classes")
    links = _links(classes, texts, words, percent)
    groups = classes.select("set_key", F.col("doc_id").alias("node"))
    groups = (groups.join(connected_components(links), "node", "left")
              .select("set_key", F.coalesce("component", "node").alias("component")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (prints.drop("bands", "sketch").join(groups, "set_key", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
