"""Packing token sequences into as few fixed-length rows as possible.

Minimum bin slack: each new bin takes the largest piece left and then the combination of
the other lengths left that fills it best, found by a subset-sum search over a bitset; the
pieces are removed and the next bin begins. Only the counts of the lengths matter for
that, at most as many as a bin has tokens, so the plan is made once on these counts, and a
combination is repeated for as many bins as its lengths allow. The pieces then look up
their places by length and rank, each by itself.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.staging import stage
from shopflow.llm.token_files import END_ID
from shopflow.llm.tokens import read_definition, text_tokenizer

CAPACITY = 4096


def fullest(counts: dict[int, int], lengths: list[int], capacity: int) -> Counter:
    """The pieces of the fullest bin that holds the largest piece left.

    ``lengths`` are those with pieces left, longest first.
    """
    room = capacity - lengths[0]
    reachable, steps, inside = 1, [], (1 << (room + 1)) - 1
    for length in lengths:
        left = min(counts[length] - (length == lengths[0]), room // length)
        group = 1
        while left > 0 and not reachable >> room & 1:
            group = min(group, left)
            steps.append((length, group, reachable))
            reachable |= reachable << (length * group) & inside
            left, group = left - group, group * 2
        if reachable >> room & 1:
            break
    chosen, filled = Counter({lengths[0]: 1}), reachable.bit_length() - 1
    for length, group, before in reversed(steps):
        if not before >> filled & 1:
            chosen[length] += group
            filled -= length * group
    return chosen


def plan_bins(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Bins for ``counts`` (pieces of each length), as runs of equal places.

    A run says: of the pieces of ``length``, those from ``rank`` on fill ``each`` places a
    bin from ``offset`` on, in the bins from ``first_bin`` on.
    """
    left = {length: n for length, n in counts.items() if n}
    lengths, next_rank, first_bin, runs = sorted(left, reverse=True), Counter(), 0, []
    while lengths:
        pieces = fullest(left, lengths, capacity)
        times, offset = min(left[length] // n for length, n in pieces.items()), 0
        for length, n in pieces.items():
            runs.append((length, next_rank[length], n, offset, first_bin))
            offset += length * n
            next_rank[length] += n * times
            left[length] -= n * times
        first_bin += times
        lengths = [length for length in lengths if left[length]]
    return pd.DataFrame(runs, columns=["length", "rank", "each", "offset", "first_bin"]).astype("int64")


def _pieces(definition, capacity: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, part, seen = text_tokenizer(definition.value), TaskContext.get().partitionId(), Counter()
        end = np.array([END_ID], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], tokenizer.encode([text or "" for text in batch["text"]]), strict=True):
                ids += end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[start:start + 4 * capacity]
                    length = len(own) // 4
                    rows.append((doc_id, piece, start // 4, length, zlib.crc32(own), part, seen[length]))
                    seen[length] += 1
            pieces = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"])
            yield pieces.astype({"doc_id": "Int64"})
    return run


def _places(plan):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs = plan.value.sort_values(["length", "rank"])
        first_run = runs["length"].searchsorted(np.arange(runs["length"].max() + 2))
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            chosen = np.empty(len(batch), dtype=np.int64)
            for one in np.unique(length):
                own, begin, end = length == one, first_run[one], first_run[one + 1]
                chosen[own] = begin + runs["rank"].to_numpy()[begin:end].searchsorted(rank[own], "right") - 1
            found = runs.iloc[chosen]
            place, each = rank - found["rank"].to_numpy(), found["each"].to_numpy()
            yield batch.drop(columns="rank").assign(
                sequence_id=found["first_bin"].to_numpy() + place // each,
                offset=found["offset"].to_numpy() + place % each * length)
    return run


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack the token ids of ``documents`` (doc_id, text) into sequences of ``capacity``.

    A document is its text's ids and ``END_ID``; a null text counts as empty. Longer
    documents are cut into pieces of ``capacity``, the last of which may be shorter; others
    stay whole. Returns per piece: doc_id, piece, start (its document's ids before it),
    length, ids_crc32, sequence_id and offset (its place there, without gaps). Each row of
    ``documents`` is packed, also those that repeat a doc_id or have none.
    """
    spark = documents.sparkSession
    definition = spark.sparkContext.broadcast(read_definition(tokenizer_path))
    pieces = stage(documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        _pieces(definition, capacity), "doc_id long, piece int, start long, length long, "
        "ids_crc32 long, part int, nth long"), "pieces")
    # Ranks among the pieces of a length: those of earlier parts come first.
    per_part = stage(pieces.groupBy("length", "part").count(), "lengths")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_part.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    # At most ``capacity`` rows.
    counts = {row.length: row.n for row in per_part.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = spark.sparkContext.broadcast(plan_bins(counts, capacity))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    # There are as many ranks as lengths in all parts, too many to broadcast from a large corpus.
    return (pieces.join(ranks.hint("merge"), ["length", "part"])
            .select(*columns, (F.col("before") + F.col("nth")).alias("rank"))
            .mapInPandas(_places(plan), "doc_id long, piece int, start long, length long, "
                         "ids_crc32 long, sequence_id long, offset long"))
