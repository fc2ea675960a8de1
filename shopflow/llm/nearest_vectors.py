"""Approximate nearest neighbours by cosine, with an inverted file scanned dimension by dimension.

Vectors are dealt into lists around centroids, and a query searches the lists nearest to it.
Within a list, all vectors are rotated alike at random, which spreads their differences
evenly over the dimensions. After each block of columns the distance so far therefore tells
how large the whole one will be, and a hypothesis test abandons candidates that are most
likely farther than the neighbours already found. How many lists to search is measured: it is
what the exact neighbours of a sample of vectors need.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.staging import stage

# Rows that the centroids are fitted on and that the number of lists to search is measured with.
FITTED_ROWS, MEASURED_ROWS = 20_000, 200
ROWS_PER_LIST, MOST_LISTS = 1_000, 4_096
# Share of the measured neighbours whose lists are searched.
COVERED = 0.97
COLUMNS, STRICTNESS = 16, 2.1
# Rows and queries that meet in one task, and pairs compared at once.
BLOCK, PAIRS = 4_000, 100_000
FOUND = "query long, ids array<long>, score double, reach double"


def _matrix(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows, each by a power of two that keeps its squares in range. This
    changes no cosine."""
    matrix = np.stack(vectors.to_numpy()).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _units(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def rotation(size: int) -> np.ndarray:
    """A random rotation, the same for every task."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def _squared(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.maximum((left ** 2).sum(axis=1)[:, None] + (right ** 2).sum(axis=1) - 2 * left @ right.T, 0)


def fit_centroids(units: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Means of ``lists`` groups of near vectors."""
    centroids = units[np.random.default_rng(0).choice(len(units), min(lists, len(units)), replace=False)]
    for _ in range(rounds):
        own = _squared(units, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, units)
        filled = np.bincount(own, minlength=len(centroids))
        centroids = np.where(filled[:, None] > 0, sums / np.maximum(filled, 1)[:, None], centroids)
    return centroids


def scan(queries: np.ndarray, rows: np.ndarray, reach: np.ndarray, k: int,
         columns: int = COLUMNS, strictness: float = STRICTNESS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest of ``rows`` for each of ``queries``, both rotated: places of query and
    row and their squared distance. ``reach`` is a squared distance within which each query is
    known to have ``k`` neighbours elsewhere; it shrinks as nearer ones are found."""
    size, reach = rows.shape[1], reach.copy()
    found = (np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0))
    step = max(k, PAIRS // len(queries))
    for begin in range(0, len(rows), step):
        part = rows[begin:begin + step]
        so_far = _squared(queries[:, :columns], part[:, :columns])
        query, row = np.nonzero(so_far <= _still_near(columns, size, strictness) * reach[:, None])
        distance = so_far[query, row]
        for first in range(columns, size, columns):
            own = slice(first, first + columns)
            gaps = queries[query, own] - part[row, own]
            distance = distance + np.einsum("ij,ij->i", gaps, gaps)
            near = distance <= _still_near(first + columns, size, strictness) * reach[query]
            query, row, distance = query[near], row[near], distance[near]
        query, row, distance = (np.concatenate(pair) for pair in zip(found, (query, row + begin, distance), strict=True))
        turn = np.lexsort((distance, query))
        query, row, distance = query[turn], row[turn], distance[turn]
        nth = np.arange(len(query)) - np.searchsorted(query, query)
        last = nth == k - 1
        reach[query[last]] = np.minimum(reach[query[last]], distance[last])
        found = (query[nth < k], row[nth < k], distance[nth < k])
    return found


def _still_near(seen: int, size: int, strictness: float) -> float:
    """The largest share of the whole squared distance that ``seen`` of ``size`` rotated
    columns are likely to hold."""
    return 1 + 1e-9 if seen >= size else seen / size * (1 + strictness / seen ** 0.5) ** 2


@dataclass
class Index:
    """The centroids of vectors of each size, and how many rows each one's list has."""

    centroids: dict[int, np.ndarray]
    filled: dict[tuple[int, int], int]
    searched: dict[int, int]

    def lists(self, units: np.ndarray) -> np.ndarray:
        """All lists for each unit vector, nearest first; list 0 is that of sizes not fitted."""
        centroids = self.centroids.get(units.shape[1], np.zeros((1, units.shape[1])))
        return np.argsort(_squared(units, centroids), axis=1, kind="stable")


def _by_size(batch: pd.DataFrame) -> Iterator[tuple[int, pd.DataFrame]]:
    yield from batch.groupby(batch["vector"].map(len))


def _placed(index: Index):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, own in _by_size(batch):
                yield own.assign(size=size, list=index.lists(_units(_matrix(own["vector"])))[:, 0])
    return run


def _exact(sample: dict[int, np.ndarray], k: int):
    """The lists of the ``k`` nearest rows of each batch for every sampled vector."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, own in batch.groupby("size"):
                if size in sample:
                    distance = _squared(sample[size], _units(_matrix(own["vector"])))
                    nearest = np.argsort(distance, axis=1, kind="stable")[:, :k]
                    query = np.repeat(np.arange(len(nearest)), nearest.shape[1])
                    yield pd.DataFrame({"size": size, "query": query, "distance": distance[query, nearest.ravel()],
                                        "list": own["list"].to_numpy()[nearest.ravel()]})
    return run


def _routed(index: Index, k: int):
    """The lists that each query searches: those that hold most neighbours of the sample, and
    more where they have too few rows."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, own in _by_size(batch):
                lists = index.lists(_units(_matrix(own["vector"])))
                filled = np.array([index.filled.get((size, i), 0) for i in range(lists.shape[1])])
                enough = (np.cumsum(filled[lists], axis=1) < k).sum(axis=1) + 1
                searched = np.maximum(enough, index.searched.get(size, lists.shape[1]))
                yield own.assign(size=size, lists=[row[:n] for row, n in zip(lists, searched, strict=True)])
    return run


def _searched(k: int):
    def run(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or rows.empty:
            return pd.DataFrame({"query": [], "ids": [], "score": [], "reach": []})
        left, right = _matrix(queries["vector"]), _matrix(rows["vector"])
        turned = rotation(left.shape[1])
        query, row, distance = scan(_units(left) @ turned, _units(right) @ turned, queries["reach"].to_numpy(), k)
        # Row by row, so that equal vectors have equal scores wherever they stand.
        left, right = left[query], right[row]
        norms = np.sqrt((left * left).sum(axis=1)) * np.sqrt((right * right).sum(axis=1))
        last = pd.Series(distance).groupby(query).transform(lambda own: own.max() if len(own) == k else np.inf)
        return pd.DataFrame({"query": queries["query"].to_numpy()[query], "ids": rows["ids"].to_numpy()[row],
                             "score": (left * right).sum(axis=1) / norms, "reach": last.to_numpy(dtype=np.float64)})
    return run


def _scan_lists(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Search ``rows`` (ids, vector, size, list) for ``queries`` (query, vector, size, list,
    reach), in blocks of both where a list has many."""
    place = ["size", "list"]
    blocks = (rows.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("row_blocks"))
              .join(queries.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("query_blocks")), place))
    every = {side: F.explode(F.sequence(F.lit(0), F.col(f"{side}_blocks") - 1)) for side in ("row", "query")}
    dealt = {side: F.pmod(F.xxhash64(key), f"{side}_blocks").cast("int") for side, key in (("row", "ids"), ("query", "query"))}
    keys = [*place, "row_block", "query_block"]
    left = queries.join(blocks, place).withColumn("query_block", dealt["query"]).withColumn("row_block", every["row"])
    right = rows.join(blocks, place).withColumn("row_block", dealt["row"]).withColumn("query_block", every["query"])
    return (left.select(*keys, "query", "vector", "reach").groupBy(*keys)
            .cogroup(right.select(*keys, "ids", "vector").groupBy(*keys)).applyInPandas(_searched(k), FOUND))


def _fit(distinct: DataFrame, k: int) -> tuple[Index, DataFrame]:
    """Deal ``distinct`` (ids, vector) into lists, and measure how many a search needs."""
    sizes = {row.size: row.n for row in distinct.groupBy(F.size("vector").alias("size")).agg(
        F.count("*").alias("n")).collect()}
    total = max(1, sum(sizes.values()))
    share = F.lit(int(min(1.0, FITTED_ROWS / total) * (1 << 30)))
    sample = distinct.where(F.pmod(F.xxhash64("vector"), F.lit(1 << 30)) < share).select("vector").toPandas()
    units = {size: _units(_matrix(own["vector"])) for size, own in _by_size(sample)} if len(sample) else {}
    index = Index({size: fit_centroids(own, min(MOST_LISTS, -(-sizes[size] // ROWS_PER_LIST)))
                   for size, own in units.items()}, {}, {})
    placed = stage(distinct.mapInPandas(_placed(index), "ids array<long>, vector array<double>, size int, list int"),
                   "vector-lists", BLOCK)
    index.filled = {(row.size, row.list): row.n for row in placed.groupBy("size", "list").agg(
        F.count("*").alias("n")).collect()}
    measured = {size: own[:MEASURED_ROWS] for size, own in units.items()}
    nth = F.row_number().over(Window.partitionBy("size", "query").orderBy("distance"))
    nearest = (placed.mapInPandas(_exact(measured, k), "size int, query int, distance double, list int")
               .withColumn("nth", nth).where(F.col("nth") <= k).toPandas())
    for size, own in nearest.groupby("size"):
        order = index.lists(measured[size])
        needed = (order[own["query"]] == own["list"].to_numpy()[:, None]).argmax(axis=1) + 1
        index.searched[size] = int(np.quantile(needed, COVERED, method="higher"))
    return index, placed


def nearest_vectors(embeddings: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Find for each of ``queries`` the ``k`` rows of ``embeddings`` (both vec_id, embedding)
    with the largest cosine, other than the one with its own vec_id.

    Returns query_id, rank (from 1), vec_id and score (the cosine), ties by smaller vec_id;
    fewer than ``k`` rows only where there are no more. Vectors that are null, empty or zero or
    hold null or non-finite values take no part, nor do rows without a vec_id; vectors of
    different sizes are never compared. Of equal vectors, only the ``k`` + 1 with the smallest
    vec_id can be among the nearest, so they are searched as one. Repeated queries count once.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = (F.col("vec_id").isNotNull() & F.exists(vector, lambda x: x != 0)
              & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))

    def vectors(rows: DataFrame) -> DataFrame:
        return rows.where(usable).select(F.col("vec_id").cast("long"), vector.alias("vector"))

    own = Window.partitionBy("vector").orderBy("vec_id")
    distinct = stage(vectors(embeddings).distinct().withColumn("nth", F.row_number().over(own)).where(F.col("nth") <= k + 1)
                     .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "distinct-vectors")
    index, placed = _fit(distinct, k + 1)

    asked = stage(vectors(queries).distinct(), "queries")
    lists = stage(asked.groupBy("vector").agg(F.min("vec_id").alias("query")).mapInPandas(
        _routed(index, k + 1), "query long, vector array<double>, size int, lists array<int>"), "query-lists", BLOCK)
    # The nearest list comes first: what it holds limits the search of the others.
    first = stage(_scan_lists(placed, lists.withColumn("list", F.get("lists", F.lit(0)))
                              .withColumn("reach", F.lit(float("inf"))), k + 1), "first-neighbours")
    reach = first.groupBy("query").agg(F.min("reach").alias("reach"))
    others = (lists.join(reach, "query", "left").withColumn("reach", F.coalesce("reach", F.lit(float("inf"))))
              .withColumn("list", F.explode(F.slice("lists", F.lit(2), F.greatest(F.size("lists") - 1, F.lit(0))))))
    found = first.unionByName(_scan_lists(placed, others, k + 1)).select("query", "score", F.explode("ids").alias("vec_id"))

    def best(partition: str, most: int) -> tuple:
        window = Window.partitionBy(partition).orderBy(F.desc("score"), "vec_id")
        return F.row_number().over(window), F.col("rank") <= most

    rank, kept = best("query", k + 1)
    found = stage(found.withColumn("rank", rank).where(kept).drop("rank"), "neighbours")
    rank, kept = best("query_id", k)
    return (asked.withColumnRenamed("vec_id", "query_id").join(lists.select("vector", "query"), "vector")
            .select("query_id", "query").join(found, "query").where("vec_id != query_id")
            .withColumn("rank", rank).where(kept).select("query_id", "rank", "vec_id", "score"))
