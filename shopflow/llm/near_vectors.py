"""Near-duplicate embeddings by sorted random projections.

Each pass sorts the vectors of a label by a row of random hashes: of some random directions,
the one along which a vector lies farthest from the label's centre. Similar vectors mostly
agree, so they come close to each other in some pass; each vector is compared with the
``NEIGHBOURS`` before it. Confirmed pairs of all passes are united into groups.

The denser a label, the more passes a pair needs. How many is measured: some vectors of
each label get a planted neighbour, just near enough to be linked. A label gets further
passes until ``PASSES`` in a row neither unite anything nor find a planted neighbour, so a
label with a single near pair is searched as long as one with many.

How many links a vector has is then counted within its group, in blocks of bounded size, as
a dense group has more links than any window holds. Equal vectors are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.components import connected_components
from shopflow.llm.sampling import first_per_label
from shopflow.llm.staging import stage

PASSES = 16
# Hashes in a sorting key, and random directions that each chooses from.
HASHES, DIRECTIONS = 12, 16
NEIGHBOURS = 40
# Vectors that tell a label's centre and get a planted neighbour. Smaller labels need none,
# as all their vectors are compared.
SAMPLE = 40
BLOCK = 2000


def _units(vectors: pd.Series) -> np.ndarray:
    matrix = np.stack(vectors.to_numpy()).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _samples(min_cosine: float):
    """The centre of a label's sample, and a vector just within ``min_cosine`` of each in it."""
    cosine = min(1.0, min_cosine + 1e-9)

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        units = _units(rows["vector"])
        aside = np.random.default_rng(units.shape[1]).standard_normal(units.shape)
        aside -= np.einsum("ij,ij->i", aside, units)[:, None] * units
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
        planted = cosine * units + np.sqrt(1 - cosine ** 2) * aside
        full = len(rows) >= SAMPLE
        return pd.DataFrame({"label": rows["label"].iloc[:1], "centre": [units.mean(axis=0)], "planted": [
            [{"node": n, "vector": v} for n, v in zip(rows["node"], planted, strict=True)] if full else []]})
    return run


def _sorting_keys(turns: range):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, own in batch.groupby(batch["vector"].map(len)):
                offsets = _units(own["vector"]) - np.stack(own["centre"].to_numpy())
                keys = np.empty((len(own), len(turns)), dtype=np.int64)
                for place, turn in enumerate(turns):
                    directions = np.random.default_rng((turn, size)).standard_normal((size, HASHES * DIRECTIONS))
                    along = (offsets @ directions).reshape(len(own), HASHES, DIRECTIONS)
                    farthest = np.abs(along).argmax(axis=2)
                    ahead = np.take_along_axis(along, farthest[:, :, None], axis=2)[:, :, 0] > 0
                    keys[:, place] = (2 * farthest + ahead) @ (2 * DIRECTIONS) ** np.arange(HASHES, dtype=np.int64)
                yield own.drop(columns="centre").assign(keys=list(keys))
    return run


def _neighbours(min_cosine: float):
    """Compare each row with those before it; rows come sorted.

    A planted neighbour found near its vector, or near one of the same component, is
    returned as a link of that vector with itself.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for batch in batches:
            rows = batch if before is None else pd.concat([before, batch], ignore_index=True)
            before = rows.tail(NEIGHBOURS)
            for _, own in rows.groupby(["turn", "label"]):
                units, ids, planted, links = _units(own["vector"]), own["node"].to_numpy(), own["planted"].to_numpy(), []
                component = pd.factorize(own["component"])[0]
                for shift in range(1, min(NEIGHBOURS, len(own) - 1) + 1):
                    near = np.flatnonzero(np.einsum("ij,ij->i", units[shift:], units[:-shift]) >= min_cosine)
                    same = component[near] == component[near + shift]
                    for i in near[same & (planted[near] != planted[near + shift])]:
                        vector = ids[i] if planted[i] else ids[i + shift]
                        links.append((vector, vector))
                    for i in near[~same & ~planted[near] & ~planted[near + shift]]:
                        if component[i] != component[i + shift]:  # links that connect are enough here
                            component[component == component[i]] = component[i + shift]
                            links.append((ids[i], ids[i + shift]))
                yield pd.DataFrame(links, columns=["a", "b"], dtype="int64").assign(label=own["label"].iloc[0])
    return run


def _uniting_links(rows: DataFrame, min_cosine: float, turns: range) -> DataFrame:
    """Links (a, b, label) that the passes ``turns`` find between different components of
    ``rows`` (node, label, vector, planted, component, centre), and planted neighbours."""
    columns = "node long, label long, vector array<double>, planted boolean, component long"
    keyed = rows.select("node", "label", "vector", "planted", "component", "centre").mapInPandas(
        _sorting_keys(turns), f"{columns}, keys array<long>")
    order = ["turn", "label", "key", "node"]
    return (keyed.select("node", "label", "vector", "planted", "component", F.posexplode("keys").alias("turn", "key"))
            .repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInPandas(_neighbours(min_cosine), "a long, b long, label long"))


def _groups(classes: DataFrame, min_cosine: float, passes: int) -> DataFrame:
    """The component of each node of ``classes`` (node, label, vector) that has a link."""
    # Vectors of different lengths are never compared, so they count as different labels.
    classes = classes.select("node", F.xxhash64("label", F.size("vector")).alias("label"), "vector")
    samples = stage(first_per_label(classes, "label", [F.xxhash64("node"), F.col("node")], SAMPLE).groupBy("label")
                    .applyInPandas(_samples(min_cosine), "label long, centre array<double>, "
                                   "planted array<struct<node:long,vector:array<double>>>"), "vector-samples")
    planted = samples.select("label", F.inline("planted")).select("node", "label", "vector")
    groups = classes.sparkSession.range(0).select(F.col("id").alias("node"), F.col("id").alias("component"))
    centres, first = samples.select("label", "centre"), 0
    while True:
        rows = (classes.withColumn("planted", F.lit(False)).unionByName(planted.withColumn("planted", F.lit(True)))
                .join(centres, "label").join(groups, "node", "left")
                .withColumn("component", F.coalesce("component", "node")))
        found = stage(_uniting_links(rows, min_cosine, range(first, first + passes)), "vector-links")
        if found.isEmpty():
            return groups
        links = found.where("a != b").select("a", "b")
        if not links.isEmpty():
            groups = stage(connected_components(links.unionByName(groups.toDF("a", "b"))), "vector-groups")
        centres = centres.join(found.select("label").distinct(), "label", "left_semi")
        planted = stage(planted.join(found.where("a = b").select(F.col("a").alias("node"), "label"),
                                     ["node", "label"], "left_anti"), "planted-vectors")
        first += passes


def _counted(min_cosine: float):
    """Count the links between two blocks of a group, or within one."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        first = group["own"] == group["i"]
        left, right = group[first], group[~first]
        if right.empty:
            near = (_units(left["vector"]) @ _units(left["vector"]).T) >= min_cosine
            np.fill_diagonal(near, True)
            return pd.DataFrame({"node": left["node"], "links": near @ left["copies"].to_numpy() - 1})
        near = (_units(left["vector"]) @ _units(right["vector"]).T) >= min_cosine
        return pd.DataFrame({"node": pd.concat([left["node"], right["node"]]), "links": np.concatenate(
            [near @ right["copies"].to_numpy(), left["copies"].to_numpy() @ near])})
    return run


def near_vectors(embeddings: DataFrame, min_cosine: float = 0.98, passes: int = PASSES) -> DataFrame:
    """Link ``embeddings`` (vec_id, embedding, label) of the same label by their cosine.

    Returns per row: vec_id, n_links (other rows linked with it), component_id (the smallest
    vec_id reachable over links, itself included) and kept (it is that row). Vectors that
    are null, empty or zero, or hold null or non-finite values, and rows without a label or
    vec_id are linked with nothing; so are vectors of different lengths. A label is done
    when ``passes`` passes in a row find nothing new in it, planted neighbours included.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = F.coalesce(
        F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.exists(vector, lambda x: x != 0)
        & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    rows = embeddings.select(F.col("vec_id").cast("long"), "label", F.when(usable, vector).alias("vector"))
    classes = stage(rows.where("vector IS NOT NULL").groupBy("label", "vector")
                    .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")
    groups = _groups(classes, min_cosine, passes)

    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n_blocks"))
    own, other = F.col("own"), F.col("other")
    links = (classes.join(groups, "node").join(blocks, "component")
             .withColumn("own", F.pmod(F.xxhash64("node"), "n_blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
             .select("component", "node", "vector", "copies", "own", F.least(own, other).alias("i"),
                     F.greatest(own, other).alias("j"))
             .groupBy("component", "i", "j").applyInPandas(_counted(min_cosine), "node long, links long")
             .groupBy("node").agg(F.sum("links").alias("links")))
    known = (classes.join(links, "node", "left").join(groups, "node", "left")
             .select("label", "vector", F.coalesce("links", F.col("copies") - 1).alias("links"),
                     F.coalesce("component", "node").alias("component")))
    return (rows.join(known, ["label", "vector"], "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
