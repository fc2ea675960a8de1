"""Joins of a large fact table (batch or stream) to a lookup table.

Strategies, all giving the same rows:

* ``auto``      -- no hint; the optimizer broadcasts a side its statistics show is small,
                   and adaptive execution re-plans from runtime sizes and splits skewed
                   partitions of a sort-merge join;
* ``broadcast`` -- broadcast the lookup after measuring it; a lookup above the byte
                   budget falls back to ``merge`` instead of risking driver memory;
* ``merge``     -- shuffled sort-merge join; a hot key is left to adaptive skew splitting;
* ``salted``    -- shuffled join that spreads every key over ``salt_buckets`` tasks by
                   salting the fact side and replicating lookup rows once per salt, so a
                   key holding a third of all rows still lands in many tasks without
                   relying on adaptive execution;
* ``bucketed``  -- the lookup is first stored once as a table bucketed and sorted on
                   the keys (``bucketed_lookup``); joins then shuffle only the fact side.
                   This suits a stream joined to a large lookup: each micro-batch moves
                   its own rows, never the lookup.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, BooleanType, ByteType, DateType, DecimalType,
                               DoubleType, FloatType, IntegerType, LongType, ShortType,
                               StringType, TimestampNTZType, TimestampType)

from shopflow.session import fresh_dir

STRATEGIES = ("auto", "broadcast", "merge", "salted", "bucketed")
# Target size of one bucket of a bucketed lookup.
BUCKET_BYTES = 128 * 1024 * 1024
# Largest lookup, in measured bytes, that ``broadcast`` will ship to every executor.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
_SALT = "_salt"

_FIXED_WIDTH = {BooleanType: 1, ByteType: 1, ShortType: 2, IntegerType: 4, DateType: 4,
                FloatType: 4, LongType: 8, DoubleType: 8, TimestampType: 8,
                TimestampNTZType: 8, DecimalType: 16}


def measured_bytes(df: DataFrame) -> int:
    """Uncompressed size of ``df``'s values, measured with one aggregate pass.

    Strings and binaries count their bytes, other columns their fixed width, plus a
    per-row overhead. Nested columns are measured through their JSON text.
    """
    terms = [F.lit(16)]
    for field in df.schema.fields:
        col = F.col(field.name)
        width = _FIXED_WIDTH.get(type(field.dataType))
        if width is not None:
            terms.append(F.lit(width))
        elif isinstance(field.dataType, (StringType, BinaryType)):
            terms.append(F.coalesce(F.octet_length(col), F.lit(0)))
        else:
            terms.append(F.coalesce(F.octet_length(F.to_json(F.struct(col))), F.lit(0)))
    row_bytes = terms[0]
    for term in terms[1:]:
        row_bytes = row_bytes + term
    total = df.agg(F.sum(row_bytes.cast("long")).alias("bytes")).first()["bytes"]
    return int(total or 0)


def fits_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when ``df`` is small enough to broadcast, by measurement."""
    return measured_bytes(df) <= max_bytes


def resolve_strategy(lookup: DataFrame, strategy: str,
                     max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
                     fallback: str = "merge") -> str:
    """``broadcast`` stays only when the measured lookup fits the budget, else ``fallback``."""
    if strategy == "broadcast" and not fits_broadcast(lookup, max_broadcast_bytes):
        return fallback
    return strategy


def bucketed_lookup(lookup: DataFrame, keys: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Store ``lookup`` once as an external table bucketed and sorted on ``keys`` in a
    fresh folder under the shared work root, and return that table.

    Without ``buckets``, one bucket per 128 MB of measured data, and at least one per
    core, so each join task reads one bucket of bounded size. The table is a snapshot:
    a stream joined to it sees the lookup as of this call, where a lookup read from its
    own files is read again for every micro-batch.
    """
    spark = lookup.sparkSession
    if buckets is None:
        buckets = max(spark.sparkContext.defaultParallelism,
                      -(-measured_bytes(lookup) // BUCKET_BYTES))
    name = f"shopflow_lookup_{uuid.uuid4().hex[:12]}"
    (lookup.write.bucketBy(int(buckets), *keys).sortBy(*keys)
     .option("path", fresh_dir(spark, name)).saveAsTable(name))
    return spark.table(name)


def lookup_join(fact: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner",
                strategy: str = "auto", max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
                salt_buckets: int = 32, size_checked: bool = False) -> DataFrame:
    """Join ``fact`` to ``lookup`` on equal ``keys`` (``inner`` or ``left``).

    Key comparison is exact; NULL keys match nothing. The fact side may be a stream.
    ``size_checked`` says the caller already measured the lookup (see ``resolve_strategy``).
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"strategy must be one of {STRATEGIES}")
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    keys = list(keys)
    if strategy == "broadcast" and not size_checked:
        strategy = resolve_strategy(lookup, strategy, max_broadcast_bytes)
    if strategy == "broadcast":
        return fact.join(F.broadcast(lookup), keys, how)
    if strategy == "merge":
        return fact.join(lookup.hint("merge"), keys, how)
    if strategy == "bucketed":
        return fact.join(bucketed_lookup(lookup, keys), keys, how)
    if strategy == "salted":
        salted_fact = fact.withColumn(_SALT, F.floor(F.rand(seed=7) * salt_buckets).cast("int"))
        salted_lookup = lookup.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
        return salted_fact.join(salted_lookup.hint("merge"), keys + [_SALT], how).drop(_SALT)
    return fact.join(lookup, keys, how)
