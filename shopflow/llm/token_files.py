"""Token ids of documents in compact files, ordered by document.

A file is Parquet. Its rows are runs of documents: their ids and lengths, the token ids in
Simple-8b words, the words in each block, and how many token ids the file holds before the
run. Files are numbered in document order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm import word_packing
from shopflow.llm.staging import ROWS_PER_BATCH
from shopflow.llm.tokens import read_definition, text_tokenizer
from shopflow.session import scoped_conf

END_ID = 1
RUN_IDS = 1 << 16
FILE_SCHEMA = ("file int, ids_before long, doc_ids array<long>, lengths array<int>, "
               "block_words array<int>, words binary")


def _encoded(definition):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = text_tokenizer(definition.value)
        end, file, before = np.array([END_ID], dtype="<u4").tobytes(), TaskContext.get().partitionId(), 0
        for batch in batches:
            rows, doc_ids, coded, size = [], [], [], 0
            last = len(batch) - 1
            texts = tokenizer.encode([text or "" for text in batch["text"]])
            for i, (doc_id, ids) in enumerate(zip(batch["doc_id"], texts, strict=True)):
                coded.append(ids + end)
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                size += len(coded[-1]) // 4
                if size >= RUN_IDS or i == last:
                    words, blocks = word_packing.encode(
                        np.frombuffer(b"".join(coded), dtype="<u4").astype(np.uint64))
                    rows.append((file, before, doc_ids, [len(ids) // 4 for ids in coded],
                                 blocks, words.astype("<u8").tobytes()))
                    before, doc_ids, coded, size = before + size, [], [], 0
            yield pd.DataFrame(rows, columns=["file", "ids_before", "doc_ids", "lengths",
                                              "block_words", "words"])
    return run


def write_token_files(documents: DataFrame, tokenizer_path: str, path: str) -> None:
    """Write the token ids of ``documents`` (doc_id, text), each followed by ``END_ID``, to
    the new folder ``path`` in ascending doc_id order.

    Null texts count as empty; rows without doc_id come first. Other columns are ignored.
    """
    spark = documents.sparkSession
    definition = spark.sparkContext.broadcast(read_definition(tokenizer_path))
    with scoped_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": ROWS_PER_BATCH}):
        (documents.select(F.col("doc_id").cast("long"), "text")
         .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
         .mapInPandas(_encoded(definition), FILE_SCHEMA).write.parquet(path))


def decode_run(lengths: np.ndarray, block_words: np.ndarray, words: bytes) -> list[np.ndarray]:
    """The token ids of each document of one row of a file."""
    ids = word_packing.decode(np.frombuffer(words, dtype="<u8"), np.asarray(block_words), int(np.sum(lengths)))
    return np.split(ids.astype("<u4"), np.cumsum(lengths)[:-1])


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples():
            lengths = np.asarray(row.lengths, dtype=np.int64)
            yield pd.DataFrame({
                "file": row.file, "doc_id": pd.array(row.doc_ids, dtype="Int64"),
                "start": row.ids_before + np.cumsum(lengths) - lengths, "n_tokens": lengths,
                "ids_crc32": [zlib.crc32(ids.tobytes())
                              for ids in decode_run(lengths, row.block_words, row.words)]})


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Decode the files in ``path``; per document: doc_id, start (the ids of all documents
    before it), n_tokens and ids_crc32, the unsigned CRC-32 of its little-endian ids."""
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    sizes = (files.groupBy("file").agg(F.max(
        F.col("ids_before") + F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n")))
    # One row for each file.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("file_start"))
    return (files.mapInPandas(_digests, "file int, doc_id long, start long, n_tokens long, ids_crc32 long")
            .join(F.broadcast(starts), "file")
            .select("doc_id", (F.col("start") + F.col("file_start")).alias("start"), "n_tokens", "ids_crc32"))
