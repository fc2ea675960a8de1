"""Word frequencies over lines of text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.text import split_words
from shopflow.sources.tables import TEXT_LINES_SCHEMA, read_table

WORD_FREQUENCIES_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines)
GROUP BY word ORDER BY count DESC, word
"""


def count_words(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Occurrences of each space-separated word (``word``, ``count``); batch or stream.

    Words are counted per task before the shuffle, so frequent words cost one partial
    row per task.
    """
    words = lines.select(F.explode(split_words(F.col(text_col))).alias("word"))
    return words.groupBy("word").count()


def word_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts over all text lines, most frequent first, then by word (UTF-8 bytes)."""
    counts = count_words(read_table(spark, base_dir, "text_lines", TEXT_LINES_SCHEMA))
    return counts.orderBy(F.col("count").desc(), F.col("word").asc())
