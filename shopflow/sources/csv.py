"""CSV exports: reading with a declared or inferred schema, and writing exports.

The dialect is RFC 4180: comma-separated, a header line, fields with commas or
quotes quoted, inner quotes doubled. Empty cells, quoted or not, read as NULL.
Leading and trailing spaces are data and are kept both ways.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def read_csv_typed(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read CSV with a header, binding columns by position to ``schema``.

    Cells that do not parse as their column type read as NULL (permissive mode).
    """
    return (spark.read.options(**_DIALECT).option("mode", "PERMISSIVE")
            .schema(schema).csv(path))


def read_csv_inferred(spark: SparkSession, path: str, text_columns: tuple[str, ...] = ()) -> DataFrame:
    """Read CSV with a header and infer column types.

    Inference costs an extra pass over the whole input. ``text_columns`` are read as text
    whatever they hold, so ``007`` stays as it is. A missing or unreadable path raises
    instead of being skipped.
    """
    inferred = spark.read.options(**_DIALECT).option("inferSchema", "true").csv(path).schema
    schema = StructType([StructField(field.name, StringType() if field.name in text_columns else field.dataType)
                         for field in inferred])
    return read_csv_typed(spark, path, schema)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a CSV export folder with a header line in each part file; by
    default the folder must not exist yet."""
    df.write.options(**_DIALECT).mode(mode).csv(path)
