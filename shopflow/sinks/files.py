"""File sinks."""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame

from shopflow.session import fresh_dir

# What a Parquet folder written by Spark holds: data files, partition folders, markers.
_OUTPUT_NAMES = re.compile(r"part-.*\.parquet|[^=]+=.*|_SUCCESS")


def replace_table(df: DataFrame, output: str) -> DataFrame:
    """Write ``df`` as the Parquet folder ``output`` and return it read back.

    An earlier table there gives way to the new one, so any reader of the folder finds the
    rows of the latest run alone. It isn't deleted but set aside under
    ``output-replaced-<UTC time>``, for its owner to keep or remove. The new rows are complete
    before anything moves, so a failed run leaves the folder as it was, and ``df`` may read it.
    A folder that holds anything but a Parquet table is left alone and raises FileExistsError.
    """
    spark = df.sparkSession
    output = output.rstrip("/")
    new = f"{output}-new-{uuid.uuid4().hex[:12]}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(output).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def check() -> bool:
        """Whether there is something to set aside."""
        if not files.exists(path(output)):
            return False
        foreign = [entry.getPath().getName() for entry in files.listStatus(path(output))
                   if not _OUTPUT_NAMES.fullmatch(entry.getPath().getName())]
        if foreign or not files.getFileStatus(path(output)).isDirectory():
            raise FileExistsError(f"{output} holds more than a Parquet table: {foreign[:5]}")
        return True

    check()
    df.write.parquet(new)
    if check():
        now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
        _rename(files, path(output), path(f"{output}-replaced-{now}"))
    _rename(files, path(new), path(output))
    return spark.read.schema(df.schema).parquet(output)


def _rename(files, source, target) -> None:
    if not files.rename(source, target):
        raise OSError(f"could not move {source} to {target}")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a fresh Parquet folder under the shared work root and return
    a DataFrame reading it back.

    Used where an expensive input (decoded JSON, say) feeds several branches of one plan:
    every branch then reads compact columns instead of recomputing them, and the lineage
    is cut, so a lost executor re-reads the folder instead of redoing the whole chain.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
