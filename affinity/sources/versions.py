"""Append-only versions of written outputs.

Outputs are never overwritten in place: each write goes to a fresh version
folder, and a one-row commit marker is written after it succeeds.  Readers take
the newest committed version, so a replaced output is replaced as a whole, a
write stopped half way is never read, and no earlier file is deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def new_version() -> str:
    """A version id that sorts by creation time."""
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def commit(spark: SparkSession, root: str, name: str, version: str, path: str,
           key: int | None = None) -> None:
    """Record that ``path`` holds a complete ``version`` of output ``name``."""
    row = [(name, version, path, key)]
    spark.createDataFrame(row, "name string, version string, path string, key long") \
        .coalesce(1).write.mode("errorifexists").json(f"{root}/_commits/{name}/{version}")


def committed(spark: SparkSession, root: str, name: str):
    """All commit markers of ``name`` (name, version, path, key), or None."""
    try:
        df = spark.read.schema("name string, version string, path string, key long") \
            .option("recursiveFileLookup", "true").json(f"{root}/_commits/{name}")
        if df.limit(1).count() == 0:
            return None
        return df
    except AnalysisException:
        return None


def latest(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of the newest committed version of ``name``, or None."""
    marks = committed(spark, root, name)
    if marks is None:
        return None
    row = marks.agg(F.max_by("path", "version").alias("path")).first()
    return row["path"] if row else None
