"""Tables an operator writes for itself in the folder all executors share.

Writing a table cuts lineage, so a lost executor costs its own tasks and not
everything before them, and fixes values that would differ if computed twice.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillcast.session import CHECKPOINT_CONF

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def show_library(spark: SparkSession) -> SparkSession:
    """Let Python workers on this machine import the library from where this
    process did; on a cluster it is installed on every machine."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    seen = spark.sparkContext.environment.get("PYTHONPATH", "")
    if root not in seen.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [seen, root]))
    return spark


def shared_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below ``spark.checkpoint.dir``.

    Only a session on one machine may leave that setting out; it then gets a
    temporary folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tillcast-llm-")
        spark.conf.set(CHECKPOINT_CONF, root)
    return f"{root.rstrip('/')}/tillcast-llm/{job}-{uuid.uuid4().hex}"


@contextmanager
def _short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let queries drop their shuffle files as they end, not when the driver next collects garbage."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def written(df: DataFrame, job: str, path: str | None = None) -> DataFrame:
    """Write ``df`` to the shared folder and return the written table.

    Nothing reads the shuffle files behind a written table again, so the disk
    holds those of one step at a time.
    """
    spark = df.sparkSession
    path = path or shared_folder(spark, job)
    with _short_lived_shuffles(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
