"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from walletguard.session import configured_checkpoint_dir


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path for `name` below `spark.checkpoint.dir`.

    A session that names no such folder, as on a single machine, gets a
    temporary one for its lifetime.
    """
    root = configured_checkpoint_dir(spark)
    if not root:
        root = tempfile.mkdtemp(prefix="walletguard-")
        spark.conf.set("spark.checkpoint.dir", root)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """`df` written once to the shared folder and read back.

    Later steps read the files, so nothing before them is computed again, neither
    for a second use nor after the loss of an executor.
    """
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def arrow_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs that run inside send at most `rows` rows at a time to Python workers; a smaller limit of the session stays."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    if int(before) <= 0 or rows < int(before):
        spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)
