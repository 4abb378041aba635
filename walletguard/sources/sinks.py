"""Writers: score files and staged tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletguard.sources import schema as S


def write_submission(scores: DataFrame, path: str, single_file: bool = True) -> str:
    """Write (id, target) as headered CSV without index.

    With `single_file` the rows are written by one task into a folder made
    for this call and the part file is moved to `path` (a score file has one
    row per test transfer), all through Spark's file systems, so `path` may be
    a URI.  Otherwise `path` is a folder of part files.
    Returns the written path.
    """
    out = scores.select(F.col(S.ID).cast("string"), F.col(S.TARGET).cast("double"))
    if not single_file:
        out.write.mode("overwrite").option("header", True).csv(path)
        return path
    work = f"{path}.parts-{uuid.uuid4().hex[:8]}"
    out.coalesce(1).write.mode("error").option("header", True).csv(work)
    spark = scores.sparkSession
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    folder, target = hadoop.Path(work), hadoop.Path(path)
    fs = folder.getFileSystem(conf)
    parts = fs.globStatus(hadoop.Path(folder, "part-*.csv"))
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {work}")
    fs.setWriteChecksum(False)  # a local folder would get a checksum file beside the score file
    try:
        if not hadoop.FileUtil.copy(fs, parts[0].getPath(), fs, target, True, True, conf):
            raise RuntimeError(f"could not move the score file to {path}")
    finally:
        fs.setWriteChecksum(True)
    fs.delete(folder, True)
    return path


def write_stage(df: DataFrame, path: str, fmt: str = "parquet", partition_by: str | None = None) -> str:
    """Save a staged table (cleaned rows, feature tables), keeping the id column."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)
    return path
