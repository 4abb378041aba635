"""Attaching fitted statistics to rows.

Statistics are keyed DataFrames, never driver-side dicts, so their size may
grow with the data.  Joins are plain equi-joins: Spark's adaptive execution
turns a side that proves small at run time into a broadcast and splits
partitions of a hot key (one receiver may hold a large share of all rows).
Only tables of exactly one row are broadcast by hand.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks that may share the rows of one group.
SPREAD = 256


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row table (a table-wide statistic) to every row."""
    return df.crossJoin(F.broadcast(one_row))


def attach_group_values(rows: DataFrame, groups: DataFrame, by: Sequence[str], spread_by: str) -> DataFrame:
    """Inner join of `groups`, which has one row per group of `by`, to the rows of those groups.

    A class, an operation or a model may hold a large share of all rows, so each
    group is cut into SPREAD parts by a hash of `spread_by` and its row of
    `groups` is repeated for every part.  `spread_by` should differ between rows.
    Without `by`, `groups` is a single row.
    """
    if not by:
        return attach_scalar(rows, groups)
    parts = groups.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    part = F.pmod(F.xxhash64(spread_by), F.lit(SPREAD)).cast("int")
    return rows.withColumn("_part", part).join(parts, [*by, "_part"], "inner").drop("_part")
