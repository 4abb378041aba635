"""Exact duplicates, with a filter that spares unique documents the shuffle.

Each text is reduced to a digest.  A first pass counts digests in a small table
of saturating counters, several places for each digest; a digest that occurs
twice finds all its counters at two.  A second pass asks the table about every
row.  The few rows that may be repeated are grouped exactly; all others are
unique for certain and stay where they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletguard.llm.staging import staged

PLACES = 4
COUNTERS_PER_ROW = 16
#: Counters at most.  With more rows than that allows, more of them are grouped exactly; the result is the same.
MOST_COUNTERS = 1 << 28
SLICE_COUNTERS = 1 << 22


def digests_of(texts: pa.Array) -> pa.Array:
    return pa.array([hashlib.sha256((t.as_py() or "").encode().lower()).digest() for t in texts], pa.binary())


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8 with A-Z in lower case; null counts as empty."""

    @F.arrow_udf("binary")
    def digest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(digests_of, batches)

    return digest(text)


def counter_places(digests: pa.Array, counters: int) -> np.ndarray:
    """The places of each digest in the table: one for each 64-bit word of it."""
    words = np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(-1, PLACES)
    return (words % np.uint64(counters)).astype(np.int64)


def repeated_filter(digests: DataFrame, column: str) -> np.ndarray:
    """One bit per counter: whether it counted two or more.

    Tasks count their own rows and send compressed slices of the table, which are
    added up slice by slice.
    """
    rows = digests.count()
    counters = min(MOST_COUNTERS, 1 << max(16, (COUNTERS_PER_ROW * rows).bit_length()))
    width = min(counters, SLICE_COUNTERS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(counters, np.uint8)
        for batch in batches:
            places = counter_places(batch[column], counters)
            # A digest adds one to a counter even if several of its words meet there.
            places.sort(axis=1)
            fresh = np.c_[np.ones(len(places), bool), places[:, 1:] != places[:, :-1]]
            at, seen = np.unique(places[fresh], return_counts=True)
            table[at] = np.minimum(table[at] + np.minimum(seen, 2), 2)
        packer = zstandard.ZstdCompressor(level=1)
        for k in range(0, counters, width):
            if (part := table[k:k + width]).any():
                yield pa.record_batch({"slice": pa.array([k // width], pa.int32()), "counts": pa.array([packer.compress(part.tobytes())], pa.binary())})

    def add(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.uint8)
        for part in parts:
            for counts in part["counts"].to_pylist():
                total = np.minimum(total + np.frombuffer(zstandard.decompress(counts), np.uint8), 2)
        yield pa.record_batch({"slice": pa.array([key[0].as_py()], pa.int32()), "bits": pa.array([np.packbits(total == 2).tobytes()], pa.binary())})

    found = np.zeros(counters // 8, np.uint8)
    slices = digests.select(column).mapInArrow(count, "slice int, counts binary").groupBy("slice").applyInArrow(add, "slice int, bits binary")
    for row in slices.toLocalIterator():
        found[row.slice * width // 8:(row.slice + 1) * width // 8] = np.frombuffer(row.bits, np.uint8)
    return found


def counted_twice(digests: pa.Array, bits: np.ndarray) -> pa.Array:
    places = counter_places(digests, 8 * len(bits))
    return pa.array(((bits[places >> 3] >> (7 - (places & 7)).astype(np.uint8)) & 1).all(axis=1))


def may_repeat(df: DataFrame, digest: Column, bits: np.ndarray) -> Column:
    """Whether a digest may occur more than once; never false for one that does."""
    shared = df.sparkSession.sparkContext.broadcast(bits)  # MOST_COUNTERS / 8 bytes at most

    @F.arrow_udf("boolean")
    def test(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for digests in batches:
            yield counted_twice(digests, shared.value)

    return test(digest)


def repeated_digest(df: DataFrame, text: Column, bits: np.ndarray) -> Column:
    """The digest of a text if it may occur more than once, else null.

    Digest and test share one Python worker.  Marked as nondeterministic, the function
    runs once a row; else Spark would run it for a filter and again for the column, in workers of their own.
    """
    shared = df.sparkSession.sparkContext.broadcast(bits)  # MOST_COUNTERS / 8 bytes at most

    def repeated(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for digests in map(digests_of, batches):
            yield pc.if_else(counted_twice(digests, shared.value), digests, pa.scalar(None, pa.binary()))

    return F.arrow_udf(repeated, "binary").asNondeterministic()(text)


def _marked(docs: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """doc_id, digest and whether the digest may be repeated; and the filter that tells."""
    digests = staged(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "digests")
    bits = repeated_filter(digests, "digest")
    return staged(digests.withColumn("suspect", may_repeat(digests, F.col("digest"), bits)), "marked-digests"), bits


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """The group of equal texts that each document belongs to.

    Texts are equal when they are identical but for the case of A-Z; null is the
    empty text.  Returns one row per input row: doc_id, keep_id (the largest doc_id
    of the group, whose row stays), group_size (rows), kept (doc_id is keep_id) and text_sha256.
    A group without any doc_id has a null keep_id and is kept.
    """
    marked, _ = _marked(docs)
    suspects = marked.where("suspect")
    groups = suspects.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    alone = marked.where("not suspect").select("doc_id", "digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"))
    grouped = suspects.join(groups, "digest").select("doc_id", "digest", "keep_id", "group_size")
    return alone.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def keep_last_copy(docs: DataFrame) -> DataFrame:
    """`docs` with one row of each group of equal texts: the one with the largest doc_id.

    Of rows that share both text and doc_id, any one stays.  Only rows that may
    be repeated are shuffled.
    """
    marked, bits = _marked(docs)
    winners = marked.where("suspect").groupBy("digest").agg(F.max("doc_id").alias("__keep_id")).withColumnRenamed("digest", "__keep_digest")
    whole = docs.withColumn("__digest", repeated_digest(docs, F.col("text"), bits))
    # Joined on the id as well, the copies of a very common text spread over all tasks.
    stays = whole.where("__digest is not null").join(
        winners, (F.col("__digest") == F.col("__keep_digest")) & F.col("doc_id").eqNullSafe(F.col("__keep_id")), "left_semi").dropDuplicates(["__digest"])
    return whole.where("__digest is null").unionByName(stays).drop("__digest")
