"""Near-duplicate documents by SimHash fingerprints, matched through vantage-point trees.

A fingerprint sums up a document's word shingles in 64 bits, and similar
documents differ in few of them.  To find all pairs within a given distance, the
fingerprints are split again and again by their Hamming distance to a vantage
point.  By the triangle inequality two fingerprints on either side of a split can
only be close when both lie near its border, so only those near it are copied
across.  A tree over a bounded sample deals all fingerprints out to shards; each
shard goes on splitting by itself and compares what is left exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletguard.llm.components import connected_components
from walletguard.llm.staging import staged

HASHES_AT_ONCE = 1 << 18
#: Fingerprints that the shared tree is grown from, and what a shard should hold.
TREE_SAMPLE, SHARD_ROWS, MOST_SHARDS = 1 << 15, 1 << 14, 1 << 12
PIECE_ROWS = 1 << 10
#: For each byte, its eight bits as eight one-byte counters, the first bit in the last place.
BIT_LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").copy().view("<u8").ravel()


def fingerprint_of(text: str, width: int) -> int:
    """The 64-bit SimHash of a text as a signed number."""
    words = text.encode().lower().split()
    joined = b" ".join(words)
    if not words:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = np.r_[0, gaps + 1], np.r_[gaps, len(joined)]
    width = min(width, len(words))
    starts, ends = starts[:len(starts) - width + 1], ends[width - 1:]
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(starts), HASHES_AT_ONCE):
        cut = map(slice, starts[i:i + HASHES_AT_ONCE].tolist(), ends[i:i + HASHES_AT_ONCE].tolist())
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, cut), repeat(42)), "<u8")
        lanes = BIT_LANES[hashes.view(np.uint8).reshape(-1, 8)]
        # A one-byte counter holds up to 255 rows.
        sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255), axis=0)
        ones += sums.view(np.uint8).reshape(len(sums), 64).sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(starts), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprint(text: Column, width: int) -> Column:
    """SimHash of a text column over shingles of `width` words, as a signed 64-bit number.

    Words are runs without ASCII white space, A-Z in lower case.  A bit is 1 if it
    is set in over half of the shingles' XXH64 hashes (seed 42); repeated shingles
    count each time.  A text with fewer words is one shingle; without any, or null, it has
    fingerprint zero.
    """

    @F.arrow_udf("bigint")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint_of(t.as_py() or "", width) for t in texts], pa.int64())

    return of(text)


def distance(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def best_split(points: np.ndarray, reach: int) -> tuple[np.uint64, int] | None:
    """A vantage point and radius that halve the points roughly and put few of them near the border.

    None if no split leaves at least an eighth on either side, copies included.
    """
    best, least = None, 0.9
    for vantage in points[:: max(1, len(points) // 8)][:8]:
        inside = np.cumsum(np.bincount(distance(points, vantage), minlength=65)) / len(points)
        for radius in range(65):
            copied = inside[radius] - (inside[radius - reach] if radius >= reach else 0)
            if inside[radius] > 0.125 and (cost := max(inside[radius], 1 - inside[radius] + copied) + copied) < least:
                best, least = (vantage, radius), cost
    return best


class VantageTree:
    """Splits of a sample of fingerprints; its leaves are shards."""

    def __init__(self, sample: np.ndarray, shards: int, reach: int):
        self.reach, self.leaves = reach, 0
        self.root = self._grow(sample, shards)

    def _grow(self, sample: np.ndarray, shards: float):
        split = best_split(sample, self.reach) if shards > 1 and len(sample) >= 16 else None
        if not split:
            self.leaves += 1
            return self.leaves - 1
        near, far = halves(sample, *split, self.reach)
        return (*split, self._grow(sample[near], shards / 2), self._grow(sample[far], shards / 2))

    def deal(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the points and the shards they belong to; points near a border have several."""
        at, shard = [np.empty(0, np.int64)], [np.empty(0, np.int32)]
        todo = [(self.root, np.arange(len(points)))]
        while todo:
            node, rows = todo.pop()
            if isinstance(node, int):
                at.append(rows)
                shard.append(np.full(len(rows), node, np.int32))
            else:
                near, far = halves(points[rows], node[0], node[1], self.reach)
                todo += [(node[2], rows[near]), (node[3], rows[far])]
        return np.concatenate(at), np.concatenate(shard)


def halves(points: np.ndarray, vantage: np.uint64, radius: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the points within the radius, and of those beyond it together with any that one beyond could reach."""
    far = distance(points, vantage).astype(np.int16)
    return far <= radius, far > radius - reach


def local_links(points: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all of a shard's distinct points that are within reach of each other, one less than members per group."""
    todo = [points]
    while todo:
        piece = todo.pop()
        split = best_split(piece, reach) if len(piece) > PIECE_ROWS else None
        if split:
            near, far = halves(piece, *split, reach)
            todo += [piece[near], piece[far]]
            continue
        rows = max(1, (1 << 22) // max(1, len(piece)))
        linked = np.concatenate([np.empty(0, bool), *((distance(piece[i:i + rows, None], piece[None]) <= reach).sum(axis=1) > 1 for i in range(0, len(piece), rows))])
        rest = piece[linked]
        while len(rest):
            # Walk from one point to all that it reaches directly or through others.
            first, edge, rest = rest[0], [rest[0]], rest[1:]
            while edge and len(rest):
                hit = distance(rest, edge.pop()) <= reach
                found, rest = rest[hit], rest[~hit]
                if len(found):
                    yield np.full(len(found), first), found
                    edge.extend(found)


def link_fingerprints(prints: DataFrame, reach: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column `fingerprint`) at most `reach` bits apart.

    Not every close pair has a link of its own, but every close pair is connected
    through links, and links join close pairs or what these connect.
    """
    n = prints.count()
    sample = prints.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(TREE_SAMPLE).collect()
    tree = VantageTree(np.array([r.fingerprint for r in sample], "<i8").view("<u8"), min(MOST_SHARDS, -(-n // SHARD_ROWS)), reach)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["fingerprint"].to_numpy()
            at, shard = tree.deal(points.view("<u8"))
            yield pa.record_batch({"shard": shard, "fingerprint": points[at]})

    def link(shard: pa.Table) -> pa.Table:
        pairs = list(local_links(shard["fingerprint"].to_numpy().view("<u8"), reach))
        a, b = (np.concatenate([np.empty(0, "<u8"), *(p[k] for p in pairs)]).view("<i8") for k in (0, 1))
        return pa.table({"a": a, "b": b})

    return prints.select("fingerprint").mapInArrow(deal, "shard int, fingerprint bigint").groupBy("shard").applyInArrow(link, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, width: int = 3, reach: int = 2) -> DataFrame:
    """The group of near copies that each document belongs to.

    `docs` has doc_id and text.  Returns doc_id, fingerprint (signed 64 bits) and
    component_id, the smallest doc_id that can be reached over fingerprints at most
    `reach` bits apart; a document without near copies is its own group.  One row
    per input row.  Equal fingerprints, such as zero for texts without words, are
    one point of the search, so a large group of copies costs no more than one text.
    """
    marked = staged(docs.select(F.col("doc_id").cast("bigint"), fingerprint(F.col("text"), width).alias("fingerprint")), "fingerprints")
    prints = staged(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(link_fingerprints(prints, reach)).withColumnRenamed("node", "fingerprint")
    rooted = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(firsts, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, width: int = 3, reach: int = 2) -> DataFrame:
    """`docs` without near copies: of each group the document with the smallest doc_id stays.

    Rows without a doc_id stay only if their whole group has none.  Rows that
    repeat a doc_id that stays are kept as they are.
    """
    groups = near_duplicate_groups(docs, width, reach)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("__kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["__kept_id"]), "left_semi")


def simhash_groups(docs: DataFrame) -> DataFrame:
    """Near-duplicate groups over three-word shingles and two bits, with the fingerprint as 16 hexadecimal digits."""
    found = near_duplicate_groups(docs, width=3, reach=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
