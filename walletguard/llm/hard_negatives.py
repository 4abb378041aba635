"""Hard negatives for contrastive training, found by one-bit codes and scored exactly.

Every vector is rotated and written as a short sum of sign patterns: the first
pattern holds the signs of the vector, the next those of what the first leaves
over, and so on.  With each pattern goes its alignment with the vector, and with
the last one the length of what is left.  The inner product of two such sums needs
only bit counts, and by the Cauchy-Schwarz inequality the true one lies within an
interval around it that the left-over lengths give.  A row whose interval can't
reach the best ones is out; the others are scored with integers.  Nothing is
missed, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletguard.llm.staging import staged

PATTERNS = 5
#: Rows and anchors that meet in one step of a task.
SLICE_ROWS, GROUP_ANCHORS, STEP_ROWS = 8192, 4096, 1024
#: Scaled components beyond this could make scores that don't fit a long.
LARGEST = 1 << 25
INDEX = "vec_id bigint, label string, is_anchor boolean, dims int, whole binary, codes binary, weights binary"


def rotation(dims: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(dims).normal(size=(dims, dims)))[0] if dims else np.zeros((0, 0))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sign patterns as 64-bit words (rows, patterns, words), and their alignments followed by the left-over length."""
    rest = vectors @ rotation(vectors.shape[1])
    rows, dims = rest.shape
    codes = np.zeros((rows, PATTERNS, 8 * math.ceil(dims / 64)), np.uint8)
    weights = np.zeros((rows, PATTERNS + 1))
    for k in range(PATTERNS):
        positive = rest >= 0
        codes[:, k, :math.ceil(dims / 8)] = np.packbits(positive, axis=1)
        weights[:, k] = np.abs(rest).sum(axis=1) / max(dims, 1)
        rest -= np.where(positive, 1.0, -1.0) * weights[:, k, None]
    # A little more than the computed length, for what rounding may hide.
    weights[:, PATTERNS] = np.linalg.norm(rest, axis=1) + 1e-9 * np.linalg.norm(vectors, axis=1)
    return codes.view("<u8"), weights


def intervals(one: tuple[np.ndarray, np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the inner product of every row of `one` with every row of `other`, each given as codes, weights and whole vectors."""
    (a, u, x), (b, v, y) = one, other
    dims = x.shape[1]
    middle = np.zeros((len(a), len(b)))
    for i in range(PATTERNS):
        for k in range(PATTERNS):
            differ = sum(np.bitwise_count(a[:, i, w, None] ^ b[None, :, k, w]).astype(np.uint16) for w in range(a.shape[2]))
            middle += (dims - 2.0 * differ) * u[:, i, None] * v[None, :, k]
    length_x, length_y = np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1)
    slack = u[:, PATTERNS, None] * length_y + (length_x + u[:, PATTERNS])[:, None] * v[:, PATTERNS]
    return middle - slack, middle + slack


def kth_largest(values: np.ndarray, k: int) -> np.ndarray:
    """The k-th largest value of each row, or minus infinity where there are fewer."""
    return np.partition(values, values.shape[1] - k, axis=1)[:, values.shape[1] - k] if values.shape[1] >= k else np.full(len(values), -np.inf)


def index_vectors(vectors: DataFrame, anchors: Column, scale: int) -> DataFrame:
    """The rows that take part, with their integer components, codes and alignments."""
    held = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("string").alias("label"), F.coalesce(anchors, F.lit(False)).alias("is_anchor"), "embedding")
    held = held.where("vec_id is not null and label is not null and embedding is not null").where(
        F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) * scale < LARGEST, F.lit(False)))).dropDuplicates(["vec_id"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch["embedding"].offsets.to_numpy())
            flat = np.floor(scale * batch["embedding"].flatten().to_numpy(zero_copy_only=False).astype(np.float64))
            start = np.cumsum(sizes) - sizes
            for dims in np.unique(sizes).tolist():
                at = np.flatnonzero(sizes == dims)
                whole = flat[start[at, None] + np.arange(dims)].reshape(len(at), dims)
                codes, weights = encode(whole)
                packed = [pa.array([r.tobytes() for r in part], pa.binary()) for part in (whole.astype("<i4"), codes, weights)]
                yield pa.record_batch([*(batch[c].take(pa.array(at)) for c in ("vec_id", "label", "is_anchor")), pa.array([dims] * len(at), pa.int32()), *packed],
                                      names=["vec_id", "label", "is_anchor", "dims", "whole", "codes", "weights"])

    return staged(held.mapInArrow(index, INDEX), "sign-codes")


def unpack(rows: pa.Table, dims: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes, weights and whole vectors of index rows."""
    def numbers(column: str, kind: str) -> np.ndarray:
        return np.frombuffer(b"".join(rows[column].to_pylist()), kind)

    n = len(rows)
    return (numbers("codes", "<u8").reshape(n, PATTERNS, math.ceil(dims / 64)), numbers("weights", "<f8").reshape(n, PATTERNS + 1),
            numbers("whole", "<i4").astype(np.int64).reshape(n, dims))


def meet(index: DataFrame, asked: DataFrame, search, schema: str) -> DataFrame:
    """Every anchor of `asked` against all rows of the index of its length, in bounded blocks.

    `search` gets the rows of a slice and the anchors of a group, as Arrow tables, and the length.
    """
    counts = index.agg(F.count("*"), F.count_if("is_anchor")).first()
    slices, groups = math.ceil(counts[0] / SLICE_ROWS) or 1, math.ceil(counts[1] / GROUP_ANCHORS) or 1

    def dealt(df: DataFrame, own: str, parts: int, each: str, times: int) -> DataFrame:
        return df.toDF(*df.columns).withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts))).withColumn(each, F.explode(F.sequence(F.lit(0), F.lit(times - 1)).cast("array<bigint>")))

    keys = ["dims", "slice", "part"]
    rows = dealt(index, "slice", slices, "part", groups).groupBy(*keys)
    return rows.cogroup(dealt(asked, "part", groups, "slice", slices).groupBy(*keys)).applyInArrow(
        lambda key, left, right: search(left, right, key[0].as_py()) if len(left) and len(right) else empty(schema), schema)


def empty(schema: str) -> pa.Table:
    return pa.table({c.split()[0]: pa.array([], pa.int64()) for c in schema.split(",")})


def best(found: dict[str, np.ndarray], groups: list[str], most: int) -> dict[str, np.ndarray]:
    """The rows with the highest scores of each group, smaller ids first where scores are equal."""
    order = np.lexsort((found["id"], -found["score"], *(found[g] for g in reversed(groups))))
    found = {k: v[order] for k, v in found.items()}
    new = np.zeros(len(order), bool)
    new[:1] = True
    for g in groups:
        new[1:] |= found[g][1:] != found[g][:-1]
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return {k: v[np.arange(len(order)) - first < most] for k, v in found.items()}


def search_positives(most: int):
    """The best rows with an anchor's label, as seen in one slice."""
    def search(rows: pa.Table, asked: pa.Table, dims: int) -> pa.Table:
        mine, theirs = unpack(asked, dims), unpack(rows, dims)
        ids, label = asked["vec_id"].to_numpy(), np.array(asked["label"].to_pylist(), object)
        row_ids, row_label = rows["vec_id"].to_numpy(), np.array(rows["label"].to_pylist(), object)
        out = []
        for a in range(0, len(rows), STEP_ROWS):
            cut = slice(a, a + STEP_ROWS)
            part = tuple(x[cut] for x in theirs)
            low, high = intervals(mine, part)
            fits = (label[:, None] == row_label[cut]) & (ids[:, None] != row_ids[cut])
            i, k = np.nonzero(fits & (high >= kth_largest(np.where(fits, low, -np.inf), most)[:, None]))
            out.append(best({"anchor_id": ids[i], "id": row_ids[cut][k], "score": np.einsum("ij,ij->i", mine[2][i], part[2][k])}, ["anchor_id"], most))
        return pa.table(best({c: np.concatenate([x[c] for x in out]) for c in out[0]}, ["anchor_id"], most))

    return search


def search_negatives(most: int, least_percent: int):
    """The best rows with another label between a share of a positive's score and all of it, as seen in one slice."""
    def search(rows: pa.Table, asked: pa.Table, dims: int) -> pa.Table:
        mine, theirs = unpack(asked, dims), unpack(rows, dims)
        ids, label = asked["vec_id"].to_numpy(), np.array(asked["label"].to_pylist(), object)
        row_ids, row_label = rows["vec_id"].to_numpy(), np.array(rows["label"].to_pylist(), object)
        wanted = [[(p["id"], p["score"]) for p in ps] for ps in asked["positives"].to_pylist()]
        out = []
        for a in range(0, len(rows), STEP_ROWS):
            cut = slice(a, a + STEP_ROWS)
            part = tuple(x[cut] for x in theirs)
            low, high = intervals(mine, part)
            other = label[:, None] != row_label[cut]
            for n in range(max(map(len, wanted))):
                has = np.flatnonzero([len(w) > n for w in wanted])
                positive, top = (np.array([wanted[i][n][c] for i in has], np.int64) for c in (0, 1))
                least = least_percent * top / 100
                below, above, differs = low[has], high[has], other[has]
                sure = differs & (below >= least[:, None]) & (above <= top[:, None])
                reach = np.maximum(least, kth_largest(np.where(sure, below, -np.inf), most))
                i, k = np.nonzero(differs & (above >= reach[:, None]) & (below <= top[:, None]))
                score = np.einsum("ij,ij->i", mine[2][has[i]], part[2][k])
                fits = (100 * score >= least_percent * top[i]) & (score <= top[i])
                i, k, score = i[fits], k[fits], score[fits]
                out.append(best({"anchor_id": ids[has[i]], "positive_id": positive[i], "positive_score": top[i], "id": row_ids[cut][k], "score": score}, ["anchor_id", "positive_id"], most))
        return pa.table(best({c: np.concatenate([x[c] for x in out]) for c in out[0]}, ["anchor_id", "positive_id"], most))

    return search


def mine_hard_negatives(vectors: DataFrame, anchors: Column, scale: int = 256, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """For each anchor and each of its positives, the rows of other labels that score nearly as high.

    `vectors` has vec_id, label and embedding; `anchors` is a condition that tells which
    rows are anchors.  Each component x counts as floor(scale * x), and a row's score is its inner product with
    the anchor.  An anchor's positives are the `positives` best other rows of its label.  Its negatives for a
    positive are the `negatives` best rows of other labels that score from `least_percent` percent of the positive's
    score up to all of it.  Ties go to the smaller vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.  Rows take no
    part if their id, label or vector is null, or if a component is null, not finite or, scaled, not below 2^25 in size.
    Of rows that share a vec_id one takes part.  Vectors of different lengths don't meet.
    """
    index = index_vectors(vectors, anchors, scale)
    by_score = [F.desc("score"), F.asc("id")]
    near = meet(index, index.where("is_anchor"), search_positives(positives), "anchor_id bigint, id bigint, score bigint")
    near = near.withColumn("place", F.row_number().over(Window.partitionBy("anchor_id").orderBy(*by_score))).where(F.col("place") <= positives)
    near = staged(near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("id", "score")).alias("positives")), "positives")
    found = meet(index, index.join(near, "vec_id"), search_negatives(negatives, least_percent),
                 "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint")
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(*by_score))).where(F.col("rank") <= negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
