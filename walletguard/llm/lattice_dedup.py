"""Near-duplicate embeddings, found by hashing to points of the E8 lattice.

Each vector is projected at random to eight dimensions, a few times over.  The
E8 lattice packs these more tightly than any other, so that a cell holds little
besides close vectors.  A vector is entered in its own cell and in the
neighbouring ones that it lies closest to.  Vectors that meet in a cell are
compared exactly.  With the defaults, of pairs with a cosine of just 0.93 in 64
dimensions about 99 in 100 meet; of closer ones, more.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletguard.llm.components import connected_components
from walletguard.llm.staging import staged

TABLES, CELLS, SCALE, SEED = 3, 4, 0.7, 23
#: Vectors compared with each other at once; cells with more are dealt out in parts, each pair of parts once.
PART_ROWS = 1024


def shortest_steps() -> np.ndarray:
    """The 240 steps from a lattice point to its nearest neighbours."""
    whole = [np.bincount([i, j], [a, b], 8) for i, j in itertools.combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    half = [s for s in itertools.product((0.5, -0.5), repeat=8) if sum(x < 0 for x in s) % 2 == 0]
    return np.array([*whole, *half], dtype=float)


STEPS = shortest_steps()


def nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest whole-numbered points with an even sum: where the sum is odd, the worst rounding is turned."""
    near = np.round(x)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    off = (x - near)[odd]
    worst = np.abs(off).argmax(axis=1)
    near[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
    return near


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The nearest points of E8: whole-numbered ones with an even sum, or such ones moved by a half."""
    a, b = nearest_even(x), nearest_even(x - 0.5) + 0.5
    return np.where((((x - a) ** 2).sum(axis=1) <= ((x - b) ** 2).sum(axis=1))[:, None], a, b)


def cell_keys(unit: np.ndarray) -> np.ndarray:
    """Keys of the cells that unit vectors are entered in, `CELLS` for each table."""
    rng, keys = np.random.default_rng(SEED), []
    # Projections of unit vectors have the same spread whatever their dimension.
    for table in range(TABLES):
        x = SCALE * unit @ rng.normal(size=(unit.shape[1], 8))
        own = nearest_point(x)
        steps = np.argsort(-((x - own) @ STEPS.T), axis=1, kind="stable")[:, :CELLS - 1]
        cells = np.concatenate([own[:, None], own[:, None] + STEPS[steps]], axis=1)
        mixed = np.full(cells.shape[:2], table + 1, np.uint64)
        for k in range(8):
            mixed = (mixed ^ (2 * cells[..., k]).astype(np.int64).view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        keys.append(mixed.view(np.int64))
    return np.concatenate(keys, axis=1)


def unit_vectors(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length in double precision, scaled to length one."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def enter_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each vector and cell."""
    for batch in batches:
        sizes = pc.list_value_length(batch["embedding"]).to_numpy(zero_copy_only=False)
        for size in np.unique(sizes):
            rows = batch.take(np.flatnonzero(sizes == size))
            keys = cell_keys(unit_vectors(rows["embedding"]))
            out = rows.take(np.repeat(np.arange(len(keys)), keys.shape[1]))
            every = pa.array(np.repeat(keys, keys.shape[1], axis=0).ravel())
            lists = pa.ListArray.from_arrays(np.arange(0, len(every) + 1, keys.shape[1], dtype=np.int32), every)
            yield pa.record_batch({"node": out["node"], "kind": out["kind"], "weight": out["weight"], "embedding": out["embedding"], "keys": lists, "key": pa.array(keys.ravel())})


def compare(rows: pa.RecordBatch, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Of vectors that share a cell: positions with links, the weight of those counted here, and what each hangs on.

    Two vectors may share several cells.  Their link counts in the one with the
    smallest key, so it counts once.
    """
    unit = unit_vectors(rows["embedding"])
    close = unit @ unit.T >= threshold
    np.fill_diagonal(close, False)
    parts, (first, second) = rows["part"].to_numpy(), (rows["low"][0].as_py(), rows["high"][0].as_py())
    if first != second:
        close &= parts[:, None] != parts[None]
    a, b = np.nonzero(np.triu(close))
    if not len(a):
        return None
    keys = rows["keys"].flatten().to_numpy().reshape(len(unit), TABLES, CELLS)
    here, weight = rows["key"][0].as_py(), rows["weight"].to_numpy()
    links = np.zeros(len(unit), np.int64)
    for i in range(0, len(a), 1 << 16):
        x, y = a[i:i + (1 << 16)], b[i:i + (1 << 16)]
        shared = np.where((keys[x][..., None] == keys[y][:, :, None]), keys[x][..., None], np.iinfo(np.int64).max)
        counted = shared.reshape(len(x), -1).min(axis=1) == here
        np.add.at(links, x[counted], weight[y[counted]])
        np.add.at(links, y[counted], weight[x[counted]])
    root, before = np.arange(len(unit)), None
    np.fill_diagonal(close, True)
    while before is None or (root != before).any():
        before, root = root, np.where(close, root[None], len(unit)).min(axis=1)
    rows_linked = np.flatnonzero(close.sum(axis=1) > 1)
    return rows_linked, links[rows_linked], root[rows_linked]


def link_cells(threshold: float):
    """Compare the vectors of each cell; rows come sorted by cell, and only whole cells are taken up."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                new = pa.Table.from_batches([batch])
                held = new if held is None else pa.concat_tables([held, new])
            if held is None or not len(held):
                continue
            names = [held[c].to_numpy() for c in ("kind", "key", "low", "high")]
            cuts = np.flatnonzero(np.any([n[1:] != n[:-1] for n in names], axis=0)) + 1
            ends = np.r_[cuts, len(held)] if batch is None else cuts
            starts = np.r_[0, cuts][:len(ends)]
            whole = held.slice(0, int(ends[-1])).combine_chunks().to_batches() if len(ends) else []
            out: list[tuple[np.ndarray, ...]] = []
            for a, b in zip(starts.tolist(), ends.tolist(), strict=True):
                if b - a > 1 and (found := compare(rows := whole[0].slice(a, b - a), threshold)):
                    nodes = rows["node"].to_numpy()
                    out.append((nodes[found[0]], found[1], nodes[found[2]]))
            if len(ends):
                held = held.slice(int(ends[-1]))
            if out:
                node, links, root = (np.concatenate(x) for x in zip(*out))
                yield pa.record_batch({"node": node, "links": links, "root": root})

    return link


def similar_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Links between embeddings with equal labels and a cosine of at least `threshold`.

    `vectors` has vec_id, embedding and label.  Returns vec_id, n_links (other
    vectors linked directly), component_id (the smallest vec_id reachable over links, its own included) and kept
    (vec_id is component_id); one row per input row.  Vectors that are null, zero or
    of another length, or that hold a null or a number that is not finite, link with nothing, and so do
    those without a label.  Equal vectors are compared as one and counted as many.
    """
    usable = F.expr("label is not null and embedding is not null and exists(embedding, x -> x <> 0) "
                    "and forall(embedding, x -> x is not null and not isnan(x) and abs(x) <> double('Infinity'))")
    named = vectors.select("vec_id", "embedding", F.xxhash64("label", F.size("embedding")).alias("kind"), F.coalesce(usable, F.lit(False)).alias("usable"))
    classes = staged(named.where("usable").groupBy("kind", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("weight"))
                     .withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    kind = dict(classes.dtypes)["embedding"]
    entered = classes.select("node", "kind", "weight", "embedding").mapInArrow(
        enter_cells, f"node bigint, kind bigint, weight bigint, embedding {kind}, keys array<bigint>, key bigint")
    full = staged(entered.groupBy("kind", "key").count().where(F.col("count") > PART_ROWS)
                  .select("kind", "key", F.ceil(F.col("count") / PART_ROWS).cast("int").alias("parts")), "full-cells")
    dealt = entered.join(full, ["kind", "key"], "left").withColumn("part", F.expr("cast(pmod(xxhash64(node), coalesce(parts, 1)) as int)"))
    other = F.explode(F.expr("sequence(0, coalesce(parts, 1) - 1)"))
    dealt = dealt.withColumn("other", other).withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
    cell = ["kind", "key", "low", "high"]
    found = staged(dealt.select(*cell, "part", "node", "weight", "embedding", "keys").repartition(*cell).sortWithinPartitions(*cell)
                   .mapInArrow(link_cells(threshold), "node bigint, links bigint, root bigint"), "vector-links")

    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    rooted = classes.join(counts, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    told = rooted.join(firsts, "root").select("kind", "embedding", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), "component_id")
    linked = named.where("usable").join(told, ["kind", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = named.where("not usable").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
