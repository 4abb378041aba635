"""Mix document sources to target weights without drawing any document twice by accident.

The documents of a source are hashed into blocks.  A source that gives less than
it has gives some of its blocks; one that gives more gives all of them once or
twice and then some.  How many blocks of each source go to each output shard is
drawn from a tree: the quotas of all sources are split in two by a multivariate
hypergeometric draw, and so on down to single shards.  The quotas therefore add
up exactly, no block is given out twice in one pass, and every shard is a fair
sample of the mix.  Rows are then shuffled within their shard.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletguard.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
MOST_TIMES = 3
BLOCK_DOCUMENTS, MOST_BLOCKS = 256, 1 << 16
SHARD_WORDS = 1 << 24
#: A document with more than one part in so many of its source's target is long, and is decided on before the others.
LONG_PARTS = 256
#: Sums of documents are told apart to one part in so many.
SUM_STEPS = 1 << 20
BROADCAST_CHARACTERS = 32 << 20
PLAN = ("array<struct<source: string, source_size: bigint, target: double, blocks: bigint, passes: int, whole: bigint, "
        "extra: array<bigint>, skipped: array<bigint>, shards: array<int>>>")


def cyclic_weights(sources: list[str | None]) -> dict[str | None, float]:
    """Weights 1, 2, 3, 1, ... over the sources by code point, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: float(1 + i % 3) for i, s in enumerate(ordered)}


def share_out(sizes: dict[str | None, int], weights: dict[str | None, float]) -> dict[str | None, float]:
    """Words that each source should give: the words of all sources shared by weight.

    None gives more than `MOST_TIMES` its size; what is left over is shared by
    weight among the others until none is above.
    """
    targets: dict[str | None, float] = {}
    free, left = set(sizes), float(sum(sizes.values()))
    while free:
        unit = left / sum(weights[s] for s in free)
        full = {s for s in free if weights[s] * unit > MOST_TIMES * sizes[s]}
        if not full:
            return targets | {s: weights[s] * unit for s in free}
        targets |= {s: float(MOST_TIMES * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        free -= full
    return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Blocks of each source for each shard, by hypergeometric draws down a binary tree; they add up to `quotas`."""
    if shards == 1:
        return [quotas]
    half = shards // 2
    total = int(quotas.sum())
    first = rng.multivariate_hypergeometric(quotas, round(total * half / shards), method="marginals") if total else quotas
    return split_quotas(first, half, rng) + split_quotas(quotas - first, shards - half, rng)


def choose(docs: list[tuple[int, int]], least: float, wanted: float, most: float) -> list[int]:
    """Places of documents, given as (place, size), whose sizes add up to nearly `wanted` words.

    The sum is never above `most`, and below `least` only where no choice reaches it;
    then it is the largest there is.  Documents that come first by place are preferred.
    """
    docs = sorted(d for d in docs if 0 < d[1] <= most)
    chosen, first, margin = [], 0, 64 * max((size for _, size in docs), default=0)
    # Far from the sum wanted any document will do.
    while first < len(docs) and wanted - docs[first][1] > margin:
        chosen.append(docs[first][0])
        least, wanted, most = (x - docs[first][1] for x in (least, wanted, most))
        first += 1
    docs = docs[first:]
    step = max(1, math.ceil(most / SUM_STEPS))
    low, aim, top = (int(x / step) for x in (least, wanted, most))
    # Bit k of the n-th number tells whether some of the first n documents add up to k steps.
    sums, inside = [1], (1 << top + 1) - 1
    for _, size in docs:
        if sums[-1] >> aim & 1 and aim >= low:
            break
        steps = -(-size // step)
        sums.append((sums[-1] | sums[-1] << steps) & inside if steps <= top else sums[-1])
    below = (sums[-1] & (1 << aim + 1) - 1).bit_length() - 1
    higher = sums[-1] >> aim
    above = aim + (higher & -higher).bit_length() - 1 if higher else None
    if above is not None and above < low:
        higher = sums[-1] >> low
        above = low + (higher & -higher).bit_length() - 1 if higher else None
    if above is None:
        at = sums[-1].bit_length() - 1
    else:
        at = below if below >= low and aim - below <= above - aim else above
    for n in range(len(sums) - 1, 0, -1):
        if not sums[n - 1] >> at & 1:
            chosen.append(docs[n - 1][0])
            at -= -(-docs[n - 1][1] // step)
    return chosen


def place(seed: int) -> Column:
    """The seeded place of a document among those of its source."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"))


def block_of(hashed: Column, blocks: Column) -> Column:
    return F.pmod(hashed, blocks)


def plan_mix(docs: DataFrame, weights=cyclic_weights, seed: int = 17) -> tuple[DataFrame, list[dict]]:
    """Sizes of the documents (doc_id, source, size, place) and, for each source, what it gives.

    One short record per source comes to the driver, with the places of its long
    documents and of those in its last block.  There the targets, the documents that
    fill them and the quotas of blocks are set.
    """
    sized = staged(docs.select("doc_id", F.col("source").cast("string").alias("source"),
                               F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"), place(seed).alias("place")), "document-sizes")
    stats = {r.source: r for r in sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    targets = share_out({s: r["size"] for s, r in stats.items()}, weights(list(stats)))
    plan = []
    for s, r in sorted(stats.items(), key=lambda x: (x[0] is None, x[0] or "")):
        passes = min(MOST_TIMES, int(targets[s] // r["size"])) if r["size"] else 0
        plan.append({"source": s, "source_size": r["size"], "target": targets[s], "passes": passes, "rest": targets[s] - passes * r["size"],
                     "blocks": 1 << (max(1, min(MOST_BLOCKS, r["n"] // BLOCK_DOCUMENTS)).bit_length() - 1)})
    if not plan:
        return sized, plan

    def by_source(*fields: str) -> DataFrame:
        rows = json.dumps([{"source": p["source"]} | {f: p[f] for f in fields} for p in plan])
        given = F.inline(F.from_json(F.lit(rows), "array<struct<source: string, " + ", ".join(f"{f}: double" for f in fields) + ">>"))
        return F.broadcast(docs.sparkSession.range(1).select(given).withColumnRenamed("source", "of"))

    same = F.col("source").eqNullSafe(F.col("of"))
    # Rows that repeat a doc_id share its place and are given together.
    placed = staged(sized.groupBy("source", "place").agg(F.sum("size").alias("size")), "document-places")
    in_block = placed.join(by_source("blocks", "rest", "target"), same).select(
        "source", "place", "size", "rest", block_of(F.col("place"), F.col("blocks").cast("bigint")).alias("block"), (F.col("size") * LONG_PARTS > F.col("target")).alias("long"))
    # The blocks from the first on that hold twice the rest in documents that fit: more are not needed to fill it.
    sums = in_block.groupBy("source", "block").agg(
        F.sum(F.expr("if(long, 0, size)")).alias("short"), F.sum(F.expr("if(size <= rest, size, 0)")).alias("fitting"), F.first("rest").alias("rest"))
    before = "coalesce(sum({}) over (partition by source order by block rows between unbounded preceding and 1 preceding), 0)"
    near = staged(sums.withColumn("before", F.expr(before.format("fitting"))).where("before < 2 * rest").select("source", "block", "short"), "near-blocks")
    ends = near.groupBy(F.col("source").alias("of")).agg(F.max("block").alias("end"), F.sum("short").alias("short"))
    reach = {r.of: r for r in ends.collect()}
    long: dict[str | None, list] = {}
    for r in in_block.where("long").join(F.broadcast(ends), same & (F.col("block") <= F.col("end"))).select("source", "place", "size", "block").collect():
        long.setdefault(r.source, []).append(r)
    for p in plan:
        mine, short = long.get(p["source"], []), reach[p["source"]].short if p["source"] in reach else 0
        fitting = sum(r.size for r in mine if r.size <= p["rest"])
        share = p["rest"] * fitting / (fitting + short) if fitting else 0
        p["chosen"] = set(choose([(r.place, r.size) for r in mine], max(0, p["rest"] - short), share, p["rest"]))
        p["left"] = p["rest"] - sum(r.size for r in mine if r.place in p["chosen"])

    # The other documents are given block by block; in the last block, those that fill what is left.
    cut = staged(near.join(by_source("left"), same).withColumn("before", F.expr(before.format("short"))).where("before <= left and left < before + short").select(
        F.col("source").alias("of"), F.col("block").alias("whole"), (F.col("left") - F.col("before")).alias("gap")), "cut-blocks")
    cuts = {r.of: r for r in cut.collect()}
    last: dict[str | None, list] = {}
    for r in in_block.where("not long").join(F.broadcast(cut), same & (F.col("block") == F.col("whole"))).select("source", "place", "size").collect():
        last.setdefault(r.source, []).append((r.place, r.size))
    for p in plan:
        s, chosen = p["source"], p.pop("chosen")
        p["whole"] = cuts[s].whole if s in cuts else reach[s].end + 1 if s in reach else 0
        p["extra"] = [r.place for r in long.get(s, []) if r.place in chosen and r.block >= p["whole"]]
        p["extra"] += choose(last[s], cuts[s].gap, cuts[s].gap, cuts[s].gap) if s in last else []
        p["skipped"] = [r.place for r in long.get(s, []) if r.place not in chosen and r.block < p["whole"]]

    quotas = np.array([p["passes"] * p["blocks"] + p["whole"] + 1 for p in plan], dtype=np.int64)
    shards = max(1, math.ceil(sum(p["target"] for p in plan) / SHARD_WORDS))
    dealt = np.array(split_quotas(quotas, shards, np.random.default_rng(seed)))
    for k, p in enumerate(plan):
        p["shards"] = np.repeat(np.arange(shards), dealt[:, k]).tolist()
    return sized, plan


def copies(docs: DataFrame, plan: list[dict], seed: int = 17) -> DataFrame:
    """`docs` with the columns source_size, target and `mix_shards`: the output shard of each copy that the mix takes.

    Full passes hand out the blocks in another order each, so a document's copies
    mostly lie in different shards.
    """
    text = json.dumps([{k: p[k] for k in ("source", "source_size", "target", "blocks", "passes", "whole", "extra", "skipped", "shards")} for p in plan])
    given = docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(text), PLAN)).alias(*("mix_" + c for c in ("source", "source_size", "target", "blocks", "passes", "whole", "extra", "skipped", "shards_of"))))
    given = F.broadcast(given) if len(text) <= BROADCAST_CHARACTERS else given
    joined = docs.join(given, F.col("source").cast("string").eqNullSafe(F.col("mix_source")), "left")
    joined = joined.withColumn("mix_place", place(seed)).withColumn("mix_block", block_of(F.col("mix_place"), F.col("mix_blocks")))
    full = "if(mix_passes > 0, transform(sequence(0, mix_passes - 1), p -> mix_shards_of[cast(p * mix_blocks + pmod(mix_block * (2 * p + 1) + p, mix_blocks) as int)]), cast(array() as array<int>))"
    partial = "mix_block < mix_whole and not array_contains(mix_skipped, mix_place) or array_contains(mix_extra, mix_place)"
    last = f"if({partial}, array(mix_shards_of[cast(mix_passes * mix_blocks + if(mix_block < mix_whole, mix_block, pmod(mix_block, mix_whole + 1)) as int)]), cast(array() as array<int>))"
    joined = joined.withColumn("mix_shards", F.expr(f"coalesce(concat({full}, {last}), cast(array() as array<int>))"))
    return joined.drop("mix_source", "mix_blocks", "mix_passes", "mix_whole", "mix_extra", "mix_skipped", "mix_shards_of", "mix_place", "mix_block")


def mix_sources(docs: DataFrame, weights=cyclic_weights, seed: int = 17) -> DataFrame:
    """The mixed corpus: the rows of `docs`, each as often as the mix takes it, shard by shard in shuffled order.

    `docs` has doc_id, text and source; further columns are kept.  Null text has no
    words, and null is a source like any other.  Each source gives whole documents
    whose words come as near to its target as the last ones allow, none more than three
    times.  The same rows and seed give the same mix.
    """
    _, plan = plan_mix(docs, weights, seed)
    if not plan:
        return docs
    dealt = copies(docs, plan, seed).select(*(docs[c] for c in docs.columns), F.posexplode("mix_shards").alias("mix_copy", "mix_shard"))
    order = F.xxhash64(F.lit(seed + 1), "doc_id", "mix_copy")
    return dealt.withColumn("mix_order", order).repartition("mix_shard").sortWithinPartitions("mix_shard", "mix_order").select(*docs.columns)


def mix_report(docs: DataFrame) -> DataFrame:
    """How many words the mix takes of each document: doc_id, size, source_size, target (of its source) and taken."""
    sized, plan = plan_mix(docs)
    return copies(sized, plan).select(
        "doc_id", "size", F.col("mix_source_size").alias("source_size"), F.col("mix_target").alias("target"),
        (F.col("size") * F.size("mix_shards")).alias("taken"))
