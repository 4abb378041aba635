"""Score texts by prediction by partial matching, a language model over bytes.

The model is a trie of byte contexts with the counts of what followed them in the
training documents.  A byte is predicted from the longest known context.  If it never
followed that one, the model pays for an escape and goes on with the next shorter
context, in which the bytes that the longer one knows are left out.

The cost of a byte depends on nothing but the few bytes that end with it, its node.  So the
documents are dealt into blocks, each block asks for the nodes that it holds, and the
costs are joined to these.  No task ever needs the whole trie.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletguard.llm.chunk_cache import slices
from walletguard.llm.staging import arrow_batches, staged

#: Bytes of context at most.  A node has one more and a mark above them, which fits a long up to 6.
ORDER = 5
BLOCK_BYTES, SLICE_BYTES, BATCH_ROWS = 40 << 20, 1 << 18, 1 << 16
#: Text that goes to a Python worker at a time: Spark and the worker both hold it, some of it twice.
SENT_BYTES, LEAST_ROWS = 8 << 20, 1000
#: Words whose terms are remembered, and counts that are held before equal keys are added up.
MOST_WORDS, MOST_COUNTS = 1 << 17, 1 << 20
#: Stands for the end of a text and for what lies before its start; no UTF-8 text has this byte.
END = b"\xff"
#: 256 bytes could follow, or the end; END itself is one of the 256.
SYMBOLS = 256


def word_key(word: bytes) -> int:
    """A negative number for a word: its hash.  The empty word stands for the end of a text."""
    return ~(xxhash.xxh64_intdigest(word) >> 1)


def nodes_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The node of every byte of the texts laid end to end, which of them count, and where each text starts."""
    gap = END * ORDER
    whole = np.frombuffer(gap + b"".join([t + gap for t in texts]), np.uint8)
    size = len(whole) - ORDER
    nodes = np.ones(size, np.int64)
    for k in range(ORDER + 1):
        nodes <<= 8
        nodes |= whole[k:k + size]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(lengths + ORDER) - lengths - ORDER
    counts = np.ones(size, bool)
    counts[(starts + lengths)[:, None] + np.arange(1, ORDER)] = False
    return nodes, counts, starts


def summed(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their counts.  The list is emptied, so that its arrays don't lie beside the sorted ones."""
    keys, counts = map(np.concatenate, zip(*found, strict=True))
    found.clear()
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    del order
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def parts(batch: pa.RecordBatch) -> Iterator[tuple[int, int, list[bytes]]]:
    """Row ranges of a batch with their texts as lower-case bytes."""
    for a, b in slices(pc.binary_length(batch["text"]).to_pylist(), SLICE_BYTES):
        yield a, b, [t.encode().lower() for t in batch["text"][a:b].to_pylist()]


def count_block(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every node and word of a block's documents, with how often the training documents among them have it."""
    pa.default_memory_pool().release_unused()  # what earlier groups left in this worker
    words: Counter[bytes] = Counter()
    found, held_back = [(np.zeros(0, np.int64), np.zeros(0, np.int64))], 0

    def hashed() -> tuple[np.ndarray, np.ndarray]:
        """The words so far as keys and counts, a few bytes each; the words themselves are forgotten."""
        out = np.fromiter(map(word_key, words), np.int64, len(words)), np.fromiter(words.values(), np.int64, len(words))
        words.clear()
        return out

    for batch in batches:
        held = batch["held_out"].to_numpy(zero_copy_only=False)
        for a, b, texts in parts(batch):
            nodes, counts, starts = nodes_of(texts)
            asked = np.repeat(held[a:b], np.diff(np.r_[starts, len(nodes)]))
            known, times = np.unique(nodes[counts & ~asked], return_counts=True)
            new = np.unique(nodes[counts & asked])
            found += [(known, times), (new, np.zeros(len(new), np.int64))]
            for text, out in zip(texts, held[a:b].tolist(), strict=True):
                if out:
                    words.update(dict.fromkeys(text.split(), 0))
                else:
                    words.update(text.split())
                    words[b""] += 1
            held_back += len(known) + len(new)
            if len(words) > MOST_WORDS:
                held_back += len(words)
                found.append(hashed())
            if held_back > MOST_COUNTS:
                found, held_back = [summed(found)], 0
    found.append(hashed())
    keys, counts = summed(found)
    for a in range(0, len(keys), BATCH_ROWS):
        part = keys[a:a + BATCH_ROWS]
        yield pa.record_batch({"block": pa.array([key[0].as_py()] * len(part), pa.int64()), "key": part, "n": counts[a:a + BATCH_ROWS]})


def shorter(node: Column, depth: Column) -> Column:
    """The last `depth` + 1 bytes of a node, below a mark."""
    mark = F.call_function("shiftleft", F.lit(1).cast("bigint"), (8 * (depth + 1)).cast("int"))
    return node.bitwiseAND(mark - 1).bitwiseOR(mark)


def node_costs(counts: DataFrame) -> DataFrame:
    """The log10 probability of the last byte of each node after the others: key and value.

    `counts` has key (full nodes) and n, how often the training documents have the node; those
    with 0 are only asked for.  Half a count of every symbol that a context knows goes to the escape.
    """
    depth = F.col("depth")
    trained = counts.where("n > 0").select("key", "n", F.explode(F.sequence(F.lit(0), F.lit(ORDER))).alias("depth"))
    nodes = staged(trained.groupBy(shorter(F.col("key"), depth).alias("node"), "depth").agg(F.sum("n").alias("c")), "trie")
    context = F.shiftright("node", 8)
    sums = staged(nodes.groupBy(context.alias("context"), "depth").agg(F.sum("c").alias("n"), F.count("*").alias("kinds")), "contexts")
    # What a shorter context still offers when the symbols of the longer one are left out.
    inner = nodes.where("depth > 0").select(context.alias("context"), shorter(F.col("node"), depth - 1).alias("node"))
    gone = inner.join(nodes.select("node", "c"), "node").groupBy("context").agg(F.sum("c").alias("gone"))
    outer = sums.select(F.col("context").alias("up"), F.col("n").alias("up_n"), F.col("kinds").alias("up_kinds"))
    known = sums.where("depth > 0").join(gone, "context").withColumn("up", shorter(F.col("context"), depth - 2)).join(outer, "up").select(
        "context", "n", "kinds", (F.col("up_n") - F.col("gone")).alias("up_n"), (F.col("up_kinds") - F.col("kinds")).alias("up_kinds"))
    none = F.lit(None).cast("bigint")
    known = staged(known.unionByName(sums.where("depth = 0").select("context", "n", "kinds", none.alias("up_n"), none.alias("up_kinds"))), "contexts")

    asked = counts.select("key", F.explode(F.when(F.col("n") > 0, F.array(F.lit(ORDER))).otherwise(F.sequence(F.lit(ORDER), F.lit(0)))).alias("depth"))
    steps = asked.withColumn("node", shorter(F.col("key"), depth)).join(nodes.select("node", "c"), "node", "left").withColumn("context", context)
    steps = steps.join(known, "context", "left").groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct((-depth).alias("step"), "c", "n", "kinds", "up_n", "up_kinds"))).alias("steps"))
    # left_n and left_kinds: counts and symbols on offer at this step, null where no longer context is known.
    value = F.expr(f"""aggregate(steps,
        named_struct('value', 0D, 'done', false, 'left_n', cast(null as bigint), 'left_kinds', cast(null as bigint)),
        (s, x) -> named_struct(
            'value', s.value + case
                when s.done or coalesce(s.left_n, x.n, 0) = 0 then 0D
                when x.c > 0 then log10((x.c - 0.5D) / coalesce(s.left_n, x.n))
                else log10(0.5D * coalesce(s.left_kinds, x.kinds) / coalesce(s.left_n, x.n)) end,
            'done', s.done or coalesce(x.c, 0) > 0,
            'left_n', x.up_n, 'left_kinds', x.up_kinds),
        s -> s.value - if(s.done, 0D, log10({SYMBOLS}D - coalesce(element_at(steps, -1).kinds, 0))))""")
    return steps.select("key", value.alias("value"))


class Costs:
    """Values by key, for whole arrays of keys: a hash table with one place for each hash, and a search for keys whose place is taken."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        self.bits = 1 + len(keys).bit_length()
        self.rows = np.zeros(1 << self.bits, np.int32)
        self.rows[self.place(self.keys)] = np.arange(len(keys))

    def place(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)

    def of(self, keys: np.ndarray) -> np.ndarray:
        at = self.rows[self.place(keys)]
        taken = np.flatnonzero(self.keys[at] != keys)
        at[taken] = np.searchsorted(self.keys, keys[taken])
        return self.values[at]


class WordTerms(dict):
    """The term of each word in the sum over words, from its count."""

    def __init__(self, counts: Costs, tokens: int, distinct: int):
        self.counts, self.below = counts, math.log10(tokens + 0.5 * (distinct + 1))
        self.unseen = float(np.log10(0.5) - self.below)

    def of(self, texts: list[bytes]) -> list[list[float]]:
        """The terms of all words of each text and of its end."""
        told = [[*t.split(), b""] for t in texts]
        if len(self) > MOST_WORDS:
            self.clear()
        new = list(set(itertools.chain.from_iterable(told)) - self.keys())
        counts = self.counts.of(np.fromiter(map(word_key, new), np.int64, len(new)))
        self.update(zip(new, (np.log10(counts + 0.5) - self.below).tolist()))
        return [list(map(self.__getitem__, words)) for words in told]


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """The log10 probability of every document's text, by a model learned from those that are not `held_out`.

    `docs` has doc_id and text; null text is empty.  A-Z count as a-z, and the end of a text is predicted as well.
    Returns one row per input row: doc_id, held_out, n_tokens (words and one end), n_known (those that the training
    documents have), train_tokens (tokens of all training documents), base_score and score.  The base score
    is that of single words by their smoothed frequency, for comparison.  Words are told apart by 63-bit hashes.
    A null `held_out` counts as false.  Without training documents every byte is equally likely.
    """
    kind = dict(docs.dtypes)["doc_id"]
    size, n_docs = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count("*")).first()
    blocks = max(math.ceil(size / BLOCK_BYTES), docs.sparkSession.sparkContext.defaultParallelism)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"))
    sent = max(SENT_BYTES * n_docs // max(size, 1), 1)
    with arrow_batches(docs.sparkSession, sent):
        asked = staged(texts.groupBy("block").applyInArrow(count_block, "block bigint, key bigint, n bigint"), "asked-nodes")
    counts = staged(asked.groupBy("key").agg(F.sum("n").alias("n")), "node-counts")
    words = counts.where("key < 0")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    values = node_costs(counts.where("key > 0")).unionByName(words.select("key", F.col("n").cast("double").alias("value")))

    def score(key: tuple, rows: pa.Table, found: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()
        costs = Costs(found["key"].to_numpy(), found["value"].to_numpy())
        terms = WordTerms(costs, tokens, distinct)
        out = []
        for batch in rows.to_batches():
            for a, b, held in parts(batch):
                nodes, counts, starts = nodes_of(held)
                each = np.zeros(len(nodes))
                each[counts] = costs.of(nodes[counts])
                told = terms.of(held)
                out.append(pa.record_batch({
                    "doc_id": batch["doc_id"][a:b], "held_out": batch["held_out"][a:b], "n_tokens": pa.array(map(len, told), pa.int64()),
                    "n_known": pa.array([len(t) - t.count(terms.unseen) for t in told], pa.int64()), "train_tokens": pa.array([tokens] * len(told), pa.int64()),
                    "base_score": pa.array(map(math.fsum, told), pa.float64()), "score": np.add.reduceat(each, starts)}))
        return pa.Table.from_batches(out)

    scored = texts.groupBy("block").cogroup(asked.select("block", "key").join(values, "key").groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
    # The nodes are many and small, so however long the texts are, some go together.
    with arrow_batches(docs.sparkSession, max(sent, LEAST_ROWS)):
        return staged(scored, "text-scores")
