"""Token ids on disk: one small compressed frame per document, reachable without reading its neighbours.

A store is a folder with three Parquet tables:

* `dictionary`: one row, the zstandard dictionary shared by all frames and its SHA-256.
* `blocks`: frames of documents with consecutive ids, packed into a payload of about a
  megabyte, with an index of (doc_id, offset, length, start, n_tokens) per document.  Blocks lie in
  ascending order of `first_doc_id`, so a look-up skips the files and pages that cannot hold an id.
* `parts`: the number of tokens before each file of blocks.

Ids are little-endian unsigned 32-bit integers.  Short documents gain most from
the shared dictionary: a frame needs no tables of its own.
"""

from __future__ import annotations

import hashlib
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from walletguard.llm.chunk_cache import ChunkCache, slices
from walletguard.llm.staging import staged

TEXT_SLICE = 1_000_000
CHUNKS_AT_ONCE = 200
#: Chunks that a Python worker remembers, at about 200 bytes each.
REMEMBERED_CHUNKS = 1_000_000
#: What byte-level vocabularies write for a space and for a line feed.
SPACE_LETTERS = "\u0120\u010a"
BLOCK_BYTES = 1 << 20
DICTIONARY_BYTES = 64 << 10
#: The dictionary is fitted on this many documents, none longer than so many characters.
DICTIONARY_SAMPLE, DICTIONARY_TEXT = 1_000, 16_000
INDEX = pa.list_(pa.struct([("doc_id", pa.int64()), ("offset", pa.int64()), ("length", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())]))
BLOCK_SCHEMA = ("part int, block int, first_doc_id bigint, last_doc_id bigint, n_tokens bigint, dictionary_hash string, "
                "index array<struct<doc_id: bigint, offset: bigint, length: bigint, start: bigint, n_tokens: bigint>>, payload binary")

_encoders: dict[str, ChunkCache] = {}


def encoder_of(path: str) -> ChunkCache:
    """The library's tokenizer at `path` behind a chunk memory, loaded once in each Python worker."""
    if path not in _encoders:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        starts = np.zeros(tokenizer.get_vocab_size(), bool)
        starts[[i for token, i in tokenizer.get_vocab().items() if token[0] in SPACE_LETTERS]] = True

        def encode_one_by_one(chunks: list[str]) -> list[bytes]:
            return [struct.pack(f"<{len(e)}I", *e.ids) for e in tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]

        def encode_chunks(chunks: list[str]) -> list[bytes]:
            """Chunks that begin with their only space are encoded as one text, whose ids are cut where a space begins."""
            found: list[bytes] = []
            for i in range(0, len(chunks), CHUNKS_AT_ONCE):
                some = chunks[i:i + CHUNKS_AT_ONCE]
                text = "".join(some)
                if text.count(" ") + text.count("\n") == len(some) and all(c[:1] in (" ", "\n") for c in some):
                    ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
                    cuts = (4 * np.flatnonzero(starts[ids])).tolist()
                    if len(cuts) == len(some):
                        packed = ids.tobytes()
                        found += [packed[a:b] for a, b in zip(cuts, [*cuts[1:], len(packed)])]
                        continue
                found += encode_one_by_one(some)
            return found

        _encoders[path] = ChunkCache(encode_chunks, REMEMBERED_CHUNKS)
    return _encoders[path]


def encode_batch(texts: pa.Array, path: str, end_id: int) -> Iterator[bytes]:
    """The ids of each text followed by `end_id`; null counts as empty."""
    cache, end = encoder_of(path), np.array([end_id], "<u4").tobytes()
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
    for a, b in slices(sizes, TEXT_SLICE):
        yield from (ids + end for ids in cache.encode([t or "" for t in texts[a:b].to_pylist()]))


def train_dictionary(docs: DataFrame, tokenizer_file: str, end_id: int) -> bytes:
    """A zstandard dictionary fitted on the ids of a bounded sample of short documents.

    The sample holds the documents whose ids hash lowest; only these send their texts.  Too few of them to fit
    tables on serve as plain shared content.
    """
    short = docs.where(F.length("text") <= DICTIONARY_TEXT)
    lowest = [r.doc_id for r in short.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(DICTIONARY_SAMPLE).collect()]
    sample = short.where(F.col("doc_id").isin([i for i in lowest if i is not None])).select("text").limit(DICTIONARY_SAMPLE).collect()
    ids = list(encode_batch(pa.array(sorted(r.text for r in sample), pa.string()), tokenizer_file, end_id))
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, ids).as_bytes()
    except zstandard.ZstdError:
        return b"".join(ids)[-DICTIONARY_BYTES:]


def zstd_dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every whole text of `docs` (doc_id, text), append `end_id` and write a store to `folder`.

    Null text counts as empty.  Each input row is one document of the store;
    rows that repeat a doc_id lie next to each other and a null doc_id comes first.
    """
    spark = docs.sparkSession
    content = train_dictionary(docs, tokenizer_file, end_id)
    name = hashlib.sha256(content).hexdigest()
    spark.createDataFrame([(name, content)], "dictionary_hash string, dictionary binary").write.parquet(f"{folder}/dictionary")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1, dict_data=zstd_dictionary(content), write_dict_id=False)
        for batch in batches:
            counts, frames = [], []
            for ids in encode_batch(batch["text"], tokenizer_file, end_id):
                counts.append(len(ids) // 4)
                frames.append(packer.compress(ids))
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": pa.array(counts, pa.int64()), "frame": pa.array(frames, pa.binary())})

    frames = staged(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(compress, "doc_id bigint, n_tokens bigint, frame binary"), "frames")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, block, before = TaskContext.get().partitionId(), 0, 0
        held: list[tuple[int | None, int, bytes]] = []

        def flush() -> pa.RecordBatch:
            nonlocal block, before, held
            index, offset, start = [], 0, before
            for doc, n, frame in held:
                index.append({"doc_id": doc, "offset": offset, "length": len(frame), "start": before, "n_tokens": n})
                offset, before = offset + len(frame), before + n
            row = pa.record_batch({
                "part": pa.array([part], pa.int32()), "block": pa.array([block], pa.int32()),
                "first_doc_id": pa.array([held[0][0]], pa.int64()), "last_doc_id": pa.array([held[-1][0]], pa.int64()),
                "n_tokens": pa.array([before - start], pa.int64()), "dictionary_hash": [name],
                "index": pa.array([index], INDEX), "payload": pa.array([b"".join(f for _, _, f in held)], pa.binary())})
            block, held = block + 1, []
            return row

        size = 0
        for batch in batches:
            for doc, n, frame in zip(*(batch[c].to_pylist() for c in ("doc_id", "n_tokens", "frame")), strict=True):
                if held and size + len(frame) > BLOCK_BYTES:
                    yield flush()
                    size = 0
                held.append((doc, n, frame))
                size += len(frame)
        if held:
            yield flush()

    frames.repartitionByRange("doc_id", "n_tokens").sortWithinPartitions("doc_id", "n_tokens", "frame").mapInArrow(pack, BLOCK_SCHEMA).write.parquet(f"{folder}/blocks")
    # One row for each file of blocks: a running sum over them is small at any size of the corpus.
    parts = spark.read.parquet(f"{folder}/blocks").groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    running = F.sum("n_tokens").over(W.orderBy("part").rowsBetween(W.unboundedPreceding, -1))
    parts.select("part", F.coalesce(running, F.lit(0)).alias("before")).write.parquet(f"{folder}/parts")


def read_tokens(spark: SparkSession, folder: str, doc_ids: Column | None = None) -> DataFrame:
    """The documents of a store: doc_id, start (tokens of all documents before it), n_tokens, token_ids.

    A store is read against the dictionary it names; another dictionary is an error.
    """
    (name, content), = spark.read.parquet(f"{folder}/dictionary").select("dictionary_hash", "dictionary").collect()
    content = bytes(content)
    if hashlib.sha256(content).hexdigest() != name:
        raise ValueError(f"the dictionary of {folder} does not match its hash")
    blocks = spark.read.parquet(f"{folder}/blocks")
    return _unpack(blocks if doc_ids is None else blocks.where(doc_ids), spark.read.parquet(f"{folder}/parts"), name, content)


def read_document(spark: SparkSession, folder: str, doc_id: int) -> DataFrame:
    """One document of a store; only blocks whose id range covers `doc_id` are read."""
    return read_tokens(spark, folder, F.lit(doc_id).between(F.col("first_doc_id"), F.col("last_doc_id"))).where(F.col("doc_id") == doc_id)


def _unpack(blocks: DataFrame, parts: DataFrame, name: str, content: bytes) -> DataFrame:
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opener = zstandard.ZstdDecompressor(dict_data=zstd_dictionary(content))
        for batch in batches:
            for i in range(batch.num_rows):
                if batch["dictionary_hash"][i].as_py() != name:
                    raise ValueError("a block was written with another dictionary")
                payload, index, before = batch["payload"][i].as_buffer(), batch["index"][i].values, batch["before"][i].as_py()
                frames = [opener.decompress(payload[a:a + n]) for a, n in zip(index.field("offset").to_pylist(), index.field("length").to_pylist(), strict=True)]
                yield pa.record_batch({"doc_id": index.field("doc_id"), "start": pc.add(index.field("start"), before),
                                       "n_tokens": index.field("n_tokens"), "token_ids": pa.array(frames, pa.binary())})

    return blocks.join(parts, "part").select("dictionary_hash", "before", "index", "payload").mapInArrow(
        unpack, "doc_id bigint, start bigint, n_tokens bigint, token_ids binary")
