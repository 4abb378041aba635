"""Byte-pair encoding by guessing and checking, and the way back to text.

A word is first cut greedily into the longest known tokens.  Merging would have
ended there exactly if no neighbouring pair of these tokens could have merged
across its border, which is checked for all pairs of a batch at once.  Only
words with a failing pair are merged step by step.
"""

from __future__ import annotations

import heapq
import itertools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from walletguard.llm.chunk_cache import ChunkCache, slices

PIECE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Below this code point the pattern above and the tokenizers library agree on every character's class.
COMMON_CHARACTERS_END = "Ԁ"
TEXT_SLICE = 1_000_000
SHORT_WORD = 64
NEVER = 1 << 31


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in order.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(spare)) for b in range(256)]


class MergeTable:
    """Tokens, merges and the pair check of one byte-level BPE vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = 1 + max([*vocab.values(), *self.special.values()])
        letter_byte = {c: b for b, c in enumerate(byte_letters())}
        self.token_bytes = [b""] * size
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(letter_byte[c] for c in token)
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        # For each token: the order of the merge that makes it (-1: a single byte) and that merge's two sides.
        self.order = np.full(size, -1, dtype=np.int64)
        self.left, self.right = np.arange(size), np.arange(size)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        a, b = (np.array([vocab[p[k]] for p in pairs], dtype=np.int64) for k in (0, 1))
        made = np.array([vocab["".join(p)] for p in pairs], dtype=np.int64)
        self.order[made], self.left[made], self.right[made] = np.arange(len(pairs)), a, b
        self.size, self.made = size, made
        keys = a * size + b
        by_key = np.argsort(keys)
        self.pair_keys, self.pair_order = keys[by_key], by_key
        self.merge_of = {(x, y): (k, z) for k, (x, y, z) in enumerate(zip(a.tolist(), b.tolist(), made.tolist()))}
        self.byte_ids = [vocab[c] for c in byte_letters()]
        self.byte_tokens = np.array(self.byte_ids, dtype=np.int64)
        # A token may be proposed only if merging its own bytes gives that token.
        sound = self.stays_apart(a, b, 2 * np.arange(len(pairs)))
        keeps = np.ones(size, dtype=bool)
        for t, x, y, ok in zip(made.tolist(), a.tolist(), b.tolist(), sound.tolist()):
            keeps[t] = ok and keeps[x] and keeps[y]
        self.proposals = {self.token_bytes[i]: i for i in vocab.values() if keeps[i]}
        # The longest token that starts with the same two bytes bounds the search.
        self.longest: dict[bytes, int] = {}
        for token in self.proposals:
            self.longest[token[:2]] = max(len(token), self.longest.get(token[:2], 1))
        self.pattern = regex.compile(PIECE)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def stays_apart(self, left: np.ndarray, right: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether merging never joins each pair of tokens across the border between them.

        The merges next to the border are undone from the latest to the first.
        Each state so met lasted until the merge just undone, so a merge across
        the border with a lower order would have come before it.  Of equal merges
        the one further left comes first; doubling the orders leaves room for that.
        `until` bounds the first state.
        """
        left, right = left.copy(), right.copy()
        apart = np.ones(len(left), dtype=bool)
        until = np.full(len(left), np.iinfo(np.int64).max) if until is None else until.copy()
        live = np.arange(len(left))
        while len(live):
            a, b = left[live], right[live]
            key = a * self.size + b
            at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            joins = (self.pair_keys[at] == key) & (2 * self.pair_order[at] < until[live])
            apart[live[joins]] = False
            done = joins | ((self.order[a] < 0) & (self.order[b] < 0))
            live, a, b = live[~done], a[~done], b[~done]
            undo_left = self.order[a] > self.order[b]
            until[live] = np.where(undo_left, 2 * self.order[a], 2 * self.order[b] + 1)
            left[live] = np.where(undo_left, self.right[a], a)
            right[live] = np.where(undo_left, b, self.left[b])
        return apart

    def propose(self, word: bytes) -> list[int]:
        """The longest known token at each place, from left to right."""
        out, at, end, known, longest = [], 0, len(word), self.proposals, self.longest
        while at < end:
            stop = at + longest.get(word[at:at + 2], 1)
            if stop > end:
                stop = end
            while (token := known.get(word[at:stop])) is None:
                stop -= 1
            out.append(token)
            at = stop
        return out

    def merge(self, word: bytes) -> list[int]:
        """Exact merging of a long word: always the earliest merge of the table, the leftmost place first."""
        ids = [self.byte_ids[b] for b in word]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(m[0], i, ids[i], ids[i + 1]) for i in range(len(ids) - 1) if (m := self.merge_of.get((ids[i], ids[i + 1])))]
        heapq.heapify(heap)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue
            ids[i], ids[j] = self.merge_of[a, b][1], -1
            after[i] = k = after[j]
            if k < len(ids):
                before[k] = i
                if m := self.merge_of.get((ids[i], ids[k])):
                    heapq.heappush(heap, (m[0], i, ids[i], ids[k]))
            if (h := before[i]) >= 0 and (m := self.merge_of.get((ids[h], ids[i]))):
                heapq.heappush(heap, (m[0], h, ids[h], ids[i]))
        return [i for i in ids if i >= 0]

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The order of the merge that joins each pair, or NEVER."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_order[at], NEVER)

    def merge_together(self, words: list[bytes]) -> list[bytes]:
        """Exact merging of many short words side by side: each round does the next merge of every word."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ids = self.byte_tokens[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), lengths)
        ranks = np.full(len(ids), NEVER)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        ranks[inside] = self.pair_ranks(ids[inside], ids[inside + 1])
        out = [b""] * len(words)
        while len(ids):
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            size = np.diff(np.r_[first, len(ids)])
            # The order and the place in one number: the least is the leftmost of the earliest merges.
            least = np.minimum.reduceat(ranks * len(ids) + np.arange(len(ids)), first)
            ended = least >= NEVER * len(ids)
            packed = ids.astype("<u4").tobytes()
            for at, n, w in zip(first[ended].tolist(), size[ended].tolist(), owner[first[ended]].tolist()):
                out[w] = packed[4 * at:4 * (at + n)]
            at = least[~ended] % len(ids)
            ids[at] = self.made[ranks[at]]
            stays = np.repeat(~ended, size)
            stays[at + 1] = False
            place = np.cumsum(stays) - 1
            ids, owner, ranks, at = ids[stays], owner[stays], ranks[stays], place[at]
            changed = np.unique(np.r_[at, at[at > 0] - 1])
            joined = changed[(changed + 1 < len(ids))]
            joined = joined[owner[joined] == owner[joined + 1]]
            ranks[changed] = NEVER
            ranks[joined] = self.pair_ranks(ids[joined], ids[joined + 1])
        return out

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word: proposed for all, checked together, merged where the check fails."""
        proposed = [self.propose(w) for w in words]
        counts = np.fromiter(map(len, proposed), dtype=np.int64, count=len(words))
        flat = np.fromiter(itertools.chain.from_iterable(proposed), dtype=np.int64, count=int(counts.sum()))
        owner = np.repeat(np.arange(len(words)), counts)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, at = np.unique(flat[inside] * self.size + flat[inside + 1], return_inverse=True)
        apart = self.stays_apart(pairs // self.size, pairs % self.size)[at]
        packed, ends = flat.astype("<u4").tobytes(), (4 * np.cumsum(counts)).tolist()
        found = [packed[a:b] for a, b in zip([0, *ends], ends)]
        failed = np.unique(owner[inside[~apart]]).tolist()
        short = [i for i in failed if len(words[i]) <= SHORT_WORD]
        for i, ids in zip(short, self.merge_together([words[i] for i in short]), strict=True):
            found[i] = ids
        for i in failed:
            if len(words[i]) > SHORT_WORD:
                found[i] = np.array(self.merge(words[i]), "<u4").tobytes()
        return found

    def pieces(self, text: str) -> list[str]:
        """The text cut at special tokens and into the pieces that merging never leaves."""
        out: list[str] = []
        for part in self.specials.split(text) if self.specials else [text]:
            if part in self.special:
                out.append(part)
            elif part and max(part) < COMMON_CHARACTERS_END:
                out += self.pattern.findall(part)
            elif part:
                out += library_pieces(part)
        return out

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each chunk."""
        whole = "".join(chunks)
        plain = not (self.specials and self.specials.search(whole)) and max(whole, default="") < COMMON_CHARACTERS_END
        cut = list(map(self.pattern.findall if plain else self.pieces, chunks))
        words = list({*itertools.chain.from_iterable(cut)} - self.special.keys())
        packed = dict(zip(words, self.encode_words([w.encode() for w in words]), strict=True))
        packed |= {s: np.array([i], "<u4").tobytes() for s, i in self.special.items()}
        return [packed[pieces[0]] if len(pieces) == 1 else b"".join([packed[p] for p in pieces]) for pieces in cut]

    def decode(self, ids: bytes) -> str:
        """The text of little-endian unsigned 32-bit ids, special tokens included."""
        tokens = np.frombuffer(ids, "<u4").tolist()
        return b"".join(map(self.token_bytes.__getitem__, tokens)).decode("utf-8", "replace")


def library_pieces(text: str) -> list[str]:
    """Pieces by the tokenizers library's own splitter, for rare scripts whose classes depend on its Unicode version."""
    from tokenizers.pre_tokenizers import ByteLevel

    return [text[a:b] for _, (a, b) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)]


_tables: dict[str, tuple[MergeTable, ChunkCache]] = {}


def table_of(path: str) -> tuple[MergeTable, ChunkCache]:
    """The vocabulary at `path` with its chunk memory, loaded once in each Python worker."""
    if path not in _tables:
        table = MergeTable(path)
        _tables[path] = table, ChunkCache(table.encode_chunks)
    return _tables[path]


def encode_documents(docs: DataFrame, tokenizer_file: str, text: str = "text", to: str = "token_ids", decoded: str | None = None, lossless: str | None = None,
                     without: tuple[str, ...] = ()) -> DataFrame:
    """`docs` with the token ids of each whole text in column `to`: a binary of little-endian unsigned 32-bit integers.

    Null counts as the empty text, whose ids are the empty binary.  Text that
    spells a special token gets that token's id.  `tokenizer_file` is a byte-level
    BPE file of the tokenizers library that every worker can read.  With
    `decoded`, a column of that name gets the text that the ids decode to; with `lossless`, one
    tells whether that is the text itself.  New columns replace those that had their names, and columns
    named in `without` are left out.
    """
    new = {to: T.BinaryType()} | ({decoded: T.StringType()} if decoded else {}) | ({lossless: T.BooleanType()} if lossless else {})
    kept = [f for f in docs.schema.fields if f.name not in new and f.name not in without]
    schema = T.StructType([*kept, *(T.StructField(n, k) for n, k in new.items())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, cache = table_of(tokenizer_file)
        for batch in batches:
            texts = batch[text]
            for a, b in slices(pc.fill_null(pc.binary_length(texts), 0).to_pylist(), TEXT_SLICE):
                given = [t or "" for t in texts[a:b].to_pylist()]
                ids = cache.encode(given)
                columns = [batch[f.name][a:b] for f in kept] + [pa.array(ids, pa.binary())]
                if decoded:
                    columns.append(pa.array([table.decode(x) for x in ids], pa.string()))
                if lossless:
                    columns.append(pa.array([table.decode(x) == t for x, t in zip(ids, given, strict=True)], pa.bool_()))
                yield pa.record_batch(columns, names=schema.names)

    return docs.mapInArrow(encode, schema)


def decode_ids(ids: Column, tokenizer_file: str) -> Column:
    """The text of a binary column of token ids; null for null."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table, _ = table_of(tokenizer_file)
        for packed in batches:
            yield pa.array([None if x is None else table.decode(x) for x in packed.to_pylist()], pa.string())

    return decode(ids)


def round_trip_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode every document, decode the ids again and give digests of both.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned
    32-bit integers), decoded_sha256 (of the decoded text) and lossless, which
    tells whether the decoded text is the original one.  One row per input row;
    null text counts as empty.
    """
    coded = encode_documents(docs.select("doc_id", "text"), tokenizer_file, decoded="decoded")
    return coded.select(
        "doc_id",
        F.expr("cast(octet_length(token_ids) div 4 as bigint)").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"),
    )
