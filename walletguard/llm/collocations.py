"""Phrases whose words belong together, counted over whole texts without counting repeated passages again.

The texts are cut into chunks wherever a pair of words hashes to zero, so a passage that
occurs in many documents is cut in the same places each time.  Every chunk also
carries the few words after it, which completes the phrases that start in it.  Equal
chunks are counted together, and phrases are then counted once in each distinct chunk, times
the chunk's frequency.  A phrase belongs to the chunk in which it starts.

A frequent phrase has only frequent parts.  So words are counted first, then pairs of
frequent words, then longer phrases made of frequent pairs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletguard.llm.chunk_cache import slices
from walletguard.llm.staging import staged

#: Words of a chunk on average.
SPACING = 64
LONGEST = 5
SLICE_BYTES, BATCH_ROWS = 4 << 20, 1 << 16
#: Words and phrases that a task remembers before it passes its counts on.
MOST_HELD, MOST_COUNTS = 1 << 20, 1 << 23
#: Bits of the filter of frequent phrases, 16 MB at every size.  A fuller filter lets more phrases be counted; the result is the same.
FILTER_BITS, BUCKET_BITS = 1 << 27, 1 << 15
#: The hash of a pair is that of its second word, mixed with that of the first shifted by so many bits.
PAIR_SHIFT = 3

# Between the words of a chunk: the end of a piece, the start of what belongs to the next chunk, the end of the chunk.  No UTF-8 text has these bytes.
PIECE_END, OVERLAP, CHUNK_END = b"\xff", b"\xfe", b"\xfd"
PLAIN = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", 10 * PIECE_END)


class Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = zlib.crc32(word)
        return value


def cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The chunks of every text: lang and chunk."""
    hashes = Hashes()
    for batch in batches:
        texts = [(t or "").encode().lower() for t in batch["text"].to_pylist()]
        for a, b in slices(list(map(len, texts)), SLICE_BYTES):
            cut = [t.translate(PLAIN).replace(PIECE_END, b" \xff ").split() for t in texts[a:b]]
            if len(hashes) > MOST_HELD:
                hashes.clear()
            langs, chunks = [], []
            for lang, words in zip(batch["lang"][a:b].to_pylist(), cut, strict=True):
                h = np.fromiter(map(hashes.__getitem__, words), np.int64, len(words))
                starts = [0, *(1 + np.flatnonzero((h[:-1] * 31 + h[1:]) % SPACING == 0)).tolist(), len(words)]
                for start, end in zip(starts, starts[1:]):
                    if start < end:
                        after = words[end:end + LONGEST - 1]
                        chunks.append(b" ".join([*words[start:end], OVERLAP, *after] if after else words[start:end]))
                        langs.append(lang)
            yield pa.record_batch({"lang": pa.array(langs, pa.string()), "chunk": pa.array(chunks, pa.binary())})


class WordNumbers(dict):
    """The number of each word of a counter: 0 for the end of a piece and for words that can't be frequent, below that for other marks."""

    def __init__(self, counter: PhraseCounter):
        super().__init__({PIECE_END: 0, CHUNK_END: -1, OVERLAP: -2})
        self.counter = counter

    def __missing__(self, word: bytes) -> int:
        c, self[word] = self.counter, 0
        value = xxhash.xxh64_intdigest(word, c.seed)
        place = value % FILTER_BITS
        if not c.tested or c.bits[place >> 3] >> (place & 7) & 1:
            self[word] = len(c.names)
            c.names.append(word)
            c.hashes.append(value)
        return self[word]


class PhraseCounter:
    """Counts phrases of one language in chunks, through numbers for its words and phrases.

    Only words, and pairs of words, that the filter `bits` lets through are parts of longer phrases; `tested` tells up to
    how many words it knows.
    """

    def __init__(self, lang: str, shortest: int, longest: int, tested: int, bits: np.ndarray | None):
        self.lang, self.shortest, self.longest, self.tested, self.bits = lang, shortest, longest, tested, bits
        self.seed = xxhash.xxh64_intdigest(lang, 42)
        self.clear()

    def clear(self) -> None:
        self.names, self.hashes = [b""], [0]
        self.words = WordNumbers(self)
        self.phrases: dict[int, int] = {}
        self.found: list[tuple[np.ndarray, np.ndarray]] = []
        self.held = 0

    def may_be_frequent(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes & np.uint64(FILTER_BITS - 1)
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    def phrase_numbers(self, codes: np.ndarray) -> np.ndarray:
        for c in codes.tolist():
            if c not in self.phrases:
                self.phrases[c] = len(self.names)
                self.names.append(self.name(c))
                self.hashes.append(0)
        return np.fromiter(map(self.phrases.__getitem__, codes.tolist()), np.int64, len(codes))

    def name(self, code: int) -> bytes:
        """The phrase of a code: the number of its first words, and that of its last."""
        return self.names[code >> 32] + b" " + self.names[code & 0xFFFFFFFF] if code >> 32 else self.names[code]

    def add(self, chunks: list[bytes], times: np.ndarray) -> None:
        words = b" \xfd ".join([*chunks, b""]).split()
        last = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
        place = np.arange(len(last))
        ends, overlaps = last == self.words[CHUNK_END], last == self.words[OVERLAP]
        own = np.maximum.accumulate(np.where(overlaps, place, -2)) <= np.maximum.accumulate(np.where(ends, place, -1))
        weight = np.where(own, times[np.minimum(np.cumsum(ends), len(times) - 1)], 0)[~overlaps]
        last = last[~overlaps]
        if self.shortest == 1:
            self.keep(last, weight)
        part = last
        for n in range(2, self.longest + 1):
            at = np.flatnonzero((part[:-1] > 0) & (part[1:] > 0))
            if n == 2 and self.tested >= 2:
                hashes = np.array(self.hashes, np.uint64)
                at = at[self.may_be_frequent(hashes[last[at]] >> np.uint64(PAIR_SHIFT) ^ hashes[last[at + 1]])]
            codes, which = np.unique(part[at] << 32 | last[at + n - 1], return_inverse=True)
            if n >= self.shortest:
                self.keep(codes, np.bincount(which, weight[at], len(codes)).astype(np.int64))
            if n < self.longest:
                part = np.zeros(max(0, len(part) - 1), np.int64)
                part[at] = self.phrase_numbers(codes)[which]

    def keep(self, codes: np.ndarray, counts: np.ndarray) -> None:
        fits = (codes > 0) & (counts > 0)
        self.found.append((codes[fits], counts[fits]))
        self.held += int(fits.sum())
        if self.held > MOST_COUNTS // 2:
            self.found = [self.sums()]
            self.held = len(self.found[0][0])

    def sums(self) -> tuple[np.ndarray, np.ndarray]:
        codes, which = np.unique(np.concatenate([c for c, _ in self.found]), return_inverse=True)
        return codes, np.bincount(which, np.concatenate([n for _, n in self.found]), len(codes)).astype(np.int64)

    def full(self) -> bool:
        return len(self.names) > MOST_HELD or len(self.words) > 2 * MOST_HELD or self.held > MOST_COUNTS // 4

    def result(self) -> Iterator[pa.RecordBatch]:
        """The counts so far; the counter starts anew."""
        codes, counts = self.sums() if self.found else (np.zeros(0, np.int64),) * 2
        for a in range(0, len(codes), BATCH_ROWS):
            names = pa.array(map(self.name, codes[a:a + BATCH_ROWS].tolist()), pa.binary()).cast(pa.string())
            yield pa.record_batch({"lang": pa.array([self.lang] * len(names), pa.string()), "phrase": names, "f": counts[a:a + BATCH_ROWS]})
        self.clear()


def count_phrases(chunks: DataFrame, shortest: int, longest: int, frequent: DataFrame | None = None, tested: int = 0) -> DataFrame:
    """How often each phrase of `shortest` to `longest` words occurs: lang, phrase and f.

    With `frequent`, which holds the frequent phrases of up to `tested` words (1 or 2), only phrases made of these are counted.
    """
    shared = chunks.sparkSession.sparkContext.broadcast(phrase_filter(frequent)) if frequent else None  # FILTER_BITS / 8 bytes

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[str, PhraseCounter] = {}
        for batch in batches:
            langs, times = np.array(batch["lang"].to_pylist(), object), batch["times"].to_numpy()
            for lang in set(langs):
                if lang not in counters:
                    counters[lang] = PhraseCounter(lang, shortest, longest, tested, shared and shared.value)
                at = np.flatnonzero(langs == lang)
                counters[lang].add(batch["chunk"].take(pa.array(at)).to_pylist(), times[at])
                if counters[lang].full():
                    yield from counters[lang].result()
        for counter in counters.values():
            yield from counter.result()

    return chunks.mapInArrow(count, "lang string, phrase string, f bigint").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def phrase_filter(frequent: DataFrame) -> np.ndarray:
    """One bit for each hash of a frequent word or pair of words, least significant bits first."""
    hashed = F.transform(F.split("phrase", " "), lambda w: F.xxhash64("lang", w))
    both = F.shiftrightunsigned(hashed[0], PAIR_SHIFT).bitwiseXOR(F.try_element_at(hashed, F.lit(2)))
    place = F.pmod(F.coalesce(both, hashed[0]), F.lit(FILTER_BITS)) + 1
    parts = frequent.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros((FILTER_BITS // BUCKET_BITS, BUCKET_BITS // 8), np.uint8)
    for row in parts.toLocalIterator():
        bits[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def find_collocations(docs: DataFrame, least: int = 100, most: int = 2000) -> DataFrame:
    """The phrases of two to five words that occur most often for how often their parts do, for each language.

    `docs` has text and lang; null text is empty, null lang is `und`.  A-Z count as a-z, words stand between blanks, and
    phrases don't reach across line ends or any of .,;:!?  Only phrases that occur `least` times count.  A phrase is cut in two
    where floor(1000 * a * n / (l * r)) is lowest, the first such place of equal ones: a, l and r are the occurrences of the phrase and of its
    two parts, n those of all words of the language.  A phrase is left out if a longer one holds it as often as it occurs at all.

    Returns lang, rank, phrase, a, l, r, n and score: the first `most` of each language by score, then by a, then by phrase.
    """
    named = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    chunks = staged(named.mapInArrow(cut_texts, "lang string, chunk binary").groupBy("lang", "chunk").agg(F.count("*").alias("times")), "chunks")
    words = staged(count_phrases(chunks, 1, 1), "words")
    enough = F.col("f") >= least
    frequent = words.where(enough)
    pairs = staged(count_phrases(chunks, 2, 2, frequent, 1).where(enough), "pairs")
    longer = count_phrases(chunks, 3, LONGEST, frequent.unionByName(pairs), 2).where(enough)
    phrases = staged(frequent.unionByName(pairs).unionByName(longer).withColumn("words", F.split("phrase", " ")), "phrases")

    size = F.size("words")
    joined = lambda first, count: F.array_join(F.slice("words", first, count), " ")
    inside = phrases.where(size > 2).select("lang", F.explode(F.array(joined(F.lit(1), size - 1), joined(F.lit(2), size - 1))).alias("phrase"), F.col("f").alias("around"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    cuts = phrases.where(size > 1).join(inside, ["lang", "phrase"], "left").where("around is null or around < f").select(
        "lang", "phrase", F.col("f").alias("a"), "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumn("first", joined(F.lit(1), F.col("k"))).withColumn("rest", joined(F.col("k") + 1, size - F.col("k")))
    part = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    total = words.groupBy("lang").agg(F.sum("f").alias("n"))
    wide = {c: f"cast({c} as decimal(20, 0))" for c in "alrn"}
    scored = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(F.broadcast(total), "lang").withColumn(
        "score", F.expr(f"(1000 * {wide['a']} * {wide['n']}) div ({wide['l']} * {wide['r']})"))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), F.asc("phrase"))
    return lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
