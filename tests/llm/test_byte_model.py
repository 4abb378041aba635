"""The byte model against a slow one that walks through every context, and its sums."""

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from walletguard.llm import byte_model

ORDER = byte_model.ORDER


def symbols(text):
    held = [256] * ORDER + list((text or "").encode().lower()) + [256]
    return [(tuple(held[k - ORDER:k]), held[k]) for k in range(ORDER, len(held))]


def slow_model(texts):
    followed = defaultdict(Counter)
    for text in texts:
        for before, symbol in symbols(text):
            for k in range(ORDER + 1):
                followed[before[ORDER - k:]][symbol] += 1
    return followed


def probability(followed, before, symbol):
    out, left_out = 1.0, set()
    for k in range(ORDER, -1, -1):
        known = followed.get(before[ORDER - k:], {})
        offered = {s: c for s, c in known.items() if s not in left_out}
        if offered:
            total = sum(offered.values())
            if symbol in offered:
                return out * (offered[symbol] - 0.5) / total
            out *= 0.5 * len(offered) / total
        left_out = set(known)
    return out / (byte_model.SYMBOLS - len(left_out))


def made_up_rows():
    pick = random.Random(4)
    words = ["an", "ban", "band", "the", "then", "Über", "naïve", "x\x1cy", "the"]
    texts = [pick.choice([" ", "\n", "  "]).join(pick.choices(words, k=pick.randint(0, 30))) for _ in range(60)]
    return list(enumerate([*texts, texts[0], None, "", " ", "日本 new script", "\x00\x01"]))


def test_equals_the_slow_model(spark):
    rows = made_up_rows()
    trained, held = [t for i, t in rows if i % 4], {i for i, _ in rows if i % 4 == 0}
    followed = slow_model(trained)
    counts = Counter(w for t in trained for w in [*(t or "").encode().lower().split(), b""])
    size = sum(counts.values())
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, score int")
    got = {r.doc_id: r for r in byte_model.score_documents(docs, F.col("doc_id") % 4 == 0).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        words = [*(text or "").encode().lower().split(), b""]
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i in held, len(words), sum(counts[w] > 0 for w in words), size)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (size + 0.5 * (len(+counts) + 1))) for w in words))
        assert r.score == pytest.approx(sum(math.log10(probability(followed, *s)) for s in symbols(text)))


def test_probabilities_add_up():
    followed = slow_model(t for _, t in made_up_rows())
    for before in [(256,) * ORDER, tuple(b"e ban"), tuple(b"zzzzz"), tuple(b"zz th")]:
        assert sum(probability(followed, before, s) for s in [*range(255), 256]) == pytest.approx(1)


def test_no_training_documents_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "ab"), (None, None)], "doc_id int, text string")
    got = {r.doc_id: r for r in byte_model.score_documents(docs, F.lit(True)).collect()}
    assert got[1].score == pytest.approx(-3 * math.log10(256)) and got[None].n_tokens == 1 and got[1].base_score == 0
    assert byte_model.score_documents(docs.limit(0), F.lit(True)).count() == 0


def test_words_are_forgotten_while_a_block_is_counted(monkeypatch):
    texts = [f"same w{i} w{i}" for i in range(50)]
    monkeypatch.setattr(byte_model, "SLICE_BYTES", 40)
    held = []
    monkeypatch.setattr(byte_model, "MOST_WORDS", 8)
    monkeypatch.setattr(byte_model, "Counter", lambda: held.append(Watched()) or held[-1])
    batch = pa.record_batch({"text": texts, "held_out": [i % 5 == 1 for i in range(50)]})
    counts = {}
    for out in byte_model.count_block((pa.scalar(3),), iter([batch])):
        counts |= dict(zip(out["key"].to_pylist(), out["n"].to_pylist(), strict=True))
    assert held[0].most < 20
    assert counts[byte_model.word_key(b"same")] == counts[byte_model.word_key(b"")] == 40
    assert (counts[byte_model.word_key(b"w1")], counts[byte_model.word_key(b"w2")]) == (0, 2)


class Watched(Counter):
    """Remembers how many words it held at most."""

    most = 0

    def clear(self):
        self.most = max(self.most, len(self))
        super().clear()


def test_texts_reach_python_in_small_batches(spark, monkeypatch):
    monkeypatch.setattr(byte_model, "SENT_BYTES", 300)
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    seen, before, staged = [], spark.conf.get(name), byte_model.staged
    monkeypatch.setattr(byte_model, "staged", lambda df, to: seen.append((to, spark.conf.get(name))) or staged(df, to))
    docs = spark.createDataFrame([(i, "x" * 100) for i in range(20)], "doc_id long, text string")
    assert byte_model.score_documents(docs, F.col("doc_id") % 5 == 0).count() == 20
    at = dict(seen)
    assert (at["asked-nodes"], at["text-scores"]) == ("3", "1000") and at["node-counts"] == before == spark.conf.get(name)
