"""Collocations against counting every phrase of every text."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from walletguard.llm import collocations

LOWER = {c: c + 32 for c in range(65, 91)}


def by_counting_all(rows, least, most):
    counts = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        often = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        gone = {p[i:k] for p, c in often.items() for i in range(len(p)) for k in range(i + 2, len(p) + 1) if k - i < len(p) and f[p[i:k]] <= c}
        found = []
        for p, a in often.items():
            if p not in gone:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, first, rest, n, -s) for rank, (s, a, p, first, rest) in enumerate(sorted(found)[:most], 1)]
    return sorted(out)


def made_up_rows():
    pick = random.Random(8)
    words = ["a", "B", "new", "york", "city", "é", "É", "of", "x\x1cy", "the", "日本", "\U0001F600", "｡"]
    passage = " ".join(pick.choices(words, k=300))
    rows = [("".join(w + pick.choice([" ", " ", " ", "\t ", ". ", "\n", "\r"]) for w in pick.choices(words, k=pick.randint(0, 90))), pick.choice(["en", "de", None])) for _ in range(200)]
    return rows + [(passage, "en")] * 30 + [("start " + passage.upper(), "en")] * 5 + [("a " * 4000, "aa"), (None, "en"), ("", None), (" . ", "zz"), ("und so", "und")]


def test_equals_counting_all(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(5)
    assert sorted(map(tuple, collocations.find_collocations(docs, 3).collect())) == by_counting_all(rows, 3, 2000)
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    assert sorted(map(tuple, collocations.find_collocations(docs, 20, 15).collect())) == by_counting_all(rows, 20, 15)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)


def test_counters_that_pass_counts_on_early(spark, monkeypatch):
    rows = made_up_rows()
    texts = [(t or "").encode().lower() for t, lang in rows if lang == "en"]
    counter = collocations.PhraseCounter("en", 2, 5, 0, None)
    monkeypatch.setattr(collocations, "MOST_COUNTS", 64)
    got = Counter()
    for t in texts:
        counter.add([t.translate(collocations.PLAIN).replace(collocations.PIECE_END, b" \xff ")], np.array([2]))
        if counter.full():
            for batch in counter.result():
                got.update(dict(zip(batch["phrase"].to_pylist(), batch["f"].to_pylist())))
    for batch in counter.result():
        got.update(dict(zip(batch["phrase"].to_pylist(), batch["f"].to_pylist())))
    want = Counter()
    for t in texts:
        for piece in re.split(rb"[.,;:!?\x0A-\x0D]", t):
            words = re.findall(rb"[^\x20\x09]+", piece)
            for n in range(2, 6):
                want.update(b" ".join(words[i:i + n]).decode() for i in range(len(words) - n + 1))
    assert got == Counter({p: 2 * c for p, c in want.items()})


def test_empty_table(spark):
    assert collocations.find_collocations(spark.createDataFrame([], "text string, lang string, f int")).count() == 0
