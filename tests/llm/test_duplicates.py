"""Exact, fingerprint and embedding duplicates against brute force over small tables."""

import hashlib
import random

import numpy as np

from walletguard.llm import exact_dedup, lattice_dedup, simhash

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def smallest_reachable(ids, linked):
    """The smallest id reachable from each position over links between positions."""
    root = list(range(len(ids)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in linked:
        root[find(a)] = find(b)
    least = {}
    for k, i in enumerate(ids):
        least[find(k)] = min(least.get(find(k), i), i)
    return [least[find(k)] for k in range(len(ids))]


def made_up_documents(n=300):
    pick = random.Random(3)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(pick.choices(words, k=pick.randint(0, 60))) for _ in range(n)]
    texts += [t.upper() for t in texts[:40]] + [t + " end" for t in texts[40:120]] + ["same text of many"] * 50 + [None, "", " \t", "É", "é"]
    return list(enumerate(texts))


def test_exact_groups(spark):
    rows = made_up_documents()
    groups = {}
    for i, t in rows:
        groups.setdefault((t or "").translate(LOWER), []).append(i)
    want = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r[0]: tuple(r[1:]) for r in exact_dedup.duplicate_groups(docs).collect()} == want
    assert sorted(r.doc_id for r in exact_dedup.keep_last_copy(docs).collect()) == sorted(i for i, w in want.items() if w[2])


def test_exact_copies_with_repeated_rows_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a", 5), (1, "a", 5), (None, "b", 6), (None, "b", 6), (2, "c", None)], "doc_id long, text string, keep_id int")
    kept = exact_dedup.keep_last_copy(docs)
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == ["a", "b", "c"]


def test_exact_copies_need_one_python_worker_a_task(spark, capsys):
    docs = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "doc_id long, text string")
    exact_dedup.keep_last_copy(docs).explain()
    # The rows that are unique for certain, and those that may be repeated.
    assert capsys.readouterr().out.count("ArrowEvalPython") == 2


def test_fingerprint_groups(spark):
    rows = made_up_documents()
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    prints = np.array([got[i].fingerprint for i, _ in rows], "<i8").view("<u8")
    close = [(a, b) for a in range(len(rows)) for b in np.flatnonzero(np.bitwise_count(prints ^ prints[a]) <= 2)]
    assert [got[i].component_id for i, _ in rows] == smallest_reachable([i for i, _ in rows], close)


def test_vantage_tree_keeps_every_close_pair():
    draw = np.random.default_rng(0)
    base = draw.integers(0, 2 ** 63, 2000, dtype=np.uint64)
    near = [base[:900] ^ (np.uint64(1) << draw.integers(0, 64, 900, dtype=np.uint64)) for _ in range(3)]
    points = np.unique(np.concatenate([base, *near]))
    tree = simhash.VantageTree(points, 8, 2)
    assert tree.leaves > 1
    at, shard = tree.deal(points)
    place = {int(p): k for k, p in enumerate(points)}
    found = [(place[int(a)], place[int(b)]) for s in range(tree.leaves) for link in simhash.local_links(points[at[shard == s]], 2) for a, b in zip(*link)]
    close = [(a, b) for a in range(len(points)) for b in np.flatnonzero(np.bitwise_count(points ^ points[a]) <= 2)]
    ids = list(range(len(points)))
    assert smallest_reachable(ids, found) == smallest_reachable(ids, close)


def test_embedding_links(spark):
    draw = np.random.default_rng(5)
    base = draw.normal(size=(120, 16))
    vectors = [*base, *(base[:60] + 0.05 * draw.normal(size=(60, 16))), *[base[0]] * 30]
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    odd = [(1000, None, 0), (1001, [0.0] * 16, 0), (1002, [float("nan")] * 16, 0), (1003, [None] * 16, 0), (1004, rows[0][1], None), (1005, [], 1), (1006, [1.0, 2.0], 1)]
    got = {r.vec_id: r for r in lattice_dedup.similar_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    close = [(a, b) for a in range(len(rows)) for b in range(len(rows)) if a != b and a % 2 == b % 2 and unit[a] @ unit[b] >= 0.93]
    links = np.bincount([a for a, _ in close], minlength=len(rows))
    assert [got[i].n_links for i in range(len(rows))] == links.tolist()
    assert [got[i].component_id for i in range(len(rows))] == smallest_reachable(list(range(len(rows))), close)
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i, _, _ in odd)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_dedup.duplicate_groups(docs).count() == 0
    assert simhash.keep_one_of_each_group(docs).count() == 0
    assert lattice_dedup.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
