"""Score documents for quality by the passages that tell most.

A label belongs to a whole document, but often only parts of it show why.  So a
document is taken as a bag of passages: each is described by how its characters
follow each other and how its words repeat, a small gated attention network
weighs the passages, and a logistic model scores the weighted mean.  All of it is
learned together from document labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletguard.llm.chunk_cache import slices

PASSAGE_BYTES = 512
TEXT_SLICE = 400_000
#: The model is fitted on at most so many labelled documents, none longer than so many characters.
TRAINING_DOCUMENTS, TRAINING_TEXT = 2_000, 50_000
FOLDS, CUTOFF = 5, 0.3
HIDDEN, STEPS, RATE, DECAY, SEED = 16, 200, 0.02, 1e-3, 7

#: Kinds of bytes that passages are described by; bytes in none of them are the last kind.
KINDS = [b" ", b"\t\n\r\x0b\x0c", b"0123456789", b"aeiou", b"bcdfghjklmnpqrstvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b".", b",;:", b"!?", b"'\"-()",
         b"#$%&*+=@^~", b"|\\/<>[]{}_`", bytes(range(128, 256))]
KIND_OF = np.full(256, len(KINDS), np.uint8)
for _k, _kind in enumerate(KINDS):
    KIND_OF[list(_kind)] = _k
N_KINDS = len(KINDS) + 1
N_FEATURES = N_KINDS * N_KINDS + 3
#: Weights of a byte by its place in a word, for telling words apart; white space has the value zero.
PLACE = np.random.default_rng(SEED).integers(1, 1 << 62, 64, dtype=np.uint64) | np.uint64(1)
VALUE = np.where(KIND_OF <= 1, 0, np.arange(256) + 1).astype(np.uint64)


def describe_passages(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each passage, and the number of passages of each text (at least one)."""
    coded = [t.encode() for t in texts]
    lengths = np.fromiter(map(len, coded), np.int64, len(coded)) + 1
    data = np.frombuffer(b"\n".join([*coded, b""]), np.uint8)
    counts = -(-lengths // PASSAGE_BYTES)
    sizes = np.full(int(counts.sum()), PASSAGE_BYTES)
    sizes[np.cumsum(counts) - 1] = lengths - (counts - 1) * PASSAGE_BYTES
    passage = np.repeat(np.arange(len(sizes)), sizes)

    kind = KIND_OF[data].astype(np.int64)
    follows = np.bincount(passage[:-1] * N_KINDS ** 2 + kind[:-1] * N_KINDS + kind[1:], minlength=len(sizes) * N_KINDS ** 2)
    features = np.zeros((len(sizes), N_FEATURES), np.float32)
    features[:, :-3] = follows.reshape(len(sizes), -1) / sizes[:, None]

    solid = kind > 1
    starts = np.flatnonzero(solid & ~np.r_[False, solid[:-1]])
    if len(starts):
        place = np.arange(len(data)) - np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(data)]))
        word = np.add.reduceat(VALUE[data] * PLACE[place & 63], starts)
        of = passage[starts]
        words = np.maximum(1, np.bincount(of, minlength=len(sizes)))
        again = np.r_[False, (word[1:] == word[:-1]) & (of[1:] == of[:-1])]
        _, first = np.unique(word ^ (of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
        features[:, -3] = np.bincount(of[again], minlength=len(sizes)) / words
        features[:, -2] = np.bincount(of[first], minlength=len(sizes)) / words
        features[:, -1] = words / sizes
    return features, counts


@dataclass
class PassageModel:
    """Gated attention over passages and a logistic model of their weighted mean."""

    centre: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    def scaled(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.centre) / self.spread, -4, 4)

    def score(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The chance of each document to be labelled 1."""
        return forward(self.weights, self.scaled(features), counts)["score"]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def forward(w: dict[str, np.ndarray], x: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    first, of = np.r_[0, np.cumsum(counts)[:-1]], np.repeat(np.arange(len(counts)), counts)
    signal, gate = np.tanh(x @ w["signal"]), sigmoid(x @ w["gate"])
    pull = (signal * gate) @ w["pull"]
    pull = np.exp(pull - np.maximum.reduceat(pull, first)[of])
    share = pull / np.add.reduceat(pull, first)[of]
    mean = np.add.reduceat(x * share[:, None], first, axis=0)
    return {"of": of, "signal": signal, "gate": gate, "share": share, "mean": mean, "score": sigmoid(mean @ w["out"] + w["bias"])}


def gradients(w: dict[str, np.ndarray], x: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean log loss."""
    f = forward(w, x, counts)
    off = (f["score"] - labels) / len(labels)
    first = np.r_[0, np.cumsum(counts)[:-1]]
    to_share = (x @ w["out"]) * off[f["of"]]
    to_pull = f["share"] * (to_share - np.add.reduceat(f["share"] * to_share, first)[f["of"]])
    inner = to_pull[:, None] * w["pull"]
    return {"out": f["mean"].T @ off, "bias": off.sum(keepdims=True), "pull": (f["signal"] * f["gate"]).T @ to_pull,
            "signal": x.T @ (inner * f["gate"] * (1 - f["signal"] ** 2)), "gate": x.T @ (inner * f["signal"] * f["gate"] * (1 - f["gate"]))}


def fit_passages(features: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> PassageModel:
    """Learn attention and score together by Adam over all documents at once; the same data give the same model."""
    model = PassageModel(features.mean(axis=0), features.std(axis=0) + 1e-3, {})
    x, rng = model.scaled(features), np.random.default_rng(SEED)
    w = {"signal": rng.normal(0, 0.1, (x.shape[1], HIDDEN)), "gate": rng.normal(0, 0.1, (x.shape[1], HIDDEN)),
         "pull": rng.normal(0, 0.1, HIDDEN), "out": np.zeros(x.shape[1]), "bias": np.zeros(1)}
    w = {k: v.astype(np.float32) for k, v in w.items()}
    slow, fast = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, STEPS + 1):
        for k, g in gradients(w, x, counts, labels).items():
            g = g + DECAY * w[k] * (k != "bias")
            slow[k] = 0.9 * slow[k] + 0.1 * g
            fast[k] = 0.99 * fast[k] + 0.01 * g * g
            w[k] = (w[k] - RATE * (slow[k] / (1 - 0.9 ** step)) / (np.sqrt(fast[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    model.weights = w
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a fifth of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def train_quality(docs: DataFrame, labels: DataFrame) -> PassageModel | None:
    """Fit the model on documents (doc_id, text) with a `quality` of 0 or 1 that are not held out.

    The bounded sample holds the ids that hash lowest.  None if no labelled document is left.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(TRAINING_DOCUMENTS))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch["text"].to_pylist()):
                features, _ = describe_passages([text or ""])
                yield pa.record_batch({"doc_id": batch["doc_id"][i:i + 1], "quality": batch["quality"][i:i + 1], "features": pa.array([features.tobytes()], pa.binary())})

    short = docs.select(F.col("doc_id").cast("bigint"), "text").where(F.coalesce(F.length("text"), F.lit(0)) <= TRAINING_TEXT)
    rows = (short.join(F.broadcast(chosen), "doc_id").select("doc_id", F.col("quality").cast("double").alias("quality"), "text")
            .mapInArrow(describe, "doc_id bigint, quality double, features binary").collect())
    if not rows:
        return None
    rows.sort(key=lambda r: (r.doc_id, r.quality, bytes(r.features)))
    bags = [np.frombuffer(r.features, np.float32).reshape(-1, N_FEATURES) for r in rows]
    return fit_passages(np.concatenate(bags), np.array([len(b) for b in bags]), np.array([r.quality for r in rows], np.float32))


def quality_score(text: Column, model: PassageModel | None) -> Column:
    """The score of a text column from 0 to 1; null counts as empty.  Without a model every text scores 0.5."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            whole, found = [t or "" for t in texts.to_pylist()], [np.empty(0)]
            for a, b in slices([len(t) for t in whole], TEXT_SLICE):
                found.append(model.score(*describe_passages(whole[a:b])))
            yield pa.array(np.concatenate(found).astype(np.float64))

    return F.lit(0.5) if model is None else score(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole document: doc_id, held_out, score and predicted (1 from a score of 0.3 on, else 0)."""
    model = train_quality(docs, labels)
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= CUTOFF).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`docs` without the documents that the model rejects."""
    return docs.where(quality_score(F.col("text"), train_quality(docs, labels)) >= CUTOFF)
