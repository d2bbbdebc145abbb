"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages of 32 words.  Each passage is encoded from its
mix of characters and its repetition; gated attention weighs the passages, and
the weighted sum is classified.  Only documents have labels, so the weights learn
which passages give a document away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsight.llm.hashing import WordHasher, text_blocks

PASSAGE = 32
#: The classifier is fitted on at most this many labelled documents, chosen by a hash of their id.
MAX_LABELLED = 8_000
HIDDEN, GATES = 24, 12

_PUNCTUATION = [c for c in range(33, 127) if not chr(c).isalnum()]
_CLASS = np.full(256, 5, dtype=np.int64)  # 5: beyond ASCII
_CLASS[:128] = 0  # white space and control characters
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[10] = 1, 2, 3, 4
_CLASS[_PUNCTUATION] = np.arange(6, 6 + len(_PUNCTUATION))
CLASSES = 6 + len(_PUNCTUATION)
FEATURES = CLASSES + 4


def passage_features(hasher: WordHasher, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages (passages x FEATURES), and how many belong to each text: one at least, even if it is empty."""
    texts = [t or b"" for t in texts]
    words = hasher(texts)
    n = words.counts()
    passages = np.maximum(-(-n // PASSAGE), 1)
    last = np.cumsum(passages)
    within = np.arange(last[-1]) - np.repeat(last - passages, passages)
    head = np.repeat(words.first[:-1], passages) + within * PASSAGE  # each passage's first word
    size = np.clip(np.repeat(n, passages) - within * PASSAGE, 0, PASSAGE)
    raw = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    text_begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    begins = np.where(within > 0, np.append(words.begins, len(raw))[head], np.repeat(text_begins[:-1], passages))
    lengths = np.diff(np.append(begins, len(raw)))
    cell = np.repeat(np.arange(len(begins)) * CLASSES, lengths) + _CLASS[raw]
    shares = np.bincount(cell, minlength=len(begins) * CLASSES).reshape(-1, CLASSES) / lengths[:, None]
    slots = np.arange(PASSAGE)
    held = slots < size[:, None]
    own = np.where(held, np.append(words.hashes, np.zeros(PASSAGE, np.uint64))[
        np.minimum(head[:, None] + slots, len(words.hashes))], slots.astype(np.uint64))
    distinct = (np.diff(np.sort(own, axis=1), axis=1) != 0).sum(axis=1) + 1 - (PASSAGE - size)
    some = np.maximum(size, 1)
    more = np.stack([distinct / some, np.log1p(lengths / some), size / PASSAGE, size == 0], axis=1)
    return np.hstack([np.sqrt(shares), more]).astype(np.float32), passages


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionClassifier:
    """Passage encoder, gated attention and a logistic output, trained by Adam on whole bags."""

    def __init__(self, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES, HIDDEN), "shift": (HIDDEN,), "value": (HIDDEN, GATES), "gate": (HIDDEN, GATES),
                  "attend": (GATES,), "out": (HIDDEN,), "bias": (1,)}
        self.w = {k: rng.normal(0, 1 / np.sqrt(s[0]), s) if k not in ("shift", "bias") else np.zeros(s)
                  for k, s in shapes.items()}
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)

    def forward(self, x: np.ndarray, bags: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of bags of consecutive rows of ``x``; ``bags`` has their sizes."""
        w, first, owner = self.w, np.cumsum(bags) - bags, np.repeat(np.arange(len(bags)), bags)
        x = (x - self.mean) / self.scale
        h = np.tanh(x @ w["encode"] + w["shift"])
        value, gate = np.tanh(h @ w["value"]), _sigmoid(h @ w["gate"])
        raw = (value * gate) @ w["attend"]
        weight = np.exp(raw - np.maximum.reduceat(raw, first)[owner])
        weight /= np.add.reduceat(weight, first)[owner]
        z = np.add.reduceat(weight[:, None] * h, first)
        return {"x": x, "h": h, "value": value, "gate": gate, "weight": weight, "z": z, "owner": owner, "first": first,
                "p": _sigmoid(z @ w["out"] + w["bias"])}

    def gradient(self, x: np.ndarray, bags: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss."""
        w, f = self.w, self.forward(x, bags)
        error = (f["p"] - y) / len(y)
        dz = error[:, None] * w["out"]
        pull = (dz[f["owner"]] * f["h"]).sum(axis=1)
        draw = f["weight"] * (pull - np.add.reduceat(f["weight"] * pull, f["first"])[f["owner"]])
        dboth = draw[:, None] * w["attend"]
        dvalue = dboth * f["gate"] * (1 - f["value"] ** 2)
        dgate = dboth * f["value"] * f["gate"] * (1 - f["gate"])
        dh = f["weight"][:, None] * dz[f["owner"]] + dvalue @ w["value"].T + dgate @ w["gate"].T
        dh *= 1 - f["h"] ** 2
        return {"encode": f["x"].T @ dh, "shift": dh.sum(axis=0), "value": f["h"].T @ dvalue, "gate": f["h"].T @ dgate,
                "attend": (f["value"] * f["gate"]).T @ draw, "out": f["z"].T @ error, "bias": error.sum(keepdims=True)}

    def fit(self, x: np.ndarray, bags: np.ndarray, y: np.ndarray, epochs: int = 30, batch: int = 64, rate: float = 0.01) -> None:
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        first, rng, turn = np.cumsum(bags) - bags, np.random.default_rng(1), 0
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.w.items()}
        for epoch in range(epochs):
            order = rng.permutation(len(y))
            for at in range(0, len(y), batch):
                own = order[at : at + batch]
                rows = np.concatenate([np.arange(first[i], first[i] + bags[i]) for i in own])
                turn += 1
                for k, g in self.gradient(x[rows], bags[own], y[own]).items():
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    step = rate * 0.9**epoch * (m / (1 - 0.9**turn)) / (np.sqrt(v / (1 - 0.999**turn)) + 1e-8)
                    self.w[k] -= step + 1e-5 * self.w[k]


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> AttentionClassifier:
    """Fit on whole texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, label 0 or 1) covers, ``max_labelled`` at most.

    Null labels are ignored; a document labelled several times gets its mean label.
    Without any labelled document every text scores 0.5.
    """
    chosen = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(
        F.avg("label").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for i, text in enumerate(batch.column("text").to_pylist()):
                x, _ = passage_features(hasher, [text])
                yield pa.RecordBatch.from_arrays([batch.column("label")[i : i + 1], pa.array([x.tobytes()])], names=["label", "x"])

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id").select(
        "label", "text").mapInArrow(run, "label double, x binary").collect()
    model = AttentionClassifier()
    if not rows:
        model.w["out"][:] = 0
        return model
    bags = np.array([len(r["x"]) // (4 * FEATURES) for r in rows])
    x = np.frombuffer(b"".join(r["x"] for r in rows), dtype=np.float32).reshape(-1, FEATURES)
    model.fit(x, bags, np.array([r["label"] for r in rows]))
    return model


def quality_score(model: AttentionClassifier, text: str = "text") -> Column:
    """The probability that a document is good, from its whole text; a null text counts as empty."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher()
        for batch in batches:
            found = [model.forward(*passage_features(hasher, texts))["p"] for _, texts in text_blocks(batch)]
            yield pa.array(np.concatenate(found) if found else np.empty(0))

    return score(F.col(text).cast("binary"))
