"""Language identification from averaged embeddings of hashed subwords.

Every three bytes of a text are hashed to an embedding; their mean goes through
a linear softmax.  Both are learnt by stochastic gradient descent.  A held-back
part of the sample sets the temperature of the probabilities and the score below
which a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsight.llm.hashing import blocks

#: The model is fitted on at most this many documents, chosen by a hash of their id, evenly over the languages.
MAX_LABELLED = 4_000
BUCKETS, DIMENSIONS = 1 << 14, 16
#: Share of right predictions that the rejection score may cost.
REJECTED = 0.01
UNDETERMINED = "und"
#: Lower-case text with everything in ASCII but letters as spaces.
_LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def subwords(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all runs of three bytes of the texts, and where each text's begin (one more entry than texts)."""
    parts = [(t or "").lower().encode("utf-8", "replace").translate(_LETTERS) + b"   " for t in texts]
    raw = np.frombuffer(b"".join(parts) + b"  ", dtype=np.uint8).astype(np.uint32)
    runs = raw[:-2] * np.uint32(65_599) + raw[1:-1] * np.uint32(257) + raw[2:]
    runs = (runs * np.uint32(2_654_435_761)) >> np.uint32(18)
    return runs, np.cumsum([0, *map(len, parts)])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    """``weights``: what each subword adds to each language's logit (embedding times output layer)."""

    languages: list[str]
    weights: np.ndarray
    temperature: float = 1.0
    reject_below: float = 0.0

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        runs, first = subwords(texts)
        sums = np.add.reduceat(self.weights[runs], first[:-1], axis=0)
        return _softmax(sums / np.diff(first)[:, None] / self.temperature)


def _train(rows: list[tuple[np.ndarray, np.ndarray]], y: np.ndarray, classes: int, epochs: int = 8) -> np.ndarray:
    rng = np.random.default_rng(5)
    embed, out = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)), np.zeros((DIMENSIONS, classes))
    for epoch in range(epochs):
        rate = 0.5 * (1 - epoch / epochs)
        for i in rng.permutation(len(rows)):
            at, share = rows[i]
            mean = share @ embed[at]
            error = _softmax(mean @ out)
            error[y[i]] -= 1
            pull = out @ error
            out -= rate * np.outer(mean, error)
            embed[at] -= rate * 20 * share[:, None] * pull
    return embed @ out


def even_shares(sizes: dict[str, int], total: int) -> dict[str, float]:
    """The share to draw of each language, so that about ``total`` rows are drawn, as evenly over the languages as their sizes allow."""
    shares, left = {}, total
    for i, (lang, n) in enumerate(sorted(sizes.items(), key=lambda x: x[1])):
        drawn = min(n, left / (len(sizes) - i))
        shares[lang] = drawn / n
        left -= drawn
    return shares


def fit_language(docs: DataFrame, max_labelled: int = MAX_LABELLED) -> LanguageModel:
    """Fit on whole texts of ``docs`` (doc_id, text, lang), ``max_labelled`` at most; null languages are left out.

    The texts are drawn evenly over the languages, so that a rare one is learnt too.
    Without any language every text is "und".
    """
    known = docs.where("lang is not null and doc_id is not null").select("doc_id", "lang")
    shares = even_shares({r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}, max_labelled)
    if not shares:
        return LanguageModel([UNDETERMINED], np.zeros((BUCKETS, 1), dtype=np.float32))
    drawn = docs.sparkSession.createDataFrame(list(shares.items()), "lang string, share double")
    at_random = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / F.lit(1 << 40)
    chosen = known.join(F.broadcast(drawn), "lang").select("doc_id", (at_random / F.col("share")).alias("turn")).where(
        "turn < 1").orderBy("turn", "doc_id").limit(max_labelled).select("doc_id").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column(1).to_pylist()):
                at, n = np.unique(subwords([text])[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[i : i + 1], pa.array([at.astype(np.uint16).tobytes()]),
                    pa.array([(n / n.sum()).astype(np.float32).tobytes()])], names=["lang", "at", "share"])

    found = docs.where("lang is not null").join(F.broadcast(chosen), "doc_id").select("lang", "text").mapInArrow(
        run, "lang string, at binary, share binary").collect()
    languages = sorted({r["lang"] for r in found})
    y = np.array([languages.index(r["lang"]) for r in found])
    rows = [(np.frombuffer(r["at"], np.uint16), np.frombuffer(r["share"], np.float32)) for r in found]
    back = np.arange(len(rows)) % 5 == 4
    weights = _train([r for r, b in zip(rows, back, strict=True) if not b], y[~back], len(languages))
    model = LanguageModel(languages, weights.astype(np.float32))
    if back.any():
        logits = np.stack([share @ weights[at] for (at, share), b in zip(rows, back, strict=True) if b])
        heats = np.geomspace(0.02, 10, 60)
        loss = [-np.log(_softmax(logits / h)[np.arange(back.sum()), y[back]] + 1e-12).mean() for h in heats]
        model.temperature = float(heats[int(np.argmin(loss))])
        p = _softmax(logits / model.temperature)
        right = p.max(axis=1)[p.argmax(axis=1) == y[back]]
        model.reject_below = float(np.quantile(right, REJECTED)) if len(right) else 0.0
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred, its probability as lang_score, and lang_accepted (not below the calibrated rejection score).

    Texts that are null or without a letter are "und" with score 0, and not accepted.
    Existing columns of these names are replaced.
    """

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(text: pa.Array) -> pa.Array:
        texts = text.to_pylist()
        found = [model.probabilities(texts[part]) for part in blocks(texts)]
        p = np.concatenate(found) if found else np.empty((0, len(model.languages)))
        return pa.StructArray.from_arrays([
            pa.array([model.languages[i] for i in p.argmax(axis=1)], pa.string()), pa.array(p.max(axis=1, initial=0).astype(float))],
            ["lang", "score"])

    letters = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False))
    out = docs.withColumns({"__found": predict("text"), "__letters": letters})
    told = F.col("__letters") & (F.col("__found.lang") != UNDETERMINED)
    return out.withColumns({
        "lang_pred": F.when(F.col("__letters"), F.col("__found.lang")).otherwise(UNDETERMINED),
        "lang_score": F.when(told, F.col("__found.score")).otherwise(0.0),
        "lang_accepted": told & (F.col("__found.score") >= model.reject_below),
    }).drop("__found", "__letters")
