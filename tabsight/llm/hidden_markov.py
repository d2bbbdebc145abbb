"""A hidden Markov language model over words, trained by Baum-Welch and scored by the forward recursion.

Words that make up at least one in 2**18 training tokens are symbols of their
own, so there are at most 2**18 of them in a corpus of any size.  Every other word
is emitted through the class of its ending: P(word | state) = P(class | state) *
P(word | class), where the second factor comes from the exact counts of all words.
Hidden states thus learn languages and styles with a model of bounded size, while
the word counts stay a distributed table.  Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsight.llm.hashing import WordHasher, blocks, mix
from tabsight.llm.tables import stored

OWN_SYMBOL = 1 << 18
CLASSES = 1 << 10
STATES = 8
ROUNDS = 6
#: Baum-Welch cuts texts into segments of this many tokens; scoring doesn't.
SEGMENT = 64
#: The end of a text is a word of its own.
END_WORD = 1
_HELD = 4_000_000


@dataclass
class Vocabulary:
    """Exact counts (word, class, n) of all training words, and what is needed of them to encode a text."""

    counts: DataFrame
    tokens: int
    distinct: int
    words: np.ndarray  # hashes of words with a symbol of their own, sorted; the end word is always one
    symbol_counts: np.ndarray  # of each such word, then of each class
    class_words: np.ndarray  # distinct words in each class

    @property
    def symbols(self) -> int:
        return len(self.words) + CLASSES


def _classes(endings: np.ndarray) -> np.ndarray:
    return (mix(endings.astype(np.uint64)) % np.uint64(CLASSES)).astype(np.int32)


def count_words(texts: DataFrame) -> Vocabulary:
    """Count all words of a column ``text``, and one end for each text; null texts are empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held, size = WordHasher(), [], 0

        def merged() -> pa.RecordBatch:
            word, kind, n = (np.concatenate(x) for x in zip(*held, strict=True))
            word, first, of = np.unique(word, return_index=True, return_inverse=True)
            totals = np.bincount(of, weights=n, minlength=len(word)).astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(kind[first]), pa.array(totals)],
                                              names=["word", "class", "n"])

        for batch in batches:
            texts = batch.column(0).to_pylist()
            held.append((np.array([END_WORD], np.uint64), np.zeros(1, np.int32), np.array([len(texts)])))
            for part in blocks(texts):
                words = hasher(texts[part])
                unique, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
                held.append((unique, _classes(words.endings[first]), n))
                size += len(unique)
                if size > _HELD:
                    yield merged()
                    held, size = [], 0
        if held:
            yield merged()

    counts = stored(texts.select(F.col("text").cast("binary")).mapInArrow(run, "word long, class int, n long").groupBy("word").agg(
        F.min("class").alias("class"), F.sum("n").alias("n")), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    own = (F.col("n") * OWN_SYMBOL >= tokens) | (F.col("word") == END_WORD)
    frequent = {r["word"]: r["n"] for r in counts.where(own).select("word", "n").collect()} or {END_WORD: 0}
    words = np.sort(np.array(list(frequent), dtype=np.int64).view(np.uint64))
    symbol_counts, class_words = np.zeros(len(words) + CLASSES), np.zeros(CLASSES)
    symbol_counts[: len(words)] = [frequent[w] for w in words.view(np.int64).tolist()]
    for kind, n, v in counts.where(~own).groupBy("class").agg(F.sum("n"), F.count(F.lit(1))).collect():
        symbol_counts[len(words) + kind], class_words[kind] = n, v
    return Vocabulary(counts.where(~own), tokens, distinct, words, symbol_counts, class_words)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each row's symbols (bytes of unsigned numbers, the end last) and its words without a symbol; adds a row number."""
    known = vocabulary.words
    kind = np.dtype(np.uint16 if vocabulary.symbols < 1 << 16 else np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, end = WordHasher(), np.searchsorted(known, np.uint64(END_WORD)).astype(kind)
        for batch in batches:
            texts = batch.column(2).to_pylist()
            for part in blocks(texts):
                words = hasher(texts[part])
                at = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
                rare = known[at] != words.hashes
                symbols = np.where(rare, len(known) + _classes(words.endings), at).astype(kind)
                ends = np.concatenate([[0], np.cumsum(rare)])[words.first]
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(c)[part.start : part.stop] for c in (0, 1)),
                    pa.array([np.append(symbols[a:b], end).tobytes() for a, b in zip(words.first, words.first[1:], strict=False)]),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(words.hashes[rare].view(np.int64))),
                ], names=["doc_id", "learn", "symbols", "rare"])

    encoded = docs.select(F.col("doc_id").cast("long"), "learn", F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, learn boolean, symbols binary, rare array<long>")
    return stored(encoded.withColumn("row", F.monotonically_increasing_id()), "encoded-texts")


@dataclass
class HiddenMarkov:
    """Probabilities of the first state, the next state, and the symbols (symbols x states); ``share``: use of each state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray
    share: np.ndarray

    def arrays(self) -> tuple[np.ndarray, ...]:
        return self.start, self.move, self.emit, self.share

    @classmethod
    def initial(cls, symbol_counts: np.ndarray, states: int, seed: int = 3) -> HiddenMarkov:
        """States that mostly last and prefer words at random, to break the symmetry between them."""
        emit = (symbol_counts + 0.5)[:, None] * np.exp(np.random.default_rng(seed).normal(0, 1, (len(symbol_counts), states)))
        even = np.full(states, 1 / states)
        return cls(even, 0.9 * np.eye(states) + 0.1 * even, emit / emit.sum(axis=0), even)

    def expected(self, symbols: np.ndarray, held: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected emissions, moves and starts over segments (rows of ``symbols``, in use where ``held``)."""
        n, length = symbols.shape
        alpha, likely = np.empty((length, n, len(self.share))), np.empty((length, n, len(self.share)))
        now = np.where(first[:, None], self.start, self.share)
        for t in range(length):
            likely[t] = np.where(held[:, t, None], self.emit[symbols[:, t]], 1.0)
            now = (now @ self.move if t else now) * likely[t]
            now /= now.sum(axis=1, keepdims=True)
            alpha[t] = now
        beta = np.ones_like(now)
        moves = np.zeros_like(self.move)
        posterior = alpha  # filled in place from the end
        for t in range(length - 1, -1, -1):
            if t < length - 1:
                ahead = likely[t + 1] * beta
                beta = ahead @ self.move.T
                scale = 1 / (alpha[t] * beta).sum(axis=1, keepdims=True)
                both = held[:, t + 1, None] * scale
                moves += (alpha[t] * both).T @ ahead
                beta *= scale
            posterior[t] = alpha[t] * beta
        weights = (posterior * held.T[:, :, None]).reshape(-1, len(self.share))
        flat = symbols.T.ravel()
        emissions = np.stack([np.bincount(flat, w, minlength=len(self.emit)) for w in weights.T], axis=1)
        return emissions, moves * self.move, posterior[0][first].sum(axis=0)

    def log10(self, symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Exact log10 probability of whole sequences, which begin at ``first`` (one more entry than sequences)."""
        sizes = np.diff(first)
        order = np.argsort(-sizes, kind="stable")
        active = np.searchsorted(-sizes[order], -np.arange(1, sizes.max(initial=0) + 1), side="right")
        total, begins = np.zeros(len(sizes)), first[:-1][order]
        now = np.tile(self.start, (len(sizes), 1))
        for t, n in enumerate(active):  # the longest come first, so those still running are a prefix
            now = (now[:n] @ self.move if t else now[:n]) * self.emit[symbols[begins[:n] + t]]
            scale = now.sum(axis=1)
            now /= scale[:, None]
            total[:n] += np.log10(scale)
        out = np.empty_like(total)
        out[order] = total
        return out


def _segments(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(t) for t in texts])
    n = -(-sizes // SEGMENT)
    rows = np.cumsum(n) - n
    symbols, held = np.zeros((n.sum(), SEGMENT), dtype=np.int64), np.zeros((n.sum(), SEGMENT), dtype=bool)
    at = np.arange(sizes.sum()) + np.repeat(rows * SEGMENT - (np.cumsum(sizes) - sizes), sizes)
    symbols.ravel()[at] = np.concatenate(texts)
    held.ravel()[at] = True
    first = np.zeros(len(symbols), dtype=bool)
    first[rows] = True
    return symbols, held, first


def fit(encoded: DataFrame, vocabulary: Vocabulary, states: int = STATES, rounds: int = ROUNDS) -> HiddenMarkov:
    """Baum-Welch over all texts marked ``learn``; every round adds up expected counts across the partitions."""
    model = HiddenMarkov.initial(vocabulary.symbol_counts, states)
    kind = np.uint16 if vocabulary.symbols < 1 << 16 else np.uint32
    prior = (vocabulary.symbol_counts + 0.5) / (vocabulary.symbol_counts + 0.5).sum()
    names = [f"s{k}" for k in range(states)]
    context = encoded.sparkSession.sparkContext

    def one_round(sent) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            now, total = HiddenMarkov(*sent.value), np.zeros((vocabulary_size + states + 1, states))
            for batch in batches:
                texts = [np.frombuffer(x, dtype=kind) for x in batch.column(0).to_pylist()]
                symbols, held, first = _segments(texts)
                for i in range(0, len(symbols), 2_000):
                    part = slice(i, i + 2_000)
                    found = now.expected(symbols[part], held[part], first[part])
                    total += np.vstack([found[0], found[1], found[2][None]])
            rows = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(rows), *(pa.array(c) for c in total[rows].T)], names=["at", *names])

        return encoded.where("learn").select("symbols").mapInArrow(run, "at long, " + ", ".join(f"{c} double" for c in names))

    vocabulary_size = vocabulary.symbols
    for _ in range(rounds):
        sent = context.broadcast(model.arrays())
        total = np.zeros((vocabulary_size + states + 1, states))
        for row in one_round(sent).groupBy("at").agg(*[F.sum(c) for c in names]).collect():
            total[row[0]] = row[1:]
        sent.unpersist()
        emit, move, start = total[:vocabulary_size], total[vocabulary_size:-1] + 0.1, total[-1] + 0.1
        used = emit.sum(axis=0) + 1
        emit = emit + 100 * prior[:, None]
        model = HiddenMarkov(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0), used / used.sum())
    return model


def score_texts(docs: DataFrame, states: int = STATES, rounds: int = ROUNDS) -> DataFrame:
    """Log10 probabilities of all whole texts of ``docs`` (doc_id, text, learn), learning from rows where ``learn`` is true.

    Returns doc_id, learn, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (smoothed word frequencies alone) and score (the hidden
    Markov model).  A null or empty text is one end token.  Unknown words share the
    probability of one unseen word.  Rows are scored one by one, also if they repeat.
    """
    vocabulary = count_words(docs.where("learn"))
    encoded = encode(docs, vocabulary)
    own, kind = len(vocabulary.words), np.uint16 if vocabulary.symbols < 1 << 16 else np.uint32
    size = np.log10(vocabulary.tokens + 0.5 * (vocabulary.distinct + 1))
    within = np.log10(vocabulary.symbol_counts[own:] + 0.5 * (vocabulary.class_words + 1))
    base = np.concatenate([np.log10(vocabulary.symbol_counts[:own] + 0.5), np.zeros(CLASSES)]) - size
    spread = np.concatenate([np.zeros(own), within])  # P(word | class) = (count + 0.5) / 10**within
    sent = docs.sparkSession.sparkContext.broadcast(fit(encoded, vocabulary, states, rounds).arrays())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = HiddenMarkov(*sent.value)
        for batch in batches:
            texts = [np.frombuffer(x, dtype=kind) for x in batch.column("symbols").to_pylist()]
            if texts:
                first, symbols = np.cumsum([0, *map(len, texts)]), np.concatenate(texts)
                sums = [np.add.reduceat(v[symbols], first[:-1]) for v in (base, spread)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in ("row", "doc_id", "learn")), pa.array(np.diff(first)), pa.array(sums[0]),
                     pa.array(model.log10(symbols, first) - sums[1])],
                    names=["row", "doc_id", "learn", "n_tokens", "base", "model"])

    scored = encoded.select("row", "doc_id", "learn", "symbols").mapInArrow(
        run, "row long, doc_id long, learn boolean, n_tokens long, base double, model double")
    rare = encoded.select("row", F.explode("rare").alias("word")).join(vocabulary.counts, "word", "left").groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare"), F.sum(F.col("n").isNull().cast("long")).alias("unknown"))
    rare_sum = F.coalesce("rare", F.lit(0.0))
    ends = F.lit(0 if vocabulary.tokens else 1)
    return scored.join(rare, "row", "left").select(
        "doc_id", "learn", "n_tokens", (F.col("n_tokens") - F.coalesce("unknown", F.lit(0)) - ends).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), (F.col("base") + rare_sum).alias("base_score"),
        (F.col("model") + rare_sum).alias("score"))
