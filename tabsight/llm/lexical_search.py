"""Ranked search for texts by their words, through trees of documents.

Only words of the items searched for matter, so each document is reduced to how
often it has those.  Listed from the most to the least frequent word, documents
that begin alike share a path of a tree.  Every branch knows its largest counts
and its shortest document; the score that these would give bounds the score of
each document below, and branches that can't reach an item's best ones are left.
"""

from __future__ import annotations

import math
from bisect import insort
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabsight.llm.hashing import WordHasher, text_blocks
from tabsight.llm.tables import stored

#: Items are searched for together until their texts have so many bytes; more items take further scans.
ITEM_BYTES = 4_000_000
#: A tree holds documents with so many word counts in all; a branch divides into so many, down to so few documents.
TREE_COUNTS, BRANCHES, LEAF = 2_000_000, 16, 16

#: ASCII characters other than letters and digits lie between words.
_SPACED = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


class Rows(NamedTuple):
    """Word counts of several documents or branches, row by row, and what each count is worth before weighting."""

    first: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray
    worth: np.ndarray

    def scores(self, begin: int, end: int, weights: np.ndarray) -> np.ndarray:
        """The score of each row of a range; at the same time a bound for the documents below a branch."""
        part = slice(self.first[begin], self.first[end])
        return np.add.reduceat(weights[self.words[part]] * self.worth[part], self.first[begin:end] - self.first[begin])


def word_hashes(hasher: WordHasher, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z in lower case, and the place of each text's first one (one more entry than texts)."""
    words = hasher([t.translate(_SPACED) if t else t for t in texts])
    return words.hashes, words.first


def word_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(doc_id, n, words, counts): number of words of each text, and how often it has those of a sorted vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, size = WordHasher(), len(vocabulary)
        for batch in batches:
            for part, texts in text_blocks(batch.column("text")):
                hashes, first = word_hashes(hasher, texts)
                at = np.minimum(np.searchsorted(vocabulary, hashes), size - 1)
                known = np.flatnonzero(vocabulary[at] == hashes)
                owner = np.searchsorted(first, known, side="right") - 1
                pairs, counts = np.unique(owner * size + at[known], return_counts=True)
                ends = pa.array(np.searchsorted(pairs, np.arange(len(texts) + 1) * size).astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (pairs % size, counts)]
                ids = batch.column("doc_id")[part.start : part.stop]
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(first)), *lists], names=["doc_id", "n", "words", "counts"])

    return docs.selectExpr("cast(doc_id as long) as doc_id", "cast(text as binary) as text").mapInArrow(
        run, "doc_id long, n long, words array<int>, counts array<int>")


def _rows(first: np.ndarray, words: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> Rows:
    per_count = np.repeat(lengths, np.diff(first))
    return Rows(first, words, counts, lengths, 1_000_000_000 * counts // (1_000 * counts + 8 * per_count))


class Tree:
    """Documents of one task, arranged by their paths of words.

    Takes each document's id, length figure, and words (numbered by falling
    frequency, ascending) with counts.  Of documents with equal counts and
    lengths, which always score the same, only the ``top`` smallest ids can be
    among an item's best, so these share one row.
    """

    def __init__(self, ids: list[int], lengths: list[int], words: list[np.ndarray], counts: list[np.ndarray], top: int) -> None:
        paths = [w.astype(">i4").tobytes() for w in words]
        ends = [(c.tobytes(), n) for c, n in zip(counts, lengths, strict=True)]
        rows, self.ids = [], []
        for i in sorted(range(len(ids)), key=lambda i: (paths[i], ends[i], ids[i])):
            if rows and paths[rows[-1]] == paths[i] and ends[rows[-1]] == ends[i]:
                if len(self.ids[-1]) < top:
                    self.ids[-1].append(ids[i])
            else:
                rows.append(i)
                self.ids.append([ids[i]])
        first = np.concatenate([[0], np.cumsum([len(words[i]) for i in rows])])
        self.documents = _rows(first, np.concatenate([words[i] for i in rows]),
                               np.concatenate([counts[i] for i in rows]).astype(np.int64), np.array([lengths[i] for i in rows]))
        self._grow(np.array([0] + [_shared(words[a], words[b]) for a, b in zip(rows, rows[1:], strict=False)]))

    def _grow(self, shared: np.ndarray) -> None:
        """Divide the documents where their paths part, at the places nearest to the root first."""
        self.below, self.is_leaf = [(0, len(shared))], []
        spans = [(0, len(shared))]
        for begin, end in spans:  # grows while it is read, so the branches of a node are neighbours
            k = len(self.is_leaf)
            self.is_leaf.append(end - begin <= LEAF)
            if not self.is_leaf[k]:
                cuts = [begin, *(begin + 1 + _lowest(shared[begin + 1 : end], BRANCHES - 1)).tolist(), end]
                self.below[k] = (len(spans), len(spans) + len(cuts) - 1)
                spans += zip(cuts, cuts[1:], strict=False)
                self.below += zip(cuts, cuts[1:], strict=False)
        found: list[tuple] = [()] * len(spans)
        for k in range(len(spans) - 1, -1, -1):
            begin, end = self.below[k]
            if self.is_leaf[k]:
                d = self.documents
                part = slice(d.first[begin], d.first[end])
                words, counts, length = d.words[part], d.counts[part], d.lengths[begin:end].min()
            else:
                words, counts = (np.concatenate([f[i] for f in found[begin:end]]) for i in (0, 1))
                length = min(f[2] for f in found[begin:end])
            order = np.argsort(words, kind="stable")
            words = words[order]
            starts = np.flatnonzero(np.diff(words, prepend=-1))
            found[k] = words[starts], np.maximum.reduceat(counts[order], starts), length
        first = np.concatenate([[0], np.cumsum([len(f[0]) for f in found])])
        self.branches = _rows(first, *(np.concatenate([f[i] for f in found]) for i in (0, 1)), np.array([f[2] for f in found]))

    def search(self, weights: np.ndarray, best: list[tuple[int, int]], top: int) -> int:
        """Bring ``best`` (negative score, id; ascending) up to date with these documents; return how many were scored."""
        open_, scored = [(math.inf, 0)], 0
        while open_:
            bound, k = open_.pop()
            least = -best[-1][0] if len(best) == top else 1
            if bound < least:
                continue
            begin, end = self.below[k]
            scores = (self.documents if self.is_leaf[k] else self.branches).scores(begin, end, weights)
            near = np.flatnonzero(scores >= least)
            if self.is_leaf[k]:
                scored += end - begin
                for i in near.tolist():
                    for doc in self.ids[begin + i]:
                        insort(best, (-int(scores[i]), doc))
                del best[top:]
            else:
                near = near[np.argsort(scores[near], kind="stable")]
                open_ += zip(scores[near].tolist(), (near + begin).tolist(), strict=True)
        return scored


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two paths have in common from the root."""
    n = min(len(a), len(b))
    apart = a[:n] != b[:n]
    return int(apart.argmax()) if apart.any() else n


def _lowest(values: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` smallest values in order, spread evenly over those that tie for the last ones."""
    if len(values) <= n:
        return np.arange(len(values))
    level = np.partition(values, n - 1)[n - 1]
    below, ties = np.flatnonzero(values < level), np.flatnonzero(values == level)
    spread = np.linspace(0, len(ties) - 1, n - len(below) + 2)[1:-1].astype(int)
    return np.unique(np.concatenate([below, ties[spread]]))


def _search_all(vectors: DataFrame, items: list[tuple[np.ndarray, np.ndarray]], rank: np.ndarray, total: int, words: int, top: int) -> DataFrame:
    """(item, doc_id, score): each task's best documents for every item (word ranks, their weights)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in items]

        def search(held: tuple[list, ...]) -> None:
            tree = Tree(*held, top)
            for (ranks, weights), found in zip(items, best, strict=True):
                of_word = np.zeros(len(rank), dtype=np.int64)
                of_word[ranks] = weights
                tree.search(of_word, found, top)

        held, size = ([], [], [], []), 0
        for batch in batches:
            ids, n = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "n"))
            ends = batch.column("words").offsets.to_numpy()
            ranks, counts = (batch.column(c).values.to_numpy() for c in ("words", "counts"))
            for i, length in enumerate((25 + 75 * n * total // words).tolist()):
                own = slice(ends[i], ends[i + 1])
                path = rank[ranks[own]]
                order = np.argsort(path)
                for column, value in zip(held, (int(ids[i]), length, path[order], counts[own][order]), strict=True):
                    column.append(value)
                size += len(path)
                if size >= TREE_COUNTS:
                    search(held)
                    held, size = ([], [], [], []), 0
        if size:
            search(held)
        found = [(item, doc, -score) for item, docs in enumerate(best) for score, doc in docs]
        columns = zip(*found, strict=True) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["item", "doc_id", "score"])

    return vectors.mapInArrow(run, "item long, doc_id long, score long")


def _search_block(docs: DataFrame, ids: list, texts: list[bytes | None], kind: str, top: int) -> DataFrame | None:
    hashes, first = word_hashes(WordHasher(), texts)
    vocabulary, at = np.unique(hashes, return_inverse=True)
    if not len(vocabulary):
        return None
    vectors = stored(word_counts(docs, vocabulary), "word-counts")
    total, words = vectors.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    if not total:
        return None
    held_by = np.zeros(len(vocabulary), dtype=np.int64)
    for word, n in vectors.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        held_by[word] = n
    rank = np.empty(len(vocabulary), dtype=np.int32)
    rank[np.argsort(-held_by, kind="stable")] = np.arange(len(vocabulary))
    weight = np.array([math.floor(1_000 * math.log((2 * total + 2) / (2 * n + 1))) for n in held_by.tolist()])
    items = []
    for i in range(len(texts)):
        own, repeats = np.unique(at[first[i] : first[i + 1]], return_counts=True)
        items.append((rank[own], weight[own] * repeats))
    found = _search_all(vectors.where("doc_id is not null and size(words) > 0"), items, rank, total, words, top)
    place = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= top)
    names = docs.sparkSession.createDataFrame(list(enumerate(ids)), f"item long, item_id {kind}")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): for each of ``items`` (item_id, text) its ``top`` best rows of ``docs`` (doc_id, text).

    Words are runs of letters, digits and non-ASCII characters.  A word counts for
    more the fewer documents have it, the more often a document has it and the
    shorter that is.  Documents without a word of the item aren't listed; equal
    scores go by doc_id.  Texts that are null or have no words match nothing.  Rows
    without doc_id count in the statistics only.  Repeated items are searched for
    one by one, and repeated documents listed one by one.
    """
    kind = dict(items.dtypes)["item_id"]
    results, ids, texts, held = [], [], [], 0
    for row in items.selectExpr("item_id", "cast(text as binary) as text").toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        held += len(row["text"] or b"")
        if held >= ITEM_BYTES:
            results.append(_search_block(docs, ids, texts, kind, top))
            ids, texts, held = [], [], 0
    results.append(_search_block(docs, ids, texts, kind, top) if ids else None)
    found = [r for r in results if r is not None]
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame(
        [], f"item_id {kind}, rank int, doc_id long, score long")
