"""Near-duplicate documents by min-max hashing of word shingles.

Each hash function gives two signature values, the smallest and the largest
hashed shingle, so a signature of 2n values needs n evaluations.  Documents that
agree on all values of a band are candidates; candidates are confirmed on their
full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsight.llm.groups import link_buckets, shared_buckets
from tabsight.llm.hashing import WordHasher, mix, text_blocks
from tabsight.llm.tables import stored

#: 20 bands of 4 values: a pair at similarity 0.8 shares no band with a chance of 0.00003.
BANDS, ROWS = 20, 4

_SPREAD = 0xD6E8FEB86659FD93

def shingle_sets(hasher: WordHasher, texts: list[bytes | None], size: int) -> list[np.ndarray]:
    """Each text's sorted distinct hashes of ``size`` consecutive words; a shorter text is one shingle."""
    words = hasher(texts)
    h, n = words.hashes, words.counts()
    runs = h[: max(len(h) - size + 1, 0)].copy()
    for k in range(1, size):
        runs = mix(runs * np.uint64(3) + h[k : k + len(runs)])
    sets = []
    for first, count in zip(words.first[:-1], n, strict=True):
        if count >= size:
            sets.append(np.unique(runs[first : first + count - size + 1]))
        elif count:
            whole = np.full(1, count, dtype=np.uint64)
            for x in h[first : first + count]:
                whole = mix(whole * np.uint64(5) + x)
            sets.append(whole)
        else:
            sets.append(np.empty(0, dtype=np.uint64))
    return sets


def signature_bands(values: np.ndarray, begins: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """Band keys (sets x bands) of the sets that start at ``begins`` in ``values``."""
    seeds = mix(np.arange(1, bands * rows + 1, dtype=np.uint64))
    keys = np.zeros((len(begins), bands), dtype=np.uint64)
    for f in range(bands * rows // 2):
        hashed = values * (seeds[2 * f] | np.uint64(1)) + seeds[2 * f + 1]
        hashed ^= hashed >> np.uint64(32)
        hashed *= np.uint64(_SPREAD)
        for k, extreme in ((2 * f, np.minimum), (2 * f + 1, np.maximum)):
            keys[:, k // rows] = mix(keys[:, k // rows] + extreme.reduceat(hashed, begins) + np.uint64(k + 1))
    return keys


def _by_set(docs: DataFrame, size: int, columns: Callable[[list[np.ndarray]], list[pa.Array]], schema: str) -> DataFrame:
    """doc_id with ``columns`` computed from the shingle sets of the whole texts, a block of texts at a time."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for part, texts in text_blocks(batch.column(1)):
                sets = shingle_sets(hasher, texts, size)
                yield pa.RecordBatch.from_arrays([batch.column(0)[part.start : part.stop], *columns(sets)], names=names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, schema)


def sketch(docs: DataFrame, size: int, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Size and fingerprint of every document's shingle set, and the keys of its signature's bands."""

    def columns(sets: list[np.ndarray]) -> list[pa.Array]:
        n = np.array([len(s) for s in sets], dtype=np.int64)
        full = np.flatnonzero(n)
        keys, prints = np.zeros((len(full), bands), dtype=np.uint64), np.zeros((2, len(sets)), dtype=np.uint64)
        if len(full):
            values, begins = np.concatenate(sets), (np.cumsum(n) - n)[full]
            keys = signature_bands(values, begins, bands, rows)
            for k in (0, 1):
                prints[k, full] = np.add.reduceat(mix(values + np.uint64(k + 1)), begins)
        ends = np.concatenate([[0], np.cumsum(np.where(n > 0, bands, 0))])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.ravel().view(np.int64)))
        return [pa.array(n), *(pa.array(p.view(np.int64)) for p in prints), lists]

    return _by_set(docs, size, columns, "doc_id long, n_shingles long, fp_a long, fp_b long, bands array<long>")


def full_sets(docs: DataFrame, size: int) -> DataFrame:
    """The sorted hashed shingles of every document, as the bytes of 64-bit numbers."""
    return _by_set(docs, size, lambda sets: [pa.array([s.tobytes() for s in sets], pa.binary())], "id long, items binary")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    ``docs`` needs (doc_id, text).  Returns one row per document: doc_id,
    n_shingles, component_id (smallest doc_id reachable by links, itself
    included) and kept (it is that smallest one).  Documents with equal sets are
    folded into one before any comparison.  Texts that are null or have no word
    link with nothing, nor do rows without doc_id, which are kept.  Rows that
    share a doc_id get the smallest component that one of them belongs to.
    """
    sketches = stored(sketch(docs, size), "sketches")
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    copies = stored(filled.groupBy("fp_a", "fp_b").agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("first")), "copies")
    members = copies.select(F.col("first.doc_id").alias("id"), F.col("first.n_shingles").alias("size"), F.posexplode("first.bands").alias("band", "key"))
    members = shared_buckets(members.select(F.xxhash64("band", "key").alias("bucket"), "id", "size"))
    compared = members.select(F.col("id").alias("doc_id")).distinct()
    sets = stored(full_sets(docs.select("doc_id", "text").join(compared, "doc_id"), size), "sets")
    found = link_buckets(members, sets, percent)
    firsts = copies.select("fp_a", "fp_b", F.col("first.doc_id").alias("id")).join(found, "id", "left").select(
        "fp_a", "fp_b", F.coalesce("component", "id").alias("component"))
    groups = filled.join(firsts, ["fp_a", "fp_b"]).groupBy("doc_id").agg(F.min("component").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return sketches.select("doc_id", "n_shingles").join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
