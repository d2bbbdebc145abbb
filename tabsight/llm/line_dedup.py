"""Reversible removal of lines that several documents share.

The index holds which document has which line (exact references), and cuckoo
filters, split into shards, of the lines that at least two documents hold.  A
batch of documents can be inserted or deleted; the filters follow.  When lines
are dropped, the filters pick the few references that need an exact look-up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsight.llm import cuckoo
from tabsight.llm.hashing import text_blocks
from tabsight.llm.tables import stored

MIN_CHARS = 10
KEYS_PER_SHARD = 500_000
#: Filters are sent to all tasks up to this size; beyond it every reference is looked up exactly.
BROADCAST_BYTES = 64 << 20
_SPACE = b" \t\n\r\x0b\x0c"
#: Documents without an id count as one that comes after all others.
_LAST = (1 << 63) - 1


@dataclass
class LineIndex:
    """References (high, low, doc): 128-bit line keys and who holds them; filters (shard, filter) of shared lines."""

    references: DataFrame
    filters: DataFrame
    shards: int


def line_key(line: bytes) -> bytes | None:
    """The 16-byte key of a line, alike for lines that differ in outer white space or A-Z case; None if it is short."""
    line = line.strip(_SPACE).lower()
    if len(line) < 4 * MIN_CHARS and len(line.decode("utf-8", "replace")) < MIN_CHARS:
        return None
    return hashlib.blake2b(line, digest_size=16).digest()


def line_references(docs: DataFrame) -> DataFrame:
    """One row (high, low, doc) for each distinct line of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, n = [], []
            for text in (t for _, texts in text_blocks(batch.column(1)) for t in texts):
                own = {k for line in (text or b"").split(b"\n") if (k := line_key(line))}
                keys.extend(own)
                n.append(len(own))
            halves = np.frombuffer(b"".join(keys), dtype=np.int64).reshape(-1, 2)
            owner = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(owner, pa.int64())], names=["high", "low", "doc"])

    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST))
    return docs.select(doc.alias("doc"), F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "high long, low long, doc long")


def holders(references: DataFrame) -> DataFrame:
    """For each line that at least two documents hold, the smallest of them."""
    return references.groupBy("high", "low").agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc")).where(
        "first_doc < last_doc").drop("last_doc")


def _shard(shards: int) -> F.Column:
    return F.pmod(F.xxhash64("high", "low"), F.lit(shards)).cast("int").alias("shard")


def _build_filters(shared: DataFrame) -> tuple[DataFrame, int]:
    keys = stored(shared.select("high", "low"), "shared-lines")
    shards = max(16, -(-keys.count() // KEYS_PER_SHARD))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        room = len(rows)
        while not cuckoo.insert(filter_ := cuckoo.empty(room), rows["high"].to_numpy(), rows["low"].to_numpy()):
            room *= 2
        return pd.DataFrame({"shard": rows["shard"].iloc[:1].to_numpy(), "filter": [filter_.tobytes()]})

    filters = keys.select("high", "low", _shard(shards)).groupBy("shard").applyInPandas(build, "shard int, filter binary")
    return stored(filters, "line-filters"), shards


def create_index(docs: DataFrame) -> LineIndex:
    """Index the lines of a first batch of documents (doc_id, text)."""
    references = stored(line_references(docs), "line-references")
    return LineIndex(references, *_build_filters(holders(references)))


def _changed(index: LineIndex, references: DataFrame, touched: DataFrame) -> LineIndex:
    """The index with new references; the filters take in lines that became shared and give up those that no longer are."""
    lines = touched.select("high", "low").distinct()
    old = holders(index.references.join(lines, ["high", "low"])).select("high", "low", F.lit(-1).alias("change"))
    new = holders(references.join(lines, ["high", "low"])).select("high", "low", F.lit(1).alias("change"))
    moves = old.unionByName(new).groupBy("high", "low").agg(F.sum("change").alias("change")).where("change <> 0")

    def update(own: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        shard = (rows if own.empty else own)["shard"].iloc[0]
        gone, come = (rows[rows["change"] == c] for c in (-1, 1))
        filter_ = cuckoo.empty(len(come)) if own.empty else np.frombuffer(
            own["filter"].iloc[0], dtype=np.uint16).reshape(-1, cuckoo.SLOTS).copy()
        cuckoo.delete(filter_, gone["high"].to_numpy(), gone["low"].to_numpy())
        fits = cuckoo.insert(filter_, come["high"].to_numpy(), come["low"].to_numpy())
        return pd.DataFrame({"shard": [shard], "filter": [filter_.tobytes() if fits else None]})

    filters = stored(index.filters.groupBy("shard").cogroup(
        moves.select("high", "low", "change", _shard(index.shards)).groupBy("shard")
    ).applyInPandas(update, "shard int, filter binary"), "line-filters")
    if filters.where("filter is null").isEmpty():
        return LineIndex(references, filters, index.shards)
    return LineIndex(references, *_build_filters(holders(references)))


def insert_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """Add documents; those that are already in the index change nothing."""
    new = stored(line_references(docs), "line-references")
    return _changed(index, stored(index.references.unionByName(new).distinct(), "line-references"), new)


def delete_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """Take documents (doc_id, text) out again; lines they shared may become unique."""
    gone = stored(line_references(docs), "line-references")
    return _changed(index, stored(index.references.join(gone, ["high", "low", "doc"], "left_anti"), "line-references"), gone)


def _maybe_shared(index: LineIndex) -> DataFrame:
    """The references that the filters don't rule out."""
    if (index.filters.agg(F.sum(F.length("filter"))).first()[0] or 0) > BROADCAST_BYTES:
        return index.references
    sent = index.references.sparkSession.sparkContext.broadcast({r["shard"]: bytes(r["filter"]) for r in index.filters.collect()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = {k: np.frombuffer(v, dtype=np.uint16).reshape(-1, cuckoo.SLOTS) for k, v in sent.value.items()}
        for batch in batches:
            high, low, shard = (batch.column(c).to_numpy() for c in ("high", "low", "shard"))
            keep = np.zeros(len(high), dtype=bool)
            for k, filter_ in filters.items():
                at = np.flatnonzero(shard == k)
                keep[at] = cuckoo.contains(filter_, high[at], low[at])
            yield batch.select(["high", "low", "doc"]).filter(pa.array(keep))

    return index.references.select("*", _shard(index.shards)).mapInArrow(run, "high long, low long, doc long")


def drop_shared_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """``docs`` without the lines that a document with a smaller doc_id holds too.

    Lines are compared without outer white space and A-Z case; those of fewer
    than 10 characters always stay.  ``text`` is replaced, and n_lines (before)
    and n_dropped are added, or replaced if the columns exist.  A null text is one
    empty line.  Repeats inside one document stay, as do rows that share a doc_id.
    """
    shared = holders(index.references)
    drops = _maybe_shared(index).join(shared, ["high", "low"]).where("first_doc < doc").groupBy("doc").agg(
        F.collect_set(F.struct("high", "low")).alias("__drops")).withColumnRenamed("doc", "__doc")

    @F.arrow_udf("struct<text: string, n_lines: long, n_dropped: long>")
    def rest(text: pa.Array, drops: pa.Array) -> pa.Array:
        texts, n_lines, n_dropped = [], [], []
        for t, d in zip(text.to_pylist(), drops, strict=True):
            lines = kept = (t or b"").split(b"\n")
            if d.is_valid:
                gone = {np.array([k["high"], k["low"]], dtype=np.int64).tobytes() for k in d.as_py()}
                kept = [line for line in lines if line_key(line) not in gone]
            texts.append(b"\n".join(kept))
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(kept))
        return pa.StructArray.from_arrays(
            [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(n_lines), pa.array(n_dropped)],
            ["text", "n_lines", "n_dropped"])

    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST))
    joined = docs.withColumn("__doc", doc).join(drops, "__doc", "left")
    out = joined.withColumn("__rest", rest(F.col("text").cast("binary"), "__drops"))
    return out.withColumns({c: F.col(f"__rest.{c}") for c in ("text", "n_lines", "n_dropped")}).drop(
        "__doc", "__drops", "__rest")
