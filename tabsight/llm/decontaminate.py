"""Finding and removing benchmark passages in documents, with DataFrame functions only.

Every run of ten words of a benchmark item is a window.  The set of windows is
broadcast, keyed by the longest word of each; every word of every document is
looked up in it, and around a match the whole window is compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsight.llm.tables import stored

WORDS = 10
#: Windows sent to all tasks at once; a larger benchmark is matched in several scans.
BROADCAST_CHARS = 64_000_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What lies between words: ASCII characters that are neither letters nor digits.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def lowered(text: Column) -> Column:
    """Lower case for A-Z only."""
    return F.translate(text, _UPPER, _LOWER)


def words(text: Column) -> Column:
    """The words of a text in order; the first and the last entry are empty where the text begins or ends between words."""
    return F.split(F.coalesce(text, F.lit("")), f"{_BETWEEN}+")


def benchmark_windows(items: DataFrame, size: int = WORDS) -> DataFrame:
    """(anchor, at, window, items): distinct windows of (item_id, text), the place of their longest word, and their items."""
    w = F.filter(words(lowered(F.col("text"))), lambda x: x != "")
    runs = F.transform(F.sequence(F.lit(0), F.greatest(F.size("w") - size, F.lit(0))), lambda i: F.slice("w", i + 1, size))
    windows = items.select("item_id", w.alias("w")).where(F.size("w") > 0).select("item_id", F.explode(runs).alias("window"))
    windows = windows.groupBy("window").agg(F.collect_set("item_id").alias("items"))
    longest = F.array_max(F.transform("window", lambda x, i: F.struct(F.length(x).alias("n"), (-i).alias("at"), x.alias("word"))))
    return windows.withColumn("longest", longest).select(
        F.lower("longest.word").alias("anchor"), (-F.col("longest.at")).alias("at"), "window", "items")


def passages(docs: DataFrame, items: DataFrame, size: int = WORDS) -> DataFrame:
    """(doc_id, text_hash, start, length, items): where windows of the items occur in documents, in words from 0.

    A document is named by its doc_id and the hash of its text, so rows that share an id stay apart.
    """
    windows = stored(benchmark_windows(items, size), "benchmark-windows")
    chars = windows.agg(F.sum(F.length(F.array_join("window", " ")) + 8 * F.size("items"))).first()[0] or 0
    scans = 1 + chars // BROADCAST_CHARS
    text = F.col("text")
    placed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words(text).alias("words")).select(
        "*", F.posexplode_outer("words").alias("pos", "word"))
    found = F.slice("words", F.col("pos") - F.col("at") + 1, F.size("window"))

    def scan(part: DataFrame) -> DataFrame:
        near = placed.join(F.broadcast(part), F.lower("word") == F.col("anchor")).where("pos >= at")
        hit = lowered(F.array_join(found, " ")) == F.array_join("window", " ")
        return near.where(hit).select(
            "doc_id", "text_hash", (F.col("pos") - F.col("at")).alias("start"), F.size("window").alias("length"), "items")

    parts = [windows.where(F.pmod(F.xxhash64("anchor"), F.lit(scans)) == k) for k in range(scans)]
    return reduce(DataFrame.unionByName, map(scan, parts))


def contamination(docs: DataFrame, items: DataFrame, size: int = WORDS) -> DataFrame:
    """Per document how many words lie in benchmark passages, and of which items.

    ``docs`` has (doc_id, text), ``items`` (item_id, text).  Words are runs of
    letters, digits and non-ASCII characters, compared without A-Z case.  An item
    of fewer than ``size`` words is one window; items and texts without words match
    nothing.  Returns doc_id, text_hash, n_words, hits (places of the words found,
    counted from 0) and item_ids.
    """
    w = F.col("w")
    n = F.size(w) - (w[0] == "").cast("int") - ((F.size(w) > 1) & (F.element_at(w, -1) == "")).cast("int")
    lead = (w[0] == "").cast("int")
    counted = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("w")).select(
        "doc_id", "text_hash", n.cast("long").alias("n_words"), lead.alias("lead"))
    found = passages(docs, items, size)
    spans = found.groupBy("doc_id", "text_hash").agg(
        F.array_distinct(F.flatten(F.collect_set(F.sequence("start", F.col("start") + F.col("length") - 1)))).alias("places"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("item_ids"))
    spans = spans.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "places", "item_ids")
    joined = counted.join(spans, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left")
    none = F.array().cast("array<int>")
    return joined.select(
        "doc_id", "text_hash", "n_words",
        F.coalesce(F.transform("places", lambda p: p - F.col("lead")), none).alias("hits"),
        F.coalesce("item_ids", F.array().cast(dict(spans.dtypes)["item_ids"])).alias("item_ids"))


def remove_passages(docs: DataFrame, items: DataFrame, size: int = WORDS) -> DataFrame:
    """``docs`` without the words of benchmark passages; everything else of the texts, and all other columns, stay."""
    spans = contamination(docs, items, size).where(F.size("hits") > 0).select(
        F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), F.col("hits").alias("__hits")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__hash"))
    pieces = F.regexp_extract_all("text", F.lit(f"{_BETWEEN}*{_WORD}+"), F.lit(0))
    left = F.filter(pieces, lambda piece, i: ~F.array_contains("__hits", i))
    tail = F.regexp_extract("text", f"{_BETWEEN}*\\z", 0)
    cleaned = F.when(F.col("__hits").isNull(), F.col("text")).otherwise(F.concat(F.array_join(left, ""), tail))
    return docs.join(spans, same, "left").withColumn("text", cleaned).drop("__id", "__hash", "__hits")
