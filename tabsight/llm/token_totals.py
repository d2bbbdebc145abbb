"""Token totals by source, language and tokenizer, kept up to date by signed changes.

Totals are never rewritten.  Each batch of changes is summed and added to a
folder under its own id; the totals are the sum over batches.  A batch that is
committed again, after a failure or by a second writer, counts once.

Besides all documents, the totals tell those of distinct texts, for which one
document of each text counts: the one that is marked as its ``first``.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.llm.tokens import default_vocabulary, encoder

KEYS = ("source", "lang", "tokenizer")
SUMS = ("documents", "tokens", "chars", "distinct_documents", "distinct_tokens", "distinct_chars")
_STORED = f"source string, lang string, tokenizer string, {', '.join(f'{c} long' for c in SUMS)}, batch string, attempt string"
_COMMITTED = "batch string, attempt string"


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, source, lang, tokenizer, tokens, chars, text_hash, first) of whole texts; a null text has no tokens.

    The tokenizer's version is the name of its vocabulary file.  No document is marked as the first of its text yet.
    """
    path = vocabulary or default_vocabulary()
    with open(path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = encoder(ranks.value)
        for batch in batches:
            yield pa.array([len(encode(text)) for text in batch.to_pylist()], pa.int64())

    return docs.select(
        "doc_id", "source", "lang", F.lit(os.path.basename(path)).alias("tokenizer"), count("text").alias("tokens"),
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("chars"), F.sha2(F.col("text").cast("binary"), 256).alias("text_hash"),
        F.lit(False).alias("first"))


def inserted(counts: DataFrame) -> DataFrame:
    return counts.withColumn("sign", F.lit(1))


def deleted(counts: DataFrame) -> DataFrame:
    return counts.withColumn("sign", F.lit(-1))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace the counts of the same documents, after an edit or with another tokenizer."""
    return deleted(before).unionByName(inserted(after))


def firsts_marked(counts: DataFrame) -> DataFrame:
    """Changes that revise the counts of one document of each text, that of the smallest id, to mark it as the first."""
    own = [c for c in counts.columns if c not in ("doc_id", "text_hash", "first")]
    found = counts.where("text_hash is not null").groupBy("text_hash").agg(F.min(F.struct("doc_id", *own)).alias("of"))
    before = found.select("of.*", "text_hash", F.lit(False).alias("first"))
    return revised(before, before.withColumn("first", F.lit(True)))


def _read(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def commit(folder: str, batch: str, changes: DataFrame) -> None:
    """Add a batch of signed changes to the totals in ``folder``; nothing happens if the batch is there already.

    Every attempt writes its sums to a folder of its own.  Only when they are
    complete is it named among the committed ones, by a single file, so an attempt
    that was cut off never counts.  Changes that cancel out leave no row.
    """
    spark = changes.sparkSession
    if not _read(spark, f"{folder}/committed", _COMMITTED).where(F.col("batch") == batch).isEmpty():
        return
    added = {c: F.col("sign") * (F.lit(1) if c == "documents" else F.col(c)) for c in ("documents", "tokens", "chars")}
    added |= {f"distinct_{c}": F.when(F.col("first"), n).otherwise(0) for c, n in added.items()}
    attempt = uuid.uuid4().hex
    changes.groupBy(*KEYS).agg(*[F.sum(added[c]).cast("long").alias(c) for c in SUMS]).write.parquet(
        f"{folder}/sums/batch={batch}/attempt={attempt}")
    spark.createDataFrame([(batch, attempt)], _COMMITTED).coalesce(1).write.mode("append").parquet(f"{folder}/committed")


def totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents, tokens and characters by source, language and tokenizer, of all documents and of distinct texts.

    Of a batch that two writers committed at once, one attempt counts.
    """
    counted = _read(spark, f"{folder}/committed", _COMMITTED).groupBy("batch").agg(F.min("attempt").alias("attempt"))
    added = _read(spark, f"{folder}/sums", _STORED).join(counted, ["batch", "attempt"], "left_semi")
    return added.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in SUMS]).where("documents <> 0 or tokens <> 0")
