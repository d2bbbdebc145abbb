"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, folder) that returns a DataFrame; the
folder holds the other tables (labels, benchmark).  ``run`` writes every stage's
result to the shared checkpoint folder and goes on from what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.llm.decontaminate import remove_passages
from tabsight.llm.line_dedup import create_index, drop_shared_lines
from tabsight.llm.minmax_dedup import near_duplicates
from tabsight.llm.packing import pack, token_pieces
from tabsight.llm.quality import fit_quality, quality_score
from tabsight.llm.tables import stored, table

#: Documents with a lower quality score are rejected.
KEEP_SCORE = 0.3


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the quality classifier, fitted on the labelled ones, accepts."""
    labels = table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    return docs.where(quality_score(fit_quality(docs, labels)) >= KEEP_SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that an earlier document holds, and documents of which nothing is left by that."""
    left = drop_shared_lines(docs, create_index(docs))
    return _measured(left.where("n_dropped = 0 or text rlike '\\\\S'").select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its runs of five words."""
    gone = near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").withColumn("__text", F.xxhash64("text")).dropDuplicates(
        ["doc_id", "__text"]).select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts."""
    return _measured(remove_passages(docs, table(spark, folder, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in token sequences of 1,024 ids."""
    return pack(token_pieces(docs))


STAGES = [
    ("quality", drop_poor_documents),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline/{name.replace(' ', '-')}")
    return docs
