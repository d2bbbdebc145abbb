"""Jobs over the tables of a folder; each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.llm.decontaminate import contamination
from tabsight.llm.hidden_markov import score_texts
from tabsight.llm.language import fit_language, identify
from tabsight.llm.lexical_search import search
from tabsight.llm.line_dedup import create_index, drop_shared_lines
from tabsight.llm.minmax_dedup import near_duplicates
from tabsight.llm.packing import pack, token_pieces
from tabsight.llm.quality import fit_quality, quality_score
from tabsight.llm.secrets import find_secrets
from tabsight.llm.tables import fold, stored, table
from tabsight.llm.token_totals import commit, count_tokens, firsts_marked, inserted, totals
from tabsight.llm.vector_dedup import near_vectors
from tabsight.llm.whitening import doubles, fit_whitening, usable, whiten
from tabsight.session import job_dir

#: Documents that score lower count as poor.
KEEP_SCORE = 0.3


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, by pairs of words at a similarity of 0.8."""
    return near_duplicates(table(spark, folder, "documents"), size=2, percent=80)


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once lines held by an earlier document are dropped."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    left = drop_shared_lines(docs, create_index(docs))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document occurs in benchmark items, by runs of ten words."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = contamination(docs, table(spark, folder, "benchmark"))
    names = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ",").cast("binary"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in token sequences of 1,024 ids."""
    return pack(token_pieces(table(spark, folder, "documents")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents; a fifth of the labels is held out of training."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 5) == 0
    labels = table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(fit_quality(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def hidden_markov_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents, a fifth of which the model doesn't learn from."""
    held_out = fold("doc_id", 5) == 1
    scored = score_texts(table(spark, folder, "documents").select("doc_id", "text", (~held_out).alias("learn")))
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), *scored.columns[2:])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents; a third is held out of training."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 3) == 1
    found = identify(docs.select("doc_id", "text"), fit_language(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
                        F.col("lang_accepted").alias("accepted"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of equal label with a cosine of at least 0.98."""
    return near_vectors(table(spark, folder, "embeddings"))


def distinct_text_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of all documents and of distinct texts: all are counted in, then the first of each text is revised to count as such."""
    counts = stored(count_tokens(table(spark, folder, "documents")), "token-counts")
    state = job_dir(spark, "llm/token-totals", fresh=True)
    commit(state, "arrivals", inserted(counts))
    commit(state, "firsts", firsts_marked(counts))
    return totals(spark, state)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors on the 32 main components of their values in steps of 1/64, uncorrelated and of variance 1.

    Vectors with entries too large to count in such steps are left out.  A
    deviation beyond the largest 64-bit number is null.
    """
    vectors = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("values"))
    small = usable(vectors).where(F.forall("values", lambda c: F.abs(c) < 2**40))
    steps = F.transform("values", lambda c: F.try_add(F.floor(64 * c.cast("double")), F.lit(1_000_000)))
    model = fit_whitening(small.select("id", steps.alias("values")), 32)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    projected, error = whiten(model)
    sums = F.expr(f"array({', '.join(f'{s}L' for s in model.sums)})")
    apart = F.zip_with("values", sums, lambda x, s: F.try_subtract(F.try_multiply(F.lit(model.n).cast("long"), x), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    rows = model.rows.select("index", F.col("id").alias("vec_id"), deviation.alias("deviation")).join(projected, "index")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(doubles(model.variances / model.total), F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of all documents: counts of the plain patterns, and the places of all."""
    found = find_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    plain = F.filter("secrets", lambda s: s["kind"] != "named")
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", number("assign"), number("access"), number("hex"),
                        F.sha2(places(plain).cast("binary"), 256).alias("base_sha256"), places("secrets").alias("spans"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return search(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
