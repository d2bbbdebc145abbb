"""Jobs over uploaded CSV files: parsing, typing, profiles, roles and intake.

Every upload is analysed on its own (columns, roles and targets are per file)
but all uploads are processed by the same Spark jobs, grouped by upload id.
The intake job writes one typed table per upload and a summary table below
the shared checkpoint folder, and skips uploads already written when it is
run again after a stop.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsight.functions.coerce import is_boolean_token, parse_timestamp, strip_ws
from tabsight.functions.stats import welch
from tabsight.operators import drift as D
from tabsight.operators import roles as R
from tabsight.sources import csv_lines as C
from tabsight.sources.names import unique_names
from tabsight.session import ensure_checkpointing, job_dir
from tabsight.sources.tables import read_table

TABLE = "upload_lines"
UPLOAD = ["upload_id"]


def parsed_uploads(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Headers, good lines and bad lines of all uploads."""
    lines = read_table(spark, tables_dir, TABLE)
    parts = C.parse_uploads(lines)
    parts["headers"] = parts["headers"].dropDuplicates(["upload_id"])
    return parts


def _cells(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    parts = parsed_uploads(spark, tables_dir)
    return C.cells(parts["good"], parts["headers"]), parts


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of every good data line with header names; missing-value tokens as NULL.

    Lines whose field count differs from their header's are written to a
    quarantine table (upload_id, line_no, n_fields, n_columns) below the
    shared checkpoint folder instead of being returned.
    """
    cells, parts = _cells(spark, tables_dir)
    quarantine = f"{job_dir(spark, 'csv_scan', os.path.abspath(tables_dir), fresh=True)}/quarantine"
    parts["bad"].write.mode("errorifexists").parquet(quarantine)
    return cells


def quarantined_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines whose field count differs from their header's."""
    return parsed_uploads(spark, tables_dir)["bad"]


def csv_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inferred type of every column of every upload."""
    cells, _ = _cells(spark, tables_dir)
    return C.column_types(cells).select("upload_id", "col_ordinal", "col_name", "n_values", "spark_type")


def upload_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness and exact distinct counts of every upload column."""
    cells, _ = _cells(spark, tables_dir)
    v = F.col("value")
    agg = cells.groupBy("upload_id", "col_ordinal", "col_name").agg(
        F.count(F.lit(1)).alias("count"), F.count_if(v.isNull()).alias("missing"), F.count_distinct(v).alias("n_unique"))
    return agg.select(
        "upload_id", "col_ordinal", "col_name", "count", "missing",
        F.round(F.col("missing") / F.col("count") * 100, 2).alias("missing_pct"), "n_unique",
        F.round(F.col("n_unique") / F.greatest(F.col("count") - F.col("missing"), F.lit(1)), 4).alias("unique_ratio"))


def upload_summary(cells: DataFrame, types: DataFrame | None = None) -> DataFrame:
    """A column summary per upload, in the shape :func:`tabsight.operators.roles.assign_roles` reads.

    ``types`` are the column types of the cells, where a job has them already.
    """
    types = (C.column_types(cells) if types is None else types).select("upload_id", "col_ordinal", "spark_type")
    typed = cells.join(types, ["upload_id", "col_ordinal"]).withColumn("tv", C.typed_value(F.col("value"), F.col("spark_type")))
    freq = typed.groupBy("upload_id", "col_ordinal", "col_name", "spark_type", "tv").agg(F.count(F.lit(1)).alias("n"))
    present = F.col("tv").isNotNull()
    is_str = F.col("spark_type") == "string"
    summary = freq.groupBy("upload_id", "col_ordinal", "col_name", "spark_type").agg(
        F.sum("n").alias("count"),
        F.coalesce(F.sum(F.when(~present, F.col("n"))), F.lit(0)).alias("missing"),
        F.count("tv").alias("n_unique"),
        F.try_divide(F.sum(F.when(present, F.length("tv") * F.col("n"))), F.sum(F.when(present, F.col("n")))).alias("mean_length"),
        F.bool_and(F.when(present & is_str, is_boolean_token("tv"))).alias("all_boolean"),
        F.coalesce(F.sum(F.when(present & is_str & parse_timestamp("tv").isNotNull(), F.col("n"))), F.lit(0)).alias("n_parsed"),
    )
    kind = F.when(F.col("spark_type").isin("bigint", "double"), "numeric").when(
        F.col("spark_type") == "boolean", "boolean").otherwise("string")
    return summary.select(
        "upload_id", F.col("col_name").alias("column"), F.col("col_ordinal").alias("ordinal"), kind.alias("kind"),
        "spark_type", "count", "missing", "n_unique", "mean_length", "all_boolean", "n_parsed",
        (F.col("count") - F.col("missing")).alias("n_values"))


def upload_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analysis role of every upload column after parsing and typing."""
    cells, _ = _cells(spark, tables_dir)
    roles = R.assign_roles(upload_summary(cells))
    return roles.select("upload_id", F.col("ordinal").cast("int").alias("col_ordinal"), F.col("column").alias("col_name"),
                        "spark_type", "n", "u", "role")


def revenue_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header fields of each upload that could carry revenue."""
    headers = parsed_uploads(spark, tables_dir)["headers"]
    cols = headers.select("upload_id", F.posexplode("names").alias("pos", "col_name"))
    return cols.where(R.revenue_candidate_flag(F.col("col_name"))).select(
        "upload_id", (F.col("pos") + 1).cast("int").alias("col_ordinal"), "col_name")


def upload_changes(spark: SparkSession, tables_dir: str, min_count: int = 20) -> DataFrame:
    """Every column of every upload against the previous upload with the same header names: type, gaps and mean.

    Means are tested where both columns are numbers.  A column without good lines has neither type nor share of gaps.
    """
    ensure_checkpointing(spark)
    lines = read_table(spark, tables_dir, TABLE)
    cells, parts = _cells(spark, tables_dir)
    at = lines.where("line_no = 1").groupBy("upload_id").agg(F.min("uploaded_at").alias("uploaded_at"))
    same_layout = Window.partitionBy("names").orderBy("uploaded_at", "upload_id")  # one row per upload
    pairs = parts["headers"].join(at, "upload_id").select(
        "upload_id", "names", F.lag("upload_id").over(same_layout).alias("previous_id")).where("previous_id is not null")
    columns = pairs.select("upload_id", "previous_id", F.posexplode("names").alias("at", "col_name")).select(
        "upload_id", "previous_id", (F.col("at") + 1).cast("int").alias("col_ordinal"), "col_name")

    x = strip_ws("value").try_cast("double")
    steady = F.min(x) == F.max(x)  # rounding in the sums would tell equal columns apart
    moments = cells.groupBy("upload_id", "col_ordinal").agg(
        F.count(x).alias("n"), F.when(steady, F.min(x)).otherwise(F.avg(x)).alias("mean"),
        F.when(steady, 0.0).otherwise(F.var_samp(x)).alias("var"))
    types = C.column_types(cells).select(
        "upload_id", "col_ordinal", F.col("spark_type").alias("type"), ((F.col("n_cells") - F.col("n_values")) / F.col("n_cells")).alias("missing"))
    known = types.join(moments, ["upload_id", "col_ordinal"])
    known = known.select("upload_id", "col_ordinal", F.struct("type", "missing", "n", "mean", "var").alias("of")).checkpoint()
    both = columns.join(known.withColumnRenamed("of", "b"), ["upload_id", "col_ordinal"], "left").join(
        known.select(F.col("upload_id").alias("previous_id"), "col_ordinal", F.col("of").alias("a")), ["previous_id", "col_ordinal"], "left")
    numbers = F.col("a.type").isin("bigint", "double") & F.col("b.type").isin("bigint", "double")
    tested = numbers & (F.col("a.n") >= min_count) & (F.col("b.n") >= min_count)
    p = welch(*[F.col(f"{side}.{c}") for side in "ab" for c in ("n", "mean", "var")])["p_value"]
    return both.withColumn("p", F.when(tested, p)).select(
        "upload_id", "col_ordinal", "col_name", "previous_id", F.col("a.type").alias("type_before"), F.col("b.type").alias("type_after"),
        F.col("a.missing").alias("missing_before"), F.col("b.missing").alias("missing_after"),
        F.when(tested, F.round("a.mean", 4)).alias("mean_before"), F.when(tested, F.round("b.mean", 4)).alias("mean_after"),
        F.round("p", 4).alias("p_value"), D.severity(F.col("p")).alias("severity")).orderBy("upload_id", "col_ordinal")


def _written(spark: SparkSession, manifest: str) -> DataFrame:
    """Upload ids already named in the manifest (empty before the first run)."""
    try:
        return spark.read.parquet(f"{manifest}/*").select("upload_id").distinct()
    except AnalysisException:
        return spark.createDataFrame([], "upload_id bigint")


def upload_intake(spark: SparkSession, tables_dir: str, parallelism: int = 4) -> DataFrame:
    """Every upload from raw lines to a typed table, with shape, suggested target and task.

    Uploads with the same header names and inferred types are written by one
    job into ``tables/layout=<layout>/attempt=<run>/upload_id=<id>`` (one typed
    table per upload).  ``manifest`` names the table of every finished upload,
    ``lines/run=<run>`` holds the parsed lines, ``quarantine/run=<run>`` the bad
    ones and ``summary/run=<run>`` this summary, all under one folder per input.
    Uploads already in the manifest are not written again, and nothing written
    by an earlier run is removed: an interrupted write leaves an attempt that
    the manifest never names.
    """
    run = uuid.uuid4().hex[:12]
    root = job_dir(spark, "upload_intake", os.path.abspath(tables_dir))
    parts = parsed_uploads(spark, tables_dir)
    first_lines = parts["first_lines"].cache()
    first_lines.count()  # with their size known, few headers are sent to the lines instead of shuffling the lines
    headers = parts["headers"].cache()
    types = C.column_types(C.cells(parts["good"], headers)).cache()

    # Each upload's layout (header names and inferred types, in order) as one
    # value; only the distinct layouts reach the driver, never per-upload rows.
    layouts = (
        headers.select("upload_id", F.posexplode("names").alias("pos", "col_name"))
        .join(types.select("upload_id", (F.col("col_ordinal") - 1).alias("pos"), "stored_type"), ["upload_id", "pos"], "left")
        .groupBy("upload_id")
        .agg(F.sort_array(F.collect_list(F.struct("pos", "col_name", F.coalesce("stored_type", F.lit("string")).alias("t"))))
             .alias("cols"))
        .withColumn("layout", F.sha1(F.to_json("cols")).substr(1, 12))
    ).cache()
    manifest = f"{root}/manifest"
    pending = layouts.join(_written(spark, manifest), "upload_id", "left_anti").cache()
    distinct_layouts = {r["layout"]: [(c["col_name"], c["t"]) for c in r["cols"]]
                        for r in pending.dropDuplicates(["layout"]).select("layout", "cols").collect()}

    # Stored by layout, so that the typed tables of a layout read no other lines.
    data = parts["data"].join(layouts.select("upload_id", "layout"), "upload_id", "left")
    data.write.mode("errorifexists").partitionBy("ok", "layout").parquet(f"{root}/lines/run={run}")
    data = spark.read.schema(data.schema).parquet(f"{root}/lines/run={run}")
    good, bad = C.good_and_bad(data)

    def write_layout(item: tuple[str, list[tuple[str, str]]]) -> None:
        tag, columns = item
        names = unique_names([n for n, _ in columns])
        path = f"{root}/tables/layout={tag}/attempt={run}"
        members = pending.where(F.col("layout") == tag).select("upload_id")
        rows = C.good_and_bad(data.where(F.col("layout") == tag))[0].join(members, "upload_id", "left_semi")
        typed = rows.select("upload_id", "line_no", *[
            C.typed_column(C.missing_to_null(F.col("fields")[i]), kind).alias(name)
            for i, (name, (_, kind)) in enumerate(zip(names, columns))])
        typed.write.mode("errorifexists").partitionBy("upload_id").parquet(path)
        entries = members.select("upload_id", F.concat(F.lit(f"{path}/upload_id="), F.col("upload_id").cast("string")).alias("path"))
        entries.write.mode("errorifexists").parquet(f"{manifest}/layout-{tag}-{run}")

    # One job per distinct layout, not per upload.
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        list(pool.map(write_layout, distinct_layouts.items()))
    bad.write.mode("errorifexists").parquet(f"{root}/quarantine/run={run}")

    roles = R.assign_roles(upload_summary(C.cells(good, headers), types)).cache()  # read for the scores and for the tables
    tasks = R.suggest_task(roles, UPLOAD, fallback=False)
    counts = good.groupBy("upload_id").agg(F.count(F.lit(1)).alias("n_rows"))
    bad_counts = bad.groupBy("upload_id").agg(F.count(F.lit(1)).alias("n_bad_lines"))
    summary = (
        headers.select("upload_id", "file_name", F.col("n_columns").cast("int").alias("n_columns"))
        .join(counts, "upload_id", "left").join(bad_counts, "upload_id", "left").join(tasks, "upload_id", "left")
        .select("upload_id", "file_name", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), "n_columns",
                F.coalesce("n_bad_lines", F.lit(0)).cast("bigint").alias("n_bad_lines"),
                F.col("target").alias("target_column"), F.coalesce("problem_type", F.lit("unknown")).alias("problem_type"),
                F.coalesce("confidence", F.lit(0.0)).alias("confidence"))
    )
    summary.write.mode("errorifexists").parquet(f"{root}/summary/run={run}")
    for kept in (roles, pending, layouts, types, headers, first_lines):
        kept.unpersist()
    return spark.read.parquet(f"{root}/summary/run={run}").orderBy("upload_id")
