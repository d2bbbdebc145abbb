"""Column profiles of any DataFrame: completeness, summaries, outliers, top values.

Wide tables are profiled with a handful of jobs, not one job per column:

* one ``(column, value)`` frequency table (all columns stacked as text, one
  shuffle with map-side partial aggregation, so hot values collapse before the
  shuffle) gives counts, missing cells, exact distinct counts, top values,
  yes/no and date sniffing for every column;
* one wide aggregate over the typed columns gives means, deviations, extremes
  and skewness;
* quantiles come from :mod:`tabsight.operators.quantiles`.

NaN is treated as missing everywhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsight.functions.coerce import as_double, col_of, is_boolean_token, kind_of, parse_timestamp, strip_ws
from tabsight.functions.stats import adjusted_skewness, pearson
from tabsight.operators.quantiles import exact_quantiles


def column_kinds(df: DataFrame) -> list[tuple[str, int, str]]:
    """(name, 1-based ordinal, physical kind) for every column, from the schema."""
    return [(f.name, i + 1, kind_of(f.dataType)) for i, f in enumerate(df.schema.fields)]


def _as_text(name: str, kind: str, dtype) -> Column:
    c = col_of(name)
    if kind == "numeric":
        if dtype.typeName() in ("double", "float"):
            return as_double(c).cast("string")
        return c.cast("string")
    return c.cast("string")


def frequencies(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count of every distinct value of every column: ``column, ordinal, kind, value, n``.

    ``value`` is the text form (NULL for missing cells, NaN included); a NULL
    ``value`` row carries the missing count.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    chosen = [
        (name, ordinal, kind) for name, ordinal, kind in column_kinds(df)
        if kind != "other" and (columns is None or name in columns)
    ]
    cells = F.array(*[
        F.struct(F.lit(name).alias("column"), F.lit(ordinal).alias("ordinal"), F.lit(kind).alias("kind"),
                 _as_text(name, kind, fields[name]).alias("value"))
        for name, ordinal, kind in chosen
    ])
    return (
        df.select(F.inline(cells))
        .groupBy("column", "ordinal", "kind", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def column_summary(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per-column facts from the frequency table.

    ``column, ordinal, kind, count, missing, n_unique, top_value, top_count,
    mean_length, all_boolean, n_tokens, n_parsed``.  ``count`` counts every row;
    ``n_unique`` counts exact distinct non-missing values.
    """
    freq = frequencies(df, columns)
    present = F.col("value").isNotNull()
    token = F.when(present & (F.col("kind") == "string"), F.upper(strip_ws("value")))
    parsed = F.when(present & (F.col("kind") == "string"), parse_timestamp("value"))
    summary = freq.groupBy("column", "ordinal", "kind").agg(
        F.sum("n").alias("count"),
        F.coalesce(F.sum(F.when(~present, F.col("n"))), F.lit(0)).alias("missing"),
        F.count("value").alias("n_unique"),
        F.min_by(F.col("value"), F.when(present, F.struct((-F.col("n")).alias("k"), F.col("value").alias("v")))).alias("top_value"),
        F.max(F.when(present, F.col("n"))).alias("top_count"),
        F.try_divide(F.sum(F.when(present, F.length("value") * F.col("n"))), F.sum(F.when(present, F.col("n")))).alias("mean_length"),
        F.bool_and(F.when(present, is_boolean_token("value"))).alias("all_boolean"),
        F.count_distinct(token).alias("n_tokens"),
        F.coalesce(F.sum(F.when(parsed.isNotNull(), F.col("n"))), F.lit(0)).alias("n_parsed"),
    )
    return summary.withColumn("n_values", F.col("count") - F.col("missing"))


def completeness(summary: DataFrame) -> DataFrame:
    """Rows, missing cells, exact distinct values and their ratios per column."""
    return summary.select(
        "column",
        "count",
        "missing",
        F.round(F.col("missing") / F.col("count") * 100, 2).alias("missing_pct"),
        "n_unique",
        F.round(F.col("n_unique") / F.greatest(F.col("count") - F.col("missing"), F.lit(1)), 4).alias("unique_ratio"),
        "ordinal",
    )


def top_values(summary: DataFrame, kinds: Sequence[str] = ("string",)) -> DataFrame:
    """Most frequent value per column (ties to the smallest in byte order), count and share."""
    return summary.where(F.col("kind").isin(*kinds)).select(
        "column",
        "top_value",
        "top_count",
        F.round(F.try_divide(F.col("top_count"), F.col("n_values")) * 100, 2).alias("top_pct"),
        "ordinal",
    )


def detect_boolean(summary: DataFrame) -> DataFrame:
    """Whether each text column holds only yes/no tokens (case and padding ignored)."""
    return summary.where(F.col("kind") == "string").select(
        "column",
        F.col("n_values"),
        F.col("n_tokens").alias("n_distinct_tokens"),
        ((F.col("n_values") > 0) & F.coalesce(F.col("all_boolean"), F.lit(False))).alias("is_boolean"),
        "ordinal",
    )


def detect_datetime(summary: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Share of each text column's values that parse as dates, over all rows."""
    share = F.try_divide(F.col("n_parsed"), F.col("n_values"))
    return summary.where(F.col("kind") == "string").select(
        "column",
        "n_values",
        "n_parsed",
        F.round(share, 4).alias("parsed_share"),
        F.coalesce(share > threshold, F.lit(False)).alias("is_datetime"),
        "ordinal",
    )


def numeric_columns(df: DataFrame) -> list[str]:
    """Columns of numeric physical type (booleans excluded), in table order."""
    return [name for name, _, kind in column_kinds(df) if kind == "numeric"]


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(c).alias("column"), as_double(c).alias("value")) for c in columns])
    return df.select(F.inline(cells))


def numeric_summary(df: DataFrame, columns: Sequence[str] | None = None, digits: int = 4) -> DataFrame:
    """n, mean, median, sample std, min, max and adjusted skewness per numeric column."""
    columns = list(columns) if columns is not None else numeric_columns(df)
    if not columns:
        return df.sparkSession.createDataFrame([], "column string, n bigint, mean double, median double, std double, min double, max double, skewness double")
    moments = []
    for c in columns:
        x = as_double(c)
        moments.append(F.struct(
            F.lit(c).alias("column"),
            F.count(x).alias("n"),
            F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("std"),
            F.stddev_pop(x).alias("std_pop"),
            F.min(x).alias("min"),
            F.max(x).alias("max"),
            F.skewness(x).alias("g1"),
        ))
    stats = df.agg(F.array(*moments).alias("m")).select(F.inline("m"))
    med = exact_quantiles(_long_values(df, columns), ["column"], [0.5]).select(
        "column", F.col("quantiles")[0].alias("median"))
    out = stats.join(med, on="column", how="left")
    skew = adjusted_skewness(F.col("g1"), F.col("n"), F.col("std_pop"))
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column"))

    def r(e: Column) -> Column:
        return F.round(e, digits)

    return out.select(
        "column", "n", r(F.col("mean")).alias("mean"), r(F.col("median")).alias("median"),
        r(F.col("std")).alias("std"), r(F.col("min")).alias("min"), r(F.col("max")).alias("max"),
        r(skew).alias("skewness"), order.alias("ordinal"),
    )


def iqr_outliers(df: DataFrame, columns: Sequence[str] | None = None, factor: float = 1.5) -> DataFrame:
    """Quartiles, 1.5 x IQR fences and the count of values strictly outside them per column."""
    columns = list(columns) if columns is not None else numeric_columns(df)
    values = _long_values(df, columns)
    quart = exact_quantiles(values, ["column"], [0.25, 0.75]).select(
        "column", "n", F.col("quantiles")[0].alias("q1"), F.col("quantiles")[1].alias("q3"))
    found = count_outside_fences(values, quart, factor, ["column"])
    # Columns without a single value still get their row (statistics NULL, no outliers).
    listed = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column string, __o int")
    out = listed.join(found, "column", "left").orderBy("__o")
    return out.select("column", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "q1", "q3", "lower", "upper",
                      F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers"))


def count_outside_fences(values: DataFrame, quart: DataFrame, factor: float, groups: list[str]) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    fences = quart.select(
        *groups, "n", "q1", "q3",
        (F.col("q1") - factor * iqr).alias("lower"),
        (F.col("q3") + factor * iqr).alias("upper"),
    )
    # One fence row per group; adaptive execution broadcasts it when it is small.
    flagged = values.where(F.col("value").isNotNull()).join(fences.select(*groups, "lower", "upper"), on=groups)
    counts = flagged.groupBy(*groups).agg(
        F.count_if((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))).alias("raw_outliers"))
    out = fences.join(counts, on=groups, how="left")
    outliers = F.when((F.col("n") < 4) | (F.col("q1") == F.col("q3")), F.lit(0)).otherwise(F.coalesce("raw_outliers", F.lit(0)))
    return out.select(*groups, "n", "q1", "q3", "lower", "upper", outliers.cast("bigint").alias("outliers"))


def correlation_matrix(df: DataFrame, columns: Sequence[str], digits: int = 3) -> DataFrame:
    """Pairwise-complete Pearson correlation for every ordered pair, diagonal included."""
    columns = list(columns)
    if not columns:
        return df.sparkSession.createDataFrame([], "col_a string, col_b string, r double")
    pairs = []
    for i, a in enumerate(columns):
        for b in columns[i:]:
            pairs.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), pearson(as_double(a), as_double(b)).alias("r")))
    upper = df.agg(F.array(*pairs).alias("p")).select(F.inline("p"))
    both = upper.select(F.col("a").alias("col_a"), F.col("b").alias("col_b"), "r").unionByName(
        upper.where(F.col("a") != F.col("b")).select(F.col("b").alias("col_a"), F.col("a").alias("col_b"), "r"))
    return both.select("col_a", "col_b", F.round("r", digits).alias("r"))


def missing_ranking(summary: DataFrame) -> DataFrame:
    """Columns ranked by missing share, smallest first, ties in table order."""
    share = F.col("missing") / F.col("count")
    w = Window.orderBy(share, F.col("ordinal"))  # one row per column: a tiny table
    return summary.select(
        "column", F.round(share * 100, 2).alias("missing_pct"), F.row_number().over(w).alias("rank"))


def histogram(df: DataFrame, column: str, bins: int = 40) -> DataFrame:
    """Counts in ``bins`` equal-width bins over [min, max]; the maximum falls in the last bin."""
    x = as_double(column)
    spark = df.sparkSession
    rng = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    lo, hi = rng["lo"], rng["hi"]
    spine = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return spine.select("bin", F.lit(None).cast("double").alias("bin_lo"), F.lit(None).cast("double").alias("bin_hi"), F.lit(0).cast("bigint").alias("count"))
    width = (hi - lo) / bins
    if width > 0:
        b = F.least(F.floor((x - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    else:
        b = F.lit(1)
    counts = df.where(x.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    return spine.join(counts, on="bin", how="left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("bin_lo"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_hi"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def kde_curve(df: DataFrame, column: str, points: int = 200, bins: int = 40) -> DataFrame:
    """Gaussian density (Scott's bandwidth) at evenly spaced points, scaled to histogram counts.

    Values are first reduced to (distinct value, count) with map-side partial
    aggregation; each distinct value then meets the fixed grid of points (a
    literal array, generated in place) and a grouped sum per point adds the
    weighted kernels, so the curve costs a pass over the data plus
    points x distinct values of arithmetic, with map-side partial sums.
    """
    x = as_double(column)
    st = df.agg(F.count(x).alias("n"), F.min(x).alias("lo"), F.max(x).alias("hi"), F.stddev_samp(x).alias("sd")).first()
    spark = df.sparkSession
    schema = "point int, x double, y double"
    n, lo, hi, sd = st["n"], st["lo"], st["hi"], st["sd"]
    if n is None or n < 2 or sd is None or sd == 0 or lo == hi:
        return spark.createDataFrame([], schema)
    h = sd * n ** (-1 / 5)
    grid = [lo + (hi - lo) * i / (points - 1) for i in range(points)]
    distinct = df.where(x.isNotNull()).groupBy(x.alias("v")).agg(F.count(F.lit(1)).cast("double").alias("w"))
    points_col = F.array(*[F.struct(F.lit(i + 1).alias("point"), F.lit(g).alias("x")) for i, g in enumerate(grid)])
    pairs = distinct.select("v", "w", F.inline(points_col))
    u = (F.col("x") - F.col("v")) / F.lit(h)
    scale = (hi - lo) / bins / (h * (2 * 3.141592653589793) ** 0.5)
    return pairs.groupBy("point", "x").agg((F.sum(F.col("w") * F.exp(-u * u / 2)) * F.lit(scale)).alias("y")).select(
        F.col("point").cast("int").alias("point"), "x", "y")


def top_categories(df: DataFrame, columns: Sequence[str], k: int = 15) -> DataFrame:
    """The ``k`` most frequent values of each column, ties to the smaller value."""
    freq = frequencies(df, columns).where(F.col("value").isNotNull())
    return top_k_per_group(freq, ["column"], [F.desc("n"), F.asc("value")], k, "value").select(
        "column", "rank", "value", "n")


def top_k_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int, spread_by: str, buckets: int = 64
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with a ``rank`` column.

    A group may hold millions of distinct values, so the rows are first cut by
    a hash of ``spread_by`` into ``buckets`` slices; each slice keeps its own top
    ``k`` and only those (at most ``k * buckets`` per group) meet in the final
    ranking.
    """
    salt = F.pmod(F.xxhash64(F.col(spread_by)), F.lit(buckets))
    pre = df.withColumn("__salt", salt).withColumn("__r", F.row_number().over(
        Window.partitionBy(*groups, "__salt").orderBy(*order))).where(F.col("__r") <= k)
    final = Window.partitionBy(*groups).orderBy(*order)
    return pre.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k).drop("__salt", "__r")


def target_distribution(df: DataFrame, label: str) -> DataFrame:
    """Class counts of a label with shares, number of classes and the majority class."""
    counts = df.where(col_of(label).isNotNull()).groupBy(col_of(label).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy()  # one row per class
    ranked = counts.withColumn("total", F.sum("n").over(w)).withColumn("n_classes", F.count(F.lit(1)).over(w).cast("int"))
    top = Window.orderBy(F.desc("n"), F.asc("label"))
    return ranked.select(
        "label", "n", F.round(F.col("n") / F.col("total"), 4).alias("share"), "n_classes",
        (F.row_number().over(top) == 1).alias("is_majority"))
