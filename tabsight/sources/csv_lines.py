"""Uploaded CSV files stored as raw text lines, parsed and typed in Spark.

Each upload is one file; line 1 is its header.  A line is split at commas
outside double quotes (a quoted field loses its outer quotes and a doubled
quote becomes one), which handles every file without a line break inside a
field.  Data lines whose field count differs from the header's are set aside
in a quarantine table instead of failing the upload.  Cells equal to a
missing-value token become NULL, and each column's type is inferred from all
of its values the way a CSV reader with type inference would: bigint, else
double, else boolean, else string.

Everything is expressed with built-in functions (a quote-aware regular
expression, ``transform``, ``posexplode``), so parsing runs in the JVM
on every executor; a header is joined to its lines by upload id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsight.functions.coerce import INTEGER_PATTERN, strip_ws
from tabsight.functions.tokens import CSV_BOOLEAN_LITERALS, MISSING_TOKENS

# A comma and the field after it, which ends at the next comma outside quotes; an open quote runs to the end of the line.
# Possessive repeats never go back, so wide lines take linear time and no deep stack.
COMMA_AND_FIELD = r',(?:[^",]++|"[^"]*+(?:"|\z))*+'
# Decimal number with optional sign, point and exponent; surrounding spaces allowed.
DECIMAL_WITH_SPACES = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"


def split_fields(line: Column) -> Column:
    """The fields of one CSV line, quotes removed and doubled quotes undone."""
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(COMMA_AND_FIELD), F.lit(0))
    raw = F.transform(found, lambda f: F.substring(f, 2, 2**31 - 1))

    def unquote(f: Column) -> Column:
        quoted = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
        body = F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')
        return F.when(quoted, body).otherwise(f)

    return F.transform(raw, unquote)


def missing_to_null(value: Column) -> Column:
    """NULL when the whole field equals a missing-value token (exact, case-sensitive)."""
    return F.when(~value.isin(*MISSING_TOKENS), value)


def parse_uploads(lines: DataFrame) -> dict[str, DataFrame]:
    """Parse raw upload lines.

    Returns ``headers`` (upload_id, file_name, names array, n_columns),
    ``good`` (upload_id, line_no, fields) for data lines with the header's field
    count, and ``bad`` (upload_id, line_no, n_fields, n_columns) for the rest.
    A job that reads lines more than once can store ``data``, which holds both,
    and divide it by :func:`good_and_bad`.  ``first_lines`` are the headers as
    ``data`` joins them: an upload whose first line comes twice has two.
    """
    parsed = lines.select("upload_id", "file_name", "line_no", split_fields(F.col("line")).alias("fields"))
    headers = parsed.where(F.col("line_no") == 1).select(
        "upload_id", "file_name",
        F.transform("fields", lambda f: strip_ws(f)).alias("names"),
        F.size("fields").alias("n_columns"))
    data = parsed.where(F.col("line_no") > 1).select("upload_id", "line_no", "fields").join(
        headers.select("upload_id", "n_columns"), "upload_id").withColumn("ok", F.size("fields") == F.col("n_columns"))
    good, bad = good_and_bad(data)
    return {"headers": headers, "good": good, "bad": bad, "data": data, "first_lines": headers}


def good_and_bad(data: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``good`` and the ``bad`` lines among the ``data`` of :func:`parse_uploads`."""
    good = data.where("ok").select("upload_id", "line_no", "fields")
    bad = data.where("not ok").select("upload_id", "line_no", F.size("fields").alias("n_fields"), "n_columns")
    return good, bad


def cells(good: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per good data line and header field: upload_id, line_no, col_ordinal, col_name, value."""
    joined = good.join(headers.select("upload_id", "names"), "upload_id")
    exploded = joined.select("upload_id", "line_no", F.posexplode(F.arrays_zip("names", "fields")).alias("pos", "nf"))
    return exploded.select(
        "upload_id", "line_no", (F.col("pos") + 1).cast("int").alias("col_ordinal"),
        F.col("nf.names").alias("col_name"), missing_to_null(F.col("nf.fields")).alias("value"))


def column_types(cell_table: DataFrame) -> DataFrame:
    """Inferred type per upload column: ``upload_id, col_ordinal, col_name, n_values, n_cells, spark_type, stored_type``.

    ``stored_type`` is the type that holds every value: string for integers beyond 64 bits, else ``spark_type``.
    """
    v = F.col("value")
    present = v.isNotNull()
    agg = cell_table.groupBy("upload_id", "col_ordinal", "col_name").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.count(v).alias("n_values"),
        F.coalesce(F.bool_and(F.when(present, v.rlike(INTEGER_PATTERN))), F.lit(True)).alias("all_int"),
        F.coalesce(F.bool_and(F.when(present, v.try_cast("bigint").isNotNull())), F.lit(True)).alias("fits"),
        F.coalesce(F.bool_and(F.when(present, v.rlike(DECIMAL_WITH_SPACES))), F.lit(True)).alias("all_num"),
        F.coalesce(F.bool_and(F.when(present, v.isin(*CSV_BOOLEAN_LITERALS))), F.lit(True)).alias("all_bool"),
    )
    full = F.col("n_values") == F.col("n_cells")
    spark_type = (
        F.when(F.col("n_cells") == 0, "string")
        .when(full & F.col("all_int"), "bigint")
        .when(F.col("all_num"), "double")
        .when(full & F.col("all_bool"), "boolean")
        .otherwise("string")
    )
    stored_type = F.when((F.col("spark_type") == "bigint") & ~F.col("fits"), "string").otherwise(F.col("spark_type"))
    return agg.withColumn("spark_type", spark_type).select(
        "upload_id", "col_ordinal", "col_name", "n_values", "n_cells", "spark_type", stored_type.alias("stored_type"))


def typed_value(value: Column, spark_type: str | Column) -> Column:
    """The value as the inferred type would hold it, in text form (for exact distinct counts)."""
    t = spark_type if isinstance(spark_type, Column) else F.lit(spark_type)
    return (
        F.when(t == "bigint", F.coalesce(value.try_cast("bigint").cast("string"), value))
        .when(t == "double", strip_ws(value).try_cast("double").cast("string"))
        .when(t == "boolean", F.lower(value))
        .otherwise(value)
    )


def typed_column(value: Column, spark_type: str) -> Column:
    """The value cast to its inferred type."""
    if spark_type == "bigint":
        return value.try_cast("bigint")
    if spark_type == "double":
        return strip_ws(value).try_cast("double")
    if spark_type == "boolean":
        return F.lower(value) == "true"
    return value
