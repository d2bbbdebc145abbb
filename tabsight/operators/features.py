"""Feature preparation as a Spark ML Estimator / Model pair.

The prepared matrix has two parts, in this order:

* numeric and yes/no columns: yes/no text is mapped to 1/0, NaN is missing,
  missing values are filled with the training median and the column is
  z-scored with the training mean and population standard deviation (a
  constant column becomes 0);
* categorical columns: missing values are filled with the training mode (ties
  to the smallest value) and the values are numbered 0.. in sorted order
  (numeric order for number columns, byte order for text); values unseen in
  training get -1.  Codes are not scaled, so trees see them as ordered values.

Because :class:`Preparation` is an ``Estimator``, a ``Pipeline`` of it and a
learner refits the preparation inside every cross-validation fold, and scoring
perturbed rows reuses the fitted statistics instead of refitting them.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tabsight.functions.coerce import as_double, col_of, null_nan, yes_no
from tabsight.operators.quantiles import exact_quantiles

FEATURES = "features"


@dataclass(frozen=True)
class FeatureSpec:
    """Which raw columns feed the matrix, grouped by treatment, each in table order."""

    numeric: tuple[str, ...] = ()
    yes_no: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()
    numeric_categorical: tuple[str, ...] = field(default=())

    @property
    def scaled(self) -> tuple[str, ...]:
        return self.numeric + self.yes_no

    @property
    def names(self) -> tuple[str, ...]:
        return self.scaled + self.categorical

    def to_json(self) -> str:
        return json.dumps({"numeric": self.numeric, "yes_no": self.yes_no, "categorical": self.categorical,
                           "numeric_categorical": self.numeric_categorical})

    @staticmethod
    def from_json(text: str) -> "FeatureSpec":
        d = json.loads(text)
        return FeatureSpec(tuple(d["numeric"]), tuple(d["yes_no"]), tuple(d["categorical"]),
                           tuple(d.get("numeric_categorical", ())))


def spec_from_roles(df: DataFrame, roles: Sequence[tuple[str, str]], target: str, exclude: Sequence[str] = ()) -> FeatureSpec:
    """Feature columns from ``(column, role)`` pairs: drop the target, ids, dates, text and
    columns without values (role rows must carry that information upstream)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    numeric, yes, cat, numcat = [], [], [], []
    for name, role in roles:
        if name == target or name in exclude or role in ("id", "datetime", "text"):
            continue
        if role == "numeric":
            numeric.append(name)
        elif role == "boolean":
            if isinstance(types[name], NumericType):
                numeric.append(name)
            else:
                yes.append(name)
        elif role == "categorical":
            cat.append(name)
            if isinstance(types[name], NumericType):
                numcat.append(name)
    # Yes/no and numeric columns share the scaled block, in table order.
    order = {f.name: i for i, f in enumerate(df.schema.fields)}
    scaled = sorted(numeric + yes, key=order.get)
    return FeatureSpec(
        numeric=tuple(c for c in scaled if c in numeric),
        yes_no=tuple(c for c in scaled if c in yes),
        categorical=tuple(cat),
        numeric_categorical=tuple(numcat),
    )


def raw_scaled_value(c: str, spec: FeatureSpec) -> Column:
    """The raw value of a scaled-block column as double (yes/no mapped to 1/0, NaN as NULL)."""
    return yes_no(c) if c in spec.yes_no else as_double(c)


def category_text(c: str, spec: FeatureSpec) -> Column:
    """Categorical value as exact text (numbers without a trailing .0 for integer types)."""
    return col_of(c).cast("string")


def fit_statistics(df: DataFrame, spec: FeatureSpec) -> dict:
    """Medians, means, population deviations, modes and dictionaries over ``df``'s rows."""
    state: dict = {"median": {}, "mean": {}, "std": {}, "mode": {}, "codes": {}}
    if spec.scaled:
        cells = F.array(*[F.struct(F.lit(c).alias("column"), raw_scaled_value(c, spec).alias("value")) for c in spec.scaled])
        long = df.select(F.inline(cells))
        moments = {r["column"]: r for r in long.groupBy("column").agg(
            F.count(F.lit(1)).alias("rows"), F.count("value").alias("n"), F.avg("value").alias("mean"),
            F.var_pop("value").alias("var"), F.min("value").alias("min"), F.max("value").alias("max")).collect()}
        med = exact_quantiles(long, ["column"], [0.5]).collect()
        state["median"] = {r["column"]: r["quantiles"][0] for r in med}
        for c in spec.scaled:
            m = moments.get(c)
            median = state["median"].get(c)
            if m is None or m["n"] == 0:
                state["mean"][c], state["std"][c] = None, None
                continue
            if m["min"] == m["max"]:  # rounding in the sums would leave a tiny deviation
                state["mean"][c], state["std"][c] = m["min"], 0.0
                continue
            # Moments of the filled column from those of its values: the k missing
            # cells all take the median (exact pooled mean and variance).
            rows, n, mean, var = m["rows"], m["n"], m["mean"], m["var"] or 0.0
            k = rows - n
            filled_mean = (n * mean + k * median) / rows
            m2 = var * n + n * (mean - filled_mean) ** 2 + k * (median - filled_mean) ** 2
            state["mean"][c] = filled_mean
            state["std"][c] = (m2 / rows) ** 0.5
    if spec.categorical:
        cells = F.array(*[
            F.struct(F.lit(c).alias("column"), category_text(c, spec).alias("value"),
                     (col_of(c).cast("double") if c in spec.numeric_categorical else F.lit(None).cast("double")).alias("num"))
            for c in spec.categorical
        ])
        freq = df.select(F.inline(cells)).where(F.col("value").isNotNull()).groupBy("column", "value", "num").agg(
            F.count(F.lit(1)).alias("n"))
        rows = freq.limit(DICTIONARY_LIMIT + 1).collect()
        if len(rows) > DICTIONARY_LIMIT:
            sizes = {r["column"]: r["k"] for r in freq.groupBy("column").agg(F.count(F.lit(1)).alias("k")).collect()}
            large = [c for c in spec.categorical if sizes.get(c, 0) > DICTIONARY_LIMIT]
            state["tables"] = _dictionary_tables(freq, large, spec)
            for c in large:
                state["mode"][c] = state["tables"][c]["mode"]
                state["codes"][c] = {}
            rows = freq.where(~F.col("column").isin(*large)).collect()
        by_col: dict[str, list] = {c: [] for c in spec.categorical}
        for r in rows:
            by_col[r["column"]].append((r["value"], r["num"], r["n"]))
        for c in spec.categorical:
            if c in state.get("tables", {}):
                continue
            values = by_col[c]
            if not values:
                state["mode"][c] = None
                state["codes"][c] = {}
                continue
            numeric = c in spec.numeric_categorical
            sort_key = (lambda v: (v[1], v[0])) if numeric else (lambda v: v[0].encode("utf-8"))
            ordered = sorted(values, key=sort_key)
            best = max(v[2] for v in values)
            state["mode"][c] = next(v[0] for v in ordered if v[2] == best)
            state["codes"][c] = {v[0]: i for i, v in enumerate(ordered)}
    return state


# Categories of one column held as literals in the plan, whose size and compile
# time grow with them.  Larger dictionaries are numbered in Spark, stored as
# tables and applied with a join.
DICTIONARY_LIMIT = 500


def _dictionary_tables(freq: DataFrame, columns: list[str], spec: FeatureSpec) -> dict:
    """Number the values of high-cardinality columns in Spark and store each dictionary as a table.

    Returns, per column, the stored path and the mode (most frequent value, ties
    to the smallest).  Numbering uses the distributed row numbering, so no task
    holds a whole dictionary.
    """
    from tabsight.operators.ordered import row_numbers
    from tabsight.session import job_dir

    spark = freq.sparkSession
    out = {}
    for c in columns:
        part = freq.where(F.col("column") == c).select("value", "num", "n")
        order = ["num", "value"] if c in spec.numeric_categorical else ["value"]
        numbered = row_numbers(part, order_by=order, name="__code")
        path = f"{job_dir(spark, 'category_codes', c, fresh=True)}/codes"
        numbered.select("value", (F.col("__code") - 1).cast("double").alias("code")).write.parquet(path)
        best = part.agg(F.min_by("value", F.struct((-F.col("n")).alias("k"), "num", "value")).alias("mode")).first()
        out[c] = {"path": path, "mode": best["mode"]}
    return out


class _PrepParams(Params):
    spec_json = Param(Params._dummy(), "spec_json", "feature spec as JSON", typeConverter=TypeConverters.toString)
    output_col = Param(Params._dummy(), "output_col", "name of the features column", typeConverter=TypeConverters.toString)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(spec_json=FeatureSpec().to_json(), output_col=FEATURES)

    @property
    def spec(self) -> FeatureSpec:
        text = self.getOrDefault(self.spec_json)
        cached = self.__dict__.get("_spec_cache")
        if cached is None or cached[0] != text:
            cached = (text, FeatureSpec.from_json(text))
            self.__dict__["_spec_cache"] = cached
        return cached[1]


class Preparation(Estimator, _PrepParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits fill values, scaling and category numbering (see module docstring)."""

    @keyword_only
    def __init__(self, *, spec_json: str | None = None, output_col: str | None = None) -> None:
        super().__init__()
        kwargs = self._input_kwargs
        self._set(**{k: v for k, v in kwargs.items() if v is not None})

    @staticmethod
    def of(spec: FeatureSpec, output_col: str = FEATURES) -> "Preparation":
        return Preparation(spec_json=spec.to_json(), output_col=output_col)

    def _fit(self, dataset: DataFrame) -> "PreparedModel":
        state = fit_statistics(dataset, self.spec)
        model = PreparedModel(spec_json=self.getOrDefault(self.spec_json), output_col=self.getOrDefault(self.output_col),
                              state_json=json.dumps(state))
        return model


class PreparedModel(Model, _PrepParams, DefaultParamsReadable, DefaultParamsWritable):
    """Applies fitted preparation; adds an ``array<double>`` and a vector features column."""

    state_json = Param(Params._dummy(), "state_json", "fitted statistics as JSON", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, spec_json: str | None = None, output_col: str | None = None, state_json: str | None = None) -> None:
        super().__init__()
        self._setDefault(state_json="{}")
        kwargs = self._input_kwargs
        self._set(**{k: v for k, v in kwargs.items() if v is not None})

    @property
    def state(self) -> dict:
        text = self.getOrDefault(self.state_json)
        cached = self.__dict__.get("_state_cache")
        if cached is None or cached[0] != text:
            cached = (text, json.loads(text))
            self.__dict__["_state_cache"] = cached
        return cached[1]

    def scaled_expr(self, c: str, raw: Column | None = None) -> Column:
        """Filled and z-scored value of a scaled-block column (optionally from a changed raw value)."""
        st = self.state
        spec = self.spec
        value = null_nan(raw) if raw is not None else raw_scaled_value(c, spec)
        med, mean, std = st["median"].get(c), st["mean"].get(c), st["std"].get(c)
        filled = F.coalesce(value, F.lit(med).cast("double"))
        if std is None or std == 0 or mean is None:
            return F.lit(0.0)
        return (filled - F.lit(mean)) / F.lit(std)

    def with_codes(self, dataset: DataFrame) -> DataFrame:
        """Attach the codes of high-cardinality columns (joined from their stored dictionaries).

        Returns ``dataset`` unchanged when every dictionary is small enough to be
        held in the plan, which is the usual case.
        """
        tables = self.state.get("tables", {})
        out = dataset
        for c, info in tables.items():
            if f"__code_{c}" in out.columns:
                continue
            codes = out.sparkSession.read.parquet(info["path"]).select(
                F.col("value").alias(f"__key_{c}"), F.col("code").alias(f"__code_{c}"))
            keyed = out.withColumn(f"__key_{c}", F.coalesce(category_text(c, self.spec), F.lit(info["mode"])))
            out = keyed.join(codes, f"__key_{c}", "left").drop(f"__key_{c}")
        return out

    def code_expr(self, c: str) -> Column:
        """Category number of a categorical column (mode fill, -1 when unseen)."""
        st = self.state
        if c in st.get("tables", {}):
            return F.coalesce(F.col(f"__code_{c}"), F.lit(-1.0))
        codes = st["codes"].get(c, {})
        mode = st["mode"].get(c)
        value = F.coalesce(category_text(c, self.spec), F.lit(mode))
        if not codes:
            return F.lit(-1.0)
        mapping = F.create_map(*[x for k, v in codes.items() for x in (F.lit(k), F.lit(float(v)))])
        return F.coalesce(F.try_element_at(mapping, value), F.lit(-1.0))

    def feature_exprs(self, changed: dict[str, Column] | None = None) -> list[Column]:
        """One expression per feature, in matrix order; ``changed`` replaces raw scaled values."""
        changed = changed or {}
        spec = self.spec
        return [self.scaled_expr(c, changed.get(c)) for c in spec.scaled] + [self.code_expr(c) for c in spec.categorical]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        from pyspark.ml.functions import array_to_vector

        out = self.getOrDefault(self.output_col)
        arr = F.array(*self.feature_exprs())
        coded = self.with_codes(dataset)
        extra = [c for c in coded.columns if c.startswith("__code_") and c not in dataset.columns]
        return coded.withColumn(out + "_array", arr).withColumn(out, array_to_vector(F.col(out + "_array"))).drop(*extra)
