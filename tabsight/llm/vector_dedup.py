"""Near-duplicate vectors by a pivot-permutation index.

A vector is described by its nearest pivots, in order.  It is entered in the
inverted list of each; vectors in the same list that share enough pivots are
candidates, whose cosine is then computed exactly.  Pivots lie well apart:
several within one dense group would give each of its members another choice of
nearest pivots, and near vectors would share too few.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsight.llm.groups import connected_components
from tabsight.llm.tables import stored

#: Pivots describing each vector, and how many of them candidates share.
NEAREST, SHARED = 10, 2
#: Pivots are taken from a sample of the vectors, of about twice the root of their number, within these bounds.
FEWEST_PIVOTS, MOST_PIVOTS = 32, 8_192
#: Members of a list are compared in blocks of about so many.
BLOCK = 1_000


def _distinct_vectors(vectors: DataFrame) -> DataFrame:
    """One row for each distinct usable vector of a label: its smallest id, and how many rows have it."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = vectors.where("vec_id is not null and label is not null and embedding is not null").where(
        finite & F.exists(x, lambda v: v != 0))
    print_ = F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")
    return usable.select("label", "vec_id", x.alias("vector"), *(p.alias(k) for p, k in zip(print_, "pq", strict=True))).groupBy(
        "label", "p", "q").agg(F.min(F.struct("vec_id", "vector")).alias("v"), F.count(F.lit(1)).alias("copies")).select(
        "label", "p", "q", F.col("v.vec_id").alias("id"), F.col("v.vector").alias("vector"), "copies")


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy())
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _apart(unit: np.ndarray, cosine: float) -> np.ndarray:
    """The rows left when each that is kept takes out the later ones within twice the angle of ``cosine``."""
    left = np.ones(len(unit), dtype=bool)
    for k in range(len(unit)):
        if left[k]:
            left[k + 1 :] &= unit[k + 1 :] @ unit[k] < 2 * cosine**2 - 1
    return unit[left]


def describe(vectors: DataFrame, cosine: float, nearest: int = NEAREST) -> DataFrame:
    """Add ``pivots``: the numbers of each vector's nearest pivots, the nearest first."""
    n = vectors.count()
    wanted = int(min(MOST_PIVOTS, max(FEWEST_PIVOTS, 2 * n**0.5)))
    sample = vectors.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(wanted).toPandas()
    by_size = {size: _apart(_unit(own), cosine) for size, own in sample["vector"].groupby(sample["vector"].map(len))}

    @F.pandas_udf("array<int>")
    def find(vector: pd.Series) -> pd.Series:
        out = pd.Series([[0]] * len(vector), index=vector.index, dtype=object)  # no pivot of this size: all share one list
        for size, own in vector.groupby(vector.map(len)):
            if size in by_size:
                near = np.argsort(-(_unit(own) @ by_size[size].T), axis=1, kind="stable")[:, :nearest]
                out[own.index] = pd.Series(list(near.astype(np.int32)), index=own.index)
        return out

    return vectors.withColumn("pivots", find("vector"))


def _listed_here(one: pd.Series, two: pd.Series, at: int, shared: int) -> np.ndarray:
    """Which pairs share enough pivots, ``at`` being the smallest of them: the list in which the pair counts."""
    first, second = np.stack(one.to_numpy()), np.stack(two.to_numpy())
    common = np.intersect1d(first, second)
    begin = np.searchsorted(common, at)

    def held(pivots: np.ndarray) -> np.ndarray:
        out = np.zeros((len(pivots), len(common)), dtype=np.float32)
        row, k = np.nonzero(np.isin(pivots, common))
        out[row, np.searchsorted(common, pivots[row, k])] = 1
        return out

    a, b = held(first), held(second)
    return (a[:, begin:] @ b[:, begin:].T >= min(shared, first.shape[1])) & (a[:, :begin] @ b[:, :begin].T == 0)


def _smallest_linked(near: np.ndarray, ids: np.ndarray, others: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and column can reach over links; rows and columns are the same vectors if ``same``."""
    none = np.iinfo(np.int64).max
    while True:
        low = np.minimum(ids, np.where(near, others, none).min(axis=1))
        other = low if same else np.minimum(others, np.where(near, low[:, None], none).min(axis=0))
        if (low == ids).all() and (other == others).all():
            return low, other
        ids, others = low, other


def _members(described: DataFrame, block: int) -> DataFrame:
    """Every vector once for each of its lists, and in long lists once for each pair of blocks it takes part in."""
    entries = described.select("label", F.size("vector").alias("size"), F.explode("pivots").alias("list"), "id", "copies", "pivots", "vector")
    lists = described.select("label", F.size("vector").alias("size"), F.explode("pivots").alias("list")).groupBy("label", "size", "list").agg(
        F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = entries.join(lists, ["label", "size", "list"]).select("*", own.alias("own"), other.alias("other"))
    return placed.withColumns({"one": F.least("own", "other"), "two": F.greatest("own", "other")}).drop("other", "blocks")


def near_vectors(vectors: DataFrame, cosine: float = 0.98, shared: int = SHARED, block: int = BLOCK) -> DataFrame:
    """Links between vectors (vec_id, embedding, label) of equal label whose cosine is at least ``cosine``.

    Returns one row per vector: vec_id, n_links (other vectors linked directly),
    component_id (smallest vec_id reachable) and kept (it is that one).  Vectors
    that are null, zero or hold nulls or non-finite numbers link with nothing, nor do
    those without label or id.  Equal vectors are compared once, but counted each.
    """
    distinct = stored(_distinct_vectors(vectors), "vectors")
    described = stored(describe(distinct, cosine), "described-vectors")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        one, two, at = rows["one"].iloc[0], rows["two"].iloc[0], rows["list"].iloc[0]
        left, right = rows[rows["own"] == one], rows[rows["own"] == two]
        if left.empty or right.empty:
            return pd.DataFrame({"id": [], "n": [], "least": []})
        near = _unit(left["vector"]) @ _unit(right["vector"]).T >= cosine
        if one == two:
            near = np.triu(near, 1)
            near |= near.T
        i, j = near.any(axis=1), near.any(axis=0)
        if not i.any():
            return pd.DataFrame({"id": [], "n": [], "least": []})
        left, right = left[i], right[j]
        near = near[np.ix_(i, j)] & _listed_here(left["pivots"], right["pivots"], at, shared)
        low, other = _smallest_linked(near, left["id"].to_numpy(), right["id"].to_numpy(), one == two)
        found = pd.DataFrame({"id": left["id"], "n": near @ right["copies"].to_numpy(), "least": low})
        if one != two:  # else the columns are the same vectors
            found = pd.concat([found, pd.DataFrame({"id": right["id"], "n": left["copies"].to_numpy() @ near, "least": other})])
        return found[found["n"] > 0]

    pair = "label", "size", "list", "one", "two"  # dealt out by all of these, or the blocks of a long list would share a task
    partial = stored(_members(described, block).repartition(*pair).groupBy(*pair).applyInPandas(
        compare, "id long, n long, least long"), "vector-links")
    counts = partial.groupBy("id").agg(F.sum("n").alias("n"))
    components = connected_components(partial.select(F.col("id").alias("a"), F.col("least").alias("b")))
    groups = distinct.select("label", "p", "q", "id", "copies").join(counts, "id", "left").join(components, "id", "left").select(
        F.col("label").alias("of"), "p", "q", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    usable = F.col("vec_id").isNotNull()
    keyed = vectors.select("vec_id", "label", F.xxhash64("embedding").alias("p"), F.xxhash64(F.lit(1), "embedding").alias("q"), usable.alias("usable"))
    joined = keyed.join(groups.withColumnsRenamed({"p": "gp", "q": "gq"}), F.expr("usable and label = of and p = gp and q = gq"), "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                         F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
