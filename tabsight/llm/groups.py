"""Connected components, and links among the members of shared buckets, as bounded Spark rounds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsight.llm.tables import stored

#: A bucket's members are compared in blocks of about so many.
BLOCK_MEMBERS = 1_000


def _links(df: DataFrame) -> tuple[DataFrame, tuple[int, int]]:
    """``df`` (a, b) stored, with the number and the sum of hashes of its rows.

    They are counted from the stored rows: an observation would stay with the session,
    and Spark couldn't send its fitted forests to executors any more.
    """
    kept = stored(df, "links")
    hashes = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return kept, tuple(kept.agg(F.count(F.lit(1)), hashes).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every end of ``links`` (a, b): the smallest id reachable.

    Alternates large-star and small-star steps, which shorten every path to the
    smallest neighbour, until the links no longer change.  Each step is a map-side
    combined minimum per id and a join, so a node with many links isn't gathered.
    """
    edges, before = _links(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct(F.col("a"), F.col("m").alias("b")),
        )).alias("e")).select("e.a", "e.b").where("a <> b").distinct()
        edges, after = _links(small)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)


def joined_components(found: DataFrame | None, links: DataFrame) -> DataFrame | None:
    """Components (id, component) once ``links`` (a, b) are added to those already ``found``.

    Links are taken between whole components, so little is left to solve after
    the first time.
    """
    links, (n, _) = _links(links)
    if not n:
        return found
    if found is None:
        return stored(connected_components(links), "components")
    for end in "ab":
        of_end = found.select(F.col("id").alias(end), F.col("component").alias("c"))
        links = links.join(of_end, end, "left").withColumn(end, F.coalesce("c", end)).drop("c")
    merged = stored(connected_components(links), "components")
    of = merged.select(F.col("id").alias("component"), F.col("component").alias("least"))
    moved = found.join(of, "component", "left").select("id", F.coalesce("least", "component").alias("component"))
    return stored(moved.unionByName(merged.join(found, "id", "left_anti")), "components")


def shared_buckets(members: DataFrame) -> DataFrame:
    """The rows of ``members`` (bucket, id, size) whose bucket holds at least two ids."""
    shared = members.groupBy("bucket").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).where("lo < hi")
    return stored(members.join(shared.select("bucket"), "bucket").select("bucket", "id", "size"), "buckets")


def similarities(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets (id, items: bytes of sorted 64-bit numbers) have a Jaccard similarity of percent / 100."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                one, two = (np.frombuffer(v.as_py(), dtype=np.uint64) for v in (x, y))
                both = len(np.intersect1d(one, two, assume_unique=True))
                keep.append(100 * both >= percent * (len(one) + len(two) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one, two = (sets.select(F.col("id").alias(k), F.col("items").alias(f"set_{k}")) for k in "ab")
    return pairs.join(one, "a").join(two, "b").select("a", "b", "set_a", "set_b").mapInArrow(run, "a long, b long")


def _block_links(rows: list[tuple], percent: int) -> Iterator[tuple[int, int]]:
    """Links between the strays and the members of a block (id, component, stray, items): one for each stray and component."""
    members, strays = ([r for r in rows if r[2] == k] for k in (False, True))
    if not members or not strays:
        return
    sets = [np.frombuffer(r[3], dtype=np.uint64) for r in members]
    sizes, components = np.array([len(s) for s in sets]), np.array([r[1] for r in members])
    items = np.concatenate(sets)
    order = np.argsort(items, kind="stable")
    items, owner = items[order], np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[order]
    for stray, component, _, own in strays:
        own = np.frombuffer(own, dtype=np.uint64)
        begin, end = (np.searchsorted(items, own, side=side) for side in ("left", "right"))
        n = end - begin
        places = np.arange(n.sum()) + np.repeat(begin - (np.cumsum(n) - n), n)
        both = np.bincount(owner[places], minlength=len(sets))
        near = np.flatnonzero((100 * both >= percent * (sizes + len(own) - both)) & (components != component))
        for k in np.unique(components[near], return_index=True)[1]:
            yield stray, members[near[k]][0]


def stray_links(members: DataFrame, sets: DataFrame, percent: int, block: int = BLOCK_MEMBERS) -> DataFrame:
    """Links (a, b) between members (bucket, id, component) of the same bucket that aren't connected yet.

    Only members outside a bucket's largest component, its strays, need comparing.
    Strays and members are dealt out to blocks; each block of strays meets each
    block of members in one place, and only the links found leave it.
    """
    sizes = members.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    main = sizes.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n")).where("main.n < n")
    placed = members.join(main, "bucket").select(
        "bucket", "id", "component", (F.col("component") != F.col("main.component")).alias("stray"),
        F.ceil(F.col("n") / block).cast("int").alias("parts"), F.ceil((F.col("n") - F.col("main.n")) / block).cast("int").alias("stray_parts"))
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    as_member = F.transform(every("stray_parts"), lambda s: F.struct(s.alias("s"), own("parts").alias("m"), F.lit(False).alias("stray")))
    as_stray = F.transform(every("parts"), lambda m: F.struct(own("stray_parts").alias("s"), m.alias("m"), F.lit(True).alias("stray")))
    places = F.when(F.col("stray"), F.concat(as_member, as_stray)).otherwise(as_member)
    rows = stored(placed.select("bucket", "id", "component", places.alias("places")), "strays")
    rows = rows.join(sets, "id").select("bucket", F.explode("places").alias("at"), "id", "component", "items")
    rows = rows.select("bucket", "at.s", "at.m", "id", "component", "at.stray", "items")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, []

        def links() -> pa.RecordBatch:
            a, b = zip(*found, strict=True) if (found := list(_block_links(held, percent))) else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                for bucket, s, m, *row in zip(*(c.to_pylist() for c in batch.slice(k, 500).columns), strict=True):
                    if (bucket, s, m) != key:
                        if held:
                            yield links()
                        key, held = (bucket, s, m), []
                    held.append(row)
        if held:
            yield links()

    together = rows.repartition("bucket", "s", "m").sortWithinPartitions("bucket", "s", "m")
    return together.mapInArrow(run, "a long, b long")


def link_buckets(members: DataFrame, sets: DataFrame, percent: int, rounds: int = 2) -> DataFrame:
    """(id, component) of sets joined by links: pairs in a shared bucket with a Jaccard similarity of percent / 100.

    ``members`` has (bucket, id, size of its set), as ``shared_buckets`` returns
    it, and ``sets`` (id, items).  Comparing all pairs of a large bucket would
    grow with its square.  So in each of a few rounds one member of every bucket is
    compared with the others, which connects most of those that belong together;
    then only the members outside the largest component are compared with the rest.
    """
    found, placed = None, members.withColumn("component", F.col("id"))
    for k in range(rounds):
        order = F.xxhash64("id", F.lit(k)) if k else F.col("id")
        pivots = placed.groupBy("bucket").agg(F.min(F.struct(order.alias("order"), "id", "size", "component")).alias("p")).select(
            "bucket", *[F.col(f"p.{c}").alias(f"pivot_{c}") for c in ("id", "size", "component")])
        near = F.least("size", "pivot_size") * 100 >= F.greatest("size", "pivot_size") * percent
        pairs = placed.join(pivots, "bucket").where(near & (F.col("component") != F.col("pivot_component"))).select(
            F.least("id", "pivot_id").alias("a"), F.greatest("id", "pivot_id").alias("b"))
        found = joined_components(found, similarities(stored(pairs.distinct(), "pairs"), sets, percent))
        if found is None:
            continue
        placed = stored(members.join(found, "id", "left").select(
            "bucket", "id", "size", F.coalesce("component", "id").alias("component")), "buckets")
    found = joined_components(found, stray_links(placed, sets, percent))
    return members.select("id", F.col("id").alias("component")).limit(0) if found is None else found
