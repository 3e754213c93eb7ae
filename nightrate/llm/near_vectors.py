"""Near-duplicate embeddings by comparing vectors in full within hash buckets.

Each pass hashes every vector with its own random hyperplanes, one bit each, and
compares all vectors that agree in every bit, however many there are. Two vectors
at the similarity asked for agree in a bit with a known chance, so the number of
passes that leaves a link unseen with a chance of ``MISS`` at most depends neither
on the size of the table nor on how dense it is. Small tables take one pass
without bits: all pairs.

Linked vectors are united to components, and inside each component all links are
counted in full. Both steps compare large groups block by block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate.llm.components import components
from nightrate.llm.tables import map_batches, sorted_groups, stored

#: Chance at most that no pass compares two linked vectors.
MISS = 1e-9
MAX_BITS = 40
#: Comparisons that take as long as hashing, sending and sorting one vector.
ROW_COST = 2000
BLOCK = 4096
STRIP = 512


def _unit_vectors(column: pa.Array) -> np.ndarray:
    """The vectors, all of one length, scaled to length 1 in double precision."""
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def hash_plan(count: int, similarity: float) -> tuple[int, int]:
    """Bits of a hash and number of passes: the least work for ``count`` vectors that keeps to ``MISS``."""
    agree = 1 - np.arccos(np.clip(similarity, -1, 1)) / np.pi
    plans = [(0, 1)]
    for bits in range(1, MAX_BITS + 1):
        missed = np.log1p(-min(agree ** bits, 1 - MISS))
        if missed < 0:
            plans.append((bits, int(np.ceil(np.log(MISS) / missed))))
    return min(plans, key=lambda plan: plan[1] * (ROW_COST + count / 2 ** (plan[0] + 1)))


def _keys(bits: int, passes: int):
    def run(batches):
        """A bucket for each vector and pass."""
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            keys = np.zeros((len(sizes), passes), np.int64)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                vectors = _unit_vectors(batch.column("embedding").take(pa.array(at)))
                for turn in range(passes):
                    planes = np.random.Generator(np.random.PCG64(turn)).standard_normal((size, bits))
                    keys[at, turn] = (vectors @ planes > 0) @ (1 << np.arange(bits, dtype=np.int64))
            lists = pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * passes, pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("size"), lists], ["id", "size", "keys"])
    return run


def _in_blocks(members: DataFrame, group: list[str]) -> DataFrame:
    """id, own, other and cell: a cell holds two blocks of one group, or one block alone; each pair of members meets in one."""
    sizes = members.groupBy(*group).agg(F.count("*").alias("members")).where("members > 1") \
        .select(*group, F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks"))
    return (members.join(sizes, group).withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("id", "own", "other", F.xxhash64(*group, F.least("own", "other"), F.greatest("own", "other")).alias("cell")))


def _blocks(batches, similarity: float):
    """Of each cell: its rows, the places of its two blocks (the same twice for one alone), and which vectors are linked."""
    for group in sorted_groups(batches, "cell"):
        own, other = group.column("own").to_numpy(), group.column("other").to_numpy()
        vectors = _unit_vectors(group.column("embedding").combine_chunks())
        a, b = (np.flatnonzero(own <= other), np.flatnonzero(own >= other))
        right = vectors[b].T
        close = np.concatenate([vectors[a[k:k + STRIP]] @ right >= similarity for k in range(0, len(a), STRIP)] or [np.zeros((0, len(b)), bool)])
        if (own == other).all():
            np.fill_diagonal(close, False)
        yield group, a, b, close


def _spanning_links(a: np.ndarray, b: np.ndarray, close: np.ndarray) -> list[tuple[int, int]]:
    """Pairs that connect the same places as all links do, less than one for each place."""
    left, right = close.any(axis=1), close.any(axis=0)
    pairs = []
    for start in np.flatnonzero(left):
        if not left[start]:
            continue
        reached = np.array([start])
        left[start] = False
        while len(reached):
            there = np.flatnonzero(close[reached].any(axis=0) & right)
            right[there] = False
            reached = np.flatnonzero(close[:, there].any(axis=1) & left)
            left[reached] = False
            pairs += [(a[start], x) for x in b[there]] + [(a[start], x) for x in a[reached]]
    return pairs


def _find_links(similarity: float):
    def run(batches):
        """Links that connect what each cell's links connect."""
        for group, a, b, close in _blocks(batches, similarity):
            ids = group.column("id").to_numpy()
            pairs = np.array(_spanning_links(a, b, close), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ids[pairs[:, 0]]), pa.array(ids[pairs[:, 1]])], ["a", "b"])
    return run


def _count_links(similarity: float):
    def run(batches):
        """Links of each vector with those of the other block, or within its own; copies count as often as they occur."""
        for group, a, b, close in _blocks(batches, similarity):
            copies, links = group.column("copies").to_numpy(), np.zeros(len(group), np.int64)
            links[b] = copies[a] @ close
            links[a] = close @ copies[b]
            yield pa.RecordBatch.from_arrays([group.column("id").combine_chunks(), pa.array(links)], ["id", "links"])
    return run


def near_vectors(vectors: DataFrame, similarity: float = 0.95) -> DataFrame:
    """Groups of near-duplicate vectors: vec_id, n_links, component_id and kept, one row per input row.

    Two vectors are linked when their cosine is at least ``similarity``; n_links
    counts the other vectors linked directly, and component_id is the smallest
    vec_id that links lead to. Equal vectors are linked and are compared with
    others only once. Only vectors of the same length are linked. Vectors that are
    null, zero, or that hold null or non-finite components are linked with
    nothing. Rows without a vec_id are left out.
    """
    value = F.col("embedding")
    usable = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.where("vec_id is not null").select("vec_id", value.cast("array<double>").alias("embedding"))
    rows = stored(rows.withColumn("same", F.when(F.coalesce(usable, F.lit(False)), F.struct(F.xxhash64(value), F.xxhash64(F.lit(1), value)))), "vectors")
    distinct = stored(rows.where("same is not null").groupBy("same").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
                      .join(rows.withColumnRenamed("vec_id", "id"), ["same", "id"]).dropDuplicates(["same"]), "distinct-vectors")

    bits, passes = hash_plan(distinct.count(), similarity)
    sized = distinct.select("id", F.size("embedding").alias("size"), "embedding")
    hashed = map_batches(sized, _keys(bits, passes), "id long, size int, keys array<long>") if bits \
        else sized.select("id", "size", F.array(F.lit(0).cast("long")).alias("keys"))
    buckets = stored(hashed.select("id", "size", F.posexplode("keys").alias("pass", "key")), "vector-buckets")

    def compared(members: DataFrame, group: list[str], function, schema: str) -> DataFrame:
        cells = _in_blocks(members, group).join(distinct.drop("same"), "id")
        return map_batches(cells.repartition("cell").sortWithinPartitions("cell"), function(similarity), schema)

    links = compared(buckets, ["size", "pass", "key"], _find_links, "a long, b long")
    groups = components(stored(links.distinct(), "vector-links"))
    members = stored(groups.union(groups.select("component", "component").distinct()).toDF("id", "component"), "vector-groups")
    counted = compared(members, ["component"], _count_links, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))
    found = distinct.select("same", "id", "copies").join(members, "id", "left").join(counted, "id", "left").select(
        "same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    alone = rows.where("same is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return rows.join(found, "same").select("vec_id", F.col("links").alias("n_links"), F.col("component").alias("component_id")) \
        .union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_vectors_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicates among all embeddings."""
    return near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
