"""Near-copies of documents by SetSketch registers, confirmed on full shingle sets.

A document is the set of its distinct word shingles. Documents with the same
set are one from the start. The others are found in three steps:

1. Every set gets a SetSketch. Bands of registers put sets in buckets; a pair
   at the wanted similarity of 0.8 shares a bucket with a chance of 1 - 2e-5.
2. Within buckets, sets whose jointly estimated similarity is likely enough are
   joined to clusters.
3. Within clusters, full shingle sets decide which documents are linked.

Large buckets and clusters are cut into blocks, and every pair of blocks is a
group of its own, so no task holds a whole group and no pair is left out. In a
group, sets that are already connected aren't compared again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate.llm import setsketch
from nightrate.llm.components import components
from nightrate.llm.tables import map_batches, read_documents, sorted_groups, stored
from nightrate.llm.words import chunks, mix, words_of

SIMILARITY_PERCENT = 80
#: Five standard errors of the estimate below the wanted similarity.
LIKELY = 0.8 - 5 * (0.8 * 0.2 / setsketch.REGISTERS) ** 0.5
BUCKET_BLOCK = 256
CLUSTER_BLOCK = 64

_WEIGHTS = np.random.Generator(np.random.PCG64(7)).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text, as 64-bit hashes."""
    for _, part in chunks(texts):
        words = words_of(part)
        for first, last in zip(words.first[:-1], words.first[1:]):
            own = words.hash[first:last]
            if 0 < len(own) < width:
                own = np.concatenate((own, np.zeros(width - len(own), np.uint64)))
            size = max(0, len(own) - width + 1)
            total = np.zeros(size, np.uint64)
            for k in range(width):
                total += own[k:k + size] * _WEIGHTS[k]
            yield np.unique(mix(total))


def _set_id(shingles: np.ndarray, doc_id: int) -> bytes:
    """16 bytes that equal sets share; an empty set is equal to no other."""
    if not len(shingles):
        return b"empty:" + int(doc_id).to_bytes(10, "big", signed=True)
    with np.errstate(over="ignore"):
        return np.array([mix(shingles * _WEIGHTS[62]).sum(), mix(shingles ^ _WEIGHTS[63]).sum()]).tobytes()


def _sketches(width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            sizes, set_ids, registers = [], [], []
            for doc_id, own in zip(ids, shingle_sets(batch.column("text"), width)):
                sizes.append(len(own))
                set_ids.append(_set_id(own, doc_id))
                registers.append(setsketch.sketch(own).tobytes() if len(own) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(set_ids, pa.binary()),
                 pa.array(registers, pa.binary())], ["doc_id", "n_shingles", "set_id", "registers"])
    return run


def spanning_links(count: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all of ``count`` items that any links connect.

    ``linked(i, others)`` tells which of ``others`` item i is linked with. Only
    items not yet connected are compared, so a group of mutual copies takes one
    comparison for each item.
    """
    label = np.arange(count)
    links = []
    for i in range(count - 1):
        others = i + 1 + np.flatnonzero(label[i + 1:] != label[i])
        if len(others):
            for j in others[linked(i, others)]:
                if label[i] != label[j]:
                    links.append((i, int(j)))
                    label[label == label[j]] = label[i]
    return links


def _blocks(members: DataFrame, key: str, block: int) -> DataFrame:
    """Add ``cell``: the groups that rows with the same ``key`` meet in.

    Up to ``block`` rows are one group. More are dealt into blocks of about that
    size, and each row goes to the groups of its block with every other one.
    """
    sizes = members.groupBy(key).agg(F.count("*").alias("n")).where("n > 1") \
        .select(key, F.ceil(F.col("n") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    partners = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b != F.col("own")))
    return (members.join(sizes, key).withColumn("own", own).withColumn("other", F.explode(partners))
            .withColumn("cell", F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other")))
            .drop(key, "blocks", "own", "other"))


def _in_cells(rows: DataFrame, find_links: Callable) -> DataFrame:
    """The links (a, b) that ``find_links`` returns for each group of rows with the same cell."""
    return map_batches(rows.repartition("cell").sortWithinPartitions("cell"), find_links, "a binary, b binary")


def _registers_of(group: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(group.column("registers").to_pylist()), np.uint16).reshape(group.num_rows, -1)


def _probable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between sets of a bucket whose estimated similarity is likely enough."""
    for group in sorted_groups(batches, "cell"):
        if group.num_rows > 1:
            registers, sizes = _registers_of(group), group.column("n_shingles").to_numpy()
            links = spanning_links(group.num_rows, lambda i, others: setsketch.at_least(
                registers[i], registers[others], sizes[i], sizes[others], LIKELY))
            yield _link_batch(group, links)


def _link_batch(group: pa.Table, links: list[tuple[int, int]]) -> pa.RecordBatch:
    ids = group.column("set_id").combine_chunks()
    a, b = (pa.array([x[k] for x in links], pa.int64()) for k in (0, 1))
    return pa.RecordBatch.from_arrays([ids.take(a), ids.take(b)], ["a", "b"])


def _confirmed(width: int, percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links between sets of a cluster that share enough shingles."""
        for group in sorted_groups(batches, "cell"):
            if group.num_rows < 2:
                continue
            sets = list(shingle_sets(group.column("text").combine_chunks(), width))
            own = [_set_id(x, 0) == y for x, y in zip(sets, group.column("set_id").to_pylist())]
            if not all(own):  # rows with the same doc_id and other texts
                group, sets = group.filter(pa.array(own)), [x for x, right in zip(sets, own) if right]
            registers, sizes = _registers_of(group), np.array([len(x) for x in sets])

            def linked(i, others):
                found = np.zeros(len(others), bool)
                for k in np.flatnonzero(setsketch.at_least(registers[i], registers[others], sizes[i], sizes[others], LIKELY)):
                    both = np.concatenate((sets[i], sets[others[k]]))
                    both.sort()
                    shared = int((both[1:] == both[:-1]).sum())
                    found[k] = 100 * shared >= percent * (len(both) - shared)
                return found

            yield _link_batch(group, spanning_links(group.num_rows, linked))
    return run


def near_copies(docs: DataFrame, width: int = 5) -> DataFrame:
    """Groups of near-copies: one row per document with doc_id, n_shingles, component_id and kept.

    ``width`` is the number of words in a shingle. Two documents are linked when
    they share at least 80% of the union of their shingle sets; component_id is
    the smallest doc_id that links lead to. Documents without words have an
    empty set and are linked with nothing; with fewer words than ``width``, the
    whole sequence is the one shingle. Rows without a doc_id are left out; other
    columns than doc_id and text aren't read.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    sketches = stored(map_batches(
        docs, _sketches(width), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, set_id binary, registers binary"),
        "sketches")
    firsts = sketches.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    sets = stored(sketches.where("n_shingles > 0").join(firsts, ["set_id", "doc_id"]), "sets")

    size = 2 * setsketch.ROWS
    bands = F.transform(F.sequence(F.lit(0), F.lit(setsketch.BANDS - 1)),
                        lambda k: F.xxhash64(k, F.substring("registers", k * size + 1, F.lit(size))))
    cells = _blocks(sets.select("set_id", F.explode(bands).alias("bucket")), "bucket", BUCKET_BLOCK)
    probable = _in_cells(cells.join(sets.drop("doc_id"), "set_id"), _probable)

    clusters = components(stored(probable, "probable-links"))
    members = clusters.union(clusters.select("component", "component").distinct()).toDF("set_id", "cluster")
    cells = _blocks(members, "cluster", CLUSTER_BLOCK).join(sets, "set_id").join(docs, "doc_id")
    links = stored(_in_cells(cells, _confirmed(width, SIMILARITY_PERCENT)), "links")

    labels = firsts.join(components(links).withColumnRenamed("node", "set_id"), "set_id", "left") \
        .withColumn("component", F.coalesce("component", "set_id"))
    smallest = labels.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = labels.join(smallest, "component").select("set_id", "component_id")
    return sketches.join(labels, "set_id").select(
        "doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def near_copies_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-copies among all documents, by shingles of four words."""
    return near_copies(read_documents(spark, sf_dir), width=4)
