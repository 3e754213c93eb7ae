"""Random forests whose trees are grown side by side, each part where its rows are.

MLlib grows a forest level by level and sums statistics of every node over the
cluster. That suits shallow trees. Trees of full depth have about as many nodes
as rows, so those sums outgrow the data many times, and the driver has to hold
every node. Here, only nodes with many rows are split by sums over the cluster.
As soon as a node has few enough rows, they are shuffled to one task, which
grows the rest of that tree below it. Finished parts of trees stay in a table,
and predictions bring the rows to them.

As in MLlib, features are split between at most ``maxBins`` bins, whose limits
come from a sample of the rows; every row counts in the trees themselves.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseVector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate import storage
from nightrate.session import ship_package

#: Nodes with more rows than this are split by sums over the cluster.
ROWS_PER_PART = 50_000
#: Rows from which the limits between bins are taken.
SAMPLE_ROWS = 10_000
#: Bytes that one task's sums may take in a pass over the rows.
SUM_BYTES = 64_000_000
#: Small nodes that are split at once, so that their sums stay in the processor's cache.
NODES_AT_ONCE = 32
#: Up to so many rows, a node is split by trying subsets of rows, since most sums by bin would be empty.
FEW_ROWS = 8


@dataclass
class Bins:
    """The limits between each feature's bins. A value equal to a limit is in the lower bin."""
    limits: list[np.ndarray]

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.array([len(limits) + 1 for limits in self.limits])

    @cached_property
    def starts(self) -> np.ndarray:
        """Number of each feature's first bin when the bins of all features are numbered through."""
        return np.cumsum(self.sizes) - self.sizes

    @cached_property
    def zeros(self) -> np.ndarray:
        """Each feature's bin of the value 0, which sparse vectors leave out."""
        return np.array([np.searchsorted(limits, 0.0) for limits in self.limits]).astype(self.dtype)

    @cached_property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(int(self.sizes.max()))

    def of_rows(self, indices: pa.ListArray, values: pa.ListArray) -> np.ndarray:
        """Bins of sparse rows, one line a row and one column a feature."""
        bins = np.tile(self.zeros, (len(values), 1))
        row = np.repeat(np.arange(len(values)), values.value_lengths().to_numpy())
        feature, value = indices.flatten().to_numpy(), values.flatten().to_numpy()
        order = np.argsort(feature, kind="stable")
        ends = np.searchsorted(feature[order], np.arange(len(self.limits) + 1))
        for f, limits in enumerate(self.limits):
            if len(limits):
                entries = order[ends[f]:ends[f + 1]]
                bins[row[entries], f] = np.searchsorted(limits, value[entries])
        return bins

    def from_bytes(self, rows) -> np.ndarray:
        return np.frombuffer(b"".join(rows), self.dtype).reshape(-1, len(self.limits))

    def codes(self, bins: np.ndarray) -> np.ndarray:
        """Numbers of all bins of a row other than those of zeros, filled up with a number beyond the last bin."""
        row, feature = np.nonzero(bins != self.zeros)
        filled = np.bincount(row, minlength=len(bins))
        codes = np.full((len(bins), max(1, filled.max(initial=0))), self.sizes.sum())
        codes[row, np.arange(len(row)) - np.repeat(np.cumsum(filled) - filled, filled)] = self.starts[feature] + bins[row, feature]
        return codes

    def sums(self, codes: np.ndarray, node: np.ndarray, weights: list[np.ndarray], nodes: int) -> np.ndarray:
        """For each of the ``weights``, node and bin, the sum over the node's rows in that bin."""
        width = self.sizes.sum() + 1
        keys = (node[:, None] * width + codes).ravel()
        out = np.empty((len(weights), nodes, width - 1))
        for sums, weight in zip(out, weights):
            sums[:] = np.bincount(keys, np.repeat(weight, codes.shape[1]), nodes * width).reshape(nodes, width)[:, :-1]
            missing = np.bincount(node, weight, nodes)[:, None] - np.add.reduceat(sums, self.starts, axis=1)
            sums[:, self.starts + self.zeros] += missing
        return out

    def best_splits(self, sums: np.ndarray):
        """(feature, last bin on the left, gain) for each node, from its rows' numbers and label sums by bin.

        The gain is the drop in squared error; it is 0 where no split helps.
        """
        totals = sums[:, :, :self.sizes[0]].sum(axis=2)[:, :, None]
        rows, labels = totals
        sums = sums.copy()
        sums[:, :, self.starts[1:]] -= totals  # so that running sums begin at 0 for each feature
        left, gain = np.cumsum(sums, axis=2)
        gain -= left * (labels / rows)
        gain *= gain
        left *= rows - left
        possible = left > 0.5
        left[~possible] = 1.0
        gain /= left
        gain *= possible
        best = gain.argmax(axis=1)
        gain = gain[np.arange(len(best)), best] * rows[:, 0]
        gain[gain <= 1e-10 * (labels ** 2 / rows)[:, 0]] = 0.0
        feature = np.searchsorted(self.starts, best, side="right") - 1
        return feature, best - self.starts[feature], gain


def best_splits_of_few(rows: np.ndarray, times: np.ndarray, labels: np.ndarray):
    """As ``Bins.best_splits``, for nodes of equally few rows: arrays of (node, row, feature) and twice (node, row)."""
    few = rows.shape[1]
    subsets = (np.arange(2 ** few)[:, None] >> np.arange(few) & 1).astype(float).T
    total = times.sum(axis=1, keepdims=True)
    left = times @ subsets
    gain = ((labels - times * (labels.sum(axis=1, keepdims=True) / total)) @ subsets) ** 2 * total
    gain[:, 1:-1] /= (left * (total - left))[:, 1:-1]
    gain[:, [0, -1]] = 0.0
    # For each row and feature: which rows are left if the split is just above this row's bin.
    chosen = np.zeros(rows.shape, np.uint8)
    for i in range(few):
        chosen |= (rows[:, i:i + 1] <= rows).view(np.uint8) << np.uint8(i)
    gains = np.take_along_axis(gain, chosen.reshape(len(rows), -1).astype(np.intp), axis=1)
    best = gains.argmax(axis=1)
    node = np.arange(len(rows))
    return best % rows.shape[2], rows.reshape(len(rows), -1)[node, best], gains[node, best]


@dataclass
class Nodes:
    """Nodes of trees. ``child`` is the left child, followed by the right one.

    It is 0 for leaves. In the upper part of a tree, it is -1 for real leaves and 0 where another part goes on.
    """
    feature: np.ndarray
    last_left: np.ndarray
    child: np.ndarray
    value: np.ndarray

    @staticmethod
    def leaves(n: int) -> "Nodes":
        return Nodes(np.zeros(n, np.int32), np.zeros(n, np.int32), np.zeros(n, np.int32), np.zeros(n))

    def add(self, n: int) -> int:
        """Append ``n`` leaves; the number of the first."""
        first, new = len(self.child), Nodes.leaves(n)
        for name, values in vars(new).items():
            setattr(self, name, np.concatenate([getattr(self, name), values]))
        return first

    def leaf_of(self, bins: np.ndarray, root: int = 0) -> np.ndarray:
        """The leaf that each row ends in."""
        at = np.full(len(bins), root)
        rows = np.arange(len(bins) if self.child[root] > 0 else 0)
        while len(rows):
            node = at[rows]
            at[rows] = self.child[node] + (bins[rows, self.feature[node]] > self.last_left[node])
            rows = rows[self.child[at[rows]] > 0]
        return at


def grow(bins: Bins, rows: np.ndarray, labels: np.ndarray, times: np.ndarray, depth: int) -> tuple[Nodes, np.ndarray]:
    """A tree of at most ``depth`` levels below its root, and the gain by feature. Row i counts ``times[i]`` times."""
    codes, times = bins.codes(rows), times.astype(float)
    sums, squares = times * labels, times * labels ** 2
    nodes, gains = Nodes.leaves(1), np.zeros(len(bins.limits))
    at, first, alive = np.zeros(len(rows), int), 0, np.arange(len(rows))
    for level in range(depth + 1):
        count = len(nodes.child) - first
        n, s, q = (np.bincount(at, w[alive], count) for w in (times, sums, squares))
        nodes.value[first:] = s / n
        mixed = np.flatnonzero(q - s ** 2 / n > 1e-9 * q)
        if level == depth or not len(mixed):
            break
        size = np.bincount(at, minlength=count)[mixed]
        mixed = mixed[np.argsort(size, kind="stable")]
        number = np.full(count, -1)
        number[mixed] = np.arange(len(mixed))
        at = number[at]
        order = np.argsort(at, kind="stable")[np.count_nonzero(at < 0):]
        alive, at = alive[order], at[order]
        ends = np.searchsorted(at, np.arange(len(mixed) + 1))
        found, lo = [], 0
        while lo < len(mixed):
            few = ends[lo + 1] - ends[lo]
            if few <= FEW_ROWS:
                hi = min(lo + 8 * NODES_AT_ONCE, int(np.searchsorted(np.diff(ends), few, side="right")))
                some = alive[ends[lo]:ends[hi]].reshape(-1, few)
                found.append(best_splits_of_few(rows[some], times[some], sums[some]))
                lo = hi
                continue
            hi = min(lo + NODES_AT_ONCE, len(mixed))
            some = alive[ends[lo]:ends[hi]]
            found.append(bins.best_splits(bins.sums(codes[some], at[ends[lo]:ends[hi]] - lo, [times[some], sums[some]], hi - lo)))
            lo = hi
        feature, last_left, gain = (np.concatenate(x) for x in zip(*found))
        split = np.flatnonzero(gain)
        if not len(split):
            break
        np.add.at(gains, feature[split], gain[split])
        parents = first + mixed[split]
        first = nodes.add(2 * len(split))
        nodes.feature[parents], nodes.last_left[parents] = feature[split], last_left[split]
        nodes.child[parents] = first + 2 * np.arange(len(split))
        number = np.full(len(mixed), -1)
        number[split] = np.arange(len(split))
        kept = number[at] >= 0
        alive, at = alive[kept], at[kept]
        at = 2 * number[at] + (rows[alive, feature[at]] > last_left[at])
    return nodes, gains


def sparse_entries(features: str = "features") -> list:
    """Positions and values of the entries of a vector column, dense or sparse."""
    vector = F.unwrap_udt(features)
    return [F.coalesce(vector["indices"], F.transform(vector["values"], lambda _, i: i)).alias("indices"), vector["values"].alias("values")]


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def find_bins(rows: DataFrame, count: int, max_bins: int, seed: int) -> Bins:
    """Bins of about equal numbers of rows; a feature of few values has one for each."""
    low, high = (x.toArray() for x in rows.select(Summarizer.metrics("min", "max").summary(F.col("features")).alias("s")).first()["s"])
    sample = rows.sample(min(1.0, SAMPLE_ROWS / count), seed).select(*sparse_entries()).toArrow().combine_chunks()
    values, indices = (sample[name].combine_chunks() for name in ("values", "indices"))
    feature, value = indices.flatten().to_numpy(), values.flatten().to_numpy()
    order = np.lexsort((value, feature))
    ends = np.searchsorted(feature[order], np.arange(len(low) + 1))
    limits = []
    for f in range(len(low)):
        entries = value[order[ends[f]:ends[f + 1]]]
        seen = np.sort(np.concatenate([entries, np.zeros(sample.num_rows - len(entries))]))
        distinct = np.unique(seen)
        if len(distinct) < 2:  # the sample can miss a rare value
            distinct = np.unique([low[f], high[f]])
        between = (distinct[:-1] + distinct[1:]) / 2
        if len(distinct) > max_bins:
            last = seen[np.arange(1, max_bins) * len(seen) // max_bins]
            between = between[np.unique(np.minimum(np.searchsorted(distinct, last), len(between) - 1))]
        limits.append(between)
    return Bins(limits)


class RandomForestRegressor:
    """Regression trees on bootstrap samples, all features considered at each split; used like MLlib's class of that name."""

    def __init__(self, numTrees: int = 100, maxDepth: int = 30, maxBins: int = 32, seed: int = 42):
        self.trees, self.depth, self.max_bins, self.seed = numTrees, maxDepth, maxBins, seed

    def fit(self, train: DataFrame) -> "RandomForestRegressionModel":
        spark, trees, seed = train.sparkSession, self.trees, self.seed
        ship_package(spark)
        count, mean, largest = train.agg(F.count("*"), F.avg("label"), F.max(F.abs("label"))).first()
        if not count:
            raise ValueError("there are no rows to fit a forest on")
        bins = find_bins(train, count, self.max_bins, seed)

        def draw(batches):
            """Each row's bins and how often it is in each tree's sample."""
            task = TaskContext.get().partitionId()
            random, number = np.random.default_rng([seed, task]), task << 32
            for batch in batches:
                rows = bins.of_rows(batch["indices"], batch["values"])
                times = random.poisson(1.0, (len(rows), trees)).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([pa.array(number + np.arange(len(rows))), batch["label"], _binary(rows), _binary(times)],
                                                 ["source", "label", "bins", "times"])
                number += len(rows)

        rows = (train.select((F.col("label") - F.lit(mean)).alias("label"), *sparse_entries())
                .mapInArrow(draw, "source long, label double, bins binary, times binary").persist())
        top = self._split_large_nodes(rows, bins, count)
        nodes, tree_of, depth_of = top.nodes, top.tree, top.depth
        max_depth = self.depth

        def deal(batches):
            """The rows of each unfinished node."""
            for batch in batches:
                binned, labels = bins.from_bytes(batch["bins"].to_pylist()), batch["label"].to_numpy()
                times = np.frombuffer(b"".join(batch["times"].to_pylist()), np.uint8).reshape(-1, trees)
                for tree in range(trees):
                    drawn = np.flatnonzero(times[:, tree])
                    at = nodes.leaf_of(binned[drawn], tree)
                    parts = [(int(part), drawn[at == part]) for part in np.unique(at) if not nodes.child[part]]
                    yield pa.RecordBatch.from_pylist(
                        [{"part": part, "source": batch["source"][0].as_py(), "labels": labels[r].tobytes(), "times": times[r, tree].tobytes(),
                          "bins": binned[r].tobytes()} for part, r in parts],
                        pa.schema([("part", pa.int32()), ("source", pa.int64()), ("labels", pa.binary()), ("times", pa.binary()), ("bins", pa.binary())]))

        # Sums of leaf values are exact in any order if the values are whole multiples of a large enough unit.
        unit = 2.0 ** (np.ceil(np.log2(max(largest, 1e-100) * trees)) - 51)

        def grow_part(group: pd.DataFrame) -> pd.DataFrame:
            group = group.sort_values("source")
            part = int(group["part"].iloc[0])
            tree, gains = grow(bins, bins.from_bytes(group["bins"]), np.frombuffer(b"".join(group["labels"])),
                               np.frombuffer(b"".join(group["times"]), np.uint8), max_depth - depth_of[part])
            value = np.round((tree.value + mean) / unit) * unit
            return pd.DataFrame({"part": [part], "tree": [tree_of[part]], "feature": [tree.feature.tobytes()], "last_left": [tree.last_left.tobytes()],
                                 "child": [tree.child.tobytes()], "value": [value.tobytes()], "gains": [gains]})

        open_parts = int(np.count_nonzero(nodes.child == 0))
        grown = (rows.mapInArrow(deal, "part int, source long, labels binary, times binary, bins binary")
                 .repartition(max(1, min(open_parts, 1000)), "part").groupBy("part").applyInPandas(
                     grow_part, "part int, tree int, feature binary, last_left binary, child binary, value binary, gains array<double>"))
        path = storage.write_snapshot(grown, "forest_parts")
        rows.unpersist()
        gains, undrawn = top.gains, set(range(trees))
        for r in spark.read.parquet(path).groupBy("tree").agg(Summarizer.sum(array_to_vector("gains")).alias("gains")).collect():
            gains[r.tree] += r.gains.toArray()
            undrawn.discard(r.tree)
        for root in undrawn:  # of very few rows, a tree's sample can be empty
            nodes.child[root] = nodes.child[root] or -1
        nodes.value = np.where(nodes.child < 0, np.round((nodes.value + mean) / unit) * unit, 0.0)
        shares = (gains / np.maximum(gains.sum(axis=1, keepdims=True), 1e-300)).sum(axis=0)
        return RandomForestRegressionModel(bins, nodes, trees, path, DenseVector(shares / max(shares.sum(), 1e-300)))

    def _split_large_nodes(self, rows: DataFrame, bins: Bins, count: int) -> "Top":
        """The upper part of all trees, down to nodes of at most ``ROWS_PER_PART`` rows."""
        trees = self.trees
        top = Top(Nodes.leaves(trees), list(range(trees)), [0] * trees, np.zeros((trees, len(bins.limits))))
        large = list(range(trees)) if count > ROWS_PER_PART else []
        at_once = max(1, int(SUM_BYTES // (16 * bins.sizes.sum())))
        while large:
            now, large = large[:at_once], large[at_once:]
            for r in self._best_splits(rows, bins, top, now).collect():
                if not r.gain or top.depth[r.node] == self.depth:
                    top.nodes.child[r.node], top.nodes.value[r.node] = -1, r.value
                    continue
                top.gains[top.tree[r.node], r.feature] += r.gain
                child = top.nodes.add(2)
                top.nodes.feature[r.node], top.nodes.last_left[r.node], top.nodes.child[r.node] = r.feature, r.last_left, child
                top.tree += [top.tree[r.node]] * 2
                top.depth += [top.depth[r.node] + 1] * 2
                large += [child + side for side, n in enumerate((r.left, r.rows - r.left)) if n > ROWS_PER_PART]
        return top

    def _best_splits(self, rows: DataFrame, bins: Bins, top: "Top", large: list[int]) -> DataFrame:
        trees, nodes = self.trees, top.nodes
        by_tree = {t: np.array([n for n in large if top.tree[n] == t]) for t in sorted({top.tree[n] for n in large})}

        def add_up(batches):
            source, total = TaskContext.get().partitionId(), {t: 0.0 for t in by_tree}
            for batch in batches:
                binned, labels = bins.from_bytes(batch["bins"].to_pylist()), batch["label"].to_numpy()
                times = np.frombuffer(b"".join(batch["times"].to_pylist()), np.uint8).reshape(-1, trees)
                codes = bins.codes(binned)
                for tree, wanted in by_tree.items():
                    number = np.full(len(nodes.child), -1)
                    number[wanted] = np.arange(len(wanted))
                    node = number[nodes.leaf_of(binned, tree)]
                    r = np.flatnonzero((times[:, tree] > 0) & (node >= 0))
                    n = times[r, tree].astype(float)
                    total[tree] = total[tree] + bins.sums(codes[r], node[r], [n, n * labels[r]], len(wanted))
            for tree, wanted in by_tree.items():
                if not np.isscalar(total[tree]):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(wanted, pa.int32()), pa.array(np.full(len(wanted), source)), _binary(total[tree].transpose(1, 0, 2))],
                        ["node", "source", "sums"])

        def choose(group: pd.DataFrame) -> pd.DataFrame:
            sums = sum(np.frombuffer(s) for s in group.sort_values("source")["sums"]).reshape(2, 1, -1)
            feature, last_left, gain = bins.best_splits(sums)
            n, labels = sums[:, 0, :bins.sizes[0]].sum(axis=1)
            start = bins.starts[feature[0]]
            return pd.DataFrame({"node": group["node"].iloc[:1], "feature": feature, "last_left": last_left, "gain": gain, "rows": n,
                                 "left": sums[0, 0, start:start + last_left[0] + 1].sum(), "value": labels / n})

        return rows.mapInArrow(add_up, "node int, source long, sums binary").groupBy("node").applyInPandas(
            choose, "node int, feature int, last_left int, gain double, rows double, left double, value double")


@dataclass
class Top:
    """The upper parts of all trees, with the tree and depth of each node. Node i is the root of tree i."""
    nodes: Nodes
    tree: list[int]
    depth: list[int]
    gains: np.ndarray


class RandomForestRegressionModel:
    """A fitted forest: the upper parts of its trees, and the folder of the table with all parts below them."""

    def __init__(self, bins: Bins, top: Nodes, trees: int, path: str, importances: DenseVector):
        self.bins, self.top, self.trees, self.path, self.featureImportances = bins, top, trees, path, importances

    def transform(self, df: DataFrame) -> DataFrame:
        """``df`` with its ``prediction``, the mean over all trees."""
        spark, bins, top, trees = df.sparkSession, self.bins, self.top, self.trees
        ship_package(spark)
        numbered = df.withColumn("__row", F.monotonically_increasing_id())
        stored = spark.read.parquet(storage.write_snapshot(numbered, "forest_inputs"))
        parts = spark.read.parquet(self.path).drop("tree", "gains")
        schema = pa.schema([("part", pa.int32()), ("rows", pa.binary()), ("bins", pa.binary())])

        def deal(batches):
            """Rows for each part of a tree. What finished leaves add is summed here, under a negative part number."""
            here = -1 - TaskContext.get().partitionId()
            for batch in batches:
                binned, row = bins.of_rows(batch["indices"], batch["values"]), batch["__row"].to_numpy()
                known = np.zeros(len(row))
                for tree in range(trees):
                    at = top.leaf_of(binned, tree)
                    known += top.value[at]
                    yield pa.RecordBatch.from_pylist([{"part": int(part), "rows": row[at == part].tobytes(), "bins": binned[at == part].tobytes()}
                                                      for part in np.unique(at[top.child[at] == 0])], schema)
                yield pa.RecordBatch.from_pylist([{"part": here, "rows": row.tobytes(), "bins": known.tobytes()}], schema)

        def predict(dealt: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
            if dealt.empty:
                return pd.DataFrame({"__row": [], "value": []})
            row = np.frombuffer(b"".join(dealt["rows"]), np.int64)
            if part.empty:
                return pd.DataFrame({"__row": row, "value": np.frombuffer(b"".join(dealt["bins"]))})
            p = part.iloc[0]
            nodes = Nodes(*(np.frombuffer(p[name], np.int32) for name in ("feature", "last_left", "child")), np.frombuffer(p["value"]))
            return pd.DataFrame({"__row": row, "value": nodes.value[nodes.leaf_of(bins.from_bytes(dealt["bins"]))]})

        dealt = stored.select("__row", *sparse_entries()).mapInArrow(deal, "part int, rows binary, bins binary")
        values = dealt.groupBy("part").cogroup(parts.groupBy("part")).applyInPandas(predict, "__row long, value double")
        means = values.groupBy("__row").agg((F.sum("value") / trees).alias("prediction"))
        return stored.join(means, "__row").drop("__row")

    def save(self, path: str) -> None:
        spark = SparkSession.active()
        spark.read.parquet(self.path).write.parquet(f"{path}/parts")
        meta = {"limits": [x.tolist() for x in self.bins.limits], "top": {k: v.tolist() for k, v in vars(self.top).items()},
                "trees": self.trees, "importances": self.featureImportances.toArray().tolist()}
        spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.text(f"{path}/top")

    @staticmethod
    def load(path: str) -> "RandomForestRegressionModel":
        meta = json.loads(SparkSession.active().read.text(f"{path}/top").first()["value"])
        top = Nodes(*(np.array(meta["top"][name], np.int32) for name in ("feature", "last_left", "child")), np.array(meta["top"]["value"]))
        return RandomForestRegressionModel(Bins([np.array(x) for x in meta["limits"]]), top, meta["trees"], f"{path}/parts",
                                           DenseVector(meta["importances"]))
