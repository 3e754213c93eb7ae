"""Gradient-boosted regression trees with few exchanges between tasks.

Each round fits a small tree to what the trees before it left over, so rounds
follow one another and each level of a tree needs sums over all rows. MLlib
runs several Spark jobs for that in every round, and on tables of ordinary size
starting them takes far longer than their work. Here, rows are kept as bin
numbers in partitions of up to ``ROWS_PER_PART`` rows. Rows that fit into one
partition need no exchange, so the task that has them goes through all rounds.
Otherwise each level is one job, in which every partition adds up its own rows.

As in MLlib, features are split between at most ``maxBins`` bins, whose limits
come from a sample of the rows; every row counts in the trees themselves. The
result is MLlib's own model class.
"""

from __future__ import annotations

import json
import pickle
import time
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate.operators.forest import Bins, find_bins, sparse_entries
from nightrate.session import new_run_dir, ship_package

#: Rows of a partition (about 25 MB). A job for one level takes longer to start than a core takes for so many rows.
ROWS_PER_PART = 250_000
#: Rows that are added up at once, so that they stay in the processor's cache and their sums are exact.
ROWS_PER_CHUNK = 2 ** 14
#: What a row adds to a sum beside its rounded label, so that one sum holds both the number of rows and their labels.
ONE_ROW = 2.0 ** 38
#: Rounds after which what is left over is worked out from the labels again, so that a lost partition is soon restored.
ROUNDS_IN_A_ROW = 20


@dataclass
class Tree:
    """Nodes of a tree. ``child`` is the left child, followed by the right one, or 0 for leaves."""
    weight: float
    feature: np.ndarray
    last_left: np.ndarray
    child: np.ndarray
    gain: np.ndarray
    rows: np.ndarray
    value: np.ndarray

    @staticmethod
    def root(weight: float) -> "Tree":
        return Tree(weight, *(np.zeros(1, int) for _ in range(3)), *(np.zeros(1) for _ in range(3)))

    def add(self, rows: np.ndarray, labels: np.ndarray) -> int:
        """Append leaves with these numbers of rows and sums of labels; the number of the first."""
        first = len(self.child)
        for name in ("feature", "last_left", "child", "gain"):
            setattr(self, name, np.concatenate([getattr(self, name), np.zeros(len(rows), getattr(self, name).dtype)]))
        self.rows, self.value = np.concatenate([self.rows, rows]), np.concatenate([self.value, labels / rows])
        return first


class Chunk:
    """Some rows: their bins by feature, and what is left of their labels."""

    def __init__(self, bins: Bins, rows: np.ndarray, labels: np.ndarray, number: int):
        self.starts, self.sizes, self.zeros, self.number, self.left = bins.starts, bins.sizes, bins.zeros, number, labels
        filled = (rows != bins.zeros).T
        self.full = np.flatnonzero(filled.mean(axis=1) > 0.2)
        self.columns = np.ascontiguousarray(rows.T[self.full])
        # Of features that are mostly 0, such as indicators, only the other rows are kept.
        filled[self.full] = False
        feature, row = np.nonzero(filled)
        self.row, self.bin = row.astype(np.int16), rows[row, feature]
        self.ends = np.searchsorted(feature, np.arange(len(bins.sizes) + 1))

    def begin(self, trees: list[Tree], turn: int, share: float, seed: int) -> "Chunk":
        """Take off what ``trees`` predict, and draw the rows of the next one."""
        for tree in trees:
            self.left = self.left - tree.weight * tree.value[self.leaf_of(tree)]
        self.unit = 2.0 ** (np.ceil(np.log2(max(np.abs(self.left).max(), 1e-200))) - 22)
        drawn = np.random.default_rng([seed, turn, self.number]).random(len(self.left)) < share
        self.weights = drawn * (ONE_ROW + np.rint(self.left / self.unit))
        return self

    def column(self, feature: int) -> np.ndarray:
        at = np.searchsorted(self.full, feature)
        if at < len(self.full) and self.full[at] == feature:
            return self.columns[at]
        column = np.full(len(self.left), self.zeros[feature])
        entries = slice(*self.ends[feature:feature + 2])
        column[self.row[entries]] = self.bin[entries]
        return column

    def leaf_of(self, tree: Tree) -> np.ndarray:
        """The leaf that each row ends in."""
        at, level, rows = np.zeros(len(self.left), int), np.zeros(1, int), np.arange(len(self.left))
        while len(level := level[tree.child[level] > 0]):
            right = np.stack([self.column(tree.feature[node]) > tree.last_left[node] for node in level])
            place = np.full(len(tree.child), -1)
            place[level] = np.arange(len(level))
            place = place[at]
            at = np.where(place >= 0, tree.child[at] + right[place, rows], at)
            level = np.concatenate([tree.child[level], tree.child[level] + 1])
        return at

    def sums(self, tree: Tree, first: int) -> np.ndarray:
        """Numbers of drawn rows and sums of their labels, by node from ``first`` on and by bin."""
        nodes, width, most = len(tree.child) - first, int(self.sizes.sum()), int(self.sizes.max())
        at = self.leaf_of(tree) - first
        at[at < 0] = nodes  # leaves of upper levels
        code = np.repeat(self.starts, np.diff(self.ends)) + self.bin
        sums = np.bincount(at[self.row] * width + code, self.weights[self.row], (nodes + 1) * width).reshape(-1, width).astype(float)
        base = at * most
        for feature, column in zip(self.full, self.columns):
            start, size = self.starts[feature], self.sizes[feature]
            sums[:, start:start + size] = np.bincount(base + column, self.weights, (nodes + 1) * most).reshape(-1, most)[:, :size]
        sums[:, self.starts + self.zeros] += np.bincount(at, self.weights, nodes + 1)[:, None] - np.add.reduceat(sums, self.starts, axis=1)
        rows = np.rint(sums[:nodes] / ONE_ROW)
        return np.stack([rows, (sums[:nodes] - rows * ONE_ROW) * self.unit])


class RowsOfOneTask:
    """All rows, in the task that grows the trees."""

    def __init__(self, chunks: Iterable[Chunk]):
        self.chunks = list(chunks)

    def begin(self, trees: list[Tree], share: float, seed: int) -> None:
        for chunk in self.chunks:
            chunk.begin(trees[-1:], len(trees), share, seed)

    def sums(self, tree: Tree, first: int) -> np.ndarray:
        return sum(chunk.sums(tree, first) for chunk in self.chunks)


class RowsOfManyTasks:
    """Rows in several partitions, each of which is added up where it is."""

    def __init__(self, chunks: RDD):
        self.chunks = self.now = chunks
        self.before = []

    def begin(self, trees: list[Tree], share: float, seed: int) -> None:
        turn = len(trees)
        start, new = (self.now, trees[-1:]) if turn % ROUNDS_IN_A_ROW else (self.chunks, list(trees))
        self.release(keep=1)
        self.now = start.map(lambda chunk: chunk.begin(new, turn, share, seed)).persist(StorageLevel.MEMORY_AND_DISK)
        self.before.append(self.now)

    def sums(self, tree: Tree, first: int) -> np.ndarray:
        def add_up(chunks):
            total = 0.0
            for chunk in chunks:
                total = total + chunk.sums(tree, first)
            return [] if np.isscalar(total) else [total]
        return sum(self.now.mapPartitions(add_up).collect())

    def release(self, keep: int = 0) -> None:
        while len(self.before) > keep:
            self.before.pop(0).unpersist()


def grow(rows: RowsOfOneTask | RowsOfManyTasks, bins: Bins, depth: int, weight: float) -> Tree:
    """A tree of at most ``depth`` levels below its root on the rows drawn."""
    tree, first = Tree.root(weight), 0
    for _ in range(depth):
        sums = rows.sums(tree, first)
        if not first:
            tree.rows[0], labels = sums[:, 0, :bins.sizes[0]].sum(axis=1)
            if not tree.rows[0]:  # of very few rows, none may be drawn
                break
            tree.value[0] = labels / tree.rows[0]
        feature, last_left, gain = bins.best_splits(sums)
        split = np.flatnonzero(gain)
        if not len(split):
            break
        parents = first + split
        starts = bins.starts[feature[split]]
        whole = sums[:, split, :bins.sizes[0]].sum(axis=2)
        left = np.stack([sums[:, node, start:start + last + 1].sum(axis=1) for node, start, last in zip(split, starts, last_left[split])], axis=1)
        first = tree.add(*np.stack([left, whole - left], axis=2).reshape(2, -1))
        tree.feature[parents], tree.last_left[parents], tree.gain[parents] = feature[split], last_left[split], gain[split]
        tree.child[parents] = first + 2 * np.arange(len(split))
    return tree


class GBTRegressor:
    """Boosted trees for squared loss, used like MLlib's class of that name.

    The first tree counts in full and each later one ``stepSize`` times.
    """

    def __init__(self, maxIter: int = 20, stepSize: float = 0.1, maxDepth: int = 5, subsamplingRate: float = 1.0, maxBins: int = 32, seed: int = 42):
        self.rounds, self.rate, self.depth, self.share, self.max_bins, self.seed = maxIter, stepSize, maxDepth, subsamplingRate, maxBins, seed

    def fit(self, train: DataFrame) -> GBTRegressionModel:
        spark = train.sparkSession
        ship_package(spark)
        label = F.col("label").cast("double")
        count, unknown = train.agg(F.count("*"), F.count_if(label.isNull() | F.isnan(label))).first()
        if not count or unknown:
            raise ValueError(f"boosting needs rows with labels; {unknown} of {count} rows have none")
        bins = find_bins(train, count, self.max_bins, self.seed)

        def pack(batches):
            number = TaskContext.get().partitionId() << 32
            for batch in batches:
                rows, labels = bins.of_rows(batch["indices"], batch["values"]), batch["label"].to_numpy()
                for start in range(0, len(rows), ROWS_PER_CHUNK):
                    some = slice(start, start + ROWS_PER_CHUNK)
                    yield pa.RecordBatch.from_pydict({"chunk": [pickle.dumps(Chunk(bins, rows[some], labels[some], number))]})
                    number += 1

        parts = -(-count // ROWS_PER_PART)
        packed = train.select(label.alias("label"), *sparse_entries()).mapInArrow(pack, "chunk binary").repartition(parts)
        chunks = packed.rdd.map(lambda row: pickle.loads(row.chunk))
        if parts == 1:
            boost = self.boost
            trees = chunks.mapPartitions(lambda some: boost(RowsOfOneTask(some), bins)).collect()
        else:
            rows = RowsOfManyTasks(chunks.persist(StorageLevel.MEMORY_AND_DISK))
            trees = self.boost(rows, bins)
            rows.release()
            chunks.unpersist()
        return self._model(spark, trees, bins)

    def boost(self, rows: RowsOfOneTask | RowsOfManyTasks, bins: Bins) -> list[Tree]:
        trees = []
        for turn in range(self.rounds):
            rows.begin(trees, self.share, self.seed)
            trees.append(grow(rows, bins, self.depth, self.rate if turn else 1.0))
        return trees

    def _model(self, spark: SparkSession, trees: list[Tree], bins: Bins) -> GBTRegressionModel:
        """The trees as MLlib's model, by way of the files that it is saved in."""
        path = new_run_dir(spark, "models/boosted_trees")

        def about(kind: str, uid: str, **more) -> str:
            return json.dumps({"class": f"org.apache.spark.ml.regression.{kind}", "timestamp": int(time.time() * 1000), "sparkVersion": spark.version,
                               "uid": uid, "paramMap": {"impurity": "variance", "maxDepth": self.depth, "seed": self.seed}, "defaultParamMap": {}, **more})

        nodes = []
        for number, tree in enumerate(trees):
            for node, child in enumerate(tree.child.tolist()):
                n, value, feature = float(tree.rows[node]), float(tree.value[node]), int(tree.feature[node])
                split = (feature, [float(bins.limits[feature][tree.last_left[node]])], -1) if child else (-1, [], -1)
                # Squared labels are not added up, so the impurity is unknown; predictions and importances don't use it.
                nodes.append((number, (node, value, float("nan"), [n, n * value, float("nan")], int(n), float(tree.gain[node] / n) if child else -1.0,
                                       child or -1, child + 1 if child else -1, split)))
        spark.createDataFrame(nodes, "treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>, rawCount long, "
                              "gain double, leftChild int, rightChild int, split struct<featureIndex int, leftCategoriesOrThreshold array<double>, "
                              "numCategories int>>").coalesce(1).write.parquet(f"{path}/data")
        spark.createDataFrame([(k, about("DecisionTreeRegressionModel", f"dtr_{k}"), tree.weight) for k, tree in enumerate(trees)],
                              "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")
        model = about("GBTRegressionModel", path.rsplit("-", 1)[-1], numFeatures=len(bins.limits), numTrees=len(trees))
        spark.createDataFrame([(model,)], "value string").coalesce(1).write.text(f"{path}/metadata")
        return GBTRegressionModel.load(path)
