"""Whitening of embeddings by incremental eigendecomposition.

Each partition keeps the eigendecomposition of the scatter of its vectors around
their mean. New vectors come in blocks; a block is folded to at most as many rows
as there are dimensions, and each row is a rank-one update of the decomposition,
whose new eigenvalues are the roots of a secular equation. The partitions'
decompositions are united in the same way, one eigenvector after the other. At
last, a Rayleigh-Ritz step over all vectors corrects what rounding has left.

What is sent is a matrix of dimensions x dimensions for each partition, united a
few at a time, so no task and not the driver ever holds the vectors.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate.llm.tables import map_batches, sorted_groups, stored

BLOCK = 4096
#: Partial results that are united by one task, or by the driver at the end.
FAN_IN = 16
EPS = float(np.finfo(float).eps)


def rank_one_update(values: np.ndarray, vectors: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, rising, and eigenvectors of A + v v' from those of A."""
    z, values, vectors = vectors.T @ v, values.copy(), vectors.copy()
    negligible = 8 * EPS * (abs(values[-1]) + v @ v)

    # Deflation. Among equal eigenvalues, turn the eigenvectors so that only one of them meets v.
    for run in np.split(np.arange(len(z)), np.flatnonzero(np.diff(values) > negligible) + 1):
        length = np.linalg.norm(z[run])
        if len(run) > 1 and length > 0:
            mirror = z[run].copy()
            mirror[-1] += np.copysign(length, mirror[-1])
            vectors[:, run] -= np.outer(vectors[:, run] @ mirror, mirror * (2 / (mirror @ mirror)))
            z[run] = np.append(np.zeros(len(run) - 1), -np.copysign(length, z[run[-1]]))
    # Eigenvectors that don't meet v stay as they are.
    met = np.flatnonzero(np.abs(z) * np.linalg.norm(z) > negligible)
    if not len(met):
        return values, vectors
    poles, z = values[met], z[met]

    # The roots of 1 + sum(z^2 / (poles - root)): one above each pole, sought as its distance from the nearer pole.
    apart = poles - poles[:, None]
    room = np.append(np.diff(poles), z @ z)
    with np.errstate(divide="ignore", over="ignore"):
        secular = lambda origin, offset: 1 + (z * z / (apart[origin] - offset[:, None])).sum(axis=1)
        origin = np.arange(len(z))
        upper = secular(origin, room / 2) < 0
        upper[-1] = False
        origin, sign = origin + upper, np.where(upper, -1.0, 1.0)
        # Positive floating-point numbers are ordered like their bit patterns; halving these finds a root to the last bit.
        high = np.append(room[:-1] / 2, room[-1]).view(np.int64)
        low = np.ones_like(high)
        for _ in range(63):
            middle = low + (high - low) // 2
            beyond = sign * secular(origin, sign * middle.view(float)) >= 0
            low, high = np.where(beyond, low, middle), np.where(beyond, middle, high)
    offset = sign * high.view(float)

    # The weights for which these roots are exact make the new eigenvectors orthogonal (Gu and Eisenstat, 1994).
    distance = apart[origin] - offset[:, None]
    np.fill_diagonal(apart, -1)
    weights = np.copysign(np.sqrt(np.prod(distance / apart, axis=0)), z)
    turned = (weights / distance).T
    vectors[:, met] = vectors[:, met] @ (turned / np.linalg.norm(turned, axis=0))
    values[met] = poles[origin] + offset
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def _exact(x: np.ndarray, largest: int) -> np.ndarray:
    """Integers as Python's own if ``largest`` doesn't fit the machine's."""
    return x.astype(np.int64 if largest < 2**62 else object)


def _size(x: np.ndarray) -> int:
    return max(-int(x.min()), int(x.max())) if x.size else 0


@dataclass
class Spectrum:
    """Number, exact sums and eigendecomposition of the scatter around the mean of some integer vectors."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, width: int) -> Spectrum:
        return cls(0, np.zeros(width, object), np.zeros(width), np.eye(width))

    def _include(self, n: int, sums: np.ndarray, rows: np.ndarray) -> None:
        """Add ``n`` vectors with these sums, whose scatter is that of ``rows`` around zero."""
        between = [(sums * self.n - self.sums * n).astype(float) / np.sqrt(float(n * self.n * (n + self.n)))] if self.n else []
        for row in [*rows, *between]:
            if row.any():
                self.values, self.vectors = rank_one_update(self.values, self.vectors, row)
        self.n, self.sums = self.n + n, self.sums + sums

    def add(self, x: np.ndarray) -> None:
        sums = _exact(x, _size(x) * len(x)).sum(axis=0).astype(object)
        self._include(len(x), sums, np.linalg.qr(x - (sums / len(x)).astype(float), mode="r"))

    def unite(self, other: Spectrum) -> Spectrum:
        if other.n:
            self._include(other.n, other.sums, np.sqrt(np.maximum(other.values, 0))[:, None] * other.vectors.T)
        return self


def vectors_of(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The column's lists of ``width`` integers as rows, in blocks."""
    x = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    for at in range(0, len(x), BLOCK):
        yield x[at:at + BLOCK]


def _reduced(rows: DataFrame, width: int, start: Callable, add: Callable, unite: Callable):
    """One state of all vectors x: ``add`` puts a block into a partition's state, ``unite`` joins two states."""
    def of_partition(batches):
        state = start()
        for batch in batches:
            for x in vectors_of(batch.column("x"), width):
                state = add(state, x)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(state)], pa.binary())], ["state"])

    def of_cell(batches):
        for group in sorted_groups(batches, "cell"):
            state = start()
            for other in group.column("state"):
                state = unite(state, pickle.loads(other.as_py()))
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(state)], pa.binary())], ["state"])

    states = stored(map_batches(rows.select("x"), of_partition, "state binary"), "whitening-states")
    while (count := states.count()) > FAN_IN:
        cells = states.select("state", (F.monotonically_increasing_id() % -(-count // FAN_IN)).alias("cell"))
        states = stored(map_batches(cells.repartition("cell").sortWithinPartitions("cell"), of_cell, "state binary"), "whitening-states")
    state = start()
    for row in states.collect():
        state = unite(state, pickle.loads(row.state))
    return state


@dataclass
class Whitening:
    """A fitted whitening of integer vectors of one length."""

    n: int                   # vectors that it was fitted on
    sums: np.ndarray         # their sums, exact
    values: np.ndarray       # variances along the components, falling
    components: np.ndarray   # unit eigenvectors as columns
    total: float             # sum of all variances

    def explained(self) -> np.ndarray:
        """Each component's share of all variance."""
        return self.values / self.total if self.total else np.zeros(len(self.values))

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """n * x - sums, exact."""
        largest = self.n * _size(x) + _size(self.sums)
        return _exact(x, largest) * self.n - _exact(self.sums, largest)

    def projection(self) -> np.ndarray:
        """The matrix that turns centred vectors into whitened ones; not a number along components without variance."""
        spread = self.values > len(self.sums) * EPS * self.total
        return self.components / np.sqrt(np.where(spread, self.values, np.nan))


def _scatter(rows: DataFrame, whitening: Whitening, projection: np.ndarray) -> np.ndarray:
    """Covariance of the centred vectors after ``projection``."""
    def add(total, x):
        y = whitening.deviations(x).astype(float) / whitening.n @ projection
        return total + y.T @ y
    width = projection.shape[1]
    return _reduced(rows, len(whitening.sums), lambda: np.zeros((width, width)), add, np.add) / whitening.n


def fit_whitening(rows: DataFrame, width: int, components: int) -> Whitening:
    """Principal components of the integer vectors ``x`` of length ``width``; each row counts, copies too."""
    spectrum = _reduced(rows, width, lambda: Spectrum.empty(width), lambda state, x: state.add(x) or state, Spectrum.unite)
    rough = Whitening(spectrum.n, spectrum.sums, spectrum.values / spectrum.n, spectrum.vectors, 0.0)
    values, turn = np.linalg.eigh(_scatter(rows, rough, spectrum.vectors))
    best = np.argsort(-values, kind="stable")[:components]
    chosen = spectrum.vectors @ turn[:, best]
    chosen /= np.linalg.norm(chosen, axis=0)
    chosen *= np.sign(chosen[np.abs(chosen).argmax(axis=0), np.arange(len(best))])
    return Whitening(spectrum.n, spectrum.sums, np.maximum(values[best], 0), chosen, float(np.maximum(values, 0).sum()))


def identity_error(rows: DataFrame, whitening: Whitening) -> float:
    """The largest difference between the whitened vectors' covariance and the identity; not a number if nothing varies."""
    covariance = _scatter(rows, whitening, whitening.projection())
    known = ~np.isnan(np.diag(covariance))
    return float(np.abs(covariance - np.eye(len(known)))[np.ix_(known, known)].max()) if known.any() else float("nan")


def quantised(vector: Column, steps: int) -> Column:
    """Whole numbers of 1/``steps`` in each entry, rounded down; null if the vector or an entry is null or not finite."""
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * steps).cast("long")))


def _whiten(whitening: Whitening):
    projection, width = whitening.projection(), len(whitening.sums)

    def run(batches):
        for batch in batches:
            at = 0
            for x in vectors_of(batch.column("x"), width):
                from_mean = whitening.deviations(x)
                squares = (_exact(from_mean, _size(from_mean) ** 2 * width) ** 2).sum(axis=1).tolist()
                white = from_mean.astype(float) / whitening.n @ projection
                offsets = np.arange(len(x) + 1, dtype=np.int32) * projection.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").slice(at, len(x)), pa.array([s if s < 2**63 else None for s in squares], pa.int64()),
                     pa.ListArray.from_arrays(offsets, pa.array(white.ravel(), mask=np.isnan(white.ravel())))],
                    ["vec_id", "deviation", "whitened"])
                at += len(x)
    return run


def whiten(vectors: DataFrame, components: int = 4, steps: int = 256) -> DataFrame:
    """Vectors as uncorrelated coordinates of variance 1 along their main components.

    Entries are taken as whole numbers of 1/``steps``. The components are fitted
    on each distinct vector once. Returns for each usable row vec_id, n (distinct
    vectors), deviation (the exact sum of squares of n times the vector less the
    sum of all; null beyond 64 bits), whitened and explained (arrays, by falling
    variance; explained is a component's share of all variance) and
    identity_error (how far the whitened covariance is from the identity).

    Rows whose vector is null, or holds null or non-finite entries, are left out.
    Repeated rows and null ids are kept. Coordinates along components without any
    variance are null. Vectors of each length are whitened by themselves.
    """
    usable = vectors.select("vec_id", quantised(F.col("embedding"), steps).alias("x")).where("x is not null")
    distinct = stored(usable.select("x").distinct(), "distinct-vectors")
    kind = usable.schema["vec_id"].dataType.simpleString()
    parts = [usable.where("false").selectExpr("vec_id", "0L as n", "0L as deviation", "array(0D) as whitened", "array(0D) as explained", "0D as identity_error")]
    for width in sorted(r.width for r in distinct.select(F.size("x").alias("width")).distinct().collect()):
        if not width:
            continue
        rows = distinct.where(F.size("x") == width)
        whitening = fit_whitening(rows, width, components)
        error = identity_error(rows, whitening)
        white = map_batches(usable.where(F.size("x") == width), _whiten(whitening), f"vec_id {kind}, deviation long, whitened array<double>")
        parts.append(white.select("vec_id", F.lit(whitening.n).cast("long").alias("n"), "deviation", "whitened",
                                  F.lit(whitening.explained().tolist()).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error")))
    result = parts[0]
    for part in parts[1:]:
        result = result.union(part)
    return result


def whiten_embeddings_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per embedding and main component, with the embedding's whitened coordinate."""
    white = whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return white.select("vec_id", "n", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).cast("int").alias("component"), "n", "deviation", "whitened",
        F.get("explained", F.col("place")).alias("explained"), "identity_error")
