"""Cluster vectors around centroids (k-means), in exact integer arithmetic.

Components are scaled to whole numbers, so sums, means and distances are exact
and a run gives the same clusters however Spark deals out the rows. In each
round the centroids form a vantage-point tree, which all tasks receive. A
vector visits the nodes of the tree in the order of their least possible
distance, and stops when no unvisited node can hold a centroid at most as far
as the best one so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderflow.llm.words import stored

#: Scaled components are held within this, so that distances of up to 64 components fit 64 bits.
LARGEST = 1 << 27
#: More than the rounding error of a bound, which is the difference of two square roots.
ROUNDING = 1e-6


class Branch(NamedTuple):
    """A child node, and how far its centroids are from the parent's."""

    node: int
    nearest: float
    farthest: float


class VantagePointTree:
    """Centroids by distance: each node holds one, and two branches with nearer and farther ones."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.numbers: list[int] = []
        self.branches: list[list[Branch]] = []
        if len(centroids):
            self._add(np.arange(len(centroids)))

    def _add(self, members: np.ndarray) -> int:
        node, own, others = len(self.numbers), members[0], members[1:]
        self.numbers.append(int(own))
        self.branches.append([])
        apart = np.sqrt(self._squared(self.centroids[others], own))
        order = np.argsort(apart, kind="stable")
        for half in np.array_split(order, 2):
            if len(half):
                self.branches[node].append(Branch(self._add(others[half]), apart[half[0]], apart[half[-1]]))
        return node

    def _squared(self, vectors: np.ndarray, number: int) -> np.ndarray:
        apart = vectors - self.centroids[number]
        return np.einsum("ij,ij->i", apart, apart)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each vector's nearest centroid, the smallest of several, and the squared distance.

        Every vector takes its own best-first way; those at the same node are
        measured together.
        """
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        number = np.full(len(vectors), len(self.numbers))
        bounds = np.full((len(vectors), len(self.numbers)), np.inf)  # of unvisited nodes that the vector has reached
        bounds[:, 0] = 0
        searching = np.arange(len(vectors))
        while len(searching):
            node = bounds[searching].argmin(axis=1)
            bound = bounds[searching, node]
            open_ = bound <= np.sqrt(best[searching]) + ROUNDING  # equal ones may have a smaller number
            searching, node = searching[open_], node[open_]
            for at in np.unique(node):
                rows = searching[node == at]
                squared = self._squared(vectors[rows], self.numbers[at])
                better = (squared < best[rows]) | (squared == best[rows]) & (self.numbers[at] < number[rows])
                best[rows[better]], number[rows[better]] = squared[better], self.numbers[at]
                apart, reached = np.sqrt(squared), bounds[rows, at]
                for branch in self.branches[at]:
                    bounds[rows, branch.node] = np.maximum(reached, np.maximum(branch.nearest - apart, apart - branch.farthest))
                bounds[rows, at] = np.inf
        return number, best


def whole_vectors(vectors: DataFrame, column: str, size: int, scale: int) -> DataFrame:
    """`vec_id` and `vector`: scaled, rounded down, and without vectors that have other sizes, nulls, NaN or infinity."""
    values = F.col(column).cast("array<double>")
    usable = (F.size(values) == size) & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rounded = F.transform(values, lambda x: F.greatest(F.least(F.floor(x * scale), F.lit(LARGEST)), F.lit(-LARGEST)))
    return vectors.where(usable).select("vec_id", rounded.alias("vector"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)


def _sums(vectors: DataFrame, tree: Broadcast, size: int) -> list[tuple[int, int, list[int]]]:
    """Number, size and component sums of every cluster that isn't empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(tree.value.centroids)
        counts, totals = np.zeros(k, np.int64), np.zeros((k, size), np.int64)
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch)
                cluster, _ = tree.value.nearest(rows)
                counts += np.bincount(cluster, minlength=k)
                for number in np.unique(cluster):
                    totals[number] += rows[cluster == number].sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(k), pa.int32()), pa.array(counts), pa.array(totals.tolist(), pa.list_(pa.int64()))], ["cluster", "n", "total"])

    sums = [F.sum(F.col("total")[i].cast("decimal(38,0)")) for i in range(size)]
    found = vectors.select("vector").mapInArrow(run, "cluster int, n long, total array<long>").groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*sums).alias("total"))
    return [(row.cluster, row.n, [int(x) for x in row.total]) for row in found.where("n > 0").collect()]


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, column: str = "embedding", size: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """`vec_id`, `cluster`, `distance` (squared), the sum of distances in the cluster and over all, and the centroid.

    The first centroids are the `k` vectors whose seeded id hashes are smallest;
    with fewer vectors there are fewer clusters. Each round moves every centroid
    to the mean of its vectors, rounded down; one without vectors stays. Vectors
    with another number of components, or with null, NaN or infinite ones, get
    no row. Components are cut to 2^27 after scaling. A null `vec_id` hashes like
    an empty one; repeated rows count again; extra columns are ignored.
    """
    spark = vectors.sparkSession
    kept = stored(whole_vectors(vectors, column, size, scale), "vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    centroids = np.array([row.vector for row in kept.orderBy(order, "vector").limit(k).collect()], np.int64).reshape(-1, size)

    for _ in range(rounds):
        tree = spark.sparkContext.broadcast(VantagePointTree(centroids))  # k centroids
        moved = centroids.copy()
        for number, count, total in _sums(kept, tree, size):
            moved[number] = [x // count for x in total]
        tree.unpersist()
        if np.array_equal(moved, centroids):
            break  # all further rounds would be the same
        centroids = moved

    tree = spark.sparkContext.broadcast(VantagePointTree(centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = tree.value.nearest(_matrix(batch))
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    assigned = stored(kept.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long"), "clusters")
    tree.unpersist()
    sums = {row.cluster: int(row.total) for row in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    found = [(number, sums[number], sum(sums.values()), centroids[number].tolist()) for number in sorted(sums)]
    described = spark.createDataFrame(found, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(described), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")

