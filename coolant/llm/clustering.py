"""k-means clustering of integer vectors that scans again only vectors whose cluster may have changed.

A vector stays in its cluster as long as the gap between its distances to the second-nearest and to
the nearest centroid is larger than what the centroids have moved since. Each cluster therefore keeps
its vectors in a heap, ordered by that gap plus the drift summed up when it was measured. A round pops
the vectors whose gap the drift has used up, and compares these with all centroids exactly.

Vectors are stored in blocks of a few hundred, each with the heaps of its part of every cluster.
Rounds write the blocks anew, so a lost executor repeats some tasks of one round, and nothing but
centroids and sums leaves the tasks.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coolant.llm import columns
from coolant.llm.whitening import is_finite

LARGEST = 1 << 27  # entries from here on could overflow a squared distance


def squared_distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer rows (first axis) to integer centroids."""
    return np.stack([((rows - c) ** 2).sum(1) for c in centroids], axis=1)


class Block:
    """Some vectors, their clusters, and a heap of (gap plus drift, row) for each cluster."""

    def __init__(self, rows: np.ndarray, k: int):
        self.rows, self.cluster = rows, np.full(len(rows), -1)
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in range(k)]

    def assign(self, centroids: np.ndarray, drift: list[float]) -> np.ndarray:
        """Move vectors to their nearest centroid (the first of equally near ones).

        Returns what this changes: for each cluster, the number of vectors and their sums.
        """
        expired = np.flatnonzero(self.cluster < 0).tolist()
        for heap, moved in zip(self.heaps, drift):
            while heap and heap[0][0] - moved <= 1e-6 + 1e-12 * moved:  # room for rounding
                expired.append(heapq.heappop(heap)[1])
        changes = np.zeros((len(centroids), 1 + self.rows.shape[1]), np.int64)
        if not expired:
            return changes
        rows = self.rows[expired]
        distances = squared_distances(rows, centroids)
        nearest = distances.argmin(1)
        far = np.sqrt(np.partition(distances, 1, axis=1)[:, :2]) if len(centroids) > 1 else np.tile([0, np.inf], (len(rows), 1))
        for row, cluster, gap in zip(expired, nearest.tolist(), (far[:, 1] - far[:, 0]).tolist()):
            heapq.heappush(self.heaps[cluster], (gap + drift[cluster], row))
        counted = np.column_stack([np.ones(len(rows), np.int64), rows])
        before = self.cluster[expired]
        np.add.at(changes, nearest, counted)
        np.subtract.at(changes, before[before >= 0], counted[before >= 0])
        self.cluster[expired] = nearest
        return changes


def cluster(vectors: DataFrame, start: list[list[int]], rounds: int, id_col: str = "vec_id",
            vector_col: str = "vector") -> DataFrame:
    """Assign vectors to the centroids that ``rounds`` rounds of k-means make of those in ``start``.

    ``vector_col`` holds arrays of long, whole numbers so that sums and ties are exact. A round gives
    each vector to its nearest centroid (the first in a tie), and then moves each centroid that has
    vectors to their mean, rounded down. Columns: the id, cluster, distance (squared), cluster_inertia
    and inertia (distances summed over the cluster and over all), centroid_sha256 (of the final
    centroid's entries, joined by commas).

    Null vectors and those of another length than the centroids are left out; repeated rows count as
    often as they occur. Entries from 2^27 on are an error. An empty table, or no centroids, gives no rows.
    """
    spark = vectors.sparkSession
    columns.prepare(spark)
    kind = vectors.schema[id_col].dataType.simpleString()
    centroids = np.array(start, np.int64).reshape(len(start), len(start[0]) if start else 0)
    k, size = centroids.shape
    if not k:
        return spark.createDataFrame([], f"`{id_col}` {kind}, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid_sha256 string")
    # A task's last row has no block but the sums of all changes in its blocks.
    schema = f"ids array<{kind}>, block binary, changes array<long>"

    def run(batches: Iterator[pa.RecordBatch], blocks, centroids: np.ndarray, drift: list[float]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, 1 + size), np.int64)
        types = None
        for batch in batches:
            for ids, block in blocks(batch):
                total += block.assign(centroids, drift)
                types = pa.list_(ids.type)
                yield pa.record_batch([pa.array([ids.to_pylist()], types), pa.array([pickle.dumps(block, 5)], pa.binary()),
                                       pa.array([None], pa.list_(pa.int64()))], ["ids", "block", "changes"])
        if types is not None:
            yield pa.record_batch([pa.array([None], types), pa.array([None], pa.binary()),
                                   pa.array([total.ravel()], pa.list_(pa.int64()))], ["ids", "block", "changes"])

    def new_blocks(batch: pa.RecordBatch):
        if batch.num_rows:
            rows = batch.column("x").flatten().to_numpy().reshape(-1, size)
            if np.abs(rows).max() >= LARGEST:
                raise ValueError(f"vector entries must be smaller than {LARGEST}")
            yield batch.column("id"), Block(rows.astype(np.int32), k)

    def stored_blocks(batch: pa.RecordBatch):
        for ids, block in zip(batch.column("ids"), batch.column("block")):
            yield ids.values, pickle.loads(block.as_py())

    def stored(frame: DataFrame, blocks) -> DataFrame:
        now, moved = centroids, list(drift)
        return columns.staged(frame.mapInArrow(lambda batches: run(batches, blocks, now, moved), schema))

    drift = [0.0] * k
    totals = np.zeros((k, 1 + size), object)
    state = stored(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("x")).where(
        (F.size("x") == size) & F.forall("x", lambda c: c.isNotNull())), new_blocks)
    for _ in range(rounds):
        sums = state.where("changes is not null").select(F.posexplode("changes").alias("at", "n")).groupBy("at").agg(F.sum("n"))
        for at, change in sums.collect():
            totals[divmod(at, 1 + size)] += change
        moved = np.array([[s // t[0] for s in t[1:]] if t[0] else c for t, c in zip(totals, centroids.tolist())], np.int64)
        way = np.sqrt(((moved - centroids) ** 2).sum(1))
        drift = [d + way[i] + max([*way[:i], *way[i + 1:]], default=0.0) for i, d in enumerate(drift)]
        centroids, before = moved, state
        state = stored(before.where("block is not null").select("ids", "block"), stored_blocks)
        columns.discard(before)

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, block in stored_blocks(batch):
                own = ((block.rows - centroids[block.cluster]) ** 2).sum(1)
                yield pa.record_batch([ids, pa.array(block.cluster, pa.int32()), pa.array(own)], ["id", "cluster", "distance"])

    found = state.where("block is not null").select("ids", "block").mapInArrow(
        members, f"id {kind}, cluster int, distance long")
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()  # one row a cluster
    total = sum(row.cluster_inertia for row in inertia)
    facts = spark.createDataFrame([(c, i, total, digests[c][1]) for c, i in inertia],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(facts), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clustered_embeddings(spark: SparkSession, data_dir: str, k: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """Embeddings of 64 entries in ``k`` clusters, in steps of 1/1024; a hash of the ids draws the first centroids."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(is_finite("embedding") & (F.size("embedding") == 64))
    steps = vectors.select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024)).alias("vector"))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    start = [row.vector for row in steps.orderBy(drawn, "vector").limit(k).collect()]
    return cluster(steps, start, rounds)
