"""Group vectors around centroids, comparing small cells first and whole vectors only where cells can't decide.

Components are turned into integers, so sums, means and distances are exact and
the result doesn't depend on how the rows are spread.

Each component is also stored as the number of its cell, a few bits. For every
centroid a lookup table gives the least and the greatest distance that a value in
a cell can add. Summed over the components that is an interval for each centroid.
Where one interval lies below all others, the nearest centroid is known; otherwise
the whole vector is fetched and compared with the centroids whose intervals
overlap. The squared length of the vector is the same for all centroids and left
out, which keeps the intervals short.

Vectors of another length, and those that are null or hold null, NaN or infinite
components, are left out. Repeated rows and ids count as often as they stand there.
With fewer vectors than centroids, each vector starts one. Components beyond
+-524,288 raise an error, since their distances would pass 64 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.llm.corpus import read_corpus
from sparkrec.storage import literal_rows, new_run_folder, write_and_reload

DIMENSIONS = 64
CENTROIDS = 40
ROUNDS = 5
SCALE = 256
SEED = 2
CELL_BITS = 6
LARGEST = 1 << 19
# Whole vectors are compared in portions of this many, which keeps the work arrays small.
PORTION = 512


def integer_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_id`` and ``vector``, the floor of each component times ``SCALE``."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    small = lambda x: F.when(F.abs(x) <= LARGEST, x).otherwise(F.raise_error(F.lit(f"a component is beyond {LARGEST}")).cast("double"))
    whole = F.transform("embedding", lambda x: F.floor(small(x.cast("double")) * SCALE).cast("int"))
    kept = vectors.select("vec_id", "embedding").filter(F.size("embedding") == dimensions).filter(finite)
    return kept.select("vec_id", whole.alias("vector"))


def cell_edges(vectors: DataFrame, dimensions: int) -> list[np.ndarray]:
    """For each component the edges of its cells, which hold about equally many values; a cell includes its lower edge."""
    shares = [i / (1 << CELL_BITS) for i in range(1, 1 << CELL_BITS)]
    part = lambda i: F.get("vector", F.lit(i))
    found = vectors.agg(*(F.struct(F.min(part(i)), F.percentile_approx(part(i), shares, 1000), F.max(part(i))) for i in range(dimensions))).first()
    return [np.array([least, *sorted(set(cuts) - {least}), most + 1]) for least, cuts, most in found]


def stored(column: pa.Array, dimensions: int) -> np.ndarray:
    """The rows of a list column of equal lengths."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def with_cells(vectors: DataFrame, edges: list[np.ndarray]) -> DataFrame:
    @F.arrow_udf("binary")
    def cells(vector: pa.Array) -> pa.Array:
        rows = stored(vector, len(edges))
        numbers = [np.searchsorted(e, rows[:, i], side="right") - 1 for i, e in enumerate(edges)]
        return pa.array([row.tobytes() for row in np.stack(numbers, axis=1).astype(np.uint8)], pa.binary())

    return vectors.withColumn("cells", cells("vector"))


def possible_centroids(edges: list[np.ndarray], centroids: np.ndarray) -> Column:
    """The numbers of the centroids that can be nearest to a vector with these ``cells``."""
    low = np.zeros((len(edges), 1 << CELL_BITS, len(centroids)), dtype=np.int64)
    high = low.copy()
    for i, e in enumerate(edges):
        c = centroids[:, i]
        ends = [c * c - 2 * x[:, None] * c for x in (e[:-1], e[1:] - 1)]
        low[i, : len(e) - 1], high[i, : len(e) - 1] = np.minimum(*ends), np.maximum(*ends)

    @F.arrow_udf("array<int>")
    def possible(cells: pa.Array) -> pa.Array:
        rows = np.frombuffer(b"".join(cells.to_pylist()), dtype=np.uint8).reshape(-1, len(low))
        least = sum(table[rows[:, i]] for i, table in enumerate(low))
        most = sum(table[rows[:, i]] for i, table in enumerate(high))
        row, centroid = np.nonzero(least <= most.min(axis=1, keepdims=True))
        return pa.ListArray.from_arrays(np.searchsorted(row, np.arange(len(rows) + 1)).astype(np.int32), centroid.astype(np.int32))

    # Spark would otherwise run the function again wherever its result is used.
    return possible.asNondeterministic()("cells")


def nearest(centroids: np.ndarray) -> Callable[..., Column]:
    """A function of whole vectors and possible centroids: the nearest one (of equally near ones the first) and its squared distance."""

    @F.arrow_udf("struct<cluster: int, distance: long>")
    def compare(vector: pa.Array, possible: pa.Array) -> pa.Array:
        here = np.flatnonzero(vector.is_valid().to_numpy(zero_copy_only=False))
        rows = stored(vector.drop_null(), centroids.shape[1]).astype(np.int64)
        taken = possible.take(pa.array(here))
        counts = np.array(taken.value_lengths(), dtype=np.int64)
        ends = np.concatenate([[0], np.cumsum(counts)])
        numbers = taken.flatten().to_numpy()
        distances = np.zeros(len(numbers), np.int64)
        for at in range(0, len(rows), PORTION):
            part = slice(ends[at], ends[min(at + PORTION, len(rows))])
            some = np.repeat(rows[at : at + PORTION], counts[at : at + PORTION], axis=0)
            distances[part] = ((some - centroids[numbers[part]]) ** 2).sum(axis=1)
        row = np.repeat(np.arange(len(rows)), counts)
        first = np.lexsort((numbers, distances, row))[ends[:-1]]
        cluster, distance = np.zeros(len(vector), np.int32), np.zeros(len(vector), np.int64)
        cluster[here], distance[here] = numbers[first], distances[first]
        absent = vector.is_null()
        return pa.StructArray.from_arrays([pa.array(cluster), pa.array(distance)], ["cluster", "distance"], mask=absent)

    return compare


def first_centroids(vectors: DataFrame, count: int) -> np.ndarray:
    """The vectors whose hashed ids come first."""
    place = F.sha2(F.concat(F.lit(f"{SEED}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.select(place.alias("place"), "vector").orderBy(F.col("place").asc_nulls_last(), "vector").limit(count).collect()
    return np.array([r.vector for r in rows], dtype=np.int64)


def cluster_vectors(vectors: DataFrame, work_path: str, centroids: int = CENTROIDS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256`` of every usable vector.

    ``distance`` is the squared distance to the vector's final centroid; the inertias
    are its sums over the cluster and over all. ``centroid_sha256`` is the digest of
    that centroid's components, joined by commas. No usable vector gives no row.
    """
    spark = vectors.sparkSession
    schema = "vec_id {}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string".format(vectors.schema["vec_id"].dataType.simpleString())
    whole = write_and_reload(integer_vectors(vectors, dimensions), f"{work_path}/whole")
    centres = first_centroids(whole, centroids)
    if not len(centres):
        return literal_rows(spark, [], schema)
    edges = cell_edges(whole, dimensions)
    rows = write_and_reload(with_cells(whole, edges), f"{work_path}/cells")
    sums = [F.sum(F.get("vector", F.lit(i)).cast("long")) for i in range(dimensions)]
    for _ in range(rounds):
        found = rows.select("vector", possible_centroids(edges, centres).alias("possible"))
        undecided = F.when(F.size("possible") > 1, F.col("vector"))
        cluster = F.coalesce(nearest(centres)(undecided, "possible")["cluster"], F.get("possible", F.lit(0)))
        # One row for each centroid.
        for number, n, *total in found.select("vector", cluster.alias("cluster")).groupBy("cluster").agg(F.count(F.lit(1)), *sums).collect():
            centres[number] = np.array(total, dtype=np.int64) // n
    found = rows.select("vec_id", "vector", possible_centroids(edges, centres).alias("possible"))
    found = found.select("vec_id", nearest(centres)("vector", "possible").alias("at")).select("vec_id", "at.cluster", "at.distance")
    found = write_and_reload(found, f"{work_path}/clusters")
    inertia = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digest = lambda number: hashlib.sha256(",".join(map(str, centres[number])).encode()).hexdigest()
    summary = [(number, total, sum(inertia.values()), digest(number)) for number, total in inertia.items()]
    described = literal_rows(spark, summary, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(described), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in 40 clusters."""
    return cluster_vectors(read_corpus(spark, data_dir, "embeddings"), new_run_folder(spark, "vector-clusters"))
