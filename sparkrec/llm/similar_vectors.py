"""Find vectors that point nearly the same way, by counting how often they stand close together on random lines.

Every vector is projected onto many random lines. Two vectors with a cosine of at
least ``COSINE`` lie within a narrow window of each other on almost all of them,
unrelated ones on about half. So pairs are counted: those within the window on enough
lines are compared exactly, and only confirmed links count.

Counting all pairs would grow with the square of the table. The rows are therefore
first sorted into buckets by their places on a few lines at a time, over several such
tables. The number of lines follows from the size of the table, so that buckets stay
small; the number of tables and the needed count then follow from ``RECALL``, the
share of links that is found at the threshold itself. Closer pairs are missed more
rarely.

Large groups of near copies never meet pair by pair. Equal vectors are one. Vectors
within half the allowed angle of one centre are all linked with each other, so they
form a clump that is searched as one. A vector near a clump is linked with all of it,
with none of it, or, only if the angles leave that open, compared with its members.

A vector that is null or zero, or holds null, NaN or infinite components, is linked
with nothing, and vectors of different lengths never are. Each row counts as a vector,
also if its id is repeated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from sparkrec.llm.components import connected_components
from sparkrec.llm.corpus import read_corpus
from sparkrec.llm.words import mix
from sparkrec.storage import new_run_folder, write_and_reload

COSINE = 0.9
RECALL = 0.999

# Vectors that meet in one bucket by chance, on average.
BUCKET = 500
# Rows of one bucket that are compared in one task; greater buckets are cut into blocks, and each two blocks compared.
BLOCK = 4000
# Width of the cells on the lines that make buckets; the projections of a table have a deviation of 1.
CELL = 2.0
# Lines on which pairs are counted, the half-width of the window there, and the steps that places are stored in.
LINES = 32
WINDOW = 2.0  # times the distance of two vectors at the threshold
STEPS = 32
# Vectors that measure how crowded the lines are. This only sets the number of buckets.
SAMPLE = 2000
# Clumps are searched in this many tables, where at least this many vectors share a bucket.
CLUMP_TABLES = 8
CLUMP_LEAST = 16
# Groups with at least this share of the rows are joined by broadcast. A row is in few groups, so there are few of them.
HOT = 1 / 1000
ROUNDING = 1e-9


def distance(angle: float) -> float:
    """The distance between two unit vectors at this angle."""
    return 2 * math.sin(min(angle, math.pi) / 2)


def same_cell(apart: float) -> float:
    """How likely two vectors at this distance share a cell on a random line."""
    wide = CELL / apart
    tail = math.erfc(wide / math.sqrt(2))
    return 1 - tail - 2 / (math.sqrt(2 * math.pi) * wide) * (1 - math.exp(-wide * wide / 2))


def needed_count(apart: float) -> int:
    """A count of lines that two vectors at this distance reach with a probability of ``RECALL``."""
    window = WINDOW * distance(math.acos(COSINE))
    p = math.erf(window / apart / math.sqrt(2))
    missed, count = 0.0, 0
    while True:
        missed += math.comb(LINES, count) * p**count * (1 - p) ** (LINES - count)
        if missed > 1 - RECALL:
            return count
        count += 1


@lru_cache(maxsize=4)
def directions(length: int, lines: int) -> tuple[np.ndarray, np.ndarray]:
    """Random lines for vectors of this length and where their cells begin."""
    rng = np.random.default_rng((17, length))
    return rng.normal(size=(lines, length)).T, rng.uniform(0, CELL, lines)


def by_length(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of a list column that have the same length: their numbers, and the rows scaled by a power of two so that no square overflows."""
    lengths = column.value_lengths().to_numpy()
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        rows = column.take(pa.array(at)).flatten().to_numpy().astype(np.float64).reshape(len(at), length)
        yield at, np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def unit_vectors(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def bucket_keys(vectors: np.ndarray, lines: int, tables: int, first: int) -> np.ndarray:
    """A bucket for each vector in each table, by its cells on ``lines`` lines; ``first`` numbers the tables."""
    along, start = directions(vectors.shape[1], LINES + (first + tables) * lines)
    used = slice(LINES + first * lines, None)
    cells = np.floor((vectors @ along[:, used] + start[used]) / CELL).astype(np.int64).astype(np.uint64).reshape(len(vectors), tables, lines)
    keys = np.broadcast_to(np.arange(first, first + tables, dtype=np.uint64) + np.uint64(vectors.shape[1] << 32), cells.shape[:2])
    for i in range(lines):
        keys = mix(keys + cells[:, :, i] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1))
    return keys.view(np.int64)


def places(vectors: np.ndarray) -> np.ndarray:
    """Where vectors stand on the counted lines, in one byte each."""
    return np.clip(np.round(vectors @ directions(vectors.shape[1], LINES)[0] * STEPS) + 128, 0, 255).astype(np.uint8)


def _cosine(a: pa.Array, b: pa.Array) -> pa.Array:
    found = np.zeros(len(a))
    for (at, left), (_, right) in zip(by_length(a), by_length(b)):
        found[at] = np.einsum("ij,ij->i", left, right) / (np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1))
    return pa.array(found)


# Spark would otherwise run the function again wherever its result is used.
cosine = F.arrow_udf(_cosine, DoubleType()).asNondeterministic()


def with_buckets(vectors: DataFrame, lines: int, tables: int, first: int) -> DataFrame:
    """``unit`` and each of its buckets by its ``embedding``, with the ``places`` of the unit's ``middle``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (at, rows), (_, middles) in zip(by_length(batch.column("embedding")), by_length(batch.column("middle"))):
                keys = bucket_keys(unit_vectors(rows), lines, tables, first)
                own = pa.array(np.repeat(np.arange(len(at)), tables))
                columns = [batch.column("unit").take(pa.array(at)).take(own), pa.array(keys.ravel()), pa.array([p.tobytes() for p in places(unit_vectors(middles))], pa.binary()).take(own)]
                yield pa.RecordBatch.from_arrays(columns, names=["unit", "bucket", "places"])

    return vectors.select("unit", "embedding", "middle").mapInArrow(run, "unit long, bucket long, places binary")


def join_groups(rows: DataFrame, groups: DataFrame, key: str, total: int) -> DataFrame:
    """Join rows with the one row of their group; ``size`` there counts the group's rows. Groups with many rows are few and are broadcast."""
    hot = F.col("size") >= max(2, math.ceil(total * HOT))
    many = rows.join(F.broadcast(groups.filter(hot).drop("size")), key)
    few = rows.join(F.broadcast(groups.filter(hot).select(key)), key, "left_anti").join(groups.filter(~hot).drop("size"), key)
    return many.unionByName(few)


def table_sizes(vectors: DataFrame, count: int) -> tuple[int, int, int]:
    """How many lines make a bucket for the search, over how many tables, and how many for clumps."""
    rows = vectors.select("embedding").orderBy(F.xxhash64("id")).limit(SAMPLE).toArrow().column("embedding").combine_chunks()
    sample = unit_vectors(max((some for _, some in by_length(rows)), key=len))
    along, start = directions(sample.shape[1], LINES)
    cells = np.floor((sample @ along + start) / CELL)
    far = sample @ sample.T < COSINE
    met = np.mean([(c[:, None] == c)[far].mean() if far.any() else 0.5 for c in cells.T])
    each = -math.log(min(max(met, 0.05), 0.95))
    lines = max(1, math.ceil(math.log(max(count / BUCKET, 1)) / each))
    tables = math.ceil(math.log(1 - RECALL) / math.log(1 - same_cell(distance(math.acos(COSINE))) ** lines))
    return lines, tables, max(lines, math.ceil(math.log(max(count, 2)) / each))


def clumps(vectors: DataFrame, count: int, lines: int, work_path: str) -> DataFrame:
    """``id``, its ``centre``, the centre's ``middle`` and the ``angle`` to it, for vectors within half the allowed angle of the first vector of a crowded bucket."""
    angle = math.acos(COSINE)
    buckets = with_buckets(vectors.select(F.col("id").alias("unit"), "embedding", F.col("embedding").alias("middle")), lines, CLUMP_TABLES, 0)
    buckets = write_and_reload(buckets.select(F.col("unit").alias("id"), "bucket"), f"{work_path}/crowded")
    crowded = buckets.groupBy("bucket").agg(F.min("id").alias("centre"), F.count(F.lit(1)).alias("size")).filter(F.col("size") >= CLUMP_LEAST)
    nearby = join_groups(buckets, write_and_reload(crowded, f"{work_path}/centres"), "bucket", count).groupBy("id").agg(F.min("centre").alias("centre"))
    nearby = write_and_reload(nearby, f"{work_path}/nearby")
    centres = nearby.groupBy("centre").agg(F.count(F.lit(1)).alias("size"))
    centres = centres.join(vectors.select(F.col("id").alias("centre"), F.col("embedding").alias("middle")), "centre")
    both = join_groups(nearby, centres, "centre", count).join(vectors.select("id", "embedding"), "id")
    both = both.filter(F.size("embedding") == F.size("middle")).select("id", "centre", "middle", cosine("embedding", "middle").alias("cosine"))
    return both.select("id", "centre", "middle", F.acos(F.least("cosine", F.lit(1.0))).alias("angle")).filter(F.col("angle") <= angle / 2 - ROUNDING)


def close_units(rows: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` that share a bucket and stand within the window on enough lines.

    ``rows`` has ``bucket``, ``unit``, ``places`` and ``wide`` (1 for a clump). A clump reaches up to half the allowed angle, so fewer lines are asked of it.
    """
    angle = math.acos(COSINE)
    needed = np.array([needed_count(distance(angle * (1 + wide / 2))) for wide in range(3)], dtype=np.uint8)
    reach = math.ceil(WINDOW * distance(angle) * STEPS) + 1

    def compare(table: pa.Table) -> pa.Table:
        part, unit, wide = (table.column(name).to_numpy() for name in ("part", "unit", "wide"))
        lines = np.frombuffer(b"".join(table.column("places").to_pylist()), dtype=np.uint8).reshape(-1, LINES)
        order = np.argsort(lines[:, 0], kind="stable")
        part, unit, wide, lines = part[order], unit[order], wide[order], np.ascontiguousarray(lines[order].T)
        one_block = part.min() == part.max()
        pairs = [np.zeros((0, 2), dtype=np.int64)]
        for at in range(0, len(unit), 256):
            to = min(at + 256, len(unit))
            # Rows are in order along the first line, so a window there is one stretch.
            end = int(np.searchsorted(lines[0], int(lines[0, to - 1]) + reach, side="right"))
            met = np.zeros((to - at, end - at), dtype=np.uint8)
            for line in lines:
                # Bytes wrap around, so one comparison covers both sides of the window.
                met += line[at:end] - (line[at:to, None] - np.uint8(reach)) <= 2 * reach
            good = met >= needed[wide[at:to, None] + wide[at:end]]
            good &= np.arange(at, end) > np.arange(at, to)[:, None]
            if not one_block:
                good &= part[at:end] != part[at:to, None]
            a, b = np.nonzero(good)
            pairs.append(np.stack([unit[at + a], unit[at + b]], axis=1))
        found = np.concatenate(pairs)
        return pa.table({"a": found.min(axis=1), "b": found.max(axis=1)})

    sizes = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    parts = sizes.select("bucket", F.ceil(F.col("size") / BLOCK).cast("int").alias("parts"))
    placed = rows.join(parts, "bucket").withColumn("part", F.pmod(F.xxhash64("unit"), F.col("parts")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    blocks = placed.groupBy("bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    return blocks.applyInArrow(compare, "a long, b long").filter("a <> b").distinct()


def links_of(pairs: DataFrame, members: DataFrame, units: DataFrame, work_path: str) -> DataFrame:
    """Confirmed links of ``pairs``: ``id`` of ``unit`` with ``other``, a vector of ``other_unit`` or null for all of it; ``copies`` and ``other_copies`` count their rows."""
    angle = math.acos(COSINE)
    sizes = lambda name: units.select(F.col("unit").alias(name), F.col("size").alias(f"size_{name}"))
    sided = pairs.join(sizes("a"), "a").join(sizes("b"), "b")
    smaller = F.col("size_a") < F.col("size_b")
    sided = sided.select(F.when(smaller, F.col("a")).otherwise(F.col("b")).alias("unit"), F.when(smaller, F.col("b")).otherwise(F.col("a")).alias("other_unit"))
    whole = units.select(F.col("unit").alias("other_unit"), "middle", "reach", "size", F.col("copies").alias("other_copies"))
    near = sided.join(members.drop("middle"), "unit").join(whole, "other_unit").withColumn("cosine", cosine("embedding", "middle"))
    apart = F.acos(F.least("cosine", F.lit(1.0)))
    linked = F.when(F.col("size") == 1, F.col("cosine") >= COSINE).when(apart + F.col("reach") <= angle - ROUNDING, True).when(apart - F.col("reach") > angle + ROUNDING, False)
    near = near.select("unit", "id", "copies", "embedding", "other_unit", "other_copies", linked.alias("linked")).filter(F.coalesce("linked", F.lit(True)))
    near = write_and_reload(near, f"{work_path}/near")
    # What the angles leave open is compared vector by vector.
    single = members.select(F.col("unit").alias("other_unit"), F.col("id").alias("other"), F.col("copies").alias("other_copies"), F.col("embedding").alias("other_embedding"))
    opened = near.filter("linked is null").drop("other_copies").join(single, "other_unit").withColumn("cosine", cosine("embedding", "other_embedding"))
    columns = ["unit", "id", "copies", "other_unit", "other", "other_copies"]
    return near.filter("linked").withColumn("other", F.lit(None).cast("long")).select(columns).unionByName(opened.filter(F.col("cosine") >= COSINE).select(columns))


def linked_vectors(vectors: DataFrame, work_path: str) -> DataFrame:
    """``vec_id``, ``n_links`` (other vectors at a cosine of at least ``COSINE``) and ``component_id`` (the least id that links lead to) of every vector."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding"))
    usual = rows.filter(F.col("embedding").isNotNull())
    distinct = write_and_reload(usual.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), f"{work_path}/distinct")
    unlinked = rows.filter(F.col("embedding").isNull()).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    count, total = distinct.agg(F.count(F.lit(1)), F.sum("copies")).first()
    if not count:
        return unlinked
    lines, tables, clump_lines = table_sizes(distinct, count)

    # Every vector is in one unit, a clump or itself, named after its least id.
    clumped = write_and_reload(clumps(distinct, count, clump_lines, work_path), f"{work_path}/clumped")
    clump = clumped.groupBy("centre").agg(F.min("id").alias("unit"), F.max("angle").alias("reach"), F.count(F.lit(1)).alias("size"))
    clump = write_and_reload(clump, f"{work_path}/clumps")
    in_clump = join_groups(clumped.select("id", "centre", "middle"), clump, "centre", count).select("id", "unit", "middle", "reach")
    members = distinct.join(in_clump, "id", "left").withColumns({"unit": F.coalesce("unit", "id"), "middle": F.coalesce("middle", "embedding"), "reach": F.coalesce("reach", F.lit(0.0))})
    members = write_and_reload(members, f"{work_path}/members")
    units = members.groupBy("unit", "middle", "reach").agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("size"))
    units = write_and_reload(units, f"{work_path}/units")

    alone = F.col("reach") == 0
    single = with_buckets(members.filter(alone), lines, tables, CLUMP_TABLES).withColumn("wide", F.lit(0))
    shared = with_buckets(members.filter(~alone), lines, tables, CLUMP_TABLES).distinct().withColumn("wide", F.lit(1))
    pairs = write_and_reload(close_units(single.unionByName(shared)), f"{work_path}/pairs")
    links = write_and_reload(links_of(pairs, members.drop("reach"), units, work_path), f"{work_path}/links")

    components = connected_components(links.select(F.col("unit").alias("a"), F.col("other_unit").alias("b")), f"{work_path}/components")
    own = links.select("id", F.col("other_copies").alias("n")).unionByName(links.filter("other is not null").select(F.col("other").alias("id"), F.col("copies").alias("n")))
    of_all = links.filter("other is null").groupBy(F.col("other_unit").alias("unit")).agg(F.sum("copies").alias("by_unit"))
    of_unit = units.select("unit", F.col("copies").alias("together"), "size").join(of_all, "unit", "left").join(components.withColumnRenamed("node", "unit"), "unit", "left")
    found = join_groups(members.select("id", "unit", "embedding", "copies"), of_unit, "unit", count)
    found = found.join(own.groupBy("id").agg(F.sum("n").alias("by_id")), "id", "left")
    n_links = F.col("together") - 1 + F.coalesce("by_unit", F.lit(0)) + F.coalesce("by_id", F.lit(0))
    found = found.select("embedding", F.col("copies").alias("size"), n_links.alias("n_links"), F.coalesce("component", "unit").alias("component_id"))
    found = write_and_reload(found, f"{work_path}/found")
    return join_groups(usual, found, "embedding", total).select("vec_id", "n_links", "component_id").unionByName(unlinked)


def vector_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings; the first vector of each component is kept."""
    found = linked_vectors(read_corpus(spark, data_dir, "embeddings"), new_run_folder(spark, "similar-vectors"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
