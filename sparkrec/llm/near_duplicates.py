"""Find documents that say nearly the same, by their sets of word shingles.

Two documents are linked if their sets have a Jaccard similarity of at least the
threshold; linked documents, directly or through others, form a component.

Candidates come from min-max hashing: under each of ``HASHES`` permutations both
the least and the greatest value of a set are kept, two values for one hashing,
and documents that agree in all values of a band share a bucket. At a similarity
of 0.8 two documents miss each other in all buckets once in 50,000 times; above,
more rarely. Every link is then confirmed on the full sets:

1. Documents with equal sets are one class, and one of them stands for it.
2. Within each bucket, all members are compared with one centre.
3. Where a bucket still holds members of different components, those outside its
   largest component are compared with the rest through their rarest shingles: two
   sets this similar must share one of them, so no link between bucket mates is
   lost, and no pairs within a large group are formed.

Words are runs without white space, with A to Z lower-cased. A text with fewer
words than a shingle has its whole word sequence as the only one. A document
without words or text is linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkrec.llm.components import connected_components
from sparkrec.llm.corpus import prepare_session, read_corpus
from sparkrec.llm.words import FOLDED_BYTES, Texts, find_words, mix, text_pieces, window_hashes
from sparkrec.storage import new_run_folder, write_and_reload

SHINGLE_WORDS = 5
SIMILARITY = 80  # per cent

HASHES = 70
BAND_VALUES = 5
MULTIPLIERS = np.random.default_rng(11).integers(0, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1)
# Set sizes of one class differ by up to this much (as a difference of logarithms).
SIZE_STEP = 0.04
# Sets are hashed in runs of this many shingles, which fit a processor's cache.
RUN = 2048


def shingle_sets(texts: Texts, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    found = find_words(texts)
    hashes, begin = window_hashes(texts.span_hashes(found.starts, found.ends, FOLDED_BYTES), found.first, words, short_whole=True)
    for a, b in zip(begin, begin[1:]):
        yield np.unique(hashes[a:b])


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """A bucket key for each band of the least and greatest values of a set."""
    low = np.full(HASHES, 0xFFFFFFFF, dtype=np.uint32)
    high = np.zeros(HASHES, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), RUN):
        hashed = MULTIPLIERS[:, None] * short[at : at + RUN]
        np.minimum(low, hashed.min(axis=1), out=low)
        np.maximum(high, hashed.max(axis=1), out=high)
    values = np.concatenate([low, high]).astype(np.uint64).reshape(-1, BAND_VALUES)
    keys = np.arange(len(values), dtype=np.uint64)
    for k in range(BAND_VALUES):
        keys = mix(keys + values[:, k] + np.uint64(1))
    return keys


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit digest of the set (``set_a``, ``set_b``) and its bucket keys ``bands``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, texts in text_pieces(batch, "text"):
                sizes, digests, bands = [], [], []
                for s in shingle_sets(texts, words):
                    sizes.append(len(s))
                    digests.append((s.sum(dtype=np.uint64), mix(s + np.uint64(1)).sum(dtype=np.uint64)))
                    bands.append(band_keys(s).view(np.int64) if len(s) else None)
                first, second = np.array(digests, dtype=np.uint64).view(np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(first), pa.array(second), pa.array(bands, pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def full_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and all its ``shingles`` for the documents in ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, texts in text_pieces(batch, "text"):
                sets = [s.view(np.int64) for s in shingle_sets(texts, words)]
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "shingles"])

    wanted = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return wanted.mapInArrow(run, "doc_id long, shingles array<long>")


def similar_enough(shared: Column, size_a: Column, size_b: Column, similarity: int) -> Column:
    return 100 * shared >= similarity * (size_a + size_b - shared)


def confirmed(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough."""
    side = lambda x: sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"set_of_{x}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    shared = F.size(F.array_intersect("set_of_a", "set_of_b"))
    return both.filter(similar_enough(shared, F.size("set_of_a"), F.size("set_of_b"), similarity)).select("a", "b")


def rare_shingle_meetings(members: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Documents of different components, at least one of them from outside, that share one of their rarest shingles.

    ``members`` has ``doc_id``, ``component`` and ``outside``. Shingles are put in one
    order, rarest first. Two sets that overlap enough share a shingle within the first few
    of both. The smaller set can miss the fewer shingles the larger its partner is, so it
    lists its first few anew for each class of partner sizes. Pages with a common menu and
    texts of their own thus only meet if the menu makes them similar enough.
    """
    size, place = F.col("size"), F.col("place")
    listed = members.join(sets, "doc_id").select("doc_id", "component", "outside", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    spread = listed.groupBy("shingle").agg(F.count(F.lit(1)).alias("documents"))
    order = Window.partitionBy("doc_id").orderBy("documents", "shingle")
    ranked = listed.join(spread, "shingle").withColumn("place", F.row_number().over(order) - 1)
    ranked = ranked.filter(100 * place <= 100 * size - similarity * size)

    class_of = lambda x: F.floor(F.log(x) / SIZE_STEP)
    # Rounded down, so that no size of the class lies below it.
    least_size = lambda c: F.greatest(size.cast("long"), F.floor(F.exp(c * SIZE_STEP) * (1 - 1e-9)))
    within_first = lambda c: (100 + similarity) * place <= (100 + similarity) * size - similarity * (size + least_size(c))
    classes = F.filter(F.sequence(class_of(size), class_of(size * 100 / similarity + 1)), within_first)
    # Partners are sought by size class and by whether they are from outside. Those from outside seek both kinds.
    group = lambda c, outside: 2 * c + F.when(outside, 1).otherwise(0)
    from_outside = F.transform(classes, lambda c: group(c, F.lit(True)))
    others = F.transform(classes, lambda c: group(c, F.lit(False)))
    sought = F.when(F.col("outside"), F.concat(from_outside, others)).otherwise(from_outside)

    smaller = ranked.select("shingle", F.explode(sought).alias("partners"), *(F.col(c).alias(f"{c}_a") for c in ("doc_id", "component", "size", "place")))
    larger = ranked.select("shingle", group(class_of(size), F.col("outside")).alias("partners"), "doc_id", "component", "size", "place")
    return smaller.join(larger, ["shingle", "partners"]).filter((F.col("component_a") != F.col("component")) & (F.col("size_a") <= size))


def rare_shingle_pairs(members: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The meetings after whose shared shingle both sets have enough left to share, as pairs (``a``, ``b``)."""
    met = rare_shingle_meetings(members, sets, similarity)
    left = F.least(F.col("size_a") - F.col("place_a"), F.col("size") - F.col("place"))
    met = met.filter(similar_enough(left, F.col("size_a"), F.col("size"), similarity))
    return met.select(F.greatest("doc_id_a", "doc_id").alias("a"), F.least("doc_id_a", "doc_id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, work_path: str, words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the least id of its component) of every document."""
    prepare_session(docs.sparkSession)
    signed = write_and_reload(signatures(docs, words), f"{work_path}/signatures")
    same_set = ["n_shingles", "set_a", "set_b"]
    with_words = signed.filter("n_shingles > 0")
    classes = write_and_reload(with_words.groupBy(*same_set).agg(F.min("doc_id").alias("class_id")), f"{work_path}/classes")

    heads = with_words.join(classes.select("class_id"), F.col("doc_id") == F.col("class_id"), "left_semi")
    buckets = heads.dropDuplicates(["doc_id"]).select("doc_id", F.explode("bands").alias("bucket"))
    centres = buckets.groupBy("bucket").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("last")).filter("centre <> last").drop("last")
    buckets = write_and_reload(buckets.join(centres, "bucket"), f"{work_path}/buckets")

    sets = write_and_reload(full_sets(docs, buckets.select("doc_id"), words), f"{work_path}/sets")
    stars = buckets.filter("doc_id <> centre").select(F.col("doc_id").alias("a"), F.col("centre").alias("b")).distinct()
    links = write_and_reload(confirmed(stars, sets, similarity), f"{work_path}/links")
    components = write_and_reload(connected_components(links, f"{work_path}/first"), f"{work_path}/components")

    placed = buckets.join(components, F.col("doc_id") == F.col("node"), "left").select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    sizes = placed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    mixed = sizes.groupBy("bucket").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count(F.lit(1)).alias("parts")).filter("parts > 1")
    members = placed.join(mixed, "bucket").groupBy("doc_id", "component").agg(F.max(F.col("component") != F.col("largest")).alias("outside"))
    members = write_and_reload(members, f"{work_path}/members")
    met = write_and_reload(rare_shingle_pairs(members, sets, similarity), f"{work_path}/met")
    more = confirmed(met, sets, similarity)
    joined = connected_components(links.unionByName(more), f"{work_path}/second")

    of_class = classes.join(joined, F.col("class_id") == F.col("node"), "left").select(*(F.col(c).alias(f"{c}_of") for c in same_set), F.coalesce("component", "class_id").alias("component_id"))
    same = [F.col(c) == F.col(f"{c}_of") for c in same_set]
    found = signed.drop("bands").join(of_class, same[0] & same[1] & same[2], "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents by pairs of words; the first document of each is kept."""
    found = near_duplicates(read_corpus(spark, data_dir), new_run_folder(spark, "near-duplicates"), words=2)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
