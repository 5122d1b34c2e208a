"""Mix sources to target weights by repeating and leaving out whole documents at random.

Every source gets a mean repetition rate: its target share of the output over
its share of the input, measured in characters. How often one document appears
is a Poisson number with that mean, read off a hash of its id and the seed, so
a rerun or a recomputed task makes the same choice. All copies are then spread
over the partitions in random order.

Documents without text weigh nothing and follow their source's rate. A null
source is a source like any other. Rows that repeat an id are chosen alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkrec.llm.corpus import prepare_session, read_corpus
from sparkrec.storage import new_run_folder, write_and_reload

# Without given weights, sources are drawn in proportion to this power of their size: small ones gain, large ones lose.
TEMPER = 0.7


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, epochs: float = 1.0) -> DataFrame:
    """``source`` and ``rate``: how often each of its documents appears on average.

    ``weights`` has a ``source`` and a ``weight``; sources it doesn't name get none
    of the output. ``epochs`` is the size of the output over that of the input.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).cast("double").alias("size"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(TEMPER)))
    else:
        given = weights.select(F.col("source").alias("given"), F.col("weight").cast("double").alias("weight"))
        weighted = sizes.join(given, F.col("source").eqNullSafe(F.col("given")), "left").drop("given").fillna(0.0, ["weight"])
    totals = weighted.agg(F.sum("size").alias("all_size"), F.sum(F.when(F.col("size") > 0, F.col("weight"))).alias("all_weight"))
    rate = F.lit(epochs) * F.try_divide("weight", "all_weight") * F.try_divide("all_size", "size")
    return weighted.crossJoin(totals).select("source", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def count_thresholds(rates: DataFrame) -> DataFrame:
    """``source`` and the Poisson distribution function of its rate at 0, 1, 2, ...

    A uniform number u stands for as many copies as there are values up to u. The
    list ends where the rest is too unlikely for a 53-bit number.
    """
    rate, k = F.col("rate"), F.col("k")
    by_count = Window.partitionBy("source").orderBy("k")
    top = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    steps = rates.filter("rate > 0").withColumn("k", F.explode(F.sequence(F.lit(0), top)))
    log_factorial = F.sum(F.log(F.greatest(k, F.lit(1)))).over(by_count)
    steps = steps.withColumn("chance", F.exp(k * F.log(rate) - rate - log_factorial))
    steps = steps.withColumn("up_to", F.sum("chance").over(by_count))
    return steps.groupBy("source").agg(F.sort_array(F.collect_list("up_to")).alias("thresholds"))


def mix_sources(docs: DataFrame, work_path: str, weights: DataFrame | None = None, epochs: float = 1.0, seed: int = 1) -> DataFrame:
    """The chosen copies of the documents, with the input's columns, in random order."""
    prepare_session(docs.sparkSession)
    # Stored first, so its size is known: Spark sends it to all tasks only if it is small.
    thresholds = write_and_reload(count_thresholds(repetition_rates(docs, weights, epochs)), work_path)
    drawn = F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 11) * F.lit(2.0**-53)
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("id"), F.col("source").alias("of"))
    counted = rows.join(thresholds, F.col("of").eqNullSafe(F.col("source"))).withColumn("drawn", drawn)
    copies = F.size(F.filter("thresholds", lambda t: t <= F.col("drawn")))
    placed = (
        counted.withColumn("copies", copies)
        .filter("copies > 0")
        .select("row", "id", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .select("row", F.xxhash64("id", "copy", F.lit(seed + 1)).alias("place"))
    )
    return placed.repartition("place").sortWithinPartitions("place").select("row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents as one training epoch with tempered source weights."""
    return mix_sources(read_corpus(spark, data_dir), new_run_folder(spark, "mixing"))
