"""Profiles of the prepared interactions: rating histogram, correlations, crosstab, sparsity, top items.

These are the numbers behind the preparation stage's charts, kept as tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkrec.storage import literal_rows

HISTOGRAM_EDGES = [1.0, 2.0, 3.0, 4.0, 5.0]
CORRELATION_FEATURES = ["rating", "price_scaled", "popularity_scaled", "category_code"]


def rating_histogram(prepared: DataFrame, edges: list[float] = HISTOGRAM_EDGES) -> DataFrame:
    """Counts per bin ``[e_i, e_i+1)``, the last bin closed; values outside the edges are ignored."""
    spark = prepared.sparkSession
    n = len(edges) - 1
    bins = literal_rows(spark, 
        [(i + 1, float(edges[i]), float(edges[i + 1])) for i in range(n)], "bin int, lower double, upper double"
    )
    r = F.col("rating")
    inside = r.isNotNull() & (r >= edges[0]) & (r <= edges[-1])
    bin_expr = F.lit(n)
    for i in range(n - 1, 0, -1):
        bin_expr = F.when(r < edges[i], F.lit(i)).otherwise(bin_expr)
    counts = prepared.filter(inside).groupBy(bin_expr.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    return bins.join(F.broadcast(counts), on="bin", how="left").select(
        "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )


def feature_correlation(prepared: DataFrame, features: list[str] = CORRELATION_FEATURES) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are non-null.

    NULL with fewer than two such rows or a constant column on them. One
    aggregation pass computes each unordered pair once, so the matrix is
    exactly symmetric; the diagonal is 1.0 unless NULL.
    """
    aggs = []
    pairs = [(x, y) for i, x in enumerate(features) for y in features[i:]]
    for n, (x, y) in enumerate(pairs):
        both = F.col(x).isNotNull() & F.col(y).isNotNull()
        xv = F.when(both, F.col(x).cast("double"))
        yv = F.when(both, F.col(y).cast("double"))
        sx, sy = F.stddev_pop(xv), F.stddev_pop(yv)
        valid = (F.count(xv) >= 2) & (sx > 0) & (sy > 0)
        value = F.lit(1.0) if x == y else F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.covar_pop(xv, yv) / (sx * sy)))
        aggs.append(F.when(valid, value).alias(f"c{n}"))
    wide = prepared.agg(*aggs)
    entries = []
    for n, (x, y) in enumerate(pairs):
        entries.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(f"c{n}").alias("corr")))
        if x != y:
            entries.append(F.struct(F.lit(y).alias("x"), F.lit(x).alias("y"), F.col(f"c{n}").alias("corr")))
    return wide.select(F.explode(F.array(*entries)).alias("c")).select("c.x", "c.y", "c.corr")


def interaction_crosstab(prepared: DataFrame) -> DataFrame:
    """Events per (user, product), long form; ``seen`` marks a positive count."""
    return prepared.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("events")).withColumn(
        "seen", F.col("events") > 0
    )


def interaction_sparsity(prepared: DataFrame) -> DataFrame:
    """``1 - pairs / (users * products)`` over ids with events; NULL when there are none."""
    pairs = prepared.select("user_id", "product_id").distinct()
    counts = pairs.agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("product_id").alias("products"),
        F.count(F.lit(1)).alias("pairs"),
    )
    return counts.select(
        "users", "products", "pairs",
        F.when(F.col("pairs") > 0, F.lit(1.0) - F.col("pairs") / (F.col("users").cast("double") * F.col("products"))).alias("sparsity"),
    )


def top_items(prepared: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products with most events, ties by product_id."""
    counts = prepared.groupBy("product_id").agg(F.count(F.lit(1)).alias("events"))
    top = counts.orderBy(F.col("events").desc(), F.col("product_id").asc()).limit(n)
    w = Window.orderBy(F.col("events").desc(), F.col("product_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_id", "events")
