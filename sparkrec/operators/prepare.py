"""Cleaning and preparation of interactions: drop, join, parse, impute, encode, scale.

The order follows the preparation stage: drop incomplete rows, attach catalog
attributes, parse values, fill the category, impute price and popularity with
the median of the joined rows, encode the category and standardize.

Scale notes
- The catalog join is a plain equi-join. AQE picks a broadcast join when the
  catalog stage is small at run time and otherwise a sort-merge join whose
  skewed partitions (one product holds about a tenth of all events) it splits.
- Statistics are one-row aggregates; the one-row result is the only side that
  is broadcast without a run-time check.
- The enriched rows are written once and the statistics read back only the
  columns they need, so the join runs a single time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.functions.values import (
    event_time_from,
    integer_from,
    is_missing_text,
    number_from,
)
from sparkrec.operators.ordering import with_total_before
from sparkrec.storage import literal_rows, write_and_reload

UNKNOWN_CATEGORY = "Unknown"


def drop_incomplete(interactions: DataFrame, required=("user_id", "product_id", "rating")) -> DataFrame:
    """Rows whose user, product and rating are all present (CSV missing tokens count as absent)."""
    keep = None
    for c in required:
        cond = ~is_missing_text(F.col(c)) if _is_text(interactions, c) else F.col(c).isNotNull()
        keep = cond if keep is None else keep & cond
    return interactions.filter(keep)


def enrich_interactions(interactions: DataFrame, products: DataFrame) -> DataFrame:
    """Left-join catalog attributes on the exact product id; repeated catalog ids multiply rows.

    ``matched`` tells whether a catalog row was joined. Catalog values are left as they are.
    """
    catalog = products.select(
        "product_id",
        F.lit(True).alias("matched"),
        *[c for c in products.columns if c != "product_id"],
    )
    joined = interactions.join(catalog, on="product_id", how="left")
    return joined.withColumn("matched", F.coalesce(F.col("matched"), F.lit(False)))


def coerce_types(df: DataFrame) -> DataFrame:
    """Parse rating, event time and purchase flag; a value that does not parse becomes NULL."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    out = df
    if "rating" in types:
        out = out.withColumn("rating", number_from(types["rating"], "rating"))
    if "event_timestamp" in types:
        out = out.withColumn("event_timestamp", event_time_from(types["event_timestamp"], "event_timestamp"))
    if "purchase_flag" in types:
        out = out.withColumn("purchase_flag", integer_from(types["purchase_flag"], "purchase_flag"))
    return out


def parse_catalog_values(df: DataFrame) -> DataFrame:
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return df.withColumn("price", number_from(types["price"], "price")).withColumn(
        "popularity_score", number_from(types["popularity_score"], "popularity_score")
    )


def fill_defaults(df: DataFrame, default_category: str = UNKNOWN_CATEGORY) -> DataFrame:
    """Missing category (no catalog row, or a NULL category) becomes ``Unknown``."""
    return df.withColumn("category", F.coalesce(F.col("category"), F.lit(default_category)))


def median_values(df: DataFrame, columns=("price", "popularity_score"), approximate: bool = False) -> DataFrame:
    """One row with the median of each column over its non-null values.

    Exact medians are the mean of the two middle values (see
    :func:`exact_medians`). ``approximate`` switches to ``percentile_approx``
    (rank error at most 1e-4 of the count), a single pass.
    """
    if approximate:
        aggs = [F.percentile_approx(F.col(c), 0.5, 10000).cast("double").alias(f"{c}_median") for c in columns]
        return df.agg(*aggs)
    return exact_medians(df, columns)


def exact_medians(df: DataFrame, columns=("price", "popularity_score")) -> DataFrame:
    """One row with each column's exact median (NULL without values).

    Equal values are counted before they are ordered, and the order is found by ranges,
    so neither many rows nor many different values come together in one task.
    """
    cells = F.array(*[F.struct(F.lit(i).alias("column"), F.col(c).cast("double").alias("value")) for i, c in enumerate(columns)])
    counts = df.select(F.inline(cells)).filter("value IS NOT NULL").groupBy("column", "value").count()
    placed = with_total_before(counts, [F.col("column"), F.col("value")], F.col("count"))
    # One row for each column.
    sizes = placed.groupBy("column").agg(F.sum("count").alias("n"), F.min("before").alias("start"))
    first, last = F.col("before") - F.col("start"), F.col("before") - F.col("start") + F.col("count") - 1
    middle = placed.join(F.broadcast(sizes), "column").filter((first <= F.expr("n DIV 2")) & (last >= F.expr("(n - 1) DIV 2")))
    found = {r["column"]: r.median for r in middle.groupBy("column").agg(F.avg("value").alias("median")).collect()}
    schema = ", ".join(f"{c}_median double" for c in columns)
    return literal_rows(df.sparkSession, [tuple(found.get(i) for i in range(len(columns)))], schema)


def impute_median(df: DataFrame, columns=("price", "popularity_score"), approximate: bool = False) -> DataFrame:
    """Fill NULLs with the median of the column over all input rows (rows weigh by count)."""
    medians = median_values(df, columns, approximate)
    out = df.crossJoin(F.broadcast(medians))
    for c in columns:
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"{c}_median")))
    return out.drop(*[f"{c}_median" for c in columns])


def category_codes(df: DataFrame, column: str = "category") -> DataFrame:
    """Zero-based code per distinct category in binary (code point) order."""
    codes = with_total_before(df.select(column).distinct(), [F.col(column)])
    return codes.select(column, F.col("before").cast("int").alias("category_code"))


def encode_category(df: DataFrame, column: str = "category") -> DataFrame:
    return df.join(category_codes(df, column), on=column, how="left")


def scale_stats(df: DataFrame, columns=("price", "popularity_score")) -> DataFrame:
    aggs = []
    for c in columns:
        aggs += [
            F.avg(c).alias(f"{c}__mean"),
            F.stddev_pop(c).alias(f"{c}__std"),
            F.min(c).alias(f"{c}__min"),
            F.max(c).alias(f"{c}__max"),
        ]
    return df.agg(*aggs)


def standardize(df: DataFrame, columns=("price", "popularity_score"), names=("price_scaled", "popularity_scaled")) -> DataFrame:
    """Z-score with the population deviation; 0.0 for a constant column, NULL for an all-NULL one."""
    stats = scale_stats(df, columns)
    out = df.crossJoin(F.broadcast(stats))
    for c, name in zip(columns, names):
        mean, std, lo, hi = (F.col(f"{c}__{s}") for s in ("mean", "std", "min", "max"))
        out = out.withColumn(name, F.when(lo == hi, F.lit(0.0)).otherwise((F.col(c) - mean) / std))
    return out.drop(*[f"{c}__{s}" for c in columns for s in ("mean", "std", "min", "max")])


PREPARED_COLUMNS = [
    "row_seq", "user_id", "product_id", "rating", "event_timestamp", "purchase_flag", "session_id",
    "name", "category", "price", "popularity_score", "category_code", "price_scaled", "popularity_scaled",
]


def enriched_parsed(interactions: DataFrame, products: DataFrame) -> DataFrame:
    """Drop incomplete rows, join the catalog, parse values and fill the category."""
    complete = drop_incomplete(interactions)
    joined = enrich_interactions(complete, products.select("product_id", "name", "category", "price", "popularity_score"))
    return fill_defaults(parse_catalog_values(coerce_types(joined)))


def prepare_interactions(
    interactions: DataFrame,
    products: DataFrame,
    work_path: str,
    approximate_median: bool = False,
) -> DataFrame:
    """The prepared table: one row per complete interaction and matching catalog row.

    ``work_path`` receives the enriched rows once; statistics and the final
    projection read them back instead of repeating the join.
    """
    if "row_seq" not in interactions.columns:
        raise ValueError("interactions need a row_seq column that fixes file order")
    staged = write_and_reload(
        enriched_parsed(interactions, products).select(
            "row_seq", "user_id", "product_id", "rating", "event_timestamp", "purchase_flag", "session_id",
            "name", "category", "price", "popularity_score",
        ),
        f"{work_path}/enriched",
    )
    imputed = impute_median(staged, approximate=approximate_median)
    encoded = encode_category(imputed)
    return standardize(encoded).select(*PREPARED_COLUMNS)


def _is_text(df: DataFrame, name: str) -> bool:
    return df.schema[name].dataType.simpleString() == "string"
