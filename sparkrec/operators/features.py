"""Per-user and per-product features and the model-ready feature table.

User and product aggregates are computed with one ``groupBy`` each (partial
aggregation runs before the shuffle, so a hot product costs one row per map
task) and joined back to the events. The aggregate side has one row per key;
AQE broadcasts it when it is small and splits skewed event partitions when it
is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkrec.schemas import FEATURE_TABLE
from sparkrec.storage import literal_rows

USER_FEATURES = ["user_id", "user_activity_frequency", "user_avg_rating"]
ITEM_FEATURES = ["product_id", "item_avg_rating", "item_popularity"]
INTERACTION_FEATURES = ["user_id", "product_id", "rating", "price_scaled", "popularity_scaled", "category_code"]


def user_aggregates(prepared: DataFrame) -> DataFrame:
    """Events per user (NULL ratings count) and mean of the user's non-null ratings."""
    return prepared.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("user_activity_frequency"),
        F.avg("rating").alias("user_avg_rating"),
    )


def item_aggregates(prepared: DataFrame) -> DataFrame:
    """Events per product and mean of its non-null ratings."""
    return prepared.groupBy("product_id").agg(
        F.avg("rating").alias("item_avg_rating"),
        F.count(F.lit(1)).alias("item_popularity"),
    )


def attach_user_features(prepared: DataFrame) -> DataFrame:
    return prepared.join(user_aggregates(prepared), on="user_id", how="left")


def feature_table(prepared: DataFrame) -> DataFrame:
    """One feature row per prepared row, repeats included."""
    with_users = attach_user_features(prepared)
    with_items = with_users.join(item_aggregates(prepared), on="product_id", how="left")
    return with_items.select(*[f.name for f in FEATURE_TABLE.fields])


def user_features(features: DataFrame) -> DataFrame:
    """One row per user; the values are equal on all of a user's rows, so any row will do."""
    return features.groupBy("user_id").agg(
        F.first("user_activity_frequency").alias("user_activity_frequency"),
        F.first("user_avg_rating").alias("user_avg_rating"),
    )


def item_features(features: DataFrame) -> DataFrame:
    return features.groupBy("product_id").agg(
        F.first("item_avg_rating").alias("item_avg_rating"),
        F.first("item_popularity").alias("item_popularity"),
    )


def interaction_features(features: DataFrame) -> DataFrame:
    """Six-column event projection with text ids; repeats kept."""
    return features.select(
        F.col("user_id").cast("string"), F.col("product_id").cast("string"),
        "rating", "price_scaled", "popularity_scaled", "category_code",
    )


def sink_feature_tables(features: DataFrame, root: str) -> DataFrame:
    """Replace the user, item and interaction feature tables under ``root``.

    Every run empties and reloads all three, so running twice leaves the same
    contents. The key check runs on the written tables and fails the job on a
    repeated user or product key. Returns one row per table with its row count
    and whether its key is unique.
    """
    spark = features.sparkSession
    tables = {
        "user_features": (user_features(features), "user_id"),
        "item_features": (item_features(features), "product_id"),
        "interaction_features": (interaction_features(features), None),
    }
    results = []
    for name, (df, key) in tables.items():
        df.write.mode("overwrite").parquet(f"{root}/{name}")
        stored = spark.read.parquet(f"{root}/{name}")
        if key is None:
            results.append(stored.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                                      F.lit(None).cast("boolean").alias("key_unique")))
        else:
            results.append(stored.agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("rows"),
                (F.count(F.lit(1)) == F.count_distinct(F.col(key))).alias("key_unique"),
            ))
    summary = results[0].unionByName(results[1]).unionByName(results[2])
    rows = summary.collect()  # three rows, one per table
    repeated = [r.table_name for r in rows if r.key_unique is False]
    if repeated:
        raise ValueError(f"feature table key repeats in: {', '.join(repeated)}")
    return literal_rows(spark, rows, "table_name string, rows bigint, key_unique boolean")


def table_row_counts(root: str, spark) -> DataFrame:
    """Row counts of the three stored feature tables."""
    parts = [
        spark.read.parquet(f"{root}/{name}").agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"))
        for name in ("user_features", "item_features", "interaction_features")
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _past_of(rows: DataFrame, key: str, count: str, mean: str) -> DataFrame:
    """Count and mean rating of the rows of ``key`` before each of its event times.

    Totals of whole days are added up first, then those of the times within a day,
    so no window holds more than one day's times or one time's days of a hot key.
    """
    sums = ["_rows", "_rated", "_ratings"]
    times = rows.filter("event_timestamp IS NOT NULL").groupBy(key, "event_timestamp", F.to_date("event_timestamp").alias("_day"))
    times = times.agg(F.count(F.lit(1)).alias("_rows"), F.count("rating").alias("_rated"), F.sum("rating").alias("_ratings"))

    def before(window):
        return [F.coalesce(F.sum(c).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) for c in sums]

    days = times.groupBy(key, "_day").agg(*(F.sum(c).alias(c) for c in sums))
    earlier_days = days.select(key, "_day", *(c.alias(f"{n}_days") for n, c in zip(sums, before(Window.partitionBy(key).orderBy("_day")))))
    same_day = times.select(key, "_day", "event_timestamp", *(c.alias(n) for n, c in zip(sums, before(Window.partitionBy(key, "_day").orderBy("event_timestamp")))))
    n_rows, rated, ratings = (F.col(c) + F.col(f"{c}_days") for c in sums)
    return same_day.join(earlier_days, [key, "_day"]).select(
        key, "event_timestamp", n_rows.alias(count), F.when(rated > 0, F.try_divide(ratings, rated)).alias(mean)
    )


def point_in_time_features(interactions: DataFrame) -> DataFrame:
    """User and product features of each parsed interaction, taken over strictly earlier events only.

    Events of the same second are not past. An event without a time has null
    features and is in nobody's past.
    """
    rows = interactions.select("row_seq", "user_id", "product_id", "rating", "event_timestamp")
    users = _past_of(rows, "user_id", "user_activity_frequency", "user_avg_rating")
    items = _past_of(rows, "product_id", "item_popularity", "item_avg_rating")
    joined = rows.join(users, ["user_id", "event_timestamp"], "left").join(items, ["product_id", "event_timestamp"], "left")
    return joined.select(
        "row_seq", "user_id", "product_id", "rating", "user_activity_frequency", "user_avg_rating", "item_avg_rating", "item_popularity"
    )
