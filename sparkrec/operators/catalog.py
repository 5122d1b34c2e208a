"""Turning the public ratings dump, its item list and the outside API into interactions and products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkrec.functions.values import round2_half_even
from sparkrec.operators.ordering import with_total_before
from sparkrec.schemas import API_PRODUCT, GENRES

API_FIELDS = ["id", "title", "category", "price", "rating"]
API_ID_PREFIX = "api-"


def normalize_ratings(ratings: DataFrame) -> DataFrame:
    """Raw dump ratings as interactions: text ids, epoch seconds as wall-clock UTC time; ``row_seq`` stays if given."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    user = F.col("user_id").cast("string")
    return ratings.select(
        *(c for c in ratings.columns if c == "row_seq"),
        user.alias("user_id"),
        F.col("item_id").cast("string").alias("product_id"),
        F.col("rating").cast("double").alias("rating"),
        F.timestamp_add("SECOND", F.col("timestamp"), epoch).alias("event_timestamp"),
        F.lit(1).cast("int").alias("purchase_flag"),
        F.concat(user, F.lit("-session")).alias("session_id"),
    )


def primary_category(items: DataFrame) -> Column:
    """Name of the first genre holding the row's highest flag; the unknown genre gives ``Unknown``."""
    flags = F.array(*[F.col(g) for g in GENRES])
    names = F.array(*[F.lit(g) for g in GENRES])
    name = F.element_at(names, F.array_position(flags, F.array_max(flags)).cast("int"))
    return F.when(name == "unknown", F.lit("Unknown")).otherwise(name)


def genre_count(items: DataFrame) -> Column:
    total = F.lit(0)
    for g in GENRES:
        total = total + F.coalesce(F.col(g), F.lit(0))
    return total.cast("int")


def derive_price(items: DataFrame) -> Column:
    """``4.99 + 0.75 * (id mod 20) + 0.25 * genre_count``, rounded to cents half to even."""
    raw = F.lit(4.99) + F.lit(0.75) * F.pmod(F.col("movie_id"), F.lit(20)).cast("double") + F.lit(0.25) * genre_count(items).cast("double")
    return round2_half_even(raw)


def item_rating_stats(interactions: DataFrame) -> DataFrame:
    """Non-null rating count and mean rating per product."""
    return interactions.groupBy("product_id").agg(
        F.count("rating").alias("rating_count"),
        F.avg("rating").alias("average_rating"),
    )


def popularity_score(stats: DataFrame) -> DataFrame:
    """``0.7 * (count / max count) * 5 + 0.3 * mean``, rounded to cents half to even."""
    rated = stats.filter(F.col("rating_count") > 0)
    top = rated.agg(F.max("rating_count").alias("max_count"))
    score = F.lit(0.7) * (F.col("rating_count") / F.col("max_count")) * F.lit(5.0) + F.lit(0.3) * F.col("average_rating")
    return rated.crossJoin(F.broadcast(top)).select("product_id", round2_half_even(score).alias("popularity_score"))


def build_catalog(items: DataFrame, interactions: DataFrame) -> DataFrame:
    """One product per item: primary category, derived price and popularity (0.0 when unrated)."""
    scores = popularity_score(item_rating_stats(interactions))
    products = items.select(
        F.col("movie_id").cast("string").alias("product_id"),
        F.col("title").alias("name"),
        primary_category(items).alias("category"),
        derive_price(items).alias("price"),
    )
    return products.join(scores, on="product_id", how="left").select(
        "product_id", "name", "category", "price",
        F.coalesce(F.col("popularity_score"), F.lit(0.0)).alias("popularity_score"),
    )


def payload_error(payload: Column) -> Column:
    """Why a catalog payload cannot be used, or NULL.

    ``fetch_failed``: there is no payload. ``no_products``: not a JSON object, no ``products`` key, or a value that is
    not a non-empty array. ``missing_field``: an element lacks a required key
    (a key holding null is present).
    """
    keys = F.json_object_keys(payload)
    products = F.get_json_object(payload, "$.products")
    length = F.json_array_length(products)
    elements = F.from_json(products, "array<string>")
    required = F.array(*[F.lit(k) for k in API_FIELDS])
    complete = F.forall(
        elements,
        lambda e: F.size(F.array_except(required, F.coalesce(F.json_object_keys(e), F.array().cast("array<string>")))) == 0,
    )
    no_products = keys.isNull() | ~F.array_contains(keys, "products") | (F.coalesce(length, F.lit(0)) == 0)
    return F.when(payload.isNull(), F.lit("fetch_failed")).when(no_products, F.lit("no_products")).when(~F.coalesce(complete, F.lit(False)), F.lit("missing_field"))


def normalize_api_products(snapshots: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Unnest each payload into product rows, or one error row for a payload that cannot be used.

    Columns: ``keep`` (default ``snapshot_id``), error, product_id, name,
    category, price, popularity_score.
    """
    keep = keep or ["snapshot_id"]
    checked = snapshots.select(*keep, "payload", payload_error(F.col("payload")).alias("error"))
    failed = checked.filter(F.col("error").isNotNull()).select(
        *keep, "error",
        *[F.lit(None).cast(t).alias(c) for c, t in
          [("product_id", "string"), ("name", "string"), ("category", "string"), ("price", "double"), ("popularity_score", "double")]],
    )
    parsed = checked.filter(F.col("error").isNull()).select(
        *keep,
        F.explode(F.from_json(F.get_json_object("payload", "$.products"), f"array<{API_PRODUCT.simpleString()}>")).alias("p"),
    )
    products = parsed.select(
        *keep,
        F.lit(None).cast("string").alias("error"),
        F.concat(F.lit(API_ID_PREFIX), F.col("p.id").cast("string")).alias("product_id"),
        F.col("p.title").alias("name"),
        F.col("p.category").alias("category"),
        F.col("p.price").alias("price"),
        F.col("p.rating").alias("popularity_score"),
    )
    return products.unionByName(failed)


def catalog_history(snapshots: DataFrame) -> DataFrame:
    """One row per product and unbroken run of polls in which nothing about it changed.

    Only usable polls count, in order of ``fetched_at`` (the greatest ``snapshot_id`` of
    equal times), and only the first of equal ids in a poll. ``valid_to`` is the time of
    the first poll after the run, NULL while the run lasts.
    """
    usable = snapshots.filter(payload_error(F.col("payload")).isNull())
    latest = usable.groupBy("fetched_at").agg(F.max_by("payload", "snapshot_id").alias("payload"))
    polls = with_total_before(latest, [F.col("fetched_at")]).withColumnRenamed("before", "poll")
    elements = polls.select(
        "poll", "fetched_at",
        F.posexplode(F.from_json(F.get_json_object("payload", "$.products"), f"array<{API_PRODUCT.simpleString()}>")).alias("position", "p"),
    )
    values = F.struct(F.col("p.title").alias("name"), F.col("p.category").alias("category"), F.col("p.price").alias("price"), F.col("p.rating").alias("popularity_score"))
    seen = elements.groupBy("poll", "fetched_at", F.concat(F.lit(API_ID_PREFIX), F.col("p.id").cast("string")).alias("product_id")).agg(
        F.min_by(values, "position").alias("values")
    )
    by_product = Window.partitionBy("product_id").orderBy("poll")
    goes_on = (F.lag("poll").over(by_product) == F.col("poll") - 1) & F.lag("values").over(by_product).eqNullSafe(F.col("values"))
    starts = seen.withColumn("starts", F.when(goes_on, 0).otherwise(1))
    runs = starts.withColumn("run", F.sum("starts").over(by_product)).groupBy("product_id", "run").agg(
        F.min("fetched_at").alias("valid_from"), F.first("values").alias("values"), F.count(F.lit(1)).alias("polls"), (F.max("poll") + 1).alias("poll")
    )
    ends = polls.select("poll", F.col("fetched_at").alias("valid_to"))
    return runs.join(ends, "poll", "left").select("product_id", "valid_from", "valid_to", "values.*", "polls")
