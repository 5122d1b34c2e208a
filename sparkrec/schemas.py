"""Table layouts and fixed names shared by the operators."""

from __future__ import annotations

from pyspark.sql import types as T

INTERACTION_COLUMNS = ["user_id", "product_id", "rating", "event_timestamp", "purchase_flag", "session_id"]
PRODUCT_COLUMNS = ["product_id", "name", "category", "price", "popularity_score"]
ORDER_COLUMN = "row_seq"

# Genre flag columns of the public item list, in the order that breaks ties for the primary category.
GENRES = [
    "unknown", "Action", "Adventure", "Animation", "Children", "Comedy", "Crime", "Documentary", "Drama",
    "Fantasy", "Film_Noir", "Horror", "Musical", "Mystery", "Romance", "Sci_Fi", "Thriller", "War", "Western",
]

# Feature columns of the model-ready table, in table order.
FEATURE_COLUMNS = [
    "user_id", "product_id", "rating", "price_scaled", "popularity_scaled", "category_code",
    "user_activity_frequency", "user_avg_rating", "item_avg_rating", "item_popularity",
]

# Where each feature comes from and how it is made.
FEATURE_DEFINITIONS = {
    "user_id": ("prepared_interactions.csv", "Direct user identifier from interactions"),
    "product_id": ("prepared_interactions.csv", "Direct product identifier from interactions"),
    "rating": ("prepared_interactions.csv", "Direct user-product rating"),
    "price_scaled": ("products_api.json", "Standardized product price"),
    "popularity_scaled": ("products_api.json", "Standardized product popularity score"),
    "category_code": ("products_api.json", "Categorical encoding of product category"),
    "user_activity_frequency": ("prepared_interactions.csv", "Count of interactions per user"),
    "user_avg_rating": ("prepared_interactions.csv", "Average rating per user"),
    "item_avg_rating": ("prepared_interactions.csv", "Average rating per product"),
    "item_popularity": ("prepared_interactions.csv", "Count of interactions per product"),
}

INTERACTIONS_TEXT = T.StructType([T.StructField(c, T.StringType()) for c in INTERACTION_COLUMNS])
PRODUCTS_TEXT = T.StructType([T.StructField(c, T.StringType()) for c in PRODUCT_COLUMNS])

INTERACTIONS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("event_timestamp", T.TimestampNTZType()),
    T.StructField("purchase_flag", T.IntegerType()),
    T.StructField("session_id", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("popularity_score", T.DoubleType()),
])

RAW_RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("timestamp", T.LongType()),
])

RAW_ITEMS = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("video_release_date", T.StringType()),
        T.StructField("imdb_url", T.StringType()),
    ]
    + [T.StructField(g, T.IntegerType()) for g in GENRES]
)

API_PRODUCT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("rating", T.DoubleType()),
])

FEATURE_TABLE = T.StructType([
    T.StructField("row_seq", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("price_scaled", T.DoubleType()),
    T.StructField("popularity_scaled", T.DoubleType()),
    T.StructField("category_code", T.IntegerType()),
    T.StructField("user_activity_frequency", T.LongType()),
    T.StructField("user_avg_rating", T.DoubleType()),
    T.StructField("item_avg_rating", T.DoubleType()),
    T.StructField("item_popularity", T.LongType()),
])

API_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("path", T.StringType()),
    T.StructField("payload", T.StringType()),
])
