"""Holdout split and the sparse train matrix.

"Last" means file order (``row_seq``), never event time. The holdout is found
with a grouped ``max`` of a struct led by ``row_seq``: partial aggregation keeps
one row per user per map task, so a very active user never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.functions.values import valid_rating

POSITIVE_THRESHOLD = 4.0


def positive_interactions(features: DataFrame, threshold: float = POSITIVE_THRESHOLD) -> DataFrame:
    """Rows with a valid rating (1 to 5) of at least ``threshold``; copies of a row are kept."""
    return features.filter(valid_rating("rating") & (F.col("rating") >= threshold))


def holdout_last_positive(features: DataFrame, order_column: str = "row_seq") -> DataFrame:
    """Each user's positive row with the greatest ``order_column``; users without one get none."""
    last = positive_interactions(features).groupBy("user_id").agg(
        F.max(F.struct(order_column, "product_id", "rating")).alias("last")
    )
    return last.select("user_id", F.col(f"last.{order_column}").alias(order_column), "last.product_id", "last.rating")


def train_split(features: DataFrame, test: DataFrame, order_column: str = "row_seq") -> DataFrame:
    """Every feature row whose ``order_column`` is not held out (a row, not a pair, is removed)."""
    return features.join(test.select(order_column), on=order_column, how="left_anti")


def rating_matrix(train: DataFrame) -> DataFrame:
    """Sparse train matrix: mean valid rating per (user, product); pairs without one are zeros."""
    return (
        train.filter(valid_rating("rating"))
        .groupBy("user_id", "product_id")
        .agg(F.avg("rating").alias("rating"))
    )


def universe(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct users and products of the feature rows, taken before the split."""
    return features.select("user_id").distinct(), features.select("product_id").distinct()


def align_universe(features: DataFrame, matrix: DataFrame) -> DataFrame:
    """Every universe id with its number of matrix cells and their rating sum (0 when it has none)."""
    users, products = universe(features)
    user_cells = matrix.groupBy("user_id").agg(F.count(F.lit(1)).alias("cells"), F.sum("rating").alias("rating_sum"))
    item_cells = matrix.groupBy("product_id").agg(F.count(F.lit(1)).alias("cells"), F.sum("rating").alias("rating_sum"))

    def side(ids: DataFrame, cells: DataFrame, key: str, name: str) -> DataFrame:
        return ids.join(cells, on=key, how="left").select(
            F.lit(name).alias("side"),
            F.col(key).alias("id"),
            F.coalesce("cells", F.lit(0)).cast("bigint").alias("cells"),
            F.coalesce("rating_sum", F.lit(0.0)).alias("rating_sum"),
        )

    return side(users, user_cells, "user_id", "user").unionByName(side(products, item_cells, "product_id", "product"))


def relevant_items(test: DataFrame) -> DataFrame:
    """Each held-out user's product ids, ascending."""
    return test.groupBy("user_id").agg(F.sort_array(F.collect_list("product_id")).alias("relevant"))
