"""How well recommendations would have done month by month, given only what was known before.

For each month, the most popular products of the time before are recommended to every
user who didn't have them yet, and compared with what the user then liked for the first
time. No lists are built: how many popular products a user already had tells at which
place of their list a liked product stood.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkrec.operators.ordering import with_total_before
from sparkrec.storage import write_and_reload

LIKED = 4


def first_months(events: DataFrame) -> DataFrame:
    """``user_id``, ``product_id``, the ``month`` of their first event and whether the user ``liked`` the product in it."""
    first = F.min(F.struct(F.trunc("event_timestamp", "month").alias("month"), (-F.col("rating")).alias("worst"))).alias("first")
    return events.groupBy("user_id", "product_id").agg(first).select("user_id", "product_id", "first.month", (F.col("first.worst") <= -LIKED).alias("liked"))


def places_by_month(pairs: DataFrame, months: DataFrame) -> DataFrame:
    """The ``place`` (from 1) of every product known before each of ``months``, by its number of users until then.

    ``months`` is one row with an array. Equally popular products are in the order of their ids.
    """
    by_product = Window.partitionBy("product_id").orderBy("since")
    counted = pairs.groupBy("product_id", F.col("month").alias("since")).agg(F.count(F.lit(1)).alias("new_users"))
    counted = counted.withColumn("users", F.sum("new_users").over(by_product)).withColumn("until", F.lead("since").over(by_product))
    valid = F.filter("months", lambda m: (m > F.col("since")) & (F.col("until").isNull() | (m <= F.col("until"))))
    scores = counted.crossJoin(F.broadcast(months)).select("product_id", "users", F.explode(valid).alias("month"))
    ordered = with_total_before(scores, [F.col("month"), F.desc("users"), F.col("product_id")])
    starts = ordered.groupBy("month").agg(F.min("before").alias("start"))
    return ordered.join(starts, "month").select("month", "product_id", (F.col("before") - F.col("start") + 1).alias("place"))


def monthly_backtest(events: DataFrame, work_path: str, k: int = 5) -> DataFrame:
    """``month``, evaluated ``users`` and their mean precision, recall and NDCG of the first ``k`` products.

    ``events`` has ``user_id``, ``product_id``, ``rating`` and ``event_timestamp``, none of them null.
    Users count in a month if they had events before and then liked a product that was new to
    them. Months without such users have no row.
    """
    pairs = write_and_reload(first_months(events), f"{work_path}/pairs")
    starts = pairs.groupBy("user_id").agg(F.min("month").alias("start"))
    relevant = pairs.filter("liked").join(starts, "user_id").filter("month > start").select("user_id", "month", "product_id")
    relevant = write_and_reload(relevant, f"{work_path}/relevant")
    places = write_and_reload(places_by_month(pairs, relevant.agg(F.collect_set("month").alias("months"))), f"{work_path}/places")

    evaluated = relevant.groupBy("user_id", "month").agg(F.count(F.lit(1)).alias("n_relevant"))
    had = evaluated.select("user_id", "month").join(pairs.select("user_id", "product_id", F.col("month").alias("since")), "user_id")
    had = had.filter("since < month").select("user_id", "month", "product_id", F.lit(1).alias("had"))
    met = had.unionByName(relevant.withColumn("had", F.lit(0))).join(places, ["month", "product_id"])
    had_before = F.sum("had").over(Window.partitionBy("user_id", "month").orderBy("place"))
    hits = met.withColumn("position", F.col("place") - had_before).filter((F.col("had") == 0) & (F.col("position") <= k))
    gain = lambda position: 1 / F.log2(position + F.lit(1.0))
    hits = hits.groupBy("user_id", "month").agg(F.count(F.lit(1)).alias("hits"), F.sum(gain(F.col("position"))).alias("gain"))

    ideal = F.aggregate(F.sequence(F.lit(1), F.least("n_relevant", F.lit(k)).cast("int")), F.lit(0.0), lambda total, i: total + gain(i))
    scored = evaluated.join(hits, ["user_id", "month"], "left").fillna(0, ["hits", "gain"])
    return scored.groupBy("month").agg(
        F.count(F.lit(1)).alias("users"),
        F.avg(F.col("hits") / k).alias(f"precision_at_{k}"),
        F.avg(F.col("hits") / F.col("n_relevant")).alias(f"recall_at_{k}"),
        F.avg(F.col("gain") / ideal).alias(f"ndcg_at_{k}"),
    )
