"""One catalog out of the own products and the outside ones, with a unique key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.functions.values import number_from
from sparkrec.operators.catalog import normalize_api_products, payload_error
from sparkrec.operators.quality import judge_products
from sparkrec.storage import write_and_reload

OWN, OUTSIDE = "api", "external_api"
FIELDS = ["product_id", "name", "category", "price", "popularity_score"]


def newest_outside_products(snapshots: DataFrame) -> DataFrame:
    """The products of the newest usable poll (of equal times, the greatest ``snapshot_id``); none if no poll is usable."""
    usable = snapshots.filter(payload_error(F.col("payload")).isNull())
    newest = usable.orderBy(F.desc("fetched_at"), F.desc("snapshot_id")).limit(1)
    return normalize_api_products(newest).select(FIELDS)


def valid_products(products: DataFrame, source: str, work_path: str) -> DataFrame:
    """The products that pass every quality check, with numbers parsed and their ``source``."""
    numbered = write_and_reload(products.select(*FIELDS, F.monotonically_increasing_id().alias("_row")), work_path)
    number = lambda c: number_from(products.schema[c].dataType, c).alias(c)
    accepted = judge_products(numbered, "_row").filter(F.size("issues") == 0)
    return accepted.select("product_id", "name", "category", number("price"), number("popularity_score"), F.lit(source).alias("source"))


def merge_catalogs(own: DataFrame, snapshots: DataFrame, work_path: str) -> DataFrame:
    """One valid row for each ``product_id``, so that joining the catalog never multiplies rows.

    Own products go before outside ones with the same id; of those left, the one with the
    least price, popularity score, name and category, in this order, is taken.
    """
    sources = [(own, OWN), (newest_outside_products(snapshots), OUTSIDE)]
    ours, theirs = (valid_products(products, source, f"{work_path}/{source}") for products, source in sources)
    values = F.struct((F.col("source") == OUTSIDE).alias("outside"), "price", "popularity_score", "name", "category", "source")
    first = ours.unionByName(theirs).groupBy("product_id").agg(F.min(values).alias("first"))
    return first.select("product_id", *(f"first.{c}" for c in [*FIELDS[1:], "source"]))
