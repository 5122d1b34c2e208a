"""Shared stage builders used by the jobs: prepared rows, feature rows and the train split.

Each builder writes its table under the run folder and returns a scan of it,
so later stages start from stored data instead of repeating the plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.operators import features as feat
from sparkrec.operators import prepare as prep
from sparkrec.operators import split
from sparkrec.storage import new_run_folder, read_table, write_and_reload


def prepared_rows(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    """The prepared table built from ``interaction_log`` and ``product_catalog``."""
    interactions = read_table(spark, data_dir, "interaction_log")
    products = read_table(spark, data_dir, "product_catalog")
    prepared = prep.prepare_interactions(interactions, products, f"{run}/stage")
    return write_and_reload(prepared, f"{run}/prepared")


def event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``row_seq``, ``user_id``, ``product_id`` and ``rating`` of the prepared rows, without preparing the rest.

    An interaction comes as often as the catalog names its product, as in the prepared table.
    """
    interactions = prep.drop_incomplete(read_table(spark, data_dir, "interaction_log"))
    events = prep.coerce_types(interactions.select("row_seq", "user_id", "product_id", "rating"))
    # Only repeated products change the number of rows. They are stored, so that Spark knows how few they are.
    copies = read_table(spark, data_dir, "product_catalog").groupBy("product_id").agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    repeated = copies.select("product_id", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    repeated = write_and_reload(repeated, f"{new_run_folder(spark, 'repeated-products')}/products")
    return events.join(repeated, "product_id", "left").drop("copy")


def feature_rows(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    """The live feature table, written under the run folder."""
    prepared = prepared_rows(spark, data_dir, run)
    return write_and_reload(feat.feature_table(prepared), f"{run}/features/live")


@dataclass
class TrainData:
    features: DataFrame
    test: DataFrame
    train: DataFrame
    matrix: DataFrame
    users: DataFrame
    items: DataFrame


def train_data(features: DataFrame, run: str) -> TrainData:
    """Holdout, train rows and the sparse matrix of one feature table, stored under ``run``."""
    test = write_and_reload(split.holdout_last_positive(features), f"{run}/test")
    train = split.train_split(features, test)
    matrix = write_and_reload(split.rating_matrix(train), f"{run}/matrix")
    users, items = split.universe(features)
    return TrainData(features, test, train, matrix, users, items)
