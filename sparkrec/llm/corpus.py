"""Reading corpus tables and running a function over their text in small Arrow batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkrec.session import configure

# Python workers get texts in batches of at most about this size, so their memory doesn't follow text length.
BATCH_BYTES = "8m"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings that every job on texts relies on."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark


def read_corpus(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """The Parquet table ``<data_dir>/<table>.parquet``."""
    return prepare_session(spark).read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")
