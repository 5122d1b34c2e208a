"""Landing raw data: date-partitioned files, the manifest and the daily batch.

A landed file sits in ``<root>/<source>/<UTC date>/``; a rerun on the same day
replaces that folder only. The manifest is an append-only table of
``(run_id, ingested_at, source, path)`` written after the data, so a reader
that starts from the manifest only sees complete files.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.operators import catalog
from sparkrec.sources import files
from sparkrec.storage import append_once, literal_rows, path_exists

MANIFEST_SCHEMA = "run_id bigint, ingested_at timestamp, source string, path string"
INTERACTIONS_SOURCE = "ratings"
PRODUCTS_SOURCE = "api"
EXTERNAL_SOURCE = "external_api"


def utc_date(ts: datetime) -> str:
    return ts.astimezone(timezone.utc).strftime("%Y-%m-%d")


def sink_date_partitioned(df: DataFrame, root: str, source: str, ingested_at: datetime, fmt: str = "parquet") -> str:
    """Write ``df`` under ``source`` and the UTC date of ``ingested_at``, replacing only that partition.

    Text formats are compressed, in files of a bounded number of rows because no reader can split them.
    """
    out = df.withColumn("source", F.lit(source)).withColumn("ingest_date", F.lit(utc_date(ingested_at)).cast("date"))
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source", "ingest_date").format(fmt)
    if fmt == "csv":
        writer = writer.options(header="true", quote='"', escape='"', **files.KEEP_SPACES, **files.EVENT_TIMES)
    if fmt in ("csv", "json"):
        writer = writer.options(compression="gzip", maxRecordsPerFile=files.ROWS_PER_FILE)
    writer.save(root)
    return f"{root}/source={source}/ingest_date={utc_date(ingested_at)}"


def read_date_partitioned(spark: SparkSession, root: str, fmt: str, schema: str) -> DataFrame:
    """Read a landing root back with its ``source`` and ``ingest_date`` partition columns."""
    reader = spark.read.format(fmt).schema(f"{schema}, source string, ingest_date date")
    if fmt == "csv":
        reader = reader.options(header="true", quote='"', escape='"', multiLine="true")
    return reader.load(root)


def landed_folder(root: str, source: str, ingested_at: datetime) -> str:
    return f"{root}/{source}/{utc_date(ingested_at)}"


def append_manifest(spark: SparkSession, manifest_path: str, run_id: int, ingested_at: datetime, landed: DataFrame) -> DataFrame:
    """Append one row per distinct landed (source, path) for ``run_id``; a run id already present adds nothing, also if two runs append it at the same time."""
    rows = landed.select("source", "path").distinct().select(
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.lit(ingested_at).cast("timestamp").alias("ingested_at"),
        "source",
        "path",
    )
    if path_exists(spark, manifest_path):
        done = spark.read.parquet(manifest_path).select("run_id").distinct()
        rows = rows.join(done, on="run_id", how="left_anti")
    append_once(rows, manifest_path, str(run_id))
    return spark.read.parquet(manifest_path)


def latest_batch(manifest: DataFrame) -> DataFrame:
    """Per source, the row of its latest run (ties: larger run_id, then larger path); repeats count once."""
    latest = manifest.distinct().groupBy("source").agg(F.max(F.struct("ingested_at", "run_id", "path")).alias("m"))
    return latest.select("source", "m.run_id", "m.ingested_at", "m.path")


def newest_usable_snapshot(snapshots: DataFrame) -> DataFrame:
    """Products of the newest snapshot (by fetched_at, then snapshot_id) whose payload normalizes."""
    checked = snapshots.select("snapshot_id", "fetched_at", "payload", catalog.payload_error(F.col("payload")).alias("error"))
    best = checked.filter(F.col("error").isNull()).agg(F.max(F.struct("fetched_at", "snapshot_id")).alias("b"))
    chosen = snapshots.dropDuplicates(["snapshot_id"]).join(
        F.broadcast(best.select(F.col("b.snapshot_id").alias("snapshot_id"))), on="snapshot_id", how="inner"
    )
    return catalog.normalize_api_products(chosen).drop("error", "snapshot_id")


def with_row_seq(df: DataFrame) -> DataFrame:
    """Give each row a unique number, assigned once at landing.

    Rows read by ``read_in_file_order`` have one already, which is their file order.
    """
    if "row_seq" in df.columns:
        return df
    return df.select(F.monotonically_increasing_id().alias("row_seq"), "*")


def ingest_batch(
    spark: SparkSession,
    landing_root: str,
    run_id: int,
    ingested_at: datetime,
    interactions: DataFrame | None = None,
    products: DataFrame | None = None,
    rating_events: DataFrame | None = None,
    movie_items: DataFrame | None = None,
    api_snapshots: DataFrame | None = None,
) -> DataFrame:
    """Land one daily batch and append its manifest rows; returns those rows with the rows landed.

    Interactions and products come from the ratings dump when it is given,
    else from ``interactions`` and ``products``. The newest usable outside
    catalog snapshot lands as ``external_api``; when none is usable that file
    is skipped and the run still succeeds.
    """
    if rating_events is not None and movie_items is not None:
        events = catalog.normalize_ratings(rating_events)
        interactions = events
        products = catalog.build_catalog(movie_items, events)
    if interactions is None or products is None:
        raise ValueError("give interactions and products, or the ratings dump and its item list")

    landed = []
    folder = landed_folder(landing_root, INTERACTIONS_SOURCE, ingested_at)
    files.write_csv(with_row_seq(interactions), folder)
    landed.append((INTERACTIONS_SOURCE, folder, files.read_interactions_csv(spark, folder).count()))

    folder = landed_folder(landing_root, PRODUCTS_SOURCE, ingested_at)
    files.write_json_array(products, folder)
    landed.append((PRODUCTS_SOURCE, folder, files.read_products_json(spark, folder, products.schema).count()))

    if api_snapshots is not None:
        external = newest_usable_snapshot(api_snapshots)
        if external.limit(1).count() > 0:
            folder = landed_folder(landing_root, EXTERNAL_SOURCE, ingested_at)
            files.write_json_array(external, folder)
            landed.append((EXTERNAL_SOURCE, folder, files.read_products_json(spark, folder, external.schema).count()))

    landed_df = literal_rows(spark, landed, "source string, path string, rows bigint")
    append_manifest(spark, f"{landing_root}/_manifest", run_id, ingested_at, landed_df)
    return landed_df.select(
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.lit(ingested_at).cast("timestamp").alias("ingested_at"),
        "source", "path", "rows",
    )
