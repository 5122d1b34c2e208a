"""Jobs of the intake side: quality checks, the public catalog, landing, the catalog stream,
profiles of the prepared rows, and the feature store.

Like :mod:`sparkrec.plans.jobs`, each job takes ``(spark, data_dir)`` and
writes into a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.functions.values import valid_rating
from sparkrec.operators import backtest, catalog, merged_catalog, prepare, profile, quality, similar, versions
from sparkrec.plans import stages
from sparkrec.sources import files, landing
from sparkrec.storage import new_run_folder, read_in_file_order, read_table, write_and_reload
from sparkrec.streaming import catalog_stream, compaction, daily_items

# Fixed clock of the batch jobs, so reruns land in the same partitions.
BATCH_TIME = datetime(2026, 7, 17, 9, 0, tzinfo=timezone.utc)


def _interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "interaction_log")


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_catalog")


# ---------------------------------------------------------------- quality


def _checks(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        quality.interaction_metrics(_interactions(spark, data_dir), csv=True),
        quality.product_metrics(_products(spark, data_dir), csv=False),
    )


def dq_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    i, p = _checks(spark, data_dir)
    cols = ["dataset", "rows", "columns", "missing_columns"]
    return i.select(*cols).unionByName(p.select(*cols))


def dq_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    i, p = _checks(spark, data_dir)
    return i.select("dataset", "missing_values").unionByName(p.select("dataset", "missing_values"))


def dq_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    i, p = _checks(spark, data_dir)
    return i.select("dataset", "duplicate_rows").unionByName(p.select("dataset", "duplicate_rows"))


def dq_rating_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return _checks(spark, data_dir)[0].select("invalid_rating_values", "rating_range_ok")


def dq_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return _checks(spark, data_dir)[0].select("invalid_timestamps")


def dq_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    i, p = _checks(spark, data_dir)

    def flag(df: DataFrame, column: str) -> DataFrame:
        n = F.col(f"missing_{column}_rows")
        return df.select("dataset", F.lit(column).alias("column_name"), (n > 0).alias("any_missing"), n.alias("missing_rows"))

    return flag(i, "user_id").unionByName(flag(i, "product_id")).unionByName(flag(p, "product_id")).unionByName(flag(p, "category"))


def dq_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return _checks(spark, data_dir)[1].select("invalid_price_values")


def dq_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _checks(spark, data_dir)[1].select("invalid_popularity_values")


def validate_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_interactions(_interactions(spark, data_dir), csv=True)


def validate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_products(_products(spark, data_dir), csv=False)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_report(
        quality.validate_interactions(_interactions(spark, data_dir), csv=True),
        quality.validate_products(_products(spark, data_dir), csv=False),
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quality report, then fail with every issue code if a dataset has one."""
    run = new_run_folder(spark, "quality_gate")
    return quality.quality_gate(_interactions(spark, data_dir), _products(spark, data_dir), f"{run}/quality_report")


# ---------------------------------------------------------------- public ratings dump and catalog


def _normalized_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.normalize_ratings(read_table(spark, data_dir, "rating_events"))


def normalize_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _normalized_ratings(spark, data_dir)


def primary_category(spark: SparkSession, data_dir: str) -> DataFrame:
    items = read_table(spark, data_dir, "movie_items")
    return items.select("movie_id", catalog.primary_category(items).alias("category"))


def derive_price(spark: SparkSession, data_dir: str) -> DataFrame:
    items = read_table(spark, data_dir, "movie_items")
    return items.select("movie_id", catalog.genre_count(items).alias("genre_count"), catalog.derive_price(items).alias("price"))


def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.item_rating_stats(_normalized_ratings(spark, data_dir))


def popularity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.popularity_score(catalog.item_rating_stats(_normalized_ratings(spark, data_dir)))


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products of the public item list, written as a JSON record array."""
    run = new_run_folder(spark, "build_catalog")
    products = catalog.build_catalog(read_table(spark, data_dir, "movie_items"), _normalized_ratings(spark, data_dir))
    files.write_json_array(products, f"{run}/products")
    return files.read_products_json(spark, f"{run}/products", products.schema)


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five items most often liked by the same users, for every item of the ratings dump."""
    return similar.similar_items(read_table(spark, data_dir, "rating_events"), new_run_folder(spark, "similar_items"))


def recommend_from_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five unrated items for every user of the ratings dump, by similarity to those they like; stored for serving."""
    run = new_run_folder(spark, "recommend_from_similar_items")
    ratings = read_table(spark, data_dir, "rating_events")
    lists = similar.similar_items(ratings, f"{run}/similar")
    return write_and_reload(similar.recommend_from_lists(ratings, lists), f"{run}/lists")


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each month's recommendations would have done with earlier interactions only."""
    events = prepare.coerce_types(prepare.drop_incomplete(_interactions(spark, data_dir)).select("user_id", "product_id", "rating", "event_timestamp"))
    usable = events.filter(valid_rating("rating") & F.col("event_timestamp").isNotNull())
    return backtest.monthly_backtest(usable, new_run_folder(spark, "monthly_backtest"))


def merge_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The own catalog and the newest outside one, valid and with one row per product, stored in place of the last copy."""
    run = new_run_folder(spark, "merge_catalogs")
    merged = merged_catalog.merge_catalogs(_products(spark, data_dir), read_table(spark, data_dir, "api_snapshots"), f"{run}/work")
    return write_and_reload(merged, f"{run}/catalog")


def public_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows built from the ratings dump and its item list."""
    from sparkrec.operators import features as feat
    from sparkrec.operators import prepare as prep

    run = new_run_folder(spark, "public_feature_table")
    events = _normalized_ratings(spark, data_dir).filter(F.col("rating").isNotNull())
    products = catalog.build_catalog(read_table(spark, data_dir, "movie_items"), _normalized_ratings(spark, data_dir))
    prepared = write_and_reload(prep.prepare_interactions(landing.with_row_seq(events), products, f"{run}/stage"), f"{run}/prepared")
    return feat.feature_table(prepared).drop("row_seq")


def normalize_api_products(spark: SparkSession, data_dir: str) -> DataFrame:
    snaps = read_table(spark, data_dir, "api_snapshots").dropDuplicates(["snapshot_id"])
    return catalog.normalize_api_products(snaps)


# ---------------------------------------------------------------- sources and sinks


def scan_latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.latest_batch(read_table(spark, data_dir, "landing_manifest"))


def sink_date_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land interaction_log three times (twice on one day, once the next) in each format; count per partition."""
    run = new_run_folder(spark, "sink_date_partitioned")
    interactions = _interactions(spark, data_dir)
    times = [
        datetime(2026, 7, 17, 9, 0, tzinfo=timezone.utc),
        datetime(2026, 7, 17, 23, 30, tzinfo=timezone.utc),
        datetime(2026, 7, 18, 0, 10, tzinfo=timezone.utc),
    ]
    results = []
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in interactions.schema.fields)
    for fmt in ("csv", "json", "parquet"):
        root = f"{run}/{fmt}"
        for t in times:
            landing.sink_date_partitioned(interactions, root, "ratings", t, fmt)
        back = landing.read_date_partitioned(spark, root, fmt, schema)
        results.append(back.groupBy("source", "ingest_date").agg(F.count(F.lit(1)).alias("rows"), F.lit(fmt).alias("fmt")))
    union = results[0].unionByName(results[1]).unionByName(results[2])
    # The three formats must agree; the result keeps one row per partition.
    return union.groupBy("source", "ingest_date").agg(
        F.min("rows").alias("rows"), F.max("rows").alias("_max"), F.count(F.lit(1)).alias("_formats")
    ).select("source", "ingest_date", F.when((F.col("rows") == F.col("_max")) & (F.col("_formats") == 3), F.col("rows"))
             .otherwise(F.raise_error(F.lit("landing formats disagree"))).cast("bigint").alias("rows"))


def sink_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the null-category products, then all products, to one place; read back."""
    run = new_run_folder(spark, "sink_snapshot")
    products = _products(spark, data_dir)
    files.sink_snapshot(products.filter(F.col("category").isNull()), f"{run}/products", fmt="json")
    return files.sink_snapshot(products, f"{run}/products", fmt="json")


def ingest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land today's batch from the ratings dump plus the newest usable outside catalog."""
    run = new_run_folder(spark, "ingest_batch")
    return landing.ingest_batch(
        spark, f"{run}/landing", run_id=1, ingested_at=BATCH_TIME,
        rating_events=read_in_file_order(spark, data_dir, "rating_events"),
        movie_items=read_table(spark, data_dir, "movie_items"),
        api_snapshots=read_table(spark, data_dir, "api_snapshots"),
    )


def ingest_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a new run's landed files to the manifest history; a second append of the run adds nothing."""
    run = new_run_folder(spark, "ingest_manifest")
    history = read_table(spark, data_dir, "landing_manifest")
    manifest_path = f"{run}/landing/_manifest"
    history.write.mode("overwrite").parquet(manifest_path)
    next_run = history.agg(F.coalesce(F.max("run_id") + 1, F.lit(0))).first()[0]
    landed = landing.ingest_batch(
        spark, f"{run}/landing", run_id=next_run, ingested_at=BATCH_TIME,
        interactions=_interactions(spark, data_dir), products=_products(spark, data_dir),
        api_snapshots=read_table(spark, data_dir, "api_snapshots"),
    )
    landing.append_manifest(spark, manifest_path, next_run, BATCH_TIME, landed)
    return spark.read.parquet(manifest_path)


# ---------------------------------------------------------------- catalog stream


def _run_stream(spark: SparkSession, data_dir: str, name: str) -> str:
    root = new_run_folder(spark, name)
    # A one-character class makes the path a glob: the file source then reads the single table file.
    query = catalog_stream.start(spark, f"{data_dir.rstrip('/')}/api_snapshots[.]parquet", root, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"catalog stream failed: {query.exception()}")
    return root


def stream_catalog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_stream.landed_products(spark, _run_stream(spark, data_dir, "stream_catalog_ingest"))


def stream_catalog_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_stream.snapshot_validation(spark, _run_stream(spark, data_dir, "stream_catalog_validate"))


def stream_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_stream.latest_snapshot(spark, _run_stream(spark, data_dir, "stream_latest_snapshot"))


# ---------------------------------------------------------------- profiles of prepared rows


def _prepared(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stages.prepared_rows(spark, data_dir, new_run_folder(spark, name))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.rating_histogram(stages.event_rows(spark, data_dir))


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.feature_correlation(_prepared(spark, data_dir, "feature_correlation"))


def interaction_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.interaction_crosstab(stages.event_rows(spark, data_dir))


def interaction_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.interaction_sparsity(stages.event_rows(spark, data_dir))


def top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.top_items(stages.event_rows(spark, data_dir))


# ---------------------------------------------------------------- feature store


def feature_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.feature_versions(read_table(spark, data_dir, "feature_registry"))


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.feature_catalog(read_table(spark, data_dir, "feature_registry"))


def feature_read_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.resolve_versions(read_table(spark, data_dir, "feature_requests"), read_table(spark, data_dir, "feature_registry"))


def feature_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the live feature table under a new version in a store seeded with the given registry."""
    run = new_run_folder(spark, "feature_snapshot")
    store = versions.FeatureStore(spark, f"{run}/store")
    features = store.write_live(stages.feature_rows(spark, data_dir, run))
    store.seed_registry(read_table(spark, data_dir, "feature_registry"))
    return store.save(features, saved_at=BATCH_TIME)


# ---------------------------------------------------------------- whole pipeline


def end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest, gate, prepare, features, snapshot and train; one status row per stage."""
    from sparkrec.plans.pipeline import run_pipeline

    return run_pipeline(spark, data_dir, new_run_folder(spark, "end_to_end"), run_id=1, ingested_at=BATCH_TIME, gate=True)


def catalog_stream_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The polls the catalog stream could not land, one row per snapshot with the reason."""
    root = _run_stream(spark, data_dir, "catalog_stream_failures")
    return catalog_stream.failed_snapshots(spark, root)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the numeric features moved between the two versions saved last."""
    return versions.feature_drift(read_table(spark, data_dir, "feature_registry"), read_table(spark, data_dir, "feature_copies"))


def catalog_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog ids that repeat and the prepared rows that exist only because of that."""
    return quality.catalog_key_check(_products(spark, data_dir), prepare.drop_incomplete(_interactions(spark, data_dir)))


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every landed row; accepted and rejected rows are stored apart, the latter with their issues."""
    run = new_run_folder(spark, "quarantine_bad_rows")
    # Products have no order of their own; a stored number tells equal rows apart.
    products = write_and_reload(_products(spark, data_dir).withColumn("_row", F.monotonically_increasing_id()), f"{run}/numbered")
    judged = {
        "interactions": quality.judge_interactions(_interactions(spark, data_dir)),
        "products": quality.judge_products(products, "_row").drop("_row").withColumn("row_seq", F.lit(None).cast("bigint")),
    }
    parts = []
    for dataset, rows in judged.items():
        stored = write_and_reload(rows.withColumn("accepted", F.size("issues") == 0), f"{run}/{dataset}", ["accepted"])
        parts.append(stored.select(F.lit(dataset).alias("dataset"), "row_seq", "product_id", "issues", F.col("accepted").cast("boolean")))
    return parts[0].unionByName(parts[1])


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each product of the outside catalog changed over time."""
    return catalog.catalog_history(read_table(spark, data_dir, "api_snapshots"))


def stream_daily_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's twenty most popular products, from the interactions read as a stream."""
    root = new_run_folder(spark, "stream_daily_top_items")
    schema = _interactions(spark, data_dir).schema
    # A one-character class makes the path a glob, as for the catalog stream.
    query = daily_items.start(spark, f"{data_dir.rstrip('/')}/interaction_log[.]parquet", schema, root, available_now=True)
    query.awaitTermination()
    return daily_items.daily_lists(spark, root)


def compact_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the small files of the landed catalog polls; one row per day with what holds it now."""
    table = catalog_stream.landed_table(spark, _run_stream(spark, data_dir, "compact_snapshots"))
    table.merge()
    return compaction.days(table)
