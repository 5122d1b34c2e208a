"""Versioned feature tables on plain Parquet.

Layout under a store root::

    live/save=<S>/bucket=<B>/                  the live feature table (what ``latest`` reads)
    versions/version=<V>/save=<S>/bucket=<B>/  full copies of saved versions
    commits/                                   which save is the current one
    registry/                                  one appended row per save

Every save goes into a folder of its own and counts only once its row in ``commits``
is there. So a save that fails halfway leaves the earlier copy as it was, and readers
never see a part of one. Saving a version again replaces its copy for all readers and
adds a registry row; the earlier save's files stay until someone removes them.

Rows are bucketed by user and sorted within a bucket, so a lookup reads only the
buckets of the users it asks for.
"""

from __future__ import annotations

import re
import time
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkrec.schemas import FEATURE_COLUMNS, FEATURE_DEFINITIONS, FEATURE_TABLE
from sparkrec.storage import literal_rows, path_exists

LIVE_ALIASES = ["", "latest"]
# Characters that Spark reads back from partition folder names as %XX.
PATH_SPECIAL = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{}\[\]^]""")
REGISTRY_SCHEMA = (
    "version string, saved_at timestamp, row_count bigint, feature_columns array<string>, "
    "latest_path string, versioned_path string"
)
COMMIT_SCHEMA = "version string, path string, number bigint"
# Parts that a copy is bucketed into by user.
BUCKETS = 32
# Hash values by which a lookup recognizes the pairs it may need, so at most this many are sent to the tasks.
PAIR_HASHES = 1 << 22
LOOKUP_VALUES = [
    "row_seq", "rating", "price_scaled", "popularity_scaled", "category_code",
    "user_activity_frequency", "user_avg_rating", "item_avg_rating", "item_popularity",
]


class UnknownVersionError(KeyError):
    """A requested feature version is neither live nor registered."""


def bucket_of(user_id: Column) -> Column:
    return F.pmod(F.xxhash64(user_id), F.lit(BUCKETS)).cast("int")


def in_buckets(features: DataFrame) -> DataFrame:
    """The rows as a save stores them. Those of an earlier save come with their ``bucket`` and lie together already."""
    rows = features.withColumn("bucket", bucket_of(F.col("user_id")))
    if "bucket" not in features.columns:
        rows = rows.repartition("bucket")
    return rows.sortWithinPartitions("bucket", "user_id", "product_id")


def version_name(saved_at: datetime) -> str:
    return "v" + saved_at.astimezone(timezone.utc).strftime("%Y%m%d%H%M%S")


class FeatureStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.live_path = f"{self.root}/live"
        self.registry_path = f"{self.root}/registry"
        self.commits_path = f"{self.root}/commits"

    def version_path(self, version: str) -> str:
        escaped = PATH_SPECIAL.sub(lambda c: f"%{ord(c[0]):02X}", version)
        return f"{self.root}/versions/version={escaped}"

    # ------------------------------------------------------------- writes

    def _store(self, features: DataFrame, version: str, folder: str) -> str:
        """Write a save below ``folder`` and make it the current one of ``version`` ('' is the live table)."""
        path = f"{folder}/save={uuid.uuid4().hex}"
        in_buckets(features).write.option("compression", "zstd").partitionBy("bucket").parquet(path)
        literal_rows(self.spark, [(version, path, time.time_ns())], COMMIT_SCHEMA).write.mode("append").parquet(self.commits_path)
        return path

    def _current(self) -> dict[str, str]:
        """The folder of each version's current save."""
        if not path_exists(self.spark, self.commits_path):
            return {}
        commits = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits_path)
        # One row for each saved version.
        return dict(commits.groupBy("version").agg(F.max_by("path", "number")).collect())

    def write_live(self, features: DataFrame) -> DataFrame:
        """Replace the live table and return it."""
        self._store(features, "", self.live_path)
        return self.read()

    def copy(self, features: DataFrame, version: str) -> str:
        """Replace the copy of ``version`` without registering a save; returns its folder.

        Rows from :meth:`live_rows` are copied without a shuffle.
        """
        columns = ["row_seq", *FEATURE_COLUMNS, *(["bucket"] if "bucket" in features.columns else [])]
        return self._store(features.select(*columns), version, self.version_path(version))

    def seed_registry(self, registry: DataFrame) -> None:
        """Append existing registry rows (for example from another store) to this store's registry."""
        fields = [f.split(" ", 1) for f in REGISTRY_SCHEMA.split(", ")]
        registry.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in fields]).write.mode("append").parquet(
            self.registry_path
        )

    def save(self, features: DataFrame, version: str | None = None, saved_at: datetime | None = None) -> DataFrame:
        """Save a full copy under ``version`` and append its registry row; returns that row."""
        saved_at = saved_at or datetime.now(timezone.utc)
        version = version or version_name(saved_at)
        path = self.copy(features, version)
        rows = self.spark.read.parquet(path).count()
        row = literal_rows(self.spark, 
            [(version, saved_at, rows, list(FEATURE_COLUMNS), self.live_path, path)], REGISTRY_SCHEMA
        )
        row.write.mode("append").parquet(self.registry_path)
        return row

    # ------------------------------------------------------------- reads

    def registry(self) -> DataFrame:
        if not path_exists(self.spark, self.registry_path):
            return literal_rows(self.spark, [], REGISTRY_SCHEMA)
        return self.spark.read.parquet(self.registry_path)

    def read(self, version: str | None = None) -> DataFrame:
        """The live table for None, '' or 'latest'; a saved copy for a registered version."""
        if version is None or version in LIVE_ALIASES:
            return self.live_rows().drop("bucket")
        known = self.registry().filter(F.col("version") == version).limit(1).count()
        path = self._current().get(version)
        if not known or not path:
            raise UnknownVersionError(version)
        return self.spark.read.parquet(path).drop("bucket")

    def live_rows(self) -> DataFrame:
        """The live table with its ``bucket``, a partition column like those of :meth:`versioned_rows`."""
        return self.spark.read.parquet(self._current()[""])

    def versioned_rows(self) -> DataFrame:
        """The current copy of every saved version with ``version`` and ``bucket``, partition columns that filters prune folders by."""
        schema = T.StructType(FEATURE_TABLE.fields + [T.StructField("version", T.StringType()), T.StructField("bucket", T.IntegerType())])
        paths = [path for version, path in self._current().items() if version]
        if not paths:
            return literal_rows(self.spark, [], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/versions").parquet(*paths)


def feature_versions(registry: DataFrame) -> DataFrame:
    """Versions in first-saved order; ``saves`` counts distinct (version, saved_at) pairs."""
    per_version = registry.select("version", "saved_at").distinct().groupBy("version").agg(
        F.min("saved_at").alias("first_saved_at"), F.count(F.lit(1)).alias("saves")
    )
    w = Window.orderBy("first_saved_at", "version")
    return per_version.select("version", F.row_number().over(w).cast("int").alias("position"), "first_saved_at", "saves")


def feature_catalog(registry: DataFrame) -> DataFrame:
    """Each feature column named in the registry: its source, transformation and version count."""
    spark = registry.sparkSession
    definitions = literal_rows(spark, 
        [(name, src, how) for name, (src, how) in FEATURE_DEFINITIONS.items()],
        "feature string, source string, transformation string",
    )
    listed = registry.select("version", F.explode("feature_columns").alias("feature")).distinct()
    counts = listed.groupBy("feature").agg(F.count(F.lit(1)).alias("versions"))
    return counts.join(F.broadcast(definitions), on="feature", how="left").select(
        "feature", "source", "transformation", "versions"
    )


def resolve_versions(requested: DataFrame, registry: DataFrame, column: str = "version") -> DataFrame:
    """Kind and path of each distinct requested version: ``live``, ``versioned`` or ``unknown``."""
    latest_path = registry.select(F.max_by("latest_path", "saved_at").alias("live_path"))
    paths = registry.groupBy("version").agg(F.first("versioned_path").alias("versioned_path"))
    wanted = requested.select(F.col(column).alias("version")).distinct()
    is_live = F.col("version").isNull() | F.col("version").isin(LIVE_ALIASES)
    return (
        wanted.join(paths, on="version", how="left")
        .crossJoin(F.broadcast(latest_path))
        .select(
            "version",
            F.when(is_live, F.lit("live")).when(F.col("versioned_path").isNotNull(), F.lit("versioned"))
            .otherwise(F.lit("unknown")).alias("kind"),
            F.when(is_live, F.col("live_path")).otherwise(F.col("versioned_path")).alias("path"),
        )
    )


def lookup_features(requests: DataFrame, registry: DataFrame, live: DataFrame, versioned: DataFrame) -> DataFrame:
    """Answer (request_id, user_id, product_id, version) requests.

    ``live`` is the live feature table and ``versioned`` every saved copy with
    a ``version`` column. Where they have a ``bucket`` (as in a store), only the requested
    users' buckets are read. The first row (lowest ``row_seq``) of the exact user
    and product in the resolved version gives status ``found``; no row gives
    ``not_found``; an unknown version gives ``version_not_found``.
    """
    kinds = resolve_versions(requests, registry).select(F.col("version").alias("_v"), "kind")
    req = requests.join(kinds, requests["version"].eqNullSafe(kinds["_v"]), "left").drop("_v")
    # Live rows carry the key '', which no saved version can use because '' reads the live table.
    req = req.withColumn("_key", F.when(F.col("kind") == "live", F.lit("")).otherwise(F.col("version")))
    wanted = req.filter(F.col("kind") != "unknown").select("request_id", "_key", "user_id", "product_id")
    # At most one row for each saved version and bucket.
    places = wanted.select("_key", bucket_of(F.col("user_id")).alias("bucket")).distinct().collect()

    def asked(rows: DataFrame, keys: set[str]) -> DataFrame:
        buckets = sorted({p.bucket for p in places if p._key in keys})
        return rows.filter(F.col("bucket").isin(buckets)) if "bucket" in rows.columns else rows

    cols = ["user_id", "product_id", *LOOKUP_VALUES]
    saved = {p._key for p in places if p._key}
    versioned = asked(versioned.filter(F.col("version").isin(sorted(saved))), saved)
    rows = asked(live, {""}).select(F.lit("").alias("_key"), *cols).unionByName(versioned.select(F.col("version").alias("_key"), *cols))
    # Most rows belong to pairs that nobody asked for. They are left out before the others are moved to their requests.
    pair = F.pmod(F.xxhash64("user_id", "product_id"), F.lit(PAIR_HASHES)).alias("pair")
    rows = rows.select("*", pair).join(F.broadcast(wanted.select(pair).distinct()), "pair", "left_semi").drop("pair")
    matches = wanted.join(rows, on=["_key", "user_id", "product_id"], how="inner")
    first = matches.groupBy("request_id").agg(F.min(F.struct(*LOOKUP_VALUES)).alias("f"))
    out = req.join(first, on="request_id", how="left")
    status = (
        F.when(F.col("kind") == "unknown", F.lit("version_not_found"))
        .when(F.col("f").isNotNull(), F.lit("found"))
        .otherwise(F.lit("not_found"))
    )
    return out.select(
        "request_id",
        F.coalesce(F.col("version"), F.lit("latest")).alias("version"),
        status.alias("status"),
        *[F.col(f"f.{c}").alias(c) for c in LOOKUP_VALUES],
    )


DRIFT_FEATURES = [
    "rating", "price_scaled", "popularity_scaled", "category_code",
    "user_activity_frequency", "user_avg_rating", "item_avg_rating", "item_popularity",
]


def feature_drift(registry: DataFrame, copies: DataFrame, base: str | None = None, current: str | None = None) -> DataFrame:
    """Mean and deviation of every numeric feature in two registered versions, and how far they moved.

    ``copies`` holds the saved rows of all versions with their ``version``. By default
    the version saved last is compared with the one saved last before it; with fewer
    than two versions there are no rows. Null and NaN are no value.
    """
    saves = registry.groupBy("version").agg(F.max("saved_at").alias("saved_at")).orderBy(F.desc("saved_at"), F.desc("version"))
    known = [r.version for r in saves.collect()]  # one short name for each saved version
    for version in (base, current):
        if version is not None and version not in known:
            raise UnknownVersionError(version)
    current = current if current is not None else next(iter(known), None)
    if base is None:
        base = next(iter(known[known.index(current) + 1 :]), None) if known else None

    def summary(version: str | None, feature: str) -> list:
        value = F.when(F.col("version") == F.lit(version), F.nanvl(F.col(feature).cast("double"), F.lit(None)))
        return [F.avg(value), F.stddev_pop(value)]

    both = copies.filter(F.col("version").isin([v for v in (base, current) if v is not None]))
    # One pass for all features; its single row is then cut into one row for each feature.
    measured = both.agg(*(
        F.struct(F.lit(f).alias("feature"), *(c.alias(f"{side}_{what}") for side, v in (("base", base), ("current", current)) for what, c in zip(("mean", "deviation"), summary(v, f)))).alias(f)
        for f in DRIFT_FEATURES
    ))
    rows = measured.select(F.inline(F.array(*DRIFT_FEATURES))).filter(F.lit(base is not None))
    return rows.select(
        "feature", F.lit(base).cast("string").alias("base_version"), F.lit(current).cast("string").alias("current_version"),
        "base_mean", "current_mean", (F.col("current_mean") - F.col("base_mean")).alias("mean_difference"),
        "base_deviation", "current_deviation", (F.col("current_deviation") - F.col("base_deviation")).alias("deviation_difference"),
    )
