"""Where jobs keep the tables they write.

Every job writes into a fresh folder under the shared checkpoint folder that the
cluster names in ``spark.checkpoint.dir``. Written tables double as lineage cuts
that survive executor loss, which in-memory checkpoints would not.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def literal_rows(spark: SparkSession, rows, schema: str | StructType) -> DataFrame:
    """A small table of driver-side values as a constant plan on one partition.

    ``createDataFrame`` on a list ships the rows through Python workers; a
    handful of summary rows (medians, report lines) needs no task at all, so
    they are written as literals that Catalyst folds into a local relation.
    """
    struct = schema if isinstance(schema, StructType) else DataType.fromDDL(schema)
    one = spark.range(0, 1, 1, 1)
    rows = [tuple(r) for r in rows]
    if not rows:
        return one.limit(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in struct.fields])
    items = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(r, struct.fields)]) for r in rows]
    return one.select(F.inline(F.array(*items).cast(ArrayType(struct, False))))


def work_root(spark: SparkSession) -> str:
    """The shared folder of the session (``spark.checkpoint.dir``).

    On a cluster the setting must name a folder every executor can reach. A
    local session without the setting gets a fresh folder of its own, since
    there the driver's disk is the only disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="sparkrec-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A folder that no earlier run used, so concurrent or repeated jobs never collide."""
    return f"{work_root(spark)}/sparkrec/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder`` (``<folder>/<name>.parquet``).

    Jobs read their inputs through here, so it also applies the session
    settings they rely on (UTC session time, ANSI semantics).
    """
    from sparkrec.session import configure

    configure(spark)
    path = f"{folder.rstrip('/')}/{name}.parquet"
    return spread_small_scan(spark.read.parquet(path), path)


def read_in_file_order(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table like ``read_table`` with each row's place in the stored table as ``row_seq``.

    Places count through the files in name order. They are taken from the files
    themselves, so splitting or spreading the scan doesn't change them.
    """
    from sparkrec.operators.ordering import with_total_before
    from sparkrec.session import configure

    path = f"{folder.rstrip('/')}/{name}.parquet"
    rows = configure(spark).read.parquet(path).select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    sizes = rows.groupBy("_file").agg((F.max("_row") + 1).alias("_size"))
    starts = with_total_before(sizes, [F.col("_file")], F.col("_size")).select("_file", F.col("before").alias("_start"))
    placed = rows.join(starts, "_file").withColumn("row_seq", F.col("_start") + F.col("_row"))
    return spread_small_scan(placed.drop("_file", "_row", "_start"), path)


# A scan below this size is left as it is even when it arrives in one split.
SPREAD_MIN_BYTES = 1 << 20


def spread_small_scan(df: DataFrame, path: str) -> DataFrame:
    """Spread a scan that arrives in fewer splits than the session has cores.

    A table stored as one large row group is read by one task, and every
    narrow step after it would run in that task. Large inputs arrive in many
    splits and are left alone, so this never adds a shuffle at scale.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores or content_size(spark, path) < SPREAD_MIN_BYTES:
        return df
    return df.repartition(cores)


def content_size(spark: SparkSession, path: str) -> int:
    """Bytes stored under ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


def write_and_reload(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return a scan of what was written.

    Reading back cuts the lineage, so later stages start from stored data.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def append_once(rows: DataFrame, path: str, key: str) -> None:
    """Add ``rows``, a few, to the table at ``path`` unless rows with this ``key`` were added before.

    The rows become one file named after the key, which takes its place in a single step. Of
    two writers that add the same key at the same time, one adds its rows and the other none.
    """
    if rows.isEmpty():
        return
    spark = rows.sparkSession
    gateway, jvm = spark.sparkContext._gateway, spark.sparkContext._jvm
    hadoop = jvm.org.apache.hadoop.fs
    aside = f"{path}/_adding-{uuid.uuid4().hex}"
    rows.coalesce(1).write.parquet(aside)
    folder = hadoop.Path(aside)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    fs = folder.getFileSystem(conf)
    (written,) = fs.globStatus(hadoop.Path(f"{aside}/part-*"))
    name = hashlib.sha256(key.encode()).hexdigest()[:32]
    keep_existing = gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        hadoop.FileContext.getFileContext(fs.getUri(), conf).rename(written.getPath(), hadoop.Path(f"{path}/once-{name}.parquet"), keep_existing)
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" not in str(error.java_exception):
            raise
    finally:
        fs.delete(folder, True)
