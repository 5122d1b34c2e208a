"""Readers and writers of the landed file formats.

Landed text is read with declared schemas (or every column as text), never
inferred, so a zero-padded id stays text and a bad value stays visible to the
quality checks.
"""

from __future__ import annotations

from itertools import islice

import pandas as pd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkrec.schemas import FEATURE_TABLE, INTERACTION_COLUMNS, ORDER_COLUMN, PRODUCTS_TEXT, RAW_ITEMS, RAW_RATINGS

# RFC 4180 quoting: a quote inside a quoted value is doubled.
CSV_OPTIONS = {"quote": '"', "escape": '"', "multiLine": "true"}
LATIN_1 = "ISO-8859-1"
# The CSV writer trims values unless told otherwise; landed text must stay exact.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Records in one JSON file, which a reader takes in whole.
JSON_RECORDS = 100_000
LINES_PER_BATCH = 10_000
# Rows in one text file that a reader can't split, as values may hold line breaks or the file is compressed.
ROWS_PER_FILE = 500_000
# Event times are landed in the layout that they are read back from.
EVENT_TIMES = {"timestampFormat": "yyyy-MM-dd HH:mm:ss", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}


def read_interactions_csv(spark: SparkSession, path: str, columns: list[str] = INTERACTION_COLUMNS) -> DataFrame:
    """Landed interaction CSV with a header; columns bind by header name and stay text.

    Extra columns are ignored, except ``row_seq`` (file order), which is kept as a long.
    """
    raw = spark.read.options(header="true", **CSV_OPTIONS).csv(path)
    keep = [F.col(c) for c in columns]
    if ORDER_COLUMN in raw.columns:
        keep = [F.col(ORDER_COLUMN).cast("long").alias(ORDER_COLUMN)] + keep
    return raw.select(*keep)


def write_csv(df: DataFrame, path: str, header: bool = True, sep: str = ",", encoding: str = "UTF-8") -> None:
    """Write delimited files of at most ``ROWS_PER_FILE`` rows, so that no reader's task gets more than that."""
    (
        df.write.mode("overwrite")
        .options(header=str(header).lower(), sep=sep, encoding=encoding, quote='"', escape='"', **KEEP_SPACES, **EVENT_TIMES)
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .csv(path)
    )


def read_ratings_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless tab-separated ratings: user_id, item_id, rating, timestamp; empty fields are NULL."""
    return spark.read.schema(RAW_RATINGS).options(sep="\t", header="false").csv(path)


def read_items_delimited(spark: SparkSession, path: str, encoding: str = LATIN_1) -> DataFrame:
    """Headerless pipe-separated item list in Latin-1 with its 24 columns."""
    return spark.read.schema(RAW_ITEMS).options(sep="|", header="false", encoding=encoding, quote='"', escape='"').csv(path)


def read_products_json(spark: SparkSession, path: str, schema: T.StructType = PRODUCTS_TEXT) -> DataFrame:
    """Pretty-printed JSON arrays of product records, one array per file, with a declared schema."""
    return spark.read.schema(schema).option("multiLine", "true").json(path)


def _array_lines(records, per_file: int):
    """The lines of indented JSON arrays of at most ``per_file`` records each."""
    waiting, count = None, 0
    for record in records:
        if waiting is None:
            yield "["
        elif count < per_file:
            yield f"  {waiting},"
        else:
            yield from (f"  {waiting}", "]", "[")
            count = 0
        waiting, count = record, count + 1
    if waiting is not None:
        yield from (f"  {waiting}", "]")


def _line_batches(batches, per_file: int):
    lines = _array_lines((record for pdf in batches for record in pdf["r"]), per_file)
    while some := list(islice(lines, LINES_PER_BATCH)):
        yield pd.DataFrame({"value": some})


def write_json_array(df: DataFrame, path: str, per_file: int = JSON_RECORDS) -> None:
    """Write indented JSON arrays of records, at most ``per_file`` in a file; NULL fields are written as null.

    Records pass through as lines, so neither a task nor a later reader holds more than one file's records.
    """
    record = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    lines = df.select(record.alias("r")).mapInPandas(lambda batches: _line_batches(batches, per_file), "value string")
    # A full array has a line for each bracket besides its records, so a new file begins with a new array.
    lines.write.mode("overwrite").option("maxRecordsPerFile", per_file + 2).text(path)


def read_feature_csv(spark: SparkSession, path: str, schema: T.StructType = FEATURE_TABLE) -> DataFrame:
    """A feature table exported as CSV with a header; ids stay text, numbers take their declared types."""
    return spark.read.schema(schema).options(header="true", **CSV_OPTIONS).csv(path)


def sink_snapshot(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Overwrite the current copy of a table and return a scan of it."""
    spark = df.sparkSession
    df.write.mode("overwrite").format(fmt).save(path)
    reader = spark.read.format(fmt)
    if fmt != "parquet":
        reader = reader.schema(df.schema)
    return reader.load(path)
