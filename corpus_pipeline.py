"""From raw documents to encoded training text.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; what it keeps
is written before the next stage reads it. All but the last return the columns
they were given.

Run it with ``run(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.llm.corpus import read_corpus
from sparkrec.llm.mixing import mix_sources
from sparkrec.llm.near_duplicates import near_duplicates
from sparkrec.llm.pieces import read_vocabulary, with_pieces
from sparkrec.llm.quality_classifier import good_enough, train, with_scores
from sparkrec.llm.secret_scan import redact
from sparkrec.storage import new_run_folder, write_and_reload


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores in front as long as ``docs`` has such a column."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scorer, _ = train(docs)
    score = unused_name(docs, "quality_score")
    return with_scores(docs, scorer, score).filter(good_enough(F.col(score))).drop(score)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, and one of rows with equal id and text.

    Ids may repeat or be null, so rows are told apart by a number of their own.
    """
    number = unused_name(docs, "row_number")
    rows = write_and_reload(docs.withColumn(number, F.monotonically_increasing_id()), new_run_folder(spark, "numbered"))
    found = near_duplicates(rows.select(F.col(number).alias("doc_id"), "text"), new_run_folder(spark, "near-duplicates"))
    # Texts without words are in no group and only equal themselves.
    blank = F.when(F.col("text").rlike(r"^[ \t-\r]*$"), F.col("text")).alias("blank")
    ids = rows.select(F.col(number).alias("_row"), "doc_id", blank).join(found.withColumnRenamed("doc_id", "_row"), "_row")
    wordless = F.col("n_shingles") == 0
    group = [F.when(~wordless, F.col("component_id")), F.when(wordless, F.col("doc_id")), F.col("blank")]
    first = ids.groupBy(*(c.alias(f"g{i}") for i, c in enumerate(group))).agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"))
    dropped = found.select(F.col("doc_id").alias("_row")).join(first.select("first._row"), "_row", "left_anti")
    dropped = write_and_reload(dropped, new_run_folder(spark, "duplicates"))
    return rows.join(dropped.withColumnRenamed("_row", number), number, "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in texts; the documents stay."""
    masked = redact(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and leave out documents so that small sources gain weight, in random order."""
    return mix_sources(docs, new_run_folder(spark, "mixing"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids in place of texts; the documents must not have a column ``pieces`` yet."""
    if "pieces" in (c.lower() for c in docs.columns):
        raise ValueError("the documents already have a column named pieces, which would be overwritten")
    return with_pieces(docs, read_vocabulary()).drop("text")


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("secret masking", mask_secrets),
    ("source mixing", mix),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_corpus(spark, data_dir)
    folder = new_run_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = write_and_reload(stage(spark, docs, data_dir), f"{folder}/stage{number}")
    return docs
