"""Keep documents whose text statistics are usual for their language and source.

Fixed rules reject texts of under 50 words and texts of which more than half the
words stand in repeated three-word runs. The others are judged together: their
statistics form a vector, and each language and source gets robust estimates of
its centre and covariance, those of the half of its documents that lie closest
together (minimum covariance determinant). A document too far from its group's
centre, measured by Mahalanobis distance, is rejected. Because outliers don't
enter the estimates, junk can't hide by being frequent, up to half of a group.

Null texts have no words and fail. A null language or source is a group like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.llm.corpus import prepare_session, read_corpus
from sparkrec.llm.words import IS_SPACE, Texts, find_words, mix, per_text, text_pieces, window_hashes
from sparkrec.storage import new_run_folder, write_and_reload

SYMBOLS = b"#*$%&|<>"
WINDOW = 3
IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
IS_LEAD = (np.arange(256) & 0xC0) != 0x80  # first bytes of UTF-8 characters
NOT_NEWLINE = np.arange(256) != 10
MIN_WORDS = 50
GROUP = ["lang", "source"]

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# What the distance is taken over. The second entry is a deviation that is always usual: it is added to the
# group's own, so that statistics which hardly vary in a group don't turn small differences into outliers.
VECTOR: dict[str, tuple[str, float]] = {
    "length": ("ln(n_words)", 0.5),
    "word_length": ("ln(word_chars / n_words)", 0.06),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.025),
    "dup_lines": ("sqrt(n_dup_lines / n_words)", 0.05),
    "repeats": ("sqrt(n_repeat_words / n_words)", 0.15),
}
# The closest half of normally distributed rows has this much less variance than all of them (five statistics).
HALF_VARIANCE = 1.9
STEPS = 5
# Squared distance beyond which a document is rejected.
CUTOFF = 60.0


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of keys that occur more than once, and of those that repeat an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(keys), dtype=bool)
    again[order[1:][same]] = True
    repeated = again.copy()
    repeated[order[:-1][same]] = True
    return repeated, again


def count_text(texts: Texts) -> dict[str, np.ndarray]:
    """The counts named in ``COUNTS`` for each text."""
    words = find_words(texts)
    characters = IS_LEAD[texts.data]

    lines = find_words(texts, NOT_NEWLINE)
    words_before = np.searchsorted(words.starts, np.stack([lines.starts, lines.ends]))
    filled = words_before[1] > words_before[0]
    line_text = lines.text_of[filled]
    line_keys = mix(texts.span_hashes(lines.starts[filled], lines.ends[filled]) + line_text.astype(np.uint64))
    _, again = _repeated(line_keys)

    hashes = texts.span_hashes(words.starts, words.ends)
    windows, begin = window_hashes(hashes, words.first, WINDOW, short_whole=False)
    window_text = np.repeat(np.arange(len(texts)), np.diff(begin))
    repeated, _ = _repeated(mix(windows + window_text.astype(np.uint64)))
    at = np.flatnonzero(repeated)
    at += (words.first[:-1] - begin[:-1])[window_text[at]]
    covered = np.zeros(len(hashes), dtype=bool)
    for k in range(WINDOW):
        covered[at + k] = True

    return {
        "n_words": words.counts,
        "word_chars": texts.count(characters & ~IS_SPACE[texts.data]),
        "n_symbols": texts.count(IS_SYMBOL[texts.data]),
        "n_dup_lines": np.bincount(line_text[again], minlength=len(texts)),
        "n_repeat_words": per_text(covered, words.first),
    }


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, language, source and the counts of every document."""
    prepare_session(docs.sparkSession)
    keys = ["doc_id", *GROUP]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, texts in text_pieces(batch, "text"):
                counts = count_text(texts)
                yield pa.RecordBatch.from_arrays([*(piece.column(k) for k in keys), *(pa.array(counts[c], pa.int64()) for c in COUNTS)], names=[*keys, *COUNTS])

    slim = docs.select("doc_id", *(F.col(c).cast("string").alias(c) for c in GROUP), "text")
    return slim.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS))


def distance(values: Column, centre: Column, inverse: Column) -> Column:
    """Squared Mahalanobis distance; ``inverse`` is the inverse covariance, row by row."""
    n = len(VECTOR)
    off = [values[i] - centre[i] for i in range(n)]
    terms = [off[i] * off[j] * inverse[i * n + j] * (1 if i == j else 2) for i in range(n) for j in range(i, n)]
    return sum(terms[1:], terms[0])


def _estimates(rows: DataFrame) -> DataFrame:
    """Centre and inverse covariance of each group's rows (sums first, so a large group costs one row a task)."""
    n = len(VECTOR)
    x = F.col("x")
    sums = [F.sum(x[i]).alias(f"s{i}") for i in range(n)]
    products = [F.sum(x[i] * x[j]).alias(f"p{i}_{j}") for i in range(n) for j in range(i, n)]
    usual = np.diag([spread**2 for _, spread in VECTOR.values()])

    def invert(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            centres, inverses = [], []
            for row in f.to_dict("records"):
                centre = np.array([row[f"s{i}"] for i in range(n)]) / row["n"]
                second = np.array([[row[f"p{min(i, j)}_{max(i, j)}"] for j in range(n)] for i in range(n)])
                covariance = HALF_VARIANCE * (second / row["n"] - np.outer(centre, centre)) + usual
                centres.append(centre.tolist())
                inverses.append(np.linalg.inv(covariance).ravel().tolist())
            yield f[GROUP].assign(centre=centres, inverse=inverses)

    grouped = rows.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n"), *sums, *products)
    return grouped.mapInPandas(invert, "lang string, source string, centre array<double>, inverse array<double>")


def _with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    e = estimates.select(*(F.col(c).alias(f"{c}_of") for c in GROUP), "centre", "inverse")
    same = [F.col(c).eqNullSafe(F.col(f"{c}_of")) for c in GROUP]
    return rows.join(e, same[0] & same[1]).select(*rows.columns, distance(F.col("x"), F.col("centre"), F.col("inverse")).alias("distance"))


def robust_distances(rows: DataFrame, work_path: str) -> DataFrame:
    """``rows`` (groups and vectors ``x``) with the distance from their group's robust centre.

    Starts from the documents nearest to each group's medians. Every step keeps the
    closest half of each group and estimates anew from it, which never raises the
    determinant of the covariance.
    """
    n = len(VECTOR)
    spreads = [spread for _, spread in VECTOR.values()]
    medians = rows.groupBy(*GROUP).agg(F.array(*(F.percentile_approx(F.col("x")[i], 0.5, 1000) for i in range(n))).alias("centre"))
    scale = F.array(*(F.lit(1 / spreads[i] ** 2 if i == j else 0.0) for i in range(n) for j in range(n)))
    estimates = write_and_reload(medians.withColumn("inverse", scale), f"{work_path}/step0")
    for step in range(1, STEPS + 1):
        measured = _with_distance(rows, estimates)
        half = measured.groupBy(*GROUP).agg(F.percentile_approx("distance", 0.5, 1000).alias("half")).select(*(F.col(c).alias(f"{c}_half") for c in GROUP), "half")
        same = [F.col(c).eqNullSafe(F.col(f"{c}_half")) for c in GROUP]
        closest = measured.join(half, same[0] & same[1]).filter("distance <= half")
        estimates = write_and_reload(_estimates(closest.select(*GROUP, "x")), f"{work_path}/step{step}")
    return _with_distance(rows, estimates)


def judge(docs: DataFrame, work_path: str) -> DataFrame:
    """Counts, rule result, distance and verdict (``kept``) of every document."""
    counts = text_counts(docs)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    vector = F.when(~F.col("base_failed"), F.array(*(F.expr(e) for e, _ in VECTOR.values())))
    judged = write_and_reload(counts.withColumn("base_failed", failed).withColumn("x", vector), f"{work_path}/counts")
    passed = robust_distances(judged.filter("NOT base_failed"), work_path)
    rest = judged.filter("base_failed").withColumn("distance", F.lit(None).cast("double"))
    return passed.unionByName(rest).withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= CUTOFF, F.lit(False))).drop("x")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts and keep-or-reject verdict of every document."""
    judged = judge(read_corpus(spark, data_dir), new_run_folder(spark, "quality-rules"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "distance")
