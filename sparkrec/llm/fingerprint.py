"""Fingerprints of whole texts that stay alike when part of a text changes.

A fingerprint counts byte triplets in hashed buckets and keeps, for every
bucket, only the quartile that its count falls in, plus the text's length on a
log scale. Two fingerprints are compared by how far their quartiles and lengths
lie apart. The three bytes of a triplet stand several bytes apart, so their
frequencies depend on the text's own words more than on its language.

Equal texts have equal fingerprints. A null text counts as empty; texts too
short for a triplet differ by length alone.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from sparkrec.llm.corpus import prepare_session

BUCKETS = 256
SECOND, THIRD = 5, 11  # distances of a triplet's later bytes from its first
LENGTH_STEP = math.log(1.05)
# Mean distance of two independent quartiles; unrelated texts come out near a likeness of 0.
UNRELATED = 1.25
# Lengths count as this many buckets at most.
LENGTH_WEIGHT = 16


def quartiles(text: bytes) -> np.ndarray:
    """The quartile (0 to 3) of each bucket's triplet count."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    n = len(data) - THIRD
    if n <= 0:
        return np.zeros(BUCKETS, dtype=np.uint8)
    mixed = data[:n] * np.uint32(0x9E3779B1) + data[SECOND : n + SECOND] * np.uint32(0x85EBCA77) + data[THIRD:] * np.uint32(0xC2B2AE3D)
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x2C1B3C6D)
    counts = np.bincount(mixed >> np.uint32(24), minlength=BUCKETS)
    cuts = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    return (counts[:, None] > cuts).sum(axis=1, dtype=np.uint8)


def fingerprint(text: str) -> str:
    """Hex digits: two for the length, then one for each two buckets."""
    data = text.encode("utf-8", "surrogatepass")
    length = min(255, round(math.log1p(len(data)) / LENGTH_STEP))
    pairs = quartiles(data).reshape(-1, 4)
    return f"{length:02x}" + (pairs @ np.array([64, 16, 4, 1], dtype=np.uint8)).astype(np.uint8).tobytes().hex()


def _unpack(prints: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(bytes.fromhex("".join(prints)), np.uint8).reshape(len(prints), 1 + BUCKETS // 4)
    quarters = (data[:, 1:, None] >> np.array([6, 4, 2, 0], dtype=np.uint8)) & 3
    return data[:, 0].astype(int), quarters.reshape(len(prints), BUCKETS).astype(np.int8)


def likeness_of(a: pd.Series, b: pd.Series) -> np.ndarray:
    """From 0 (unrelated) to 1 (equal fingerprints)."""
    if not len(a):
        return np.zeros(0)
    (size_a, quart_a), (size_b, quart_b) = _unpack(a), _unpack(b)
    apart = np.abs(quart_a - quart_b).sum(axis=1) + np.minimum(np.abs(size_a - size_b), LENGTH_WEIGHT)
    return np.maximum(0.0, 1 - apart / (UNRELATED * BUCKETS))


@F.pandas_udf(StringType())
def fingerprint_column(texts: pd.Series) -> pd.Series:
    return texts.fillna("").map(fingerprint)


@F.pandas_udf(DoubleType())
def likeness_column(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series(likeness_of(a, b))


def with_fingerprints(docs: DataFrame, text: str | Column = "text", name: str = "fingerprint") -> DataFrame:
    """The input with the fingerprint of its texts as a further column."""
    prepare_session(docs.sparkSession)
    return docs.withColumn(name, fingerprint_column(F.col(text) if isinstance(text, str) else text))


def compare_edits(docs: DataFrame) -> DataFrame:
    """How well fingerprints recognise edited texts and tell neighbours apart.

    ``docs`` has ``doc_id``, ``text``, ``edited_text`` (a changed version of the text)
    and ``next_text`` (another document's text). The result has the likeness of the
    text's fingerprint to those of both.
    """
    prepare_session(docs.sparkSession)
    whole = docs.select("doc_id", *(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "edited_text", "next_text")))
    prints = whole.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited_text", 256).alias("edited_sha256"),
        fingerprint_column("text").alias("fingerprint"),
        fingerprint_column("edited_text").alias("edited_fingerprint"),
        fingerprint_column("next_text").alias("next_fingerprint"),
    )
    return prints.select(
        *(c for c in prints.columns if c != "next_fingerprint"),
        likeness_column("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness_column("fingerprint", "next_fingerprint").alias("near_next"),
    )
