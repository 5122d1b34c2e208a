"""Score documents by how expected their words are, given the corpus itself.

A word's stupid-backoff score after another is the pair's count over the first
word's count; for a pair that no other document has, it is ``BACKOFF`` times the
word's share of all words. A document's own pairs don't count for it, so odd
documents can't vouch for themselves.

Documents are dealt into blocks of bounded size. Each block counts its n-grams and
sends the counts, packed, to count tables spread by ranges of the n-gram hashes.
These add up and answer each block in the order in which it asked, so only
numbers travel back; the logarithms are then summed per document. A frequent
n-gram is one entry for each block, however often it occurs.

Null and empty texts, and texts of one word, have no pairs and a null score. Words
are runs without white space, with A to Z lower-cased, known by 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.llm.corpus import prepare_session, read_corpus
from sparkrec.llm.words import FOLDED_BYTES, find_words, mix, text_pieces

BACKOFF = 0.4
# About how much text makes a block, and how much text's n-grams a count table holds at most.
BLOCK_BYTES, TABLE_BYTES = 8 << 20, 32 << 20


def pack(values: np.ndarray) -> bytes:
    """64-bit numbers with their bytes of equal weight side by side, which Spark compresses well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: pa.Scalar) -> np.ndarray:
    return np.frombuffer(data.as_buffer(), dtype=np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


def find_grams(docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """For all pairs of neighbouring words: the row they are in, and the keys (above 0) of the pair, its first and its last word."""
    rows, grams, before = [np.zeros(0, dtype=np.int64)], [np.zeros((3, 0), dtype=np.uint64)], 0
    for batch in docs.to_batches():
        for _, texts in text_pieces(batch, "text"):
            found = find_words(texts)
            words = texts.span_hashes(found.starts, found.ends, FOLDED_BYTES)
            inside = np.flatnonzero(found.text_of[1:] == found.text_of[:-1])
            first, last = words[inside], words[inside + 1]
            rows.append(found.text_of[inside] + before)
            grams.append(np.stack([mix(mix(first) + last), mix(first + np.uint64(1)), mix(last + np.uint64(2))]))
            before += len(texts)
    return np.concatenate(rows), np.maximum(np.concatenate(grams, axis=1), np.uint64(1))


def backoff_scores(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_pairs`` and ``score``, the mean log score of a document's words, for every row."""
    spark = prepare_session(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_tables = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // TABLE_BYTES)
    block = F.pmod(F.xxhash64("doc_id"), F.lit(1 + size // BLOCK_BYTES))
    blocks = docs.select(block.alias("block"), F.col("doc_id").cast("long"), "text").groupBy("block")

    def count(docs: pa.Table) -> pa.Table:
        rows, grams = find_grams(docs)
        keys, times = np.unique(grams, return_counts=True)
        # Key 0 is the n-gram of no words, which every pair holds once.
        keys, times = np.append(np.uint64(0), keys), np.append(len(rows), times)
        starts = np.arange(n_tables, dtype=np.uint64) * np.uint64((2**64 - 1) // n_tables)
        cuts = np.append(np.searchsorted(keys, starts), len(keys))
        parts = [(i, slice(cuts[i], cuts[i + 1])) for i in np.flatnonzero(np.diff(cuts))]
        return pa.table(
            {
                "part": pa.array([i for i, _ in parts], pa.int64()),
                "block": pa.array([docs["block"][0].as_py()] * len(parts), pa.int64()),
                "steps": pa.array([pack(np.diff(keys[p], prepend=np.uint64(0))) for _, p in parts], pa.binary()),
                "times": pa.array([pack(times[p]) for _, p in parts], pa.binary()),
            }
        )

    def add_up(asked: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpack(steps)) for steps in asked["steps"]]
        _, entry = np.unique(np.concatenate(keys), return_inverse=True)
        times = np.concatenate([unpack(t) for t in asked["times"]])
        in_corpus = np.bincount(entry, weights=times).astype(np.uint64)[entry]
        answers = np.split(in_corpus, np.cumsum([len(k) for k in keys])[:-1])
        return asked.select(["part", "block"]).append_column("in_corpus", pa.array([pack(a) for a in answers], pa.binary()))

    def score(docs: pa.Table, answers: pa.Table) -> pa.Table:
        rows, grams = find_grams(docs)
        _, entry = np.unique(grams, return_inverse=True)
        in_corpus = np.concatenate([unpack(a) for a in answers.sort_by("part")["in_corpus"]]).astype(np.int64)
        entry = entry.reshape(3, -1) + 1
        pair, first, last = in_corpus[entry]
        _, own, times = np.unique(rows * len(in_corpus) + entry[0], return_inverse=True, return_counts=True)
        elsewhere = pair - times[own]
        backed_off = np.log(BACKOFF) + np.log(last) - np.log(max(in_corpus[0], 1))
        logs = np.where(elsewhere > 0, np.log(np.maximum(elsewhere, 1)) - np.log(first), backed_off)
        n_pairs = np.bincount(rows, minlength=len(docs))
        mean = np.bincount(rows, weights=logs, minlength=len(docs)) / np.maximum(n_pairs, 1)
        return pa.table({"doc_id": docs["doc_id"], "n_pairs": n_pairs, "score": pa.array(mean, mask=n_pairs == 0)})

    counts = blocks.applyInArrow(count, "part long, block long, steps binary, times binary")
    answers = counts.groupBy("part").applyInArrow(add_up, "part long, block long, in_corpus binary")
    return blocks.cogroup(answers.groupBy("block")).applyInArrow(score, "doc_id long, n_pairs long, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backoff score of every document."""
    return backoff_scores(read_corpus(spark, data_dir))
