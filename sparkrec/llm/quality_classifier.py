"""A text quality classifier that learns from rules of thumb instead of labels.

Several labellers each vote good, bad or nothing on a document. Their votes
overlap and err, so expectation-maximisation estimates how often each one is
right, from the counts of all vote patterns in the corpus; the patterns are few,
however many documents there are. The resulting chance that a document is good
then trains a linear scorer over hashed byte triplets, which also judges what no
labeller speaks about.

The scorer is fitted on about ``SAMPLE_ROWS`` documents, those with the least
hashed ids; votes, estimates and scores cover every document. Null and empty
texts get no votes; they score by the scorer's constant alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.llm.corpus import prepare_session, read_corpus
from sparkrec.llm.quality_rules import count_text
from sparkrec.llm.words import Texts, Words, find_words, per_text, text_pieces

SAMPLE_ROWS = 8000
FEATURES = 1024
MIN_WORDS = 5  # labellers don't speak about shorter texts

# Frequent short words of English, German, French and Spanish.
FUNCTION_WORDS = (
    "the of and to in is that for on with as are this be "
    "der die das und in zu den mit von ist nicht auf ein eine "
    "le la les de des et en un une que pour dans du au "
    "el los las y que por con del se una para es"
).split()

# Each labeller's measure, the value up to which it votes good (None: it never does) and that from which it votes
# bad. For the measures in FALLING it is the other way round.
LABELLERS: dict[str, tuple[float | None, float]] = {
    "symbol_share": (None, 0.03),
    "capital_share": (None, 0.35),
    "exclamations_per_word": (None, 0.2),
    "separators_per_word": (None, 0.1),
    "repeated_share": (None, 0.7),
    "same_neighbour_share": (None, 0.2),
    "function_word_share": (0.12, 0.04),
    "plain_word_share": (0.8, 0.5),
}
FALLING = {"function_word_share", "plain_word_share"}
BAD, SILENT, GOOD = 0, 1, 2

_text = np.frombuffer(" ".join(FUNCTION_WORDS).encode(), np.uint8)
_spans = find_words(Texts(_text, np.array([0, len(_text)])))
FUNCTION_HASHES = np.unique(Texts(_text, np.array([0, len(_text)])).span_hashes(_spans.starts, _spans.ends))
BYTES = np.arange(256)
IS_CAPITAL = (BYTES >= 65) & (BYTES <= 90)
IS_LETTER = IS_CAPITAL | ((BYTES >= 97) & (BYTES <= 122)) | (BYTES >= 128)


def follows_itself(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Flags of words that equal the word before them in the same text."""
    same = np.zeros(len(hashes), dtype=bool)
    same[1:] = hashes[1:] == hashes[:-1]
    same[words.first[:-1][words.counts > 0]] = False
    return same


def measures(texts: Texts) -> dict[str, np.ndarray]:
    """The measure of each labeller for each text."""
    words = find_words(texts)
    n = np.maximum(words.counts, 1)
    counts = count_text(texts)
    hashes = texts.span_hashes(words.starts, words.ends)
    letters = texts.count(IS_LETTER[texts.data])
    known = np.isin(hashes, FUNCTION_HASHES)
    # Plain words are letters, with at most one other character at the end.
    is_letter = np.concatenate([[0], np.cumsum(IS_LETTER[texts.data])])
    plain = is_letter[words.ends] - is_letter[words.starts] >= np.maximum(words.ends - words.starts - 1, 1)
    # A word said again right away is no sign of prose.
    same = follows_itself(words, hashes)
    share = lambda flags: np.bincount(words.text_of[flags], minlength=len(texts)) / n
    return {
        "symbol_share": counts["n_symbols"] / np.maximum(counts["word_chars"], 1),
        "capital_share": texts.count(IS_CAPITAL[texts.data]) / np.maximum(letters, 1),
        "exclamations_per_word": texts.count(texts.data == ord("!")) / n,
        "separators_per_word": texts.count(texts.data == ord("|")) / n,
        "repeated_share": counts["n_repeat_words"] / n,
        "same_neighbour_share": share(same),
        "function_word_share": share(known & ~same),
        "plain_word_share": share(plain & ~same),
    } | {"n_words": words.counts}


def vote(texts: Texts) -> np.ndarray:
    """All votes on each text as one number, a base-3 digit for each labeller."""
    found = measures(texts)
    pattern = np.zeros(len(texts), dtype=np.int64)
    for k, (name, (good, bad)) in enumerate(LABELLERS.items()):
        x, sign = found[name], -1 if name in FALLING else 1
        votes = np.where(sign * x >= sign * bad, BAD, SILENT)
        if good is not None:
            votes = np.where(sign * x <= sign * good, GOOD, votes)
        pattern += np.where(found["n_words"] < MIN_WORDS, SILENT, votes) * 3**k
    return pattern


def digits(patterns: np.ndarray) -> np.ndarray:
    return patterns[:, None] // 3 ** np.arange(len(LABELLERS)) % 3


def estimate_labels(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """The chance of being good for each vote pattern, and each labeller's accuracy when it speaks.

    Starts from the majority of votes. Given a document's true class, labellers are
    taken as independent, and silence says nothing.
    """
    votes = digits(patterns)
    good, bad = votes == GOOD, votes == BAD
    spoke = np.maximum(((good | bad) * counts[:, None]).sum(axis=0), 1e-9)
    chance = (good.sum(axis=1) + 1.0) / ((good | bad).sum(axis=1) + 2.0)
    accuracy = np.zeros(votes.shape[1])
    for _ in range(rounds):
        prior = np.clip((chance @ counts + 1) / (counts.sum() + 2), 1e-3, 1 - 1e-3)
        right = ((chance[:, None] * good + (1 - chance[:, None]) * bad) * counts[:, None]).sum(axis=0)
        # A labeller is better than chance and never sure.
        update = np.clip(right / spoke, 0.5, 0.99)
        weight = np.log(update / (1 - update))
        chance = 1 / (1 + np.exp(-(np.log(prior / (1 - prior)) + (good * weight).sum(axis=1) - (bad * weight).sum(axis=1))))
        settled, accuracy = np.abs(update - accuracy).max(initial=0) < 1e-6, update
        if settled:
            break
    return chance, accuracy


def features(texts: Texts) -> Iterator[np.ndarray]:
    """Hashed frequencies of each text's byte triplets and of its repeated words, scaled to length 1."""
    words = find_words(texts)
    same = follows_itself(words, texts.span_hashes(words.starts, words.ends))
    repeats = per_text(same * (words.ends - words.starts), words.first)
    data = texts.data.astype(np.uint32)
    hashed = np.zeros(len(data), dtype=np.uint32)
    if len(data) > 2:
        hashed[:-2] = (data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)) * np.uint32(0x9E3779B1)
    hashed >>= np.uint32(32 - FEATURES.bit_length() + 1)
    for a, b, repeated in zip(texts.offsets, texts.offsets[1:], repeats):
        counts = np.bincount(hashed[a : max(a, b - 2)], minlength=FEATURES)
        counts[0] += repeated
        found = np.sqrt(counts)
        yield found / max(np.linalg.norm(found), 1.0)


@dataclass(frozen=True)
class Scorer:
    weights: np.ndarray
    constant: float

    def score(self, texts: Texts) -> np.ndarray:
        """The chance of each text being good."""
        return 1 / (1 + np.exp(-np.clip([x @ self.weights + self.constant for x in features(texts)], -50, 50)))


def fit_scorer(x: np.ndarray, chance: np.ndarray, rounds: int = 300, penalty: float = 1e-5) -> Scorer:
    """Logistic regression on soft labels, by accelerated gradient steps."""
    if not len(x):
        return Scorer(np.zeros(FEATURES), 0.0)
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    at = ahead = np.zeros(x.shape[1])
    # Rows have length 1 and a constant 1, so the loss curves by a half at most.
    for k in range(rounds):
        gradient = x.T @ (1 / (1 + np.exp(-x @ ahead)) - chance) / len(x) + penalty * ahead
        moved = ahead - 2.0 * gradient
        ahead = moved + k / (k + 3) * (moved - at)
        at = moved
    return Scorer(at[:-1], float(at[-1]))


def _voted(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_pieces(batch, "text"):
                yield pa.RecordBatch.from_arrays([pa.array(vote(texts))], names=["pattern"])

    return docs.select("text").mapInArrow(run, "pattern long")


def train(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[Scorer, dict[str, float]]:
    """A fitted scorer and the estimated accuracy of each labeller."""
    prepare_session(docs.sparkSession)
    # One row for each vote pattern: 3 to the number of labellers at most.
    counted = _voted(docs).groupBy("pattern").count().orderBy("pattern").toPandas()
    patterns = counted["pattern"].to_numpy(np.int64)
    chance, accuracy = estimate_labels(patterns, counted["count"].to_numpy(np.float64))

    place = F.xxhash64("doc_id")
    last = docs.select(place.alias("place")).orderBy("place").limit(sample_rows).agg(F.max("place")).first()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_pieces(batch, "text"):
                rows = [x.astype(np.float32).tobytes() for x in features(texts)]
                yield pa.RecordBatch.from_arrays([pa.array(vote(texts)), pa.array(rows, pa.binary())], names=["pattern", "features"])

    sample = docs.filter(place <= F.lit(last)).select("text").mapInArrow(run, "pattern long, features binary").toPandas()
    x = np.frombuffer(b"".join(sample["features"]), np.float32).reshape(len(sample), FEATURES)
    found = np.searchsorted(patterns, sample["pattern"].to_numpy(np.int64))
    return fit_scorer(x, chance[found]), dict(zip(LABELLERS, accuracy.tolist()))


def with_scores(docs: DataFrame, scorer: Scorer, name: str = "quality") -> DataFrame:
    """The input with the chance of being good as a further column."""
    prepare_session(docs.sparkSession)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string(), from_pandas=True)], names=["text"])
        return pd.Series(np.concatenate([scorer.score(t) for _, t in text_pieces(batch, "text")] or [np.zeros(0)]))

    return docs.withColumn(name, score(F.col("text")))


def good_enough(quality: Column) -> Column:
    """In doubt a document stays."""
    return quality >= 0.25


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = read_corpus(spark, data_dir)
    scorer, _ = train(docs)
    return with_scores(docs.select("doc_id", "text"), scorer).select("doc_id", "quality", good_enough(F.col("quality")).alias("kept"))
