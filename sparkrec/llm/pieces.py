"""Encode texts as SentencePiece ids and decode them again, without loss.

The pieces come from a SentencePiece model file. An Aho-Corasick automaton over
all pieces reads a text once and reports, at each position, every piece that ends
there (its output links); a Viterbi pass keeps the best score of reaching each
position. The best-scoring way through is the encoding.

A unigram model's scores are used as they are. A merge (BPE) model has ranks
instead; its r-th piece gets the log probability that Zipf's law gives the r-th
most frequent one, so the ids are the most likely pieces, not the result of merging.

Characters without a piece become byte pieces, as does the character that stands
for a space inside pieces when a text has it. Null texts have null ids, empty
texts none but the leading space.
"""

from __future__ import annotations

import math
import os
import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from sparkrec.llm.corpus import prepare_session, read_corpus

SPACE = "▁"  # how pieces write a space
MODEL_FILE = "piece_bpe_32k.model"
# A word with its spaces; no piece reaches over the end of one.
CHUNKS = re.compile(r" *[^ \n]+| +|\n")
# How many chunks a Python worker remembers the ids of, and how long they may be.
REMEMBERED, REMEMBERED_CHARS = 200_000, 40
# Log probability that an unknown character has below the rarest piece.
UNKNOWN_PENALTY = 10.0

NORMAL, USER_DEFINED, BYTE = 1, 4, 6  # piece types of the model format
MERGE_MODEL = 2


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by id (None for control ids), their scores, and the ids of single bytes."""

    pieces: tuple[bytes | None, ...]
    scores: tuple[float, ...]
    first_byte: int


def read_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Read a model file; the default is ``MODEL_FILE`` in the folder that TOKENIZER_DIR names."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        model.ParseFromString(file.read())
    pieces, scores, byte_ids = [], [], []
    ranks = sorted((-p.score, i) for i, p in enumerate(model.pieces) if p.type == NORMAL)
    rank = {i: r for r, (_, i) in enumerate(ranks, 1)}
    spread = math.log(len(ranks) or 1) or 1.0
    merges = model.trainer_spec.model_type == MERGE_MODEL
    for i, p in enumerate(model.pieces):
        if p.type == BYTE:
            byte_ids.append(i)
            pieces.append(bytes([int(p.piece[3:5], 16)]))
        else:
            pieces.append(p.piece.encode() if p.type in (NORMAL, USER_DEFINED) else None)
        scores.append(-math.log(rank[i] * spread) if merges and i in rank else p.score)
    if len(byte_ids) != 256 or byte_ids[-1] - byte_ids[0] != 255:
        raise ValueError("the model has no byte pieces, so it can't encode every text")
    if any(re.search(f"[^{SPACE}]{SPACE}|\n| ", p.piece) for p in model.pieces if p.type in (NORMAL, USER_DEFINED)):
        raise ValueError("the model has pieces that reach over spaces or line ends")
    return Vocabulary(tuple(pieces), tuple(scores), byte_ids[0])


class Encoder(dict):
    """Ids of text chunks; remembers those of short ones."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.automaton = ahocorasick.Automaton()
        scores = vocabulary.scores
        is_byte = range(vocabulary.first_byte, vocabulary.first_byte + 256)
        for i, piece in enumerate(vocabulary.pieces):
            if piece and i not in is_byte:
                text = piece.decode()
                self.automaton.add_word(text, (len(text), scores[i], i))
        self.automaton.make_automaton()
        self.unknown = min(scores) - UNKNOWN_PENALTY
        self.bytes_of = [p.replace(SPACE.encode(), b" ") if p and i not in is_byte else p or b"" for i, p in enumerate(vocabulary.pieces)]

    def best_pieces(self, text: str) -> list[int]:
        """The pieces of ``text`` (spaces already written as in pieces) with the greatest total score."""
        best = [0.0] + [-math.inf] * len(text)
        size_of, id_of = [1] * (len(text) + 1), [-1] * (len(text) + 1)
        done = 0
        for last, (size, score, piece) in self.automaton.iter(text):
            while done < last:  # positions before this piece's end are final but for unknown characters
                done += 1
                if best[done] == -math.inf:
                    best[done] = best[done - 1] + self.unknown
            total = best[last + 1 - size] + score
            if total > best[last + 1]:
                best[last + 1], size_of[last + 1], id_of[last + 1] = total, size, piece
        ids: list[int] = []
        at = len(text)
        while at:
            if id_of[at] >= 0:
                ids.append(id_of[at])
            else:
                ids += [self.vocabulary.first_byte + b for b in reversed(text[at - 1].encode("utf-8", "surrogatepass"))]
            at -= size_of[at]
        return ids[::-1]

    def __missing__(self, chunk: str) -> list[int]:
        if SPACE in chunk:
            plain = [self[part] if part else [] for part in chunk.split(SPACE)]
            literal = [self.vocabulary.first_byte + b for b in SPACE.encode()]
            return list(chain.from_iterable([plain[0], *(literal + p for p in plain[1:])]))
        ids = self.best_pieces(chunk.replace(" ", SPACE))
        if len(chunk) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.__getitem__, CHUNKS.findall(" " + text))))

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "surrogatepass")[1:]


@lru_cache(maxsize=1)
def encoder_for(vocabulary: Vocabulary) -> Encoder:
    """One encoder for each Python worker."""
    return Encoder(vocabulary)


def with_pieces(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", name: str = "pieces") -> DataFrame:
    """The input with the piece ids of its texts as a further column."""
    shared = prepare_session(docs.sparkSession).sparkContext.broadcast(vocabulary)

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        encoder = encoder_for(shared.value)
        return texts.map(encoder.encode, na_action="ignore")

    # Marked so that Spark encodes once, however often the column is used afterwards.
    return docs.withColumn(name, encode.asNondeterministic()(F.col(text)))


def decoded(spark: SparkSession, pieces: Column, vocabulary: Vocabulary) -> Column:
    """The texts of columns of piece ids."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        encoder = encoder_for(shared.value)
        return ids.map(lambda found: encoder.decode(found.tolist()), na_action="ignore")

    return decode(pieces)


def document_pieces(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The piece ids of every document, and whether they decode to its exact text."""
    vocabulary = read_vocabulary(model_path)
    encoded = with_pieces(read_corpus(spark, data_dir).select("doc_id", "text"), vocabulary)
    restored = encoded.withColumn("decoded", decoded(spark, F.col("pieces"), vocabulary))
    return restored.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", F.col("decoded").eqNullSafe(F.col("text")).alias("restored"))
