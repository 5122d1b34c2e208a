"""Find phrases whose words stand together far more often than apart, for each language.

A phrase is two or three neighbouring words of one piece of text; pieces end at
punctuation and line breaks. Cut in two, it scores a * a / (l * r), with a, l and r
the counts of the phrase and of its parts; its lowest-scoring cut counts. A phrase
that mostly occurs inside one longer candidate is dropped for it.

A phrase can't be more frequent than its words and shorter phrases. So the search
goes up by length:

1. Words are counted. Those used too rarely are in no phrase.
2. Neighbouring words that are all frequent, then triples of which both pairs are, are
   gathered by hash. Bit tables of fixed size tell tasks what is frequent; a bit that
   several phrases share lets more through, never less.
3. The frequent runs become candidates, which double-array tries of bounded size hold.
   The runs of words in the texts go to the trie that holds what begins like them. NumPy
   moves all runs through a trie together, word by word, and adds up how often each
   state is passed. Larger texts need more tries, but no run meets more than one.

Null texts are empty; a null language is ``und``. Words are 64-bit hashes of language
and word until the end. Rows count as often as they are repeated; ids aren't used. No
frequent phrase gives no row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkrec.llm.corpus import prepare_session, read_corpus
from sparkrec.llm.double_array import ABSENT, build
from sparkrec.llm.words import FOLDED_BYTES, IS_SPACE, Texts, find_words, mix, text_pieces
from sparkrec.storage import new_run_folder, write_and_reload

LEAST_COUNT = 10
MOST_WORDS = 3
INSIDE = 50  # per cent of its uses that a phrase may have inside one longer candidate
LISTED = 2000
UNKNOWN = "und"

# Bits of a table of frequent words or pairs (8 MB).
TABLE_BITS = 26
# Phrases in one trie, on average.
TRIE_PHRASES = 20_000
# Texts are read in pieces of about this size.
PIECE_BYTES = 1 << 18
# Tasks add counts up in portions of this many rows before handing them over.
HELD_ROWS = 500_000

IS_BREAK = np.zeros(256, dtype=bool)
IS_BREAK[[ord(c) for c in ".,;:!?\n\x0b\x0c\r"]] = True
IS_WORD = ~(IS_BREAK | IS_SPACE)
WORDS = [f"w{i}" for i in range(1, MOST_WORDS + 1)]


def spelled(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The words at these places, with A to Z lower-cased."""
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    data = texts.data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)]
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))


def keyed_words(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """For portions of ``lang`` and ``text``: languages, texts, word places, a key for each word, and whether the next word follows it in its piece."""
    for batch in batches:
        for rows, texts in text_pieces(batch, "text", PIECE_BYTES):
            found = find_words(texts, IS_WORD)
            langs = pc.fill_null(rows.column("lang").cast(pa.string()), UNKNOWN).dictionary_encode()
            names = [lang.encode() for lang in langs.dictionary.to_pylist()]
            ends = np.cumsum([0, *map(len, names)])
            # Mixed once more, so that a word and a language can't change places.
            seeds = mix(Texts(np.frombuffer(b"".join(names), dtype=np.uint8), ends).span_hashes(ends[:-1], ends[1:]))
            lang_of = langs.indices.to_numpy()[found.text_of]
            keys = mix(texts.span_hashes(found.starts, found.ends, FOLDED_BYTES) ^ seeds[lang_of]).view(np.int64)
            breaks = np.concatenate([[0], np.cumsum(IS_BREAK[texts.data])])
            follows = np.zeros(len(keys), dtype=bool)
            follows[:-1] = (breaks[found.ends[:-1]] == breaks[found.starts[1:]]) & (found.text_of[:-1] == found.text_of[1:])
            yield langs.dictionary.take(pa.array(lang_of)), texts, found, keys, follows


def added_up(tables: Iterable[pa.Table], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Sum ``n`` over rows with equal ``keys`` as far as memory allows."""
    total = lambda held: pa.concat_tables(held).group_by(keys, use_threads=False).aggregate([("n", "sum")]).rename_columns([*keys, "n"])
    held, rows = [], 0
    for table in tables:
        held.append(table)
        rows += len(table)
        if rows > HELD_ROWS:
            held = [total(held)]
            rows = len(held[0])
            if rows > HELD_ROWS // 2:
                yield from held[0].to_batches()
                held, rows = [], 0
    if held:
        yield from total(held).to_batches()


def count_words(docs: DataFrame) -> DataFrame:
    """``lang``, ``word``, its key ``w1`` and its uses ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def tables():
            for langs, texts, found, keys, _ in keyed_words(batches):
                distinct, first, n = np.unique(keys, return_index=True, return_counts=True)
                words = spelled(texts, found.starts[first], found.ends[first])
                yield pa.table({"lang": langs.take(pa.array(first)), "word": words.cast(pa.string()), "w1": distinct, "n": n})

        return added_up(tables(), ["lang", "word", "w1"])

    return docs.select("lang", "text").mapInArrow(run, "lang string, word string, w1 long, n long").groupBy("lang", "word", "w1").agg(F.sum("n").alias("n"))


def bit_table(frequent: DataFrame, key: Column) -> np.ndarray:
    """A table of ``2 ** TABLE_BITS`` bits with the bits of all ``key`` set."""
    slots = 1 << (TABLE_BITS - 6)
    marked = frequent.select(F.shiftrightunsigned(key, 6).bitwiseAND(slots - 1).cast("int").alias("slot"), key.bitwiseAND(63).cast("int").alias("bit"))
    # At most one row for each slot, whatever the size of the corpus.
    rows = marked.groupBy("slot").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toArrow()
    table = np.zeros(slots, dtype=np.int64)
    table[rows.column("slot").to_numpy()] = rows.column("bits").to_numpy()
    return table


def marked(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return (table[(keys >> 6) & (len(table) - 1)] >> (keys & 63)) & 1 == 1


def frequent_runs(docs: DataFrame, words: int, known: np.ndarray) -> DataFrame:
    """Keys of the runs of two or three words that are frequent, searched where the shorter ones are in ``known``."""
    names = WORDS[:words]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def tables():
            for _, _, _, keys, follows in keyed_words(batches):
                if words == 2:
                    usual = marked(known, keys)
                    at = np.flatnonzero(follows[:-1] & usual[:-1] & usual[1:])
                else:
                    usual = follows[:-1] & marked(known, keys[:-1] ^ (keys[1:].view(np.uint64) >> np.uint64(7)).view(np.int64))
                    at = np.flatnonzero(usual[:-1] & usual[1:])
                yield pa.table({name: keys[at + i] for i, name in enumerate(names)} | {"n": np.ones(len(at), np.int64)})

        return added_up(tables(), names)

    found = docs.select("lang", "text").mapInArrow(run, ", ".join(f"{name} long" for name in [*names, "n"]))
    return found.groupBy(*names).agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_COUNT).drop("n")


def text_runs(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """Each run of three words whose pairs are all in ``known``, and the first two where only they are (``w3`` is null), with its uses ``n``.

    Every place of the texts gives one run at most. Tasks add up their own, so a run may come once from each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def tables():
            for _, _, _, keys, follows in keyed_words(batches):
                pair = follows[:-1] & marked(known, keys[:-1] ^ (keys[1:].view(np.uint64) >> np.uint64(7)).view(np.int64))
                at = np.flatnonzero(pair)
                goes_on = np.append(pair, False)[at + 1]
                third = pa.array(np.append(keys, 0)[at + 2], mask=~goes_on)
                yield pa.table({"w1": keys[at], "w2": keys[at + 1], "w3": third, "n": np.ones(len(at), np.int64)})

        return added_up(tables(), WORDS)

    return docs.select("lang", "text").mapInArrow(run, ", ".join(f"{name} long" for name in [*WORDS, "n"]))


def count_in_trie(candidates: pa.Table, runs: pa.Table) -> pa.Table:
    """Move all ``runs`` through a trie of the ``candidates`` together, word by word, and add their uses up where they pass."""

    def keyed(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        there = np.stack([table.column(name).is_valid().to_numpy() for name in WORDS], axis=1)
        return there, np.stack([pc.fill_null(table.column(name), 0).to_numpy() for name in WORDS], axis=1)

    there, keys = keyed(candidates)
    if not len(keys):
        return pa.table({name: pa.array([], pa.int64()) for name in [*WORDS, "n"]})
    vocabulary = np.unique(keys[there])
    trie = build(np.where(there, np.searchsorted(vocabulary, keys), ABSENT), len(vocabulary))
    there, keys = keyed(runs)
    uses = runs.column("n").to_numpy()
    counts = np.zeros(len(trie.base), dtype=np.int64)
    at, states = np.arange(len(keys)), np.zeros(len(keys), dtype=np.int32)
    for i in range(len(WORDS)):
        key = keys[at, i]
        members = np.minimum(np.searchsorted(vocabulary, key), len(vocabulary) - 1)
        here, states = trie.step(states, np.where(there[at, i] & (vocabulary[members] == key), members, ABSENT))
        at = at[here]
        # Exact, as no phrase has 2 ** 53 uses.
        counts += np.bincount(states, weights=uses[at], minlength=len(counts)).astype(np.int64)
    ended = np.flatnonzero((counts > 0) & trie.ends)
    phrases = trie.sequences(ended, len(WORDS))
    columns = {name: pa.array(vocabulary[phrases[:, i]], mask=phrases[:, i] == ABSENT) for i, name in enumerate(WORDS)}
    return pa.table(columns | {"n": counts[ended]})


def count_phrases(runs: DataFrame, candidates: DataFrame, tries: int) -> DataFrame:
    """Uses ``n`` of each of the ``candidates`` (word keys ``w1`` to ``w3``, null after the last) in the ``runs`` of the texts.

    The first two words say which trie holds a phrase, so a run goes to a single trie, however many there are.
    """
    trie = F.pmod(F.xxhash64("w1", "w2"), F.lit(tries)).alias("trie")
    dealt = [rows.select(*columns, trie).groupBy("trie") for rows, columns in ((candidates, WORDS), (runs, [*WORDS, "n"]))]
    return dealt[0].cogroup(dealt[1]).applyInArrow(count_in_trie, ", ".join(f"{name} long" for name in [*WORDS, "n"]))


def frequent_phrases(docs: DataFrame, words: DataFrame, work_path: str) -> DataFrame:
    """``words`` (an array of word keys) and uses ``n`` of every frequent run of up to three words."""
    pairs = write_and_reload(frequent_runs(docs, 2, bit_table(words, F.col("w1"))), f"{work_path}/pairs")
    known = bit_table(pairs, F.col("w1").bitwiseXOR(F.shiftrightunsigned("w2", 7)))
    triples = frequent_runs(docs, 3, known)
    every = write_and_reload(pairs.unionByName(triples, allowMissingColumns=True), f"{work_path}/candidates")
    single = words.select(F.array("w1").alias("words"), "n")
    tries = -(-every.count() // TRIE_PHRASES)
    if not tries:
        return single
    counted = count_phrases(text_runs(docs, known), every, tries)
    return single.unionByName(counted.select(F.array_compact(F.array(*WORDS)).alias("words"), "n"))


def collocations(docs: DataFrame, work_path: str, listed: int = LISTED) -> DataFrame:
    """The first ``listed`` phrases of each ``lang``: ``rank``, ``phrase``, counts ``a``, ``l`` and ``r``, the language's words ``n`` and ``score`` in millionths."""
    prepare_session(docs.sparkSession)
    counted = write_and_reload(count_words(docs), f"{work_path}/words")
    words = counted.filter(F.col("n") >= LEAST_COUNT)
    runs = write_and_reload(frequent_phrases(docs, words, work_path), f"{work_path}/runs")
    phrases = runs.filter(F.size("words") > 1).withColumnRenamed("n", "a")

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"first": F.slice("words", F.lit(1), F.col("k")), "rest": F.slice("words", F.col("k") + 1, F.size("words") - F.col("k"))})
    part = lambda name, count: runs.select(F.col("words").alias(name), F.col("n").alias(count))
    cuts = cuts.join(part("first", "l"), "first").join(part("rest", "r"), "rest")
    whole = lambda name: F.col(name).cast("decimal(18,0)")
    cuts = cuts.withColumns({"over": whole("a") * whole("a") * F.lit(1_000_000).cast("decimal(7,0)"), "under": whole("l") * whole("r")})
    cuts = cuts.withColumn("score", F.expr("over div under"))
    scored = cuts.groupBy("words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    longer = phrases.filter(F.size("words") == MOST_WORDS).select("a", F.explode(F.array(F.slice("words", 1, 2), F.slice("words", 2, 2))).alias("words"))
    longer = longer.groupBy("words").agg(F.max("a").alias("inside"))
    kept = scored.join(longer, "words", "left").filter(F.coalesce(100 * F.col("inside") < INSIDE * F.col("a"), F.lit(True)))

    for i in range(MOST_WORDS):
        spelling = words.select(F.col("w1").alias("key"), F.col("word").alias(f"word{i}"), *([F.col("lang")] if not i else []))
        kept = kept.join(spelling, F.get("words", F.lit(i)) == F.col("key"), "left" if i > 1 else "inner").drop("key")
    kept = kept.select("lang", F.concat_ws(" ", *(f"word{i}" for i in range(MOST_WORDS))).alias("phrase"), "a", "cut.l", "cut.r", "cut.score", F.xxhash64("words").alias("spread"))
    # The first of each part of a language, then the first of those, so no task sorts a whole language.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    for group in (["lang", F.pmod("spread", F.lit(64))], ["lang"]):
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("long")).filter(F.col("rank") <= listed)
    totals = counted.groupBy("lang").agg(F.sum("n").alias("n"))
    return kept.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of all documents."""
    return collocations(read_corpus(spark, data_dir), new_run_folder(spark, "phrases"))
