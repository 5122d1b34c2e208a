"""Similar vectors, vector clusters and phrases against brute-force versions, on rows made up for the tests."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from sparkrec.llm import phrases, similar_vectors, vector_clusters
from sparkrec.llm.double_array import ABSENT, build

VECTORS = "vec_id long, embedding array<float>, label int, cluster string"


@pytest.fixture
def work(tmp_path):
    return str(tmp_path / "work")


def vector_table(spark, vectors):
    return spark.createDataFrame([(i, v, 0, "given") for i, v in enumerate(vectors)], VECTORS)


def near(rng, centre, noise, count):
    found = centre + noise * rng.normal(size=(count, len(centre))) / np.sqrt(len(centre))
    return (found / np.linalg.norm(found, axis=1, keepdims=True)).astype(np.float32)


def odd_vectors(length):
    nan, inf = float("nan"), float("inf")
    return [None, [], [0.0] * length, [None] + [1.0] * (length - 1), [nan] + [1.0] * (length - 1), [inf] + [1.0] * (length - 1)]


def test_similar_vectors_equal_brute_force(spark, work):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(8, 64))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    # A tight group, one spread over the threshold, copies, pairs, and unrelated vectors.
    groups = [near(rng, centres[0], 0.15, 120), near(rng, centres[1], 0.45, 60), np.repeat(near(rng, centres[2], 0.1, 3), 40, axis=0)]
    groups += [near(rng, c, 0.2, 2) for c in centres[3:]] + [rng.normal(size=(300, 64)).astype(np.float32)]
    usual = np.concatenate(groups)[rng.permutation(sum(map(len, groups)))]
    vectors = [*odd_vectors(64), [2.0, 1.0], [4.0, 2.0], [-2.0, 1.0], *usual.tolist()]
    found = {r.vec_id: r for r in similar_vectors.linked_vectors(vector_table(spark, vectors), work).collect()}
    units = usual.astype(float) / np.linalg.norm(usual.astype(float), axis=1, keepdims=True)
    linked = np.zeros((len(vectors), len(vectors)), dtype=bool)
    linked[9:, 9:] = units @ units.T >= similar_vectors.COSINE
    linked[6, 7] = linked[7, 6] = True
    np.fill_diagonal(linked, False)
    component = np.arange(len(vectors))
    for _ in vectors:
        component = np.minimum(component, np.where(linked, component, len(vectors)).min(axis=1))
    assert [found[i].n_links for i in range(len(vectors))] == linked.sum(axis=1).tolist()
    assert [found[i].component_id for i in range(len(vectors))] == component.tolist()


def test_clusters_equal_brute_force(spark, work):
    rng = np.random.default_rng(6)
    usual = rng.normal(size=(90, 8)).round(2)
    vectors = [*odd_vectors(8), [1.0] * 7, *usual.tolist(), *usual[:20].tolist()]
    table = vector_table(spark, vectors)
    found = {r.vec_id: r for r in vector_clusters.cluster_vectors(table, work, centroids=5, rounds=3, dimensions=8).collect()}
    ids = np.array([2, *range(7, len(vectors))])
    rows = np.floor(256 * np.array([vectors[i] for i in ids], dtype=np.float32).astype(float)).astype(int)
    first = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"{vector_clusters.SEED}:{ids[i]}".encode()).hexdigest())[:5]
    centres = rows[first]
    apart = lambda: ((rows[:, None] - centres) ** 2).sum(axis=2)
    for _ in range(3):
        nearest = apart().argmin(axis=1)
        for k in set(nearest):
            centres[k] = rows[nearest == k].sum(axis=0) // (nearest == k).sum()
    nearest, distance = apart().argmin(axis=1), apart().min(axis=1)
    assert sorted(found) == ids.tolist()
    for i, k, d in zip(ids, nearest, distance):
        digest = hashlib.sha256(",".join(map(str, centres[k])).encode()).hexdigest()
        assert tuple(found[i])[1:] == (k, d, distance[nearest == k].sum(), distance.sum(), digest)


def test_no_vectors_and_fewer_than_centroids(spark, work):
    empty = vector_table(spark, [v for v in odd_vectors(8) if v != [0.0] * 8] + [None])
    assert vector_clusters.cluster_vectors(empty, work + "a", dimensions=8).count() == 0
    assert similar_vectors.linked_vectors(empty, work + "b").filter("n_links = 0 and component_id = vec_id").count() == 6
    assert similar_vectors.linked_vectors(empty.filter("vec_id < 0"), work + "c").count() == 0
    few = vector_clusters.cluster_vectors(vector_table(spark, [[1.0] * 8, [2.0] * 8]), work + "d", dimensions=8).collect()
    assert {r.distance for r in few} == {0} and len({r.cluster for r in few}) == 2


def test_trie_finds_its_sequences_and_no_others():
    rng = np.random.default_rng(2)
    rows = np.minimum(rng.zipf(1.3, size=(5000, 3)), 700) - 1
    rows[np.arange(3) >= rng.integers(1, 4, 5000)[:, None]] = ABSENT
    rows = np.unique(rows, axis=0)
    trie = build(rows, 700)
    for sequences, known in ((rows, True), (rng.integers(0, 700, (3000, 3)), None)):
        at, states = np.arange(len(sequences)), np.zeros(len(sequences), dtype=np.int32)
        ends = np.zeros(len(sequences), dtype=np.int32)
        for k in range(3):
            here, states = trie.step(states, sequences[at, k])
            at = at[here]
            ends[at] = states
        whole = np.zeros(len(sequences), dtype=bool)
        whole[at] = trie.ends[states]
        if known:
            assert (trie.sequences(ends, 3) == rows).all() and trie.ends[ends].all()
        else:
            given = set(map(tuple, rows))
            assert whole.tolist() == [tuple(s) in given for s in sequences]


def test_phrases_equal_brute_force(spark, work, monkeypatch):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", 40)  # several tries and passes
    rng = np.random.default_rng(8)
    vocabulary = ["New", "york", "city", "en", "de", "é", "漢字", "a b", "the", "of"]
    texts = [None, "", " .\n", "x" * 100_000, "New York City. " * 30, "de en " * 20]
    for _ in range(150):
        words = [vocabulary[i] for i in np.minimum(rng.zipf(1.4, 60), 10) - 1]
        texts.append("".join(w + str(rng.choice([" ", "  ", "\t", ", ", ".", "\r\n"], p=[0.8, 0.05, 0.05, 0.04, 0.03, 0.03])) for w in words))
    langs = [["en", "de", None][i % 3] for i in range(len(texts))]
    docs = spark.createDataFrame([(1, t, lang, 5) for t, lang in zip(texts, langs)], "doc_id long, text string, lang string, n long")
    found = [tuple(r) for r in phrases.collocations(docs, work, listed=25).orderBy("lang", "rank").collect()]

    counts, total = defaultdict(Counter), Counter()
    for text, lang in zip(texts, langs):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    expected = []
    for lang, n in sorted(counts.items()):
        frequent = {p: a for p, a in n.items() if len(p) > 1 and a >= 10}
        rows = []
        for p, a in frequent.items():
            if any(100 * b >= 50 * a for q, b in frequent.items() if len(q) == 3 and len(p) == 2 and p in (q[:2], q[1:])):
                continue
            score, k = min((10**6 * a * a // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        expected += [(lang, i, r[2].decode(), -r[1], r[3], r[4], total[lang], -r[0]) for i, r in enumerate(sorted(rows)[:25], 1)]
    assert found == expected and len(expected) > 30


def test_no_phrases(spark, work):
    docs = spark.createDataFrame([("one two three", "en")], "text string, lang string")
    assert phrases.collocations(docs, work + "a").count() == 0
    assert phrases.collocations(docs.filter("lang is null"), work + "b").count() == 0


def test_more_tries_do_not_mean_more_passes_over_the_texts(spark, work, monkeypatch):
    docs = spark.createDataFrame([("a b c d e f g h i j", "en")] * 12, "text string, lang string")
    portions, read = phrases.keyed_words, []
    for size in (1, 1000):
        seen = spark.sparkContext.accumulator(0)
        monkeypatch.setattr(phrases, "TRIE_PHRASES", size)
        monkeypatch.setattr(phrases, "keyed_words", lambda batches, seen=seen: (seen.add(1) or portion for portion in portions(batches)))
        assert phrases.collocations(docs, f"{work}{size}").count() == 8
        read.append(seen.value)
    assert read[0] == read[1] > 0
