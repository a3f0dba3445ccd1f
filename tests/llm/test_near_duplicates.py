import random
from collections import Counter

import numpy as np

from blotter.llm import near_duplicates
from blotter.llm.near_duplicates import connected, near_duplicate_classes, signatures
from tests.llm.rows import documents


def bag(text):
    words = (text or "").lower().split()
    return Counter(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else Counter()


def brute_force(texts):
    """Classes from comparing all pairs."""
    label = list(range(len(texts)))
    bags = [bag(t) for t in texts]
    for a in range(len(texts)):
        for b in range(a):
            both = sum((bags[a] & bags[b]).values())
            if (texts[a] or "") == (texts[b] or "") or both and both >= 0.8 * sum((bags[a] | bags[b]).values()):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    return label


def near_copies(seed=2):
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(500)]
    texts = []
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.randint(40, 300))]
        for _ in range(rng.randint(1, 8)):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    # A chain whose ends aren't alike, repeated lines of different length, and odd rows.
    chain = [rng.choice(words) for _ in range(100)]
    texts += [" ".join(chain[k * 6 : k * 6 + 70]) for k in range(5)]
    texts += ["a b c d e f " * n for n in (10, 11, 20, 40)]
    return texts + ["short text", "Short  text", None, "", " ", "one", texts[0], texts[0]]


def test_equals_comparing_all_pairs(spark):
    texts = near_copies()
    rows = near_duplicate_classes(documents(spark, texts)).collect()
    assert [r.class_id for r in sorted(rows, key=lambda r: r.doc_id)] == brute_force(texts)


def test_texts_apart_from_a_large_class_are_not_compared_with_all_of_it(spark, monkeypatch):
    rng = random.Random(5)
    base, texts = [f"w{k}" for k in range(100)], []
    for k in range(120):  # one changed word keeps a copy alike, four far apart don't
        copy = list(base)
        for at in [rng.randrange(100)] if k % 2 else range(rng.randrange(8, 20), 100, 22):
            copy[at] = f"x{k}y{at}"
        texts.append(" ".join(copy))
    compared, overlap = spark.sparkContext.accumulator(0), near_duplicates._overlap

    def counted(batches):
        for batch in batches:
            compared.add(batch.num_rows)
            yield from overlap(iter([batch]))

    monkeypatch.setattr(near_duplicates, "_overlap", counted)
    rows = near_duplicate_classes(documents(spark, texts)).collect()
    assert [r.class_id for r in sorted(rows, key=lambda r: r.doc_id)] == brute_force(texts)
    assert compared.value < 12 * len(texts)


def test_signature_estimates_weighted_similarity():
    rng = np.random.default_rng(4)
    agree = []
    for _ in range(60):
        items = rng.integers(0, 1 << 62, 30).astype(np.uint64)
        a, b = rng.integers(1, 9, 30), rng.integers(1, 9, 30)
        rows = np.repeat([0, 1], [a.sum(), b.sum()])
        first = signatures(rows, np.concatenate([np.repeat(items, a), np.repeat(items, b)]), 2)
        agree.append((first[0] == first[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(agree)) < 0.015


def test_components(spark):
    edges = [(k, k + 1) for k in range(30)] + [(100, 90), (90, 95), (50, 60), (7, 7)]
    out = {r.node: r.label for r in connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert out == {**{k: 0 for k in range(1, 31)}, 95: 90, 100: 90, 60: 50}


def test_stars_are_stored_once(spark, monkeypatch):
    stored, cut = [], near_duplicates.cut_lineage
    monkeypatch.setattr(near_duplicates, "cut_lineage", lambda df, name: (stored.append(name), cut(df, name))[1])
    edges = [(k, 0) for k in range(1, 9)] + [(20, 10)]
    out = {r.node: r.label for r in connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert out == {**dict.fromkeys(range(1, 9), 0), 20: 10}
    assert stored == ["links"]


def test_ids_and_empty_table(spark):
    docs = documents(spark, ["a b c d e f", "x", "a b c d e f", "y"], ids=[None, None, 5, 3])
    rows = {(r.doc_id, r.class_id) for r in near_duplicate_classes(docs).collect()}
    assert rows == {(None, 5), (None, None), (5, 5), (3, 3)}
    assert near_duplicate_classes(docs.limit(0)).count() == 0
