import math
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from blotter.llm.text_scores import ORDER, byte_runs, count_words, run_scores, score_texts, train_byte_model
from tests.llm.rows import documents, repeating_texts


def symbols(text):
    data = re.sub(r"[A-Z]", lambda m: m[0].lower(), text or "").encode()
    return [0xFE] * ORDER + [*data, 0xFF]


def brute_force(train, text):
    """PPM with escapes and exclusion, byte by byte over dictionaries."""
    counts = {}
    for t in train:
        s = symbols(t)
        for k in range(ORDER, len(s)):
            for order in range(ORDER + 1):
                counts.setdefault(tuple(s[k - order : k]), Counter())[s[k]] += 1
    s, total = symbols(text), 0.0
    for k in range(ORDER, len(s)):
        excluded = set()
        for order in range(ORDER, -1, -1):
            left = {c: n for c, n in counts.get(tuple(s[k - order : k]), {}).items() if c not in excluded}
            if not left:
                continue
            mass = sum(left.values()) + len(left)
            if s[k] in left:
                total += math.log10(left[s[k]] / mass)
                break
            total += math.log10(len(left) / mass)
            excluded |= set(left)
        else:
            total -= math.log10(max(1, 256 - len(excluded)))
    return total


def test_equals_brute_force(spark):
    texts = [*repeating_texts(n=15), "UPPER Case é"]
    docs = documents(spark, texts)
    train = docs.where("doc_id % 3 != 0")
    rows = {r.doc_id: r for r in score_texts(docs, train_byte_model(train), count_words(train)).collect()}
    words = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub(r"[A-Z]", lambda m: m[0].lower(), t or ""))
    trained = [t for k, t in enumerate(texts) if k % 3]
    counts = Counter(w for t in trained for w in [*words(t), None])
    n = sum(counts.values())
    for k, text in enumerate(texts):
        tokens = [*words(text), None]
        base = sum(math.log10((counts[w] + 1) / (n + len(counts) + 1)) for w in tokens)
        assert (rows[k].n_tokens, rows[k].train_tokens) == (len(tokens), n)
        assert rows[k].n_known == sum(counts[w] > 0 for w in tokens)
        assert math.isclose(rows[k].base_score, base, rel_tol=1e-9)
        assert math.isclose(rows[k].score, brute_force(trained, text), rel_tol=1e-9), text


def test_probabilities_sum_to_one():
    data = np.frombuffer(b"abracadabra abacus" * 3, np.uint8)
    runs, n = np.unique(byte_runs(data, np.array([0, len(data)]))[0], return_counts=True)
    low, at = np.unique(runs & np.uint64(0xFFFF), return_inverse=True)
    low = low, np.bincount(at, n).astype(float)
    for context in (b"cabra", b"zzzra", b"zzzzz"):
        asked = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], np.uint64)
        same = (runs >> np.uint64(8)) & np.uint64(0xFFFF) == int.from_bytes(context[-2:], "big")
        assert math.isclose((10 ** run_scores(runs[same], n[same].astype(float), low, asked)).sum(), 1, rel_tol=1e-9)


def test_without_training_texts(spark):
    docs = documents(spark, ["a b", None])
    none = docs.where(F.lit(False))
    rows = score_texts(docs, train_byte_model(none), count_words(none)).collect()
    assert {(r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in rows} == {(0, 3, 0, 0.0), (1, 1, 0, 0.0)}
    assert score_texts(none, train_byte_model(docs), count_words(docs)).count() == 0


def test_folds_follow_the_id(spark):
    from blotter.llm.text_scores import is_held_out

    rows = spark.range(50).select("id", is_held_out(F.col("id"), 7).alias("out")).collect()
    assert all(r.out == (zlib.crc32(str(r.id).encode()) % 7 == 2) for r in rows)
