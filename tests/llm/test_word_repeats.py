import re

from blotter.llm.word_repeats import remove_repeated_words
from tests.llm.rows import documents, repeating_texts

LAST = 1 << 63


def brute_force(rows, k):
    """Removal by comparing every window with every earlier one."""
    words = [(LAST if i is None else i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, w in words:
        for s in range(len(w) - k + 1):
            key = tuple(w[s : s + k])
            first[key] = min(first.get(key, (i, s)), (i, s))
    out = []
    for (doc_id, _), (i, w) in zip(rows, words, strict=True):
        gone = set()
        for s in range(len(w) - k + 1):
            if first[tuple(w[s : s + k])] < (i, s):
                gone.update(range(s, s + k))
        out.append((doc_id, len(w), len(gone), " ".join(x for n, x in enumerate(w) if n not in gone)))
    return sorted(out, key=str)


def removed(spark, texts, ids=None, window=20):
    docs = documents(spark, texts, ids)
    rows = remove_repeated_words(docs, window).collect()
    return sorted([(r.doc_id, r.n_words, r.n_removed, r.text) for r in rows], key=str)


def test_equals_brute_force(spark):
    texts = repeating_texts()
    for window in (20, 7):
        found = removed(spark, texts, window=window)
        assert found == brute_force(list(enumerate(texts)), window)
    assert any(0 < gone < n for _, n, gone, _ in found)


def test_repeated_and_missing_ids(spark):
    texts = repeating_texts(seed=5, n=12)
    ids = [None if k % 5 == 0 else k // 2 for k in range(len(texts))]
    assert removed(spark, texts, ids) == brute_force(list(zip(ids, texts, strict=True)), 20)


def test_empty_table(spark):
    assert removed(spark, []) == []
