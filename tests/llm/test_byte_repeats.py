import numpy as np
import pytest

from blotter.llm.byte_repeats import remove_repeated_bytes
from blotter.llm.suffixes import common_prefixes, suffix_array
from tests.llm.rows import documents, repeating_texts

LAST = 1 << 63


@pytest.mark.parametrize("text", [b"", b"a", b"aa", b"banana", b"mississippi" * 9, b"abab" * 40 + b"aab", b"a" * 200, bytes(range(256)) * 2])
def test_suffix_array(text):
    data = np.frombuffer(text, np.uint8)
    found = suffix_array(data)
    assert found.tolist() == sorted(range(len(text)), key=lambda k: text[k:])
    prefixes = common_prefixes(data, found, 50)
    for a, b in zip(found[:-1], found[1:], strict=True):
        shared = next((n for n in range(len(text) - max(a, b)) if text[a + n] != text[b + n]), len(text) - max(a, b))
        assert prefixes[b] == min(shared, 50)


def test_suffix_array_of_random_strings():
    draws = np.random.default_rng(1)
    for size in (3, 30, 300, 1500):
        for letters in (2, 3, 26):
            text = draws.integers(0, letters, size).astype(np.uint8)
            raw = text.tobytes()
            assert suffix_array(text).tolist() == sorted(range(size), key=lambda k: raw[k:])


def brute_force(rows, k):
    data = [(LAST if i is None else i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, t in data:
        for s in range(len(t) - k + 1):
            first[t[s : s + k]] = min(first.get(t[s : s + k], (i, s)), (i, s))
    out = []
    for (doc_id, _), (i, t) in zip(rows, data, strict=True):
        gone = bytearray(len(t) + 1)
        for s in range(len(t) - k + 1):
            if first[t[s : s + k]] < (i, s):
                gone[s : s + k] = b"\1" * k
        spans = sum(gone[n] and not (n and gone[n - 1]) for n in range(len(t)))
        out.append((doc_id, len(t), sum(gone), spans, bytes(b for n, b in enumerate(t) if not gone[n])))
    return sorted(out, key=str)


@pytest.mark.parametrize("window, crowd", [(100, 10_000), (31, 10_000), (31, 1)])
def test_equals_brute_force(spark, window, crowd):
    texts = [*repeating_texts(), "z" * 500, "x" + "z" * 300, "ab" * 200]
    ids = [None if k % 11 == 10 else k - k % 13 // 12 for k in range(len(texts))]
    for case in (list(range(len(texts))), ids):
        rows = remove_repeated_bytes(documents(spark, texts, case), window, crowd).collect()
        found = sorted([(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows], key=str)
        assert found == brute_force(list(zip(case, texts, strict=True)), window)


def test_empty_table(spark):
    assert remove_repeated_bytes(documents(spark, [])).count() == 0
