"""Small document tables that the tests make up, with odd rows among them."""

import random

from pyspark.sql import types as T

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])


def documents(spark, texts, ids=None, langs=None):
    """Documents 0, 1, ... with these texts; extra columns are filled, and partly null."""
    ids = list(range(len(texts))) if ids is None else ids
    rows = [
        (i, t, langs[k] if langs else None, None if k % 3 else "s", None if t is None else len(t))
        for k, (i, t) in enumerate(zip(ids, texts, strict=True))
    ]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


def repeating_texts(seed=1, n=40, size=60, alphabet=40, copies=12):
    """Random word texts with passages copied between and within them, and odd rows."""
    rng = random.Random(seed)
    gap = lambda: rng.choice([" ", "  ", "\n", "\t", " \r\n"])
    words = [f"w{k}é" if k % 7 == 0 else f"w{k}" for k in range(alphabet)]
    texts = [[rng.choice(words) for _ in range(rng.randint(1, size))] for _ in range(n)]
    for _ in range(copies):
        a, b = rng.choice(texts), rng.choice(texts)
        at, to = rng.randrange(len(a)), rng.randrange(len(b) + 1)
        b[to:to] = a[at : at + rng.randint(5, 50)]
    out = ["".join(w + gap() for w in t) for t in texts]
    odd = [None, "", " \n ", "one", "same " * 70, out[3], out[3], "    x\x0by\x1cz", "same " * 30]
    return out + odd
