import random
from collections import Counter
from itertools import combinations

from blotter.plans import patterns


def some_baskets(seed=3):
    rng = random.Random(seed)
    draw = lambda: [f"{c}={rng.choice('xyz')}" for c in "dabc" if rng.random() < 0.8]
    return [draw() for _ in range(200)] + [[]] * 5


def test_itemsets_equal_counting_every_combination(spark):
    baskets = some_baskets()
    counts = Counter(s for b in baskets for k in range(1, len(b) + 1) for s in combinations(sorted(b), k))
    for least in (1, 12, 500):
        found = patterns.grow_itemsets(spark.createDataFrame([(b,) for b in baskets], "items array<string>"), least).collect()
        assert len(found) == len({tuple(r["items"]) for r in found})
        assert {tuple(r["items"]): r["freq"] for r in found} == {s: n for s, n in counts.items() if n >= least}


def test_repeated_transactions_add_no_rows_to_the_search(spark, monkeypatch):
    stored, cut = [], patterns.cut_lineage

    def counted(df, name="stage"):
        table = cut(df, name)
        stored.append((name, table.count()))
        return table

    monkeypatch.setattr(patterns, "cut_lineage", counted)
    runs = []
    for times in (1, 20):
        stored.clear()
        rows = spark.createDataFrame([(b,) for b in some_baskets() * times], "items array<string>")
        patterns.grow_itemsets(rows, 12 * times)
        runs.append(list(stored))
    assert runs[0] == runs[1]
