from pyspark.sql import functions as F

from blotter.llm.decontaminate import find_leaks
from tests.llm.rows import documents

# Made-up benchmark questions.
ITEMS = [
    "A train leaves the old station with Maria at 15 km per hour and meets Oscar after 3 hours. How far did Maria go?",
    "The quiet river bends twice before the mill, and nobody in the valley remembers why it was dug that way.",
    "too short to search",
    None,
]


def leaks(spark, texts, items=ITEMS):
    items = spark.createDataFrame(list(enumerate(items)), "item_id long, text string").withColumn("doc_id", F.lit(1))
    rows = find_leaks(documents(spark, texts), items).collect()
    return {(r.doc_id, r.item_id): (r.n_words, round(r.share, 2)) for r in rows}


def test_copies_and_new_parameters(spark):
    train, river = ITEMS[:2]
    other = train.replace("Maria", "Paulina").replace("Oscar", "Ben").replace("15 km", "22.5 miles").replace("3 hours", "4 hours")
    mixed = train.replace("did Maria", "did Oscar")
    found = leaks(spark, [
        f"some words before\n{river} and after it", f"x {other}", f"x y {mixed}", river.upper(), "unrelated words only " * 9,
        None, "", " ".join(river.split()[:6]), "1 2 3 4 5 6 7 8 9 10 11 12 13 14", train, " ".join(river.split()[3:18]),
    ])
    assert set(found) == {(0, 1), (1, 0), (3, 1), (9, 0), (10, 1)}
    assert found[9, 0][1] == 1 and found[1, 0][1] > 0.9


def test_copies_are_found_wherever_they_start(spark):
    item = "seven grey herons stood along the frozen canal"
    assert set(leaks(spark, [f"{'so ' * k}{item} again" for k in range(6)], [item])) == {(k, 0) for k in range(6)}


def test_equal_new_values_and_marks_that_stand_alone(spark):
    train = ITEMS[0]
    equal = train.replace("15 km", "4 km").replace("3 hours", "4 hours")
    assert set(leaks(spark, [equal, f"# Notes\n{train}", f"5 % or @ more # {train}"])) == {(0, 0), (1, 0), (2, 0)}


def test_short_items_and_scripts_without_spaces(spark):
    # Made-up questions and sums.
    items = ["How many legs has a spider?", "What is 17 + 25?", "12 + 30 = 42", "水はなぜ冬になると凍るのですか。", "แม่น้ำสายนี้ยาวเท่าไร", "?!"]
    items.append("Add 12, 15, 18, 20, 31, 44, 57 and 60.")
    items.append("Seven grey herons stood along the frozen canal")
    found = leaks(spark, [f"first words\n{x} and more" for x in items] + [
        "so what is 3 + 4? Easy", "what is 3 and 4?", "and 3 + 4 = 7 too", "how many legs has a beetle?", "冬になると", "Add 1, 2, 3, 4, 5, 6, 7 and 8.",
    ], items)
    assert set(found) == {(k, k) for k in range(8) if k != 5} | {(8, 1)}
    assert {share for _, share in found.values()} == {1}


def test_empty_tables(spark):
    assert leaks(spark, []) == {}
