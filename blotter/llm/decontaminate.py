"""Benchmark decontamination by templates, with DataFrame functions alone.

Numbers, units and names become typed placeholders, in benchmark items and in documents, so
that a question with other parameters keeps its template. Windows of template words are
joined by hash. Each hit lays the item over the document; the words must then agree, and equal
values behind the placeholders must have equal new ones, as they do when a question is merely
re-parameterised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.lookup import broadcast_if_small

WINDOW_WORDS = 8
LITERAL_WORDS = 5  # words that aren't placeholders, in a part of an item whose values may change
FEWEST_LITERALS = 3  # the same for a whole item, and for a window
MIN_SHARE = 0.5
ENOUGH_WORDS = 13
MOST_HASHES = 2_000_000  # of windows; up to here they are sent to every task

NUMBER, UNIT, NAME = "#", "%", "@"
# Words that count as units after a number.
UNITS = (
    "km|m|cm|mm|kg|g|mg|l|ml|kmh|mph|h|hours?|min|minutes?|s|sec|seconds?|days?|weeks?|months?|years?"
    "|miles?|feet|foot|ft|inch(?:es)?|yards?|pounds?|lbs?|ounces?|oz|liters?|litres?|meters?|metres?"
    "|dollars?|euros?|cents?|percent|degrees?"
)


# Letters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, Japanese, Chinese.
UNSPACED = (
    r"[\x{E00}-\x{3FFFF}&&[\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{30FF}\x{3400}-\x{9FFF}"
    r"\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}]&&\p{L}]"
)
LITERAL = r"^[\p{L}+*/=<>×÷−–^-]"


def spaced(text: Column) -> Column:
    """The text with one space between words; letters of unspaced scripts are words."""
    text = F.regexp_replace(text, rf"({UNSPACED}[\p{{M}}\p{{P}}]*)", " $1 ")
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def template_words(text: Column) -> Column:
    """The template of a ``spaced`` text, one item for each of its words.

    Names are capitalised words within a sentence. Punctuation and letter case don't count; a
    mark that stands alone is an empty word.
    """
    text = F.translate(text, NUMBER + UNIT + NAME, "")
    text = F.regexp_replace(text, r"\d+(?:[.,:/]\d+)*", NUMBER)
    text = F.regexp_replace(text, rf"{NUMBER}( ?)(?:{UNITS})\b", rf"{NUMBER}$1{UNIT}")
    text = F.regexp_replace(text, r"(?<=[\p{L},] )\p{Lu}\p{Ll}[\p{L}'-]*", NAME)
    return F.split(F.lower(F.regexp_replace(text, rf"[^\p{{L}}{NUMBER}{UNIT}{NAME} ]+", "")), " ")


def _bare(word: Column) -> Column:
    """A word without the punctuation around it, or a mark that stands alone."""
    bare = F.lower(F.regexp_replace(word, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", ""))
    return F.when(bare == "", word).otherwise(bare)


def _hashes(words: str, width: int) -> Column:
    """Hashes of the windows at every word."""
    return F.transform(words, lambda _, k: F.xxhash64(F.slice(words, k + 1, width)))


def _window_key(at: str, width: Column) -> Column:
    """Hash of what must agree in the window of ``words`` and ``raw`` at ``at``.

    That is its template or, if the template has too few literal words to tell anything, its
    values too. In windows of short items, signs such as + count as words.
    """
    part = lambda c: F.slice(c, F.col(at) + 1, width)
    window = F.arrays_zip(part("words").alias("word"), part("raw").alias("raw"))
    short = F.size(window) < WINDOW_WORDS
    template = F.transform(window, lambda x: F.when((x["word"] == "") & short & x["raw"].rlike(LITERAL), x["raw"]).otherwise(x["word"]))
    few = F.size(F.filter(template, lambda w: w.rlike(LITERAL))) < FEWEST_LITERALS
    return F.xxhash64(F.when(few, F.transform(window, lambda x: _bare(x["raw"]))).otherwise(template))


def _item_windows(benchmark: DataFrame) -> DataFrame:
    """The windows of all items: item_id, item, item_words, item_at, width, hash and key.

    An item shorter than a window is one window. Within a sentence, an item's capitalised
    first word looks like a name, so the first window is there in both forms.
    """
    items = benchmark.where(F.col("text").rlike(r"[\p{L}\p{N}]")).select("item_id", spaced(F.col("text")).alias("text")).distinct()
    items = items.select("item_id", F.split("text", " ").alias("raw"), template_words(F.col("text")).alias("template"))
    named = F.concat(F.array(F.lit(NAME)), F.slice("template", 2, F.size("template")))
    forms = F.when(F.col("raw")[0].rlike(r"^\p{Lu}\p{Ll}"), F.array("template", named)).otherwise(F.array("template"))
    items = items.select("item_id", "raw", F.posexplode(forms).alias("form", "words"))
    width = F.least(F.size("words"), F.lit(WINDOW_WORDS))
    last = F.when(F.col("form") == 0, F.size("words") - width).otherwise(0)
    items = items.select("item_id", "raw", "words", width.alias("width"), F.explode(F.sequence(F.lit(0), last)).alias("item_at"))
    return items.select(
        "item_id", F.col("raw").alias("item"), F.col("words").alias("item_words"), "item_at", "width",
        F.xxhash64(F.slice("words", F.col("item_at") + 1, F.col("width"))).alias("hash"),
        _window_key("item_at", F.col("width")).alias("key"),
    )


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item, maybe with other numbers, units or names.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Returns one row for each
    document and item: doc_id, text_hash (xxhash64 of the text), item_id, n_words (of the
    item found in place) and share (of its words). An item counts as found if half of its
    words or ENOUGH_WORDS stand in place and its parameters are replaced consistently. Items
    of fewer than WINDOW_WORDS words must stand there in full. Where fewer than LITERAL_WORDS
    words in place are literal (FEWEST_LITERALS for a whole item), the parameters must be the
    same, as such a template fits too many texts.

    In scripts without spaces each letter is a word, and counts half where words are counted.
    Null and empty texts hold nothing, nor do items without a letter or digit. Passages of
    WINDOW_WORDS words are found wherever they start. Other columns are ignored.
    """
    items = _item_windows(benchmark)
    widths = sorted(r["width"] for r in items.select("width").distinct().collect()) or [WINDOW_WORDS]
    rows = docs.where("text is not null").select("doc_id", F.xxhash64(F.col("text")).alias("text_hash"), spaced(F.col("text")).alias("text"))
    rows = rows.select("doc_id", "text_hash", F.split("text", " ").alias("raw"), template_words(F.col("text")).alias("words"))
    # One hash for each width and word; near the end, windows are shorter.
    hashes = [_hashes("words", n) for n in widths]
    rows = rows.select("doc_id", "text_hash", "raw", "words", F.posexplode(F.concat(*hashes)).alias("place", "hash"))
    rows = rows.join(broadcast_if_small(items.select("hash").distinct(), MOST_HASHES), "hash")
    width = F.get(F.array(*map(F.lit, widths)), F.floor(F.col("place") / F.size("words")).cast("int"))
    rows = rows.withColumns({"at": F.col("place") % F.size("words"), "width": width})
    rows = rows.select("doc_id", "text_hash", "raw", "words", "at", _window_key("at", F.col("width")).alias("key"))
    hits = rows.join(broadcast_if_small(items.drop("hash", "width")), "key")
    # The item's first word falls on this word of the document; both are cut to their common part.
    shift = F.col("at") - F.col("item_at")
    before = F.greatest(-shift, F.lit(0))
    length = F.least(F.size("item") - before, F.size("raw") - F.greatest(shift, F.lit(0)))
    item_part = lambda c: F.slice(c, before + 1, length)
    doc_part = lambda c: F.slice(c, F.greatest(shift, F.lit(0)) + 1, length)
    hits = hits.select(
        "doc_id", "text_hash", "item_id", F.size("item").alias("size"),
        F.arrays_zip(
            item_part("item_words").alias("a"), doc_part("words").alias("b"),
            item_part("item").alias("old"), doc_part("raw").alias("new"),
        ).alias("laid"),
    )
    hits = hits.withColumn("same", F.filter("laid", lambda x: x["a"] == x["b"]))
    hits = hits.withColumn("slots", F.array_distinct(F.transform(
        F.filter("same", lambda x: x["a"].rlike(f"[{NUMBER}{NAME}]")),
        lambda x: F.struct(_bare(x["old"]).alias("old"), _bare(x["new"]).alias("new")),
    )))
    consistent = F.size(F.array_distinct("slots.old")) == F.size("slots")
    unchanged = F.forall("slots", lambda x: x["old"] == x["new"])
    n_words = F.size("same")
    whole = n_words == F.col("size")
    literals = F.size(F.filter("same", lambda x: F.when(x["a"] == "", x["old"]).otherwise(x["a"]).rlike(LITERAL)))
    told = unchanged | (literals >= F.when(whole, FEWEST_LITERALS).otherwise(LITERAL_WORDS))
    weight = n_words - F.size(F.filter("same", lambda x: x["a"].rlike(f"^{UNSPACED}"))) / 2
    enough = whole | (weight >= ENOUGH_WORDS) | ((weight >= WINDOW_WORDS) & (n_words >= MIN_SHARE * F.col("size")))
    return hits.where(consistent & told & enough).groupBy("doc_id", "text_hash", "item_id").agg(
        F.max(n_words).cast("long").alias("n_words"), F.max(n_words / F.col("size")).alias("share")
    )


def leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, and how much of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet").select("item_id", "text")
    return find_leaks(docs, benchmark).select("doc_id", "item_id", "n_words", "share")
