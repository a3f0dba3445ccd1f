"""Secret scans: candidates by shape, false positives removed by a random forest.

A candidate is a long unbroken run of letters and digits, or any value assigned to a
credential's name. The forest judges it by its length, its changes between kinds of
characters, how much of it common words cover, whether it belongs to a path or a sentence,
and the words next to it. All of it runs on DataFrame functions and MLlib.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.buckets import new_names
from blotter.session import cut_lineage

MIN_LENGTH = 16
LABELLED_ROWS = 20_000  # labelled findings of each class, about, that the forest is fitted on
THRESHOLD = 0.5
MASK = "[secret]"

RUN = r"[A-Za-z0-9+/_\-]"
CANDIDATE = rf"(?<!{RUN})(?=[A-Za-z+/_\-]*+[0-9]){RUN}{{{MIN_LENGTH},}}"
# Words that name a credential, and words that name harmless codes.
CREDENTIAL_WORDS = r"(?i)passw|pwd|secret|token|api.?key|access.?key|private.?key|credential|auth|bearer"
# A credential's name with a sign that assigns a value to it, and the value: quoted, or up to the
# next space without the punctuation that ends it.
ASSIGNED = (
    r"(?i:passw|passphrase|pwd|secret(?!ar)|token|api.?key|access.?key|private.?key|credential|auth(?!or(?!iz))|bearer)"
    r"[\w\-]{0,40}[\"'\]]{0,2}\s{0,9}(?:=>|:=|[=:])\s{0,9}(?:(?i:bearer|basic)\s{1,9})?[\"']?"
)
VALUE = r"""((?<=")[^"\r\n]*[^"\s]|(?<=')[^'\r\n]*[^'\s]|(?<!["'])[^\s"'=]\S*?(?=[.,;:!?)\]}>"']*(?:\s|$)))"""
# Values that stand for a credential without being one.
STAND_IN = r"(?i)^(?:none|null|nil|true|false|str|string|undefined|required|optional|[*x.]+)$|^<[\w -]+>?$|^\$?\{|^\$[a-z_]+$|^[a-z_][\w.]*\("
HARMLESS_WORDS = r"(?i)commit|sha-?\d|md5|checksum|uuid|isbn|order|invoice|version|http|www\."
# Common English words, as part of identifiers.
COMMON_WORDS = (
    "about|after|before|build|class|client|config|data|date|default|error|file|first|from|group|have|image|index"
    "|item|last|list|name|number|object|order|page|path|report|result|server|service|state|string|table|test|that"
    "|the|this|time|type|update|user|value|version|with|word"
)
FEATURES = ["length", "digits", "capitals", "marks", "transitions", "variety", "dictionary", "in_path", "credential", "harmless", "assigned", "sentence"]


def find_candidates(docs: DataFrame) -> DataFrame:
    """Every candidate of every text: doc_id, text_hash, place (word number), candidate, before, around, name.

    ``before`` is what leads up to the candidate, from the word before its own on; ``around``
    adds the next word. ``name`` is the text that assigns the candidate, if only that makes it
    one, else empty. Null and empty texts have none, and other columns are ignored.
    """
    return _long_runs(docs).unionByName(_assigned_values(docs))


def _assigned_values(docs: DataFrame) -> DataFrame:
    """Values assigned to a credential's name, but for those that are long runs anyway."""
    found = ASSIGNED + VALUE
    rows = docs.where(F.col("text").rlike(found)).select(
        "doc_id", F.xxhash64(F.col("text")).alias("text_hash"), F.split("text", found).alias("between"),
        F.regexp_extract_all("text", F.lit(found), F.lit(0)).alias("matches"),
        F.regexp_extract_all("text", F.lit(found), F.lit(1)).alias("values"),
    )
    gaps = lambda text: F.regexp_count(text, F.lit(r"\s+"))
    rows = rows.withColumn("gaps", F.transform("matches", lambda m, k: gaps(F.get("between", k)) + gaps(m)))
    rows = rows.select("*", F.posexplode("values").alias("k", "candidate")).where(~F.col("candidate").rlike(f"^{CANDIDATE}$"))
    match, left = F.get("matches", F.col("k")), F.get("between", F.col("k"))
    name = F.substring(match, F.lit(1), F.length(match) - F.length("candidate"))
    total = F.aggregate(F.slice("gaps", F.lit(1), F.col("k") + 1), F.lit(0), lambda a, b: a + b)
    before = F.concat(F.regexp_extract(F.right(left, F.lit(200)), r"(?:\S+\s+)?\S*$", 0), name)
    after = F.regexp_extract(F.substring(F.get("between", F.col("k") + 1), 1, 200), r"^\S*\s+(\S+)", 1)
    return rows.select(
        "doc_id", "text_hash", (total - gaps(F.col("candidate"))).alias("place"), "candidate",
        before.alias("before"), F.concat_ws(" ", before, after).alias("around"), name.alias("name"),
    )


def _long_runs(docs: DataFrame) -> DataFrame:
    """Runs of MIN_LENGTH characters or more with a digit."""
    rows = docs.where(F.col("text").rlike(CANDIDATE)).select(
        "doc_id", F.xxhash64(F.col("text")).alias("text_hash"), F.split("text", r"\s+").alias("words")
    )
    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda k: F.get("words", k).rlike(CANDIDATE))
    rows = rows.withColumn("place", F.explode(places))
    word = lambda shift: F.coalesce(F.get("words", F.col("place") + shift), F.lit(""))
    rows = rows.select(
        "doc_id", "text_hash", "place", word(0).alias("word"), F.concat_ws(" ", word(-2), word(-1)).alias("left"), word(1).alias("right")
    )
    rows = rows.withColumn("candidate", F.explode(F.regexp_extract_all("word", F.lit(f"({CANDIDATE})"), F.lit(1))))
    before = F.concat_ws(" ", "left", F.call_function("substring_index", F.col("word"), F.col("candidate"), F.lit(1)))
    return rows.select(
        "doc_id", "text_hash", "place", "candidate", before.alias("before"), F.concat_ws(" ", before, "right").alias("around"),
        F.lit("").alias("name"),
    )


def with_features(findings: DataFrame) -> DataFrame:
    """Add the forest's FEATURES to candidates."""
    value, n = F.col("candidate"), F.length("candidate").cast("double")
    after = F.substring(F.col("around"), F.length("before") + 2, F.length("around"))
    sentence = F.col("before").rlike(r":\s+$") & value.rlike(r"^\p{L}\p{Ll}*$") & after.rlike(r"^\p{Ll}+[.,;:!?]*$")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / n
    changes = r"(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]|(?<=[a-z])[A-Z]|(?<=[A-Z])[a-z]"
    return findings.withColumns({
        "length": n,
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "marks": share(r"[+/_\-]"),
        "transitions": share(changes),
        "variety": F.size(F.array_distinct(F.split(value, ""))) / n,
        "dictionary": 1 - F.length(F.regexp_replace(F.lower(value), COMMON_WORDS, "")) / n,
        "in_path": (F.col("before").rlike(r"[/\\.]$") | (F.regexp_count(value, F.lit("/")) > 1)).cast("double"),
        "credential": F.col("before").rlike(CREDENTIAL_WORDS).cast("double"),
        "harmless": F.col("around").rlike(HARMLESS_WORDS).cast("double"),
        "assigned": F.col("before").rlike(f"{ASSIGNED}$").cast("double"),
        "sentence": sentence.cast("double"),
    })


def known_label() -> Column:
    """1 or 0 for findings whose form leaves no doubt, else null.

    Secrets: cloud access key ids, and values assigned to a credential's name that are random,
    quoted or follow the sign at once. Others: paths, words of a sentence, values that only
    stand for a credential and, unless assigned to one, plain numbers, such as card numbers, and
    identifiers made of words.
    """
    value, assigned = F.col("candidate"), F.col("assigned") == 1
    plain = value.rlike(r"^[0-9\-]+$") | (F.col("dictionary") > 0.5)
    return (
        F.when(value.rlike(r"^(?:AKIA|ASIA)[A-Z0-9]{16}$"), 1.0)
        .when((F.regexp_count(value, F.lit("/")) > 2) | (~assigned & plain), 0.0)
        .when(assigned & ((F.col("sentence") == 1) | value.rlike(STAND_IN)), 0.0)
        .when(assigned & ((F.col("transitions") > 0.1) | F.col("before").rlike(r"=$|[=:]\s*[\"']$")), 1.0)
    )


def fit_forest(labelled: DataFrame) -> PipelineModel | float:
    """Fit the forest on findings with FEATURES and ``label`` (1 for a secret).

    A bounded number of findings is used, drawn by a hash of the candidate. If all labels are
    alike there is nothing to tell apart, and that label is returned instead of a model.
    """
    sizes = {r["label"]: r["count"] for r in labelled.where("label is not null").groupBy("label").count().collect()}
    if len(sizes) < 2:
        return float(next(iter(sizes), 0.0))
    draw = F.pmod(F.xxhash64("candidate"), F.lit(1 << 30))
    wanted = F.lit(False)
    for label, n in sizes.items():
        wanted = wanted | ((F.col("label") == label) & (draw < int((1 << 30) * min(1, LABELLED_ROWS / n))))
    rows = labelled.where(wanted).select("label", *FEATURES)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=40, maxDepth=6, seed=17)
    return PipelineModel([vectors, forest.fit(vectors.transform(rows))])


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """The secrets in documents: doc_id, text_hash, place, secret, score (0.5 to 1) and name.

    ``labelled`` holds reviewed findings (candidate, before, around, label). Without it, the
    forest learns from the documents' own findings whose form leaves no doubt. Each place
    where a secret stands is a row. text_hash is xxhash64 of the text; with doc_id it tells
    rows apart that share an id. ``name`` is the text before a value that is a secret only there.
    """
    findings = with_features(cut_lineage(find_candidates(docs), "candidates"))
    if labelled is None:
        labelled = findings.withColumn("label", known_label())
    else:
        labelled = with_features(labelled)
    model = fit_forest(labelled)
    if isinstance(model, float):
        scored = findings.withColumn("score", F.lit(model))
    else:
        scored = model.transform(findings).withColumn("score", vector_to_array("probability")[1])
    return scored.where(F.col("score") >= THRESHOLD).select("doc_id", "text_hash", "place", F.col("candidate").alias("secret"), "score", "name")


def mask_secrets(docs: DataFrame, secrets: DataFrame) -> DataFrame:
    """Put MASK in place of the secrets found in each document; nothing else changes.

    A secret with a ``name`` is masked behind that name only, as it may be a common word. Longer
    ones go first, since they can hold others.
    """
    whole = F.concat("name", "secret")
    own_id, own_hash, values = new_names(docs, "id", "hash", "secrets")
    found = secrets.groupBy(F.col("doc_id").alias(own_id), F.col("text_hash").alias(own_hash)).agg(
        F.sort_array(F.collect_set(F.struct(F.length(whole).alias("n"), whole.alias("whole"), "name")), asc=False).alias(values)
    )
    same = docs["doc_id"].eqNullSafe(F.col(own_id)) & (F.xxhash64(docs["text"]) == F.col(own_hash))
    masked = F.aggregate(values, F.col("text"), lambda text, x: F.replace(text, x["whole"], F.concat(x["name"], F.lit(MASK))))
    rows = docs.join(found, same, "left").withColumn("text", F.when(F.col(values).isNull(), F.col("text")).otherwise(masked))
    return rows.select(*docs.columns)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every secret in the documents and the forest's score for it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return find_secrets(docs).select("doc_id", "place", "secret", "score")
