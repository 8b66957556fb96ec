"""Find credentials in texts and drop false alarms with a random forest.

Candidates are long runs of letters, digits and key characters that hold a
digit, and whatever is assigned to a name like password or token. Their length, character transitions, share of dictionary words, path and
neighbouring words tell keys and passwords from order numbers and identifiers.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.llm.storage import materialised

KEY_WORDS = "key|token|secret|passw|pwd|auth(?!or)|credential|bearer|akia"
#: A long run with a digit, from its first character on.
RUN = r"(?<![A-Za-z0-9+/_\-])(?=[A-Za-z+/_\-]*[0-9])[A-Za-z0-9+/_\-]{16,}"
#: A name that holds a key word, and its assignment.
NAME = rf"(?i:{KEY_WORDS})[\w\-]{{0,40}}"
ASSIGNED = rf"{NAME}[\"'\]\\]{{0,3}}[ ]?[=:]{{1,2}}[\"'\\]{{0,3}}"
VALUE = rf"(?<=[=:\"'])(?<={ASSIGNED})[^\s\"'`,;&<>(){{}}\[\]\\=:][^\s\"'`,;&<>(){{}}\[\]\\]*"
HARMLESS_WORDS = "example|sample|dummy|test|sha1|sha256|md5|commit|phone|tel|card|iban|order|isbn|uuid"
TEST_PATHS = "test|example|fixture|mock|sample|doc"
FEATURES = ("length", "class_changes", "digits", "distinct", "rare_pairs", "dictionary", "test_path", "path_depth", "key_near", "harmless_near", "assigned")


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """One row per candidate: id, path, position (word number from 0), value and before.

    ``before`` is what stands before the value in its word, after three more words for
    the first value of a word, and after an earlier value's key word for the others.
    """
    words = F.split(text_col, r"[\x20\x09-\x0D]+")
    rows = docs.where(F.col(text_col).rlike(rf"[0-9]|{NAME}[^\w=:]*[=:]"))
    rows = rows.select(F.col(id_col).alias("id"), F.col(path_col).cast("string").alias("path"), words.alias("words"))

    def opening(k: Column) -> Column:
        """The end of an assignment that the words before word ``k`` begin, as one word."""
        last, word = F.coalesce(F.get("words", k - 1), F.lit("")), F.get("words", k)
        two = F.concat_ws(" ", F.get("words", k - 2), last)
        assigned = last.rlike(r"[=:][\"'\\]*$") & two.rlike(f"{ASSIGNED}$")
        return F.when(assigned, "key=").when(word.rlike("^[=:].") & last.rlike(rf"{NAME}[\"'\]\\]*$"), "key").otherwise("")

    def hit(k: Column) -> Column:
        word = F.get("words", k)
        return ((F.length(word) >= 16) & word.rlike(RUN)) | (word.rlike("[=:].") & word.rlike(VALUE)) | ((word != "") & (opening(k) != "") & F.concat(opening(k), word).rlike(VALUE))

    rows = rows.select("id", "path", "words", F.explode(F.filter(F.sequence(F.lit(0), F.size("words") - 1), hit)).alias("position"))
    near = F.slice("words", F.greatest(F.col("position") - 2, F.lit(1)), F.least(F.col("position"), F.lit(3)))
    rows = rows.select("id", "path", "position", F.concat_ws(" ", near).alias("near"), opening(F.col("position")).alias("opening"), F.get("words", F.col("position")).alias("word"))
    every = [F.regexp_extract_all(F.concat("opening", "word"), F.lit(rf"\G(.*?)({VALUE}|{RUN})"), F.lit(k)) for k in (1, 2)]
    rows = rows.select("id", "path", "position", "near", "opening", every[0].alias("gaps"), every[1].alias("values"))
    rows = rows.select("*", F.posexplode("values").alias("k", "value"))
    gap = F.get("gaps", F.col("k"))
    first = F.concat_ws(" ", F.when(F.col("near") != "", F.col("near")), F.expr("substring(gaps[0], length(opening) + 1)"))
    later = F.concat(F.regexp_extract(F.get("values", F.col("k") - 1), f"{NAME}$", 0), gap)
    return rows.select("id", "path", "position", "value", F.when(F.col("k") == 0, first).otherwise(later).alias("before"))


def label_by_format(candidates: DataFrame) -> DataFrame:
    """Candidates whose form settles what they are: 1 for known key formats and values assigned to a password or token, 0 for plain numbers and words.

    Use it where nobody has labelled findings by hand; the others are left out.
    """
    value, before = F.col("value"), F.lower("before")
    secret = value.rlike("^AKIA[0-9A-Z]{16}$") | (before.rlike(rf"({KEY_WORDS})\w*\W*[=:]\W*$") & value.rlike("[a-zA-Z]") & value.rlike("[0-9]"))
    harmless = value.rlike(r"^[0-9+/_\-]+$") | value.rlike("^[A-Za-z/_-]+[0-9]{1,2}$") | before.rlike(f"({HARMLESS_WORDS})")
    return candidates.withColumn("label", F.when(secret, 1).when(harmless, 0)).where("label is not null")


def _pairs(text: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - 1, F.lit(1))), lambda k: F.substring(text, k, F.lit(2)))


def add_features(candidates: DataFrame, max_words: int = 500) -> DataFrame:
    """``candidates`` with the columns ``FEATURES``.

    The words around candidates give the letter pairs of ordinary text and a
    dictionary of the ``max_words`` most frequent words of four to ten letters.
    """
    near = candidates.select(F.explode(F.split(F.lower("before"), "[^a-z]+")).alias("word")).where("length(word) between 2 and 20").groupBy("word").count()
    near = materialised(near)
    words = near.where("length(word) between 4 and 10").orderBy(F.desc("count"), "word").limit(max_words)
    dictionary = "|".join(r.word for r in words.collect()) or "(?!)"
    # at most 26 * 26 pairs
    pairs = near.select(F.explode(_pairs(F.col("word"))).alias("pair"), "count").where("length(pair) = 2").groupBy("pair").agg(F.sum("count").alias("n"))
    usual = pairs.where("n >= 3").agg(F.collect_set("pair").alias("usual"))
    value, low, before = F.col("value"), F.lower("value"), F.lower("before")
    size = F.length(value)
    rare = F.size(F.filter(_pairs(low), lambda p: ~F.array_contains("usual", p)))
    features = {
        "length": size,
        "class_changes": F.regexp_count(value, F.lit("(?<=[a-z])[0-9A-Z]|(?<=[A-Z])[0-9a-z]|(?<=[0-9])[A-Za-z]")) / size,
        "digits": F.regexp_count(value, F.lit("[0-9]")) / size,
        "distinct": F.size(F.array_distinct(F.split(value, ""))) / size,
        "rare_pairs": rare / size,
        "dictionary": 1 - F.length(F.regexp_replace(low, dictionary, "")) / size,
        "test_path": F.coalesce(F.lower("path").rlike(TEST_PATHS), F.lit(False)),
        "path_depth": F.coalesce(F.regexp_count("path", F.lit("/")), F.lit(0)),
        "key_near": before.rlike(KEY_WORDS),
        "harmless_near": before.rlike(HARMLESS_WORDS),
        "assigned": before.rlike(r"[=:]\W*$"),
    }
    return candidates.join(F.broadcast(usual)).withColumns({k: features[k].cast("double") for k in FEATURES}).drop("usual")


def score_findings(candidates: DataFrame, labelled: DataFrame, per_label: int = 20_000, trees: int = 30) -> DataFrame:
    """``candidates`` with score, the forest's probability of a real secret.

    Both tables have the columns ``FEATURES``; ``labelled`` also has label. Up to
    ``per_label`` findings of each label, drawn by a hash of their value, are
    used. Without both labels all candidates get 1, so that none is lost.
    """
    order = [F.xxhash64("value"), F.col("value"), *FEATURES]
    sample = [labelled.where(F.col("label") == k).orderBy(*order).limit(per_label) for k in (0, 1)]
    sample = materialised(sample[0].unionByName(sample[1]).select("label", *FEATURES))
    if sample.select("label").distinct().count() < 2:
        return candidates.withColumn("score", F.lit(1.0))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=8, seed=1).fit(vectors.transform(sample))
    scored = forest.transform(vectors.transform(candidates))
    return scored.withColumn("score", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """One row per candidate in ``docs``: ``id_col``, position, value_start, value_sha256, before, score and is_secret.

    ``labelled`` holds checked findings as ``find_candidates`` returns them, with
    label (1: a real secret); by default those whose form settles it are used.
    Null and empty texts have no candidates; repeated rows give repeated findings.
    """
    found = materialised(find_candidates(docs, id_col, text_col, path_col))
    found = materialised(add_features(found))
    labelled = label_by_format(found) if labelled is None else add_features(labelled)
    scored = score_findings(found, labelled)
    return scored.select(
        F.col("id").alias(id_col),
        "position",
        F.left("value", F.lit(4)).alias("value_start"),
        F.sha2("value", 256).alias("value_sha256"),
        "before",
        "score",
        (F.col("score") >= 0.5).alias("is_secret"),
    )
