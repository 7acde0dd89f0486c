"""Scan for credentials, with a random forest that drops the false positives.

Every long string with a digit in it is a finding, and so is whatever is
assigned to the name of a credential.  A forest trained on
labelled findings then judges each by its length, its changes between kinds of
characters, how much of it is dictionary words, its path, and the words around
it.  All steps are DataFrame operations and Spark ML.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questline.llm.frames import written

SHORTEST = 16
CANDIDATE = rf"[A-Za-z0-9+/=_\-]{{{SHORTEST},}}"
# Words that name a credential, and paths of material that only shows examples.
CREDENTIAL_WORDS = r"(?i)(secret|token|passw|pwd|key|auth|credential|bearer|private)"
SAMPLE_PATHS = r"(?i)(test|example|sample|mock|fixture|doc)"
# What is assigned to such a name may be shorter, and hold no digit but other signs.
SHORTEST_ASSIGNED = 8
ASSIGNED = rf"{CREDENTIAL_WORDS}[A-Za-z0-9_\-]*[\\\"'`\]]*\s*(=>|:=|=|:)\s*[\\\"'`]*"
VALUE = rf"[^\s\"'`,;(){{}}<>\[\]]{{{SHORTEST_ASSIGNED},}}"
# A letter run is a dictionary word if it stands alone in so many places of the corpus, and so many times in a million bytes.
DICTIONARY_COUNT = 20
DICTIONARY_SHARE = 0.2
FEATURES = [
    "length", "digit_share", "symbol_share", "case_changes", "digit_changes", "vowel_changes", "dictionary_share",
    "sample_path", "path_depth", "credential_before", "assigned", "quoted",
]


def findings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """Every candidate with its place (``word_no``, and ``run_no`` within the word), path, and what stands around it.

    ``before`` reaches back to the candidate before it in the same word, or
    else over the two words before; ``after`` likewise to the next one or over
    the next word.  So a long word with many candidates, such as minified
    JSON, is not copied for each.
    """
    words = F.split(F.coalesce(F.col(text_col), F.lit("")), r"\s+", -1)

    def assigned(i: Column) -> Column:
        around = F.concat_ws(" ", F.get("words", i - 2), F.get("words", i - 1), F.get("words", i))
        return F.col("names") & (F.length(F.get("words", i)) >= SHORTEST_ASSIGNED) & around.rlike(ASSIGNED + VALUE)

    long_ones = F.filter(
        F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0))), lambda i: (F.length(F.get("words", i)) >= SHORTEST) | assigned(i)
    )
    runs, gaps = F.col("runs"), F.col("gaps")

    def run_at(run: Column, i: Column) -> Column:
        before = F.when(i == 0, F.concat_ws(" ", "at.before_words", F.get(gaps, i))).otherwise(F.concat(F.get(runs, i - 1), F.get(gaps, i)))
        after = F.when(i == F.size(runs) - 1, F.concat_ws(" ", F.get(gaps, i + 1), "at.after")).otherwise(F.get(gaps, i + 1))
        return F.struct(i.alias("run_no"), before.alias("before"), run.alias("candidate"), after.alias("after"))

    # A word without a long string that has a digit is cut into what could be passwords.
    usual = F.exists(F.regexp_extract_all("at.word", F.lit(CANDIDATE), F.lit(0)), lambda run: run.rlike("[0-9]"))

    def by_pattern(cut: Callable[[str], Column]) -> Column:
        return F.when(usual, cut(CANDIDATE)).otherwise(cut(VALUE))

    return (
        docs.select(
            F.col(id_col), F.coalesce(F.col(path_col), F.lit("")).alias("path"), words.alias("words"),
            F.coalesce(F.col(text_col).rlike(ASSIGNED), F.lit(False)).alias("names"),
        )
        .select(id_col, "path", "words", long_ones.alias("places"))
        # Only the few words needed go on with each long one.
        .select(id_col, "path", F.explode(F.transform("places", lambda i: F.struct(
            i.alias("word_no"), F.slice("words", F.greatest(i - 1, F.lit(1)), F.least(i, F.lit(2))).alias("before_words"),
            F.get("words", i).alias("word"), F.coalesce(F.get("words", i + 1), F.lit("")).alias("after")))).alias("at"))
        .select(
            id_col, "path", "at", by_pattern(lambda pattern: F.regexp_extract_all("at.word", F.lit(pattern), F.lit(0))).alias("runs"),
            by_pattern(lambda pattern: F.split("at.word", pattern, -1)).alias("gaps"),
        )
        .select(id_col, "path", F.col("at.word_no").alias("word_no"), F.explode(F.transform(runs, run_at)).alias("run"))
        .select(id_col, "path", "word_no", "run.*")
        .filter(
            ((F.length("candidate") >= SHORTEST) & F.col("candidate").rlike(f"^{CANDIDATE}$") & F.col("candidate").rlike("[0-9]"))
            | F.col("before").rlike(f"{ASSIGNED}$") | F.col("candidate").rlike(ASSIGNED + VALUE)
        )
    )


def _share(pattern: str) -> Column:
    return F.regexp_count("candidate", F.lit(pattern)) / F.length("candidate")


def _letter_runs(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit("[a-z]{3,}"), F.lit(0))


def dictionary(found: DataFrame, docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Those letter runs inside candidates that are words of the corpus."""
    runs = written(found.select(F.explode(_letter_runs(F.col("candidate"))).alias("run")).distinct(), "letter-runs")
    words = docs.select(F.explode(F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), "[^a-z0-9]+")).alias("run"))
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    often = max(DICTIONARY_COUNT, DICTIONARY_SHARE * size / 1e6)
    return words.join(runs, "run").groupBy("run").agg(F.count("*").alias("n")).filter(F.col("n") >= often).select("run")


def with_features(found: DataFrame, words: DataFrame) -> DataFrame:
    """``found`` with the columns of ``FEATURES``."""
    runs = found.select("candidate").distinct().select("candidate", F.explode(_letter_runs(F.col("candidate"))).alias("run"))
    covered = runs.join(words, "run").groupBy("candidate").agg(F.sum(F.length("run")).alias("covered"))
    count = lambda pattern: F.regexp_count("candidate", F.lit(pattern)).cast("double")
    columns = {
        "length": F.length("candidate").cast("double"),
        "digit_share": _share("[0-9]"),
        "symbol_share": _share("[^A-Za-z0-9]"),
        "case_changes": count("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "digit_changes": count("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
        "vowel_changes": count("(?i)[aeiou](?=[b-df-hj-np-tv-z])|[b-df-hj-np-tv-z](?=[aeiou])"),
        "dictionary_share": F.coalesce(F.col("covered") / F.length("candidate"), F.lit(0.0)),
        "sample_path": F.col("path").rlike(SAMPLE_PATHS).cast("double"),
        "path_depth": F.regexp_count("path", F.lit("/")).cast("double"),
        "credential_before": F.concat("before", "candidate").rlike(CREDENTIAL_WORDS).cast("double"),
        "assigned": F.concat("before", "candidate").rlike("[=:].").cast("double"),
        "quoted": (F.col("before").rlike("[\"'`]$") | F.col("after").rlike("^[\"'`]")).cast("double"),
    }
    return found.join(covered, "candidate", "left").withColumns(columns).drop("covered")


def scan(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source", trees: int = 40, seed: int = 7) -> DataFrame:
    """Judge every finding in ``docs``: ``id_col``, ``word_no``, ``run_no``, ``candidate``, ``probability``, ``is_secret``.

    ``labelled`` holds rows of ``findings`` with a ``label`` (1: a secret, 0:
    a false positive), few enough to train on.  If all have one label, every
    finding gets it.  Without labels nothing is dropped: each finding counts
    as a secret.  Null texts and empty tables have no findings; repeated rows
    report theirs each time.
    """
    found = written(findings(docs, id_col, text_col, path_col), "findings")
    words = written(dictionary(found.select("candidate").unionByName(labelled.select("candidate")), docs, text_col), "dictionary")
    judged = with_features(found, words)
    labels = [r["label"] for r in labelled.select(F.col("label").cast("double")).distinct().collect()]  # 0 and 1
    if len(labels) < 2:
        probability = F.lit(labels[0] if labels else 1.0)
    else:
        assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
        training = assembler.transform(with_features(labelled, words)).select("features", F.col("label").cast("double").alias("label"))
        forest = RandomForestClassifier(numTrees=trees, maxDepth=8, seed=seed).fit(training)
        judged = forest.transform(assembler.transform(judged))
        probability = vector_to_array("probability")[1]
    return judged.select(id_col, "word_no", "run_no", "candidate", probability.alias("p")).select(
        id_col, "word_no", "run_no", "candidate", F.col("p").alias("probability"), (F.col("p") >= 0.5).alias("is_secret")
    )
