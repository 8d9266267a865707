"""Secrets in texts: candidates by pattern, false positives removed by a random forest.

Any long unbroken string of letters, digits and a few signs may be a credential, and so may whatever is
assigned to a name such as "password", however short. Most are none. A forest trained on labelled findings tells them apart by their length, by how characters of different
kinds follow each other, by how much of them dictionary words cover, by the path they come from and by
the words around them. Everything runs as column expressions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORDS = r"(?i:token|secret|passw|pwd|api.?key|auth|credential|bearer|private.?key)[\w.-]{0,40}"
# An assignment sign after a name that announces a credential.
_GIVEN = rf"[=:](?<={_WORDS}[\"'`\]]{{0,2}}\s{{0,20}}[=:])"
_LEAD = r"^[=:][=>]?\s*[\"'`]?"
# What is given to such a name: all between quotes, or else all up to a space but for closing signs.
_ASSIGNED_VALUE = (rf"{_GIVEN}[=>]?\s*(?:\"(?:[^\"\\\r\n]|\\.)++(?=\")|'(?:[^'\\\r\n]|\\.)++(?=')"
                   r"|[\"'`]?\S*[^\s.,;\"'`)\]}>])")
# A long run ends before such a sign, so that a name does not hide its value. Possessive repeats keep
# the matcher from recursing over long texts.
_LONG_RUN = rf"(?=[A-Za-z0-9+/_=-]{{20}})(?:[A-Za-z0-9+/_-]|(?!{_GIVEN})=){{20,}}+"
CANDIDATE = f"{_ASSIGNED_VALUE}|{_LONG_RUN}"
# Characters kept on either side of a candidate.
AROUND = 48
# About this many labelled findings train the forest, whatever their number.
TRAINING_FINDINGS = 20_000
# The most frequent words beside labelled findings form the dictionary.
DICTIONARY_WORDS = 400

_ANNOUNCED = rf"{_WORDS}\W{{0,6}}$"
_ASSIGNED = r"[=:]>?\s*[\"'`]?$"
FEATURES = ("length", "digits", "changes", "pairs", "covered", "hex", "test_path", "path_depth",
            "announced", "assigned", "quoted", "plain_after")


def find_candidates(documents: DataFrame, path: str = "source") -> DataFrame:
    """One row for each candidate of each whole text: doc_id, path, n, start, value, before, after.

    ``n`` counts a text's candidates and ``start`` its characters, both from 0. Null and empty texts
    have none. A repeated row has its own findings.
    """
    values = F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))
    # The pieces between candidates hold the words around each one.
    found = (documents.where(F.col("text").rlike(CANDIDATE))
             .select("doc_id", F.col(path).alias("path"), F.xxhash64("text").alias("same"),
                     values.alias("values"),
                     F.split("text", CANDIDATE, -1).alias("between")))
    each = found.select("doc_id", "path", "same", F.posexplode(F.arrays_zip(
        "values", F.transform("between", lambda b: F.right(b, F.lit(AROUND))).alias("before"),
        F.slice(F.transform("between", lambda b: F.left(b, F.lit(AROUND))), F.lit(2),
                F.size("values")).alias("after"),
        F.transform("between", F.length).alias("gap"))).alias("n", "one"))
    # Rows that repeat a text have the same places, so their sum is shared among them.
    places = "over (partition by doc_id, same order by n range between {} and current row)"
    # The sign and quote before an assigned value belong to what surrounds it.
    lead = F.regexp_extract("one.values", _LEAD, 0)
    return (each.where("one.values is not null")
            .select("doc_id", "path", "n",
                    F.substring("one.values", F.length(lead) + 1, F.length("one.values")).alias("value"),
                    F.right(F.concat("one.before", lead), F.lit(AROUND)).alias("before"),
                    "one.after", (F.col("one.gap") + F.length(lead)).alias("gap"), "same")
            .withColumn("start", F.expr(
                f"sum(gap + length(value)) {places.format('unbounded preceding')} "
                f"div count(*) {places.format('current row')}") - F.length("value"))
            .drop("gap", "same"))


def _share(pattern: str, of: Column) -> Column:
    return F.regexp_count(of, F.lit(pattern)) / F.length(of)


def dictionary(findings: DataFrame, words: int = DICTIONARY_WORDS) -> list[str]:
    """The most frequent words of three letters or more beside the findings."""
    around = F.explode(F.regexp_extract_all(F.lower(F.concat_ws(" ", "before", "after")),
                                            F.lit("[a-z]{3,}"), F.lit(0)))
    rows = (findings.select(around.alias("word")).groupBy("word").count()
            .orderBy(F.desc("count"), "word").limit(words).collect())
    return [r["word"] for r in rows]


def describe(findings: DataFrame, known: list[str]) -> DataFrame:
    """Add the forest's inputs to findings; missing paths and words count as empty ones."""
    value, path = F.col("value"), F.lower(F.coalesce("path", F.lit("")))
    before, after = F.coalesce("before", F.lit("")), F.coalesce("after", F.lit(""))
    longest = sorted(known, key=lambda w: (-len(w), w))
    rest = F.regexp_replace(F.lower(value), "|".join(longest), "") if known else value
    inputs = {
        "length": F.length(value), "digits": _share("[0-9]", value),
        "changes": _share("(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z])", value),
        "pairs": _share("(?i)[aeiou][^aeiou0-9]|[^aeiou0-9][aeiou]", value),
        "covered": 1 - F.length(rest) / F.length(value), "hex": _share("[0-9a-fA-F]", value),
        "test_path": path.rlike("test|example|sample|mock|docs?/"),
        "path_depth": F.regexp_count(path, F.lit("/")), "announced": before.rlike(_ANNOUNCED)
        | F.rtrim(F.regexp_replace(before, "[=:\"'\\s]+$", "")).rlike(_ANNOUNCED),
        "assigned": before.rlike(_ASSIGNED), "quoted": before.rlike("[\"']$") & after.rlike("^[\"']"),
        "plain_after": after.rlike(r"^[.,;!?]?(\s|$)"),
    }
    return findings.withColumns({f"f_{k}": inputs[k].cast("double") for k in FEATURES})


def train_filter(labelled: DataFrame, most: int = TRAINING_FINDINGS,
                 seed: int = 11) -> tuple[list[str], PipelineModel | float]:
    """Fit the forest on findings with a ``label`` of 1 (a secret) or 0, about ``most`` of them.

    Labels of one kind teach nothing; every finding then scores that label, or one half without any.
    """
    known_labels = labelled.where("label is not null")
    counts = {r["label"]: r["count"] for r in known_labels.groupBy("label").count().collect()}
    if len(counts) < 2:
        return [], float(next(iter(counts), 0.5))
    share = min(1.0, most / sum(counts.values()))
    chosen = known_labels.where(
        F.pmod(F.xxhash64("doc_id", "n"), F.lit(1_000_003)) < share * 1_000_003)
    known = dictionary(chosen)
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=40, maxDepth=8,
                                    seed=seed)
    inputs = VectorAssembler(inputCols=[f"f_{k}" for k in FEATURES], outputCol="features")
    rows = describe(chosen, known).withColumn("label", F.col("label").cast("double"))
    return known, Pipeline(stages=[inputs, forest]).fit(rows)


def score_findings(findings: DataFrame,
                   trained: tuple[list[str], PipelineModel | float]) -> DataFrame:
    """Findings with ``score``, the forest's probability that each one is a secret."""
    known, model = trained
    if isinstance(model, float):
        return findings.withColumn("score", F.lit(model))
    return (model.transform(describe(findings, known))
            .select(*findings.columns, vector_to_array("probability")[1].alias("score")))
