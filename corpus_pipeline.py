"""From raw documents to packed training sequences.

Each stage reads what the one before it kept, and its result is stored before the next one starts. All
but the last return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.mixing import mix_sources, row_hash
from quarry.llm.ngram_join import similar_groups
from quarry.llm.packing import VOCABULARY, pack_documents
from quarry.llm.personal_data import personal_spans, redact
from quarry.llm.quality import fit_quality_model, quality_scores
from quarry.llm.storage import sent_if_small, stored
from quarry.sources.tables import load_table


def _same_columns(documents: DataFrame, like: DataFrame) -> DataFrame:
    return documents.select(*[F.col(f"`{c}`") for c in like.columns])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on the labels, finds more likely bad than good."""
    model = fit_quality_model(docs, load_table(spark, sf_dir, "labels"))
    return _same_columns(quality_scores(docs, model).where("score >= 0.5"), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    A row that occurs several times stays once. Rows without a doc_id stay unless they are repeated.
    """
    groups = stored(similar_groups(docs).select("doc_id", "component_id"), "groups")
    repeated = groups.where("doc_id <> component_id").select("doc_id")
    kept = docs.join(sent_if_small(repeated), "doc_id", "left_anti")
    shared = groups.groupBy(F.col("doc_id").alias("_id")).count().where("count > 1").select("_id")
    if shared.isEmpty():
        return kept
    # Only rows whose id is not their own need comparing as a whole.
    shared, same = sent_if_small(stored(shared, "shared-ids")), F.col("doc_id").eqNullSafe(F.col("_id"))
    return kept.join(shared, same, "left_anti").union(kept.join(shared, same, "left_semi").distinct())


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters anew."""
    hidden = redact(docs, personal_spans(docs))
    if "n_chars" in docs.columns:
        hidden = hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return hidden


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share of the words.

    Every row is drawn by itself, also if it has no doc_id.
    """
    copies = stored(mix_sources(docs).groupBy(F.col("row_hash").alias("_row"))
                    .agg(F.count("*").alias("_rows"), F.sum("copies").cast("long").alias("_times"))
                    .where("_times > 0"), "mix-copies")
    taken = docs.withColumn("_row", row_hash(docs)).join(sent_if_small(copies), "_row")
    if not copies.where("_rows > 1").isEmpty():
        # One of several equal rows stands for the copies of them all.
        taken = taken.where("_rows = 1").union(taken.where("_rows > 1").distinct())
    taken = taken.withColumn("_times", F.explode(F.sequence(F.lit(1).cast("long"), "_times")))
    return _same_columns(taken, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every piece of every document its place in a training sequence."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("personal data", hide_personal_data),
    ("source mixing", mix_to_target_weights),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
