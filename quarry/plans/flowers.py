"""Species classification from flower measurements (``flowers``: four measurements in cm and a
species label; a few samples appear twice under the same sample_id).

Rows: each sample_id once, all four measurements present. Labels are indexed on training rows
(most frequent first, ties alphabetical); test rows whose label training never saw are dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.hashing import unit_hash
from quarry.functions.text import normalise
from quarry.models import classification as clf
from quarry.models import evaluation, features
from quarry.operators import profile, relational
from quarry.plans.sql_parts import unit_hash_sql
from quarry.sources.csv import read_csv_headerless
from quarry.sources.tables import load_table

MEASURES = ["sep_len", "sep_wid", "pet_len", "pet_wid"]
# Column order of a headerless measurement file.
MEASUREMENT_FILE_COLUMNS = ["sample_id", *MEASURES, "species"]


@dataclass
class FlowerData:
    train: DataFrame
    test: DataFrame


def _flowers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "flowers")


def flower_data(spark: SparkSession, tables_dir: str, seed: str, fraction: float) -> FlowerData:
    """Split by u(seed, sample_id) < fraction, index labels on training rows, assemble features."""
    return split_and_prepare(_flowers(spark, tables_dir), seed, fraction)


def split_and_prepare(flowers: DataFrame, seed: str, fraction: float) -> FlowerData:
    """``flower_data`` for any frame with sample_id, the four measurements and species."""
    flowers = relational.drop_copies(flowers)
    complete = flowers.where(F.col("sep_len").isNotNull() & F.col("sep_wid").isNotNull()
                             & F.col("pet_len").isNotNull() & F.col("pet_wid").isNotNull())
    is_train = unit_hash(seed, "sample_id") < F.lit(fraction)
    train, test = complete.where(is_train), complete.where(~is_train)
    labels = features.index_labels(train, "species", "label", handle_invalid="skip")

    def prepare(df: DataFrame) -> DataFrame:
        return features.assemble(labels.transform(df), MEASURES, "features").select(
            "sample_id", "label", "features")

    return FlowerData(prepare(train), prepare(test))


def _predict(spark: SparkSession, tables_dir: str, estimator, seed: str = "42",
             fraction: float = 0.7) -> DataFrame:
    data = flower_data(spark, tables_dir, seed, fraction)
    train = data.train.persist()
    try:
        model = estimator.fit(train)
    finally:
        train.unpersist()
    return model.transform(data.test)


def _labelled(scored: DataFrame) -> DataFrame:
    return scored.select("sample_id", F.col("label").cast("int").alias("label_index"),
                         F.col("prediction").cast("int").alias("prediction"))


def flower_decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out species predicted by a depth-5 gini tree: sample_id, label_index, prediction."""
    return _labelled(_predict(spark, tables_dir, clf.decision_tree()))


def flower_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out species predicted by a ten-tree forest: sample_id, label_index, prediction."""
    return _labelled(_predict(spark, tables_dir, clf.random_forest()))


def flower_tree_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each measurement's share of the impurity that the ten-tree forest removes: feature, importance."""
    train = flower_data(spark, tables_dir, "42", 0.7).train.persist()
    try:
        shares = clf.random_forest().fit(train).featureImportances.toArray().tolist()
    finally:
        train.unpersist()
    return spark.createDataFrame(list(zip(MEASURES, shares)), "feature string, importance double")


def flower_naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out species by multinomial naive Bayes on a 60/40 split (seed '1234')."""
    return _labelled(_predict(spark, tables_dir, clf.naive_bayes(), "1234", 0.6))


def flower_class_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes class probabilities of every held-out flower, beside label and prediction."""
    scored = _predict(spark, tables_dir, clf.naive_bayes(), "1234", 0.6)
    return clf.class_probabilities(scored, "sample_id")


def flower_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tree, forest and naive Bayes on one shared split: model, n_test, accuracy."""
    return compare_classifiers(flower_data(spark, tables_dir, "42", 0.7))


def flower_classifiers_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """``flower_classifiers`` over a headerless measurement file.

    The file's columns are, by position, those of ``MEASUREMENT_FILE_COLUMNS``; their types are
    inferred from the values.
    """
    flowers = read_csv_headerless(spark, path, MEASUREMENT_FILE_COLUMNS)
    return compare_classifiers(split_and_prepare(flowers, "42", 0.7))


def compare_classifiers(data: FlowerData) -> DataFrame:
    """Fit the three models on the shared training rows; held-out accuracy of each."""
    train = data.train.persist()
    estimators = [("decision_tree", clf.decision_tree()),
                  ("random_forest", clf.random_forest()),
                  ("naive_bayes", clf.naive_bayes())]
    try:
        models = clf.fit_concurrently(estimators, train, parallelism=len(estimators))
    finally:
        train.unpersist()
    results = [evaluation.accuracy(model.transform(data.test)).select(F.lit(name).alias("model"), "*")
               for name, model in models]
    out = results[0].unionByName(results[1]).unionByName(results[2])
    return out.select("model", F.col("n_test").cast("bigint"), "accuracy")


def flower_label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every species as stored: n rows and its index (n descending, ties by species)."""
    counts = _flowers(spark, tables_dir).groupBy("species").agg(F.count(F.lit(1)).alias("n"))
    # One row per distinct label: the ranking runs over the (small) set of classes.
    w = Window.orderBy(F.col("n").desc(), F.col("species").asc())
    return counts.select("species", "n", (F.row_number().over(w) - 1).cast("int").alias("label_index"))


def flower_species_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per normalised species and measurement: n, mean, sample stddev, min, max."""
    flowers = relational.drop_copies(_flowers(spark, tables_dir))
    return profile.grouped_stats(flowers, [normalise("species").alias("species")], MEASURES)


def flower_clusters(spark: SparkSession, tables_dir: str, clusters: int = 3,
                    starts: int = 5) -> DataFrame:
    """Group samples by their measurements alone: sample_id, species and cluster (from 0).

    k-means runs from several starts, and the one with the least sum of squared distances is kept.
    Species plays no part; it is returned to compare the clusters with. Samples of fewer different
    measurements than clusters get one cluster for each.
    """
    samples = relational.drop_copies(_flowers(spark, tables_dir)).dropna(subset=MEASURES)
    points = features.assemble(samples, MEASURES, "features").select("sample_id", "species", "features")
    if points.isEmpty():
        return points.select("sample_id", "species", F.lit(0).alias("cluster"))
    points = points.persist()
    fits = [KMeans(k=clusters, maxIter=100, tol=1e-9, seed=seed).fit(points) for seed in range(starts)]
    best = min(fits, key=lambda fit: fit.summary.trainingCost)
    points.unpersist()
    return best.transform(points).select("sample_id", "species", F.col("prediction").alias("cluster"))


# Reference SQL (DuckDB): label index, species summary and the naive Bayes model in closed form.

FLOWER_LABEL_INDEX_SQL = """
SELECT species, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, species) - 1 AS INTEGER) AS label_index
FROM flowers GROUP BY species
"""

FLOWER_SPECIES_SUMMARY_SQL = """
WITH f AS (SELECT DISTINCT * FROM flowers)
{parts}
""".format(parts="\nUNION ALL\n".join(
    f"SELECT lower(trim(species)) AS species, '{m}' AS measurement, count({m}) AS n, avg({m}) AS mean, "
    f"stddev_samp({m}) AS stddev, min({m}) AS min_value, max({m}) AS max_value FROM f GROUP BY 1"
    for m in MEASURES))

_BAYES_SCORES = """
WITH d AS (SELECT *, {u} AS u FROM (SELECT DISTINCT * FROM flowers)
           WHERE sep_len IS NOT NULL AND sep_wid IS NOT NULL AND pet_len IS NOT NULL
             AND pet_wid IS NOT NULL),
lab AS (SELECT species, count(*) AS n_c, sum(sep_len) AS s1, sum(sep_wid) AS s2, sum(pet_len) AS s3,
               sum(pet_wid) AS s4 FROM d WHERE u < 0.6 GROUP BY species),
idx AS (SELECT *, row_number() OVER (ORDER BY n_c DESC, species) - 1 AS class_index FROM lab),
tot AS (SELECT sum(n_c) AS n_all, count(*) AS n_classes FROM lab),
mdl AS (SELECT class_index, species, ln((n_c + 1) / (n_all + n_classes)) AS prior,
               ln((s1 + 1) / (s1 + s2 + s3 + s4 + 4)) AS w1, ln((s2 + 1) / (s1 + s2 + s3 + s4 + 4)) AS w2,
               ln((s3 + 1) / (s1 + s2 + s3 + s4 + 4)) AS w3, ln((s4 + 1) / (s1 + s2 + s3 + s4 + 4)) AS w4
        FROM idx, tot),
te AS (SELECT d.*, idx.class_index AS label_index FROM d JOIN idx USING (species) WHERE u >= 0.6),
sc AS (SELECT te.sample_id, te.label_index, mdl.class_index,
              prior + sep_len * w1 + sep_wid * w2 + pet_len * w3 + pet_wid * w4 AS score
       FROM te, mdl),
pr AS (SELECT sample_id, (list(class_index ORDER BY score DESC, class_index))[1] AS prediction,
              max(score) AS top FROM sc GROUP BY sample_id)
""".format(u=unit_hash_sql("1234", "sample_id"))

FLOWER_NAIVE_BAYES_SQL = _BAYES_SCORES + """
SELECT DISTINCT sc.sample_id, CAST(label_index AS INTEGER) AS label_index,
       CAST(prediction AS INTEGER) AS prediction
FROM sc JOIN pr USING (sample_id)
"""

FLOWER_CLASS_PROBABILITIES_SQL = _BAYES_SCORES + """
SELECT sc.sample_id, CAST(label_index AS INTEGER) AS label_index,
       CAST(class_index AS INTEGER) AS class_index,
       exp(score - top) / sum(exp(score - top)) OVER (PARTITION BY sc.sample_id) AS probability,
       CAST(prediction AS INTEGER) AS prediction
FROM sc JOIN pr USING (sample_id)
"""
