"""Queries over gold: classes, splits, features, metrics and the three models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtide.catalog import bucket
from flowtide.catalog.bucket import GOLD_SQL, sql_ident
from flowtide.operators import evaluation, features, models
from flowtide.plans import layers, learning
from flowtide.schema import BENIGN, CLASS, GOLD_FEATURES, KEY, LABEL
from flowtide.sources.lake import Lake

SEED = models.FOREST_SEED
# Capture days from this date on test a forest that learned from the days before.
LATER_DAYS = "2026-10-24"


def gold(spark: SparkSession, root: str) -> DataFrame:
    """Gold rows of the bucket, as stored in the lake."""
    return bucket.gold(spark, root)


def stored_gold(spark: SparkSession, root: str) -> tuple[DataFrame, Lake]:
    """Gold rows and the lake holding them with their label dictionary, so model
    training starts from a short lineage over Parquet files."""
    return bucket.gold(spark, root), bucket.lake(spark, root)


def distinct_classes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct class values present in gold."""
    return features.distinct_classes(gold(spark, root))


def class_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of classes in gold and the output size a classifier needs."""
    return features.class_count(gold(spark, root))


def split_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Every gold row with its split: train, validation or test."""
    return features.split_dataset(gold(spark, root)).select(*KEY, CLASS, "split")


def split_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each split."""
    return features.split_sizes(features.split_dataset(gold(spark, root)))


def split_class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Class mix of each split."""
    return features.split_class_balance(features.split_dataset(gold(spark, root)))


def _split(spark: SparkSession, root: str) -> DataFrame:
    return features.split_dataset(gold(spark, root))


def reindex_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class re-indexed by its frequency in the training split."""
    split = _split(spark, root)
    train = split.where(F.col("split") == "train")
    return features.reindex_classes(train, split).select(
        *KEY, "split", CLASS, features.CLASS_INDEX)


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """The 22 gold features of each row packed in order into one vector."""
    return features.assemble_features(gold(spark, root), as_array=True).select(
        *KEY, "features", CLASS)


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Gold features scaled with the training split's mean and deviation."""
    split = _split(spark, root)
    train = split.where(F.col("split") == "train")
    return features.standardize_features(train, split).select(*KEY, "split", "scaled")


def fit_feature_stages(spark: SparkSession, root: str) -> DataFrame:
    """Re-indexer and feature packer fitted on train, stored, reloaded and applied."""
    lake = bucket.lake(spark, root)
    split = _split(spark, root)
    model = features.fit_feature_stages(split.where(F.col("split") == "train"))
    path = lake.path("feature_stages")
    model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    return reloaded.transform(split).select(
        *KEY, "split", CLASS, features.CLASS_INDEX,
        vector_to_array("features").alias("features"))


def _stand_in_validation(spark: SparkSession, root: str) -> DataFrame:
    """Validation rows with a fixed stand-in prediction, so metrics are exact:
    class 0.0 when ``Fwd_Seg_Size_Min`` is 20, else the true class."""
    split = _split(spark, root).where(F.col("split") == "validation")
    pred = F.when(F.col("Fwd_Seg_Size_Min") == 20, F.lit(0.0)).otherwise(F.col(CLASS))
    return split.select(F.col(CLASS).alias("label"), pred.alias("prediction"))


def _stand_in_confusion(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.confusion_matrix(_stand_in_validation(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """True against predicted class counts on the validation split."""
    return _stand_in_confusion(spark, root)


def accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Share of validation rows predicted correctly."""
    return evaluation.accuracy(_stand_in_confusion(spark, root))


def weighted_precision(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision weighted by class share."""
    return evaluation.weighted_precision(_stand_in_confusion(spark, root))


def weighted_recall(spark: SparkSession, root: str) -> DataFrame:
    """Per-class recall weighted by class share."""
    return evaluation.weighted_recall(_stand_in_confusion(spark, root))


def weighted_f1(spark: SparkSession, root: str) -> DataFrame:
    """Per-class F1 weighted by class share."""
    return evaluation.weighted_f1(_stand_in_confusion(spark, root))


def per_class_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall, F1 and support of each class on validation."""
    return evaluation.per_class_metrics(_stand_in_confusion(spark, root)).select(
        "class_index", "support", "predicted", "precision", "recall", "f1")


def _trained(spark: SparkSession, root: str, which: str, seed: int = SEED, fit: bool = False
             ) -> tuple[PipelineModel, DataFrame, Lake]:
    """A model trained on the train split of the stored gold, kept in the lake.

    Scoring uses the model kept for this version of the tables and this seed, if
    there is one; with ``fit`` the model is always trained and replaces it.
    """
    g, lake = stored_gold(spark, root)
    split = features.split_dataset(g)
    path = lake.path(f"models/{which}-{seed}")
    if not fit and bucket.complete(spark, f"{path}/metadata"):
        return PipelineModel.load(path), split, lake
    train = split.where(F.col("split") == "train")
    if train.isEmpty():
        raise ValueError("the gold table has no training rows")
    if which == "random_forest":
        model = models.train_random_forest(train, GOLD_FEATURES, seed=seed)
    elif which == "perceptron":
        model = models.train_mlp(train, learning.output_size(g), GOLD_FEATURES)
    elif which == "decision_tree":
        model = models.train_decision_tree(train, GOLD_FEATURES, seed=seed)
    else:
        raise ValueError(which)
    model.write().overwrite().save(path)
    return model, split, lake


def _all_trained(spark: SparkSession, root: str, seed: int
                 ) -> tuple[dict[str, PipelineModel], DataFrame, Lake]:
    trained = {name: _trained(spark, root, name, seed, fit=True) for name in learning.MODEL_NAMES}
    split, lake = trained["random_forest"][1], trained["random_forest"][2]
    return {name: t[0] for name, t in trained.items()}, split, lake


def _validation_predictions(model: PipelineModel, split: DataFrame) -> DataFrame:
    rows = split.where(F.col("split") == "validation")
    return models.score(model, rows, keep=[*KEY, CLASS]).select(
        *KEY, CLASS, "prediction", "probability")


def train_random_forest(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Forest trained on the train split; its predictions on validation rows."""
    model, split, _ = _trained(spark, root, "random_forest", seed, fit=True)
    return _validation_predictions(model, split)


def train_mlp(spark: SparkSession, root: str) -> DataFrame:
    """Perceptron trained on the train split; its predictions on validation rows."""
    model, split, _ = _trained(spark, root, "perceptron", fit=True)
    return _validation_predictions(model, split)


def train_decision_tree(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Decision tree trained on the train split; its predictions on validation rows."""
    model, split, _ = _trained(spark, root, "decision_tree", seed, fit=True)
    return _validation_predictions(model, split)


def score_flows(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Every gold row scored by the trained forest."""
    model, split, _ = _trained(spark, root, "random_forest", seed)
    return models.score(model, split, keep=[*KEY, CLASS]).select(
        *KEY, CLASS, "raw_prediction", "probability", "prediction")


def holdout_report(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Hold-out metrics of the three models on validation and test."""
    trained, split, _ = _all_trained(spark, root, seed)
    return evaluation.holdout_report(learning.scored_holdout(trained, split))


def train_and_evaluate(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Train the three models and report their hold-out metrics."""
    return holdout_report(spark, root, seed).drop("rows")


def _split_to_train(spark: SparkSession, root: str) -> tuple[DataFrame, Lake]:
    g, lake = stored_gold(spark, root)
    split = features.split_dataset(g)
    if split.where("split = 'train'").isEmpty():
        raise ValueError("the gold table has no training rows")
    return split, lake


def tune_random_forest(spark: SparkSession, root: str, tree_counts: Sequence[int] = (20, 50),
                       depths: Sequence[int] = (5, 10), seed: int = SEED) -> DataFrame:
    """Forests of several sizes and depths compared on validation rows; the best one is
    kept and measured on the test rows."""
    split, lake = _split_to_train(spark, root)
    model, report = learning.tune_forest(split, tree_counts, depths, seed)
    model.write().overwrite().save(lake.path(f"models/tuned_forest-{seed}"))
    return report


def evaluate_later_days(spark: SparkSession, root: str, cutoff: str = LATER_DAYS, seed: int = SEED) -> DataFrame:
    """Which attacks of later capture days a forest recognises that learned from earlier ones."""
    g, lake = stored_gold(spark, root)
    return learning.evaluate_later_days(g, layers.read_dictionary(spark, lake.labels), cutoff, seed)


def retrain_forest(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Refreshes the stored layers, trains a forest on them and puts it into use if it beats
    the current one. The forest in use is stored with the refreshed label dictionary."""
    refreshed = bucket.refreshed_lake(spark, root)
    split = features.split_dataset(layers.read_gold(spark, refreshed.gold))
    train = split.where("split = 'train'")
    known = features.split_dataset(gold(spark, root)).where("split = 'train'").count()
    rows = train.count()
    models_of = {"current": (_trained(spark, root, "random_forest", seed)[0] if known else None, known),
                 "new": (models.train_random_forest(train, GOLD_FEATURES, seed=seed) if rows else None, rows)}
    report = learning.compare_forests(models_of, split)
    for row in report.where("in_use").collect():
        learning.save_run(spark, refreshed.path("runs/in_use"), models_of[row["forest"]][0],
                          layers.read_dictionary(spark, refreshed.labels), report)
    return report


def alert_thresholds(spark: SparkSession, root: str, max_rate: float = 0.01, seed: int = SEED) -> DataFrame:
    """Per attack class, the forest probability from which a flow should raise an alert. The
    full curve of every class is stored beside the model."""
    model, split, lake = _trained(spark, root, "random_forest", seed)
    classes = model.stages[-1].getOrDefault("values")
    path = lake.path(f"models/alert_curves-{seed}")
    evaluation.alert_curves(_validation_predictions(model, split), classes).write.mode("overwrite").parquet(path)
    thresholds = evaluation.alert_thresholds(spark.read.parquet(path), max_rate)
    names = spark.createDataFrame([(c,) for c in classes], f"{CLASS} double").join(
        layers.read_dictionary(spark, lake.labels).select(CLASS, LABEL), CLASS)
    zero = lambda name, kind: F.coalesce(name, F.lit(0)).cast(kind).alias(name)
    return names.where(F.col(LABEL) != BENIGN).join(thresholds, CLASS, "left").select(
        CLASS, LABEL, "threshold", zero("flows", "bigint"), zero("flagged", "bigint"), "precision", "recall",
        zero("false_alarm_rate", "double"))


def holdout_leakage(spark: SparkSession, root: str) -> DataFrame:
    """Validation and test flows whose feature values also occur in the training split."""
    return evaluation.holdout_leakage(features.split_dataset(gold(spark, root)), GOLD_FEATURES)


def save_model_run(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Store the forest with its label dictionary and evaluation, then read them back."""
    trained, split, lake = _all_trained(spark, root, seed)
    report = evaluation.holdout_report(learning.scored_holdout(trained, split))
    dictionary = layers.read_dictionary(spark, lake.labels)
    run = lake.path("runs/latest")
    learning.save_run(spark, run, trained["random_forest"], dictionary, report)
    model, _, stored_report = learning.load_run(spark, run)
    if not learning.same_predictions(trained["random_forest"], model, split):
        raise RuntimeError("reloaded model scores differently from the saved one")
    return stored_report.select("model", "split", "rows", "accuracy", "weighted_precision",
                                "weighted_recall", "weighted_f1")


# -------------------------------------------------------------- result SQL
# What each query returns, stated in plain SQL over the bucket tables.

DISTINCT_CLASSES_SQL = GOLD_SQL + """
SELECT DISTINCT "Ataque" FROM gold"""

CLASS_COUNT_SQL = GOLD_SQL + """
SELECT count(DISTINCT "Ataque") AS classes, CAST(max("Ataque") + 1 AS INTEGER) AS output_size FROM gold"""

SPLIT_DATASET_SQL = GOLD_SQL + """
SELECT object_key, line_no, "Ataque", split FROM split"""

SPLIT_SIZES_SQL = GOLD_SQL + """
SELECT s.split, count(t.split) AS rows
FROM (VALUES ('train'), ('validation'), ('test')) s(split) LEFT JOIN split t USING (split)
GROUP BY s.split"""

SPLIT_CLASS_BALANCE_SQL = GOLD_SQL + """
SELECT split, "Ataque", rows, rows / sum(rows) OVER (PARTITION BY split) AS share
FROM (SELECT split, "Ataque", count(*) AS rows FROM split GROUP BY 1, 2)"""

REINDEX_CLASSES_SQL = GOLD_SQL + """,
train_rank AS (
  SELECT "Ataque", CAST(row_number() OVER (ORDER BY n DESC, CAST("Ataque" AS VARCHAR)) - 1 AS DOUBLE) AS idx
  FROM (SELECT "Ataque", count(*) AS n FROM split WHERE split = 'train' GROUP BY 1))
SELECT s.object_key, s.line_no, s.split, s."Ataque",
       coalesce(r.idx, CAST((SELECT count(*) FROM train_rank) AS DOUBLE)) AS "Ataque_idx"
FROM split s LEFT JOIN train_rank r USING ("Ataque")"""


def _assemble_sql() -> str:
    feats = ", ".join(f"CAST({sql_ident(c)} AS DOUBLE)" for c in GOLD_FEATURES)
    return GOLD_SQL + f"""
SELECT object_key, line_no, [{feats}] AS features, "Ataque" FROM gold"""


ASSEMBLE_FEATURES_SQL = _assemble_sql()

_FEATURES = ", ".join(map(sql_ident, GOLD_FEATURES))

HOLDOUT_LEAKAGE_SQL = GOLD_SQL + f""",
known AS (SELECT {_FEATURES}, list(DISTINCT "Ataque") AS classes FROM split WHERE split = 'train' GROUP BY ALL)
SELECT s.split, s."Ataque", count(*) AS flows, count(k.classes) AS seen,
       count(*) FILTER (WHERE NOT list_contains(k.classes, s."Ataque")) AS conflicting
FROM split s LEFT JOIN known k USING ({_FEATURES}) WHERE s.split <> 'train' GROUP BY 1, 2"""

_STAND_IN = """,
pairs AS (SELECT "Ataque" AS label,
                 CASE WHEN "Fwd_Seg_Size_Min" = 20 THEN 0.0 ELSE "Ataque" END AS prediction
          FROM split WHERE split = 'validation'),
cm AS (SELECT label, prediction, count(*) AS count FROM pairs GROUP BY 1, 2),
classes AS (SELECT label AS c FROM cm UNION SELECT prediction FROM cm),
pc AS (
  SELECT c AS class_index,
         coalesce((SELECT sum(count) FROM cm WHERE label = c), 0) AS support,
         coalesce((SELECT sum(count) FROM cm WHERE prediction = c), 0) AS predicted,
         coalesce((SELECT sum(count) FROM cm WHERE label = c AND prediction = c), 0) AS tp
  FROM classes),
pm AS (
  SELECT *, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0.0 END AS precision,
         CASE WHEN support > 0 THEN tp / support END AS recall FROM pc),
pf AS (
  SELECT *, CASE WHEN recall IS NULL THEN NULL WHEN precision + recall = 0 THEN 0.0
                 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM pm)"""

CONFUSION_MATRIX_SQL = GOLD_SQL + _STAND_IN + """
SELECT label, prediction, count FROM cm"""

ACCURACY_SQL = GOLD_SQL + _STAND_IN + """
SELECT sum(tp) / sum(support) AS accuracy FROM pf WHERE support > 0"""

WEIGHTED_PRECISION_SQL = GOLD_SQL + _STAND_IN + """
SELECT sum(support * precision) / sum(support) AS weighted_precision FROM pf WHERE support > 0"""

WEIGHTED_RECALL_SQL = GOLD_SQL + _STAND_IN + """
SELECT sum(support * recall) / sum(support) AS weighted_recall FROM pf WHERE support > 0"""

WEIGHTED_F1_SQL = GOLD_SQL + _STAND_IN + """
SELECT sum(support * f1) / sum(support) AS weighted_f1 FROM pf WHERE support > 0"""

PER_CLASS_METRICS_SQL = GOLD_SQL + _STAND_IN + """
SELECT class_index, support, predicted, precision, recall, f1 FROM pf"""
