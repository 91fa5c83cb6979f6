"""Model jobs: choose and compare forests, evaluate models on rows held out by hash or
by date, and store a run so detection can use it later."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtide.functions.columns import capture_date, capture_key
from flowtide.operators.evaluation import holdout_report
from flowtide.operators.models import FOREST_SEED, kept_in_fixed_order, score, train_random_forest
from flowtide.schema import CLASS, LABEL
from flowtide.sources.bucket import CAPTURE_FOLDER

MODEL_NAMES = ("random_forest", "perceptron", "decision_tree")
HOLDOUT_SPLITS = ("validation", "test")


def output_size(gold: DataFrame, column: str = CLASS) -> int:
    """Highest class index + 1: the perceptron's output layer size."""
    top = gold.agg(F.max(column).alias("m")).first()["m"]
    return int(top) + 1 if top is not None else 1


def scored_holdout(models: dict[str, PipelineModel], split: DataFrame,
                   splits: Sequence[str] = HOLDOUT_SPLITS) -> DataFrame:
    """Predictions of every model on the hold-out rows, tagged by model and split."""
    rows = split.where(F.col("split").isin(*splits))
    parts = [score(m, rows, keep=["split", CLASS]).select(
        F.lit(name).alias("model"), "split", F.col(CLASS).alias("label"), "prediction")
        for name, m in models.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def weighted_f1(models: dict[str, PipelineModel], split: DataFrame, part: str) -> dict[str, float]:
    """The weighted F1 of each model over all rows of one split; none if it has no rows."""
    return {r["model"]: r["weighted_f1"] for r in holdout_report(scored_holdout(models, split, [part])).collect()}


def tune_forest(split: DataFrame, tree_counts: Sequence[int] = (20, 50), depths: Sequence[int] = (5, 10),
                seed: int = FOREST_SEED) -> tuple[PipelineModel, DataFrame]:
    """The forest with the best size and depth, and a row per pair of them.

    Every forest learns from the training rows and is measured on the validation rows.
    Only the best one, with ties going to fewer trees and then to the smaller depth, is
    measured on the test rows, so these have no say in the choice.
    """
    train = split.where("split = 'train'")
    grid = [(trees, depth) for trees in sorted(set(tree_counts)) for depth in sorted(set(depths))]
    with kept_in_fixed_order(train) as rows:
        fitted = {f"{trees}-{depth}": train_random_forest(rows, seed=seed, num_trees=trees, max_depth=depth, ordered=True)
                  for trees, depth in grid}
    measured = weighted_f1(fitted, split, "validation")
    scores = [measured.get(name) for name in fitted]
    chosen = min(range(len(grid)), key=lambda i: (-(scores[i] or 0.0), grid[i]))
    model = list(fitted.values())[chosen]
    tested = weighted_f1({"chosen": model}, split, "test").get("chosen")
    rows = [(*pair, score, i == chosen, tested if i == chosen else None) for i, (pair, score) in enumerate(zip(grid, scores))]
    return model, split.sparkSession.createDataFrame(
        rows, "trees int, depth int, validation_f1 double, chosen boolean, test_f1 double")


def evaluate_later_days(gold: DataFrame, dictionary: DataFrame, cutoff: str, seed: int = FOREST_SEED) -> DataFrame:
    """What a forest that learned from earlier capture days recognises on later ones.

    The forest learns from all rows of days before ``cutoff``, a date such as
    ``2026-10-24``, and predicts those of the other days. One row per later day and class:
    ``flows``, whether the class was ``seen`` before, the ``correct`` predictions and their
    share, ``recall``. Rows whose file names no date are left out.
    """
    dated = gold.withColumn("test_date", capture_date(capture_key("object_key", CAPTURE_FOLDER)))
    first = F.lit(cutoff).cast("date")
    earlier, later = dated.where(F.col("test_date") < first), dated.where(F.col("test_date") >= first)
    if earlier.isEmpty():
        scored = later.withColumn("prediction", F.lit(None).cast("double"))
    else:
        scored = score(train_random_forest(earlier, seed=seed), later, keep=["test_date", CLASS])
    counts = scored.groupBy("test_date", CLASS).agg(
        F.count("*").alias("flows"), F.count_if(F.col("prediction") == F.col(CLASS)).alias("correct"))
    seen = earlier.select(CLASS).distinct().withColumn("seen", F.lit(True))
    return (counts.join(dictionary.select(CLASS, LABEL), CLASS).join(seen, CLASS, "left")
            .select("test_date", CLASS, LABEL, "flows", F.coalesce("seen", F.lit(False)).alias("seen"), "correct",
                    (F.col("correct") / F.col("flows")).alias("recall")))


def compare_forests(models: dict[str, tuple[PipelineModel | None, int]], split: DataFrame) -> DataFrame:
    """Compares forests on all test rows; the first one with the highest F1 is in use.

    ``models`` gives each forest, or None where there was nothing to learn from, and its
    number of training rows. Forests that can't be measured are never in use.
    """
    fitted = {name: model for name, (model, _) in models.items() if model is not None}
    measured = weighted_f1(fitted, split, "test") if fitted else {}
    best = max(measured, key=lambda name: (measured[name], -list(models).index(name)), default=None)
    tested = split.where("split = 'test'").count()
    return split.sparkSession.createDataFrame(
        [(name, rows, tested, measured.get(name), name == best) for name, (_, rows) in models.items()],
        "forest string, train_rows bigint, test_rows bigint, test_f1 double, in_use boolean")


def save_run(spark: SparkSession, path: str, model: PipelineModel, dictionary: DataFrame,
             report: DataFrame) -> None:
    """Store a model, its label dictionary and its evaluation under one run folder,
    replacing an earlier run of the same name."""
    base = path.rstrip("/")
    model.write().overwrite().save(f"{base}/model")
    dictionary.coalesce(1).write.mode("overwrite").parquet(f"{base}/labels")
    report.coalesce(1).write.mode("overwrite").parquet(f"{base}/report")


def load_run(spark: SparkSession, path: str) -> tuple[PipelineModel, DataFrame, DataFrame]:
    base = path.rstrip("/")
    model = PipelineModel.load(f"{base}/model")
    labels = spark.read.parquet(f"{base}/labels")
    report = spark.read.parquet(f"{base}/report")
    return model, labels, report


def same_predictions(a: PipelineModel, b: PipelineModel, rows: DataFrame) -> bool:
    """Whether two models score every row identically. Both score a row in the same
    pass, so nothing is shuffled."""
    first = score(a, rows).drop("raw_prediction").withColumnsRenamed(
        {"prediction": "first_prediction", "probability": "first_probability"})
    return score(b, first).where(
        "NOT (prediction <=> first_prediction AND probability <=> first_probability)").isEmpty()
