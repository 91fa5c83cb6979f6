"""Class indexing, repeatable splits and feature preparation for the classifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowtide.operators.cleaning import filter_finite, select_gold
from flowtide.schema import CLASS, GOLD_FEATURES, KEY, LABEL, SILVER_NUMERIC

SPLIT_SEED = 35092
SPLIT_WEIGHTS = (0.6, 0.2, 0.2)
SPLITS = ("train", "validation", "test")
CLASS_INDEX = "Ataque_idx"

# Most labels whose dictionary is broadcast to the flows it indexes.
MAX_BROADCAST_LABELS = 100_000


def label_dictionary(df: DataFrame, column: str = LABEL, out: str = CLASS) -> DataFrame:
    """Class index of each label by falling frequency, ties by label text.

    Returns ``Label``, ``Ataque`` (0.0 for the most frequent) and ``flows``.
    The ranking runs over the per-label counts, a table the size of the label
    set, after a partially aggregated count of the flows.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("flows"))
    w = Window.orderBy(F.col("flows").desc(), F.col(column).asc())
    return counts.select(
        column, (F.row_number().over(w) - 1).cast("double").alias(out), "flows"
    )


def index_labels(df: DataFrame, dictionary: DataFrame, dictionary_rows: int | None = None,
                 column: str = LABEL, out: str = CLASS) -> DataFrame:
    """Attach the class index of each row's label from a stored dictionary.

    The dictionary is broadcast when its row count is known to be small;
    a label missing from the dictionary is an error.
    """
    d = dictionary.select(column, out)
    if dictionary_rows is not None and dictionary_rows <= MAX_BROADCAST_LABELS:
        d = F.broadcast(d)
    joined = df.join(d, column, "left")
    return joined.withColumn(
        out,
        F.when(F.col(out).isNull() & F.col(column).isNotNull(),
               F.raise_error(F.concat(F.lit("label missing from dictionary: "), F.col(column))))
        .otherwise(F.col(out)),
    )


def collect_bounded(df: DataFrame, max_rows: int) -> DataFrame | None:
    """A copy of a small table held in the plan, or None when it has more than
    ``max_rows`` rows. Lets a join broadcast a table whose size is checked."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return None
    return df.sparkSession.createDataFrame(rows, df.schema)


def attach_classes(df: DataFrame, column: str = LABEL, out: str = CLASS) -> DataFrame:
    """Index labels by their frequency over ``df`` itself (see :func:`label_dictionary`).

    The dictionary (one row per label) is broadcast when it holds at most
    ``MAX_BROADCAST_LABELS`` labels, otherwise joined by a shuffle.
    """
    d = label_dictionary(df, column, out)
    local = collect_bounded(d, MAX_BROADCAST_LABELS)
    if local is None:
        return index_labels(df, d, None, column, out)
    return index_labels(df, local, MAX_BROADCAST_LABELS, column, out)


def gold_rows(indexed: DataFrame, features: Sequence[str] = GOLD_FEATURES,
              keep: Sequence[str] = KEY) -> DataFrame:
    """Model input: drop rows with any null, NaN or infinite number among all 78
    numeric columns, then keep the fixed features and the class index."""
    return select_gold(filter_finite(indexed, SILVER_NUMERIC), features, keep)


def distinct_classes(df: DataFrame, column: str = CLASS) -> DataFrame:
    return df.select(column).distinct()


def class_count(df: DataFrame, column: str = CLASS) -> DataFrame:
    """Number of classes and the output size a classifier needs (highest index + 1)."""
    return df.agg(
        F.count_distinct(column).alias("classes"),
        (F.max(column) + 1).cast("int").alias("output_size"),
    )


def split_bucket(seed: int = SPLIT_SEED, keys: Sequence[str] = KEY) -> F.Column:
    """0..99 from the MD5 of ``seed:key1:key2``; depends only on the row's key."""
    text = F.concat_ws(":", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys])
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return (h % 100).cast("int")


def split_dataset(df: DataFrame, weights: Sequence[float] = SPLIT_WEIGHTS,
                  seed: int = SPLIT_SEED, keys: Sequence[str] = KEY) -> DataFrame:
    """Add ``split`` (train, validation, test) by hashing each row's key.

    Repeatable and independent of partitioning; not stratified.
    """
    total = sum(weights)
    cut1 = round(100 * weights[0] / total)
    cut2 = round(100 * (weights[0] + weights[1]) / total)
    b = split_bucket(seed, keys)
    return df.withColumn(
        "split",
        F.when(b < cut1, F.lit("train")).when(b < cut2, F.lit("validation")).otherwise(F.lit("test")),
    )


def split_sizes(split: DataFrame) -> DataFrame:
    """Rows per split; every split shows, with 0 when empty."""
    counts = split.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    names = split.sparkSession.createDataFrame([(s,) for s in SPLITS], "split string")
    return (names.join(counts, "split", "left")
            .select("split", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def split_class_balance(split: DataFrame, column: str = CLASS) -> DataFrame:
    """Rows per split and class, and each class's share of its split."""
    counts = split.groupBy("split", column).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("split")
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(w))


def class_reindexer(column: str = CLASS, out: str = CLASS_INDEX) -> StringIndexer:
    """Index class values by training frequency; ties by the value as text; unseen
    values go to one extra index."""
    return StringIndexer(inputCol=column, outputCol=out, stringOrderType="frequencyDesc",
                         handleInvalid="keep")


def reindex_classes(train: DataFrame, df: DataFrame, column: str = CLASS,
                    out: str = CLASS_INDEX) -> DataFrame:
    return class_reindexer(column, out).fit(train).transform(df)


def feature_assembler(features: Sequence[str] = GOLD_FEATURES, out: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error")


def check_features(features: Sequence[str], target: str = CLASS) -> list[str]:
    """A feature list may not hold the target it predicts."""
    feats = list(features)
    if target in feats or CLASS_INDEX in feats:
        raise ValueError(f"feature list holds the target {target!r}")
    return feats


def assemble_features(df: DataFrame, features: Sequence[str] = GOLD_FEATURES,
                      out: str = "features", as_array: bool = False) -> DataFrame:
    """Pack the features, in order, into one vector (or its array form)."""
    v = feature_assembler(check_features(features), out).transform(df)
    return v.withColumn(out, vector_to_array(out)) if as_array else v


def fit_feature_stages(train: DataFrame, features: Sequence[str] = GOLD_FEATURES) -> PipelineModel:
    """Fit the class re-indexer and the feature packer together as one step."""
    stages = [class_reindexer(), feature_assembler(check_features(features))]
    return Pipeline(stages=stages).fit(train)


def standardize_features(train: DataFrame, df: DataFrame, features: Sequence[str] = GOLD_FEATURES,
                         out: str = "scaled") -> DataFrame:
    """Scale features with the train split's mean and sample deviation; a
    constant feature scales to 0.0. Without training rows there is no scale, and
    ``out`` is null."""
    if train.isEmpty():
        return df.withColumn(out, F.lit(None).cast("array<double>"))
    assembler = feature_assembler(check_features(features), "_raw_features")
    scaler = StandardScaler(inputCol="_raw_features", outputCol=out, withMean=True, withStd=True)
    model = Pipeline(stages=[assembler, scaler]).fit(train)
    return model.transform(df).drop("_raw_features").withColumn(out, vector_to_array(out))
