"""Detection on new, unlabelled flows with a stored forest."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtide.functions.columns import all_finite
from flowtide.operators.cleaning import conform_to_schema, normalize_names
from flowtide.operators.density import fit_density, shares_at_least, unusual_rows
from flowtide.operators.features import MAX_BROADCAST_LABELS
from flowtide.operators.models import score
from flowtide.schema import BENIGN, CLASS, DAY, FLOW_FIELDS, GOLD_FEATURES, INCOMING_COLUMNS, KEY, LABEL
from flowtide.functions.columns import capture_key
from flowtide.sources.bucket import (
    INCOMING_FOLDER,
    capture_files,
    discover_files,
    file_line_summary,
    parse_lines,
)

INCOMING_FIELDS = [(n, t) for n, t in FLOW_FIELDS if n != LABEL]


def incoming_files(objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Every incoming file (no row minimum): day key, header, data rows, upload time, etag."""
    return capture_files(objects, lines, INCOMING_FOLDER, min_rows=0)


def parse_incoming_flows(objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Typed flows of the incoming files of a bucket (see :func:`type_incoming_lines`)."""
    files = incoming_files(objects, lines)
    bound = discover_files(objects, INCOMING_FOLDER).count()
    return type_incoming_lines(lines, files, bound)


def type_incoming_lines(lines: DataFrame, files: DataFrame | None = None,
                        files_bound: int | None = None) -> DataFrame:
    """Typed flows of incoming files: fields bound by each file's header, lines
    repeating the header dropped, then the 79 declared columns cast with the
    bronze rules and named as in silver. Keeps the row key and ``date``.

    ``files`` (object key, day key, header) defaults to a summary of ``lines``
    themselves, as when whole files arrive one batch at a time.
    """
    if files is None:
        files = file_line_summary(lines).withColumn(
            "day_key", capture_key(F.col("object_key"), INCOMING_FOLDER))
    raw = parse_lines(lines, files, INCOMING_COLUMNS, files_bound=files_bound,
                      drop_header_lines=True, keep_empty=True)
    return normalize_names(conform_to_schema(raw, INCOMING_FIELDS))


def detect_anomalies(model: PipelineModel, flows: DataFrame, dictionary: DataFrame,
                     dictionary_rows: int | None = None, benign: str = BENIGN,
                     features: list[str] = GOLD_FEATURES) -> DataFrame:
    """Score flows whose features are all finite and keep those not predicted benign.

    Returns the row key, ``date``, the predicted label text (from the stored
    label dictionary) and the probability of the predicted class. Each flow is
    scored on its own, so the result for a flow never depends on the others.
    """
    scorable = flows.where(all_finite(list(features)))
    scored = score(model, scorable.select(*KEY, DAY, *features), keep=[*KEY, DAY])
    names = dictionary.select(F.col(CLASS).alias("prediction"), F.col(LABEL).alias("predicted_label"))
    if dictionary_rows is not None and dictionary_rows <= MAX_BROADCAST_LABELS:
        names = F.broadcast(names)
    return (scored.join(names, "prediction", "left")
            .where(F.coalesce(F.col("predicted_label") != F.lit(benign), F.lit(True)))
            .select(*KEY, DAY, "predicted_label",
                    F.array_max("probability").alias("probability")))


def detect_unknown_attacks(split: DataFrame, flows: DataFrame, dictionary: DataFrame, path: str,
                           max_share: float = 0.01, features: list[str] = GOLD_FEATURES) -> DataFrame:
    """Flows unlike known benign traffic, stored in ``path`` and read back.

    A density model learns from the benign training rows of ``split`` alone. A flow is
    flagged if at most ``max_share`` of the benign validation rows are as unusual; that
    share is its ``benign_share``, and ``max_share`` the accepted rate of false alarms.
    Without benign training or validation rows nothing is flagged. Beside the flagged
    ``flows`` the folder holds ``labels``: how many test rows of each label the same rule flags.
    """
    spark = flows.sparkSession
    labelled = split.join(F.broadcast(dictionary.select(CLASS, LABEL)), CLASS)
    benign = labelled.where(F.col(LABEL) == BENIGN)
    density = fit_density(benign.where("split = 'train'"), features)
    known = benign.where("split = 'validation'")
    if density is None or known.isEmpty():
        return flows.select(*KEY, DAY, F.lit(0.0).alias("benign_share")).limit(0)
    shares = shares_at_least(density.scores(known, []))
    scorable = flows.where(all_finite(list(features)))
    (unusual_rows(density.scores(scorable, [*KEY, DAY]), shares, max_share)
     .select(*KEY, DAY, F.col("share").alias("benign_share")).write.parquet(f"{path}/flows"))
    tested = density.scores(labelled.where("split = 'test'"), [LABEL])
    flagged = unusual_rows(tested, shares, max_share).groupBy(LABEL).agg(F.count("*").alias("flagged"))
    (tested.groupBy(LABEL).agg(F.count("*").alias("flows")).join(flagged, LABEL, "left")
     .select(LABEL, "flows", F.coalesce("flagged", F.lit(0)).alias("flagged"),
             (F.coalesce("flagged", F.lit(0)) / F.col("flows")).alias("flagged_share"))
     .write.parquet(f"{path}/labels"))
    return spark.read.parquet(f"{path}/flows")


def alert_summary(alerts: DataFrame) -> DataFrame:
    """Flagged flows and their mean probability per day and predicted label."""
    return alerts.groupBy(DAY, "predicted_label").agg(
        F.count(F.lit(1)).alias("flagged"), F.avg("probability").alias("mean_probability"))


def incoming_file_report(objects: DataFrame, lines: DataFrame, flows: DataFrame,
                         features: list[str] = GOLD_FEATURES) -> DataFrame:
    """Per incoming file: upload time, header width, typed rows, rows that cannot
    be scored (a null or non-finite feature) and the file it duplicates."""
    from flowtide.operators.quality import duplicate_of

    files = duplicate_of(incoming_files(objects, lines)).drop("data_rows")
    per = flows.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.count_if(~all_finite(list(features))).alias("unscorable"))
    return (files.join(per, "object_key", "left")
            .select("object_key", "last_modified",
                    F.coalesce(F.size(F.split("header", ",")), F.lit(0)).cast("int")
                    .alias("header_columns"),
                    F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"),
                    F.coalesce("unscorable", F.lit(0)).cast("bigint").alias("unscorable"),
                    "duplicate_of"))
