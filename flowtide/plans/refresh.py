"""Refreshing stored layers after capture files were replaced or arrived late.

A bucket keeps one object per key, but the same key can be uploaded again: longer,
shorter, with another header or empty. Only the latest version of a file counts.
A refresh compares the counting versions with those that the stored layers were built
from, and rewrites the days, labels and classes that changed files touch. Labels keep
their class numbers, so models trained before a refresh stay valid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowtide.functions.columns import capture_key, decoded_path
from flowtide.operators.features import MAX_BROADCAST_LABELS
from flowtide.operators.profiling import daily_profiles
from flowtide.plans import layers
from flowtide.schema import CLASS, DAY, KEY, LABEL
from flowtide.sources.bucket import CAPTURE_FOLDER, MAX_BROADCAST_FILES, MIN_ROWS, bounded_broadcast, discover_files
from flowtide.sources.lake import Lake, complete, shared_dir, write_layer


def counting_versions(objects: DataFrame, uploads: DataFrame, folder: str = CAPTURE_FOLDER) -> DataFrame:
    """The version of each capture file that counts, in the shape of a bucket listing,
    with its ``day_key`` and its ``upload_id`` (null for the listed object).

    The latest version counts, whatever it holds. On equal dates an upload comes
    before the listed object, and a larger ``upload_id`` before a smaller one.
    """
    columns = ["object_key", "size_bytes", "last_modified", "etag", "storage_class", "upload_id"]
    listed = objects.withColumn("upload_id", F.lit(None).cast("bigint")).select(columns)
    uploaded = (uploads.withColumnRenamed("uploaded_at", "last_modified")
                .withColumn("storage_class", F.lit("STANDARD")).select(columns))
    order = F.struct("last_modified", F.col("upload_id").isNotNull().alias("is_upload"), "upload_id")
    latest = (listed.unionByName(uploaded).groupBy("object_key")
              .agg(F.max_by(F.struct(*columns[1:]), order).alias("version")).select("object_key", "version.*"))
    return latest.join(discover_files(latest, folder).select("object_key", "day_key"), "object_key")


def counting_lines(versions: DataFrame, lines: DataFrame, upload_lines: DataFrame) -> DataFrame:
    """The lines of these versions, as lines of the bucket."""
    files = versions.count()
    listed = versions.where("upload_id IS NULL").select("object_key")
    uploaded = versions.where("upload_id IS NOT NULL").select("upload_id", "object_key")
    return (lines.join(bounded_broadcast(listed, files, MAX_BROADCAST_FILES), "object_key", "left_semi")
            .select("object_key", "line_no", "line")
            .unionByName(upload_lines.join(bounded_broadcast(uploaded, files, MAX_BROADCAST_FILES), "upload_id")
                         .select("object_key", "line_no", "line")))


def changed_days(stored: DataFrame, versions: DataFrame) -> list[str]:
    """Day keys with a file whose content differs from the stored one, is new or is gone."""
    new, old = layers.file_marks(versions), stored.withColumnsRenamed({"mark": "old_mark", "day_key": "old_day"})
    rows = (new.join(old, "object_key", "full").where("NOT (mark <=> old_mark)")
            .select(F.coalesce("day_key", "old_day").alias("day_key")).distinct().collect())
    return sorted(r["day_key"] for r in rows)


def replace_partitions(df: DataFrame, path: str, column: str, values: Sequence) -> None:
    """Replaces the partitions of a stored layer for these values of its partition
    column by the rows of ``df``, and leaves all others untouched. A partition that has
    no rows any more is overwritten with an empty file."""
    seen = Observation()
    write_layer(df.observe(seen, F.collect_set(column).alias("values")), path, [column],
                mode="overwrite", dynamic_overwrite=True)
    gone = sorted(set(values) - set(seen.get["values"]))
    if gone:
        left = df.sparkSession.read.schema(StructType([df.schema[column]])).parquet(path).where(F.col(column).isin(gone))
        folder = F.regexp_replace(decoded_path(F.col("_metadata.file_path")), "/[^/]*$", "")
        for row in left.select(folder.alias("folder")).distinct().collect():
            df.drop(column).limit(0).coalesce(1).write.mode("overwrite").parquet(row["folder"])


def extend_dictionary(dictionary: DataFrame, silver: DataFrame) -> DataFrame:
    """The label dictionary with the labels of ``silver`` that it lacks. They take the next
    class numbers by falling frequency, ties by label; known labels keep theirs."""
    counts = silver.groupBy(LABEL).agg(F.count(F.lit(1)).alias("flows"))
    first = dictionary.agg(F.coalesce(F.max(CLASS) + 1, F.lit(0.0)).alias("first"))
    number = F.row_number().over(Window.orderBy(F.desc("flows"), LABEL)) - 1
    added = (counts.join(dictionary, LABEL, "left_anti").withColumn("number", number).join(F.broadcast(first))
             .select(LABEL, (F.col("first") + F.col("number")).alias(CLASS), "flows"))
    kept = (dictionary.drop("flows").join(counts, LABEL, "left")
            .select(LABEL, CLASS, F.coalesce("flows", F.lit(0)).cast("bigint").alias("flows")))
    return kept.unionByName(added)


def refresh_layers(spark: SparkSession, objects: DataFrame, lines: DataFrame, uploads: DataFrame,
                   upload_lines: DataFrame, lake: Lake, min_rows: int = MIN_ROWS) -> DataFrame:
    """Brings stored layers up to date with the counting versions of all capture files.

    The lake must have been filled by :func:`flowtide.plans.layers.rebuild_all_layers`.
    Raw and bronze days without changed files keep their files, as do silver labels and
    gold classes without rows in changed days. A refresh without changed files writes
    nothing. The list of built files is stored last, so a refresh that was
    stopped is done again from its start. Returns gold.
    """
    shared_dir(spark)
    versions = counting_versions(objects, uploads).checkpoint()
    days = changed_days(layers.read_files(spark, lake), versions)
    if not days:
        return layers.read_gold(spark, lake.gold)

    in_days = capture_key(F.col("object_key"), CAPTURE_FOLDER).isin(days)
    files = versions.where(F.col("day_key").isin(days))
    names = layers.read_raw(spark, lake.raw).drop(*KEY, DAY).columns
    raw = layers.ingest_raw_captures(files, counting_lines(files, lines, upload_lines), min_rows, known_columns=names)
    replace_partitions(raw, lake.raw, DAY, days)
    changed = layers.build_bronze(layers.read_raw(spark, lake.raw).where(F.col(DAY).isin(days)))
    replace_partitions(changed, lake.bronze, DAY, days)

    # Labels and classes with rows in the changed days, before or after the change.
    bronze, gold = layers.read_bronze(spark, lake.bronze), layers.read_gold(spark, lake.gold)
    dictionary = layers.read_dictionary(spark, lake.labels).checkpoint()
    touched = (bronze.where(F.col(DAY).isin(days)).select(LABEL)
               .unionByName(layers.read_silver(spark, lake.silver).where(in_days).select(LABEL))
               .unionByName(gold.where(in_days).select(CLASS).distinct().join(dictionary, CLASS).select(LABEL)))
    labels = [r[LABEL] for r in touched.distinct().collect()]
    replace_partitions(layers.build_silver(bronze.where(F.col(LABEL).isin(labels))), lake.silver, LABEL, labels)

    silver = layers.read_silver(spark, lake.silver)
    dictionary, n_labels = layers.store_dictionary(spark, extend_dictionary(dictionary, silver), lake.labels)
    classes = [r[CLASS] for r in dictionary.where(F.col(LABEL).isin(labels)).collect()]
    rows = layers.build_gold(silver.where(F.col(LABEL).isin(labels)), dictionary, min(n_labels, MAX_BROADCAST_LABELS + 1))
    replace_partitions(rows, lake.gold, CLASS, classes)
    layers.store_files(versions, lake)
    return layers.read_gold(spark, lake.gold)


def refresh_daily_profiles(flows: DataFrame, files: DataFrame, lake: Lake) -> DataFrame:
    """The stored daily profiles of a lake, after profiling the days whose files are new,
    changed or gone. No other day of ``flows`` is read. ``files`` lists the capture files
    with their day keys; which of them are profiled is stored last, so a refresh that
    was stopped is done again.
    """
    spark, profiles = flows.sparkSession, lake.path("daily_profiles")
    done = Lake(profiles + "_of")
    stored = layers.read_files(spark, done) if complete(spark, done.files) else layers.file_marks(files).limit(0)
    days = changed_days(stored, files)
    new = daily_profiles(flows.where(F.col(DAY).isin(days)))
    if days:
        # A row without a column name for every day replaces the profile of a day that has no flows any more.
        each = spark.createDataFrame([(day,) for day in days], f"{DAY} string")
        write_layer(new.unionByName(each, allowMissingColumns=True).hint("rebalance", DAY), profiles, [DAY],
                    mode="overwrite", dynamic_overwrite=True)
        layers.store_files(files, done)
    return spark.read.schema(new.schema).parquet(profiles).where("column_name IS NOT NULL")
