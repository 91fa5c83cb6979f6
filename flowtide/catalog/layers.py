"""Queries over the bucket's files and the stored layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowtide.catalog import bucket
from flowtide.catalog.bucket import GOLD_SQL, LABEL_DICTIONARY_CTE, LAYERS_SQL, REFRESHED_GOLD_SQL, SILVER_SQL
from flowtide.catalog.bucket import sql_cast as _cast
from flowtide.catalog.bucket import sql_ident as _q
from flowtide.operators import quality
from flowtide.operators.features import label_dictionary as rank_labels
from flowtide.plans import layers
from flowtide.sources import bucket as files_src
from flowtide.schema import KEY, WEEK_DAY
from flowtide.sources.lake import list_partitions as partitions_of


def discover_capture_files(spark: SparkSession, root: str) -> DataFrame:
    """Daily capture CSV files of the bucket with their day key and size in MiB."""
    return files_src.discover_files(bucket.objects(spark, root)).select(
        "object_key", "day_key", "size_bytes", "size_mib")


def _files(spark: SparkSession, root: str, min_rows: int = files_src.MIN_ROWS) -> DataFrame:
    return files_src.capture_files(bucket.objects(spark, root), bucket.capture_lines(spark, root),
                                   files_src.CAPTURE_FOLDER, min_rows)


def gate_small_files(spark: SparkSession, root: str, min_rows: int = files_src.MIN_ROWS) -> DataFrame:
    """Per capture file: data rows and whether it passes the row minimum."""
    return quality.gate_report(_files(spark, root, min_rows))


def header_signatures(spark: SparkSession, root: str) -> DataFrame:
    """Distinct header lines among capture files, with their files and rows."""
    return quality.header_signatures(_files(spark, root))


def build_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Typed flows of the accepted capture files."""
    return bucket.bronze(spark, root)


def build_silver(spark: SparkSession, root: str) -> DataFrame:
    """The analysis table: underscored names and the weekday token."""
    stored = bucket.silver(spark, root)
    return stored.select(*KEY, *layers.silver_names(), WEEK_DAY)


def label_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Class index of each label by falling frequency over all silver rows."""
    return rank_labels(bucket.silver(spark, root))


def build_gold(spark: SparkSession, root: str) -> DataFrame:
    """Gold rows, stored partitioned by class index with the label dictionary beside."""
    return layers.publish_gold(spark, bucket.silver(spark, root), bucket.lake(spark, root))


def rebuild_all_layers(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild raw, bronze, silver and gold from the bucket, replacing earlier contents."""
    return layers.rebuild_all_layers(spark, bucket.objects(spark, root),
                                     bucket.capture_lines(spark, root), bucket.lake(spark, root))


def refresh_layers(spark: SparkSession, root: str) -> DataFrame:
    """Gold rows after later uploads of capture files were taken into the stored layers."""
    return layers.read_gold(spark, bucket.refreshed_lake(spark, root).gold)


def list_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Partitions of the stored bronze table with their row counts."""
    bucket.bronze(spark, root)
    return partitions_of(spark, bucket.lake(spark, root).bronze)


def quarantine_bad_values(spark: SparkSession, root: str) -> DataFrame:
    """Flows whose text fails its declared type, stored in their own table."""
    lake = bucket.lake(spark, root)
    quality.quarantine_bad_values(bucket.raw(spark, root)).write.mode("overwrite").parquet(
        lake.quarantine)
    return spark.read.parquet(lake.quarantine)


def capture_day_check(spark: SparkSession, root: str) -> DataFrame:
    """Per day key: weekday token, calendar weekday, rows and timestamp mismatches."""
    return quality.capture_day_check(bucket.bronze(spark, root))


def daily_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per day: raw, header, typed, null, non-finite and gold row counts."""
    return quality.daily_quality_report(bucket.raw(spark, root))


def ingest_raw_captures(spark: SparkSession, root: str) -> DataFrame:
    """Raw layer rows: accepted capture lines as text fields plus the day key."""
    return bucket.raw(spark, root)


# -------------------------------------------------------------- result SQL
# What each query returns, stated in plain SQL over the bucket tables.

DISCOVER_CAPTURE_FILES_SQL = "WITH " + LAYERS_SQL + """
SELECT object_key, day_key, size_bytes, size_bytes / 1048576.0 AS size_mib FROM files_capture_lines"""

GATE_SMALL_FILES_SQL = "WITH " + LAYERS_SQL + """
SELECT object_key, day_key, data_rows, accepted FROM files_capture_lines"""

HEADER_SIGNATURES_SQL = "WITH " + LAYERS_SQL + """
SELECT header, CAST(len(string_split(header, ',')) AS INTEGER) AS header_columns,
       list_contains(string_split(header, ','), 'Label') AS has_label,
       count(*) AS files, CAST(sum(data_rows) AS BIGINT) AS data_rows, min(object_key) AS first_key
FROM files_capture_lines WHERE header IS NOT NULL GROUP BY header"""

LIST_PARTITIONS_SQL = SILVER_SQL + """
SELECT 'date=' || date AS partition, count(*) AS rows FROM bronze GROUP BY date"""

LABEL_DICTIONARY_SQL = "WITH " + LAYERS_SQL + "," + LABEL_DICTIONARY_CTE + """
SELECT "Label", "Ataque", flows FROM label_dictionary"""

CAPTURE_DAY_CHECK_SQL = SILVER_SQL + """
SELECT date, split_part(date, '-', 1) AS week_day_token,
       dayname(strptime(substr(date, strpos(date, '-') + 1), '%d-%m-%Y')) AS calendar_weekday,
       count(*) AS rows, count(*) FILTER (WHERE "Timestamp" IS NULL) AS null_time,
       count(*) FILTER (WHERE CAST("Timestamp" AS DATE)
                              <> CAST(strptime(substr(date, strpos(date, '-') + 1), '%d-%m-%Y') AS DATE))
         AS other_day
FROM bronze GROUP BY date"""


def _quarantine_sql() -> str:
    from flowtide.schema import FLOW_FIELDS
    checks = ", ".join(
        f"CASE WHEN {_q(n)} IS NOT NULL AND {_cast(_q(n), t)} IS NULL THEN '{n}' END"
        for n, t in FLOW_FIELDS if t != "string")
    return SILVER_SQL + f"""
SELECT object_key, line_no, date, bad_columns, CAST(len(bad_columns) AS INTEGER) AS n_bad FROM (
  SELECT object_key, line_no, date, list_filter([{checks}], lambda x: x IS NOT NULL) AS bad_columns
  FROM raw WHERE "Label" IS NOT NULL AND "Label" <> 'Label')
WHERE len(bad_columns) > 0"""


def _daily_quality_sql() -> str:
    from flowtide.schema import FLOW_FIELDS, NUMERIC_COLUMNS
    types = dict(FLOW_FIELDS)
    typed = [f"CAST({_cast(_q(n), types[n])} AS DOUBLE)" for n in NUMERIC_COLUMNS]
    any_null = " OR ".join(f"{t} IS NULL" for t in typed)
    any_nonfinite = " OR ".join(f"coalesce(NOT isfinite({t}), false)" for t in typed)
    all_finite = " AND ".join(f"coalesce(isfinite({t}), false)" for t in typed)
    bronze = "(\"Label\" IS NOT NULL AND \"Label\" <> 'Label')"
    return SILVER_SQL + f"""
SELECT date, count(*) AS raw_rows, count(*) FILTER (WHERE "Label" = 'Label') AS header_rows,
       count(*) FILTER (WHERE {bronze}) AS bronze_rows,
       count(*) FILTER (WHERE {bronze} AND ({any_null})) AS null_rows,
       count(*) FILTER (WHERE {bronze} AND ({any_nonfinite})) AS nonfinite_rows,
       count(*) FILTER (WHERE {bronze} AND ({all_finite})) AS gold_rows
FROM raw GROUP BY date"""


QUARANTINE_BAD_VALUES_SQL = _quarantine_sql()
DAILY_QUALITY_REPORT_SQL = _daily_quality_sql()

BUILD_BRONZE_SQL = SILVER_SQL + """
SELECT * FROM bronze"""

BUILD_SILVER_SQL = SILVER_SQL + """
SELECT * FROM silver"""

BUILD_GOLD_SQL = GOLD_SQL + """
SELECT * EXCLUDE (b, split) FROM split"""

REFRESH_LAYERS_SQL = REFRESHED_GOLD_SQL + """
SELECT * EXCLUDE (b, split) FROM split"""
