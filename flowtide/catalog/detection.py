"""Queries over new, unlabelled incoming files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from flowtide.catalog import bucket
from flowtide.catalog.bucket import SILVER_SQL, sql_ident
from flowtide.catalog.learning import SEED, _trained
from flowtide.functions.columns import all_finite
from flowtide.operators import profiling
from flowtide.operators.features import split_dataset
from flowtide.plans import detection, layers
from flowtide.schema import GOLD_FEATURES


def parse_incoming_flows(spark: SparkSession, root: str) -> DataFrame:
    """Typed flows of every incoming file."""
    return detection.parse_incoming_flows(bucket.objects(spark, root),
                                          bucket.incoming_lines(spark, root))


def detect_anomalies(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Incoming flows the trained forest does not predict benign, stored as alerts.

    Each run writes a folder of its own, so earlier results stay readable."""
    model, _, lake = _trained(spark, root, "random_forest", seed)
    dictionary, n = layers.read_dictionary(spark, lake.labels), None
    n = dictionary.count()
    alerts = detection.detect_anomalies(model, parse_incoming_flows(spark, root), dictionary, n)
    run = f"{lake.alerts}/run-{uuid.uuid4().hex}"
    alerts.write.parquet(run)
    return spark.read.parquet(run)


def detect_unknown_attacks(spark: SparkSession, root: str, max_share: float = 0.01) -> DataFrame:
    """Incoming flows unlike known benign traffic, stored as alerts in a folder of their own."""
    split = split_dataset(bucket.gold(spark, root))
    lake = bucket.lake(spark, root)
    return detection.detect_unknown_attacks(
        split, parse_incoming_flows(spark, root), layers.read_dictionary(spark, lake.labels),
        f"{lake.alerts}-unknown/run-{uuid.uuid4().hex}", max_share)


def incoming_alert_summary(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Flagged flows per incoming day and predicted label."""
    return detection.alert_summary(detect_anomalies(spark, root, seed))


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each model feature of the incoming flows has moved from the training rows."""
    known = split_dataset(bucket.gold(spark, root)).where("split = 'train'")
    new = parse_incoming_flows(spark, root).where(all_finite(GOLD_FEATURES))
    return profiling.feature_drift(known, new, GOLD_FEATURES)


def incoming_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Per incoming file: header width, typed rows, unscorable rows, duplicates."""
    objects = bucket.objects(spark, root)
    lines = bucket.incoming_lines(spark, root)
    flows = detection.parse_incoming_flows(objects, lines)
    return detection.incoming_file_report(objects, lines, flows)


# -------------------------------------------------------------- result SQL
# What each query returns, stated in plain SQL over the bucket tables.

_GOLD_FINITE = " AND ".join(f"coalesce(isfinite(CAST({sql_ident(c)} AS DOUBLE)), false)"
                            for c in GOLD_FEATURES)

PARSE_INCOMING_FLOWS_SQL = SILVER_SQL + """
SELECT * FROM incoming"""

INCOMING_FILE_REPORT_SQL = SILVER_SQL + f"""
SELECT f.object_key, f.last_modified,
       CAST(coalesce(len(string_split(f.header, ',')), 0) AS INTEGER) AS header_columns,
       coalesce(r.data_rows, 0) AS data_rows, coalesce(r.unscorable, 0) AS unscorable,
       (SELECT min(o.object_key) FROM files_incoming_lines o
        WHERE o.etag = f.etag AND o.object_key <> f.object_key) AS duplicate_of
FROM files_incoming_lines f
LEFT JOIN (SELECT object_key, count(*) AS data_rows,
                  count(*) FILTER (WHERE NOT ({_GOLD_FINITE})) AS unscorable
           FROM incoming GROUP BY 1) r USING (object_key)"""
