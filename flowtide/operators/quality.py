"""Validation of capture files and typed flows: header drift, values that fail
their type, day keys against timestamps, and per-day quality counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtide.functions.columns import (
    all_finite_sql,
    any_nonfinite_sql,
    any_null_sql,
    lenient_cast_sql,
    quoted,
    sql_string,
)
from flowtide.operators.cleaning import drop_header_rows
from flowtide.schema import DAY, FLOW_FIELDS, KEY, LABEL, NUMERIC_COLUMNS, TIMESTAMP


def header_signatures(files: DataFrame) -> DataFrame:
    """Distinct header texts among files that have a line 1: how many columns and
    whether ``Label`` is one, how many files and data rows use it, and the
    smallest object key among them."""
    names = F.split(F.col("header"), ",")
    return (files.where(F.col("header").isNotNull())
            .groupBy("header").agg(F.count(F.lit(1)).alias("files"),
                                   F.sum("data_rows").cast("bigint").alias("data_rows"),
                                   F.min("object_key").alias("first_key"))
            .select("header", F.size(names).cast("int").alias("header_columns"),
                    F.array_contains(names, LABEL).alias("has_label"),
                    "files", "data_rows", "first_key"))


def quarantine_bad_values(raw: DataFrame, fields: Sequence[tuple[str, str]] = FLOW_FIELDS) -> DataFrame:
    """Raw rows (headers and unlabelled rows removed) with at least one field whose
    text is present but fails its declared type; ``bad_columns`` names them in
    column order and ``n_bad`` counts them. Bronze keeps these rows with nulls."""
    rows = drop_header_rows(raw)
    flags = []
    for name, t in fields:
        if t == "string":
            continue
        c = quoted(name)
        flags.append(f"CASE WHEN {c} IS NOT NULL AND {lenient_cast_sql(c, t)} IS NULL "
                     f"THEN {sql_string(name)} END")
    bad = f"filter(array({', '.join(flags)}), x -> x IS NOT NULL) AS bad_columns"
    return (rows.selectExpr(*[quoted(k) for k in KEY], quoted(DAY), bad)
            .withColumn("n_bad", F.size("bad_columns").cast("int"))
            .where(F.col("n_bad") > 0))


def capture_day_check(bronze: DataFrame) -> DataFrame:
    """Per day key: its weekday token, the calendar weekday of the date written in
    the key, rows, rows without a time and rows stamped on another date."""
    key_date = F.to_date(F.try_to_timestamp(
        F.substring_index(F.col(DAY), "-", -3), F.lit("dd-MM-yyyy")))
    ts = F.col(TIMESTAMP)
    per = (bronze.select(DAY, ts.isNull().alias("_null"),
                         (F.to_date(ts) != key_date).alias("_other"))
           .groupBy(DAY).agg(F.count(F.lit(1)).alias("rows"),
                             F.count_if("_null").alias("null_time"),
                             F.count_if(F.coalesce("_other", F.lit(False))).alias("other_day")))
    return per.select(DAY, F.substring_index(F.col(DAY), "-", 1).alias("week_day_token"),
                      F.date_format(key_date, "EEEE").alias("calendar_weekday"),
                      "rows", "null_time", "other_day")


def daily_quality_report(raw: DataFrame) -> DataFrame:
    """Per day: raw rows, repeated headers, typed (bronze) rows, bronze rows with a
    null or a non-finite number among the 78 numeric columns, and gold rows.

    One pass: the numeric fields are typed in the same projection that is counted.
    """
    types = dict(FLOW_FIELDS)
    names = [f"_n{i}" for i in range(len(NUMERIC_COLUMNS))]
    t = raw.selectExpr(quoted(DAY), quoted(LABEL),
                       *[f"CAST({lenient_cast_sql(quoted(n), types[n])} AS DOUBLE) AS _n{i}"
                         for i, n in enumerate(NUMERIC_COLUMNS)])
    is_bronze = f"({quoted(LABEL)} IS NOT NULL AND {quoted(LABEL)} != 'Label')"
    return t.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.expr(f"count_if(coalesce({quoted(LABEL)} = 'Label', false))").alias("header_rows"),
        F.expr(f"count_if({is_bronze})").alias("bronze_rows"),
        F.expr(f"count_if({is_bronze} AND {any_null_sql(names)})").alias("null_rows"),
        F.expr(f"count_if({is_bronze} AND {any_nonfinite_sql(names)})").alias("nonfinite_rows"),
        F.expr(f"count_if({is_bronze} AND {all_finite_sql(names)})").alias("gold_rows"),
    )


def gate_report(files: DataFrame) -> DataFrame:
    return files.select("object_key", "day_key", "data_rows", "accepted")


def duplicate_of(files: DataFrame) -> DataFrame:
    """Per file, the smallest other file key with the same etag, else null.

    Two aggregates per etag (smallest key, and smallest key other than it)
    joined back by etag, so no pairs of files are formed.
    """
    first = files.groupBy("etag").agg(F.min("object_key").alias("_k1"))
    with_first = files.join(first, "etag", "left")
    second = (with_first.where(F.col("object_key") != F.col("_k1"))
              .groupBy("etag").agg(F.min("object_key").alias("_k2")))
    return (with_first.join(second, "etag", "left")
            .withColumn("duplicate_of", F.when(F.col("object_key") == F.col("_k1"), F.col("_k2"))
                        .otherwise(F.col("_k1")))
            .drop("_k1", "_k2"))
