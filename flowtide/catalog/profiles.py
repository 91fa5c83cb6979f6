"""Data-quality profiles of the silver analysis table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowtide.catalog import bucket
from flowtide.catalog.bucket import LABEL_DICTIONARY_CTE, LAYERS_SQL, SILVER_SQL, numeric_finite_sql
from flowtide.catalog.bucket import sql_ident as q
from flowtide.functions.columns import all_finite
from flowtide.operators import profiling, selection
from flowtide.operators.cleaning import cast_columns, normalize_names, select_numeric
from flowtide.operators.features import attach_classes, index_labels
from flowtide.plans.layers import read_dictionary
from flowtide.plans.refresh import refresh_daily_profiles
from flowtide.schema import CLASS, KEY, LABEL, SILVER_NUMERIC, WEEK_DAY
from flowtide.sources.bucket import CAPTURE_FOLDER, discover_files
from flowtide.sources.lake import lake_for


def schema_report(spark: SparkSession, root: str) -> DataFrame:
    """The silver table's columns: position, name and type."""
    return profiling.schema_report(bucket.silver(spark, root))


def first_flows(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first n silver rows by file and line."""
    return profiling.preview(bucket.silver(spark, root), n, KEY)


def numeric_flows(spark: SparkSession, root: str) -> DataFrame:
    """The numeric columns of every silver row as doubles, with the class index."""
    return cast_columns(select_numeric(attach_classes(bucket.silver(spark, root))),
                        {c: "double" for c in SILVER_NUMERIC})


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, min and max of the finite values of each numeric column."""
    return profiling.describe_columns(bucket.silver(spark, root))


def weekly_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Every numeric column by week. Days are profiled once and again only when their files change."""
    flows = normalize_names(bucket.bronze(spark, root))
    files = discover_files(bucket.objects(spark, root), CAPTURE_FOLDER)
    return profiling.weekly_profiles(refresh_daily_profiles(flows, files, lake_for(spark, root)))


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Silver columns with missing values, with how many."""
    return profiling.null_counts(bucket.silver(spark, root))


def nonfinite_counts(spark: SparkSession, root: str) -> DataFrame:
    """Numeric columns with NaN or infinite values, counted by kind."""
    return profiling.nonfinite_counts(bucket.silver(spark, root))


def filter_finite_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows before and after the finite-value cleaning that feeds gold."""
    return profiling.filter_audit(bucket.silver(spark, root), all_finite(SILVER_NUMERIC))


def box_summary(spark: SparkSession, root: str, column: str = "Flow_Duration",
                whisker: float = 1.5) -> DataFrame:
    """Exact box-plot figures of flow duration."""
    return profiling.box_summary(bucket.silver(spark, root), column, whisker)


def approx_box_summary(spark: SparkSession, root: str, column: str = "Flow_Duration",
                       whisker: float = 1.5) -> DataFrame:
    """Box-plot figures of flow duration from sketched quartiles."""
    return profiling.approx_box_summary(bucket.silver(spark, root), column, whisker)


def outlier_rows(spark: SparkSession, root: str, column: str = "Flow_Duration",
                 whisker: float = 1.5) -> DataFrame:
    """Flows whose duration lies outside the box-plot fences."""
    return profiling.outlier_rows(bucket.silver(spark, root), column, whisker,
                                  keep=[*KEY, WEEK_DAY, LABEL])


def _indexed_finite(spark: SparkSession, root: str) -> DataFrame:
    silver, labels = bucket.silver(spark, root), bucket.lake(spark, root).labels
    if bucket.complete(spark, labels):
        dictionary = read_dictionary(spark, labels)
        indexed = index_labels(silver, dictionary, dictionary.count())
    else:
        indexed = attach_classes(silver)
    return indexed.where(all_finite(SILVER_NUMERIC))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every pair of numeric columns and the class index."""
    return profiling.correlation_matrix(_indexed_finite(spark, root), [*SILVER_NUMERIC, CLASS])


def target_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Numeric columns ranked by the strength of their correlation with the class index."""
    return profiling.target_correlation(_indexed_finite(spark, root), SILVER_NUMERIC, CLASS)


def choose_features(spark: SparkSession, root: str, k: int = 22, groups: int = 10) -> DataFrame:
    """The numeric columns that together tell most about the attack class."""
    return selection.choose_features(_indexed_finite(spark, root), SILVER_NUMERIC, k, groups)


# -------------------------------------------------------------- result SQL
# What each query returns, stated in plain SQL over the bucket tables.

def _unpivot_sql(select_per_column) -> str:
    return "\nUNION ALL\n".join(select_per_column(c) for c in SILVER_NUMERIC)


def _describe_sql() -> str:
    def one(c: str) -> str:
        x = f"CASE WHEN isfinite(CAST({q(c)} AS DOUBLE)) THEN CAST({q(c)} AS DOUBLE) END"
        return (f"SELECT '{c}' AS column_name, count({x}) AS n, avg({x}) AS mean, "
                f"stddev_samp({x}) AS stddev, min({x}) AS min_value, max({x}) AS max_value FROM silver")
    return SILVER_SQL + "\n" + _unpivot_sql(one)


def _null_counts_sql() -> str:
    from flowtide.schema import INPUT_COLUMNS, WEEK_DAY, silver_name
    cols = [silver_name(n) for n in INPUT_COLUMNS] + [WEEK_DAY]
    body = "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {q(c)} IS NULL) AS nulls FROM silver"
        for c in cols)
    return SILVER_SQL + f"\nSELECT * FROM ({body}) WHERE nulls > 0"


def _nonfinite_sql() -> str:
    def one(c: str) -> str:
        x = f"CAST({q(c)} AS DOUBLE)"
        return (f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE isnan({x})) AS nan_count, "
                f"count(*) FILTER (WHERE {x} = 'Infinity'::DOUBLE) AS pos_inf_count, "
                f"count(*) FILTER (WHERE {x} = '-Infinity'::DOUBLE) AS neg_inf_count FROM silver")
    return (SILVER_SQL + "\nSELECT * FROM (" + _unpivot_sql(one)
            + ") WHERE nan_count + pos_inf_count + neg_inf_count > 0")


DESCRIBE_COLUMNS_SQL = _describe_sql()
NULL_COUNTS_SQL = _null_counts_sql()
NONFINITE_COUNTS_SQL = _nonfinite_sql()

FILTER_FINITE_AUDIT_SQL = SILVER_SQL + f"""
SELECT count(*) AS rows_in, count(*) FILTER (WHERE {numeric_finite_sql()}) AS rows_kept,
       count(*) - count(*) FILTER (WHERE {numeric_finite_sql()}) AS rows_dropped
FROM silver"""

_BOX = """
vals AS (SELECT CAST("Flow_Duration" AS DOUBLE) AS v, object_key, line_no, "Week_Day", "Label"
         FROM silver WHERE "Flow_Duration" IS NOT NULL),
q AS (SELECT count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM vals),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)"""

BOX_SUMMARY_SQL = "WITH " + LAYERS_SQL + "," + _BOX + """
SELECT n, q1, median, q3, iqr, lower_fence, upper_fence,
       (SELECT min(v) FROM vals WHERE v >= lower_fence) AS lower_whisker,
       (SELECT max(v) FROM vals WHERE v <= upper_fence) AS upper_whisker,
       (SELECT count(*) FROM vals WHERE v < lower_fence OR v > upper_fence) AS outliers
FROM f"""

OUTLIER_ROWS_SQL = "WITH " + LAYERS_SQL + "," + _BOX + """
SELECT object_key, line_no, "Week_Day", "Label", v AS value
FROM vals, f WHERE v < lower_fence OR v > upper_fence"""


def _correlation_sql(target_only: bool) -> str:
    cols = [*SILVER_NUMERIC, "Ataque"]
    unpivot = ", ".join(f"({i}, '{c}', CAST(g.{q(c)} AS DOUBLE))" for i, c in enumerate(cols))
    base = ("WITH " + LAYERS_SQL + "," + LABEL_DICTIONARY_CTE + f""",
g AS (SELECT s.*, d."Ataque", row_number() OVER () AS rid FROM silver s JOIN label_dictionary d USING ("Label")
      WHERE {numeric_finite_sql('s.')}),
long AS (SELECT rid, u.i, u.c, u.v FROM g, (VALUES {unpivot}) u(i, c, v)),
pairs AS (SELECT a.i AS ia, b.i AS ib, a.c AS col_a, b.c AS col_b,
                 CASE WHEN a.i = b.i THEN 1.0
                      WHEN stddev_samp(a.v) > 0 AND stddev_samp(b.v) > 0 THEN corr(a.v, b.v) END AS r
          FROM long a JOIN long b USING (rid) GROUP BY 1, 2, 3, 4)""")
    if not target_only:
        return base + "\nSELECT col_a, col_b, r FROM pairs"
    return base + """
SELECT column_name, r, abs_r,
       CAST(row_number() OVER (ORDER BY round(abs_r, 12) DESC NULLS LAST, column_name) AS INTEGER) AS rank
FROM (SELECT col_a AS column_name, r, abs(r) AS abs_r FROM pairs
      WHERE col_b = 'Ataque' AND col_a <> 'Ataque')"""


CORRELATION_MATRIX_SQL = _correlation_sql(False)
TARGET_CORRELATION_SQL = _correlation_sql(True)
