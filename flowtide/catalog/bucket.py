"""Loading a bucket stored as Parquet tables, and the stored layers queries start from.

The bronze, silver and gold layers of a bucket are built once per version of
its tables and stored in the lake; later queries read the stored layers. A
version is told apart by the sizes, file counts and modification times of
the bucket's table folders, so changed tables get fresh layers.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from flowtide.plans.layers import (
    build_bronze,
    build_silver,
    ingest_raw_captures,
    read_raw,
    write_raw,
    publish_gold,
    rebuild_all_layers,
    read_bronze,
    read_gold,
    read_silver,
    write_bronze,
    write_silver,
)
from flowtide.plans.refresh import refresh_layers
from flowtide.sources.bucket import MIN_ROWS, read_table
from flowtide.sources.lake import Lake, complete, lake_for

OBJECTS = "capture_objects"
CAPTURE_LINES = "capture_lines"
INCOMING_LINES = "incoming_lines"
UPLOADS = "capture_uploads"
UPLOAD_LINES = "upload_lines"


def objects(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, OBJECTS)


def capture_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CAPTURE_LINES)


def incoming_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, INCOMING_LINES)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def version_stamp(spark: SparkSession, root: str, tables=(OBJECTS, CAPTURE_LINES)) -> str:
    """Fingerprint of the bucket tables: path, size and time of every file."""
    parts = []
    for name in tables:
        fs, p = _fs(spark, f"{root.rstrip('/')}/{name}.parquet")
        files = fs.listFiles(p, True)
        while files.hasNext():
            f = files.next()
            parts.append(f"{f.getPath()}:{f.getLen()}:{f.getModificationTime()}")
    parts.sort()
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:12]


def lake(spark: SparkSession, root: str, min_rows: int = MIN_ROWS) -> Lake:
    """The lake of the bucket's current version of its tables (and of the row
    minimum its files must meet, when that is not the default)."""
    suffix = "" if min_rows == MIN_ROWS else f"-min{min_rows}"
    return Lake(f"{lake_for(spark, root).root}/v-{version_stamp(spark, root)}{suffix}")


def raw(spark: SparkSession, root: str, min_rows: int = MIN_ROWS) -> DataFrame:
    """Raw layer of the bucket's accepted capture files, as stored."""
    path = lake(spark, root, min_rows).raw
    if not complete(spark, path):
        write_raw(ingest_raw_captures(objects(spark, root), capture_lines(spark, root), min_rows),
                  path)
    return read_raw(spark, path)


def bronze(spark: SparkSession, root: str, min_rows: int = MIN_ROWS) -> DataFrame:
    """Typed flows of the bucket's accepted capture files, as stored."""
    path = lake(spark, root, min_rows).bronze
    if not complete(spark, path):
        write_bronze(build_bronze(raw(spark, root, min_rows)), path, mode="overwrite")
    return read_bronze(spark, path)


def silver(spark: SparkSession, root: str, min_rows: int = MIN_ROWS) -> DataFrame:
    """Silver rows of the bucket's capture files, as stored (``Label`` last)."""
    path = lake(spark, root, min_rows).silver
    if not complete(spark, path):
        write_silver(build_silver(bronze(spark, root, min_rows)), path, mode="overwrite")
    return read_silver(spark, path)


def gold(spark: SparkSession, root: str) -> DataFrame:
    """Gold rows of the bucket, as stored with their label dictionary beside them."""
    where = lake(spark, root)
    if not complete(spark, where.gold) or not complete(spark, where.labels):
        return publish_gold(spark, silver(spark, root), where)
    return read_gold(spark, where.gold)


def refreshed_lake(spark: SparkSession, root: str) -> Lake:
    """A lake of its own that is kept up to date with later uploads. It is first filled
    from the listed objects alone; every call then refreshes it."""
    where = Lake(f"{lake(spark, root).root}-refreshed")
    if not complete(spark, where.files):
        rebuild_all_layers(spark, objects(spark, root), capture_lines(spark, root), where)
    refresh_layers(spark, objects(spark, root), capture_lines(spark, root), read_table(spark, root, UPLOADS),
                   read_table(spark, root, UPLOAD_LINES), where)
    return where


# ----------------------------------------------------------------- SQL text
# The same layers written as plain SQL over the bucket tables (DuckDB dialect),
# used to check the Spark queries row for row. Each query module appends its
# own SELECT to ``LAYERS_SQL``.

def sql_ident(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def sql_cast(expr: str, data_type: str) -> str:
    if data_type == "int":
        return f"TRY_CAST(trunc(TRY_CAST({expr} AS DOUBLE)) AS INTEGER)"
    if data_type == "double":
        return f"TRY_CAST({expr} AS DOUBLE)"
    if data_type == "timestamp":
        return (f"CASE WHEN regexp_full_match({expr}, '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
                f"THEN try_strptime({expr}, '%d/%m/%Y %H:%M:%S') END")
    return f"nullif({expr}, '')"


def _files_sql(folder: str, table: str, min_rows: int) -> str:
    n = len(folder)
    return f"""
files_{table} AS (
  SELECT o.object_key,
         split_part(substr(o.object_key, strpos(o.object_key, '{folder}') + {n}), '_', 1) AS day_key,
         o.size_bytes, o.last_modified, o.etag,
         coalesce(c.data_rows, 0) AS data_rows, h.header,
         coalesce(c.data_rows, 0) >= {min_rows} AS accepted
  FROM capture_objects o
  LEFT JOIN (SELECT object_key, count(*) FILTER (WHERE line_no > 1) AS data_rows
             FROM {table} GROUP BY object_key) c USING (object_key)
  LEFT JOIN (SELECT object_key, line AS header FROM {table} WHERE line_no = 1) h USING (object_key)
  WHERE strpos(o.object_key, '{folder}') > 0
    AND length(substr(o.object_key, strpos(o.object_key, '{folder}') + {n})) > 0
)"""


def _layers_sql() -> str:
    from flowtide.schema import FLOW_FIELDS, INCOMING_COLUMNS, INPUT_COLUMNS, silver_name
    from flowtide.sources.bucket import CAPTURE_FOLDER, INCOMING_FOLDER, MIN_ROWS

    def field(name: str) -> str:
        return f"nullif(f[list_position(hdr, '{name}')], '')"

    raw_cols = ",\n    ".join(f"{field(n)} AS {sql_ident(n)}" for n in INPUT_COLUMNS)
    typed = ",\n    ".join(f"{sql_cast(sql_ident(n), t)} AS {sql_ident(n)}" for n, t in FLOW_FIELDS)
    silver_cols = ",\n    ".join(f"{sql_ident(n)} AS {sql_ident(silver_name(n))}" for n in INPUT_COLUMNS)
    types = dict(FLOW_FIELDS)
    inc_raw = ",\n    ".join(f"{field(n)} AS {sql_ident(n)}" for n in INCOMING_COLUMNS)
    inc_typed = ",\n    ".join(f"{sql_cast(sql_ident(n), types[n])} AS {sql_ident(silver_name(n))}"
                               for n in INCOMING_COLUMNS)
    return f"""{_files_sql(CAPTURE_FOLDER, 'capture_lines', MIN_ROWS)},
capture_fields AS (
  SELECT l.object_key, l.line_no, a.day_key AS date, string_split(a.header, ',') AS hdr,
         string_split(l.line, ',') AS f
  FROM capture_lines l JOIN files_capture_lines a USING (object_key)
  WHERE a.accepted AND l.line_no > 1
),
raw AS (
  SELECT object_key, line_no, date,
    {raw_cols}
  FROM capture_fields
),
bronze AS (
  SELECT object_key, line_no,
    {typed},
    date
  FROM raw WHERE nullif("Label", '') IS NOT NULL AND "Label" <> 'Label'
),
silver AS (
  SELECT object_key, line_no,
    {silver_cols},
    split_part(date, '-', 1) AS "Week_Day"
  FROM bronze
),
{_files_sql(INCOMING_FOLDER, 'incoming_lines', 0)[1:]},
incoming_fields AS (
  SELECT l.object_key, l.line_no, a.day_key AS date, string_split(a.header, ',') AS hdr,
         string_split(l.line, ',') AS f
  FROM incoming_lines l JOIN files_incoming_lines a USING (object_key)
  WHERE l.line_no > 1 AND l.line <> a.header
),
incoming_raw AS (
  SELECT object_key, line_no, date,
    {inc_raw}
  FROM incoming_fields
),
incoming AS (
  SELECT object_key, line_no,
    {inc_typed},
    date
  FROM incoming_raw
)"""


def numeric_finite_sql(prefix: str = "") -> str:
    """SQL condition: every numeric silver column is finite and not null."""
    from flowtide.schema import SILVER_NUMERIC
    return " AND ".join(f"coalesce(isfinite(CAST({prefix}{sql_ident(c)} AS DOUBLE)), false)"
                        for c in SILVER_NUMERIC)


LAYERS_SQL = _layers_sql()

# Class index of every label by falling frequency over silver, ties by label.
LABEL_DICTIONARY_CTE = """
label_dictionary AS (
  SELECT "Label", CAST(row_number() OVER (ORDER BY flows DESC, "Label") - 1 AS DOUBLE) AS "Ataque",
         flows
  FROM (SELECT "Label", count(*) AS flows FROM silver GROUP BY "Label")
)"""


def _gold_cte() -> str:
    from flowtide.schema import GOLD_FEATURES
    cols = ", ".join(f's.{sql_ident(c)}' for c in GOLD_FEATURES)
    return f"""
gold AS (
  SELECT s.object_key, s.line_no, {cols}, d."Ataque"
  FROM silver s JOIN label_dictionary d USING ("Label")
  WHERE {numeric_finite_sql('s.')}
),
split AS (
  SELECT *, CASE WHEN b < 60 THEN 'train' WHEN b < 80 THEN 'validation' ELSE 'test' END AS split
  FROM (SELECT *, ('0x' || substr(md5('35092:' || object_key || ':' || CAST(line_no AS VARCHAR)), 1, 8))::BIGINT % 100 AS b
        FROM gold)
)"""


GOLD_SQL = f"WITH {LAYERS_SQL},{LABEL_DICTIONARY_CTE},{_gold_cte()}"
SILVER_SQL = f"WITH {LAYERS_SQL}"

# The bucket's tables with the latest version of every capture file in place of the listed
# one, and gold over them with the class numbers that the listed versions gave.
REFRESHED_GOLD_SQL = f"""WITH known AS (WITH {LAYERS_SQL},{LABEL_DICTIONARY_CTE} SELECT * FROM label_dictionary),
versions AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY object_key
                                 ORDER BY last_modified DESC, upload_id IS NULL, upload_id DESC) AS place
    FROM (SELECT object_key, size_bytes, last_modified, etag, NULL AS upload_id FROM main.capture_objects
          UNION ALL SELECT object_key, size_bytes, uploaded_at, etag, upload_id FROM main.capture_uploads))
  WHERE place = 1),
capture_objects AS (SELECT object_key, size_bytes, last_modified, etag FROM versions),
capture_lines AS (
  SELECT l.object_key, line_no, line FROM main.capture_lines l
  JOIN versions v ON v.object_key = l.object_key AND v.upload_id IS NULL
  UNION ALL SELECT v.object_key, line_no, line FROM main.upload_lines JOIN versions v USING (upload_id)),
{LAYERS_SQL},
label_dictionary AS (
  SELECT "Label", "Ataque" FROM known
  UNION ALL
  SELECT "Label", CAST((SELECT count(*) FROM known) + row_number() OVER (ORDER BY count(*) DESC, "Label") - 1 AS DOUBLE)
  FROM silver WHERE "Label" NOT IN (SELECT "Label" FROM known) GROUP BY "Label"),{_gold_cte()}"""
