"""The bucket of capture files: its object listing and the text lines of its CSV files.

A bucket is given as two tables. The listing has one row per object
(``object_key``, ``size_bytes``, ``last_modified``, ``etag``, ``storage_class``);
the lines table has one row per text line of a CSV object (``object_key``,
``line_no`` from 1, ``line``). Everything here is a distributed DataFrame plan;
only the few distinct header texts are ever brought to the driver.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtide.functions.columns import capture_key, decoded_path, quoted, size_mib, sql_string
from flowtide.schema import INPUT_COLUMNS
from flowtide.sources.lake import shared_dir

# Folder markers of the bucket: labelled daily captures and new unlabelled ones.
CAPTURE_FOLDER = "Processed Traffic Data for ML Algorithms/"
INCOMING_FOLDER = "Incoming Traffic Data/"

# Files below this many data rows are skipped at ingestion.
MIN_ROWS = 64

# Most files whose per-file table is broadcast to the line scan. Each entry is
# a key, a day key and a small position array, a few hundred bytes.
MAX_BROADCAST_FILES = 200_000

def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a bucket stored as Parquet under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def discover_files(objects: DataFrame, folder: str = CAPTURE_FOLDER) -> DataFrame:
    """Objects whose key holds ``folder`` followed by at least one character.

    Adds the capture ``day_key`` (text after the marker up to the first ``_``)
    and the size in MiB. Folder markers and other folders are left out; files
    sharing a day key and empty files are all kept.
    """
    key = F.col("object_key")
    pos = F.instr(key, folder)
    rest = key.substr(pos + F.lit(len(folder)), F.lit(1 << 30))
    return (
        objects.where((pos > 0) & (F.length(rest) > 0))
        .select(
            "object_key",
            capture_key(key, folder).alias("day_key"),
            F.col("size_bytes").cast("bigint").alias("size_bytes"),
            size_mib("size_bytes").alias("size_mib"),
            "last_modified",
            "etag",
        )
    )


def file_line_summary(lines: DataFrame) -> DataFrame:
    """Per object: its header (line 1, null when absent) and its data rows (lines after 1).

    Two narrow aggregates, so the row count never reads the line text and the
    header scan only touches line 1 (a pushed-down filter).
    """
    counts = lines.groupBy("object_key").agg(
        F.count_if(F.col("line_no") > 1).alias("data_rows")
    )
    headers = lines.where(F.col("line_no") == 1).select(
        "object_key", F.col("line").alias("header")
    )
    return counts.join(headers, "object_key", "left")


def capture_files(objects: DataFrame, lines: DataFrame, folder: str = CAPTURE_FOLDER,
                  min_rows: int = MIN_ROWS) -> DataFrame:
    """Per discovered file: day key, header, data rows (0 when empty) and the gate.

    ``accepted`` is ``data_rows >= min_rows``; repeated header lines count as rows.
    """
    files = discover_files(objects, folder)
    summary = file_line_summary(lines)
    return (
        files.join(summary, "object_key", "left")
        .withColumn("data_rows", F.coalesce(F.col("data_rows"), F.lit(0)).cast("bigint"))
        .withColumn("accepted", F.col("data_rows") >= F.lit(min_rows))
    )


def header_names(files: DataFrame, others: Sequence[str] = ()) -> list[str]:
    """All column names used by any file header or in ``others``, declared flow columns first.

    Names that differ only by case are one column, under the spelling that sorts
    first. Only the distinct names reach the driver: the columns of the raw table.
    """
    rows = (files.select(F.explode(F.split("header", ",")).alias("name"))
            .groupBy(F.lower("name").alias("plain")).agg(F.min("name").alias("name")).collect())
    first = list(INPUT_COLUMNS) + [c for c in others if c not in INPUT_COLUMNS]
    known = {c.lower() for c in first}
    return first + sorted(r["name"] for r in rows if r["plain"] not in known)


# Position given to a column its file's header lacks: past any line's end, so
# reading it yields null without a per-row test.
_ABSENT = 1 << 20


def _file_positions(files: DataFrame, columns: list[str], keep_header: bool = False) -> DataFrame:
    hdr = "split(lower(header), ',')"
    pos = "array(" + ", ".join(
        f"CAST(coalesce(nullif(array_position({hdr}, {sql_string(c.lower())}), 0), {_ABSENT}) AS INT)"
        for c in columns) + ") AS _pos"
    extra = ["header AS _header"] if keep_header else []
    return files.selectExpr("object_key", "day_key AS date", pos, *extra)


def bounded_broadcast(small: DataFrame, rows_bound: int, limit: int) -> DataFrame:
    """Broadcast ``small`` when its known row bound fits under ``limit``;
    otherwise leave the join to a shuffle (with adaptive skew splitting)."""
    return F.broadcast(small) if rows_bound <= limit else small


def parse_lines(lines: DataFrame, files: DataFrame, columns: list[str],
                files_bound: int | None = None, drop_header_lines: bool = False,
                keep_empty: bool = False) -> DataFrame:
    """Bind the fields of each data line to names, by its own file's header.

    ``files`` holds ``object_key``, ``day_key`` and ``header`` of the files to
    read. Each line is split on commas and field i goes to the name at position
    i of its header, so files with different headers align by name (a column a
    file lacks is null). Empty fields are null, unless ``keep_empty`` leaves them
    as empty text for a caller whose casts turn them into null anyway. Output: ``object_key``,
    ``line_no``, ``date`` (the day key), then ``columns`` as strings. Repeated
    header lines are kept (they are data at this layer) unless
    ``drop_header_lines`` asks to drop lines equal to their file's header.
    """
    ftab = _file_positions(files, columns, drop_header_lines)
    if files_bound is not None:
        ftab = bounded_broadcast(ftab, files_bound, MAX_BROADCAST_FILES)
    data = lines.where(F.col("line_no") > 1).join(ftab, "object_key")
    if drop_header_lines:
        data = data.where(F.col("line") != F.col("_header"))
    # split each line once; the field list is then indexed per column
    data = data.select("object_key", "line_no", "date", "_pos",
                       F.split(F.col("line"), ",").alias("_f"))
    out = ["object_key", "CAST(line_no AS BIGINT) AS line_no", "date"]
    for i, name in enumerate(columns):
        field = f"try_element_at(_f, element_at(_pos, {i + 1}))"
        if keep_empty:
            out.append(f"{field} AS {quoted(name)}")
        else:
            out.append(f"nullif({field}, '') AS {quoted(name)}")
    return data.selectExpr(*out)


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """Listing of the files below ``root`` (any Hadoop-compatible path), in the
    shape of a bucket listing: key relative to ``root``, size, upload time.

    Only file metadata is read (the content column is pruned). ``etag`` is not
    known from a file system and is null; ``storage_class`` is ``STANDARD``.
    """
    base = root.rstrip("/")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(base)
             .select("path", "length", "modificationTime"))
    key = F.substring_index(F.col("path"), base.split("://")[-1] + "/", -1)
    return files.select(key.alias("object_key"), F.col("length").alias("size_bytes"),
                        F.col("modificationTime").alias("last_modified"),
                        F.lit(None).cast("string").alias("etag"),
                        F.lit("STANDARD").alias("storage_class"))


def read_lines(spark: SparkSession, root: str, paths: Sequence[str] | None = None,
               store: str | None = None) -> DataFrame:
    """Lines of the CSV files below ``root`` as a lines table (``object_key``,
    ``line_no`` from 1, ``line``); of the files ``paths`` alone, if given.

    Files are split into blocks, so one file is read by many tasks. The lines are
    stored in the shared folder with their block and their order in it; adding the
    lines of a file's earlier blocks gives exact numbers. Lines end with a line
    feed, with or without a carriage return before it. ``store`` is the folder for the
    stored lines, which callers may delete when they no longer need the result.
    """
    base = root.rstrip("/")
    where = base if paths is None else [re.sub(r"([\\\[\]{}*?])", r"\\\1", p) for p in paths]
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(where)
    key = F.substring_index(decoded_path(F.col("_metadata.file_path")), base.split("://")[-1] + "/", -1)
    store = store or f"{shared_dir(spark)}/lines-{uuid.uuid4().hex}"
    (text.select(key.alias("object_key"), F.col("_metadata.file_block_start").alias("block"),
                 F.monotonically_increasing_id().alias("at"), F.regexp_replace("value", r"\r\z", "").alias("line"))
     .write.option("compression", "zstd").parquet(store))
    lines = spark.read.schema("object_key string, block bigint, at bigint, line string").parquet(store)
    earlier = Window.partitionBy("object_key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("object_key", "block").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
              .select("object_key", "block", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first") + 1)
                      .alias("shift")))
    blocks = bounded_broadcast(blocks, blocks.count(), MAX_BROADCAST_FILES)
    return lines.join(blocks, ["object_key", "block"]).select(
        "object_key", (F.col("at") + F.col("shift")).alias("line_no"), "line")
