"""Layer jobs: bucket lines to raw, raw to typed bronze, bronze to the silver
analysis table, silver to gold model input.

The pure steps (``ingest_raw_captures``, ``build_bronze``, ``build_silver``,
``build_gold``) return lazy DataFrames. ``rebuild_all_layers`` runs them in
order and stores each layer, reading every layer back from storage before the
next step so each stage starts from a short lineage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowtide.operators.cleaning import (
    conform_to_schema,
    drop_header_rows,
    normalize_names,
    select_silver,
)
from flowtide.operators.features import gold_rows, index_labels, label_dictionary
from flowtide.schema import (
    CLASS,
    DAY,
    GOLD_FEATURES,
    INPUT_COLUMNS,
    KEY,
    LABEL,
    SILVER_TYPES,
    bronze_schema,
    silver_name,
    silver_schema,
)
from flowtide.sources.bucket import (
    CAPTURE_FOLDER,
    MIN_ROWS,
    capture_files,
    discover_files,
    header_names,
    parse_lines,
)
from flowtide.sources.lake import Lake, read_layer, read_typed, shared_dir, write_layer

_KEY_FIELDS = [T.StructField("object_key", T.StringType()), T.StructField("line_no", T.LongType())]


def accepted_files(objects: DataFrame, lines: DataFrame, min_rows: int = MIN_ROWS,
                   folder: str = CAPTURE_FOLDER) -> DataFrame:
    """Capture files that pass the minimum-row gate."""
    return capture_files(objects, lines, folder, min_rows).where(F.col("accepted"))


def ingest_raw_captures(objects: DataFrame, lines: DataFrame, min_rows: int = MIN_ROWS,
                        columns: Sequence[str] | None = None, keep_empty: bool = False,
                        known_columns: Sequence[str] = ()) -> DataFrame:
    """Raw layer: the lines of every accepted capture file, fields bound to the
    names of that file's header, all as text, plus ``date`` (the day key).

    Files with different headers are aligned by name (missing columns are
    null). ``columns`` fixes the output columns; by default they are the 80
    flow columns followed by any other name a header uses or ``known_columns`` has.
    Empty fields are null unless ``keep_empty`` (for callers that type the fields at once).

    The per-file summary, a row per file, is checkpointed, so lines are counted once.
    """
    shared_dir(lines.sparkSession)
    files = accepted_files(objects, lines, min_rows).checkpoint()
    cols = list(columns) if columns is not None else header_names(files, known_columns)
    return parse_lines(lines, files, cols, files_bound=files.count(), keep_empty=keep_empty)


def build_bronze(raw: DataFrame) -> DataFrame:
    """Typed flows: repeated header lines and rows without a label are dropped,
    then the 80 declared columns are cast to their types; text that does not
    fit its type becomes null. Keeps the row key and ``date``."""
    return drop_header_rows(conform_to_schema(raw))


def build_silver(bronze: DataFrame) -> DataFrame:
    """Analysis table: underscored names, the weekday token of the day key."""
    return select_silver(normalize_names(bronze))


def build_gold(silver: DataFrame, dictionary: DataFrame, dictionary_rows: int | None = None,
               features: Sequence[str] = GOLD_FEATURES) -> DataFrame:
    """Gold rows: index labels with the dictionary (fixed over all silver rows),
    drop rows with any null or non-finite number among the 78 numeric
    columns, keep the row key, the features and ``Ataque``."""
    return gold_rows(index_labels(silver, dictionary, dictionary_rows), features)


GOLD_COLUMNS = [*KEY, *GOLD_FEATURES, CLASS]


def gold_schema() -> T.StructType:
    types = {"int": T.IntegerType(), "double": T.DoubleType()}
    return T.StructType(_KEY_FIELDS + [T.StructField(f, types[SILVER_TYPES[f]])
                                       for f in GOLD_FEATURES]
                        + [T.StructField(CLASS, T.DoubleType())])


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Raw rows as stored, with whatever extra header columns they carry. A raw
    write of no rows leaves no data files; it reads back empty with the declared
    columns."""
    try:
        return read_layer(spark, path)
    except AnalysisException:
        fields = _KEY_FIELDS + [T.StructField(n, T.StringType()) for n in INPUT_COLUMNS]
        return spark.read.schema(T.StructType(fields + [T.StructField(DAY, T.StringType())])).parquet(path)


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    return read_typed(spark, path, T.StructType(_KEY_FIELDS + bronze_schema().fields))


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Silver as stored; the ``Label`` partition column comes back last."""
    fields = [f for f in silver_schema().fields if f.name != LABEL]
    schema = T.StructType(_KEY_FIELDS + fields + [T.StructField(LABEL, T.StringType())])
    return spark.read.schema(schema).parquet(path)


def read_gold(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Gold as stored, columns in gold order (``Ataque`` from folder names)."""
    if fmt == "parquet":
        return spark.read.schema(gold_schema()).parquet(path).select(*GOLD_COLUMNS)
    return spark.read.format(fmt).load(path).select(*GOLD_COLUMNS)


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("Label string, Ataque double, flows bigint").parquet(path)


def write_raw(raw: DataFrame, path: str, replace_all: bool = True) -> None:
    """Store raw rows by day. ``replace_all=False`` replaces only the days present."""
    write_layer(raw, path, [DAY], mode="overwrite", dynamic_overwrite=not replace_all)


def write_bronze(bronze: DataFrame, path: str, mode: str = "append") -> None:
    write_layer(bronze, path, [DAY], mode=mode)


def write_silver(silver: DataFrame, path: str, mode: str = "append") -> None:
    """Store silver by label. Labels are skewed, so every task writes its own file of
    each label it has and no label passes through one task."""
    write_layer(silver, path, [LABEL], mode=mode)


def write_gold(gold: DataFrame, path: str, fmt: str = "parquet", mode: str = "append") -> None:
    """Store gold by class index. ``fmt`` is passed straight to the writer
    (``delta`` needs its package on the classpath)."""
    write_layer(gold, path, [CLASS], mode=mode, fmt=fmt)


def store_dictionary(spark: SparkSession, dictionary: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Store the label dictionary (a table the size of the label set) and read it
    back with its row count, which bounds the broadcast that applies it."""
    dictionary.coalesce(1).write.mode("overwrite").parquet(path)
    stored = read_dictionary(spark, path)
    return stored, stored.count()


def file_marks(files: DataFrame) -> DataFrame:
    """``object_key``, ``day_key`` and a ``mark`` of the content of each file: its digest,
    or its size and date where the bucket gives no digest."""
    dated = F.concat_ws("@", F.col("size_bytes").cast("string"), F.col("last_modified").cast("string"))
    return files.select("object_key", "day_key", F.coalesce("etag", dated).alias("mark"))


def store_files(files: DataFrame, lake: Lake) -> None:
    """Store which files, in which version, the layers were built from."""
    file_marks(files).write.mode("overwrite").parquet(lake.files)


def read_files(spark: SparkSession, lake: Lake) -> DataFrame:
    return spark.read.schema("object_key string, day_key string, mark string").parquet(lake.files)


def rebuild_all_layers(spark: SparkSession, objects: DataFrame, lines: DataFrame, lake: Lake,
                       min_rows: int = MIN_ROWS, gold_format: str = "parquet") -> DataFrame:
    """Rebuild raw, bronze, silver and gold from the bucket, each replacing its
    earlier contents, and store the label dictionary beside gold.

    Every layer is read back from storage before the next is built, so a rerun
    (or a rerun after a stop) leaves the same four tables. Returns gold.
    """
    write_raw(ingest_raw_captures(objects, lines, min_rows), lake.raw)
    write_bronze(build_bronze(read_raw(spark, lake.raw)), lake.bronze, mode="overwrite")
    write_silver(build_silver(read_bronze(spark, lake.bronze)), lake.silver, mode="overwrite")
    silver = read_silver(spark, lake.silver)
    dictionary, n_labels = store_dictionary(spark, label_dictionary(silver), lake.labels)
    write_gold(build_gold(silver, dictionary, n_labels), lake.gold, gold_format, mode="overwrite")
    store_files(discover_files(objects), lake)
    return read_gold(spark, lake.gold, gold_format)


def publish_gold(spark: SparkSession, silver: DataFrame, lake: Lake,
                 gold_format: str = "parquet") -> DataFrame:
    """Index, clean and store gold from silver rows, with its label dictionary."""
    dictionary, n_labels = store_dictionary(spark, label_dictionary(silver), lake.labels)
    write_gold(build_gold(silver, dictionary, n_labels), lake.gold, gold_format, mode="overwrite")
    return read_gold(spark, lake.gold, gold_format)


def silver_names() -> list[str]:
    return [silver_name(n) for n in INPUT_COLUMNS]
