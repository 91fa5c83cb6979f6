"""The flow lake: where the raw, bronze, silver and gold layers are stored.

Paths are arguments everywhere; :func:`lake_root` only helps callers that have a
session and no path of their own, by placing the lake in the shared folder the
cluster names as its checkpoint directory.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from flowtide.functions.columns import decoded_path


@dataclass(frozen=True)
class Lake:
    """Folder layout of one lake: one subfolder per layer and artefact."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def raw(self) -> str:
        return self.path("raw")

    @property
    def bronze(self) -> str:
        return self.path("bronze")

    @property
    def silver(self) -> str:
        return self.path("silver")

    @property
    def gold(self) -> str:
        return self.path("gold")

    @property
    def labels(self) -> str:
        return self.path("gold_labels")

    @property
    def files(self) -> str:
        return self.path("files")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine")

    @property
    def alerts(self) -> str:
        return self.path("alerts")

    @property
    def runs(self) -> str:
        return self.path("runs")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    When none is configured and Spark runs in local mode, a fresh folder is
    made and set as the checkpoint folder; on a cluster that is an error,
    since a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="flowtide-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


@contextmanager
def working_folder(spark: SparkSession) -> Iterator[str]:
    """A new folder below the shared one, deleted with all it holds when the block ends."""
    path = f"{shared_dir(spark)}/working-{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def lake_root(spark: SparkSession, source: str) -> str:
    """A lake folder for data read from ``source``, inside the shared folder.

    ``flowtide.lake.dir`` in the session config overrides the base folder.
    """
    base = spark.conf.get("flowtide.lake.dir", None) or f"{shared_dir(spark)}/flowtide"
    digest = hashlib.sha1((source if "://" in source else os.path.abspath(source)).encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/lake-{digest}"


def lake_for(spark: SparkSession, source: str) -> Lake:
    return Lake(lake_root(spark, source))


def complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` finished (its success marker exists)."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return bool(marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker))


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session settings for the jobs started inside the block; earlier values come back after it."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


# Tasks write up to so many partitions side by side, without sorting their rows first. Plans
# of 80 columns make methods that the JVM never compiles unless Spark splits them.
WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "50", "spark.sql.codegen.hugeMethodLimit": "8000"}


def write_layer(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "append", fmt: str = "parquet",
                dynamic_overwrite: bool = False) -> None:
    """Write a layer, optionally partitioned. Every task writes the rows it has, so nothing
    is shuffled or sorted for the write. Parquet values are stored plainly: looking each one up
    in a dictionary takes longer than compressing it and saves hardly any space.

    ``mode="append"`` adds files; ``mode="overwrite"`` replaces the folder, or,
    with ``dynamic_overwrite``, only the partitions present in ``df``.
    """
    w = df.write.format(fmt).mode(mode)
    if fmt == "parquet":
        w = w.option("compression", "zstd").option("parquet.enable.dictionary", "false")
    if mode == "overwrite":
        w = w.option("partitionOverwriteMode", "dynamic" if dynamic_overwrite else "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    with session_settings(df.sparkSession, WRITE_SETTINGS):
        w.save(path)


def read_layer(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a layer back; partition columns are recovered from folder names.

    A day key stays text, also where all keys look like numbers.
    """
    df = spark.read.format(fmt).load(path)
    if fmt == "parquet" and dict(df.dtypes).get("date", "string") != "string":
        fields = [StructField(f.name, StringType()) if f.name == "date" else f for f in df.schema]
        df = spark.read.schema(StructType(fields)).parquet(path)
    return df


def list_partitions(spark: SparkSession, path: str) -> DataFrame:
    """One row per partition folder of a stored table, with its row count.

    ``partition`` is the folder name with its escaping undone, such as
    ``date=Monday-12-10-2026``. Counted from the files' own paths, so it shows
    what the write produced.
    """
    df = spark.read.parquet(path)
    folder = F.regexp_extract(F.col("_metadata.file_path"), r"/([^/=]+=[^/]*)/[^/]*$", 1)
    return (df.select(decoded_path(decoded_path(folder)).alias("partition"))
            .groupBy("partition").agg(F.count(F.lit(1)).alias("rows")))


def read_typed(spark: SparkSession, path: str, schema, cache: bool = False) -> DataFrame:
    """A stored typed layer read under a declared schema, optionally cached."""
    df = spark.read.schema(schema).parquet(path)
    return df.cache() if cache else df
