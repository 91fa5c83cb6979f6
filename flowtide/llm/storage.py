"""Working tables that cut a job's lineage."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from flowtide.sources.lake import shared_dir

#: Lets Spark delete the shuffle files of a query when it has ended.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: The tables made inside each open block of :func:`working_tables`.
_blocks: list[list[str]] = []


def stored(df: DataFrame) -> DataFrame:
    """Writes ``df`` as Parquet below the cluster's shared checkpoint folder and
    reads it back, so that later steps, and reruns after a lost executor, start
    from the written rows. Inside a block of :func:`working_tables` the table lasts as
    long as the block; otherwise the folder's owner decides when to empty it."""
    spark = df.sparkSession
    path = f"{shared_dir(spark).rstrip('/')}/working-{uuid.uuid4().hex}"
    if _blocks:
        _blocks[-1].append(path)
    before = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A block whose stored tables are deleted when it ends. It gives a function that
    stores a table beyond the block; what the block returns may read no other."""
    made: list[str] = []
    _blocks.append(made)

    def keep(df: DataFrame) -> DataFrame:
        """Stores a table that outlives the block, unless another block encloses it."""
        _blocks.pop()
        try:
            return stored(df)
        finally:
            _blocks.append(made)

    try:
        yield keep
    finally:
        _blocks.pop()
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
