"""A landing folder of CSV capture files read as a stream.

The stream carries file paths only, many per micro-batch. The lines of a batch's
files are then read like any other files, split into blocks over the cluster, so a
batch always holds complete files and a file may have any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from flowtide.sources.bucket import read_lines
from flowtide.sources.lake import working_folder


def read_landing(spark: SparkSession, landing: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Stream of the ``path`` of every file below ``landing``. Files are taken oldest
    first, and a file is taken however much older than the newest one it is."""
    return (spark.readStream.format("binaryFile")
            .schema("path string, modificationTime timestamp, length bigint, content binary")
            .option("recursiveFileLookup", True)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("latestFirst", False)
            .option("maxFileAge", "36500d")
            .load(landing.rstrip("/")).select("path"))


@contextmanager
def landed_lines(batch: DataFrame, landing: str) -> Iterator[DataFrame]:
    """The numbered lines of a micro-batch's files, keyed by their path below
    ``landing``, until the block ends. The paths, as many as a batch may hold, pass
    through the driver."""
    with working_folder(batch.sparkSession) as store:
        yield read_lines(batch.sparkSession, landing, [r["path"] for r in batch.collect()], store)
