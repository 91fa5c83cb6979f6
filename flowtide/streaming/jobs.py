"""Streaming jobs over landing files: detection on incoming flows; ingestion, running
label counts and attack bursts of captures.

All keep their progress in a checkpoint folder, so a stopped job restarts where it left
off. Every micro-batch writes to its own ``batch=<id>`` folder with overwrite, so a batch
that is replayed after a failure replaces its own output, and results are neither
lost nor doubled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtide.functions.columns import capture_key, parse_flow_timestamp
from flowtide.operators.cleaning import drop_header_rows
from flowtide.plans.detection import detect_anomalies, type_incoming_lines
from flowtide.plans.layers import build_bronze, read_bronze, write_bronze
from flowtide.schema import BENIGN, DAY, INPUT_COLUMNS, LABEL, TIMESTAMP
from flowtide.sources.bucket import CAPTURE_FOLDER, MIN_ROWS, file_line_summary, parse_lines
from flowtide.sources.lake import working_folder
from flowtide.streaming.files import landed_lines, read_landing


def _batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch={batch_id}"


def _started(spark: SparkSession, landing: str, run: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool):
    writer = (read_landing(spark, landing).writeStream.foreachBatch(run)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def detect_stream(spark: SparkSession, landing: str, model: PipelineModel, dictionary: DataFrame,
                  alerts: str, checkpoint: str, available_now: bool = True):
    """Type, score and flag each incoming file as it lands; append its alerts.
    Returns the started query."""
    n_labels = dictionary.count()

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        with landed_lines(batch, landing) as lines:
            flagged = detect_anomalies(model, type_incoming_lines(lines), dictionary, n_labels)
            flagged.write.mode("overwrite").parquet(_batch_folder(alerts, batch_id))

    return _started(spark, landing, score_batch, checkpoint, available_now)


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """All alerts appended so far."""
    schema = ("object_key string, line_no bigint, date string, predicted_label string, "
              "probability double, batch bigint")
    return spark.read.schema(schema).parquet(alerts).drop("batch")


def landed_captures(lines: DataFrame, columns: Sequence[str], folder: str = CAPTURE_FOLDER,
                    min_rows: int = MIN_ROWS, files_bound: int | None = None) -> DataFrame:
    """The lines of whole capture files, fields bound to ``columns`` by each file's own
    header, with the day key ``date``. Files under ``min_rows`` data rows are skipped.
    With ``files_bound``, the most files there can be, lines need no shuffle to meet their header."""
    files = (file_line_summary(lines).where(F.col("data_rows") >= min_rows)
             .withColumn("day_key", capture_key(F.col("object_key"), folder)))
    return parse_lines(lines, files, list(columns), files_bound)


def ingest_stream(spark: SparkSession, landing: str, bronze: str, checkpoint: str,
                  min_rows: int = MIN_ROWS, available_now: bool = True):
    """Typed flows of capture files, stored by day as the files land.

    The rules are those of the bronze layer, applied file by file, so the stored flows
    equal a bronze layer built from all files at once. Returns the started query.
    """
    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        # Rows are stored as text before they are typed; both at once make too large a plan.
        with landed_lines(batch, landing) as lines, working_folder(spark) as text:
            captures = landed_captures(lines, INPUT_COLUMNS, min_rows=min_rows, files_bound=batch.count())
            captures.write.option("compression", "zstd").parquet(text)
            write_bronze(build_bronze(spark.read.parquet(text)), _batch_folder(bronze, batch_id), mode="overwrite")

    return _started(spark, landing, ingest_batch, checkpoint, available_now)


def read_ingested(spark: SparkSession, bronze: str) -> DataFrame:
    """All flows ingested so far, in the columns of the bronze layer."""
    flows = read_bronze(spark, bronze)
    return spark.read.schema(flows.schema.add("batch", "long")).parquet(bronze).drop("batch")


def label_count_stream(spark: SparkSession, landing: str, counts: str, checkpoint: str,
                       available_now: bool = True):
    """Running flows per (day, label) over capture files as they land.

    Every micro-batch stores the counts of its own files; :func:`read_label_counts`
    adds them up. Returns the started query.
    """
    def count_batch(batch: DataFrame, batch_id: int) -> None:
        with landed_lines(batch, landing) as lines:
            flows = drop_header_rows(landed_captures(lines, [LABEL], files_bound=batch.count()))
            (flows.groupBy(DAY, LABEL).agg(F.count(F.lit(1)).alias("flows"))
             .write.mode("overwrite").parquet(_batch_folder(counts, batch_id)))

    return _started(spark, landing, count_batch, checkpoint, available_now)


def read_label_counts(spark: SparkSession, counts: str) -> DataFrame:
    """Flows per day and label over all files landed so far."""
    schema = "date string, Label string, flows bigint, batch bigint"
    return spark.read.schema(schema).parquet(counts).groupBy(DAY, LABEL).agg(F.sum("flows").alias("flows"))


def burst_stream(spark: SparkSession, landing: str, counts: str, checkpoint: str,
                 min_rows: int = MIN_ROWS, available_now: bool = True):
    """Flows per ten-minute window of their own time and label, as capture files land.

    A file with the content of one that came before gives nothing: every micro-batch also
    stores a mark of each of its files, made from all its lines. Counts are kept for all
    windows, so a flow counts in full however late its file lands.
    :func:`read_bursts` adds them up. Returns the started query.
    """
    marks_path = f"{counts.rstrip('/')}/files"
    schema = "object_key string, mark string, batch bigint"

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        with landed_lines(batch, landing) as lines:
            line_mark = F.xxhash64("line_no", "line").cast("decimal(38,0)")
            marks = lines.groupBy("object_key").agg(F.concat_ws("-", F.count("*"), F.sum(line_mark)).alias("mark"))
            marks.write.mode("overwrite").parquet(_batch_folder(marks_path, batch_id))
            known = spark.read.schema(schema).parquet(marks_path)
            first = (known.where(F.col("batch") == batch_id).groupBy("mark").agg(F.min("object_key").alias("object_key"))
                     .join(known.where(F.col("batch") < batch_id), "mark", "left_anti"))
            flows = drop_header_rows(landed_captures(lines.join(first.select("object_key"), "object_key", "left_semi"),
                                                     [TIMESTAMP, LABEL], min_rows=min_rows, files_bound=batch.count()))
            window = F.window(parse_flow_timestamp(TIMESTAMP), "10 minutes")["start"].alias("window_start")
            (flows.groupBy(window, LABEL).agg(F.count(F.lit(1)).alias("flows")).where("window_start IS NOT NULL")
             .write.mode("overwrite").parquet(_batch_folder(f"{counts.rstrip('/')}/windows", batch_id)))

    return _started(spark, landing, count_batch, checkpoint, available_now)


def read_bursts(spark: SparkSession, counts: str, min_flows: int = 10, benign: str = BENIGN) -> DataFrame:
    """Windows in which an attack label has at least ``min_flows`` flows over all files
    landed so far, with the flows of all labels in the window."""
    schema = "window_start timestamp, Label string, flows bigint, batch bigint"
    windows = (spark.read.schema(schema).parquet(f"{counts.rstrip('/')}/windows")
               .groupBy("window_start", LABEL).agg(F.sum("flows").alias("flows")))
    every = F.sum("flows").over(Window.partitionBy("window_start"))
    return (windows.withColumn("all_flows", every)
            .where((F.col(LABEL) != benign) & (F.col("flows") >= min_flows)))
