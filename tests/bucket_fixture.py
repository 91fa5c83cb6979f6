"""Small made-up buckets for unit tests: a listing and the lines of its files."""

from __future__ import annotations

import datetime as dt
import random

from flowtide.plans.layers import gold_schema
from flowtide.schema import GOLD_FEATURES, INPUT_COLUMNS
from flowtide.sources.bucket import CAPTURE_FOLDER

HEADER = ",".join(INPUT_COLUMNS)


def flow_line(label: str, protocol: int = 6, ts: str = "12/10/2026 10:00:00", dur: str = "100",
              overrides: dict[str, str] | None = None) -> str:
    values = {n: "1" for n in INPUT_COLUMNS}
    values.update({"Protocol": str(protocol), "Timestamp": ts, "Flow Duration": dur, "Label": label})
    values.update(overrides or {})
    return ",".join(values[n] for n in INPUT_COLUMNS)


def make_bucket(spark, files: dict[str, list[str]]):
    """``files`` maps a file name under the capture folder to its lines (header included)."""
    objects, lines = [], []
    when = dt.datetime(2026, 10, 13, 12, 0, 0)
    for name, body in files.items():
        key = CAPTURE_FOLDER + name
        size = sum(len(x) + 1 for x in body)
        objects.append((key, size, when, '"0"', "STANDARD"))
        for i, text in enumerate(body):
            lines.append((key, i + 1, text))
    objects.append((CAPTURE_FOLDER, 0, when, '"0"', "STANDARD"))
    o = spark.createDataFrame(objects, "object_key string, size_bytes bigint, last_modified timestamp, "
                                       "etag string, storage_class string")
    ln = spark.createDataFrame(lines, "object_key string, line_no bigint, line string")
    return o, ln


def made_up_gold(spark, rows=600, days=("12-10-2026", "13-10-2026"), classes=3):
    """Flows of several classes, each with feature values around its own number."""
    rng = random.Random(11)
    data = []
    for i in range(rows):
        c = rng.randrange(classes)
        values = [int(10 * c + rng.randint(0, 12)) for _ in GOLD_FEATURES]
        kinds = [f.dataType.typeName() for f in gold_schema().fields[2:-1]]
        data.append((f"{CAPTURE_FOLDER}Day-{days[i % len(days)]}_f.csv", i,
                     *(float(v) if k == "double" else v for v, k in zip(values, kinds)), float(c)))
    return spark.createDataFrame(data, gold_schema())
