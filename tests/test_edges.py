"""Odd file names, headers, day keys and row orders."""

import math
import os

from pyspark.sql import functions as F

from flowtide.operators import features, profiling
from flowtide.sources import bucket, lake
from flowtide.sources.bucket import CAPTURE_FOLDER
from flowtide.streaming.files import landed_lines, read_landing
from flowtide.streaming.jobs import label_count_stream, read_label_counts


def test_files_are_read_under_their_own_names(spark, scratch):
    names = ["50%_x.csv", "a+b.csv", "c d.csv"]
    for name in names:
        with open(os.path.join(scratch, name), "w") as out:
            out.write("h1,h2\n1,2\n\n")
    assert {r["object_key"] for r in bucket.list_objects(spark, scratch).collect()} == set(names)
    lines = bucket.read_lines(spark, scratch).orderBy("object_key", "line_no").collect()
    assert [(r["object_key"], r["line"]) for r in lines] == [(n, x) for n in sorted(names) for x in ("h1,h2", "1,2", "")]


def test_header_names_match_without_case(spark):
    files = spark.createDataFrame([("a", "d1", "dst port,Odd,Label"), ("b", "d2", "Dst Port,ODD")],
                                  "object_key string, day_key string, header string")
    names = bucket.header_names(files)
    assert len({n.lower() for n in names}) == len(names) and names[-1] == "ODD"
    lines = spark.createDataFrame([("a", 2, "80,x,Benign")], "object_key string, line_no int, line string")
    row = bucket.parse_lines(lines, files, names).first()
    assert (row["Dst Port"], row["ODD"], row["Label"]) == ("80", "x", "Benign")


def test_day_keys_stay_text_and_are_listed_as_written(spark, scratch):
    keys = ["007", "Mon:day 1+2%"]
    for i, key in enumerate(keys):
        lake.write_layer(spark.range(2).withColumn("date", F.lit(key)), f"{scratch}/t{i}", ["date"])
        assert {r["date"] for r in lake.read_layer(spark, f"{scratch}/t{i}").collect()} == {key}
        assert lake.list_partitions(spark, f"{scratch}/t{i}").first()["partition"] == f"date={key}"


def test_full_overwrite_removes_days_in_every_session_mode(spark, scratch):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for key in ("old", "new"):
            lake.write_layer(spark.range(1).withColumn("date", F.lit(key)), f"{scratch}/t", ["date"], mode="overwrite")
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [r["date"] for r in lake.read_layer(spark, f"{scratch}/t").collect()] == ["new"]


def test_late_files_are_streamed(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)

    def land(name, days_ago):
        path = os.path.join(landing, name)
        with open(path, "w") as out:
            out.write(f"h\n{name}\n")
        time = os.path.getmtime(path) - days_ago * 86400
        os.utime(path, (time, time))

    def store(batch, batch_id):
        with landed_lines(batch, landing) as lines:
            lines.write.mode("append").parquet(f"{scratch}/out")

    def run():
        read_landing(spark, landing).writeStream.foreachBatch(store).option(
            "checkpointLocation", f"{scratch}/ckpt").trigger(availableNow=True).start().awaitTermination()

    land("new.csv", 0)
    run()
    land("late [1].csv", 10)
    run()
    rows = spark.read.parquet(f"{scratch}/out").where("line_no = 2").collect()
    assert sorted((r["object_key"], r["line"]) for r in rows) == [(n, n) for n in ("late [1].csv", "new.csv")]


def test_running_label_counts_include_late_files(spark, scratch):
    def land(name, labels):
        folder = os.path.join(scratch, "landing", CAPTURE_FOLDER)
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, name), "w") as out:
            out.write("Dst Port,Label\n" + "".join(f"80,{x}\n" for x in labels))

    def run():
        label_count_stream(spark, f"{scratch}/landing", f"{scratch}/counts", f"{scratch}/ckpt").awaitTermination()

    land("Monday-12-10-2026_a.csv", ["Benign"] * 63 + ["Label", ""])
    run()
    land("Monday-12-10-2026_b.csv", ["Benign"] * 64)
    land("Tuesday-13-10-2026_c.csv", ["Benign"] * 63)
    run()
    rows = read_label_counts(spark, f"{scratch}/counts").collect()
    assert [tuple(r) for r in rows] == [("Monday-12-10-2026", "Benign", 127)]


def test_lines_of_a_file_of_many_blocks_are_numbered(spark, scratch):
    texts = {"a.csv": [f"row {i}" for i in range(500)] + [""], "b.csv": ["x" * 300, "", "y"]}
    for name, rows in texts.items():
        with open(os.path.join(scratch, name), "w", newline="") as out:
            out.write("".join(x + "\r\n" for x in rows))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        lines = bucket.read_lines(spark, scratch)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    found = [(r["object_key"], r["line_no"], r["line"]) for r in lines.orderBy("object_key", "line_no").collect()]
    assert found == [(n, i, x) for n, rows in texts.items() for i, x in enumerate(rows, 1)]


def test_exact_ranks_put_nan_last_at_every_size(spark, monkeypatch):
    values = [math.nan] * 4 + [float(i) for i in range(6)]
    frame = spark.createDataFrame([(v,) for v in values], "x double")
    for limit in (200_000, 3):
        monkeypatch.setattr(profiling, "MAX_BAND_ROWS", limit)
        found = profiling.exact_order_statistics(frame, "x", [0, 5, 6])
        assert (found[0], found[5]) == (0.0, 5.0) and math.isnan(found[6])


def test_drift_is_the_largest_gap_between_distributions(spark):
    known = spark.createDataFrame([(float(i), 1.0) for i in range(10)], "a double, b double")
    new = spark.createDataFrame([(float(i), 2.0) for i in range(5, 15)], "a double, b double")
    rows = {r["feature"]: r for r in profiling.feature_drift(known, new, ["a", "b"], parts=4).collect()}
    assert abs(rows["a"]["drift"] - 0.5) < 1e-12 and rows["b"]["drift"] == 1.0
    assert (rows["a"]["known_mean"], rows["a"]["new_mean"], rows["a"]["new_flows"]) == (4.5, 9.5, 10)
    none = profiling.feature_drift(known, new.limit(0), ["a"]).first()
    assert (none["known_flows"], none["new_flows"], none["new_mean"], none["drift"]) == (10, 0, None, None)


def test_scaling_without_rows_gives_none(spark):
    empty = spark.createDataFrame([], "a double")
    assert features.standardize_features(empty, empty, ["a"]).collect() == []
