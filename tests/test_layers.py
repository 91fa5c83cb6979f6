from glob import glob

import pyarrow.parquet as pq
from bucket_fixture import HEADER, flow_line, make_bucket

from flowtide.plans.layers import build_bronze, build_silver, ingest_raw_captures, write_silver
from flowtide.sources.bucket import CAPTURE_FOLDER, capture_files
from flowtide.sources.lake import write_layer


def test_gate_counts_rows_after_the_header(spark):
    files = {f"Monday-12-10-2026_{n}.csv": [HEADER] + [flow_line("Benign")] * n for n in (63, 64, 65)}
    o, ln = make_bucket(spark, files)
    got = {r.object_key.split("_")[-1]: (r.data_rows, r.accepted)
           for r in capture_files(o, ln).collect()}
    assert got == {"63.csv": (63, False), "64.csv": (64, True), "65.csv": (65, True)}


def test_headers_bind_by_name_and_repeated_headers_are_dropped(spark):
    wide_header = "Flow ID,Src IP," + HEADER
    files = {
        "Tuesday-13-10-2026_a.csv": [HEADER, flow_line("DoS", protocol=17), HEADER, flow_line("Benign")],
        # the second line lacks the two leading fields, so its label position is empty
        "Tuesday-13-10-2026_b.csv": [wide_header, "f1,10.0.0.1," + flow_line("Botnet", protocol=0),
                                     flow_line("Benign")],
    }
    o, ln = make_bucket(spark, files)
    raw = ingest_raw_captures(o, ln, min_rows=1)
    assert raw.count() == 5
    assert "Flow ID" in raw.columns and "Src IP" in raw.columns
    bronze = build_bronze(raw)
    rows = sorted((r.Label, r.Protocol) for r in bronze.collect())
    assert rows == [("Benign", 6), ("Botnet", 0), ("DoS", 17)]
    silver = build_silver(bronze)
    assert {r.Week_Day for r in silver.collect()} == {"Tuesday"}


def test_empty_fields_are_null_and_bad_text_is_null(spark):
    line = flow_line("Benign", overrides={"Flow IAT Std": "", "Fwd Header Len": "3000000000",
                                          "Flow Byts/s": "NaN"})
    o, ln = make_bucket(spark, {"Monday-12-10-2026_x.csv": [HEADER, line]})
    row = build_silver(build_bronze(ingest_raw_captures(o, ln, min_rows=1))).first()
    assert row["Flow_IAT_Std"] is None
    assert row["Fwd_Header_Len"] is None
    assert row["Flow_Byts_s"] != row["Flow_Byts_s"]


def test_folder_marker_and_other_folders_are_not_files(spark):
    o, ln = make_bucket(spark, {"Monday-12-10-2026_x.csv": [HEADER, flow_line("Benign")]})
    keys = [r.object_key for r in capture_files(o, ln).collect()]
    assert keys == [CAPTURE_FOLDER + "Monday-12-10-2026_x.csv"]


def test_rebuild_twice_leaves_the_same_tables(spark, scratch):
    from flowtide.plans.layers import read_bronze, read_raw, read_silver, rebuild_all_layers
    from flowtide.sources.lake import Lake

    files = {f"Monday-12-10-2026_{i}.csv": [HEADER] + [flow_line("Benign")] * 3 + [flow_line("DoS", 17)]
             for i in range(2)}
    o, ln = make_bucket(spark, files)
    lake = Lake(scratch)
    first = sorted(map(tuple, rebuild_all_layers(spark, o, ln, lake, min_rows=1).collect()))
    second = sorted(map(tuple, rebuild_all_layers(spark, o, ln, lake, min_rows=1).collect()))
    assert first == second and len(first) == 8
    assert read_raw(spark, lake.raw).count() == 8
    assert read_bronze(spark, lake.bronze).count() == 8
    assert read_silver(spark, lake.silver).count() == 8
    labels = {r.Label: r.Ataque for r in spark.read.parquet(lake.labels).collect()}
    assert labels == {"Benign": 0.0, "DoS": 1.0}


def test_union_by_name_keeps_duplicates(spark):
    from flowtide.operators.cleaning import union_captures

    a = spark.createDataFrame([("1", "x")], "A string, Label string")
    b = spark.createDataFrame([("z", "1", "x")], "Z string, A string, Label string")
    rows = sorted(map(tuple, union_captures([a, b, a]).select("Z", "A", "Label").collect()),
                  key=str)
    assert rows == sorted([(None, "1", "x"), ("z", "1", "x"), (None, "1", "x")], key=str)


def test_layers_are_written_without_a_shuffle(spark, scratch):
    spark.range(0, 4000, 1, 4).selectExpr("id AS line_no", "CAST(id % 5 AS STRING) AS Label").write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows")
    spark.sparkContext.setJobGroup("write silver", "")
    write_silver(rows, f"{scratch}/silver")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    jobs = tracker.getJobIdsForGroup("write silver")
    assert sum(len(tracker.getJobInfo(job).stageIds) for job in jobs) == 1
    assert spark.read.parquet(f"{scratch}/silver").groupBy("Label").count().where("count = 800").count() == 5


def test_layers_store_values_without_dictionaries(spark, scratch):
    rows = spark.range(1000).selectExpr("id % 2 AS part", "CAST(id % 7 AS DOUBLE) AS number", "CAST(id % 5 AS STRING) AS text")
    write_layer(rows, f"{scratch}/layer", ["part"])
    groups = [pq.ParquetFile(f).metadata.row_group(0) for f in glob(f"{scratch}/layer/part=*/*.parquet")]
    assert {g.column(i).has_dictionary_page for g in groups for i in range(2)} == {False}
    assert sorted(spark.read.parquet(f"{scratch}/layer").select(rows.columns).collect()) == sorted(rows.collect())
