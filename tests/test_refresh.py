"""Refreshing stored layers after files were replaced or came late."""

import datetime as dt
import glob
import os

import pytest
from bucket_fixture import HEADER, flow_line, make_bucket
from oracle import compare

from flowtide.catalog import layers as queries
from flowtide.plans.layers import read_bronze, read_dictionary, read_gold, read_raw, read_silver, rebuild_all_layers
from flowtide.plans.refresh import counting_versions, refresh_layers
from flowtide.sources.bucket import CAPTURE_FOLDER
from flowtide.sources.lake import Lake


def uploads_of(spark, versions):
    """``versions`` has (upload id, file name, hours after the listed objects, lines)."""
    start = dt.datetime(2026, 10, 13, 12, 0, 0)
    rows = [(i, CAPTURE_FOLDER + name, start + dt.timedelta(hours=h), sum(len(x) + 1 for x in body), f'"u{i}"')
            for i, name, h, body in versions]
    lines = [(i, n + 1, text) for i, _, _, body in versions for n, text in enumerate(body)]
    return (spark.createDataFrame(rows, "upload_id bigint, object_key string, uploaded_at timestamp, size_bytes bigint, etag string"),
            spark.createDataFrame(lines, "upload_id bigint, line_no bigint, line string"))


def data_files(path):
    """Every data file below a stored layer with its time of writing."""
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/*/*.parquet")}


def labels(df):
    return sorted(r["Label"] for r in df.select("Label").collect())


MONDAY, TUESDAY, WEDNESDAY, THURSDAY = "Monday-12-10-2026", "Tuesday-13-10-2026", "Wednesday-14-10-2026", "Thursday-15-10-2026"


def test_only_changed_days_are_rewritten(spark, scratch):
    flows = lambda *names: [HEADER, *map(flow_line, names)]
    objects, lines = make_bucket(spark, {
        f"{MONDAY}_a.csv": flows("Benign", "Benign", "DoS"), f"{TUESDAY}_a.csv": flows("Benign", "Botnet"),
        f"{TUESDAY}_b.csv": flows("Benign", "Benign"), f"{WEDNESDAY}_a.csv": flows("Scan", "Scan", "Scan")})
    lake = Lake(scratch)
    rebuild_all_layers(spark, objects, lines, lake, min_rows=1)
    before = {r.Label: r.Ataque for r in read_dictionary(spark, lake.labels).collect()}
    monday = {f: t for f, t in (data_files(lake.raw) | data_files(lake.bronze)).items() if MONDAY in f}

    uploads, upload_lines = uploads_of(spark, [
        (1, f"{TUESDAY}_a.csv", -5, flows("Old")), (2, f"{TUESDAY}_a.csv", 3, flows("Benign", "Worm", "Worm", "Ad")),
        (3, f"{TUESDAY}_a.csv", 1, flows("Older")), (5, f"{WEDNESDAY}_a.csv", 2, []),
        (6, f"{THURSDAY}_a.csv", 2, ["Src IP," + HEADER, "10.0.0.1," + flow_line("Zero")])])
    gold = refresh_layers(spark, objects, lines, uploads, upload_lines, lake, min_rows=1)
    expected = ["Ad", *["Benign"] * 5, "DoS", "Worm", "Worm", "Zero"]
    assert labels(read_bronze(spark, lake.bronze)) == labels(read_silver(spark, lake.silver)) == expected
    assert read_raw(spark, lake.raw).count() == gold.count() == len(expected)

    classes = {r.Label: r.Ataque for r in read_dictionary(spark, lake.labels).collect()}
    assert classes == before | {"Worm": 4.0, "Ad": 5.0, "Zero": 6.0}
    assert sorted(r.Ataque for r in gold.collect()) == sorted(classes[name] for name in expected)
    now = {f: t for f, t in (data_files(lake.raw) | data_files(lake.bronze)).items() if MONDAY in f}
    assert monday and now == monday

    stored = {layer: data_files(layer) for layer in (lake.raw, lake.bronze, lake.silver, lake.gold)}
    refresh_layers(spark, objects, lines, uploads.orderBy("etag"), upload_lines, lake, min_rows=1)
    assert {layer: data_files(layer) for layer in stored} == stored


def test_the_latest_version_of_a_file_counts(spark):
    objects, _ = make_bucket(spark, {f"{MONDAY}_{n}.csv": [HEADER] for n in "abc"})
    uploads, _ = uploads_of(spark, [(7, f"{MONDAY}_a.csv", 0, []), (9, f"{MONDAY}_a.csv", 0, []), (8, f"{MONDAY}_a.csv", 0, []),
                                    (1, f"{MONDAY}_b.csv", -1, []), (2, f"{MONDAY}_d.csv", -9, [HEADER])])
    got = {r.object_key[-5]: r.upload_id for r in counting_versions(objects, uploads).collect()}
    assert got == {"a": 9, "b": None, "c": None, "d": 2}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_refreshed_gold_equals_sql(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    assert compare(queries.refresh_layers(spark, root), root, queries.REFRESH_LAYERS_SQL) == []
