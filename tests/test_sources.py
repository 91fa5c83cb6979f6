import os

from bucket_fixture import HEADER, flow_line

from flowtide.plans.layers import build_bronze, ingest_raw_captures, read_bronze, write_bronze
from flowtide.sources.bucket import CAPTURE_FOLDER, list_objects, read_lines
from flowtide.sources.lake import list_partitions


def _write_files(base, files):
    for name, lines in files.items():
        path = os.path.join(base, CAPTURE_FOLDER, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write("".join(x + "\n" for x in lines))
    os.makedirs(os.path.join(base, CAPTURE_FOLDER, "empty"), exist_ok=True)
    open(os.path.join(base, CAPTURE_FOLDER, "empty", "Friday-16-10-2026_e.csv"), "w").close()


def test_files_on_disk_read_as_a_bucket(spark, scratch):
    files = {"Monday-12-10-2026_a.csv": [HEADER] + [flow_line("Benign")] * 3,
             "Tuesday-13-10-2026_b.csv": [HEADER, flow_line("DoS"), HEADER]}
    _write_files(scratch, files)
    objects = list_objects(spark, scratch)
    keys = {r.object_key: r.size_bytes for r in objects.collect()}
    assert keys[CAPTURE_FOLDER + "Monday-12-10-2026_a.csv"] == sum(len(x) + 1 for x in files["Monday-12-10-2026_a.csv"])
    lines = read_lines(spark, scratch)
    got = sorted((r.object_key.split("/")[-1], r.line_no, r.line) for r in lines.collect())
    expected = sorted((name, i + 1, text) for name, body in files.items() for i, text in enumerate(body))
    assert got == expected
    raw = ingest_raw_captures(objects, lines, min_rows=1)
    assert raw.count() == 5


def test_bronze_round_trip_and_partition_listing(spark, scratch):
    files = {"Monday-12-10-2026_a.csv": [HEADER] + [flow_line("Benign")] * 3,
             "Tuesday-13-10-2026_b.csv": [HEADER, flow_line("DoS")]}
    _write_files(scratch, files)
    bronze = build_bronze(ingest_raw_captures(list_objects(spark, scratch), read_lines(spark, scratch),
                                              min_rows=1))
    out = os.path.join(scratch, "lake", "bronze")
    write_bronze(bronze, out)
    write_bronze(bronze, out)
    back = read_bronze(spark, out)
    assert back.count() == 8
    parts = {r.partition: r.rows for r in list_partitions(spark, out).collect()}
    assert parts == {"date=Monday-12-10-2026": 6, "date=Tuesday-13-10-2026": 2}
