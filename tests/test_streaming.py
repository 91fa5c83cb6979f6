"""Capture files ingested as they land: late ones, repeated ones and replayed batches."""

import glob
import os
from collections import Counter

from bucket_fixture import HEADER, flow_line

from flowtide.sources.bucket import CAPTURE_FOLDER
from flowtide.sources.lake import shared_dir
from flowtide.streaming.jobs import burst_stream, ingest_stream, landed_captures, read_bursts, read_ingested


def land(folder, name, lines, hour):
    """Writes a file as if it had been uploaded at that hour."""
    path = os.path.join(folder, CAPTURE_FOLDER, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as file:
        file.write("".join(line + "\n" for line in lines))
    os.utime(path, (1_760_000_000 + 3600 * hour,) * 2)


def forget_last_batch(checkpoint):
    """As if the job had died after its last batch was written and before it was noted."""
    last = max(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda f: int(os.path.basename(f)))
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def flows(label, minute, count, wide=False):
    line = flow_line(label, ts=f"12/10/2026 10:{minute:02}:30")
    return ["Src IP," + HEADER, *["10.0.0.1," + line] * count] if wide else [HEADER, *[line] * count]


def test_ingested_flows_survive_replays_and_late_files(spark, scratch):
    landing, bronze, checkpoint = (f"{scratch}/{name}" for name in ("landing", "bronze", "checkpoint"))
    run = lambda: ingest_stream(spark, landing, bronze, checkpoint, min_rows=2).awaitTermination()
    left = set(os.listdir(shared_dir(spark).removeprefix("file:")))
    land(landing, "Monday-12-10-2026_a.csv", flows("DoS", 1, 3) + [HEADER], 5)
    land(landing, "Monday-12-10-2026_small.csv", flows("Botnet", 1, 1), 5)
    run()
    forget_last_batch(checkpoint)
    land(landing, "Monday-12-10-2026_late.csv", flows("Benign", 2, 2, wide=True), 1)
    land(landing, "Tuesday-13-10-2026_b.csv", flows("DoS", 3, 4), 9)
    run()
    run()
    got = read_ingested(spark, bronze)
    assert Counter((r["date"], r["Label"]) for r in got.collect()) == {
        ("Monday-12-10-2026", "DoS"): 3, ("Monday-12-10-2026", "Benign"): 2, ("Tuesday-13-10-2026", "DoS"): 4}
    assert got.select("object_key", "line_no").distinct().count() == 9
    # Nothing but results and progress remains.
    assert set(os.listdir(shared_dir(spark).removeprefix("file:"))) <= left


def test_bursts_count_late_files_and_leave_out_repeated_ones(spark, scratch):
    landing, counts, checkpoint = (f"{scratch}/{name}" for name in ("landing", "counts", "checkpoint"))
    run = lambda: burst_stream(spark, landing, counts, checkpoint, min_rows=2).awaitTermination()
    land(landing, "Monday-12-10-2026_a.csv", flows("DoS", 9, 3), 5)
    land(landing, "Monday-12-10-2026_a - Copy.csv", flows("DoS", 9, 3), 6)
    run()
    forget_last_batch(checkpoint)
    land(landing, "Monday-12-10-2026_again.csv", flows("DoS", 9, 3), 7)
    land(landing, "Monday-12-10-2026_b.csv", flows("DoS", 0, 2) + flows("DoS", 10, 4)[1:], 1)
    land(landing, "Monday-12-10-2026_c.csv", flows("Benign", 5, 6), 1)
    land(landing, "Monday-12-10-2026_d.csv", [HEADER] + [flow_line("DoS", ts="")] * 9, 8)
    run()
    got = {(r["window_start"].minute, r["Label"]): (r["flows"], r["all_flows"]) for r in read_bursts(spark, counts, 4).collect()}
    assert got == {(0, "DoS"): (5, 11), (10, "DoS"): (4, 4)}
    assert read_bursts(spark, counts, 6).count() == 0


def test_lines_of_few_files_meet_their_header_without_a_shuffle(spark):
    lines = spark.createDataFrame([(f"{CAPTURE_FOLDER}a_1.csv", i, text) for i, text in enumerate(["Label", "Benign"], 1)],
                                  "object_key string, line_no long, line string")
    captures = landed_captures(lines, ["Label"], min_rows=1, files_bound=1)
    assert "strategy=broadcast" in captures._jdf.queryExecution().optimizedPlan().toString()
    assert [tuple(r) for r in captures.collect()] == [(f"{CAPTURE_FOLDER}a_1.csv", 2, "a", "Benign")]
