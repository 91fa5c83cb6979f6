"""One literal case for each small operator."""

import datetime as dt
import os

import pytest
from bucket_fixture import HEADER, flow_line, made_up_gold, make_bucket

from flowtide.catalog import learning as catalog
from flowtide.operators import cleaning, features, profiling, traffic
from flowtide.plans.layers import build_bronze, build_silver, ingest_raw_captures
from flowtide.schema import GOLD_FEATURES, SILVER_NUMERIC


@pytest.fixture(scope="module")
def flows(spark):
    objects, lines = make_bucket(spark, {
        "Monday-12-10-2026_b.csv": [HEADER, flow_line("Benign"), flow_line("DoS", 17)],
        "Monday-12-10-2026_a.csv": [HEADER, flow_line("Benign", 0)],
        "Wendesday-21-10-2026_a.csv": [HEADER, flow_line("Benign"), flow_line("Benign")]})
    return build_bronze(ingest_raw_captures(objects, lines, min_rows=1))


def test_columns_are_cast_without_failing(spark):
    text = spark.createDataFrame([("12.0", "Infinity", "x"), ("1.5", "", "y"), ("3000000000", "abc", "z")], "`a b` string, d string, s string")
    assert [tuple(r) for r in cleaning.cast_columns(text, {"a b": "int", "d": "double"}).orderBy("s").collect()] == [
        (12, float("inf"), "x"), (1, None, "y"), (None, None, "z")]


def test_one_day_is_filtered_by_its_exact_key(flows):
    assert cleaning.filter_day(flows, "Wendesday-21-10-2026").count() == 2
    assert cleaning.filter_day(flows, "Wednesday-21-10-2026").count() == 0


def test_numeric_columns_keep_their_order_and_the_class(flows):
    indexed = features.attach_classes(build_silver(flows))
    chosen = cleaning.select_numeric(indexed)
    assert chosen.columns == ["object_key", "line_no", *SILVER_NUMERIC, "Ataque"] and len(SILVER_NUMERIC) == 78
    assert {t for c, t in chosen.dtypes if c in SILVER_NUMERIC} == {"int", "double"}


def test_schema_and_first_rows(flows):
    silver = build_silver(flows).drop("object_key", "line_no")
    report = profiling.schema_report(silver).collect()
    assert [tuple(r)[1] for r in report][:4] == ["Dst_Port", "Protocol", "Timestamp", "Flow_Duration"]
    assert [tuple(r)[0] for r in report] == list(range(report[0][0], report[0][0] + 81)) and tuple(report[2])[2] == "timestamp"
    first = profiling.preview(build_silver(flows), 2, ["object_key", "line_no"]).collect()
    assert [(r["object_key"][-5], r["line_no"]) for r in first] == [("a", 2), ("b", 2)]


def test_classes_and_labels_that_occur(flows):
    silver = build_silver(flows)
    assert sorted(r[0] for r in features.distinct_classes(features.attach_classes(silver)).collect()) == [0.0, 1.0]
    assert sorted(map(tuple, traffic.weekday_label_pairs(silver).collect())) == [
        ("Monday", "Benign"), ("Monday", "DoS"), ("Wendesday", "Benign")]


def test_feature_stages_index_classes_by_frequency(spark):
    gold = made_up_gold(spark, 60)
    train = gold.where("Ataque = 2 OR Ataque = 1 AND line_no < 20")
    out = features.fit_feature_stages(train).transform(gold)
    assert {(r[0], r[1]) for r in out.select("Ataque", features.CLASS_INDEX).distinct().collect()} == {(2.0, 0.0), (1.0, 1.0), (0.0, 2.0)}
    row = out.first()
    assert row["features"].toArray().tolist() == [float(row[c]) for c in GOLD_FEATURES]


def test_features_are_scaled_by_the_training_rows(spark):
    train = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0), (5.0, 5.0)], "a double, b double")
    rows = spark.createDataFrame([(3.0, 5.0), (7.0, 9.0)], "a double, b double")
    got = features.standardize_features(train, rows, ["a", "b"]).orderBy("a").collect()
    assert [r["scaled"] for r in got] == [pytest.approx([0.0, 0.0]), pytest.approx([2.0, 0.0])]


def test_all_models_are_measured_on_both_held_out_splits(spark, data_dir):
    report = catalog.train_and_evaluate(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert {(r["model"], r["split"]) for r in report} == {
        (m, s) for m in ("random_forest", "perceptron", "decision_tree") for s in ("validation", "test")}
    assert all(0 <= x <= 1 for r in report for x in tuple(r)[2:]) and all(r["accuracy"] > 0.7 for r in report)
