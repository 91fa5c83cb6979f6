import math

import numpy as np
import pytest

from flowtide.operators import profiling


def test_box_summary_interpolates_quartiles(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5, 100]], "Flow_Duration double")
    r = profiling.box_summary(df).first()
    assert (r.q1, r.median, r.q3) == (2.25, 3.5, 4.75)
    assert (r.lower_fence, r.upper_fence) == (-1.5, 8.5)
    assert (r.lower_whisker, r.upper_whisker, r.outliers, r.n) == (1.0, 5.0, 1, 6)
    out = profiling.outlier_rows(df).collect()
    assert [x.value for x in out] == [100.0]


def test_exact_quantiles_by_band_narrowing_match_numpy(spark, monkeypatch):
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.integers(0, 5000, 20000), np.full(3000, 77)]).astype(float)
    df = spark.createDataFrame([(float(v),) for v in vals], "x double").repartition(7)
    monkeypatch.setattr(profiling, "MAX_BAND_ROWS", 500)
    n, qs = profiling.exact_quantiles(df, "x", [0.25, 0.5, 0.75, 0.999])
    assert n == len(vals)
    assert qs == pytest.approx(list(np.quantile(vals, [0.25, 0.5, 0.75, 0.999])))


def test_approx_box_is_consistent_with_its_quartiles(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1000)], "Flow_Duration double")
    r = profiling.approx_box_summary(df).first()
    assert r.iqr == r.q3 - r.q1
    assert abs(r.q1 - 250) <= 2 and abs(r.q3 - 750) <= 2


def test_correlation_handles_constant_columns(spark):
    df = spark.createDataFrame([(float(a), float(a * a), 0.0) for a in range(5)], "a double, b double, z double")
    m = {(r.col_a, r.col_b): r.r for r in profiling.correlation_matrix(df, ["a", "b", "z"]).collect()}
    assert m[("a", "b")] == pytest.approx(0.958927, abs=1e-6)
    assert m[("b", "a")] == m[("a", "b")]
    assert m[("a", "z")] is None and m[("z", "z")] == 1.0
    t = profiling.target_correlation(df, ["b", "z"], "a").collect()
    assert [(x.column_name, x["rank"]) for x in t] == [("b", 1), ("z", 2)]
    assert t[1].r is None


def test_describe_ignores_non_finite_values(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (float("nan"),), (float("inf"),), (None,)], "v double")
    r = profiling.describe_columns(df, ["v"]).first()
    assert (r.n, r.mean, r.min_value, r.max_value) == (2, 2.0, 1.0, 3.0)
    assert math.isclose(r.stddev, math.sqrt(2))


def test_null_and_nonfinite_counts(spark):
    df = spark.createDataFrame([(1.0, None), (float("nan"), 2.0), (float("-inf"), 3.0)], "a double, b double")
    assert {(r.column_name, r.nulls) for r in profiling.null_counts(df, skip=()).collect()} == {("b", 1)}
    nf = profiling.nonfinite_counts(df, ["a", "b"]).collect()
    assert [(r.column_name, r.nan_count, r.pos_inf_count, r.neg_inf_count) for r in nf] == [("a", 1, 0, 1)]


def test_exact_quantiles_with_one_value_holding_most_rows(spark, monkeypatch):
    vals = [5.0] * 20000 + [float(v) for v in range(100)]
    df = spark.createDataFrame([(v,) for v in vals], "x double").repartition(5)
    monkeypatch.setattr(profiling, "MAX_BAND_ROWS", 300)
    n, qs = profiling.exact_quantiles(df, "x", [0.001, 0.5, 0.9999])
    assert n == len(vals)
    assert qs == pytest.approx(list(np.quantile(np.array(vals), [0.001, 0.5, 0.9999])))
