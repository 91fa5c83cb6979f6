"""Daily profiles that are stored once and merged into weeks."""

import datetime as dt
import random

from flowtide.operators.profiling import daily_profiles, weekly_profiles
from flowtide.plans.refresh import refresh_daily_profiles
from flowtide.schema import SILVER_NUMERIC
from flowtide.sources.lake import Lake

NAN, INF = float("nan"), float("inf")


def test_weeks_equal_a_plain_version(spark):
    rng = random.Random(4)
    days = {"Sunday-11-10-2026": dt.date(2026, 10, 5), "Monday-12-10-2026": dt.date(2026, 10, 12),
            "Friday-16-10-2026": dt.date(2026, 10, 12), "Monday-99-10-2026": None}
    rows = [(rng.choice(list(days)), rng.choice([None, NAN, INF, -INF, *range(-300, 300)]), None) for _ in range(9000)]
    rows = [(day, None if x is None else float(x), y) for day, x, y in rows]
    flows = spark.createDataFrame(rows, "date string, `x/s` double, y int").repartition(5)
    got = {(r["week_start"], r["column_name"]): r for r in weekly_profiles(daily_profiles(flows, ["x/s", "y"])).collect()}
    assert set(got) == {(week, c) for week in days.values() if week for c in ("x/s", "y")}
    for week in set(days.values()) - {None}:
        values = [x for day, x, _ in rows if days[day] == week]
        finite = sorted(x for x in values if x is not None and abs(x) < INF)
        r, empty = got[week, "x/s"], got[week, "y"]
        assert tuple(r)[2:8] == (len(values), values.count(None), len(finite), sum(finite) / len(finite), finite[0], finite[-1])
        for share, q in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            assert finite.index(q) - 1 - 0.01 * len(finite) <= share * len(finite)
            assert share * len(finite) <= finite.index(q) + finite.count(q) + 1 + 0.01 * len(finite)
        assert tuple(empty)[2:] == (len(values), len(values), 0) + (None,) * 6


def test_a_day_is_one_group_whatever_its_columns(spark):
    flows = spark.createDataFrame([("a", 1.0, 2)], "date string, `x/s` double, y int")
    plan = daily_profiles(flows, ["x/s", "y"])._jdf.queryExecution().optimizedPlan().toString()
    # Plans are printed from the last step to the first: columns become rows after the grouping.
    assert -1 < plan.find("Generate stack") < plan.find("Aggregate [date")


def test_only_days_with_changed_files_are_profiled_again(spark, scratch):
    def flows(**days):
        rows = [(day, float(value)) for day, values in days.items() for value in values]
        return spark.createDataFrame(rows, "date string, first double").selectExpr(
            "date", *(f"first AS `{c}`" for c in SILVER_NUMERIC))

    def files(**marks):
        return spark.createDataFrame([(day, day, 1, mark, None) for day, mark in marks.items()],
                                     "object_key string, day_key string, size_bytes long, etag string, last_modified timestamp")

    def profile(flows, files):
        rows = refresh_daily_profiles(flows, files, Lake(scratch)).where(f"column_name = '{SILVER_NUMERIC[3]}'").collect()
        return {r["date"]: (r["flows"], r["total"]) for r in rows}

    assert profile(flows(a=[1, 2], b=[3]), files(a="1", b="1", short="1")) == {"a": (2, 3.0), "b": (1, 3.0)}
    # Day b holds other flows now, but its file is said to be the same: it is not read.
    assert profile(flows(a=[5], b=[9], c=[7]), files(a="2", b="1", c="1", short="1")) == {"a": (1, 5.0), "b": (1, 3.0), "c": (1, 7.0)}
    assert profile(flows(c=[7]), files(b="1", c="1")) == {"b": (1, 3.0), "c": (1, 7.0)}
