import datetime as dt

from pyspark.sql import functions as F

from flowtide.functions.columns import capture_key, lenient_cast, parse_flow_timestamp, weekday_token
from flowtide.sources.bucket import CAPTURE_FOLDER


def test_integer_cast_goes_through_double(spark):
    vals = ["12", "12.0", "1.5", "3000000000", "Infinity", "inf", "NaN", "x", None]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(lenient_cast("s", "int")).collect()]
    assert got == [12, 12, 1, None, None, None, None, None, None]


def test_double_cast_keeps_non_finite(spark):
    df = spark.createDataFrame([(v,) for v in ["Infinity", "inf", "NaN", "x", None]], "s string")
    got = [r[0] for r in df.select(lenient_cast("s", "double")).collect()]
    assert got[0] == float("inf") and got[1] == float("inf")
    assert got[2] != got[2]
    assert got[3:] == [None, None]


def test_timestamp_is_strict_day_first(spark):
    vals = ["02/03/2018 08:47:38", "Timestamp", "2/3/2018 8:47:38", "31/02/2018 08:47:38",
            "02/03/2018 08:47", "2018-03-02 08:47:38"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(parse_flow_timestamp("s")).collect()]
    assert got[0] == dt.datetime(2018, 3, 2, 8, 47, 38)
    assert got[1:] == [None] * 5


def test_capture_key_and_weekday(spark):
    keys = [CAPTURE_FOLDER + "Friday-23-02-2018_flows.csv", CAPTURE_FOLDER + "Monday-01-01-2018"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    rows = df.select(capture_key(F.col("k"), CAPTURE_FOLDER).alias("key")).select(
        "key", weekday_token("key").alias("day")).collect()
    assert [(r.key, r.day) for r in rows] == [("Friday-23-02-2018", "Friday"),
                                               ("Monday-01-01-2018", "Monday")]
