from flowtide.operators import traffic


def _rows(spark, data):
    return spark.createDataFrame(data, "Week_Day string, Label string, Protocol int")


def test_top_pair_is_the_largest_group_not_the_largest_protocol(spark):
    data = [("Mon", "A", 17)] * 4 + [("Mon", "B", 6)] * 3 + [("Mon", "C", 6)] * 3
    counts = traffic.count_by(_rows(spark, data), ["Week_Day", "Label", "Protocol"])
    r = traffic.top_protocol_by_weekday(counts).collect()
    assert [(x.Label, x.protocolo_mas_usado, x["count"]) for x in r] == [("A", 17, 4)]


def test_top_pair_ties_go_to_smaller_label_then_null_protocol(spark):
    data = [("Mon", "A", 17)] * 2 + [("Mon", "B", 6)] * 2 + [("Tue", "A", None)] * 2 + [("Tue", "A", 6)] * 2
    counts = traffic.count_by(_rows(spark, data), ["Week_Day", "Label", "Protocol"])
    r = {x.Week_Day: (x.Label, x.protocolo_mas_usado, x["count"])
         for x in traffic.top_protocol_by_weekday(counts).collect()}
    assert r == {"Mon": ("A", 17, 2), "Tue": ("A", None, 2)}


def test_pivot_fills_absent_labels_with_zero(spark):
    data = [("Mon", "A", 6), ("Mon", "B", 6), ("Tue", "A", 6)]
    p = traffic.label_pivot(_rows(spark, data), ["A", "B"]).collect()
    assert sorted((x.Week_Day, x.A, x.B) for x in p) == [("Mon", 1, 1), ("Tue", 1, 0)]


def test_stacked_counts_have_every_label_and_a_base(spark):
    data = [("Mon", "A", 6)] * 3 + [("Mon", "B", 6)] * 2 + [("Tue", "B", 6)] + [("Tue", "C", 6)]
    s = traffic.stacked_label_counts(_rows(spark, data), ["A", "B"]).collect()
    got = sorted((x.Week_Day, x.Label, x["rank"], x["count"], x.base) for x in s)
    assert got == [("Mon", "A", 1, 3, 0), ("Mon", "B", 2, 2, 3),
                   ("Tue", "A", 1, 0, 0), ("Tue", "B", 2, 1, 0)]


def test_top_labels_break_ties_by_text(spark):
    data = [("Mon", "b", 6)] * 2 + [("Mon", "a", 6)] * 2 + [("Mon", "c", 6)]
    r = traffic.top_labels(_rows(spark, data), 2).collect()
    assert [(x["rank"], x.Label, x["count"]) for x in r] == [(1, "a", 2), (2, "b", 2)]


def test_attack_day_puts_missing_times_last(spark):
    df = spark.createDataFrame(
        [("A", "Tue", None), ("A", "Wed", "2026-10-14 00:00:00"), ("A", "Mon", "2026-10-14 00:00:00")],
        "Label string, Week_Day string, Timestamp string").selectExpr(
        "Label", "Week_Day", "CAST(Timestamp AS TIMESTAMP) AS Timestamp")
    assert traffic.attack_day(df).first().dia_del_ataque == "Mon"
