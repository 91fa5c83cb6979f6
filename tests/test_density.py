"""Unusual rows and flows unlike benign traffic, on small made-up tables."""

import math

from bucket_fixture import made_up_gold

from flowtide.operators.density import fit_density, shares_at_least, unusual_rows
from flowtide.operators.features import split_dataset
from flowtide.plans.detection import detect_unknown_attacks
from flowtide.schema import DAY


def test_scores_are_the_information_of_dependent_bins(spark):
    # b follows a; c is constant, so it costs nothing where it is as known
    rows = [(0.0, 0, 5.0)] * 6 + [(100.0, 50, 5.0)] * 2
    known = spark.createDataFrame(rows, "a double, `b/s` int, c double")
    density = fit_density(known, ["a", "b/s", "c"])
    new = spark.createDataFrame([(1, 0.0, 0, 5.0), (2, 100.0, 50, 5.0), (3, 0.0, 50, 5.0), (4, -1e300, 0, 5.0)],
                                "id int, a double, `b/s` int, c double")
    got = dict(density.scores(new.repartition(3), ["id"]).collect())
    unseen = round(8 * math.log2(9))
    assert got == {1: round(8 * math.log2(8 / 6)), 2: 8 * 2, 3: round(8 * math.log2(8 / 6)) + unseen, 4: 3 * unseen - unseen * (
        density.parents[2] == 1)}
    assert fit_density(known.limit(0), ["a", "c"]) is None


def test_shares_count_ties_and_higher_scores(spark):
    scores = spark.createDataFrame([(s,) for s in (0, 2, 2, 5)], "score int")
    shares = shares_at_least(scores)
    assert [r["share"] for r in shares.orderBy("score").collect()] == [1.0, 0.75, 0.75, 0.25, 0.25, 0.25]
    new = spark.createDataFrame([(s,) for s in (1, 3, 5, 6)], "score int")
    assert sorted((r["score"], r["share"]) for r in unusual_rows(new, shares, 0.25).collect()) == [(3, 0.25), (5, 0.25), (6, 0.0)]


def test_attacks_that_nobody_taught_are_flagged(spark, scratch):
    gold = made_up_gold(spark, rows=900, classes=3)
    labels = spark.createDataFrame([("Benign", 0.0), ("Slow", 1.0), ("Flood", 2.0)], "Label string, Ataque double")
    new = gold.withColumn(DAY, gold["object_key"])
    flagged = detect_unknown_attacks(split_dataset(gold), new, labels, f"{scratch}/a", max_share=0.05)
    again = detect_unknown_attacks(split_dataset(gold.repartition(7)), new.where("Ataque = 2"), labels, f"{scratch}/b", max_share=0.05)
    attacks = gold.where("Ataque = 2").select("line_no")
    assert flagged.join(attacks, "line_no").count() == attacks.count() == again.count()
    assert again.exceptAll(flagged).isEmpty() and flagged.where("benign_share > 0.05").isEmpty()
    share = {r["Label"]: r["flagged_share"] for r in spark.read.parquet(f"{scratch}/a/labels").collect()}
    assert share["Benign"] < 0.15 and share["Flood"] == 1.0
    nothing = detect_unknown_attacks(split_dataset(gold.where("Ataque > 0")), new, labels, f"{scratch}/c")
    assert nothing.isEmpty() and nothing.columns == flagged.columns
