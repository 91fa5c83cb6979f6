"""Forests compared on held-out rows, alert thresholds and leaked rows, on made-up flows."""

import random

import pytest
from bucket_fixture import made_up_gold
from flowtide.plans import learning



def test_the_best_forest_is_chosen_without_the_test_rows(spark):
    gold = made_up_gold(spark)
    split = gold.selectExpr("*", "CASE line_no % 5 WHEN 3 THEN 'validation' WHEN 4 THEN 'test' ELSE 'train' END AS split")
    _, report = learning.tune_forest(split, (3, 1, 3), (1, 4), seed=5)
    rows = {(r.trees, r.depth): r for r in report.collect()}
    assert set(rows) == {(1, 1), (1, 4), (3, 1), (3, 4)}
    best = min(rows, key=lambda pair: (-rows[pair].validation_f1, pair))
    assert [pair for pair, r in rows.items() if r.chosen] == [best]
    assert [pair for pair, r in rows.items() if r.test_f1 is not None] == [best]
    # Test rows with wrong classes change the reported figure, not the choice.
    spoilt = split.selectExpr(*[c for c in split.columns if c not in ("Ataque", "split")],
                              "CASE WHEN split = 'test' THEN 2 - Ataque ELSE Ataque END AS Ataque", "split")
    again = {(r.trees, r.depth): r for r in learning.tune_forest(spoilt.repartition(7), (1, 3), (1, 4), seed=5)[1].collect()}
    assert {p: (r.validation_f1, r.chosen) for p, r in again.items()} == {p: (r.validation_f1, r.chosen) for p, r in rows.items()}
    assert again[best].test_f1 < rows[best].test_f1


def test_later_days_are_predicted_from_earlier_ones(spark):
    gold = made_up_gold(spark, 400, ("12-10-2026", "13-10-2026", "none"))
    late = gold.where("object_key LIKE '%13-10%' AND Ataque = 0").limit(5).selectExpr(*gold.columns[:-1], "9.0D AS Ataque")
    names = spark.createDataFrame([(f"L{c}", float(c), 1) for c in (0, 1, 2, 9)], "Label string, Ataque double, flows bigint")
    rows = gold.unionByName(late)
    report = lambda df, cutoff: sorted(map(tuple, learning.evaluate_later_days(df, names, cutoff).collect()))
    got = report(rows, "2026-10-13")
    assert got == report(rows.repartition(9, "line_no"), "2026-10-13")
    assert {(str(r[0]), r[1], r[2], r[4]) for r in got} == {
        *(("2026-10-13", float(c), f"L{c}", True) for c in range(3)), ("2026-10-13", 9.0, "L9", False)}
    assert sum(r[3] for r in got) == rows.where("object_key LIKE '%13-10%'").count()
    assert all(r[6] == r[5] / r[3] and (r[4] or r[5] == 0) for r in got) and min(r[6] for r in got if r[4]) > 0.6
    # Without earlier days nothing is recognised.
    assert all(r[5] == 0 and not r[4] for r in report(rows, "2026-10-12"))


def test_a_new_forest_is_used_only_if_it_is_better(spark):
    split = made_up_gold(spark, 300).selectExpr("*", "IF(line_no % 3 = 0, 'test', 'train') AS split")
    good = learning.train_random_forest(split.where("split = 'train'"))
    poor = learning.train_random_forest(split.where("split = 'train' AND Ataque = 1"))
    used = lambda **forests: {r.forest: (r.test_rows, r.test_f1, r.in_use) for r in learning.compare_forests(forests, split).collect()}
    better = used(current=(poor, 9), new=(good, 200))
    assert better["new"][2] and not better["current"][2] and better["new"][1] > better["current"][1]
    assert [name for name, r in used(current=(good, 1), new=(good, 1)).items() if r[2]] == ["current"]
    assert used(current=(None, 0), new=(poor, 1))["new"][2] and used(current=(None, 0), new=(poor, 1))["current"] == (100, None, False)
    untested = learning.compare_forests({"current": (None, 0), "new": (None, 0)}, split.where("split = 'train'")).collect()
    assert [tuple(r)[1:] for r in untested] == [(0, 0, None, False)] * 2


def plain_threshold(rows, c, max_rate):
    own, others = [p[int(c)] for t, p in rows if t == c], [p[int(c)] for t, p in rows if t != c]
    best = None
    for t in sorted({*own, *others}):
        if sum(p >= t for p in others) <= max_rate * len(others):
            best = t
            break
    hits, alarms = (0, 0) if best is None else (sum(p >= best for p in own), sum(p >= best for p in others))
    return (best, len(own), hits + alarms, hits / (hits + alarms) if hits + alarms else None,
            hits / len(own) if own else None, alarms / len(others) if others else 0.0)
