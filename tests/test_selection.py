"""Features chosen by mutual information, against a plain version row by row."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from flowtide.operators.selection import choose_features, group_starts


def plain_information(x, y, given):
    """I(X; Y | Z) in bits from shares of rows."""
    n = len(x)
    xyz, xz, yz, z = (Counter(zip(*c)) for c in ((x, y, given), (x, given), (y, given), (given,)))
    return sum(c / n * math.log2(c * z[(g,)] / (xz[a, g] * yz[b, g])) for (a, b, g), c in xyz.items())


def plain_choice(rows, names, k, groups):
    y = [r[-1] for r in rows]
    grouped = {}
    for i, name in enumerate(names):
        values = [r[i] for r in rows]
        grouped[name] = [groups * sum(v < value for v in values) // len(values) for value in values]
    none, chosen = [0] * len(rows), []
    relevance = {c: plain_information(g, y, none) for c, g in grouped.items()}
    gain = dict(relevance)
    while len(chosen) < min(k, len(names)):
        best = min((c for c in names if c not in {x[1] for x in chosen}), key=lambda c: (-round(gain[c], 9), c))
        chosen.append((len(chosen) + 1, best, relevance[best], gain[best]))
        gain = {c: min(g, plain_information(grouped[c], y, grouped[best])) for c, g in gain.items()}
    return chosen


def test_chosen_columns_equal_a_plain_version(spark):
    rng = random.Random(6)
    rows = []
    for _ in range(300):
        c = rng.randrange(3)
        a, b = c + rng.random(), rng.choice([0, 0, 0, c])
        rows.append((a, b, 2 * a + 1, rng.randint(0, 50), 7.0, a + rng.random(), float(2 * c)))
    names = ["a", "b/s", "copy", "noise", "Constant", "near"]
    df = spark.createDataFrame(rows, ", ".join(f"`{n}` {t}" for n, t in zip([*names, "Ataque"], [
        "double", "int", "double", "int", "double", "double", "double"]))).repartition(4)
    for k, groups in ((4, 10), (9, 3)):
        got = [tuple(r) for r in choose_features(df, names, k, groups).orderBy("rank").collect()]
        expected = plain_choice(rows, names, k, groups)
        assert [g[:2] for g in got] == [e[:2] for e in expected]
        assert [x for g in got for x in g[2:]] == pytest.approx([x for e in expected for x in e[2:]], abs=1e-9)
    assert [g[1] for g in got].index("copy") > 2
    assert choose_features(df.limit(0), names).count() == 0


def test_groups_of_many_values_are_exact_in_any_order_of_rows(spark):
    def in_another_order_each_time(batches):
        for batch in batches:
            yield batch.sample(frac=1)

    df = spark.range(0, 400_000, 1, 12).selectExpr(
        "CAST(pmod(xxhash64(id), 1000000007) AS DOUBLE) AS a", "IF(id % 3 = 0, 0, pmod(hash(id), 300001)) AS b",
        "CAST(id % 7 AS DOUBLE) AS c", "IF(id % 2 = 0, -0.0D, 0.0D) AS d")
    values, starts = df.toPandas(), group_starts(df.mapInPandas(in_another_order_each_time, df.schema), df.columns, 10)
    for c in df.columns:
        own = np.sort(values[c].to_numpy(float) + 0.0)
        least = np.unique(own)
        groups, first = np.unique(10 * np.searchsorted(own, least) // len(own), return_index=True)
        assert starts[c].tolist() == least[first].tolist()
        assert groups.max() < 10
