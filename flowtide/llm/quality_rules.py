"""Learned decision lists that keep or reject documents.

Sequential covering grows one rule at a time: a conjunction of thresholds on text
statistics that picks out rejected documents, pruned on rows it has not seen, and
kept only while it is precise there. The rows it covers are set aside and the next
rule is grown on the rest. The list becomes one Spark conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtide.llm.text_statistics import RATIOS, ratios, with_statistics

#: Rules are learned from at most about this many labelled documents.
MAX_LABELLED = 20_000


@dataclass(frozen=True)
class Test:
    """``name`` is at least (or, if not ``above``, at most) ``bound``."""

    name: str
    above: bool
    bound: float

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        return rows[self.name] >= self.bound if self.above else rows[self.name] <= self.bound

    def column(self) -> Column:
        value = ratios()[self.name]
        return value >= self.bound if self.above else value <= self.bound


@dataclass(frozen=True)
class RejectRule:
    """Rejects documents for which all tests hold; ``precision`` was measured on
    rows that did not grow the rule."""

    tests: tuple[Test, ...]
    precision: float

    def __str__(self) -> str:
        return " and ".join(f"{t.name} {'>=' if t.above else '<='} {t.bound:.6g}" for t in self.tests)


def _covered(tests: tuple[Test, ...], rows: dict[str, np.ndarray], count: int) -> np.ndarray:
    out = np.ones(count, bool)
    for t in tests:
        out &= t.holds(rows)
    return out


def _grow(rows: dict[str, np.ndarray], bad: np.ndarray, most_tests: int) -> tuple[Test, ...]:
    """Adds the threshold with the best information gain until only bad rows are covered."""
    tests: tuple[Test, ...] = ()
    inside = np.ones(len(bad), bool)
    while len(tests) < most_tests and not bad[inside].all():
        p, n = bad[inside].sum(), inside.sum()
        best = (0.0, None)
        for name, values in rows.items():
            order = np.argsort(values[inside], kind="stable")
            v, b = values[inside][order], bad[inside][order]
            cut = np.flatnonzero(v[1:] > v[:-1]) + 1
            if not len(cut):
                continue
            below = np.cumsum(b)[cut - 1]
            for above, good, size in ((False, below, cut), (True, p - below, n - cut)):
                gain = good * (np.log2(np.maximum(good, 1e-9) / size) - np.log2(p / n))
                k = int(np.argmax(gain))
                if gain[k] > best[0] + 1e-9:
                    best = float(gain[k]), Test(name, above, float((v[cut[k]] + v[cut[k] - 1]) / 2))
        if best[1] is None:
            break
        tests += (best[1],)
        inside &= best[1].holds(rows)
    return tests


def learn_rules(rows: dict[str, np.ndarray], bad: np.ndarray, fold: np.ndarray,
                least_precision: float = 0.95, least_rows: int = 3, most_tests: int = 3,
                most_rules: int = 16) -> list[RejectRule]:
    """Learns an ordered list of rules that reject the ``bad`` rows.

    ``fold`` marks the rows that only prune and judge rules: one that isn't precise on
    them ends the list. Without bad rows the list is empty and rejects nothing.
    """
    rules: list[RejectRule] = []
    left = np.ones(len(bad), bool)
    while len(rules) < most_rules:
        grow, judge = left & ~fold, left & fold
        if bad[grow].sum() < least_rows:
            break
        tests = _grow({k: v[grow] for k, v in rows.items()}, bad[grow], most_tests)
        best: tuple[float, tuple[Test, ...]] = (0.0, ())
        for k in range(len(tests), 0, -1):  # drop last tests as long as that doesn't hurt
            hit = _covered(tests[:k], rows, len(bad)) & judge
            precision = (bad[hit].sum() + 1) / (hit.sum() + 2) if hit.any() else 0.0
            if precision >= best[0]:
                best = precision, tests[:k]
        if not best[1]:
            break
        everywhere = _covered(best[1], rows, len(bad)) & left
        judged = everywhere & fold
        precision = float(bad[judged].mean()) if judged.any() else 0.0
        if precision < least_precision or everywhere.sum() < least_rows:
            break
        rules.append(RejectRule(best[1], precision))
        left &= ~everywhere
    return rules


def rules_column(rules: list[RejectRule]) -> Column:
    """The rules as one ordered conditional: false where a rule rejects, else true."""
    if not rules:
        return F.lit(True)
    conditions = [reduce(Column.__and__, (t.column() for t in rule.tests)) for rule in rules]
    out = F.when(conditions[0], False)
    for condition in conditions[1:]:
        out = out.when(condition, False)
    return out.otherwise(True)


def labelled_sample(labels: DataFrame, key: str, label: str, most: int = MAX_LABELLED) -> DataFrame:
    """Labelled keys, at most about ``most`` of them, chosen by a hash of the key."""
    labels = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
              .groupBy(key).agg(F.min(label).alias(label)))
    share = min(1.0, most / max(1, labels.count()))
    return labels.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))


def fit_rules(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality",
              text: str = "text", most_labelled: int = MAX_LABELLED, **options) -> list[RejectRule]:
    """Learns rules from labelled documents (label 0: reject).

    At most about ``most_labelled`` of them are used, a sample chosen by a hash of the key.
    ``options`` are those of :func:`learn_rules`.
    """
    sample = F.broadcast(labelled_sample(labels, key, label, most_labelled).select(
        F.col(key).alias("sample_key"), F.col(label).alias("sample_label")))
    chosen = docs.select(F.col(key).alias("sample_key"), F.col(text).alias("text")).join(sample, "sample_key")
    rows = (with_statistics(chosen, drop_text=True)
            .select("sample_key", "sample_label",
                    (F.pmod(F.xxhash64("sample_key", F.lit("fold")), F.lit(3)) == 0).alias("fold"),
                    *(c.alias(n) for n, c in ratios().items()))
            .toPandas().sort_values("sample_key"))
    return learn_rules({n: rows[n].to_numpy(float) for n in RATIOS},
                       rows["sample_label"].to_numpy() == 0, rows["fold"].to_numpy(bool), **options)


def judge_documents(docs: DataFrame, rules: list[RejectRule], text: str = "text",
                    drop_text: bool = False) -> DataFrame:
    """``docs`` with the text statistics, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than ten words, or in which more than a
    fifth of the words lie in repeated five-word runs; null and empty texts fail.
    ``kept`` is true where neither that nor a learned rule rejects the document.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (with_statistics(docs, text, drop_text).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & rules_column(rules)))
