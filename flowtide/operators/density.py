"""How unusual a row is, judged by a density model of known rows.

Values are put into bins that grow with them, and the joint distribution of all
columns is approximated by a tree: every column depends on the one column that tells
most about it. A row's score is the information, in parts of a bit, that its bins
carry under that tree. Every count is exact and every cost a whole number, so scores
don't depend on the order or partitioning of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from flowtide.functions.columns import quoted

#: A value's bin is its magnitude in half octaves, up to this many, with its sign.
MOST_HALF_OCTAVES = 128
BINS = 2 * MOST_HALF_OCTAVES + 1
#: Costs are counted in this part of a bit.
PARTS_OF_A_BIT = 8


def _bins(columns: Sequence[str]) -> F.Column:
    def place(name: str) -> str:
        v = f"CAST({quoted(name)} AS DOUBLE)"
        size = f"least(floor(2 * log2(1 + abs({v}))), {MOST_HALF_OCTAVES})"
        return f"CAST(if({v} < 0, -{size}, {size}) + {MOST_HALF_OCTAVES} AS INT)"
    return F.expr(f"array({', '.join(map(place, columns))})")


def _dependency_tree(cells: DataFrame, columns: int, rows: int) -> list[int]:
    """The column that each column depends on; the first depends on itself. The tree
    has the most mutual information in total, ties go to the columns that come first."""
    own = cells.where("a = b")
    of_a = own.select("a", "bin_a", F.col("rows").alias("rows_a"))
    of_b = own.select("b", "bin_b", F.col("rows").alias("rows_b"))
    bits = F.col("rows") / rows * F.log2(F.col("rows") * rows / F.col("rows_a") / F.col("rows_b"))
    shared = {(r["a"], r["b"]): round(r["bits"], 9) for r in
              cells.where("a < b").join(F.broadcast(of_a), ["a", "bin_a"]).join(F.broadcast(of_b), ["b", "bin_b"])
              .groupBy("a", "b").agg(F.sum(bits).alias("bits")).collect()}
    parents, reached = [0] * columns, {0}
    while len(reached) < columns:
        parent, child = min(((p, c) for p in reached for c in range(columns) if c not in reached),
                            key=lambda edge: (-shared[min(edge), max(edge)], edge))
        parents[child] = parent
        reached.add(child)
    return parents


@dataclass(frozen=True)
class Density:
    """The density of known rows over ``columns``. ``costs`` gives, per column, what each
    bin costs given the bin of the column in ``parents``."""

    columns: list[str]
    parents: list[int]
    costs: np.ndarray

    def scores(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """``keep`` and each row's ``score``. Values must be finite."""
        kept = df.select(*keep, _bins(self.columns).alias("score"))
        schema = kept.schema[:-1].add("score", IntegerType())
        parents, costs, n = self.parents, self.costs, len(self.columns)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bins = np.asarray(batch["score"].flatten()).reshape(-1, n)
                found = costs[np.arange(n), bins[:, parents], bins].sum(axis=1, dtype=np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found)], names=batch.schema.names)

        return kept.mapInArrow(run, schema)


def fit_density(df: DataFrame, columns: Sequence[str]) -> Density | None:
    """The density of the rows of ``df``, or None if there are none. Values must be finite.

    Pairs of bins are counted for all pairs of columns; the counts are bounded by the number
    of bins. A pair of bins that no known row has costs as much as one row among all.
    """
    columns = list(columns)
    pairs = ", ".join(f"struct({a} AS a, {b} AS b)" for a in range(len(columns)) for b in range(a, len(columns)))
    cells = (df.select(_bins(columns).alias("bins")).selectExpr("bins", f"inline(array({pairs}))")
             .selectExpr("a", "b", "bins[a] AS bin_a", "bins[b] AS bin_b")
             .groupBy("a", "b", "bin_a", "bin_b").agg(F.count("*").alias("rows")).persist())
    try:
        rows = cells.where("a = 0 AND b = 0").agg(F.sum("rows")).first()[0]
        if not rows:
            return None
        parents = _dependency_tree(cells, len(columns), rows)
        edges = {(min(edge), max(edge)) for edge in enumerate(parents)} | {(i, i) for i in range(len(columns))}
        counts = {edge: np.zeros((BINS, BINS)) for edge in edges}
        chosen = F.concat_ws(" ", "a", "b").isin([f"{a} {b}" for a, b in edges])
        for a, b, bin_a, bin_b, n in cells.where(chosen).toLocalIterator():
            counts[a, b][bin_a, bin_b] = n
    finally:
        cells.unpersist()
    costs = np.full((len(columns), BINS, BINS), round(PARTS_OF_A_BIT * math.log2(rows + 1)), np.int16)
    for column, parent in enumerate(parents):
        table = counts[parent, column] if parent <= column else counts[column, parent].T
        given = np.full(BINS, rows) if parent == column else np.diag(counts[parent, parent])
        at = np.nonzero(table)
        costs[column][at] = np.rint(PARTS_OF_A_BIT * np.log2(given[at[0]] / table[at]))
    return Density(columns, parents, costs)


def shares_at_least(scores: DataFrame) -> DataFrame:
    """Per ``score`` from 0 to the highest one, the ``share`` of rows that score at least as high.
    Scores are small whole numbers, so the table is small whatever the number of rows."""
    counts = {r["score"]: r["count"] for r in scores.groupBy("score").count().collect()}
    rows = np.bincount(list(counts), list(counts.values())) if counts else np.zeros(0)
    shares = np.cumsum(rows[::-1])[::-1] / max(rows.sum(), 1)
    return scores.sparkSession.createDataFrame(list(enumerate(shares.tolist())), "score int, share double")


def unusual_rows(scored: DataFrame, shares: DataFrame, max_share: float) -> DataFrame:
    """The scored rows that at most ``max_share`` of the rows behind ``shares`` equal or
    exceed, with that ``share``: 0 for scores above all of theirs."""
    return (scored.join(F.broadcast(shares), "score", "left")
            .withColumn("share", F.coalesce("share", F.lit(0.0))).where(F.col("share") <= max_share))
