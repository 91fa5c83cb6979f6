"""Choosing features by mutual information with the class.

A column's values are cut into groups of about equal size. How much the groups tell
about the class is their mutual information in bits. Columns are chosen one by one, and
a candidate counts only for what it tells beyond each column chosen before, so copies and
near copies of chosen columns are left out.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowtide.functions.columns import quoted
from flowtide.schema import CLASS
from flowtide.sources.lake import working_folder


def group_starts(df: DataFrame, columns: Sequence[str], groups: int, parts: int = 512) -> dict[str, np.ndarray]:
    """The least value of each group of each column, in order.

    A value's group is ``floor(groups * s / n)``, where ``s`` of the ``n`` rows have a
    smaller value, so equal values share a group and groups can be missing. Approximate
    quantiles cut every column into ranges, whose rows are counted exactly. Only ranges
    in which a group begins are looked at value by value, so few values are shuffled.
    """
    spark = df.sparkSession
    values = df.selectExpr(*(f"CAST({quoted(c)} AS DOUBLE) AS c{i}" for i, c in enumerate(columns)))
    # Read once: every later step must cut at the same values. Adding 0.0 makes -0.0 equal to 0.0.
    cuts = [np.unique(np.array(q) + 0.0) for q in values.approxQuantile(values.columns, [i / parts for i in range(parts + 1)], 0.25 / parts)]

    def ranges(batch: pa.RecordBatch, i: int) -> tuple[np.ndarray, np.ndarray]:
        """The values of column ``i`` and their ranges: ``2 * j + 1`` equals cut ``j``, ``2 * j`` lies below it."""
        own = np.asarray(batch[i]) + 0.0
        return own, np.searchsorted(cuts[i], own, "left") + np.searchsorted(cuts[i], own, "right")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(cuts), 2 * parts + 4), np.int64)
        for batch in batches:
            for i in range(len(cuts)):
                total[i] += np.bincount(ranges(batch, i)[1], minlength=total.shape[1])
        i, at = np.nonzero(total)
        yield pa.RecordBatch.from_pydict({"i": pa.array(i, pa.int32()), "range": pa.array(at, pa.int32()), "rows": pa.array(total[i, at], pa.int64())})

    total = np.zeros((len(cuts), 2 * parts + 4), np.int64)
    for i, at, rows in values.mapInArrow(count, "i int, range int, rows long").groupBy("i", "range").agg(F.sum("rows")).collect():
        total[i, at] = rows
    n, found, searched = int(total[0].sum()), [{} for _ in cuts], []
    for i, at in zip(*map(np.ndarray.tolist, np.nonzero(total))):
        before = int(total[i, :at].sum())
        first, last = groups * before // n, groups * (before + int(total[i, at]) - 1) // n
        if at % 2:
            found[i].setdefault(first, float(cuts[i][at // 2]))
        elif first != last or first not in found[i]:
            searched.append((i, at, before))
            found[i].setdefault(first, float("inf"))
    wanted = [np.array([at for j, at, _ in searched if j == i], np.int64) for i in range(len(cuts))]

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(cuts)):
                own, at = ranges(batch, i)
                kept = np.isin(at, wanted[i])
                yield pa.RecordBatch.from_pydict({"i": pa.array(np.full(kept.sum(), i), pa.int32()), "range": pa.array(at[kept], pa.int32()), "value": pa.array(own[kept])})

    if searched:
        counts = values.mapInArrow(pick, "i int, range int, value double").groupBy("i", "range", "value").agg(F.count("*").alias("rows"))
        within = Window.partitionBy("i", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
        smaller = F.col("before") + F.coalesce(F.sum("rows").over(within), F.lit(0))
        starts = spark.createDataFrame(searched, "i int, range int, before long")
        for i, group, least in (counts.join(F.broadcast(starts), ["i", "range"])
                                .select("i", "value", F.floor(groups * smaller / n).alias("group"))
                                .groupBy("i", "group").agg(F.min("value")).collect()):
            found[i][group] = min(least, found[i].get(group, least))
    return {c: np.array(sorted(found[i].values())) for i, c in enumerate(columns)}


def joint_counts(grouped: DataFrame, columns: int, groups: int, classes: int, given: int | None) -> np.ndarray:
    """Rows per column, group, group of the ``given`` column and class.

    ``grouped`` has a list of group numbers, ``groups``, and a class number, ``class``. Every
    task counts its rows in one table of fixed size, and the tables are added up by Spark.
    """
    shape = (columns, groups, groups, classes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.int64)
        for batch in batches:
            own = np.asarray(batch["groups"].flatten()).reshape(-1, columns).astype(np.int64)
            other = own[:, given] if given is not None else np.zeros(len(own), np.int64)
            rest = other * classes + np.asarray(batch["class"])
            for i in range(columns):
                total[i] += np.bincount(own[:, i] * groups * classes + rest, minlength=total[i].size).reshape(shape[1:])
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"cell": pa.array(at, pa.int64()), "rows": pa.array(total.ravel()[at], pa.int64())})

    out = np.zeros(shape, np.int64)
    for cell, rows in grouped.mapInArrow(count, "cell long, rows long").groupBy("cell").agg(F.sum("rows")).collect():
        out.ravel()[cell] = rows
    return out


def information(counts: np.ndarray) -> np.ndarray:
    """Bits that each column's groups tell about the class, given the other column's group.
    ``counts`` is a table of :func:`joint_counts`."""
    n = counts.sum(axis=(1, 2, 3), keepdims=True)
    given = counts.sum(axis=(1, 3), keepdims=True)
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = counts * given / (counts.sum(axis=3, keepdims=True) * counts.sum(axis=1, keepdims=True))
        return np.where(counts > 0, counts / n * np.log2(ratio), 0.0).sum(axis=(1, 2, 3))


def choose_features(df: DataFrame, columns: Sequence[str], k: int = 22, groups: int = 10, target: str = CLASS) -> DataFrame:
    """The ``k`` columns that together tell most about ``target``, in order of choice.

    ``relevance`` is what a column's groups tell about the class on their own, and ``gain``
    the least of that and of what they tell beyond each column chosen before. The highest
    gain is chosen next; gains that agree to nine decimals tie, and the name that sorts first
    wins. Values must be finite. The rows are grouped once and read once per chosen column.
    """
    spark, columns = df.sparkSession, sorted(columns)
    schema = "rank int, column_name string, relevance double, gain double"
    classes = sorted(r[0] for r in df.select(target).distinct().collect())
    if not classes:
        return spark.createDataFrame([], schema)
    starts = group_starts(df, columns, groups)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            placed = [np.searchsorted(starts[c], np.asarray(batch[i]), "right") - 1 for i, c in enumerate(columns)]
            lists = pa.FixedSizeListArray.from_arrays(pa.array(np.stack(placed, axis=1).ravel(), pa.int8()), len(columns))
            yield pa.RecordBatch.from_arrays(
                [lists.cast(pa.list_(pa.int8())), pa.array(np.searchsorted(classes, np.asarray(batch[len(columns)])), pa.int32())],
                names=["groups", "class"])

    values = df.selectExpr(*(f"CAST({quoted(c)} AS DOUBLE) AS {quoted(c)}" for c in [*columns, target]))
    chosen: list[tuple[int, str, float, float]] = []
    with working_folder(spark) as path:
        values.mapInArrow(place, "groups array<tinyint>, class int").write.parquet(path)
        grouped = spark.read.schema("groups array<tinyint>, class int").parquet(path)
        relevance = information(joint_counts(grouped, len(columns), groups, len(classes), None))
        gain, left = relevance.copy(), set(range(len(columns)))
        while left and len(chosen) < k:
            best = min(left, key=lambda i: (-round(gain[i], 9), columns[i]))
            left.remove(best)
            chosen.append((len(chosen) + 1, columns[best], float(relevance[best]), float(gain[best])))
            if left and len(chosen) < k:
                gain = np.minimum(gain, information(joint_counts(grouped, len(columns), groups, len(classes), best)))
    return spark.createDataFrame(chosen, schema)
