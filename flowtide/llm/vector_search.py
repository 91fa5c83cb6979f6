"""Nearest neighbours of vectors by cosine, with an inverted multi-index.

Each half of the vectors has its own few centroids, and a vector's cell is the pair of
centroids nearest to its halves, so 32 centroids a half make 1,024 cells. A query visits
cells in the order of the summed distance of its halves to the cell's centroids, kept
by a heap, and is compared with the vectors in the cells that it visits.

How far queries go is measured, not guessed: for some vectors the true neighbours are
found among all others, and the traversal goes on for as long as the wanted share of
these needs. Vectors without any structure, such as random ones, need to visit many cells.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowtide.llm.storage import stored

CENTROIDS = 32
#: Vectors from which centroids are learned, and those for which true neighbours are sought.
SAMPLE, PROBES = 16_384, 512
#: Share of the probes' true neighbours that the traversal must reach.
RECALL = 0.98
#: Vectors that a task holds at once; blocks with more are split.
HELD = 262_144
FOUND = "query_id long, vec_id long, score double"


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal length as rows, each scaled by a power of two so that no square
    overflows, which leaves all cosines as they are."""
    rows = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, initial=0))[1][:, None])


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt((rows * rows).sum(axis=1))[:, None]


def _halves(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return rows[:, :rows.shape[1] // 2], rows[:, rows.shape[1] // 2:]


def _distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (rows * rows).sum(axis=1)[:, None] - 2 * rows @ centroids.T + (centroids * centroids).sum(axis=1)


def learn_centroids(rows: np.ndarray, number: int, rounds: int = 10) -> np.ndarray:
    """Centroids of the rows by Lloyd's rounds, starting from the first rows."""
    centroids = rows[:number].copy()
    for _ in range(rounds):
        nearest = _distances(rows, centroids).argmin(axis=1)
        counts = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, rows)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def traverse(first: np.ndarray, second: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """The cells with vectors by rising summed distance, and how many vectors come before.

    ``first`` and ``second`` hold a query's distances to the centroids of both halves,
    ``counts`` the vectors in each cell.
    """
    rows, columns = np.argsort(first, kind="stable").tolist(), np.argsort(second, kind="stable").tolist()
    first, second = np.sort(first).tolist(), np.sort(second).tolist()
    heap, before = [(first[0] + second[0], 0, 0)], 0
    while heap:
        _, i, j = heapq.heappop(heap)
        if j + 1 < len(second):
            heapq.heappush(heap, (first[i] + second[j + 1], i, j + 1))
        if not j and i + 1 < len(first):
            heapq.heappush(heap, (first[i + 1] + second[0], i + 1, 0))
        count = int(counts[rows[i], columns[j]])
        if count:
            yield rows[i], columns[j], before
            before += count


def _best(owner: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The places of each owner's ``k`` highest scores, ties going to smaller ids."""
    order = np.lexsort((ids, -score, owner))
    owner = owner[order]
    return order[np.arange(len(order)) - np.searchsorted(owner, owner) < k]


class _Tile:
    """The vectors of a block by cell, compared with queries."""

    def __init__(self, batches: list[pa.RecordBatch]):
        rows = pa.Table.from_batches(batches).combine_chunks()
        cells = np.asarray(rows["cells"].combine_chunks().flatten())
        order = np.argsort(cells, kind="stable")
        self.rows = _matrix(rows["vector"].combine_chunks().take(order))
        self.unit = _unit(self.rows)
        ids = rows["ids"].combine_chunks().take(order)
        self.ids, self.id_starts = np.asarray(ids.flatten()), np.concatenate(([0], np.cumsum(ids.value_lengths())))
        self.cells, self.starts = np.unique(cells[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(cells))

    def nearest(self, queries: pa.RecordBatch, k: int) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(queries), 512):
            yield self._nearest(queries.slice(start, 512), k)

    def _nearest(self, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
        own, rows = np.asarray(queries["ids"].flatten()), _matrix(queries["vector"])
        unit = _unit(rows)
        visited = np.asarray(queries["cells"].flatten())
        visitor = np.repeat(np.arange(len(queries)), np.asarray(queries["cells"].value_lengths()))
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for cell, start, end in zip(self.cells.tolist(), self.starts.tolist(), self.ends.tolist()):
            who = visitor[visited == cell]
            for at in range(start, end, 8192):
                if not len(who):
                    break
                scores = unit[who] @ self.unit[at:min(end, at + 8192)].T
                # One more than wanted, since the query itself can be among them.
                least = np.partition(scores, max(0, scores.shape[1] - k - 1), axis=1)[:, max(0, scores.shape[1] - k - 1)]
                i, j = np.nonzero(scores >= least[:, None] - 1e-12)
                found.append((who[i], at + j, scores[i, j]))
        who, at, score = map(np.concatenate, zip(*found))
        # Sums of products differ in their last digits with the size of the matrix, so those
        # that can be among the best are computed again, each alone.
        order = np.lexsort((-score, who))
        who, at, score = who[order], at[order], score[order]
        least = score[np.minimum(np.searchsorted(who, who) + k, np.searchsorted(who, who, "right") - 1)]
        who, at = who[score >= least - 1e-12], at[score >= least - 1e-12]
        x, y = rows[who], self.rows[at]
        score = (x * y).sum(axis=1) / (np.sqrt((x * x).sum(axis=1)) * np.sqrt((y * y).sum(axis=1)))
        times = np.diff(self.id_starts)[at]
        ends = np.cumsum(times)
        ids = self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.id_starts[at] - ends + times, times)]
        who, score = np.repeat(who, times), np.repeat(score, times)
        other = ids != own[who]
        who, score, ids = who[other], score[other], ids[other]
        best = _best(who, score, ids, k)
        return pa.RecordBatch.from_pydict({"query_id": pa.array(own[who[best]], pa.int64()),
                                           "vec_id": pa.array(ids[best], pa.int64()), "score": pa.array(score[best])})


def _valid(df: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that can be compared."""
    is_finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    return (df.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{vector}`").alias("vector"))
            .where(F.col("id").isNotNull() & F.forall("vector", is_finite) & F.exists("vector", lambda x: x != 0)))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding",
                    centroids: int = CENTROIDS, recall: float = RECALL, held: int = HELD) -> DataFrame:
    """The ``k`` nearest of ``vectors`` to each of ``queries``: ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the cosine in double precision.

    Both tables have an integer ``key`` and a list of numbers ``vector``. Ties go to the
    smaller key. Rows with a query's own key are not its neighbours; repeated rows count
    once. Vectors that are null, zero or hold null or non-finite numbers take no part, nor
    do those of another length than most. A query has fewer than ``k`` rows only if
    there are no more vectors.

    Centroids are learned from about 16,000 vectors; all vectors are indexed. ``recall`` is
    the share of true neighbours to be found, as measured on 512 vectors; a task holds
    ``held`` vectors at once.
    """
    spark = vectors.sparkSession
    valid, asked = _valid(vectors, key, vector), _valid(queries, key, vector)
    lengths = valid.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    valid, asked = (df.where(F.size("vector") == lengths["length"]) for df in (valid, asked))

    # Of equal vectors only the smallest keys can be among the nearest.
    copies = Window.partitionBy("vector").orderBy("id")
    distinct = stored(valid.withColumn("nth", F.dense_rank().over(copies)).where(F.col("nth") <= k + 1)
                      .groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids")))
    draw, total = F.xxhash64(F.col("ids")[0]), distinct.count()
    sample = (distinct.where(F.pmod(draw, F.lit(max(1, -(-total // SAMPLE)))) == 0).limit(2 * SAMPLE)
              .select("ids", "vector").toArrow().combine_chunks())
    if not len(sample):
        sample = distinct.limit(SAMPLE).select("ids", "vector").toArrow().combine_chunks()
    sample = sample.take(np.argsort([ids[0] for ids in sample["ids"].to_pylist()]))
    rows = _unit(_matrix(sample["vector"].combine_chunks()))
    codebooks = tuple(learn_centroids(half, centroids) for half in _halves(rows))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                block, cell = (_distances(half, c).argmin(axis=1)
                               for half, c in zip(_halves(_unit(_matrix(batch["vector"]))), codebooks))
                yield pa.RecordBatch.from_arrays([pa.array(block, pa.int32()), pa.array(cell, pa.int32()), *batch.columns],
                                                 names=["block", "cell", *batch.schema.names])

    kind = dict(distinct.dtypes)["vector"]
    placed = stored(distinct.select("ids", "vector").mapInArrow(place, f"block int, cell int, ids array<long>, vector {kind}"))
    counts = np.zeros((len(codebooks[0]), len(codebooks[1])), np.int64)
    for block, cell, count in placed.groupBy("block", "cell").count().collect():
        counts[block, cell] = count
    wanted = max(k + 1, _depth(placed, sample.slice(0, PROBES), k, codebooks, counts, recall))
    splits = np.maximum(1, -(-counts.sum(axis=1) // held)).tolist()

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, blocks, parts, cells = [], [], [], []
            near = [_distances(half, c) for half, c in zip(_halves(_unit(_matrix(batch["vector"]))), codebooks)] if len(batch) else [[], []]
            for i, (first, second) in enumerate(zip(*near)):
                visited: dict[int, list[int]] = {}
                for block, cell, before in traverse(first, second, counts):
                    if before >= wanted:
                        break
                    visited.setdefault(block, []).append(cell)
                for block, seen in visited.items():
                    for part in range(splits[block]):
                        at.append(i)
                        blocks.append(block)
                        parts.append(part)
                        cells.append(seen)
            taken = batch.take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(blocks, pa.int32()), pa.array(parts, pa.int32()), pa.array([1] * len(at), pa.int32()),
                 pa.array(cells, pa.list_(pa.int32())), taken["ids"], taken["vector"]],
                names=["block", "part", "side", "cells", "ids", "vector"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, entries, tile = None, [], None
        for batch in batches:
            keys = np.stack([np.asarray(batch[c]) for c in ("block", "part", "side")], axis=1)
            edges = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(keys)]):
                if a == b:
                    continue
                *here, side = keys[a].tolist()
                if here != current:
                    current, entries, tile = here, [], None
                if not side:
                    entries.append(batch.slice(a, b - a))
                elif entries:
                    tile = tile or _Tile(entries)
                    yield from tile.nearest(batch.slice(a, b - a), k)

    part = F.pmod(F.xxhash64(F.col("ids")[0]), F.array(*map(F.lit, splits))[F.col("block")]).cast("int")
    entries = placed.select("block", part.alias("part"), F.lit(0).alias("side"), F.array("cell").alias("cells"), "ids", "vector")
    visits = (asked.dropDuplicates(["id", "vector"]).select(F.array("id").alias("ids"), "vector")
              .mapInArrow(visit, f"block int, part int, side int, cells array<int>, ids array<long>, vector {kind}"))
    found = (entries.unionByName(visits).repartition("block", "part").sortWithinPartitions("block", "part", "side")
             .mapInArrow(search, FOUND))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _depth(placed: DataFrame, probes: pa.Table, k: int, codebooks: tuple[np.ndarray, np.ndarray], counts: np.ndarray,
           recall: float) -> int:
    """How many vectors queries must visit to reach this share of the true neighbours."""
    rows = _unit(_matrix(probes["vector"].combine_chunks()))
    own = np.array([ids[0] for ids in probes["ids"].to_pylist()])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, np.int64)] * 3 + [np.zeros(0)]
        for batch in batches:
            for start in range(0, len(batch), 8192):
                some = batch.slice(start, 8192)
                ids = np.asarray(some["id"])
                scores = rows @ _unit(_matrix(some["vector"])).T
                scores[own[:, None] == ids] = -2
                last = max(0, len(ids) - k)
                at = np.argpartition(scores, last - (last == len(ids)), axis=1)[:, last:]
                probe = np.repeat(np.arange(len(rows)), at.shape[1])
                at = at.ravel()
                cells = np.asarray(some["block"]).astype(np.int64) * counts.shape[1] + np.asarray(some["cell"])
                best = [np.concatenate(x) for x in zip(best, (probe, ids[at], cells[at], scores[probe, at]))]
                kept = _best(best[0], best[3], best[1], k)
                best = [x[kept] for x in best]
        yield pa.RecordBatch.from_pydict({"probe": best[0], "id": best[1], "cell": best[2], "score": best[3]})

    found = (placed.select(F.col("ids")[0].alias("id"), "block", "cell", "vector")
             .mapInArrow(compare, "probe long, id long, cell long, score double").where("score > -2"))
    order = Window.partitionBy("probe").orderBy(F.desc("score"), "id")
    nearest = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("probe", "cell").collect()
    if not nearest:
        return 0
    near = [_distances(half, c) for half, c in zip(_halves(rows), codebooks)]
    before = [{i * counts.shape[1] + j: n for i, j, n in traverse(a, b, counts)} for a, b in zip(*near)]
    return int(np.quantile([before[r["probe"]][r["cell"]] for r in nearest], recall, method="higher")) + 1
