"""Finds documents that hold passages of a benchmark, by winnowing.

Documents and items are cut into words, and every window of nine consecutive
five-word runs keeps the run with the least hash. A span of 13 shared words holds
one such window, which keeps the same run on both sides, so joining the kept
hashes misses no shared span of that length. Joined documents are then compared
word by word with the items found for them, which extends each hit to its full
length and drops chance matches. Items shorter than 13 words count as one span;
their own length's runs are looked up as a whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtide.llm.storage import stored, working_tables
from flowtide.llm.text_arrays import PLAIN_WORDS, Texts, Words, free_name, gram_hashes, with_text_columns
from flowtide.sources.bucket import bounded_broadcast

SPAN = 13
GRAM = 5
WINDOW = SPAN - GRAM + 1
FILTER_BITS = 24
#: Hashes of up to so many contaminated texts, 16 bytes each, are broadcast to the documents.
MAX_BROADCAST_TEXTS = 1_000_000


def _runs_within(bounds: np.ndarray, total: int, size: int) -> np.ndarray:
    """Which of the runs of ``size`` words end in the text they start in."""
    n = total - size + 1
    if n <= 0:
        return np.zeros(0, bool)
    last = np.repeat(bounds[1:], np.diff(bounds))
    return np.arange(n) + size <= last[:n]


def _winnowed(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Positions of the five-word runs that winnowing keeps."""
    runs = gram_hashes(words, GRAM)
    inside = _runs_within(bounds, len(words), SPAN)
    if not inside.any():
        return np.zeros(0, np.int64)
    least = np.lib.stride_tricks.sliding_window_view(runs, WINDOW).argmin(axis=1)
    kept = np.zeros(len(runs), bool)
    kept[(least + np.arange(len(least)))[inside]] = True
    return np.flatnonzero(kept)


def _lists(positions: np.ndarray, values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Values at word positions as one list per text."""
    order = np.argsort(positions, kind="stable")
    cuts = np.searchsorted(positions[order], bounds)
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values[order].view(np.int64)))


def _marks(df: DataFrame, text: str, short: list[int] | None, allowed: np.ndarray | None) -> DataFrame:
    """``df`` with ``n_words`` and ``marks``, the hashes to join on.

    Items (``short`` is None) of fewer than 13 words are marked by their whole
    run; documents by all their runs of the lengths in ``short``. ``allowed`` is a
    bit per hash prefix: marks that no item can have are left out.
    """

    def compute(part: pa.RecordBatch) -> dict[str, pa.Array]:
        texts = Texts(part[text])
        words = Words(texts, PLAIN_WORDS, lower=True)
        hashes, bounds = words.hashes(), words.bounds
        at = _winnowed(hashes, bounds)
        found = [(at, gram_hashes(hashes, GRAM)[at])]
        for size in range(1, SPAN) if short is None else short:
            runs = gram_hashes(hashes, size)
            inside = _runs_within(bounds, len(hashes), size)
            if short is None:
                inside &= np.repeat(words.counts, words.counts)[:len(inside)] == size
            at = np.flatnonzero(inside)
            found.append((at, runs[at]))
        if allowed is not None:
            found = [(a[keep], v[keep]) for a, v in found
                     for keep in [_is_set(allowed, v)]]
        return {"n_words": pa.array(words.counts, pa.int64()),
                "marks": _lists(np.concatenate([a for a, _ in found]),
                                np.concatenate([v for _, v in found]), bounds)}

    return with_text_columns(df, compute, "n_words long, marks array<long>", text)


def _is_set(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    prefix = hashes >> np.uint64(64 - FILTER_BITS)
    return (bits[(prefix >> np.uint64(6)).astype(np.int64)] >> (prefix & np.uint64(63))) & np.uint64(1) == 1


def _filter_of(marks: DataFrame) -> np.ndarray:
    """One bit per hash prefix that the items have: 2 MB, however many items there are."""
    prefix = F.shiftrightunsigned("mark", 64 - FILTER_BITS)
    rows = (marks.groupBy(F.shiftright(prefix, 6).alias("slot"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, CAST(shiftrightunsigned(mark, {64 - FILTER_BITS}) & 63 AS INT))"))
                 .alias("bits")).collect())
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    for r in rows:
        bits[r["slot"]] = r["bits"]
    return bits.view(np.uint64)


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                       item_id: str = "item_id", item_text: str = "text",
                       hit_share: float = 0.05) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``items`` and ``contaminated``.

    A document word is hit when it lies in an occurrence of 13 consecutive words
    of an item, or of a whole shorter item. ``items`` lists, as sorted strings,
    the ids of the items found, without null ids; ``contaminated`` says that at least ``hit_share``
    of the words are hit. Null and empty texts have no words and are clean; items
    without words are never found; rows of ``docs`` that repeat are judged alike.
    Columns of ``docs`` with these names are replaced.
    """
    items = stored(_marks(benchmark.select(F.col(item_id).cast("string").alias("item"),
                                           F.col(item_text).alias("item_text")), "item_text", None, None))
    # Items are told apart by their text, as an id can be null or repeated.
    items = items.withColumn("item_key", F.xxhash64("item_text"))
    marks = items.select("item_key", F.explode("marks").alias("mark")).distinct()
    short = [r[0] for r in items.where((F.col("n_words") > 0) & (F.col("n_words") < SPAN))
             .select("n_words").distinct().collect()]
    docs = docs.drop("n_hit", "items", "contaminated")
    marked = stored(_marks(docs, text, sorted(short), _filter_of(marks)))

    # Equal texts share their candidates; a chance collision of text hashes only
    # adds an item that the comparison then rejects.
    key = F.xxhash64(F.col(f"`{text}`"))
    pairs = (marked.where(F.size("marks") > 0)
             .select(key.alias("text_key"), F.explode(F.array_distinct("marks")).alias("mark"))
             .join(marks, "mark").select("text_key", "item_key").distinct())
    found = (pairs.join(items.select("item_key", "item", "item_text"), "item_key")
             .groupBy("text_key")
             .agg(F.collect_set(F.struct("item", "item_text")).alias("candidates")))
    suspects = (marked.where(F.size("marks") > 0).withColumn("text_key", key)
                .join(found, "text_key").drop("text_key", "marks"))
    rest = (marked.where(F.size("marks") > 0).withColumn("text_key", key)
            .join(found, "text_key", "left_anti").drop("text_key", "marks")
            .unionByName(marked.where(F.size("marks") == 0).drop("marks"))
            .withColumns({"n_hit": F.lit(0).cast("long"), "items": F.array().cast("array<string>")}))
    compared = with_text_columns(suspects, lambda part: _compare(part, text),
                                 "n_hit long, items array<string>", text).drop("candidates")
    return compared.unionByName(rest).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= hit_share * F.col("n_words")))


def _compare(part: pa.RecordBatch, text: str) -> dict[str, pa.Array]:
    """Marks the words of each text that lie in spans of its candidate items."""
    texts = Texts(part[text])
    words = Words(texts, PLAIN_WORDS, lower=True)
    hashes = words.hashes()
    hits, names = [], []
    spans: dict[str, tuple[int, np.ndarray]] = {}
    for i, candidates in enumerate(part["candidates"].to_pylist()):
        own = hashes[words.bounds[i]:words.bounds[i + 1]]
        runs: dict[int, np.ndarray] = {}
        covered, found = np.zeros(len(own) + 1, np.int64), set()
        for c in candidates:
            if c["item_text"] not in spans:
                item = Words(Texts(pa.array([c["item_text"]])), PLAIN_WORDS, lower=True).hashes()
                size = min(SPAN, len(item))
                spans[c["item_text"]] = size, gram_hashes(item, size)
            size, windows = spans[c["item_text"]]
            if size not in runs:
                runs[size] = gram_hashes(own, size)
            at = np.flatnonzero(np.isin(runs[size], windows))
            if len(at):
                found.add(c["item"])
                np.add.at(covered, at, 1)
                np.add.at(covered, at + size, -1)
        hits.append(int((np.cumsum(covered)[:-1] > 0).sum()))
        names.append(sorted(x for x in found if x is not None))
    return {"n_hit": pa.array(hits, pa.int64()), "items": pa.array(names, pa.list_(pa.string()))}


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    text = options.get("text", "text")
    marks = {free_name(docs.columns, "text_hash"): F.xxhash64(F.col(f"`{text}`")),
             free_name(docs.columns, "text_sum"): F.crc32(F.encode(F.col(f"`{text}`"), "UTF-8"))}
    with working_tables(docs.sparkSession) as keep:
        # Equal texts are judged alike, so marks of the contaminated ones are all that is kept.
        judged = find_contamination(docs.select(F.col(f"`{text}`")), benchmark, **options)
        dropped = keep(judged.where("contaminated").select(*(mark.alias(name) for name, mark in marks.items())).distinct())
    dropped = bounded_broadcast(dropped, dropped.count(), MAX_BROADCAST_TEXTS)
    same = [mark == dropped[name] for name, mark in marks.items()]
    return docs.join(dropped, same, "left_anti")
