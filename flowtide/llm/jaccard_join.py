"""Exact Jaccard similarity join over word shingles, by pivots and regions.

One minus the Jaccard similarity is a metric, so pivots can divide a collection
into regions and the triangle inequality tells which documents near a border must
be copied into the next region. Two steps follow from that:

* The first pivots are single shingles, in one global order with frequent ones
  last. A document belongs to the region of its first shingle. A partner within
  the distance can miss only so many of its shingles, so copying the document into
  the regions of that many further shingles puts every linked pair into a common
  region. Whole documents would be poor pivots here: nearly all distances between
  unrelated texts are 1.
* In each region the member that shares most of its shingles is the pivot and is
  compared with all others. Members that it links are one component already. Only members of
  different components are compared further, and only if their distances to the
  pivot differ by no more than the limit. Regions in which too many such pairs
  remain are divided again by a further common shingle.

Documents with equal shingle sets are one node, so copies cost nothing. Bitmaps
bound the overlap from above before sets are compared; every link is decided on
the whole sets, whose shingles are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from flowtide.llm.components import connected_components
from flowtide.llm.storage import stored, working_tables
from flowtide.llm.text_arrays import SPACED_WORDS, Texts, Words, gram_hashes, mixed, slices, with_text_columns

SHINGLE = 5
#: Linked sets share at least 3/4 of their union.
SHARED, UNION = 3, 4
#: Common shingles that name a region after its last division. Linked sets that
#: differ share three at least.
DEPTH = 3
#: Regions with up to so many open pairs per member are compared at once.
DIRECT_PAIRS = 4096
#: Passes over the texts when duplicates are removed, where stored results of earlier
#: steps take disk too.
PASSES = 2
BITS = 1024
#: Shingles are ordered by counts kept in 2^20 shared counters. The order decides how
#: much work is done, not what is found.
COUNTER_BITS = 20
#: Up to so many document keys are broadcast to pick texts; more are joined by a shuffle.
MAX_BROADCAST_KEYS = 1_000_000


def _sets(part: pa.RecordBatch, text: str):
    """The sorted distinct shingle hashes of each text."""
    words = Words(Texts(part[text]), SPACED_WORDS, lower=True)
    hashes = words.hashes()
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        yield np.unique(gram_hashes(hashes[a:b], min(SHINGLE, b - a))) if b > a else np.zeros(0, np.uint64)


def _node(s: np.ndarray) -> int:
    """One number for all documents with this set."""
    return int(mixed(np.add.reduce(mixed(s + np.uint64(len(s))), keepdims=True)).view(np.int64)[0])


def _counters(s: np.ndarray) -> np.ndarray:
    """The counter that each shingle shares with others."""
    return (s >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _shingle_counts(docs: DataFrame, text: str) -> np.ndarray:
    """How often the shingles of each counter occur in all documents.

    Every task sums its documents in one table of fixed size and passes it on in
    pieces, so neither the shuffle nor the result grows with the number of shingles.
    """
    piece = 1 << (COUNTER_BITS - 6)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for part in slices(batch, text):
                total += np.bincount(_counters(np.concatenate(list(_sets(part, text)))), minlength=len(total))
        for i, counts in enumerate(total.reshape(-1, piece)):
            if counts.any():
                yield pa.RecordBatch.from_pydict({"piece": pa.array([i], pa.int32()), "counts": [counts.tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in zip(batch["piece"].to_pylist(), batch["counts"].to_pylist()):
                sums[i] = sums.get(i, 0) + np.frombuffer(counts, np.int64)
        for i, counts in sums.items():
            yield pa.RecordBatch.from_pydict({"piece": pa.array([i], pa.int32()), "counts": [counts.tobytes()]})

    schema = "piece int, counts binary"
    out = np.zeros((64, piece), np.int64)
    for row in docs.select(F.col(f"`{text}`")).mapInArrow(count, schema).repartition("piece").mapInArrow(add, schema).collect():
        out[row["piece"]] = np.frombuffer(row["counts"], np.int64)
    return out.ravel()


def _signatures(docs: DataFrame, text: str) -> DataFrame:
    """Each document's set size, node and bitmap; no node for a set without shingles.
    The bitmap is given once per node and task and else null."""
    seen: set[int] = set()

    def compute(part: pa.RecordBatch) -> dict[str, pa.Array]:
        sets = list(_sets(part, text))
        nodes = [_node(s) if len(s) else None for s in sets]
        bits = []
        for s, node in zip(sets, nodes):
            flags = np.zeros(BITS, np.uint8)
            flags[(s >> np.uint64(20)) % np.uint64(BITS)] = 1
            bits.append(None if node is None or node in seen else np.packbits(flags).view(np.int64))
            seen.add(node)
        return {"n_shingles": pa.array([len(s) for s in sets], pa.int64()), "node": pa.array(nodes, pa.int64()),
                "bits": pa.array(bits, pa.list_(pa.int64()))}

    return with_text_columns(docs, compute, "n_shingles long, node long, bits array<long>", text, drop_text=True)


def _first_shingles(docs: DataFrame, text: str, counts: np.ndarray) -> DataFrame:
    """``node``, set size ``n`` and ``firsts``, the first shingles in global order,
    as many as regions can need; once per node and task."""
    seen: set[int] = set()

    def compute(part: pa.RecordBatch) -> dict[str, pa.Array]:
        nodes, sizes, firsts = [], [], []
        for s in _sets(part, text):
            node = _node(s) if len(s) else None
            order = np.argsort(counts[_counters(s)], kind="stable")
            ordered = s[order[:len(s) - _least_shared(len(s)) + DEPTH]]
            firsts.append(None if node is None or node in seen else ordered.view(np.int64))
            nodes.append(node)
            sizes.append(len(s))
            seen.add(node)
        return {"node": pa.array(nodes, pa.int64()), "n": pa.array(sizes, pa.int64()),
                "firsts": pa.array(firsts, pa.list_(pa.int64()))}

    return with_text_columns(docs.select(F.col(f"`{text}`")), compute, "node long, n long, firsts array<long>", text,
                             drop_text=True).where("firsts IS NOT NULL")


def _least_shared(n: int) -> int:
    """Shingles that a set of ``n`` shares with any set it is linked to."""
    return -(-n * SHARED // UNION)


def _enough(shared: Column | int, a: Column | int, b: Column | int) -> Column | bool:
    """Whether sets of sizes ``a`` and ``b`` with this overlap are linked."""
    return shared * (SHARED + UNION) >= SHARED * (a + b)


def _compared(near: DataFrame, nodes: DataFrame, docs: DataFrame, key: str, text: str) -> DataFrame:
    """The Jaccard similarity of node pairs ``a``, ``b`` and whether it links them."""
    wanted = stored(near.select(F.col("a").alias("node")).unionByName(near.select(F.col("b").alias("node"))).distinct()
                    .join(nodes.select("node", F.col("doc").alias("set_doc")), "node"))
    if wanted.count() <= MAX_BROADCAST_KEYS:
        wanted = F.broadcast(wanted)
    texts = docs.select(F.col(f"`{key}`").alias("set_doc"), F.col(f"`{text}`").alias("words")).join(wanted, "set_doc")
    side = lambda x: texts.select(F.col("node").alias(x), F.col("words").alias(f"text_{x}"))

    def compute(part: pa.RecordBatch) -> dict[str, pa.Array]:
        similarity, linked = [], []
        for a, b, x, y in zip(part["a"].to_pylist(), part["b"].to_pylist(), _sets(part, "text_a"), _sets(part, "text_b")):
            # Rows that repeat a key can bring another text than the node's.
            right = len(x) and len(y) and _node(x) == a and _node(y) == b
            shared = len(np.intersect1d(x, y, assume_unique=True))
            similarity.append(shared / (len(x) + len(y) - shared) if right else None)
            linked.append(bool(right) and _enough(shared, len(x), len(y)))
        return {"similarity": pa.array(similarity, pa.float64()), "linked": pa.array(linked, pa.bool_())}

    pairs = near.select("a", "b").join(side("b"), "b").join(side("a"), "a")
    return stored(with_text_columns(pairs, compute, "similarity double, linked boolean", "text_a", drop_text=True)
                  .where("similarity IS NOT NULL").select("a", "b", "similarity", "linked").distinct())


def _measured(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, key: str, text: str) -> DataFrame:
    """Of the node pairs ``a``, ``b``, the similarity of those that can join components.

    Bitmaps bound each overlap from above and leave out most unlinked pairs. Each
    node is first compared with the most promising other one; then all pairs follow
    that these links have not put into one component.
    """
    side = lambda x: nodes.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("bits").alias(f"bits_{x}"))
    only = lambda x, y: F.aggregate(F.zip_with(f"bits_{x}", f"bits_{y}", lambda p, q: F.bit_count(p.bitwiseAND(F.bitwise_not(q)))),
                                    F.lit(0), lambda t, c: t + c)
    near = stored(pairs.join(side("a"), "a").join(side("b"), "b")
                  .withColumn("bound", F.least(F.col("n_a") - only("a", "b"), F.col("n_b") - only("b", "a")))
                  .where(_enough(F.col("bound"), F.col("n_a"), F.col("n_b")))
                  .select("a", "b", (F.col("bound") / (F.col("n_a") + F.col("n_b"))).alias("promise")))
    best = stored(near.groupBy("b").agg(F.max_by("a", F.struct("promise", "a")).alias("a")))
    first = _compared(best, nodes, docs, key, text)
    component = connected_components(first.where("linked"))
    of = lambda x: component.select(F.col("node").alias(x), F.col("component").alias(f"component_{x}"))
    rest = stored(near.join(best, ["a", "b"], "left_anti").join(of("a"), "a", "left").join(of("b"), "b", "left")
                  .where(F.coalesce("component_a", "a") != F.coalesce("component_b", "b")).select("a", "b"))
    return first if rest.isEmpty() else first.unionByName(_compared(rest, nodes, docs, key, text))


def similarity_components(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          direct_pairs: int = DIRECT_PAIRS) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every document.

    A document's set holds its distinct runs of five words, A-Z read as a-z; with
    fewer words, all of them as one run. Documents are linked when the sets share
    at least three quarters of their union, and ``component_id`` is the least key
    that links reach. Documents without words have no links. Rows that repeat a key
    are documents of their own that report the component of their own text. Texts
    that occur under null keys only are linked with nothing and have a null component.

    ``direct_pairs`` is the number of open pairs per member up to which a region is
    compared at once instead of being divided again.
    """
    with working_tables(docs.sparkSession) as keep:
        signed, named = _grouped(docs, key, text, direct_pairs)
        names = named.groupBy("component").agg(F.min("doc").alias("component_id"))
        by_node = named.join(names, "component").select("node", "component_id")
        return keep(signed.join(by_node, "node", "left")
                    .select(key, "n_shingles", F.coalesce("component_id", key).alias("component_id")))


def _shared_regions(members: DataFrame, passes: int) -> DataFrame:
    """The members of regions with several nodes, each once. Each pass shuffles the
    regions of one hash range, so more passes need less disk and read the texts more often."""
    order = Window.partitionBy("region").orderBy("node")
    parts = [stored(members.where(F.pmod("region", F.lit(passes)) == part)
                    .withColumn("last", F.lag("node").over(order)).withColumn("next", F.lead("node").over(order))
                    .where("(last IS NOT NULL OR next IS NOT NULL) AND (last IS NULL OR last != node)")
                    .select("region", "node", "n", "at")) for part in range(passes)]
    return reduce(DataFrame.unionByName, parts)


def _grouped(docs: DataFrame, key: str, text: str, direct_pairs: int, own: Sequence[Column] = (),
             passes: int = 1) -> tuple[DataFrame, DataFrame]:
    """Every document's ``key``, columns ``own``, ``n_shingles`` and ``node``; and every
    node's ``component`` and least key ``doc``."""
    docs = docs.select(F.col(f"`{key}`"), F.col(f"`{text}`"))
    signed = stored(_signatures(docs.select("*", *own), text))
    firsts = _first_shingles(docs, text, _shingle_counts(docs, text))
    nodes = stored(signed.where("node IS NOT NULL").groupBy("node")
                   .agg(F.min(key).alias("doc"), F.max("n_shingles").alias("n"),
                        F.first("bits", ignorenulls=True).alias("bits"))
                   .where("doc IS NOT NULL"))

    least = F.ceil(F.col("n") * SHARED / UNION)
    members = (firsts.select("node", "n", F.posexplode("firsts").alias("at", "region"))
               .where(F.col("at") <= F.col("n") - least))
    links, components = None, None
    for depth in range(1, DEPTH + 1):
        shared = _shared_regions(members, passes if depth == 1 else 1)
        # The original of many edited copies shares more of its shingles than they do.
        central = shared.groupBy("node").agg((F.count("*") / F.max("n")).alias("central"))
        pivots = (shared.join(central, "node").groupBy("region")
                  .agg(F.max_by(F.struct("node", "n"), F.struct("central", "node")).alias("pivot")))
        regions = stored(shared.join(pivots, "region"))
        fits = lambda a, b: (UNION * F.least(a, b) >= SHARED * F.greatest(a, b))
        star = (regions.where("pivot.node != node").where(fits(F.col("n"), F.col("pivot.n")))
                .select(F.col("pivot.node").alias("a"), F.col("node").alias("b")).distinct())
        measured = _measured(star, nodes, docs, key, text)
        found = measured.where("linked").select("a", "b")
        links = found if links is None else links.unionByName(found)
        components = connected_components(links)

        placed = (regions.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
                  .withColumn("pivot", F.col("pivot.node")))
        per = placed.groupBy("region", "component").agg(F.count("*").alias("members"))
        open_pairs = (F.pow(F.sum("members"), F.lit(2)) - F.sum(F.col("members") * F.col("members"))) / 2
        states = (per.groupBy("region").agg(open_pairs.alias("pairs"), F.sum("members").alias("members"))
                  .where("pairs > 0 AND members > 2"))
        again = (F.col("pairs") > direct_pairs * F.col("members")) & F.lit(depth < DEPTH)
        opened = stored(placed.join(states.select("region", again.alias("again")), "region")
                        .join(measured.select(F.col("a").alias("pivot"), F.col("b").alias("node"), "similarity"),
                              ["pivot", "node"], "left"))
        now = opened.where("NOT again AND pivot != node")
        left, right = now.alias("x"), now.alias("y")
        rest = F.least(F.col("x.n") - F.col("x.at"), F.col("y.n") - F.col("y.at"))
        window = F.coalesce(F.abs(F.col("x.similarity") - F.col("y.similarity")) <= 1 - SHARED / UNION + 1e-9, F.lit(True))
        cross = (left.join(right, (F.col("x.region") == F.col("y.region")) & (F.col("x.component") < F.col("y.component"))
                           & fits(F.col("x.n"), F.col("y.n")) & window
                           & _enough(rest + depth - 1, F.col("x.n"), F.col("y.n")))
                 .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct())
        more = _measured(cross, nodes, docs, key, text).where("linked").select("a", "b")
        if not more.isEmpty():
            links = links.unionByName(more)
            components = connected_components(links)

        again = opened.where("again").select("region", "node", "n", "at")
        if depth == DEPTH or again.isEmpty():
            break
        further = (firsts.select("node", "firsts").join(again.select("node").distinct(), "node").dropDuplicates(["node"])
                   .select("node", F.posexplode("firsts").alias("to", "shingle")))
        members = (again.join(further, "node")
                   .where((F.col("to") > F.col("at")) & (F.col("to") <= F.col("n") - F.ceil(F.col("n") * SHARED / UNION) + depth))
                   .select("node", "n", F.col("to").alias("at"), F.xxhash64("region", "shingle").alias("region")))

    named = (nodes.join(components, "node", "left")
             .select("node", "doc", F.coalesce("component", "node").alias("component")))
    return signed.drop("bits"), named


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near-duplicates, with the columns of ``docs``:
    the one with the least key, and of several texts under that key always the same.
    Of rows that repeat both, one stays. Documents without words all stay, as do
    null keys."""
    text_key = F.xxhash64(F.col(f"`{text}`"))
    with working_tables(docs.sparkSession) as keep:
        signed, named = _grouped(docs, key, text, DIRECT_PAIRS, [text_key.alias("text_key")], PASSES)
        counted = stored(signed.join(named.select("node", "component"), "node")
                         .select("component", F.struct(F.col(key).alias("key"), "text_key").alias("row"))
                         .where("row.key IS NOT NULL").groupBy("component", "row").agg(F.count("*").alias("copies")))
        # Rows are joined with the kept ones by themselves, so a large component stays spread.
        kept = counted.groupBy("component").agg(F.min("row").alias("row")).select("row", F.lit(True).alias("stays"))
        # Most documents are alone in their group and need no further look.
        marked = keep(counted.join(kept, "row", "left").where("stays IS NULL OR copies > 1")
                      .select(F.col("row.key").alias("marked_key"), F.col("row.text_key").alias("marked_text"),
                              F.coalesce("stays", F.lit(False)).alias("stays")))
    same = (F.col(f"`{key}`") == F.col("marked_key")) & (text_key == F.col("marked_text"))
    single = docs.join(marked, same, "left_anti")
    repeated = marked.where("stays")
    if repeated.isEmpty():
        return single
    once = docs.join(repeated, same).dropDuplicates(["marked_key", "marked_text"])
    return single.unionByName(once.select(*(F.col(f"`{c}`") for c in docs.columns)))
