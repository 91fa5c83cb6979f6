"""Mixes sources to target weights with Sainte-Laguë apportionment.

The words of the mix go to sources one by one, each to the source with the highest
quotient of its target and 1, 3, 5, ..., which gives every source, however small, a
whole number of words next to its target. A source's words are then laid over its
documents in a seeded order: over all of them once or more often, and over the
first ones once more. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtide.llm.storage import stored, working_tables
from flowtide.llm.text_arrays import free_name
from flowtide.sources.bucket import bounded_broadcast

#: Words end at ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 1024
MAX_REPEATS = 3
#: Up to so many sources, a row of some 100 bytes each is broadcast to the documents.
MAX_BROADCAST_SOURCES = 100_000


def cyclic_weights(rank: Column) -> Column:
    """1, 2, 3, 1, 2, 3, ... for sources ranked from 0."""
    return (rank % 3 + 1).cast("double")


def source_targets(sizes: DataFrame, weigh=cyclic_weights, repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source its size, weight and target in words.

    ``sizes`` has a row per source: ``source_key`` (sorting as the source does)
    and ``source_size``. Targets share the size of all sources by weight and stop
    at ``repeats`` times the source's size; what that leaves is shared again by
    weight. Sources stop in the order of size over weight, so the level at which
    the rest stand follows from running sums.
    """
    everything = Window.partitionBy()
    ranked = sizes.withColumn("weight", weigh(F.row_number().over(Window.orderBy("source_key")) - 1))
    ranked = ranked.withColumn("cap", repeats * F.col("source_size").cast("double"))
    before = (Window.orderBy(F.col("cap") / F.col("weight"), "source_key")
              .rowsBetween(Window.unboundedPreceding, -1))
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    # Setting one more source aside raises the level of the rest while that source
    # stops below its share, and lowers it afterwards.
    share = F.max("level").over(everything) * F.col("weight")
    return ranked.withColumn("level", level).withColumn("target", F.least("cap", share)).drop("cap", "level")


def apportion(targets: DataFrame, blocks: Column) -> DataFrame:
    """Adds ``blocks``, the whole number of blocks that each source gets.

    Each source bids with its quotients; the highest ``blocks`` of all win, ties
    going to the source that sorts first. A source has ``target / (2 * q)`` bids of
    at least ``q``, rounded. Rounding moves the sum over all sources by half a block
    per source at most, so the last winning quotient lies between two known ones:
    bids above both win, and only those between them are ranked.
    """
    everything = Window.partitionBy()
    total = F.sum("target").over(everything)
    spread = F.count("*").over(everything) / 2 + 1

    def bids(near: Column) -> Column:
        share = F.col("target") / F.nullif(F.col("total"), F.lit(0.0))
        return F.coalesce(F.floor(share * F.greatest(near, F.lit(0)) + 0.5), F.lit(0)).cast("long")

    bounded = (targets.withColumn("all_blocks", blocks.cast("long")).withColumn("total", total).withColumn("spread", spread)
               .withColumn("sure", bids(F.col("all_blocks") - F.col("spread")))
               .withColumn("possible", bids(F.col("all_blocks") + F.col("spread")))
               .withColumn("open_blocks", F.col("all_blocks") - F.sum("sure").over(everything)))
    won = (bounded.where(F.col("possible") > F.col("sure"))
           .select("source_key", "target", "open_blocks", F.explode(F.sequence("sure", F.col("possible") - 1)).alias("seat"))
           .withColumn("place", F.row_number().over(Window.orderBy(
               F.desc(F.col("target") / (2 * F.col("seat") + 1)), "source_key")))
           .where(F.col("place") <= F.col("open_blocks")).groupBy("source_key").agg(F.count("*").alias("more")))
    return (bounded.join(won, "source_key", "left")
            .select(*targets.columns, (F.col("sure") + F.coalesce("more", F.lit(0))).alias("blocks")))


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                seed: int = 17, repeats: int = MAX_REPEATS, weigh=cyclic_weights) -> DataFrame:
    """Per document its ``size`` in words, its source's ``source_size`` and
    ``target``, and ``taken``, the words that the mix takes of it.

    A document is taken whole as often as its source's words cover it; only the
    document at the end of them is taken in part. Null texts have
    no words; a null source is a source of its own and sorts last. Equal rows are
    mixed one by one. The same rows and seed give the same mix.
    """
    sized, places, start = _laid_out(docs, key, text, source, seed, repeats, weigh)
    return (sized.join(places, ["source_key", "bucket"]).withColumn("start", start)
            .select(key, "source", "size", "source_size", "target",
                    (F.col("rounds") * F.col("size") + _last_part()).cast("long").alias("taken")))


def _source_key(source: str) -> Column:
    """Tells a null source, which sorts last, from every other."""
    return F.when(F.col(f"`{source}`").isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), F.col(f"`{source}`").cast("string")))


def _order(key: str, text: str, seed: int) -> dict[str, Column]:
    """A document's place in the seeded order of its source, and its size in words."""
    draw = F.xxhash64(F.col(f"`{key}`").cast("string"), F.lit(seed))
    return {"bucket": F.pmod(draw, F.lit(BUCKETS)).cast("int"), "draw": draw, "key": F.col(f"`{key}`"),
            "size": F.coalesce(F.regexp_count(F.col(f"`{text}`"), F.lit(WORD)), F.lit(0)).cast("long")}


def _last_part() -> Column:
    """The words that a source's last round takes of a document."""
    return F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("start")))


def _laid_out(docs: DataFrame, key: str, text: str, source: str, seed: int, repeats: int, weigh
              ) -> tuple[DataFrame, DataFrame, Column]:
    """The sized documents, where each source's buckets start with its whole ``rounds`` and
    the words of its last one, ``rest``, and the word at which a document starts."""
    order = _order(key, text, seed)
    sized = stored(docs.select(F.col(f"`{key}`"), F.col(f"`{source}`").alias("source"), _source_key(source).alias("source_key"),
                               *(order[name].alias(name) for name in ("size", "draw", "bucket"))))

    buckets = stored(sized.groupBy("source_key", "bucket").agg(F.sum("size").alias("words")))
    targets = source_targets(buckets.groupBy("source_key").agg(F.sum("words").alias("source_size")), weigh, repeats)
    quota = F.least("blocks", repeats * F.col("source_size")).cast("long")
    rounds = F.floor(quota / F.greatest("source_size", F.lit(1)))
    quotas = (apportion(targets, F.sum("source_size").over(Window.partitionBy())).withColumn("rounds", rounds)
              .withColumn("rest", quota - F.col("rounds") * F.col("source_size")))
    before = Window.partitionBy("source_key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    places = (buckets.withColumn("bucket_start", F.coalesce(F.sum("words").over(before), F.lit(0)))
              .drop("words").join(quotas, "source_key"))
    earlier = (Window.partitionBy("source_key", "bucket").orderBy("draw", key, "size")
               .rowsBetween(Window.unboundedPreceding, -1))
    return sized, places, F.col("bucket_start") + F.coalesce(F.sum("size").over(earlier), F.lit(0))


def repeat_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                     seed: int = 17, repeats: int = MAX_REPEATS, weigh=cyclic_weights) -> DataFrame:
    """The mix itself: each document as many times as the mix takes it, rounded,
    with the columns of ``docs``. Documents without words stay once.

    A source's last round ends at one place of its seeded order, so a row per source
    tells how often each document is taken, and no text is shuffled.
    """
    source_column, cut_column, again = (free_name(docs.columns, name) for name in ("cut_source", "cut", "again"))
    with working_tables(docs.sparkSession) as keep:
        sized, places, start = _laid_out(docs, key, text, source, seed, repeats, weigh)
        place = F.struct("bucket", "draw", F.col(f"`{key}`").alias("key"), "size")
        in_last = (F.col("size") > 0) & (2 * _last_part() >= F.col("size"))
        cuts = keep(sized.join(places, ["source_key", "bucket"]).withColumn("start", start)
                    .groupBy(F.col("source_key").alias(source_column))
                    .agg(F.struct(F.first("rounds").alias("rounds"), F.max(F.when(in_last, place)).alias("last")).alias(cut_column)))
    cuts = bounded_broadcast(cuts, cuts.count(), MAX_BROADCAST_SOURCES)
    order = _order(key, text, seed)
    place = F.struct(*(order[name].alias(name) for name in ("bucket", "draw", "key", "size")))
    cut = F.col(cut_column)
    times = F.when(order["size"] == 0, 1).otherwise(
        cut["rounds"] + F.coalesce(place <= cut["last"], F.lit(False)).cast("int")).cast("int")
    return (docs.join(cuts, _source_key(source) == F.col(source_column)).withColumn(again, times).where(F.col(again) > 0)
            .withColumn(again, F.explode(F.sequence(F.lit(1), F.col(again))))
            .select(*(F.col(f"`{c}`") for c in docs.columns)))
