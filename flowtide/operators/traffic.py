"""Traffic summaries: flows by weekday, label, protocol and day.

All of them aggregate with partial (map-side) aggregation first, so a hot key,
such as one day holding a large share of the flows, only ever sends one
partial count per task through the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowtide.schema import BENIGN, DAY, LABEL, TIMESTAMP, WEEK_DAY


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Flows per key combination; a null key is its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_by_weekday(df: DataFrame) -> DataFrame:
    return count_by(df, [WEEK_DAY], "flows")


def weekday_label_pairs(df: DataFrame) -> DataFrame:
    """Which labels occur on which weekdays."""
    return df.select(WEEK_DAY, LABEL).distinct()


def attack_day(df: DataFrame, out: str = "dia_del_ataque") -> DataFrame:
    """Per label, the weekday of its earliest flow.

    Flows without a time come last; among flows tied on the earliest time the
    smallest weekday text wins. One partially aggregated ``min`` over a struct.
    """
    first = F.min(F.struct(F.col(TIMESTAMP).isNull().alias("no_time"),
                           F.col(TIMESTAMP).alias("ts"), F.col(WEEK_DAY).alias("day")))
    return df.groupBy(LABEL).agg(first.alias("_first")).select(
        LABEL, F.col("_first.day").alias(out))


def top_protocol_by_weekday(counts: DataFrame) -> DataFrame:
    """Per weekday, the (label, protocol) group with most flows.

    Input: counts per (Week_Day, Label, Protocol). Ties go to the smaller label,
    then the smaller protocol, null first. Ranks over the small count table,
    which Spark limits per weekday before sorting.
    """
    w = Window.partitionBy(WEEK_DAY).orderBy(
        F.col("count").desc(), F.col(LABEL).asc(), F.col("Protocol").asc_nulls_first())
    return (counts.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
            .select(WEEK_DAY, LABEL, F.col("Protocol").alias("protocolo_mas_usado"), "count"))


def top_labels(df: DataFrame, k: int = 3) -> DataFrame:
    """The k most frequent labels, ties by label text; ``rank`` from 1.

    Counting is partially aggregated; the top k come from a bounded top-k
    (``TakeOrderedAndProject``), not a full sort.
    """
    top = (count_by(df, [LABEL]).orderBy(F.col("count").desc(), F.col(LABEL).asc()).limit(k))
    w = Window.orderBy(F.col("count").desc(), F.col(LABEL).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), LABEL, "count")


def keep_top_labels(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Rows whose label is among the few ``labels``. On a table stored by label this
    prunes folders."""
    return df.where(F.col(LABEL).isin(list(labels)))


def pivot_column_name(label: str) -> str:
    return label.replace("-", "_").replace(" ", "_")


def label_pivot(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """One row per weekday, one count column per given label, 0 where absent.

    The pivot values are passed in, so Spark does not scan for them.
    """
    labels = list(labels)
    p = df.groupBy(WEEK_DAY).pivot(LABEL, labels).agg(F.count(F.lit(1)))
    return p.select(WEEK_DAY, *[F.coalesce(F.col(f"`{lab}`"), F.lit(0)).cast("bigint")
                                .alias(pivot_column_name(lab)) for lab in labels])


def stacked_label_counts(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Per weekday and each ranked label: its count and the counts stacked below.

    ``labels`` are in rank order. One pivoted row per weekday is unpivoted
    back into one row per label, so absent labels show 0 and ``base`` is a sum
    within the row; no join or window is needed.
    """
    labels = list(labels)
    if not labels:
        return df.sparkSession.createDataFrame(
            [], f"{WEEK_DAY} string, {LABEL} string, rank int, count bigint, base bigint")
    p = df.groupBy(WEEK_DAY).pivot(LABEL, labels).agg(F.count(F.lit(1)))
    counts = [F.coalesce(F.col(f"`{lab}`"), F.lit(0)).cast("bigint") for lab in labels]
    entries = []
    for i, lab in enumerate(labels):
        base = F.lit(0).cast("bigint")
        for c in counts[:i]:
            base = base + c
        entries.append(F.struct(F.lit(lab).alias(LABEL), F.lit(i + 1).alias("rank"),
                                counts[i].alias("count"), base.alias("base")))
    return (p.select(WEEK_DAY, F.explode(F.array(*entries)).alias("_e"))
            .select(WEEK_DAY, "_e.*"))


def attack_share_by_day(df: DataFrame, benign: str = BENIGN) -> DataFrame:
    """Per capture day: flows, benign flows, the attack share and distinct labels.

    Counts per (day, label) first, then per day, so the distinct-label count
    needs no second distinct aggregation over the flows.
    """
    per = count_by(df, [DAY, LABEL], "n")
    return per.groupBy(DAY).agg(
        F.sum("n").cast("bigint").alias("flows"),
        F.coalesce(F.sum(F.when(F.col(LABEL) == F.lit(benign), F.col("n"))), F.lit(0))
        .cast("bigint").alias("benign"),
        F.count(LABEL).cast("bigint").alias("distinct_labels"),
    ).select(DAY, "flows", "benign",
             ((F.col("flows") - F.col("benign")) / F.col("flows")).alias("attack_share"),
             "distinct_labels")


def traffic_by_day_protocol_label(df: DataFrame) -> DataFrame:
    """Flows, packets, bytes and duration per (day, protocol, label).

    Input uses bronze names. Integer sums are 64-bit; nulls are skipped.
    """
    return df.groupBy(DAY, "Protocol", LABEL).agg(
        F.count(F.lit(1)).alias("flows"),
        F.sum(F.col("`Tot Fwd Pkts`").cast("bigint")).alias("fwd_pkts"),
        F.sum(F.col("`Tot Bwd Pkts`").cast("bigint")).alias("bwd_pkts"),
        F.sum(F.col("`TotLen Fwd Pkts`")).alias("fwd_bytes"),
        F.sum(F.col("`TotLen Bwd Pkts`")).alias("bwd_bytes"),
        F.sum(F.col("`Flow Duration`").cast("bigint")).alias("duration_us"),
    )


def attack_episodes(df: DataFrame, gap_minutes: int = 30, benign: str = BENIGN) -> DataFrame:
    """Per attack label the periods in which its flows follow each other by at most
    ``gap_minutes``: first and last time, flows and distinct target ports.

    Time is cut into cells one gap long. The flows of a cell always belong together,
    so they are aggregated first, and only a label's cells are put in order.
    """
    gap = gap_minutes * 60_000_000
    time = F.unix_micros("Timestamp")
    ports = (df.where((F.col(LABEL) != benign) & F.col("Timestamp").isNotNull())
             .groupBy(LABEL, (time - F.pmod(time, F.lit(gap))).alias("cell"), "Dst_Port")
             .agg(F.min("Timestamp").alias("started"), F.max("Timestamp").alias("ended"), F.count("*").alias("flows")))
    in_order = Window.partitionBy(LABEL).orderBy("cell")
    pause = F.unix_micros("started") - F.unix_micros(F.lag("ended").over(in_order))
    cells = (ports.groupBy(LABEL, "cell").agg(F.min("started").alias("started"), F.max("ended").alias("ended"))
             .withColumn("opens", F.when(pause <= gap, 0).otherwise(1))
             .select(LABEL, "cell", F.sum("opens").over(in_order).alias("episode")))
    return (ports.join(cells, [LABEL, "cell"]).groupBy(LABEL, "episode")
            .agg(F.min("started").alias("started"), F.max("ended").alias("ended"),
                 F.sum("flows").alias("flows"), F.count_distinct("Dst_Port").alias("ports")).drop("episode"))
