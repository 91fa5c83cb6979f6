"""Traffic queries: flows by weekday, label, protocol and day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtide.catalog import bucket
from flowtide.catalog.bucket import LAYERS_SQL as _L
from flowtide.catalog.bucket import SILVER_SQL as _S
from flowtide.operators import traffic
from flowtide.operators.cleaning import filter_day, filter_time_range
from flowtide.schema import DAY, LABEL, WEEK_DAY
from flowtide.sources.bucket import MIN_ROWS

# Inclusive default time range of the ranked-label reports for these captures.
RANGE_START = "2026-10-13 00:00:00"
RANGE_END = "2026-10-27 00:00:00"
# Columns of the weekday by label report, fixed so that its readers can rely on them.
PIVOT_LABELS = ("Benign", "DDoS-UDP-Flood", "DDoS-HTTP-Flood")


def count_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Flows per weekday token of the capture files."""
    return traffic.count_by_weekday(bucket.silver(spark, root))


def count_by_weekday_label(spark: SparkSession, root: str) -> DataFrame:
    """Flows per weekday and label."""
    return traffic.count_by(bucket.silver(spark, root), [WEEK_DAY, LABEL])


def count_by_weekday_label_protocol(spark: SparkSession, root: str) -> DataFrame:
    """Flows per weekday, label and protocol."""
    return traffic.count_by(bucket.silver(spark, root), [WEEK_DAY, LABEL, "Protocol"])


def top_protocol_by_weekday(spark: SparkSession, root: str, min_rows: int = MIN_ROWS) -> DataFrame:
    """Per weekday, the (label, protocol) pair with the most flows, over files
    with at least ``min_rows`` data rows."""
    counts = traffic.count_by(bucket.silver(spark, root, min_rows), [WEEK_DAY, LABEL, "Protocol"])
    return traffic.top_protocol_by_weekday(counts)


def attack_day(spark: SparkSession, root: str) -> DataFrame:
    """Per label, the weekday of its earliest flow."""
    return traffic.attack_day(bucket.silver(spark, root))


def weekday_label_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Which labels occur on which weekdays."""
    return traffic.weekday_label_pairs(bucket.silver(spark, root))


def in_range(spark: SparkSession, root: str, start: str = RANGE_START,
             end: str = RANGE_END) -> DataFrame:
    """Silver rows whose timestamp lies in the range, both ends included."""
    return filter_time_range(bucket.silver(spark, root), start, end)


def top_labels(spark: SparkSession, root: str, k: int = 3, start: str = RANGE_START,
               end: str = RANGE_END) -> DataFrame:
    """The k most frequent labels among flows in the time range."""
    return traffic.top_labels(in_range(spark, root, start, end), k)


def _ranked_labels(rows: DataFrame, k: int) -> list[str]:
    # k labels at most: a bounded result that fixes the pivot columns
    return [r[LABEL] for r in traffic.top_labels(rows, k).orderBy("rank").collect()]


def flows_of_day(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Typed flows of one capture day, by default the day whose key sorts first."""
    flows = bucket.bronze(spark, root)
    return filter_day(flows, day if day is not None else flows.agg(F.min(DAY)).first()[0])


def flows_of_top_labels(spark: SparkSession, root: str, k: int = 3, start: str = RANGE_START,
                        end: str = RANGE_END) -> DataFrame:
    """The flows of the time range whose label is among its k most frequent ones."""
    rows = in_range(spark, root, start, end)
    return traffic.keep_top_labels(rows, _ranked_labels(rows, k))


def attack_episodes(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """The separate periods in which flows of each attack label were seen."""
    return traffic.attack_episodes(bucket.silver(spark, root), gap_minutes)


def label_pivot(spark: SparkSession, root: str, labels: Sequence[str] | None = PIVOT_LABELS, k: int = 3,
                start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """Weekday by label counts over the flows of the range's ``k`` top labels.

    ``labels`` names the columns, whether or not such flows occur; None gives a column
    to each top label instead."""
    rows = in_range(spark, root, start, end)
    top = _ranked_labels(rows, k)
    return traffic.label_pivot(traffic.keep_top_labels(rows, top), top if labels is None else labels)


def stacked_label_counts(spark: SparkSession, root: str, k: int = 2, start: str = RANGE_START,
                         end: str = RANGE_END) -> DataFrame:
    """Per weekday and top label, its count and the counts stacked beneath it."""
    rows = in_range(spark, root, start, end)
    return traffic.stacked_label_counts(rows, _ranked_labels(rows, k))


def attack_share_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per capture day: flows, benign flows, attack share, distinct labels."""
    return traffic.attack_share_by_day(bucket.bronze(spark, root))


def traffic_by_day_protocol_label(spark: SparkSession, root: str) -> DataFrame:
    """Flows, packets, bytes and duration per day, protocol and label."""
    return traffic.traffic_by_day_protocol_label(bucket.bronze(spark, root))


# -------------------------------------------------------------- result SQL
# What each query returns, stated in plain SQL over the bucket tables.

COUNT_BY_WEEKDAY_SQL = _S + """
SELECT "Week_Day", count(*) AS flows FROM silver GROUP BY 1"""

COUNT_BY_WEEKDAY_LABEL_SQL = _S + """
SELECT "Week_Day", "Label", count(*) AS count FROM silver GROUP BY 1, 2"""

COUNT_BY_WEEKDAY_LABEL_PROTOCOL_SQL = _S + """
SELECT "Week_Day", "Label", "Protocol", count(*) AS count FROM silver GROUP BY 1, 2, 3"""

ATTACK_EPISODES_SQL = _S + """,
attacks AS (SELECT "Label", "Timestamp" AS t, "Dst_Port" AS port FROM silver
            WHERE "Label" <> 'Benign' AND "Timestamp" IS NOT NULL),
starts AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY "Label" ORDER BY t) <= INTERVAL 30 MINUTE
                          THEN 0 ELSE 1 END AS opens FROM attacks),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY "Label" ORDER BY t) AS episode FROM starts)
SELECT "Label", min(t) AS started, max(t) AS ended, count(*) AS flows, count(DISTINCT port) AS ports
FROM numbered GROUP BY "Label", episode"""

TOP_PROTOCOL_BY_WEEKDAY_SQL = _S + """
SELECT "Week_Day", "Label", "Protocol" AS protocolo_mas_usado, count FROM (
  SELECT *, row_number() OVER (PARTITION BY "Week_Day"
                               ORDER BY count DESC, "Label", "Protocol" NULLS FIRST) AS rk
  FROM (SELECT "Week_Day", "Label", "Protocol", count(*) AS count FROM silver GROUP BY 1, 2, 3))
WHERE rk = 1"""

ATTACK_DAY_SQL = _S + """
SELECT "Label", dia_del_ataque FROM (
  SELECT "Label", "Week_Day" AS dia_del_ataque,
         row_number() OVER (PARTITION BY "Label"
                            ORDER BY "Timestamp" IS NULL, "Timestamp", "Week_Day") AS rk
  FROM silver) WHERE rk = 1"""

WEEKDAY_LABEL_PAIRS_SQL = _S + """
SELECT DISTINCT "Week_Day", "Label" FROM silver"""

_RANGE = """
in_range AS (SELECT * FROM silver
             WHERE "Timestamp" BETWEEN TIMESTAMP '2026-10-13 00:00:00' AND TIMESTAMP '2026-10-27 00:00:00'),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY count DESC, "Label") AS INTEGER) AS rank, "Label", count
           FROM (SELECT "Label", count(*) AS count FROM in_range GROUP BY 1))"""

TOP_LABELS_SQL = "WITH " + _L + "," + _RANGE + """
SELECT rank, "Label", count FROM ranked WHERE rank <= 3"""

LABEL_PIVOT_SQL = "WITH " + _L + "," + _RANGE + """
SELECT "Week_Day",
  count(*) FILTER (WHERE "Label" = 'Benign') AS "Benign",
  count(*) FILTER (WHERE "Label" = 'DDoS-UDP-Flood') AS "DDoS_UDP_Flood",
  count(*) FILTER (WHERE "Label" = 'DDoS-HTTP-Flood') AS "DDoS_HTTP_Flood"
FROM in_range WHERE "Label" IN (SELECT "Label" FROM ranked WHERE rank <= 3)
GROUP BY 1"""

STACKED_LABEL_COUNTS_SQL = "WITH " + _L + "," + _RANGE + """,
days AS (SELECT DISTINCT "Week_Day" FROM in_range),
top AS (SELECT rank, "Label" FROM ranked WHERE rank <= 2),
cells AS (
  SELECT d."Week_Day", t."Label", t.rank,
         (SELECT count(*) FROM in_range r WHERE r."Week_Day" = d."Week_Day" AND r."Label" = t."Label") AS count
  FROM days d, top t)
SELECT "Week_Day", "Label", rank, count,
       CAST(coalesce(sum(count) OVER (PARTITION BY "Week_Day" ORDER BY rank
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS base
FROM cells"""

ATTACK_SHARE_BY_DAY_SQL = _S + """
SELECT date, count(*) AS flows, count(*) FILTER (WHERE "Label" = 'Benign') AS benign,
       (count(*) - count(*) FILTER (WHERE "Label" = 'Benign')) / count(*) AS attack_share,
       count(DISTINCT "Label") AS distinct_labels
FROM bronze GROUP BY date"""

TRAFFIC_BY_DAY_PROTOCOL_LABEL_SQL = _S + """
SELECT date, "Protocol", "Label", count(*) AS flows,
       CAST(sum("Tot Fwd Pkts") AS BIGINT) AS fwd_pkts, CAST(sum("Tot Bwd Pkts") AS BIGINT) AS bwd_pkts,
       sum("TotLen Fwd Pkts") AS fwd_bytes, sum("TotLen Bwd Pkts") AS bwd_bytes,
       CAST(sum("Flow Duration") AS BIGINT) AS duration_us
FROM bronze GROUP BY 1, 2, 3"""
