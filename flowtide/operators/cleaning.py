"""Projections, typing and row filters that refine raw flows into analysis tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtide.functions.columns import all_finite, lenient_cast, lenient_cast_sql, quoted
from flowtide.schema import (
    CLASS,
    DAY,
    FLOW_FIELDS,
    GOLD_FEATURES,
    KEY,
    LABEL,
    SILVER_NUMERIC,
    TIMESTAMP,
    WEEK_DAY,
    silver_name,
)


def drop_header_rows(df: DataFrame, column: str = LABEL) -> DataFrame:
    """Remove header lines repeated inside the data (the column holds its own
    name). Rows whose label is null go too."""
    return df.where(F.col(column) != F.lit(column))


def conform_to_schema(df: DataFrame, fields: Sequence[tuple[str, str]] = FLOW_FIELDS,
                      keep: Sequence[str] = KEY, day: str | None = DAY) -> DataFrame:
    """Select the declared fields in order, each cast to its type; others are dropped.

    Casting never fails the job: text that does not fit its type becomes null
    (see :func:`flowtide.functions.lenient_cast`).
    """
    cols = [quoted(k) for k in keep]
    cols += [f"{lenient_cast_sql(quoted(n), t)} AS {quoted(n)}" for n, t in fields]
    if day:
        cols.append(quoted(day))
    return df.selectExpr(*cols)


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast the named columns in place with the lenient rule."""
    return df.withColumns({c: lenient_cast(F.col(f"`{c}`"), t) for c, t in types.items()})


def filter_day(df: DataFrame, key: str, column: str = DAY) -> DataFrame:
    """Rows of one capture day, such as ``Monday-12-10-2026``. On a table
    partitioned by day this prunes folders."""
    return df.where(F.col(column) == F.lit(key))


def normalize_names(df: DataFrame) -> DataFrame:
    """Spaces and slashes in column names become underscores; case stays."""
    return df.toDF(*[silver_name(c) for c in df.columns])


def select_silver(df: DataFrame, keep: Sequence[str] = KEY) -> DataFrame:
    """Analysis table: the 80 input columns, then ``Week_Day``, the weekday token
    of the capture day key; the day key itself is dropped."""
    names = [silver_name(n) for n, _ in FLOW_FIELDS]
    return df.selectExpr(*[quoted(k) for k in keep], *[quoted(n) for n in names],
                         f"substring_index({quoted(DAY)}, '-', 1) AS {WEEK_DAY}")


def select_numeric(df: DataFrame, keep: Sequence[str] = KEY, target: str = CLASS) -> DataFrame:
    """The 78 numeric columns and the class index."""
    return df.selectExpr(*[quoted(c) for c in [*keep, *SILVER_NUMERIC, target]])


def select_gold(df: DataFrame, features: Sequence[str] = GOLD_FEATURES,
                keep: Sequence[str] = KEY, target: str = CLASS) -> DataFrame:
    """The fixed model features in order, then the class index."""
    return df.selectExpr(*[quoted(c) for c in [*keep, *features, target]])


def filter_time_range(df: DataFrame, start: str, end: str, column: str = TIMESTAMP) -> DataFrame:
    """Rows with ``start <= Timestamp <= end``; both bounds are inclusive instants
    (a bare date means its midnight). Rows without a timestamp are dropped."""
    ts = F.col(column)
    return df.where((ts >= F.lit(start).cast("timestamp")) & (ts <= F.lit(end).cast("timestamp")))


def filter_finite(df: DataFrame, columns: Sequence[str] = SILVER_NUMERIC) -> DataFrame:
    """Keep rows in which no listed column is null, NaN or infinite."""
    return df.where(all_finite(list(columns)))


def union_captures(frames: Sequence[DataFrame]) -> DataFrame:
    """Union of capture tables by column name, keeping duplicates; a column one
    table lacks is null in its rows."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
