"""Scalar column functions. All are built-in Spark expressions, so they stay
inside whole-stage code generation and never leave the JVM.

Wide projections (80 columns and more) are written as SQL expression text and
handed to ``selectExpr``/``F.expr``: the JVM parses each expression in one call,
where building it from Python column objects would cost a round trip per node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowtide.schema import TIMESTAMP_FORMAT

_INF_SQL = "CAST('Infinity' AS DOUBLE)"


def quoted(name: str) -> str:
    """Backtick-quote a column name for use in SQL expression text."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_flow_timestamp(c: Column | str, fmt: str = TIMESTAMP_FORMAT) -> Column:
    """Parse a capture timestamp written day first (`dd/MM/yyyy HH:mm:ss`).

    Text that does not match the pattern exactly (one-digit fields, ISO order,
    missing seconds, impossible dates) gives null instead of failing the job.
    """
    return F.try_to_timestamp(_col(c), F.lit(fmt))


def weekday_token(c: Column | str) -> Column:
    """The weekday as written in a capture day key: the text before the first `-`."""
    return F.substring_index(_col(c), "-", 1)


def capture_key(path: Column | str, folder: str) -> Column:
    """Capture day key of an object: the text after the first `folder` marker and
    before the next `_`; the whole remainder when there is no `_`."""
    p = _col(path)
    start = F.instr(p, folder) + F.lit(len(folder))
    return F.substring_index(p.substr(start, F.lit(1 << 30)), "_", 1)


def capture_date(day_key: Column | str) -> Column:
    """The date in a capture day key such as ``Monday-12-10-2026``, null if it has none."""
    text = F.regexp_extract(_col(day_key), r"(\d{2}-\d{2}-\d{4})", 1)
    return F.try_to_timestamp(text, F.lit("dd-MM-yyyy")).cast("date")


def size_mib(c: Column | str) -> Column:
    """Bytes as mebibytes."""
    return _col(c).cast("double") / F.lit(1048576.0)


def lenient_cast_sql(expr: str, data_type: str) -> str:
    """SQL text casting capture text to its declared type without failing the job.

    Integers go through double, so `12.0` reads as 12 and `1.5` as 1; text that
    is not a number, is infinite or NaN, or does not fit in the type gives null.
    Decimals keep `Infinity`, `-Infinity` and `NaN`. Timestamps must match
    `dd/MM/yyyy HH:mm:ss` exactly.
    """
    if data_type in ("int", "bigint"):
        return f"try_cast(try_cast({expr} AS DOUBLE) AS {data_type.upper()})"
    if data_type == "double":
        return f"try_cast({expr} AS DOUBLE)"
    if data_type == "timestamp":
        return f"try_to_timestamp({expr}, {sql_string(TIMESTAMP_FORMAT)})"
    if data_type == "string":
        return f"nullif({expr}, '')"
    raise ValueError(f"unsupported type {data_type!r}")


def lenient_cast(c: Column | str, data_type: str) -> Column:
    """Column form of :func:`lenient_cast_sql` for a named column."""
    if isinstance(c, str):
        return F.expr(lenient_cast_sql(quoted(c), data_type))
    if data_type in ("int", "bigint"):
        return c.try_cast("double").try_cast(data_type)
    if data_type == "double":
        return c.try_cast("double")
    if data_type == "timestamp":
        return parse_flow_timestamp(c)
    return c


def is_finite_sql(expr: str) -> str:
    """SQL text: true for a finite number, false for NaN and infinities, null for null."""
    return f"(abs(CAST({expr} AS DOUBLE)) < {_INF_SQL})"


def is_finite(c: Column | str) -> Column:
    """True for a finite number; false for NaN and infinities; null for null."""
    return F.abs(_col(c).cast("double")) < F.lit(float("inf"))


def all_finite_sql(names: Sequence[str]) -> str:
    """SQL text: every listed column is finite and not null."""
    return "(" + " AND ".join(f"coalesce({is_finite_sql(quoted(n))}, false)" for n in names) + ")"


def any_null_sql(names: Sequence[str]) -> str:
    return "(" + " OR ".join(f"{quoted(n)} IS NULL" for n in names) + ")"


def any_nonfinite_sql(names: Sequence[str]) -> str:
    """SQL text: some listed column holds NaN, +inf or -inf (nulls do not count)."""
    return "(" + " OR ".join(f"coalesce(NOT {is_finite_sql(quoted(n))}, false)"
                             for n in names) + ")"


def all_finite(names: Sequence[str]) -> Column:
    return F.expr(all_finite_sql(names))


def any_null(names: Sequence[str]) -> Column:
    return F.expr(any_null_sql(names))


def any_nonfinite(names: Sequence[str]) -> Column:
    return F.expr(any_nonfinite_sql(names))


def decoded_path(path: Column) -> Column:
    """A path or folder name with its ``%`` escapes undone; a plus sign is itself."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
