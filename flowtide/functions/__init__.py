"""Column expressions shared by the operators: parsing, typing and predicates."""

from flowtide.functions.columns import (
    capture_key,
    is_finite,
    lenient_cast,
    parse_flow_timestamp,
    size_mib,
    weekday_token,
)

__all__ = [
    "capture_key",
    "is_finite",
    "lenient_cast",
    "parse_flow_timestamp",
    "size_mib",
    "weekday_token",
]
