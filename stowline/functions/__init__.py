"""Scalar column functions: timestamp parsing, buckets, stamps and patch values."""

from stowline.functions.columns import (
    COMMIT_PATTERN,
    DAY_PATTERN,
    OPEN_END,
    TIMESTAMP_PATTERN,
    YEAR_PATTERN,
    cast_timestamps,
    commit_instant,
    day_bucket,
    differs,
    empty_as_null,
    instant_of,
    is_valid_timestamp,
    normalized_text,
    parse_timestamp,
    patch_value,
    same_values,
    timestamp_of,
    ts_literal,
)

__all__ = [
    "COMMIT_PATTERN", "DAY_PATTERN", "OPEN_END", "TIMESTAMP_PATTERN", "YEAR_PATTERN",
    "cast_timestamps", "commit_instant", "day_bucket", "differs", "empty_as_null",
    "instant_of", "is_valid_timestamp", "normalized_text",
    "parse_timestamp", "patch_value", "same_values", "timestamp_of",
    "ts_literal",
]
