"""Column-level building blocks: rule predicates, strict parsers and exact sums."""
from quaylake.functions.rules import (
    DATE_FORMAT,
    TIMESTAMP_FORMAT,
    Rule,
    is_blank,
    non_negative,
    not_blank,
    not_null,
    one_of,
    parse_date,
    parse_timestamp,
    positive,
    reasons,
    valid_date_text,
    valid_timestamp_text,
)

__all__ = [
    "DATE_FORMAT", "TIMESTAMP_FORMAT", "Rule", "is_blank", "non_negative",
    "not_blank", "not_null", "one_of", "parse_date", "parse_timestamp", "positive",
    "reasons", "valid_date_text", "valid_timestamp_text",
]
