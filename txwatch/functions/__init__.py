"""Column expressions shared by the operators: parsing, normalising, time keys
and isolation-forest arithmetic."""

from txwatch.functions.columns import (
    CODE_COLUMNS,
    FEATURE_COLUMNS,
    FEATURE_TABLE_COLUMNS,
    GOLD_COLUMNS,
    LINEAGE_COLUMNS,
    SILVER_COLUMNS,
    TRANSACTION_FIELDS,
)
from txwatch.functions.parsing import (
    epoch_seconds,
    is_json_object,
    normalize_code,
    parse_amount,
    parse_timestamp,
)

__all__ = [
    "CODE_COLUMNS",
    "FEATURE_COLUMNS",
    "FEATURE_TABLE_COLUMNS",
    "GOLD_COLUMNS",
    "LINEAGE_COLUMNS",
    "SILVER_COLUMNS",
    "TRANSACTION_FIELDS",
    "epoch_seconds",
    "is_json_object",
    "normalize_code",
    "parse_amount",
    "parse_timestamp",
]
